"""Attribute listing neighbourhoods to areas (LGAs).

A neighbourhood matches a suburb of the map when the two are equal ignoring
case only (no trimming, so a trailing blank is a mismatch); the suburb's area
name then matches area codes ignoring case. A suburb may belong to two areas,
and the map may hold two spellings of one pair, so one neighbourhood can
resolve to several codes, and to the same code through several map rows.

:func:`area_lookup` reduces the two dimension tables to one small lookup
``(suburb_key, lga_code, pairs)`` where ``pairs`` counts the map-row x
code-row combinations. Reports that count every combination (as the original
SQL joins do) weight by ``pairs``; date-valid reports count each code once.
The lookup is bounded by the size of the suburb map, so it is broadcast
behind a row-count check and facts are never shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.sizing import broadcast_if_small


def neighbourhood_key(col: str = "listing_neighbourhood") -> Column:
    """Join key of a neighbourhood spelling: lower case, blanks kept."""
    return F.lower(F.col(col))


def area_lookup(suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """``(suburb_key, lga_code, pairs)`` from the typed suburb map and code table."""
    suburb_side = suburbs.select(
        F.lower("suburb_name").alias("suburb_key"), F.lower("lga_name").alias("lga_key")
    )
    code_side = codes.select(F.lower("lga_name").alias("lga_key"), "lga_code")
    return (
        suburb_side.join(code_side, "lga_key")
        .groupBy("suburb_key", "lga_code")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def attach_areas(
    df: DataFrame, lookup: DataFrame, col: str = "listing_neighbourhood", how: str = "inner"
) -> DataFrame:
    """Add ``lga_code`` and ``pairs`` to each row whose neighbourhood resolves.

    A row resolving to several codes appears once per code. ``how='left'``
    keeps unresolved rows with null code.
    """
    small = broadcast_if_small(lookup)
    return df.join(small, neighbourhood_key(col) == small["suburb_key"], how).drop("suburb_key")


def neighbourhood_lga_map(facts: DataFrame, lookup: DataFrame, codes: DataFrame) -> DataFrame:
    """Each neighbourhood spelling seen in the facts with the area codes it resolves to.

    A spelling with no match gives one row with null code and name.
    """
    spellings = (
        facts.select("listing_neighbourhood")
        .where(F.col("listing_neighbourhood").isNotNull())
        .distinct()
    )
    resolved = attach_areas(spellings, lookup, how="left").select(
        "listing_neighbourhood", "lga_code"
    )
    names = broadcast_if_small(codes.select("lga_code", "lga_name").dropDuplicates(["lga_code"]))
    return resolved.join(names, "lga_code", "left").select(
        "listing_neighbourhood", "lga_code", "lga_name"
    )


def unmapped_neighbourhoods(
    facts: DataFrame, suburbs: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Neighbourhood spellings that resolve to no area, why, and the rows they lose.

    ``missing``: null neighbourhood. ``no_suburb``: no suburb equals it
    ignoring case. ``no_area``: suburbs match, but none of their area names is
    in the code table.
    """
    per_spelling = facts.groupBy("listing_neighbourhood").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("listing_id").alias("distinct_listings"),
    )
    suburb_keys = suburbs.select(F.lower("suburb_name").alias("suburb_key")).distinct()
    suburb_keys = suburb_keys.withColumn("_has_suburb", F.lit(True))
    area_keys = lookup.select("suburb_key").distinct().withColumn("_has_area", F.lit(True))
    key = neighbourhood_key()
    flagged = per_spelling.join(
        broadcast_if_small(suburb_keys), key == F.col("suburb_key"), "left"
    ).drop("suburb_key")
    flagged = flagged.join(broadcast_if_small(area_keys), key == F.col("suburb_key"), "left")
    reason = (
        F.when(F.col("listing_neighbourhood").isNull(), F.lit("missing"))
        .when(F.col("_has_suburb").isNull(), F.lit("no_suburb"))
        .when(F.col("_has_area").isNull(), F.lit("no_area"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("listing_neighbourhood", "reason", "fact_rows", "distinct_listings")
    )


def ambiguous_suburbs(suburbs: DataFrame) -> DataFrame:
    """Suburb names (lower case) that the map assigns to two or more areas.

    The list of area names per suburb is bounded by the number of areas, so
    collecting it per group is safe.
    """
    pairs = suburbs.select(
        F.lower("suburb_name").alias("suburb_key"), F.lower("lga_name").alias("lga_key")
    ).distinct()
    return (
        pairs.groupBy("suburb_key")
        .agg(
            F.count(F.lit(1)).alias("lga_count"),
            F.array_sort(F.collect_list("lga_key")).alias("lga_names"),
        )
        .where(F.col("lga_count") >= 2)
    )
