"""Versioned listing history (type-2 snapshot) and point-in-time lookups.

A version is a maximal run of consecutive scrapes of one listing, ordered by
scrape date, with equal host, neighbourhood, property type and room type
(null equals null; case and blanks matter). A value that returns after a
change starts a new version. ``valid_to`` is the next version's
``valid_from`` (exclusive), null for the current version.

All steps partition by ``listing_id`` only. A listing's history is bounded
by its number of scrapes, so no step collects an unbounded group, and the
windows reuse the partitioning the typed facts already have.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.schemas import TRACKED_COLUMNS

HISTORY_COLUMNS = ["listing_id", *TRACKED_COLUMNS, "valid_from", "valid_to"]


def _same_as_previous(window) -> Column:
    """True when every tracked value equals the previous row's (null-safe)."""
    same = F.lit(True)
    for c in TRACKED_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(window))
    return same


def listing_snapshot(facts: DataFrame) -> DataFrame:
    """Build the history from typed facts (one row per listing and date)."""
    by_date = Window.partitionBy("listing_id").orderBy("scraped_date")
    first = F.row_number().over(by_date) == 1
    starts = (
        facts.select("listing_id", "scraped_date", *TRACKED_COLUMNS)
        .withColumn("_starts", first | ~_same_as_previous(by_date))
        .where("_starts")
    )
    return starts.select(
        "listing_id",
        *TRACKED_COLUMNS,
        F.col("scraped_date").alias("valid_from"),
        F.lead("scraped_date").over(by_date).alias("valid_to"),
    )


def attach_valid_version(
    facts: DataFrame, history: DataFrame, extra_cols: tuple[str, ...] = ("scrape_id",)
) -> DataFrame:
    """As-of join: each fact row with the version valid on its scrape date.

    Instead of pairing every scrape with every version of its listing and
    filtering, both sides are stacked, sorted by date within each listing, and
    the latest version start at or before each scrape is carried forward
    (``last(..., ignorenulls)`` over a running frame). That is one shuffle on
    ``listing_id`` and linear work per listing. A scrape after its carried
    version's ``valid_to`` gets null version columns (left semantics).
    """
    vtype = version_type(history)
    version = F.struct(
        F.col("valid_from"), F.col("valid_to"), *[F.col(c) for c in TRACKED_COLUMNS]
    )
    left = facts.select(
        "listing_id",
        "scraped_date",
        *extra_cols,
        F.lit(1).alias("_side"),
        F.lit(None).cast(vtype).alias("_v"),
    )
    right = history.select(
        "listing_id",
        F.col("valid_from").alias("scraped_date"),
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in extra_cols],
        F.lit(0).alias("_side"),
        version.alias("_v"),
    )
    carry = (
        Window.partitionBy("listing_id")
        .orderBy("scraped_date", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stacked = left.unionByName(right).withColumn("_v", F.last("_v", ignorenulls=True).over(carry))
    valid = F.col("_v.valid_to").isNull() | (F.col("scraped_date") < F.col("_v.valid_to"))
    matched = F.when(valid, F.col("_v"))
    return stacked.where(F.col("_side") == 1).select(
        "listing_id",
        "scraped_date",
        *extra_cols,
        matched["valid_from"].alias("valid_from"),
        *[matched[c].alias(c) for c in TRACKED_COLUMNS],
    )


def version_type(history: DataFrame):
    """Struct type of a carried version: validity then tracked values."""
    return (
        history.select(
            F.struct(
                F.col("valid_from"), F.col("valid_to"), *[F.col(c) for c in TRACKED_COLUMNS]
            ).alias("v")
        )
        .schema["v"]
        .dataType
    )


def current_listing_attributes(history: DataFrame, facts: DataFrame) -> DataFrame:
    """Each listing's current version and the date it was last scraped."""
    last_seen = facts.groupBy("listing_id").agg(F.max("scraped_date").alias("last_seen"))
    current = history.where(F.col("valid_to").isNull())
    return current.join(last_seen, "listing_id").select(
        "listing_id", *TRACKED_COLUMNS, "valid_from", "last_seen"
    )


def attributes_as_of(history: DataFrame, as_of: date | str | Column) -> DataFrame:
    """Each listing's version valid on ``as_of``; listings first seen later are absent."""
    day = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return history.where(valid).select(*HISTORY_COLUMNS)


def listing_attribute_changes(history: DataFrame) -> DataFrame:
    """One row per tracked value that differs from the listing's previous version."""
    by_start = Window.partitionBy("listing_id").orderBy("valid_from")
    with_previous = history.select(
        "listing_id",
        "valid_from",
        F.lag("valid_from").over(by_start).alias("_prev_from"),
        *[F.col(c).cast("string").alias(f"_new_{c}") for c in TRACKED_COLUMNS],
        *[F.lag(c).over(by_start).cast("string").alias(f"_old_{c}") for c in TRACKED_COLUMNS],
    )
    changes = [
        F.when(
            F.col("_prev_from").isNotNull() & ~F.col(f"_new_{c}").eqNullSafe(F.col(f"_old_{c}")),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_old_{c}").alias("old_value"),
                F.col(f"_new_{c}").alias("new_value"),
            ),
        )
        for c in TRACKED_COLUMNS
    ]
    exploded = with_previous.select(
        "listing_id",
        F.col("valid_from").alias("changed_on"),
        F.explode(F.filter(F.array(*changes), lambda x: x.isNotNull())).alias("_c"),
    )
    return exploded.select("listing_id", "changed_on", "_c.*")


def merge_listing_history(
    stored: DataFrame, merged_facts: DataFrame, batch_facts: DataFrame
) -> DataFrame:
    """Extend a stored history with a batch of new scrapes, late ones included.

    A late scrape can split a version or join two, and it can replace an
    earlier scrape of the same day, so a listing's versions cannot be merged
    from the versions alone. Only listings that appear in the batch are
    rebuilt, from their merged typed facts; all other listings keep their
    stored versions untouched. Replaying the batch gives the same history.
    """
    touched = batch_facts.select("listing_id").distinct()
    kept = stored.join(touched, "listing_id", "left_anti")
    rebuilt = listing_snapshot(merged_facts.join(touched, "listing_id", "left_semi"))
    return kept.select(*HISTORY_COLUMNS).unionByName(rebuilt.select(*HISTORY_COLUMNS))
