"""The business reports: best and worst areas, revenue against age, best listing
types, host concentration and mortgage coverage.

Each report comes in two readings:

- as the original SQL computes it (the plain name): scrapes are paired with
  every listing-history row of the same listing (or host) with no date test,
  top-k lists sort *formatted text* (so ``$950.00`` ranks above ``$1,200.00``)
  and nulls sort as the largest value;
- as its name promises (``*_intended``): each scrape counts once with the
  attributes it had on its own date, rankings are numeric, and null measures
  are left out.

The pairings of the first reading are never materialised: both sides are
reduced to their join keys and the partial sums weighted by match counts
(see :mod:`staylens.plans.revenue`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import measures as M
from staylens.functions.formatting import money_text, percent_text
from staylens.operators.areas import attach_areas
from staylens.operators.sizing import broadcast_if_small
from staylens.plans.revenue import (
    area_rows,
    neighbourhood_revenue,
    neighbourhood_revenue_by_host,
)
from staylens.schemas import CENSUS_PROFILE_COLUMNS

_RATIO = "revenue_per_active_listing"
_NB = "listing_neighbourhood"


# --- best and worst areas -------------------------------------------------


def _profile_of(picked: DataFrame, profile: DataFrame) -> DataFrame:
    """Census profile of at most k picked areas (a proven-small broadcast)."""
    return profile.join(F.broadcast(picked), "lga_code").select(*CENSUS_PROFILE_COLUMNS, _RATIO)


def lga_demographics_by_text(
    area_revenue: DataFrame, profile: DataFrame, highest: bool = True, k: int = 3
) -> DataFrame:
    """Census profile of the k areas first by money *text* (code-point order).

    Highest: text descending with null first; lowest: ascending with null
    last; ties by code. Areas without a census row drop after the cut.
    """
    text = money_text(F.col(_RATIO))
    order = text.desc_nulls_first() if highest else text.asc_nulls_last()
    picked = (
        area_revenue.orderBy(order, F.col("lga_code").asc())
        .limit(k)
        .select("lga_code", text.alias(_RATIO))
    )
    return _profile_of(picked, profile)


def lga_demographics_by_value(
    area_revenue: DataFrame, profile: DataFrame, highest: bool = True, k: int = 3
) -> DataFrame:
    """Census profile of the k areas with the highest (or lowest) numeric ratio."""
    ratio = F.col(_RATIO)
    picked = (
        area_revenue.where(ratio.isNotNull())
        .orderBy(ratio.desc() if highest else ratio.asc(), F.col("lga_code").asc())
        .limit(k)
        .select("lga_code", money_text(ratio).alias(_RATIO))
    )
    return _profile_of(picked, profile)


# --- revenue against median age -------------------------------------------


def lga_revenue_vs_age(
    facts: DataFrame,
    history: DataFrame,
    suburbs: DataFrame,
    codes: DataFrame,
    g02: DataFrame,
) -> DataFrame:
    """Revenue per active listing per suburb-map area name beside median age.

    As the original SQL: scrape x every history row of the same host x every
    suburb row of that row's neighbourhood, grouped by the map's area name as
    spelled, then matched to the code table by exact (case-sensitive) name.
    """
    per_host = facts.where(F.col("host_id").isNotNull()).groupBy("host_id").agg(*M.revenue_parts())
    versions = (
        history.where(F.col("host_id").isNotNull())
        .groupBy("host_id", F.lower(_NB).alias("suburb_key"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    suburb_rows = suburbs.groupBy(F.lower("suburb_name").alias("suburb_key"), "lga_name").agg(
        F.count(F.lit(1)).alias("_m")
    )
    weighted = (
        versions.join(broadcast_if_small(suburb_rows), "suburb_key")
        .groupBy("host_id", "lga_name")
        .agg(F.sum(F.col("_w") * F.col("_m")).alias("_w"))
    )
    by_name = (
        weighted.join(per_host, "host_id")
        .groupBy("lga_name")
        .agg(*M.weighted_revenue_parts(F.col("_w")))
    )
    by_name = M.with_ratio(by_name)
    census = codes.select("lga_code", "lga_name").join(
        g02.select("lga_code", "median_age_persons"), "lga_code"
    )
    return by_name.join(broadcast_if_small(census), "lga_name").select(
        "lga_name", money_text(F.col(_RATIO)).alias(_RATIO), "median_age_persons"
    )


def lga_revenue_vs_age_intended(
    area_revenue: DataFrame, codes: DataFrame, g02: DataFrame
) -> DataFrame:
    """Date-valid revenue per active listing per area beside its median age."""
    census = codes.select("lga_code", "lga_name").join(
        g02.select("lga_code", "median_age_persons"), "lga_code"
    )
    return area_revenue.join(broadcast_if_small(census), "lga_code").select(
        "lga_code", "lga_name", money_text(F.col(_RATIO)).alias(_RATIO), "median_age_persons"
    )


# --- best listing type per neighbourhood ----------------------------------


def _best_groups(groups: DataFrame, nulls_first: bool) -> DataFrame:
    """Groups ranked first by total stays within their neighbourhood, ties kept.

    A neighbourhood holds a bounded number of (type, room, size) groups.
    """
    stays_order = (
        F.col("total_stays").desc_nulls_first()
        if nulls_first
        else F.col("total_stays").desc_nulls_last()
    )
    ranked = groups.withColumn(
        "_r", F.rank().over(Window.partitionBy(_NB).orderBy(stays_order))
    )
    best = ranked.where(F.col("_r") == 1).drop("_r")
    return best if nulls_first else best.where(F.col("total_stays").isNotNull())


def best_listing_type(facts: DataFrame, history: DataFrame, k: int = 5) -> DataFrame:
    """In the k neighbourhoods first by host-credited revenue per active listing
    (null first, ties by name), the type, room and size with the most stays,
    pairing scrapes with every history row of their listing.
    """
    ranked = neighbourhood_revenue_by_host(facts, history)
    top = (
        ranked.orderBy(F.col(_RATIO).desc_nulls_first(), F.col(_NB).asc_nulls_last())
        .limit(k)
        .select(_NB, _RATIO)
    )
    per_listing = facts.groupBy("listing_id", "accommodates").agg(
        F.sum(M.stays()).cast("bigint").alias("_stays")
    )
    versions = (
        history.join(F.broadcast(top.select(_NB)), _NB, "left_semi")
        .groupBy("listing_id", _NB, "property_type", "room_type")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    groups = (
        versions.join(per_listing, "listing_id")
        .groupBy(_NB, "property_type", "room_type", "accommodates")
        .agg(F.sum(F.col("_stays") * F.col("_w")).cast("bigint").alias("total_stays"))
    )
    best = _best_groups(groups, nulls_first=True)
    return (
        best.join(F.broadcast(top), _NB)
        .select(
            _NB,
            "property_type",
            "room_type",
            "accommodates",
            "total_stays",
            money_text(F.col(_RATIO)).alias(_RATIO),
        )
        .orderBy(_NB)
    )


def _stays_by_type(facts: DataFrame) -> DataFrame:
    return facts.groupBy(_NB, "property_type", "room_type", "accommodates").agg(
        M.total_stays().alias("total_stays")
    )


def best_listing_type_intended(facts: DataFrame, k: int = 5) -> DataFrame:
    """In the k neighbourhoods with the highest numeric revenue per active listing,
    the type, room and size with the most stays, each scrape counted once."""
    ranked = neighbourhood_revenue(facts)
    top = (
        ranked.where(F.col(_NB).isNotNull() & F.col(_RATIO).isNotNull())
        .orderBy(F.col(_RATIO).desc(), F.col(_NB).asc())
        .limit(k)
        .select(_NB, _RATIO)
    )
    rows = facts.join(F.broadcast(top.select(_NB)), _NB, "left_semi")
    best = _best_groups(_stays_by_type(rows), nulls_first=False)
    return (
        best.join(F.broadcast(top), _NB)
        .select(
            _NB,
            "property_type",
            "room_type",
            "accommodates",
            "total_stays",
            money_text(F.col(_RATIO)).alias(_RATIO),
        )
        .orderBy(_NB)
    )


def best_listing_type_all_neighbourhoods(facts: DataFrame) -> DataFrame:
    """For every neighbourhood, the type, room and size with the most stays,
    beside the neighbourhood's revenue per active listing."""
    named = facts.where(F.col(_NB).isNotNull())
    best = _best_groups(_stays_by_type(named), nulls_first=False)
    ratios = neighbourhood_revenue(named).select(_NB, _RATIO)
    return best.join(ratios, _NB).select(
        _NB, "property_type", "room_type", "accommodates", "total_stays", _RATIO
    )


# --- host concentration ---------------------------------------------------


def _label(distinct_lgas: Column) -> Column:
    return F.when(distinct_lgas == 1, F.lit("same lga")).otherwise(F.lit("multiple lgas"))


def host_concentration(facts: DataFrame, history: DataFrame, lookup: DataFrame) -> DataFrame:
    """Hosts and listings split into single-area and multi-area hosts, as the
    original SQL pairs scrapes with every history row of their listing.

    Only distinct (host, listing) and (listing, neighbourhood) pairs matter for
    distinct counts, so both sides are de-duplicated before the join.
    """
    hosts = facts.select("listing_id", "host_id").distinct()
    places = attach_areas(history.select("listing_id", _NB).distinct(), lookup)
    places = places.select("listing_id", "lga_code").distinct()
    per_area = (
        hosts.join(places, "listing_id")
        .groupBy("host_id", "lga_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_host = per_area.groupBy("host_id").agg(
        F.count("lga_code").alias("distinct_lgas"),
        F.sum("n").alias("total_listings"),
    )
    return per_host.groupBy(_label(F.col("distinct_lgas")).alias("lga_distribution")).agg(
        F.count("host_id").alias("host_count"),
        F.sum("total_listings").cast("bigint").alias("total_listings"),
    )


def host_lga_spread(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per host: areas its listings lie in (date-valid), listings per area summed,
    and whether it is a single-area host."""
    spellings = (
        facts.where(F.col("host_id").isNotNull())
        .select("host_id", "listing_id", _NB)
        .distinct()
    )
    placed = area_rows(spellings, lookup).select("host_id", "lga_code", "listing_id").distinct()
    per_area = placed.groupBy("host_id", "lga_code").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_area.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("distinct_lgas"), F.sum("n").cast("bigint").alias("total_listings")
    )
    return per_host.select(
        "host_id",
        "distinct_lgas",
        "total_listings",
        _label(F.col("distinct_lgas")).alias("lga_distribution"),
    )


def host_concentration_intended(spread: DataFrame) -> DataFrame:
    """Single-area versus multi-area hosts from :func:`host_lga_spread`."""
    return spread.groupBy("lga_distribution").agg(
        F.count(F.lit(1)).alias("host_count"),
        F.sum("total_listings").cast("bigint").alias("total_listings"),
    )


# --- mortgage coverage ----------------------------------------------------


def _annual_mortgage(g02: DataFrame) -> DataFrame:
    return g02.select(
        "lga_code",
        (F.col("median_mortgage_repay_monthly").cast("bigint") * 12).alias(
            "annual_median_mortgage_repay"
        ),
    )


def _covers(revenue: Column, annual: Column) -> Column:
    """Revenue at least the annual repayment; a null on either side is not."""
    return F.coalesce(revenue >= annual, F.lit(False))


def _single_scrape_listings(facts: DataFrame) -> DataFrame:
    """(listing, host) pairs with exactly one typed scrape, and its revenue."""
    return (
        facts.groupBy("listing_id", "host_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(M.row_revenue()).cast(M.MONEY).alias("estimated_revenue_12m"),
        )
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def mortgage_cover_by_host(
    facts: DataFrame, history: DataFrame, lookup: DataFrame, g02: DataFrame
) -> DataFrame:
    """Listings joined exactly once, as the original SQL counts joined rows per
    (host, listing, area, neighbourhood), and whether their revenue covers a year
    of the area's median mortgage.

    A group's joined rows are (scrapes of the listing and host) x (history rows
    of the listing and neighbourhood) x (map-row x code-row pairs), so a group
    has one row exactly when each factor is 1; the factors are filtered before
    the join.
    """
    versions = history.groupBy("listing_id", _NB).agg(F.count(F.lit(1)).alias("_w"))
    once = (
        attach_areas(versions, lookup)
        .where(F.col("_w") * F.col("pairs") == 1)
        .select("listing_id", _NB, "lga_code")
    )
    joined = _single_scrape_listings(facts).join(once, "listing_id")
    annual = broadcast_if_small(_annual_mortgage(g02))
    out = joined.join(annual, "lga_code")
    covers = _covers(F.col("estimated_revenue_12m"), F.col("annual_median_mortgage_repay"))
    return out.select(
        "host_id",
        "listing_id",
        _NB,
        "estimated_revenue_12m",
        "annual_median_mortgage_repay",
        F.when(covers, F.lit("Yes")).otherwise(F.lit("No")).alias("can_cover_mortgage"),
    ).orderBy(F.col("host_id").asc_nulls_last())


def top_mortgage_cover_lga(
    facts: DataFrame, history: DataFrame, lookup: DataFrame, g02: DataFrame
) -> DataFrame:
    """The area with the greatest coverage *text*, as the original SQL ranks it.

    Groups are (host, listing, area); a group's joined rows are its scrapes x
    the sum over neighbourhoods of history rows x map pairs. The share counts
    covering flags of all kept groups over kept groups with a host.
    """
    versions = history.groupBy("listing_id", _NB).agg(F.count(F.lit(1)).alias("_w"))
    once = (
        attach_areas(versions, lookup)
        .groupBy("listing_id", "lga_code")
        .agg(F.sum(F.col("_w") * F.col("pairs")).alias("_m"))
        .where(F.col("_m") == 1)
        .drop("_m")
    )
    joined = _single_scrape_listings(facts).join(once, "listing_id")
    annual = broadcast_if_small(_annual_mortgage(g02))
    flagged = joined.join(annual, "lga_code").withColumn(
        "_flag",
        _covers(F.col("estimated_revenue_12m"), F.col("annual_median_mortgage_repay")).cast("int"),
    )
    per_area = flagged.groupBy("lga_code").agg(
        F.sum("_flag").alias("_covering"), F.count("host_id").alias("_hosts")
    )
    text = percent_text(F.col("_covering"), F.col("_hosts"))
    return (
        per_area.select("lga_code", text.alias("coverage_percentage"))
        .orderBy(F.col("coverage_percentage").desc_nulls_first(), F.col("lga_code").asc())
        .limit(1)
    )


def mortgage_cover_by_host_intended(
    facts: DataFrame, lookup: DataFrame, g02: DataFrame
) -> DataFrame:
    """Hosts with exactly one listing over the last twelve calendar months, and
    whether that listing's twelve-month revenue covers the area's annual median
    mortgage.

    The window start is a scalar subquery (first day of the month eleven
    months before the latest scrape's month). One aggregation per host finds
    single-listing hosts (min listing = max listing), their revenue and the
    neighbourhood of their latest scrape; partial aggregation absorbs a host
    that owns a large share of all rows.
    """
    start = facts.select(
        F.add_months(F.trunc(F.max("scraped_date"), "month"), -11).alias("start")
    ).scalar()
    recent = facts.where((F.col("scraped_date") >= start) & F.col("host_id").isNotNull())
    per_host = recent.groupBy("host_id").agg(
        F.min("listing_id").alias("listing_id"),
        F.max("listing_id").alias("_last_listing"),
        F.sum(M.row_revenue()).cast(M.MONEY).alias("estimated_revenue_12m"),
        F.max_by(_NB, "scraped_date").alias(_NB),
    )
    single = per_host.where(F.col("listing_id") == F.col("_last_listing")).drop("_last_listing")
    placed = area_rows(single, lookup)
    annual = broadcast_if_small(_annual_mortgage(g02))
    covers = _covers(F.col("estimated_revenue_12m"), F.col("annual_median_mortgage_repay"))
    return placed.join(annual, "lga_code").select(
        "host_id",
        "listing_id",
        _NB,
        "lga_code",
        "estimated_revenue_12m",
        "annual_median_mortgage_repay",
        F.when(covers, F.lit("Yes")).otherwise(F.lit("No")).alias("can_cover_mortgage"),
    )


def mortgage_cover_by_lga(cover_by_host: DataFrame) -> DataFrame:
    """Per area: single-listing hosts, how many cover the mortgage, and the share."""
    return cover_by_host.groupBy("lga_code").agg(
        F.count(F.lit(1)).alias("total_hosts"),
        F.count(F.when(F.col("can_cover_mortgage") == "Yes", F.lit(1))).alias("hosts_covering"),
    ).withColumn(
        "coverage_share",
        F.col("hosts_covering").cast("double") / F.col("total_hosts").cast("double") * 100.0,
    )


def top_mortgage_cover_lga_intended(cover_by_host: DataFrame) -> DataFrame:
    """The area with the greatest numeric share of covering single-listing hosts."""
    per_area = mortgage_cover_by_lga(cover_by_host)
    best = per_area.orderBy(F.col("coverage_share").desc(), F.col("lga_code").asc()).limit(1)
    return best.select(
        "lga_code",
        percent_text(F.col("hosts_covering"), F.col("total_hosts")).alias("coverage_percentage"),
    )
