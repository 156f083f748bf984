"""Revenue by area, neighbourhood, listing type, month and host.

Two attributions are offered:

- *Date-valid* (the default): each typed scrape counts once, under the
  neighbourhood, property type and room type it had on its own date. The
  listing history's version valid on a scrape's date carries exactly the
  scrape's own values, so these plans read the values straight from the typed
  facts and need no join with the history at all.
- *As the original reports join* (``lga_revenue``,
  ``neighbourhood_revenue_by_host``): a scrape is paired with every history
  row of its listing and host (or of its host alone) with no date test, and
  every pair counts. Materialising those pairs grows with the square of a
  listing's (or a host's) history. Instead both sides are aggregated to their
  join keys first and the partial sums are weighted by the number of
  matching rows (eager aggregation), which gives the same sums exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import measures as M
from staylens.operators.areas import attach_areas
from staylens.operators.sizing import broadcast_if_small

_RATIO = "revenue_per_active_listing"


def _measured(df: DataFrame, keys: list, extra=()) -> DataFrame:
    return M.with_ratio(df.groupBy(*keys).agg(*M.measure_columns(), *extra))


def area_rows(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Typed scrapes with the area codes of their own neighbourhood.

    A scrape resolving to several codes appears once per distinct code;
    unresolved scrapes are left out.
    """
    return attach_areas(facts, lookup).drop("pairs")


def neighbourhood_revenue(facts: DataFrame) -> DataFrame:
    """Revenue measures per listing neighbourhood as spelled, each scrape once."""
    return _measured(facts, ["listing_neighbourhood"]).select(
        "listing_neighbourhood", "estimated_revenue", "active_listings", _RATIO
    )


def neighbourhood_revenue_by_host(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Per history neighbourhood, crediting a host's revenue to every neighbourhood
    where the host has a listing version (scrape x history row of the same host).

    Facts are summed per host, history rows counted per (host, neighbourhood),
    and the host sums weighted by those counts. A host holding a large share of
    listings becomes one row per neighbourhood it touches instead of a
    quadratic pairing.
    """
    per_host = facts.where(F.col("host_id").isNotNull()).groupBy("host_id").agg(*M.revenue_parts())
    weights = (
        history.where(F.col("host_id").isNotNull())
        .groupBy("host_id", "listing_neighbourhood")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    joined = weights.join(per_host, "host_id")
    out = joined.groupBy("listing_neighbourhood").agg(*M.weighted_revenue_parts(F.col("_w")))
    return M.with_ratio(out).select(
        "listing_neighbourhood", "estimated_revenue", "active_listings", _RATIO
    )


def lga_revenue(facts: DataFrame, history: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue per area as the original report joins: scrape x every history row of
    the same listing and host x every map row x code row; every combination counts.

    Weighted form: per (listing, host) scrape sums, times the number of history
    rows of (listing, host, neighbourhood), times the lookup's ``pairs``.
    """
    keys = ["listing_id", "host_id"]
    per_listing = facts.where(F.col("host_id").isNotNull()).groupBy(*keys).agg(*M.revenue_parts())
    versions = (
        history.where(F.col("host_id").isNotNull())
        .groupBy(*keys, "listing_neighbourhood")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    weighted = attach_areas(versions, lookup).select(
        *keys, "lga_code", (F.col("_w") * F.col("pairs")).alias("_w")
    )
    joined = weighted.join(per_listing, keys)
    out = joined.groupBy("lga_code").agg(*M.weighted_revenue_parts(F.col("_w")))
    return M.with_ratio(out).select("lga_code", "estimated_revenue", "active_listings", _RATIO)


def lga_revenue_intended(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue per area, each scrape counted once in each area of its own neighbourhood."""
    return _measured(area_rows(facts, lookup), ["lga_code"]).select(
        "lga_code", "estimated_revenue", "active_listings", _RATIO
    )


def lga_revenue_rank(area_revenue: DataFrame, codes: DataFrame) -> DataFrame:
    """Areas ranked by revenue per active listing, highest first; ties share a rank.

    The input holds one row per area code, bounded by the code table, so the
    single ordered window over it is small. Null ratios get a null rank.
    """
    ranked = area_revenue.where(F.col(_RATIO).isNotNull()).withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.col(_RATIO).desc())).cast("int")
    )
    unranked = area_revenue.where(F.col(_RATIO).isNull()).withColumn(
        "revenue_rank", F.lit(None).cast("int")
    )
    names = broadcast_if_small(codes.select("lga_code", "lga_name").dropDuplicates(["lga_code"]))
    return (
        ranked.unionByName(unranked)
        .join(names, "lga_code", "left")
        .select("lga_code", "lga_name", _RATIO, "revenue_rank")
    )


def lga_revenue_demographics(
    area_revenue: DataFrame, codes: DataFrame, g01: DataFrame, g02: DataFrame
) -> DataFrame:
    """Area revenue beside population, median age, income, household size and mortgage."""
    names = codes.select("lga_code", "lga_name").dropDuplicates(["lga_code"])
    census = g01.select("lga_code", "tot_p_p").join(
        g02.select(
            "lga_code",
            "median_age_persons",
            "median_tot_hhd_inc_weekly",
            "average_household_size",
            (F.col("median_mortgage_repay_monthly").cast("bigint") * 12).alias(
                "annual_median_mortgage_repay"
            ),
        ),
        "lga_code",
    )
    return (
        area_revenue.join(broadcast_if_small(census), "lga_code")
        .join(broadcast_if_small(names), "lga_code", "left")
        .select(
            "lga_code",
            "lga_name",
            "estimated_revenue",
            "active_listings",
            _RATIO,
            "tot_p_p",
            "median_age_persons",
            "median_tot_hhd_inc_weekly",
            "average_household_size",
            "annual_median_mortgage_repay",
        )
    )


def lga_month_revenue(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly distinct listings, stays and revenue per area."""
    rows = area_rows(facts, lookup).withColumn("month", M.scrape_month())
    return _measured(
        rows, ["lga_code", "month"], [F.count_distinct("listing_id").alias("distinct_listings")]
    ).select(
        "lga_code",
        "month",
        "distinct_listings",
        "active_listings",
        "total_stays",
        "estimated_revenue",
        _RATIO,
    )


def area_month_sketches(facts: DataFrame, lookup: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per area and month: exact attributed rows and mergeable HyperLogLog
    sketches of the listings and hosts.

    The sketches are small and fixed in size, can be stored, and union into
    any coarser period (quarter, year, whole history) without rescanning the
    scrapes; ``lg_k=12`` gives about 1.6% relative standard error.
    """
    rows = area_rows(facts, lookup).withColumn("month", M.scrape_month())
    return rows.groupBy("lga_code", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("listing_id", lg_k).alias("listing_sketch"),
        F.hll_sketch_agg("host_id", lg_k).alias("host_sketch"),
    )


def estimate_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and estimated distinct listings and hosts from stored sketches."""
    return sketches.select(
        *keys,
        "rows",
        F.hll_sketch_estimate("listing_sketch").alias("distinct_listings"),
        F.hll_sketch_estimate("host_sketch").alias("distinct_hosts"),
    )


def roll_up_sketches(sketches: DataFrame, period: str | None = "quarter") -> DataFrame:
    """Union monthly area sketches into ``period`` ('quarter', 'year') per area,
    or into one row per area for the whole history when ``period`` is None."""
    keys = [F.col("lga_code")]
    if period is not None:
        keys.append(F.trunc("month", period).alias(period))
    return sketches.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.hll_union_agg("listing_sketch").alias("listing_sketch"),
        F.hll_union_agg("host_sketch").alias("host_sketch"),
    )


def approx_listings_by_lga_month(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimated distinct listings and hosts per area and month, with exact rows,
    from the mergeable sketches of :func:`area_month_sketches`."""
    return estimate_sketches(area_month_sketches(facts, lookup), ["lga_code", "month"])


def listing_month_revenue(facts: DataFrame) -> DataFrame:
    """Per listing and month: scrapes, latest host, stays and revenue."""
    rows = facts.withColumn("month", M.scrape_month())
    latest_host = F.max_by("host_id", "scraped_date").alias("host_id")
    return _measured(
        rows, ["listing_id", "month"], [F.count(F.lit(1)).alias("scrapes"), latest_host]
    ).select(
        "listing_id",
        "month",
        "scrapes",
        "host_id",
        "active_listings",
        "total_stays",
        "estimated_revenue",
        _RATIO,
    )


def lga_listing_type_revenue(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stays and revenue per area, property type and room type."""
    return _measured(area_rows(facts, lookup), ["lga_code", "property_type", "room_type"]).select(
        "lga_code",
        "property_type",
        "room_type",
        "active_listings",
        "total_stays",
        "estimated_revenue",
        _RATIO,
    )


def host_portfolio(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per host: listings, areas, first and last scrape, active rows and revenue.

    Areas are counted from distinct (host, neighbourhood) spellings, so the
    area join sees one row per spelling rather than one per scrape.
    """
    hosted = facts.where(F.col("host_id").isNotNull())
    totals = hosted.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("distinct_listings"),
        F.min("scraped_date").alias("first_seen"),
        F.max("scraped_date").alias("last_seen"),
        M.active_listings().cast("bigint").alias("active_listings"),
        M.estimated_revenue().alias("estimated_revenue"),
    )
    spellings = hosted.select("host_id", "listing_neighbourhood").distinct()
    areas = (
        attach_areas(spellings, lookup)
        .groupBy("host_id")
        .agg(F.count_distinct("lga_code").alias("distinct_lgas"))
    )
    return totals.join(areas, "host_id", "left").select(
        "host_id",
        "distinct_listings",
        F.coalesce(F.col("distinct_lgas"), F.lit(0)).alias("distinct_lgas"),
        "first_seen",
        "last_seen",
        "active_listings",
        "estimated_revenue",
    )


def top_hosts_by_revenue(portfolio: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the highest revenue, ties by host id.

    ``orderBy().limit()`` plans as a per-partition top-k and one small merge;
    the rank is then numbered over those ``k`` rows only.
    """
    top = (
        portfolio.where(F.col("estimated_revenue").isNotNull())
        .orderBy(F.col("estimated_revenue").desc(), F.col("host_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("estimated_revenue").desc(), F.col("host_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("revenue_rank"),
        "host_id",
        "distinct_listings",
        "active_listings",
        "estimated_revenue",
    )



def superhost_revenue_by_lga(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly revenue per area split by the host's superhost flag.

    Shows whether superhosts earn more per active listing than other hosts in
    the same area and month; an unknown flag is its own group.
    """
    rows = area_rows(facts, lookup).withColumn("month", M.scrape_month())
    return _measured(
        rows,
        ["lga_code", "month", "host_is_superhost"],
        [F.count_distinct("listing_id").alias("distinct_listings")],
    ).select(
        "lga_code",
        "month",
        "host_is_superhost",
        "distinct_listings",
        "active_listings",
        "total_stays",
        "estimated_revenue",
        _RATIO,
    )


def review_score_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per active listing by guest rating band and room type.

    The band is the rating's lower ten (a 96 falls in 90, a 100 in 100); scrapes
    without a rating form their own band (null). Relates guest ratings to
    bookings and earnings for each kind of room.
    """
    band = (F.floor(F.col("review_scores_rating") / 10) * 10).cast("int").alias("rating_band")
    return _measured(
        facts.withColumn("rating_band", band),
        ["room_type", "rating_band"],
        [F.count_distinct("listing_id").alias("distinct_listings")],
    ).select(
        "room_type",
        "rating_band",
        "distinct_listings",
        "active_listings",
        "total_stays",
        "estimated_revenue",
        _RATIO,
    )
