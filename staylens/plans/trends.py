"""How areas develop over the years, and what goes with their revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import measures as M
from staylens.operators.areas import attach_areas
from staylens.schemas import AGE_BAND_TOTALS, CENSUS_G02_COLUMNS

NIGHTS = "decimal(12,2)"


def lga_occupancy_trend(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Average booked nights per area and month beside those of the same month a year before.

    Nights are averaged over all scrapes that state them, active or not. Months a year
    apart are paired by an aggregation: each average also counts for the month a year on.
    """
    nights = M.stays().cast("bigint")
    located = attach_areas(facts, lookup)
    monthly = located.groupBy("lga_code", M.scrape_month().alias("month")).agg(
        F.sum(nights).alias("total"), F.count(nights).alias("counted")
    )
    average = M.per_active_listing(F.col("total").cast(M.MONEY), F.col("counted")).cast(NIGHTS)
    monthly = monthly.select("lga_code", "month", average.alias("nights"))
    nothing = F.lit(None).cast(NIGHTS)
    own = monthly.select("lga_code", "month", "nights", nothing.alias("earlier"), F.lit(True).alias("seen"))
    later = monthly.select(
        "lga_code",
        F.add_months("month", 12).alias("month"),
        nothing.alias("nights"),
        F.col("nights").alias("earlier"),
        F.lit(False).alias("seen"),
    )
    paired = own.unionByName(later).groupBy("lga_code", "month").agg(
        F.max("nights").alias("average_booked_nights"),
        F.max("earlier").alias("average_year_earlier"),
        F.max("seen").alias("seen"),
    )
    change = (F.col("average_booked_nights") - F.col("average_year_earlier")).cast("decimal(13,2)")
    return paired.where("seen").drop("seen").withColumn("change", change)


def lga_price_index(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly price index per area that compares every listing only with itself.

    The change of a month is the geometric mean over the listings priced in it and in the
    month before. The index starts at 100, and again after a month without such listings.
    """
    number = F.year("month") * 12 + F.month("month")
    priced = attach_areas(facts.where("price > 0"), lookup).groupBy(
        "lga_code", "listing_id", M.scrape_month().alias("month")
    )
    priced = priced.agg(F.ln(F.max_by("price", "scraped_date").cast("double")).alias("log_price"))
    before = Window.partitionBy("lga_code", "listing_id").orderBy(number).rangeBetween(-1, -1)
    change = F.col("log_price") - F.max("log_price").over(before)
    monthly = priced.select("lga_code", "month", change.alias("change")).groupBy("lga_code", "month").agg(
        F.count("change").alias("matched_listings"), F.avg("change").alias("change")
    )
    so_far = Window.partitionBy("lga_code").orderBy("month")
    series = F.count_if(F.col("change").isNull()).over(so_far)
    within = Window.partitionBy("lga_code", "series").orderBy("month")
    return monthly.withColumn("series", series).select(
        "lga_code",
        "month",
        "matched_listings",
        F.exp("change").alias("price_change"),
        (F.exp(F.coalesce(F.sum("change").over(within), F.lit(0.0))) * 100).alias("price_index"),
    )


def _correlation(a: str, b: str) -> Column:
    """Linear correlation; null unless both sides have two different values."""
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(varied, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))


def lga_revenue_correlations(revenue: DataFrame, g01: DataFrame, g02: DataFrame) -> DataFrame:
    """How 20 census measures go with revenue per active listing over the areas.

    Age bands are shares of the area's persons. ``spearman`` correlates ranks, in which
    equal values share the mean of their places. There is one row per area and measure,
    however many listings there are.
    """
    persons = F.nullif(F.col("tot_p_p").cast("double"), F.lit(0.0))
    measures = {name: F.col(name).cast("double") for name in [*CENSUS_G02_COLUMNS[1:], "tot_p_p"]}
    measures |= {name: F.col(name) / persons for name in AGE_BAND_TOTALS.values()}
    pairs = F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()
    ])
    earning = revenue.where("revenue_per_active_listing is not null").select(
        "lga_code", F.col("revenue_per_active_listing").cast("double").alias("revenue")
    )
    areas = earning.join(g01, "lga_code").join(g02, "lga_code")
    rows = areas.select("revenue", F.inline(pairs))
    names = F.explode(F.array(*map(F.lit, measures))).alias("measure")
    every = revenue.sparkSession.range(1).select(names)  # a measure without areas has a row too
    rows = rows.unionByName(every, allowMissingColumns=True)
    known = F.col("value").isNotNull()

    def mean_rank(name: str) -> Column:
        over = Window.partitionBy("measure", known)
        ties = F.count(F.lit(1)).over(Window.partitionBy("measure", known, name))
        return F.rank().over(over.orderBy(name)) + (ties - 1) / 2

    ranked = rows.select(
        "measure",
        "value",
        F.when(known, F.col("revenue")).alias("revenue"),
        F.when(known, mean_rank("value")).alias("value_rank"),
        F.when(known, mean_rank("revenue")).alias("revenue_rank"),
    )
    return ranked.groupBy("measure").agg(
        F.count("value").alias("areas"),
        _correlation("value", "revenue").alias("pearson"),
        _correlation("value_rank", "revenue_rank").alias("spearman"),
    )
