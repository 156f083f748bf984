"""Nightly prices: which are out of line with the listing or with the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import measures as M
from staylens.operators.sizing import broadcast_if_small
from staylens.operators.spelling import plain_spelling
from staylens.plans.warehouse import materialize


def price_spikes(facts: DataFrame, factor: int = 5) -> DataFrame:
    """Scrapes priced above ``factor`` times the listing's median price, and their revenue.

    Listings with fewer than three prices, or a median of 0, have no usual price. A
    listing has few scrapes, so its median is exact.
    """
    listing = Window.partitionBy("listing_id")
    priced = facts.where("price is not null").select(
        "listing_id",
        "scraped_date",
        "price",
        F.round(F.median("price").over(listing), 3).cast("decimal(13,3)").alias("usual_price"),
        F.count(F.lit(1)).over(listing).alias("_prices"),
        M.row_revenue().cast(M.MONEY).alias("estimated_revenue"),
    )
    spike = (F.col("usual_price") > 0) & (F.col("price") > F.col("usual_price") * factor)
    return priced.where((F.col("_prices") >= 3) & spike).drop("_prices")


#: Traits that the market price is learned from, coarse ones first. Each step explains what
#: the steps before it left over.
PRICE_TRAITS = [
    ["room_type"],
    ["room_type", "accommodates"],
    ["neighbourhood"],
    ["property_type"],
    ["neighbourhood", "room_type", "accommodates"],
    ["host_is_superhost", "host_neighbourhood"],
]
#: A trait seen in so many rows counts by half.
HALF_WEIGHT_ROWS = 20.0


def suggested_listing_price(facts: DataFrame) -> DataFrame:
    """A market price for each scrape of the latest month, learned from all earlier months.

    The logarithm of the price is a sum of effects of the traits of the listing and its
    host. An effect is the median of what the effects before it leave unexplained, drawn
    towards 0 where few rows show it. Medians keep single absurd prices from moving the
    suggestions. A null or unseen trait has no effect of its own, so every scrape gets a
    price. Without earlier months there are no suggestions.
    """
    rows = facts.where("price > 0").select(
        "listing_id",
        "scraped_date",
        "price",
        plain_spelling("listing_neighbourhood").alias("neighbourhood"),
        *sorted({c for group in PRICE_TRAITS for c in group} - {"neighbourhood"}),
    )
    month = M.scrape_month()
    latest = rows.select(F.max(month)).first()[0]
    past = rows.where(month < F.lit(latest))
    price = F.ln(F.col("price").cast("double"))
    middle = past.agg(F.percentile_approx(price, 0.5, 10_000)).first()[0]
    effects: list[tuple[list[str], DataFrame]] = []

    def explained(table: DataFrame) -> DataFrame:
        table = table.withColumn("_log", F.lit(middle).cast("double"))
        for group, effect in effects:
            table = table.join(broadcast_if_small(effect), group, "left")
            table = table.withColumn("_log", F.col("_log") + F.coalesce("_effect", F.lit(0.0))).drop("_effect")
        return table

    for group in PRICE_TRAITS:
        left_over = F.percentile_approx(price - F.col("_log"), 0.5, 1000)
        weight = F.count(F.lit(1)) / (F.count(F.lit(1)) + HALF_WEIGHT_ROWS)
        effect = explained(past.dropna(subset=group)).groupBy(*group).agg((left_over * weight).alias("_effect"))
        effects.append((group, materialize(effect, "price-effects")))
    current = explained(rows.where(month == F.lit(latest))).where("_log is not null")
    return current.select("listing_id", "scraped_date", "price", F.exp("_log").alias("suggested_price"))
