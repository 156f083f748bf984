"""Hosts: who starts, stays and stops listing each month, and which accounts belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import measures as M
from staylens.operators.areas import attach_areas
from staylens.operators.components import connected_components
from staylens.plans.warehouse import materialize


def host_churn_by_month(facts: DataFrame) -> DataFrame:
    """Per scrape month: hosts with a scrape, hosts first seen, and hosts last
    seen before the data's final month (departed).

    Hosts are reduced to their distinct (host, month) pairs and then to one
    first and last month each; partial aggregation absorbs a host that owns a
    large share of the rows. ``departed_hosts`` is null for the final month,
    where every host is trivially last seen.
    """
    host_months = (
        facts.where(F.col("host_id").isNotNull())
        .select("host_id", M.scrape_month().alias("month"))
        .distinct()
    )
    span = host_months.groupBy("host_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    active = host_months.groupBy("month").agg(F.count(F.lit(1)).alias("active_hosts"))
    new = span.groupBy(F.col("first_month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_hosts")
    )
    gone = span.groupBy(F.col("last_month").alias("month")).agg(
        F.count(F.lit(1)).alias("last_seen")
    )
    final_month = host_months.select(F.max("month")).scalar()
    return (
        active.join(new, "month", "left")
        .join(gone, "month", "left")
        .select(
            "month",
            "active_hosts",
            F.coalesce(F.col("new_hosts"), F.lit(0)).cast("bigint").alias("new_hosts"),
            F.when(
                F.col("month") < final_month, F.coalesce(F.col("last_seen"), F.lit(0))
            ).cast("bigint").alias("departed_hosts"),
        )
    )


def host_operator_groups(facts: DataFrame) -> DataFrame:
    """Group the hosts that have had a listing in common, directly or over other hosts.

    Each host of a listing is linked with the listing's smallest host id, which connects
    the same hosts as all pairs would. All hosts of a listing are then in one group, so a
    group's listings are counted once each, at that host. ``group_id`` is the smallest
    host id of the group; a host that shares no listing is a group of its own.
    """
    listing = Window.partitionBy("listing_id")  # few hosts each
    pairs = facts.where("host_id is not null").select("listing_id", "host_id").distinct()
    pairs = materialize(pairs.withColumn("first_host", F.min("host_id").over(listing)), "listing-hosts")
    groups = connected_components(pairs.select("host_id", "first_host"), materialize)
    owned = pairs.groupBy("host_id").agg(F.count(F.when(F.col("host_id") == F.col("first_host"), 1)).alias("listings"))
    hosts = owned.join(groups.withColumnRenamed("node", "host_id"), "host_id", "left").select(
        "host_id", F.coalesce("component", "host_id").alias("group_id"), "listings"
    )
    sizes = hosts.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_hosts"), F.sum("listings").alias("group_listings")
    )
    return hosts.drop("listings").join(sizes, "group_id").select(
        "host_id", "group_id", "group_hosts", "group_listings"
    )


def lga_revenue_concentration(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """How far each area's revenue is in the hands of a few hosts.

    Only hosts with revenue above 0 in the area count. Scrapes are summed per host and area
    first, so that ranking an area sorts one row per host.
    """
    earned = attach_areas(facts.where("host_id is not null"), lookup).groupBy("lga_code", "host_id")
    earned = earned.agg(M.estimated_revenue().alias("revenue")).where("revenue > 0")
    area = Window.partitionBy("lga_code")
    down = area.orderBy(F.desc("revenue"), "host_id").rowsBetween(Window.unboundedPreceding, 0)
    ranked = earned.select(
        "lga_code",
        "revenue",
        F.row_number().over(down).alias("place"),
        F.sum("revenue").over(down).alias("so_far"),
        F.count(F.lit(1)).over(area).alias("hosts"),
        F.sum("revenue").over(area).alias("total"),
    )
    total = F.sum("revenue").cast("double")
    in_top_tenth = (F.col("place") - 1) * 10 < F.col("hosts")
    return ranked.groupBy("lga_code").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("revenue").cast(M.MONEY).alias("estimated_revenue"),
        (F.max("revenue").cast("double") / total).alias("top_host_share"),
        (F.sum(F.when(in_top_tenth, F.col("revenue"))).cast("double") / total).alias("top_tenth_share"),
        F.min(F.when(F.col("so_far") * 2 >= F.col("total"), F.col("place"))).cast("bigint").alias("hosts_for_half"),
    )


def night_cap_breaches(facts: DataFrame, max_nights: int = 180) -> DataFrame:
    """Entire homes booked for more than ``max_nights`` nights within twelve calendar months.

    A month counts by the listing's latest active scrape in it; a scrape that doesn't state
    its nights adds none.
    """
    homes = facts.where((F.col("room_type") == "Entire home/apt") & M.is_active())
    latest = F.max_by(F.struct(M.stays().alias("nights"), "host_id"), "scraped_date")
    monthly = homes.groupBy("listing_id", M.scrape_month().alias("month")).agg(latest.alias("last"))
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("listing_id").orderBy(number).rangeBetween(-11, 0)
    nights = F.coalesce("last.nights", F.lit(0)).cast("bigint")
    totals = monthly.select("listing_id", "month", "last.host_id", F.sum(nights).over(year).alias("total"))
    peak = F.min(F.struct((-F.col("total")).alias("less"), "month", "host_id"))
    over = F.min(F.when(F.col("total") > max_nights, F.col("month")))
    found = totals.groupBy("listing_id").agg(peak.alias("peak"), over.alias("first_month_over"))
    return found.where("first_month_over is not null").select(
        "listing_id",
        "peak.host_id",
        "first_month_over",
        (-F.col("peak.less")).alias("peak_nights"),
        F.col("peak.month").alias("peak_month"),
    )
