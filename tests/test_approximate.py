"""Approximate distinct counts stay within 5% of the exact counts for at least
95% of rows, never drop to 0 for a non-empty set, and leave the exact
measures untouched."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from staylens import jobs

KEYS = ["listing_neighbourhood", "month"]


def _share_within(df, estimate: str, exact: str) -> float:
    return df.select(
        F.avg((F.abs(F.col(estimate) - F.col(exact)) <= 0.05 * F.col(exact)).cast("double"))
    ).first()[0]


def test_approximate_mart_matches_the_exact_mart(spark):
    tables = data_dir("sf0.01")
    typed = jobs.Typed(spark, tables)
    exact = jobs.dm_listing_neighbourhood(spark, tables, typed=typed).alias("e")
    approx = jobs.dm_listing_neighbourhood_approx(spark, tables, typed=typed).alias("a")
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in KEYS], "full")
    assert joined.count() == exact.count() == approx.count()
    pairs = joined.select(
        F.col("a.distinct_listings").alias("al"),
        F.col("e.distinct_listings").alias("el"),
        F.col("a.distinct_hosts").alias("ah"),
        F.col("e.distinct_hosts").alias("eh"),
        (F.col("a.total_stays").eqNullSafe(F.col("e.total_stays"))
         & F.col("a.estimated_revenue").eqNullSafe(F.col("e.estimated_revenue"))
         & F.col("a.active_listings").eqNullSafe(F.col("e.active_listings"))).alias("same"),
    )
    assert _share_within(pairs, "al", "el") >= 0.95
    assert _share_within(pairs.where("eh > 0"), "ah", "eh") >= 0.95
    assert pairs.where("(el > 0 AND al < 1) OR (eh > 0 AND ah < 1) OR NOT same").count() == 0


def test_approximate_area_counts_keep_exact_rows(spark):
    tables = data_dir("sf0.01")
    typed = jobs.Typed(spark, tables)
    exact = jobs.lga_month_revenue(spark, tables, typed=typed).alias("e")
    approx = jobs.approx_listings_by_lga_month(spark, tables, typed=typed).alias("a")
    joined = approx.join(exact, ["lga_code", "month"], "full")
    assert joined.count() == exact.count() == approx.count()
    pairs = joined.select(F.col("a.distinct_listings").alias("al"), F.col("e.distinct_listings").alias("el"))
    assert _share_within(pairs, "al", "el") >= 0.95
    assert pairs.where("el > 0 AND al < 1").count() == 0


def test_area_sketches_roll_up_to_the_whole_history(spark):
    from staylens.plans.revenue import area_month_sketches, area_rows, estimate_sketches, roll_up_sketches

    typed = jobs.Typed(spark, data_dir("sf0.01"))
    sketches = area_month_sketches(typed.facts, typed.lookup)
    overall = estimate_sketches(roll_up_sketches(sketches, None), ["lga_code"]).alias("a")
    exact = (
        area_rows(typed.facts, typed.lookup)
        .groupBy("lga_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("listing_id").alias("el"))
        .alias("e")
    )
    joined = overall.join(exact, "lga_code")
    assert joined.count() == exact.count()
    pairs = joined.select(F.col("a.distinct_listings").alias("al"), "el", F.col("a.rows").alias("ar"), F.col("e.rows").alias("er"))
    assert _share_within(pairs, "al", "el") >= 0.95
    assert pairs.where("ar <> er").count() == 0
    quarters = roll_up_sketches(sketches, "quarter")
    assert quarters.select("quarter").distinct().count() <= 5
