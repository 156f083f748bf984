"""The weighted plans equal the literal pairings they replace, and results do
not depend on partitioning. Rows are made up (random listings, hosts and
neighbourhoods, including nulls and case variants)."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from builders import lga_codes, lga_suburbs, raw_listings
from staylens.functions import measures as M
from staylens.operators import dimensions as D
from staylens.operators.areas import area_lookup
from staylens.operators.facts import silver_facts
from staylens.operators.history import listing_snapshot
from staylens.plans import reports as R
from staylens.plans import revenue as RV


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        listing = rng.randint(1, 40)
        rows.append(
            {
                "listing_id": str(listing),
                "scrape_id": str(i),
                "scraped_date": f"2021-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}",
                "host_id": rng.choice([str(listing % 7), str(listing % 3), None]),
                "listing_neighbourhood": rng.choice(["Alpha", "ALPHA", "Beta", "Gamma ", "Nowhere", None]),
                "has_availability": rng.choice(["t", "f", None]),
                "availability_30": str(rng.randint(0, 30)),
                "price": rng.choice(["100", "55.5", "NaN"]),
            }
        )
    return rows


def _geography(spark):
    codes = D.silver_lga_codes(lga_codes(spark, [(100, "Area One"), (200, "Area Two")]))
    suburbs = D.silver_lga_suburbs(
        lga_suburbs(spark, [("Area One", "ALPHA"), ("area one", "Alpha"), ("Area Two", "BETA"), ("Area Two", "ALPHA")])
    )
    return codes, suburbs


def _measures(df, keys):
    return M.with_ratio(df.groupBy(*keys).agg(*M.measure_columns())).select(
        *keys, "estimated_revenue", "active_listings", "revenue_per_active_listing"
    )


def test_host_fanout_equals_the_literal_pairing(spark):
    for seed in range(3):
        facts = silver_facts(raw_listings(spark, _rows(seed)))
        history = listing_snapshot(facts)
        pairs = facts.drop("listing_neighbourhood").join(
            history.select("host_id", "listing_neighbourhood"), "host_id"
        )
        assert Counter(RV.neighbourhood_revenue_by_host(facts, history).collect()) == Counter(
            _measures(pairs, ["listing_neighbourhood"]).collect()
        )


def test_listing_and_host_pairing_equals_the_literal_joins(spark):
    codes, suburbs = _geography(spark)
    lookup = area_lookup(suburbs, codes)
    for seed in range(3):
        facts = silver_facts(raw_listings(spark, _rows(seed)))
        history = listing_snapshot(facts)
        f, h, s, c = facts.alias("f"), history.alias("h"), suburbs.alias("s"), codes.alias("c")
        literal = (
            f.join(h, (F.col("f.listing_id") == F.col("h.listing_id")) & (F.col("f.host_id") == F.col("h.host_id")))
            .join(s, F.lower(F.col("h.listing_neighbourhood")) == F.lower(F.col("s.suburb_name")))
            .join(c, F.lower(F.col("s.lga_name")) == F.lower(F.col("c.lga_name")))
            .select("c.lga_code", "f.has_availability", "f.availability_30", "f.price")
        )
        assert Counter(RV.lga_revenue(facts, history, lookup).collect()) == Counter(
            _measures(literal, ["lga_code"]).collect()
        )


def test_once_joined_listings_equal_the_literal_grouping(spark):
    codes, suburbs = _geography(spark)
    lookup = area_lookup(suburbs, codes)
    g02 = D.silver_census_g02(
        spark.createDataFrame(
            [("LGA100", 40, 5, 1, 1, 1, 1.0, 1, 2.0), ("LGA200", 40, 0, 1, 1, 1, 1.0, 1, 2.0)],
            "lga_code_2016 string, median_age_persons bigint, median_mortgage_repay_monthly bigint, "
            "median_tot_prsnl_inc_weekly bigint, median_rent_weekly bigint, median_tot_fam_inc_weekly bigint, "
            "average_num_psns_per_bedroom double, median_tot_hhd_inc_weekly bigint, average_household_size double",
        )
    )
    for seed in range(3):
        facts = silver_facts(raw_listings(spark, _rows(seed, 150)))
        history = listing_snapshot(facts)
        f, h, s, c = facts.alias("f"), history.alias("h"), suburbs.alias("s"), codes.alias("c")
        joined = (
            f.join(h, F.col("f.listing_id") == F.col("h.listing_id"))
            .join(s, F.lower(F.col("h.listing_neighbourhood")) == F.lower(F.col("s.suburb_name")))
            .join(c, F.lower(F.col("s.lga_name")) == F.lower(F.col("c.lga_name")))
        )
        groups = (
            joined.groupBy("f.host_id", "f.listing_id", "c.lga_code", "h.listing_neighbourhood")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("f.has_availability"),
                 (30 - F.col("f.availability_30")) * F.col("f.price"))).cast("decimal(38,2)").alias("rev"))
            .where("n = 1")
        )
        want = Counter(
            (r.host_id, r.listing_id, r.listing_neighbourhood, r.rev)
            for r in groups.join(g02, "lga_code").collect()
        )
        got = Counter(
            (r.host_id, r.listing_id, r.listing_neighbourhood, r.estimated_revenue_12m)
            for r in R.mortgage_cover_by_host(facts, history, lookup, g02).collect()
        )
        assert got == want


def test_results_do_not_depend_on_shuffle_partitions(spark):
    codes, suburbs = _geography(spark)
    lookup = area_lookup(suburbs, codes)
    raw = raw_listings(spark, _rows(5))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            facts = silver_facts(raw.repartition(int(partitions)))
            history = listing_snapshot(facts)
            results.append(
                (
                    Counter(facts.collect()),
                    Counter(RV.lga_revenue(facts, history, lookup).collect()),
                    Counter(R.best_listing_type(facts, history).collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
