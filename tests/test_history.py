"""Properties of the listing history, the as-of attachment and incremental merges."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import raw_listings
from conftest import data_dir
from staylens.operators import facts as FX
from staylens.operators import history as H
from staylens.sources.tables import Inputs


def _rows(seed: int, listings: int = 6, months: int = 10):
    """Random scrapes with changing attributes (made up), including a value that
    returns after a change, nulls, and same-day rescrapes."""
    rng = random.Random(seed)
    rows = []
    for listing in range(1, listings + 1):
        for month in range(1, months + 1):
            if rng.random() < 0.2:
                continue
            date = f"2020-{month:02d}-1{listing % 9}"
            for rescrape in range(rng.choice([1, 1, 1, 2])):
                rows.append(
                    {
                        "listing_id": str(listing),
                        "scrape_id": f"2020{month:02d}{rescrape}",
                        "scraped_date": date,
                        "host_id": rng.choice(["1", "2", None]),
                        "listing_neighbourhood": rng.choice(["Alpha", "ALPHA", "Beta", None]),
                        "room_type": rng.choice(["Private room", "Entire home/apt"]),
                        "availability_30": str(rng.randint(0, 30)),
                        "source_file": f"listings_2020_{month:02d}.csv",
                    }
                )
    return rows


def test_versions_tile_each_listing_history(spark):
    for seed in range(3):
        facts = FX.silver_facts(raw_listings(spark, _rows(seed)))
        versions = H.listing_snapshot(facts).collect()
        by_listing = {}
        for v in versions:
            by_listing.setdefault(v.listing_id, []).append(v)
        for rows in by_listing.values():
            rows.sort(key=lambda v: v.valid_from)
            for earlier, later in zip(rows, rows[1:]):
                assert earlier.valid_to == later.valid_from
                assert (earlier.host_id, earlier.listing_neighbourhood, earlier.room_type) != (
                    later.host_id,
                    later.listing_neighbourhood,
                    later.room_type,
                ) or earlier.property_type != later.property_type
            assert rows[-1].valid_to is None


def test_asof_attaches_exactly_the_rows_own_values(spark):
    facts = FX.silver_facts(raw_listings(spark, _rows(7)))
    attached = H.attach_valid_version(facts, H.listing_snapshot(facts)).alias("a")
    own = facts.alias("f")
    joined = attached.join(own, ["listing_id", "scraped_date"])
    assert attached.count() == facts.count()
    mismatched = joined.where(
        ~F.col("a.host_id").eqNullSafe(F.col("f.host_id"))
        | ~F.col("a.listing_neighbourhood").eqNullSafe(F.col("f.listing_neighbourhood"))
        | ~F.col("a.room_type").eqNullSafe(F.col("f.room_type"))
        | F.col("a.valid_from").isNull()
    )
    assert mismatched.count() == 0


def _stop_halfway(spark, table, staging, run, partition):
    """Stands for a run that ends when each partition has lost some of its rows."""
    staged = spark.read.parquet(f"{staging}/{run}").dropDuplicates([partition])
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition
    ).parquet(table)
    raise RuntimeError("stopped")


def test_quarantine_and_typed_rows_account_for_every_raw_row(spark):
    raw = Inputs(spark, data_dir("sf0.001")).listing_scrapes
    assert FX.silver_facts(raw).count() + FX.fact_quarantine(raw).count() == raw.count()


def test_attributes_as_of_pick_one_version_per_listing(spark):
    facts = FX.silver_facts(raw_listings(spark, _rows(5)))
    view = H.attributes_as_of(H.listing_snapshot(facts), "2020-06-15")
    assert view.count() == view.select("listing_id").distinct().count()


def test_a_huge_group_of_copies_keeps_one_row(spark):
    # One row delivered 3,000 times over, beside an ordinary rescrape.
    copies = [{"listing_id": "9", "scrape_id": "5"}] * 3000
    others = [{"listing_id": "9", "scrape_id": "4"}, {"listing_id": "8", "scrape_id": "4"}]
    raw = raw_listings(spark, copies + others).repartition(16)
    kept = FX.silver_facts(raw)
    assert sorted((r.listing_id, r.scrape_id) for r in kept.collect()) == [(8, 4), (9, 5)]
    reasons = Counter(r.reason for r in FX.fact_quarantine(raw).collect())
    assert reasons == {"duplicate": 2999, "superseded": 1}


def test_quarantine_lists_the_spelling_that_the_typed_table_leaves_out(spark):
    # Made-up rows of one delivery that tie except for the price and how the date is spelled.
    rows = [
        {"scraped_date": "2021-01-01", "price": "90"},
        {"scraped_date": "1/01/2021", "price": "100"},
        {"scraped_date": "1/01/2021", "price": "80"},
    ]
    left_out = FX.fact_quarantine(raw_listings(spark, rows)).collect()
    assert sorted(r.scraped_date_text for r in left_out) == ["1/01/2021", "2021-01-01"]
    assert {r.reason for r in left_out} == {"duplicate"}
