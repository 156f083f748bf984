"""Jobs on a warehouse that has no listings yet, and the older file layout. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import raw_listings
from staylens import jobs
from staylens.plans.warehouse import Warehouse


@pytest.fixture()
def empty_tables(spark, scratch_dir):
    raw_listings(spark, []).write.parquet(f"{scratch_dir}/tables/listing_scrapes.parquet")
    archived = "file_name string, delivered_at timestamp, committed_at timestamp, archived_at timestamp"
    spark.createDataFrame([], archived).write.parquet(f"{scratch_dir}/tables/archived_files.parquet")
    return f"{scratch_dir}/tables"


@pytest.mark.parametrize("name", ["silver_facts", "silver_facts_upsert", "snapshot_incremental_merge"])
def test_builds_accept_empty_tables(spark, empty_tables, name):
    result = getattr(jobs, name)(spark, empty_tables)
    assert result.count() == 0 and "listing_id" in result.columns


def test_merges_accept_a_state_without_rows(spark, empty_tables, scratch_dir):
    tables = f"{scratch_dir}/first"
    raw_listings(spark, [{"listing_id": "1"}, {"listing_id": "2"}]).write.parquet(f"{tables}/listing_scrapes.parquet")
    spark.read.parquet(f"{empty_tables}/archived_files.parquet").write.parquet(f"{tables}/archived_files.parquet")
    assert jobs.silver_facts_upsert(spark, tables).count() == 2
    assert jobs.snapshot_incremental_merge(spark, tables).count() == 2


def test_published_reports_appear_together(spark, scratch_dir, monkeypatch):
    from conftest import data_dir

    library = Warehouse(spark, f"{scratch_dir}/reports")
    counts = {r.report_name: r.row_count for r in jobs.publish_reports(spark, data_dir("sf0.001"), library=library).collect()}
    assert set(counts) == {report.__name__ for report in jobs.PUBLISHED_REPORTS}
    published = library.latest_run()

    def fails(*_, **__):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(jobs, "PUBLISHED_REPORTS", [*jobs.PUBLISHED_REPORTS[:1], fails])
    with pytest.raises(RuntimeError):
        jobs.publish_reports(spark, data_dir("sf0.001"), library=Warehouse(spark, library.root))
    assert library.latest_run() == published
    for name, rows in counts.items():
        assert library.read_derived(name).count() == rows
