"""The scheduled job: dimension loads, incremental listing load, refresh.
All files are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from staylens.plans.warehouse import Warehouse


def _counts(df) -> dict:
    return {r.table_name: r.row_count for r in df.collect()}


REPORTS = [
    "lga_revenue",
    "top_lga_demographics",
    "lga_revenue_vs_age",
    "best_listing_type",
    "host_concentration",
    "mortgage_cover_by_host",
    "top_mortgage_cover_lga",
    "mortgage_cover_by_host_intended",
    "listing_asof_snapshot",
    "current_listing_attributes",
    "host_portfolio",
]


def test_reports_over_the_stored_warehouse_equal_reports_from_raw_rows(spark, scratch_dir):
    from collections import Counter

    from conftest import data_dir
    from staylens import jobs
    from staylens.plans.warehouse import refresh_warehouse
    from staylens.sources.tables import Inputs

    tables = data_dir("sf0.001")
    inputs = Inputs(spark, tables)
    wh = Warehouse(spark, f"{scratch_dir}/warehouse")
    refresh_warehouse(
        wh, inputs.listing_scrapes, inputs.lga_codes, inputs.lga_suburbs,
        inputs.census_g01, inputs.census_g02,
    ).collect()
    stored = jobs.Typed.from_warehouse(wh)
    current = jobs.current_listing_attributes(spark, tables, typed=stored)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange hashpartitioning" not in plan
    for name in REPORTS:
        job = getattr(jobs, name)
        assert Counter(job(spark, tables, typed=stored).collect()) == Counter(job(spark, tables).collect()), name
