"""Physical-plan checks: no Python UDFs, no Cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from staylens import jobs

REPORTS = [
    "lga_revenue",
    "top_lga_demographics",
    "lga_revenue_vs_age",
    "best_listing_type",
    "host_concentration",
    "mortgage_cover_by_host",
    "top_mortgage_cover_lga",
    "mortgage_cover_by_host_intended",
    "neighbourhood_revenue_by_host",
    "listing_asof_snapshot",
    "host_portfolio",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_plan_without_udfs_or_cartesian_products(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_reports_on_stored_typed_facts_read_only_needed_columns(spark, scratch_dir):
    from staylens.operators.facts import silver_facts
    from staylens.plans.revenue import neighbourhood_revenue
    from staylens.sources.tables import Inputs

    stored = f"{scratch_dir}/silver_facts"
    silver_facts(Inputs(spark, data_dir("sf0.001")).listing_scrapes).write.parquet(stored)
    plan = _plan(neighbourhood_revenue(spark.read.parquet(stored)))
    read = plan[plan.index("ReadSchema") :].split("\n")[0]
    for unused in ("host_name", "review_scores_rating", "scrape_id", "source_file"):
        assert unused not in read


def test_typed_facts_shuffle_once_after_collapsing_copies(spark):
    from staylens.operators.facts import silver_facts
    from staylens.sources.tables import Inputs

    plan = _plan(silver_facts(Inputs(spark, data_dir("sf0.001")).listing_scrapes))
    assert plan.count("Exchange hashpartitioning(listing_id") == plan.count("Exchange ") == 1
    # Copies collapse right after the shuffle; below it, no task sorts or holds its whole split.
    above, below = plan.split("Exchange ")
    assert "partial_max" in above
    assert "Sort" not in below and "Aggregate" not in below


def test_copies_collapse_map_side_before_the_ranking_shuffle(spark):
    from staylens.operators.facts import fact_quarantine
    from staylens.sources.tables import Inputs

    plan = _plan(fact_quarantine(Inputs(spark, data_dir("sf0.001")).listing_scrapes))
    window_at = plan.index("Window")
    # A partial and a final aggregate that collapse copies sit below the window.
    assert plan[window_at:].count("HashAggregate(keys=[listing_id") >= 2


def test_duplicates_compare_only_rows_whose_hash_recurs(spark):
    plan = _plan(jobs.duplicate_fact_rows(spark, data_dir("sf0.001")))
    whole_rows = plan.index("HashAggregate(keys=[listing_id")
    assert "LeftSemi" in plan[whole_rows:]


def test_quarantine_deals_rows_out_before_any_task_counts_them(spark):
    from staylens.operators.facts import fact_quarantine
    from staylens.sources.tables import Inputs

    plan = _plan(fact_quarantine(Inputs(spark, data_dir("sf0.001")).listing_scrapes))
    above, below = re.split(r"Exchange hashpartitioning\(listing_id#\d+L, \d+\)", plan)
    assert "HashAggregate(keys=[listing_id" in above and "HashAggregate(keys=[listing_id" not in below


# Reports, each with the first listing column that its typed facts can do without.
UNREAD = {
    "lga_revenue": "number_of_reviews",
    "listing_snapshot": "accommodates",
    "approx_listings_by_lga_month": "property_type",
    "best_listing_type_all_neighbourhoods": "number_of_reviews",
    "best_listing_type_intended": "number_of_reviews",
    "bottom_lga_demographics_intended": "number_of_reviews",
    "host_churn_by_month": "host_name",
    "host_concentration_intended": "property_type",
    "host_lga_spread": "property_type",
    "host_operator_groups": "host_name",
    "host_portfolio": "number_of_reviews",
    "lga_listing_type_revenue": "number_of_reviews",
    "lga_month_revenue": "number_of_reviews",
    "lga_revenue_concentration": "number_of_reviews",
    "lga_revenue_correlations": "number_of_reviews",
    "lga_revenue_demographics": "number_of_reviews",
}


@pytest.mark.parametrize("name, unread", UNREAD.items())
def test_reports_shuffle_only_the_listing_columns_they_need(spark, monkeypatch, name, unread):
    stored = {}
    monkeypatch.setattr(jobs.W, "materialize", lambda df, table: stored.setdefault(table, df))
    getattr(jobs, name)(spark, data_dir("sf0.001"))
    scan = _plan(stored["silver_facts"]).split("FileScan parquet ")[1].split("]")[0]
    assert "host_id#" in scan and f"{unread}#" not in scan


def test_published_reports_total_listings_without_a_shuffle(spark, monkeypatch):
    plans = []

    def listings(spark, tables_dir, typed):
        for table in (typed.facts, typed.history):
            plans.append(_plan(table.groupBy("listing_id").count()))
        return typed.facts

    monkeypatch.setattr(jobs, "PUBLISHED_REPORTS", [listings])
    jobs.publish_reports(spark, data_dir("sf0.001"))
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
