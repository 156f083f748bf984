"""Reports, host tables and marts over four made-up scrapes, worked out by hand.

| listing | host | suburb (area) | month | stays | price | active |
| 1 | 10 | Alpha (1) | January | 10 | 100 | yes |
| 2 | 10 | Beta (2) | January | 20 | 1000 | yes |
| 3 | 20 | Alpha (1) | January | 5 | 50 | no |
| 4 | 30 | Beta (2) | February | 30 | 1000 | yes |

A year of the median mortgage is 960 in area 1 and 12,000 in area 2.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import census_g01, census_g02, lga_codes, lga_suburbs, raw_listings
from staylens.operators import dimensions as D
from staylens.operators.areas import area_lookup
from staylens.operators.facts import silver_facts
from staylens.operators.history import current_listing_attributes, listing_snapshot
from staylens.plans import reports as R
from staylens.plans import revenue as RV

JANUARY, FEBRUARY = dt.date(2021, 1, 1), dt.date(2021, 2, 1)


@pytest.fixture(scope="module")
def case(spark):
    columns = ("listing_id", "host_id", "listing_neighbourhood", "scraped_date", "availability_30", "price", "has_availability")
    rows = [
        ("1", "10", "Alpha", "2021-01-01", "20", "100", "t"),
        ("2", "10", "Beta", "2021-01-01", "10", "1000", "t"),
        ("3", "20", "Alpha", "2021-01-01", "25", "50", "f"),
        ("4", "30", "Beta", "2021-02-01", "0", "1000", "t"),
    ]
    facts = silver_facts(raw_listings(spark, [dict(zip(columns, r, strict=True)) for r in rows]))
    codes = D.silver_lga_codes(lga_codes(spark, [(1, "One"), (2, "Two")]))
    suburbs = D.silver_lga_suburbs(lga_suburbs(spark, [("One", "ALPHA"), ("Two", "BETA")]))
    g02 = D.silver_census_g02(census_g02(spark, [(1, 30, 80), (2, 40, 1000)]))
    return facts, listing_snapshot(facts), area_lookup(suburbs, codes), g02


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_hosts_in_one_area_and_in_several(case):
    facts, history, lookup, _ = case
    expected = {("same lga", 2, 2), ("multiple lgas", 1, 2)}
    assert rows_of(R.host_concentration(facts, history, lookup)) == expected
    spread = R.host_lga_spread(facts, lookup)
    assert rows_of(spread) == {(10, 2, 2, "multiple lgas"), (20, 1, 1, "same lga"), (30, 1, 1, "same lga")}
    assert rows_of(R.host_concentration_intended(spread)) == expected


def test_coverage_text_ranks_half_before_all(case):
    facts, history, lookup, g02 = case
    # Both groups of area 2 cover the mortgage, one of two in area 1; '50.00%' is the greater text.
    assert rows_of(R.top_mortgage_cover_lga(facts, history, lookup, g02)) == {(1, "50.00%")}


def test_lowest_areas_by_text_and_by_value(spark):
    ratios = [(1, Decimal("950")), (2, Decimal("1200")), (3, Decimal("80")), (4, Decimal("10000")), (5, None)]
    revenue = spark.createDataFrame(ratios, "lga_code bigint, revenue_per_active_listing decimal(38,2)")
    g01 = D.silver_census_g01(census_g01(spark, [1, 2, 3, 4, 5]))
    profile = D.census_profile(g01, D.silver_census_g02(census_g02(spark, [(c, 40, 1000) for c in range(1, 6)])))
    by_text = R.lga_demographics_by_text(revenue, profile, highest=False)
    assert {r.lga_code for r in by_text.collect()} == {2, 4, 3}  # '$1,' < '$10' < '$80' < '$95', null last
    by_value = R.lga_demographics_by_value(revenue, profile, highest=False)
    assert {r.lga_code for r in by_value.collect()} == {3, 1, 2}


def test_host_portfolios_and_area_revenue(case):
    facts, history, lookup, _ = case
    portfolio = RV.host_portfolio(facts, lookup)
    found = {
        (r.host_id, r.distinct_listings, r.distinct_lgas, r.active_listings, r.estimated_revenue)
        for r in portfolio.collect()
    }
    assert found == {(10, 2, 2, 2, Decimal(21000)), (20, 1, 1, 0, None), (30, 1, 1, 1, Decimal(30000))}
    assert [r.host_id for r in RV.top_hosts_by_revenue(portfolio).collect()][:2] == [30, 10]
    areas = {(r.lga_code, r.estimated_revenue, r.active_listings) for r in RV.lga_revenue_intended(facts, lookup).collect()}
    assert areas == {(1, Decimal(1000), 1), (2, Decimal(50000), 2)}
    current = {(r.listing_id, r.host_id, r.last_seen) for r in current_listing_attributes(history, facts).collect()}
    assert current == {(1, 10, JANUARY), (2, 10, JANUARY), (3, 20, JANUARY), (4, 30, FEBRUARY)}
