"""Hand-computed cases for how each report attributes, ranks and formats.

Each case is small enough to work out by hand. The plain report names keep
the original SQL's behaviour (pairings without a date test, text ordering,
nulls first); the ``*_intended`` readings count each scrape once and rank
numerically.
"""

from __future__ import annotations

from decimal import Decimal

from builders import census_g01, census_g02, lga_codes, lga_suburbs, raw_listings
from staylens.operators import dimensions as D
from staylens.operators.areas import area_lookup
from staylens.operators.facts import silver_facts
from staylens.operators.history import listing_snapshot
from staylens.plans import reports as R
from staylens.plans import revenue as RV


def _typed(spark, rows):
    facts = silver_facts(raw_listings(spark, rows))
    return facts, listing_snapshot(facts)


def _areas(spark, codes, suburbs):
    c = D.silver_lga_codes(lga_codes(spark, codes))
    s = D.silver_lga_suburbs(lga_suburbs(spark, suburbs))
    return c, s, area_lookup(s, c)


def test_top_areas_rank_money_text_not_value(spark):
    # Ratios 950, 1,200, 80 and 10,000: as text '$950.00' > '$80.00' > '$10,000.00' > '$1,200.00'.
    revenue = spark.createDataFrame(
        [(1, Decimal("950")), (2, Decimal("1200")), (3, Decimal("80")), (4, Decimal("10000"))],
        "lga_code bigint, revenue_per_active_listing decimal(38,2)",
    )
    g01 = D.silver_census_g01(census_g01(spark, [1, 2, 3, 4]))
    g02 = D.silver_census_g02(census_g02(spark, [(c, 40, 1000) for c in (1, 2, 3, 4)]))
    profile = D.census_profile(g01, g02)
    by_text = R.lga_demographics_by_text(revenue, profile, highest=True)
    assert sorted(r.revenue_per_active_listing for r in by_text.collect()) == [
        "$10,000.00",
        "$80.00",
        "$950.00",
    ]
    by_value = R.lga_demographics_by_value(revenue, profile, highest=True)
    assert sorted(r.lga_code for r in by_value.collect()) == [1, 2, 4]


def test_area_without_active_rows_ranks_first_as_written(spark):
    revenue = spark.createDataFrame(
        [(1, None), (2, Decimal("500")), (3, Decimal("900")), (4, Decimal("700"))],
        "lga_code bigint, revenue_per_active_listing decimal(38,2)",
    )
    g01 = D.silver_census_g01(census_g01(spark, [1, 2, 3, 4]))
    g02 = D.silver_census_g02(census_g02(spark, [(c, 40, 1000) for c in (1, 2, 3, 4)]))
    profile = D.census_profile(g01, g02)
    written = {r.lga_code: r.revenue_per_active_listing for r in R.lga_demographics_by_text(revenue, profile).collect()}
    assert written == {1: None, 3: "$900.00", 4: "$700.00"}
    intended = {r.lga_code for r in R.lga_demographics_by_value(revenue, profile).collect()}
    assert intended == {2, 3, 4}


def test_host_revenue_is_credited_to_every_neighbourhood_of_the_host(spark):
    # One host: a row worth 1,000 in Alpha and one worth 3,000 in Beta.
    facts, history = _typed(
        spark,
        [
            {"listing_id": "1", "host_id": "7", "listing_neighbourhood": "Alpha", "availability_30": "20", "price": "100"},
            {"listing_id": "2", "host_id": "7", "listing_neighbourhood": "Beta", "availability_30": "20", "price": "300"},
        ],
    )
    by_host = {r.listing_neighbourhood: r.revenue_per_active_listing for r in RV.neighbourhood_revenue_by_host(facts, history).collect()}
    assert by_host == {"Alpha": Decimal("2000.00"), "Beta": Decimal("2000.00")}
    own = {r.listing_neighbourhood: r.revenue_per_active_listing for r in RV.neighbourhood_revenue(facts).collect()}
    assert own == {"Alpha": Decimal("1000.00"), "Beta": Decimal("3000.00")}


def test_listing_type_stays_count_once_per_history_row(spark):
    # One listing, two scrapes of 10 stays; the room type changes in between.
    facts, history = _typed(
        spark,
        [
            {"scraped_date": "2021-01-01", "scrape_id": "1", "room_type": "Private room"},
            {"scraped_date": "2021-02-01", "scrape_id": "2", "room_type": "Entire home/apt"},
        ],
    )
    written = {(r.room_type, r.total_stays) for r in R.best_listing_type(facts, history).collect()}
    assert written == {("Private room", 20), ("Entire home/apt", 20)}
    intended = {(r.room_type, r.total_stays) for r in R.best_listing_type_intended(facts).collect()}
    assert intended == {("Private room", 10), ("Entire home/apt", 10)}


def test_tied_listing_types_are_all_kept(spark):
    facts, history = _typed(
        spark,
        [
            {"listing_id": "1", "property_type": "Entire house"},
            {"listing_id": "2", "property_type": "Entire loft"},
        ],
    )
    got = {r.property_type for r in R.best_listing_type(facts, history).collect()}
    assert got == {"Entire house", "Entire loft"}


def test_single_listing_hosts_as_written_and_as_intended(spark):
    # Host 1: two listings seen once each. Host 2: one listing seen twice.
    facts, history = _typed(
        spark,
        [
            {"listing_id": "11", "host_id": "1"},
            {"listing_id": "12", "host_id": "1"},
            {"listing_id": "21", "host_id": "2", "scraped_date": "2021-01-01", "scrape_id": "1"},
            {"listing_id": "21", "host_id": "2", "scraped_date": "2021-02-01", "scrape_id": "2"},
        ],
    )
    codes, suburbs, lookup = _areas(spark, [(100, "Area One")], [("Area One", "ALPHA")])
    g02 = D.silver_census_g02(census_g02(spark, [(100, 40, 10)]))
    written = {r.listing_id for r in R.mortgage_cover_by_host(facts, history, lookup, g02).collect()}
    assert written == {11, 12}
    intended = {r.listing_id for r in R.mortgage_cover_by_host_intended(facts, lookup, g02).collect()}
    assert intended == {21}


def test_zero_mortgage_is_covered_by_zero_revenue_but_not_by_none(spark):
    facts, history = _typed(
        spark,
        [
            {"listing_id": "1", "host_id": "1", "availability_30": "30"},
            {"listing_id": "2", "host_id": "2", "has_availability": "f"},
        ],
    )
    codes, suburbs, lookup = _areas(spark, [(100, "Area One")], [("Area One", "ALPHA")])
    g02 = D.silver_census_g02(census_g02(spark, [(100, 40, 0)]))
    got = {r.listing_id: r.can_cover_mortgage for r in R.mortgage_cover_by_host(facts, history, lookup, g02).collect()}
    assert got == {1: "Yes", 2: "No"}


def test_one_area_name_join_is_case_sensitive(spark):
    # The map spells the area 'ALPHA AREA'; the code table 'Alpha Area'.
    facts, history = _typed(spark, [{"listing_neighbourhood": "Alpha"}])
    codes, suburbs, lookup = _areas(spark, [(100, "Alpha Area")], [("ALPHA AREA", "ALPHA")])
    g02 = D.silver_census_g02(census_g02(spark, [(100, 40, 1000)]))
    assert [r.lga_code for r in RV.lga_revenue(facts, history, lookup).collect()] == [100]
    assert R.lga_revenue_vs_age(facts, history, suburbs, codes, g02).count() == 0
    assert R.lga_revenue_vs_age_intended(RV.lga_revenue_intended(facts, lookup), codes, g02).count() == 1


def test_unmapped_rows_drop_and_shared_suburbs_count_in_both_areas(spark):
    facts, history = _typed(
        spark,
        [
            {"listing_id": "1", "listing_neighbourhood": "Shared"},
            {"listing_id": "2", "listing_neighbourhood": "Nowhere"},
            {"listing_id": "3", "listing_neighbourhood": "Alpha "},
        ],
    )
    codes, suburbs, lookup = _areas(
        spark,
        [(100, "Area One"), (200, "Area Two")],
        [("Area One", "SHARED"), ("Area Two", "SHARED"), ("Area One", "ALPHA")],
    )
    got = {r.lga_code: r.active_listings for r in RV.lga_revenue_intended(facts, lookup).collect()}
    assert got == {100: 1, 200: 1}


def test_null_price_counts_as_active_but_adds_no_revenue(spark):
    facts, _ = _typed(
        spark,
        [
            {"listing_id": "1", "availability_30": "20", "price": "100"},
            {"listing_id": "2", "price": "NaN"},
        ],
    )
    row = RV.neighbourhood_revenue(facts).collect()[0]
    assert (row.estimated_revenue, row.active_listings, row.revenue_per_active_listing) == (
        Decimal("1000.00"),
        2,
        Decimal("500.00"),
    )


def test_coverage_share_ranks_numerically_when_intended(spark):
    # Area 1: 1 of 11 hosts covering; area 2: 1 of 1.
    rows = [(h, 1, "Yes" if h == 0 else "No") for h in range(11)] + [(100, 2, "Yes")]
    cover = spark.createDataFrame(rows, "host_id long, lga_code long, can_cover_mortgage string")
    best = R.top_mortgage_cover_lga_intended(cover).collect()
    assert [(r.lga_code, r.coverage_percentage) for r in best] == [(2, "100.00%")]
    shares = {r.lga_code: r.coverage_share for r in R.mortgage_cover_by_lga(cover).collect()}
    assert abs(shares[1] - 100 / 11) < 1e-9 and shares[2] == 100.0
