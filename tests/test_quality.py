"""Hand-computed cases for the data-quality views (made-up rows)."""

from __future__ import annotations

import datetime as dt

from builders import raw_listings
from staylens.plans import quality as Q


def test_cell_errors_count_bad_nan_and_empty_cells(spark):
    raw = raw_listings(
        spark,
        [
            {"price": "NaN", "accommodates": "4.0", "scraped_date": "2021-02-30"},
            {"price": "12x", "accommodates": " ", "scraped_date": "unknown"},
            {"price": "abc", "accommodates": "4.5", "has_availability": "yes"},
        ],
    )
    rows = {r.column_name: r for r in Q.fact_cell_errors(raw).collect()}
    assert len(rows) == 14
    price = rows["price"]
    assert (price.bad_cells, price.nan_cells, price.null_cells, price.example) == (2, 1, 0, "12x")
    accommodates = rows["accommodates"]
    assert (accommodates.bad_cells, accommodates.null_cells, accommodates.example) == (1, 1, "4.5")
    scraped = rows["scraped_date"]
    assert (scraped.bad_cells, scraped.example) == (2, "2021-02-30")
    assert rows["has_availability"].bad_cells == 1
    assert rows["host_since"].bad_cells == 0 and rows["host_since"].example is None


def test_delivery_lag_counts_days_to_landing(spark):
    raw = raw_listings(
        spark,
        [
            {"scraped_date": "2021-01-10", "delivered_at": dt.datetime(2021, 1, 14, 23, 0)},
            {"scraped_date": "12/01/2021", "delivered_at": dt.datetime(2021, 1, 14, 23, 0)},
            {"scraped_date": "junk", "delivered_at": dt.datetime(2021, 1, 14, 23, 0)},
        ],
    )
    (row,) = Q.delivery_lag(raw).collect()
    assert (row.rows, row.dated_rows, row.min_scraped_date, row.max_scraped_date, row.lag_days) == (
        3,
        2,
        dt.date(2021, 1, 10),
        dt.date(2021, 1, 12),
        2,
    )


def test_area_dimension_checks(spark):
    from builders import census_g01, census_g02, lga_codes, lga_suburbs
    from staylens.operators import areas as A
    from staylens.operators import dimensions as D
    from staylens.operators.facts import silver_facts

    codes = D.silver_lga_codes(lga_codes(spark, [(100, " Area One "), (200, "Area Two")]))
    suburbs = D.silver_lga_suburbs(
        lga_suburbs(
            spark,
            [
                ("Area One", "SHARED"),
                ("AREA TWO", "Shared"),
                ("Area One", "SHARED"),
                ("Area Nine", "LOST"),
                ("Area One", None),
                ("Area Two", "ÉMU"),
            ],
        )
    )
    assert suburbs.count() == 4
    ambiguous = A.ambiguous_suburbs(suburbs).collect()
    assert [(r.suburb_key, r.lga_count, r.lga_names) for r in ambiguous] == [
        ("shared", 2, ["area one", "area two"])
    ]
    g01 = D.silver_census_g01(census_g01(spark, [100, 300]))
    g02 = D.silver_census_g02(census_g02(spark, [(100, 40, 1000), (200, 40, 1000)]))
    coverage = {(r.lga_code, r.in_codes, r.in_g01, r.in_g02) for r in D.census_code_coverage(codes, g01, g02).collect()}
    assert coverage == {(200, True, False, True), (300, False, True, False)}

    lookup = A.area_lookup(suburbs, codes)
    facts = silver_facts(
        raw_listings(
            spark,
            [
                {"listing_id": "1", "listing_neighbourhood": "Shared"},
                {"listing_id": "2", "listing_neighbourhood": "Lost"},
                {"listing_id": "3", "listing_neighbourhood": "Shared "},
                {"listing_id": "4", "listing_neighbourhood": None},
                {"listing_id": "5", "listing_neighbourhood": "émû"},
            ],
        )
    )
    unmapped = {(r.listing_neighbourhood, r.reason) for r in A.unmapped_neighbourhoods(facts, suburbs, lookup).collect()}
    assert unmapped == {("Lost", "no_area"), ("Shared ", "no_suburb"), (None, "missing"), ("émû", "no_suburb")}
    mapped = {(r.listing_neighbourhood, r.lga_code) for r in A.neighbourhood_lga_map(facts, lookup, codes).collect()}
    assert ("Shared", 100) in mapped and ("Shared", 200) in mapped and ("Lost", None) in mapped
