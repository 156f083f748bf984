"""Typed facts limited to some columns: the same rows win as with all columns."""

from __future__ import annotations

import pytest

from builders import raw_listings
from staylens.operators.facts import silver_facts

# Made-up scrapes; those of listing 1 tie until the host's name decides.
ROWS = [
    {"host_name": "Ann", "listing_neighbourhood": "Zeta", "price": "90", "number_of_reviews": "9"},
    {"host_name": "Bob", "listing_neighbourhood": "Alpha", "price": "10", "number_of_reviews": "1"},
    {"host_name": "Bob", "listing_neighbourhood": "Alpha", "price": "10", "number_of_reviews": "7"},
    {"listing_id": "2", "scrape_id": "5", "listing_neighbourhood": None, "price": None},
    {"listing_id": "2", "scrape_id": "4", "listing_neighbourhood": "Zeta", "price": "70"},
    {"listing_id": "3", "scraped_date": "no date"},
]


@pytest.mark.parametrize(
    "columns", [["host_id"], ["listing_neighbourhood"], ["price", "listing_neighbourhood"], ["source_file"], []]
)
def test_limited_facts_keep_the_same_rows(spark, columns):
    raw = raw_listings(spark, ROWS)
    limited = silver_facts(raw, columns)
    assert set(limited.columns) == {"listing_id", "scraped_date", *columns}
    whole = silver_facts(raw).select(limited.columns)
    assert sorted(limited.collect(), key=str) == sorted(whole.collect(), key=str)
    assert limited.count() == 2
