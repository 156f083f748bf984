"""Night caps, price index and concentration of revenue against cases worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from staylens.plans.activity import lga_revenue_concentration, night_cap_breaches
from staylens.plans.trends import lga_price_index

FACTS = (
    "listing_id long, scraped_date date, host_id long, listing_neighbourhood string, room_type string,"
    " has_availability boolean, availability_30 int, price decimal(12,2)"
)
HOME = "Entire home/apt"


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [("bondi", 1, 1), ("manly", 2, 1), ("border", 1, 1), ("border", 2, 2)]
    return spark.createDataFrame(rows, "suburb_key string, lga_code long, pairs long")


def _facts(spark, rows):
    """Rows (listing, date, host, neighbourhood, room type, active, availability, price)."""
    return spark.createDataFrame([(*r[:7], r[7] if r[7] is None else Decimal(r[7])) for r in rows], FACTS)


def test_night_cap_sums_twelve_calendar_months(spark):
    month = lambda k: date(2020 + k // 12, k % 12 + 1, 5)
    full = [(1, month(k), 7 + k, "Bondi", HOME, True, 10, 1) for k in range(14)]  # 20 nights each
    full += [(1, date(2020, 1, 4), 7, "Bondi", HOME, True, 0, 1)]  # an older scrape of the month
    gap = [(2, month(k), 9, "Bondi", HOME, True, 0, 1) for k in (0, 1, 2, 12, 13)]
    unstated = [(3, month(k), None, "Bondi", HOME, True, None if k else 0, 1) for k in range(3)]
    others = [(4, month(k), 9, "Bondi", "Private room", True, 0, 1) for k in range(12)]
    others += [(5, month(k), 9, "Bondi", HOME, None, 0, 1) for k in range(12)]
    found = night_cap_breaches(_facts(spark, full + gap + unstated + others), 100)
    assert list(map(tuple, found.collect())) == [(1, 18, date(2020, 6, 1), 240, date(2020, 12, 1))]
    by_30 = night_cap_breaches(_facts(spark, gap + unstated), 30).collect()
    assert sorted(map(tuple, by_30)) == [(2, 9, date(2020, 2, 1), 90, date(2020, 3, 1))]


def test_price_index_restarts_after_a_gap(spark, lookup):
    row = lambda listing, month, price, day=1: (listing, date(2020, month, day), 1, "Bondi", HOME, True, 0, price)
    rows = [row(1, 1, 100), row(1, 2, 50), row(1, 2, 200, 9), row(2, 1, 10), row(2, 2, 5)]
    rows += [row(3, 2, 9999), row(1, 3, 400), row(2, 3, 0), row(1, 5, 80), row(1, 6, 40)]
    found = {r.month.month: r for r in lga_price_index(_facts(spark, rows), lookup).collect()}
    assert {m: r.matched_listings for m, r in found.items()} == {1: 0, 2: 2, 3: 1, 5: 0, 6: 1}
    assert {m: r.price_change for m, r in found.items()} == pytest.approx({1: None, 2: 1, 3: 2, 5: None, 6: 0.5})
    assert {m: r.price_index for m, r in found.items()} == pytest.approx({1: 100, 2: 100, 3: 200, 5: 100, 6: 50})


def test_revenue_concentration_counts_an_area_once(spark, lookup):
    row = lambda host, place, price, active=True: (host or 0, date(2020, 1, 1), host, place, HOME, active, 29, price)
    rows = [row(h, "BONDI", 10) for h in range(1, 11)] + [row(11, "bondi", 100)]
    rows += [row(12, "border", 50), row(13, "manly", 0), row(14, "manly", 9, False), row(None, "manly", 9)]
    rows += [row(15, "nowhere", 9), row(16, "manly", None)]
    one, two = sorted(map(tuple, lga_revenue_concentration(_facts(spark, rows), lookup).collect()))
    assert one[:3] == (1, 12, 250) and one[3:] == pytest.approx((0.4, 0.6, 2))
    assert two[:3] == (2, 1, 50) and two[3:] == pytest.approx((1, 1, 1))


def test_no_facts_give_no_rows(spark, lookup):
    none = _facts(spark, [])
    assert night_cap_breaches(none).isEmpty()
    assert lga_price_index(none, lookup).isEmpty()
    assert lga_revenue_concentration(none, lookup).isEmpty()
