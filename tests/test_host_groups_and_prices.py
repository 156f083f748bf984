"""Hand-made cases for host groups, spelling suggestions, prices and trends. All values are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from builders import census_g01, census_g02, lga_codes, lga_suburbs, raw_listings
from staylens.operators import dimensions as D
from staylens.operators.areas import area_lookup, unmapped_neighbourhoods
from staylens.operators.components import connected_components
from staylens.operators.facts import silver_facts
from staylens.operators.spelling import closest_names
from staylens.plans.activity import host_operator_groups
from staylens.plans.pricing import price_spikes, suggested_listing_price
from staylens.plans.quality import neighbourhood_spelling_suggestions
from staylens.plans.trends import lga_occupancy_trend, lga_revenue_correlations
from staylens.plans.warehouse import materialize


def facts(spark, rows):
    return silver_facts(raw_listings(spark, rows))


def test_components_equal_a_walk_through_the_graph(spark):
    chosen = random.Random(3)
    links = [(k, k + 1) for k in range(100, 160)]  # a chain
    links += [(5, k) for k in range(200, 260)]  # a star
    links += [(chosen.randrange(300, 400), chosen.randrange(300, 400)) for _ in range(60)] + [(7, 7), (None, 8)]
    neighbours = defaultdict(set)
    for a, b in links:
        if a is not None:
            neighbours[a].add(b)
            neighbours[b].add(a)
    expected = {}
    for start in neighbours:
        reached, edge = {start}, [start]
        while edge:
            edge = [y for x in edge for y in neighbours[x] - reached]
            reached |= set(edge)
        if min(reached) != start:
            expected[start] = min(reached)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), materialize)
    assert {r.node: r.component for r in found.collect()} == expected


def test_hosts_are_grouped_over_listings_they_passed_on(spark):
    owners = [(1, 10), (1, 20), (2, 20), (2, 30), (3, 30), (4, 40), (5, 40), (6, None)]
    rows = [
        {"listing_id": str(listing), "host_id": host and str(host), "scraped_date": f"2021-01-{k + 1:02}"}
        for k, (listing, host) in enumerate(owners)
    ]
    found = {tuple(r) for r in host_operator_groups(facts(spark, rows)).collect()}
    assert found == {(10, 10, 3, 3), (20, 10, 3, 3), (30, 10, 3, 3), (40, 40, 1, 2)}
    assert host_operator_groups(facts(spark, rows).limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for k, x in enumerate(a, 1):
        row, before = [k], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_equal_comparing_every_pair(spark):
    chosen = random.Random(4)
    word = lambda: "".join(chosen.choices("abé\U0001f600 ", k=chosen.randrange(7)))
    names, known = {word() for _ in range(80)}, {word() for _ in range(60)}
    for most in (0, 1, 2, 3):
        expected = set()
        for name in names:
            least = min(distance(name, k) for k in known)
            expected |= {(name, k, least) for k in known if distance(name, k) == least <= most}
        found = closest_names(
            spark.createDataFrame([(x,) for x in names], "name string"),
            spark.createDataFrame([(x,) for x in known], "known string"),
            most,
        )
        assert {tuple(r) for r in found.collect()} == expected


def test_suggestions_for_misspelt_neighbourhoods(spark):
    spellings = ["Alhpa", "alpha", "  BETA  Bay", "Nowhere", "Gamm", None]
    table = facts(spark, [{"listing_id": str(k), "listing_neighbourhood": x} for k, x in enumerate(spellings)])
    codes = D.silver_lga_codes(lga_codes(spark, [(1, "One")]))
    suburbs = D.silver_lga_suburbs(
        lga_suburbs(spark, [("One", "ALPHA"), ("One", "BETA BAY"), ("One", "GAMMA"), ("One", "GAMMO")])
    )
    unmapped = unmapped_neighbourhoods(table, suburbs, area_lookup(suburbs, codes))
    found = {tuple(r) for r in neighbourhood_spelling_suggestions(unmapped, suburbs).collect()}
    assert found == {
        ("Alhpa", "alpha", 2, 1),
        ("  BETA  Bay", "beta bay", 0, 1),
        ("Nowhere", None, None, 1),
        ("Gamm", "gamma", 1, 1),
        ("Gamm", "gammo", 1, 1),
    }


def test_price_spikes_against_the_listings_median(spark):
    prices = {1: ["100", "101", "100", "900"], 2: ["10", "900"], 3: ["0", "0", "50"], 4: ["2", "2", "10", "10.5"]}
    rows = [
        {"listing_id": str(k), "scraped_date": f"2021-01-{day + 1:02}", "price": price, "availability_30": "20"}
        for k, own in prices.items()
        for day, price in enumerate(own)
    ]
    rows[3]["has_availability"] = "f"
    found = {tuple(r) for r in price_spikes(facts(spark, rows)).collect()}
    assert found == {(1, dt.date(2021, 1, 4), Decimal("900.00"), Decimal("100.500"), None)}
    lower = {(r.listing_id, r.price, r.estimated_revenue) for r in price_spikes(facts(spark, rows), 1).collect()}
    assert (4, Decimal("10.50"), Decimal("105.00")) in lower and (4, Decimal("2.00"), None) not in lower


def test_suggested_prices_beat_the_room_types_median(spark):
    chosen = random.Random(5)
    rows = []
    for k in range(900):
        suburb, guests = chosen.randrange(6), chosen.randrange(1, 7)
        price = 40 * guests * (1 + suburb / 3) * chosen.uniform(0.85, 1.15)
        rows.append({
            "listing_id": str(k), "scraped_date": f"2021-0{1 + k % 3}-10", "price": f"{price:.2f}",
            "listing_neighbourhood": f"Suburb {suburb}", "accommodates": str(guests),
        })
    rows += [
        {"listing_id": "9000", "scraped_date": "2021-03-11", "price": "80", "room_type": "Castle",
         "listing_neighbourhood": None, "accommodates": None, "property_type": None},
        {"listing_id": "9001", "scraped_date": "2021-03-11", "price": "0"},
    ]
    found = suggested_listing_price(facts(spark, rows)).toPandas()
    assert len(found) == 301 and (found.suggested_price > 0).all()
    past = sorted(float(r["price"]) for r in rows[:900] if r["scraped_date"] < "2021-03")
    price = found.price.astype(float)
    error = lambda guess: (guess / price).map(lambda x: abs(__import__("math").log(x))).mean()
    assert error(found.suggested_price) < 0.5 * error(past[len(past) // 2])
    only = facts(spark, rows).where("scraped_date >= '2021-03-01'")
    assert suggested_listing_price(only).count() == 0


def test_occupancy_against_the_year_before(spark):
    rows = [
        ("1", "2020-01-05", "20"), ("2", "2020-01-06", "25"), ("1", "2021-01-05", "10"), ("1", "2021-02-05", None),
        ("2", "2021-01-07", "11"), ("3", "2021-01-07", "11"),
    ]
    table = facts(spark, [
        {"listing_id": k, "scraped_date": day, "availability_30": free, "listing_neighbourhood": "alpha"}
        for k, day, free in rows
    ])
    codes = D.silver_lga_codes(lga_codes(spark, [(1, "One"), (2, "Two")]))
    suburbs = D.silver_lga_suburbs(lga_suburbs(spark, [("One", "ALPHA"), ("TWO", "ALPHA"), ("One", "OTHER")]))
    found = {tuple(r) for r in lga_occupancy_trend(table, area_lookup(suburbs, codes)).collect()}
    assert found == {
        row
        for lga in (1, 2)
        for row in [
            (lga, dt.date(2020, 1, 1), Decimal("7.50"), None, None),
            (lga, dt.date(2021, 1, 1), Decimal("19.33"), Decimal("7.50"), Decimal("11.83")),
            (lga, dt.date(2021, 2, 1), None, None, None),
        ]
    }


def test_correlations_with_ties_and_constant_measures(spark):
    revenue = spark.createDataFrame(
        [(k, Decimal(v)) for k, v in ((1, 10), (2, 20), (3, 20), (4, 70))] + [(5, None), (99, Decimal(5))],
        "lga_code bigint, revenue_per_active_listing decimal(38,2)",
    )
    g01 = D.silver_census_g01(census_g01(spark, [1, 2, 3, 4, 5]))
    g02 = D.silver_census_g02(census_g02(spark, [(1, 30, 100), (2, 40, 100), (3, 50, 100), (4, 20, 100), (5, 9, 9)]))
    found = {r.measure: (r.areas, r.pearson, r.spearman) for r in lga_revenue_correlations(revenue, g01, g02).collect()}
    assert len(found) == 20
    areas, pearson, spearman = found["median_age_persons"]
    # Ages 30, 40, 50, 20 and revenue 10, 20, 20, 70; ranks 2, 3, 4, 1 and 1, 2.5, 2.5, 4.
    assert areas == 4 and abs(pearson + 700 / (500 * 2200) ** 0.5) < 1e-12
    assert abs(spearman + 1.5 / (5 * 4.5) ** 0.5) < 1e-12
    assert found["median_mortgage_repay_monthly"] == (4, None, None)
    assert found["age_0_4_total"] == (4, None, None)  # the same share everywhere
    nothing = lga_revenue_correlations(revenue.limit(0), g01, g02).collect()
    assert len(nothing) == 20 and all((r.areas, r.pearson) == (0, None) for r in nothing)
