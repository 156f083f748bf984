"""Small made-up input rows for tests (all names and values are invented)."""

from __future__ import annotations

import datetime as dt

from staylens.schemas import CENSUS_G01_COLUMNS, LISTING_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in LISTING_COLUMNS) + ", source_file string, delivered_at timestamp"

DEFAULTS = {
    "listing_id": "1",
    "scrape_id": "20210101000000",
    "scraped_date": "2021-01-01",
    "host_id": "1",
    "host_name": "Test Host",
    "host_since": "1/01/2015",
    "host_is_superhost": "f",
    "host_neighbourhood": None,
    "listing_neighbourhood": "Alpha",
    "property_type": "Entire house",
    "room_type": "Entire home/apt",
    "accommodates": "2",
    "price": "100",
    "has_availability": "t",
    "availability_30": "20",
    "number_of_reviews": "0",
    "review_scores_rating": "NaN",
    "review_scores_accuracy": "NaN",
    "review_scores_cleanliness": "NaN",
    "review_scores_checkin": "NaN",
    "review_scores_communication": "NaN",
    "review_scores_value": "NaN",
    "source_file": "listings_2021_01.csv",
    "delivered_at": dt.datetime(2021, 1, 5, 12, 0, 0),
}


def raw_listings(spark, rows: list[dict]):
    """Raw listing rows; unspecified columns take :data:`DEFAULTS`."""
    data = [tuple({**DEFAULTS, **r}[c] for c in LISTING_COLUMNS + ["source_file", "delivered_at"]) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def lga_codes(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lga_code bigint, lga_name string")


def lga_suburbs(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lga_name string, suburb_name string")


def census_g02(spark, rows: list[tuple]):
    """Rows of (code, median age, monthly mortgage); other columns fixed."""
    data = [(f"LGA{code}", age, mortgage, 500, 300, 1500, 1.1, 1800, 2.5) for code, age, mortgage in rows]
    return spark.createDataFrame(
        data,
        "lga_code_2016 string, median_age_persons bigint, median_mortgage_repay_monthly bigint, "
        "median_tot_prsnl_inc_weekly bigint, median_rent_weekly bigint, median_tot_fam_inc_weekly bigint, "
        "average_num_psns_per_bedroom double, median_tot_hhd_inc_weekly bigint, average_household_size double",
    )


def census_g01(spark, codes: list[int]):
    """Every count is the code's last digit, so rows are easy to tell apart."""
    schema = ", ".join(["lga_code_2016 string"] + [f"{c} bigint" for c in CENSUS_G01_COLUMNS[1:]])
    data = [tuple([f"LGA{code}"] + [code % 10] * (len(CENSUS_G01_COLUMNS) - 1)) for code in codes]
    return spark.createDataFrame(data, schema)
