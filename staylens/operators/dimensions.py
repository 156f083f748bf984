"""Typed area dimensions: LGA codes, the suburb map and the two census tables.

These tables are small and fixed in size (one row per area or suburb), so
their cleaning is plain projection; the values may arrive typed (Parquet) or
as text (CSV), and the helpers accept either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import parsing as P
from staylens.schemas import (
    AGE_BAND_TOTALS,
    CENSUS_G01_COLUMNS,
    CENSUS_G02_AVERAGES,
    CENSUS_G02_COLUMNS,
    CENSUS_PROFILE_COLUMNS,
)


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def silver_lga_codes(raw: DataFrame) -> DataFrame:
    """Area code as bigint; the name trimmed with inner spaces and case kept."""
    types = _types(raw)
    return raw.select(
        P.integral(types["lga_code"], F.col("lga_code"), "bigint").alias("lga_code"),
        P.strip_edges(F.col("lga_name").cast("string")).alias("lga_name"),
    )


def silver_lga_suburbs(raw: DataFrame) -> DataFrame:
    """Trimmed (area, suburb) pairs, case kept, empty names and exact repeats removed.

    A suburb in two areas keeps both rows, and pairs that differ only in case
    stay distinct rows.
    """
    lga = P.strip_edges(F.col("lga_name").cast("string"))
    suburb = P.strip_edges(F.col("suburb_name").cast("string"))
    return (
        raw.select(lga.alias("lga_name"), suburb.alias("suburb_name"))
        .where((F.col("lga_name") != "") & (F.col("suburb_name") != ""))
        .dropDuplicates(["lga_name", "suburb_name"])
    )


def silver_census_g02(raw: DataFrame) -> DataFrame:
    """Census medians keyed by the integer area code; averages as decimal(4,1)."""
    types = _types(raw)
    cols = [P.area_code(F.col("lga_code_2016")).alias("lga_code")]
    for name in CENSUS_G02_COLUMNS[1:]:
        if name in CENSUS_G02_AVERAGES:
            cols.append(P.decimal_of(types[name], F.col(name), 4, 1).alias(name))
        else:
            cols.append(P.integral(types[name], F.col(name), "int").alias(name))
    return raw.select(*cols)


def silver_census_g01(raw: DataFrame) -> DataFrame:
    """Census person counts keyed by area code, as int.

    The persons column of each of the eleven age bands takes the name the
    reports use (``age_0_4_yr_p`` becomes ``age_0_4_total`` and so on).
    """
    types = _types(raw)
    cols = [P.area_code(F.col("lga_code_2016")).alias("lga_code")]
    for name in CENSUS_G01_COLUMNS[1:]:
        cols.append(
            P.integral(types[name], F.col(name), "int").alias(AGE_BAND_TOTALS.get(name, name))
        )
    return raw.select(*cols)


def census_profile(g01: DataFrame, g02: DataFrame) -> DataFrame:
    """Age-band totals beside household size, median age and household income.

    One row per code present in both typed census tables.
    """
    left = g01.select("lga_code", *AGE_BAND_TOTALS.values())
    right = g02.select(
        "lga_code", "average_household_size", "median_age_persons", "median_tot_hhd_inc_weekly"
    )
    return left.join(right, "lga_code").select(*CENSUS_PROFILE_COLUMNS)


def lga_annual_mortgage(g02: DataFrame, codes: DataFrame) -> DataFrame:
    """Monthly and annual (x 12) median mortgage repayment per census area."""
    names = codes.select("lga_code", "lga_name").dropDuplicates(["lga_code"])
    return g02.join(names, "lga_code", "left").select(
        "lga_code",
        "lga_name",
        "median_mortgage_repay_monthly",
        (F.col("median_mortgage_repay_monthly").cast("bigint") * 12).alias(
            "annual_median_mortgage_repay"
        ),
    )


def census_code_coverage(codes: DataFrame, g01: DataFrame, g02: DataFrame) -> DataFrame:
    """Area codes missing from at least one of the code table and the two census tables."""

    def present(df: DataFrame, flag: str) -> DataFrame:
        return (
            df.select("lga_code")
            .where(F.col("lga_code").isNotNull())
            .distinct()
            .withColumn(flag, F.lit(True))
        )

    joined = present(codes, "in_codes").join(present(g01, "in_g01"), "lga_code", "full")
    joined = joined.join(present(g02, "in_g02"), "lga_code", "full")
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_codes", "in_g01", "in_g02")]
    out = joined.select("lga_code", *flags)
    return out.where(~(F.col("in_codes") & F.col("in_g01") & F.col("in_g02")))
