"""Read the input tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """Lazy readers for the project's input tables under one folder."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def listing_scrapes(self) -> DataFrame:
        return self.table("listing_scrapes")

    @property
    def archived_files(self) -> DataFrame:
        return self.table("archived_files")

    @property
    def lga_codes(self) -> DataFrame:
        return self.table("lga_codes")

    @property
    def lga_suburbs(self) -> DataFrame:
        return self.table("lga_suburbs")

    @property
    def census_g01(self) -> DataFrame:
        return self.table("census_g01")

    @property
    def census_g02(self) -> DataFrame:
        return self.table("census_g02")
