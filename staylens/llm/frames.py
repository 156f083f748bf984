"""Small helpers around DataFrames that several text operators share."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared folder that ``spark.checkpoint.dir`` names.

    Raises ValueError if neither the setting nor the context names one, since
    executors could not see files in a machine's own temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("Set spark.checkpoint.dir to a folder that every executor can reach.")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a table into the shared folder and read it back, which cuts its lineage."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that the table does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def partitions_for(rows: int, rows_each: int) -> int:
    """How many tasks keep each at about ``rows_each`` rows."""
    return max(1, math.ceil(rows / rows_each))
