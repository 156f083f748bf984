"""Keep the monthly listing-neighbourhood mart current as listing files stream in.

Each micro-batch of landed rows is first stored in a raw table partitioned
by scrape month and delivery (idempotent: a replayed batch overwrites its own
partitions). The batch's scrape months are the only mart rows that can
change, so the mart is recomputed for those months alone from every stored
raw row of them: typed, de-duplicated by (listing_id, scraped_date) with the
typed table's precedence, and aggregated. The new month partitions replace
the old ones in the mart (dynamic partition overwrite). A late or re-delivered
file therefore corrects its months instead of adding to them, and no row is
dropped for being late. Restarting from the checkpoint replays at most the
unfinished batch, which rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions import parsing as P
from staylens.operators.facts import silver_facts
from staylens.plans.marts import monthly_mart
from staylens.schemas import MART_MEASURES
from staylens.sources import landing as L
from staylens.streaming.ingest import listing_file_stream

MONTH = "scrape_month"
KEY = "listing_neighbourhood"


def _refresh_months(raw_path: str, mart_path: str):
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.trunc(P.parse_date(F.col("scraped_date")), "month")
        rows = batch.withColumn(MONTH, month).withColumn(
            L.DELIVERY_PARTITION, L.delivery_id(F.col("source_file"), F.col("delivered_at"))
        )
        seen = Observation()
        (
            rows.observe(seen, F.collect_set(MONTH).alias("months"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH, L.DELIVERY_PARTITION)
            .parquet(raw_path)
        )
        # One entry per calendar month touched by the batch: a bounded list.
        months = seen.get["months"]
        if not months:
            return
        stored = spark.read.parquet(raw_path).where(F.col(MONTH).isin(months))
        facts = silver_facts(stored.drop(MONTH, L.DELIVERY_PARTITION))
        mart = monthly_mart(facts, KEY).withColumn("mart_month", F.col("month"))
        (
            mart.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("mart_month")
            .parquet(mart_path)
        )

    return refresh


def start_neighbourhood_mart(
    spark: SparkSession,
    landing_glob: str,
    raw_path: str,
    mart_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream that maintains the neighbourhood mart at ``mart_path``."""
    writer = (
        listing_file_stream(spark, landing_glob, files_per_batch)
        .writeStream.foreachBatch(_refresh_months(raw_path, mart_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=processing_time)
    )
    return writer.start()


def catch_up_neighbourhood_mart(
    spark: SparkSession,
    landing_glob: str,
    raw_path: str,
    mart_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Bring the mart up to date with everything that has landed.

    All new files form one batch, unless ``files_per_batch`` bounds it, so a month is
    recomputed once for all of them. The stream reads each path once; newer copies at known paths are found by
    comparing the folder with the stored deliveries.
    """
    start_neighbourhood_mart(
        spark, landing_glob, raw_path, mart_path, checkpoint, files_per_batch
    ).awaitTermination()
    try:
        stored = spark.read.parquet(raw_path).select("source_file", "delivered_at").distinct()
    except AnalysisException:
        stored = None
    missed = L.read_listing_files(spark, [landing_glob], loaded=stored)
    if missed is not None:
        _refresh_months(raw_path, mart_path)(missed, -1)


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The maintained mart, with the columns of the batch-built mart."""
    return spark.read.parquet(mart_path).select(KEY, "month", *MART_MEASURES)
