"""Stream listing files into the raw listing table as they land.

The landing folder is read with Spark's file stream source: files are taken
oldest first by landing time, and the checkpoint records which files were
consumed. A running stream takes a bounded number of files per micro-batch. A
catch-up run takes all that have landed in one batch: a file is read by one task,
so files are read side by side only within a batch. Each micro-batch is written
with dynamic partition overwrite on the delivery partitions it holds, so a
batch replayed after a failure (same files, same batch id) replaces its own
partial output: every delivery lands exactly once across restarts. Late
files (old scrape dates) are ordinary deliveries.

The stream's landing folder holds listing files only, all with the listing
header in file order (checked: a file whose header differs fails the batch);
dimension files are loaded by the batch loaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens.schemas import LISTING_COLUMNS
from staylens.sources import landing as L

LISTING_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])


def listing_file_stream(
    spark: SparkSession, landing_glob: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Listing rows of newly landed files, as text, with their delivery identity.

    Without ``files_per_batch``, a batch holds every file that has landed.
    """
    stream = (
        spark.readStream.format("csv")
        .schema(LISTING_TEXT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", L.NULL_TEXT)
        .option("maxFileAge", "36500d")  # a file may land with an old modification time
    )
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    stream = stream.load(landing_glob)
    return stream.select(*LISTING_COLUMNS, *L.delivery_identity())


def _write_deliveries(raw_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        run = f"stream-batch-{batch_id:08d}"
        written = L.append_deliveries(batch.sparkSession, batch, raw_root, run)
        L.register_deliveries(batch.sparkSession, written, raw_root, run)

    return write


def start_listing_ingest(
    spark: SparkSession,
    landing_glob: str,
    raw_root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest stream into ``<raw_root>/listing_facts_raw``.

    ``available_now`` consumes every landed file and stops (a scheduled
    catch-up run); otherwise the stream polls every ``processing_time``.
    The stream reads each path once; see :func:`catch_up_listing_ingest`.
    """
    writer = (
        listing_file_stream(spark, landing_glob, files_per_batch)
        .writeStream.foreachBatch(_write_deliveries(raw_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=processing_time)
    )
    return writer.start()


def catch_up_listing_ingest(
    spark: SparkSession,
    landing_glob: str,
    raw_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Ingest everything that has landed, newer copies at known paths included.

    All new files form one batch, unless ``files_per_batch`` bounds it.
    """
    start_listing_ingest(spark, landing_glob, raw_root, checkpoint, files_per_batch).awaitTermination()
    L.load_missed_deliveries(spark, landing_glob, raw_root)
