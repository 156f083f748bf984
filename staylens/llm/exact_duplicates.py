"""Find documents with equal text among all that ever arrived.

New files of a document table are read as a stream. Its state has one entry per
distinct text and never expires; it is kept on the executors' disks and saved in the
shared folder. An entry holds the text's digest, the smallest id that has the text, where
that document lies (file and row), and how many documents share it. The texts
themselves stay in the table. Where a digest occurred before, whole texts are compared.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.frames import shared_folder, stored

#: The state is on disk, and takes no more of it than it fills.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Documents of one text are dealt into so many parts, so that no text is one task's work.
PARTS = 64


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _fingerprints(docs: DataFrame, digest_bytes: int) -> DataFrame:
    """Each document's digest, its place in the table, and its text with plain single spaces."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    place = F.struct(
        F.col("doc_id").isNull().alias("no_id"),  # a document with an id goes before one without
        "doc_id",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    rows = docs.select("doc_id", text.alias("text"), place.alias("place"))
    sha256 = F.sha2("text", 256)
    return rows.withColumns({
        "text_sha256": sha256,
        "digest": F.substring(F.unhex(sha256), 1, digest_bytes),
        "part": F.pmod(F.xxhash64("place.file", "place.row"), F.lit(PARTS)).cast("int"),
    })


def _groups(rows: DataFrame, key: str) -> DataFrame:
    """The first document and number of documents per key, and as bits the parts they are in."""
    return rows.groupBy(key).agg(
        F.min("place").alias("first"),
        F.count(F.lit(1)).alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"),
    )


def _by_part(groups: DataFrame) -> DataFrame:
    """One row for each part that has documents of the group."""
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    return groups.select("*", part).where("getbit(parts, part) = 1").drop("parts")


def _result(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    joined = rows.join(_by_part(groups).hint("merge"), [key, "part"])
    kept: Column = F.col("place") == F.col("first")
    return joined.select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256"
    )


def remember(spark: SparkSession, table: str, state: str, digest_bytes: int = 32) -> DataFrame:
    """Take the files of ``table`` that ``state`` hasn't seen into it, and return all its entries.

    Both are folders that every executor reaches; ``table`` may be a single file too.
    A run that is stopped goes on where it was when called again.
    """
    schema = spark.read.parquet(table).schema
    name = table.rstrip("/")
    files = f"{name[:-1]}[{name[-1]}]"  # a stream takes a single file only as a pattern
    groups = _groups(_fingerprints(spark.readStream.schema(schema).parquet(files), digest_bytes), "digest")
    with _state_on_disk(spark):
        query = groups.writeStream.outputMode("update").format("noop")
        query.option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination()
        try:
            entries = spark.read.format("statestore").load(state)
        except AnalysisException:  # no file has ever arrived
            return _groups(_fingerprints(spark.read.parquet(table), digest_bytes), "digest")
        return stored(entries.select("key.*", "value.*").toDF(*groups.columns), "seen-texts")


def exact_duplicates(spark: SparkSession, table: str, state: str, digest_bytes: int = 32) -> DataFrame:
    """For every document (doc_id, text) of a Parquet table, the one that stays of those with its text.

    Runs of white space count as one space. Returns doc_id, keep_id (the smallest id with
    this text), group_size, kept and text_sha256. ``state`` remembers earlier files, so a
    later call reads only new ones into it. A null is an empty text. A row without an id
    stays only if no row with its text has one; of repeated ids the first row stays.

    ``digest_bytes`` shortens the digests in the state; results don't depend on it.
    """
    groups = remember(spark, table, state, digest_bytes)
    rows = _fingerprints(spark.read.parquet(table), digest_bytes)
    repeated = _by_part(groups.where("group_size > 1")).select("digest", "part")
    hits = rows.select("digest", "part", "text").join(repeated.hint("merge"), ["digest", "part"], "left_semi")
    texts = hits.groupBy("digest", "text").agg(F.lit(1)).groupBy("digest").count()
    clashes = stored(texts.where("count > 1").select("digest"), "digest-clashes")
    if clashes.isEmpty():
        return _result(rows, groups, "digest")
    # Different texts share a digest: group those documents by the texts themselves.
    clashing = rows.join(clashes, "digest", "left_semi")
    alone = _result(rows.join(clashes, "digest", "left_anti"), groups, "digest")
    return alone.unionByName(_result(clashing, _groups(clashing, "text"), "text"))
