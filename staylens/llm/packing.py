"""Pack tokenized documents into training sequences of fixed length, wasting little.

Best fit puts each piece, longest first, where it leaves least room. Pieces of one
length are alike, so the plan is made from the counts of each length alone: a few
thousand numbers, whatever the number of documents. Documents then take the slots
planned for their length by their rank among the documents of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import stored
from staylens.llm.tokenizing import default_tokenizer, encoder, read_tokenizer
from staylens.llm.worker_memory import frugally
from staylens.operators.sizing import broadcast_if_small

SEQUENCE_TOKENS = 4096
END_ID = 1
#: How ids are kept: two bytes each, the lower one first.
ID_TYPE, ID_BYTES = "<u2", 2


class Slots(NamedTuple):
    """Pieces of one length, from ``rank`` on, laid into sequences from ``sequence`` on."""

    length: int
    rank: int
    sequence: int
    in_each: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Slots]:
    """Best-fit-decreasing over lengths and their counts.

    Sequences with the same room left are kept as ranges, so the work depends on
    the number of distinct lengths, not of pieces.
    """
    plan: list[Slots] = []
    ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first, how many)
    rooms: list[int] = []
    sequences = 0

    def put(room: int, first: int, many: int) -> None:
        if room and many:
            if not ranges[room]:
                insort(rooms, room)
            ranges[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = ranges[room].pop()
                if not ranges[room]:
                    del rooms[at]
            else:
                room, first = capacity, sequences
                many = -(-left // (capacity // length))
                sequences += many
            fit = room // length
            full = min(many, left // fit)
            for in_each, n in ((fit, full), (left - full * fit, 1)):
                if n and in_each and many:
                    in_each = min(in_each, fit)
                    plan.append(Slots(length, rank, first, in_each, capacity - room))
                    put(room - in_each * length, first, n)
                    rank, left = rank + in_each * n, left - in_each * n
                    first, many = first + n, many - n
            put(room, first, many)
    return plan


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize documents (doc_id, text), end each with id 1, and cut those beyond the capacity.

    Returns doc_id, piece, start, length and the piece's token ids, and its number
    among the pieces of its length that the same task made.
    """
    tokenizer_json = read_tokenizer(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in frugally(batches):
            seen = 0
            for counts, ids in encoder(tokenizer_json).encode(batch.column(1).to_pandas()):
                if len(ids) and ids.max() >= 1 << 16:
                    raise ValueError("The vocabulary has ids beyond two bytes.")
                ids = np.insert(ids, np.cumsum(counts), END_ID).astype(ID_TYPE).tobytes()
                pieces = counts // capacity + 1
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(counts[doc] + 1 - piece * capacity, capacity)
                place = pd.Series(length).groupby(length).cumcount().to_numpy() + made[length]
                made += np.bincount(length, minlength=capacity + 1)
                ends = np.cumsum(length) * ID_BYTES
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array(doc + seen)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(piece * capacity, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids": pa.array([ids[x:y] for x, y in zip(ends - length * ID_BYTES, ends, strict=True)]),
                    "task": pa.array(np.full(len(doc), task), pa.int32()),
                    "place": pa.array(place, pa.int64()),
                })
                seen += len(counts)

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    made = "piece int, start long, length long, ids binary, task int, place long"
    return docs.mapInArrow(cut, f"doc_id {id_type}, {made}")


def ranked_within_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, the tasks that made them one after another."""
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("length", "task").count().select(
        "length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    return pieces.join(broadcast_if_small(firsts), ["length", "task"]).withColumn(
        "rank", F.col("first") + F.col("place")
    )


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences: sequence_id, tokens, and the pieces of documents in them.

    ``tokens`` holds the ids, each as two bytes, the lower one first. Each of ``pieces``
    has the offset in the sequence, doc_id, piece, start and length. A null text is an
    empty one and still has its end token. Repeated documents are packed as often as
    they occur; without documents there are no sequences.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity), "pieces", compression="zstd")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_slots(counts, capacity)), np.int64).reshape(-1, len(Slots._fields))

    def slots(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts = plan[:, 0] << 40 | plan[:, 1]
        entry = plan[np.searchsorted(starts, length.to_numpy() << 40 | rank.to_numpy(), "right") - 1]
        _, first, sequence, in_each, offset = entry.T
        nth = rank.to_numpy() - first
        return pd.DataFrame({
            "sequence_id": sequence + nth // in_each,
            "offset": offset + nth % in_each * length.to_numpy(),
        })

    slot = F.pandas_udf(slots, "sequence_id long, offset long")("length", "rank")
    placed = ranked_within_length(pieces).withColumn("slot", slot)
    own = F.struct("slot.offset", "doc_id", "piece", "start", "length")
    return (
        placed.select("slot.sequence_id", "ids", own.alias("own"))
        .groupBy("sequence_id")
        .agg(
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY own)").alias("tokens"),
            F.sort_array(F.collect_list("own")).alias("pieces"),
        )
    )


def placements(sequences: DataFrame) -> DataFrame:
    """Per piece of each document: the sequence it is in, its place there and its tokens' CRC-32.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """

    def checksum(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.frombuffer(x, ID_TYPE).astype("<u4").tobytes()) for x in ids], dtype=np.int64)

    first, size = F.col("p.offset") * ID_BYTES + 1, F.col("p.length") * ID_BYTES
    own = F.substring("tokens", first.cast("int"), size.cast("int"))
    return (
        sequences.select("sequence_id", "tokens", F.explode("pieces").alias("p"))
        .withColumn("ids_crc32", F.pandas_udf(checksum, "long")(own))
        .select("p.doc_id", "p.piece", "p.start", "p.length", "ids_crc32", "sequence_id", "p.offset")
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """All documents as sequences of 4096 tokens of the lower-case word vocabulary."""
    return packed(docs, default_tokenizer("word_bpe_49k.json"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each document's tokens are in the training sequences, which are stored first."""
    return placements(stored(training_sequences(docs), "training-sequences", compression="zstd"))
