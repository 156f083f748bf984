"""Group near-duplicate documents by the five-word runs they share.

MinHash signatures find candidates. A table key needs several equal minima, and
good recall needs many tables; instead of hashing anew for each table, two small
collections of keys are made and every pair of them, one from each, is a table.
Ten and ten keys so serve a hundred tables. A lower threshold takes more keys.

Documents with equal sets of runs are one to all that follows. In each table a
group's members are first compared with one of them: with the one that shares most
keys with others, so the least altered of many copies. That links most of them.
Where a group isn't linked as a whole by then, all its pairs that aren't yet linked
are compared too, block by block. Each candidate is checked on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_text import IS_SPACE, hashed_words, mix, portions
from staylens.llm.frames import stored
from staylens.llm.worker_memory import frugally

SHINGLE_WORDS = 5
#: Unless told otherwise, documents are linked if they share so many hundredths of their joint runs.
PERCENT_SHARED = 85
#: Equal minima behind one key.
MINIMA = 3
#: Pairs at the threshold that may share no key of a collection.
MISSED = 1e-4
#: Documents of a group that one task compares with as many others.
BLOCK = 250

_STEP = np.uint64(0xD6E8FEB86659FD93)


def keys_for(percent: int) -> int:
    """Keys that each collection needs for pairs that share ``percent`` hundredths."""
    return math.ceil(math.log(MISSED) / math.log(1 - (min(percent, 99) / 100) ** MINIMA))


def shingles(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text's begin.

    A text of fewer words is one run; one without words has none.
    """
    words, firsts = hashed_words(texts, ~IS_SPACE)
    sizes = np.diff(firsts)
    runs = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(firsts[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    ends = np.repeat(firsts[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        out = mix(out * _STEP + np.where(at + k < ends, padded[at + k], np.uint64(k)))
    return out, starts


def _signed(texts: pd.Series, n_keys: int) -> pd.DataFrame:
    """Size and digest of each text's set of runs, and its two collections of keys."""
    factors = np.random.default_rng(7).integers(1, 2**63, 2 * n_keys * MINIMA, np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    runs, starts = shingles(texts)
    sizes, digests = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.uint64)
    for k in range(len(texts)):
        own = np.sort(runs[starts[k] : starts[k + 1]])
        own = own[np.diff(own, prepend=own[:1] + np.uint64(1)) != 0]
        sizes[k] = len(own)
        digests[:, k] = own.sum(), mix(own).sum()
    filled = np.flatnonzero(sizes)
    keys = np.zeros((2 * n_keys, len(texts)), np.uint64)
    for k in range(2 * n_keys if len(filled) else 0):
        for factor in factors[k * MINIMA : (k + 1) * MINIMA]:
            least = np.minimum.reduceat(runs * factor, starts[filled])
            keys[k, filled] = mix(keys[k, filled] * _STEP + least)
    return pd.DataFrame({
        "n_shingles": sizes,
        "digest": [x.tobytes() for x in digests.T],
        "keys": list(np.ascontiguousarray(keys.T).view(np.int64)),
    })


def _tables(distinct: DataFrame, n_keys: int) -> DataFrame:
    """The groups of all tables that each id is in, from rows (id, keys); ``l`` is the left key."""
    keys = distinct.select("id", F.posexplode("keys").alias("k", "key"))
    crowded = keys.groupBy("k", "key").agg(F.count("*").alias("many")).where("many > 1")
    shared = keys.join(crowded, ["k", "key"]).groupBy("id").agg(
        F.sum("many").alias("popularity"), F.collect_list(F.struct("k", "key")).alias("keys")
    )
    left = F.filter("keys", lambda x: x["k"] < n_keys)
    right = F.filter("keys", lambda x: x["k"] >= n_keys)
    return (
        shared.select("id", "popularity", F.explode(left).alias("l"), right.alias("right"))
        .select("id", "popularity", "l", F.explode("right").alias("r"))
        .select(F.xxhash64("l.k", "l.key", "r.k", "r.key").alias("group"), "l", "id", "popularity")
    )


def _candidates(tables: DataFrame) -> DataFrame:
    """Pairs (a, b) of each group's most popular id and every other."""
    centre = tables.groupBy("group").agg(
        F.max(F.struct("popularity", "id")).alias("centre"), F.count("*").alias("many")
    )
    met = tables.join(centre.where("many > 1"), "group")
    a, b = F.col("id"), F.col("centre.id")
    return met.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _near(one: pd.Series, other: pd.Series, percent: int) -> pd.Series:
    """Whether two texts share enough of their runs of words."""
    (a, a_starts), (b, b_starts) = shingles(one), shingles(other)
    near = []
    for k in range(len(one)):
        x = np.unique(a[a_starts[k] : a_starts[k + 1]])
        y = np.unique(b[b_starts[k] : b_starts[k + 1]])
        both = len(np.intersect1d(x, y, assume_unique=True))
        near.append(100 * both >= percent * (len(x) + len(y) - both))
    return pd.Series(near, dtype=bool)


def run_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text's set of runs, in order."""
    for texts in frugally(batches):
        for rows in portions(texts):
            runs, starts = shingles(texts[rows])
            own = (np.unique(runs[a:b]) for a, b in zip(starts, starts[1:], strict=False))
            yield pd.Series([x.view(np.int64) for x in own], dtype=object)


def link_blocks(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between two blocks of documents with one left key, or within one block.

    A pair is compared only under the first left key that it shares, if it shares a
    right key too and nothing links it yet. Of the links that join the same
    components, one is returned.
    """
    one, other = (rows[rows.own == rows[side].iloc[0]] for side in ("low", "high"))
    within = rows.low.iloc[0] == rows.high.iloc[0]
    if not len(one) or not len(other):
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    keys, ids, sizes = np.stack(other["keys"]), other.id.to_numpy(), other.runs.map(len).to_numpy()
    runs, owner = np.concatenate(other.runs.to_list()), np.repeat(np.arange(len(other)), sizes)
    order, n_keys = np.argsort(runs), keys.shape[1] // 2
    runs, owner = runs[order], owner[order]
    component, links = other.component.to_numpy(copy=True), []
    mine = component if within else one.component.to_numpy(copy=True)
    for k, (a, own_keys, own) in enumerate(zip(one.id, one["keys"], one.runs, strict=True)):
        same = keys == own_keys
        asked = same[:, n_keys:].any(1) & (same[:, :n_keys].argmax(1) == rows.k.iloc[0])
        asked &= component != mine[k]
        if within:
            asked[: k + 1] = False
        if not asked.any():
            continue
        start = np.searchsorted(runs, own)
        many = np.searchsorted(runs, own, "right") - start
        at = np.repeat(start - np.cumsum(many) + many, many) + np.arange(many.sum())
        both = np.bincount(owner[at], minlength=len(other))
        near = asked & (100 * both >= percent * (len(own) + sizes - both))
        joined, first = np.unique(component[near], return_index=True)
        links += [(min(a, b), max(a, b)) for b in ids[near][first]]
        for labels in (component, mine):
            labels[np.isin(labels, joined)] = mine[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _further_links(
    tables: DataFrame, reached: DataFrame, distinct: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Links (a, b) within groups of the tables that ``reached`` leaves in several components."""
    placed = tables.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = placed.groupBy("group").agg(
        F.count("*").alias("many"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    apart = apart.where("many > 2 and least < most")  # of two, one was compared with the other
    members = placed.join(apart, "group", "left_semi").select("id", "component", "l.*").distinct()
    members = stored(members, "unlinked-members")

    ids = members.select("id").distinct()
    sets = texts.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi")
    sets = sets.select("id", F.pandas_udf(run_sets, "array<long>")("text").alias("runs"))
    blocks = members.groupBy("k", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    met = (
        members.join(blocks, ["k", "key"])
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "with"), "high": F.greatest("own", "with")})
        .join(distinct.select("id", "keys").join(sets, "id"), "id")
        .select("k", "key", "low", "high", "own", "id", "component", "keys", "runs")
    )
    link = lambda rows: link_blocks(rows, percent)
    return met.groupBy("k", "key", "low", "high").applyInPandas(link, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches, as (id, component), from pairs (a, b).

    In each round every id joins the one of least random rank among itself and its
    neighbours, and links are redrawn between those; that soon leaves none.
    """
    member, turn = None, 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("id"))
        joins = both.groupBy("a").agg(F.min(rank("b")).alias("other"))
        joins = joins.select("a", F.least(rank("a"), "other")["id"].alias("to"))
        joins = stored(joins, "component-joins")
        if member is None:
            member = joins.select(F.col("a").alias("id"), "to")
        else:
            moved = member.withColumnRenamed("to", "a").join(joins, "a", "left")
            member = moved.select("id", F.coalesce("to", "a").alias("to"))
        member = stored(member, "component-members")
        ends = links.join(joins, "a").select("b", F.col("to").alias("x"))
        ends = ends.join(joins.withColumnRenamed("a", "b"), "b")
        ends = ends.select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
        links = stored(ends.where("a != b").distinct(), "component-links")
    if member is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    least = member.groupBy("to").agg(F.min("id").alias("component"))
    return member.join(least, "to").select("id", "component")


def near_duplicates(docs: DataFrame, percent: int = PERCENT_SHARED) -> DataFrame:
    """Per document (doc_id, text): n_shingles, component_id and kept.

    Documents are linked that share ``percent`` hundredths of their joint runs or more.
    ``component_id`` is the smallest id that links reach, and the document that
    has it is kept. Documents without words, or with a null text or id, are linked
    with nothing and kept. Rows that repeat an id count as one document.
    """
    n_keys = keys_for(percent)

    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in frugally(batches):
            for rows in portions(texts):
                yield _signed(texts[rows], n_keys)

    def are_near(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for one, other in frugally(batches):
            for rows in portions(one):
                yield _near(one[rows], other[rows], percent)

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = F.pandas_udf(signatures, "n_shingles long, digest binary, keys array<long>")("text")
    signed = stored(docs.select("doc_id", found.alias("s")).select("doc_id", "s.*"), "signatures")

    filled = signed.where("n_shingles > 0 and doc_id is not null")
    distinct = filled.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
    distinct = stored(distinct, "distinct-sets")
    tables = stored(_tables(distinct, n_keys), "near-tables")
    pairs = stored(_candidates(tables), "near-candidates")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    asked = asked.hint("merge")  # grows with the corpus, so it is never sent to all executors
    texts = stored(docs.join(asked, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-texts")
    one, other = texts.toDF("a", "one"), texts.toDF("b", "other")
    checked = pairs.join(one, "a").join(other, "b")
    links = checked.where(F.pandas_udf(are_near, "boolean")("one", "other")).select("a", "b")
    links = stored(links, "links")
    linked = components(links)
    further = stored(_further_links(tables, linked, distinct, texts, percent), "further-links")
    if not further.isEmpty():
        linked = components(links.union(further))

    reached = distinct.select("digest", "id").join(linked, "id", "left")
    reached = reached.select("digest", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(reached, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT_SHARED) -> DataFrame:
    """The documents that are kept of each group, with their columns as they were."""
    dropped = near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
