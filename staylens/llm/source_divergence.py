"""Compare the sources of a corpus by the words they use, to find those that stand out.

Each partition folds its documents into stripes, one hash table per term: for each
source, in how many documents the term occurs and how often. A partition whose
stripes outgrow a bound hands them on and starts afresh; stripes of one term are
merged by key. The merged stripes give the divergence of every source from every
other source of its language, and the terms that a source uses more than its language.

Shares are whole numbers of a thousand-millionth, worked out exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import stored

#: ASCII letters and everything beyond ASCII, in UTF-8 that is already lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Entries that a partition's stripes may hold before they are handed on.
STRIPE_ENTRIES = 400_000
#: Terms times sources that one task compares at a time.
COMPARED_CELLS = 250_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200

_ENTRY = "lang string, term string, source string, documents long, occurrences long"
_FOUND = "lang string, source string, part string, item string, value long"


def _entries(tables: dict[str, dict[bytes, dict[str, list[int]]]]) -> Iterator[pd.DataFrame]:
    """The stripes of each language, one row per entry."""
    for lang, stripes in tables.items():
        counts = [count for stripe in stripes.values() for count in stripe.values()]
        yield pd.DataFrame({
            "lang": lang,
            "term": np.repeat(np.array([term.decode() for term in stripes], object), list(map(len, stripes.values()))),
            "source": [source for stripe in stripes.values() for source in stripe],
            "documents": [count[0] for count in counts],
            "occurrences": [count[1] for count in counts],
        })


def fold_stripes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stripes of a partition's documents (lang, source, text).

    The empty term stands for the document itself, so a source without any words
    is known as well.
    """
    tables: dict = defaultdict(dict)
    entries = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            stripes = tables[lang]
            counts = {b"": 1}
            for term in TERM.findall(text.encode().lower()):
                counts[term] = counts.get(term, 0) + 1
            for term, count in counts.items():
                stripe = stripes.get(term)
                if stripe is None:
                    stripe = stripes[term] = {}
                entry = stripe.get(source)
                if entry is None:
                    stripe[source] = [1, count]
                    entries += 1
                else:
                    entry[0] += 1
                    entry[1] += count
            if entries >= STRIPE_ENTRIES:
                yield from _entries(tables)
                tables, entries = defaultdict(dict), 0
    yield from _entries(tables)


def merged_stripes(docs: DataFrame) -> DataFrame:
    """Per language, term and source: documents with the term, its occurrences there, and
    ``spread``, the documents of the language that have the term."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    entries = docs.select(*parts).mapInPandas(fold_stripes, _ENTRY).repartition("lang", "term")
    merged = entries.groupBy("lang", "term", "source").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")
    )
    return merged.withColumn("spread", F.sum("documents").over(Window.partitionBy("lang", "term")))


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * count / total)`` without overflow, three digits at a time."""
    result = np.zeros(np.broadcast(count, total).shape, np.int64)
    rest = count
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        result = result * 1000 + digits
    return result + 1


def surprise(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far the share ``p`` is from ``q``: the squared difference over ``q``, rounded down."""
    return (p - q) ** 2 // q


def _compare(stripes: pd.DataFrame, groups: pd.DataFrame, top_terms: int) -> pd.DataFrame:
    """Divergences that some terms of one language add, between all of its sources."""
    groups = groups.sort_values("source")
    lang, sources = groups["lang"].iat[0], groups["source"].to_numpy(object)
    kept = int(groups["terms"].iat[0])
    row, terms = pd.factorize(stripes["term"].to_numpy(object), sort=True)
    counts = np.zeros((len(terms), len(sources)), np.int64)
    counts[row, np.searchsorted(sources, stripes["source"].to_numpy(object))] = stripes["occurrences"]
    p = share(counts + 1, groups["occurrences"].to_numpy(np.int64) + kept)
    whole = share(counts.sum(1) + 1, np.int64(groups["occurrences"].sum() + kept))
    frames = []
    for k, source in enumerate(sources):
        value = surprise(p[:, k : k + 1], p).sum(0)
        pairs = pd.DataFrame({"part": "pair", "item": sources, "value": value})
        own = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > whole))
        value = surprise(p[own, k], whole[own])
        best = np.lexsort((own, -value))[:top_terms]  # terms are in order, so ties are too
        found = pd.DataFrame({"part": "term", "item": terms[own[best]], "value": value[best]})
        frames.append(pd.concat([pairs.drop(index=k), found]).assign(source=source))
    return pd.concat(frames).assign(lang=lang)[["lang", "source", "part", "item", "value"]]


def source_divergence(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """How each source (lang, source, text) differs from others of its language.

    Compared are the terms in at least ``least_documents`` documents of the language.
    ``part`` is 'pair' for the divergence from another source, which ``item`` names, and
    'term' for a term that the source uses more than the language as a whole; of those
    the ``top_terms`` furthest from it are listed. ``rank`` counts from 1 within each
    source and part, highest value first, ties by item.

    A null is an empty text, language or source. Repeated documents count as often as
    they occur. Without documents there are no rows; a source without terms still has
    its pairs.
    """
    frequent = (F.col("term") == "") | (F.col("spread") >= least_documents)
    merged = stored(merged_stripes(docs).where(frequent), "stripes")
    terms = merged.where("term != ''")
    sizes = terms.groupBy("lang", "source").agg(F.sum("occurrences").alias("occurrences"))
    widths = terms.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    groups = (
        merged.where("term = ''")
        .select("lang", "source")
        .join(sizes, ["lang", "source"], "left")
        .join(widths, "lang", "left")
        .na.fill(0)
    )
    groups = stored(groups, "source-groups")
    cells = groups.groupBy("lang").agg((F.max("terms") * F.count(F.lit(1))).alias("cells"))
    portions = (cells.agg(F.max("cells")).first()[0] or 0) // COMPARED_CELLS + 1
    portion = F.pmod(F.xxhash64("term"), F.lit(portions))
    dealt = terms.select("lang", "source", "term", "occurrences", portion.alias("portion"))
    everywhere = groups.withColumn("portion", F.explode(F.sequence(F.lit(0), F.lit(portions - 1))))
    everywhere = everywhere.withColumn("portion", F.col("portion").cast("long"))

    def compare(stripes: pd.DataFrame, own_groups: pd.DataFrame) -> pd.DataFrame:
        return _compare(stripes, own_groups, top_terms)

    found = (
        dealt.groupBy("lang", "portion")
        .cogroup(everywhere.groupBy("lang", "portion"))
        .applyInPandas(compare, _FOUND)
    )
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
