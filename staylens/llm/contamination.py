"""Find benchmark passages in documents.

Every run of thirteen consecutive words of a benchmark item is a pattern of one
Aho-Corasick automaton; an item with fewer words is one pattern by itself. Each
document is lower-cased, cut into words and scanned once. Hits are reported as
word positions and as character offsets in the original text.

Tasks build the automaton from the benchmark's texts, which reach them in blocks
of bounded size. A benchmark larger than one block takes one pass over the
documents for each, and the hits are joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import free_name, partitions_for, stored
from staylens.llm.word_line import WordLine
from staylens.llm.worker_memory import frugally

WINDOW_WORDS = 13
#: Characters of benchmark text in one automaton; each takes about 1 KB of memory.
BLOCK_CHARS = 200_000

SPAN = "struct<first_word:bigint,last_word:bigint,start:bigint,end:bigint>"
HITS = f"struct<n_words:bigint,n_hit:bigint,spans:array<{SPAN}>,items:array<string>>"


class PassageFinder:
    """One automaton over the windows of (id, text) benchmark items."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int = WINDOW_WORDS):
        import ahocorasick

        owners = defaultdict(set)
        for item_id, text in items:
            words = WordLine(text).line.strip(" ").split(" ")
            words = words if words[0] else []
            for k in range(max(1, len(words) - window_words + 1) if words else 0):
                owners[f" {' '.join(words[k : k + window_words])} "].add(item_id)
        self.owners = [sorted(ids - {None}) for ids in owners.values()]
        self.automaton = ahocorasick.Automaton()
        for k, window in enumerate(owners):
            self.automaton.add_word(window, (k, len(window)))
        self.automaton.make_automaton()

    def scan(self, line: str) -> tuple[list[tuple[int, int]], set[str]]:
        """Places in the line that windows cover, ascending and apart, and the items they are of."""
        places, windows = [], set()
        for end, (window, length) in self.automaton.iter(line) if self.owners else ():
            start = end - length + 1
            while places and start < places[-1][1]:
                start = min(start, places.pop()[0])
            places.append((start, end))
            windows.add(window)
        return places, {item for window in windows for item in self.owners[window]}


def _joined(spans: list[tuple]) -> list[tuple]:
    """Spans in order, with overlapping ones made one."""
    out: list[tuple] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            a = out.pop()
            span = (a[0], max(a[1], span[1]), a[2], max(a[3], span[3]))
        out.append(span)
    return out


def _scanner(items: list[tuple[str | None, str]], window_words: int):
    @F.pandas_udf(HITS)
    def scan(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(items, window_words)
        for batch in frugally(batches):
            rows = []
            for text, spans_before, items_before in zip(*batch, strict=True):
                line = WordLine(text)
                places, ids = finder.scan(line.line)
                words = line.word_spans(places)
                spans = [w + c for w, c in zip(words, line.characters(words), strict=True)]
                if spans_before is not None:
                    spans = _joined(spans + [tuple(x.values()) for x in spans_before])
                    ids |= set(items_before)
                n_hit = sum(last - first + 1 for first, last, *_ in spans)
                rows.append((line.n_words, n_hit, spans, sorted(ids)))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return scan


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    hits: str = "hits",
    window_words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a column to ``docs`` (with ``text``) that tells what ``benchmark`` (item_id, text) covers.

    The column ``hits`` holds n_words, n_hit (words inside any window), spans
    and items (ids as text, in order). All rows and other columns stay. A null
    or empty text has no words and no hits. An item without words is in no
    document; one with a null id counts as a hit but isn't named. Repeated items
    and documents are treated each by itself.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")))
    size = items.agg(F.sum(F.length(items[1]))).first()[0] or 0
    blocks = partitions_for(size, block_chars)
    block = F.pmod(F.xxhash64(items[1]), F.lit(blocks))
    before = free_name(docs, "hits_before")
    out = docs.withColumn(before, F.lit(None).cast(HITS))
    for k in range(blocks):
        texts = [tuple(row) for row in items.where(block == k).collect()]
        scan = _scanner(texts, window_words)
        out = out.withColumn(before, scan("text", f"{before}.spans", f"{before}.items"))
        if k < blocks - 1:
            out = stored(out, "benchmark-hits")
    return out.withColumnRenamed(before, hits)


def is_contaminated(hits: str = "hits"):
    """Whether benchmark passages make up a twentieth of a document's words or more."""
    n_hit, n_words = F.col(f"{hits}.n_hit"), F.col(f"{hits}.n_words")
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their columns as they were."""
    hits = free_name(docs, "hits")
    return benchmark_hits(docs, benchmark, hits).where(~is_contaminated(hits)).drop(hits)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many words benchmark items cover, and a digest of which items."""
    found = benchmark_hits(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "hits.spans",
    )
