"""Find short licence notices in documents, also misspelt ones.

A phrase with at most k wrong letters, cut into k + 1 parts, holds at least one
part unchanged. These parts are searched as plain strings; around each place the
``regex`` library then looks for the whole phrase with at most k edits.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.word_line import WordLine, phrase_line


class Notice(NamedTuple):
    phrase: str
    label: str
    base: bool = False


#: Base phrases count where they stand word for word; the others add labels.
NOTICES = (
    Notice("gnu general public license", "gpl", True),
    Notice("apache license", "apache", True),
    Notice("cc by", "cc-by", True),
    Notice("mit license", "mit", True),
    Notice("mit licence", "mit"),
    Notice("gnu lesser general public license", "lgpl"),
    Notice("gnu affero general public license", "agpl"),
    Notice("mozilla public license", "mpl"),
    Notice("eclipse public license", "epl"),
    Notice("bsd license", "bsd"),
    Notice("redistribution and use in source and binary forms", "bsd"),
    Notice("permission is hereby granted free of charge", "mit"),
    Notice("creative commons attribution", "cc-by"),
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
)
#: One wrong letter is allowed for each so many letters, so short phrases must be exact.
LETTERS_PER_EDIT = 13

SPAN = (
    "struct<label:string,base:boolean,edits:int,first_word:bigint,last_word:bigint,"
    "start:bigint,end:bigint>"
)
FOUND = f"struct<n_words:bigint,spans:array<{SPAN}>,score:double>"


class NoticeSearch:
    """Exact parts of one phrase, and the pattern that checks the places they lead to."""

    def __init__(self, notice: Notice, letters_per_edit: int = LETTERS_PER_EDIT):
        self.notice = notice
        self.line = phrase_line(notice.phrase)
        body = self.line[1:-1]
        self.edits = len(body) // letters_per_edit
        step = math.ceil(len(body) / (self.edits + 1))
        self.parts = [(k, body[k : k + step]) for k in range(0, len(body), step)]
        if not self.edits:
            self.parts = [(-1, self.line)]
        fuzzy = f"(?b)(?<= )(?:{regex.escape(body)}){{e<={self.edits}}}(?= )"
        self.pattern = regex.compile(fuzzy)

    def places(self, line: str) -> list[tuple[int, int, int]]:
        """(start, end, edits) of every place of the phrase, from the space before to that after."""
        found: dict[tuple[int, int], int] = {}
        for offset, part in self.parts:
            at = line.find(part)
            while at >= 0:
                start = max(0, at - offset - 1 - self.edits)
                end = start + len(self.line) + 2 * self.edits
                if not self.edits:
                    found[at, at + len(self.line) - 1] = 0
                elif match := self.pattern.search(line, start, end):
                    found[match.start() - 1, match.end()] = sum(match.fuzzy_counts)
                at = line.find(part, at + 1)
        return self._best(found)

    @staticmethod
    def _best(found: dict[tuple[int, int], int]) -> list[tuple[int, int, int]]:
        """Of overlapping places the one with fewest edits; exact places all stay."""
        out: list[tuple[int, int, int]] = []
        for (start, end), edits in sorted(found.items()):
            while out and start < out[-1][1] and edits < out[-1][2]:
                out.pop()
            if not out or start >= out[-1][1] or not edits:
                out.append((start, end, edits))
        return out


def _find(texts: pd.Series) -> pd.DataFrame:
    searches = [NoticeSearch(notice) for notice in NOTICES]
    rows = []
    for text in texts:
        line, spans, score = WordLine(text), [], 0.0
        for search in searches:
            places = search.places(line.line)
            words = line.word_spans([(a, b) for a, b, _ in places])
            for place, word, chars in zip(places, words, line.characters(words), strict=True):
                edits = place[2]
                score = max(score, 1 - edits / len(search.line))
                base = search.notice.base and not edits
                spans.append((search.notice.label, base, edits, *word, *chars))
        rows.append((line.n_words, sorted(spans, key=lambda x: x[3:]), score))
    return pd.DataFrame(rows, columns=["n_words", "spans", "score"])


def license_notices(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its licence notices.

    ``spans`` holds every notice with its label, number of edits, words and
    character offsets. Base places are those of the base phrases word for word:
    n_base counts them, first_word and last_word are where the first and the
    last begin. ``score`` is 1 for an exact notice, less by the share of wrong
    letters for others, and 0 without any. A null or empty text has none.
    """
    found = docs.select("doc_id", F.pandas_udf(_find, FOUND)("text").alias("found"))
    spans = F.col("found.spans")
    base = F.filter(spans, lambda x: x["base"])
    labels = lambda of: F.array_join(
        F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ","
    )
    starts = F.transform(base, lambda x: x["first_word"])
    return found.select(
        "doc_id",
        "found.n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(spans).alias("labels"),
        "found.score",
        spans.alias("spans"),
    )
