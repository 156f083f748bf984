"""A text as one line of lower-case words, with the way back to its own offsets."""

from __future__ import annotations

import re

from staylens.llm.byte_text import IS_WORD, LOWER

_TABLE = bytes(int(LOWER[b]) if IS_WORD[LOWER[b]] else 32 for b in range(256))


class WordLine:
    """Words are runs of ASCII letters, digits and characters beyond ASCII.

    ``line`` holds the words with one space before and after each; every UTF-8
    byte of them is one character of it. A null text has no words.
    """

    def __init__(self, text: str | None):
        self.raw = (text or "").encode()
        self.blanked = self.raw.translate(_TABLE)
        words = self.blanked.split()
        self.n_words = len(words)
        self.line = f" {b' '.join(words).decode('latin-1')} " if words else " "

    def word_spans(self, places: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """First and last word between two spaces of the line, for ascending places."""
        spans, seen, upto = [], 0, 0
        for start, end in places:
            seen, upto = seen + self.line.count(" ", upto, start), start
            spans.append((seen, seen + self.line.count(" ", start, end) - 1))
        return spans

    def characters(self, word_spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Where runs of words stand in the original text, as character offsets."""
        if not word_spans:
            return []
        words = [m.span() for m in re.finditer(rb"[^ ]+", self.blanked)]
        return [
            (len(self.raw[: words[a][0]].decode()), len(self.raw[: words[b][1]].decode()))
            for a, b in word_spans
        ]


def phrase_line(phrase: str) -> str:
    """A phrase in the form in which it stands in ``WordLine.line``."""
    return WordLine(phrase).line
