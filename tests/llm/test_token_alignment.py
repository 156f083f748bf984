"""Alignment of two vocabularies, against brute force. All rows are made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pandas as pd

from staylens.llm import token_alignment as ta
from staylens.llm.tokenizing import default_tokenizer

ODD_TEXTS = [
    None, "", " ", "a ", "a▁b", "x <|endoftext|> <s> y", "  two  \n\té中\U0001f600 z", "<0x41>",
    "́x\r\n", "Repeated row", "Repeated row",
]


def spans(ids, entries):
    ends = [0]
    for k in ids:
        ends.append(ends[-1] + len(entries[k]))
    return list(zip(ids, ends[:-1], ends[1:], strict=True))


def expected(rows):
    """Compare every token with every other token, document by document."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=default_tokenizer("piece_bpe_32k.model"))
    bytes_a = ta.byte_level_bytes([first.id_to_token(k) for k in range(first.get_vocab_size())])
    bytes_b = ta.piece_bytes([second.id_to_piece(k) for k in range(second.get_piece_size())])
    documents, counts = {}, Counter()
    for doc, text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spaced = f" {text}".encode()
        if b"".join(bytes_a[k] for k in a) != spaced or b"".join(bytes_b[k] for k in b) != spaced:
            a, b = [], []
        a, b = spans(a, bytes_a), spans(b, bytes_b)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            sides = [",".join(str(k) for k, s, e in side if start <= s and e <= end) for side in (a, b)]
            groups.append("|".join(sides))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        documents[doc] = len(a), len(b), len(groups), links, digest
    most = Counter()
    for (_, second_id), n in counts.items():
        most[second_id] = max(most[second_id], n)
    return {
        (doc, a, b, g, len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), digest)
        for doc, (a, b, g, x, digest) in documents.items()
    }


def test_alignment_equals_brute_force(spark, monkeypatch):
    chosen = random.Random(2)
    words = ["naïve", "tokenizer", "12.5", "don't", "…", "Überraschung", "x", "  spaced", "\n"]
    texts = [*ODD_TEXTS, *(" ".join(chosen.choices(words, k=30)) for _ in range(40))]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], "doc_id long, text string, portion string, n_a int")
    found = {tuple(r) for r in ta.byte_and_piece_alignment(docs).collect()}
    assert found == expected(rows)
    assert ta.byte_and_piece_alignment(docs.limit(0)).count() == 0


def test_long_texts_and_small_portions_change_nothing(spark):
    with open(default_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(default_tokenizer("piece_bpe_32k.model"), "rb") as file:
        aligner = ta.Aligner(tokenizer_json, file.read())
    long = "alpha beta-gamma  delta\n" * 100_000
    together, *_ = aligner.align(pd.Series([long, None, "beta"]))
    alone, *_ = aligner.align(pd.Series(["beta"]))
    for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256"):
        assert together[name][2] == alone[name][0] and not together[name][1]
    assert together["n_links"][0] >= together["n_a"][0] > 300_000
