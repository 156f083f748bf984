"""Divergence of sources, against brute force. All rows are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from staylens.llm import source_divergence as sd

SCHEMA = "lang string, text string, source string, term int, value string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, top):
    counts, spread, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, text, source in rows:
        lang, text, source = lang or "", text or "", source or ""
        terms = [x.translate(LOWER) for x in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        counts[lang, source].update(terms)
        spread[lang].update(set(terms))
        sources[lang].add(source)
    result = set()
    for lang, own in sources.items():
        kept = [t for t, n in spread[lang].items() if n >= 3]
        whole = {t: sum(counts[lang, s][t] for s in own) for t in kept}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in own}
        q = shares(whole)
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in own - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item, -v, k + 1) for k, (v, item) in enumerate(found)}
    return result


def test_divergences_equal_brute_force_however_often_stripes_are_handed_on(spark, monkeypatch):
    chosen = random.Random(1)
    vocabulary = ["Ärger", "été", "x1y", "under_score", "中文", *(f"w{chr(97 + k)}" for k in range(26))]
    rows = [
        (chosen.choice(["en", "de"]), " ".join(chosen.choices(vocabulary, k=chosen.randrange(40))), f"s{k % 5}")
        for k in range(120)
    ]
    rows += [(None, None, None), ("en", "", "silent"), ("en", "Long " * 30_000, "s1"), ("fr", "seul", "a"), ("fr", "1", "b")]
    rows += rows[:10]
    docs = spark.createDataFrame([(*r, 1, "v") for r in rows], SCHEMA)
    assert {tuple(r) for r in sd.source_divergence(docs, top_terms=7).collect()} == expected(rows, 7)
    monkeypatch.setattr(sd, "COMPARED_CELLS", 40)  # many portions
    assert {tuple(r) for r in sd.source_divergence(docs).collect()} == expected(rows, 200)
    assert sd.source_divergence(docs.limit(0)).count() == 0


def test_stripes_beyond_the_bound_add_up(monkeypatch):
    import pandas as pd

    batch = pd.DataFrame({"lang": "en", "source": ["a", "b"] * 20, "text": ["one two two"] * 40})
    monkeypatch.setattr(sd, "STRIPE_ENTRIES", 5)
    frames = list(sd.fold_stripes(iter([batch])))
    two = [f[f["term"] == "two"] for f in frames if len(f)]
    assert len(two) > 5 and sum(f["occurrences"].sum() for f in two) == 80


def test_shares_are_exact_for_large_counts():
    counts, total = [1, 2, 10**12 + 1, 4 * 10**15], 4 * 10**15 + 7
    assert sd.share(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * c // total for c in counts]
