"""Find toxic passages and score documents by them.

A word's weight is its log-odds between toxic and clean training documents under
a Dirichlet prior drawn from all of them, less the error of that estimate. Words
are known whole and by their first letters, so that other endings of a toxic stem
count too. Every other word costs a little. A linear scan then finds all segments
of maximal total weight.

How often clean text of a given length holds a passage beyond some total follows
an extreme-value law. Its two parameters, and the final step to a probability, are
fitted on training documents, each weighed by words learned from all the others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import free_name, stored
from staylens.llm.worker_memory import frugally

#: Labelled documents that the word weights are learned from, at most (about).
TRAINING_DOCUMENTS = 20_000
#: The prior counts as so many documents.
PRIOR_DOCUMENTS = 100.0
#: A weight is the estimate less so many standard errors.
ERRORS_BELOW = 2.0
#: Words below this weight are neutral.
LEAST_WEIGHT = 1.2
#: What a word without a weight takes from a passage.
NEUTRAL_COST = 0.01
STEM_LETTERS = (6, 5, 4)

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def units_of(words: list[str]) -> set[str]:
    """Distinct words and stems; a stem ends in a hyphen."""
    distinct = set(words)
    return distinct | {f"{w[:n]}-" for w in distinct for n in STEM_LETTERS if len(w) > n}


def word_weights(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-odds of words between two groups of documents, less their error.

    ``toxic`` and ``clean`` count the documents of each group that hold a word.
    """
    prior = PRIOR_DOCUMENTS * (toxic + clean) / max(n_toxic + n_clean, 1)
    a, b = toxic + prior, clean + prior
    a, b = a.clip(1e-9), b.clip(1e-9)
    odds = np.log(a / (n_toxic + PRIOR_DOCUMENTS - a).clip(0.5)) - np.log(
        b / (n_clean + PRIOR_DOCUMENTS - b).clip(0.5)
    )
    return odds - ERRORS_BELOW * np.sqrt(1 / a + 1 / b)


class Weights(dict):
    """Weight of each word, by the word itself or else its longest known stem; 0 if neither."""

    def __init__(self, units: dict[str, float]):
        super().__init__()
        self.units = units

    def __missing__(self, word: str) -> float:
        stems = (f"{word[:n]}-" for n in STEM_LETTERS if len(word) > n)
        found = next((self.units[u] for u in (word, *stems) if u in self.units), 0.0)
        if len(self) < 1_000_000:
            self[word] = found
        return found


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, total) of a row of scores, in linear time.

    Each is a run whose total no longer or shorter run within reach exceeds;
    they don't overlap. Runs of scores without a positive one yield nothing.
    """
    # Start, end, total before, total after, and the nearest earlier one that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for k, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, left = k, before
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]  # those in between don't start lower either
            if lower < 0 or found[lower][3] >= total:
                break
            start, left = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((start, k + 1, left, total, lower))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def passages(weights: Weights, words: list[str]) -> list[tuple[int, int, float]]:
    """Toxic passages of a text as (first word, word after the last, total weight)."""
    each = list(map(weights.__getitem__, words))
    at = [k for k, w in enumerate(each) if w]
    if not at:
        return []
    steps = []  # weighed words, and between them what the neutral words cost
    for k, place in enumerate(at):
        steps += [-NEUTRAL_COST * (place - at[k - 1] - 1) if k else 0.0, each[place]]
    return [(at[a // 2], at[(b - 1) // 2] + 1, s) for a, b, s in maximal_segments(steps)]


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the law of chance passages, and the step to a probability."""

    units: dict[str, float]
    #: Passages that one word of clean text starts by chance, and how fast they thin out.
    chance: float
    decay: float
    intercept: float
    slope: float

    def evidence(self, found: list[tuple[int, int, float]], n_words: int) -> float:
        """How unlikely by chance all significant passages are, as a sum of logarithms."""
        expected = math.log(max(n_words, 1) * self.chance)
        return sum(max(0.0, self.decay * total - expected) for _, _, total in found)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-min(max(self.intercept + self.slope * evidence, -30), 30)))


def _count_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in frugally(batches):
        counts = Counter()
        for text, toxic in zip(batch.text, batch.toxic, strict=True):
            counts.update((unit, toxic) for unit in units_of(words_of(text)))
        rows = [(*key, n) for key, n in counts.items()]
        yield pd.DataFrame(rows, columns=["unit", "toxic", "documents"])


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope (not below 0) of a logistic curve, by Newton steps."""
    design = np.stack([np.ones_like(x), x], 1)
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(design @ theta).clip(-30, 30)))
        slope = design.T @ (y - p) - 1e-2 * theta
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        theta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(theta[0]), max(0.0, float(theta[1]))


def training_documents(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Texts with their label, each text once; about 20,000 at most.

    ``usable`` is a condition on the labels' doc_id. Rows without a label or id
    are left out; a document labelled more than once is toxic if any label says so.
    """
    marked = labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    marked = marked.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, TRAINING_DOCUMENTS / max(marked.count(), 1))
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(picked), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Fit a model on the labelled documents that ``usable`` allows.

    With labels of one kind only, or none, every text gets the share of toxic
    ones as its score (0 without any label).
    """
    train = stored(training_documents(docs, labels, usable), "toxicity-training")
    sizes = {r.toxic: r["count"] for r in train.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        share = n_toxic / max(n_toxic + n_clean, 1)
        return ToxicityModel({}, 1.0, 1.0, math.log(max(share, 1e-9) / max(1 - share, 1e-9)), 0.0)

    counted = train.mapInPandas(_count_units, "unit string, toxic int, documents long")
    of_kind = [F.sum(F.when(F.col("toxic") == k, F.col("documents")).otherwise(0)) for k in (1, 0)]
    units = counted.groupBy("unit").agg(of_kind[0].alias("toxic"), of_kind[1].alias("clean"))

    def weights(toxic: pd.Series, clean: pd.Series) -> pd.DataFrame:
        fewer = (clean - 1).clip(0)
        return pd.DataFrame({
            "all": word_weights(toxic, clean, n_toxic, n_clean),
            "but_a_clean": word_weights(toxic, fewer, n_toxic, n_clean - 1),
            "but_a_toxic": word_weights(toxic - 1, clean, n_toxic - 1, n_clean),
        })

    of_units = F.pandas_udf(weights, "all double, but_a_clean double, but_a_toxic double")
    best = (
        units.where("toxic > 1")
        .select("unit", of_units("toxic", "clean").alias("w"))
        .select("unit", "w.*")
        .where(F.col("but_a_clean") >= LEAST_WEIGHT)
        .collect()
    )
    kept = lambda k: {r.unit: r[k] for r in best if r[k] >= LEAST_WEIGHT}
    from_others = [kept("but_a_clean"), kept("but_a_toxic")]

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicons = [Weights(units) for units in from_others]
        for batch in frugally(batches):
            words = [words_of(text) for text in batch.text]
            found = [passages(lexicons[t], w) for t, w in zip(batch.toxic, words, strict=True)]
            totals = [[total for *_, total in f] for f in found]
            yield pd.DataFrame({"toxic": batch.toxic, "n": list(map(len, words)), "totals": totals})

    held = train.mapInPandas(weigh, "toxic int, n long, totals array<double>").toPandas()
    clean = held[held.toxic == 0]
    by_chance = np.concatenate([np.ones(1), *clean.totals])
    model = ToxicityModel(
        kept("all"), len(by_chance) / (1 + clean.n.sum()), len(by_chance) / by_chance.sum(), 0, 1
    )
    evidence = [
        model.evidence([(0, 0, t) for t in totals], n)
        for totals, n in zip(held.totals, held.n, strict=True)
    ]
    fitted = _logistic_fit(np.array(evidence), held.toxic.to_numpy(float))
    return ToxicityModel(model.units, model.chance, model.decay, *fitted)


TOXICITY = (
    "struct<score:double,passages:array<struct<first_word:bigint,last_word:bigint,total:double>>>"
)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Score of a text (0 to 1) and its passages that are rarer than chance explains.

    A null or empty text has no passage and the lowest score.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = Weights(model.units)
        for texts in frugally(batches):
            rows = []
            for text in texts:
                words = words_of(text)
                found = passages(weights, words)
                score = model.probability(model.evidence(found, len(words)))
                spans = [
                    (a, b - 1, total)
                    for a, b, total in found
                    if model.evidence([(a, b, total)], len(words)) > 0
                ]
                rows.append((score, spans))
            yield pd.DataFrame(rows, columns=["score", "passages"])
    return F.pandas_udf(score, TOXICITY)(text)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its toxicity score, learned from four fifths of the labels.

    Documents whose id has a CRC-32 divisible by five are held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs, labels, ~held_out)
    scored = docs.select("doc_id", toxicity(model).alias("found"))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.passages",
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't more likely toxic than not, with their columns as they were."""
    model = learn_toxicity(docs, labels, F.lit(True))
    found = free_name(docs, "toxicity")
    return (
        docs.withColumn(found, toxicity(model)).where(F.col(f"{found}.score") < 0.5).drop(found)
    )
