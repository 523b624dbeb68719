"""Document quality from a sparse ensemble of rules over simple statistics.

Small decision trees are grown on random parts of the labelled texts. Every path
from a root is a rule, a conjunction of bounds on statistics. A logistic
regression with a lasso penalty keeps the few rules that matter, and these are
compiled into one Spark column expression.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.llm.text import SPACED_WORD, TextSlice, struct_of, text_slices, with_text_results, words_of
from foodflow.llm.training import fit_logistic, in_training_part, labelled_texts
from foodflow.sources.tables import table_path

#: What is measured of each text.
STATISTICS = (
    "words", "word_length", "longest_word", "distinct_words", "repeated_words", "upper", "digits", "marks",
    "sentence_ends", "separators", "beyond_ascii", "lines", "short_words",
)

#: A rule: bounds (statistic, whether it lies above, threshold) that hold together.
Rule = tuple[tuple[int, bool, float], ...]


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    for a, b in ranges:
        found[a : b + 1] = True
    return found


BYTE_CLASSES = (
    _byte_class((65, 90)),
    _byte_class((48, 57)),
    _byte_class((33, 47), (58, 64), (91, 96), (123, 126)),
    _byte_class((46, 46), (63, 63)),
    _byte_class((124, 124), (9, 9)),
    _byte_class((128, 255)),
    _byte_class((10, 10)),
)


def statistics(text: TextSlice) -> np.ndarray:
    """A row of STATISTICS for each document: the number of words, lengths, and shares of words or bytes."""
    words = words_of(text, SPACED_WORD)
    n, size = len(text), np.maximum(np.diff(text.offsets), 1)
    count = words.per_doc(n)
    some = np.maximum(count, 1)
    length = words.end - words.start
    total = lambda values: np.bincount(words.doc, weights=values, minlength=n)
    bounds = np.concatenate([[0], np.cumsum(count)])
    distinct, longest = np.zeros(n), np.zeros(n)
    for k in np.flatnonzero(count):
        own = slice(bounds[k], bounds[k + 1])
        distinct[k] = 1 + np.count_nonzero(np.diff(np.sort(words.hash[own])))
        longest[k] = length[own].max()
    again = np.zeros(len(length))
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    shares = []
    for kind in BYTE_CLASSES:
        sums = np.concatenate([[0], np.cumsum(kind[text.data])])
        shares.append((sums[text.offsets[1:]] - sums[text.offsets[:-1]]) / size)
    return np.stack(
        [count, total(length) / some, longest, distinct / some, total(again) / some, *shares, total(length <= 2) / some], axis=1
    )


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int, path: Rule = ()) -> list[Rule]:
    """The paths to all nodes of a tree whose splits lower the squared error most."""
    if depth == 0 or len(y) < 40 or y.min() == y.max():
        return []
    best = (1e-9, 0, 0.0)
    for k in rng.permutation(x.shape[1])[: max(3, x.shape[1] // 2)]:
        order = np.argsort(x[:, k], kind="stable")
        value, left = x[order, k], np.cumsum(y[order])[:-1]
        n = np.arange(1, len(y))
        gain = left**2 / n + (y.sum() - left) ** 2 / (len(y) - n) - y.sum() ** 2 / len(y)
        gain[(value[1:] <= value[:-1]) | (n < 10) | (len(y) - n < 10)] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], int(k), float((value[at] + value[at + 1]) / 2))
    if best[0] <= 1e-9:
        return []
    _, k, threshold = best
    above = x[:, k] > threshold
    rules = []
    for side, part in ((True, above), (False, ~above)):
        rule = (*path, (k, side, threshold))
        rules += [rule, *_grow(x[part], y[part], rng, depth - 1, rule)]
    return rules


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(and_, [(x[:, k] > t) == above for k, above, t in rule])


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, lasso: float = 1e-3) -> tuple[list[tuple[Rule, float]], float]:
    """Rules with non-zero weights, and the intercept."""
    rng = np.random.default_rng(7)
    rules: dict[Rule, None] = {}
    for _ in range(trees if len(y) else 0):
        part = rng.random(len(y)) < 0.5
        rules |= dict.fromkeys(_grow(x[part], y[part], rng, depth) if part.any() else [])
    matrix = np.stack([holds(r, x) for r in rules], axis=1) if rules else np.zeros((len(y), 0))
    weights = fit_logistic(matrix, y, lasso=lasso)
    return [(r, float(w)) for r, w in zip(rules, weights) if w], float(weights[-1])


def compile_rules(rules: list[tuple[Rule, float]], intercept: float, statistic: list[Column]) -> Column:
    """The ensemble's probability as a Spark column expression."""
    total = F.lit(intercept)
    for rule, weight in rules:
        bounds = [statistic[k] > t if above else statistic[k] <= t for k, above, t in rule]
        total += F.when(reduce(and_, bounds), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """The probability that a text is of good quality, for every whole text.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (1
    good, 0 bad). The model learns from about ``per_class`` texts of either kind and is
    then set to their true proportion. Returns ``row`` (a struct of all columns of ``docs``, so no name can
    clash) and ``score``. A null text counts as empty; if nothing is labelled, every
    score is 0.5. An empty table gives an empty result.
    """

    def measure(texts: pa.Array) -> pa.StructArray:
        values = np.concatenate([np.zeros((0, len(STATISTICS))), *map(statistics, text_slices(texts))])
        return struct_of(**dict(zip(STATISTICS, values.T)))

    schema = ", ".join(f"{s}: double" for s in STATISTICS)
    sample, sizes = labelled_texts(docs, labels.where("quality IN (0, 1)"), "quality", per_class)
    train = with_text_results(sample, measure, schema).select("row.doc_id", "row.quality", "found.*").collect()
    train = np.array(sorted(tuple(r) for r in train), dtype=np.float64).reshape(-1, 2 + len(STATISTICS))
    y = train[:, 1]
    rules, intercept = fit_rules(train[:, 2:], y)
    if 0 < y.sum() < len(y):  # from the sample's share of good texts to the true one
        intercept += float(np.log(sizes[1] / sizes[0]) - np.log(y.sum() / (len(y) - y.sum())))
    found = with_text_results(docs, measure, schema)
    return found.select("row", compile_rules(rules, intercept, [F.col(f"found.{s}") for s in STATISTICS]).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from labels outside the held-out fifth."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).where(in_training_part("doc_id"))
    found = score_quality(docs, labels)
    return found.select(
        "row.doc_id", (~in_training_part("row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
