"""Bounded training samples, and small linear models fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_training_part(id_column: str | Column) -> Column:
    """True for the four fifths of all ids that models may learn from."""
    return F.crc32(F.col(id_column).cast("string") if isinstance(id_column, str) else id_column.cast("string")) % 5 != 0


def sample_by_class(rows: DataFrame, class_column: str, id_column: str, per_class: int, in_all: int | None = None) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of each class, the same ones in every run, and the size of each class.

    Rows are chosen by a hash of their id, in proportion to the class's size, so
    one count and one filter do; a class with fewer rows is kept whole. With very many
    classes each gives fewer rows, but no less than a tenth of ``per_class``, so that
    there are about ``in_all`` together. Every class is there; their names go through the driver.
    """
    rows = rows.where(F.col(class_column).isNotNull())
    counts = dict(rows.groupBy(class_column).count().orderBy(F.desc("count"), class_column).collect())
    if in_all is not None:
        per_class = min(per_class, max(in_all // max(len(counts), 1), per_class // 10))
    place = F.pmod(F.xxhash64(F.lit("training"), id_column), F.lit(1 << 30)) / float(1 << 30)
    kind = rows.schema[class_column].dataType.simpleString()
    sizes = rows.sparkSession.createDataFrame(list(counts.items()), f"class_value {kind}, class_size long")
    chosen = (F.col(class_column) == F.col("class_value")) & (place < per_class / F.col("class_size"))
    return rows.join(F.broadcast(sizes), chosen, "left_semi"), counts


def labelled_texts(texts: DataFrame, labels: DataFrame, class_column: str, per_class: int) -> tuple[DataFrame, dict]:
    """``doc_id``, the class and ``text`` of a sample of the labelled documents, and the size of each class.

    The sample is bounded by ``per_class``, so its ids are sent to the scan of the texts.
    """
    labels = labels.select("doc_id", class_column).dropDuplicates(["doc_id"])
    sample, counts = sample_by_class(labels, class_column, "doc_id", per_class)
    return F.broadcast(sample).join(texts.where("text IS NOT NULL").select("doc_id", "text"), "doc_id"), counts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(
    x: np.ndarray | list[np.ndarray], y: np.ndarray, weight: np.ndarray | None = None, lasso: float = 0.0, ridge: float = 1e-4, steps: int = 300
) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by accelerated proximal gradient.

    ``lasso`` sets small weights to exactly zero; the intercept is never penalised.
    ``x`` may be a list of blocks of columns, which are put together only once.
    """
    x = np.hstack([*(x if isinstance(x, list) else [x]), np.ones((len(y), 1))]).astype(np.float64, copy=False)
    weight = np.full(len(y), 1 / max(len(y), 1)) if weight is None else weight / weight.sum()
    w = np.zeros(x.shape[1])
    if not len(y):
        return w
    probe = np.ones(x.shape[1])
    for _ in range(20):  # largest curvature, by power iteration
        probe = x.T @ (weight * (x @ probe))
        probe /= np.linalg.norm(probe)
    rate = 1 / (0.3 * np.linalg.norm(x.T @ (weight * (x @ probe))) + ridge)
    ahead, speed = w.copy(), 1.0
    for _ in range(steps):
        step = ahead - rate * (x.T @ (weight * (sigmoid(x @ ahead) - y)) + ridge * np.append(ahead[:-1], 0))
        step[:-1] = np.sign(step[:-1]) * np.maximum(np.abs(step[:-1]) - rate * lasso, 0)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, w, speed = step + (speed - 1) / faster * (step - w), step, faster
    return w
