"""Language identification with a string kernel.

Two texts are as alike as the share of byte n-grams of two and three bytes that
occur in both (a blended-spectrum presence kernel). A few texts serve as
landmarks (Nystroem's method): every text is described by its kernel with these,
and a ridge regression for each language reads the language from that. Scoring a
batch of texts is two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.llm.text import FOLD_ASCII, struct_of, text_slices, with_text_results
from foodflow.llm.training import in_training_part, sample_by_class
from foodflow.sources.tables import table_path

#: N-grams are hashed to this many bits of a presence vector (a power of two).
PRESENCE_BITS = 13

#: Texts scored at once.
ROWS = 256

#: Texts that serve as landmarks: so many, or more if there are many languages.
LANDMARKS, LANDMARKS_PER_LANGUAGE = 96, 4

#: Texts to learn from, in all languages together. Each language has a tenth of its usual number at least.
TRAINING_TEXTS = 20_000


def presence(texts: pa.Array):
    """Presence vectors of the n-grams of all texts, some rows of 0 and 1 at a time."""
    for text in text_slices(texts):
        data = FOLD_ASCII[text.data].astype(np.uint32)
        pairs = data[:-1] << np.uint32(8) | data[1:]
        triples = pairs[:-1] << np.uint32(8) | data[2:]
        codes = [((c + np.uint32(n << 28)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - PRESENCE_BITS) for n, c in ((2, pairs), (3, triples))]
        for first in range(0, len(text), ROWS):
            rows = np.zeros((min(ROWS, len(text) - first), 1 << PRESENCE_BITS), dtype=np.float32)
            for k, row in enumerate(rows):
                begin, end = text.offsets[first + k], text.offsets[first + k + 1]
                for n, code in enumerate(codes, 2):
                    row[code[begin : max(begin, end - n + 1)]] = 1
            yield rows


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, rows: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(rows.sum(axis=1), 1))
        return rows @ self.landmarks / size[:, None]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.kernel(rows) @ self.weights, 0, 1)


def unpacked(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, axis=1).astype(np.float32)


def fit_language_model(packed: np.ndarray, languages: list[str], ridge: float = 1e-2) -> LanguageModel:
    """Fit on presence vectors, eight numbers to a byte, and the language of each.

    Landmarks are spread over the languages, and each language has some.
    """
    names, target = np.unique(np.array(languages, dtype=object).astype(str), return_inverse=True)
    turn = np.empty(len(target), dtype=np.int64)  # the how many-th text of its language each is
    by_language = np.argsort(target, kind="stable")
    sizes = np.bincount(target, minlength=len(names))
    turn[by_language] = np.arange(len(target)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    marks = unpacked(packed[np.argsort(turn, kind="stable")[: max(LANDMARKS, LANDMARKS_PER_LANGUAGE * len(names))]])
    model = LanguageModel(list(names), (marks / np.sqrt(np.maximum(marks.sum(axis=1), 1))[:, None]).T, np.zeros((len(marks), len(names)), np.float32))
    if len(packed):
        value, vector = np.linalg.eigh(model.kernel(marks).astype(np.float64))
        used = value > 1e-6 * value[-1]
        spread = vector[:, used] / np.sqrt(value[used])
        gram, answer = ridge * np.eye(spread.shape[1]), np.zeros((spread.shape[1], len(names)))
        for at in range(0, len(packed), 1000):
            features, of = model.kernel(unpacked(packed[at : at + 1000])) @ spread, target[at : at + 1000]
            weighted = features / sizes[of][:, None]  # each language weighs the same
            gram += features.T @ weighted
            np.add.at(answer.T, of, weighted)
        model.weights = (spread @ np.linalg.solve(gram, answer)).astype(np.float32)
    return model


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 500, text_column: str = "text") -> DataFrame:
    """The language of every whole text.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; the model learns from about
    ``per_language`` of its texts in each language, fewer if there are very many languages,
    and knows every language that is labelled. Returns ``row`` (a struct of all
    columns of ``docs``, so no name can clash), ``lang_pred`` and ``score`` (0 to 1).
    A text that is null or holds no letter is ``und`` with score 0, and so is every
    text if nothing is labelled. An empty table gives an empty result.
    """
    sample, _ = sample_by_class(labelled.where("text IS NOT NULL"), "lang", "doc_id", per_language, TRAINING_TEXTS)

    def pack(texts: pa.Array) -> pa.StructArray:
        bits = [np.packbits(rows.astype(bool), axis=1) for rows in presence(texts)]
        return struct_of(bits=pa.array([r.tobytes() for b in bits for r in b], pa.binary()))

    found = with_text_results(sample.select("doc_id", "lang", "text"), pack, "bits: binary")
    train = found.select("row.doc_id", "row.lang", "found.bits").collect()
    train.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.bits))
    packed = np.frombuffer(b"".join(r.bits for r in train), dtype=np.uint8).reshape(len(train), (1 << PRESENCE_BITS) // 8)
    model = fit_language_model(packed, [r.lang for r in train])

    def score(texts: pa.Array) -> pa.StructArray:
        if not model.languages:
            return struct_of(lang=pa.array(["und"] * len(texts), pa.string()), score=np.zeros(len(texts)))
        scores = np.concatenate([np.zeros((0, len(model.languages))), *map(model.scores, presence(texts))])
        best = scores.argmax(axis=1)
        return struct_of(lang=pa.array([model.languages[k] for k in best], pa.string()), score=scores.max(axis=1, initial=0).astype(np.float64))

    found = with_text_results(docs, score, "lang: string, score: double", text_column)
    has_letter = F.coalesce(F.col(f"row.`{text_column}`").rlike(r"\p{L}"), F.lit(False))
    return found.select(
        "row",
        F.when(has_letter, F.col("found.lang")).otherwise("und").alias("lang_pred"),
        F.when(has_letter, F.col("found.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labelled = docs.where(in_training_part("doc_id")).select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), labelled)
    return found.select("row.doc_id", (~in_training_part("row.doc_id")).alias("held_out"), "lang_pred", "score")
