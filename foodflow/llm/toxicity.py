"""Toxicity of documents by a chain of linear classifiers.

The categories are predicted one after another, and each model also sees the
probabilities of the categories before it. While training, those probabilities
come from models that have not seen the document (out of fold), so later models
learn from inputs as uncertain as they will meet.

A document is described by which words, and which first five bytes of words, it
holds; those that tell toxic texts from others best are kept. Whether it holds any
term that hardly ever occurs in other texts is a feature of its own, so that one
insult in a long text is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.llm.text import ALNUM_WORD, struct_of, text_slices, with_text_results, words_of
from foodflow.llm.training import fit_logistic, labelled_texts, sigmoid
from foodflow.sources.tables import table_path

CATEGORIES = ("toxic", "severe")

#: So many words and stems are kept at most.
TERMS = 600

#: Terms in fewer documents are compared only if they are in toxic ones more often than by chance.
LEAST_DOCS = 5

#: Most words are ruled out by so many bits of their hash; the others are compared by the whole hash.
SLOT_BITS = 20


def _terms(texts: pa.Array):
    """For each slice of documents: how many there are, and (document, term) of all words and stems."""
    for text in text_slices(texts):
        words = words_of(text, ALNUM_WORD, stem_bytes=5)
        yield len(text), np.concatenate([words.doc, words.doc]), np.concatenate([words.hash, ~words.stem]).view(np.int64)


def _slots(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.uint64) >> np.uint64(64 - SLOT_BITS)


@dataclass
class ToxicityChain:
    terms: np.ndarray
    telling: np.ndarray
    models: list[np.ndarray]

    def probabilities(self, held: np.ndarray) -> np.ndarray:
        """A column for each category, from a row of 0 and 1 for each document."""
        held = with_telling(held, self.telling)
        found = np.zeros((len(held), 0))
        for weights in self.models:
            found = np.column_stack([found, sigmoid(np.hstack([held, found]) @ weights[:-1] + weights[-1])])
        return found


def with_telling(held: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """The terms held, and whether any telling one is among them."""
    return np.column_stack([held, held[:, telling].any(axis=1)])


def count_terms(docs: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms, and how many of the other and of the toxic documents hold each."""
    # A document holds a term once, so each class is counted by itself, in half the space.
    held = [[docs[i] for i in np.flatnonzero(toxic == k)] or [np.zeros(0, np.int64)] for k in (0, 1)]
    counted = [np.unique(np.concatenate(h), return_counts=True) for h in held]
    terms = np.union1d(counted[0][0], counted[1][0])
    with_term = [np.zeros(len(terms), dtype=np.int32) for _ in counted]
    for total, (own, count) in zip(with_term, counted):
        total[np.searchsorted(terms, own)] = count
    return terms, *with_term


def best_terms(terms: np.ndarray, with_term: list[np.ndarray], docs: list[int], all_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """The terms whose share among toxic and other documents differs most surely, and which are telling.

    A telling term is twenty times as frequent in toxic documents, and is in so many
    of them that chance wouldn't do that to any of ``all_terms``. ``docs`` are the numbers
    of other and toxic documents; ``terms`` ascend, and may lack those that are too rare.
    """
    size = [max(n, 1) for n in docs]
    beyond_chance = with_term[1] * np.log(sum(docs) / size[1]) > 1 + np.log(max(all_terms, 1))
    possible = (with_term[0] + with_term[1] >= LEAST_DOCS) | beyond_chance  # most terms are too rare to be compared
    terms, beyond_chance, *with_term = (x[possible] for x in (terms, beyond_chance, *with_term))
    clean, bad = ((w + 0.5) / (n + 1) for w, n in zip(with_term, size))
    surety = np.abs(bad - clean) / np.sqrt(clean * (1 - clean) / size[0] + bad * (1 - bad) / size[1])
    surety[with_term[0] + with_term[1] < LEAST_DOCS] = 0
    telling = (bad > 20 * clean) & beyond_chance
    best = np.argsort(-surety - 1e6 * telling, kind="stable")[:TERMS]
    best = np.sort(best[(surety[best] > 4) | telling[best]])
    return terms[best], telling[best]


def choose_terms(docs: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best terms of documents in memory, each given by its distinct terms."""
    terms, *with_term = count_terms(docs, toxic)
    return best_terms(terms, with_term, [int((toxic == k).sum()) for k in (0, 1)], len(terms))


def choose_sample_terms(sample: DataFrame, docs: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The best terms of the rows of ``sample`` (``toxic``, ``terms``), counted by the tasks that hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = count_terms(_unpacked(batch.column("terms")), batch.column("toxic").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["term", "clean", "bad"])

    counts = sample.select("toxic", "terms").mapInArrow(count, "term long, clean int, bad int")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad")).persist(StorageLevel.MEMORY_AND_DISK)
    all_terms = counts.count()
    least_bad = np.log(max(all_terms, 1)) / np.log(sum(docs) / docs[1])  # fewer are never beyond chance
    rows = counts.where((F.col("clean") + F.col("bad") >= LEAST_DOCS) | (F.col("bad") >= float(least_bad))).collect()
    counts.unpersist()
    terms, *with_term = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T
    return best_terms(terms, with_term, docs, all_terms)


def fit_chain(held: np.ndarray, labels: np.ndarray, folds: int = 3) -> list[np.ndarray]:
    """Models of the categories in the columns of ``labels``, each fed with out-of-fold results of those before."""
    fold = np.arange(len(held)) % folds
    models, earlier = [], np.zeros((len(held), 0))
    for target in labels.T:
        inputs = lambda rows: [held[rows], earlier[rows]]
        unseen = np.zeros(len(held))
        for k in range(folds):
            weights = fit_logistic(inputs(fold != k), target[fold != k], lasso=1e-5, ridge=1e-6)
            unseen[fold == k] = sigmoid(np.hstack(inputs(fold == k)) @ weights[:-1] + weights[-1])
        models.append(fit_logistic(inputs(slice(None)), target, lasso=1e-5, ridge=1e-6))
        earlier = np.column_stack([earlier, unseen])
    return models


def _unpacked(terms: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.int64) for x in terms.to_pylist()]


def _held(sample: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of 0 and 1 for each document, in bytes, and which documents are toxic; in the same order in every run."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.packbits(np.isin(terms, d)).tobytes() for d in _unpacked(batch.column("terms"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(held, pa.binary())], names=["doc_id", "toxic", "held"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(find, f"doc_id {kind}, toxic int, held binary").collect())
    bits = np.frombuffer(b"".join(r.held for r in rows), dtype=np.uint8).reshape(len(rows), -1)
    return np.unpackbits(bits, axis=1, count=len(terms)), np.array([r.toxic for r in rows], dtype=np.int64)


def score_toxicity(docs: DataFrame, texts: DataFrame, labels: DataFrame, per_class: int = 2500) -> DataFrame:
    """The probability of each toxicity category, for every whole text of ``docs``.

    The chain learns from about ``per_class`` documents of ``texts`` (``doc_id``,
    ``text``) for either value of ``toxic`` in ``labels`` (``doc_id``, ``toxic``). Its
    second category, severe, holds the half of the toxic documents with the most
    different toxic terms. Returns ``row`` (a struct of all columns of ``docs``, so no
    name can clash), ``toxic``, ``severe`` and ``rejected`` (``toxic`` of one half or more).

    A null or empty text holds no terms and is not rejected. Nothing is rejected if
    no document is labelled toxic. An empty table gives an empty result.
    """
    sample, sizes = labelled_texts(texts, labels.where("toxic IN (0, 1)"), "toxic", per_class)

    def collect_terms(column: pa.Array) -> pa.StructArray:
        lists = []
        for n, doc, term in _terms(column):
            order = np.lexsort((term, doc))
            doc, term = doc[order], term[order]
            new = np.append(True, (doc[1:] != doc[:-1]) | (term[1:] != term[:-1]))[: len(doc)]
            lists += np.split(term[new], np.searchsorted(doc[new], np.arange(1, n)))
        return struct_of(terms=pa.array([x.tobytes() for x in lists], pa.binary()))

    # The terms stay with the tasks; only counts of the frequent ones, and which documents hold the best, are collected.
    found = with_text_results(sample, collect_terms, "terms: binary")
    found = found.select("row.doc_id", F.col("row.toxic").cast("int").alias("toxic"), "found.terms").persist(StorageLevel.MEMORY_AND_DISK)
    classes = dict(found.groupBy("toxic").count().collect())
    chain = ToxicityChain(np.zeros(0, np.int64), np.zeros(0, bool), [np.array([0.0, -30.0]), np.array([0.0, 0.0, -30.0])])
    if len(classes) == 2:
        chain.terms, chain.telling = choose_sample_terms(found, [classes[0], classes[1]])
        held, toxic = _held(found, chain.terms)
        different = held[:, held[toxic == 1].mean(axis=0) > held[toxic == 0].mean(axis=0)].sum(axis=1)
        severe = (toxic == 1) & (different > np.median(different[toxic == 1]))
        chain.models = fit_chain(with_telling(held, chain.telling), np.column_stack([toxic, severe]))
        shift = np.log(sizes[1] / sizes[0]) - np.log(toxic.sum() / (len(toxic) - toxic.sum()))
        chain.models[0][-1] += shift  # from the sample's share of toxic texts to the true one
    found.unpersist()

    def score(column: pa.Array) -> pa.StructArray:
        possible = np.zeros(1 << SLOT_BITS, dtype=bool)
        possible[_slots(chain.terms)] = True
        results = [np.zeros((0, len(CATEGORIES)))]
        for n, doc, term in _terms(column):
            some = possible[_slots(term)]
            doc, term = doc[some], term[some]
            at = np.searchsorted(chain.terms, term)
            same = np.append(chain.terms, 0)[at] == term
            held = np.zeros((n, len(chain.terms) + 1))
            held[doc[same], at[same]] = 1
            held = held[:, :-1]
            results.append(chain.probabilities(held))
        return struct_of(**dict(zip(CATEGORIES, np.concatenate(results).T)))

    scored = with_text_results(docs, score, ", ".join(f"{c}: double" for c in CATEGORIES))
    return scored.select("row", "found.*", (F.col("found.toxic") >= 0.5).alias("rejected"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = score_toxicity(docs, docs, spark.read.parquet(table_path(folder, "labels")))
    return found.select("row.doc_id", "toxic", "severe", "rejected")
