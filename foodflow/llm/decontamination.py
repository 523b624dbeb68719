"""Find test passages in training documents, by Wu-Manber multi-pattern search over words.

Every window of consecutive words of a test item is a pattern. While scanning a
document, the two words at the end of the current position select a shift: how
far the next position can lie without missing any pattern. Two words that no
pattern holds allow the longest shift. Where the shift is zero, the two words
select the patterns that end with them, and these are compared with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.llm.text import ALNUM_WORD, mix, text_slices, words_of
from foodflow.session import fresh_path
from foodflow.sources.tables import table_path

#: Characters of test items searched for in one pass over the documents, which bounds what is sent to every task.
PASS_CHARS = 20_000_000

#: Bits of the shift table's index.
SHIFT_BITS = 18


def _pairs(words: np.ndarray) -> np.ndarray:
    """For each word, a hash of it and the word before."""
    before = np.concatenate([[np.uint64(0)], words[:-1]]) if len(words) else words
    return mix(before * np.uint64(0x9FB21C651E98DF25) + words)


class WindowSearch:
    """Patterns of one length, ready for the search."""

    def __init__(self, length: int, windows: dict[bytes, set[str | None]]):
        self.length = length
        self.items = windows
        span = min(length, 2)
        self.shift = np.full(1 << SHIFT_BITS, length - span + 1, dtype=np.uint8 if length < 250 else np.int64)
        self.endings: dict[int, set[bytes]] = {}
        blocks = np.array([self._blocks(np.frombuffer(w, dtype=np.uint64)) for w in windows])
        for at in range(span - 1, length):
            np.minimum.at(self.shift, self._slot(blocks[:, at]), length - 1 - at)
        for window, block in zip(windows, blocks[:, -1].tolist()):
            self.endings.setdefault(block, set()).add(window)

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        return _pairs(words) if self.length > 1 else words

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def scan(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, set[str | None]]]:
        """Document, first word and items of every occurrence."""
        blocks = self._blocks(words)
        shifts = self.shift[self._slot(blocks)].tolist() if self.shift.itemsize > 1 else self.shift[self._slot(blocks)].tobytes()
        back = self.length - 1
        for doc, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            at = begin + back
            while at < end:
                if step := shifts[at]:
                    at += step
                    continue
                if ending := self.endings.get(int(blocks[at])):
                    window = words[at - back : at + 1].tobytes()
                    if window in ending:
                        yield doc, at - back, self.items[window]
                at += 1


def build_searches(items: list[tuple[str | None, str]], window: int) -> list[WindowSearch]:
    """Searches for all windows of the items, one for each pattern length.

    An item of fewer words than ``window``, but not none, is one pattern of its own length.
    """
    patterns: dict[int, dict[bytes, set[str | None]]] = {}
    for item, text in items:
        words = np.concatenate([words_of(s, ALNUM_WORD).hash for s in text_slices(pa.array([text], pa.string()))])
        length = min(window, len(words))
        for k in range(len(words) - length + 1 if length else 0):
            patterns.setdefault(length, {}).setdefault(words[k : k + length].tobytes(), set()).add(item)
    return [WindowSearch(length, windows) for length, windows in sorted(patterns.items())]


def _scan(searches: list[WindowSearch], position: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, items, counts = [], [], []
            for text in text_slices(batch.column("row").field(position)):
                words = words_of(text, ALNUM_WORD)
                size = words.per_doc(len(text))
                bounds = np.concatenate([[0], np.cumsum(size)])
                counts.append(size)
                hit: list[set[int]] = [set() for _ in range(len(text))]
                found: list[set[str]] = [set() for _ in range(len(text))]
                for search in searches:
                    for doc, at, of in search.scan(words.hash, bounds):
                        first = at - int(bounds[doc])
                        hit[doc].update(range(first, first + search.length))
                        found[doc].update(of)
                hits += [sorted(h) for h in hit]
                items += [sorted(i for i in f if i is not None) for f in found]
            counts = np.concatenate(counts) if counts else np.zeros(0)
            new = [pa.array(counts.astype(np.int64)), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=["row", "hits", "items", "n_words", "more_hits", "more_items"])

    return run


def find_test_passages(docs: DataFrame, tests: DataFrame, window: int = 13, text_column: str = "text") -> DataFrame:
    """Search every document for windows of ``window`` words of the test items.

    ``tests`` has ``item_id`` and ``text``. Returns ``row`` (a struct of all columns
    of ``docs``, so no name can clash) and ``n_words``, ``hits`` (numbers of the
    words that lie in an occurrence, from 0), ``items`` (ids, as text and sorted, of
    the items that occur) and ``contaminated``: a twentieth of the words or more is hit.

    * Words are runs of letters a-z, digits and characters beyond ASCII, A-Z lower-cased.
    * A null or empty document has no words and is clean; such a test item matches nothing.
    * A test item without an id marks words but isn't listed. Repeated items count once.
    * Without documents the result is empty; without test items every document is clean.
    """
    tests = tests.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    chars = tests.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + chars // PASS_CHARS
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.array().cast("array<long>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    found_schema = found.schema
    row_type = found.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, hits array<long>, items array<string>, n_words long, more_hits array<long>, more_items array<string>"
    for k in range(passes):
        part = tests.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        found = found.mapInArrow(_scan(build_searches([tuple(r) for r in part], window), docs.columns.index(text_column)), schema)
        merged = [F.array_sort(F.array_union(c, f"more_{c}")).alias(c) if passes > 1 else F.col(f"more_{c}").alias(c) for c in ("hits", "items")]
        last = found.select("row", "n_words", *merged)
        if k + 1 < passes:  # written, so that no task holds the patterns of two passes
            path = fresh_path(docs.sparkSession, "test-passages")
            last.select("row", "hits", "items").write.parquet(path)
            found = docs.sparkSession.read.schema(found_schema).parquet(path)
    hit = F.size("hits")
    return last.withColumn("contaminated", (hit > 0) & (20 * hit >= F.col("n_words")))


def joined_digest(texts: Column) -> Column:
    """SHA-256, in lowercase hex, of the texts joined by commas."""
    return F.sha2(F.array_join(texts, ","), 256)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = find_test_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        joined_digest(F.col("items")).alias("items_sha256"),
        "contaminated",
    )
