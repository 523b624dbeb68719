"""Word and byte tables of Arrow text columns, computed for many documents at once.

Every function works on the UTF-8 bytes behind a batch, so the cost per word is
a few array operations. A batch is cut into slices of whole documents of a few
megabytes, and long documents are hashed in blocks that end between words, so
memory follows the slice, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Letter case folded for A-Z only.
FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[65:91] += 32

#: Bytes of words that end at a space or one of the control characters tab to carriage return.
SPACED_WORD = np.ones(256, dtype=bool)
SPACED_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of a-z, 0-9 and everything beyond ASCII (after folding A-Z).
ALNUM_WORD = np.zeros(256, dtype=bool)
ALNUM_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            cls.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
            cls.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE_INVERSE)]), dtype=np.uint64)
        return cls.up, cls.down


@dataclass
class TextSlice:
    """Some consecutive documents of a batch: their bytes, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Slices of whole documents, each up to ``max_bytes`` or one longer document. Null is empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1].astype(np.int64) - int(offsets[first]))
        first = last


@dataclass
class Words:
    """Words of a slice in text order: document number, byte range, hash, and hash of the first bytes."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    stem: np.ndarray | None

    def per_doc(self, docs: int) -> np.ndarray:
        return np.bincount(self.doc, minlength=docs)


def words_of(text: TextSlice, is_word: np.ndarray, fold: np.ndarray = FOLD_ASCII, stem_bytes: int = 0) -> Words:
    """The maximal runs of word bytes of each document, with 64-bit hashes of the folded words."""
    parts, at, size = [], 0, len(text.data)
    while at < size:
        stop = min(at + BLOCK_BYTES, size)
        while stop < size:  # end the block between two words
            gaps = np.flatnonzero(~is_word[fold[text.data[max(at, stop - 4096) : stop]]])
            if len(gaps):
                stop = max(at, stop - 4096) + int(gaps[-1]) + 1
                break
            stop = min(stop + BLOCK_BYTES, size)
        parts.append(_block_words(text, at, stop, is_word, fold, stem_bytes))
        at = stop
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64), none.astype(np.uint64) if stem_bytes else None)
    start, end, hashed, stem = (np.concatenate(x) if x[0] is not None else None for x in zip(*parts))
    return Words(np.searchsorted(text.offsets, start, side="right") - 1, start, end, hashed, stem)


def _block_words(text: TextSlice, at: int, stop: int, is_word, fold, stem_bytes: int):
    data = fold[text.data[at:stop]]
    inside = is_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = text.offsets[np.searchsorted(text.offsets, at) : np.searchsorted(text.offsets, stop, side="right")] - at
    first, last = edges[edges < stop - at], edges[edges > 0] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashed = mix((sums[end] - sums[start]) * down[start])
    stem = mix((sums[np.minimum(end, start + stem_bytes)] - sums[start]) * down[start]) if stem_bytes else None
    return start + at, end + at, hashed, stem


def with_text_results(
    docs: DataFrame, compute: Callable[[pa.Array], pa.StructArray], schema: str, text: str = "text"
) -> DataFrame:
    """Add what ``compute`` finds in column ``text`` to every row.

    Returns two columns: ``row``, a struct of all columns of ``docs`` as they are,
    and ``found``, a struct of type ``schema``. Keeping them apart means that no
    column of ``docs`` can clash with a result.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            yield pa.RecordBatch.from_arrays([rows, compute(rows.field(position))], names=["row", "found"])

    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, found struct<{schema}>")


def struct_of(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], names=list(columns))
