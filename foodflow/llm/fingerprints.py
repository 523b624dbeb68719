"""Fingerprints of documents that tell how much of one is contained in another.

A text is cut where a gear hash of its last bytes has some bits unset, so a cut
depends on the text around it alone and moves along when text before it changes.
Cuts are rare before a chunk has its normal size and common after (normalised
chunking), so chunks differ little in size. A fingerprint lists the distinct
chunks by digest, with their lengths as weights.

``fingerprint`` and ``containment`` are column functions:

    prints = docs.select("doc_id", fingerprint("text").alias("print"))
    pairs.select(containment("print", "other_print"))
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from foodflow.llm.text import SLICE_BYTES, mix, text_slices

#: Bytes of a chunk: the least (also what the hash of a cut looks back on), the normal number and the most.
LEAST, NORMAL, MOST = 32, 64, 256

#: Hash bits that are unset at a cut, before and after the normal size.
STRICT, LOOSE = 0xFF << 24, 0x0F << 24

_GEAR = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_WEIGHT = mix(np.arange(1, MOST + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D)) | np.uint64(1)

#: One chunk in a fingerprint; nine bytes are twelve characters of Base64.
_ENTRY = np.dtype([("digest", ">u8"), ("length", "u1")])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte a hash of the 32 bytes that end there, the oldest shifted furthest."""
    hashed = _GEAR.astype(np.uint32)[data]
    for step in (1, 2, 4, 8, 16):
        hashed[step:] = hashed[step:] + (hashed[:-step] << np.uint32(step))
    return hashed


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Where the chunks of consecutive texts begin, and the end of the last."""
    hashed = gear_hashes(data)
    loose = np.flatnonzero(hashed & np.uint32(LOOSE) == 0)
    strict = (loose[hashed[loose] & np.uint32(STRICT) == 0] + 1).tolist()
    loose = (loose + 1).tolist()
    never = len(data) + MOST
    strict.append(never)
    loose.append(never)
    bounds = [0]
    for at, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while at < stop:
            end = strict[bisect_left(strict, at + LEAST)]
            if end > at + NORMAL:
                end = loose[bisect_left(loose, at + NORMAL)]
            at = min(end, at + MOST, stop)
            bounds.append(at)
    return bounds


def _chunks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Digest and length of every chunk. A long text is cut in parts, each from a chunk's beginning."""
    found, begin = [], 0
    while begin < len(data):
        end = len(data) if len(offsets) > 2 else min(begin + SLICE_BYTES, len(data))
        part = data[begin:end]
        bounds = np.array(chunk_bounds(part, offsets if len(offsets) > 2 else np.array([0, len(part)])))
        if end < len(data):  # a chunk near the end could go on
            bounds = bounds[bounds <= len(part) - MOST]
        lengths = np.diff(bounds)
        place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
        entries = np.zeros(len(lengths), _ENTRY)
        entries["digest"] = mix(np.add.reduceat(_GEAR[part[: bounds[-1]]] * _WEIGHT[place], bounds[:-1]) + lengths.astype(np.uint64))
        entries["length"] = lengths - 1
        found.append(entries)
        begin += int(bounds[-1])
    return np.concatenate(found) if found else np.zeros(0, _ENTRY)


def _fingerprints(texts: pa.Array) -> pa.Array:
    written = []
    for text in text_slices(texts):
        chunks = _chunks(text.data, text.offsets)
        ends = np.cumsum(chunks["length"].astype(np.int64) + 1)
        parts = np.concatenate([[0], np.searchsorted(ends, text.offsets[1:], side="right")])
        doc = np.repeat(np.arange(len(text)), np.diff(parts))
        order = np.lexsort((chunks["digest"], doc))
        chunks, doc = chunks[order], doc[order]
        new = np.ones(len(chunks), dtype=bool)
        new[1:] = (chunks["digest"][1:] != chunks["digest"][:-1]) | (doc[1:] != doc[:-1])
        chunks, parts = chunks[new], np.searchsorted(doc[new], np.arange(len(text) + 1))
        written += [b64encode(chunks[a:b].tobytes()).decode() for a, b in zip(parts[:-1], parts[1:])]
    return pa.array(written, pa.string())


def _containments(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        if a is None or b is None:
            found.append(None)
        elif a == b:
            found.append(1.0)
        else:
            a, b = (np.frombuffer(b64decode(x), _ENTRY) for x in (a, b))
            weight = a["length"].astype(np.int64) + 1
            shared = np.isin(a["digest"].astype(np.uint64), b["digest"].astype(np.uint64))
            found.append(float(weight[shared].sum() / weight.sum()) if len(a) else 1.0)
    return pa.array(found, pa.float64())


def fingerprint(text: Column | str) -> Column:
    """The distinct chunks of a whole text, by digest, in Base64.

    Equal texts have equal fingerprints. The fingerprint of an empty or null text is empty.
    It has about a sixth of the length of the text, less where the text repeats itself.
    """
    return F.arrow_udf(_fingerprints, "string")(text)


def containment(part: Column | str, whole: Column | str) -> Column:
    """Which share of the distinct chunks of ``part``, by length, ``whole`` has too: 0 to 1.

    Both are fingerprints. Nothing is contained in anything, so an empty ``part`` gives 1; null gives null.
    """
    return F.arrow_udf(_containments, "double")(part, whole)
