"""Fingerprints against chunks cut byte by byte, and what they say about edited texts."""

import random
from base64 import b64decode

import numpy as np
import pyarrow as pa
import pytest

from foodflow.llm import fingerprints
from foodflow.llm.fingerprints import LEAST, MOST, NORMAL, containment, fingerprint


def chunks_byte_by_byte(data: bytes) -> list[bytes]:
    gear = [int(g) & 0xFFFFFFFF for g in fingerprints._GEAR]
    found, begin = [], 0
    while begin < len(data):
        hashed, end = 0, begin
        while end < len(data):
            hashed = (hashed * 2 + gear[data[end]]) & 0xFFFFFFFF
            end += 1
            size, bits = end - begin, hashed >> 24
            if size == MOST or (LEAST <= size <= NORMAL and bits == 0) or (size >= NORMAL and bits & 15 == 0):
                break
        found.append(data[begin:end])
        begin = end
    return found


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeéß日") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.mark.parametrize("slice_bytes", [4 << 20, 700])
def test_fingerprints_equal_chunks_cut_byte_by_byte(monkeypatch, slice_bytes):
    """Also where one text is longer than what is cut at a time."""
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", slice_bytes)
    rng = random.Random(5)
    texts = ["", None, "a", "x" * 5000, *(words(rng, n) for n in (1, 5, 40, 3000)), *(words(rng, 30) for _ in range(50))]
    groups = [texts] if slice_bytes > 700 else [[t] for t in texts]
    printed = [p for g in groups for p in fingerprints._fingerprints(pa.array(g, pa.string())).to_pylist()]
    for text, got in zip(texts, printed):
        entries = np.frombuffer(b64decode(got), fingerprints._ENTRY)
        distinct = set(chunks_byte_by_byte((text or "").encode()))
        assert sorted(entries["length"].astype(int) + 1) == sorted(map(len, distinct))
        assert len(set(entries["digest"].tolist())) == len(distinct)


def test_containment(spark):
    rng = random.Random(6)
    text, other = words(rng, 2000), words(rng, 2000)
    rows = [
        (1, text, text),
        (2, text, "A new first line.\n" + text),  # everything moves
        (3, text[: len(text) // 2], text),
        (4, text, text[: len(text) // 2] + other[: len(text) // 2]),
        (5, text, other),
        (6, None, text),
        (7, text, ""),
    ]
    docs = spark.createDataFrame(rows, "id int, a string, b string").select("id", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    got = dict(docs.select("id", containment("a", "b")).collect())
    assert got[1] == got[6] == 1 and got[5] == got[7] == 0
    assert 0.97 < got[2] < 1 and 0.97 < got[3] <= 1 and 0.45 < got[4] < 0.55
    assert docs.where("false").select(containment("a", "b")).collect() == []
