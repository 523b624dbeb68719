"""The search for test passages equals a comparison of every window with every item."""

import random
import re

import pytest

from foodflow.llm import decontamination
from foodflow.llm.decontamination import find_test_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, test in items:
        w = words(test)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in range(len(doc) - n + 1):
                if doc[at : at + n] == w[k : k + n]:
                    hit.update(range(at, at + n))
                    found |= {str(item)} - {"None"}
    return len(doc), sorted(hit), sorted(found)


@pytest.mark.parametrize("per_pass", [10**9, 150])
def test_search_equals_comparison_of_all_windows(spark, monkeypatch, per_pass):
    """Made-up texts over few words, so that windows nearly match often."""
    monkeypatch.setattr(decontamination, "PASS_CHARS", per_pass)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["ab", "c1", "ß", "d", "é2"]) for _ in range(n))
    items = [(1, text(1) + "x y"), (2, text(9)), (10, text(5)), (10, text(12)), (3, None), (4, "-- !"), (None, text(7)), (5, text(3))]
    items += items[1:3]
    docs = [text(rng.randint(0, 60)) for _ in range(60)] + [None, "", "..."]
    docs += [f"{text(8)}; {(t or '').upper()}\n{text(90)}" for _, t in items]
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(docs)], "doc_id long, text string, hits string").repartition(2)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = {r.row.doc_id: (r.n_words, r.hits, r.items, r.contaminated) for r in find_test_passages(frame, tests, window=5).collect()}
    for i, t in enumerate(docs):
        n, hits, found = brute(t, items, 5)
        assert got[i] == (n, hits, found, bool(hits) and 20 * len(hits) >= n)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hits, r.contaminated) for r in find_test_passages(docs, tests).collect()] == [(2, [], False)]
    assert find_test_passages(docs.where("false"), tests).collect() == []
