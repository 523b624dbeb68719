"""The similarity join equals a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

import foodflow.llm.jaccard_join as jaccard_join_module
from foodflow.llm.jaccard_join import jaccard_join

SPACES = " \t\n\v\f\r"


def words(text):
    for c in SPACES[1:]:
        text = text.replace(c, " ")
    return [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ") if w]


def shingles(text, size):
    w = words(text or "")
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute(rows, percent, size):
    sets = {i: shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(label[a], label[b])
            changed |= label[a] != m or label[b] != m
            label[a] = label[b] = m
    return {i: (len(sets[i]), label[i], links[i]) for i in sets}


def corpus(seed):
    """Made-up texts: families of edited copies of every length, exact copies, and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for length in (1, 2, 3, 5, 9, 12, 13, 20, 21, 40, 90, 150, 400):
        for _ in range(3):
            base = [rng.choice(vocabulary) for _ in range(length)]
            texts.append(" ".join(base))
            for _ in range(7):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + length // 40)):
                    k = rng.randrange(len(copy))
                    copy[k : k + rng.randint(0, 1)] = [rng.choice(vocabulary)]
                texts.append("\t".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    texts += [None, "", " \n ", "ß É x", "ß É x", "a" * 700_000 + " b c d"]
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


@pytest.mark.parametrize("percent,size,block,exact", [(90, 3, 1_000_000, False), (80, 5, 1_000_000, True), (90, 3, 700, False)])
def test_join_equals_all_pairs(spark, monkeypatch, percent, size, block, exact):
    monkeypatch.setattr("foodflow.llm.jaccard_join.BLOCK_SHINGLES", block)
    monkeypatch.setattr("foodflow.llm.jaccard_join.BROADCAST_ROWS", block)
    rows = corpus(percent + block)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join(docs, percent, size, exact=exact).collect()}
    assert got == brute(rows, percent, size)


def test_blocks_of_a_large_group_are_dealt_to_different_tasks(spark, monkeypatch):
    """Made-up documents that are all near copies of one."""
    monkeypatch.setattr("foodflow.llm.jaccard_join.BLOCK_SHINGLES", 2_000)
    tasks = spark.sparkContext.accumulator(0)
    search = jaccard_join_module._search_cell

    def counted(percent):
        run = search(percent)

        def once(cell):
            tasks.add(1 << (4 * TaskContext.get().partitionId()))
            return run(cell)

        return once

    monkeypatch.setattr(jaccard_join_module, "_search_cell", counted)
    base = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(k, " ".join([*base[:k], "changed", *base[k + 1 :]])) for k in range(60)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = jaccard_join(docs).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.component_id for r in rows} == {0} and {r.n_links for r in rows} == {59}
    assert sum(c != "0" for c in f"{tasks.value:x}") > 1


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join(empty).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "a b c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.n_links) for r in jaccard_join(docs).collect())
    assert got == [(0, None, 0), (4, 4, 2), (4, 4, 2), (9, 4, 2)]


def test_signatures_are_shuffled_once_and_common_ones_by_one_node_of_a_task(spark):
    """Made-up sets: all share one signature, and each has one of its own."""
    sets = spark.range(3000).selectExpr("id AS node", "array(7L, 1000 + id) AS signatures").coalesce(2)
    links = jaccard_join_module._neighbours(sets, 3000)
    assert "Join" not in links._jdf.queryExecution().optimizedPlan().toString()
    assert {r.node for r in links.collect()} == set(range(1, 3000))

    batch = pa.RecordBatch.from_pydict({"node": np.arange(2000), "signatures": [[7, 1000 + k] for k in range(2000)]})
    (dealt,) = jaccard_join_module._dealt_signatures(8)(iter([batch]))
    assert sorted(dealt.column("signatures").flatten().to_pylist()) == [7, *range(1000, 3000)]
    assert len(dealt.column("nodes").flatten()) == 1999 and set(dealt.column("hubs").flatten().to_pylist()) == {0}
