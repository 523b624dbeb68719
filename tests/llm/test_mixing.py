"""Mixed sources come to their targets, and the targets follow from repeated sharing."""

import random
import re

import pytest
from pyspark.sql import functions as F

from foodflow.llm.mixing import mix_sources, source_targets, word_count


def shared(sizes, weights, share=1.5, most=2):
    """Targets by sharing again and again what full sources leave."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, targets, open_ = share * sum(sizes.values()), {}, set(sizes)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 3, 50, 1000, 70_000]) for s in ["a", "B", "é", "", None, "zz", "c", "d"]}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(frame).collect()}
    assert got == pytest.approx(shared(sizes, (3, 1, 2)))


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(k if k % 50 else None, rng.choice(["a", "a", "a", "a", "b", "c", None]), " ".join("w" * rng.choice([0, 1, 9, 90])), 3) for k in range(3000)]
    docs = spark.createDataFrame([*rows, *rows[:100]], "doc_id long, source string, text string, target int")
    got = mix_sources(docs, word_count("text"), F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)).collect()
    assert len(got) == 3100 and sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7), word_count("text"), F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)).collect()))
    taken = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken.setdefault((r.source_size, r.target), []).append(r.taken)
    assert len(taken) == 4
    for (_, target), words in taken.items():
        assert abs(sum(words) - target) <= 1


def test_word_count_and_empty_table(spark):
    texts = [None, "", " \t", "a b\r\nc\x1fd", "é x"]
    docs = spark.createDataFrame([(t, None, 1) for t in texts], "text string, source string, doc_id long")
    got = [r[0] for r in docs.select(word_count("text")).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert mix_sources(docs.where("false"), word_count("text")).collect() == []
