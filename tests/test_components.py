"""Duplicate provider groups equal a union-find over the same links."""

import random

import pandas as pd
import pytest

from foodflow.operators.components import connected_components
from foodflow.plans import quality
from foodflow.sources.tables import Source


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return v.strip().lower()


def brute_groups(providers):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for r in providers:
        pid = int(r["provider_id"])
        parent.setdefault(pid, pid)
        c, n, a = _norm(r["contact"]), _norm(r["name"]), _norm(r["address"])
        keys = []
        if c is not None:
            keys.append(("c", c))
        if n is not None and a is not None:
            keys.append(("n", n, a))
        for k in keys:
            if k in by_key:
                union(pid, by_key[k])
            else:
                by_key[k] = pid
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_groups_equal_union_find(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    got = {r.provider_id: (r.group_id, r.group_size) for r in quality.provider_duplicate_groups(Source(spark, str(folder))).collect()}
    want = brute_groups(pd.read_parquet(folder / "providers.parquet").to_dict("records"))
    assert got == want


def test_long_chain_settles(spark):
    """A made-up chain of 200 nodes where each link joins only neighbours."""
    edges = [(i, f"k{i}") for i in range(200)] + [(i + 1, f"k{i}") for i in range(199)]
    df = spark.createDataFrame(edges[::-1], "node bigint, link string")
    labels = {r.node: r.component for r in connected_components(df).collect()}
    assert set(labels.values()) == {0} and len(labels) == 200


def test_one_link_shared_by_many(spark):
    """A made-up contact shared by 500 rows: one key, never its pairs."""
    edges = [(i, "shared") for i in range(500)] + [(1000, "alone")]
    labels = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node bigint, link string")).collect()}
    assert {labels[i] for i in range(500)} == {0} and labels[1000] == 1000


@pytest.mark.parametrize("order", ["ascending", "shuffled", "first then descending"])
def test_chain_of_a_thousand_settles_in_any_order(spark, order):
    """A made-up chain whose ids run along it in different orders."""
    ids = list(range(1, 1001))
    if order == "shuffled":
        random.Random(5).shuffle(ids)
    elif order == "first then descending":
        ids = [1, *range(1000, 1, -1)]
    edges = [(n, f"k{i + d}") for i, n in enumerate(ids) for d in (0, 1)]
    labels = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node bigint, link string")).collect()}
    assert len(labels) == 1000 and set(labels.values()) == {1}
