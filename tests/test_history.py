"""Listing versions equal a change-by-change replay."""

import pandas as pd
import pytest

from foodflow.operators.asof import as_of_join
from foodflow.operators.changes import version_history
from foodflow.plans import changes
from foodflow.schemas import FOOD_TYPES, LISTING_PAYLOAD, MEAL_TYPES
from foodflow.sources.tables import Source


def plain(row):
    return tuple(None if pd.isna(row[c]) else row[c] for c in LISTING_PAYLOAD)


def time(value):
    return None if pd.isna(value) else value.to_pydatetime()


def replay(folder):
    versions = {r["food_id"]: [[None, None, plain(r)]] for r in pd.read_parquet(f"{folder}/food_listings.parquet").to_dict("records")}
    live = set(versions)
    log = pd.read_parquet(f"{folder}/listing_changes.parquet").drop_duplicates("change_id").sort_values("change_id")
    for r in log.to_dict("records"):
        key, op = r["food_id"], r["op"]
        good = r["quantity"] >= 1 and r["provider_id"] >= 1 and r["food_type"] in FOOD_TYPES and r["meal_type"] in MEAL_TYPES
        if pd.isna(key) or op not in ("I", "U", "D") or (op != "D" and not good) or (op == "I") == (key in live):
            continue
        if key in live:
            versions[key][-1][1] = time(r["changed_at"])
        if op == "D":
            live.remove(key)
        else:
            live.add(key)
            versions.setdefault(key, []).append([time(r["changed_at"]), None, plain(r)])
    return {(int(key), n): tuple(v) for key, held in versions.items() for n, v in enumerate(held, 1)}


@pytest.mark.parametrize("span", [1 << 16, 7])
def test_history_equals_a_replay(spark, sf001, span):
    src = Source(spark, sf001)
    rows = version_history(src.food_listings, src.listing_changes, span).collect()
    got = {(r.food_id, r.version): (r.valid_from, r.valid_to, tuple(r[c] for c in LISTING_PAYLOAD)) for r in rows}
    assert len(got) == len(rows)
    assert got == replay(sf001)


def test_open_versions_are_the_changed_table(spark, sf0001):
    history = changes.listing_history(spark, sf0001)
    now = changes.apply_listing_changes(spark, sf0001)
    still = history.where("valid_to IS NULL").select(*now.columns)
    assert still.exceptAll(now).isEmpty() and now.exceptAll(still).isEmpty()


def seen_by(folder):
    """Each claim judged by replaying the log up to its time."""
    base = {r["food_id"]: (1, r["quantity"], r["expiry_date"]) for r in pd.read_parquet(f"{folder}/food_listings.parquet").to_dict("records")}
    log = pd.read_parquet(f"{folder}/listing_changes.parquet").drop_duplicates("change_id").sort_values("change_id")
    live, count, changes = set(base), dict.fromkeys(base, 1), {}
    for r in log.to_dict("records"):
        key, op = r["food_id"], r["op"]
        good = r["quantity"] >= 1 and r["provider_id"] >= 1 and r["food_type"] in FOOD_TYPES and r["meal_type"] in MEAL_TYPES
        if pd.isna(key) or op not in ("I", "U", "D") or (op != "D" and not good) or (op == "I") == (key in live):
            continue
        (live.discard if op == "D" else live.add)(key)
        count[key] = count.get(key, 0) + (op != "D")
        changes.setdefault(key, []).append((r["changed_at"], None if op == "D" else (count[key], r["quantity"], r["expiry_date"])))
    none = (None, None, None)
    for r in pd.read_parquet(f"{folder}/claims.parquet").to_dict("records"):
        key, at = r["food_id"], r["timestamp"]
        made = [version for time, version in changes.get(key, []) if time <= at]
        then = (made[-1] if made else base.get(key)) if not pd.isna(at) else None
        now = changes[key][-1][1] if key in changes else base.get(key)
        late = [None if pd.isna(at) or not v or pd.isna(v[2]) else at > pd.Timestamp(v[2]) for v in (then, now)]
        yield r["claim_id"], (*(None if pd.isna(x) else x for x in then or none), *late)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_claims_as_listed_equal_a_replay(spark, data_dir, folder):
    rows = changes.claims_as_listed(spark, str(data_dir / folder)).collect()
    got = {r.claim_id: (r.version, r.quantity, r.expiry_date, r.late_then, r.late_now) for r in rows}
    assert len(got) == len(rows) and got == dict(seen_by(str(data_dir / folder)))
    assert any(then != now for *_, then, now in got.values())


def test_as_of_join_spreads_a_hot_key(spark):
    """Made-up rows of one key over many hours, marks that tie with them, and rows without key or time."""
    hour = "timestamp_ntz'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int) % 500, 0, 0)"
    rows = spark.range(5000).selectExpr("id", "7 AS k", f"{hour} AS at", "'mine' AS held")
    rows = rows.unionByName(spark.sql("SELECT 9001L id, null k, timestamp_ntz'2026-01-02' at, '' held UNION ALL SELECT 9002L, 7, null, '' UNION ALL SELECT 9003L, 8, timestamp_ntz'2026-01-02', ''"))
    marks = spark.range(100, 400, 100).selectExpr("7 AS k", f"{hour} AS since", "id AS mark")
    joined = as_of_join(rows, marks, "k", "at", "since", ["mark"])
    assert joined.columns == ["id", "k", "at", "held", "mark"]
    got = {r.id: r.mark for r in joined.collect()}
    assert [got.pop(k) for k in (9001, 9002, 9003)] == [None] * 3
    assert got == {k: min(k % 500 // 100 * 100, 300) or None for k in range(5000)}
