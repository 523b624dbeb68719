"""Change log: Spark results equal a sequential, one-change-at-a-time replay."""

import datetime as dt

import pandas as pd
import pytest

from foodflow.operators import changes as ops
from foodflow.plans import changes as jobs
from foodflow.schemas import FOOD_TYPES, LISTING_PAYLOAD, MEAL_TYPES
from foodflow.sources.tables import Source

PAYLOAD = LISTING_PAYLOAD


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def replay(base_rows, change_rows):
    """Brute force: apply each distinct change in change_id order to a dict."""
    state = {r["food_id"]: tuple(_none(r[c]) for c in PAYLOAD) for r in base_rows}
    seen, outcomes = set(), {}
    for ch in sorted(change_rows, key=lambda r: r["change_id"]):
        if ch["change_id"] in seen:
            continue
        seen.add(ch["change_id"])
        op, key = ch["op"], _none(ch["food_id"])
        payload = tuple(_none(ch[c]) for c in PAYLOAD)
        q, pid, ft, mt = (_none(ch[c]) for c in ("quantity", "provider_id", "food_type", "meal_type"))
        if op not in ("I", "U", "D"):
            out = "bad_op"
        elif key is None:
            out = "missing_key"
        elif op in ("I", "U") and not (
            q is not None and q >= 1 and pid is not None and pid >= 1 and ft in FOOD_TYPES and mt in MEAL_TYPES
        ):
            out = "bad_payload"
        elif op == "I":
            out = "key_live" if key in state else "applied"
            if out == "applied":
                state[key] = payload
        elif op == "U":
            out = "applied" if key in state else "key_absent"
            if out == "applied":
                state[key] = payload
        else:
            out = "applied" if key in state else "key_absent"
            state.pop(key, None)
        outcomes[ch["change_id"]] = out
    return state, outcomes


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _check(base, changes, block_span=ops.BLOCK_SPAN):
    table, outcomes = ops.apply_changes(base, changes, block_span)
    want_state, want_out = replay(_rows(base), _rows(changes))
    got_state = {r["food_id"]: tuple(r[c] for c in PAYLOAD) for r in _rows(table)}
    assert table.count() == len(got_state)
    assert got_state == want_state
    got_out = {r["change_id"]: r["outcome"] for r in _rows(outcomes)}
    assert got_out == want_out
    return table, outcomes


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.001"])
def test_apply_changes_equals_replay(spark, data_dir, folder_name):
    src = Source(spark, str(data_dir / folder_name))
    _check(src.food_listings, src.listing_changes)


def _mk(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


BASE_SCHEMA = (
    "food_id bigint, food_name string, quantity int, expiry_date date, provider_id bigint, "
    "provider_type string, location string, food_type string, meal_type string"
)
CH_SCHEMA = "change_id bigint, op string, " + BASE_SCHEMA + ", changed_at timestamp_ntz"
D = dt.date(2026, 5, 1)
T0 = dt.datetime(2026, 1, 1)


def _listing(k, name="Soup", q=5):
    return (k, name, q, D, 1, "Restaurant", "Ellby", "Vegan", "Lunch")


def _change(cid, op, k, name="Soup", q=5, ft="Vegan"):
    if op == "D":
        return (cid, op, k, None, None, None, None, None, None, None, None, T0)
    return (cid, op, k, name, q, D, 1, "Restaurant", "Ellby", ft, "Lunch", T0)


def test_sequences_per_key_and_rejections(spark):
    base = _mk(spark, [_listing(1), _listing(2), _listing(3), _listing(4), _listing(5)], BASE_SCHEMA)
    rows = [
        _change(10, "I", 1, "dup"),          # I on live key -> key_live
        _change(11, "U", 2, "upd"),          # U then I on live key: U stays
        _change(12, "I", 2, "ins"),
        _change(13, "D", 3),                 # D then I: re-inserted
        _change(14, "I", 3, "again"),
        _change(15, "U", 9, "ghost"),        # U on absent key
        _change(16, "D", 9),                 # D on absent key
        _change(17, "I", 20, "new"),         # I then D: gone
        _change(18, "D", 20),
        _change(19, "I", 21, "new21"),       # I then U
        _change(20, "U", 21, "upd21"),
        _change(21, "I", 22, "zero", q=0),   # quantity 0 rejected
        _change(22, "I", 23, "badtype", ft="vegan"),
        (23, "X", 4, None, None, None, None, None, None, None, None, T0),
        (24, None, 4, None, None, None, None, None, None, None, None, T0),
        (25, "i", 4, None, None, None, None, None, None, None, None, T0),
        _change(26, "I", None, "keyless"),
        _change(27, "U", 5, "once"),
        _change(27, "U", 5, "once"),         # the same change sent twice
        _change(28, "D", 4),
        _change(29, "D", 4),                 # second delete: key_absent
    ]
    changes = _mk(spark, rows, CH_SCHEMA)
    table, outcomes = _check(base, changes)
    got = {r.change_id: r.outcome for r in outcomes.collect()}
    assert got[10] == "key_live" and got[12] == "key_live" and got[15] == "key_absent"
    assert got[21] == "bad_payload" and got[23] == "bad_op" and got[24] == "bad_op" and got[26] == "missing_key"
    assert got[29] == "key_absent"
    names = {r.food_id: r.food_name for r in table.collect()}
    assert names == {1: "Soup", 2: "upd", 3: "again", 5: "once", 21: "upd21"}


def test_empty_log_is_identity(spark, data_dir):
    src = Source(spark, str(data_dir / "sf0.001"))
    empty = src.listing_changes.limit(0)
    table, outcomes = ops.apply_changes(src.food_listings, empty)
    assert outcomes.count() == 0
    assert sorted(table.collect()) == sorted(src.food_listings.collect())


def test_hot_key_spread_over_many_blocks(spark):
    """One key holding most changes, with tiny blocks so the two-level scan is exercised."""
    base = _mk(spark, [_listing(1), _listing(2)], BASE_SCHEMA)
    rows, cid = [], 100
    for i in range(300):
        op = ["U", "D", "I", "U", "I"][i % 5]
        rows.append(_change(cid, op, 1, f"v{i}"))
        cid += 1 + (i % 3)
    rows += [_change(cid + 1, "U", 2, "two"), _change(cid + 2, "D", 7)]
    changes = _mk(spark, rows, CH_SCHEMA)
    for span in (1, 4, 64, ops.BLOCK_SPAN):
        _check(base, changes, span)


def test_version_diff_and_outcome_counts(spark, data_dir):
    src = Source(spark, str(data_dir / "sf0.01"))
    base = src.food_listings
    table, outcomes = ops.apply_changes(base, src.listing_changes)
    applied = {r.op: r["count"] for r in outcomes.where("outcome = 'applied'").groupBy("op").count().collect()}
    assert table.count() - base.count() == applied.get("I", 0) - applied.get("D", 0)
    diff = {r.food_id: r.change for r in ops.version_diff(base, table).collect()}
    before = {r.food_id: tuple(r[c] for c in PAYLOAD) for r in base.collect()}
    after = {r.food_id: tuple(r[c] for c in PAYLOAD) for r in table.collect()}
    want = {}
    for k in set(before) | set(after):
        if k not in after:
            want[k] = "deleted"
        elif k not in before:
            want[k] = "inserted"
        elif before[k] != after[k]:
            want[k] = "updated"
    assert diff == want
    fast = {r.food_id: r.change for r in ops.change_diff(base, src.listing_changes).collect()}
    assert fast == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_change_diff_matches_full_comparison(spark, data_dir, folder_name):
    src = Source(spark, str(data_dir / folder_name))
    table, _ = ops.apply_changes(src.food_listings, src.listing_changes)
    full = {r.food_id: r.change for r in ops.version_diff(src.food_listings, table).collect()}
    fast = {r.food_id: r.change for r in ops.change_diff(src.food_listings, src.listing_changes).collect()}
    assert fast == full


def test_change_diff_on_made_up_sequences(spark):
    base = _mk(spark, [_listing(1), _listing(2), _listing(3)], BASE_SCHEMA)
    rows = [
        _change(10, "D", 1), _change(11, "I", 1, "Soup"),      # back where it began: no row
        _change(12, "U", 2, "new"),                              # updated
        _change(13, "D", 3),                                     # deleted
        _change(14, "I", 9, "x"), _change(15, "D", 9),           # inserted then deleted: no row
        _change(16, "I", 8, "y"),                                # inserted
    ]
    got = {r.food_id: r.change for r in ops.change_diff(base, _mk(spark, rows, CH_SCHEMA)).collect()}
    assert got == {2: "updated", 3: "deleted", 8: "inserted"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_assign_keys_dense_after_max(spark, data_dir, folder_name):
    src = Source(spark, str(data_dir / folder_name))
    got = sorted((r.change_id, r.food_id) for r in jobs.assign_listing_keys(src).collect())
    ch = pd.read_parquet(f"{data_dir / folder_name}/listing_changes.parquet")
    li = pd.read_parquet(f"{data_dir / folder_name}/food_listings.parquet")
    m = int(max([0] + li.food_id.dropna().tolist() + ch.food_id.dropna().tolist()))
    keyless = sorted(set(ch[(ch.op == "I") & ch.food_id.isna()].change_id.tolist()))
    assert got == [(c, m + i + 1) for i, c in enumerate(keyless)]


def test_assign_keys_many_partitions(spark):
    base = _mk(spark, [_listing(5)], BASE_SCHEMA)
    rows = [_change(1000 - i, "I", None, f"k{i}") for i in range(50)] + [_change(5000, "I", 40)]
    got = sorted((r.change_id, r.food_id) for r in ops.assign_keys(base, _mk(spark, rows, CH_SCHEMA), 7).collect())
    assert got == [(951 + i, 41 + i) for i in range(50)]


def test_apply_job_publishes_and_reruns_to_same_version(spark, data_dir):
    src = Source(spark, str(data_dir / "sf0.001"))
    first = jobs.apply_listing_changes(src)
    versions = jobs.listing_versions(src)
    v1 = versions.current()
    again = jobs.apply_listing_changes(src)
    assert versions.current() == v1
    assert sorted(first.collect()) == sorted(again.collect())
    table, _ = ops.apply_changes(src.food_listings, src.listing_changes)
    assert sorted(first.collect()) == sorted(table.collect())


def test_lookup_and_index(spark, data_dir):
    src = Source(spark, str(data_dir / "odd"))
    keys = {r.food_id for r in src.listing_changes.where("food_id is not null").collect()}
    live = {r.food_id for r in src.food_listings.collect()}
    got = [r.food_id for r in jobs.listing_lookup(src).collect()]
    assert sorted(got) == sorted(keys & live)
    assert jobs.listing_lookup(src, [min(live), min(live)]).count() == 1
    idx = [r.food_id for r in jobs.listing_index(src).collect()]
    assert idx == sorted(live)
