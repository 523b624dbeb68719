"""Randomised checks: the change fold against a sequential replay, roll-up totals against claims."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from foodflow.operators import changes as ops
from foodflow.operators.rollup import listing_claims
from test_changes import BASE_SCHEMA, CH_SCHEMA, PAYLOAD, replay

D = dt.date(2026, 5, 1)
T0 = dt.datetime(2026, 1, 1)

change_st = st.tuples(
    st.sampled_from(["I", "U", "D", "X", None]),
    st.sampled_from([1, 2, 3, 4, None]),
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from([0, 1, 5]),
    st.integers(min_value=1, max_value=40),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base_keys=st.sets(st.sampled_from([1, 2, 3, 4]), max_size=4), log=st.lists(change_st, max_size=25))
def test_fold_equals_replay(spark, base_keys, log):
    base_rows = [(k, "base", 3, D, 1, "R", "E", "Vegan", "Lunch") for k in sorted(base_keys)]
    rows, cid = [], 0
    for op, key, name, qty, gap in log:
        cid += gap
        if op == "D":
            rows.append((cid, op, key, None, None, None, None, None, None, None, None, T0))
        else:
            rows.append((cid, op, key, name, qty, D, 1, "R", "E", "Vegan", "Lunch", T0))
    base = spark.createDataFrame(base_rows, BASE_SCHEMA)
    changes = spark.createDataFrame(rows, CH_SCHEMA)
    table, outcomes = ops.apply_changes(base, changes, block_span=8)
    want_state, want_out = replay([r.asDict() for r in base.collect()], [r.asDict() for r in changes.collect()])
    assert {r.food_id: tuple(r[c] for c in PAYLOAD) for r in table.collect()} == want_state
    assert {r.change_id: r.outcome for r in outcomes.collect()} == want_out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    listing_keys=st.sets(st.integers(min_value=1, max_value=6), max_size=6),
    claims=st.lists(st.tuples(st.sampled_from([1, 2, 3, 7, None]), st.sampled_from(["Completed", "Pending", None])), max_size=30),
)
def test_rollup_totals_match_claims(spark, listing_keys, claims):
    listings = spark.createDataFrame(
        [(k, "x", 1, D, 1, "R", "E", "Vegan", "Lunch") for k in sorted(listing_keys)], BASE_SCHEMA
    )
    c = spark.createDataFrame(
        [(i, f, 5, s, None) for i, (f, s) in enumerate(claims)],
        "claim_id bigint, food_id bigint, receiver_id bigint, status string, timestamp timestamp_ntz",
    )
    rows = listing_claims(listings, c).collect()
    assert len(rows) == len(listing_keys)
    known = [(f, s) for f, s in claims if f in listing_keys]
    assert sum(r.n_claims for r in rows) == len(known)
    assert sum(r.n_completed for r in rows) == sum(1 for _, s in known if s == "Completed")
    assert all(r.n_claims == r.n_completed + r.n_other + r.n_null_status for r in rows)
