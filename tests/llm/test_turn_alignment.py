"""Repairs of conversations against all possible edits, in one piece and in many."""

import random
import re
from hashlib import md5
from itertools import product

import pytest

from foodflow.llm import turn_alignment
from foodflow.llm.turn_alignment import closed, repair_turns


def cheapest_of_all(turns):
    """Cost and audit over every sequence of edits with up to two turns put in at each place."""
    best = None
    for edits in product("DKR", repeat=len(turns)):
        if any(fault == "x" and e != "D" for e, (_, fault) in zip(edits, turns)):
            continue
        for added in product(range(3), repeat=len(turns) + 1):
            audit = "".join("I" * k + e for k, e in zip(added, edits)) + "I" * added[-1]
            cost, options, at = 0, {""}, iter(turns)
            for edit in audit:
                initial, fault = next(at) if edit != "I" else ("", "")
                cost += {"D": 4, "I": 3, "R": 3, "K": 0}[edit] + 3 * (fault == "t" and edit != "D")
                if edit != "D":
                    options = {o + x for o in options for x in ("ua" if edit in "IR" else [initial or "-"])}
                options = {o for o in options if re.fullmatch("s?(ua)*u?", o)}
            if any(re.fullmatch("(s?(ua)+)?", o) for o in options) and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def test_cheapest_repair():
    rng = random.Random(2)
    for size, times in ((0, 1), (1, 12), (2, 40), (3, 40), (4, 12)):
        for _ in range(times):
            turns = tuple((rng.choice(["u", "a", "s", "", "x"]), rng.choice(["", "", "t", "x"])) for _ in range(size))
            assert closed(turns) == cheapest_of_all(turns), turns


def expected(rows):
    """The measures of one conversation, from its turns in order."""

    def place(row):  # equal turns and roles go by digest
        conv, turn, role, text = row
        content = f"{'' if conv is None else conv}:{len(role or '')}:{role or ''}:{text or ''}"
        return turn is not None, turn or 0, role or "", md5(content.encode()).hexdigest()

    rows = [(t is not None, t or 0, r or "", x or "") for _, t, r, x in sorted(rows, key=place)]
    seen, faults = set(), []
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    known = {t for given, t, _, _ in rows if given}
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    initials = [r[:1] for _, _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = tuple((i, {"": "", "truncated": "t"}.get(f, "x")) for i, f in zip(initials, faults))
    return (max(known) - min(known) + 1 - len(known) if known else 0, *counts, illegal), turns


@pytest.mark.parametrize("batch", [10_000, 7])
def test_conversations(spark, monkeypatch, batch):
    """Made-up turns with every fault, and nulls, ties and long conversations, cut at any place."""
    rng = random.Random(4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rows = []
    for conv in [None, *range(40)]:
        for k in range(rng.choice([1, 2, 5, 8, 45])):
            turn = None if rng.random() < 0.05 else k - (rng.random() < 0.1)
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.2 else ["user", "assistant"][k % 2]
            rows.append((conv, turn, rng.choice([role] * 9 + [None, "system"]), rng.choice([f"Text {k}."] * 6 + ["", None, "Cut off", "Yes.\n"])))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("piece", turn_alignment.F.lit("clash"))
    audits, repaired = repair_turns(turns.repartition(3))
    got = {r.conv_id: r for r in audits.collect()}
    pieces = sorted(repaired.collect(), key=lambda r: r.piece)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 41
    for conv, row in got.items():
        measures, faults = expected([r for r in rows if r[0] == conv])
        assert tuple(row[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")) == measures
        assert (row.cost, row.audit) == closed(faults)
        left = [t for p in pieces if p.conv_id == conv for t in p.turns]
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in left))
        assert len(left) == len(row.audit) - row.audit.count("D")
        assert sum(t.text == "" for t in left) == row.audit.count("I")


def test_empty_table(spark):
    audits, repaired = repair_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.collect() == repaired.collect() == []
