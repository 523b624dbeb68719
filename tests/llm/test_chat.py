"""Role repair costs no more than the best of all possible repairs."""

import random
from itertools import product
from math import inf

import pytest

from foodflow.llm import chat
from foodflow.llm.chat import INSERT, JOIN, RELABEL, format_conversations


def brute_cost(roles):
    """The least cost over all choices of a role for each turn and whether it joins the one before."""
    best = inf
    for labels in product(("system", "user", "assistant"), repeat=len(roles)):
        for joins in product((False, True), repeat=len(roles) - 1):
            cost, turns = sum(RELABEL for a, b in zip(labels, roles) if a != b), [labels[0]]
            for joined, before, label in zip(joins, labels, labels[1:]):
                if joined and before != label:
                    break
                cost += JOIN * joined
                turns += [] if joined else [label]
            else:
                best = min(best, cost + INSERT * missing(turns))
    return best


def missing(turns):
    """Empty turns needed to make a sequence legal; infinite if more than one at a place or none can."""
    order = {"start": {"system": 0, "user": 0, "assistant": 1}, "system": {"user": 0, "assistant": 1}}
    order |= {"user": {"assistant": 0, "user": 1}, "assistant": {"user": 0, "assistant": 1}}
    total, before = 0, "start"
    for t in turns:
        total += order[before].get(t, inf)
        before = t
    return total + {"assistant": 0, "user": 1, "system": 2}[before]


def legal(text):
    roles = [line[2:-2] for line in text.split("\n") if line.startswith("<|")]
    if roles[:1] == ["system"]:
        roles = roles[1:]
    return roles == ["user", "assistant"] * (len(roles) // 2) and roles


@pytest.mark.parametrize("segment", [512, 2])
def test_repair_is_legal_whole_and_cheapest(spark, monkeypatch, segment):
    """Made-up chats with turns in any role; segments of two turns test the joints between segments."""
    monkeypatch.setattr(chat, "SEGMENT_TURNS", segment)
    rng = random.Random(segment)
    chats = {c: [rng.choice(["user", "assistant", "system", "tool"]) for _ in range(rng.randint(1, 5))] for c in range(40)}
    rows = [(c, k, role, f"t{c}-{k}", 5) for c, roles in chats.items() for k, role in enumerate(roles)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    found = format_conversations(frame).collect()
    got = {r.conv_id: (r.text, r.cost) for r in found}
    assert len(found) == len(got)
    for c, roles in chats.items():
        text, cost = got[c]
        assert legal(text), text
        assert [x for x in text.split("\n") if x.startswith("t")] == [f"t{c}-{k}" for k in range(len(roles))]
        assert cost == pytest.approx(brute_cost(roles))


def test_odd_rows(spark):
    """Made-up turns with nulls, repeated rows and unusual spelling of roles."""
    rows = [(1, 0, " User", "a"), (1, 1, "ASSISTANT", None), (1, 1, "ASSISTANT", None), (2, None, None, "x"), (None, 1, "user", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_conversations(frame).collect()}
    assert got[1].text == "<|user|>\na\n<|assistant|>\n\n\n" and (got[1].joined, got[1].relabelled) == (1, 0)
    assert got[2].text == "<|user|>\nx\n<|assistant|>\n\n" and set(got) == {1, 2}
    assert format_conversations(frame.where("false")).collect() == []


def test_long_conversation_is_one_row(spark):
    """A made-up chat of 1,500 turns, and one with a turn that has no number."""
    rows = [(1, k, ("user", "assistant")[k % 2], f"t{k}") for k in range(1500)] + [(2, 0, "user", "a"), (2, None, "assistant", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_conversations(frame).collect()}
    assert got[1].text == "".join(f"<|{role}|>\n{text}\n" for _, _, role, text in rows[:1500]) and (got[1].turns, got[1].cost) == (1500, 0)
    assert got[2].text == "<|user|>\na\n<|assistant|>\nb\n" and set(got) == {1, 2}
