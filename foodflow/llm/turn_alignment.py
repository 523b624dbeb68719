"""Repair damaged conversations by aligning their turns with the grammar of a legal one.

A legal conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn, so its roles read ``(s?(ua)+)?``. For each length that
is worth trying, the turns are aligned with the string of roles of that length
(Wagner-Fischer, with costs). The cheapest alignment so far bounds how far the next
ones may stray from the diagonal (Ukkonen). Each gives its audit, the letters of its
edits in order: Delete, Insert, Keep, Rerole. Of equally cheap audits the first in
ASCII order wins.

Turns are sorted into pieces of bounded length, wherever conversations begin and end.
A conversation in one piece is repaired at once. A longer one is aligned piece by
piece, from each role that could stand before to each that could stand last; a small
table of costs then says where its pieces join. So a conversation may hold any share
of all turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodflow.functions.joins import checked_small
from foodflow.session import fresh_path

#: Costs of edits, and of leaving a truncated text in.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: Turns in one piece.
PIECE_TURNS = 32

#: What can stand before a piece: nothing, or a turn with this initial.
STATES = ("", "s", "u", "a")
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

#: Edits that close a conversation after its last turn, with their cost.
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}

BLANKS = " \t\n\x0b\x0c\r"

#: A weight no alignment has.
NEVER = 1 << 40

#: One turn as the alignment sees it: its role's initial, and x if it must go or t if its text is truncated.
Turn = tuple[str, str]


def targets(before: str, length: int) -> list[str]:
    """Initials that may follow ``before`` in ``length`` legal turns."""
    pairs = "ua" * (length // 2 + 1)
    if before == "u":
        return [pairs[1 : length + 1]]
    return [pairs[:length]] + (["s" + pairs[: length - 1]] if not before and length else [])


def align(turns: tuple[Turn, ...], target: str, most: int) -> tuple[int, str] | None:
    """The cheapest edits of ``turns`` into ``target`` that end with a turn, if they cost ``most`` or less."""
    n, length = len(turns), len(target)
    if max(DELETE * (n - length), INSERT * (length - n)) > most:
        return None
    rest = [[inf] * (length + 2) for _ in range(n + 1)]  # cost of what is left from each cell on
    rest[n][length] = 0
    for i in range(n - 1, -1, -1):
        row, below, (initial, fault) = rest[i], rest[i + 1], turns[i]
        for j in range(min(length, i + most // INSERT), max(0, i - most // DELETE) - 1, -1):
            best = below[j] + DELETE
            if j < length:
                role = target[j]
                if role in ROLES:
                    best = min(best, row[j + 1] + INSERT)
                if fault != "x" and (role == initial or role in ROLES):
                    best = min(best, below[j + 1] + REROLE * (role != initial) + TRUNCATED * (fault == "t"))
            row[j] = best
    if rest[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < length:
        left = rest[i][j]
        if i < n and rest[i + 1][j] + DELETE == left:
            audit.append("D")
            i += 1
        elif j < length and target[j] in ROLES and rest[i][j + 1] + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i][0] == target[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)


@lru_cache(maxsize=100_000)
def cheapest(turns: tuple[Turn, ...], before: str) -> dict[str, tuple[int, str]]:
    """For each initial that can stand last, the cost and audit of the cheapest repair after ``before``."""
    found: dict[str, tuple[int, str]] = {}
    n = len(turns)
    for length in sorted(range(2 * n + 2), key=lambda x: abs(x - n)):
        for target in targets(before, length):
            last = target[-1:] or before
            most = found[last][0] if last in found else DELETE * n + INSERT * length
            if (one := align(turns, target, most)) and (last not in found or one < found[last]):
                found[last] = one
    return found


def closed(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    return min((cost + INSERT * len(CLOSING[last]), audit + CLOSING[last]) for last, (cost, audit) in cheapest(turns, "").items())


#: What is known of a piece beside its turns.
MEASURED = {
    "conv_id": "long",
    "piece": "long",
    "blank": "long",
    "duplicate": "long",
    "truncated": "long",
    "illegal": "long",
    "low": "long",
    "high": "long",
    "numbers": "long",
    "first": "string",
    "last": "string",
    "whole": "boolean",
    "cost": "long",
    "audit": "string",
    "weights": "array<long>",
    "audits": "array<string>",
}
PIECE = "turns array<struct<role: string, text: string>>, " + ", ".join(f"{name} {kind}" for name, kind in MEASURED.items())


def _between_all(turns: tuple[Turn, ...]) -> tuple[list[int], list[str | None]]:
    """Weight and audit of the cheapest repair between each two states.

    A weight is four times the cost, plus the place of the audit among those from the same state.
    """
    weights, audits = [], []
    for before in STATES:
        found = cheapest(turns, before)
        order = sorted(found, key=lambda last: found[last][1])
        weights += [4 * found[x][0] + order.index(x) if x in found else NEVER for x in STATES]
        audits += [found[x][1] if x in found else None for x in STATES]
    return weights, audits


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into pieces, and align each."""
    number, previous = TaskContext.get().partitionId() << 40, None
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    types |= {f"array<{name}>": pa.list_(types[name]) for name in ("long", "string")}
    schema = pa.schema([(name, types[kind]) for name, kind in MEASURED.items()])
    for batch in batches:
        ids, numbers, keys, faults, initials = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "key", "fault", "initial"))
        cuts = [0]
        for k, now in enumerate(zip(ids, numbers, keys)):
            if now == previous and faults[k] != "blank":
                faults[k] = "duplicate"
            previous = now
            if k and (ids[k] != ids[k - 1] or k - cuts[-1] == PIECE_TURNS):
                cuts.append(k)
        cuts.append(len(ids))
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            fault, known = faults[a:b], [t for t in numbers[a:b] if t is not None]
            turns = tuple((i, {"": "", "truncated": "t"}.get(f, "x")) for i, f in zip(initials[a:b], fault))
            row = {"conv_id": ids[a], "piece": number, **{f: fault.count(f) for f in ("blank", "duplicate", "truncated")}}
            row["illegal"] = sum(x + y not in LEGAL for x, y in zip(initials[a : b - 1], initials[a + 1 : b]))
            row |= {"low": min(known, default=None), "high": max(known, default=None), "numbers": len(set(known))}
            row |= {"first": initials[a], "last": initials[b - 1], "whole": 0 < a and b < len(ids) and ids[a - 1] != ids[a] != ids[b]}
            if row["whole"]:
                row["cost"], row["audit"] = closed(turns)
            else:
                row["weights"], row["audits"] = _between_all(turns)
            rows.append(row)
            number += 1
        texts = pa.StructArray.from_arrays([batch.column("role"), batch.column("text")], names=["role", "text"])
        found = pa.RecordBatch.from_pylist(rows, schema)
        yield found.add_column(0, "turns", pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), texts))


def _join_pieces(pieces: pa.Table) -> pa.Table:
    """Where the pieces of one conversation join at least cost, and what their borders add to its measures."""
    pieces = pieces.sort_by("piece")
    weights = pieces["weights"].combine_chunks().flatten().to_numpy().reshape(-1, 4, 4)
    ahead = np.array([INSERT * len(CLOSING[s]) for s in STATES])
    choice = np.zeros((len(weights), 4), dtype=np.int8)
    for k in range(len(weights) - 1, -1, -1):
        total = weights[k] + 4 * ahead
        choice[k] = total.argmin(axis=1)
        ahead = total.min(axis=1) // 4
    path = [0]
    for options in choice:
        path.append(int(options[path[-1]]))
    first, last, low, high = (pieces[c].to_pylist() for c in ("first", "last", "low", "high"))
    closing = [""] * (len(weights) - 1) + [CLOSING[STATES[path[-1]]]]
    return pa.table(
        {
            "piece": pieces["piece"],
            "before": pa.array(path[:-1], pa.int32()),
            "after": pa.array(path[1:], pa.int32()),
            "closing": closing,
            "more_illegal": pa.array([0] + [int(x + y not in LEGAL) for x, y in zip(last, first[1:])], pa.int64()),
            "repeated": pa.array([0] + [int(x is not None and x == y) for x, y in zip(high, low[1:])], pa.int64()),
        }
    )


def _repaired(turns: pa.Array, audits: pa.Array, before: pa.Array) -> pa.Array:
    """The turns that the edits leave, in a piece after the given state."""
    found = []
    for piece, audit, state in zip(turns.to_pylist(), audits.to_pylist(), before.to_pylist()):
        rows, at, last = [], iter(piece), STATES[state or 0]
        for edit in audit:
            turn = {"text": ""} if edit == "I" else next(at)
            if edit == "D":
                continue
            role = turn["role"] if edit == "K" else ROLES["a" if last == "u" else "u"]
            rows.append({"role": role, "text": turn["text"]})
            last = role[0]
        found.append(rows)
    return pa.array(found, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns with their faults, dealt and sorted by conversation and number."""
    text: Column = F.coalesce("text", F.lit(""))
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text")
    )
    key = F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text"))
    end = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    turns = turns.withColumns({"key": key, "end": end, "at": F.coalesce("turn", F.lit(-(1 << 63)))})
    repeated = turns.where("end != ''").groupBy("key").agg(F.min("at").alias("first_at"), F.count("*").alias("times")).where("times > 1")
    path = fresh_path(turns.sparkSession, "repeated-turns")
    repeated.select("key", "first_at").write.parquet(path)
    repeated, small = checked_small(turns.sparkSession.read.schema("key string, first_at long").parquet(path), 1_000_000)
    fault = F.when(F.col("end") == "", "blank").when(F.col("at") > F.col("first_at"), "duplicate")
    fault = fault.when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("")
    turns = turns.join(F.broadcast(repeated) if small else repeated, "key", "left")
    order = ["conv_id", "at", "role", "key"]
    return (
        turns.select("conv_id", "turn", "at", "role", "text", "key", fault.alias("fault"), F.substring("role", 1, 1).alias("initial"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )


def repair_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit and repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    The first result has a row for each conversation: ``gaps`` (turn numbers missing between
    its least and greatest), ``blank``, ``duplicate`` and ``truncated`` turns (each turn counts
    for the first that holds; a duplicate has role and text of an earlier turn; a truncated text
    doesn't end in ``.``, ``!`` or ``?``), ``illegal`` (neighbours whose roles can't follow each
    other), and ``cost`` and ``audit`` of the repair. The second has the repaired turns in
    pieces: ``conv_id``, ``piece`` (gives their order) and ``turns``, an array of role and text.

    * Turns go by number, those without one first; equal numbers go by role and content.
    * A null role or text is empty. Rows without a conversation are one conversation.
    * Blank and duplicate turns are deleted; truncated ones stay as they are, at a cost.
    * An empty table gives empty results. Other columns are neither read nor returned.
    """
    spark, path = turns.sparkSession, fresh_path(turns.sparkSession, "turn-pieces")
    _sorted_turns(turns).mapInArrow(_cut, PIECE).write.parquet(path)
    pieces = spark.read.schema(PIECE).parquet(path)
    joints = pieces.where("NOT whole").select("conv_id", "piece", "weights", "first", "last", "low", "high")
    schema = "piece long, before int, after int, closing string, more_illegal long, repeated long"
    joints = joints.groupBy("conv_id").applyInArrow(_join_pieces, schema)
    pieces = pieces.join(joints, "piece", "left")
    way = F.col("before") * 4 + F.col("after")
    audit = F.when(F.col("whole"), F.col("audit")).otherwise(F.concat(F.get("audits", way), "closing"))
    cost = F.when(F.col("whole"), F.col("cost")).otherwise(F.floor(F.get("weights", way) / 4) + INSERT * F.length("closing"))
    pieces = pieces.withColumns({"audit": audit, "cost": cost})
    gaps = F.max("high") - F.min("low") + 1 - F.sum(F.col("numbers") - F.coalesce("repeated", F.lit(0)))
    audits = pieces.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.sum(F.col("illegal") + F.coalesce("more_illegal", F.lit(0))).alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "audit"))), lambda x: x["audit"]), "").alias("audit"),
    )
    repaired = F.arrow_udf(_repaired, "array<struct<role: string, text: string>>")
    return audits, pieces.select("conv_id", "piece", repaired("turns", "audit", "before").alias("turns"))
