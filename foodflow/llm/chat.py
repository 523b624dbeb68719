"""Repair the roles of conversations at least cost, and render them for training.

A legal conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Dynamic programming over the roles a
conversation can be in chooses for every turn whether it stays, joins the turn
before it, gets another role, or has an empty turn put in front.

Turns are handled in segments of consecutive turn numbers, so a conversation of
any length is spread over many tasks: each segment gives the cheapest cost from
each role to each other one, and these small tables decide, per conversation, in
which role every segment begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.session import fresh_path
from foodflow.sources.tables import table_path

ROLES = ("start", "system", "user", "assistant")

#: Which roles may follow each role.
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}

#: Cost of joining a turn to the one before, of another role, and of an empty turn.
JOIN, RELABEL, INSERT = 0.4, 1.0, 1.5

#: Turn numbers in one segment.
SEGMENT_TURNS = 512

#: What can happen between two roles: the roles entered on the way, the last of which holds the turn.
Move = tuple[str, ...]


def _moves(role: str) -> Iterator[tuple[str, Move, float]]:
    """From ``role``: the role that holds the next turn, the turns opened for it, and the cost but for its label."""
    if role != "start":
        yield role, (), JOIN
    for first in NEXT[role]:
        yield first, (first,), 0.0
        for second in NEXT[first]:
            yield second, (first, second), INSERT


MOVES = {role: tuple(_moves(role)) for role in ROLES}


def cheapest(roles: list[str | None], begin: str) -> tuple[dict[str, float], list[dict[str, tuple[str, Move]]]]:
    """The least cost of ending in each role, and for each turn the best way into each role."""
    costs, ways = {begin: 0.0}, []
    for role in roles:
        now: dict[str, float] = {}
        way: dict[str, tuple[str, Move]] = {}
        for before, cost in costs.items():
            for held_by, opened, extra in MOVES[before]:
                total = cost + extra + RELABEL * (held_by != role)
                if total < now.get(held_by, inf):
                    now[held_by], way[held_by] = total, (before, opened)
        costs = now
        ways.append(way)
    return costs, ways


def closing(role: str) -> Move:
    """The empty turns that end a conversation legally."""
    return {"user": ("assistant",), "system": ("user", "assistant"), "start": ()}.get(role, ())


def _tagged(role: str, text: str = "") -> str:
    return f"<|{role}|>\n{text}"


def render(turns: list[tuple[str | None, str | None]], begin: str, end: str | None, last: bool) -> tuple[str, int, int, int, float]:
    """The repaired text of a segment, with the number of turns joined, relabelled and put in, and the cost."""
    costs, ways = cheapest([role for role, _ in turns], begin)
    final = {r: c + INSERT * len(closing(r)) for r, c in costs.items()}
    end = end or min(final, key=lambda r: (final[r], ROLES.index(r)))
    path, role = [], end
    for way in reversed(ways):
        before, opened = way[role]
        path.append((role, opened))
        role = before
    parts, joined, relabelled, inserted = [], 0, 0, 0
    for (held_by, opened), (role, text) in zip(reversed(path), turns):
        joined += not opened
        relabelled += held_by != role
        inserted += max(len(opened) - 1, 0)
        parts += [_tagged(r) + "\n" for r in opened[:-1]]
        parts.append((_tagged(held_by, text or "") if opened else text or "") + "\n")
    added = closing(end) if last else ()
    parts += [_tagged(r) + "\n" for r in added]
    return "".join(parts), joined, relabelled, inserted + len(added), costs[end] + INSERT * len(added)


def _costs(segment: pa.Table) -> pa.Table:
    """From a segment's roles, the cost between each pair of roles."""
    segment = segment.sort_by([("turn", "ascending"), ("role", "ascending"), ("digest", "ascending")])
    roles = segment["role"].to_pylist()
    rows = [(a, b, c) for a in ROLES for b, c in cheapest(roles, a)[0].items()]
    key = [[segment[c][0].as_py()] * len(rows) for c in ("conv_id", "segment")]
    return pa.table([*map(pa.array, key), *map(pa.array, zip(*rows))], names=["conv_id", "segment", "begin", "end", "cost"])


def _joints(conversation: pa.Table) -> pa.Table:
    """From the costs of all segments, the roles in which each begins and ends."""
    tables: dict[int, dict[str, dict[str, float]]] = {}
    for row in conversation.to_pylist():
        tables.setdefault(row["segment"], {}).setdefault(row["begin"], {})[row["end"]] = row["cost"]
    costs, ways = {"start": 0.0}, []
    for number in sorted(tables):
        options = [(c + d, end, begin) for begin, c in costs.items() for end, d in tables[number][begin].items()]
        best = reduce(lambda found, x: found if found.get(x[1], (inf,))[0] <= x[0] else found | {x[1]: x}, options, {})
        costs = {end: x[0] for end, x in best.items()}
        ways.append((number, {end: x[2] for end, x in best.items()}))
    end = min(costs, key=lambda r: (costs[r] + INSERT * len(closing(r)), ROLES.index(r)))
    rows = []
    for number, way in reversed(ways):
        rows.append((conversation["conv_id"][0].as_py(), number, way[end], end, number == ways[-1][0]))
        end = way[end]
    return pa.table([pa.array(c) for c in zip(*rows)], names=["conv_id", "segment", "begin", "end", "last"])


def _render_segment(segment: pa.Table) -> pa.Table:
    segment = segment.sort_by([("turn", "ascending"), ("role", "ascending"), ("digest", "ascending")])
    first = {c: segment[c][0].as_py() for c in ("conv_id", "segment", "begin", "end", "last")}
    turns = list(zip(segment["role"].to_pylist(), segment["text"].to_pylist()))
    text, joined, relabelled, inserted, cost = render(turns, first["begin"] or "start", first["end"], first["last"] is not False)
    row = {"conv_id": first["conv_id"], "segment": first["segment"], "text": text, "turns": len(turns)}
    row |= {"joined": joined, "relabelled": relabelled, "inserted": inserted, "cost": cost}
    return pa.Table.from_pylist([row], pa.schema([(k, pa.float64() if k == "cost" else pa.string() if k == "text" else pa.int64()) for k in row]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Legal, rendered conversations from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns a row for each conversation: ``conv_id``, ``text``, and how many ``turns``
    it had, and were ``joined``, ``relabelled`` and ``inserted``, with the ``cost``.

    * Roles are compared in lower case without spaces around; any other or null role is relabelled.
    * Turns of equal number go by role and content; equal rows are kept, as turns to be joined.
    * Turns without a number come last. A null text is empty. Turns without a conversation are left out.
    * An empty table gives an empty result. Other columns are neither read nor returned.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit((1 << 62))).cast("long").alias("segment"),
        F.col("turn").cast("long").alias("turn"),
        F.lower(F.trim("role")).alias("role"),
        "text",
        F.xxhash64("text").alias("digest"),
    )
    long = turns.groupBy("conv_id").agg(F.min("segment").alias("a"), F.max("segment").alias("b")).where("a != b").select("conv_id")
    path = fresh_path(turns.sparkSession, "long-conversations")
    long.write.parquet(path)
    long = turns.sparkSession.read.schema("conv_id long").parquet(path)
    # Segments are dealt out by both columns, or one task would get all of a long conversation.
    spread = lambda rows: rows.repartition("conv_id", "segment").groupBy("conv_id", "segment")
    narrow = turns.drop("text").join(long, "conv_id", "left_semi")
    costs = spread(narrow).applyInArrow(_costs, "conv_id long, segment long, begin string, end string, cost double")
    joints = costs.groupBy("conv_id").applyInArrow(_joints, "conv_id long, segment long, begin string, end string, last boolean")
    counts = ("turns", "joined", "relabelled", "inserted")
    schema = f"conv_id long, segment long, text string, {', '.join(f'{c} long' for c in counts)}, cost double"
    segments = spread(turns.join(joints, ["conv_id", "segment"])).applyInArrow(_render_segment, schema)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("segment", "text"))), lambda s: s["text"]), "")
    joined = segments.groupBy("conv_id").agg(text.alias("text"), *[F.sum(c).alias(c) for c in (*counts, "cost")])
    # The others have one segment each, so their texts are dealt out only once.
    alone = {"begin": F.lit(None).cast("string"), "end": F.lit(None).cast("string"), "last": F.lit(True)}
    short = turns.join(long, "conv_id", "left_anti").withColumns(alone)
    short = short.groupBy("conv_id", "segment").applyInArrow(_render_segment, schema)
    return short.drop("segment").unionByName(joined)


def training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered as training text."""
    return format_conversations(spark.read.parquet(table_path(folder, "conversations")))
