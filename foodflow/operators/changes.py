"""Applying a log of listing inserts, updates and deletes.

Rules. Rows repeated under one change_id count once. A change is rejected
when its op is not exactly I, U or D (bad_op), its food_id is null
(missing_key), or an I/U fails the payload rules (bad_payload). Per food_id
the remaining changes act in change_id order on a state that starts live when
the base table has the key: I on a live key is rejected (key_live), otherwise
it makes the key live with its payload; U replaces the payload of a live key;
D removes a live key; U and D on an absent key do nothing (key_absent).

How it runs without a sequential fold. Whether a key is live just before a
change depends only on the latest earlier I or D of that key (an I always
leaves the key live, a D always leaves it absent), or on the base table when
there is none. That "latest earlier I/D" is a prefix maximum, computed as a
two-level scan: change ids are cut into fixed-width blocks, each (key, block)
is summarised by an aggregate, a window runs over the block summaries of a
key, and a second window runs inside each (key, block). No window partition
ever holds more than one block of one key, or one row per block of one key,
so a key that collects a large share of all changes is still spread over
many tasks. The final state of a key is then two aggregates: its last I/D and
its last applied I/U payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodflow.functions.columns import count_if
from foodflow.functions.joins import MAX_WIDE_BROADCAST_ROWS, checked_small
from foodflow.schemas import FOOD_TYPES, LISTING_PAYLOAD, MEAL_TYPES

OPS = ["I", "U", "D"]
BLOCK_SPAN = 1 << 16


def payload_valid() -> Column:
    """Rules for the payload of an insert or update; nulls fail."""
    ok = (
        (F.col("quantity") >= 1)
        & (F.col("provider_id") >= 1)
        & F.col("food_type").isin(*FOOD_TYPES)
        & F.col("meal_type").isin(*MEAL_TYPES)
    )
    return F.coalesce(ok, F.lit(False))


def screen(changes: DataFrame) -> DataFrame:
    """Deduplicate by change_id and mark the changes rejected before any key state.

    Adds ``reject`` (bad_op, missing_key, bad_payload or null for valid changes).
    """
    c = changes.dropDuplicates(["change_id"])
    op_ok = F.coalesce(F.col("op").isin(*OPS), F.lit(False))
    reject = (
        F.when(~op_ok, F.lit("bad_op"))
        .when(F.col("food_id").isNull(), F.lit("missing_key"))
        .when(F.col("op").isin("I", "U") & ~payload_valid(), F.lit("bad_payload"))
    )
    return c.withColumn("reject", reject)


def _live_before(valid: DataFrame, present: DataFrame, block_span: int) -> DataFrame:
    """Add ``live_before`` to each valid change: is its key live just before it?

    ``present`` holds the changed keys that the base table has.
    """
    is_id = F.col("op").isin("I", "D")
    marker = F.when(is_id, F.struct(F.col("change_id").alias("cid"), F.col("op").alias("op")))
    v = valid.withColumn("blk", F.floor(F.col("change_id") / F.lit(block_span)))

    # Level 1: last I/D inside each (key, block); level 2: last I/D in earlier blocks of the key.
    blocks = v.groupBy("food_id", "blk").agg(F.max(marker).alias("blk_last"))
    w_blocks = Window.partitionBy("food_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("food_id", "blk", F.max("blk_last").over(w_blocks).alias("before_blk"))

    # Level 3: last I/D earlier in the same block.
    w_rows = Window.partitionBy("food_id", "blk").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    v = v.withColumn("in_blk", F.max(marker).over(w_rows))

    keys = valid.select("food_id").distinct()
    exists = keys.join(present.withColumn("base_exists", F.lit(True)), "food_id", "left").select(
        "food_id", F.coalesce("base_exists", F.lit(False)).alias("base_exists")
    )
    v = v.join(blocks, ["food_id", "blk"]).join(exists, "food_id")
    prev = F.coalesce(F.col("in_blk"), F.col("before_blk"))
    live = F.when(prev.isNull(), F.col("base_exists")).otherwise(prev["op"] == F.lit("I"))
    return v.withColumn("live_before", live).drop("blk", "in_blk", "before_blk")


def changed_keys_in_base(base: DataFrame, changes: DataFrame, max_rows: int = MAX_WIDE_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Keys named by valid changes that the base table has, and whether the changed keys are few.

    The check counts the changed keys once; when they are few they are
    broadcast into a scan of the base table's key column, so the table is
    never shuffled, and every per-key result derived from them is known small.
    """
    valid = screen(changes).where(F.col("reject").isNull())
    keys, small = checked_small(valid.select("food_id").distinct(), max_rows)
    right = F.broadcast(keys) if small else keys
    present = base.select("food_id").join(right, "food_id", "left_semi")
    return present, small


def change_outcomes(
    base: DataFrame, changes: DataFrame, block_span: int = BLOCK_SPAN, present: DataFrame | None = None
) -> DataFrame:
    """One row per distinct change_id: op, food_id and outcome with all payload columns kept.

    outcome is bad_op, missing_key, bad_payload, key_live, key_absent or applied.
    """
    if present is None:
        present, _ = changed_keys_in_base(base, changes)
    s = screen(changes)
    rejected = s.where(F.col("reject").isNotNull()).withColumn("outcome", F.col("reject"))
    valid = s.where(F.col("reject").isNull())
    v = _live_before(valid, present, block_span)
    outcome = (
        F.when(F.col("op") == "I", F.when(F.col("live_before"), F.lit("key_live")).otherwise(F.lit("applied")))
        .otherwise(F.when(F.col("live_before"), F.lit("applied")).otherwise(F.lit("key_absent")))
    )
    judged = v.withColumn("outcome", outcome).drop("live_before", "base_exists")
    return rejected.drop("reject").unionByName(judged.drop("reject"))


def final_state(outcomes: DataFrame) -> DataFrame:
    """Per changed key: whether the last I/D leaves it live, and the last applied I/U payload."""
    valid = outcomes.where(F.col("outcome").isin("applied", "key_live", "key_absent"))
    is_id = F.col("op").isin("I", "D")
    last_id = F.max(F.when(is_id, F.struct(F.col("change_id").alias("cid"), F.col("op").alias("op"))))
    applied_iu = (F.col("outcome") == "applied") & F.col("op").isin("I", "U")
    last_payload = F.max(
        F.when(applied_iu, F.struct(F.col("change_id").alias("cid"), *[F.col(c) for c in LISTING_PAYLOAD]))
    )
    return valid.groupBy("food_id").agg(last_id.alias("last_id"), last_payload.alias("payload"))


def apply_changes(base: DataFrame, changes: DataFrame, block_span: int = BLOCK_SPAN) -> tuple[DataFrame, DataFrame]:
    """Apply a change log to a listing table. Returns (new table, outcomes).

    The per-key final state has one row per changed key. When the changed
    keys are few (checked once, see :func:`changed_keys_in_base`) the state is
    broadcast into one pass over the base table (no shuffle of the table), and
    keys new to the table are added from the state alone. A log naming too
    many keys takes a full outer join instead.
    """
    present, small = changed_keys_in_base(base, changes)
    outcomes = change_outcomes(base, changes, block_span, present)
    state = final_state(outcomes)
    live_end = F.when(F.col("last_id").isNull(), F.col("in_base")).otherwise(F.col("last_id")["op"] == F.lit("I"))
    changed = F.col("last_id").isNotNull() | F.col("payload").isNotNull()
    cols = [
        F.when(F.col("payload").isNotNull(), F.col("payload")[c]).otherwise(F.col(f"b_{c}")).alias(c)
        for c in LISTING_PAYLOAD
    ]
    b = base.select("food_id", *[F.col(c).alias(f"b_{c}") for c in LISTING_PAYLOAD]).withColumn("in_base", F.lit(True))
    if small:
        kept = b.join(F.broadcast(state), "food_id", "left").where(~changed | live_end).select("food_id", *cols)
        new_keys = state.join(present, "food_id", "left_anti").withColumn("in_base", F.lit(False))
        added = new_keys.where(live_end).select(
            "food_id", *[F.col("payload")[c].alias(c) for c in LISTING_PAYLOAD]
        )
        table = kept.unionByName(added)
    else:
        j = b.join(state, "food_id", "full").withColumn("in_base", F.coalesce(F.col("in_base"), F.lit(False)))
        table = j.where(F.when(changed, live_end).otherwise(F.col("in_base"))).select("food_id", *cols)
    table = table.select(*[F.col(f.name).cast(f.dataType) for f in base.schema.fields])
    return table, outcomes


def change_diff(base: DataFrame, changes: DataFrame, block_span: int = BLOCK_SPAN) -> DataFrame:
    """What applying ``changes`` does to ``base``: 'inserted', 'deleted' or 'updated' per key.

    Equal to :func:`version_diff` of the base and the new version, but looks
    only at the keys the log names: their base rows are picked out with a
    (checked) broadcast of the changed keys, so neither table version is
    shuffled as a whole. Keys whose changes end where they began give no row.
    """
    present, small = changed_keys_in_base(base, changes)
    state = final_state(change_outcomes(base, changes, block_span, present))
    keys = state.select("food_id")
    before = base.join(F.broadcast(keys) if small else keys, "food_id", "left_semi").select(
        "food_id", F.struct(*LISTING_PAYLOAD).alias("old")
    )
    j = state.join(before, "food_id", "left")
    in_base = F.col("old").isNotNull()
    live_end = F.when(F.col("last_id").isNull(), in_base).otherwise(F.col("last_id")["op"] == F.lit("I"))
    same = F.lit(True)
    for c in LISTING_PAYLOAD:
        same = same & F.col("payload")[c].eqNullSafe(F.col("old")[c])
    change = (
        F.when(~in_base & live_end, F.lit("inserted"))
        .when(in_base & ~live_end, F.lit("deleted"))
        .when(in_base & F.col("payload").isNotNull() & ~same, F.lit("updated"))
    )
    return j.select("food_id", change.alias("change")).where(F.col("change").isNotNull())


def version_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """food_id and 'inserted', 'deleted' or 'updated' for every key whose row differs."""
    a = before.select("food_id", F.struct(*LISTING_PAYLOAD).alias("old"), F.lit(True).alias("in_old"))
    b = after.select("food_id", F.struct(*LISTING_PAYLOAD).alias("new"), F.lit(True).alias("in_new"))
    j = a.join(b, "food_id", "full")
    same = F.lit(True)
    for c in LISTING_PAYLOAD:
        same = same & F.col("old")[c].eqNullSafe(F.col("new")[c])
    change = (
        F.when(F.col("in_old").isNull(), F.lit("inserted"))
        .when(F.col("in_new").isNull(), F.lit("deleted"))
        .when(~same, F.lit("updated"))
    )
    return j.select("food_id", change.alias("change")).where(F.col("change").isNotNull())


def assign_keys(listings: DataFrame, changes: DataFrame, partitions: int = 64) -> DataFrame:
    """New dense food_id values for inserts that arrive without one.

    M is the largest food_id in the listings or the change log (0 if none);
    the i-th keyless insert by change_id gets M + i. Numbering is distributed:
    the inserts are range-partitioned by change_id and checkpointed (so every
    later read sees the same partitions), numbered inside each partition, and
    shifted by the sizes of the earlier partitions, a table of at most
    ``partitions`` rows.
    """
    keyless = (
        changes.where((F.col("op") == "I") & F.col("food_id").isNull())
        .select("change_id")
        .distinct()
        .repartitionByRange(partitions, "change_id")
        .withColumn("pid", F.spark_partition_id())
        .checkpoint()
    )
    top = (
        listings.select(F.max("food_id").alias("m"))
        .unionByName(changes.select(F.max("food_id").alias("m")))
        .agg(F.coalesce(F.max("m"), F.lit(0)).alias("m"))
    )
    sizes = keyless.groupBy("pid").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select(
        "pid",
        F.coalesce(
            F.sum("size").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    local = keyless.withColumn("rn", F.row_number().over(Window.partitionBy("pid").orderBy("change_id")))
    m = top.scalar()
    return local.join(F.broadcast(offsets), "pid").select(
        "change_id", (m + F.col("offset") + F.col("rn")).cast("bigint").alias("food_id")
    )


def keyless_inserts(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Every insert without a key: whether it can be applied, the key it then gets, and its payload.

    Keys lie above every food_id in ``listings`` and ``changes`` (see :func:`assign_keys`).
    """
    keyless = changes.where((F.col("op") == "I") & F.col("food_id").isNull()).dropDuplicates(["change_id"]).drop("food_id")
    valid = payload_valid()
    return keyless.join(assign_keys(listings, changes), "change_id").select(
        "change_id",
        F.when(valid, "applied").otherwise("bad_payload").alias("outcome"),
        F.when(valid, F.col("food_id")).alias("food_id"),
        *LISTING_PAYLOAD,
    )


def _numbered_changes(base: DataFrame, changes: DataFrame, block_span: int) -> tuple[DataFrame, DataFrame]:
    """The applied changes with the number of the version each makes and when it was superseded, and the first change of each key.

    ``next`` is the next applied change of the key. ``overruled`` is the earliest time of any later
    change, which can lie before the change's own time, as clocks may run backwards. All come from a
    scan in two levels, like the outcomes: over the changes in one block of a key, and over the key's
    block summaries.
    """
    present, small = changed_keys_in_base(base, changes)
    makes_one = F.col("op").isin("I", "U")
    applied = change_outcomes(base, changes, block_span, present).where("outcome = 'applied'")
    applied = applied.withColumn("blk", F.floor(F.col("change_id") / F.lit(block_span)))
    change = F.struct("change_id", "changed_at")

    over_blocks = Window.partitionBy("food_id").orderBy("blk")
    later_blocks = Window.partitionBy("food_id").orderBy(F.desc("blk")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = applied.groupBy("food_id", "blk").agg(
        F.min(change).alias("first"), F.min("changed_at").alias("earliest"), count_if(makes_one).alias("made")
    )
    blocks = blocks.select(
        "food_id",
        "blk",
        F.lead("first").over(over_blocks).alias("next_block"),
        F.min("earliest").over(later_blocks).alias("later_blocks"),
        F.coalesce(F.sum("made").over(over_blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("made_before"),
    )
    in_block = Window.partitionBy("food_id", "blk").orderBy("change_id")
    later = Window.partitionBy("food_id", "blk").orderBy(F.desc("change_id")).rowsBetween(Window.unboundedPreceding, -1)
    numbered = applied.select(
        "*",
        F.lead(change).over(in_block).alias("next"),
        F.min("changed_at").over(later).alias("later"),
        F.sum(makes_one.cast("int")).over(in_block).alias("made"),
    ).join(blocks, ["food_id", "blk"])
    held = present.withColumn("held", F.lit(1))
    numbered = numbered.join(F.broadcast(held) if small else held, "food_id", "left")
    number = (F.col("made_before") + F.col("made") + F.coalesce("held", F.lit(0))).cast("int")
    numbered = numbered.select(
        "food_id",
        "op",
        F.when(makes_one, number).alias("version"),
        "changed_at",
        F.coalesce("next", "next_block").alias("next"),
        F.least("later", "later_blocks").alias("overruled"),
        *LISTING_PAYLOAD,
    )
    ends = applied.groupBy("food_id").agg(F.min(change).alias("first"))
    return numbered, F.broadcast(ends) if small else ends


def version_history(base: DataFrame, changes: DataFrame, block_span: int = BLOCK_SPAN) -> DataFrame:
    """Every version each listing had: its number, when it held, and its columns.

    A version starts with the listing's row in ``base`` (no start time) or with an
    applied insert or update, and ends with the next applied change of its key.
    """
    numbered, ends = _numbered_changes(base, changes, block_span)
    made = numbered.where("version IS NOT NULL").select(
        "food_id", "version", F.col("changed_at").alias("valid_from"), F.col("next")["changed_at"].alias("valid_to"), *LISTING_PAYLOAD
    )
    original = base.join(ends, "food_id", "left").select(
        "food_id",
        F.lit(1).alias("version"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.col("first")["changed_at"].alias("valid_to"),
        *LISTING_PAYLOAD,
    )
    return original.unionByName(made)


def version_timeline(base: DataFrame, changes: DataFrame, block_span: int = BLOCK_SPAN) -> DataFrame:
    """What a reader saw of each changed listing, from when on: ``since``, ``version`` and the columns.

    At any time the last change, in the order of the log, that had been made by then decides. A
    change that a later one precedes in time is never seen. A delete has no version. The
    listing's row in ``base`` holds from the beginning (null ``since``). Unchanged listings give no row.
    """
    numbered, ends = _numbered_changes(base, changes, block_span)
    is_delete = F.col("version").isNull()
    seen = numbered.where("overruled IS NULL OR overruled > changed_at").select(
        "food_id", F.col("changed_at").alias("since"), "version", *[F.when(~is_delete, F.col(c)).alias(c) for c in LISTING_PAYLOAD]
    )
    original = base.join(ends, "food_id", "left_semi")
    return seen.unionByName(original.select("food_id", F.lit(None).cast("timestamp_ntz").alias("since"), F.lit(1).alias("version"), *LISTING_PAYLOAD))
