"""Mix documents so that each source gets its target number of words.

Sources share a budget by weight. A source whose target exceeds its size is
repeated: first in complete epochs, then by a sample without replacement for the
rest. The sample is Efraimidis and Spirakis': every document draws an exponential
key divided by its quality weight, and the smallest keys are taken until the
words are used up. Keys fall into buckets whose sums decide at once for nearly all
documents; only the bucket in which the budget ends is sorted.

Everything here is DataFrame work without Python functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foodflow.sources.tables import table_path

#: Buckets of keys in each source. More buckets than this many leave little to sort at any size.
KEY_BUCKETS = 4096


def word_count(text: str | Column) -> Column:
    """Runs of characters other than spaces and control whitespace; null has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The target of each source, from ``source`` and ``source_size``.

    Sources in the order of their names, null last, take the weights in turn and split
    ``share`` times all words. No source gets more than ``most`` times its size; what it
    leaves is shared again by the others' weights. Sources fill up in the order of their
    size per weight, so running sums over that order give the final level directly.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    filled = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    filled = filled.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    level = (budget - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    filled = filled.withColumn("level", level)
    # The first source in this order that isn't filled up sets the level of all that follow.
    final = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.least(F.col("source_size") * most, F.coalesce(final, F.lit(float("inf"))) * F.col("weight"))
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    docs: DataFrame, size: Column, quality: Column | None = None, weights: tuple[float, ...] = (3, 1, 2), seed: int = 1
) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has ``doc_id`` and ``source``; ``size`` gives a document's words and
    ``quality`` its weight in the sample (1 by default; higher is likelier). Returns
    ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``: the words taken,
    repeats counted. The document at which a source's budget ends gives a part of its words.

    * The same rows give the same mix in every run; ``seed`` changes it.
    * A null source is a source of its own. A null or empty text has no words and gives none.
    * Rows with null or repeated ids are documents like any other.
    * An empty table gives an empty result. Other columns are neither read nor returned.
    """
    luck = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    key = -F.log(luck) / F.coalesce(quality if quality is not None else F.lit(1.0), F.lit(1.0))
    docs = docs.select("doc_id", "source", size.cast("long").alias("size"), key.alias("key"))
    docs = docs.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * KEY_BUCKETS))

    buckets = docs.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    buckets = buckets.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    buckets = buckets.withColumn("epochs", epochs)
    buckets = buckets.withColumn("open", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long") - F.col("before"))

    dealt = docs.join(buckets.withColumnRenamed("bucket", "in"), F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
    ends_here = (F.col("open") > 0) & (F.col("open") < F.col("bucket_size"))
    # Buckets that are taken whole or not at all need no order; their rows are spread over many groups.
    group = F.when(ends_here, F.lit(-1)).otherwise(F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 20)))
    in_order = Window.partitionBy("of", "bucket", group).orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    used = F.when(ends_here, F.coalesce(F.sum("size").over(in_order), F.lit(0))).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", F.col("open") - used))
    return dealt.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"))


def quality_weight(quality: Column) -> Column:
    """Weights for the sample: labelled good documents before unlabelled ones, and these before bad ones."""
    return F.when(quality == 1, 1.0).when(quality == 0, 0.2).otherwise(0.7)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words to take of each document, better ones first where a source isn't needed whole."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source", word_count("text").alias("size"))
    labels = spark.read.parquet(table_path(folder, "labels")).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return mix_sources(docs.join(labels, "doc_id", "left"), F.col("size"), quality_weight(F.col("quality")))
