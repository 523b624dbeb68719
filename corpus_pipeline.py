"""From raw documents to a training mix: five stages, each written and read again.

Toxic documents go, one document of each group of near copies stays, documents
that contain test passages go, personal data is masked, and what is left is mixed
by source. Each stage takes the session, the documents so far and the folder of
tables (``labels`` and ``benchmark``), and returns documents with the same columns;
the last one adds how many words the mix takes of each.

Run it with ``run(spark, folder)``, or any stage alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.functions.joins import checked_small
from foodflow.llm.decontamination import find_test_passages
from foodflow.llm.jaccard_join import jaccard_join
from foodflow.llm.mixing import mix_sources, quality_weight, word_count
from foodflow.llm.personal_data import find_personal_data, masked
from foodflow.llm.toxicity import score_toxicity
from foodflow.session import fresh_path
from foodflow.sources.tables import table_path

#: Rows of keys and numbers that are sent to every task; more are joined by a shuffle of the documents.
BROADCAST_ROWS = 1_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject."""
    scored = score_toxicity(docs, docs, spark.read.parquet(table_path(folder, "labels")))
    return scored.where("NOT rejected").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group linked by four fifths of their five-word shingles.

    Rows with the same id and text are one document; other texts under the same id are
    documents of their own. Rows without an id all stay.
    """
    digest = F.xxhash64(docs["doc_id"], docs["text"])
    keys = docs.where("doc_id IS NOT NULL").select("doc_id", digest.alias("digest"), "text")
    linked = jaccard_join(keys, percent=80, shingle_words=5, id_column="digest").where("n_links > 0")
    linked = linked.select(F.col("doc_id").alias("digest"), F.col("component_id").alias("component")).distinct()
    found = keys.groupBy("doc_id", "digest").agg(F.count("*").alias("rows")).join(linked, "digest", "left")
    path = fresh_path(spark, "near-copies")
    found.where("component IS NOT NULL OR rows > 1").write.parquet(path)
    found, small = checked_small(spark.read.schema("digest long, doc_id long, rows long, component long").parquet(path), BROADCAST_ROWS)
    sent = F.broadcast if small else lambda rows: rows
    kept = found.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct("doc_id", "digest")).alias("first")).select("first.*")
    kept = kept.unionByName(found.where("component IS NULL").select("doc_id", "digest"))
    single = found.where("rows = 1").join(kept, ["doc_id", "digest"], "left_semi")
    changed = found.join(single, ["doc_id", "digest"], "left_anti")
    repeated = changed.join(kept, ["doc_id", "digest"], "left_semi")
    same = lambda rows: (docs["doc_id"] == rows["doc_id"]) & (digest == rows["digest"])
    once = docs.join(sent(repeated), same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(sent(changed), same(changed), "left_anti").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth are test passages."""
    found = find_test_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return found.where("NOT contaminated").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = find_personal_data(docs)
    text = masked(F.col("row.text"), F.col("spans"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with their number of words and how many of them it takes, repeats counted.

    The new columns ``words`` and ``taken`` replace columns of these names.
    """
    labels = spark.read.parquet(table_path(folder, "labels")).groupBy("doc_id").agg(F.min("quality").alias("good"))
    key = F.struct("doc_id", F.xxhash64("text").alias("digest"))  # also tells documents without an id apart
    sized = docs.select("doc_id", "source", word_count("text").alias("words"), key.alias("key")).join(labels, "doc_id", "left")
    mixed = mix_sources(sized.select(F.col("key").alias("doc_id"), "source", "words", "good"), F.col("words"), quality_weight(F.col("good")))
    mixed = mixed.groupBy(F.col("doc_id").alias("mixed_key")).agg(F.max("size").alias("words"), F.max("taken").alias("taken")).where("taken > 0")
    path = fresh_path(spark, "mix")
    mixed.write.parquet(path)
    mixed, small = checked_small(spark.read.schema(mixed.schema).parquet(path), BROADCAST_ROWS)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("words", "taken")]).alias("row"), key.alias("row_key"))
    return rows.join(F.broadcast(mixed) if small else mixed, F.col("row_key") == F.col("mixed_key")).select("row.*", "words", "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
