"""Approximate nearest neighbours with learned partitions.

A graph joins each vector of a bounded sample with its nearest ones in the sample.
The graph is cut into balanced parts with few edges between them, and a small
classifier learns to tell from a vector in which part its neighbours lie. Each part
is cut into leaves in the same way, more of them the larger the table is. Every
vector is stored in its most probable leaf. A query visits its most probable
leaves, and all vectors there are compared with it exactly. How many leaves that
takes depends on how clearly the vectors fall into clusters, so it is measured: some
queries are compared with the whole table, and the others visit as many leaves as
these need to find the wanted share of their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foodflow.session import fresh_path
from foodflow.sources.tables import table_path

#: Vectors that one partition is learned from: that of the table into parts, and that of each part into leaves.
SAMPLE = 8000

#: Vectors in a leaf, as long as a part has no more than MOST_LEAVES; beyond that the leaves grow.
LEAF_VECTORS, MOST_LEAVES = 50, 256

#: Queries that are compared with the whole table to learn how many leaves to visit.
PROBES = 400

#: Vectors and queries compared in one task. Small leaves share a task; larger ones are dealt into blocks.
BLOCK_VECTORS, BLOCK_QUERIES = 10_000, 2_000


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbour_graph(x: np.ndarray, degree: int) -> np.ndarray:
    """For each vector its ``degree`` nearest others, by cosine."""
    near = np.empty((len(x), min(degree, len(x) - 1)), dtype=np.int64)
    for at in range(0, len(x), 1000):
        likeness = x[at : at + 1000] @ x.T
        likeness[np.arange(len(likeness)), at + np.arange(len(likeness))] = -np.inf
        near[at : at + 1000] = np.argpartition(-likeness, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
    return near


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Parts of nearly equal size in which neighbours lie together.

    Starts from random centres; then each vector in turn prefers the part that most
    of its neighbours are in, and gets the first one with room.
    """
    rng = np.random.default_rng(3)
    room = -(-len(x) * 11 // (10 * parts))
    votes = x @ x[rng.choice(len(x), parts, replace=False)].T
    part = np.zeros(len(x), dtype=np.int64)
    for _ in range(rounds):
        free = np.full(parts, room)
        clear = np.sort(votes, axis=1)
        for i in np.argsort(-(clear[:, -1] - clear[:, -2]), kind="stable"):
            part[i] = np.argmax(np.where(free > 0, votes[i], -np.inf))
            free[part[i]] -= 1
        votes = np.zeros((len(x), parts))
        for column in near.T:
            votes[np.arange(len(x)), part[column]] += 1
            np.add.at(votes, (column, part), 1)
        centres = np.stack([x[part == k].mean(axis=0) if (part == k).any() else x[0] for k in range(parts)])
        votes += x @ centres.T  # decides between parts with as many neighbours
    return part


def fit_classifier(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 150) -> np.ndarray:
    """Weights of a softmax classifier from a unit vector to its part."""
    bias = with_bias(x)
    target = np.eye(parts)[part]
    weights = bias.T @ target / np.maximum(target.sum(axis=0), 1)
    speed = np.zeros_like(weights)
    for _ in range(steps):
        guess = np.exp(log_chances(bias @ weights))
        speed = 0.9 * speed - 4.0 * (bias.T @ (guess - target) / len(x) + 1e-5 * weights)
        weights = weights + speed
    return weights


def with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def log_chances(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))


def learn_parts(sample: np.ndarray, parts: int) -> np.ndarray:
    """The classifier for a balanced partition of the sample's neighbour graph; too few vectors all go to the first part."""
    if parts < 2 or len(sample) <= parts:
        return np.zeros((sample.shape[1] + 1, parts))
    return fit_classifier(sample, balanced_parts(sample, neighbour_graph(sample, 10), parts), parts)


@dataclass
class Router:
    """Classifiers from a unit vector to the parts, and from there to the leaves of each part."""

    parts: np.ndarray  # width + 1, parts
    leaves: np.ndarray  # parts, width + 1, leaves of a part

    def homes(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector is stored in."""
        x = with_bias(x)
        part = np.argmax(x @ self.parts, axis=1)
        leaf = np.zeros(len(x), dtype=np.int64)
        for k in np.unique(part):
            leaf[part == k] = np.argmax(x[part == k] @ self.leaves[k], axis=1)
        return part * self.leaves.shape[2] + leaf

    def ranked(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each vector all leaves, most probable first, and those of size 0 last."""
        x = with_bias(x)
        chances = log_chances(x @ self.parts).T[:, :, None] + log_chances(x @ self.leaves)
        chances = chances.transpose(1, 0, 2).reshape(len(x), -1)
        return np.argsort(np.where(sizes > 0, -chances, np.inf), axis=1, kind="stable")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def exact_cosine(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosines summed in the same order for every row, so that equal vectors have equal scores."""
    dot, size, own = np.zeros(len(rows)), np.zeros(len(rows)), 0.0
    for k in range(len(query)):
        dot += query[k] * rows[:, k]
        size += rows[:, k] * rows[:, k]
        own += query[k] * query[k]
    return dot / (np.sqrt(own) * np.sqrt(size))


def _search(width: int, most: int):
    """Compares the queries of one task with the vectors of the leaves that each visits."""

    def run(cell: pa.Table) -> pa.Table:
        is_query = cell["is_query"].to_numpy()
        ids, vectors = cell["vec_id"].to_numpy(), _matrix(cell["embedding"].combine_chunks(), width)
        leaves = cell["leaves"].to_pylist()
        order = np.flatnonzero(~is_query)[np.argsort(ids[~is_query], kind="stable")]
        rows, row_ids = vectors[order], ids[order]
        firsts = np.unique(row_ids, return_index=True)[1]
        home = np.array([leaves[k][0] for k in order], dtype=np.int64)
        columns_of = {leaf: np.flatnonzero(home == leaf) for leaf in np.unique(home)}
        found: list[tuple[int, int, float]] = []
        rows_unit = unit(rows)
        asking = np.flatnonzero(is_query)
        for at in range(0, len(asking) if len(rows) else 0, 200):
            chunk = asking[at : at + 200]
            queries, query_ids = vectors[chunk], ids[chunk]
            queries_unit = unit(queries)
            visitors: dict[int, list[int]] = {}
            for k, row in enumerate(chunk):
                for leaf in leaves[row]:
                    visitors.setdefault(leaf, []).append(k)
            likeness = np.full((len(chunk), len(rows)), -np.inf)
            for leaf in visitors.keys() & columns_of.keys():
                likeness[np.ix_(visitors[leaf], columns_of[leaf])] = queries_unit[visitors[leaf]] @ rows_unit[columns_of[leaf]].T
            likeness[query_ids[:, None] == row_ids[None, :]] = -np.inf
            of_ids = np.maximum.reduceat(likeness, firsts, axis=1)  # repeated rows take one place
            for query, query_id, like, of_id in zip(queries, query_ids, likeness, of_ids):
                least = np.partition(of_id, -most)[-most] if len(of_id) > most else -np.inf
                near = np.flatnonzero((like >= least - 1e-9) & (like > -np.inf))
                score = exact_cosine(query, rows[near])
                best = np.lexsort((row_ids[near], -score))
                best = best[np.sort(np.unique(row_ids[near[best]], return_index=True)[1])[:most]]
                found += [(query_id, row_ids[near[k]], score[k]) for k in best]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    return run


def leaves_to_visit(stored: DataFrame, router: Router, sizes: np.ndarray, most: int, recall: float) -> int:
    """How many leaves hold the share ``recall`` of the neighbours of some queries, which are compared with all vectors."""
    probes = stored.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).select("vec_id", "embedding").collect()
    if not probes:
        return 1
    ids, x = np.array([r.vec_id for r in probes]), unit(np.array([r.embedding for r in probes], dtype=np.float64))
    width = x.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, leaf = np.full((len(x), most), -np.inf), np.zeros((len(x), most), dtype=np.int64)
        for batch in batches:
            likeness = x @ unit(_matrix(batch["embedding"], width)).T
            likeness[ids[:, None] == batch["vec_id"].to_numpy()[None, :]] = -np.inf
            score = np.hstack([score, likeness])
            leaf = np.hstack([leaf, np.broadcast_to(batch["leaf"].to_numpy(), likeness.shape)])
            best = np.argpartition(-score, most - 1, axis=1)[:, :most]
            score, leaf = np.take_along_axis(score, best, axis=1), np.take_along_axis(leaf, best, axis=1)
        probe, place = np.nonzero(score > -np.inf)
        yield pa.record_batch([pa.array(probe), pa.array(score[probe, place]), pa.array(leaf[probe, place])], names=["probe", "score", "leaf"])

    nearest = stored.select("vec_id", "embedding", "leaf").mapInArrow(compare, "probe long, score double, leaf long")
    place = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "leaf"))
    nearest = nearest.withColumn("place", place).where(F.col("place") <= most).select("probe", "leaf").collect()
    if not nearest:
        return 1
    places = np.argsort(router.ranked(x, sizes), axis=1)
    needed = [places[r.probe, r.leaf] for r in nearest]
    return 1 + int(np.quantile(needed, recall, method="higher"))


def learn_router(usable: DataFrame, width: int, count: int, parts: int) -> Router:
    """The partition into parts, learned here, and that of each part into leaves, learned in one task for each part."""
    # Equal vectors count once in a sample, so a very common one doesn't fill it.
    place = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) / float(1 << 30)
    distinct = lambda size: usable.where(place < size / max(count, 1)).select("embedding").distinct()
    sample = np.array(sorted(r.embedding for r in distinct(SAMPLE).limit(2 * SAMPLE).collect()), dtype=np.float64)
    to_part = learn_parts(unit(sample.reshape(-1, width)), parts)
    leaves = min(MOST_LEAVES, -(-count // (parts * LEAF_VECTORS)))
    router = Router(to_part, np.zeros((parts, width + 1, max(leaves, 1))))
    if leaves < 2:
        return router
    upper = Router(to_part, np.zeros((parts, width + 1, 1)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("part", pa.array(upper.homes(unit(_matrix(batch["embedding"], width)))))

    def learn(part: pa.Table) -> pa.Table:
        x = _matrix(part["embedding"].combine_chunks(), width)
        x = x[np.lexsort(x.T)]
        x = x[np.random.default_rng(7).permutation(len(x))[: 2 * SAMPLE]]
        return pa.table({"part": part["part"][:1], "weights": [learn_parts(unit(x), leaves).ravel()]})

    samples = distinct(SAMPLE * parts).mapInArrow(route, "embedding array<double>, part long")
    for r in samples.groupBy("part").applyInArrow(learn, "part long, weights array<double>").collect():
        router.leaves[r.part] = np.reshape(r.weights, (width + 1, leaves))
    return router


def nearest_neighbours(vectors: DataFrame, is_query: Column, most: int = 5, parts: int = 16, recall: float = 0.93) -> DataFrame:
    """The ``most`` nearest vectors by cosine for every row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. The partitions are learned from up to
    about SAMPLE vectors each, and queries visit as many leaves as it takes to find the share ``recall`` of the
    true neighbours; all vectors are indexed. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the exact cosine; equal scores go to the smaller id.

    * Vectors that are null, zero, of another length than most, or hold a null or
      infinite number take no part, nor do rows without an id.
    * Rows that repeat an id are one neighbour, with the best of their scores.
    * A query never finds rows with its own id. It visits more leaves if those hold fewer than ``most``
      other ids, so it gets fewer rows only where the whole table has fewer.
    * An empty table gives an empty result. Other columns are neither read nor returned.
    """
    spark = vectors.sparkSession
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"), is_query.alias("is_query"))
    usable = usable.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    widths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width, count = widths[0] if widths else (1, 0)
    usable = usable.where(F.size("embedding") == width)
    router = learn_router(usable, width, count, parts)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(router.homes(unit(_matrix(batch["embedding"], width)))))

    def written(frame: DataFrame) -> DataFrame:
        path = fresh_path(spark, "neighbours")
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    stored = written(usable.mapInArrow(store, "vec_id long, embedding array<double>, is_query boolean, leaf long"))
    rows_in, ids_in = np.zeros((2, router.leaves.shape[0] * router.leaves.shape[2]), dtype=np.int64)
    for leaf, n in stored.groupBy("leaf").count().collect():
        rows_in[leaf] = n
    for leaf, n in stored.groupBy("vec_id").agg(F.min("leaf").alias("leaf")).groupBy("leaf").count().collect():
        ids_in[leaf] = n  # an id counts once, also if its rows lie apart
    visited = leaves_to_visit(stored, router, rows_in, most, recall)
    cell_of = (np.cumsum(rows_in) - rows_in) // BLOCK_VECTORS  # neighbouring leaves share a cell

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                ranked = router.ranked(unit(_matrix(batch["embedding"], width)), rows_in)
                enough = np.argmax(np.cumsum(ids_in[ranked], axis=1) > most, axis=1) + 1
                enough[ids_in.sum() <= most] = ranked.shape[1]
                query, cells, leaves = [], [], []
                for k, (order, least) in enumerate(zip(ranked, enough)):
                    chosen = np.sort(order[: max(visited, least)])
                    chosen = chosen[rows_in[chosen] > 0]
                    ends = np.flatnonzero(np.diff(cell_of[chosen])) + 1
                    for group in np.split(chosen, ends):
                        query.append(k)
                        cells.append(cell_of[group[0]])
                        leaves.append(group)
                taken = batch.take(pa.array(query, pa.int64()))
                columns = [taken["vec_id"], taken["embedding"], pa.array(leaves, pa.list_(pa.int64())), pa.array(cells, pa.int64())]
                yield pa.record_batch(columns, names=["vec_id", "embedding", "leaves", "cell"])

    queries = stored.where("is_query").select("vec_id", "embedding")
    queries = written(queries.mapInArrow(visit, "vec_id long, embedding array<double>, leaves array<long>, cell long"))
    asked = dict(queries.groupBy("cell").count().collect())
    cells = [(int(leaf), int(cell_of[leaf]), int(rows_in[cell_of == cell_of[leaf]].sum())) for leaf in np.flatnonzero(rows_in)]
    cells = [(leaf, cell, -(-n // BLOCK_VECTORS), -(-asked[cell] // BLOCK_QUERIES)) for leaf, cell, n in cells if cell in asked]
    cells = F.broadcast(spark.createDataFrame(cells, "leaf long, cell long, row_blocks int, query_blocks int"))  # a row for each leaf
    own = lambda n: F.pmod(F.xxhash64("vec_id", "cell"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["vec_id", "embedding", "is_query", "leaves", "cell", "i", "j"]
    rows = stored.join(cells, "leaf").withColumn("leaves", F.array("leaf")).withColumn("is_query", F.lit(False))
    rows = rows.withColumn("i", own("row_blocks")).withColumn("j", every("query_blocks")).select(columns)
    queries = queries.join(cells.drop("leaf").distinct(), "cell").withColumn("is_query", F.lit(True))
    queries = queries.withColumn("i", every("row_blocks")).withColumn("j", own("query_blocks")).select(columns)
    found = rows.unionByName(queries).groupBy("cell", "i", "j").applyInArrow(_search(width, most), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 50 == 0)
