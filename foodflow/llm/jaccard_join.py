"""Similarity join of documents on their word shingles, by T-occurrence search.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a percentage. The join runs in five steps:

1. Documents with equal shingle sets form a class; one of them stands for it.
2. Each set is cut into ranges of hash values, more ranges than two linked sets
   can differ in elements, so linked sets agree on some ranges. Ranges that are
   empty in both sets prove nothing; a few spare ranges make up for them, and the
   rare sets with more empty ranges than that also give single shingles of which
   linked sets must share one. Of the many ranges of a large set only the first
   ones are used: each agrees with a chance of two in five or more, so linked sets
   agree on none less than once in a billion pairs. Most documents agree with no
   other and are done here.
3. The others are cut again, in many ways and into wider ranges, which documents
   that share just a passage hardly ever agree on. Chains of sets that agree on a
   wide range form a cluster.
4. The sets of a cluster are searched against an inverted index. The few rare
   shingles' lists are merged with a heap and the long lists of common
   shingles are probed by binary search, for candidates only (DivideSkip), and
   what reaches the required overlap is a link. A large cluster is dealt into
   blocks, and each pair of blocks is searched by a task of its own.
5. Links are reported as a spanning forest and as counts, never as all pairs.

Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.llm.text import SPACED_WORD, TextSlice, mix, text_slices, words_of
from foodflow.functions.joins import checked_small
from foodflow.operators.components import component_labels
from foodflow.session import fresh_path
from foodflow.sources.tables import table_path

#: Shingles in one block of a large cluster, so that a search task stays short.
BLOCK_SHINGLES = 150_000

#: Ranges of a set that are compared; sets of up to about three hundred shingles have no more.
RANGES = 48

#: Rows of ids, or of ids and counts, that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

#: Wide ranges of a set, over all the ways in which it is cut, and shingles in each.
WIDE_RANGES, WIDTH = 128, 8

#: Sets whose signatures are linked at once in a task, and buckets at least into which signatures are dealt.
SETS_AT_ONCE, LEAST_BUCKETS = 2_500, 64

#: Weight of a binary probe against a step of the merge, as tuned in the literature on DivideSkip.
PROBE_WEIGHT = 0.0085


def shingle_sets(text: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, one after another, and where each set begins.

    A document with fewer words than ``size`` has its whole word sequence as its only shingle.
    """
    words = words_of(text, SPACED_WORD)
    counts = words.per_doc(len(text))
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    hashed = np.zeros(len(words.hash), dtype=np.uint64)
    place = np.arange(len(hashed)) - first[words.doc]
    for k in range(size):  # words beyond the end of a short document count as absent
        there = place + k < counts[words.doc]
        at = np.minimum(np.arange(len(hashed)) + k, max(len(hashed) - 1, 0))
        hashed = mix(hashed * np.uint64(0x9FB21C651E98DF25) + np.where(there, words.hash[at], np.uint64(k + 1)))
    kept = place < np.maximum(counts - size + 1, 1)[words.doc]
    hashed, doc = hashed[kept], words.doc[kept]
    bounds = np.searchsorted(doc, np.arange(len(text) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashed[a:b].sort()
    new = np.ones(len(hashed), dtype=bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (doc[1:] != doc[:-1])
    return hashed[new], np.searchsorted(doc[new], np.arange(len(text) + 1))


def _size_bounds(percent: int) -> np.ndarray:
    """Upper bounds of size classes, so wide that a partner lies in the same or the next class."""
    bounds, step = [1], max(1.3, 100 / percent)
    while bounds[-1] < 1 << 40:
        bounds.append(ceil(bounds[-1] * step) + 1)
    return np.array(bounds)


def range_signatures(hashed: np.ndarray, bounds: np.ndarray, percent: int, most_ranges: int = RANGES) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of which two sets share one at least if their similarity reaches ``percent``.

    Only the first ``most_ranges`` of a large set are given.

    Returns the signatures in document order, and how many each document has.
    """
    sizes = np.diff(bounds)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    limits = _size_bounds(percent)
    own = np.searchsorted(limits, sizes)
    largest_partner = sizes * 100 // percent
    value = mix(hashed ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    found, owner = [], []
    for level in range(int((np.searchsorted(limits, largest_partner) - own).max(initial=0)) + 1):
        of_class = own + level
        takes_part = (sizes > 0) & (np.searchsorted(limits, largest_partner) >= of_class)
        # |x ^ y| <= (|x| + |y|) (1 - s) / (1 + s), and neither set is larger than the bound of its class
        differing = 2 * limits[np.minimum(of_class, len(limits) - 1)] * (100 - percent) // (100 + percent)
        spare = np.where(differing > 0, differing // 16 + 2, 0)
        ranges = (differing + 1 + spare).astype(np.uint64)
        part = ((hashed >> np.uint64(32)) * ranges[doc]) >> np.uint64(32)
        used = takes_part[doc] & (part < most_ranges)
        d, v, part = doc[used], value[used], part[used]
        if not len(d):
            continue
        starts = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (part[1:] != part[:-1])]))
        label = of_class[d[starts]].astype(np.uint64) << np.uint64(40) | part[starts]
        found.append(mix(np.add.reduceat(v, starts) + mix(label)))
        owner.append(d[starts])
        empty = ranges.astype(np.int64) - np.bincount(d[starts], minlength=len(sizes))
        for i in np.flatnonzero(takes_part & (empty > spare) & (ranges <= most_ranges)):
            mine = hashed[bounds[i] : bounds[i + 1]]
            prefix = mine[: len(mine) - ceil(len(mine) * percent / 100) + 1]
            found.append(mix(prefix + np.uint64(of_class[i])))
            owner.append(np.full(len(prefix), i))
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(sizes), dtype=np.int64)
    owner, found = np.concatenate(owner), np.concatenate(found)
    return found[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def wide_signatures(hashed: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set's wide ranges.

    Two sets at the limit of similarity agree on each with a chance of about one in
    six, so they agree on none less than once in a billion pairs.
    """
    limits = _size_bounds(percent)
    own, last = np.searchsorted(limits, [len(hashed), len(hashed) * 100 // percent])
    found = []
    for of_class in range(own, last + 1):
        differing = 2 * int(limits[of_class]) * (100 - percent) // (100 + percent)
        ranges = min(differing + 1, max(4, int(limits[of_class]) // WIDTH))
        ways = mix(np.arange(-(-WIDE_RANGES // ranges), dtype=np.uint64) + np.uint64(1 + (of_class << 20)))
        value = mix(hashed[None, :] ^ ways[:, None])
        part = (value >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        part = (part + np.arange(len(ways), dtype=np.uint64)[:, None] * np.uint64(ranges)).ravel()
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=np.uint64(1 << 63)))
        found.append(mix(np.add.reduceat(mix(value.ravel()[order]), starts) + mix(part[order][starts] + np.uint64(of_class << 40))))
    return np.concatenate(found)


def _summaries(size: int, percent: int, most_ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column(1)):
                hashed, bounds = shingle_sets(text, size)
                signatures, counts = range_signatures(hashed, bounds, percent, most_ranges)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashed + np.uint64(k)))]) for k in (1, 2)]
                low, high = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(text.first, len(text)),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        pa.array(low),
                        pa.array(high),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(signatures.view(np.int64))),
                    ],
                    names=["id", "n", "low", "high", "signatures"],
                )

    return run


def _sets(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column("text")):
                hashed, bounds = shingle_sets(text, size)
                sets = [hashed[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(text.first, len(text)) for c in ("node", "copies")),
                        pa.array([x.tobytes() for x in sets], pa.binary()),
                        pa.array([wide_signatures(x, percent).view(np.int64) for x in sets], pa.list_(pa.int64())),
                    ],
                    names=["node", "copies", "shingles", "signatures"],
                )

    return run


def link_holders(signatures: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Each different signature, in order, with its smallest node, and links (node, hub) from its other nodes to that one."""
    order = np.lexsort((nodes, signatures))
    signatures, nodes = signatures[order], nodes[order]
    new = np.ones(len(signatures), dtype=bool)
    new[1:] = signatures[1:] != signatures[:-1]
    hubs = nodes[new][np.cumsum(new) - 1]
    other = nodes != hubs
    links = pa.table({"node": nodes[other], "hub": hubs[other]}).group_by(["node", "hub"], use_threads=False).aggregate([])
    return signatures[new], nodes[new], links


def _dealt_signatures(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each bucket, with the signatures that fall into it; links found here are spread over the rows."""
        for batch in batches:
            for first in range(0, len(batch), SETS_AT_ONCE):
                part = batch.slice(first, SETS_AT_ONCE)
                sizes = part.column("signatures").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                nodes = np.repeat(part.column("node").to_numpy(), sizes)
                signatures, holders, links = link_holders(part.column("signatures").flatten().to_numpy().view(np.uint64), nodes)
                bucket = (signatures >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                ends = [np.searchsorted(bucket, np.arange(buckets + 1)), np.arange(buckets + 1) * len(links) // buckets]
                lists = [(ends[0], signatures.view(np.int64)), (ends[0], holders), *((ends[1], links.column(c).to_numpy()) for c in ("node", "hub"))]
                lists = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values)) for at, values in lists]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *lists], names=["bucket", "signatures", "holders", "nodes", "hubs"])

    return run


def _links_of_bucket(rows: pa.Table) -> pa.Table:
    signatures, holders, nodes, hubs = (rows.column(c).combine_chunks().flatten() for c in ("signatures", "holders", "nodes", "hubs"))
    links = link_holders(signatures.to_numpy(), holders.to_numpy())[2]
    return pa.concat_tables([links.select(["node", "hub"]), pa.table({"node": nodes, "hub": hubs})])


def _neighbours(sets: DataFrame, rows: int) -> DataFrame:
    """(node, hub): links that connect all nodes which have a signature in common; ``rows`` is about the number of sets.

    Every task first links the sets that it reads, and hands on each signature with one
    node only. So signatures are shuffled once, and a very common one stays small.
    """
    buckets = max(LEAST_BUCKETS, rows // SETS_AT_ONCE)
    schema = "bucket int, signatures array<long>, holders array<long>, nodes array<long>, hubs array<long>"
    dealt = sets.select("node", "signatures").mapInArrow(_dealt_signatures(buckets), schema)
    return dealt.groupBy("bucket").applyInArrow(_links_of_bucket, "node long, hub long").distinct()


class OccurrenceIndex:
    """Inverted lists from a shingle to the sets that hold it, for T-occurrence search."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.owner = owner[order]
        keys, self.begin, counts = np.unique(flat[order], return_index=True, return_counts=True)
        self.keys, self.length = keys, counts
        rank = np.repeat(np.arange(len(keys)), counts)
        self.postings = rank * len(sets) + self.owner  # sorted, so one search probes any list

    def search(self, query: np.ndarray, percent: int, after: int = -1) -> np.ndarray:
        """The sets, by number above ``after``, whose similarity with ``query`` reaches ``percent``."""
        least = ceil(len(query) * percent / 100)  # any partner shares so many at least
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        lists = at[self.keys[at] == query]
        if len(lists) < least:
            return np.zeros(0, dtype=np.int64)
        lists = lists[np.argsort(self.length[lists], kind="stable")]
        # Long lists are left out of the merge. A list of one holds nothing but the set itself.
        longest = int(self.length[lists[-1]])
        probed = min(least - 1, int(least / (PROBE_WEIGHT * log2(longest + 1) + 1)))
        short, long = lists[: len(lists) - probed], lists[len(lists) - probed :]
        heads = [self.owner[b : b + n].tolist() for b, n in zip(self.begin[short], self.length[short]) if n > 1 or after < 0]
        merged = [(doc, sum(1 for _ in run)) for doc, run in groupby(merge(*heads))]
        found = np.array([x for x in merged if x[0] > after and x[1] >= least - probed], dtype=np.int64).reshape(-1, 2)
        docs, shared = found[:, 0], found[:, 1]
        required = -(-percent * (self.sizes[docs] + len(query)) // (100 + percent))
        for k in range(0, len(long), 32):  # candidates go as soon as the lists left can't lift them
            open_ = shared + (len(long) - k) >= required
            docs, shared, required = docs[open_], shared[open_], required[open_]
            if not len(docs):
                break
            wanted = (long[k : k + 32, None] * len(self.sizes) + docs[None, :]).ravel()
            hit = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            shared = shared + (self.postings[hit] == wanted).reshape(-1, len(docs)).sum(axis=0)
        return docs[shared >= required]


def _search_cell(percent: int):
    def run(cell: pa.Table) -> pa.Table:
        """Links within one block, or between two blocks, as a spanning forest with link counts."""
        node = cell.column("node").to_numpy()
        copies = cell.column("copies").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in cell.column("shingles").combine_chunks()]
        left = np.flatnonzero((cell.column("block").to_numpy() == cell.column("i").to_numpy()))
        crossing = cell.column("i")[0].as_py() != cell.column("j")[0].as_py()
        right = np.setdiff1d(np.arange(len(sets)), left) if crossing else left
        links = np.zeros(len(sets), dtype=np.int64)
        parent = np.arange(len(sets))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        if len(left) and len(right):
            index = OccurrenceIndex([sets[k] for k in left])
            for position, k in enumerate(right):
                partners = left[index.search(sets[k], percent, after=-1 if crossing else position)]
                links[k] += copies[partners].sum()
                links[partners] += copies[k]
                for other in partners:
                    a, b = root(k), root(other)
                    parent[max(a, b)] = min(a, b)
        top = np.array([root(k) for k in range(len(sets))])
        kept = links > 0
        return pa.table({"node": node[kept], "other": node[top][kept], "links": links[kept]})

    return run


def _written(df: DataFrame, path: str, schema: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def _sent(df: DataFrame) -> DataFrame:
    """Broadcast a written table if it is small."""
    return F.broadcast(df) if checked_small(df, BROADCAST_ROWS)[1] else df


def jaccard_join(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text", exact: bool = False
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id that can be reached by links, its own
    included), ``n_links`` (other documents it is linked with) and
    ``copies_of`` (smallest id with an equal set).

    With ``exact`` all ranges of large sets are compared, which takes more space, and no
    pair can be missed; otherwise a pair at the limit is missed about once in a billion.

    * Words are runs without spaces or control whitespace, A-Z lower-cased.
    * A null, empty or blank text has no shingles and is linked with nothing.
    * A row with a null id gives its row back with a null component and no links.
    * Rows that repeat an id count as further copies of it.
    * An empty table gives an empty result. Other columns are neither read nor returned.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    path = fresh_path(docs.sparkSession, "jaccard")
    schema = "id long, n long, low long, high long, signatures array<long>"
    summaries = docs.mapInArrow(_summaries(shingle_words, percent, 1 << 40 if exact else RANGES), schema)
    summaries = _written(summaries, f"{path}/summaries", schema)

    content = ["n", "low", "high"]
    classes = summaries.where("id IS NOT NULL AND n > 0").groupBy(*content).agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    classes = _written(classes, f"{path}/classes", "n long, low long, high long, node long, copies long")
    first = summaries.withColumnRenamed("id", "node").join(_sent(classes.select("node", *content)), ["node", *content], "left_semi")
    edges = _written(_neighbours(first, classes.count()), f"{path}/edges", "node long, hub long")

    near = edges.select("node").unionAll(edges.select("hub")).distinct().join(classes.select("node", "copies"), "node").dropDuplicates(["node"])
    near = _sent(_written(near, f"{path}/near", "node long, copies long"))
    schema = "node long, copies long, shingles binary, signatures array<long>"
    sets = docs.join(near, docs["id"] == near["node"]).select("node", "copies", "text").mapInArrow(_sets(shingle_words, percent), schema)
    sets = _written(sets, f"{path}/sets", schema)

    clusters = component_labels(edges if exact else _neighbours(sets, sets.count()))
    clusters = clusters.unionAll(clusters.select("component", "component").distinct()).toDF("node", "cluster")
    clusters = _written(clusters, f"{path}/clusters", "node long, cluster long")
    sizes = sets.select("node", (F.octet_length("shingles") / 8).alias("size")).join(_sent(clusters), "node")
    blocks = sizes.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Joined with the ids first, so that the sets themselves are dealt out once.
    blocks = _written(clusters.join(blocks, "cluster").select("node", "cluster", "blocks"), f"{path}/blocks", "node long, cluster long, blocks int")
    sets = sets.drop("signatures").join(_sent(blocks), "node")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (
        sets.withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "cluster", "copies", "block", "shingles", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))
    )
    pair = ["cluster", "i", "j"]
    schema = "node long, other long, links long"
    found = _written(cells.repartition(*pair).groupBy(*pair).applyInArrow(_search_cell(percent), schema), f"{path}/links", schema)

    components = component_labels(found.select("node", "other"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = classes.select(*content, "node", "copies").join(components, "node", "left").join(links, "node", "left")
    return (
        summaries.select("id", *content)
        .join(labelled, content, "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("component_id"),
            F.when(F.col("id").isNull() | F.col("node").isNull(), 0).otherwise(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.when(F.col("id").isNotNull(), F.coalesce("node", "id")).alias("copies_of"),
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing nine tenths of their three-word shingles."""
    return jaccard_join(spark.read.parquet(table_path(folder, "documents")), percent=90, shingle_words=3)
