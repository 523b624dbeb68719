"""Align the tokens of two tokenizers, and count over the corpus which tokens stand for each other.

Both tokenizers cut the same bytes. Places where a token ends in both encodings
cut a text into groups, and inside a group every two tokens whose bytes overlap
are linked. Most groups hold one token on each side with the same bytes. An array
from each token of the first vocabulary to the token of the second with the same
bytes recognises them at once, and their documents are counted in vectors as long
as the vocabulary. Only the other links are shuffled, to be counted by pair.

Neither tokenizer merges across a space that follows a visible character. Texts
are cut there, and a piece that occurs again isn't aligned again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.llm.text import text_slices, with_text_results
from foodflow.llm.token_counts import BEFORE_STABLE, check_boundaries_hold
from foodflow.session import fresh_path
from foodflow.sources.tables import table_path

#: Pieces of text that a task remembers before it starts afresh.
REMEMBERED_PIECES = 200_000

#: Bytes of documents that are aligned together.
TOGETHER_BYTES = 1 << 20

#: Pairs of tokens that are sent to every task for scoring; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

LINKS = "array<struct<a: int, b: int, n: int>>"


def _byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class TokenAligner:
    """Aligns a byte-level tokenizer (its JSON) with a sentencepiece model (its bytes)."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(definition)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        alphabet = _byte_level_alphabet()
        special = {i for i, token in self.first.get_added_tokens_decoder().items() if token.special}
        names = {i: t for t, i in self.first.get_vocab(with_added_tokens=True).items()}
        self.first_bytes = [
            names[i].encode() if i in special else bytes(alphabet[c] for c in names[i]) if i in names else b"" for i in range(max(names) + 1)
        ]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the second tokenizer has pieces that go on after a space, so texts can't be aligned in parts")
        self.second_bytes = [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        ordinary = [i for i in range(len(pieces)) if not (self.second.is_control(i) or self.second.is_unknown(i) or self.second.is_byte(i))]
        by_bytes = {self.second_bytes[i]: i for i in ordinary}
        self.same = [by_bytes.get(b, -1) for b in self.first_bytes]
        self.space = self.second.piece_to_id("▁")
        self.lengths = [np.array([len(b) for b in side]) for side in (self.first_bytes, self.second_bytes)]
        # What is written for a token: within its side of a group, at the end of it, and at the end of a piece.
        self.first_written = np.array([[f"{i}{after}" for i in range(len(self.first_bytes))] for after in ",|"], dtype=object)
        self.second_written = np.array([[f"{i}{after}" for i in range(len(self.second_bytes))] for after in ",;\n"], dtype=object)
        self.known: dict[str, tuple[int, str, bytes] | None] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Align pieces of text all at once: remember the first side's tokens, the groups as text, and keys of the links."""
        a = [e.ids for e in self.first.encode_batch_fast(pieces, add_special_tokens=False)]
        b = self.second.encode([p[1:] for p in pieces], num_threads=1)  # it puts the space before by itself, but for empty texts
        b = [ids or [self.space] for ids in b]
        if b"".join(self.second_bytes[x] for x in chain.from_iterable(b)) != "".join(pieces).encode():
            same = [b"".join(self.second_bytes[x] for x in ids) == p.encode() for p, ids in zip(pieces, b)]
            self.known.update((p, None) for p in compress(pieces, np.logical_not(same)))
            pieces, a, b = (list(compress(x, same)) for x in (pieces, a, b))
        if not pieces:
            return
        counts = [np.fromiter(map(len, side), np.int64, len(side)) for side in (a, b)]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip((a, b), counts))
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        a_closes, b_closes = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends, a_ends[np.searchsorted(a_ends, b_ends)] == b_ends

        a_begins, b_begins = (np.concatenate([[0], np.flatnonzero(closes) + 1]) for closes in (a_closes, b_closes))  # of each group
        written = np.empty(len(a) + len(b), dtype=object)
        written[np.arange(len(a)) + b_begins[np.cumsum(a_closes) - a_closes]] = self.first_written[a_closes.astype(int), a]
        after = b_closes.astype(int)
        after[np.cumsum(counts[1]) - 1] = 2
        written[np.arange(len(b)) + a_begins[np.cumsum(b_closes) - b_closes + 1]] = self.second_written[after, b]

        ends = np.sort(np.concatenate([a_ends, b_ends[~b_closes]]), kind="stable")  # one link ends at each
        keys = (a[np.searchsorted(a_ends, ends)] * len(self.second_bytes) + b[np.searchsorted(b_ends, ends)]).tobytes()
        borders = 8 * np.searchsorted(ends, a_ends[np.cumsum(counts[0]) - 1], side="right")
        links = [keys[x:y] for x, y in zip([0, *borders[:-1].tolist()], borders.tolist())]
        self.known.update(zip(pieces, zip(counts[0].tolist(), "".join(written.tolist()).split("\n"), links)))

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """For each text behind a space: tokens on each side, groups, the groups as text, and a key for each link.

        A text that the second tokenizer changes has no tokens, nor has an empty one.
        """
        cut = [BEFORE_STABLE.split(" " + text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        self._learn(list(set(chain.from_iterable(cut)) - self.known.keys()))
        results = []
        for pieces in cut:
            found = [self.known[p] for p in pieces]
            if not found or None in found:
                results.append((0, 0, 0, "", np.zeros(0, np.int64)))
                continue
            tokens, written, links = zip(*found)
            n_a, groups, keys = sum(tokens), ";".join(written), np.frombuffer(b"".join(links), np.int64)
            n_groups = groups.count(";") + 1
            results.append((n_a, len(keys) + n_groups - n_a, n_groups, groups, keys))  # a group of m and n tokens has m + n - 1 links
        return results


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> TokenAligner:
    """The aligner of this worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return TokenAligner(definition, model)


def align_tokens(docs: DataFrame, first_file: str, second_file: str, text_column: str = "text") -> DataFrame:
    """Groups of tokens that cover the same bytes of every whole text.

    ``first_file`` is the JSON definition of a byte-level tokenizer, which gets the text
    behind a space; ``second_file`` is a sentencepiece model, which puts that space itself.
    Special tokens are neither added nor recognised. Returns ``row`` (a struct of all
    columns of ``docs``, so no name can clash) and

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens on each side, groups, and pairs of overlapping tokens,
    * ``groups``: ids on both sides of each group in text order, as in ``12,7|3;5|41``,
    * ``exact`` and ``others``: the different links as (a, b, n), where both tokens have the same bytes and where not.

    A null or empty text, and one that either tokenizer doesn't reproduce byte by byte,
    has no tokens. An empty table gives an empty result.
    """
    with open(first_file, encoding="utf-8") as file:
        definition = file.read()
    with open(second_file, "rb") as file:
        model = file.read()
    check_boundaries_hold(definition)

    def compute(texts: pa.Array) -> pa.StructArray:
        aligner = _aligner(definition, model)
        width, same = len(aligner.second_bytes), np.array(aligner.same)
        sizes, groups, links = [], [], {"exact": [], "others": []}
        parts = (texts.slice(part.first, len(part)) for part in text_slices(texts, TOGETHER_BYTES))
        for n_a, n_b, n_groups, written, keys in chain.from_iterable(aligner.align(part.to_pylist()) for part in parts):
            sizes.append((n_a, n_b, n_groups, len(keys)))
            groups.append(written)
            keys, times = np.unique(keys, return_counts=True)
            found = np.stack([keys // width, keys % width, times]).astype(np.int32)
            exact = same[found[0]] == found[1]
            links["exact"].append(found[:, exact])
            links["others"].append(found[:, ~exact])
        columns = {n: pa.array(c, pa.int64()) for n, c in zip(("n_a", "n_b", "n_groups", "n_links"), np.array(sizes).reshape(-1, 4).T)}
        columns["groups"] = pa.array(groups, pa.string())
        for name, parts in links.items():
            offsets = np.cumsum([0, *(p.shape[1] for p in parts)]).astype(np.int32)
            flat = np.concatenate([np.zeros((3, 0), np.int32), *parts], axis=1)
            columns[name] = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(x) for x in flat], names=["a", "b", "n"]))
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    sizes = "n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint"
    return with_text_results(docs, compute, f"{sizes}, groups: string, exact: {LINKS}, others: {LINKS}", text_column).select("row", "found.*")


def _count_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each exact link, counted in one vector over the first vocabulary."""
    documents, partner = np.zeros(0, np.int64), np.zeros(0, np.int32)
    for batch in batches:
        a, b, _ = (x.to_numpy(zero_copy_only=False) for x in batch.column(0).flatten().flatten())
        if len(a) and a.max() >= len(partner):
            grown = int(a.max()) + 1
            documents, partner = (np.concatenate([x, np.zeros(grown - len(x), x.dtype)]) for x in (documents, partner))
        documents += np.bincount(a, minlength=len(documents))
        partner[a] = b
    a = np.flatnonzero(documents)
    yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(partner[a]), pa.array(documents[a])], names=["a", "b", "documents"])


def count_links(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """In how many documents each pair of tokens is linked: the exact pairs, and the others.

    Both have ``a``, ``b``, ``documents`` and ``best``: no other partner of ``a`` has more documents.
    """
    pair = ["a", "b"]
    exact = aligned.select("exact").mapInArrow(_count_exact, "a int, b int, documents long").groupBy(*pair).agg(F.sum("documents").alias("documents"))
    others = aligned.select(F.inline("others")).groupBy(*pair).agg(F.count("*").alias("documents"))
    path = fresh_path(aligned.sparkSession, "token-links")
    exact.withColumn("exact", F.lit(True)).unionAll(others.withColumn("exact", F.lit(False))).write.parquet(path)
    counts = aligned.sparkSession.read.schema("a int, b int, documents long, exact boolean").parquet(path)
    most = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("most")))  # a row for each token of a vocabulary at most
    counts = counts.join(most, "a").select(*pair, "documents", (F.col("documents") == F.col("most")).alias("best"), "exact")
    return counts.where("exact").drop("exact"), counts.where("NOT exact").drop("exact")


def score_alignment(aligned: DataFrame) -> DataFrame:
    """Judge every document's links by how common they are in the corpus.

    Replaces ``exact`` and ``others`` in the result of ``align_tokens`` by ``n_best`` (links
    to the partner that their first token has in most documents) and ``count_sum`` (documents
    with the same link, summed over all links). Drop columns that aren't needed, such as the
    text, before: the others are written to the shared folder and shuffled once.
    """
    spark, path = aligned.sparkSession, fresh_path(aligned.sparkSession, "aligned")
    aligned = aligned.withColumn("aligned_row", F.monotonically_increasing_id())
    aligned.write.parquet(path)
    aligned = spark.read.schema(aligned.schema).parquet(path)
    exact, others = count_links(aligned)
    few = others.limit(BROADCAST_PAIRS + 1).count() <= BROADCAST_PAIRS
    scored = [
        aligned.select("aligned_row", F.inline(links)).join(F.broadcast(counts) if small else counts, ["a", "b"])
        for links, counts, small in (("exact", exact, True), ("others", others, few))
    ]
    sums = scored[0].unionAll(scored[1]).groupBy("aligned_row")
    sums = sums.agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
    return aligned.drop("exact", "others").join(sums, "aligned_row", "left").drop("aligned_row").fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in each document, and how usual that is in the corpus."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = align_tokens(docs, *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return score_alignment(
        found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "exact", "others")
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
