"""Count the tokens of documents of any length.

A document longer than a chunk is encoded in chunks that overlap. Two chunks are
joined at a boundary that is proven to be one of the whole text: both encodings
start a token there, and it lies before a space that follows a visible
character, where a byte-level tokenizer always splits, whatever surrounds it.
If an overlap holds no such place, it is widened until there is one or the text
ends.

Shorter texts are cut at the same kind of boundary into words, so that a word
that occurs again isn't encoded again.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.llm.text import struct_of, with_text_results
from foodflow.sources.tables import table_path

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

#: Words whose token counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

STABLE = re.compile(r"(?<=\S) ")
BEFORE_STABLE = re.compile(r"(?<=\S)(?= )")


def check_boundaries_hold(definition: str) -> None:
    """Raise ValueError unless the tokenizer (its JSON) always splits between a visible character and a space."""
    parts = json.loads(definition)
    before = parts.get("pre_tokenizer") or {}
    spaced = [t["content"] for t in parts.get("added_tokens", []) if " " in t["content"] or t["lstrip"] or t["rstrip"]]
    if parts.get("normalizer") or before.get("type") != "ByteLevel" or not before.get("use_regex") or before.get("add_prefix_space") or spaced:
        raise ValueError("only byte-level tokenizers that split before spaces can be counted in parts")


class TokenCounter:
    """Counts the tokens of texts with one tokenizer, as if each text were encoded whole."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.words: dict[str, int] = {}

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def count(self, text: str) -> int:
        return self._in_chunks(text) if len(text) > self.chunk else self._by_words(text)

    def _by_words(self, text: str) -> int:
        words = BEFORE_STABLE.split(text)
        try:
            return sum(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
            new = list(set(words).difference(self.words))
            self.words.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            return sum(map(self.words.__getitem__, words))

    def _in_chunks(self, text: str) -> int:
        total, begin, end = 0, 0, self.chunk
        left, kept_from = self._encode(text[:end]), 0
        while end < len(text):
            right_begin = end - self.overlap
            right_end = right_begin + self.chunk
            right = self._encode(text[right_begin:right_end])
            while not (joint := self._joint(text, left, begin, right, right_begin, min(end, right_end))) and end < len(text):
                end += end - right_begin  # widen the overlap
                left = self._encode(text[begin:end])
                if end > right_end:
                    right_end = end + self.chunk
                    right = self._encode(text[right_begin:right_end])
            if not joint:
                break
            total += joint[0] - kept_from
            left, kept_from, begin, end = right, joint[1], right_begin, right_end
        return total + len(left) - kept_from

    @staticmethod
    def _joint(text: str, left, begin: int, right, right_begin: int, end: int) -> tuple[int, int] | None:
        """Numbers of the tokens that start at the first proven common boundary, in both encodings."""
        for at in STABLE.finditer(text, right_begin + 1, end):
            tokens = [e.char_to_token(at.start() - b) for e, b in ((left, begin), (right, right_begin))]
            if None not in tokens and all(
                e.token_to_chars(t)[0] == at.start() - b for t, e, b in zip(tokens, (left, right), (begin, right_begin))
            ):
                return tuple(tokens)
        return None


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """The counter of this worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """The number of tokens of every whole text, without special tokens added at its ends.

    ``tokenizer_file`` is the JSON definition of a byte-level tokenizer, read once by
    the caller's process and sent to the tasks. Returns ``row`` (a struct of all
    columns of ``docs``, so no name can clash), ``n_bytes`` and ``n_tokens``. Null and
    empty texts have no bytes and no tokens; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    check_boundaries_hold(definition)

    def compute(texts: pa.Array) -> pa.StructArray:
        counter = _counter(definition)
        return struct_of(n_tokens=np.fromiter((counter.count(t.as_py() or "") for t in texts), dtype=np.int64, count=len(texts)))

    found = with_text_results(docs, compute, "n_tokens: bigint", text_column)
    n_bytes = F.coalesce(F.octet_length(F.col(f"row.`{text_column}`")), F.lit(0)).cast("long")
    return found.select("row", n_bytes.alias("n_bytes"), "found.n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 512."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return found.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
