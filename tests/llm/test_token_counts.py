"""Counting in parts gives what encoding the whole text gives."""

import os
import random

import pytest

from foodflow.llm.token_counts import TokenCounter, check_boundaries_hold, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

PARTS = [" ", "  ", "\n", "\t", " ", "　", "\x1c", "word", "It's", "don't", "123", "ß", "é", "!?", "<|endoftext|>", "<|endof", "日本語", "👍🏽", "é", "x" * 40]


@pytest.mark.parametrize("chunk,overlap", [(64, 16), (300, 2), (16384, 256)])
def test_counts_equal_whole_encoding(chunk, overlap):
    """Made-up texts of awkward parts: odd spaces, special strings, long words without any space."""
    with open(FILE, encoding="utf-8") as file:
        counter = TokenCounter(file.read(), chunk, overlap)
    rng = random.Random(chunk)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 400))) for _ in range(300)]
    texts += ["a" * 5000, "ab " * 30_000, " " * 3000, "x" * 900 + " y" * 500 + "\n" * 700 + " z"]
    for text in texts:
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False)), text[:200]


def test_rows(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, "Hello world, é", 7)], "doc_id long, text string, n_tokens int")
    got = sorted((r.row.doc_id, r.n_bytes, r.n_tokens, r.row.n_tokens) for r in count_tokens(docs, FILE).collect())
    assert got[:2] == [(1, 0, 0, 7), (2, 0, 0, 7)] and got[2][1] == 15 and got[2][2] > 3
    assert count_tokens(docs.where("false"), FILE).collect() == []


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        check_boundaries_hold(file.read())
