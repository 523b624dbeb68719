"""Aligned tokens and their corpus counts against whole encodings compared byte by byte."""

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foodflow.llm import token_alignment
from foodflow.llm.token_alignment import align_tokens, score_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = ["a", "word", " ", "  ", "\n", "é", "日本", "👍🏽", "The", "ing", "'s", "12", "\t", "<s>", "<|endoftext|>", " \n", " ", "<0x41>", "x" * 30]


def ends(tokens):
    at, found = 0, []
    for token in tokens:
        at += len(token)
        found.append(at)
    return found


def expected(texts):
    """Groups and links from the offsets of whole encodings; links judged by the documents that hold them."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=FILES[1])
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
    letter = dict(zip([chr(b) for b in shown] + [chr(256 + k) for k in range(256)], shown + [b for b in range(256) if b not in shown]))
    rows, documents = [], Counter()
    for text in texts:
        rows.append(([], []))
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_bytes = [bytes(letter[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, names)]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = [
            ([i for i, e in zip(a, a_ends) if low < e <= high], [i for i, e in zip(b, b_ends) if low < e <= high]) for low, high in zip([0, *cuts], cuts)
        ]
        links = [
            (i, j)
            for i, x, m in zip(a, a_ends, a_bytes)
            for j, y, n in zip(b, b_ends, b_bytes)
            if max(x - len(m), y - len(n)) < min(x, y)
        ]
        rows[-1] = (groups, links)
        documents.update(set(links))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [
        (
            sum(len(g[0]) for g in groups),
            sum(len(g[1]) for g in groups),
            len(groups),
            len(links),
            ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups),
            sum(documents[x] == most[x[0]] for x in links),
            sum(documents[x] for x in links),
        )
        for groups, links in rows
    ]


@pytest.mark.parametrize("broadcast", [10**6, 3])
def test_equals_whole_encodings(spark, monkeypatch, broadcast):
    """Made-up texts of awkward parts, with null, empty and repeated ones and a column whose name clashes."""
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    rng = random.Random(3)
    texts = [None, "", " ", "x ", "\n", "a▁b", "aaaa", "aaaa"]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(5)
    got = score_alignment(align_tokens(docs, *FILES)).collect()
    rows = {r.row.doc_id: r for r in got}
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    for k, wanted in enumerate(expected(texts)):
        assert tuple(rows[k][c] for c in columns) == wanted, repr(texts[k])
        assert rows[k].row.n_a == -1
    assert len(rows) == len(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_alignment(align_tokens(docs, *FILES)).collect() == []
