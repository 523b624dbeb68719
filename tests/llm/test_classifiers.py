"""Language, quality and toxicity models are right about texts they haven't learned from."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foodflow.llm.language import identify_languages
from foodflow.llm.quality import score_quality
from foodflow.llm.text import ALNUM_WORD, text_slices, words_of
from foodflow.llm.toxicity import choose_terms, score_toxicity
from foodflow.llm.training import in_training_part

SYLLABLES = {"xx": ["ka", "lo", "mi", "ti"], "yy": ["schn", "ung", "ei", "ch"], "zz": ["é", "eau", "oi", "ç"]}


def sentence(rng, language, length=30):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(length))


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: three invented languages, some shouted and repetitive, some with invented insults."""
    rng, rows = random.Random(2), []
    for i in range(1500):
        language = rng.choice(list(SYLLABLES))
        bad, toxic = rng.random() < 0.2, rng.random() < 0.2
        text = sentence(rng, language)
        if toxic:
            text += "".join(f" {rng.choice(['blorg', 'snarfel' + rng.choice('abcd'), 'vruntz'])} {sentence(rng, language, 3)}" for _ in range(3))
        if bad:
            text = " ".join(f"{w.upper()}!! {w.upper()}!!" for w in text.split())
        rows.append((i, text, language, 1 - bad, int(toxic)))
    rows += [(5000, None, "xx", 1, 0), (5001, "", None, None, None), (5002, "12 34!", "yy", 1, 0), (5003, "ka " * 300_000, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").repartition(4).cache()
    yield frame
    frame.unpersist()


def held_out(frame, condition):
    part = frame.where(~in_training_part("row.doc_id") & (F.col("row.doc_id") < 5000))
    return part.agg(F.avg(condition.cast("int"))).first()[0]


def odd(frame, *columns):
    return {r[0]: tuple(r)[1:] for r in frame.where("row.doc_id >= 5000").select("row.doc_id", *columns).collect()}


def test_language(spark, texts):
    docs = texts.withColumn("score", F.lit("old"))
    found = identify_languages(docs, texts.where(in_training_part("doc_id")))
    assert held_out(found, F.col("lang_pred") == F.col("row.lang")) > 0.97
    got = odd(found, "lang_pred", "score")
    assert got[5000] == got[5001] == got[5002] == ("und", 0.0) and got[5003][0] == "xx"
    nothing = identify_languages(texts, texts.where("false"))
    assert {r.lang_pred for r in nothing.select("lang_pred").distinct().collect()} == {"und"}
    assert identify_languages(texts.where("false"), texts).collect() == []


def test_quality(spark, texts):
    found = score_quality(texts, texts.where(in_training_part("doc_id")).select("doc_id", "quality"))
    assert held_out(found, (F.col("score") >= 0.5) == (F.col("row.quality") == 1)) > 0.95
    assert all(0 <= s <= 1 for (s,) in odd(found, "score").values())
    assert {r.score for r in score_quality(texts, texts.where("false")).select("score").distinct().collect()} == {0.5}
    assert score_quality(texts.where("false"), texts.select("doc_id", "quality")).collect() == []


def test_toxicity(spark, texts):
    found = score_toxicity(texts, texts, texts.where(in_training_part("doc_id")).select("doc_id", "toxic"))
    assert held_out(found, F.col("rejected") == (F.col("row.toxic") == 1)) > 0.95
    assert not any(r for (r,) in odd(found, "rejected").values())
    assert score_toxicity(texts, texts, texts.where("false")).where("rejected").count() == 0
    assert score_toxicity(texts.where("false"), texts, texts).collect() == []


def test_words_that_share_a_part_of_their_hash_with_an_insult(spark):
    """Made-up texts: an invented insult, and clean words whose hashes begin with the same 20 bits."""
    words = ["blorgface", *(f"q{k}" for k in range(4_000_000))]
    hashes = np.concatenate([words_of(t, ALNUM_WORD).hash for t in text_slices(pa.array([" ".join(words)]))]) >> np.uint64(44)
    alike = [words[k] for k in np.flatnonzero(hashes == hashes[0])[1:]]
    assert alike
    rng = random.Random(8)
    text = lambda extra: " ".join([*(rng.choice("abcdefgh") * 3 for _ in range(20)), extra])
    rows = [(k, text("blorgface" if k % 2 else ""), k % 2) for k in range(400)]
    frame = spark.createDataFrame([*rows, (1000, text("blorgface"), None), *((1001 + k, text(w), None) for k, w in enumerate(alike))], "doc_id long, text string, toxic int")
    found = score_toxicity(frame, frame, frame.select("doc_id", "toxic")).where("row.doc_id >= 1000 AND rejected")
    assert [r.row.doc_id for r in found.collect()] == [1000]


def test_many_languages(spark):
    """Made-up texts in 260 invented languages with syllables of their own; some languages have few texts."""
    rng, rows = random.Random(7), []
    for k in range(260):
        own = ["".join(rng.choice("abcdefghijklmnoprstuvz") for _ in range(3)) for _ in range(6)]
        for _ in range(20 if k % 2 else 8):
            rows.append((len(rows), " ".join("".join(rng.choice(own) for _ in range(2)) for _ in range(40)), f"l{k}"))
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(texts, texts.where(in_training_part("doc_id")))
    right = found.where(~in_training_part("row.doc_id")).agg(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("int"))).first()[0]
    assert right > 0.95
    assert found.select("lang_pred").distinct().count() == 260


def test_choosing_terms_takes_little_memory():
    """Made-up documents of random terms, and one term that only the toxic ones hold."""
    rng = np.random.default_rng(5)
    toxic = np.arange(1000) % 2
    docs = [np.unique(np.append(rng.integers(1 << 40, size=400), 5 if t else 6)) for t in toxic]
    tracemalloc.start()
    terms, telling = choose_terms(docs, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(terms.tolist(), telling.tolist())) == {5: True, 6: False}
    assert peak < 6 * sum(d.nbytes for d in docs)


def test_terms_of_the_sample_stay_with_the_tasks(spark):
    """Made-up texts of random words, and one invented insult that only the toxic ones hold."""
    rng = random.Random(6)
    rows = [(k, " ".join([*(f"{rng.getrandbits(48):x}" for _ in range(400)), "blorg" if k % 2 else "hello"]), k % 2) for k in range(1000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4).cache()
    assert texts.count() == 1000
    tracemalloc.start()
    found = score_toxicity(texts, texts, texts.select("doc_id", "toxic"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.where("rejected = (row.toxic = 1)").count() == 1000
    texts.unpersist()
    assert peak < 1000 * 400 * 8  # the hashes of all words
