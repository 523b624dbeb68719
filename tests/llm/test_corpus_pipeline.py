"""The pipeline drops, masks and mixes what it should, and leaves clean documents alone."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    """Made-up documents: clean ones, and some with an invented insult, copies, a test passage or an address."""
    rng = random.Random(4)
    text = lambda n=80: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    clean = {i: text() for i in range(400)}
    toxic = {i: f"{text(30)} blorgface {text(30)}" for i in range(1000, 1200)}
    copy = {2000: clean[7] + " end", 2001: clean[7]}
    passage = text(20)
    tested = {3000: f"{text(50)} {passage} {text(50)}"}
    private = {4000: f"{text(20)} someone@mail.example.com {text(20)}"}
    odd = {5000: None, 5001: ""}
    docs = [(i, t, "en", f"s{i % 3}", len(t or ""), 0) for i, t in {**clean, **toxic, **copy, **tested, **private, **odd}.items()]
    docs += [docs[5], (None, "no id " + text(), None, None, 7, 0)]
    labels = [(i, 1, int(i >= 1000)) for i in [*range(0, 400, 2), *range(1000, 1150)]]
    folder = str(tmp_path)
    columns = "doc_id long, text string, lang string, source string, n_chars long, taken int"
    spark.createDataFrame(docs, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    frame = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, frame, folder).write.parquet(f"{folder}/{name}")
        frame = spark.read.parquet(f"{folder}/{name}")
        assert frame.columns == columns.replace(",", "").split()[::2]
    kept = {r.doc_id: r for r in frame.collect()}
    assert set(kept) == {*clean, *private, *odd, None} and frame.count() == len(kept)
    assert all(kept[i].text == t for i, t in {**clean, **odd}.items())
    assert "[EMAIL]" in kept[4000].text and "@" not in kept[4000].text and kept[4000].n_chars == len(kept[4000].text)

    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= set(kept) and all(0 < r.taken <= 2 * r.words for r in mixed)
    words = sum(len((r.text or "").split()) for r in kept.values())
    assert abs(sum(r.taken for r in mixed) - 1.5 * words) <= 4


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    """Made-up texts of two sources whose ids overlap, one row delivered twice, and near copies."""
    rng = random.Random(6)
    a, b, c, d = (" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, b), (2, c), (2, c), (3, b + " end"), (3, d), (4, d), (5, None), (5, None), (5, ""), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    want = [(1, a), (1, b), (2, c), (3, d), (5, None), (5, ""), (None, a), (None, a)]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, want))
