"""Known forms equal a plain search; words that introduce them find further identifiers."""

import random
import re

import pytest
from pyspark.sql import functions as F

from foodflow.llm import personal_data
from foodflow.llm.personal_data import KINDS, find_personal_data, known_forms, masked, span_list

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else False,
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def brute(text):
    spans = [(m.start(), k, m.end()) for k, p in enumerate(FORMS.values()) for m in re.finditer(p, text) if valid(KINDS[k], m.group())]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


@pytest.mark.parametrize("seed", range(3))
def test_known_forms_equal_plain_search(spark, seed):
    """Made-up fragments that run into each other; none belongs to a person."""
    rng = random.Random(seed)
    parts = ["a.b", "@", "x-1", ".", "com", " ", "-", "+", "+1 ", "(555) ", "555-0100", "10.0.0.255", "256", "0001.2.3.4", "_", "é👍", "\n"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "1", "23", "user@mail.example.com"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += ["a" * 200_000, "1" * 200_000, "1." * 2000, "a." * 50_000 + "@b.c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.spans for r in docs.select("id", span_list(known_forms(F.col("text"))).alias("spans")).collect()}
    for i, text in enumerate(texts[:400]):
        assert got[i] == brute(text), text[:300]
    assert got[400] == "" and got[403] == f"email:0:{len(texts[403])}"


def test_words_before_seeds_find_identifiers(spark):
    """Made-up contacts: the same words introduce addresses and a member number of no known form."""
    texts = [f"please write to user{k}@mail.example.com today" for k in range(60)] + ["please write to MEMBER-884-2213 today", "order 12 of AB-1234-5678"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, None, ""])], "doc_id long, text string, spans string")
    found = {r.doc_id: (r.spans, r.masked) for r in find_personal_data(docs).select("row.doc_id", span_list(F.col("spans")).alias("spans"), masked(F.col("row.text"), F.col("spans")).alias("masked")).collect()}
    assert found[0] == ("email:16:38", "please write to [EMAIL] today")
    assert found[60] == ("identifier:16:31", "please write to [IDENTIFIER] today")
    assert found[61] == ("", texts[61]) and found[62] == ("", None) and found[63] == ("", "")
    assert find_personal_data(docs.where("false")).collect() == []


@pytest.mark.parametrize("few", [1_000_000, 0])
def test_many_sure_words_hide_no_identifier(spark, monkeypatch, few):
    """Made-up contacts: 1,100 pairs of words introduce only addresses, one pair a member number as well."""
    monkeypatch.setattr(personal_data, "BROADCAST_ROWS", few)
    names = ["".join("abcdefghijk"[int(d)] for d in str(k)) for k in range(1000, 2100)]
    texts = [" ".join(f"ask {name} u{k}@mail.example.com" for k in range(5)) for name in names]
    texts += [f"please write to user{k}@mail.example.com today" for k in range(60)] + ["please write to MEMBER-884-2213 today"] * 2
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = find_personal_data(docs).where(F.exists("spans", lambda s: s["rank"] == KINDS.index("identifier")))
    assert [(r.text, r.spans) for r in found.select("row.text", span_list(F.col("spans")).alias("spans")).collect()] == [(texts[-1], "identifier:16:31")] * 2


def test_found_identifiers_teach_further_words(spark):
    """Made-up member numbers: some follow the words before addresses; these teach other words, which find the rest."""
    texts = [f"please write to user{k}@mail.example.com today" for k in range(200)]
    texts += [f"please write to MEMBER-{k}-2213 today" for k in range(100, 115)]
    texts += [f"the account of MEMBER-{k}-2213 is open" for k in range(100, 115)]
    held_out = ["the account of QX7-5512-900 is open", "the account of 99-ab-4417x is open"]
    clean = ["the price of 1234-5678-90 is fair", "an order for AB-1234-5678 came"]
    docs = spark.createDataFrame([(t,) for t in texts + held_out + clean], "text string")
    spans = {r.text: r.spans for r in find_personal_data(docs).select("row.text", span_list(F.col("spans")).alias("spans")).collect()}
    assert [spans[t] for t in held_out] == ["identifier:15:27", "identifier:15:26"]
    assert all(spans[t].startswith("identifier") for t in texts[200:]) and [spans[t] for t in clean] == ["", ""]


def test_long_texts_full_of_numbers(spark):
    """Made-up texts of about a megabyte: numbers, words with digits, and addresses without any space."""
    texts = [" ".join(str(k * 7919 % 100_003) for k in range(170_000)), " ".join(f"word{k}" for k in range(100_000))]
    texts += [",".join(f"u{k}@b.example" for k in range(60_000)), " ".join(f"10.0.{k % 256}.{k // 256}" for k in range(60_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    found = find_personal_data(docs).select("row.id", span_list(F.col("spans")).alias("spans"), masked(F.col("row.text"), F.col("spans")).alias("masked"))
    got = {r.id: r for r in found.collect()}
    for k, text in enumerate(texts):
        assert got[k].spans == brute(text)
    assert got[1].masked == texts[1] and got[2].masked == ",".join(["[EMAIL]"] * 60_000) and got[3].masked == " ".join(["[IP]"] * 60_000)
