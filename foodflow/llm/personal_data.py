"""Find personal data in documents: by form, and by the words that introduce it.

E-mail addresses, IP addresses, card and phone numbers are known by their form.
These seeds then teach which two words usually stand before personal data: words
and the tokens after them make a graph, and both sides are scored in turns. A
token is likely an identifier if likely words introduce it, and words are likely
if most tokens they introduce are. Tokens of any form after the best words are
found as well. They are new seeds: other words that introduce them are learned next.

Everything here is DataFrame work without Python functions. Patterns use
possessive quantifiers, so a very long word costs no more than its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.functions.joins import checked_small
from foodflow.session import fresh_path
from foodflow.sources.tables import table_path

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "identifier")

#: A match can begin where the last one ended, or where its first run of characters does.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9]){13,}+"  # a run of fewer digits is no card, nor is any part of it
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Words with a digit or an at sign.
TOKEN = r"(?:\G|(?<!\S))[^\s0-9@]*+[0-9@]\S*+"

#: Numbers from 0 to 255, with any zeros before.
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

SPANS = "array<struct<start: int, end: int, text: string, gap: string>>"

#: Words and tokens are scored in so many turns.
ROUNDS = 3

#: What was found is added to the seeds, and words are scored anew, so many times at most.
STEPS = 4

#: Words are used if this share of what they introduce is personal, and so many different seeds taught them.
CONFIDENCE, SEEDS = 0.9, 5

#: Pairs of words, or places of identifiers, that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

#: Spans that are replaced in one part of a text.
MASKED_AT_ONCE = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _match_blocks(text: Column, pattern: str, possible: Column) -> Column:
    """All matches with their places in characters and the text since the last one, where ``possible`` holds.

    They come in about as many blocks as each has matches. Growing an array copies
    it, so this keeps the work on texts with very many matches small.
    """
    between = F.split(text, pattern, -1)
    steps = F.zip_with(between, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), end.alias("end"), x["m"].alias("text"), x["gap"].alias("gap"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def in_blocks(steps: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(steps))).cast("int")

        def block(done: Column, first: Column) -> Column:
            begin = F.struct(done["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
            spans = F.aggregate(F.slice(steps, first, size), begin, step)
            return _let(spans, lambda b: F.struct(b["at"].alias("at"), F.concat(done["blocks"], F.array(b["spans"])).alias("blocks")))

        begin = F.struct(F.lit(0).alias("at"), none.alias("blocks"))
        return F.aggregate(F.sequence(F.lit(1), F.size(steps), size), begin, block, lambda x: x["blocks"])

    none = F.array().cast(f"array<{SPANS}>")
    # What follows the last match comes as a step without one.
    matched = F.filter(steps, lambda x: x["m"].isNotNull())
    return F.when(possible, _let(matched, lambda m: F.when(F.size(m) > 0, in_blocks(m)).otherwise(none))).otherwise(none)


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    return F.flatten(_match_blocks(text, pattern, possible))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _as_kind(spans: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end")))


def known_forms(text: Column) -> Column:
    """Spans (start, rank of the kind, end) of e-mail and IP addresses, card and phone numbers, in order."""
    has_digit = text.rlike("[0-9]")
    emails = _matches(text, EMAIL, F.contains(text, F.lit("@")))
    ips = F.filter(_matches(text, IP, has_digit), lambda s: s["text"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    cards = F.filter(
        _matches(text, CARD, text.rlike(r"[0-9](?:[\x20-]?+[0-9]){13}")),
        lambda s: F.length(_digits(s["text"])).between(14, 19) & F.call_function("luhn_check", _digits(s["text"])),
    )
    phones = F.filter(_matches(text, PHONE, F.contains(text, F.lit("+"))), lambda s: F.length(_digits(s["text"])).between(10, 15))
    return F.array_sort(F.concat(*(_as_kind(s, k) for s, k in zip((emails, ips, cards, phones), KINDS))))


def _tokens(text: Column, known: Column) -> Column:
    """Words with digits or at signs: their place, the two words before, whether a known form touches them."""

    def token(t: Column, near: Column) -> Column:
        # Words before a token hold no digit, so they lie between it and the last token.
        before = F.regexp_extract(F.lower(F.substring(t["gap"], -60, 60)), r"(?<!\S)([^\s0-9@]++\s[^\s0-9@]++)\s$", 1)
        return F.struct(
            t["start"].alias("start"),
            t["end"].alias("end"),
            F.lower(t["text"]).alias("token"),
            F.regexp_replace(before, r"\s", " ").alias("words"),
            F.exists(near, lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])).alias("seed"),
        )

    def block(tokens: Column) -> Column:
        first, last = F.element_at(tokens, 1)["start"], F.element_at(tokens, -1)["end"]
        near = F.filter(known, lambda s: (s["start"] < last) & (s["end"] > first))
        return _let(near, lambda near: F.transform(tokens, lambda t: token(t, near)))

    return F.flatten(F.transform(_match_blocks(text, TOKEN, text.rlike("[0-9@]")), block))


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, "personal-data", name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _if_small(rows: DataFrame, result: DataFrame) -> DataFrame:
    """``result``, to be broadcast if ``rows``, from which it is made, are few."""
    return F.broadcast(result) if checked_small(rows, BROADCAST_ROWS)[1] else result


def introduced_tokens(docs: DataFrame) -> DataFrame:
    """Each token of ``text`` with two words before it.

    Has the ``digest`` of the text, ``start``, ``end``, ``token``, ``words``, ``seed`` (a known
    form touches it) and ``new`` (it could be an identifier of no known form).
    """
    texts = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    texts = texts.select("text", F.md5("text").alias("digest"), known_forms(F.col("text")).alias("known"))
    tokens = texts.select("digest", F.explode(_tokens(F.col("text"), F.col("known"))).alias("t")).select("digest", "t.*").where("words != ''")
    return _written(tokens.withColumn("new", ~F.col("seed") & (F.length("token") >= 8) & (F.length(_digits(F.col("token"))) >= 4)), "tokens")


def _sure_words(graph: DataFrame) -> DataFrame:
    """The ``words`` that surely introduce personal data, and something that is new."""
    # Words that never introduce a seed can't gain any score.
    taught = graph.groupBy("words").agg(F.count_if("seed").alias("seeds"), F.max("new").alias("finds")).where(F.col("seeds") >= SEEDS)
    graph = graph.join(taught, "words")
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        words = scored.groupBy("words").agg(F.avg("score").alias("confidence"), F.max("finds").alias("finds"))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))))
        tokens = graph.join(words.drop("finds"), "words").groupBy("token").agg((1 - doubt).alias("likely"))
        scored = graph.join(tokens, "token").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("likely") * F.lit(0.5)))
    return words.where(F.col("finds") & (F.col("confidence") >= CONFIDENCE)).select("words")


def learn_patterns(tokens: DataFrame) -> DataFrame:
    """The pairs of ``words`` that surely introduce personal data, learned from ``introduced_tokens``.

    What the first pairs find are seeds as well, wherever else they stand, and teach
    further pairs, until nothing new is found or STEPS are over. Pairs that introduce
    nothing but known forms are left out, as they find nothing new.
    """
    graph = _written(tokens.groupBy("words", "token").agg(F.max("seed").alias("seed"), F.max("new").alias("new")), "graph")
    for step in range(STEPS):
        patterns = _written(_sure_words(graph), "patterns")
        if step == STEPS - 1:
            break
        found = graph.where("new AND NOT seed").join(_if_small(patterns, patterns), "words", "left_semi").select("token").distinct()
        found = _written(found.withColumn("found", F.lit(True)), "found")
        if found.isEmpty():
            break
        seed = (F.col("seed") | F.col("found").isNotNull()).alias("seed")
        graph = _written(graph.join(_if_small(found, found), "token", "left").select("words", "token", seed, "new"), "graph")
    return patterns


def find_identifiers(docs: DataFrame) -> DataFrame:
    """The places (``digest`` of the text, ``start``, ``end``) of tokens after words that introduce personal data."""
    tokens = introduced_tokens(docs)
    patterns = learn_patterns(tokens)
    found = tokens.where("new").join(_if_small(patterns, patterns), "words", "left_semi")
    return _written(found.select("digest", "start", "end").distinct(), "identifiers")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in ``text`` of every row.

    Returns ``row`` (a struct of all columns of ``docs``, so no name can clash),
    ``known`` (spans found by their form) and ``spans`` (these and the identifiers found
    by the words before them). A span has ``start``, ``rank`` (place of its kind in KINDS)
    and ``end``, in characters from 0 with the end exclusive. Spans are in order; known
    forms of different kinds may overlap, identifiers overlap nothing.

    Identifiers found by context have eight characters or more, and four digits. A null
    or empty text has no spans; repeated rows are searched like any other; an empty
    table gives an empty result.
    """
    places = find_identifiers(docs)
    spans = _as_kind(F.collect_list(F.struct("start", "end")), "identifier")
    introduced = _if_small(places, places.groupBy("digest").agg(spans.alias("introduced")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = docs.select(row).withColumn("digest", F.md5("row.text")).join(introduced, "digest", "left")
    found = found.select("row", known_forms(F.coalesce("row.text", F.lit(""))).alias("known"), "introduced")
    return found.select("row", "known", F.when(F.col("introduced").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", "introduced"))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans count as the first."""
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(part: Column, begin: Column) -> Callable[[Column, Column], Column]:
        def run(done: Column, s: Column) -> Column:
            between = F.substring(part, done["at"] - begin + 1, s["start"] - done["at"])
            parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(between, F.element_at(kinds, s["rank"] + 1))))
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.otherwise(done["parts"]).alias("parts"))

        return run

    def block(row: Column) -> Callable[[Column, Column], Column]:
        def run(done: Column, first: Column) -> Column:
            some = F.slice(row["spans"], first, F.lit(MASKED_AT_ONCE))
            # A place is found by counting from the start, so it is looked for in the block's own part of the text.
            part = F.substring(row["text"], done["at"] + 1, F.greatest(F.element_at(some, -1)["start"] - done["at"], F.lit(0)))
            begin = F.struct(done["at"].alias("at"), none.alias("parts"))
            parts = _let(part, lambda part: F.aggregate(some, begin, step(part, done["at"])))
            return _let(parts, lambda p: F.struct(p["at"].alias("at"), F.concat(done["parts"], F.array(F.array_join(p["parts"], ""))).alias("parts")))

        return run

    none = F.array().cast("array<string>")
    start = F.struct(F.lit(0).alias("at"), none.alias("parts"))

    def replaced(row: Column) -> Column:
        rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(row["text"], done["at"] + 1, F.length(row["text"])))
        return F.aggregate(F.sequence(F.lit(1), F.size(row["spans"]), F.lit(MASKED_AT_ONCE)), start, block(row), rest)

    return F.when(F.size(spans) > 0, _let(F.struct(text.alias("text"), spans.alias("spans")), replaced)).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document, as counts and spans."""
    found = find_personal_data(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    of_kind = lambda k: F.size(F.filter("known", lambda s: s["rank"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    digest = F.sha2(span_list(F.col("known")), 256).alias("base_sha256")
    return found.select("row.doc_id", *map(of_kind, KINDS[:4]), digest, span_list(F.col("spans")).alias("spans"))
