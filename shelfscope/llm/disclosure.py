"""Personal data in texts, and words that give it away.

Patterns find e-mail addresses, network addresses, card numbers and phone numbers.  Other words can reveal the
same person: a name that stands beside one address, time and again, and hardly anywhere else.  The corpus shows which.
A word's disclosure is the share of an entity's information that it carries: the pointwise mutual information
of word and entity, divided by the entity's own information.  Words whose disclosure reaches a threshold are found
wherever they stand, in any document, and cleaned texts have a general label in place of every span.

Only SQL functions run here.  Entities and their neighbouring words are short rows.  Texts meet one other table, which lists
the documents that hold revealing words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table, same_row, written

# A match starts at the first character that can begin it, or where the last match ended.  Possessive
# quantifiers give the same matches as greedy ones here, and need no memory for long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone", "term")
WORD = r"(?<=[^\p{L}\p{N}])\p{L}++(?=[^\p{L}\p{N}])"
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
NEAR_CHARS = 48
# A word counts as evidence when it stands near the same entity in so many different surroundings.
MIN_SURROUNDINGS = 3
MIN_DISCLOSURE = 0.9
SPANS = "array<struct<start:int,end:int,kind:int,value:string>>"


def matches(text: Column, pattern: str, kind: int, valid: Callable[[Column], Column]) -> Column:
    """Valid matches as SPANS; what lies between matches tells where they are."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(between, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    none = F.array().cast(SPANS)

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["hit"].alias("value"))
        found = F.when(x["hit"].isNotNull() & valid(x["hit"]), F.concat(seen["found"], F.array(span))).otherwise(seen["found"])
        return F.struct(end.alias("at"), found.cast(SPANS).alias("found"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda seen: seen["found"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Every second digit from the right counts double, and nines are cast out."""
    places = F.sequence(F.lit(1), F.length(number))
    digit = lambda i: F.substring(F.reverse(number), i, F.lit(1)).cast("int")
    total = F.aggregate(places, F.lit(0), lambda s, i: s + F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)))
    return total % 10 == 0


def patterns(text: Column) -> Column:
    """Spans of all kinds by kind, then start."""
    none = F.array().cast(SPANS)
    card = lambda v: F.length(digits(v)).between(16, 19) & luhn(digits(v))
    phone = lambda v: F.length(digits(v)).between(8, 15)
    return F.concat(
        F.when(F.contains(text, F.lit("@")), matches(text, EMAIL, 0, lambda v: F.lit(True))).otherwise(none),
        F.when(text.rlike(r"[0-9]\.[0-9]"), matches(text, IP, 1, lambda v: v.rlike(rf"^{PART}(?:\.{PART}){{3}}$"))).otherwise(none),
        F.when(text.rlike(r"[0-9][ -]?[0-9]"), matches(text, CARD, 2, card)).otherwise(none),
        F.when(F.contains(text, F.lit("+")), matches(text, PHONE, 3, phone)).otherwise(none),
    )


def neighbours(mentions: DataFrame) -> DataFrame:
    """(entity, surroundings, term) for the words ``around`` each entity."""
    words = matches(F.col("around"), WORD, 4, lambda v: F.lit(True))
    return mentions.select("entity", F.xxhash64("around").alias("surroundings"), F.explode(words).alias("w")).select(
        "entity", "surroundings", F.lower("w.value").alias("term"))


def revealing_words(near: DataFrame, words: DataFrame) -> DataFrame:
    """(entity, term) pairs whose disclosure reaches MIN_DISCLOSURE; ``words`` (term, n) adds up to the words of the corpus."""
    pairs = written(near.groupBy("entity", "term", "surroundings").agg(F.count(F.lit(1)).alias("n")).groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("seen"), F.sum("n").alias("together")).where(F.col("seen") >= MIN_SURROUNDINGS), "pairs")
    # Stored, the texts are split into words once, and a word beside very many entities leaves the join free to split it.
    counts = written(words.groupBy("term").agg(F.sum("n").alias("times")), "word-counts")
    entities = near.groupBy("entity").agg(F.count(F.lit(1)).alias("beside"))
    total = counts.agg(F.sum("times")).scalar()
    # Of the entity's information log(total / beside), the word leaves log(times / together) open.
    known = 1 - F.log(F.greatest(F.lit(1.0), F.col("times") / F.col("together"))) / F.log(total / F.col("beside") + 1)
    return pairs.join(counts, "term").join(entities, "entity").where(known >= MIN_DISCLOSURE).select("entity", "term")


def holders(given: DataFrame, revealing: DataFrame) -> DataFrame:
    """(document, ``held``): the terms of ``revealing`` in each document that has some."""
    words = F.array_distinct(F.split(F.lower("__text"), BETWEEN_WORDS))
    held = given.select("__id", "__key", F.explode(words).alias("term")).join(revealing, "term", "left_semi")
    # Once stored, its size is known, and a small table goes to the texts instead of the texts to it.
    return written(held.groupBy("__id", "__key").agg(F.collect_set("term").alias("held")), "held")


def places(text: Column, held: Column) -> Column:
    """All places of the ``held`` terms in a text, as SPANS."""
    # Blanks stand for the text's ends.
    spans = matches(F.concat(F.lit(" "), text, F.lit(" ")), WORD, 4, lambda v: F.array_contains(held, F.lower(v)))
    return F.transform(spans, lambda s: F.struct(
        (s["start"] - 1).alias("start"), (s["end"] - 1).alias("end"), s["kind"].alias("kind"), F.lower(s["value"]).alias("value")))


def mentions(given: DataFrame) -> DataFrame:
    """(entity, around) for each match of the patterns: its text in lower case, and NEAR_CHARS on both sides of it."""
    begin = F.greatest(F.col("s.start") - NEAR_CHARS, F.lit(0))
    # One more character on each side tells whole words from cut ones; blanks stand for the text's ends and the entity.
    around = F.concat(
        F.when(begin > 0, F.substring("__text", begin, F.lit(1))).otherwise(" "),
        F.substring("__text", begin + 1, F.least(F.col("s.start"), F.lit(NEAR_CHARS))), F.lit(" "),
        F.substring("__text", F.col("s.end") + 1, F.lit(NEAR_CHARS)),
        F.rpad(F.substring("__text", F.col("s.end") + NEAR_CHARS + 1, F.lit(1)), 1, " "))
    return given.select("__text", F.explode(patterns(F.col("__text"))).alias("s")).select(F.lower("s.value").alias("entity"), around.alias("around"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``spans`` as SPANS by kind, then start, and ``clean_text`` with a label such as ``[email]`` in place of each span.

    Offsets count code points, ends are exclusive.  Kinds are those of KINDS; ``term`` marks revealing words, apart
    from those inside another span.  NULL texts count as empty ones.  Texts without personal data stay as they are.
    """
    given = docs.select(F.col(id_col).alias("__id"), F.xxhash64(id_col, text_col).alias("__key"), F.coalesce(text_col, F.lit("")).alias("__text"))
    found = written(mentions(given), "mentions")
    split = lambda value: F.explode(F.split(F.lower(value), BETWEEN_WORDS)).alias("term")
    # A name inside its own address is no use of the name elsewhere.
    words = given.select(split("__text"), F.lit(1).alias("n")).union(found.select(split("entity"), F.lit(-1).alias("n")))
    revealing = written(revealing_words(written(neighbours(found), "neighbours"), words).select("term").distinct(), "revealing")
    joined = same_row(given, holders(given, revealing), "left").select(
        "__id", "__text", patterns(F.col("__text")).alias("found"),
        F.when(F.col("held").isNotNull(), places(F.col("__text"), F.col("held"))).otherwise(F.array().cast(SPANS)).alias("terms"))
    apart = F.filter("terms", lambda t: ~F.exists("found", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    spans = joined.select("__id", "__text", F.concat("found", apart).alias("spans"))
    clean = F.when(F.size("spans") == 0, F.col("__text")).otherwise(generalised(F.col("__text"), F.col("spans")))
    return spans.select(F.col("__id").alias(id_col), "spans", clean.alias("clean_text"))


def generalised(text: Column, spans: Column) -> Column:
    """The text with each span's kind in brackets in its place; of overlapping spans the first counts."""
    labels = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(seen: Column, s: Column) -> Column:
        out = F.concat(seen["out"], F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.get(labels, s["kind"]))
        return F.when(s["start"] < seen["at"], seen).otherwise(F.struct(s["end"].alias("at"), out.alias("out")))

    return F.aggregate(F.sort_array(spans), begin, step, lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by pattern, a digest of the patterns' spans, all spans, and a digest of the cleaned text."""
    found = find_personal_data(read_table(spark, data_dir, "documents", "doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:4])]
    base = listed(F.filter("spans", lambda s: s["kind"] < 4))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.sha2("clean_text", 256).alias("clean_sha256"))
