"""Personal data in texts, and the words that give it away.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Taking those out isn't enough if a word
beside them, such as a name, tells who is meant. So the corpus is asked how much each word reveals:

* The information content of a protected value e is IC(e) = log2(N / n(e)), with N texts of which n(e) have it.
* A word t that stands near e in n(e, t) texts and anywhere in n(t) tells PMI(e; t) = log2(N * n(e, t) / (n(e) * n(t))) of it.
* A word that tells ``LEAST_DISCLOSURE`` of the information content or more is sensitive wherever it stands.

Only a word that stands near the value in several different surroundings counts, so that copies of one text prove nothing. All
of it is made of Spark's own functions. Only numbers of rows reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

#: What matches each kind. A match starts at the start of its run of characters or where the one before ended, which is the
#: same as starting anywhere but takes no second look at long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (*PATTERNS, "term")
#: Characters on each side of a value in which words count as near it, and the letters that such a word has at least.
SURROUNDINGS, LEAST_LETTERS = 60, 4
#: In how many surroundings a word must stand near a value, and the share of the value's information that makes it sensitive.
LEAST_PLACES, LEAST_DISCLOSURE = 3, 0.9
#: Tables of at most this many rows (of a hash and a word) are sent to all executors.
BROADCAST_ROWS = 1_000_000
#: Lengths are added up in blocks of this many.
BLOCK = 128


def is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and deep inside other functions it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column) -> Column:
    """Sums of the first 1, 2, 3... numbers of an array, without adding up all numbers for each."""
    total = lambda array: F.aggregate(array, F.lit(0), lambda a, b: a + b)
    block = lambda i: F.floor(i / BLOCK).cast("int")
    sums = lambda array: F.transform(F.sequence(F.lit(0), block(F.size(array) - 1)), lambda b: total(F.slice(array, b * BLOCK + 1, BLOCK)))
    before = lambda blocks: F.transform(blocks, lambda _, b: total(F.slice(blocks, 1, b)))
    each = lambda array, earlier: F.transform(array, lambda _, i: earlier[block(i)] + total(F.slice(array, block(i) * BLOCK + 1, i % BLOCK + 1)))
    return once(values, lambda array: once(sums(array), lambda blocks: once(before(blocks), lambda earlier: each(array, earlier))))


def matches(text: Column, pattern: Column) -> Column:
    return F.regexp_extract_all(text, pattern, F.lit(0))


def spans(kind: str, text: Column, found: Column, pattern: Column) -> Column:
    """Valid matches as (start, rank of the kind, end, value, near) in code points; ``near`` is what stands around it."""

    def of(pieces: Column) -> Column:
        ends = running_totals(F.zip_with(pieces, found, lambda piece, match: F.length(piece) + F.coalesce(F.length(match), F.lit(0))))
        near = F.transform(found, lambda _, i: F.concat_ws(" ", F.right(pieces[i], F.lit(SURROUNDINGS)), F.left(pieces[i + 1], F.lit(SURROUNDINGS))))
        placed = F.zip_with(F.slice(ends, 1, F.size(found)), F.arrays_zip(found.alias("value"), near.alias("near")), lambda end, match: F.struct((end - F.length(match["value"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), match["value"].alias("value"), match["near"].alias("near")))
        return F.filter(placed, lambda span: is_valid(kind, span["value"]))

    return F.when(F.size(found) > 0, once(F.split(text, pattern, -1), of)).otherwise(F.array())


def with_values(docs: DataFrame) -> DataFrame:
    """Adds ``spans`` of the four kinds, by start and then kind, to documents with ``text``."""
    found = docs.withColumns({f"_{kind}": matches(F.col("text"), F.lit(pattern)) for kind, pattern in PATTERNS.items()})
    every = F.concat(*(spans(kind, F.col("text"), F.col(f"_{kind}"), F.lit(pattern)) for kind, pattern in PATTERNS.items()))
    return found.withColumn("spans", F.array_sort(every)).drop(*(f"_{kind}" for kind in PATTERNS))


def sent_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def sensitive_terms(docs: DataFrame) -> DataFrame:
    """``key`` (hash of a text) and ``terms``: the words of each text that reveal a protected value of the corpus."""
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    holders = with_values(texts).where(F.size("spans") > 0).groupBy("key").agg(F.count("*").alias("copies"), F.first("spans").alias("spans"))
    mentions = holders.select("key", "copies", F.explode("spans").alias("span"))
    mentions = mentions.select("key", "copies", F.xxhash64("span.rank", "span.value").alias("value"), "span.near").checkpoint()
    n_value = mentions.groupBy("value", "key").agg(F.first("copies").alias("copies")).groupBy("value").agg(F.sum("copies").alias("n_value"))
    words = matches(F.col("near"), F.lit(rf"(?<=\P{{L}})\p{{L}}{{{LEAST_LETTERS},}}(?=\P{{L}})"))
    near = mentions.select("value", "key", "copies", F.xxhash64("near").alias("place"), F.explode(words).alias("term"))
    near = near.groupBy("value", "term", "key").agg(F.first("copies").alias("copies"), F.min("place").alias("place"))
    near = near.groupBy("value", "term").agg(F.sum("copies").alias("n_both"), F.countDistinct("place").alias("places")).where(F.col("places") >= LEAST_PLACES)

    every_word = F.explode(F.array_distinct(matches(F.col("text"), F.lit(rf"\p{{L}}{{{LEAST_LETTERS},}}")))).alias("term")
    n_term = texts.select(every_word).groupBy("term").agg(F.count("*").alias("n_term"))
    n_texts = docs.count()
    information = F.log2(F.lit(n_texts) / F.col("n_value"))
    told = F.log2(F.lit(n_texts) * F.col("n_both") / (F.col("n_value") * F.col("n_term")))
    revealing = near.join(n_value, "value").join(n_term, "term").where((information > 0) & (told >= LEAST_DISCLOSURE * information))
    revealing = revealing.select("term").distinct().checkpoint()
    found = texts.select("key", every_word).join(sent_if_small(revealing), "term", "leftsemi")
    return found.groupBy("key").agg(F.sort_array(F.collect_set("term")).alias("terms")).checkpoint()


def without_values(kind: str, text: Column) -> Column:
    """The text with each value of one kind generalised to the name of the kind, such as ``[email]``."""
    pattern = F.lit(PATTERNS[kind])
    label = lambda piece, match: F.concat(piece, F.when(match.isNull(), "").when(is_valid(kind, match), f"[{kind}]").otherwise(match))
    return once(text, lambda old: F.array_join(F.zip_with(F.split(old, pattern, -1), matches(old, pattern), label), ""))


def term_pattern(terms: Column) -> Column:
    return F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` (start, rank of the kind in ``KINDS``, end) of all that is sensitive, and the ``text`` without it.

    Spans count code points and come by start, then kind. A null text counts as empty and has none. Each row counts on its own,
    also if its id is null or not the only one; other columns are not read.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = sensitive_terms(docs)
    found = with_values(docs.withColumn("key", F.xxhash64("text")).join(sent_if_small(terms), "key", "left"))
    found = found.withColumn("_terms", F.when(F.col("terms").isNotNull(), matches(F.col("text"), term_pattern(F.col("terms")))).otherwise(F.array()))
    every = F.array_sort(F.concat("spans", spans("term", F.col("text"), F.col("_terms"), term_pattern(F.col("terms")))))
    short = F.transform(every, lambda span: F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end")))
    left = F.when(F.col("terms").isNull(), F.col("text")).otherwise(F.regexp_replace("text", term_pattern(F.col("terms")), F.lit("[term]")))
    for kind in PATTERNS:
        left = without_values(kind, left)
    return found.select("doc_id", short.alias("spans"), left.alias("text"))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the four patterns, a digest of their spans, and all spans as ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", names[span["rank"]], span["start"], span["end"])), ",")
    count = lambda rank: F.size(F.filter("spans", lambda span: span["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(PATTERNS)),
        F.sha2(joined(F.filter("spans", lambda span: span["rank"] < len(PATTERNS))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
