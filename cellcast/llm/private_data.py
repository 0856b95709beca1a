"""Personal data: known formats, and terms that give a person away by where they occur."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.tables import apart, bucket_filter, key_bucket, stored, without_ids

KINDS = ("email", "ip", "card", "phone", "term")
_MAIL = "A-Za-z0-9._%+-"
# Possessive repeats and the look-behinds change no match; they keep long runs linear. \G lets
# a match begin where the one before ended.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_LABEL = {"email": "[email]", "ip": "[ip]", "card": "[card]", "phone": "[phone]", "term": "[term]"}
_WORD = r"[\p{L}\p{N}_]++"
BLOCK_SPANS = 32


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _check(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span)


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """(start, kind number, end, value) of every match: the texts between matches give the places.

    Each step of an aggregate copies what it has gathered, so places are added up within blocks
    of ``BLOCK_SPANS`` and then from block to block; long lists of matches stay cheap. Lists reach
    the steps as variables, since a step would work out an outer expression again.
    """
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")
    pieces = F.zip_with(
        F.split(text, F.lit(pattern), -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, value: F.struct(F.length(before).alias("before"), value.alias("value")),
    )

    def cut(found: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK_SPANS).cast("int"))
        return F.transform(numbers, lambda k: F.slice(found, k * BLOCK_SPANS + 1, F.lit(BLOCK_SPANS)))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda done, x: done + x["before"] + F.coalesce(F.length(x["value"]), F.lit(0)))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["before"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    def spans(blocks: Column) -> Column:
        begins = F.aggregate(F.transform(blocks, length), F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
        placed = F.zip_with(blocks, begins, lambda block, at: F.aggregate(block, F.struct(at.alias("at"), none.alias("out")), add, lambda done: done["out"]))
        return F.flatten(F.filter(placed, lambda block: block.isNotNull()))

    found = F.get(F.transform(F.transform(F.array(pieces), cut), spans), F.lit(0))
    # The piece after the last match has no value.
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(found, lambda span: span["value"].isNotNull())).otherwise(none)


def format_spans(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card numbers (with a right check digit) and phones."""
    found = [F.filter(_matches(text, p, kind), _check(kind)) for kind, p in PATTERNS.items()]
    return F.concat(*found)


def _words(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower))


def _one_of_each(found: DataFrame) -> DataFrame:
    """Leave one document of each text, so that copies are no evidence for its words."""
    text = found.select("id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = text.groupBy("a", "b").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(text.join(apart(first), ["a", "b"]).where("id <> first").select("id").distinct(), "copies")
    return without_ids(found, "id", copies)


def disclosing_terms(found: DataFrame, min_docs: int, min_share: float, min_bits: float) -> DataFrame:
    """(id, terms): the terms of each document that point to one protected value.

    For a value v that ``min_docs`` different texts hold, all words that as many of them share
    are candidates, wherever they stand. Corpus counts then tell how much a word says about v:
    P(v | word), which must reach ``min_share``, and log2 P(v | word) / P(v), its information
    in bits, which must reach ``min_bits``. Copies of a text count once.

    Values that the same texts hold, as in a copied address list, share their words' counts and
    are compared as one.
    """
    texts = _one_of_each(found)
    total = texts.count()
    values = texts.where(F.size("spans") > 0).select("id", F.explode("spans.value").alias("value"))
    values = stored(values.select("id", F.lower("value").alias("value")).distinct(), "values")
    same = [F.bit_xor(F.xxhash64("id")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("b")]
    holders = values.groupBy("value").agg(F.count("*").alias("holders"), *same).where(F.col("holders") >= min_docs)
    # Even a word that only occurs with a more common value says too little about it.
    holders = holders.where(F.log2(total / F.col("holders")) >= min_bits)
    holders = holders.groupBy("holders", "a", "b").agg(F.min("value").alias("value")).select("value", "holders")
    held = stored(values.join(apart(holders), "value"), "shared-values")
    most = held.agg(F.coalesce(F.max("holders"), F.lit(0))).first()[0]

    # Each word is counted within its task first, so common words cost no more than rare ones.
    counts = texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    # A word in more documents than this cannot reach the share with any value.
    counts = stored(counts.where((F.col("n") >= min_docs) & (most / F.col("n") >= min_share)), "word-counts")
    holding = texts.withColumn("_bucket", key_bucket(F.col("id"))).join(bucket_filter(held, F.col("id")), "_bucket")
    near = holding.select("id", F.explode(_words(F.col("text"))).alias("word"))
    near = near.withColumn("_bucket", key_bucket(F.col("word"))).join(bucket_filter(counts, F.col("word")), "_bucket")
    near = near.select("id", "word").distinct().join(apart(counts), "word")
    pairs = near.join(held, "id").where(F.col("holders") / F.col("n") >= min_share)
    pairs = pairs.groupBy("value", "word", "holders", "n").agg(F.count("*").alias("both")).where(F.col("both") >= min_docs)
    share = F.col("both") / F.col("n")
    telling = pairs.where((share >= min_share) & (F.log2(share * total / F.col("holders")) >= min_bits))
    telling = stored(telling.select("word").distinct(), "telling-words")
    uses = found.select("id", F.explode(_words(F.col("text"))).alias("word"))
    uses = uses.withColumn("_bucket", key_bucket(F.col("word"))).join(bucket_filter(telling, F.col("word")), "_bucket")
    return uses.join(apart(telling), "word").groupBy("id").agg(F.collect_set("word").alias("terms"))


def sanitise(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 3,
    min_share: float = 0.5,
    min_bits: float = 3.0,
) -> DataFrame:
    """Find personal data in every text and replace it by the name of its kind.

    Values in a known format (``email``, ``ip``, ``card``, ``phone``) are protected. Corpus
    co-occurrence then finds each ``term`` that gives such a value away (``disclosing_terms``),
    be it part of the value or not. Inside a value a term has no span of its own.

    Returns one row per input row: the id, ``spans`` (start, kind, end and value, in code
    points, by start and kind) and ``clean_text``. Where spans overlap, the first covers them.

    * A null text is an empty one. Rows with a null id are only searched for known formats.
    * Rows that share an id count as one document and share their terms.
    * Exact copies of a text are one piece of evidence, but each gets its spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = stored(rows.withColumn("spans", format_spans(F.col("text"))), "known-formats")
    terms = stored(disclosing_terms(rows.where("id is not null"), min_docs, min_share, min_bits), "terms")

    hit = bucket_filter(terms, F.col("id")).withColumn("near", F.lit(True))
    marked = rows.withColumn("_bucket", key_bucket(F.col("id"))).join(hit, "_bucket", "left")
    # Only documents whose id shares a bucket with a document that has terms are shuffled.
    some = marked.where("near").join(terms, "id", "left")
    named = F.filter(_matches(F.col("text"), _WORD, "term"), lambda span: F.array_contains(F.col("terms"), F.lower(span["value"])))
    named = F.when(F.col("terms").isNotNull(), F.concat("spans", _outside(named, F.col("spans")))).otherwise(F.col("spans"))
    spans = marked.where("near is null").select("id", "text", "spans").unionAll(some.select("id", "text", named.alias("spans")))
    spans = spans.withColumn("spans", F.array_sort("spans"))
    labels = F.array(*(F.lit(_LABEL[k]) for k in KINDS))

    def replace(done: Column, x: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0)))
        out = F.concat(done["out"], F.array(before, F.get(labels, x["kind"])))
        return F.when(x["start"] < done["at"], done).otherwise(F.struct(x["end"].alias("at"), out.alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
    clean = F.aggregate("spans", start, replace, lambda d: F.concat(F.array_join(d["out"], ""), F.substring(F.col("text"), d["at"] + 1, F.length("text"))))
    return spans.select(F.col("id").alias(id_col), "spans", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias("clean_text"))


def _outside(terms: Column, known: Column) -> Column:
    """The terms that are not part of a span found by its format."""
    return F.filter(terms, lambda t: ~F.exists(known, lambda k: (k["start"] <= t["start"]) & (t["end"] <= k["end"])))


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("bigint")


def span_names(spans: Column) -> Column:
    """``kind:start:end`` for each span, with commas between them."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")
