"""Removal of line runs that repeat earlier text, found in a suffix array over line ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.llm.tables import apart, bucket_filter, key_bucket, stored, word_count

DOC = ["id", "version"]


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The lines that hold words: place among them, place in the text, line id and words."""
    numbered = F.transform(F.split(F.col(text_col), "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    filled = F.filter(numbered, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))
    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.posexplode(filled).alias("place", "x")
    ).select(*DOC, "place", F.col("x.at").alias("at"), F.xxhash64("x.line").alias("line"), word_count(F.col("x.line")).alias("words"))


def _shortest_runs(repeated: DataFrame, min_words: int) -> DataFrame:
    """From each line forwards and backwards, the shortest run of at least ``min_words`` words.

    Every repeated run that is long enough is the union of such runs.
    """
    stretch = Window.partitionBy(*DOC, "stretch")
    in_order = stretch.orderBy("place")
    rows = repeated.withColumn("stretch", F.col("place") - F.row_number().over(Window.partitionBy(*DOC).orderBy("place")))
    rows = rows.withColumn("after", F.sum("words").over(in_order)).withColumn("before", F.col("after") - F.col("words"))
    forward = stretch.orderBy("before").rangeBetween(0, min_words - 1)
    backward = stretch.orderBy(F.desc("after")).rangeBetween(0, min_words - 1)
    rows = rows.select(
        *DOC, "place", "before", "after",
        F.max(F.struct("place", "after")).over(forward).alias("end"),
        F.min(F.struct("place", "before")).over(backward).alias("start"),
    )
    ahead = rows.where(F.col("end.after") - F.col("before") >= min_words).select(*DOC, F.col("place").alias("first"), F.col("end.place").alias("last"))
    behind = rows.where(F.col("after") - F.col("start.before") >= min_words).select(*DOC, F.col("start.place").alias("first"), F.col("place").alias("last"))
    return ahead.unionAll(behind).distinct()


def _ranked(repeated: DataFrame, longest: int) -> tuple[DataFrame, int]:
    """Rank every suffix by its first 1, 2, 4 ... lines, up to ``longest``, as rank_0, rank_1 ...

    Each round joins a suffix's rank with that of the suffix as many lines further on, sorts
    the distinct pairs over the cluster and numbers them in order. Equal ranks mean an equal
    start, so suffixes of one rank are one interval of the suffix array.
    """
    table, level = repeated.select(*DOC, "place", F.col("line").alias("rank_0")), 0
    while 2 << level <= longest:
        rank = f"rank_{level}"
        further = table.select(*DOC, (F.col("place") - (1 << level)).alias("place"), F.col(rank).alias("further"))
        pairs = stored(table.join(further, [*DOC, "place"], "left"), "suffixes")
        names = pairs.where("further is not null").select(rank, "further").distinct().orderBy(rank, "further")
        names = stored(names.withColumn(f"rank_{level + 1}", F.monotonically_increasing_id()), "ranks")
        table, level = pairs.join(names, [rank, "further"], "left").drop("further"), level + 1
    return (stored(table, "suffix-array") if level else table), level


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """The lines of each document that lie in a run of ``min_words`` words or more seen before.

    Returns (id, version, lines): ``version`` is the text's hash and ``lines`` the places of
    the lines in the text. The first occurrence, by id and then by place, stays.
    """
    lines = stored(_lines(docs, id_col, text_col), "lines")
    twice = lines.groupBy("line").count().where("count > 1").select("line")
    repeated = stored(lines.join(apart(twice), "line", "left_semi").distinct(), "repeated-lines")
    runs = stored(_shortest_runs(repeated, min_words).withColumn("lines", F.col("last") - F.col("first") + 1), "runs")
    suffixes, levels = _ranked(repeated, runs.agg(F.max("lines")).first()[0] or 0)

    # Two starts of 2^k lines that overlap cover a run: equal ranks of both mean equal runs,
    # which is the interval of suffixes whose common prefix is at least the run.
    level = F.floor(F.log2("lines") + 1e-9).cast("int")
    runs = runs.withColumn("level", level).withColumn("second", F.col("last") + 1 - F.expr("shiftleft(1, level)"))
    rank = reduce(lambda other, k: F.when(F.col("level") == k, F.col(f"rank_{k}")).otherwise(other), range(levels + 1), F.lit(None).cast("bigint"))
    named = runs.join(suffixes.withColumnRenamed("place", "first"), [*DOC, "first"]).select(*runs.columns, rank.alias("head"))
    named = named.join(suffixes.withColumnRenamed("place", "second"), [*DOC, "second"]).select(*DOC, "first", "last", "lines", "head", rank.alias("tail"))
    interval = ["lines", "head", "tail"]
    origin = named.groupBy(*interval).agg(F.min(F.struct(*DOC, "first")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = named.join(apart(origin), interval).where(F.struct(*DOC, "first") > F.col("origin"))
    reach = later.groupBy(*DOC, F.col("first").alias("place")).agg(F.max("last").alias("last"))
    covered = F.max("last").over(Window.partitionBy(*DOC).orderBy("place"))
    marked = repeated.join(reach, [*DOC, "place"], "left").withColumn("covered", covered).where("covered >= place")
    return marked.groupBy(*DOC).agg(F.collect_list("at").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Delete line runs of at least ``min_words`` words that an earlier document, or an earlier
    place of the same one, already has.

    Returns the rows with all their columns; the text lacks the deleted lines, and
    ``removed_lines`` (an input column of that name is replaced) counts them.

    * Lines match only as a whole. Lines without words are neither counted nor deleted.
    * Null and empty texts, and rows with a null id, come back unchanged.
    * Rows with the same id and text are one document and get the same result.
    """
    repeats = stored(repeated_lines(docs, id_col, text_col, min_words), "repeats")
    near = bucket_filter(repeats, F.col("id")).withColumn("_near", F.lit(True))
    docs = docs.drop("removed_lines")
    marked = docs.withColumn("_bucket", key_bucket(F.col(id_col))).join(near, "_bucket", "left")
    zero = F.lit(0).alias("removed_lines")
    clean = marked.where("_near is null").select(*docs.columns, zero)
    # Only documents whose id shares a bucket with a repeat have their text shuffled.
    match = (F.col(id_col) == F.col("_r.id")) & (F.xxhash64(text_col) == F.col("_r.version"))
    hit = marked.where("_near").join(repeats.alias("_r"), match, "left")
    lines = F.split(F.col(text_col), "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_r.lines"))
    text = F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")
    new_text = F.when(F.col("_r.lines").isNull(), F.col(text_col)).otherwise(text).alias(text_col)
    kept = [new_text if c == text_col else docs[c] for c in docs.columns]
    return clean.unionAll(hit.select(*kept, F.coalesce(F.size("_r.lines"), F.lit(0)).alias("removed_lines")))
