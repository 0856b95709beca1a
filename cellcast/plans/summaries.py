"""Jobs over the clean panel: ingest view, time keys, history summaries, templates, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.functions.clock import FEED_EPOCH, slot_end
from cellcast.functions.encoding import day_of_week as dow_expr
from cellcast.operators import history as hs
from cellcast.plans.common import history, panel, requests, table, with_views
from cellcast.sources.observations import PANEL_COLUMNS, accepted_readings, load_panel

# --- ingest view and time keys -------------------------------------------------------------

INGEST_OBSERVATIONS_SQL = with_views("SELECT * FROM P")


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled panel: validated, normalised readings, one per row_id."""
    return panel(spark, data_dir).select(*PANEL_COLUMNS)


HISTORY_SLICE_SQL = with_views("SELECT row_id, geohash, hour, time_bucket, demand FROM H")


def history_slice(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """Readings of the history day, the only input of the history summaries."""
    return history(spark, data_dir, day).select("row_id", "geohash", "hour", "time_bucket", "demand")


TIME_BUCKET_SQL = with_views("SELECT row_id, hour, minute, time_bucket, clock_valid AS valid FROM R")


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, minute and slot of each request's clock, with a validity flag."""
    return requests(spark, data_dir).select(
        "row_id", "hour", "minute", "time_bucket", F.col("clock_valid").alias("valid")
    )


DAY_OF_WEEK_SQL = with_views(
    """SELECT day, CAST(((day - 1) % 7 + 7) % 7 AS INTEGER) AS dow
FROM (SELECT day FROM P UNION SELECT day FROM R)"""
)


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday index (day - 1) mod 7 of every day number in the panel or the requests."""
    # Replays add no day, so they may stay.
    seen = accepted_readings(table(spark, data_dir, "observations"), ["day"]).select("day")
    days = seen.union(requests(spark, data_dir).select("day")).distinct()
    return days.select("day", dow_expr(F.col("day")).alias("dow"))


LATE_ARRIVAL_REPORT_SQL = with_views(
    f"""SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS n_late,
       CAST(floor(max(delay)) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS p_late
FROM (SELECT day, (epoch_us(received_at) - epoch_us(TIMESTAMPTZ '{FEED_EPOCH}+00'
      + to_days(day - 1) + to_minutes((time_bucket + 1) * 15))) / 1e6 AS delay FROM P)
GROUP BY day"""
)


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per day: readings, readings later than ``late_after_s`` after their slot, worst delay."""
    p = load_panel(spark, data_dir, ["day", "time_bucket", "received_at"])
    delay = (F.unix_micros("received_at") - F.unix_micros(slot_end(F.col("day"), F.col("time_bucket")))) / 1e6
    d = p.select("day", delay.alias("delay"))
    return d.groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("delay") > late_after_s).alias("n_late"),
        F.floor(F.max("delay")).cast("long").alias("max_delay_s"),
        (F.count_if(F.col("delay") > late_after_s) / F.count("*")).alias("p_late"),
    )


# --- history summaries ---------------------------------------------------------------------

CELL_BUCKET_MEAN_SQL = with_views(
    "SELECT geohash, time_bucket, count(*) AS n, avg(demand) AS mean_demand FROM H GROUP BY 1, 2"
)


def cell_bucket_mean(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """History mean demand per cell and slot."""
    return hs.cell_bucket_mean(history(spark, data_dir, day))


CELL_HOUR_MEAN_SQL = with_views(
    "SELECT geohash, hour, count(*) AS n, avg(demand) AS mean_demand FROM H GROUP BY 1, 2"
)


def cell_hour_mean(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """History mean demand per cell and hour (a mean of readings)."""
    return hs.cell_hour_mean(history(spark, data_dir, day))


CELL_STATS_SQL = with_views(
    """SELECT geohash, count(*) AS n, avg(demand) AS mean, stddev_samp(demand) AS std,
       max(demand) AS max, min(demand) AS min, median(demand) AS median
FROM H GROUP BY geohash"""
)


def cell_stats(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """Per-cell history mean, sample std, max, min and exact median."""
    return hs.cell_stats(history(spark, data_dir, day))


GLOBAL_HOUR_MEAN_SQL = with_views(
    "SELECT hour, count(*) AS n, avg(demand) AS mean_demand FROM H GROUP BY 1"
)


def global_hour_mean(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """History mean demand per hour over all cells."""
    return hs.global_hour_mean(history(spark, data_dir, day))


GLOBAL_BUCKET_MEAN_SQL = with_views(
    "SELECT time_bucket, count(*) AS n, avg(demand) AS mean_demand FROM H GROUP BY 1"
)


def global_bucket_mean(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """History mean demand per slot over all cells."""
    return hs.global_bucket_mean(history(spark, data_dir, day))


GLOBAL_BASELINES_SQL = with_views(
    """SELECT count(*) AS n_rows, avg(demand) AS mean_demand,
       median(temperature) AS median_temperature FROM H"""
)


def global_baselines(spark: SparkSession, data_dir: str, day: int = hs.HISTORY_DAY) -> DataFrame:
    """Overall history mean demand and exact median temperature: the global fallbacks."""
    return hs.global_baselines(history(spark, data_dir, day))


SHRUNK_CELL_MEAN_SQL = with_views(
    """SELECT geohash, count(*) AS n, avg(demand) AS raw_mean,
       (sum(demand) + 10 * (SELECT avg(demand) FROM H)) / (count(*) + 10) AS shrunk_mean
FROM H GROUP BY geohash"""
)


def shrunk_cell_mean(spark: SparkSession, data_dir: str, m: float = 10.0) -> DataFrame:
    """Cell means shrunk toward the overall mean with prior weight ``m``."""
    return hs.shrunk_cell_mean(history(spark, data_dir), m)


CLUSTER_MEAN_SQL = with_views(
    "SELECT substr(geohash, 1, 5) AS cluster, count(*) AS n_rows, avg(demand) AS cl_mean FROM H GROUP BY 1"
)


def cluster_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """History mean per cluster (5-character geohash prefix), counting readings."""
    from cellcast.operators.spatial import cluster_mean as cm

    return cm(history(spark, data_dir))


# --- templates over the whole history ------------------------------------------------------

WEEKLY_SLOT_PROFILE_SQL = with_views(
    """SELECT geohash, CAST(((day - 1) % 7 + 7) % 7 AS INTEGER) AS dow, time_bucket, count(*) AS n,
       count(DISTINCT day) AS n_days, avg(demand) AS mean_demand
FROM P GROUP BY 1, 2, 3"""
)


def weekly_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per cell, weekday and slot over the whole panel."""
    p = panel(spark, data_dir).withColumn("dow", dow_expr(F.col("day")))
    # distinct days per group via a (group, day) pre-aggregate: no per-group day set
    per_day = p.groupBy("geohash", "dow", "time_bucket", "day").agg(
        F.count("*").alias("_n"), F.sum("demand").alias("_s")
    )
    return per_day.groupBy("geohash", "dow", "time_bucket").agg(
        F.sum("_n").alias("n"),
        F.count("*").alias("n_days"),
        (F.sum("_s") / F.sum("_n")).alias("mean_demand"),
    )


TRAILING_WEEK_MEAN_SQL = with_views(
    """, S AS (SELECT geohash, day, time_bucket, count(*) AS n, sum(demand) AS s FROM P GROUP BY 1, 2, 3)
SELECT a.geohash, a.day, a.time_bucket, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS n_prev,
       sum(b.s) / sum(b.n) AS trailing_mean
FROM S a LEFT JOIN S b ON a.geohash = b.geohash AND a.time_bucket = b.time_bucket
  AND b.day BETWEEN a.day - 7 AND a.day - 1
GROUP BY 1, 2, 3"""
)


def trailing_week_mean(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Mean demand of the same cell and slot over the preceding ``days`` days."""
    p = panel(spark, data_dir)
    slots = p.groupBy("geohash", "day", "time_bucket").agg(
        F.count("*").alias("_n"), F.sum("demand").alias("_s")
    )
    # window rows are days of one (cell, slot): bounded by the number of days
    w = Window.partitionBy("geohash", "time_bucket").orderBy("day").rangeBetween(-days, -1)
    out = slots.withColumns({"_pn": F.sum("_n").over(w), "_ps": F.sum("_s").over(w)})
    return out.select(
        "geohash",
        "day",
        "time_bucket",
        F.coalesce("_pn", F.lit(0)).cast("long").alias("n_prev"),
        (F.col("_ps") / F.col("_pn")).alias("trailing_mean"),
    )


CELL_DIMENSION_SQL = with_views(
    """, B AS (SELECT geohash, count(*) AS n_rows, min(day) AS first_day, max(day) AS last_day FROM P GROUP BY 1),
M_road_type AS (SELECT geohash, road_type FROM (SELECT geohash, road_type, row_number() OVER (
    PARTITION BY geohash ORDER BY count(*) DESC, road_type) AS rn FROM P WHERE road_type IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
M_lanes AS (SELECT geohash, lanes FROM (SELECT geohash, lanes, row_number() OVER (
    PARTITION BY geohash ORDER BY count(*) DESC, lanes) AS rn FROM P WHERE lanes IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
M_large_vehicles AS (SELECT geohash, large_vehicles FROM (SELECT geohash, large_vehicles, row_number() OVER (
    PARTITION BY geohash ORDER BY count(*) DESC, large_vehicles) AS rn FROM P WHERE large_vehicles IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
M_landmarks AS (SELECT geohash, landmarks FROM (SELECT geohash, landmarks, row_number() OVER (
    PARTITION BY geohash ORDER BY count(*) DESC, landmarks) AS rn FROM P WHERE landmarks IS NOT NULL GROUP BY 1, 2) WHERE rn = 1)
SELECT B.geohash, road_type, lanes, large_vehicles, landmarks, n_rows, first_day, last_day
FROM B LEFT JOIN M_road_type USING (geohash) LEFT JOIN M_lanes USING (geohash)
  LEFT JOIN M_large_vehicles USING (geohash) LEFT JOIN M_landmarks USING (geohash)"""
)


CELL_ATTRIBUTES = {"road_type": "text", "lanes": "number", "large_vehicles": "text", "landmarks": "text"}


def cell_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: most frequent road type, lanes, large-vehicle and landmark values, row count,
    first and last day. Ties go to the smallest value; all-null gives null."""
    p = load_panel(spark, data_dir, ["geohash", "day", *CELL_ATTRIBUTES])
    span = [F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]
    # Readings that agree in all attributes are counted first; each count then serves every attribute.
    alike = p.withColumns({"first_day": F.col("day"), "last_day": F.col("day")}).groupBy("geohash", *CELL_ATTRIBUTES)
    alike = alike.agg(F.count("*").alias("n"), *span)

    def entry(name=None, kind=None):
        text = F.col(name) if kind == "text" else F.lit(None).cast("string")
        number = F.col(name) if kind == "number" else F.lit(None).cast("int")
        return F.struct(F.lit(name or "").alias("name"), text.alias("text"), number.alias("number"))

    entries = F.array(entry(), *(entry(name, kind) for name, kind in CELL_ATTRIBUTES.items()))
    uses = alike.select("geohash", "n", "first_day", "last_day", F.inline(entries)).where("name = '' or text is not null or number is not null")
    uses = uses.groupBy("geohash", "name", "text", "number").agg(F.sum("n").alias("n"), *span)

    def most_frequent(name, kind):
        return F.min(F.when(F.col("name") == name, F.struct((-F.col("n")).alias("n"), F.col(kind).alias("value"))))["value"].alias(name)

    return uses.groupBy("geohash").agg(
        *(most_frequent(name, kind) for name, kind in CELL_ATTRIBUTES.items()), F.max(F.when(F.col("name") == "", F.col("n"))).alias("n_rows"), *span
    )


# --- sketches -------------------------------------------------------------------------------


def approx_cell_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of demand per cell over all history.

    ``percentile_approx`` merges bounded-size sketches, so a hot cell costs one sketch per
    map task; the rank error is at most n / ``accuracy``.
    """
    p = load_panel(spark, data_dir, ["geohash", "demand"])
    q = p.groupBy("geohash").agg(
        F.count("*").alias("n"),
        F.percentile_approx("demand", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("geohash", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def approx_distinct_cells(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active cells per day (HyperLogLog++, relative std ``rsd``)."""
    p = panel(spark, data_dir)
    return p.groupBy("day").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("geohash", rsd).alias("approx_cells")
    )



SLOT_COVERAGE_SQL = with_views(
    """, S AS (SELECT day, geohash, time_bucket, count(*) AS n FROM P GROUP BY 1, 2, 3)
SELECT day, count(DISTINCT geohash) AS n_cells, count(*) AS n_slots,
  count(*) / (count(DISTINCT geohash) * 96.0) AS coverage,
  count(*) FILTER (WHERE n > 1) AS n_repeated_slots, CAST(sum(n) AS BIGINT) AS n_rows
FROM S GROUP BY day"""
)


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: active cells, filled (cell, slot) pairs, the share of the 96 slots of active
    cells that are filled, slots with repeated readings, and readings. A data-quality view
    of the gaps and repeated keys every summary has to live with."""
    slots = panel(spark, data_dir).groupBy("day", "geohash", "time_bucket").agg(F.count("*").alias("_n"))
    per_cell = slots.groupBy("day", "geohash").agg(
        F.count("*").alias("_s"), F.count_if(F.col("_n") > 1).alias("_r"), F.sum("_n").alias("_rows")
    )
    g = per_cell.groupBy("day").agg(
        F.count("*").alias("n_cells"),
        F.sum("_s").alias("n_slots"),
        F.sum("_r").alias("n_repeated_slots"),
        F.sum("_rows").alias("n_rows"),
    )
    return g.select(
        "day",
        "n_cells",
        "n_slots",
        (F.col("n_slots") / (F.col("n_cells") * 96.0)).alias("coverage"),
        "n_repeated_slots",
        "n_rows",
    )
