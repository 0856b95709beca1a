"""Forecasts that blend seasonal templates, with weights and error ranges learned on past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators import stacking as stk
from cellcast.plans.common import narrow_panel, requests, table
from cellcast.plans.profile import truth_table
from cellcast.session import materialize, scratch_path


def run_stacked_forecast(spark: SparkSession, data_dir: str, out_dir: str, with_ranges: bool = False) -> DataFrame:
    """Fit the blend on the last week of history and forecast every request with a clock.

    Writes ``<out_dir>/weights`` (template, weight, and its own error on the training rows) and
    returns row_id, geohash, day, time_bucket and ``demand``; with ``with_ranges`` also ``lower``
    and ``upper``, the range that held 90% of past errors.
    """
    past = F.col("day").between(stk.FORECAST_DAY - 2 * stk.WEEK, stk.FORECAST_DAY - 1)
    readings = narrow_panel(spark, data_dir).where(past)
    readings = materialize(readings) if with_ranges else readings
    sums = materialize(stk.slot_sums(readings))
    training = stk.training_slots(sums)
    weights = stk.fit_weights(training)
    report = spark.createDataFrame(weights, "template string, weight double, rmse double")
    report.write.mode("overwrite").parquet(f"{out_dir}/weights")

    asked = requests(spark, data_dir).where("clock_valid").select("row_id", "geohash", F.lit(stk.FORECAST_DAY).alias("day"), "time_bucket")
    blended = stk.blended(weights)
    forecast = stk.attach_templates(asked, sums).select("row_id", "geohash", "day", "time_bucket", blended.alias("demand"))
    if with_ranges:
        forecast = stk.with_range(forecast, *stk.error_ranges(readings, training, blended))
    return forecast


def stacked_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's blend of seasonal templates; measured demand is never read."""
    return run_stacked_forecast(spark, data_dir, scratch_path(spark, "stacked")).select("row_id", "demand")


def run_forecast_intervals(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Forecast with ranges, compared with measured demand where there is any.

    Writes ``<out_dir>/coverage``: requests with measured demand, and the share inside the range.
    """
    forecast = run_stacked_forecast(spark, data_dir, out_dir, with_ranges=True)
    truth = truth_table(table(spark, data_dir, "actuals"))
    rows = forecast.join(truth, ["geohash", "day", "time_bucket"], "left")
    found = rows.select("row_id", "demand", "lower", "upper", "truth", F.col("truth").between(F.col("lower"), F.col("upper")).alias("inside"))
    found.write.mode("overwrite").parquet(f"{out_dir}/ranges")
    found = spark.read.schema(found.schema).parquet(f"{out_dir}/ranges")
    coverage = found.agg(F.count("truth").alias("n_with_truth"), F.avg(F.col("inside").cast("int")).alias("share_inside"))
    coverage.write.mode("overwrite").parquet(f"{out_dir}/coverage")
    return found


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 90% demand range for each request, from the forecast's own past errors."""
    return run_forecast_intervals(spark, data_dir, scratch_path(spark, "intervals"))
