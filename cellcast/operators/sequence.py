"""Position, running sum and lags of rows within a key, without a per-key task.

``Window.partitionBy(key)`` sends every row of a key to one task, so a cell holding a third
of the feed would run a third of the job in one task. Instead the rows are range-partitioned
on the full sort key (key, order columns): Spark samples the sort key to cut balanced
ranges, so a hot key is split across as many partitions as its size needs, while every
partition holds a contiguous run of the global order.

Each partition then numbers its rows locally (an Arrow batch pass with pandas) and reports
a one-row summary: its first and last key, how many rows of its last key it holds, their
sum and its last few values. Those summaries, one per partition, are stitched with a small
window to give each partition the count, sum and tail of its first key carried from earlier
partitions; the carry is broadcast back and applied. Shuffle volume is one pass over the
rows, and nothing grows with the size of a single key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.session import materialize


def _local_pass(key: str, value: str | None, n_lags: int):
    def run(batches):
        last_key = None
        last_count = 0
        last_sum = 0.0
        tail_vals: list[float] = []
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            n = len(pdf)
            new_group = np.ones(n, dtype=bool)
            new_group[1:] = keys[1:] != keys[:-1]
            group_id = np.cumsum(new_group) - 1
            starts = np.flatnonzero(new_group)
            pos = np.arange(n) - starts[group_id]
            cont = (keys == last_key) & (group_id == 0) if last_key is not None else np.zeros(
                n, dtype=bool
            )
            seq = pos + 1 + np.where(cont, last_count, 0)
            out = pdf.copy()
            out["_lseq"] = seq.astype(np.int64)
            if value is not None:
                vals = pdf[value].to_numpy(dtype=float)
                csum = np.zeros(n)
                # running sum within each group of this batch, plus the carried sum
                cum = np.cumsum(np.nan_to_num(vals))
                base = np.where(starts[group_id] > 0, cum[starts[group_id] - 1], 0.0)
                csum = cum - base + np.where(cont, last_sum, 0.0)
                out["_lcum"] = csum
                for k in range(1, n_lags + 1):
                    lag = np.full(n, np.nan)
                    if n > k:
                        lag[k:] = vals[:-k]
                    inside = pos >= k
                    from_tail = cont & (pos < k) & (k - pos - 1 < len(tail_vals))
                    lag = np.where(inside, lag, np.nan)
                    if from_tail.any():
                        idx = np.flatnonzero(from_tail)
                        lag[idx] = [tail_vals[k - pos[i] - 1] for i in idx]
                    out[f"_llag_{k}"] = lag
                    out[f"_has_llag_{k}"] = inside | from_tail
            # carry state to the next batch of the same partition
            end_key = keys[-1]
            g_last = group_id[-1]
            members = np.flatnonzero(group_id == g_last)
            if end_key == last_key and g_last == 0:
                last_count += len(members)
            else:
                last_count = len(members)
                last_sum = 0.0
                tail_vals = []
            if value is not None:
                vs = pdf[value].to_numpy(dtype=float)[members]
                if end_key == last_key and g_last == 0:
                    last_sum += float(np.nansum(vs))
                else:
                    last_sum = float(np.nansum(vs))
                tail_vals = (list(vs[::-1]) + tail_vals)[:n_lags] if n_lags else []
            last_key = end_key
            yield out

    return run


def _summary_pass(key: str, value: str | None, n_lags: int):
    def run(batches):
        first_key = None
        last_key = None
        n_last = 0
        sum_last = 0.0
        tail: list[float] = []
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            if first_key is None:
                first_key = keys[0]
                part = pdf["_part"].iloc[0]
            end_key = keys[-1]
            mask = keys == end_key
            vals = pdf[value].to_numpy(dtype=float)[mask] if value is not None else None
            if end_key == last_key and mask.all():
                n_last += int(mask.sum())
                if vals is not None:
                    sum_last += float(np.nansum(vals))
                    tail = (list(vals[::-1]) + tail)[:n_lags]
            else:
                n_last = int(mask.sum())
                if vals is not None:
                    sum_last = float(np.nansum(vals))
                    tail = list(vals[::-1])[:n_lags]
            last_key = end_key
        if first_key is not None:
            yield pd.DataFrame(
                {
                    "_part": [part],
                    "_first_key": [first_key],
                    "_last_key": [last_key],
                    "_n_last": [n_last],
                    "_sum_last": [sum_last],
                    "_tail": [[float(v) for v in tail]],
                }
            )

    return run


def ordered_sequence(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str | None = None,
    n_lags: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``seq`` (1-based position of the row within its key, in ``order``) and, when
    ``value`` is given, ``cum_before`` (sum of ``value`` over earlier rows of the key) and
    ``lag_1`` .. ``lag_<n_lags>`` (``value`` of the row k positions earlier, else null).

    ``order`` must make the order within a key unique (end it with a row id). ``key`` must
    not be null.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    # Both passes below must see the same partitions, so the ranges are fixed in storage: a
    # second range shuffle may sample other bounds. Each row carries the number of its range,
    # because the caller may run the result in other tasks (coalesce, union).
    ranges = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    ranged = materialize(ranges.withColumn("_part", F.spark_partition_id()))

    key_type = df.schema[key].dataType
    local_fields = [*ranged.schema.fields, T.StructField("_lseq", T.LongType())]
    if value is not None:
        local_fields.append(T.StructField("_lcum", T.DoubleType()))
        for k in range(1, n_lags + 1):
            local_fields.append(T.StructField(f"_llag_{k}", T.DoubleType()))
            local_fields.append(T.StructField(f"_has_llag_{k}", T.BooleanType()))
    local = ranged.mapInPandas(_local_pass(key, value, n_lags), T.StructType(local_fields))

    summary_schema = T.StructType(
        [
            T.StructField("_part", T.IntegerType()),
            T.StructField("_first_key", key_type),
            T.StructField("_last_key", key_type),
            T.StructField("_n_last", T.LongType()),
            T.StructField("_sum_last", T.DoubleType()),
            T.StructField("_tail", T.ArrayType(T.DoubleType())),
        ]
    )
    summary = ranged.mapInPandas(_summary_pass(key, value, n_lags), summary_schema)

    # One row per partition: the stitching window sees at most num_partitions rows.
    by_part = Window.orderBy("_part")
    by_last = Window.partitionBy("_last_key").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    s = summary.withColumns(
        {
            "_cum_n": F.sum("_n_last").over(by_last),
            "_cum_sum": F.sum("_sum_last").over(by_last),
        }
    )
    # _chain_tail: the last n_lags values of the partition's last key up to and including
    # this partition. Every partition holds at least one row, so n_lags partitions suffice,
    # and a partition can only continue a chain if it holds nothing but that key.
    empty = F.array().cast("array<double>")
    pieces = [F.col("_tail")]
    same = F.lit(True)
    for j in range(1, max(n_lags, 1)):
        same = same & F.coalesce(
            F.lag("_last_key", j).over(by_part) == F.col("_last_key"), F.lit(False)
        )
        pieces.append(F.when(same, F.lag("_tail", j).over(by_part)).otherwise(empty))
    chain = F.slice(F.concat(*pieces), 1, max(n_lags, 1)) if n_lags else empty
    s = s.withColumn("_chain_tail", chain)
    carried = F.lag("_last_key", 1).over(by_part) == F.col("_first_key")
    carries = s.select(
        "_part",
        "_first_key",
        F.when(carried, F.lag("_cum_n", 1).over(by_part)).otherwise(0).alias("_carry_n"),
        F.when(carried, F.lag("_cum_sum", 1).over(by_part)).otherwise(0.0).alias("_carry_sum"),
        F.when(carried, F.lag("_chain_tail", 1).over(by_part))
        .otherwise(F.array().cast("array<double>"))
        .alias("_carry_tail"),
    )

    joined = local.join(F.broadcast(carries), "_part", "left")
    first = F.col(key) == F.col("_first_key")
    out = {"seq": F.col("_lseq") + F.when(first, F.col("_carry_n")).otherwise(0)}
    if value is not None:
        out["cum_before"] = (
            F.col("_lcum")
            - F.coalesce(F.col(value), F.lit(0.0))
            + F.when(first, F.col("_carry_sum")).otherwise(0.0)
        )
        for k in range(1, n_lags + 1):
            idx = F.lit(k) - F.col("_lseq") + 1
            from_carry = F.when(
                first & (idx >= 1) & (idx <= F.size("_carry_tail")),
                F.element_at("_carry_tail", idx.cast("int")),
            )
            out[f"lag_{k}"] = F.when(F.col(f"_has_llag_{k}"), F.col(f"_llag_{k}")).otherwise(
                from_carry
            )
    result = joined.withColumns(out)
    return result.select(*df.columns, *out.keys())
