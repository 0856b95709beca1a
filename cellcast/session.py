"""Session helpers: the shared checkpoint folder and materialisation of intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs that cut lineage or write intermediate tables put them here, so the folder must be
    visible to every executor (HDFS, S3, a shared mount). It is never guessed on a cluster;
    a session in a single local process gets a temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one job's output."""
    return f"{checkpoint_dir(spark)}/cellcast/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return a DataFrame reading it.

    Used before iterative work (model fitting) so that lost executors recompute from the
    checkpoint, not from the raw scan, and so each iteration does not re-run the feature plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_small(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the checkpoint folder as files and return a DataFrame reading them.

    Unlike a checkpoint, files tell the planner how large the result really is.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
