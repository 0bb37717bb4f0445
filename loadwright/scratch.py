"""Scratch directories that are shared by all executors and survive executor loss."""

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from loadwright.frames import MaterializedFrame, store


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="loadwright-")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under the session's `spark.checkpoint.dir`."""
    return f"{_get_scratch_root(spark)}/loadwright/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Write `rows` to scratch storage to compute them once and truncate their lineage.

    The materialized copy has a known size, so Spark broadcasts it in a join if and only if it is
    below the session's broadcast threshold.
    """
    return store(rows, new_scratch_path(rows.sparkSession, "rows"), **metrics)
