"""Utilities for creating, combining and materializing DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Applied during materialization unless already set on the session. Without them, shuffle files would
# fill executor disks until the next garbage collection, and Python would receive 64 MB Arrow batches.
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of `schema`."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading `label_column` that holds each one's key in `dfs`."""
    return union_all(
        *[df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()]
    )


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame read back from storage, with the row count and metrics observed on write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


@contextmanager
def _low_footprint_settings(spark: SparkSession) -> Iterator[None]:
    unset_keys = [
        key for key in _LOW_FOOTPRINT_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _LOW_FOOTPRINT_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def store(rows: DataFrame, folder: str, **metrics: Column) -> MaterializedFrame:
    """Write `rows` to a new Parquet folder, collecting the count and `metrics` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(
        observation, F.count(lit(1)).alias("_count"), *metric_columns
    )
    with _low_footprint_settings(rows.sparkSession):
        observed_df.write.parquet(folder, compression="zstd")
    metric_values = dict(observation.get)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return MaterializedFrame(
        materialized_df, metric_values.pop("_count"), metric_values
    )
