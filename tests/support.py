"""Test helpers for building inputs, comparing results, and inspecting load output on disk."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import assert_true, rand

from loadwright import Table
from loadwright.retail.data import SCHEMAS
from loadwright.session import LARGE_GROUP_ROWS, RANGE_ROWS

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    LARGE_GROUP_ROWS: "3",
    RANGE_ROWS: "40",
}
ENTRY_FIELDS = (
    "source_db source_schema source_tname target_db target_schema target_tname "
    "cdc_column lookback_days primary_key load_type"
).split()


def make_entry(
    source_table,
    target_table,
    cdc_column=None,
    lookback_days=None,
    key=None,
    load_type="append",
    target_db="LAKE_{{ENV}}",
):
    """Build a manifest entry that copies between two tables in the `staging` schema."""
    values = (
        "lake_prod",
        "staging",
        source_table,
        target_db,
        "staging",
        target_table,
        cdc_column,
        lookback_days,
        key,
        load_type,
    )
    return dict(zip(ENTRY_FIELDS, values))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a Counter of row tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each retail table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_same_as_sql(actual_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that `actual_df` matches the schema and rows of `sql`, including duplicates."""
    arrow_table = actual_df.toArrow()
    connection = connect_duckdb(data_dir)
    connection.register("actual", arrow_table)
    connection.sql(f"CREATE TABLE expected AS {sql}")

    def get_schema(name: str) -> list[tuple]:
        return connection.sql(
            f"SELECT column_name, column_type FROM (DESCRIBE {name})"
        ).fetchall()

    def except_all(left: str, right: str) -> list[tuple]:
        select_list = ", ".join(
            (
                f'round("{field.name}", 9)'
                if pa.types.is_floating(field.type)
                else f'"{field.name}"'
            )
            for field in arrow_table.schema
        )
        query = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
        return connection.sql(query).fetchall()

    assert get_schema("actual") == get_schema("expected")
    assert except_all("actual", "expected") == []
    assert except_all("expected", "actual") == []


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def _capture_metric(operator: str, metric: str) -> Iterator[list[int]]:
    metric_values = []
    original_write = DataFrameWriter.parquet

    def visit(node) -> None:
        if (name := node.nodeName().strip()) == operator:
            metric_values.append(node.metrics().apply(metric).value())
        elif name == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif name.endswith("QueryStage"):
            visit(node.plan())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def write_with_metrics(writer: DataFrameWriter, *args, **kwargs) -> None:
        get_final_plan(writer._df)
        visit(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield metric_values


def capture_shuffle_sizes() -> AbstractContextManager[list[int]]:
    """Capture the uncompressed bytes of each shuffle for DataFrames written in this context."""
    return _capture_metric("Exchange", "dataSize")


def capture_scan_sizes() -> AbstractContextManager[list[int]]:
    """Capture the row count of each Parquet scan for DataFrames written in this context."""
    return _capture_metric("Scan parquet", "numOutputRows")


def list_staged_paths(target: Table) -> list[Path]:
    """List the paths in a table's staging directory."""
    return sorted(Path(target.staging.folder).glob("*"))


def read_file_tree(root: Path) -> dict[str, bytes]:
    """Return the contents of every file under `root`, keyed by relative path."""
    files = filter(Path.is_file, root.rglob("*"))
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def get_data_files(target: Table) -> set[str]:
    return set(target.read().inputFiles())


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return `df` with a filter that fails any task that evaluates it."""
    return df.repartition(1).where(assert_true(rand() < 0, "made-up failure").isNull())
