import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadwright import Table, build_session
from loadwright.frames import create_small_df
from tests import awkward
from tests.support import MULTI_PARTITION_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with task retries, and JVM and session time zones that observe DST."""
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-Duser.timezone=America/New_York -Dderby.stream.error.file={temp_dir}/derby.log"
    conf = {
        "spark.master": "local[8,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    """Simulate a large table on small data: many partitions, large groups and no broadcasts."""
    with configured(spark, MULTI_PARTITION_CONF):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return output_dir


@pytest.fixture
def frame(spark: SparkSession) -> Callable:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, *rows: create_small_df(spark, rows, schema)


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> Callable:
    """Return a factory that opens a table by name and appends each DataFrame as a separate file."""

    def make_table(name: str, *dfs) -> Table:
        target = Table(spark, str(tmp_path / name))
        for df in dfs:
            target.append(df.coalesce(1))
        return target

    return make_table
