"""Compare retail jobs with their reference SQL on sample and edge-case data."""

import pytest

from loadwright.functions.rows import LOAD_TIMESTAMP
from loadwright.retail import sql, streams
from loadwright.retail.__main__ import get_jobs, main
from tests.support import MULTI_PARTITION_CONF, assert_same_as_sql, configured

STATEMENTS = sql.load_statements()
JOBS = {name: job for name, job in get_jobs().items() if name in STATEMENTS}
WALL_CLOCK_JOBS = {
    "streamed_stock_moves": streams.stream_append,
    "newest_till_lines": streams.stream_upsert,
}


@pytest.fixture(params=["sample", "awkward"])
def folder(request, spark, data_dir):
    if request.param == "sample":
        yield data_dir / "sf0.01"
    else:
        with configured(spark, MULTI_PARTITION_CONF):
            yield request.getfixturevalue("awkward_dir")


def test_every_sql_statement_maps_to_a_job():
    assert set(STATEMENTS) == set(JOBS) | set(WALL_CLOCK_JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_result_matches_sql(spark, folder, name):
    assert_same_as_sql(JOBS[name](spark, str(folder)), STATEMENTS[name], folder)


@pytest.mark.parametrize("name", sorted(WALL_CLOCK_JOBS))
def test_streamed_rows_match_sql_and_have_batch_timestamps(spark, folder, name):
    result_df = WALL_CLOCK_JOBS[name](spark, str(folder))
    assert_same_as_sql(result_df.drop(LOAD_TIMESTAMP), STATEMENTS[name], folder)
    load_timestamps = [
        row[0] for row in result_df.select(LOAD_TIMESTAMP).distinct().collect()
    ]
    assert len(load_timestamps) == 3 and None not in load_timestamps


def test_cli_writes_full_job_result(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.001"
    output_dir = str(tmp_path / "result")
    main(["begin_time_per_job", str(input_dir), "--output", output_dir])
    assert_same_as_sql(
        spark.read.parquet(output_dir), STATEMENTS["begin_time_per_job"], input_dir
    )
