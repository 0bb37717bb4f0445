"""Load CSV feed files into a staging table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadwright.feeds.objects import OBJECT_KEY_COLUMNS
from loadwright.operators.increments import with_load_timestamp
from loadwright.sources.csv_feeds import feed_files, parse_feed_files
from loadwright.targets.base import LoadReport
from loadwright.targets.table import Table


def stage_feed_files(
    objects: DataFrame,
    schema: str,
    target: Table,
    quarantine: Table,
    load_time: datetime,
) -> tuple[LoadReport, LoadReport]:
    """Parse the CSV `objects`, loading typed rows into `target` and bad lines into `quarantine`.

    Both tables record each row's bucket, path and line number. A file's rows replace those from its
    earlier deliveries, so `objects` only needs to contain changed files. Returns the load reports
    for `target` and `quarantine`.
    """
    file_keys = feed_files(objects).select(*OBJECT_KEY_COLUMNS)
    is_valid = col("problem").isNull()
    with target.staging.temporary(parse_feed_files(objects, schema)) as parsed:
        valid_df = with_load_timestamp(
            parsed.rows.where(is_valid).drop("problem", "raw_line"), load_time
        )
        invalid_df = parsed.rows.where(~is_valid).select(
            *OBJECT_KEY_COLUMNS, "line_no", "problem", "raw_line"
        )
        return target.replace_keys(file_keys, valid_df), quarantine.replace_keys(
            file_keys, with_load_timestamp(invalid_df, load_time)
        )
