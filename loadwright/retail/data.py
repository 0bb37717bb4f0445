"""Retail table definitions and shared load settings."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadwright.functions.rows import LOAD_TIMESTAMP
from loadwright.plans.manifests import ENTRY_SCHEMA
from loadwright.runs.begin_times import begin_time
from loadwright.runs.log import RUN_LOG_SCHEMA
from loadwright.scratch import new_scratch_path
from loadwright.session import RANGE_ROWS, get_size_limit
from loadwright.targets.layout import Layout
from loadwright.targets.table import Table

# The start time of the next run, in UTC, and the daily job that loads the warehouse.
CLOCK = datetime(2024, 3, 2, 6)
CORE_JOB = "retail-core-prod"
ENVIRONMENT = "PROD"

TILL_KEY = ("store_id", "receipt_no", "line_no")
TILL_VERSION = ("modified_at", "received_at")
TILL_LOOKBACK_DAYS = 5
STORE_DAY = ("store_id", "business_date")
SHIPMENT_KEY = ("shipment_id",)
TARGET_KEYS = {"stg_till_lines": TILL_KEY, "stg_shipments": SHIPMENT_KEY}

_TILL_LINES_SCHEMA = (
    "store_id bigint, receipt_no bigint, line_no int, market string, business_date date, "
    "sold_at timestamp_ntz, product_id bigint, quantity int, amount decimal(12,2), "
    "line_status string, note string, modified_at timestamp_ntz, received_at timestamp_ntz"
)
_SHIPMENTS_SCHEMA = (
    "shipment_id bigint, store_id bigint, status string, carrier string, freight decimal(12,2), "
    "consignee string, instructions string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
_STOCK_MOVES_SCHEMA = (
    "store_id bigint, product_id bigint, move_type string, quantity int, scanner string, "
    "moved_at timestamp_ntz, posted_at timestamp_ntz"
)
_LOAD_TIMESTAMP_FIELD = f"{LOAD_TIMESTAMP} timestamp_ntz"

SCHEMAS = {
    "till_lines": _TILL_LINES_SCHEMA,
    "shipments": _SHIPMENTS_SCHEMA,
    "stock_moves": _STOCK_MOVES_SCHEMA,
    "products": (
        "product_id bigint, sku string, product_name string, category string, "
        "list_price decimal(12,2), weight_kg double, is_active boolean, tags array<string>, "
        "size_mm struct<width: int, height: int, depth: int>, description string, "
        "updated_at timestamp_ntz"
    ),
    "stg_till_lines": f"{_TILL_LINES_SCHEMA}, {_LOAD_TIMESTAMP_FIELD}",
    "stg_shipments": f"{_SHIPMENTS_SCHEMA}, {_LOAD_TIMESTAMP_FIELD}",
    "stg_shipments_tmp": f"{_SHIPMENTS_SCHEMA}, {_LOAD_TIMESTAMP_FIELD}",
    "stg_stock_moves": f"{_STOCK_MOVES_SCHEMA}, {_LOAD_TIMESTAMP_FIELD}",
    "manifests": f"manifest_name string, table_list array<struct<{ENTRY_SCHEMA}>>",
    "job_runs": RUN_LOG_SCHEMA,
    "feed_requests": (
        "request_id bigint, feed string, channel string, due_at timestamp_ntz, "
        "bucket_name string, object_keys array<string>, sender string, recipients array<string>, "
        "title string, body_text string, body_html string, share_name string, "
        "remote_folder string, remote_file_name string"
    ),
    "bucket_objects": (
        "path string, bucket_name string, length bigint, modification_time timestamp_ntz, "
        "content string"
    ),
    "object_bytes": "path string, bucket_name string, payload binary",
}


@dataclass(frozen=True)
class RetailDataset:
    """The tables in `folder`, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def new_table(self, label: str) -> Table:
        """Return a handle to a scratch table that has not been written yet."""
        return Table(self.spark, new_scratch_path(self.spark, label))

    def copy_of(self, name: str) -> Table:
        """Create a scratch copy of table `name`."""
        return self.copy_into(self.new_table(name), name)

    def copy_into(self, table: Table, name: str) -> Table:
        """Overwrite `table` with the rows of table `name`, laid out by its key if it has one."""
        df, layout = self[name], Layout()
        if name in TARGET_KEYS:
            layout = Layout.fit(
                df, TARGET_KEYS[name], get_size_limit(self.spark, RANGE_ROWS)
            )
        table.replace(df, layout=layout)
        return table

    def begin_time(self) -> datetime:
        """Return the begin time (watermark) for the daily job's next incremental load."""
        return begin_time(self["job_runs"], CORE_JOB)
