"""Single-table load jobs. Unless noted otherwise, each returns the target after the load."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.frames import union_with_label, union_all
from loadwright.functions.rows import LOAD_TIMESTAMP
from loadwright.loads import basic
from loadwright.loads.changes import (
    update_scd2_history,
    repair_missed_changes,
    upsert_with_change_feed,
)
from loadwright.loads.deletes import sync_deletes, upsert_with_deletes
from loadwright.loads.keyless import append_new_rows, deduplicate_across_loads
from loadwright.loads.newest import upsert_latest
from loadwright.loads.slices import reload_mismatched_slices
from loadwright.loads.validated import ValidationRules
from loadwright.loads.validated import validate_and_upsert as upsert_sound_rows
from loadwright.operators.increments import (
    filter_changed_since,
    filter_changed_since_local,
    lookback_start,
    with_load_timestamp,
)
from loadwright.operators.versions import history
from loadwright.retail.data import (
    CLOCK,
    SHIPMENT_KEY,
    STORE_DAY,
    TILL_KEY,
    TILL_LOOKBACK_DAYS,
    TILL_VERSION,
    RetailDataset,
)
from loadwright.scratch import materialize, new_scratch_path
from loadwright.targets.catalog import build_catalog_name
from loadwright.targets.warehouse import CatalogWarehouse

# The time zones of the markets whose tills record local time. All others record UTC.
MARKET_ZONES = {
    "east": "America/New_York",
    "west": "America/Los_Angeles",
    "europe": "Europe/Paris",
    "asia": "Asia/Tokyo",
}
# A change to any of these columns creates a new SCD Type 2 version of a shipment.
TRACKED_COLUMNS = (
    "store_id",
    "status",
    "carrier",
    "freight",
    "consignee",
    "instructions",
)
TILL_LOOKBACK_START = lookback_start(CLOCK, TILL_LOOKBACK_DAYS)
TWO_WEEKS_AGO = lookback_start(CLOCK, 14)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of products on two consecutive days; the second overwrites the first."""
    data = RetailDataset(spark, data_dir)
    target = data.new_table("stg_products")
    for load_time in (CLOCK - timedelta(days=1), CLOCK):
        basic.full_load(data["products"], target, load_time)
    return target.read()


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shipments that changed since the daily job last succeeded."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_shipments")
    begin_time = data.begin_time()
    basic.incremental_load(
        data["shipments"], target, "updated_at", begin_time, CLOCK, SHIPMENT_KEY
    )
    return target.read()


def lookback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert till lines with a five-day lookback to capture late-arriving rows."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_till_lines")
    basic.incremental_load(
        data["till_lines"], target, "modified_at", TILL_LOOKBACK_START, CLOCK, TILL_KEY
    )
    return target.read()


def lookback_slice_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the last two weeks' store-day slices, dropping their lines deleted at source."""
    data = RetailDataset(spark, data_dir)
    source = data["till_lines"]
    target = data.copy_of("stg_till_lines")
    basic.incremental_load(
        source, target, "business_date", TWO_WEEKS_AGO, CLOCK, STORE_DAY
    )
    return target.read()


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stock moves recorded since the daily job last succeeded."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_stock_moves")
    basic.incremental_load(
        data["stock_moves"], target, "moved_at", data.begin_time(), CLOCK
    )
    return target.read()


def catalog_target_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two catalog tables incrementally, then in full; return their totals after each run."""
    data = RetailDataset(spark, data_dir)
    warehouse = CatalogWarehouse(spark, new_scratch_path(spark, "lake"))
    namespace = ("LAKE_PROD", "staging")
    table_names = ("stg_till_lines", "stg_stock_moves")
    lines, moves = (
        data.copy_into(warehouse.table(*namespace, name), name) for name in table_names
    )

    def snapshot_catalog_totals() -> DataFrame:
        totals = {
            ".".join((*namespace, name)): spark.sql(
                f"SELECT store_id, {LOAD_TIMESTAMP}, count(*) AS n_rows, "
                f"sum(quantity) AS total_quantity FROM {build_catalog_name(*namespace, name)} GROUP BY ALL"
            )
            for name in table_names
        }
        return materialize(union_with_label("target", totals)).rows

    basic.incremental_load(
        data["stock_moves"], moves, "moved_at", TILL_LOOKBACK_START, CLOCK
    )
    basic.incremental_load(
        data["till_lines"], lines, "modified_at", TILL_LOOKBACK_START, CLOCK, TILL_KEY
    )
    totals_after_incremental = snapshot_catalog_totals()
    basic.full_load(data["stock_moves"], moves, CLOCK + timedelta(days=1))
    basic.full_load(data["till_lines"], lines, CLOCK + timedelta(days=1))
    return union_with_label(
        "run_no", {1: totals_after_incremental, 2: snapshot_catalog_totals()}
    )


def local_time_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the till lines sold since the begin time, converted to each market's time zone."""
    data = RetailDataset(spark, data_dir)
    target = data.new_table("local_till_lines")
    begin_time = data.begin_time()
    batch = filter_changed_since_local(
        data["till_lines"], "sold_at", begin_time, "market", MARKET_ZONES
    )
    target.append(with_load_timestamp(batch, CLOCK))
    return target.read()


def hard_delete_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the till lines whose key no longer exists in the source."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_till_lines")
    sync_deletes(data["till_lines"], target, TILL_KEY)
    return target.read()


def soft_delete_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last two weeks of shipments, deleting cancelled ones from the target."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_shipments")
    batch = filter_changed_since(data["shipments"], "updated_at", TWO_WEEKS_AGO)
    upsert_with_deletes(
        batch, target, SHIPMENT_KEY, col("status") == "CANCELLED", CLOCK
    )
    return target.read()


def checksum_slice_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the store-day slices whose till lines differ from the source."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_till_lines")
    reload_mismatched_slices(data["till_lines"], target, STORE_DAY, CLOCK)
    return target.read()


def validated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid till lines from the last five days; return the target and quarantined rows."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_till_lines")
    quarantine = data.new_table("quarantine")
    product_ids = data["products"].select("product_id")
    rules = ValidationRules(TILL_KEY, "modified_at", {"unknown_product": product_ids})
    batch = filter_changed_since(data["till_lines"], "modified_at", TILL_LOOKBACK_START)
    upsert_sound_rows(batch, target, quarantine, rules, CLOCK)
    return union_all(target.read(), quarantine.read())


def latest_version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last five days of till lines, deduplicated to the latest version per key."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_till_lines")
    upsert_latest(
        data["till_lines"], target, TILL_KEY, TILL_VERSION, TILL_LOOKBACK_START, CLOCK
    )
    return target.read()


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two weeks of shipments, skipping unchanged rows; return before and after images."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_shipments")
    change_feed = data.new_table("shipment_changes")
    batch = filter_changed_since(data["shipments"], "updated_at", TWO_WEEKS_AGO)
    upsert_with_change_feed(batch, target, change_feed, SHIPMENT_KEY, CLOCK)
    return change_feed.read()


def append_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the last two weeks of stock moves, skipping rows loaded by earlier runs."""
    data = RetailDataset(spark, data_dir)
    target = data.copy_of("stg_stock_moves")
    append_new_rows(data["stock_moves"], target, "moved_at", TWO_WEEKS_AGO, CLOCK)
    return target.read()


def append_overlap_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stock moves that were loaded by more than one run."""
    target = RetailDataset(spark, data_dir).copy_of("stg_stock_moves")
    deduplicate_across_loads(target)
    return target.read()


def missed_change_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shipment changes missed by incremental loads; return each with its cause."""
    data = RetailDataset(spark, data_dir)
    source = data["shipments"]
    target = data.copy_of("stg_shipments")
    begin_time = data.begin_time()
    return repair_missed_changes(
        source, target, SHIPMENT_KEY, "updated_at", begin_time, CLOCK
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the loaded shipments and their staged batches."""
    data = RetailDataset(spark, data_dir)
    loads = [data["stg_shipments"], data["stg_shipments_tmp"]]
    target = data.new_table("shipment_history")
    target.replace(history(loads, SHIPMENT_KEY, TRACKED_COLUMNS))
    return target.read()


def history_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an SCD Type 2 history from loaded shipments, then apply the next incremental batch."""
    data = RetailDataset(spark, data_dir)
    target = data.new_table("shipment_history")
    target.replace(history([data["stg_shipments"]], SHIPMENT_KEY, TRACKED_COLUMNS))
    batch = filter_changed_since(data["shipments"], "updated_at", data.begin_time())
    update_scd2_history(
        with_load_timestamp(batch, CLOCK), target, SHIPMENT_KEY, TRACKED_COLUMNS
    )
    return target.read()
