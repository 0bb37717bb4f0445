"""Data quality audits for the retail source tables and their warehouse targets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadwright.audits import estimates, reconcile, timeliness
from loadwright.audits.completeness import find_sequence_gaps, find_orphan_references
from loadwright.audits.drift import compute_value_drift
from loadwright.audits.keys import audit_key, preview_upsert
from loadwright.audits.profile import profile_columns
from loadwright.audits.volume import forecast_volume
from loadwright.frames import union_with_label, union_all
from loadwright.operators.increments import filter_changed_since
from loadwright.retail.data import (
    CLOCK,
    CORE_JOB,
    SHIPMENT_KEY,
    STORE_DAY,
    TILL_KEY,
    RetailDataset,
)
from loadwright.retail.loads import TILL_LOOKBACK_START

CHANGE_COLUMNS = {
    "till_lines": "modified_at",
    "shipments": "updated_at",
    "stock_moves": "moved_at",
}
CANDIDATE_KEYS = [
    ("till_lines", TILL_KEY),
    ("till_lines", ("receipt_no", "line_no")),
    ("stg_till_lines", TILL_KEY),
    ("stg_shipments", SHIPMENT_KEY),
    ("stock_moves", ("store_id", "product_id", "moved_at")),
    ("products", ("sku",)),
]
CANDIDATE_LOOKBACKS = (1, 2, 3, 5, 7, 14, 30)


def _read_till_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = RetailDataset(spark, data_dir)
    return dataset["till_lines"], dataset["stg_till_lines"]


def _read_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailDataset(spark, data_dir)["till_lines"]


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the deletes and inserts of the next till line upsert, by store."""
    source_df, target_df = _read_till_source_and_target(spark, data_dir)
    batch_df = filter_changed_since(source_df, "modified_at", TILL_LOOKBACK_START)
    return preview_upsert(batch_df, target_df, TILL_KEY, "store_id")


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the till line keys whose rows differ between source and target."""
    return reconcile.find_mismatched_keys(
        *_read_till_source_and_target(spark, data_dir), TILL_KEY
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target till line totals by store and day to find slices to reload."""
    source_df, target_df = _read_till_source_and_target(spark, data_dir)
    return reconcile.compare_slice_totals(
        source_df, target_df, STORE_DAY, "amount", "modified_at"
    )


def sampled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of equal, different, missing and extra till line keys from a 10% sample."""
    return reconcile.estimate_verdict_counts(
        *_read_till_source_and_target(spark, data_dir), TILL_KEY, one_in=10
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate primary key uniquely identifies the rows of its table."""
    dataset = RetailDataset(spark, data_dir)
    audit_dfs = [
        audit_key(dataset[name], keys).select(
            lit(name).alias("table_name"), lit(",".join(keys)).alias("primary_key"), "*"
        )
        for name, keys in CANDIDATE_KEYS
    ]
    return union_all(*audit_dfs)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the incremental sources' columns: nulls, distinct values, lengths and time spans."""
    dataset = RetailDataset(spark, data_dir)
    return union_with_label(
        "table_name", {name: profile_columns(dataset[name]) for name in CHANGE_COLUMNS}
    )


def key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest candidate keys for till lines: minimal column sets that are nearly unique."""
    return estimates.find_candidate_keys(_read_till_lines(spark, data_dir))


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the next batch of till lines and the target."""
    source_df, target_df = _read_till_source_and_target(spark, data_dir)
    return compute_value_drift(
        filter_changed_since(source_df, "modified_at", TILL_LOOKBACK_START), target_df
    )


def receipt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the warehouse's receipt numbers, which tills issue consecutively."""
    return find_sequence_gaps(
        RetailDataset(spark, data_dir)["stg_till_lines"], ["store_id"], "receipt_no"
    )


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products referenced by loaded rows but missing from the catalogue."""
    dataset = RetailDataset(spark, data_dir)
    targets = {name: dataset[name] for name in ("stg_till_lines", "stg_stock_moves")}
    return find_orphan_references(targets, dataset["products"].select("product_id"))


def begin_time_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving stock moves missed by each begin time of the daily job."""
    dataset = RetailDataset(spark, data_dir)
    table_pair = timeliness.TablePair(
        dataset["stock_moves"], dataset["stg_stock_moves"], "moved_at"
    )
    runs_df = dataset["job_runs"].where(col("job_name") == CORE_JOB)
    return timeliness.find_missed_late_rows(table_pair, "posted_at", runs_df)


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving till lines missed and rows read, per market and candidate lookback."""
    till_lines_df = _read_till_lines(spark, data_dir)
    return timeliness.compute_lookback_coverage(
        till_lines_df,
        "market",
        "modified_at",
        "received_at",
        CANDIDATE_LOOKBACKS,
        CLOCK,
    )


def target_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's lag behind its source and its pending row count, by store."""
    dataset = RetailDataset(spark, data_dir)
    table_pairs = {
        f"stg_{name}": timeliness.TablePair(
            dataset[name], dataset[f"stg_{name}"], change_column
        )
        for name, change_column in CHANGE_COLUMNS.items()
    }
    return timeliness.compute_freshness(table_pairs, "store_id", CLOCK)


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each batch in the target and staging tables to the daily job run that loaded it."""
    dataset = RetailDataset(spark, data_dir)
    table_names = (
        "stg_till_lines",
        "stg_shipments",
        "stg_shipments_tmp",
        "stg_stock_moves",
    )
    runs_df = dataset["job_runs"].where(col("job_name") == CORE_JOB)
    return timeliness.trace_lineage(
        {name: dataset[name] for name in table_names}, runs_df
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct till line key counts in source and target by day, by month and overall."""
    source_df, target_df = _read_till_source_and_target(spark, data_dir)
    return estimates.estimate_distinct_keys_by_period(
        source_df, target_df, TILL_KEY, "business_date"
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-store quantiles of the delay from till line change to arrival in the source."""
    till_lines_df = _read_till_lines(spark, data_dir)
    return estimates.estimate_delay_quantiles(
        till_lines_df, "store_id", "modified_at", "received_at"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in at least 1% of till lines, using a lower threshold to allow for estimation error."""
    id_columns = ("store_id", "receipt_no", "product_id")
    return estimates.find_heavy_hitters(
        _read_till_lines(spark, data_dir), id_columns, share=0.0075
    )


def parallel_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the till lines' change times into 32 ranges with roughly equal row counts."""
    till_lines_df = _read_till_lines(spark, data_dir)
    boundaries = estimates.estimate_range_boundaries(till_lines_df, "modified_at", 32)
    return estimates.count_rows_by_range(till_lines_df, "modified_at", boundaries)


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual daily till line counts per market for the two weeks before the run."""
    till_lines_df = _read_till_lines(spark, data_dir)
    return forecast_volume(
        till_lines_df, "market", "received_at", first_day=date(2024, 2, 17), days=14
    )
