"""Reports on the retail manifests."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.frames import union_with_label
from loadwright.plans.manifests import plan, compute_start_points
from loadwright.plans.validation import validate_manifest_entries
from loadwright.plans.waves import get_table_dependencies, compute_load_waves
from loadwright.retail.data import CLOCK, ENVIRONMENT, RetailDataset
from loadwright.runs.begin_times import get_begin_times


def plan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load plan for each manifest entry, with and without the full-load flag."""
    manifests = RetailDataset(spark, data_dir)["manifests"]
    plans = {flag: plan(manifests, ENVIRONMENT, flag) for flag in ("N", "Y")}
    return union_with_label("full_load_flag", plans).select(
        "manifest_name",
        "entry_no",
        "full_load_flag",
        "source",
        "target",
        "key_columns",
        "mode",
    )


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifest entries that would be skipped silently, would fail, or share a target."""
    return validate_manifest_entries(
        RetailDataset(spark, data_dir)["manifests"], ENVIRONMENT
    )


def increment_start_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next start point, and the reason for it, for each job and incremental table."""
    data = RetailDataset(spark, data_dir)
    return compute_start_points(
        get_begin_times(data["job_runs"]), data["manifests"], CLOCK
    )


def load_order_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table to a load wave that follows all of its upstream dependencies."""
    return compute_load_waves(
        get_table_dependencies(RetailDataset(spark, data_dir)["manifests"], ENVIRONMENT)
    )
