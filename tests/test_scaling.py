"""Tests for physical plan properties that only affect performance at scale."""

from datetime import datetime
from shutil import rmtree
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, lit, sha1, sha2, when

from loadwright import Layout, LoadReport, Table
from loadwright.audits.keys import audit_key
from loadwright.audits.reconcile import estimate_verdict_counts
from loadwright.functions.rows import select_non_null_keys
from loadwright.loads.newest import merge_latest
from loadwright.operators.increments import (
    filter_changed_since,
    filter_changed_since_local,
    with_load_timestamp,
)
from loadwright.operators.joins import lookup_join
from loadwright.retail import audits, feeds, runs, sync
from loadwright.retail.data import CLOCK, TILL_KEY, RetailDataset
from loadwright.scratch import new_scratch_path
from loadwright.targets.positions import get_files_by_hash
from tests.support import (
    to_multiset,
    configured,
    get_data_files,
    get_final_plan,
    capture_scan_sizes,
    capture_shuffle_sizes,
    list_staged_paths,
)

START = datetime(2024, 2, 26)
SMALL_SKEW_LIMITS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
}


@pytest.fixture
def data(spark, data_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield RetailDataset(spark, str(data_dir / "sf0.001"))


def get_pushed_filters(df) -> str:
    return get_final_plan(df).partition("PushedFilters: ")[2].partition("ReadSchema")[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_with_own_aggregate_splits_skewed_partition(spark, spread_out, how):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("k")
    df = spark.range(40_000, numPartitions=8).select(key, sha1(F.hex("id")).alias("v"))
    with configured(spark, SMALL_SKEW_LIMITS):
        assert "skew=true" in get_final_plan(
            lookup_join(df, df.groupBy("k").count(), ["k"], how)
        )


@pytest.mark.parametrize("name", ["modified_at", "business_date"])
def test_incremental_filter_is_pushed_down(data, name):
    incremental_df = filter_changed_since(data["till_lines"], name, START)
    assert f"GreaterThanOrEqual({name}," in get_pushed_filters(incremental_df)


def test_local_time_incremental_filter_is_pushed_down(data):
    df = filter_changed_since_local(
        data["till_lines"], "sold_at", START, "market", {"w": "US/Pacific"}
    )
    assert "GreaterThanOrEqual(sold_at,2024-02-25T16:00)" in get_pushed_filters(df)


def test_five_day_upsert_prunes_target_to_at_most_one_third(spark, data_dir, table):
    data = RetailDataset(spark, str(data_dir / "sf0.1"))
    target = table("t")
    target.replace(
        data["stg_till_lines"], layout=Layout({"store_id": 1, "receipt_no": 25})
    )
    batch_df = with_load_timestamp(
        filter_changed_since(data["till_lines"], "modified_at", START), CLOCK
    )
    matches = target.find(select_non_null_keys(batch_df, TILL_KEY))
    pruned_partitions = set(matches.base.parts) - set(matches.parts)
    assert len(pruned_partitions) > 500
    assert target.read(parts=matches.parts).count() <= matches.base.n_rows / 3

    # Delete the pruned partition directories so the upsert fails if it even lists them.
    for partition in pruned_partitions:
        rmtree(f"{target.data_folder}/{partition}")
    n_replaced = (
        data["stg_till_lines"].join(batch_df, list(TILL_KEY), "left_semi").count()
    )
    assert target.upsert(batch_df, TILL_KEY).rows_deleted == n_replaced
    assert pruned_partitions < set(target.version().parts)


def test_upsert_shuffles_only_keys_of_large_files(spark, table, spread_out):
    text = concat(*[sha2(format_string(f"%s {n}", "id"), 512) for n in range(4)])
    existing_df = spark.range(20_000).withColumn("v", text)
    target = table("t")
    target.replace(existing_df, layout=Layout({"id": 10_000}))
    batch_df = spark.range(0, 21_000, 7).withColumn("v", lit("new"))
    with capture_shuffle_sizes() as sizes:
        assert target.upsert(batch_df, ["id"]) == LoadReport(3_000, 2_858)
    assert to_multiset(target.read()) == to_multiset(
        existing_df.where("id % 7 > 0").union(batch_df)
    )
    assert 0 < sum(sizes) < 20_000 * 512 / 5
    assert list_staged_paths(target) == []

    n_files = len(get_data_files(target))
    assert target.upsert(batch_df, ["id"]) == LoadReport(3_000, 3_000)
    assert len(get_data_files(target)) <= n_files


@pytest.mark.parametrize("max_blocks", [0, 100])
def test_repeated_upsert_does_not_rewrite_unmatched_rows(
    spark, tmp_path, spread_out, monkeypatch, max_blocks
):
    text = concat(*[sha2(format_string(f"%s {n}", "id"), 512) for n in range(4)])
    existing_df = spark.range(8_000).withColumn("v", text)
    target = Table(spark, f"{tmp_path}/a b%20+é")
    target.replace(existing_df, layout=Layout({"id": 4_000}))
    batch_df = spark.range(0, 8_000, 80).withColumn("v", lit("new"))
    target.upsert(batch_df, ["id"])
    files_before = get_data_files(target)

    monkeypatch.setattr("loadwright.targets.table.MAX_BROADCAST_BLOCKS", max_blocks)
    with capture_scan_sizes() as sizes:
        assert target.upsert(batch_df, ["id"]) == LoadReport(100, 100)
    assert [size for size in sizes if size > 100] == [8_000]
    assert len(files_before & get_data_files(target)) == 2
    assert to_multiset(target.read()) == to_multiset(
        existing_df.where("id % 80 > 0").union(batch_df)
    )


def test_empty_upsert_commits_without_scanning_target(spark, table):
    target = table("t", spark.range(100))
    with capture_scan_sizes() as sizes:
        assert target.upsert(spark.range(0), ["id"]) == LoadReport(0)
    assert sum(sizes) == 0
    assert target.version().number == 2 and to_multiset(target.read()) == to_multiset(
        spark.range(100)
    )


def test_unknown_file_hash_falls_back_to_all_files(spark, table):
    target_df = table("t", spark.range(1), spark.range(2)).read()
    assert (
        get_files_by_hash(target_df, []) == []
        and len(get_files_by_hash(target_df, [0])) == 2
    )


def test_merge_scans_target_once_to_match_and_once_to_rewrite(spark, table, spread_out):
    existing_df = with_load_timestamp(
        spark.range(4_000).withColumn("at", lit(1)), START
    )
    target = table("t")
    target.replace(existing_df, layout=Layout({"id": 1_000}))
    batch_df = with_load_timestamp(
        spark.range(0, 4_000, 40).withColumn("at", lit(2)), CLOCK
    )
    with capture_scan_sizes() as sizes:
        assert merge_latest(batch_df, target, ["id"], ["at"]) == LoadReport(100, 100)
    assert [size for size in sizes if size > 100] == [4_000, 4_000]
    assert to_multiset(target.read()) == to_multiset(
        existing_df.where("id % 40 > 0").union(batch_df)
    )


@pytest.mark.parametrize("max_blocks", [0, 100])
def test_null_and_duplicate_keys_are_deleted_from_range_partitions(
    frame, table, spread_out, monkeypatch, max_blocks
):
    monkeypatch.setattr("loadwright.targets.table.MAX_BROADCAST_BLOCKS", max_blocks)
    existing_rows = [(n % 20 or None, n) for n in range(400)]
    target = table("t")
    target.replace(frame("k int, v int", *existing_rows), layout=Layout({"k": 10}))
    assert target.replace_keys(
        frame("k int", (None,), (3,), (3,), (19,))
    ) == LoadReport(0, 60)
    assert to_multiset(target.read()) == to_multiset(
        row for row in existing_rows if row[0] not in (None, 3, 19)
    )


def test_layout_fit_partitions_by_store_before_receipt_number(spark, data_dir):
    lines_df = RetailDataset(spark, str(data_dir / "sf0.1"))["stg_till_lines"]
    coarse, medium, fine = (
        Layout.fit(lines_df, TILL_KEY, n).widths for n in (10**6, 10**4, 100)
    )
    assert coarse == {} and list(medium) == ["store_id"]
    assert fine["store_id"] == 1 and 10 <= fine["receipt_no"] <= 100 and len(fine) == 2


@pytest.mark.parametrize(
    ("key", "figures"),
    [("id", (10_000, 100, 0, 2)), ("pair", (5_000, 5_000, 5_000, 3))],
)
def test_key_audit_shuffles_few_full_rows(spark, spread_out, key, figures):
    text_columns = {
        f"v{n}": sha2(format_string(f"%s {n}", "id"), 256) for n in range(8)
    }
    df = spark.range(10_000).withColumns({"pair": col("id") % 5_000, **text_columns})
    output_dir = new_scratch_path(spark, "audit")
    with capture_shuffle_sizes() as sizes:
        audit_key(df.union(df.where("id < 100")), [key]).write.parquet(output_dir)
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        [(10_100, 0, *figures, False)]
    )
    assert 0 < sum(sizes) < 10_000 * 512 / 5


def test_keys_are_sampled_before_the_first_shuffle(data):
    plan = get_final_plan(
        estimate_verdict_counts(data["till_lines"], data["stg_till_lines"], TILL_KEY)
    )
    assert plan.rindex("Exchange") < plan.index("xxhash64")


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (audits.upsert_dry_run, "note"),
        (audits.reconcile_totals, "note"),
        (audits.target_freshness, "instructions"),
        (audits.load_lineage, "error_message"),
        (feeds.feed_presence, "body_html"),
        (feeds.unclaimed_objects, "content"),
        (runs.begin_time_history, "error_message"),
        (runs.overlapping_runs, "error_message"),
        (sync.sync_job_dry_run, "note"),
    ],
)
def test_reports_prune_long_text_columns_and_avoid_cross_joins(
    spark, data, spread_out, job, unread
):
    plan = get_final_plan(job(spark, data.folder))
    assert unread not in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_paths_require_shared_checkpoint_dir_on_cluster(spark, master):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")
