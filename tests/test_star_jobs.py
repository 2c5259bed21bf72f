"""Staging and target-build rules: validation, ordering, keys, resume."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.functions.keys import register_fn_uuid
from starload.plans import mart, staging, star
from starload.session import path_exists
from starload.sources.warehouse import ParquetWarehouse
from helpers import data_dir

D = dt.date(2024, 6, 1)


def test_unknown_feed_fails_before_any_write(spark, scratch):
    raw = mart.RawTables(spark, data_dir("sf0.001"))
    with pytest.raises(staging.UnknownFeedError):
        staging.stage_sources(spark, mart.raw_feeds(raw), scratch, ["OL", "XX"], D)
    assert not path_exists(spark, f"{scratch}/OL")


def test_fact_listed_before_dimension_fails_up_front(spark, scratch):
    wh = ParquetWarehouse(spark, f"{scratch}/wh")
    with pytest.raises(star.TargetOrderError):
        star.build_targets(spark, star.mart_targets(), f"{scratch}/st", wh, ["RTL_TXN_FACT", "REGIS_DIM"], D)
    with pytest.raises(star.TargetOrderError):
        star.build_targets(spark, star.mart_targets(), f"{scratch}/st", wh, ["REGIS_DIM", "NOPE"], D)


def test_fact_keys_exist_in_stored_dimension_and_are_distinct(spark):
    ws, _ = mart._built(spark, data_dir("odd"), "keys", list(star.DEFAULT_TARGET_ORDER), D)
    fact, dim = ws.warehouse.table("RTL_TXN_FACT"), ws.warehouse.table("REGIS_DIM")
    assert fact.filter(F.col("txn_key").isNull()).count() == 0
    assert fact.select("txn_key").distinct().count() == fact.count()
    assert dim.select("regis_key").distinct().count() == dim.count()
    orphans = fact.filter(F.col("regis_key").isNotNull()).join(dim, "regis_key", "left_anti")
    assert orphans.count() == 0
    # The report through surrogate keys equals the report through natural keys.
    via_keys = star.revenue_by_segment_year(fact, dim)
    via_ids = (fact.drop("regis_key").join(dim.select("consumer_id", "regis_key"), "consumer_id")
               .transform(lambda f: star.revenue_by_segment_year(f, dim)))
    assert sorted(map(tuple, via_keys.collect()), key=repr) == sorted(map(tuple, via_ids.collect()), key=repr)


def test_rerun_gives_same_report(spark):
    a = mart.star_schema_revenue_report(spark, data_dir("sf0.001"), "2024-06-01").collect()
    b = mart.star_schema_revenue_report(spark, data_dir("sf0.001"), "2024-06-01").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_resume_rebuilds_only_missing_targets_and_is_idempotent(spark):
    ws = mart.Workspace.fresh(spark, "resume-test")
    raw = mart.RawTables(spark, data_dir("sf0.001"))
    mart.stage_all(spark, raw, ws, D)
    star.build_targets(spark, star.mart_targets(), ws.staging_root, ws.warehouse, ["REGIS_DIM"], D, ledger=ws.ledger)
    keys_before = {r[0] for r in ws.warehouse.table("REGIS_DIM").select("regis_key").collect()}
    first = {r.target: r.resumed for r in mart.resume_after_stop(spark, ws, D).collect()}
    assert first == {"REGIS_DIM": False, "CHILD_DIM": True, "RTL_TXN_FACT": True}
    again = {r.target: r.resumed for r in mart.resume_after_stop(spark, ws, D).collect()}
    assert not any(again.values())
    assert {r[0] for r in ws.warehouse.table("REGIS_DIM").select("regis_key").collect()} == keys_before


def test_sql_defined_target_with_fn_uuid(spark, scratch):
    register_fn_uuid(spark)
    raw = mart.RawTables(spark, data_dir("sf0.001"))
    staging.stage_sources(spark, mart.raw_feeds(raw), scratch, ["1CP"], D)
    spec = star.TargetSpec("SEGMENTS", staged=("1CP",), sql=(
        "SELECT FN_UUID() AS seg_key, segment FROM (SELECT DISTINCT upper(trim(segment)) AS segment FROM `1CP`)"))
    wh = ParquetWarehouse(spark, f"{scratch}/wh")
    star.build_targets(spark, {"SEGMENTS": spec}, scratch, wh, ["SEGMENTS"], D)
    out = wh.table("SEGMENTS")
    assert out.select("seg_key").distinct().count() == out.count() == out.select("segment").distinct().count()
    assert out.filter(~F.col("seg_key").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-")).count() == 0


def test_stage_new_files_reruns_stage_each_file_once(spark, scratch):
    raw = mart.RawTables(spark, data_dir("sf0.001"))
    start = dt.datetime(1970, 1, 1)
    due = staging.stage_new_files(spark, raw.online_lines, raw.feed_manifest, scratch, start, f"{scratch}/ctl")
    files = {r.file_name for r in due.collect()}
    staged = spark.read.parquet(f"{scratch}/OL").count()
    assert files and staged == sum(r.data_rows for r in due.collect())
    # A rerun from the old checkpoint rewrites the same files: nothing is doubled.
    staging.stage_new_files(spark, raw.online_lines, raw.feed_manifest, scratch, start, f"{scratch}/ctl").collect()
    assert spark.read.parquet(f"{scratch}/OL").count() == staged
    # The next run goes on from the checkpoint that this one left: nothing is due.
    assert staging.stage_new_files(spark, raw.online_lines, raw.feed_manifest, scratch, checkpoint_path=f"{scratch}/ctl").count() == 0


def test_new_files_join_a_date_staged_by_another_job(spark, scratch):
    # Order files and announcements made up for the test.
    schema = "file_name string, line_no long, line string"
    one, two = [[(f"ol_txn_20240101_n0{n}.psv", i, f"{n}{i}|||||") for i in (1, 2, 3)] for n in (1, 2)]
    said = [(f"ol_txn_20240101_n0{n}.psv", "OL", dt.datetime(2024, 1, n)) for n in (1, 2)]
    manifest = spark.createDataFrame(said, "file_name string, feed string, landed_at timestamp_ntz")
    staging.stage_ol_by_file_date(spark.createDataFrame(one, schema), scratch)
    due = staging.stage_new_files(spark, spark.createDataFrame(one + two, schema), manifest, scratch, dt.datetime(2024, 1, 1))
    assert [r.file_name for r in due.collect()] == [two[0][0]]
    staged = mart.read_staged(spark, scratch, "OL")
    assert sorted(r.txn_id for r in staged.collect()) == ["12", "13", "22", "23"]


def test_history_staging_is_order_independent(spark, scratch):
    lines = mart.RawTables(spark, data_dir("sf0.001")).online_lines
    dates = sorted({r[0] for r in staging.online_data_lines(lines).select("file_date").distinct().collect()})
    half = len(dates) // 2
    runs = {"forward": [dates[:half], dates[half:]], "backward": [dates[half:], dates[:half], dates[:1]]}
    results = {}
    for name, plan in runs.items():
        for part in plan:
            staging.stage_ol_by_file_date(lines, f"{scratch}/{name}", part)
        df = spark.read.parquet(f"{scratch}/{name}/OL").select(*staging.OL_FIELDS, "ins_ts")
        results[name] = sorted(map(tuple, df.collect()), key=repr)
    assert results["forward"] == results["backward"]
    assert len(results["forward"]) == staging.online_data_lines(lines).count()


def test_one_load_date_reads_one_partition(spark, scratch):
    lines = mart.RawTables(spark, data_dir("sf0.001")).online_lines
    staging.stage_ol_by_file_date(lines, scratch)
    one = mart.read_staged(spark, scratch, "OL", load_date="2024-01-01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ins_ts" in plan
    assert {r.ins_ts for r in one.collect()} <= {dt.date(2024, 1, 1)}
