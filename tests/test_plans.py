"""Physical plans: pruning, pushdown, map-side limits, broadcasts and no Python in hot paths."""

import datetime as dt

from pyspark.sql import functions as F

from starload.plans import feeds, mart, sales, star
from starload.tables import RawTables
from helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_is_limited_before_the_shuffle(spark):
    plan = _plan(feeds.current_store_versions(RawTables(spark, data_dir("sf0.001")).store_txn))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_read_only_the_columns_they_use(spark):
    plan = _plan(sales.weekday_hour_sales_df(RawTables(spark, data_dir("sf0.001")).store_txn))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "payment_type" not in read_schema and "item_count" not in read_schema


def test_merchant_master_is_broadcast(spark):
    r = RawTables(spark, data_dir("sf0.001"))
    assert "BroadcastHashJoin" in _plan(sales.monthly_category_rollup_df(r.store_txn, r.merchant))


def test_star_build_runs_without_python(spark):
    ws, _ = mart._built(spark, data_dir("sf0.001"), "plan", ["REGIS_DIM"], "2024-06-01", ("SB", "OL", "1CP"))
    frame = star.target_frame(spark, star.mart_targets()["RTL_TXN_FACT"], ws.staging_root, ws.warehouse,
                              dt.date(2024, 6, 1))
    frame.collect()  # the adaptive plan is final once the query has run
    plan = _plan(frame)
    assert "isFinalPlan=true" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "*(" in plan  # operators fused by whole-stage code generation


def test_null_consumers_skip_the_dimension_join(spark):
    rows = spark.createDataFrame([("SB", 1, None), ("SB", 2, 7)], "source string, txn_id long, consumer_id long")
    dim = spark.createDataFrame([(7, "k7")], "consumer_id long, regis_key string")
    out = {r.txn_id: r.regis_key for r in star.link_regis_key(rows, dim).collect()}
    assert out == {1: None, 2: "k7"}


def test_hot_key_split_join_equals_plain_join(spark):
    from starload.operators.skew import join_splitting_hot_keys
    big = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e"), (1, "f")], "k long, v string")
    small = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "k long, name string")
    for how in ("left", "inner", "left_anti", "left_semi"):
        for hot in ((), (1,), (1, 9)):
            got = sorted(map(tuple, join_splitting_hot_keys(big, small, "k", how, hot).collect()), key=repr)
            want = sorted(map(tuple, big.join(small, "k", how).collect()), key=repr)
            assert got == want, (how, hot)


def test_compacted_partitions_follow_the_input_size(spark):
    from starload.operators.transforms import compact
    store = RawTables(spark, data_dir("sf0.001")).store_txn.repartition(7)
    rows = store.count()
    assert compact(store).rdd.getNumPartitions() == 1
    size = int(store._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    small = compact(store, size // 4)
    filled = [r[0] for r in small.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(filled) in (4, 5) and sum(filled) == rows and max(filled) < rows / 2


def test_order_lines_are_split_once(spark):
    lines = RawTables(spark, data_dir("sf0.001")).online_lines
    for frame in (feeds.online_data_lines(lines), feeds.online_orders(lines)):
        frame.collect()
        assert _plan(frame).split("Initial Plan")[0].count("regexp_extract_all") == 1


def test_fact_build_ranks_each_feed_once(spark):
    ws, _ = mart._built(spark, data_dir("sf0.001"), "plan", ["REGIS_DIM"], "2024-06-01", ("SB", "OL", "1CP"))
    plan = _plan(star.target_frame(spark, star.mart_targets()["RTL_TXN_FACT"], ws.staging_root, ws.warehouse,
                                   dt.date(2024, 6, 1)))
    assert plan.count("Window [") == 2


def test_single_pass_left_join_equals_plain_join(spark):
    from starload.operators.skew import left_join_once
    big = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e"), (1, "f")], "k long, v string")
    small = spark.createDataFrame([(1, "one"), (2, "two"), (2, "zwei"), (3, "three"), (None, "x")], "k long, name string")
    want = sorted(map(tuple, big.join(small, "k", "left").collect()), key=repr)
    for hot in ((), (1,), (1, 9)):
        assert sorted(map(tuple, left_join_once(big, small, "k", hot).collect()), key=repr) == want


def test_hot_consumer_rows_meet_the_dimension_by_broadcast(spark):
    rows = spark.createDataFrame([("SB", i, feeds.GUEST_CONSUMER_ID if i % 3 else i) for i in range(30)],
                                 "source string, txn_id long, consumer_id long")
    dim = spark.createDataFrame([(feeds.GUEST_CONSUMER_ID, "guest"), (3, "k3")], "consumer_id long, regis_key string")
    linked = star.link_regis_key(rows, dim)
    assert "BroadcastHashJoin" in _plan(linked)
    got = {r.txn_id: r.regis_key for r in linked.collect()}
    assert got[1] == "guest" and got[3] == "k3" and got[6] is None


def test_frequent_keys_finds_a_hot_key(spark):
    from starload.operators.skew import frequent_keys
    df = spark.range(20000).selectExpr("CASE WHEN id % 3 = 0 THEN 42 ELSE id END AS k")
    assert frequent_keys(df, "k", min_share=0.05, fraction=0.2) == [42]
