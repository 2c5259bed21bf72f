"""Readers and writers: inference, ragged files, JSON documents, JDBC ranges, staging modes."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from starload.operators.transforms import drop_columns, join_inner, stamp_load_date
from starload.sinks.staging import EmptyLoadError, write_staged
from starload.sources import files
from starload.sources.warehouse import JdbcWarehouse, ParquetWarehouse, SelfOverwriteError


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_inference_is_lossy_as_documented(spark, scratch):
    _write(f"{scratch}/csv/a.csv", "id,amt,day,at,ok,zip,big\n"
           "1,1.50,2024-01-02,2024-01-02 03:04:05,true,00501,3000000000\n"
           "2,,2024-01-03,2024-01-03 00:00:00,false,10001,1\n")
    df = files.read_csv(spark, f"{scratch}/csv")
    types = dict(df.dtypes)
    assert types == {"id": "int", "amt": "double", "day": "date", "at": "timestamp", "ok": "boolean",
                     "zip": "int", "big": "bigint"}
    rows = df.orderBy("id").collect()
    assert rows[0].zip == 501 and rows[1].amt is None


def test_ragged_pipe_file_reads_as_text(spark, scratch):
    # A ragged pipe file made up for the test.
    _write(f"{scratch}/landing/feed/f1.psv", 'id|name|zip\n1|"a|b"|00501\n2||\n4|short\n5|long|1|extra\n')
    df = files.read_landed_delimited(spark, f"{scratch}/landing", "feed")
    got = sorted(tuple(r) for r in df.select("id", "name", "zip", "file_name").collect())
    assert got == [("1", "a|b", "00501", "feed/f1.psv"), ("2", None, None, "feed/f1.psv"),
                   ("4", "short", None, "feed/f1.psv"), ("5", "long", "1", "feed/f1.psv")]


def test_join_drops_id_in_any_case_and_suffixes_clashes(spark):
    left = spark.createDataFrame([(1, 10, "x"), (2, 10, "y"), (3, None, "z"), (4, 99, "w")], "id int, k int, v string")
    right = spark.createDataFrame([(7, 10, "p"), (8, 10, "q"), (9, None, "r")], "ID int, k int, w string")
    out = join_inner(left, right, "k", "k")
    assert out.columns == ["k", "v", "k_r", "w"]
    assert out.count() == 4


def test_drop_columns_is_identity_without_id(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert drop_columns(df) is df
    assert drop_columns(df.withColumn("iD", F.lit(1))).columns == ["x", "y"]


def test_staging_static_keeps_last_date_dynamic_keeps_both(spark, scratch):
    base = spark.range(2).withColumnRenamed("id", "n")
    for mode, expected in ((False, 2), (True, 4)):
        root = f"{scratch}/{mode}"
        write_staged(stamp_load_date(base, "2024-01-01"), root, "X", keep_history=mode)
        write_staged(stamp_load_date(base, "2024-01-02"), root, "X", keep_history=mode)
        assert spark.read.parquet(f"{root}/X").count() == expected


def test_empty_load_is_refused_before_writing(spark, scratch):
    base = stamp_load_date(spark.range(3).withColumnRenamed("id", "n"), "2024-01-01")
    write_staged(base, scratch, "X")
    with pytest.raises(EmptyLoadError):
        write_staged(base.limit(0), scratch, "X")
    assert spark.read.parquet(f"{scratch}/X").count() == 3


def test_jdbc_warehouse_round_trip_and_query(spark):
    url = f"jdbc:derby:memory:w{uuid.uuid4().hex[:8]};create=true"
    wh = JdbcWarehouse(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, read_partitions=2)
    wh.overwrite(spark.range(10).withColumnRenamed("id", "k"), "W")
    wh.overwrite(spark.range(3).withColumnRenamed("id", "k"), "W")
    assert wh.table("W").count() == 3
    assert "password" not in repr(wh)
    assert wh.query('SELECT * FROM W WHERE "k" > 0', partition_column="k").count() == 2
    with pytest.raises(TypeError):
        wh.overwrite(spark.range(1).select(F.array(F.lit(1)).alias("a")), "A")


def test_parquet_warehouse_refuses_self_overwrite(spark, scratch):
    wh = ParquetWarehouse(spark, scratch)
    wh.overwrite(spark.range(5), "T")
    with pytest.raises(SelfOverwriteError):
        wh.overwrite(wh.table("T").filter("id > 1"), "T")
    assert wh.table("T").count() == 5


def test_read_staged_one_date_prunes_partitions(spark, scratch):
    base = spark.range(3).withColumnRenamed("id", "n")
    write_staged(stamp_load_date(base, "2024-01-01"), scratch, "X", keep_history=True)
    write_staged(stamp_load_date(base, "2024-01-02"), scratch, "X", keep_history=True)
    df = files.read_staged(spark, scratch, "X", load_date="2024-01-02")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ins_ts" in plan and df.count() == 3
    assert {r.ins_ts for r in df.collect()} == {dt.date(2024, 1, 2)}


def test_catalog_warehouse_replaces_tables(spark):
    from starload.sources.warehouse import CatalogWarehouse
    wh = CatalogWarehouse(spark)
    name = f"wh_{uuid.uuid4().hex[:8]}"
    wh.overwrite(spark.range(6), name)
    wh.overwrite(spark.range(2), name)
    assert wh.exists(name) and wh.table(name).count() == 2
    with pytest.raises(SelfOverwriteError):
        wh.overwrite(wh.table(name), name)


def test_remote_delimited_reads_a_uri(spark, scratch):
    # A small pipe file made up for the test, read through a file-system URI.
    _write(f"{scratch}/remote/feed/a.psv", "a|b\n1|x\n2|\n")
    df = files.read_remote_delimited(spark, f"file://{scratch}/remote", "feed")
    assert sorted(tuple(r) for r in df.collect()) == [("1", "x"), ("2", None)]
