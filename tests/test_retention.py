"""The purge of dormant consumers: its counts, its laws, and a purge that stops midway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, data_dir, duck
from starload.plans import mart, retention, star
from starload.tables import RawTables

DAY = dt.date(2024, 6, 1)
CUTOFF = dt.date(2024, 10, 1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_equal_reference_sql(spark, name):
    assert_same(retention.purge_dormant_consumers(spark, data_dir(name)), duck(data_dir(name)), retention.PURGE_DORMANT_CONSUMERS_SQL)


def built(spark, label):
    ws = mart.Workspace.fresh(spark, label)
    mart.stage_all(spark, RawTables(spark, data_dir("sf0.001")), ws, DAY)
    star.build_targets(spark, star.mart_targets(), ws.staging_root, ws.warehouse, load_date=DAY)
    return ws, retention.purged_datasets(ws.staging_root, ws.warehouse.root)


def contents(spark, datasets):
    return {d.name: sorted(map(repr, spark.read.parquet(d.path).collect())) for d in datasets}


def test_purge_keeps_revenue_and_brings_nobody_back(spark):
    ws, datasets = built(spark, "purge-laws")
    fact = ws.warehouse.table("RTL_TXN_FACT")
    amounts = F.sum("amount"), F.count(F.lit(1))
    before = fact.agg(*amounts).first()
    dormant = {r[0] for r in retention.dormant_consumers(ws.warehouse.table("REGIS_DIM"), fact, CUTOFF).collect()}
    assert dormant
    retention.Purge(spark, f"{ws.root}/control/first", datasets).run(CUTOFF)
    assert ws.warehouse.table("RTL_TXN_FACT").agg(*amounts).first() == before
    assert all(".zstd." in file for d in datasets for file in spark.read.parquet(d.path).inputFiles())
    purged = contents(spark, datasets)
    again = retention.Purge(spark, f"{ws.root}/control/second", datasets).run(CUTOFF)
    assert again.filter("deleted + anonymised > 0").isEmpty() and contents(spark, datasets) == purged
    star.build_targets(spark, star.mart_targets(), ws.staging_root, ws.warehouse, load_date=DAY)
    assert contents(spark, datasets) == purged
    assert not dormant & {r[0] for r in ws.warehouse.table("RTL_TXN_FACT").select("consumer_id").collect()}


@pytest.mark.parametrize("stop_at", [("_write_changed", "OL"), ("_replace", "1CP"), ("_replace", "RTL_TXN_FACT")])
def test_a_stopped_purge_is_finished_by_the_next_run(spark, monkeypatch, stop_at):
    step, name = stop_at
    ws, datasets = built(spark, "purge-stop")
    original = getattr(retention.Purge, step)

    def stop(self, dataset, *rest):
        if dataset.name == name:
            if step == "_replace":   # as if the stored dataset had been replaced in part only
                spark.read.parquet(self._side(dataset)).limit(1).write.mode("overwrite").partitionBy(
                    *[dataset.partition] if dataset.partition else []).parquet(dataset.path)
            raise RuntimeError("stopped")
        return original(self, dataset, *rest)

    control = f"{ws.root}/control/purge"
    with monkeypatch.context() as stopped:
        stopped.setattr(retention.Purge, step, stop)
        with pytest.raises(RuntimeError):
            retention.Purge(spark, control, datasets).run(CUTOFF)
    report = retention.Purge(spark, control, datasets).run(CUTOFF)
    whole, others = built(spark, "purge-whole")
    expected = retention.Purge(spark, f"{whole.root}/control/purge", others).run(CUTOFF)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, expected.collect()))
    assert contents(spark, datasets) == contents(spark, others)
