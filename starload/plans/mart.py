"""End-to-end mart jobs over a folder of raw input tables.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(``store_txn``, ``online_lines``, ``consumer_feed``, ``merchant``, ...), runs
the job in a fresh workspace below the cluster's shared checkpoint folder,
and returns the job's result as a DataFrame read back from what it stored.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import text as T
from starload.operators.transforms import join_inner as join_on_keys
from starload.operators.transforms import resolve_load_date
from starload.plans import feeds, staging, star
from starload.plans.feeds import OL_FIELDS
from starload.session import new_run_dir
from starload.sources.files import read_staged
from starload.sources.warehouse import JdbcRelease, JdbcWarehouse, ParquetWarehouse
from starload.tables import RawTables


@dataclass
class Workspace:
    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        return cls(spark, new_run_dir(spark, label))

    @property
    def staging_root(self) -> str:
        return f"{self.root}/staging"

    @property
    def warehouse(self) -> ParquetWarehouse:
        return ParquetWarehouse(self.spark, f"{self.root}/warehouse")

    @property
    def ledger(self) -> star.BuildLedger:
        return star.BuildLedger(self.spark, f"{self.root}/control/build_ledger")


def raw_feeds(raw: RawTables) -> dict[str, staging.FeedSpec]:
    return staging.mart_feeds(lambda: raw.store_txn, lambda: raw.online_lines, lambda: raw.consumer_feed)


def stage_all(spark: SparkSession, raw: RawTables, ws: Workspace,
              load_date: _dt.date, order=staging.DEFAULT_FEED_ORDER) -> DataFrame:
    return staging.stage_sources(spark, raw_feeds(raw), ws.staging_root, order, load_date)


# --------------------------------------------------------------------------
# Staging
# --------------------------------------------------------------------------

def stage_sources(spark: SparkSession, data_root: str, load_date: str | None = None,
                  order=staging.DEFAULT_FEED_ORDER) -> DataFrame:
    """Stage OL, SB and 1CP; one report row per feed with rows staged."""
    ws = Workspace.fresh(spark, "stage")
    return stage_all(spark, RawTables(spark, data_root), ws, resolve_load_date(load_date), order)


def ingest_remote_feed(spark: SparkSession, data_root: str, load_date: str | None = None) -> DataFrame:
    """Stage the landed online order lines as text columns under the load date."""
    ws = Workspace.fresh(spark, "ingest-ol")
    raw = RawTables(spark, data_root)
    return staging.ingest_remote_feed(spark, raw.online_lines, ws.staging_root, load_date)


def stage_with_history(spark: SparkSession, data_root: str,
                       runs: list[list[str]] | None = None) -> DataFrame:
    """Stage OL by file date in several runs; return the staged dataset.

    ``runs`` lists the file dates (YYYY-MM-DD) of each run; by default every
    file date is staged once, then the earliest half is staged again.
    """
    ws = Workspace.fresh(spark, "history")
    lines = RawTables(spark, data_root).online_lines
    if runs is None:
        day = T.file_date("file_name")
        dates = [r[0] for r in lines.select(day.alias("day")).filter("day is not null").distinct().orderBy("day").collect()]
        runs = [dates, dates[:(len(dates) + 1) // 2]]
    for dates in runs:
        staging.stage_ol_by_file_date(lines, ws.staging_root, dates)
    return read_staged(spark, ws.staging_root, "OL").select(*OL_FIELDS, "ins_ts")


def find_staged_transactions(spark: SparkSession, data_root: str, txn_ids: list[int] | None = None) -> DataFrame:
    """Stage store transactions with history, then trace some of them through every load date.

    By default these are the 100 transactions with the greatest amounts.
    """
    ws = Workspace.fresh(spark, "trace")
    store = RawTables(spark, data_root).store_txn
    staging.stage_store_history(store, ws.staging_root)
    if txn_ids is None:
        greatest = store.filter("amount is not null").groupBy("txn_id").agg(F.max("amount").alias("amount"))
        txn_ids = [r["txn_id"] for r in greatest.orderBy(F.col("amount").desc(), "txn_id").limit(100).collect()]
    return staging.find_staged(read_staged(spark, ws.staging_root, "SB"), "txn_id", txn_ids)


def stage_new_files(spark: SparkSession, data_root: str,
                    checkpoint: str = "1970-01-01 00:00:00") -> DataFrame:
    """Stage OL files announced after the checkpoint; one row per due file."""
    ws = Workspace.fresh(spark, "new-files")
    raw = RawTables(spark, data_root)
    ckpt = _dt.datetime.fromisoformat(checkpoint)
    return staging.stage_new_files(spark, raw.online_lines, raw.feed_manifest, ws.staging_root, ckpt,
                                   f"{ws.root}/control/ol_checkpoint")


# --------------------------------------------------------------------------
# Star schema
# --------------------------------------------------------------------------

def _built(spark: SparkSession, data_root: str, label: str, targets, load_date, feed_names=("OL", "SB", "1CP")):
    ws = Workspace.fresh(spark, label)
    raw = RawTables(spark, data_root)
    d = resolve_load_date(load_date)
    stage_all(spark, raw, ws, d, feed_names)
    report = star.build_targets(spark, star.mart_targets(), ws.staging_root, ws.warehouse, targets, d,
                                ledger=ws.ledger)
    return ws, report


def build_registration_dim(spark: SparkSession, data_root: str, load_date: str | None = None) -> DataFrame:
    """Stage 1CP, rebuild REGIS_DIM, return the stored table."""
    ws, _ = _built(spark, data_root, "regis", ["REGIS_DIM"], load_date, ("1CP",))
    return ws.warehouse.table("REGIS_DIM")


def build_child_dim(spark: SparkSession, data_root: str, load_date: str | None = None) -> DataFrame:
    """Stage 1CP, rebuild CHILD_DIM, return the stored table."""
    ws, _ = _built(spark, data_root, "child", ["CHILD_DIM"], load_date, ("1CP",))
    return ws.warehouse.table("CHILD_DIM")


def build_transaction_fact(spark: SparkSession, data_root: str, load_date: str | None = None) -> DataFrame:
    """Stage all feeds, store REGIS_DIM, rebuild RTL_TXN_FACT, return it."""
    ws, _ = _built(spark, data_root, "fact", ["REGIS_DIM", "RTL_TXN_FACT"], load_date)
    return ws.warehouse.table("RTL_TXN_FACT")


def build_star_schema(spark: SparkSession, data_root: str, load_date: str | None = None,
                      targets=star.DEFAULT_TARGET_ORDER) -> DataFrame:
    """Stage all feeds and rebuild every target; one report row per target."""
    _, report = _built(spark, data_root, "star", list(targets), load_date)
    return report


def star_schema_revenue_report(spark: SparkSession, data_root: str, load_date: str | None = None) -> DataFrame:
    """Stage, build the star, then revenue by segment and year via stored keys."""
    ws, _ = _built(spark, data_root, "report", list(star.DEFAULT_TARGET_ORDER), load_date)
    wh = ws.warehouse
    return star.revenue_by_segment_year(wh.table("RTL_TXN_FACT"), wh.table("REGIS_DIM"))


def build_star_in_database(spark: SparkSession, data_root: str, warehouse: JdbcWarehouse,
                           load_date: str | None = None) -> DataFrame:
    """Stage all feeds, release the star to a relational database, and read the linked facts back from it."""
    ws = Workspace.fresh(spark, "database-star")
    d = resolve_load_date(load_date)
    stage_all(spark, RawTables(spark, data_root), ws, d)
    release = JdbcRelease(warehouse)
    star.build_targets(spark, star.database_targets(), ws.staging_root, release, load_date=d)
    release.publish()
    return star.linked_facts(warehouse)


def build_merchant_dim(spark: SparkSession, data_root: str, load_date: str | None = None) -> DataFrame:
    """Rebuild MERCHANT_DIM from the merchant master; return the stored table."""
    ws = Workspace.fresh(spark, "merchant")
    raw = RawTables(spark, data_root)
    spec = star.TargetSpec("MERCHANT_DIM", build=lambda inputs, d: star.build_merchant_dim(inputs, d))
    d = resolve_load_date(load_date)
    star.write_target(spec.build({"merchant": raw.merchant}, d), ws.warehouse, "MERCHANT_DIM")
    return ws.warehouse.table("MERCHANT_DIM")


def resume_after_stop(spark: SparkSession, ws: Workspace, load_date: _dt.date,
                      targets=star.DEFAULT_TARGET_ORDER) -> DataFrame:
    """Finish the star build of ``ws`` for ``load_date`` from its ledger."""
    return star.resume_targets(spark, star.mart_targets(), ws.staging_root, ws.warehouse, ws.ledger,
                               list(targets), load_date)


def resume_star_build(spark: SparkSession, data_root: str, load_date: str | None = None,
                      completed_before_stop=("REGIS_DIM",)) -> DataFrame:
    """Run the star build, stopping after ``completed_before_stop``; then rerun
    it for the same load date, rebuilding only what had not completed."""
    ws = Workspace.fresh(spark, "resume")
    raw = RawTables(spark, data_root)
    d = resolve_load_date(load_date)
    stage_all(spark, raw, ws, d)
    star.build_targets(spark, star.mart_targets(), ws.staging_root, ws.warehouse, list(completed_before_stop), d,
                       ledger=ws.ledger)
    return resume_after_stop(spark, ws, d)


def join_inner(spark: SparkSession, data_root: str) -> DataFrame:
    """Store transactions with their merchants: an inner equi-join on merchant_id."""
    raw = RawTables(spark, data_root)
    return join_on_keys(raw.store_txn, raw.merchant, "merchant_id", "merchant_id")


def channel_daily_revenue_from_fact(fact: DataFrame) -> DataFrame:
    """Daily orders and revenue per source (store SB, online OL) of the fact."""
    kept = fact.filter(
        F.col("txn_date").isNotNull() & F.col("amount").isNotNull()
        & ((F.col("source") != "SB") | (F.col("status") == "COMPLETED"))
    )
    return kept.groupBy("source", "txn_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("revenue"))


def channel_daily_revenue(spark: SparkSession, data_root: str, load_date: str | None = None) -> DataFrame:
    """Build the fact, then daily revenue and orders per channel from it."""
    ws, _ = _built(spark, data_root, "channel", ["REGIS_DIM", "RTL_TXN_FACT"], load_date)
    return channel_daily_revenue_from_fact(ws.warehouse.table("RTL_TXN_FACT"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

RESUME_STAR_BUILD_SQL = star._STAR_CTES + r"""
SELECT 'REGIS_DIM' AS target, (SELECT count(*) FROM regis_rows) AS rows_in_table, false AS resumed
UNION ALL SELECT 'CHILD_DIM', (SELECT count(*) FROM child_rows), true
UNION ALL SELECT 'RTL_TXN_FACT', (SELECT count(*) FROM fact_rows), true"""

JOIN_INNER_SQL = r"""
SELECT s.txn_id, s.consumer_id, s.merchant_id, s.txn_ts, s.amount, s.item_count, s.payment_type, s.status,
       s.updated_at, m.merchant_id AS merchant_id_r, m.merchant_name, m.category, m.city, m.state, m.zip,
       m.opened_on, m.closed_on, m.is_online
FROM store_txn s JOIN merchant m ON s.merchant_id = m.merchant_id"""

STAGE_WITH_HISTORY_SQL = feeds.with_sql(feeds.ONLINE_DATA_LINES_SQL) + r"""
SELECT txn_id, consumer_id, txn_date, amount, merchant_id, channel, file_date AS ins_ts FROM ol_data"""

STAGE_NEW_FILES_SQL = feeds.with_sql(feeds.ONLINE_DATA_LINES_SQL) + r"""
SELECT a.file_name, a.first_landed, coalesce(c.n, 0) AS data_rows
FROM (SELECT file_name, min(landed_at) AS first_landed FROM feed_manifest
      WHERE upper(trim(feed)) = 'OL' GROUP BY 1) a
JOIN (SELECT DISTINCT file_name FROM online_lines) l USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n FROM ol_data GROUP BY 1) c USING (file_name)
WHERE a.first_landed > TIMESTAMP '1970-01-01 00:00:00'"""
