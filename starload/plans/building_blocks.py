"""Single loader operators run as jobs over the raw tables.

Each job exercises one operator of the loader on a whole input table:
stamping a load date, writing and reading the staging area, assigning
surrogate keys, evaluating SQL over named views, compacting output and
previewing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import transforms
from starload.plans import feeds, staging
from starload.plans.mart import Workspace
from starload.sinks.staging import write_staged
from starload.sources.files import read_staged
from starload.tables import RawTables


def stamp_load_date(spark: SparkSession, root: str, load_date: str | None = None) -> DataFrame:
    """Store transactions with the run's load date as ``ins_ts``."""
    return transforms.stamp_load_date(RawTables(spark, root).store_txn, load_date)


def write_staged_parquet(spark: SparkSession, root: str, load_date: str | None = None) -> DataFrame:
    """Stage store transactions under the load date and read the dataset back."""
    ws = Workspace.fresh(spark, "write-staged")
    write_staged(transforms.stamp_load_date(RawTables(spark, root).store_txn, load_date), ws.staging_root, "SB")
    return read_staged(spark, ws.staging_root, "SB")


def scan_staged_parquet(spark: SparkSession, root: str, load_date: str | None = None) -> DataFrame:
    """Stage the OL feed, then read the staged dataset by name for the load date."""
    ws = Workspace.fresh(spark, "scan-staged")
    d = transforms.resolve_load_date(load_date)
    staging.stage_feed(staging.FeedSpec("OL", lambda: staging.ol_feed_rows(RawTables(spark, root).online_lines)),
                       ws.staging_root, d)
    return read_staged(spark, ws.staging_root, "OL", load_date=d.isoformat()).select(*feeds.OL_FIELDS, "ins_ts")


def assign_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Registered consumers, deduplicated first, then keyed by a hash of the id."""
    reg = feeds.registered_consumers(RawTables(spark, root).consumer_feed)
    return transforms.with_surrogate_key(reg, "regis_key", ["consumer_id"], "REGIS_DIM")


MONTHLY_CATEGORY_RANK_SQL = """
SELECT category, sale_month, revenue, txn_count,
       CAST(rank() OVER (PARTITION BY sale_month ORDER BY revenue DESC) AS INT) AS month_rank
FROM (
  SELECT coalesce(upper(trim(m.category)), 'UNKNOWN') AS category,
         trunc(to_date(s.txn_ts), 'MM') AS sale_month,
         CAST(sum(s.amount) AS DECIMAL(28,2)) AS revenue, count(*) AS txn_count
  FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC) AS version FROM SB) v
    WHERE version = 1 AND status = 'COMPLETED' AND amount IS NOT NULL) s
  LEFT JOIN MERCHANT m ON s.merchant_id = m.merchant_id
  GROUP BY 1, 2) t
"""


def sql_transform(spark: SparkSession, root: str) -> DataFrame:
    """A user's SQL over two named views: a filter, a join, an aggregate and a window."""
    r = RawTables(spark, root)
    return transforms.sql_transform(spark, {"SB": r.store_txn, "MERCHANT": r.merchant}, MONTHLY_CATEGORY_RANK_SQL)


def compact_output(spark: SparkSession, root: str) -> DataFrame:
    """Store transactions in as few output partitions as their size needs; rows unchanged."""
    return transforms.compact(RawTables(spark, root).store_txn)


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` store transaction rows by (txn_id, updated_at)."""
    return transforms.preview(RawTables(spark, root).store_txn, n, ["txn_id", "updated_at"])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

STAMP_LOAD_DATE_SQL = "SELECT *, current_date AS ins_ts FROM store_txn"

WRITE_STAGED_PARQUET_SQL = STAMP_LOAD_DATE_SQL

SCAN_STAGED_PARQUET_SQL = feeds.with_sql(feeds.ONLINE_DATA_LINES_SQL) + r"""
SELECT txn_id, consumer_id, txn_date, amount, merchant_id, channel, current_date AS ins_ts FROM ol_data"""

ASSIGN_SURROGATE_KEY_SQL = feeds.with_sql(feeds.REGISTRATION_SQL) + rf"""
SELECT {feeds.sql_hashed_key("REGIS_DIM", "consumer_id")} AS regis_key, consumer_id FROM registered"""

SQL_TRANSFORM_SQL = r"""
SELECT category, sale_month, revenue, txn_count,
       CAST(rank() OVER (PARTITION BY sale_month ORDER BY revenue DESC) AS INT) AS month_rank
FROM (
  SELECT coalesce(upper(trim(m.category)), 'UNKNOWN') AS category,
         date_trunc('month', s.txn_ts)::DATE AS sale_month,
         sum(s.amount) AS revenue, count(*) AS txn_count
  FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC) AS version FROM store_txn) v
    WHERE version = 1 AND status = 'COMPLETED' AND amount IS NOT NULL) s
  LEFT JOIN merchant m ON s.merchant_id = m.merchant_id
  GROUP BY 1, 2) t"""

COMPACT_OUTPUT_SQL = "SELECT * FROM store_txn"

PREVIEW_ROWS_SQL = "SELECT * FROM store_txn ORDER BY txn_id, updated_at LIMIT 20"
