"""Target job: rebuild the star schema from staged feeds.

A target is a warehouse table defined over named inputs: staged datasets
(bound by feed name) and tables already stored in the warehouse (read back,
never taken from memory, so a fact always points at the keys that are
really stored).  Its definition is either SQL text over those view names,
or a DataFrame function.  The mart's own targets are:

* ``REGIS_DIM``: one row per registered consumer;
* ``CHILD_DIM``: one row per registered child;
* ``RTL_TXN_FACT``: one row per (source, txn_id) of store and online
  transactions, linked to ``REGIS_DIM`` by surrogate key;
* ``MERCHANT_DIM``: one row per store of the merchant master.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from starload.functions import text as T
from starload.functions.keys import surrogate_key
from starload.operators.skew import frequent_keys, left_join_once
from starload.operators.transforms import resolve_load_date, sql_transform
from starload.plans import feeds
from starload.session import path_exists
from starload.sources.files import read_staged

BuildFn = Callable[[Mapping[str, DataFrame], _dt.date], DataFrame]

BUILD_REPORT_SCHEMA = StructType([
    StructField("target", StringType(), False),
    StructField("ins_ts", DateType(), False),
    StructField("rows_written", LongType(), False),
])


@dataclass(frozen=True)
class TargetSpec:
    """A warehouse table, its inputs and its definition (``sql`` or ``build``)."""
    table: str
    staged: tuple[str, ...] = ()
    stored: tuple[str, ...] = ()
    sql: str | None = None
    build: BuildFn | None = field(default=None, compare=False)

    def __post_init__(self):
        if (self.sql is None) == (self.build is None):
            raise ValueError(f"{self.table}: give exactly one of sql or build")
        if self.table in self.stored:
            raise ValueError(f"{self.table} cannot be its own input")


class TargetOrderError(ValueError):
    pass


# --------------------------------------------------------------------------
# The mart's targets
# --------------------------------------------------------------------------

def build_regis_dim(inputs: Mapping[str, DataFrame], load_date: _dt.date,
                    key_mode: str = "hash") -> DataFrame:
    rows = feeds.registration_rows(inputs["1CP"])
    return rows.select(
        surrogate_key(key_mode, "REGIS_DIM", "consumer_id").alias("regis_key"),
        "consumer_id", "consumer_name", "segment", "zip", "registered_on",
        F.lit(load_date).cast("date").alias("ins_ts"),
    )


def build_child_dim(inputs: Mapping[str, DataFrame], load_date: _dt.date,
                    key_mode: str = "hash") -> DataFrame:
    rows = feeds.child_rows(inputs["1CP"])
    return rows.select(
        surrogate_key(key_mode, "CHILD_DIM", "child_id").alias("child_key"),
        "consumer_id", "child_id", "child_name", "child_birth_date",
        F.lit(load_date).cast("date").alias("ins_ts"),
    )


def fact_rows(sb: DataFrame | None, ol: DataFrame | None) -> DataFrame:
    """Unkeyed fact rows: the current version of each store transaction and
    the winning line of each online order, in one shape."""
    parts = []
    if sb is not None:
        cur = feeds.current_store_versions(sb)
        parts.append(cur.select(
            F.lit("SB").alias("source"), "txn_id", "consumer_id", "merchant_id",
            F.to_date("txn_ts").alias("txn_date"), "amount", "status",
        ))
    if ol is not None:
        orders = feeds.orders_from_data_lines(ol)
        parts.append(orders.select(
            F.lit("OL").alias("source"), "txn_id", "consumer_id", "merchant_id",
            "txn_date", "amount", F.lit(None).cast("string").alias("status"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def link_regis_key(rows: DataFrame, regis_dim: DataFrame, hot_keys=feeds.HOT_CONSUMER_IDS) -> DataFrame:
    """Attach the stored ``regis_key`` for each row's consumer (NULL if none).

    Rows without a consumer id skip the join, and the rows of hot consumers
    (the guest account and any ``hot_keys``) meet their few dimension rows
    through a broadcast, so neither piles up in one shuffle partition.
    """
    dim = regis_dim.select("consumer_id", "regis_key")
    return left_join_once(rows, dim, "consumer_id", tuple(hot_keys))


def build_txn_fact(inputs: Mapping[str, DataFrame], load_date: _dt.date,
                   key_mode: str = "hash") -> DataFrame:
    rows = fact_rows(inputs.get("SB"), inputs.get("OL"))
    # Consumers holding 1% or more of the store rows, found from a sample of
    # the staged feed's consumer column, join by broadcast as well.
    hot = set(feeds.HOT_CONSUMER_IDS)
    if "SB" in inputs:
        hot.update(frequent_keys(inputs["SB"], "consumer_id"))
    linked = link_regis_key(rows, inputs["REGIS_DIM"], sorted(hot))
    return linked.select(
        surrogate_key(key_mode, "RTL_TXN_FACT", "source", "txn_id").alias("txn_key"),
        "regis_key", "source", "txn_id", "consumer_id", "merchant_id", "txn_date",
        "amount", "status", F.lit(load_date).cast("date").alias("ins_ts"),
    )


def build_merchant_dim(inputs: Mapping[str, DataFrame], load_date: _dt.date,
                       key_mode: str = "hash") -> DataFrame:
    m = inputs["merchant"]
    return m.select(
        surrogate_key(key_mode, "MERCHANT_DIM", "merchant_id").alias("merchant_key"),
        "merchant_id", "merchant_name", T.upper_trim("category").alias("category"),
        "city", "state", "zip", "opened_on", "closed_on", "is_online",
        F.lit(load_date).cast("date").alias("ins_ts"),
    )


#: RTL_TXN_FACT as query text over the staged feeds SB and OL and the stored REGIS_DIM.
TXN_FACT_QUERY = r"""
WITH store AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC) AS version FROM SB
), typed AS (
  SELECT try_cast(trim(txn_id) AS BIGINT) AS txn_id,
         CASE WHEN trim(consumer_id) RLIKE '^[0-9]+\\z' THEN try_cast(trim(consumer_id) AS BIGINT) END AS consumer_id,
         CASE WHEN trim(merchant_id) RLIKE '^[0-9]+\\z' THEN try_cast(trim(merchant_id) AS BIGINT) END AS merchant_id,
         CASE WHEN trim(txn_date) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z' THEN try_cast(trim(txn_date) AS DATE) END AS txn_date,
         CASE WHEN trim(amount) RLIKE '^-?[0-9]+(\\.[0-9]{1,2})?\\z' THEN try_cast(trim(amount) AS DECIMAL(18,2)) END AS amount,
         regexp_extract(file_name, '_([0-9]{8})(?:_|\\.|$)', 1) AS file_day, file_name, line_no
  FROM OL WHERE trim(txn_id) RLIKE '^[0-9]+\\z'
), online AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY file_day DESC, file_name DESC, line_no DESC) AS version
  FROM typed WHERE txn_id IS NOT NULL
), facts AS (
  SELECT 'SB' AS source, txn_id, consumer_id, merchant_id, CAST(txn_ts AS DATE) AS txn_date, amount, status
  FROM store WHERE version = 1
  UNION ALL
  SELECT 'OL', txn_id, consumer_id, merchant_id, txn_date, amount, CAST(NULL AS STRING) FROM online WHERE version = 1
)
SELECT md5(concat_ws('|', 'RTL_TXN_FACT', f.source, f.txn_id)) AS txn_key, d.regis_key, f.*
FROM facts f LEFT JOIN REGIS_DIM d ON f.consumer_id = d.consumer_id"""


def database_targets() -> dict[str, TargetSpec]:
    """The mart's targets with the fact defined by query text, as a warehouse's own users write it."""
    fact = TargetSpec("RTL_TXN_FACT", staged=("SB", "OL"), stored=("REGIS_DIM",), sql=TXN_FACT_QUERY)
    return mart_targets() | {"RTL_TXN_FACT": fact}


def linked_facts(warehouse) -> DataFrame:
    """Every stored fact with its consumer's segment and zip through the surrogate key, and its number of children."""
    consumers = warehouse.table("REGIS_DIM").select("regis_key", "segment", "zip")
    children = warehouse.table("CHILD_DIM").groupBy("consumer_id").agg(F.count(F.lit(1)).alias("children"))
    facts = warehouse.table("RTL_TXN_FACT").select("source", "txn_id", "consumer_id", "merchant_id", "txn_date", "amount", "status", "regis_key")
    hot = feeds.HOT_CONSUMER_IDS
    guests = [r[0] for r in warehouse.table("REGIS_DIM").filter(F.col("consumer_id").isin(*hot)).select("regis_key").collect()]
    linked = left_join_once(left_join_once(facts, consumers, "regis_key", guests), children, "consumer_id", hot)
    return linked.drop("regis_key").withColumn("children", F.coalesce("children", F.lit(0)).cast("bigint"))


def mart_targets(key_mode: str = "hash") -> dict[str, TargetSpec]:
    def k(fn):
        return lambda inputs, d: fn(inputs, d, key_mode)
    return {
        "REGIS_DIM": TargetSpec("REGIS_DIM", staged=("1CP",), build=k(build_regis_dim)),
        "CHILD_DIM": TargetSpec("CHILD_DIM", staged=("1CP",), build=k(build_child_dim)),
        "RTL_TXN_FACT": TargetSpec("RTL_TXN_FACT", staged=("SB", "OL"), stored=("REGIS_DIM",),
                                   build=k(build_txn_fact)),
    }


DEFAULT_TARGET_ORDER = ("REGIS_DIM", "CHILD_DIM", "RTL_TXN_FACT")


# --------------------------------------------------------------------------
# Runner
# --------------------------------------------------------------------------

def validate_targets(specs: Mapping[str, TargetSpec], order: Sequence[str], warehouse) -> None:
    """Unknown names, repeats, and inputs built later in the list fail up front."""
    unknown = [t for t in order if t not in specs]
    if unknown:
        raise TargetOrderError(f"unknown target(s) {unknown}; known: {sorted(specs)}")
    if len(set(order)) != len(order):
        raise TargetOrderError(f"target listed twice in {list(order)}")
    position = {t: i for i, t in enumerate(order)}
    for i, t in enumerate(order):
        for dep in specs[t].stored:
            if dep in position and position[dep] > i:
                raise TargetOrderError(f"{t} reads {dep}, which is listed after it")
            if dep not in position and not warehouse.exists(dep):
                raise TargetOrderError(f"{t} reads {dep}, which is neither stored nor listed")


def target_frame(spark: SparkSession, spec: TargetSpec, staging_root: str, warehouse,
                 load_date: _dt.date) -> DataFrame:
    inputs: dict[str, DataFrame] = {name: read_staged(spark, staging_root, name) for name in spec.staged}
    for name in spec.stored:
        inputs[name] = warehouse.table(name)
    if spec.sql is not None:
        return sql_transform(spark, inputs, spec.sql)
    return spec.build(inputs, load_date)


def write_target(df: DataFrame, warehouse, table: str, compact: int | None = None) -> int:
    obs = Observation(f"built_{table}")
    warehouse.overwrite(df.observe(obs, F.count(F.lit(1)).alias("rows")), table, compact=compact)
    return int(obs.get["rows"])


def build_targets(spark: SparkSession, specs: Mapping[str, TargetSpec], staging_root: str, warehouse,
                  order: Sequence[str] = DEFAULT_TARGET_ORDER, load_date: str | _dt.date | None = None,
                  compact: int | None = None, ledger=None) -> DataFrame:
    """Rebuild each listed target in order; report rows written per target.

    Every name and dependency is checked before the first write.  Each
    table is replaced whole, and a stored input is read back from the
    warehouse after it has been written.  A ``ledger`` (see
    :class:`BuildLedger`) records each target as it completes.
    """
    validate_targets(specs, order, warehouse)
    d = resolve_load_date(load_date)
    report = []
    for t in order:
        n = write_target(target_frame(spark, specs[t], staging_root, warehouse, d), warehouse, t, compact)
        if ledger is not None:
            ledger.record(t, d)
        report.append((t, d, n))
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)


class BuildLedger:
    """Completed (target, load date) pairs kept as a small Parquet table.

    It is job-control metadata (a handful of rows per run), appended after
    each target's write has committed.
    """

    SCHEMA = StructType([
        StructField("target", StringType(), False),
        StructField("ins_ts", DateType(), False),
    ])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, target: str, load_date: _dt.date) -> None:
        self.spark.createDataFrame([(target, load_date)], self.SCHEMA).write.mode("append").parquet(self.path)

    def completed(self, load_date: _dt.date) -> set[str]:
        if not path_exists(self.spark, self.path):
            return set()
        df = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        return {r[0] for r in df.filter(F.col("ins_ts") == F.lit(load_date)).select("target").distinct().collect()}


def resume_targets(spark: SparkSession, specs: Mapping[str, TargetSpec], staging_root: str, warehouse,
                   ledger: BuildLedger, order: Sequence[str] = DEFAULT_TARGET_ORDER,
                   load_date: str | _dt.date | None = None) -> DataFrame:
    """Finish a build that stopped partway.

    Targets the ledger shows as completed for the load date are skipped,
    unless one of their stored inputs is rebuilt in this run (a fact is
    rebuilt whenever its dimension is, so its keys stay valid).  Returns
    (target, rows_in_table, resumed).
    """
    validate_targets(specs, order, warehouse)
    d = resolve_load_date(load_date)
    done = ledger.completed(d)
    rebuilt: set[str] = set()
    for t in order:
        if t in done and not (set(specs[t].stored) & rebuilt):
            continue
        write_target(target_frame(spark, specs[t], staging_root, warehouse, d), warehouse, t)
        ledger.record(t, d)
        rebuilt.add(t)
    counts = None
    for t in order:
        one = warehouse.table(t).agg(F.count(F.lit(1)).alias("rows_in_table")).select(
            F.lit(t).alias("target"), "rows_in_table", F.lit(t in rebuilt).alias("resumed"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


# --------------------------------------------------------------------------
# Reports over the stored star
# --------------------------------------------------------------------------

def revenue_by_segment_year(fact: DataFrame, regis_dim: DataFrame) -> DataFrame:
    """Revenue by consumer segment and year through the stored surrogate keys.

    Fact rows without a key are left out; the segment is as stored; NULL
    segments and years are groups of their own.  Money is summed exactly as
    decimals and reported in whole cents.
    """
    # One row per consumer and year joins, however often the guest account bought.
    f = fact.filter(F.col("regis_key").isNotNull()).groupBy(
        "regis_key", "consumer_id", F.year("txn_date").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("amount"))
    d = regis_dim.select("regis_key", "segment")
    j = f.join(d, "regis_key", "inner")
    return (j.groupBy("segment", "order_year")
            .agg(F.sum("txn_count").alias("txn_count"),
                 F.countDistinct("consumer_id").alias("consumers"),
                 (F.sum("amount") * 100).cast("bigint").alias("revenue_cents")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used as an independent check
# --------------------------------------------------------------------------

TXN_FACT_ROWS_SQL = r"""
fact_rows AS (
  SELECT 'SB' AS source, txn_id, consumer_id, merchant_id, CAST(txn_ts AS DATE) AS txn_date, amount, status
  FROM store_current
  UNION ALL
  SELECT 'OL', txn_id, consumer_id, merchant_id, txn_date, amount, NULL FROM ol_orders_all
)"""

_STAR_CTES = feeds.with_sql(feeds.STORE_SALES_SQL, feeds.ONLINE_ORDERS_SQL, feeds.REGISTRATION_SQL,
                            TXN_FACT_ROWS_SQL)

REVENUE_BY_SEGMENT_YEAR_SQL = _STAR_CTES + r"""
SELECT r.segment, CAST(year(f.txn_date) AS INT) AS order_year, count(*) AS txn_count,
       count(DISTINCT f.consumer_id) AS consumers, CAST(sum(f.amount) * 100 AS BIGINT) AS revenue_cents
FROM fact_rows f JOIN regis_rows r ON f.consumer_id = r.consumer_id
GROUP BY 1, 2"""

REGISTRATION_DIM_ROWS_SQL = feeds.with_sql(feeds.REGISTRATION_SQL) + r"""
SELECT consumer_id, consumer_name, segment, zip, registered_on FROM regis_rows"""

CHILD_DIM_ROWS_SQL = feeds.with_sql(feeds.REGISTRATION_SQL) + r"""
SELECT consumer_id, child_id, child_name, child_birth_date FROM child_rows"""

TXN_FACT_SQL = _STAR_CTES + r"""
SELECT f.source, f.txn_id, f.consumer_id, f.merchant_id, f.txn_date, f.amount, f.status,
       r.consumer_id IS NOT NULL AS has_regis_key
FROM fact_rows f LEFT JOIN regis_rows r ON f.consumer_id = r.consumer_id"""

STAR_ROW_COUNTS_SQL = _STAR_CTES + r"""
SELECT 'REGIS_DIM' AS target, (SELECT count(*) FROM regis_rows) AS rows_written
UNION ALL SELECT 'CHILD_DIM', (SELECT count(*) FROM child_rows)
UNION ALL SELECT 'RTL_TXN_FACT', (SELECT count(*) FROM fact_rows)"""

CHANNEL_DAILY_REVENUE_SQL = _STAR_CTES + r"""
SELECT source, txn_date, count(*) AS orders, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM fact_rows
WHERE txn_date IS NOT NULL AND amount IS NOT NULL AND (source <> 'SB' OR status = 'COMPLETED')
GROUP BY 1, 2"""

MERCHANT_DIM_ROWS_SQL = r"""
SELECT merchant_id, merchant_name, upper(trim(category)) AS category, city, state, zip, opened_on,
       closed_on, is_online
FROM merchant"""

_REGIS_KEY = feeds.sql_hashed_key("REGIS_DIM", "consumer_id")

BUILD_REGISTRATION_DIM_SQL = feeds.with_sql(feeds.REGISTRATION_SQL) + rf"""
SELECT {_REGIS_KEY} AS regis_key, consumer_id, consumer_name, segment, zip, registered_on, current_date AS ins_ts
FROM regis_rows"""

BUILD_CHILD_DIM_SQL = feeds.with_sql(feeds.REGISTRATION_SQL) + rf"""
SELECT {feeds.sql_hashed_key("CHILD_DIM", "child_id")} AS child_key, consumer_id, child_id, child_name,
       child_birth_date, current_date AS ins_ts
FROM child_rows"""

BUILD_TRANSACTION_FACT_SQL = _STAR_CTES + rf"""
SELECT {feeds.sql_hashed_key("RTL_TXN_FACT", "f.source", "f.txn_id")} AS txn_key,
       CASE WHEN r.consumer_id IS NOT NULL THEN {feeds.sql_hashed_key("REGIS_DIM", "r.consumer_id")} END AS regis_key,
       f.source, f.txn_id, f.consumer_id, f.merchant_id, f.txn_date, f.amount, f.status, current_date AS ins_ts
FROM fact_rows f LEFT JOIN regis_rows r ON f.consumer_id = r.consumer_id"""

LINKED_FACTS_SQL = _STAR_CTES + r"""
SELECT f.source, f.txn_id, f.consumer_id, f.merchant_id, f.txn_date, f.amount, f.status, r.segment, r.zip,
       coalesce(c.children, 0) AS children
FROM fact_rows f LEFT JOIN regis_rows r ON f.consumer_id = r.consumer_id
LEFT JOIN (SELECT consumer_id, count(*) AS children FROM child_rows GROUP BY 1) c ON f.consumer_id = c.consumer_id"""

BUILD_STAR_SCHEMA_SQL = _STAR_CTES + r"""
SELECT 'REGIS_DIM' AS target, current_date AS ins_ts, (SELECT count(*) FROM regis_rows) AS rows_written
UNION ALL SELECT 'CHILD_DIM', current_date, (SELECT count(*) FROM child_rows)
UNION ALL SELECT 'RTL_TXN_FACT', current_date, (SELECT count(*) FROM fact_rows)"""

BUILD_MERCHANT_DIM_SQL = rf"""
SELECT {feeds.sql_hashed_key("MERCHANT_DIM", "merchant_id")} AS merchant_key, merchant_id, merchant_name,
       upper(trim(category)) AS category, city, state, zip, opened_on, closed_on, is_online,
       current_date AS ins_ts
FROM merchant"""

STAGE_SOURCES_SQL = feeds.with_sql(feeds.ONLINE_DATA_LINES_SQL) + r"""
SELECT 'OL' AS feed, current_date AS ins_ts, (SELECT count(*) FROM ol_data) AS rows_staged
UNION ALL SELECT 'SB', current_date, (SELECT count(*) FROM store_txn)
UNION ALL SELECT '1CP', current_date, (SELECT count(*) FROM consumer_feed)"""

INGEST_REMOTE_FEED_SQL = feeds.with_sql(feeds.ONLINE_DATA_LINES_SQL) + r"""
SELECT txn_id, consumer_id, txn_date, amount, merchant_id, channel, current_date AS ins_ts FROM ol_data"""
