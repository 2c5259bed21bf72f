"""Staging job: land the source feeds as date-partitioned Parquet.

A feed is a name plus a way to read its rows.  The mart knows three:

* ``OL``: online order files, pipe-delimited text landed by the shop
  platform, one row per data line with its six fields as text;
* ``SB``: the store transaction table of the point-of-sale database;
* ``1CP``: consumer registration files, pipe-delimited with a header.

Each staged row carries ``ins_ts``, the run's load date.  Landed-file
feeds also keep ``file_name`` (and ``line_no`` for OL) as lineage, which the
target builds use to order versions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from starload.functions import text as T
from starload.operators.transforms import resolve_load_date, stamp_load_date
from starload.plans.feeds import CP_FIELDS, OL_FIELDS, STORE_COLUMNS, ONLINE_ORDERS_SQL, online_data_lines, online_orders, with_sql
from starload.session import path_exists
from starload.sinks.staging import write_staged
from starload.sources.announced import read_announced_lines
from starload.sources.files import VERBATIM, read_staged

DEFAULT_FEED_ORDER = ("OL", "SB", "1CP")

STAGE_REPORT_SCHEMA = StructType([
    StructField("feed", StringType(), False),
    StructField("ins_ts", DateType(), False),
    StructField("rows_staged", LongType(), False),
])


@dataclass(frozen=True)
class FeedSpec:
    """A named feed and the function that reads its rows (lazily)."""
    name: str
    read: Callable[[], DataFrame]


class UnknownFeedError(ValueError):
    pass


def ol_feed_rows(lines: DataFrame) -> DataFrame:
    """The OL feed from landed lines: six text fields plus file lineage."""
    return online_data_lines(lines).select(*OL_FIELDS, "file_name", "line_no")


def cp_feed_rows(consumer_feed: DataFrame) -> DataFrame:
    """The 1CP feed: the eight registration fields as text plus file lineage."""
    cols = [F.col(c).cast("string").alias(c) for c in CP_FIELDS]
    extra = ["file_name"] if "file_name" in consumer_feed.columns else []
    return consumer_feed.select(*cols, *extra)


def mart_feeds(store_txn: Callable[[], DataFrame], online_lines: Callable[[], DataFrame],
               consumer_feed: Callable[[], DataFrame]) -> dict[str, FeedSpec]:
    """The mart's three feeds from readers of their raw inputs."""
    return {
        "OL": FeedSpec("OL", lambda: ol_feed_rows(online_lines())),
        "SB": FeedSpec("SB", store_txn),
        "1CP": FeedSpec("1CP", lambda: cp_feed_rows(consumer_feed())),
    }


def validate_feed_names(feeds: Mapping[str, FeedSpec], order: Sequence[str]) -> None:
    unknown = [n for n in order if n not in feeds]
    if unknown:
        raise UnknownFeedError(f"unknown feed(s) {unknown}; known: {sorted(feeds)}")
    if len(set(order)) != len(order):
        raise ValueError(f"feed listed twice in {list(order)}")


def stage_feed(feed: FeedSpec, staging_root: str, load_date: _dt.date,
               keep_history: bool = False) -> int:
    return write_staged(stamp_load_date(feed.read(), load_date), staging_root, feed.name, keep_history)


def stage_sources(spark: SparkSession, feeds: Mapping[str, FeedSpec], staging_root: str,
                  order: Sequence[str] = DEFAULT_FEED_ORDER,
                  load_date: str | _dt.date | None = None) -> DataFrame:
    """Stage each listed feed in order under ``<staging_root>/<feed>``.

    Names are validated before anything is read; the load date is fixed
    once for the whole run; each feed's dataset is replaced whole; an empty
    feed stops the run before it is written; errors propagate.  Returns one
    row per feed: name, load date and rows written (counted during the
    write).
    """
    validate_feed_names(feeds, order)
    d = resolve_load_date(load_date)
    report = [(name, d, stage_feed(feeds[name], staging_root, d)) for name in order]
    return spark.createDataFrame(report, STAGE_REPORT_SCHEMA)


# --------------------------------------------------------------------------
# Single-feed ingests
# --------------------------------------------------------------------------

def ingest_remote_feed(spark: SparkSession, lines: DataFrame, staging_root: str,
                       load_date: str | _dt.date | None = None) -> DataFrame:
    """Stage the landed online order lines as OL and return the staged rows."""
    d = resolve_load_date(load_date)
    stage_feed(FeedSpec("OL", lambda: ol_feed_rows(lines)), staging_root, d)
    return read_staged(spark, staging_root, "OL").select(*OL_FIELDS, "ins_ts")


def ingest_delimited_file(spark: SparkSession, cp_rows: DataFrame, staging_root: str,
                          load_date: str | _dt.date | None = None) -> DataFrame:
    """Stage registration rows read from pipe files as 1CP; return the staged rows."""
    d = resolve_load_date(load_date)
    stage_feed(FeedSpec("1CP", lambda: cp_feed_rows(cp_rows)), staging_root, d)
    return read_staged(spark, staging_root, "1CP").select(*CP_FIELDS, "ins_ts")


def ingest_jdbc_table(spark: SparkSession, snapshot: DataFrame, staging_root: str,
                      load_date: str | _dt.date | None = None) -> DataFrame:
    """Stage a database snapshot (read in key ranges by the caller) as SB."""
    d = resolve_load_date(load_date)
    stage_feed(FeedSpec("SB", lambda: snapshot), staging_root, d)
    return read_staged(spark, staging_root, "SB")


def load_landed_order_files(spark: SparkSession, lines: DataFrame, staging_root: str,
                            load_date: str | _dt.date | None = None) -> DataFrame:
    """Stage the data lines of all landed order files and return the online facts built from them.

    ``lines`` holds (file_name, line_no, line), as ``read_landed_lines`` gives
    them.  The whole ``OL_LINES`` dataset is replaced; input without a data line
    is refused before anything is written.  Each fact names the file and line
    it came from.
    """
    data = online_data_lines(lines).select("file_name", "line_no", "line")
    write_staged(stamp_load_date(data, load_date), staging_root, "OL_LINES")
    return online_orders(read_staged(spark, staging_root, "OL_LINES")).select(
        "txn_id", "consumer_id", "merchant_id", "txn_date", "amount", "file_name", "line_no")


def load_announced_order_files(spark: SparkSession, manifest: DataFrame, landing_uri: str, staging_root: str,
                               load_date: str | _dt.date | None = None) -> DataFrame:
    """Stage the lines of the order files that ``manifest`` announces and return their data lines as text fields.

    The files are read once, from ``landing_uri`` itself.  Missing and empty
    files don't stop the run; ``OL_UNUSABLE`` beside the staged lines names them.
    A manifest that announces no order file at all is refused.
    """
    announced = manifest.filter(F.upper("feed") == "OL").select("file_name")
    write_staged(stamp_load_date(read_announced_lines(announced, landing_uri), load_date), staging_root, "OL_ANNOUNCED")
    lines = read_staged(spark, staging_root, "OL_ANNOUNCED")
    unusable_files(lines).write.mode("overwrite").parquet(f"{staging_root}/OL_UNUSABLE")
    return online_data_lines(lines).select("file_name", "line_no", *OL_FIELDS)


def unusable_files(lines: DataFrame) -> DataFrame:
    """(file_name, problem) for files in ``lines``, as ``read_announced_lines`` gives them, that are ``missing`` or have ``no data line``."""
    has_data = (F.col("line_no") > 1) & (T.drop_one_trailing_cr("line") != "")
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("lines"), F.count_if(has_data).alias("data_lines"))
    return files.filter("data_lines = 0").select(
        "file_name", F.when(F.col("lines").isNull(), "missing").otherwise("no data line").alias("problem"))


# --------------------------------------------------------------------------
# Registration files whose layout changes
# --------------------------------------------------------------------------

def stage_changed_layouts(spark: SparkSession, lines: DataFrame, staging_root: str) -> DataFrame:
    """Stage registration files by the column names in their own headers; return the whole staged dataset.

    ``lines`` holds (file_name, line_no, line) of pipe files, as
    ``read_landed_lines`` gives them.  Columns may stand anywhere, in any
    letter case, and may be absent, which leaves them null.  Every file is a
    partition of its own below its file date, so runs may bring the files in any
    order and repeat them.  :func:`changed_layouts` tells how files differ.
    """
    clean = lines.select("file_name", "line_no", T.drop_one_trailing_cr("line").alias("line"))
    headers = clean.filter("line_no = 1").select("file_name", F.transform(
        T.split_pipe_fields("line"), lambda name: F.lower(T.field_value(name))).alias("header"))
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    fields = F.from_csv("line", ", ".join(f"_{i} string" for i in range(width)), {"sep": "|", **VERBATIM})
    data = clean.filter((F.col("line_no") > 1) & (F.trim("line") != "")).withColumn("row", fields)
    # One array per line, made before the join, so that a line is parsed once.
    values = data.select("file_name", F.explode(F.array(F.array(*(F.col(f"row._{i}") for i in range(width))))).alias("values"))
    day = T.file_date("file_name").alias("ins_ts")
    rows = values.join(headers, "file_name").select(
        *(F.get("values", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in CP_FIELDS), "file_name", day)
    write_staged(rows, staging_root, "1CP_BY_FILE", keep_history=True, by_file=True)
    known = F.array(*map(F.lit, CP_FIELDS))
    layouts = headers.select("file_name", F.array_except(known, "header").alias("missing"),
                             F.array_except("header", known).alias("unknown"), day)
    write_staged(layouts, staging_root, "1CP_LAYOUTS", keep_history=True, by_file=True)
    return read_staged(spark, staging_root, "1CP_BY_FILE").select(*CP_FIELDS, "ins_ts")


def changed_layouts(spark: SparkSession, staging_root: str) -> DataFrame:
    """(file_name, missing, unknown) for staged registration files that lack columns or bring others."""
    layouts = read_staged(spark, staging_root, "1CP_LAYOUTS")
    return layouts.filter("size(missing) + size(unknown) > 0").select("file_name", "missing", "unknown")


# --------------------------------------------------------------------------
# History-keeping staging of OL by file date
# --------------------------------------------------------------------------

def stage_ol_by_file_date(lines: DataFrame, staging_root: str,
                          file_dates: Sequence[str | _dt.date] | None = None) -> int:
    """Stage OL lines under their own file date, replacing only those dates.

    ``file_dates`` limits the run to some dates (``None`` stages every file
    present).  Other ``ins_ts`` partitions already staged are left alone, so
    runs may come in any order and may repeat.
    """
    rows = online_data_lines(lines)
    if file_dates is not None:
        wanted = [resolve_load_date(x) for x in file_dates]
        rows = rows.filter(F.col("file_date").isin(wanted))
    staged = rows.select(*OL_FIELDS, "file_name", "line_no", F.col("file_date").alias("ins_ts"))
    return write_staged(staged, staging_root, "OL", keep_history=True)


def stage_store_history(store_txn: DataFrame, staging_root: str) -> int:
    """Stage store transaction versions under the date of their change, replacing only the dates present.

    Repeated rows are kept.  Transaction ids can be looked up without reading every date.
    """
    staged = store_txn.select(*STORE_COLUMNS, F.to_date("updated_at").alias("ins_ts"))
    return write_staged(staged, staging_root, "SB", keep_history=True, lookup_columns=("txn_id",))


def find_staged(staged: DataFrame, column: str, values: Sequence) -> DataFrame:
    """The staged rows of all load dates whose ``column`` is one of ``values``.

    The values are part of the scan's filter, so files skip row groups by
    their ranges and Bloom filters.  Meant for the lists that people look up.
    """
    return staged.filter(F.col(column).isin(sorted(set(values))))


def stage_new_files(spark: SparkSession, lines: DataFrame, manifest: DataFrame, staging_root: str,
                    checkpoint: _dt.datetime | None = None, checkpoint_path: str | None = None) -> DataFrame:
    """Stage the OL files announced after ``checkpoint``; return them.

    Without ``checkpoint`` the run goes on from the one that the last run left
    in ``checkpoint_path``, or from the beginning.  A file is due when it has
    landed and its earliest ``OL`` announcement (feed name in any case) is
    after the checkpoint.  The dates of due files are staged whole, with the
    files announced for them before, so a rerun replaces partitions instead of
    adding copies.  The new checkpoint (the greatest first announcement) is
    written only after the staging write has committed.
    """
    if checkpoint is None:
        checkpoint = last_checkpoint(spark, checkpoint_path) or _dt.datetime(1970, 1, 1)
    first_seen = (manifest.filter(F.upper(F.trim("feed")) == "OL")
                  .groupBy("file_name").agg(F.min("landed_at").alias("first_landed")))
    landed_files = lines.select("file_name").distinct()
    data = online_data_lines(lines)
    due_names = first_seen.filter(F.col("first_landed") > F.lit(checkpoint)).join(landed_files, "file_name")
    due_dates = due_names.select(T.file_date("file_name").alias("file_date")).distinct()
    due_lines = data.join(due_dates, "file_date", "left_semi").join(first_seen, "file_name", "left_semi")
    counts = data.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    report = (due_names.join(counts, "file_name", "left")
              .select("file_name", "first_landed", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows")))
    if not due_lines.isEmpty():
        write_staged(due_lines.select(*OL_FIELDS, "file_name", "line_no", F.col("file_date").alias("ins_ts")),
                     staging_root, "OL", keep_history=True)
    if checkpoint_path is not None:
        # Written only after the staging write has committed; a run with
        # nothing due keeps the checkpoint of the run before.
        if not report.isEmpty():
            report.agg(F.max("first_landed").alias("checkpoint")).write.mode("overwrite").parquet(
                f"{checkpoint_path}/checkpoint")
        announced_not_landed(lines, manifest).write.mode("overwrite").parquet(f"{checkpoint_path}/not_landed")
    return report


def last_checkpoint(spark: SparkSession, checkpoint_path: str | None) -> _dt.datetime | None:
    """The checkpoint that the last run left, None before the first one."""
    path = f"{checkpoint_path}/checkpoint"
    if checkpoint_path is None or not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.parquet(path).first()["checkpoint"]


def announced_not_landed(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """OL announcements whose file never landed."""
    ann = manifest.filter(F.upper(F.trim("feed")) == "OL").select("file_name").distinct()
    return ann.join(lines.select("file_name").distinct(), "file_name", "left_anti")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

LANDED_ORDER_FACTS_SQL = with_sql(ONLINE_ORDERS_SQL) + r"""
SELECT txn_id, consumer_id, merchant_id, txn_date, amount, file_name, line_no FROM ol_orders_all"""

STAGED_TRANSACTIONS_SQL = r"""
SELECT txn_id, consumer_id, merchant_id, txn_ts, amount, item_count, payment_type, status, updated_at,
       CAST(updated_at AS DATE) AS ins_ts
FROM store_txn WHERE txn_id IN (
  SELECT txn_id FROM store_txn WHERE amount IS NOT NULL GROUP BY txn_id ORDER BY max(amount) DESC, txn_id LIMIT 100)"""
