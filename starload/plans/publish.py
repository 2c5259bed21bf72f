"""Versions of the star schema that readers only see once they are complete and checked.

Each version is stored in a folder of its own.  Readers follow a log of
published versions, whose newest entry names the folder of all three tables,
so one small write switches them together and a run that stops earlier leaves
the visible version as it was.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import text as T
from starload.operators.transforms import resolve_load_date
from starload.plans import feeds, star, staging
from starload.session import new_run_dir, path_exists
from starload.sources.warehouse import ParquetWarehouse
from starload.tables import RawTables

MONEY = "decimal(28,2)"
QUARTER_ENDS = ("2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31")
MAX_UNMATCHED_PERCENT = 5
LOG = "number long, cutoff date, folder string"


class PublishedStar:
    """The versions of a star schema below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new_version(self) -> ParquetWarehouse:
        """A place for the tables of a version that nobody sees yet."""
        return ParquetWarehouse(self.spark, f"{self.root}/versions/{uuid.uuid4().hex}")

    def _newest(self):
        log = f"{self.root}/published"
        if not path_exists(self.spark, log):
            return None
        return self.spark.read.schema(LOG).parquet(log).orderBy(F.col("number").desc()).first()

    def publish(self, version: ParquetWarehouse, cutoff: _dt.date) -> None:
        """Switch readers to ``version``: one file appears in the log, or none does."""
        newest = self._newest()
        entry = (newest["number"] + 1 if newest else 1, cutoff, version.root)
        self.spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def visible(self) -> tuple[_dt.date, ParquetWarehouse] | None:
        """The cut-off and the tables that readers see, None before the first publication."""
        newest = self._newest()
        return newest and (newest["cutoff"], ParquetWarehouse(self.spark, newest["folder"]))


def arrived_by(raw: RawTables, cutoff: _dt.date) -> dict[str, DataFrame]:
    """The three feeds as they had arrived by the end of a day."""
    def files(table: DataFrame) -> DataFrame:
        return table.filter(T.file_date("file_name") <= F.lit(cutoff))
    return {"SB": raw.store_txn.filter(F.to_date("updated_at") <= F.lit(cutoff)),
            "OL": staging.ol_feed_rows(files(raw.online_lines)), "1CP": staging.cp_feed_rows(files(raw.consumer_feed))}


def store_star(inputs: Mapping[str, DataFrame], version: ParquetWarehouse, load_date: _dt.date) -> None:
    """Build the star's tables in ``version``; empty ones too, since the checks judge them."""
    targets = star.mart_targets()
    for name in star.DEFAULT_TARGET_ORDER:
        stored = {t: version.table(t) for t in targets[name].stored}
        version.overwrite(targets[name].build({**inputs, **stored}, load_date), name)


def check_star(version: ParquetWarehouse) -> tuple[int, int, list[str]]:
    """Fact rows, those whose consumer isn't registered, and the reasons not to publish the stored tables."""
    facts, known, unmatched = version.table("RTL_TXN_FACT").agg(
        F.count(F.lit(1)), F.count("consumer_id"), F.count_if(F.expr("consumer_id IS NOT NULL AND regis_key IS NULL"))).first()
    reasons = [f"{name} has no rows" for name in star.DEFAULT_TARGET_ORDER if version.table(name).isEmpty()]
    if 100 * unmatched > MAX_UNMATCHED_PERCENT * known:
        reasons.append(f"{unmatched} of {known} facts with a consumer have no registration")
    return facts, unmatched, reasons


def linked_revenue(version: ParquetWarehouse):
    """The amount of all facts that meet their consumer through the surrogate key."""
    # Added up per key first: the walk-in account alone holds a tenth of the facts.
    totals = version.table("RTL_TXN_FACT").filter("regis_key IS NOT NULL").groupBy("regis_key").agg(F.sum("amount").alias("amount"))
    return totals.join(version.table("REGIS_DIM"), "regis_key").agg(F.sum("amount").cast(MONEY)).first()[0]


def publish_versions(raw: RawTables, published: PublishedStar, cutoffs: Sequence[str | _dt.date]) -> DataFrame:
    """Build, check and, if sound, publish the star of each cut-off in turn; report what readers see after each.

    ``reasons`` says why a version was refused and is empty for a published one.
    """
    report = []
    for day in map(resolve_load_date, cutoffs):
        version = published.new_version()
        store_star(arrived_by(raw, day), version, day)
        facts, unmatched, reasons = check_star(version)
        if not reasons:
            published.publish(version, day)
        seen, tables = published.visible() or (None, None)
        report.append((day, facts, unmatched, not reasons, seen, tables and linked_revenue(tables), reasons))
    return raw.spark.createDataFrame(report, "cutoff date, fact_rows long, unmatched_rows long, published boolean, "
                                             f"visible_cutoff date, visible_revenue {MONEY}, reasons array<string>")


def publish_checked_star(spark: SparkSession, root: str, cutoffs: Sequence[str | _dt.date] = QUARTER_ENDS) -> DataFrame:
    """Publish the star as of each quarter's end if it passes its checks; the full report stays beside the versions."""
    published = PublishedStar(spark, new_run_dir(spark, "published-star"))
    report = publish_versions(RawTables(spark, root), published, cutoffs)
    report.write.parquet(f"{published.root}/report")
    return report.drop("reasons")


def _version_sql(cutoff: str) -> str:
    files = f"try_strptime(regexp_extract(file_name, '_([0-9]{{8}})(?:_|\\.|$)', 1), '%Y%m%d') <= DATE '{cutoff}'"
    return feeds.with_sql(
        f"store_txn AS (SELECT * FROM main.store_txn WHERE CAST(updated_at AS DATE) <= DATE '{cutoff}')",
        f"online_lines AS (SELECT * FROM main.online_lines WHERE {files})",
        f"consumer_feed AS (SELECT * FROM main.consumer_feed WHERE {files})",
        feeds.ONLINE_ORDERS_SQL, feeds.STORE_SALES_SQL, feeds.REGISTRATION_SQL) + f""",
facts AS (SELECT consumer_id, amount FROM store_current UNION ALL SELECT consumer_id, amount FROM ol_orders_all),
linked AS (SELECT f.*, r.consumer_id AS found FROM facts f LEFT JOIN regis_rows r USING (consumer_id))
SELECT DATE '{cutoff}' AS cutoff, count(*) AS fact_rows, count(*) FILTER (consumer_id IS NOT NULL AND found IS NULL) AS unmatched_rows,
       count(*) > 0 AND (SELECT count(*) FROM regis_rows) > 0 AND (SELECT count(*) FROM child_rows) > 0
         AND 100 * unmatched_rows <= {MAX_UNMATCHED_PERCENT} * count(consumer_id) AS published,
       sum(amount) FILTER (found IS NOT NULL) AS revenue
FROM linked"""


PUBLISH_CHECKED_STAR_SQL = "WITH versions AS (" + " UNION ALL ".join(f"({_version_sql(c)})" for c in QUARTER_ENDS) + r""")
SELECT cutoff, fact_rows, unmatched_rows, published,
       last_value(CASE WHEN published THEN cutoff END IGNORE NULLS) OVER (ORDER BY cutoff) AS visible_cutoff,
       last_value(CASE WHEN published THEN revenue END IGNORE NULLS) OVER (ORDER BY cutoff) AS visible_revenue
FROM versions"""
