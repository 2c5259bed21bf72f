"""Erasure of dormant consumers from the staged feeds and the star.

A consumer is dormant when it registered before a cutoff and has not bought
since.  Its registrations and children are deleted; its sales stay, without the
consumer, so revenue is unchanged.

The purge first stores the list of dormant consumers.  Each dataset is then
handled in two steps: its changed partitions are written to a side folder and
recorded in a journal, and only then do they replace the stored ones.  A purge
that is stopped goes on from the journal: the list isn't drawn up again from
data that is half purged, and a replacement that may be incomplete is repeated
from the side folder.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import text as T
from starload.operators.skew import left_join_once
from starload.operators.transforms import resolve_load_date
from starload.plans import feeds, mart, star
from starload.session import STORED_PARQUET, path_exists
from starload.tables import RawTables


@dataclass(frozen=True)
class PurgedDataset:
    """A stored dataset, its consumer column, and whether dormant consumers' rows go or stay without them."""
    name: str
    path: str
    text_id: bool
    deletes: bool
    partition: str | None = None


def purged_datasets(staging_root: str, warehouse_root: str) -> list[PurgedDataset]:
    return [
        PurgedDataset("SB", f"{staging_root}/SB", False, False, "ins_ts"),
        PurgedDataset("OL", f"{staging_root}/OL", True, False, "ins_ts"),
        PurgedDataset("1CP", f"{staging_root}/1CP", True, True, "ins_ts"),
        PurgedDataset("REGIS_DIM", f"{warehouse_root}/REGIS_DIM", False, True),
        PurgedDataset("CHILD_DIM", f"{warehouse_root}/CHILD_DIM", False, True),
        PurgedDataset("RTL_TXN_FACT", f"{warehouse_root}/RTL_TXN_FACT", False, False),
    ]


def dormant_consumers(regis_dim: DataFrame, fact: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Ids of consumers registered before ``cutoff`` with no purchase on it, after it or without a date."""
    active = fact.filter(F.col("txn_date").isNull() | (F.col("txn_date") >= F.lit(cutoff))).select("consumer_id").distinct()
    return regis_dim.filter(F.col("registered_on") < F.lit(cutoff)).select("consumer_id").join(active, "consumer_id", "left_anti")


class Purge:
    """One purge with its stored list of consumers and its journal, both below ``control``."""

    JOURNAL = "dataset string, step string, rows_before long, deleted long, anonymised long"

    def __init__(self, spark: SparkSession, control: str, datasets: list[PurgedDataset]):
        self.spark, self.control, self.datasets = spark, control, datasets

    def _entries(self) -> dict[tuple[str, str], tuple]:
        path = f"{self.control}/journal"
        if not path_exists(self.spark, path):
            return {}
        # At most two rows a dataset.
        return {(r[0], r[1]): tuple(r) for r in self.spark.read.schema(self.JOURNAL).parquet(path).collect()}

    def _record(self, *entry) -> None:
        self.spark.createDataFrame([entry], self.JOURNAL).coalesce(1).write.mode("append").parquet(f"{self.control}/journal")

    def _dormant(self, cutoff: _dt.date) -> DataFrame:
        path = f"{self.control}/dormant"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            stored = {d.name: d.path for d in self.datasets}
            (dormant_consumers(self.spark.read.parquet(stored["REGIS_DIM"]), self.spark.read.parquet(stored["RTL_TXN_FACT"]), cutoff)
             .write.mode("overwrite").parquet(path))
        return self.spark.read.parquet(path)

    def run(self, cutoff: _dt.date) -> DataFrame:
        """Purge every dataset that the journal doesn't show as done; one row per dataset."""
        dormant = self._dormant(cutoff)
        for dataset in self.datasets:
            if (dataset.name, "replaced") in self._entries():
                continue
            if (dataset.name, "written") not in self._entries():
                self._record(dataset.name, "written", *self._write_changed(dataset, dormant))
            entry = self._entries()[dataset.name, "written"]
            if entry[3] or entry[4]:
                self._replace(dataset)
            self._record(dataset.name, "replaced", *entry[2:])
        done = [(name, *entry[2:]) for (name, step), entry in self._entries().items() if step == "replaced"]
        return self.spark.createDataFrame(done, "dataset string, rows_before long, deleted long, anonymised long")

    def _side(self, dataset: PurgedDataset) -> str:
        return f"{self.control}/changed/{dataset.name}"

    def _write_changed(self, dataset: PurgedDataset, dormant: DataFrame) -> tuple[int, int, int]:
        """Write the dataset's changed partitions to the side folder; (rows before, deleted, anonymised)."""
        stored = self.spark.read.parquet(dataset.path)
        consumer: Column = T.digits_id("consumer_id") if dataset.text_id else F.col("consumer_id")
        marked = left_join_once(stored.withColumn("__id", consumer), dormant.select(F.col("consumer_id").alias("__id"), F.lit(True).alias("__gone")),
                                "__id", feeds.HOT_CONSUMER_IDS).drop("__id").withColumn("__gone", F.coalesce("__gone", F.lit(False)))
        parts = [] if dataset.partition is None else [dataset.partition]
        counts = marked.groupBy(*parts).agg(F.count(F.lit(1)).alias("n"), F.count_if("__gone").alias("gone")).collect()
        changed = [r for r in counts if r["gone"]]
        if changed:
            rows = marked.filter(F.col(parts[0]).isin([r[parts[0]] for r in changed])) if parts else marked
            if dataset.deletes:
                rows = rows.filter(~F.col("__gone"))
            else:
                keys = [c for c in ("consumer_id", "regis_key") if c in stored.columns]
                rows = rows.withColumns({c: F.when(~F.col("__gone"), F.col(c)) for c in keys})
            rows.drop("__gone").select(*stored.columns).write.options(**STORED_PARQUET).mode("overwrite").parquet(self._side(dataset))
        gone = sum(r["gone"] for r in changed)
        return sum(r["n"] for r in counts), gone if dataset.deletes else 0, 0 if dataset.deletes else gone

    def _replace(self, dataset: PurgedDataset) -> None:
        """Put the side folder's partitions in the place of the stored ones."""
        rows = self.spark.read.parquet(self._side(dataset))
        if dataset.partition is None or rows.isEmpty():
            # With no row left there is no partition to replace, only the dataset.
            writer = rows.write.options(**STORED_PARQUET).mode("overwrite")
        else:
            writer = rows.write.options(**STORED_PARQUET).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(dataset.partition)
        writer.parquet(dataset.path)


def purge_dormant_consumers(spark: SparkSession, root: str, cutoff: str = "2024-10-01") -> DataFrame:
    """Stage the feeds, build the star, then erase the consumers dormant since ``cutoff``."""
    ws = mart.Workspace.fresh(spark, "purge")
    day = resolve_load_date(None)
    mart.stage_all(spark, RawTables(spark, root), ws, day)
    star.build_targets(spark, star.mart_targets(), ws.staging_root, ws.warehouse, load_date=day)
    purge = Purge(spark, f"{ws.root}/control/purge-{cutoff}", purged_datasets(ws.staging_root, ws.warehouse.root))
    return purge.run(_dt.date.fromisoformat(cutoff))


PURGE_DORMANT_CONSUMERS_SQL = star._STAR_CTES + r""",
dormant AS (
  SELECT consumer_id FROM regis_rows r WHERE registered_on < DATE '2024-10-01' AND NOT EXISTS (
    SELECT 1 FROM fact_rows f WHERE f.consumer_id = r.consumer_id AND (txn_date IS NULL OR txn_date >= DATE '2024-10-01'))
),
held AS (
  SELECT 'SB' AS dataset, consumer_id FROM store_txn
  UNION ALL SELECT 'OL', CASE WHEN regexp_full_match(trim(consumer_id), '[0-9]+') THEN try_cast(trim(consumer_id) AS BIGINT) END FROM ol_data
  UNION ALL SELECT '1CP', cid FROM cp_typed
  UNION ALL SELECT 'REGIS_DIM', consumer_id FROM regis_rows
  UNION ALL SELECT 'CHILD_DIM', consumer_id FROM child_rows
  UNION ALL SELECT 'RTL_TXN_FACT', consumer_id FROM fact_rows
),
counted AS (
  SELECT dataset, count(*) AS rows_before, count(*) FILTER (consumer_id IN (SELECT consumer_id FROM dormant)) AS gone
  FROM held GROUP BY 1
)
SELECT dataset, rows_before, CASE WHEN dataset IN ('1CP', 'REGIS_DIM', 'CHILD_DIM') THEN gone ELSE 0 END AS deleted,
       CASE WHEN dataset IN ('1CP', 'REGIS_DIM', 'CHILD_DIM') THEN 0 ELSE gone END AS anonymised
FROM counted"""
