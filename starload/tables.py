"""Access to the raw input tables of the mart, stored as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("store_txn", "online_lines", "consumer_feed", "merchant", "profile_docs", "feed_manifest")


class RawTables:
    """Lazily reads ``<root>/<name>.parquet``; nothing is scanned until an action."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.read(name)
        raise AttributeError(name)
