"""Small daily summaries of store sales that answer for any range of dates.

A summary holds the number of sales of one date, a HyperLogLog sketch of its
consumers and a KLL sketch of its amounts.  Sketches merge, so a range is
answered from one small row per date, however many sales there were, and
changed sales only need the summaries of their own dates renewed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans import feeds
from starload.session import new_run_dir
from starload.tables import RawTables

CONSUMER_BITS = 14    # 2^14 registers: a standard error of 0.8%
AMOUNT_ITEMS = 800    # rank errors of about 0.4%; up to so many sales a range is exact
RANGE_DAYS = (7, 28, 91)


def summarise_days(sales: DataFrame) -> DataFrame:
    """(day, txn_count, consumers, amounts) for each date of ``sales``; amounts count in cents."""
    return sales.groupBy(F.to_date("txn_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.hll_sketch_agg("consumer_id", F.lit(CONSUMER_BITS)).alias("consumers"),
        F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("bigint"), F.lit(AMOUNT_ITEMS)).alias("amounts"))


class SketchStore:
    """Daily summaries stored by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def renew(self, sales: DataFrame, days: Sequence[_dt.date] | None = None) -> None:
        """Replace the summaries of ``days`` only, or of all dates with sales.

        A date that has lost all its sales keeps an empty summary.
        """
        if days is None:
            found = summarise_days(sales)
        else:
            wanted = self.spark.createDataFrame([(d,) for d in days], "day date")
            found = wanted.join(summarise_days(sales.filter(F.to_date("txn_ts").isin(list(days)))), "day", "left").fillna(0, ["txn_count"])
        (found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).filter("txn_count > 0")


def merged(summaries: DataFrame, *by: str) -> DataFrame:
    """One answer per group of summaries: sales, consumers, and the median and 90th percentile of amounts."""
    both = summaries.groupBy(*by).agg(F.sum("txn_count").alias("txn_count"), F.hll_union_agg("consumers").alias("consumers"),
                                      F.kll_merge_agg_bigint("amounts").alias("amounts"))

    def amount(share: float):
        return (F.kll_sketch_get_quantile_bigint("amounts", F.lit(share)).cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    return both.select(*by, "txn_count", F.hll_sketch_estimate("consumers").cast("double").alias("approx_consumers"),
                       amount(0.5).alias("approx_median"), amount(0.9).alias("approx_p90"))


def trailing_ranges(summaries: DataFrame, lengths: Sequence[int] = RANGE_DAYS) -> DataFrame:
    """For each date with sales, the last so many dates up to it."""
    dates = summaries.select(F.col("day").alias("last_day"))
    spread = summaries.withColumn("days", F.explode(F.array(*map(F.lit, lengths)))).withColumn(
        "last_day", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))))
    return merged(spread.join(dates, "last_day", "left_semi"), "last_day", "days")


def daily_sketch_store(spark: SparkSession, root: str) -> DataFrame:
    """Summarise every sale date, then report trailing weeks, months and quarters from the summaries alone."""
    store = SketchStore(spark, new_run_dir(spark, "sketches"))
    store.renew(feeds.store_sales(RawTables(spark, root).store_txn))
    return trailing_ranges(store.read())
