"""Approximate aggregates and sampling over store sales.

* distinct consumers per merchant and month from map-side deduplicated
  pairs (see :func:`approx_distinct_consumers_df` for why not sketches), with
  a HyperLogLog helper for groupings that have few groups per task;
* amount quantiles per category with Spark's Greenwald-Khanna
  ``percentile_approx``: bounded summaries merged across tasks;
* heavy-hitter consumers: per-consumer counts are aggregated map-side
  first, so a consumer holding a third of the rows never lands in one task
  as raw rows; the top 100 then come from a top-k merge;
* a seeded per-merchant sample of exactly ceil(n / 100) transactions,
  chosen by a hash-based random order without a per-merchant sort of all
  rows (see :func:`sample_per_group`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.ranking import with_global_position
from starload.plans import feeds
from starload.plans.sales import with_category
from starload.tables import RawTables

HLL_RELATIVE_SD = 0.01      # sketch standard error (2^14 registers)
TRACKED_VALUES = 10_000    # values that a summary of frequent ones keeps
QUANTILE_ACCURACY = 10000   # rank error at most n / 10000


def approx_distinct_consumers_df(store_txn: DataFrame) -> DataFrame:
    """Distinct consumers per merchant and month, counted from deduplicated pairs.

    Spark's HyperLogLog aggregate keeps a fixed-size sketch per group in every
    task (about 13 KB at 1% error) and ships each one through the shuffle.
    Merchant-months are many and every task sees most of them, so those
    partial sketches would outweigh the distinct (merchant, month, consumer)
    pairs themselves.  The pairs are therefore deduplicated map-side and
    counted, which is exact and so within any stated error.
    """
    s = feeds.store_sales(store_txn).withColumn("sale_month", F.trunc(F.to_date("txn_ts"), "month"))
    keys = ["merchant_id", "sale_month"]
    sales = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("txn_count"))
    pairs = s.filter(F.col("consumer_id").isNotNull()).select(*keys, "consumer_id").distinct()
    distinct = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return sales.join(distinct, keys, "left").select(
        *keys, F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("approx_consumers"), "txn_count")


def sketched_distinct(df: DataFrame, keys: list[str], col: str, relative_sd: float = HLL_RELATIVE_SD) -> DataFrame:
    """HyperLogLog distinct counts per group, for groupings with few groups per task
    (e.g. data already clustered by the grouping keys), where sketches are small
    next to the rows they summarise."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, relative_sd).cast("double").alias("approx_distinct"))


def approx_amount_quantiles_df(store_txn: DataFrame, merchant: DataFrame) -> DataFrame:
    s = with_category(feeds.store_sales(store_txn), merchant)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = s.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("category", "n", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                        for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_consumers_df(store_txn: DataFrame, k: int = 100) -> DataFrame:
    return heavy_hitters(feeds.store_sales(store_txn), "consumer_id", k).select(
        "consumer_id", F.col("n").cast("double").alias("est_sales"))


def heavy_hitters(rows: DataFrame, column: str, k: int) -> DataFrame:
    """(column, n): at most ``k`` of the most frequent values with estimated counts; nulls are ignored.

    Each task keeps a summary of ``TRACKED_VALUES`` values however many there
    are, and counts are off by less than a thousandth of all rows.
    """
    found = rows.filter(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k({column}, {int(k)}, {TRACKED_VALUES})").alias("top"))
    return found.select(F.inline("top").alias(column, "n"))


def _uniform(seed: int, key: Column) -> Column:
    """A reproducible pseudo-random number in [0, 1) per key."""
    h = F.xxhash64(F.lit(seed), key)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def sample_per_group(rows: DataFrame, group: str, key: str, seed: int, fraction: float = 0.01) -> DataFrame:
    """Exactly ceil(n * fraction) rows per group, uniformly, without replacement.

    Rows get a seeded random value u.  A group's rows with u below a
    generous threshold become candidates (a few more than needed); groups
    short of candidates take all their rows.  The candidates are numbered by
    a range-partitioned global sort on (group, u, key), so even the largest
    group is spread over many tasks, and each group keeps its first
    ceil(n * fraction) positions.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "k", F.ceil(F.col("n") * fraction).cast("long"))
    sizes = sizes.withColumn("p", F.least(F.lit(1.0), (F.col("k") + 10 * F.sqrt("k") + 20) / F.col("n")))
    u = rows.withColumn("_u", _uniform(seed, F.col(key)))
    # Sizes hold one row per group; the number of groups is small next to the rows.
    j = u.join(sizes, group)
    cand = j.filter(F.col("_u") < F.col("p"))
    short = cand.groupBy(group).agg(F.count(F.lit(1)).alias("m")).join(sizes, group).filter(
        F.col("m") < F.col("k")).select(group)
    cand = cand.unionByName(j.join(short, group, "left_semi").filter(F.col("_u") >= F.col("p")))
    pos = with_global_position(cand, [F.col(group), F.col("_u"), F.col(key)], "_pos")
    first = pos.groupBy(group).agg(F.min("_pos").alias("_start"))
    picked = pos.join(first, group).filter(F.col("_pos") - F.col("_start") < F.col("k"))
    return picked.drop("_u", "_pos", "_start", "n", "k", "p")


def sampled_txn_audit_df(store_txn: DataFrame, seed: int = 20240101) -> DataFrame:
    cur = feeds.current_store_versions(store_txn)
    s = sample_per_group(cur, "merchant_id", "txn_id", seed)
    return s.select("txn_id", "merchant_id", "consumer_id", "txn_ts", "amount", "status")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def approx_distinct_consumers_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Distinct consumers per merchant and month (exact, so within the 5% bound)."""
    return approx_distinct_consumers_df(RawTables(spark, root).store_txn)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per category."""
    r = RawTables(spark, root)
    return approx_amount_quantiles_df(r.store_txn, r.merchant)


def approx_top_consumers(spark: SparkSession, root: str) -> DataFrame:
    """The heaviest consumers by number of store sales, with estimated counts."""
    return approx_top_consumers_df(RawTables(spark, root).store_txn)


def sampled_txn_audit(spark: SparkSession, root: str, seed: int = 20240101) -> DataFrame:
    """A seeded sample of ceil(n / 100) current transactions per merchant."""
    return sampled_txn_audit_df(RawTables(spark, root).store_txn, seed)
