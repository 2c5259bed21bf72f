"""Monthly revenue as it was known at the end of each month.

A sale is reported with the month it was made in, but refunds, voids and
corrections arrive later.  Every change of a transaction is turned into what it
adds to, and takes from, the figures of its sale month; running sums of these
changes then give the figures as of any month's end in one pass over the
versions, without evaluating the history once per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.tables import RawTables

MONEY = "decimal(28,2)"


def monthly_changes(store_txn: DataFrame) -> DataFrame:
    """(sale_month, known, txns, amount): what each month's versions changed in the figures of each sale month.

    Only a transaction's last version within a month counts; it replaces what
    the transaction's versions of earlier months said.
    """
    of_txn = Window.partitionBy("txn_id").orderBy("updated_at")
    known = F.trunc(F.to_date("updated_at"), "month")
    is_sale = (F.col("status") == "COMPLETED") & F.col("amount").isNotNull()
    versions = store_txn.select(
        "txn_id", "updated_at", known.alias("known"),
        F.when(is_sale, F.struct(F.trunc(F.to_date("txn_ts"), "month").alias("sale_month"), "amount")).alias("sale"))
    last = versions.withColumn("next", F.lead("known").over(of_txn)).filter("next IS NULL OR next <> known")
    changes = last.withColumn("before", F.lag("sale").over(of_txn)).select("known", F.explode(F.array(
        F.struct(F.lit(1).alias("txns"), F.col("sale").alias("sale")),
        F.struct(F.lit(-1).alias("txns"), F.col("before").alias("sale")))).alias("change")).filter("change.sale IS NOT NULL")
    return changes.groupBy(F.col("change.sale.sale_month").alias("sale_month"), "known").agg(
        F.sum("change.txns").alias("txns"), F.sum(F.col("change.sale.amount") * F.col("change.txns")).cast(MONEY).alias("amount"))


def restate_monthly_revenue(store_txn: DataFrame) -> DataFrame:
    """Sales and revenue per sale month as known at the end of each month since its first sale.

    ``change`` is the difference to the month before, null in a sale month's
    first row.  A sale month that has lost all its sales stays, with zeros.
    """
    changes = monthly_changes(store_txn)
    end = store_txn.agg(F.trunc(F.to_date(F.max("updated_at")), "month")).first()[0]
    # From here on there is at most one row per pair of months.
    calendar = changes.groupBy("sale_month").agg(F.min("known").alias("first")).select(
        "sale_month", F.explode(F.sequence("first", F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("known"))
    in_order = Window.partitionBy("sale_month").orderBy("known")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    figures = calendar.join(changes, ["sale_month", "known"], "left").select(
        "sale_month", F.last_day("known").alias("known_at"), "known", F.sum("txns").over(so_far).cast("bigint").alias("txn_count"),
        F.sum("amount").over(so_far).cast(MONEY).alias("revenue"))
    change = (F.col("revenue") - F.lag("revenue").over(in_order)).cast(MONEY)
    return figures.withColumn("change", change).drop("known")


def restated_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly store revenue as known at each month's end, with what changed since the month before."""
    return restate_monthly_revenue(RawTables(spark, root).store_txn)


# Evaluates the whole history anew for every month's end (DuckDB dialect).
RESTATED_MONTHLY_REVENUE_SQL = r"""
WITH ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)), INTERVAL 1 MONTH))::DATE AS k
  FROM store_txn
), known AS (
  SELECT k, txn_id, arg_max(status, updated_at) AS status, max(updated_at) AS newest
  FROM ends JOIN store_txn ON updated_at < k + INTERVAL 1 MONTH GROUP BY ALL
), sales AS (
  SELECT DISTINCT k, txn_id, date_trunc('month', s.txn_ts)::DATE AS sale_month, s.amount
  FROM known JOIN store_txn s USING (txn_id) WHERE s.updated_at = newest AND s.status = 'COMPLETED' AND s.amount IS NOT NULL
), firsts AS (SELECT sale_month, min(k) AS first_k FROM sales GROUP BY 1),
figures AS (
  SELECT f.sale_month, e.k, count(s.txn_id) AS txn_count, coalesce(sum(s.amount), 0) AS revenue
  FROM firsts f JOIN ends e ON e.k >= f.first_k LEFT JOIN sales s ON s.k = e.k AND s.sale_month = f.sale_month GROUP BY 1, 2
)
SELECT sale_month, last_day(k) AS known_at, txn_count, revenue,
       revenue - lag(revenue) OVER (PARTITION BY sale_month ORDER BY k) AS change
FROM figures"""
