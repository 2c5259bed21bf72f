"""Customer figures that may leave the house: no row describes fewer than a given number of people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import text as T
from starload.plans import feeds
from starload.plans.sales import MONEY, consumer_lifetime_value_df
from starload.session import shared_root
from starload.tables import RawTables

MIN_CONSUMERS = 10
MEASURES = ("consumers", "buyers", "txn_count", "spend")


def consumer_cells(consumer_feed: DataFrame, store_txn: DataFrame) -> DataFrame:
    """Registered consumers added up by segment and five-digit zip, without the walk-in guest account."""
    people = feeds.registration_rows(consumer_feed).filter(F.col("consumer_id") != feeds.GUEST_CONSUMER_ID)
    segment = T.upper_trim("segment")
    attributes = people.select("consumer_id", T.zip5("zip").alias("area"),
                               F.when(segment != "", segment).otherwise("UNKNOWN").alias("segment"))
    return attributes.join(consumer_lifetime_value_df(store_txn, consumer_feed), "consumer_id").groupBy("segment", "area").agg(
        F.count(F.lit(1)).alias("consumers"), F.count_if(F.col("txn_count") > 0).alias("buyers"),
        F.sum("txn_count").alias("txn_count"), F.sum("spend").cast(MONEY).alias("spend"))


def coarsen(cells: DataFrame, smallest: int = MIN_CONSUMERS) -> DataFrame:
    """Merge cells that hold fewer than ``smallest`` consumers until none is left.

    Small cells meet by segment and three-digit area, then by segment, then
    all together; what is still too small after that is left out.  All members
    of a cell share its fate, so single consumers are never looked at again.
    """
    nothing = F.lit(None).cast("string")
    levels = [("segment", F.col("area").substr(1, 3)), ("segment", nothing), (nothing, nothing)]
    shared = cells.filter(F.col("area").isNotNull() & (F.col("consumers") >= smallest))
    rest = cells.filter(F.col("area").isNull() | (F.col("consumers") < smallest))
    for segment, area in levels:
        by = rest.withColumns({"area": area, "segment": F.col(segment) if isinstance(segment, str) else segment})
        merged = by.groupBy("segment", "area").agg(*(F.sum(m).alias(m) for m in MEASURES))
        # Consumers without an area wait for the levels that need none.
        placed = F.col("consumers") >= smallest
        if area is not nothing:
            placed &= F.col("area").isNotNull()
        shared, rest = shared.unionByName(merged.filter(placed)), merged.filter(~placed)
    return shared.select("segment", "area", "consumers", "buyers", "txn_count", F.col("spend").cast(MONEY).alias("spend"))


def share_consumer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Consumers, buyers, sales and spend by segment and area, coarsened only as far as needed."""
    raw = RawTables(spark, root)
    shared_root(spark)
    # Four levels read the cells, which are few; the joins behind them run once.
    return coarsen(consumer_cells(raw.consumer_feed, raw.store_txn).checkpoint())


SHARE_CONSUMER_GROUPS_SQL = feeds.with_sql(feeds.STORE_SALES_SQL, feeds.REGISTRATION_SQL) + r""",
spent AS (SELECT consumer_id, count(*) AS n, sum(amount) AS amount FROM store_sales GROUP BY 1),
people AS (
  SELECT r.consumer_id, coalesce(nullif(upper(trim(segment)), ''), 'UNKNOWN') AS segment,
         CASE WHEN regexp_full_match(zip, '[0-9]{5}(-[0-9]{4})?') THEN left(zip, 5) END AS zip5,
         coalesce(n, 0) AS n, coalesce(amount, 0) AS amount
  FROM regis_rows r LEFT JOIN spent USING (consumer_id) WHERE r.consumer_id <> 3099999999
),
l1 AS (SELECT *, zip5 IS NOT NULL AND count(*) OVER (PARTITION BY segment, zip5) >= 10 AS p1 FROM people),
l2 AS (SELECT *, NOT p1 AND zip5 IS NOT NULL AND count(*) OVER (PARTITION BY p1, segment, left(zip5, 3)) >= 10 AS p2 FROM l1),
l3 AS (SELECT *, NOT p1 AND NOT p2 AND count(*) OVER (PARTITION BY p1 OR p2, segment) >= 10 AS p3 FROM l2),
l4 AS (SELECT *, NOT (p1 OR p2 OR p3) AND count(*) OVER (PARTITION BY p1 OR p2 OR p3) >= 10 AS p4 FROM l3)
SELECT CASE WHEN NOT p4 THEN segment END AS segment, CASE WHEN p1 THEN zip5 WHEN p2 THEN left(zip5, 3) END AS area,
       count(*) AS consumers, count(*) FILTER (n > 0) AS buyers, sum(n) AS txn_count, sum(amount) AS spend
FROM l4 WHERE p1 OR p2 OR p3 OR p4 GROUP BY ALL"""
