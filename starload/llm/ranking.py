"""Ranks inside groups of which some may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_groups(df: DataFrame, group: Column, order: Sequence[Column], name: str,
                   buckets: int = 64) -> DataFrame:
    """``df`` plus the 0-based rank of each row in its group.

    ``group`` must be non-null and take a bounded number of values.  Each
    group is dealt into ``buckets`` parts by a hash of the ``order`` columns,
    so that no task sorts a whole group; a part's rows are numbered from where
    the part before it ends.  The table of these starts has at most
    groups x ``buckets`` rows and is broadcast.  Rows equal in all of
    ``order`` are numbered in any order.
    """
    dealt = df.withColumns({"__group": group, "__part": F.pmod(F.xxhash64(*order), F.lit(buckets))})
    before = Window.partitionBy("__group").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("__group", "__part").agg(F.count(F.lit(1)).alias("__n"))
              .select("__group", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy("__group", "__part").orderBy(*order)
    return (dealt.withColumn("__inside", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), ["__group", "__part"])
            .withColumn(name, F.col("__start") + F.col("__inside"))
            .drop("__group", "__part", "__inside", "__start"))
