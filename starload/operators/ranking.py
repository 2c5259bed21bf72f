"""Exact positions under a global order, without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task.  Instead the rows are range-partitioned and sorted by Spark, each
partition is counted (one small row per partition), the running offsets of
the partitions are broadcast back, and a row's position is its partition's
offset plus its index inside the partition.  The sorted data is checkpointed
to the cluster's checkpoint folder first, so that the counted partitions and
the numbered partitions are the same even if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import shared_root

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based position under ``order`` (ties must be broken by the caller)."""
    shared_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a small, bounded table, safe to broadcast.
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, ["__off"])
    return (ordered.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col("__off") + F.expr(f"__mid & {_LOW_BITS}") + 1)
            .drop("__pid", "__mid", "__off"))


def equal_groups(position: Column, n: Column, groups: int) -> Column:
    """Group number (1..groups) of a 1-based position among ``n`` rows.

    Groups hold consecutive positions, their sizes differ by at most one and
    the larger groups come first, as with ``ntile``.
    """
    q = F.floor(n / groups)
    r = n % groups
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((position - big - 1) / q) + 1).cast("int")
