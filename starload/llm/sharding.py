"""Shards in the order of a Hilbert curve over several metadata columns.

Sorting by one column lets a reader skip files by that column only.  Here each
column is cut into ranges of near-equal row counts, which makes every document
a cell of a cube; a Hilbert curve visits the cells so that neighbours on the
curve are neighbours in the cube.  Documents are put in the order of the curve
and cut into runs of equal length, so the files of a run cover a narrow range
of every column and filters on any of them skip files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.ranking import rank_in_groups
from starload.session import shared_root

MAX_CELLS = 1 << 12       # bounds the tables of cells that tasks share


def curve_positions(dimensions: int, bits: int) -> list[int]:
    """Position on the Hilbert curve of every cell of a cube with ``2**bits`` cells a side.

    A cell's place in the list is its coordinates' bits in turn, first
    dimension highest.  The curve enters each half-size cube in Gray-code
    order, turned so that its ends meet.
    """
    positions = [0] * (1 << dimensions * bits)
    full = (1 << dimensions) - 1

    def turned(x: int, by: int) -> int:
        by %= dimensions
        return (x << by | x >> (dimensions - by)) & full

    def gray(i: int) -> int:
        return i ^ i >> 1

    def visit(level: int, corner: list[int], start: int, entry: int, axis: int) -> None:
        if level < 0:
            cell = 0
            for c in corner:
                cell = cell << bits | c
            positions[cell] = start
            return
        for i in range(full + 1):
            octant = turned(gray(i), axis + 1) ^ entry
            inner_entry = entry ^ turned(0 if i == 0 else gray(2 * ((i - 1) // 2)), axis + 1)
            trailing = 0 if i == 0 else _trailing_ones(i - 1 if i % 2 == 0 else i)
            visit(level - 1, [c | (octant >> d & 1) << level for d, c in enumerate(corner)],
                  start + (i << dimensions * level), inner_entry, (axis + trailing + 1) % dimensions)

    visit(bits - 1, [0] * dimensions, 0, 0, 0)
    return positions


def _trailing_ones(i: int) -> int:
    return (~i & i + 1).bit_length() - 1


def _text_cuts(docs: DataFrame, columns: Sequence[str], cells: int) -> dict[str, list[str]]:
    """Per text column, the values that end its ranges of equally many rows, in the order of whole values.

    Values are counted and sorted by Spark; a running count over the sorted
    parts says where each range ends, so only the ends come to the driver.
    """
    if not columns:
        return {}
    shared_root(docs.sparkSession)
    values = docs.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column"), _value(docs, c).alias("value"))
                                             for c in columns))).alias("v")).select("v.*")
    # Kept as written, so that the parts stay the same for both uses.
    counts = (values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")).orderBy("column", "value")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("column", "part").agg(F.sum("rows").alias("n")).select(
        "column", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
        F.sum("n").over(Window.partitionBy("column")).alias("total"))
    inside = Window.partitionBy("column", "part").orderBy("value")
    ends = counts.withColumn("inside", F.sum("rows").over(inside)).join(F.broadcast(parts), ["column", "part"]).withColumn(
        "end", F.col("first") + F.col("inside"))
    cuts = ends.filter(f"end < total AND end * {cells} div total > (end - rows) * {cells} div total")
    found = {c: [] for c in columns}
    for row in cuts.select("column", "value").collect():
        found[row["column"]].append(row["value"])
    return found


def _value(docs: DataFrame, column: str) -> Column:
    """The column with null as its least value."""
    if isinstance(docs.schema[column].dataType, T.StringType):
        return F.coalesce(F.col(column), F.lit(""))
    return F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))


def curve_index(docs: DataFrame, columns: Sequence[str], bits: int) -> Column:
    """The place on the curve of a row's cell, from ranges over all rows that hold equally many."""
    cells = 1 << bits
    texts = [c for c in columns if isinstance(docs.schema[c].dataType, T.StringType)]
    cuts = _text_cuts(docs, texts, cells)
    numbers = [c for c in columns if c not in texts]
    if numbers:
        shares = [i / cells for i in range(1, cells)]
        found = docs.agg(*(F.percentile_approx(_value(docs, c), shares, 10_000) for c in numbers)).first()
        cuts |= {c: sorted(set(ends or [])) for c, ends in zip(numbers, found)}
    cell = F.lit(0)
    for c in columns:
        cell = cell * cells + sum((F.when(_value(docs, c) > end, 1).otherwise(0) for end in cuts[c]), F.lit(0))
    positions = F.expr(f"array({', '.join(map(str, curve_positions(len(columns), bits)))})")
    return F.element_at(positions, cell.cast("int") + 1)


def hilbert_shards(docs: DataFrame, columns: Sequence[str] = ("source", "lang", "n_chars"), shards: int = 16,
                   bits: int = 4) -> DataFrame:
    """``docs`` plus ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0).

    Shards are runs of the curve whose row counts differ by one at most.  Rows
    of one cell are ordered by doc_id.  Nulls in ``columns`` come first, with empty texts.
    Repeated rows each get a slot.  Columns named shard or slot are replaced.
    """
    if 1 << bits * len(columns) > MAX_CELLS:
        raise ValueError(f"{len(columns)} columns of {bits} bits make more than {MAX_CELLS} cells")
    docs = docs.drop("shard", "slot")
    placed = docs.withColumn("__cell", curve_index(docs, columns, bits))
    before = Window.orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("__cell").agg(F.count(F.lit(1)).alias("__n"))  # one row per cell, MAX_CELLS at most
              .select("__cell", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"),
                      F.sum("__n").over(Window.partitionBy()).alias("__total")))
    ranked = rank_in_groups(placed, F.col("__cell"), [F.col("doc_id"), F.crc32(F.col("text").cast("binary"))], "__at")
    position = F.col("__first") + F.col("__at")
    shard = F.expr(f"(__first + __at) * {shards} div __total")
    return (ranked.join(F.broadcast(starts), "__cell").withColumn("shard", shard.cast("int"))
            .withColumn("slot", position - F.expr(f"(shard * __total + {shards - 1}) div {shards}"))
            .select(*docs.columns, "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, rows in slot order, so that column statistics of its files stay narrow."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
