"""Numeric vectors in Spark arrays: which are usable, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds neither nulls nor NaN nor infinities."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def scaled_integers(vector: str, scale: int, most: int) -> Column:
    """floor(scale * v) for every entry as a double, held within -``most`` and ``most``."""
    return F.transform(vector, lambda v: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(v.cast("double") * scale))).cast("long"))


def matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """The arrays of an Arrow column, all of length ``dims``, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def summed(vectors: DataFrame, column: str, dims: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "long") -> np.ndarray:
    """The sum of ``measure`` over batches of vectors, a table of fixed size.

    Each task adds up its own batches, so Spark sums one table a task.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch.column(0), dims))
                total = part if total is None else total + part
        if total is not None:
            flat = pa.array(total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), flat], names=["at", "part"])

    parts = vectors.select(column).mapInArrow(add, f"at long, part {kind}")
    # As many rows as the table has cells, however many vectors there are.
    rows = parts.groupBy("at").agg(F.sum("part").alias("total")).collect()
    return np.array([r["total"] for r in sorted(rows, key=lambda r: r["at"])])
