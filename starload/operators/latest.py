"""Keep one row per key: the first under a given ordering.

Expressed as ``row_number() == 1`` over a window, which Spark plans as one
shuffle on the key followed by a sort, with a partial group limit before the
shuffle so repeated versions of a key are cut down map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rank_in_key"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """The row with the greatest ``version_col`` per key.

    Meant for inputs where rows tied on (key, version) are identical copies,
    so which copy survives does not matter.
    """
    return first_per_key(df, keys, [F.col(version_col).desc()])
