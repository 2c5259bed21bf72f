"""Joins that keep a hot key out of a single shuffle partition.

A handful of keys can carry a large share of a fact's rows (the walk-in guest
account holds a tenth of all store sales and could hold a third).  A shuffle
join sends every row of such a key to one task.  Here the rows of the known
hot keys are joined against a broadcast of just those keys' rows of the
other side (a few rows, so the broadcast is bounded by the number of hot
keys), and only the remaining rows take the shuffle join.  Rows with a NULL
key also skip the shuffle: they cannot match, and would otherwise all hash
to one partition.  Skew on keys not named here is left to adaptive
execution's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str,
                            hot_keys: Sequence[object] = ()) -> DataFrame:
    """``big.join(small, key, how)`` for ``how`` in left, inner, left_anti, left_semi."""
    if how not in ("left", "inner", "left_anti", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    k = F.col(key)
    is_hot = k.isin(list(hot_keys)) if hot_keys else F.lit(False)
    hot = big.filter(is_hot)
    null = big.filter(k.isNull())
    cold = big.filter(k.isNotNull() & ~is_hot)
    parts = [cold.join(small, key, how)]
    if hot_keys:
        # At most one row per hot key on this side: safe to broadcast.
        parts.append(hot.join(F.broadcast(small.filter(is_hot)), key, how))
    if how in ("left", "left_anti"):
        # NULL keys never match: they pass through a left join with NULLs
        # and survive an anti join.
        if how == "left":
            extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema.fields if f.name != key]
            parts.append(null.select("*", *extra))
        else:
            parts.append(null)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def left_join_once(big: DataFrame, small: DataFrame, key: str, hot_keys: Sequence[object] = (),
                   spread: int = 1024) -> DataFrame:
    """``big.join(small, key, "left")`` that reads ``big`` a single time.

    Use it where ``big`` is itself the result of a sort or an aggregation,
    which separate branches would repeat.  Rows of hot keys meet their few
    rows of ``small`` through a broadcast.  These and rows without a key carry
    no key into the shuffle join; a hash of the row spreads them over its
    partitions instead.
    """
    k = F.col(key)
    shuffled = k.isNotNull() & ~k.isin(list(hot_keys)) if hot_keys else k.isNotNull()
    found = [c for c in small.columns if c != key]
    rows = big.withColumn("__key", F.when(shuffled, k)).withColumn(
        "__spread", F.when(shuffled, 0).otherwise(1 + F.pmod(F.xxhash64(*big.columns), F.lit(spread))))
    side = small.select(k.alias("__key"), F.lit(0).cast("long").alias("__spread"), *[F.col(c).alias(f"__cold_{c}") for c in found])
    out = rows.join(side, ["__key", "__spread"], "left")
    if hot_keys:
        # At most one row per hot key on this side: safe to broadcast.
        hot = small.filter(k.isin(list(hot_keys))).select(key, *[F.col(c).alias(f"__hot_{c}") for c in found])
        out = out.join(F.broadcast(hot), key, "left")
    return out.select(*big.columns, *[
        (F.coalesce(f"__cold_{c}", f"__hot_{c}") if hot_keys else F.col(f"__cold_{c}")).alias(c) for c in found])


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.01, fraction: float = 0.01,
                  seed: int = 17, limit: int = 100) -> list:
    """Keys holding at least ``min_share`` of a seeded sample of ``df``'s rows.

    Only the key column of a ``fraction`` sample is read and counted, and at
    most ``limit`` keys come back (no more than 1 / ``min_share`` can qualify),
    so the list is small enough to drive a broadcast.  Keys it misses simply
    take the ordinary shuffle join.
    """
    sample = df.select(key).sample(fraction=fraction, seed=seed).filter(F.col(key).isNotNull())
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return []
    rows = counts.filter(F.col("n") >= F.lit(min_share * total)).orderBy(F.col("n").desc()).limit(limit).collect()
    return [r[0] for r in rows]
