"""Row-level operators used by the loading jobs.

* ``stamp_load_date``: add the run's load date as ``ins_ts``;
* ``drop_columns``: remove columns by name, in any letter case;
* ``join_inner``: equi-join on one key per side, then drop ``id`` columns;
* ``with_surrogate_key``: add a surrogate key column;
* ``sql_transform``: bind named inputs as views and run a user's SQL;
* ``compact``: reduce the number of output files;
* ``preview``: the first rows of a table under an order, as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.keys import register_fn_uuid, surrogate_key


def resolve_load_date(load_date: str | _dt.date | None = None) -> _dt.date:
    """One load date per run: the given one, else today (fixed at call time)."""
    if load_date is None:
        return _dt.date.today()
    if isinstance(load_date, _dt.date):
        return load_date
    return _dt.date.fromisoformat(str(load_date))


def stamp_load_date(df: DataFrame, load_date: str | _dt.date | None = None) -> DataFrame:
    """``df`` with ``ins_ts`` set to the load date, replacing any such column."""
    d = resolve_load_date(load_date)
    return df.withColumn("ins_ts", F.lit(d).cast("date"))


def drop_columns(df: DataFrame, names: Iterable[str] = ("id",)) -> DataFrame:
    """``df`` without every column whose name matches one of ``names`` in any case."""
    lowered = {n.lower() for n in names}
    keep = [F.col(f"`{c}`") for c in df.columns if c.lower() not in lowered]
    if len(keep) == len(df.columns):
        return df
    return df.select(*keep)


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               drop: Iterable[str] = ("id",), suffix: str = "_r",
               broadcast_right: bool = False) -> DataFrame:
    """Inner equi-join, left columns then right columns.

    NULL keys never match and repeated keys multiply.  A right column whose
    name clashes with a left one gets ``suffix``; columns named in ``drop``
    (any case) are removed from both sides.  ``broadcast_right`` is for a
    right side whose size the caller has checked; otherwise Spark chooses
    the strategy from its own size estimates.
    """
    drop_l = {d.lower() for d in drop}
    lcols = [c for c in left.columns if c.lower() not in drop_l]
    lnames = {c.lower() for c in left.columns}
    renamed = {c: (c + suffix if c.lower() in lnames else c) for c in right.columns}
    rcols = [c for c in right.columns if c.lower() not in drop_l]
    l_ = left.alias("l")
    r_ = right.alias("r")
    if broadcast_right:
        r_ = F.broadcast(r_)
    joined = l_.join(r_, F.col(f"l.`{left_key}`") == F.col(f"r.`{right_key}`"), "inner")
    return joined.select(
        *[F.col(f"l.`{c}`").alias(c) for c in lcols],
        *[F.col(f"r.`{c}`").alias(renamed[c]) for c in rcols],
    )


def with_surrogate_key(df: DataFrame, key_col: str, natural_key: Iterable[str], namespace: str,
                       mode: str = "hash") -> DataFrame:
    """``df`` with ``key_col`` first.  Deduplicate before keying: the key is per row."""
    return df.select(surrogate_key(mode, namespace, *natural_key).alias(key_col), *df.columns)


def sql_transform(spark: SparkSession, inputs: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Bind each input under its view name and evaluate ``sql`` over them.

    ``FN_UUID()`` is available to the SQL.  The session's own temporary views
    are put aside meanwhile, so the SQL sees its named inputs only, and are back
    once it is bound to their rows.
    """
    register_fn_uuid(spark)
    own = {t.name: spark.table(f"`{t.name}`") for t in spark.catalog.listTables() if t.isTemporary and not t.namespace}
    for name in own:
        spark.catalog.dropTempView(name)
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql)
    finally:
        for name in inputs:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createOrReplaceTempView(name)


def compact(df: DataFrame, partition_bytes: int = 256 << 20) -> DataFrame:
    """``df`` in as few evenly filled partitions as its size needs; rows unchanged.

    The size is the optimizer's estimate, which for a table read from files is
    that of the files.  Rows are dealt out in turn, so the work before stays
    parallel and no task writes more than its share.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(max(1, -(-size // partition_bytes)))


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, under ``order_by`` when given (a top-n, not a sample)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
