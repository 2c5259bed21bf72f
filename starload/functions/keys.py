"""Surrogate key expressions.

Two kinds are offered.  A *hashed* key is a digest of the table name and the
natural key, so it is the same on every run, on every task retry and after a
lost executor is recomputed; it is the default because a dimension key that
changes on recomputation would orphan the facts that point at it.  A *random*
key is Spark's ``uuid()``, which is what a SQL user gets from ``FN_UUID()``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text used for NULL inside a hashed key, chosen so that it cannot collide with
# the escaped text of any real value.
_NULL_TOKEN = "\\N"


def _encode(c: Column) -> Column:
    # Escape backslashes and separators so ('a', NULL) and (NULL, 'a') differ.
    text = F.regexp_replace(F.regexp_replace(c.cast("string"), r"\\", r"\\\\"), r"\|", r"\\|")
    return F.coalesce(text, F.lit(_NULL_TOKEN))


def hashed_key(namespace: str, *natural_key: Column | str) -> Column:
    """A 128-bit hex key derived from ``namespace`` and the natural key."""
    parts = [F.lit(namespace)] + [_encode(F.col(c) if isinstance(c, str) else c) for c in natural_key]
    digest = F.md5(F.concat_ws("|", *parts))
    # Shape it like a UUID so it fits the same column width as a random key.
    return F.concat_ws(
        "-",
        digest.substr(1, 8), digest.substr(9, 4), digest.substr(13, 4),
        digest.substr(17, 4), digest.substr(21, 12),
    )


def random_key() -> Column:
    return F.expr("uuid()")


def surrogate_key(mode: str, namespace: str, *natural_key: Column | str) -> Column:
    if mode == "hash":
        return hashed_key(namespace, *natural_key)
    if mode == "random":
        return random_key()
    raise ValueError(f"unknown key mode {mode!r}; use 'hash' or 'random'")


def register_fn_uuid(spark: SparkSession) -> None:
    """Make ``FN_UUID()`` callable from SQL as a native (codegen) function."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION FN_UUID() RETURNS STRING RETURN uuid()")
