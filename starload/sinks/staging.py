"""The staging sink: feeds as Parquet partitioned by load date ``ins_ts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starload.session import STORED_PARQUET


class EmptyLoadError(ValueError):
    """A feed produced no rows; staging it would erase the dataset."""


def write_staged(df: DataFrame, staging_root: str, name: str, keep_history: bool = False,
                 lookup_columns: tuple[str, ...] = (), by_file: bool = False) -> int:
    """Write ``df`` under ``<staging_root>/<name>`` partitioned by ``ins_ts``.

    By default the whole dataset is replaced, so only the newest load date
    remains.  With ``keep_history`` only the ``ins_ts`` partitions present in
    ``df`` are replaced and earlier load dates survive.  An empty input is
    refused before anything is written.  Returns the rows written, counted by
    an observation during the write rather than by a second pass.
    ``lookup_columns`` get Bloom filters, by which a search for single values
    skips the parts of files that can't hold them.  With ``by_file`` each
    ``file_name`` is a partition below its date, replaced on its own.
    """
    parts = ["ins_ts", "file_name"] if by_file else ["ins_ts"]
    if "ins_ts" not in df.columns:
        raise ValueError("stamp the load date (ins_ts) before staging")
    if df.isEmpty():
        raise EmptyLoadError(f"refusing to stage an empty {name} feed")
    obs = Observation(f"staged_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if keep_history:
        # Rows of many load dates: without this every task would write a
        # small file into every date.  Rebalancing on the partition columns
        # lets adaptive execution give each date few, evenly sized files and
        # split a large date over several tasks.
        observed = observed.hint("rebalance", *parts)
    (observed.write.options(**STORED_PARQUET)
     .options(**{f"parquet.bloom.filter.enabled#{c}": "true" for c in lookup_columns})
     .option("parquet.bloom.filter.adaptive.enabled", "true")
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if keep_history else "static")
     .partitionBy(*parts)
     .parquet(f"{staging_root.rstrip('/')}/{name}"))
    return int(obs.get["rows"])
