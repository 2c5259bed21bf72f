"""File sources: comma CSV, multi-line JSON, delimited feeds and staged Parquet.

Every reader returns a lazy DataFrame from ``spark.read``; Spark splits the
files across tasks, prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Reader options that keep text exactly as written between separators.
VERBATIM = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Comma CSV with a header; column types are inferred unless a schema is given.

    Inference picks the narrowest type that fits every non-empty value
    (INT, BIGINT, DOUBLE, BOOLEAN, DATE, TIMESTAMP, else STRING), so a zip
    code such as ``00501`` comes back as the number 501.
    """
    reader = spark.read.option("header", "true").options(**VERBATIM)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_json(spark: SparkSession, path: str, multi_line: bool = True,
              schema: StructType | str | None = None,
              corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Whole-file JSON documents (an array gives one row per element).

    Malformed files are kept as one row with only ``corrupt_column`` set
    instead of failing the read.
    """
    reader = (spark.read.option("multiLine", str(multi_line).lower())
              .option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", corrupt_column))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Delimited files with a header line; every column is text.

    Quoted fields may hold the separator; an empty field is NULL; short rows
    are padded with NULL and long rows cut to the header's width.  Text is
    not trimmed.  Files may lie in ``name=value`` folders, which Spark turns
    into columns (this is how landed file names are carried along).
    """
    return (spark.read.option("header", "true").option("sep", sep)
            .option("inferSchema", "false").options(**VERBATIM)
            .option("recursiveFileLookup", "false")
            .csv(path))


def read_remote_delimited(spark: SparkSession, base_uri: str, name: str, sep: str = "|",
                          fs_options: dict[str, str] | None = None) -> DataFrame:
    """A delimited feed ``name`` below a remote or landing base URI.

    ``base_uri`` may use any Hadoop file system scheme the cluster has
    (``sftp://``, ``s3a://``, ``abfss://``, ``file://``); connection settings
    such as ``fs.sftp.*`` are passed through as reader options, so executors
    read the files in parallel instead of one machine downloading them.
    """
    reader = spark.read.option("header", "true").option("sep", sep).options(**VERBATIM)
    for k, v in (fs_options or {}).items():
        reader = reader.option(k, v)
    return reader.csv(f"{base_uri.rstrip('/')}/{name}")


def with_file_name(df: DataFrame, root: str, name: str = "file_name") -> DataFrame:
    """``df`` read from files plus each row's file path relative to ``root``."""
    rel = F.regexp_extract(F.col("_metadata.file_path"), re.escape(root.rstrip("/")) + "/(.*)$", 1)
    return df.withColumn(name, rel)


def read_landed_delimited(spark: SparkSession, landing_root: str, source_dir: str, sep: str = "|") -> DataFrame:
    """Every delimited file below ``<landing_root>/<source_dir>`` as text columns,
    with ``file_name`` = the file's path relative to ``landing_root``."""
    df = (spark.read.option("header", "true").option("sep", sep).options(**VERBATIM)
          .option("recursiveFileLookup", "true").csv(f"{landing_root.rstrip('/')}/{source_dir}"))
    return with_file_name(df, landing_root)


def read_whole_files(spark: SparkSession, landing_root: str, source_dir: str) -> DataFrame:
    """One row per file below ``<landing_root>/<source_dir>``: ``file_name`` and ``body``.

    Each file is read whole by one task, which suits landed exports of
    modest size; many files are read in parallel.
    """
    df = (spark.read.option("recursiveFileLookup", "true")
          .text(f"{landing_root.rstrip('/')}/{source_dir}", wholetext=True))
    return with_file_name(df, landing_root).select("file_name", F.col("value").alias("body"))


def read_staged(spark: SparkSession, staging_root: str, name: str,
                load_date: str | None = None) -> DataFrame:
    """A staged dataset by feed name; ``load_date`` reads one ``ins_ts`` partition only."""
    df = spark.read.parquet(f"{staging_root.rstrip('/')}/{name}")
    if load_date is not None:
        df = df.filter(F.col("ins_ts") == F.to_date(F.lit(load_date)))
    return df


def read_landed_lines(spark: SparkSession, landing_root: str, source_dir: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the files below ``<landing_root>/<source_dir>``.

    ``file_name`` is relative to ``landing_root`` and ``line_no`` counts from 1.
    A carriage return stays part of its line.  Large files are read by many
    tasks: each piece of a file counts its lines first, and running sums over
    the pieces say at which number each of them starts.  The table of pieces
    has one row per piece, not per line, and is broadcast.
    """
    pieces = ["file_name", "__piece", "__task"]
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
           .text(f"{landing_root.rstrip('/')}/{source_dir}"))
    lines = with_file_name(raw, landing_root).select(
        "file_name", F.col("_metadata.file_block_start").alias("__piece"), F.spark_partition_id().alias("__task"),
        F.monotonically_increasing_id().alias("__id"), F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*pieces).agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first")).select(
        *pieces, (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__start"))
    number = F.coalesce(F.col("__id") + F.col("__start") + 1, F.raise_error(F.lit("landed files changed while they were read")))
    return lines.join(F.broadcast(starts), pieces, "left").select("file_name", number.cast("bigint").alias("line_no"), "line")
