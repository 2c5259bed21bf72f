"""Matching registered consumers with one another, and merchants by customers.

* households: consumers linked by an equal five-digit zip and family name.
  Because the link is equality on a key, its connected components are
  exactly the groups of that key, found with one aggregation;
* near-duplicate registrations: names within edit distance 2 in the same
  zip.  Candidate pairs of distinct names come from a segment index (each name
  split in three; a name within distance 2 keeps one segment, shifted by at
  most two), so only pairs sharing a segment are compared, never all pairs of
  a zip, and a name has 15 entries at most, however long it is;
* merchant pairs sharing customers: each task folds its consumers' merchant
  sets into a dense merchant-by-merchant count matrix, whose size is bounded
  by the merchant master, and the per-task matrices are summed by a shuffle
  on (merchant a, merchant b).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import text as T
from starload.operators.components import connected_components
from starload.plans import feeds
from starload.plans.sales import consumer_lifetime_value_df
from starload.session import new_run_dir
from starload.tables import RawTables

MAX_EDIT_DISTANCE = 2


def consumer_name_keys(consumer_feed: DataFrame) -> DataFrame:
    """REGIS_DIM consumers with ``zip5``, normalized name ``norm`` and ``family``."""
    r = feeds.registration_rows(consumer_feed)
    norm = T.normalized_name("consumer_name")
    return r.select(
        "consumer_id", T.zip5("zip").alias("zip5"),
        F.when(F.col("consumer_name").isNotNull(), norm).alias("norm"),
    ).withColumn("family", F.when(F.col("norm").isNotNull() & (F.col("norm") != ""),
                                  F.element_at(F.split("norm", " "), -1)))


def household_components_df(consumer_feed: DataFrame) -> DataFrame:
    k = consumer_name_keys(consumer_feed).filter(F.col("zip5").isNotNull() & F.col("family").isNotNull())
    w = Window.partitionBy("zip5", "family")
    # The window runs over one household's members; a household is bounded
    # by the people sharing one zip code and surname.
    return (k.select("consumer_id", F.min("consumer_id").over(w).alias("household_id"),
                     F.count(F.lit(1)).over(w).alias("household_size"))
            .filter(F.col("household_size") >= 2))


def _without_char(s: F.Column, i: F.Column) -> F.Column:
    """``s`` with its i-th (1-based) character removed."""
    return F.concat(s.substr(F.lit(1), i - 1), s.substr(i + 1, F.length(s)))


def deletion_variants(col: F.Column, max_deletions: int = MAX_EDIT_DISTANCE) -> F.Column:
    """The string and every string made from it by deleting up to ``max_deletions`` characters.

    Their number grows with the square of the length, so this is only used
    for short strings.
    """
    variants = F.array(col)
    for _ in range(max_deletions):
        variants = F.array_distinct(F.array_union(variants, F.flatten(F.transform(
            variants, lambda s: F.when(F.length(s) > 0, F.transform(
                F.sequence(F.lit(1), F.length(s)), lambda i: _without_char(s, i))
            ).otherwise(F.array().cast("array<string>"))))))
    return variants


SHORT_NAME = 4   # names up to this length are matched through deletion variants


def _segment(length: F.Column, i: F.Column):
    """Start (0-based) and length of segment i of a string split into three near-equal parts."""
    q = F.floor(length / 3).cast("int")
    r = (length % 3).cast("int")
    first_long = 3 - r              # segments from this index on are one longer
    seg_len = F.when(i < first_long, q).otherwise(q + 1)
    start = i * q + F.greatest(F.lit(0), i - first_long)
    return start, seg_len


def _segment_index(names: DataFrame) -> DataFrame:
    """(place, name_a): each name's three segments, each with the name's zip5 and length, as a 64-bit hash."""
    n = names.filter(F.length("norm") > 2).select("*", F.length("norm").alias("len"), F.explode(F.array(*map(F.lit, range(3)))).alias("i"))
    start, seg_len = _segment(F.col("len"), F.col("i"))
    return n.select(F.xxhash64("zip5", "len", "i", F.col("norm").substr(start + 1, seg_len)).alias("place"),
                    F.col("name_id").alias("name_a"))


def _segment_probes(names: DataFrame) -> DataFrame:
    """(place, name_b): for each name, the substrings that a segment of a name
    within distance 2, as long or shorter, would have to equal.

    With two edits at most, a segment has moved by no more places than it has
    segments before it, and, counted from the end, after it.
    """
    n = names.select("*", F.length("norm").alias("plen"), F.explode(F.array(*map(F.lit, range(MAX_EDIT_DISTANCE + 1)))).alias("d"))
    n = n.withColumn("len", F.col("plen") - F.col("d")).filter(F.col("len") > 2)
    n = n.select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("i"))
    after = MAX_EDIT_DISTANCE - F.col("i")
    n = n.withColumn("shift", F.explode(F.sequence(F.greatest(-F.col("i"), F.col("d") - after),
                                                   F.least(F.col("i"), F.col("d") + after))))
    start, seg_len = _segment(F.col("len"), F.col("i"))
    n = n.withColumn("p", start + F.col("shift")).withColumn("sl", seg_len)
    n = n.filter((F.col("p") >= 0) & (F.col("p") + F.col("sl") <= F.col("plen")))
    return n.select(F.xxhash64("zip5", "len", "i", F.col("norm").substr(F.col("p") + 1, F.col("sl"))).alias("place"),
                    F.col("name_id").alias("name_b"))


def near_duplicate_candidates(names: DataFrame) -> DataFrame:
    """Pairs (name_a < name_b) that hold every two names of a zip within edit distance 2.

    Names longer than two characters are split into three segments; a name
    within distance 2 keeps one segment intact, so probing the few places
    where it can be finds every such pair.  Pairs where a name has at most two
    characters have both names of at most four characters, and those share a
    string made by at most two deletions.
    """
    # The exploded rows are many times the table that Spark estimates them by, so they are never broadcast.
    long_pairs = _segment_index(names).hint("merge").join(_segment_probes(names), "place")
    short = names.filter(F.length("norm") <= SHORT_NAME).select(
        "name_id", F.explode(deletion_variants(F.col("norm"))).alias("v"), "zip5").select("name_id", F.xxhash64("zip5", "v").alias("place"))
    short_pairs = (short.withColumnRenamed("name_id", "name_a").hint("merge")
                   .join(short.withColumnRenamed("name_id", "name_b"), "place"))
    both = long_pairs.unionByName(short_pairs)
    ordered = both.select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"))
    return ordered.filter(F.col("name_a") < F.col("name_b")).distinct()


def similar_names(names: DataFrame) -> DataFrame:
    """(name_a, name_b, distance): different names of one zip within edit distance 2.

    ``names`` has each distinct (zip5, norm) once, under a ``name_id``.
    """
    a = names.select(F.col("name_id").alias("name_a"), F.col("norm").alias("norm_a"), F.col("zip5").alias("zip_a"))
    b = names.select(F.col("name_id").alias("name_b"), F.col("norm").alias("norm_b"), F.col("zip5").alias("zip_b"))
    d = F.levenshtein("norm_a", "norm_b", MAX_EDIT_DISTANCE)
    return (near_duplicate_candidates(names).join(a.hint("merge"), "name_a").join(b.hint("merge"), "name_b")
            .filter("zip_a = zip_b").withColumn("distance", d).filter(F.col("distance") >= 0)
            .select("name_a", "name_b", F.col("distance").cast("int").alias("distance")))


def named_consumers(consumer_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct names (name_id, zip5, norm) and who has them (name_id, consumer_id); name_id is the smallest of these."""
    consumers = (consumer_name_keys(consumer_feed).filter(F.col("zip5").isNotNull() & F.col("norm").isNotNull())
                 .select("consumer_id", "zip5", "norm"))
    names = consumers.groupBy("zip5", "norm").agg(F.min("consumer_id").alias("name_id"))
    return names, consumers.join(names.hint("merge"), ["zip5", "norm"]).select("name_id", "consumer_id")


def near_duplicate_consumers_df(consumer_feed: DataFrame) -> DataFrame:
    names, members = named_consumers(consumer_feed)
    same = names.select(F.col("name_id").alias("name_a"), F.col("name_id").alias("name_b"), F.lit(0).alias("distance"))
    a, b = (members.toDF(f"name_{side}", f"member_{side}") for side in "ab")
    pairs = similar_names(names).unionByName(same).join(a.hint("merge"), "name_a").join(b.hint("merge"), "name_b")
    return (pairs.filter("name_a <> name_b OR member_a < member_b")
            .select(F.least("member_a", "member_b").alias("consumer_a"), F.greatest("member_a", "member_b").alias("consumer_b"), "distance"))


def duplicate_links(consumer_feed: DataFrame) -> DataFrame:
    """Links (consumer_a, consumer_b) that connect the same consumers as all near-duplicate pairs do.

    Consumers of one name are linked to the first of them only, so a name that
    many share adds as many links, not their square.
    """
    names, members = named_consumers(consumer_feed)
    return (similar_names(names).select(F.col("name_a").alias("consumer_a"), F.col("name_b").alias("consumer_b"))
            .union(members.filter("name_id <> consumer_id")))


# --------------------------------------------------------------------------
# One master consumer per person
# --------------------------------------------------------------------------

def master_map(registrations: DataFrame, pairs: DataFrame) -> DataFrame:
    """(consumer_id, master_id) of every registered consumer.

    ``pairs`` are links (consumer_a, consumer_b).  Consumers that links connect,
    directly or through others, share the smallest of their ids as master.
    """
    groups = connected_components(pairs.select(F.col("consumer_a").alias("a"), F.col("consumer_b").alias("b")))
    return (registrations.select("consumer_id")
            .join(groups.select(F.col("node").alias("consumer_id"), "root"), "consumer_id", "left")
            .select("consumer_id", F.coalesce("root", "consumer_id").alias("master_id")))


def merged_consumers(registrations: DataFrame, masters: DataFrame, lifetime: DataFrame) -> DataFrame:
    """One row per master consumer with its members, latest attributes and total store spend.

    ``registrations`` has each consumer's attributes and ``file_date``, the
    date of its latest registration; ``lifetime`` its txn_count and spend.
    """
    latest = F.max_by(F.struct("consumer_name", "segment", "zip"), F.struct("file_date", "consumer_id"))
    rows = masters.join(registrations, "consumer_id").join(lifetime, "consumer_id")
    return rows.groupBy("master_id").agg(
        F.sort_array(F.collect_list("consumer_id")).alias("members"), latest.alias("latest"),
        F.sum("txn_count").cast("bigint").alias("txn_count"), F.sum("spend").cast("decimal(28,2)").alias("spend"),
    ).select("master_id", "members", "latest.consumer_name", "latest.segment", "latest.zip", "txn_count", "spend")


def resolve_duplicate_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Store the map from every registered consumer to its master; return one row per master."""
    r = RawTables(spark, root)
    target = f"{new_run_dir(spark, 'masters')}/CONSUMER_MASTER"
    registrations = feeds.registration_rows(r.consumer_feed)
    master_map(registrations, duplicate_links(r.consumer_feed)).write.parquet(target)
    return merged_consumers(registrations, spark.read.parquet(target), consumer_lifetime_value_df(r.store_txn, r.consumer_feed))


# --------------------------------------------------------------------------
# One account at two places
# --------------------------------------------------------------------------

OVERLAP_MINUTES = 10


def overlapping_sales(sales: DataFrame, minutes: int = OVERLAP_MINUTES) -> DataFrame:
    """Pairs of sales by one consumer at two merchants at most ``minutes`` apart.

    Time is cut into buckets as long as the limit, so the later sale of a pair
    is in the bucket of the earlier one or in the next.  Sales join on consumer
    and bucket: a consumer with many sales is spread over its buckets, and
    only sales close in time meet.
    """
    # Seconds since 1970 as a decimal, to the microsecond and free of time zones.
    at = (F.datediff(F.to_date("txn_ts"), F.lit("1970-01-01").cast("date")).cast("decimal(20,6)") * 86400
          + F.hour("txn_ts") * 3600 + F.minute("txn_ts") * 60 + F.expr("extract(SECOND FROM txn_ts)"))
    rows = sales.select("consumer_id", "txn_id", "merchant_id", "txn_ts", at.alias("at")).withColumn(
        "bucket", F.floor(F.col("at") / (60 * minutes)).cast("bigint"))
    first = rows.select("consumer_id", "bucket", F.col("txn_id").alias("first_txn_id"), F.col("merchant_id").alias("first_merchant_id"),
                        F.col("txn_ts").alias("first_ts"), F.col("at").alias("first_at"))
    second = rows.select("consumer_id", F.explode(F.array(F.col("bucket"), F.col("bucket") - 1)).alias("bucket"),
                         F.col("txn_id").alias("second_txn_id"), F.col("merchant_id").alias("second_merchant_id"), F.col("at").alias("second_at"))
    gap = F.col("second_at") - F.col("first_at")
    in_order = (gap > 0) | ((gap == 0) & (F.col("first_txn_id") < F.col("second_txn_id")))
    return (first.join(second, ["consumer_id", "bucket"])
            .filter(in_order & (gap <= 60 * minutes) & (F.col("first_merchant_id") != F.col("second_merchant_id")))
            .select("consumer_id", "first_txn_id", "second_txn_id", "first_merchant_id", "second_merchant_id", "first_ts",
                    F.floor(gap).cast("bigint").alias("gap_seconds")))


def overlapping_consumer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store sales that suggest a shared or copied loyalty account; the guest account is left out."""
    return overlapping_sales(feeds.known_buyer_sales(RawTables(spark, root).store_txn))


def _pair_count_fn(n_merchants: int):
    size = n_merchants

    def fold(batches):
        acc = np.zeros((size, size), dtype=np.int32)
        for pdf in batches:
            for idx in pdf["m"]:
                ix = np.asarray(idx, dtype=np.int64)
                if len(ix) > 1:
                    acc[np.ix_(ix, ix)] += 1
        a, b = np.nonzero(np.triu(acc, k=1))
        if len(a):
            yield pd.DataFrame({"a": a.astype("int32"), "b": b.astype("int32"), "shared": acc[a, b].astype("int64")})
    return fold


def merchant_pair_overlap_df(store_txn: DataFrame, k: int = 100) -> DataFrame:
    pairs = (feeds.known_buyer_sales(store_txn).select("consumer_id", "merchant_id").distinct())
    # Dense merchant index; one row per merchant seen in sales (bounded by the master).
    merchants = pairs.select("merchant_id").distinct()
    idx = merchants.withColumn("mi", (F.row_number().over(Window.orderBy("merchant_id")) - 1).cast("int"))
    n = idx.count()
    customers = pairs.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("customers"))
    per_consumer = (pairs.join(F.broadcast(idx), "merchant_id")
                    .groupBy("consumer_id").agg(F.sort_array(F.collect_set("mi")).alias("m")))
    partial = per_consumer.select("m").mapInPandas(_pair_count_fn(n), "a int, b int, shared long")
    shared = partial.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    ia = idx.select(F.col("mi").alias("a"), F.col("merchant_id").alias("merchant_a"))
    ib = idx.select(F.col("mi").alias("b"), F.col("merchant_id").alias("merchant_b"))
    ca = customers.select(F.col("merchant_id").alias("merchant_a"), F.col("customers").alias("ca"))
    cb = customers.select(F.col("merchant_id").alias("merchant_b"), F.col("customers").alias("cb"))
    j = (shared.join(F.broadcast(ia), "a").join(F.broadcast(ib), "b")
         .join(F.broadcast(ca), "merchant_a").join(F.broadcast(cb), "merchant_b"))
    j = j.select("merchant_a", "merchant_b", "shared",
                 (F.col("shared") / (F.col("ca") + F.col("cb") - F.col("shared"))).cast("double").alias("jaccard"))
    order = [F.col("shared").desc(), F.col("merchant_a").asc(), F.col("merchant_b").asc()]
    top = j.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "merchant_a", "merchant_b", "shared", "jaccard")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def household_components(spark: SparkSession, root: str) -> DataFrame:
    """Households of registered consumers sharing a zip and a family name."""
    return household_components_df(RawTables(spark, root).consumer_feed)


def near_duplicate_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Consumer pairs in one zip whose names are within edit distance 2."""
    return near_duplicate_consumers_df(RawTables(spark, root).consumer_feed)


def merchant_pair_overlap(spark: SparkSession, root: str) -> DataFrame:
    """The 100 merchant pairs sharing the most store customers."""
    return merchant_pair_overlap_df(RawTables(spark, root).store_txn)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_NAME_KEYS_SQL = r""",
name_keys AS (
  SELECT consumer_id,
         CASE WHEN regexp_full_match(zip, '[0-9]{5}(-[0-9]{4})?') THEN left(zip, 5) END AS zip5,
         CASE WHEN consumer_name IS NOT NULL THEN lower(regexp_replace(trim(consumer_name), ' +', ' ', 'g')) END AS norm
  FROM regis_rows),
fam AS (SELECT *, CASE WHEN coalesce(norm, '') <> '' THEN string_split(norm, ' ')[-1] END AS family FROM name_keys)"""

HOUSEHOLD_COMPONENTS_SQL = feeds.with_sql(feeds.REGISTRATION_SQL) + _NAME_KEYS_SQL + r"""
SELECT consumer_id, min(consumer_id) OVER w AS household_id, count(*) OVER w AS household_size
FROM fam WHERE zip5 IS NOT NULL AND family IS NOT NULL
WINDOW w AS (PARTITION BY zip5, family)
QUALIFY count(*) OVER w >= 2"""

MERCHANT_PAIR_OVERLAP_SQL = feeds.with_sql(feeds.STORE_SALES_SQL) + r""",
mc AS (SELECT DISTINCT merchant_id, consumer_id FROM known_sales),
cnt AS (SELECT merchant_id, count(*) AS c FROM mc GROUP BY 1),
pairs AS (SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b, count(*) AS shared
          FROM mc a JOIN mc b ON a.consumer_id = b.consumer_id AND a.merchant_id < b.merchant_id GROUP BY 1, 2)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY shared DESC, merchant_a, merchant_b) AS INT) AS rank,
         merchant_a, merchant_b, shared, shared / (ca.c + cb.c - shared) AS jaccard
  FROM pairs JOIN cnt ca ON ca.merchant_id = merchant_a JOIN cnt cb ON cb.merchant_id = merchant_b)
WHERE rank <= 100"""

OVERLAPPING_CONSUMER_SALES_SQL = feeds.with_sql(feeds.STORE_SALES_SQL) + r"""
SELECT a.consumer_id, a.txn_id AS first_txn_id, b.txn_id AS second_txn_id, a.merchant_id AS first_merchant_id,
       b.merchant_id AS second_merchant_id, a.txn_ts AS first_ts,
       CAST(floor((epoch_us(b.txn_ts) - epoch_us(a.txn_ts)) / 1000000) AS BIGINT) AS gap_seconds
FROM known_sales a JOIN known_sales b ON a.consumer_id = b.consumer_id AND a.merchant_id <> b.merchant_id
 AND b.txn_ts BETWEEN a.txn_ts AND a.txn_ts + INTERVAL 10 MINUTE
 AND (b.txn_ts > a.txn_ts OR b.txn_id > a.txn_id)"""
