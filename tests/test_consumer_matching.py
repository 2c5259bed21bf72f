"""Masters of repeated registrations and overlapping sales against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from starload.plans import feeds, matching, sales
from starload.tables import RawTables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_consumer_has_one_master(spark, name):
    r = RawTables(spark, data_dir(name))
    lifetime = {x.consumer_id: x for x in sales.consumer_lifetime_value_df(r.store_txn, r.consumer_feed).collect()}
    registered = {x.consumer_id: x for x in feeds.registration_rows(r.consumer_feed).collect()}
    group = {c: {c} for c in registered}
    for pair in matching.near_duplicate_consumers_df(r.consumer_feed).collect():
        both = group[pair.consumer_a] | group[pair.consumer_b]
        for c in both:
            group[c] = both
    expected = []
    for members in {frozenset(g) for g in group.values()}:
        latest = max((registered[c] for c in members), key=lambda x: (x.file_date, x.consumer_id))
        expected.append((min(members), sorted(members), latest.consumer_name, latest.segment, latest.zip,
                         sum(lifetime[c].txn_count for c in members), sum(lifetime[c].spend for c in members)))
    found = matching.resolve_duplicate_consumers(spark, data_dir(name))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_links_through_others_count(spark):
    people = spark.createDataFrame([(i,) for i in range(10)], "consumer_id long")
    pairs = spark.createDataFrame([(7, 3), (3, 9), (9, 5), (1, 2), (1, 2)], "consumer_a long, consumer_b long")
    found = dict(map(tuple, matching.master_map(people, pairs).collect()))
    assert found == {0: 0, 1: 1, 2: 1, 3: 3, 4: 4, 5: 3, 6: 6, 7: 3, 8: 8, 9: 3}
    none = matching.master_map(people, pairs.filter(F.lit(False)))
    assert all(a == b for a, b in none.collect())


def test_overlapping_sales_at_bucket_edges(spark):
    # Sales made up for the test: around midnight, exactly ten minutes apart, a microsecond more, and at one instant.
    base = dt.datetime(2024, 3, 30, 23, 50)
    moves = [0, 0, 1, 599.999999, 600, 600.000001, 1199, 1200, 1200, 86400, 87000]
    rows = [(7 if i != 6 else 8, i, i % 3, base + dt.timedelta(seconds=s)) for i, s in enumerate(moves)]
    expected = sorted((a[0], a[1], b[1], a[2], b[2], a[3], int((b[3] - a[3]).total_seconds()))
                      for a in rows for b in rows if a[0] == b[0] and a[2] != b[2] and (a[3], a[1]) < (b[3], b[1])
                      and b[3] - a[3] <= dt.timedelta(minutes=10))
    sales = spark.createDataFrame(rows, "consumer_id long, txn_id long, merchant_id long, txn_ts timestamp_ntz")
    assert sorted(map(tuple, matching.overlapping_sales(sales).collect())) == expected and len(expected) > 5


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_brute_force(spark):
    # Names made up for the test: all strings of one to six letters from a small set, and longer ones.
    draw = random.Random(5)
    texts = {"".join(draw.choices("abc", k=draw.randint(0, 9))) for _ in range(400)}
    names = [(i, "12345" if i % 2 else "54321", t) for i, t in enumerate(sorted(texts))]
    expected = sorted((a[0], b[0], _edits(a[2], b[2])) for a in names for b in names
                      if a[0] < b[0] and a[1] == b[1] and _edits(a[2], b[2]) <= 2)
    found = matching.similar_names(spark.createDataFrame(names, "name_id long, zip5 string, norm string"))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 500


def _registrations(spark, names):
    return spark.createDataFrame([(str(i), n, "12345", "landing/cp/cp_consumers_20240101_n00.psv") for i, n in enumerate(names)],
                                 "consumer_id string, consumer_name string, zip string, file_name string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("segment", "registered_on", "child_id", "child_name", "child_birth_date")])


def test_equal_names_link_to_the_first_only(spark):
    # Consumers made up for the test.
    feed = _registrations(spark, ["Ann Lee"] * 30 + ["Ann  LEA"] * 30)
    assert matching.near_duplicate_consumers_df(feed).count() == 60 * 59 // 2
    links = matching.duplicate_links(feed)
    assert links.count() == 59
    people = spark.range(60).select(F.col("id").alias("consumer_id"))
    assert {r.master_id for r in matching.master_map(people, links).collect()} == {0}


def test_exploded_names_are_not_broadcast(spark):
    plan = matching.near_duplicate_consumers_df(_registrations(spark, ["Ann Lee", "Ann Lea"]))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
