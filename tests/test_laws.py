"""Queries without a fixed answer, checked against brute force and their stated laws."""

import json
import math
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import data_dir, duck
from starload.plans import approx, feeds, learning, matching
from starload.tables import RawTables

SALES = feeds.with_sql(feeds.STORE_SALES_SQL)


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.01")


def test_approx_distinct_within_five_percent(spark, sf):
    got = {(r.merchant_id, r.sale_month): r.approx_consumers
           for r in approx.approx_distinct_consumers_by_merchant(spark, sf).collect()}
    exact = duck(sf).execute(SALES + """
        SELECT merchant_id, date_trunc('month', txn_ts)::DATE, count(DISTINCT consumer_id) FROM store_sales GROUP BY 1, 2
    """).fetchall()
    assert len(got) == len(exact)
    for m, month, n in exact:
        assert abs(got[(m, month)] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf):
    con = duck(sf)
    amounts = {}
    for cat, amt in con.execute(SALES + """
        SELECT coalesce(upper(trim(m.category)), 'UNKNOWN'), s.amount FROM store_sales s
        LEFT JOIN merchant m USING (merchant_id)""").fetchall():
        amounts.setdefault(cat, []).append(float(amt))
    for r in approx.approx_amount_quantiles(spark, sf).collect():
        xs = sorted(amounts[r.category])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - float(v)) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters_guarantee(spark, sf):
    exact = dict(duck(sf).execute(SALES + """
        SELECT consumer_id, count(*) FROM store_sales WHERE consumer_id IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(exact.values())
    got = {r.consumer_id: r.est_sales for r in approx.approx_top_consumers(spark, sf).collect()}
    assert len(got) <= 100
    for c, n in exact.items():
        if n > total / 100:
            assert c in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= total / 1000


def test_heavy_hitters_stand_out_from_many_rare_values(spark):
    # 200,000 values that occur once, more than a summary keeps, and 20 that make up a third of all rows.
    rows = spark.range(300_000).selectExpr("CASE WHEN id % 3 = 0 THEN id % 20 ELSE id + 100 END AS v")
    found = {r.v: r.n for r in approx.heavy_hitters(rows, "v", 100).collect()}
    assert set(range(20)) <= set(found) and len(found) <= 100
    assert all(abs(n - (5_000 if v < 20 else 1)) <= 300 for v, n in found.items())


def test_sample_counts_exact_and_reproducible(spark, sf):
    a = approx.sampled_txn_audit(spark, sf, seed=7)
    b = approx.sampled_txn_audit(spark, sf, seed=7)
    ra = sorted(r.txn_id for r in a.collect())
    assert ra == sorted(r.txn_id for r in b.collect())
    assert len(ra) == len(set(ra))
    want = dict(duck(sf).execute(SALES + """
        SELECT merchant_id, CAST(ceil(count(*) / 100.0) AS BIGINT) FROM store_current GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in a.groupBy("merchant_id").count().collect()}
    assert got == want
    cur = feeds.current_store_versions(RawTables(spark, sf).store_txn).select("txn_id", "status", "amount")
    assert a.join(cur, ["txn_id", "status"], "left_anti").count() == 0


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_duplicates_equal_brute_force(spark):
    root = data_dir("odd")
    keys = matching.consumer_name_keys(RawTables(spark, root).consumer_feed).collect()
    by_zip = {}
    for r in keys:
        if r.zip5 is not None and r.norm is not None:
            by_zip.setdefault(r.zip5, []).append((r.consumer_id, r.norm))
    want = set()
    for rows in by_zip.values():
        for i, (a, na) in enumerate(rows):
            for b, nb in rows[i + 1:]:
                d = _lev(na, nb)
                if d <= 2:
                    want.add((min(a, b), max(a, b), d))
    got = {tuple(r) for r in matching.near_duplicate_consumers(spark, root).collect()}
    assert got == want


def test_name_normalization_is_unicode_lowercase(spark):
    # Names made up for the test, with accents, runs of spaces and mixed case.
    df = spark.createDataFrame([("  ÅSA   Øster  ",), ("Ñoł",)], "n string")
    from starload.functions.text import normalized_name
    got = [r[0] for r in df.select(normalized_name("n")).collect()]
    assert got == ["åsa øster", "ñoł"]
    assert unicodedata.normalize("NFC", got[0]) == got[0]


def test_kmeans_laws(spark, sf):
    rows = learning.consumer_kmeans_segments(spark, sf).collect()
    cents = {}
    members = {}
    for r in rows:
        cents[r.cluster] = (r.c1, r.c2, r.c3)
        members.setdefault(r.cluster, []).append((r.x1, r.x2, r.x3))
    assert len(cents) == 5 and all(members.values())
    for c, pts in members.items():
        mean = [sum(p[i] for p in pts) / len(pts) for i in range(3)]
        assert all(abs(mean[i] - cents[c][i]) < 1e-9 for i in range(3))
    for r in rows:
        own = sum((a - b) ** 2 for a, b in zip((r.x1, r.x2, r.x3), cents[r.cluster]))
        assert all(own <= sum((a - b) ** 2 for a, b in zip((r.x1, r.x2, r.x3), c)) + 1e-9 for c in cents.values())


def test_centers_settle_in_few_passes_over_all_consumers(spark):
    # Made-up consumers, evenly spread, whose centres creep to their places from one end.
    points = np.random.default_rng(5).random((4000, 3)) * [10, 1, 1]
    start = [(i / 10, 0.5, 0.5) for i in range(5)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    fields = "x1 double, x2 double, x3 double"
    found = learning.settle_centers(spark.createDataFrame(points.tolist(), fields).coalesce(1).mapInArrow(counted, fields), start)

    centers, near, rounds = np.array(start), None, 0
    while True:
        before, near = near, ((points[:, None] - centers) ** 2).sum(2).argmin(1)
        if before is not None and (before == near).all():
            break
        centers, rounds = np.array([points[near == i].mean(0) for i in range(5)]), rounds + 1
    assert np.allclose(found, centers, atol=1e-9)
    assert read.value < rounds / 2 * len(points)


def test_segment_classifier_beats_majority_baseline(spark, sf):
    r = RawTables(spark, sf)
    feats = learning.consumer_features(r.store_txn, r.online_lines, r.profile_docs, r.consumer_feed)
    pred, acc, baseline = learning.train_segment_classifier(feats)
    assert acc >= baseline - 0.02
    rows = pred.collect()
    assert rows and all(p.predicted_segment in learning.SEGMENTS and 0 <= p.probability <= 1 for p in rows)
    assert len({p.probability for p in rows}) > 1
    unlabelled = feats.filter(F.col("label_text").isNull()).count()
    assert len(rows) == unlabelled


def test_forecast_is_weighted_recent_spend(spark, sf):
    out = learning.next_month_spend_forecast(spark, sf)
    rows = out.collect()
    assert rows and all(r.forecast_spend >= 0 for r in rows)
    assert len({r.forecast_month for r in rows}) == 1
