"""Ranges answered from daily summaries against exact answers."""

import datetime as dt
from bisect import bisect_left, bisect_right
from math import ceil

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from starload.plans import feeds, sketches
from starload.tables import RawTables


def assert_close(row, sales):
    """``sales`` holds (day, consumer, amount) of the row's range."""
    assert row.txn_count == len(sales)
    exact = len({c for _, c, _ in sales if c is not None})
    assert abs(row.approx_consumers - exact) <= 0.05 * exact
    amounts = sorted(a for _, _, a in sales)
    for share, found in ((0.5, row.approx_median), (0.9, row.approx_p90)):
        first, last, wanted = bisect_left(amounts, found) + 1, bisect_right(amounts, found), ceil(share * len(amounts))
        off = max(1, 0.02 * len(amounts))
        assert first <= last and first - off <= wanted <= last + off


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trailing_ranges_stay_within_their_errors(spark, name):
    rows = feeds.store_sales(RawTables(spark, data_dir(name)).store_txn).select(F.to_date("txn_ts"), "consumer_id", "amount").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r[0], []).append(tuple(r))
    found = sketches.daily_sketch_store(spark, data_dir(name)).collect()
    assert {(r.last_day, r.days) for r in found} == {(d, n) for d in by_day for n in (7, 28, 91)} and len(found) == 3 * len(by_day)
    for r in found:
        assert_close(r, [s for back in range(r.days) for s in by_day.get(r.last_day - dt.timedelta(back), [])])


def test_renewing_a_date_replaces_its_summary_only(spark, scratch):
    # Sales made up for the test; the second day is corrected and the third one loses its only sale.
    schema = "txn_ts timestamp_ntz, consumer_id long, amount decimal(18,2)"
    day = [dt.datetime(2024, 1, d, 23, 59) for d in (1, 2, 3)]
    before = spark.createDataFrame([(day[0], 1, 5), (day[1], 1, 7), (day[2], None, 9)], schema.replace("decimal(18,2)", "int"))
    after = spark.createDataFrame([(day[0], 8, 99), (day[1], 2, 70), (day[1], 3, 71)], schema.replace("decimal(18,2)", "int"))
    store = sketches.SketchStore(spark, scratch + "/store")
    store.renew(before)
    store.renew(after, [day[1].date(), day[2].date()])
    found = {r.day.day: (r.txn_count, r.approx_consumers, int(r.approx_median)) for r in sketches.merged(store.read(), "day").collect()}
    assert found == {1: (1, 1.0, 5), 2: (2, 2.0, 70)}
    whole = sketches.merged(store.read().filter("day between '2024-01-01' and '2024-01-02'")).first()
    assert (whole.txn_count, whole.approx_consumers, int(whole.approx_p90)) == (3, 3.0, 71)
