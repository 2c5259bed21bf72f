"""Looking up transactions in staged history reads only what may hold them."""

from pyspark.sql import functions as F

from helpers import data_dir
from starload.plans import staging
from starload.sources.files import read_staged
from starload.tables import RawTables


def rows_scanned(frame):
    """Rows that the file scan of an executed query handed on."""
    plan = frame._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookup_skips_dates_without_the_transactions(spark, scratch):
    # Versions made up for the test: every date holds ids from the whole range, so ranges alone exclude nothing.
    days = spark.range(40_000).select(
        F.expr("id * 7919 % 1000003").alias("txn_id"), *[F.lit(None).cast("string").alias(c) for c in staging.STORE_COLUMNS[1:-1]],
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id % 20 as int))").alias("updated_at"))
    staging.stage_store_history(days, scratch)
    staged = read_staged(spark, scratch, "SB")
    few = [r.txn_id for r in staged.filter("ins_ts = '2024-01-03'").orderBy("txn_id").limit(30).collect()]
    found = staging.find_staged(staged, "txn_id", [*few, few[0], -5])
    assert sorted(r.txn_id for r in found.collect()) == few
    assert rows_scanned(found) <= 4 * 2000 < 40_000


def test_lists_may_be_empty_repeat_ids_or_name_none(spark, scratch):
    store = RawTables(spark, data_dir("odd")).store_txn
    for _ in range(2):    # staging the same dates again changes nothing
        staging.stage_store_history(store, scratch)
    staged = read_staged(spark, scratch, "SB")
    assert staged.count() == store.count()
    one = store.first().txn_id
    assert staging.find_staged(staged, "txn_id", []).count() == 0
    assert staging.find_staged(staged, "txn_id", [one, one, -1]).count() == store.filter(F.col("txn_id") == one).count()
