"""Store and online sales reports of the mart.

Every report starts from the typed feed views in :mod:`starload.plans.feeds`
(current store versions, store sales, online orders, registrations).  The
merchant master is small (a store master holds a few thousand stores at most), so it
is broadcast to the sales instead of shuffling the sales to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import text as T
from starload.operators.ranking import equal_groups, with_global_position
from starload.operators.skew import join_splitting_hot_keys
from starload.plans import feeds
from starload.plans.feeds import GUEST_CONSUMER_ID
from starload.session import shared_root
from starload.tables import RawTables

MONEY = "decimal(28,2)"
RFM_REFERENCE_DATE = "2025-01-01"   # recency and ages are measured to this day
AGE_REFERENCE_DATE = "2025-01-01"


def _money_sum(c: str = "amount"):
    return F.sum(c).cast(MONEY)


def _sale_month(ts: str = "txn_ts"):
    return F.trunc(F.to_date(ts), "month")


def with_category(sales: DataFrame, merchant: DataFrame) -> DataFrame:
    """Sales with their merchant's category, trimmed and upper-cased; UNKNOWN
    when the category is NULL or the merchant is not in the master."""
    m = F.broadcast(merchant.select("merchant_id", T.upper_trim("category").alias("_cat")))
    return (sales.join(m, "merchant_id", "left")
            .withColumn("category", F.coalesce(F.col("_cat"), F.lit("UNKNOWN"))).drop("_cat"))


def _normalized_payment(c: str = "payment_type"):
    return F.coalesce(T.upper_trim(c), F.lit("UNKNOWN"))


# --------------------------------------------------------------------------
# Reports over DataFrames
# --------------------------------------------------------------------------

def daily_sales_by_merchant_df(store_txn: DataFrame) -> DataFrame:
    s = feeds.store_sales(store_txn)
    return s.groupBy("merchant_id", F.to_date("txn_ts").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("txn_count"), _money_sum().alias("revenue"),
        F.sum("item_count").cast("bigint").alias("items"),
        F.countDistinct("consumer_id").alias("consumers"))


def monthly_category_rollup_df(store_txn: DataFrame, merchant: DataFrame) -> DataFrame:
    s = with_category(feeds.store_sales(store_txn), merchant).withColumn("sale_month", _sale_month())
    return s.rollup("category", "sale_month").agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("txn_count"))


def sales_cube_df(store_txn: DataFrame, merchant: DataFrame) -> DataFrame:
    s = with_category(feeds.store_sales(store_txn), merchant).withColumn("payment_type", _normalized_payment())
    return s.cube("category", "payment_type").agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("txn_count"))


def top_merchants_by_revenue_df(store_txn: DataFrame, merchant: DataFrame, k: int = 10) -> DataFrame:
    rev = feeds.store_sales(store_txn).groupBy("merchant_id").agg(_money_sum().alias("revenue"))
    # A top-k: each task keeps its best k, only those reach the final merge.
    top = rev.orderBy(F.col("revenue").desc(), F.col("merchant_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("merchant_id").asc())).cast("int"))
    names = F.broadcast(merchant.select("merchant_id", "merchant_name"))
    return ranked.join(names, "merchant_id", "left").select("rank", "merchant_id", "merchant_name", "revenue")


def top_consumers_per_month_df(store_txn: DataFrame, k: int = 3) -> DataFrame:
    s = feeds.known_buyer_sales(store_txn)
    spend = s.groupBy(_sale_month().alias("sale_month"), "consumer_id").agg(_money_sum().alias("spend"))
    w = Window.partitionBy("sale_month").orderBy(F.col("spend").desc(), F.col("consumer_id").asc())
    # row_number <= k is planned with a partial group limit before the shuffle.
    return (spend.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("sale_month", "rank", "consumer_id", "spend"))


def consumer_lifetime_value_df(store_txn: DataFrame, consumer_feed: DataFrame) -> DataFrame:
    per = feeds.store_sales(store_txn).filter(F.col("consumer_id").isNotNull()).groupBy("consumer_id").agg(
        F.min(F.to_date("txn_ts")).alias("first_sale"), F.max(F.to_date("txn_ts")).alias("last_sale"),
        F.count(F.lit(1)).alias("txn_count"), _money_sum().alias("spend"))
    reg = feeds.registered_consumers(consumer_feed)
    return reg.join(per, "consumer_id", "left").select(
        "consumer_id", "first_sale", "last_sale",
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("spend", F.lit(0).cast(MONEY)).cast(MONEY).alias("spend"))


def _purchase_window():
    return Window.partitionBy("consumer_id").orderBy("txn_ts", "txn_id")


def purchase_gaps_df(store_txn: DataFrame) -> DataFrame:
    s = feeds.known_buyer_sales(store_txn).select("txn_id", "consumer_id", "txn_ts")
    prev = F.lag(F.to_date("txn_ts")).over(_purchase_window())
    return s.select("txn_id", "consumer_id", "txn_ts",
                    F.datediff(F.to_date("txn_ts"), prev).cast("int").alias("gap_days"))


def running_spend_df(store_txn: DataFrame) -> DataFrame:
    s = feeds.known_buyer_sales(store_txn).select("txn_id", "consumer_id", "txn_ts", "amount")
    w = _purchase_window()
    return s.select(
        "txn_id", "consumer_id",
        F.row_number().over(w).cast("bigint").alias("purchase_no"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY).alias("cumulative_spend"))


def _month_index(d):
    return F.year(d) * 12 + F.month(d)


def monthly_cohort_retention_df(store_txn: DataFrame) -> DataFrame:
    active = feeds.known_buyer_sales(store_txn).select("consumer_id", _sale_month().alias("m")).distinct()
    cohort = active.groupBy("consumer_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohort, "consumer_id")
    per = j.groupBy("cohort_month", (_month_index(F.col("m")) - _month_index(F.col("cohort_month")))
                    .cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    return per.join(sizes, "cohort_month").select("cohort_month", "months_since", "active", "cohort_size")


def rfm_scores_df(store_txn: DataFrame) -> DataFrame:
    per = feeds.known_buyer_sales(store_txn).groupBy("consumer_id").agg(
        F.datediff(F.lit(RFM_REFERENCE_DATE).cast("date"), F.max(F.to_date("txn_ts"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), _money_sum().alias("monetary"))
    shared_root(store_txn.sparkSession)
    per = per.checkpoint(eager=True)
    n = F.lit(per.count())
    scored = per
    for score, order in (("r_score", [F.col("recency_days").desc(), F.col("consumer_id").asc()]),
                         ("f_score", [F.col("frequency").asc(), F.col("consumer_id").asc()]),
                         ("m_score", [F.col("monetary").asc(), F.col("consumer_id").asc()])):
        pos = with_global_position(per.select("consumer_id", "recency_days", "frequency", "monetary"),
                                   order, "pos")
        pos = pos.select("consumer_id", equal_groups(F.col("pos"), n, 5).alias(score))
        scored = scored.join(pos, "consumer_id")
    return scored.select("consumer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def orphan_transactions_df(store_txn: DataFrame, consumer_feed: DataFrame) -> DataFrame:
    cur = feeds.current_store_versions(store_txn).filter(F.col("consumer_id").isNotNull())
    reg = feeds.registered_consumers(consumer_feed)
    return join_splitting_hot_keys(cur, reg, "consumer_id", "left_anti", feeds.HOT_CONSUMER_IDS).select(
        "txn_id", "consumer_id", "merchant_id", "txn_ts", "status")


def _store_consumer_ids(store_txn: DataFrame) -> DataFrame:
    return store_txn.select("consumer_id").filter(F.col("consumer_id").isNotNull()).distinct()


def inactive_consumers_df(store_txn: DataFrame, online_lines: DataFrame, consumer_feed: DataFrame) -> DataFrame:
    online = feeds.online_orders(online_lines, require_consumer=True).select("consumer_id")
    active = _store_consumer_ids(store_txn).unionByName(online).distinct()
    return feeds.registered_consumers(consumer_feed).join(active, "consumer_id", "left_anti")


def cross_channel_consumers_df(store_txn: DataFrame, online_lines: DataFrame) -> DataFrame:
    store = (feeds.store_sales(store_txn)
             .filter(F.col("consumer_id").isNotNull() & (F.col("consumer_id") != GUEST_CONSUMER_ID))
             .groupBy("consumer_id").agg(F.count(F.lit(1)).alias("store_sales")))
    online = (feeds.online_orders(online_lines, require_consumer=True)
              .filter(F.col("consumer_id") != GUEST_CONSUMER_ID)
              .groupBy("consumer_id").agg(F.countDistinct("txn_id").alias("online_orders")))
    return store.join(online, "consumer_id").select("consumer_id", "store_sales", "online_orders")


def online_only_consumers_df(store_txn: DataFrame, online_lines: DataFrame) -> DataFrame:
    online = (feeds.online_orders(online_lines, require_consumer=True)
              .filter(F.col("consumer_id") != GUEST_CONSUMER_ID)
              .groupBy("consumer_id").agg(F.countDistinct("txn_id").alias("online_orders")))
    return online.join(_store_consumer_ids(store_txn), "consumer_id", "left_anti")


def duplicate_transactions_df(store_txn: DataFrame) -> DataFrame:
    return (store_txn.groupBy(*feeds.STORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1).select("txn_id", "updated_at", "copies"))


def late_arrivals_df(online_lines: DataFrame, min_days: int = 2) -> DataFrame:
    d = feeds.online_data_lines(online_lines).select(
        "file_name", "line_no", F.col("txn_id"), T.iso_date("txn_date", trim=True).alias("txn_date"), "file_date")
    d = d.withColumn("days_late", F.datediff("file_date", "txn_date").cast("int"))
    return d.filter(F.col("days_late") >= min_days).select(
        "file_name", "line_no", "txn_id", "txn_date", "file_date", "days_late")


def _integrity(relation: str, refs: DataFrame, parents: DataFrame) -> DataFrame:
    """Reference rows, those without a parent, and their distinct keys.

    References are first counted per key (a map-side aggregate, so a key
    used by a third of the rows is one row here), and only the per-key counts
    meet the parent keys.
    """
    per_key = refs.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    p = parents.select("key").distinct().withColumn("found", F.lit(True))
    j = per_key.join(p, "key", "left")
    missing = F.col("found").isNull()
    return j.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ref_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.count(F.when(missing, 1)).alias("missing_keys"),
    ).select(F.lit(relation).alias("relation"), "ref_rows", "missing_rows", "missing_keys")


def referential_integrity_check_df(store_txn: DataFrame, online_lines: DataFrame, consumer_feed: DataFrame,
                                   merchant: DataFrame) -> DataFrame:
    merchants = merchant.select(F.col("merchant_id").alias("key"))
    registered = feeds.registered_consumers(consumer_feed).select(F.col("consumer_id").alias("key"))
    store_m = store_txn.select(F.col("merchant_id").alias("key")).filter(F.col("key").isNotNull())
    store_c = store_txn.select(F.col("consumer_id").alias("key")).filter(F.col("key").isNotNull())
    online_m = (feeds.online_data_lines(online_lines).select(T.digits_id("merchant_id").alias("key"))
                .filter(F.col("key").isNotNull()))
    child_c = (consumer_feed.filter(T.digits_id("child_id").isNotNull())
               .select(T.digits_id("consumer_id").alias("key")).filter(F.col("key").isNotNull()))
    parts = [
        _integrity("store_merchant", store_m, merchants),
        _integrity("store_consumer", store_c, registered),
        _integrity("online_merchant", online_m, merchants),
        _integrity("child_consumer", child_c, registered),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refund_rate_by_merchant_df(store_txn: DataFrame) -> DataFrame:
    cur = feeds.current_store_versions(store_txn).filter(F.col("status").isin("COMPLETED", "REFUNDED"))
    return cur.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("settled"), F.count(F.when(F.col("status") == "REFUNDED", 1)).alias("refunded"),
    ).withColumn("refund_rate", (F.col("refunded") / F.col("settled")).cast("double"))


def spend_by_child_count_df(store_txn: DataFrame, consumer_feed: DataFrame) -> DataFrame:
    reg = feeds.registered_consumers(consumer_feed)
    kids = feeds.children_per_consumer(consumer_feed)
    spend = (feeds.store_sales(store_txn).filter(F.col("consumer_id").isNotNull())
             .groupBy("consumer_id").agg(_money_sum().alias("spend")))
    j = reg.join(kids, "consumer_id", "left").join(spend, "consumer_id", "left")
    return j.groupBy(F.coalesce("children", F.lit(0)).cast("int").alias("children")).agg(
        F.count(F.lit(1)).alias("consumers"), F.count("spend").alias("buyers"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"))


def sales_by_zip3_df(store_txn: DataFrame, consumer_feed: DataFrame) -> DataFrame:
    # Sales are summed per consumer before meeting the registrations, so the
    # join is one row per consumer on each side however hot a consumer is.
    per = (feeds.store_sales(store_txn).filter(F.col("consumer_id").isNotNull()).groupBy("consumer_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("rev")))
    regis = feeds.registration_rows(consumer_feed).select("consumer_id", "zip")
    j = per.join(regis, "consumer_id")
    zip3 = F.when(F.col("zip").rlike(T.ZIP5_OR_ZIP9), F.col("zip").substr(1, 3)).otherwise(F.lit("UNKNOWN"))
    return j.groupBy(zip3.alias("zip3")).agg(
        F.count(F.lit(1)).alias("consumers"), F.sum("n").cast("bigint").alias("txn_count"),
        F.sum("rev").cast(MONEY).alias("revenue"))


def merchant_category_share_df(store_txn: DataFrame, merchant: DataFrame) -> DataFrame:
    rev = feeds.store_sales(store_txn).groupBy("merchant_id").agg(_money_sum().alias("revenue"))
    rev = with_category(rev, merchant)
    # Windows over one row per merchant: bounded by the size of the merchant master.
    w = Window.partitionBy("category")
    rank_w = w.orderBy(F.col("revenue").desc(), F.col("merchant_id").asc())
    return rev.select(
        "merchant_id", "category", "revenue",
        (F.col("revenue").cast("double") / F.sum("revenue").over(w).cast("double")).alias("share"),
        F.row_number().over(rank_w).cast("int").alias("rank_in_category"))


def merchant_lower_median(sales: DataFrame) -> DataFrame:
    """Per merchant the smallest amount m with at least half of its sales <= m.

    Sales are first collapsed to (merchant, amount, count), so the ordered
    running count per merchant runs over distinct amounts, not over rows.
    """
    hist = sales.groupBy("merchant_id", "amount").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("merchant_id").orderBy("amount")
    cum = hist.select("merchant_id", "amount",
                      F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                      F.sum("c").over(Window.partitionBy("merchant_id")).alias("n"))
    return (cum.filter(F.col("cum") * 2 >= F.col("n"))
            .groupBy("merchant_id").agg(F.min("amount").alias("merchant_median")))


def outlier_transactions_df(store_txn: DataFrame, factor: int = 10) -> DataFrame:
    s = feeds.store_sales(store_txn)
    med = merchant_lower_median(s)
    return (s.join(F.broadcast(med), "merchant_id")
            .filter(F.col("amount") > F.col("merchant_median") * factor)
            .select("txn_id", "merchant_id", "amount", "merchant_median",
                    (F.col("amount").cast("double") / F.col("merchant_median").cast("double")).alias("ratio")))


def txn_status_history_df(store_txn: DataFrame) -> DataFrame:
    versions = store_txn.select("txn_id", "updated_at", "status", "amount").dropDuplicates(["txn_id", "updated_at"])
    g = versions.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("status", "updated_at").alias("first_status"),
        F.max_by("status", "updated_at").alias("final_status"),
        F.min_by("amount", "updated_at").alias("first_amount"),
        F.max_by("amount", "updated_at").alias("last_amount"),
        F.max("updated_at").alias("last_update"))
    return g.filter(F.col("versions") >= 2).select(
        "txn_id", "versions", "first_status", "final_status",
        (~F.col("first_amount").eqNullSafe(F.col("last_amount"))).alias("amount_changed"), "last_update")


def age_in_years(birth, on: str):
    ref = F.lit(on).cast("date")
    before_birthday = (F.month(ref) < F.month(birth)) | (
        (F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth)))
    return F.year(ref) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def child_age_bands_df(consumer_feed: DataFrame) -> DataFrame:
    c = feeds.child_rows(consumer_feed)
    age = age_in_years(F.col("child_birth_date"), AGE_REFERENCE_DATE)
    band = (F.when(F.col("child_birth_date").isNull(), "UNKNOWN").when(age < 3, "0-2").when(age <= 5, "3-5")
            .when(age <= 12, "6-12").when(age <= 17, "13-17").otherwise("18+"))
    return c.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("children"), F.countDistinct("consumer_id").alias("households"))


def weekday_hour_sales_df(store_txn: DataFrame) -> DataFrame:
    s = feeds.store_sales(store_txn)
    weekday = ((F.dayofweek("txn_ts") + 5) % 7 + 1).cast("int")
    return s.groupBy(weekday.alias("weekday"), F.hour("txn_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("txn_count"), _money_sum().alias("revenue"))


def payment_mix_by_segment_df(store_txn: DataFrame, consumer_feed: DataFrame) -> DataFrame:
    # Counted per (consumer, payment type) first: the join then carries a
    # handful of rows per consumer, not one per sale.
    per = feeds.store_sales(store_txn).groupBy("consumer_id", _normalized_payment().alias("payment_type")).agg(
        F.count(F.lit(1)).alias("n"))
    regis = feeds.registration_rows(consumer_feed).select("consumer_id", "segment")
    j = join_splitting_hot_keys(per, regis, "consumer_id", "left")
    g = j.groupBy(F.coalesce(T.upper_trim("segment"), F.lit("UNKNOWN")).alias("segment"), "payment_type").agg(
        F.sum("n").cast("bigint").alias("txn_count"))
    # The window runs over the aggregated (segment, payment type) rows only.
    return g.withColumn("share", (F.col("txn_count") / F.sum("txn_count").over(Window.partitionBy("segment")))
                        .cast("double"))


def monthly_growth_by_category_df(store_txn: DataFrame, merchant: DataFrame) -> DataFrame:
    s = with_category(feeds.store_sales(store_txn), merchant)
    m = s.groupBy("category", _sale_month().alias("sale_month")).agg(_money_sum().alias("revenue"))
    prev = m.select("category", F.add_months("sale_month", 1).alias("sale_month"),
                    F.col("revenue").alias("prev_revenue"))
    j = m.join(prev, ["category", "sale_month"], "left")
    return j.select("category", "sale_month", "revenue", "prev_revenue",
                    ((F.col("revenue") - F.col("prev_revenue")).cast("double")
                     / F.col("prev_revenue").cast("double")).alias("growth"))


def new_vs_returning_sales_df(store_txn: DataFrame) -> DataFrame:
    s = feeds.known_buyer_sales(store_txn).withColumn("sale_month", _sale_month())
    first = s.groupBy("consumer_id").agg(F.min("sale_month").alias("first_month"))
    j = s.join(first, "consumer_id")
    kind = F.when(F.col("sale_month") == F.col("first_month"), "new").otherwise("returning")
    return j.groupBy("sale_month", kind.alias("buyer_type")).agg(
        F.countDistinct("consumer_id").alias("consumers"), F.count(F.lit(1)).alias("txn_count"),
        _money_sum().alias("revenue"))


def guest_share_by_merchant_df(store_txn: DataFrame) -> DataFrame:
    s = feeds.store_sales(store_txn)
    return s.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("consumer_id") == GUEST_CONSUMER_ID, 1)).alias("guest_sales"),
        F.count(F.when(F.col("consumer_id").isNull(), 1)).alias("anonymous_sales"),
    ).withColumn("guest_share", (F.col("guest_sales") / F.col("txn_count")).cast("double"))


def sales_after_merchant_close_df(store_txn: DataFrame, merchant: DataFrame) -> DataFrame:
    closed = F.broadcast(merchant.filter(F.col("closed_on").isNotNull()).select("merchant_id", "closed_on"))
    s = feeds.store_sales(store_txn).join(closed, "merchant_id").filter(F.to_date("txn_ts") > F.col("closed_on"))
    return s.groupBy("merchant_id", "closed_on").agg(
        F.count(F.lit(1)).alias("sales_after"), _money_sum().alias("revenue_after"),
        F.max(F.to_date("txn_ts")).alias("last_sale"))


def online_channel_mix_df(online_lines: DataFrame) -> DataFrame:
    o = feeds.online_orders(online_lines)
    ch = F.lower(F.trim("channel_text"))
    channel = F.when(ch.isNull() | (ch == ""), "unknown").otherwise(ch)
    return o.groupBy(channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"), _money_sum().alias("revenue"))


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(spark, root)


def daily_sales_by_merchant(spark, root):
    """Daily store sales per merchant: transactions, revenue, items, consumers."""
    return daily_sales_by_merchant_df(_raw(spark, root).store_txn)


def monthly_category_rollup(spark, root):
    """Store revenue by category and month, with category and grand totals."""
    r = _raw(spark, root)
    return monthly_category_rollup_df(r.store_txn, r.merchant)


def sales_cube(spark, root):
    """Store revenue for every category and payment type combination and subtotal."""
    r = _raw(spark, root)
    return sales_cube_df(r.store_txn, r.merchant)


def top_merchants_by_revenue(spark, root):
    """The ten merchants with the highest store revenue."""
    r = _raw(spark, root)
    return top_merchants_by_revenue_df(r.store_txn, r.merchant)


def top_consumers_per_month(spark, root):
    """Per month the three identified consumers with the highest store spend."""
    return top_consumers_per_month_df(_raw(spark, root).store_txn)


def consumer_lifetime_value(spark, root):
    """First and last purchase, purchases and spend of every registered consumer."""
    r = _raw(spark, root)
    return consumer_lifetime_value_df(r.store_txn, r.consumer_feed)


def purchase_gaps(spark, root):
    """Days since the same consumer's previous store purchase."""
    return purchase_gaps_df(_raw(spark, root).store_txn)


def running_spend(spark, root):
    """Each consumer's cumulative store spend in purchase order."""
    return running_spend_df(_raw(spark, root).store_txn)


def monthly_cohort_retention(spark, root):
    """Cohorts by month of first purchase and their activity in later months."""
    return monthly_cohort_retention_df(_raw(spark, root).store_txn)


def rfm_scores(spark, root):
    """Recency, frequency and monetary quintile scores of store buyers."""
    return rfm_scores_df(_raw(spark, root).store_txn)


def orphan_transactions(spark, root):
    """Current store transactions whose consumer is not registered."""
    r = _raw(spark, root)
    return orphan_transactions_df(r.store_txn, r.consumer_feed)


def inactive_consumers(spark, root):
    """Registered consumers seen on no store transaction and no online order."""
    r = _raw(spark, root)
    return inactive_consumers_df(r.store_txn, r.online_lines, r.consumer_feed)


def cross_channel_consumers(spark, root):
    """Consumers buying both in store and online, with counts per channel."""
    r = _raw(spark, root)
    return cross_channel_consumers_df(r.store_txn, r.online_lines)


def online_only_consumers(spark, root):
    """Consumers who order online but never appear on a store transaction."""
    r = _raw(spark, root)
    return online_only_consumers_df(r.store_txn, r.online_lines)


def duplicate_transactions(spark, root):
    """Store transaction rows extracted more than once."""
    return duplicate_transactions_df(_raw(spark, root).store_txn)


def late_arrivals(spark, root):
    """Online order lines landed two or more days after their order date."""
    return late_arrivals_df(_raw(spark, root).online_lines)


def referential_integrity_check(spark, root):
    """References without a parent row, per relation of the mart."""
    r = _raw(spark, root)
    return referential_integrity_check_df(r.store_txn, r.online_lines, r.consumer_feed, r.merchant)


def refund_rate_by_merchant(spark, root):
    """Share of each merchant's settled transactions that ended refunded."""
    return refund_rate_by_merchant_df(_raw(spark, root).store_txn)


def spend_by_child_count(spark, root):
    """Store spend of registered households by number of registered children."""
    r = _raw(spark, root)
    return spend_by_child_count_df(r.store_txn, r.consumer_feed)


def sales_by_zip3(spark, root):
    """Store revenue by three-digit zip prefix of the registered consumer."""
    r = _raw(spark, root)
    return sales_by_zip3_df(r.store_txn, r.consumer_feed)


def merchant_category_share(spark, root):
    """Merchant revenue, share of its category and rank within it."""
    r = _raw(spark, root)
    return merchant_category_share_df(r.store_txn, r.merchant)


def outlier_transactions(spark, root):
    """Store sales above ten times their merchant's median sale."""
    return outlier_transactions_df(_raw(spark, root).store_txn)


def txn_status_history(spark, root):
    """Store transactions changed after the sale: versions, statuses, amount change."""
    return txn_status_history_df(_raw(spark, root).store_txn)


def child_age_bands(spark, root):
    """Registered children by age band at the start of 2025, with households."""
    return child_age_bands_df(_raw(spark, root).consumer_feed)


def weekday_hour_sales(spark, root):
    """Store sales and revenue by weekday and hour."""
    return weekday_hour_sales_df(_raw(spark, root).store_txn)


def payment_mix_by_segment(spark, root):
    """Sales per payment type within each consumer segment."""
    r = _raw(spark, root)
    return payment_mix_by_segment_df(r.store_txn, r.consumer_feed)


def monthly_growth_by_category(spark, root):
    """Month-over-month store revenue growth per category."""
    r = _raw(spark, root)
    return monthly_growth_by_category_df(r.store_txn, r.merchant)


def new_vs_returning_sales(spark, root):
    """Monthly revenue of first-month buyers versus returning buyers."""
    return new_vs_returning_sales_df(_raw(spark, root).store_txn)


def guest_share_by_merchant(spark, root):
    """Per merchant the share of sales on the guest account or anonymous."""
    return guest_share_by_merchant_df(_raw(spark, root).store_txn)


def sales_after_merchant_close(spark, root):
    """Store sales recorded after the merchant's closing date."""
    r = _raw(spark, root)
    return sales_after_merchant_close_df(r.store_txn, r.merchant)


def online_channel_mix(spark, root):
    """Online orders and revenue per ordering channel."""
    return online_channel_mix_df(_raw(spark, root).online_lines)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used as independent checks
# --------------------------------------------------------------------------

_SALES = feeds.with_sql(feeds.STORE_SALES_SQL)
_CATEGORY = r""",
cat_sales AS (
  SELECT s.*, coalesce(upper(trim(m.category)), 'UNKNOWN') AS category,
         date_trunc('month', s.txn_ts)::DATE AS sale_month
  FROM store_sales s LEFT JOIN merchant m USING (merchant_id)
)"""

DAILY_SALES_BY_MERCHANT_SQL = _SALES + r"""
SELECT merchant_id, CAST(txn_ts AS DATE) AS sale_date, count(*) AS txn_count, sum(amount) AS revenue,
       sum(item_count) AS items, count(DISTINCT consumer_id) AS consumers
FROM store_sales GROUP BY 1, 2"""

MONTHLY_CATEGORY_ROLLUP_SQL = _SALES + _CATEGORY + r"""
SELECT category, sale_month, sum(amount) AS revenue, count(*) AS txn_count
FROM cat_sales GROUP BY ROLLUP (category, sale_month)"""

SALES_CUBE_SQL = _SALES + _CATEGORY + r"""
SELECT category, coalesce(upper(trim(payment_type)), 'UNKNOWN') AS payment_type,
       sum(amount) AS revenue, count(*) AS txn_count
FROM cat_sales GROUP BY CUBE (1, 2)"""

TOP_MERCHANTS_BY_REVENUE_SQL = _SALES + r"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, r.merchant_id) AS INT) AS rank,
         r.merchant_id, m.merchant_name, revenue
  FROM (SELECT merchant_id, sum(amount) AS revenue FROM store_sales GROUP BY 1) r
  LEFT JOIN merchant m USING (merchant_id)) WHERE rank <= 10"""

TOP_CONSUMERS_PER_MONTH_SQL = _SALES + r"""
SELECT sale_month, rank, consumer_id, spend FROM (
  SELECT sale_month, consumer_id, spend,
         CAST(row_number() OVER (PARTITION BY sale_month ORDER BY spend DESC, consumer_id) AS INT) AS rank
  FROM (SELECT date_trunc('month', txn_ts)::DATE AS sale_month, consumer_id, sum(amount) AS spend
        FROM known_sales GROUP BY 1, 2)) WHERE rank <= 3"""

_REG = feeds.with_sql(feeds.STORE_SALES_SQL, feeds.REGISTRATION_SQL)

CONSUMER_LIFETIME_VALUE_SQL = _REG + r"""
SELECT r.consumer_id, min(CAST(s.txn_ts AS DATE)) AS first_sale, max(CAST(s.txn_ts AS DATE)) AS last_sale,
       count(s.txn_id) AS txn_count, coalesce(sum(s.amount), 0) AS spend
FROM registered r LEFT JOIN store_sales s ON s.consumer_id = r.consumer_id GROUP BY 1"""

PURCHASE_GAPS_SQL = _SALES + r"""
SELECT txn_id, consumer_id, txn_ts,
       CAST(CAST(txn_ts AS DATE) - lag(CAST(txn_ts AS DATE)) OVER (PARTITION BY consumer_id ORDER BY txn_ts, txn_id) AS INT) AS gap_days
FROM known_sales"""

RUNNING_SPEND_SQL = _SALES + r"""
SELECT txn_id, consumer_id,
       row_number() OVER (PARTITION BY consumer_id ORDER BY txn_ts, txn_id) AS purchase_no,
       sum(amount) OVER (PARTITION BY consumer_id ORDER BY txn_ts, txn_id ROWS UNBOUNDED PRECEDING) AS cumulative_spend
FROM known_sales"""

MONTHLY_COHORT_RETENTION_SQL = _SALES + r""",
act AS (SELECT DISTINCT consumer_id, date_trunc('month', txn_ts)::DATE AS m FROM known_sales),
coh AS (SELECT consumer_id, min(m) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INT) AS months_since,
       count(*) AS active, any_value(s.cohort_size) AS cohort_size
FROM act a JOIN coh c USING (consumer_id) JOIN sizes s USING (cohort_month) GROUP BY 1, 2"""

RFM_SCORES_SQL = _SALES + r""",
per AS (
  SELECT consumer_id, CAST(DATE '2025-01-01' - max(CAST(txn_ts AS DATE)) AS INT) AS recency_days,
         count(*) AS frequency, sum(amount) AS monetary
  FROM known_sales GROUP BY 1)
SELECT consumer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, consumer_id) AS INT) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, consumer_id) AS INT) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, consumer_id) AS INT) AS m_score
FROM per"""

ORPHAN_TRANSACTIONS_SQL = _REG + r"""
SELECT txn_id, consumer_id, merchant_id, txn_ts, status FROM store_current
WHERE consumer_id IS NOT NULL AND consumer_id NOT IN (SELECT consumer_id FROM registered)"""

_REG_OL = feeds.with_sql(feeds.STORE_SALES_SQL, feeds.REGISTRATION_SQL, feeds.ONLINE_ORDERS_SQL)

INACTIVE_CONSUMERS_SQL = _REG_OL + r"""
SELECT consumer_id FROM registered
WHERE consumer_id NOT IN (SELECT consumer_id FROM store_txn WHERE consumer_id IS NOT NULL)
  AND consumer_id NOT IN (SELECT consumer_id FROM ol_orders_known)"""

CROSS_CHANNEL_CONSUMERS_SQL = _REG_OL + r"""
SELECT s.consumer_id, s.store_sales, o.online_orders
FROM (SELECT consumer_id, count(*) AS store_sales FROM store_sales
      WHERE consumer_id IS NOT NULL AND consumer_id <> 3099999999 GROUP BY 1) s
JOIN (SELECT consumer_id, count(DISTINCT txn_id) AS online_orders FROM ol_orders_known
      WHERE consumer_id <> 3099999999 GROUP BY 1) o USING (consumer_id)"""

ONLINE_ONLY_CONSUMERS_SQL = _REG_OL + r"""
SELECT consumer_id, count(DISTINCT txn_id) AS online_orders FROM ol_orders_known
WHERE consumer_id <> 3099999999
  AND consumer_id NOT IN (SELECT consumer_id FROM store_txn WHERE consumer_id IS NOT NULL)
GROUP BY 1"""

DUPLICATE_TRANSACTIONS_SQL = r"""
SELECT txn_id, updated_at, count(*) AS copies FROM store_txn
GROUP BY txn_id, consumer_id, merchant_id, txn_ts, amount, item_count, payment_type, status, updated_at
HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = feeds.with_sql(feeds.ONLINE_DATA_LINES_SQL) + r"""
SELECT * FROM (
  SELECT file_name, line_no, txn_id,
         CASE WHEN regexp_full_match(trim(txn_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(txn_date), '%Y-%m-%d')::DATE END AS txn_date, file_date
  FROM ol_data) x,
LATERAL (SELECT CAST(file_date - txn_date AS INT) AS days_late)
WHERE days_late >= 2"""

REFERENTIAL_INTEGRITY_CHECK_SQL = _REG_OL + r""",
refs AS (
  SELECT 'store_merchant' AS relation, merchant_id AS key, merchant_id IN (SELECT merchant_id FROM merchant) AS ok
  FROM store_txn WHERE merchant_id IS NOT NULL
  UNION ALL
  SELECT 'store_consumer', consumer_id, consumer_id IN (SELECT consumer_id FROM registered)
  FROM store_txn WHERE consumer_id IS NOT NULL
  UNION ALL
  SELECT 'online_merchant', k, k IN (SELECT merchant_id FROM merchant) FROM (
    SELECT CASE WHEN regexp_full_match(trim(merchant_id), '[0-9]+') THEN try_cast(trim(merchant_id) AS BIGINT) END AS k
    FROM ol_data) WHERE k IS NOT NULL
  UNION ALL
  SELECT 'child_consumer', cid, cid IN (SELECT consumer_id FROM registered)
  FROM cp_typed WHERE kid IS NOT NULL AND cid IS NOT NULL
)
SELECT relation, count(*) AS ref_rows, count(*) FILTER (WHERE NOT ok) AS missing_rows,
       count(DISTINCT key) FILTER (WHERE NOT ok) AS missing_keys
FROM refs GROUP BY 1"""

REFUND_RATE_BY_MERCHANT_SQL = _SALES + r"""
SELECT merchant_id, count(*) AS settled, count(*) FILTER (WHERE status = 'REFUNDED') AS refunded,
       count(*) FILTER (WHERE status = 'REFUNDED') / count(*) AS refund_rate
FROM store_current WHERE status IN ('COMPLETED', 'REFUNDED') GROUP BY 1"""

SPEND_BY_CHILD_COUNT_SQL = _REG + r""",
kids AS (SELECT cid AS consumer_id, count(DISTINCT kid) AS children FROM cp_typed
         WHERE cid IS NOT NULL AND kid IS NOT NULL GROUP BY 1),
sp AS (SELECT consumer_id, sum(amount) AS spend FROM store_sales WHERE consumer_id IS NOT NULL GROUP BY 1)
SELECT CAST(coalesce(k.children, 0) AS INT) AS children, count(*) AS consumers, count(sp.spend) AS buyers,
       coalesce(sum(sp.spend), 0) AS spend
FROM registered r LEFT JOIN kids k USING (consumer_id) LEFT JOIN sp USING (consumer_id) GROUP BY 1"""

SALES_BY_ZIP3_SQL = _REG + r"""
SELECT CASE WHEN regexp_full_match(r.zip, '[0-9]{5}(-[0-9]{4})?') THEN left(r.zip, 3) ELSE 'UNKNOWN' END AS zip3,
       count(DISTINCT s.consumer_id) AS consumers, count(*) AS txn_count, sum(s.amount) AS revenue
FROM store_sales s JOIN regis_rows r USING (consumer_id) GROUP BY 1"""

MERCHANT_CATEGORY_SHARE_SQL = _SALES + r""",
rev AS (SELECT s.merchant_id, coalesce(upper(trim(any_value(m.category))), 'UNKNOWN') AS category, sum(s.amount) AS revenue
        FROM store_sales s LEFT JOIN merchant m USING (merchant_id) GROUP BY 1)
SELECT merchant_id, category, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, merchant_id) AS INT) AS rank_in_category
FROM rev"""

OUTLIER_TRANSACTIONS_SQL = _SALES + r""",
ranked AS (SELECT merchant_id, amount,
                  row_number() OVER (PARTITION BY merchant_id ORDER BY amount) AS pos,
                  count(*) OVER (PARTITION BY merchant_id) AS n FROM store_sales),
med AS (SELECT merchant_id, min(amount) AS merchant_median FROM ranked WHERE pos * 2 >= n GROUP BY 1)
SELECT s.txn_id, s.merchant_id, s.amount, m.merchant_median,
       CAST(s.amount AS DOUBLE) / CAST(m.merchant_median AS DOUBLE) AS ratio
FROM store_sales s JOIN med m USING (merchant_id) WHERE s.amount > 10 * m.merchant_median"""

TXN_STATUS_HISTORY_SQL = r"""
WITH v AS (SELECT DISTINCT ON (txn_id, updated_at) txn_id, updated_at, status, amount FROM store_txn)
SELECT txn_id, count(*) AS versions, arg_min(status, updated_at) AS first_status,
       arg_max(status, updated_at) AS final_status,
       (arg_min_null(amount, updated_at) IS DISTINCT FROM arg_max_null(amount, updated_at)) AS amount_changed,
       max(updated_at) AS last_update
FROM v GROUP BY 1 HAVING count(*) >= 2"""

CHILD_AGE_BANDS_SQL = feeds.with_sql(feeds.REGISTRATION_SQL) + r""",
aged AS (SELECT consumer_id, child_birth_date,
                CAST(date_part('year', age(DATE '2025-01-01', child_birth_date)) AS INT) AS age FROM child_rows)
SELECT CASE WHEN child_birth_date IS NULL THEN 'UNKNOWN' WHEN age < 3 THEN '0-2' WHEN age <= 5 THEN '3-5'
            WHEN age <= 12 THEN '6-12' WHEN age <= 17 THEN '13-17' ELSE '18+' END AS band,
       count(*) AS children, count(DISTINCT consumer_id) AS households
FROM aged GROUP BY 1"""

WEEKDAY_HOUR_SALES_SQL = _SALES + r"""
SELECT CAST(isodow(txn_ts) AS INT) AS weekday, CAST(hour(txn_ts) AS INT) AS hour,
       count(*) AS txn_count, sum(amount) AS revenue
FROM store_sales GROUP BY 1, 2"""

PAYMENT_MIX_BY_SEGMENT_SQL = _REG + r""",
g AS (SELECT coalesce(upper(trim(r.segment)), 'UNKNOWN') AS segment,
             coalesce(upper(trim(s.payment_type)), 'UNKNOWN') AS payment_type, count(*) AS txn_count
      FROM store_sales s LEFT JOIN regis_rows r USING (consumer_id) GROUP BY 1, 2)
SELECT segment, payment_type, txn_count, txn_count / sum(txn_count) OVER (PARTITION BY segment) AS share FROM g"""

MONTHLY_GROWTH_BY_CATEGORY_SQL = _SALES + _CATEGORY + r""",
m AS (SELECT category, sale_month, sum(amount) AS revenue FROM cat_sales GROUP BY 1, 2)
SELECT a.category, a.sale_month, a.revenue, b.revenue AS prev_revenue,
       CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) AS growth
FROM m a LEFT JOIN m b ON a.category = b.category AND b.sale_month = a.sale_month - INTERVAL 1 MONTH"""

NEW_VS_RETURNING_SALES_SQL = _SALES + r""",
s AS (SELECT *, date_trunc('month', txn_ts)::DATE AS sale_month FROM known_sales),
f AS (SELECT consumer_id, min(sale_month) AS first_month FROM s GROUP BY 1)
SELECT sale_month, CASE WHEN sale_month = first_month THEN 'new' ELSE 'returning' END AS buyer_type,
       count(DISTINCT consumer_id) AS consumers, count(*) AS txn_count, sum(amount) AS revenue
FROM s JOIN f USING (consumer_id) GROUP BY 1, 2"""

GUEST_SHARE_BY_MERCHANT_SQL = _SALES + r"""
SELECT merchant_id, count(*) AS txn_count, count(*) FILTER (WHERE consumer_id = 3099999999) AS guest_sales,
       count(*) FILTER (WHERE consumer_id IS NULL) AS anonymous_sales,
       count(*) FILTER (WHERE consumer_id = 3099999999) / count(*) AS guest_share
FROM store_sales GROUP BY 1"""

SALES_AFTER_MERCHANT_CLOSE_SQL = _SALES + r"""
SELECT s.merchant_id, m.closed_on, count(*) AS sales_after, sum(s.amount) AS revenue_after,
       max(CAST(s.txn_ts AS DATE)) AS last_sale
FROM store_sales s JOIN merchant m USING (merchant_id)
WHERE m.closed_on IS NOT NULL AND CAST(s.txn_ts AS DATE) > m.closed_on GROUP BY 1, 2"""

ONLINE_CHANNEL_MIX_SQL = feeds.with_sql(feeds.ONLINE_ORDERS_SQL) + r"""
SELECT CASE WHEN coalesce(lower(trim(channel_text)), '') = '' THEN 'unknown' ELSE lower(trim(channel_text)) END AS channel,
       count(*) AS orders, sum(amount) AS revenue
FROM ol_orders_all GROUP BY 1"""
