"""Behavioural models over the mart: clustering, a segment classifier and a
spend forecast.  Features are built with Spark aggregations; model fitting
uses Spark ML, which trains on the distributed feature table.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import text as T
from starload.plans import feeds, profiles
from starload.session import new_run_dir, shared_root
from starload.tables import RawTables

REFERENCE_DATE = "2025-01-01"
SEGMENTS = ("FAMILY", "SINGLE", "SENIOR", "STUDENT", "BUSINESS")  # the registration feed's segment codes


# --------------------------------------------------------------------------
# K-means behavioural segments
# --------------------------------------------------------------------------

def rfm_features(store_txn: DataFrame) -> DataFrame:
    per = feeds.known_buyer_sales(store_txn).groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("spend"),
        F.max(F.to_date("txn_ts")).alias("last_sale"))
    return per.select(
        "consumer_id",
        F.log1p(F.col("sales").cast("double")).alias("x1"),
        F.log1p(F.col("spend").cast("double")).alias("x2"),
        (F.datediff(F.lit(REFERENCE_DATE).cast("date"), "last_sale") / 366.0).alias("x3"))


Center = tuple[float, float, float]


def _distances(centers: list[Center]) -> list[F.Column]:
    """Squared distances to each centre."""
    return [sum((F.col(f"x{j + 1}") - F.lit(c[j])) ** 2 for j in range(3)) for c in centers]


def _nearest(centers: list[Center]) -> F.Column:
    away = F.array(*_distances(centers))
    return (F.array_position(away, F.array_min(away)) - 1).cast("int")


def _totals(points: DataFrame, centers: list[Center], before: list[Center]) -> dict[int, tuple]:
    """Per cluster: members, their three sums, and how many came from another cluster of the centres ``before``."""
    near = _nearest(centers)
    return {r[0]: tuple(r[1:]) for r in points.groupBy(near.alias("cluster")).agg(
        F.count(F.lit(1)), F.sum("x1"), F.sum("x2"), F.sum("x3"), F.count_if(near != _nearest(before))).collect()}  # at most k rows


def _means(feats: DataFrame, k: int, *totals: dict[int, tuple]) -> list[Center]:
    """The centres of k clusters from totals over parts of their members."""
    found = {}
    for i in set().union(*totals):
        n, *sums = map(sum, zip(*(t[i][:4] for t in totals if i in t)))
        found[i] = tuple(s / n for s in sums)
    for i in set(range(k)) - set(found):  # an emptied cluster restarts at the consumer farthest from every centre
        away = F.array_min(F.array(*_distances(list(found.values()))))
        found[i] = tuple(feats.orderBy(away.desc(), "x1", "x2", "x3").select("x1", "x2", "x3").first())
    return [found[i] for i in range(k)]


def _farthest_move(before: list[Center], after: list[Center]) -> float:
    return max(map(math.dist, before, after))


def settle_centers(feats: DataFrame, centers: list[Center]) -> list[Center]:
    """Lloyd rounds from ``centers`` until no consumer changes cluster.

    The more consumers there are, the more rounds pass in which centres hardly
    move.  While all centres stay within ``reach`` of where they were, only a
    consumer about as near to a second centre as to its own can change cluster.
    All others are added up once, and the rounds go over these few.
    """
    k = len(centers)
    before, centers = centers, _means(feats, k, _totals(feats, centers, centers))
    while True:
        start, reach = centers, 20 * _farthest_move(before, centers)
        nearest_two = F.slice(F.array_sort(F.array(*map(F.sqrt, _distances(start)))), 1, 2)
        # With a single cluster both are the same and every consumer counts as wavering.
        wavers = F.element_at(nearest_two, -1) - F.element_at(nearest_two, 1) <= 2 * reach + 1e-9
        settled = _totals(feats.filter(~wavers), start, start)
        wavering = feats.filter(wavers).select("x1", "x2", "x3").hint("rebalance").checkpoint(eager=True)
        while _farthest_move(start, centers) <= reach:
            moving = _totals(wavering, centers, before)
            if not any(t[4] for t in moving.values()):
                return centers
            before, centers = centers, _means(feats, k, settled, moving)


def kmeans_segments_df(store_txn: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Consumers clustered on (x1, x2, x3), with centroids that are exactly the
    means of their members and every member nearest to its own centroid.

    Spark ML's k-means|| finds the starting centres; Lloyd rounds then run
    until no assignment changes.
    """
    shared_root(store_txn.sparkSession)
    feats = rfm_features(store_txn).checkpoint(eager=True)
    distinct_points = feats.select("x1", "x2", "x3").distinct().limit(k).count()
    k = max(1, min(k, distinct_points))
    model = KMeans(k=k, seed=seed, featuresCol="f", maxIter=50).fit(
        VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="f").transform(feats))
    centers = settle_centers(feats, [tuple(float(v) for v in c) for c in model.clusterCenters()])
    assigned = feats.withColumn("cluster", _nearest(centers))
    cent = assigned.groupBy("cluster").agg(F.avg("x1").alias("c1"), F.avg("x2").alias("c2"), F.avg("x3").alias("c3"))
    # k rows: safe to broadcast.
    return assigned.join(F.broadcast(cent), "cluster").select(
        "consumer_id", "x1", "x2", "x3", F.col("cluster").cast("int").alias("cluster"), "c1", "c2", "c3")


def consumer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five behavioural clusters of store buyers by recency, frequency and spend."""
    return kmeans_segments_df(RawTables(spark, root).store_txn)


# --------------------------------------------------------------------------
# Segment classifier
# --------------------------------------------------------------------------

def consumer_features(store_txn: DataFrame, online_lines: DataFrame, profile_docs: DataFrame,
                      consumer_feed: DataFrame) -> DataFrame:
    """Behaviour per registered consumer, from the four raw inputs (never the segment)."""
    regis = feeds.registration_rows(consumer_feed).select("consumer_id", "segment", "registered_on")
    s = feeds.store_sales(store_txn).filter(F.col("consumer_id").isNotNull())
    pay = T.upper_trim("payment_type")
    store = s.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("store_sales"), F.sum("amount").cast("double").alias("store_spend"),
        F.avg("item_count").alias("avg_items"), F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        *[F.avg((pay == p).cast("double")).alias(f"pay_{p.lower()}") for p in ("CARD", "CASH", "GIFT_CARD", "MOBILE")],
        F.avg(F.hour("txn_ts")).alias("avg_hour"),
        F.avg((F.dayofweek("txn_ts").isin(1, 7)).cast("double")).alias("weekend_share"))
    online = (feeds.online_orders(online_lines).filter(F.col("consumer_id").isNotNull())
              .groupBy("consumer_id").agg(F.count(F.lit(1)).alias("online_orders"),
                                          F.sum("amount").cast("double").alias("online_spend")))
    prefs = profiles.latest_preferences(profile_docs).select(
        "consumer_id", F.col("email_opt_in").cast("double").alias("email_opt_in"),
        F.col("sms_opt_in").cast("double").alias("sms_opt_in"), "lang", "channel", "tags")
    kids = feeds.children_per_consumer(consumer_feed)
    j = (regis.join(store, "consumer_id", "left").join(online, "consumer_id", "left")
         .join(prefs, "consumer_id", "left").join(kids, "consumer_id", "left"))
    numeric = ["store_sales", "store_spend", "avg_items", "avg_amount", "pay_card", "pay_cash", "pay_gift_card",
               "pay_mobile", "avg_hour", "weekend_share", "online_orders", "online_spend", "email_opt_in",
               "sms_opt_in", "children"]
    j = j.fillna(0, numeric).fillna("none", ["lang", "channel"])
    j = j.withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))
    j = j.withColumn("reg_year", F.coalesce(F.year("registered_on"), F.lit(0)).cast("double"))
    label = T.upper_trim("segment")
    return j.withColumn("label_text", F.when(label.isin(*SEGMENTS), label))


def _bucket(seed: int, share: float):
    return F.pmod(F.xxhash64(F.lit(seed), "consumer_id"), F.lit(1000)) < int(share * 1000)


def train_segment_classifier(features: DataFrame, seed: int = 42, holdout_share: float = 0.2):
    """Fit on labelled consumers; return (predictions for unlabelled, holdout accuracy, baseline).

    A random forest learns from all labelled consumers but a seeded 20%, on
    which its accuracy is measured.  ``baseline`` is the share of the most
    frequent label among these.
    """
    labelled = features.filter(F.col("label_text").isNotNull())
    held = _bucket(seed, holdout_share)
    train, holdout = labelled.filter(~held), labelled.filter(held)
    numeric = ["store_sales", "store_spend", "avg_items", "avg_amount", "pay_card", "pay_cash", "pay_gift_card",
               "pay_mobile", "avg_hour", "weekend_share", "online_orders", "online_spend", "email_opt_in",
               "sms_opt_in", "children", "reg_year"]
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="frequencyDesc").fit(train)
    labels = list(indexer.labels)
    stages = [
        indexer,
        StringIndexer(inputCol="lang", outputCol="lang_i", handleInvalid="keep"),
        StringIndexer(inputCol="channel", outputCol="channel_i", handleInvalid="keep"),
        CountVectorizer(inputCol="tags", outputCol="tag_v", minDF=1.0),
        VectorAssembler(inputCols=numeric + ["lang_i", "channel_i", "tag_v"], outputCol="features"),
        RandomForestClassifier(numTrees=60, maxDepth=5, minInstancesPerNode=5, seed=seed,
                               labelCol="label", featuresCol="features"),
    ]
    model = Pipeline(stages=stages).fit(train)

    def predict(df: DataFrame) -> DataFrame:
        scored = model.transform(df.withColumn("label_text", F.coalesce("label_text", F.lit(labels[0]))))
        names = F.array(*[F.lit(x) for x in labels])
        return scored.select(
            "consumer_id", "label_text",
            F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_segment"),
            F.array_max(vector_to_array("probability")).alias("probability"))

    held_pred = predict(holdout)
    acc = held_pred.agg(F.avg((F.col("predicted_segment") == F.col("label_text")).cast("double"))).first()[0]
    base = holdout.groupBy("label_text").count().orderBy(F.col("count").desc()).first()
    n_hold = holdout.count()
    baseline = (base["count"] / n_hold) if n_hold else None
    out = predict(features.filter(F.col("label_text").isNull())).select(
        "consumer_id", "predicted_segment", "probability")
    return out, acc, baseline


def segment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predict the segment of registered consumers whose segment is missing or unreadable.

    The holdout accuracy and the majority-label baseline are stored next to
    the predictions in the run's folder (``metrics``).
    """
    r = RawTables(spark, root)
    feats = consumer_features(r.store_txn, r.online_lines, r.profile_docs, r.consumer_feed)
    shared_root(spark)
    feats = feats.checkpoint(eager=True)
    pred, acc, baseline = train_segment_classifier(feats)
    run = new_run_dir(spark, "segment-classifier")
    spark.createDataFrame([(float(acc) if acc is not None else None, baseline)],
                          "holdout_accuracy double, majority_share double").write.parquet(f"{run}/metrics")
    pred.write.parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


# --------------------------------------------------------------------------
# Next-month spend forecast
# --------------------------------------------------------------------------

def next_month_forecast_df(store_txn: DataFrame, weights: tuple[float, ...] = (3.0, 2.0, 1.0)) -> DataFrame:
    """Weighted mean of each buyer's spend in the last months of the data.

    The forecast month follows the last month with sales; a month without
    purchases counts as zero spend, so lapsing buyers trend to zero.
    """
    s = feeds.known_buyer_sales(store_txn).withColumn("m", F.trunc(F.to_date("txn_ts"), "month"))
    last = s.agg(F.max("m")).first()[0]  # one scalar
    if last is None:
        return s.select("consumer_id", F.lit(None).cast("date").alias("forecast_month"),
                        F.lit(None).cast("decimal(18,2)").alias("forecast_spend"),
                        F.lit(0).alias("months_with_sales"), F.lit(None).cast("decimal(18,2)").alias("last_month_spend")).limit(0)
    months = [last]
    for _ in range(len(weights) - 1):
        prev = months[-1]
        months.append((prev.replace(day=1) - _dt.timedelta(days=1)).replace(day=1))
    per = s.groupBy("consumer_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("m") == F.lit(mm), F.col("amount"))), F.lit(0)).alias(f"s{i}")
          for i, mm in enumerate(months)],
        F.countDistinct("m").cast("int").alias("months_with_sales"))
    total_w = sum(weights)
    fc = sum(F.col(f"s{i}") * w for i, w in enumerate(weights)) / total_w
    nxt = (last.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return per.select("consumer_id", F.lit(nxt).alias("forecast_month"),
                      fc.cast("decimal(18,2)").alias("forecast_spend"), "months_with_sales",
                      F.col("s0").cast("decimal(18,2)").alias("last_month_spend"))


def next_month_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each store buyer's forecast spend for the month after the data ends."""
    return next_month_forecast_df(RawTables(spark, root).store_txn)
