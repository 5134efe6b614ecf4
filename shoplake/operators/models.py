"""Learned models over silver events, trained and applied with Spark MLlib.

Features are built with DataFrame aggregations; the estimators train across
the cluster. Integer ids that MLlib needs are exact dense ranks computed
without a single-task window or a label map on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import event_seconds, line_amount
from shoplake.operators.ranking import count_below
from shoplake.schemas import CART, PURCHASE, VIEW

SESSION_FEATURES = ["views", "cart_adds", "products_viewed", "products_carted", "browse_seconds", "start_hour"]


def session_features(silver: DataFrame) -> DataFrame:
    """Per keyed session: what happened before the first purchase, and the label.

    Features use the views and cart adds up to the second of the first purchase,
    so neither the purchase (the label) nor what follows it leaks into them.
    """
    keyed = silver.filter(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    t, keys = F.col("event_type"), ["user_id", "session_id"]
    # Equal events of one second are counted together, so a very long session shrinks before it is joined.
    s = keyed.groupBy(*keys, "event_date", event_seconds("event_date", "event_time").alias("ts"), "event_type", "product_id").agg(
        F.count("*").alias("n")
    )
    bought = keyed.filter(t == PURCHASE).groupBy(*keys).agg(F.min(event_seconds("event_date", "event_time")).alias("_bought"))
    s = s.join(bought, keys, "left").filter(F.col("_bought").isNull() | (F.col("ts") <= F.col("_bought")))
    browse = t.isin(VIEW, CART)
    events = lambda kind: F.coalesce(F.sum(F.when(t == kind, F.col("n"))), F.lit(0)).cast("double")
    g = s.groupBy(*keys).agg(
        F.min("event_date").alias("event_date"),
        events(VIEW).alias("views"),
        events(CART).alias("cart_adds"),
        F.count_distinct(F.when(t == VIEW, F.col("product_id"))).cast("double").alias("products_viewed"),
        F.count_distinct(F.when(t == CART, F.col("product_id"))).cast("double").alias("products_carted"),
        F.coalesce(F.max(F.when(browse, F.col("ts"))) - F.min(F.when(browse, F.col("ts"))), F.lit(0)).cast("double").alias(
            "browse_seconds"),
        F.min("ts").alias("_start"),
        F.max(t == PURCHASE).cast("double").alias("label"),
    )
    return g.withColumn("start_hour", (F.pmod(F.col("_start"), 86400) / 3600).cast("int").cast("double")).drop("_start")


def purchase_propensity(silver: DataFrame, train_share: float = 0.75) -> DataFrame:
    """Train on the sessions of the earlier dates, score the sessions of the
    later ones: probability that the session ends in a purchase.

    The split date is the ``train_share`` quantile of session dates. Returns
    the scored later sessions with their true label and the held-out AUC.
    """
    # Training and scoring pass over the sessions many times, so they are computed once.
    feats = session_features(silver).localCheckpoint()
    split = feats.agg(F.percentile_approx(F.unix_date("event_date"), train_share, 10000)).scalar()
    train = feats.filter(F.unix_date("event_date") <= split)
    test = feats.filter(F.unix_date("event_date") > split)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SESSION_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    return scored.select(
        "user_id",
        "session_id",
        "event_date",
        vector_to_array("probability")[1].alias("purchase_probability"),
        F.col("label").cast("int").alias("purchased"),
        F.lit(auc).alias("holdout_auc"),
    )


def shopper_profiles(silver: DataFrame) -> DataFrame:
    """Per shopper: activity volume, mix and spend over all their rows."""
    t = F.col("event_type")
    per_day = silver.filter(F.col("user_id").isNotNull()).groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == VIEW).alias("views"),
        F.count_if(t == CART).alias("cart_adds"),
        F.count_if(t == PURCHASE).alias("purchases"),
        F.coalesce(F.sum(F.when(t == PURCHASE, line_amount())), F.lit(0)).alias("revenue"),
    )
    return per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("active_days"),
        F.sum("events").cast("double").alias("events"),
        F.sum("views").cast("double").alias("views"),
        F.sum("cart_adds").cast("double").alias("cart_adds"),
        F.sum("purchases").cast("double").alias("purchases"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


PROFILE_FEATURES = ["active_days", "events", "views", "cart_adds", "purchases", "revenue"]


def shopper_segments(silver: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster shoppers by their log-scaled, standardised activity profile with
    k-means (iterative refinement from k-means|| seeds). Returns each shopper's
    segment, distance-free, with the profile used."""
    prof = shopper_profiles(silver)
    logged = prof.select("user_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in PROFILE_FEATURES],
                         *PROFILE_FEATURES)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"log_{c}" for c in PROFILE_FEATURES], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select("user_id", "segment", *PROFILE_FEATURES)


# Implicit feedback weight of one event of each type.
FEEDBACK_WEIGHTS = {VIEW: 1.0, CART: 3.0, PURCHASE: 5.0}


def dense_ids(df: DataFrame, column: str, out: str) -> DataFrame:
    """Distinct values of ``column`` with an exact dense int id (0-based rank)."""
    distinct = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return count_below(distinct, column, out).withColumn(out, F.col(out).cast("int"))


def product_recommendations(silver: DataFrame, n: int = 10, rank: int = 16, seed: int = 11) -> DataFrame:
    """Top ``n`` products per shopper from implicit-feedback ALS over views,
    cart adds and purchases (weighted), excluding products already purchased."""
    weight = F.coalesce(*[F.when(F.col("event_type") == t, F.lit(w)) for t, w in FEEDBACK_WEIGHTS.items()], F.lit(0.0))
    keyed = silver.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    strength = keyed.groupBy("user_id", "product_id").agg(
        F.sum(weight).alias("strength"), F.max(F.col("event_type") == PURCHASE).alias("bought")
    )
    users = dense_ids(strength, "user_id", "user")
    products = dense_ids(strength, "product_id", "item")
    ratings = strength.join(users, "user_id").join(products, "product_id")
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=10,
              regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(ratings)
    # Bought products are removed below, so each shopper gets as many more
    # candidates as they bought, rounded up to a power of two.
    buys = F.greatest(F.count_if("bought"), F.lit(1))
    spare = ratings.groupBy("user").agg(F.pow(2, F.ceil(F.log2(buys))).cast("int").alias("spare")).persist()
    asked = [
        model.recommendForUserSubset(spare.filter(F.col("spare") == more).select("user"), n + more)
        for (more,) in spare.select("spare").distinct().collect()  # at most one for each power of two
    ]
    recs = reduce(DataFrame.unionByName, asked or [model.recommendForAllUsers(n)])
    recs = recs.select("user", F.explode("recommendations").alias("rec"))
    recs = recs.select("user", F.col("rec.item").alias("item"), F.col("rec.rating").alias("score"))
    recs = recs.join(users, "user").join(products, "item")
    bought = strength.filter("bought").select("user_id", "product_id")
    fresh = recs.join(bought, ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id"))
    top = fresh.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return top.select("user_id", "rank", "product_id", "score")
