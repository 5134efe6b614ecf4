from pyspark.sql import functions as F

from shoplake.operators.models import product_recommendations, purchase_propensity, shopper_segments
from shoplake.sources.generate import generate_events
from shoplake.sources.tables import read_table


def _silver(spark, data_dir):
    return read_table(spark, str(data_dir / "sf0.01"), "silver_events")


def test_propensity_beats_chance_on_later_days(spark, data_dir):
    scored = purchase_propensity(_silver(spark, data_dir))
    # Scoring goes on from the stored session features, not from silver again.
    assert scored.inputFiles() == []
    row = scored.agg(F.min("holdout_auc").alias("auc"), F.count(F.lit(1)).alias("n")).first()
    assert row["n"] > 0 and row["auc"] > 0.6
    assert scored.filter((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count() == 0


def test_segments_cover_every_shopper_and_repeat(spark, data_dir):
    silver = _silver(spark, data_dir)
    a = shopper_segments(silver, k=4, seed=7)
    b = shopper_segments(silver, k=4, seed=7)
    assert a.count() == silver.filter("user_id IS NOT NULL").select("user_id").distinct().count()
    assert sorted(map(tuple, a.select("user_id", "segment").collect())) == sorted(
        map(tuple, b.select("user_id", "segment").collect()))
    assert a.select("segment").distinct().count() == 4


def test_recommendations_skip_bought_products(spark, data_dir):
    silver = _silver(spark, data_dir)
    recs = product_recommendations(silver, n=5)
    bought = silver.filter("event_type = 'purchase'").select("user_id", "product_id").distinct()
    assert recs.join(bought, ["user_id", "product_id"]).count() == 0
    assert recs.groupBy("user_id").agg(F.max("rank").alias("m")).filter("m > 5").count() == 0


def test_generator_is_repeatable_and_shaped(spark, data_dir):
    products = read_table(spark, str(data_dir / "sf0.001"), "products")
    a = generate_events(spark, products, days=3, users=7, sessions_per_user=2, seed=5)
    b = generate_events(spark, products.repartition(3), days=3, users=7, sessions_per_user=2, seed=5)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    per_session = a.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").alias("buys"),
    )
    assert per_session.count() == 3 * 7 * 2
    assert per_session.filter("n < 1 OR n > 6 OR (buys > 0 AND carts = 0) OR buys > 1").count() == 0
    from shoplake.plans.refine import refine_events

    assert refine_events(a).filter("status <> 'valid'").count() == 0
