"""Held-out accuracy of the model queries against simple baselines."""

import os

from pyspark.sql import functions as F

from tidemark.operators import models
from tidemark.operators.events import daily_host_metrics
from tidemark.plans import model_queries as M
from tests.conftest import data_root


def test_churn_beats_majority_on_held_out_users(spark):
    d = os.path.join(data_root(), "sf0.1")
    scored = M.user_churn_model(spark, d)
    held = scored.filter("holdout")
    r = held.agg(
        F.avg((F.col("predicted") == F.col("churned")).cast("double")).alias("acc"), F.avg("churned").alias("rate")
    ).first()
    assert r.acc > max(r.rate, 1 - r.rate)
    # every user active in January is scored, not only the held-out ones
    assert scored.count() > held.count() * 3


def test_churn_features_of_users_without_a_known_device(spark):
    rows = [(1, 10, "2023-01-05"), (2, 99, "2023-01-31"), (2, None, "2023-02-03"), (3, None, "2023-01-01"), (3, 10, "2023-03-02"), (4, 10, "2023-02-01")]
    events = spark.createDataFrame(rows, "user_id long, device_id long, day string").withColumn("event_time", F.to_timestamp("day"))
    devices = spark.createDataFrame([(10, "Firefox")], "device_id long, browser_type string")
    found = models.churn_features(events, devices, "2023-01-01", "2023-02-01", "2023-03-01").collect()
    assert sorted((r.user_id, r.days_m1, r.days_m2, r.last_day_m1, r.browsers, r.churned) for r in found) == [
        (1, 1.0, 0.0, 5.0, 1.0, 1.0), (2, 1.0, 1.0, 31.0, 0.0, 1.0), (3, 1.0, 0.0, 1.0, 0.0, 0.0),
    ]
    assert {r.user_id: sum(r[name] for name in models.BROWSER_DAYS[0]) for r in found} == {1: 1.0, 2: 0.0, 3: 0.0}


def test_next_class_beats_majority_on_later_years(spark, sf001):
    scored = M.actor_next_class_model(spark, sf001).filter("holdout and next_class is not null")
    acc = scored.agg(F.avg((F.col("predicted_class") == F.col("next_class")).cast("double"))).first()[0]
    top = scored.groupBy("next_class").count().agg(F.max("count")).first()[0] / scored.count()
    assert acc > top + 0.2


def test_forecast_beats_zero_on_a_held_out_week(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    forecast = models.weekday_profile_forecast(events, "2023-01-01", "2023-03-24", "2023-03-25", 7)
    actual = daily_host_metrics(events).filter(F.col("activity_date").between("2023-03-25", "2023-03-31"))
    actual = actual.select("host", F.col("activity_date").alias("forecast_date"), "hits")
    joined = forecast.join(actual, ["host", "forecast_date"], "left").fillna(0, ["hits"])
    r = joined.agg(
        F.avg(F.abs(F.col("forecast_hits") - F.col("hits"))).alias("mae"), F.avg("hits").alias("zero_mae")
    ).first()
    assert r.mae < 0.9 * r.zero_mae


def test_forecast_covers_every_host_for_seven_days(spark, sf001):
    out = M.host_traffic_forecast(spark, sf001)
    per_host = out.groupBy("host").count()
    assert per_host.filter(F.col("count") != 7).count() == 0
    assert out.filter(F.col("forecast_hits") < 0).count() == 0
    events = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    hosts = daily_host_metrics(events).filter("activity_date between '2023-01-01' and '2023-03-31'").select("host").distinct()
    assert per_host.count() == hosts.count()


def test_next_class_is_predicted_where_it_is_not_known_yet(spark, sf001):
    last = M.actor_next_class_model(spark, sf001).filter("current_year = 2021")
    assert last.count() > 0
    assert last.filter("next_class is not null or predicted_class is null").count() == 0
