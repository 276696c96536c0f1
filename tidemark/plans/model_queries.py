"""Model queries: churn, next-year class and host traffic forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import models
from tidemark.sources.tables import read_table


def user_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores of users active in January 2023: no event in March, from January and February masks."""
    events = read_table(spark, data_dir, "web_events")
    devices = read_table(spark, data_dir, "devices")
    feats = models.churn_features(events, devices, "2023-01-01", "2023-02-01", "2023-03-01")
    return models.churn_model(feats)


def actor_next_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year quality class predicted per actor and year; trained through 2015, later years held out."""
    feats = models.next_class_features(read_table(spark, data_dir, "actor_films"), 2021)
    return models.next_class_model(feats, 2015)


def host_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits per host for 2023-04-01 to 2023-04-07 from each host's recent weekday profile."""
    events = read_table(spark, data_dir, "web_events")
    return models.weekday_profile_forecast(events, "2023-01-01", "2023-03-31", "2023-04-01", 7)
