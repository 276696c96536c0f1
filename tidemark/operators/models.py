"""Predictive jobs over the activity tables, trained and scored with Spark ML.

Features are built with DataFrame aggregates; models are Spark ML
estimators, whose fitting is a distributed aggregation over partitions.
Held-out rows are chosen by time (later years) or by a hash of the entity
id, so a rerun splits the same way whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import as_date, day_bit, in_days
from tidemark.operators import actors as A
from tidemark.operators.events import daily_host_metrics
from tidemark.operators.user_activity import datelist_int_all_months

# One user in this many is held out of training to measure accuracy.
HOLDOUT_BUCKETS = 5
BROWSER_GROUPS = 16
BROWSER_DAYS = [[f"browser_{i}_days_m{month}" for i in range(BROWSER_GROUPS)] for month in (1, 2)]


def holdout(key: Column, buckets: int = HOLDOUT_BUCKETS) -> Column:
    """True for the rows of one hash bucket of ``key``: a split stable across runs."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)) == 0


def _highest_day(mask: Column) -> Column:
    """Day of month of the highest set bit, 0 for an empty mask."""
    return F.when(mask > 0, F.floor(F.log2(mask.cast("double"))) + 1).otherwise(0)


def churn_features(events: DataFrame, devices: DataFrame, month1, month2, outcome) -> DataFrame:
    """Per user active in ``month1``: bitmask features of ``month1`` and ``month2`` and the label.

    ``churned`` is 1.0 when the user has no event with a user id in the
    ``outcome`` month. Days count whatever the device. ``browsers`` and the active days per browser, which are
    dealt over :data:`BROWSER_GROUPS` columns a month by a hash of its name, are 0 for a user without a known device.
    """
    m1, m2, m3 = (as_date(m).replace(day=1) for m in (month1, month2, outcome))
    def mask(month: dt.date) -> Column:
        return F.bit_or(F.when(F.trunc("event_time", "month") == F.lit(month), day_bit(F.to_date("event_time"))).otherwise(0))

    active = events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(mask(m1).alias("mask1"), mask(m2).alias("mask2"))
    known = datelist_int_all_months(events, devices).filter(F.col("month_start").isin(F.lit(m1), F.lit(m2)))
    group = F.pmod(F.xxhash64("browser_type"), F.lit(BROWSER_GROUPS))
    days = F.col("active_days").cast("double")
    known = known.groupBy("user_id").agg(
        F.size(F.collect_set("browser_type")).alias("browsers"),
        *(
            F.sum(F.when((F.col("month_start") == F.lit(month)) & (group == i), days).otherwise(0.0)).alias(name)
            for month, names in zip((m1, m2), BROWSER_DAYS, strict=True)
            for i, name in enumerate(names)
        ),
    )
    per_user = active.filter(F.col("mask1") > 0).join(known, "user_id", "left").fillna(0)
    next_month = (m3.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    seen = (
        events.filter(F.col("user_id").isNotNull() & in_days("event_time", m3, next_month - dt.timedelta(days=1)))
        .select("user_id")
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    feats = per_user.join(seen, "user_id", "left").select(
        "user_id",
        F.bit_count("mask1").cast("double").alias("days_m1"),
        F.bit_count("mask2").cast("double").alias("days_m2"),
        _highest_day(F.col("mask1")).cast("double").alias("last_day_m1"),
        _highest_day(F.col("mask2")).cast("double").alias("last_day_m2"),
        F.col("browsers").cast("double").alias("browsers"),
        *BROWSER_DAYS[0],
        *BROWSER_DAYS[1],
        F.when(F.col("_seen"), 0.0).otherwise(1.0).alias("churned"),
    )
    return feats.withColumn("holdout", holdout(F.col("user_id")))


CHURN_FEATURES = ["days_m1", "days_m2", "last_day_m1", "last_day_m2", "browsers", *BROWSER_DAYS[0], *BROWSER_DAYS[1]]


def churn_model(features: DataFrame) -> DataFrame:
    """Fit logistic regression on non-holdout users; score every user.

    Columns: user_id, holdout, churned (label), churn_probability, predicted.
    """
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(features.filter(~F.col("holdout")))
    scored = model.transform(features)
    return scored.select(
        "user_id",
        "holdout",
        "churned",
        F.element_at(vector_to_array(F.col("probability")), 2).alias("churn_probability"),
        F.col("prediction").alias("predicted"),
    )


def next_class_features(facts: DataFrame, through: int) -> DataFrame:
    """Per actor and year: the year's state and history, and the next year's class as label; null where it isn't known yet."""
    states = A.year_states(facts, through)
    scores = A.actor_year_scores(facts).select("actorid", F.col("year").alias("current_year"), "score", "film_count", "votes_total")
    w = Window.partitionBy("actorid").orderBy("current_year")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = states.join(scores, ["actorid", "current_year"], "left").select(
        "actorid",
        "current_year",
        F.coalesce("quality_class", F.lit("none")).alias("class_now"),
        F.coalesce(F.lag("quality_class").over(w), F.lit("none")).alias("class_prev"),
        F.col("is_active").cast("double").alias("active"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce(F.col("film_count").cast("double"), F.lit(0.0)).alias("films_year"),
        F.sum(F.coalesce("film_count", F.lit(0))).over(running).cast("double").alias("films_total"),
        F.sum(F.col("is_active").cast("int")).over(running).cast("double").alias("active_years"),
        F.lead("quality_class").over(w).alias("next_class"),
    )
    return rows


def next_class_model(features: DataFrame, train_through: int) -> DataFrame:
    """Multinomial logistic regression trained on years up to ``train_through``; scores all years.

    Columns: actorid, current_year, next_class, predicted_class, holdout.
    """
    labels = StringIndexer(inputCol="next_class", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep")
    cats = StringIndexer(inputCols=["class_now", "class_prev"], outputCols=["now_idx", "prev_idx"], stringOrderType="alphabetAsc", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["now_idx", "prev_idx"], outputCols=["now_vec", "prev_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["now_vec", "prev_vec", "active", "score", "films_year", "films_total", "active_years"], outputCol="features"
    )
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.001)
    train = features.filter((F.col("current_year") <= train_through) & F.col("next_class").isNotNull())
    model = Pipeline(stages=[labels, cats, onehot, assembler, lr]).fit(train)
    label_names = model.stages[0].labels
    lookup = F.element_at(F.array(*[F.lit(n) for n in label_names]), F.col("prediction").cast("int") + 1)
    scored = model.transform(features)
    return scored.select(
        "actorid",
        "current_year",
        "next_class",
        lookup.alias("predicted_class"),
        (F.col("current_year") > train_through).alias("holdout"),
    )


def weekday_profile_forecast(
    events: DataFrame, history_start, history_end, horizon_start, horizon_days: int, fading: float = 0.8
) -> DataFrame:
    """Per host, daily hits for ``horizon_days`` days from ``horizon_start``.

    The forecast for a date is the host's mean deduplicated hits on the same
    weekday over the whole history, quiet days counted as zero. Each week
    back counts ``fading`` times as much as the week after it. Every host with a hit in the history
    is forecast. Everything is a grouped aggregate: one row per host, weekday and history day at most.
    """
    history_start, history_end, horizon_start = as_date(history_start), as_date(history_end), as_date(horizon_start)
    weeks_ago = lambda day: F.floor(F.datediff(F.lit(history_end), day) / 7)
    daily = daily_host_metrics(events.filter(in_days("event_time", history_start, history_end)))
    per_weekday = daily.groupBy("host", F.dayofweek("activity_date").alias("weekday")).agg(
        F.sum(F.col("hits") * F.pow(F.lit(fading), weeks_ago("activity_date"))).alias("_hits")
    )
    hosts = per_weekday.select("host").distinct()
    horizon = hosts.select(
        "host", F.explode(F.sequence(F.lit(horizon_start), F.lit(horizon_start + dt.timedelta(days=horizon_days - 1)))).alias("forecast_date")
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    weights = [0.0] * 7
    for ago in range((history_end - history_start).days + 1):
        weights[(history_end - dt.timedelta(days=ago)).isoweekday() % 7] += fading ** (ago // 7)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("weekday"))
    out = horizon.join(per_weekday, ["host", "weekday"], "left")
    return out.select("host", "forecast_date", F.when(weight > 0, F.coalesce("_hits", F.lit(0.0)) / weight).otherwise(0.0).alias("forecast_hits"))
