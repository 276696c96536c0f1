"""Approximate distinct counts, quantiles and heavy hitters.

All use Spark's mergeable sketches (HyperLogLog for distinct counts,
Greenwald-Khanna for quantiles), which aggregate partially on each executor
and merge after the shuffle, so memory per group is bounded whatever the
group's size. A distinct-count sketch of few visitors only lists them, so that
many small groups take little memory too.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.actors import actor_year_scores
from tidemark.operators.events import daily_host_metrics, key_visitors

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct(column: str, rsd: float) -> Column:
    """Estimated distinct non-null values, from a sketch with as many registers as ``rsd`` takes."""
    sketch = F.hll_sketch_agg(F.col(column).cast("string"), ceil(2 * log2(1.04 / rsd)))
    return F.hll_sketch_estimate(sketch)


def host_daily_unique_visitors_approx(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (host, activity_date) with a key: estimated distinct key visitors."""
    return key_visitors(events).groupBy("host", "activity_date").agg(
        _distinct("visitor", rsd).alias("approx_visitors")
    )


def host_monthly_unique_visitors_approx(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (host, month_start) with a key: estimated distinct key visitors over the month."""
    return key_visitors(events).groupBy("host", F.trunc("activity_date", "month").alias("month_start")).agg(
        _distinct("visitor", rsd).alias("approx_visitors")
    )


def host_daily_hits_quantiles_approx(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per host: active days and approximate median and 95th percentile of daily hits."""
    q = F.percentile_approx("hits", [0.5, 0.95], accuracy)
    out = daily_host_metrics(events).groupBy("host").agg(F.count(F.lit(1)).cast("int").alias("active_days"), q.alias("_q"))
    return out.select("host", "active_days", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p95"))


def actor_score_quantiles_approx(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per year with a score: scored actors and approximate 10th, 50th and 90th percentiles."""
    scores = actor_year_scores(facts).filter(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    out = scores.groupBy("year").agg(F.count(F.lit(1)).alias("scored_actors"), q.alias("_q"))
    return out.select("year", "scored_actors", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def frequent_urls(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """(host, url) pairs holding at least ``min_share`` of all deduplicated hits.

    Pair counts are exact: keys are merged per (host, url, event_time), then
    counted per pair with a partial aggregation, and the total is a scalar
    subquery over the same keys. Exact counts meet any error bound a
    one-pass sketch would give, at the cost of one more aggregation stage;
    ``share`` is approx_hits over all keys.
    """
    keys = key_visitors(events).select("host", "url")
    total = keys.select(F.count(F.lit(1))).scalar()
    pairs = keys.groupBy("host", "url").agg(F.count(F.lit(1)).alias("approx_hits"))
    share = F.col("approx_hits").cast("double") / total
    return pairs.withColumn("share", share).filter(F.col("share") >= min_share)
