"""Declared schemas of the raw inputs and of the state tables."""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL_ID = T.DecimalType(38, 0)

ACTOR_FILMS = T.StructType(
    [
        T.StructField("actor", T.StringType()),
        T.StructField("actorid", T.StringType()),
        T.StructField("film", T.StringType()),
        T.StructField("filmid", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
    ]
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("user_id", DECIMAL_ID),
        T.StructField("device_id", DECIMAL_ID),
        T.StructField("host", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("device_id", DECIMAL_ID),
        T.StructField("browser_type", T.StringType()),
        T.StructField("browser_version_major", T.IntegerType()),
        T.StructField("os_type", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]
)

GAME_DETAILS = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_abbreviation", T.StringType()),
        T.StructField("team_city", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("start_position", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("min", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in ("fgm", "fga", "fg3m", "ftm", "reb", "ast", "pts", "plus_minus")]
)

# One film entry of the cumulative actor table.
FILM_STAT = T.StructType(
    [
        T.StructField("film", T.StringType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("filmid", T.StringType()),
    ]
)

ACTORS = T.StructType(
    [
        T.StructField("actor", T.StringType()),
        T.StructField("actorid", T.StringType()),
        T.StructField("films", T.ArrayType(FILM_STAT)),
        T.StructField("quality_class", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("current_year", T.IntegerType()),
    ]
)

ACTORS_HISTORY_SCD = T.StructType(
    [
        T.StructField("actor", T.StringType()),
        T.StructField("actorid", T.StringType()),
        T.StructField("quality_class", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("start_date", T.IntegerType()),
        T.StructField("end_date", T.IntegerType()),
        T.StructField("current_year", T.IntegerType()),
    ]
)

USER_DEVICES_CUMULATED = T.StructType(
    [
        T.StructField("user_id", DECIMAL_ID),
        T.StructField("device_activity_datelist", T.MapType(T.StringType(), T.ArrayType(T.DateType()))),
    ]
)

HOSTS_CUMULATED = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("host_activity_datelist", T.ArrayType(T.DateType())),
        T.StructField("cur_date", T.DateType()),
    ]
)

HOST_ACTIVITY_REDUCED = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_array", T.ArrayType(T.IntegerType())),
    ]
)
