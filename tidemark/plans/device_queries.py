"""Queries joining web events to the device lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import user_activity as U
from tidemark.operators.quality import key_violations
from tidemark.plans import web_jobs
from tidemark.plans.state import scratch_folder
from tidemark.sources.tables import read_table

# The month the activity bitmasks describe.
MASK_MONTH = "2023-01-01"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "web_events"), read_table(spark, data_dir, "devices")


def user_devices_datelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: browser -> sorted distinct active dates; a full rebuild."""
    return U.user_devices_datelist(*_inputs(spark, data_dir))


def user_devices_datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: browser -> bitmask of active days in the mask month."""
    return U.datelist_int(user_devices_datelist(spark, data_dir), MASK_MONTH)


def datelist_int_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mask month's bitmasks decoded to active-day counts and dates."""
    return U.decode_datelist_int(user_devices_datelist_int(spark, data_dir), MASK_MONTH)


def user_devices_datelist_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date-list maps as compact JSON text."""
    return U.datelist_json(user_devices_datelist(spark, data_dir))


def datelist_int_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bitmask maps as compact JSON text."""
    return U.datelist_int_json(user_devices_datelist_int(spark, data_dir))


def user_devices_datelist_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON export parsed back into typed maps; malformed rows are rejected."""
    good, _rejects = U.datelist_from_json(user_devices_datelist_json(spark, data_dir))
    return good


def user_devices_datelist_int_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, browser and month: bitmask of active days and their number."""
    return U.datelist_int_all_months(*_inputs(spark, data_dir))


def monthly_user_load(spark: SparkSession, data_dir: str, month: str = MASK_MONTH, table: str | None = None) -> DataFrame:
    """The monthly user job: rebuild the stored date lists, then derive the month's bitmasks from them.

    ``table`` is replaced as a whole; without it, a new folder in the shared one is used.
    """
    return web_jobs.monthly_user_load(spark, *_inputs(spark, data_dir), table or scratch_folder(spark, "user-dates"), month)


def browser_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per browser and day."""
    return U.browser_daily_active_users(*_inputs(spark, data_dir))


def user_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signed-in user: devices, known devices and browsers."""
    return U.user_device_counts(*_inputs(spark, data_dir))


def device_browser_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices listed under several browsers, with their event rows."""
    web, devices = _inputs(spark, data_dir)
    return U.device_browser_conflicts(devices, web)


def devices_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids held by more than one lookup row."""
    devices = read_table(spark, data_dir, "devices")
    base = key_violations(devices, ["device_id"]).filter(F.col("row_count") > 1)
    browsers = U.browser_lookup(devices).groupBy("device_id").agg(F.count(F.lit(1)).alias("browsers"))
    out = base.join(browsers, "device_id", "left")
    return out.select("device_id", "row_count", "distinct_rows", F.coalesce("browsers", F.lit(0)).cast("long").alias("browsers"))


# DuckDB statements stating what the queries above return, over views named
# after the tables; used as independent cross-checks in the tests.

MATCHED_CTE = """
matched AS (
    SELECT DISTINCT e.user_id, d.browser_type, CAST(e.event_time AS DATE) AS activity_date
    FROM web_events e JOIN devices d ON d.device_id = e.device_id
    WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL AND d.browser_type IS NOT NULL
)"""

USER_DEVICES_DATELIST_SQL = (
    "WITH "
    + MATCHED_CTE
    + """,
per_browser AS (
    SELECT user_id, browser_type, list(activity_date ORDER BY activity_date) AS dates FROM matched GROUP BY ALL
)
SELECT user_id, map(list(browser_type ORDER BY browser_type), list(dates ORDER BY browser_type)) AS device_activity_datelist
FROM per_browser GROUP BY user_id"""
)

_JANUARY_MASKS = (
    "WITH "
    + MATCHED_CTE
    + """,
masks AS (
    SELECT user_id, browser_type, CAST(sum(CAST(pow(2, day(activity_date) - 1) AS BIGINT)) AS BIGINT) AS mask,
           list(activity_date ORDER BY activity_date) AS dates
    FROM matched WHERE activity_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' GROUP BY ALL
)"""
)

USER_DEVICES_DATELIST_INT_SQL = (
    _JANUARY_MASKS
    + """
SELECT user_id, map(list(browser_type ORDER BY browser_type), list(mask ORDER BY browser_type)) AS datelist_int
FROM masks GROUP BY user_id"""
)

DATELIST_INT_DECODE_SQL = (
    _JANUARY_MASKS + " SELECT user_id, browser_type, CAST(len(dates) AS INTEGER) AS active_days, dates AS active_dates FROM masks"
)

USER_DEVICES_DATELIST_INT_ALL_MONTHS_SQL = (
    "WITH "
    + MATCHED_CTE
    + """
SELECT user_id, browser_type, CAST(date_trunc('month', activity_date) AS DATE) AS month_start,
       CAST(sum(CAST(pow(2, day(activity_date) - 1) AS BIGINT)) AS BIGINT) AS mask, CAST(count(*) AS INTEGER) AS active_days
FROM matched GROUP BY ALL"""
)

MONTHLY_USER_LOAD_SQL = _JANUARY_MASKS + " SELECT user_id, browser_type, mask, CAST(len(dates) AS INTEGER) AS active_days FROM masks"

BROWSER_DAILY_ACTIVE_USERS_SQL = (
    "WITH " + MATCHED_CTE + " SELECT activity_date, browser_type, count(DISTINCT user_id) AS users FROM matched GROUP BY ALL"
)

USER_DEVICE_COUNTS_SQL = """
WITH u AS (SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL)
SELECT u.user_id, count(DISTINCT u.device_id) AS devices,
       count(DISTINCT u.device_id) FILTER (WHERE u.device_id IN (SELECT device_id FROM devices)) AS known_devices,
       count(DISTINCT d.browser_type) AS browsers
FROM u LEFT JOIN devices d ON d.device_id = u.device_id
GROUP BY u.user_id"""

DEVICE_BROWSER_CONFLICTS_SQL = """
WITH c AS (
    SELECT device_id, list(DISTINCT browser_type ORDER BY browser_type) AS browsers
    FROM devices WHERE browser_type IS NOT NULL GROUP BY device_id HAVING count(DISTINCT browser_type) >= 2
)
SELECT c.device_id, c.browsers, (SELECT count(*) FROM web_events e WHERE e.device_id = c.device_id) AS event_rows FROM c"""

DEVICES_KEY_VIOLATIONS_SQL = """
SELECT device_id, count(*) AS row_count,
       count(DISTINCT (device_id, browser_type, browser_version_major, os_type, device_type)) AS distinct_rows,
       count(DISTINCT browser_type) AS browsers
FROM devices GROUP BY device_id HAVING count(*) > 1"""
