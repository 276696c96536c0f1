"""Web event queries: deduplicated hits, host activity, users and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import approx, event_reports, events, host_dates, monthly_arrays, sessions, users
from tidemark.sources.tables import read_table

# Span of event times the daily and monthly jobs load.
FIRST_DAY = "2023-01-01"
LAST_DAY = "2023-03-31"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def web_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (host, url, event_time) with its visitor, copies and first arrival."""
    return events.web_events_dedup(_events(spark, data_dir))


def url_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated hits and distinct visitors per host, URL and day."""
    return events.url_daily_hits(_events(spark, data_dir))


def anonymous_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and day: hits, anonymous hits and the anonymous share."""
    return events.anonymous_traffic_share(_events(spark, data_dir))


def host_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and month: hits, visitor-days, monthly unique visitors, active days."""
    return events.host_monthly_totals(_events(spark, data_dir))


def host_top10_monthly(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` hosts by hits in each month of the loaded span, ties by host.

    ``row_number() <= top`` lets Spark insert a group limit before the
    shuffle, so each task forwards at most ``top`` rows per month.
    """
    keys = events.key_visitors(_events(spark, data_dir)).withColumn("month_start", F.trunc("activity_date", "month"))
    monthly = keys.filter(F.col("month_start").between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))).groupBy(
        "host", "month_start"
    ).agg(F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("month_start").orderBy(F.col("hits").desc(), F.col("host").asc())
    ranked = monthly.select("month_start", F.row_number().over(w).alias("rank"), "host", "hits")
    return ranked.filter(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("int"))


def host_activity_reduced_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hit and visitor arrays for the whole span, zero on quiet days."""
    return monthly_arrays.monthly_array_backfill(_events(spark, data_dir), FIRST_DAY, LAST_DAY, gap="zero")


def host_activity_reduced_backfill_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hit and visitor arrays where quiet days append nothing."""
    return monthly_arrays.monthly_array_backfill(_events(spark, data_dir), FIRST_DAY, LAST_DAY, gap="skip")


def host_activity_reduced_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-rule monthly arrays unpacked to one row per host and active day."""
    return monthly_arrays.daily_view(host_activity_reduced_backfill(spark, data_dir))


def host_activity_reduced_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations in the monthly arrays built over the span; empty when consistent."""
    return monthly_arrays.validate_monthly_arrays(host_activity_reduced_backfill(spark, data_dir), LAST_DAY)


def hosts_cumulated_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily snapshot of each host's cumulative active dates over the span."""
    return host_dates.hosts_cumulated_backfill(_events(spark, data_dir), FIRST_DAY, LAST_DAY)


def hosts_cumulated_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations in the daily host date lists built over the span; empty when consistent."""
    return host_dates.validate_hosts_cumulated(hosts_cumulated_backfill(spark, data_dir))


def host_activity_bitmask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and month: bitmask of active days and their number."""
    return host_dates.host_activity_bitmask(_events(spark, data_dir))


def host_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: first and last active dates, active and quiet days."""
    return host_dates.host_first_last_seen(_events(spark, data_dir))


def host_active_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: current and longest runs of consecutive active days at the span's end."""
    return host_dates.host_active_streak(_events(spark, data_dir), LAST_DAY)


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signed-in user: first and last event times, active days, raw rows."""
    return users.user_first_last_seen(_events(spark, data_dir))


def daily_weekly_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-, 7- and 28-day distinct active users for every day of the span."""
    return users.rolling_active_users(_events(spark, data_dir), FIRST_DAY, LAST_DAY)


def user_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts and how many of each are active in each later month."""
    return users.monthly_retention(_events(spark, data_dir), FIRST_DAY, LAST_DAY)


def web_events_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys held by several rows or incomplete, with row and user counts."""
    return event_reports.web_events_key_violations(_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: exact copies, redeliveries, repeated keys and shared keys."""
    return event_reports.duplicate_event_report(_events(spark, data_dir))


def duplicate_event_report_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate report from digests of rows, for tables too wide to shuffle whole."""
    return event_reports.duplicate_event_report_hashed(_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of signed-in users per host: start, end, hits, entry and exit page."""
    return sessions.user_sessions(_events(spark, data_dir)).drop("source")


def visit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and referring site: visits, visitors and hits."""
    return sessions.visit_sources(sessions.user_sessions(_events(spark, data_dir)))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the span: new, retained, resurrected, churned and stale users."""
    return users.growth_accounting(_events(spark, data_dir), FIRST_DAY, LAST_DAY)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: rows arriving over 1 hour and over 48 hours late, worst lag."""
    return event_reports.late_arrival_report(_events(spark, data_dir))


def host_daily_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and day: estimated distinct visitors."""
    return approx.host_daily_unique_visitors_approx(_events(spark, data_dir))


def host_monthly_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and month: estimated distinct visitors."""
    return approx.host_monthly_unique_visitors_approx(_events(spark, data_dir))


def host_daily_hits_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: approximate median and 95th percentile of daily hits."""
    return approx.host_daily_hits_quantiles_approx(_events(spark, data_dir))


def frequent_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """(host, url) pairs with at least 0.5% of all deduplicated hits."""
    return approx.frequent_urls(_events(spark, data_dir))


# DuckDB statements stating what the queries above return, over views named
# after the tables; used as independent cross-checks in the tests.

KEYS_CTE = """
keys AS (
    SELECT host, url, event_time, CAST(event_time AS DATE) AS activity_date, min(user_id) AS visitor
    FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL
    GROUP BY host, url, event_time
),
daily AS (
    SELECT host, activity_date, count(*) AS hits, count(DISTINCT visitor) AS visitors,
           count(*) FILTER (WHERE visitor IS NULL) AS anonymous_hits
    FROM keys GROUP BY host, activity_date
)"""

ACTIVE_DATES_CTE = """
active AS (
    SELECT DISTINCT host, CAST(event_time AS DATE) AS activity_date
    FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL
)"""

WEB_EVENTS_DEDUP_SQL = """
SELECT host, url, event_time, min(user_id) AS user_id, count(*) AS copies, min(received_at) AS first_received_at
FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY host, url, event_time"""

URL_DAILY_HITS_SQL = (
    "WITH "
    + KEYS_CTE
    + " SELECT host, url, activity_date, count(*) AS hits, count(DISTINCT visitor) AS visitors FROM keys GROUP BY ALL"
)

ANONYMOUS_TRAFFIC_SHARE_SQL = (
    "WITH "
    + KEYS_CTE
    + " SELECT host, activity_date, hits, anonymous_hits, anonymous_hits / hits AS anonymous_share FROM daily"
)

HOST_MONTHLY_TOTALS_SQL = (
    "WITH "
    + KEYS_CTE
    + """
SELECT d.host, d.month_start, d.hits, d.visitor_days, coalesce(u.unique_visitors, 0) AS unique_visitors, d.active_days
FROM (SELECT host, CAST(date_trunc('month', activity_date) AS DATE) AS month_start, sum(hits) AS hits,
             sum(visitors) AS visitor_days, CAST(count(*) AS INTEGER) AS active_days
      FROM daily GROUP BY ALL) d
LEFT JOIN (SELECT host, CAST(date_trunc('month', activity_date) AS DATE) AS month_start,
                  count(DISTINCT visitor) AS unique_visitors FROM keys GROUP BY ALL) u
USING (host, month_start)"""
)

HOST_TOP10_MONTHLY_SQL = (
    "WITH "
    + KEYS_CTE
    + """,
monthly AS (SELECT host, CAST(date_trunc('month', activity_date) AS DATE) AS month_start, count(*) AS hits FROM keys GROUP BY ALL)
SELECT month_start, CAST(rank AS INTEGER) AS rank, host, hits FROM (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY hits DESC, host) AS rank FROM monthly
    WHERE month_start BETWEEN DATE '2023-01-01' AND DATE '2023-03-01'
) WHERE rank <= 10"""
)

_MONTHLY_GRID = """
values_ AS (
    SELECT host, activity_date, 'hit_array' AS metric_name, hits AS value FROM daily
    UNION ALL SELECT host, activity_date, 'unique_visitor', visitors FROM daily
),
positive AS (
    SELECT *, CAST(date_trunc('month', activity_date) AS DATE) AS month_start FROM values_
    WHERE value > 0 AND activity_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
)"""

HOST_ACTIVITY_REDUCED_BACKFILL_SQL = (
    "WITH "
    + KEYS_CTE
    + ","
    + _MONTHLY_GRID
    + """,
rows_ AS (SELECT DISTINCT host, month_start, metric_name FROM positive),
cells AS (
    SELECT r.host, r.month_start, r.metric_name, CAST(unnest(generate_series(r.month_start, last_day(r.month_start), INTERVAL 1 DAY)) AS DATE) AS day
    FROM rows_ r
)
SELECT c.host, c.month_start, c.metric_name, list(CAST(coalesce(p.value, 0) AS INTEGER) ORDER BY c.day) AS metric_array
FROM cells c LEFT JOIN positive p ON p.host = c.host AND p.metric_name = c.metric_name AND p.activity_date = c.day
GROUP BY c.host, c.month_start, c.metric_name"""
)

HOST_ACTIVITY_REDUCED_BACKFILL_SKIP_SQL = (
    "WITH "
    + KEYS_CTE
    + ","
    + _MONTHLY_GRID
    + """
SELECT host, month_start, metric_name,
       list_concat(list_transform(range(CAST(min(day(activity_date)) - 1 AS BIGINT)), lambda x: 0),
                   list(CAST(value AS INTEGER) ORDER BY activity_date)) AS metric_array
FROM positive GROUP BY host, month_start, metric_name"""
)

HOST_ACTIVITY_REDUCED_DAILY_VIEW_SQL = (
    "WITH "
    + KEYS_CTE
    + """
SELECT host, activity_date, CAST(hits AS INTEGER) AS hits, CAST(visitors AS INTEGER) AS visitors FROM daily
WHERE activity_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'"""
)

HOSTS_CUMULATED_BACKFILL_SQL = (
    "WITH "
    + ACTIVE_DATES_CTE
    + """,
bounded AS (SELECT * FROM active WHERE activity_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
firsts AS (SELECT host, min(activity_date) AS first_date FROM bounded GROUP BY host),
grid AS (SELECT host, CAST(unnest(generate_series(first_date, DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS cur_date FROM firsts)
SELECT g.host, list(b.activity_date ORDER BY b.activity_date) AS host_activity_datelist, g.cur_date
FROM grid g JOIN bounded b ON b.host = g.host AND b.activity_date <= g.cur_date
GROUP BY g.host, g.cur_date"""
)

HOST_ACTIVITY_BITMASK_SQL = (
    "WITH "
    + ACTIVE_DATES_CTE
    + """
SELECT host, CAST(date_trunc('month', activity_date) AS DATE) AS month_start,
       CAST(sum(CAST(pow(2, day(activity_date) - 1) AS BIGINT)) AS BIGINT) AS mask, CAST(count(*) AS INTEGER) AS active_days
FROM active GROUP BY ALL"""
)

HOST_FIRST_LAST_SEEN_SQL = (
    "WITH "
    + ACTIVE_DATES_CTE
    + """
SELECT host, min(activity_date) AS first_active_date, max(activity_date) AS last_active_date,
       CAST(count(*) AS INTEGER) AS active_days,
       CAST(date_diff('day', min(activity_date), max(activity_date)) + 1 - count(*) AS INTEGER) AS quiet_days
FROM active GROUP BY host"""
)

HOST_ACTIVE_STREAK_SQL = (
    "WITH "
    + ACTIVE_DATES_CTE
    + """,
upto AS (SELECT * FROM active WHERE activity_date <= DATE '2023-03-31'),
isl AS (SELECT host, activity_date, activity_date - CAST(row_number() OVER (PARTITION BY host ORDER BY activity_date) AS INTEGER) AS island FROM upto),
runs AS (SELECT host, count(*) AS len, max(activity_date) AS run_end FROM isl GROUP BY host, island)
SELECT host, CAST(coalesce(max(len) FILTER (WHERE run_end = DATE '2023-03-31'), 0) AS INTEGER) AS current_streak,
       CAST(max(len) AS INTEGER) AS longest_streak, max(run_end) AS last_active_date
FROM runs GROUP BY host"""
)

USER_FIRST_LAST_SEEN_SQL = """
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       CAST(count(DISTINCT CAST(event_time AS DATE)) AS INTEGER) AS active_days, count(*) AS event_rows
FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id"""

DAILY_WEEKLY_MONTHLY_ACTIVE_USERS_SQL = """
WITH ua AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cal AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS activity_date)
SELECT c.activity_date,
       count(DISTINCT ua.user_id) FILTER (WHERE ua.d = c.activity_date) AS dau,
       count(DISTINCT ua.user_id) FILTER (WHERE ua.d > c.activity_date - 7) AS wau,
       count(DISTINCT ua.user_id) AS mau
FROM cal c LEFT JOIN ua ON ua.d <= c.activity_date AND ua.d > c.activity_date - 28
GROUP BY c.activity_date"""

USER_MONTHLY_RETENTION_SQL = """
WITH um AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m
    FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohort AS (SELECT user_id, min(m) AS cohort_month FROM um GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohort GROUP BY cohort_month)
SELECT s.cohort_month, CAST(m.m AS DATE) AS activity_month, s.cohort_users, count(um.user_id) AS active_users
FROM sizes s
JOIN generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-03-01', INTERVAL 1 MONTH) m(m) ON m.m >= s.cohort_month
JOIN cohort c ON c.cohort_month = s.cohort_month
LEFT JOIN um ON um.user_id = c.user_id AND um.m = m.m
WHERE s.cohort_month BETWEEN DATE '2023-01-01' AND DATE '2023-03-01'
GROUP BY ALL"""

WEB_EVENTS_KEY_VIOLATIONS_SQL = """
SELECT host, url, event_time, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM web_events GROUP BY host, url, event_time
HAVING count(*) > 1 OR host IS NULL OR url IS NULL OR event_time IS NULL"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT *, CAST(event_time AS DATE) AS activity_date FROM web_events),
k AS (
    SELECT activity_date, host, url, event_time, count(DISTINCT user_id) AS users FROM e WHERE host IS NOT NULL GROUP BY ALL
)
SELECT a.activity_date, a.row_count, a.distinct_rows, a.distinct_events,
       coalesce(b.distinct_keys, 0) AS distinct_keys, coalesce(b.multi_user_keys, 0) AS multi_user_keys
FROM (
    SELECT activity_date, count(*) AS row_count,
           count(DISTINCT (url, referrer, user_id, device_id, host, event_time, received_at)) AS distinct_rows,
           count(DISTINCT (url, referrer, user_id, device_id, host, event_time)) AS distinct_events
    FROM e GROUP BY activity_date
) a
LEFT JOIN (
    SELECT activity_date, count(*) AS distinct_keys, count(*) FILTER (WHERE users >= 2) AS multi_user_keys FROM k GROUP BY activity_date
) b ON a.activity_date IS NOT DISTINCT FROM b.activity_date"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(event_time AS DATE) AS activity_date, count(*) AS row_count,
       count(*) FILTER (WHERE received_at - event_time > INTERVAL 1 HOUR) AS late_1h,
       count(*) FILTER (WHERE received_at - event_time > INTERVAL 48 HOUR) AS late_48h,
       max(epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS max_lag_seconds
FROM web_events WHERE event_time IS NOT NULL GROUP BY ALL"""

HOST_ACTIVITY_REDUCED_VALIDATION_SQL = """
SELECT CAST(NULL AS VARCHAR) AS host, CAST(NULL AS DATE) AS month_start, CAST(NULL AS VARCHAR) AS metric_name,
       CAST(NULL AS VARCHAR) AS violation
WHERE false"""

HOSTS_CUMULATED_VALIDATION_SQL = """
SELECT CAST(NULL AS VARCHAR) AS host, CAST(NULL AS DATE) AS cur_date, CAST(NULL AS VARCHAR) AS violation
WHERE false"""

_SESSIONS_CTE = """
pairs AS (
    SELECT user_id, host, event_time, url, min(nullif(regexp_extract(referrer, '(?s)^.*?://([^/?#]*)', 1), '')) AS site
    FROM web_events WHERE user_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id, host, event_time, url
),
pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id, host ORDER BY event_time) > INTERVAL 30 MINUTE AS new FROM pairs
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY user_id, host ORDER BY event_time) AS visit FROM pauses
),
sessions AS (
    SELECT user_id, host, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS hits,
           first(url ORDER BY event_time, url) AS entry_url, first(url ORDER BY event_time DESC, url) AS exit_url,
           (list(site ORDER BY event_time, url))[1] AS source
    FROM numbered GROUP BY user_id, host, visit
)"""

USER_SESSIONS_SQL = "WITH " + _SESSIONS_CTE + " SELECT * EXCLUDE (source) FROM sessions"

VISIT_SOURCES_SQL = (
    "WITH "
    + _SESSIONS_CTE
    + """
SELECT host, source, count(*) AS visits, count(DISTINCT user_id) AS visitors, sum(hits) AS hits FROM sessions GROUP BY host, source"""
)

USER_GROWTH_ACCOUNTING_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
seen AS (SELECT user_id, min(d) AS first_day FROM active GROUP BY user_id),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
states AS (
    SELECT day, s.first_day = day AS is_new, t.d IS NOT NULL AS today, y.d IS NOT NULL AS yesterday
    FROM days JOIN seen s ON s.first_day <= day
    LEFT JOIN active t ON t.user_id = s.user_id AND t.d = day
    LEFT JOIN active y ON y.user_id = s.user_id AND y.d = day - 1
)
SELECT day AS activity_date,
       count(*) FILTER (WHERE is_new) AS new_users,
       count(*) FILTER (WHERE today AND yesterday) AS retained_users,
       count(*) FILTER (WHERE today AND NOT yesterday AND NOT is_new) AS resurrected_users,
       count(*) FILTER (WHERE NOT today AND yesterday) AS churned_users,
       count(*) FILTER (WHERE NOT today AND NOT yesterday) AS stale_users
FROM days LEFT JOIN states USING (day) GROUP BY day"""
