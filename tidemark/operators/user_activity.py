"""Per-user activity by browser: date-list maps, bitmasks and JSON exchange.

Events are matched to the device lookup on device_id; a device listed
under two browsers counts under both. Before the join the events are reduced
to distinct (user_id, device_id, activity_date), which collapses a crawler
or any hot device to one row per day, so the join input is bounded by
users x devices x days rather than by raw hits. The join itself is left to
the planner: AQE broadcasts the lookup only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge
join (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bits import mask_dates, mask_of_dates
from tidemark.functions.dates import as_date, on_day, day_bit
from tidemark.sources.schemas import USER_DEVICES_CUMULATED

DATE_LIST = "map<string,array<date>>"


def browser_lookup(devices: DataFrame) -> DataFrame:
    """Distinct (device_id, browser_type) pairs with a browser."""
    return devices.filter(F.col("device_id").isNotNull() & F.col("browser_type").isNotNull()).select(
        "device_id", "browser_type"
    ).distinct()


def user_browser_dates(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct (user_id, browser_type, activity_date) of matched events."""
    days = (
        events.filter(F.col("user_id").isNotNull() & F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", "device_id", F.to_date("event_time").alias("activity_date"))
        .select("user_id", "device_id", "activity_date").distinct()
    )
    matched = days.join(browser_lookup(devices), "device_id", "inner")
    return matched.select("user_id", "browser_type", "activity_date").distinct()


def datelist_from_pairs(pairs: DataFrame) -> DataFrame:
    """user_id and a map browser_type -> ascending distinct dates, keys in code-point order."""
    per_user = pairs.groupBy("user_id").agg(F.array_sort(F.collect_set(F.struct("browser_type", "activity_date"))).alias("_e"))
    browsers = F.array_distinct(F.transform("_e", lambda e: e["browser_type"]))

    def dates_of(browser):
        return F.transform(F.filter("_e", lambda e: e["browser_type"] == browser), lambda e: e["activity_date"])

    out = per_user.select("user_id", F.map_from_arrays(browsers, F.transform(browsers, dates_of)).alias("device_activity_datelist"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in USER_DEVICES_CUMULATED.fields])


def user_devices_datelist(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Full rebuild of user_devices_cumulated from all events."""
    return datelist_from_pairs(user_browser_dates(events, devices))


def user_devices_datelist_step(prior: DataFrame, events: DataFrame, devices: DataFrame, day) -> DataFrame:
    """The map state after ``day``: ``prior`` (all days before) merged with that day's matches."""
    day = as_date(day)
    today = user_browser_dates(events.filter(on_day("event_time", day)), devices)
    old = prior.select("user_id", F.explode("device_activity_datelist").alias("browser_type", "_d")).select(
        "user_id", "browser_type", F.explode("_d").alias("activity_date")
    )
    return datelist_from_pairs(old.unionByName(today).select("user_id", "browser_type", "activity_date").distinct())


def datelist_int(datelist: DataFrame, month) -> DataFrame:
    """user_id and a map browser_type -> bitmask of the month's active days.

    Bit d-1 marks day d, so day 1 is the lowest bit. Browsers without a date
    in the month are left out, and users left with no browser get no row.
    Everything is computed inside the row: no join or shuffle.
    """
    month = F.lit(as_date(month).replace(day=1))
    masks = F.transform_values("device_activity_datelist", lambda k, v: mask_of_dates(v, month))
    kept = F.map_filter(masks, lambda k, v: v > 0)
    return datelist.select("user_id", kept.alias("datelist_int")).filter(F.size("datelist_int") > 0)


def decode_datelist_int(masks: DataFrame, month) -> DataFrame:
    """One row per (user_id, browser_type): active_days (set bits) and active_dates."""
    m = F.lit(as_date(month).replace(day=1))
    entries = masks.select("user_id", F.explode("datelist_int").alias("browser_type", "mask"))
    return entries.select(
        "user_id",
        "browser_type",
        F.bit_count("mask").cast("int").alias("active_days"),
        mask_dates(F.col("mask"), m).alias("active_dates"),
    )


def to_compact_json(col: str) -> F.Column:
    """Compact JSON text of a map column; members keep the map's key order."""
    return F.to_json(F.col(col), {"dateFormat": "yyyy-MM-dd"})


def datelist_json(datelist: DataFrame) -> DataFrame:
    """user_id and the date-list map as one compact JSON object."""
    return datelist.select("user_id", to_compact_json("device_activity_datelist").alias("datelist_json"))


def datelist_int_json(masks: DataFrame) -> DataFrame:
    """user_id and the bitmask map as one compact JSON object, masks as plain integers."""
    return masks.select("user_id", to_compact_json("datelist_int").alias("datelist_int_json"))


# JSON text of an object whose values are arrays of strings, and nothing after it.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ARRAY = rf"\[\s*(?:{_STRING}\s*(?:,\s*{_STRING}\s*)*+)?\]"
OBJECT_OF_ARRAYS = rf"(?s)^\s*\{{\s*(?:{_STRING}\s*:\s*{_ARRAY}\s*(?:,\s*{_STRING}\s*:\s*{_ARRAY}\s*)*+)?\}}\s*$"


def datelist_from_json(texts: DataFrame, text_col: str = "datelist_json") -> tuple[DataFrame, DataFrame]:
    """Parse JSON objects of 'YYYY-MM-DD' arrays back into typed maps.

    Returns ``(parsed, rejects)``: a row is rejected when its text is not a
    JSON object of string arrays or any element is not a valid calendar date
    written as 'YYYY-MM-DD'.
    """
    raw = texts.withColumn("_m", F.from_json(F.col(text_col), "map<string,array<string>>", {"mode": "PERMISSIVE"}))
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    parsed_dates = F.transform_values(
        "_m", lambda k, v: F.transform(v, lambda s: F.when(s.rlike(iso), F.try_to_date(s, "yyyy-MM-dd")))
    )
    checked = raw.withColumn("_d", parsed_dates).withColumn(
        "_ok",
        F.coalesce(F.col(text_col).rlike(OBJECT_OF_ARRAYS), F.lit(False))
        & F.col("_m").isNotNull()
        & F.coalesce(
            F.forall(F.map_values("_d"), lambda arr: arr.isNotNull() & F.forall(arr, lambda d: d.isNotNull())),
            F.lit(False),
        ),
    )
    good = checked.filter("_ok").select("user_id", F.col("_d").cast(DATE_LIST).alias("device_activity_datelist"))
    bad = checked.filter(~F.col("_ok")).select("user_id", F.col(text_col), F.lit("malformed date list").alias("reason"))
    return good, bad


def datelist_int_all_months(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Per (user_id, browser_type, month_start): bitmask of active days and their number.

    The mask is a ``bit_or`` over matched events, which is idempotent and
    aggregates partially, so repeated rows need no separate distinct step.
    """
    pairs = user_browser_dates(events, devices)
    bit = day_bit(F.col("activity_date"))
    out = pairs.groupBy("user_id", "browser_type", F.trunc("activity_date", "month").alias("month_start")).agg(
        F.bit_or(bit).alias("mask")
    )
    return out.withColumn("active_days", F.bit_count("mask").cast("int"))


def browser_daily_active_users(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct users per (activity_date, browser_type)."""
    return user_browser_dates(events, devices).groupBy("activity_date", "browser_type").agg(
        F.count(F.lit(1)).alias("users")
    )


def user_device_counts(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Per signed-in user: distinct devices, those known to the lookup, distinct browsers.

    Events are reduced to distinct (user, device) pairs, joined once to the
    set of browsers of each known device (a few per device), and counted in
    one aggregation per user.
    """
    ud = events.filter(F.col("user_id").isNotNull()).select("user_id", "device_id").distinct()
    info = (
        devices.filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.collect_set("browser_type").alias("_browsers"))
    )
    rows = ud.join(info, "device_id", "left").select(
        "user_id",
        "device_id",
        F.col("_browsers").isNotNull().alias("_known"),
        F.explode_outer("_browsers").alias("_browser"),
    )
    return rows.groupBy("user_id").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct(F.when(F.col("_known"), F.col("device_id"))).alias("known_devices"),
        F.count_distinct("_browser").alias("browsers"),
    )


def device_browser_conflicts(devices: DataFrame, events: DataFrame) -> DataFrame:
    """Devices with two or more distinct browsers, and the number of event rows of each."""
    conflicts = (
        browser_lookup(devices)
        .groupBy("device_id")
        .agg(F.array_sort(F.collect_list("browser_type")).alias("browsers"))
        .filter(F.size("browsers") >= 2)
    )
    rows = events.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count(F.lit(1)).alias("event_rows"))
    out = conflicts.join(rows, "device_id", "left")
    return out.select("device_id", "browsers", F.coalesce("event_rows", F.lit(0)).cast("long").alias("event_rows"))
