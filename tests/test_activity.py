"""Visits, user growth, digests and checks on small rows made up for the tests."""

from pyspark.sql import functions as F

from tidemark.operators import event_reports, games, scd, sessions, users
from tidemark.operators.quality import domain_violations
from tidemark.sources.schemas import GAME_DETAILS, WEB_EVENTS


def _events(spark, rows):
    """Events from (user, host, time, url, referrer)."""
    schema = "user_id string, host string, event_time string, url string, referrer string"
    df = spark.createDataFrame(rows, schema).withColumn("device_id", F.lit(None)).withColumn("received_at", F.col("event_time"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in WEB_EVENTS.fields])


def test_visits_end_after_long_pauses_only(spark):
    d = "2023-01-31 "
    rows = [
        ("1", "h", d + "23:00:00", "/b", "https://s.example/x"), ("1", "h", d + "23:00:00", "/a", None), ("1", "h", d + "23:00:00", "/a", "x://q?z"),
        ("1", "h", d + "23:30:00", "/c", None), ("1", "h", "2023-02-01 00:00:00", "/z", None), ("1", "h", "2023-02-01 00:00:00", "/y", None),
        ("1", "h", "2023-02-01 00:30:00.000001", "/d", "no site"), ("1", "h", "2023-02-01 00:30:00.000001", "/d", "x:///"),
        ("1", "H", d + "23:10:00", "/b", None), ("2", "h", d + "23:10:00", "/b", None), (None, "h", d + "23:10:00", "/b", None), ("2", None, d + "23:10:00", "/b", None),
        ("1", "h", d + "23:30:00", "/c", "again://x"),
    ]
    found = {tuple(map(str, r)) for r in sessions.user_sessions(_events(spark, rows)).filter("user_id = 1 and host = 'h'").collect()}
    assert found == {
        ("1", "h", d + "23:00:00", "2023-02-01 00:00:00", "5", "/a", "/y", "q"),
        ("1", "h", "2023-02-01 00:30:00.000001", "2023-02-01 00:30:00.000001", "1", "/d", "/d", "None"),
    }
    assert sessions.user_sessions(_events(spark, rows)).count() == 4
    sources = {tuple(r) for r in sessions.visit_sources(sessions.user_sessions(_events(spark, rows))).collect()}
    assert sources == {("h", "q", 1, 1, 5), ("h", None, 2, 2, 2), ("H", None, 1, 1, 1)}


def test_user_states(spark):
    days = {"1": ["2022-12-30", "2023-01-01", "2023-01-02", "2023-01-05"], "2": ["2023-01-02"], "3": ["2023-01-07"], "4": ["2022-12-31"]}
    events = _events(spark, [(u, "h", f"{d} 10:00:00", "/", None) for u, dates in days.items() for d in dates])
    found = {r["activity_date"].day: tuple(r)[1:] for r in users.growth_accounting(events, "2023-01-01", "2023-01-06").collect()}
    assert found == {1: (0, 0, 1, 1, 0), 2: (1, 1, 0, 0, 1), 3: (0, 0, 0, 2, 1), 4: (0, 0, 0, 0, 3), 5: (0, 0, 1, 0, 2), 6: (0, 0, 0, 1, 2)}
    nobody = users.growth_accounting(events.filter("false"), "2023-01-01", "2023-01-03").collect()
    assert [tuple(r)[1:] for r in nobody] == [(0,) * 5] * 3


def test_digests_tell_rows_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("", ""), ("é", "x"), ("e\u0301", "x"), ("1:a", "-"), ("a", "b"), ("a ", "b")]
    df = spark.createDataFrame(rows + rows[:3], "a string, b string").select(event_reports.row_digest(["a", "b"]).alias("d"))
    assert df.distinct().count() == len(rows) and len(df.first()["d"]) == 32


def test_pairs_and_standings(spark):
    def line(game, team, player, pts, minutes="10:00"):
        values = {"game_id": game, "team_id": team, "player_id": player, "pts": pts, "min": minutes}
        return tuple(values.get(f.name) for f in GAME_DETAILS.fields)

    lines = [line(1, 1, 7, 10), line(1, 1, 7, 12), line(1, 1, 8, None), line(1, 2, 9, 3), line(1, 2, 5, None, None), line(2, 1, 7, 1), line(2, 2, 8, 2),
             line(2, 2, 8, 2), line(3, 1, 7, 9), line(4, 1, 7, 5), line(4, 2, 9, 5), line(5, 1, 7, 1), line(5, 2, 8, 1), line(5, 3, 9, 1)]
    df = spark.createDataFrame(lines, GAME_DETAILS)
    assert {tuple(r) for r in games.player_pairs(df).collect()} == {(7, 8, 1, 2, 14, 3), (7, 9, 0, 3, 18, 9), (8, 9, 0, 2, 1, 4)}
    assert {tuple(r) for r in games.standings(games.best_lines(df)).collect()} == {(1, 3, 1, 1, 18, 10), (2, 3, 1, 1, 10, 18)}


def test_labels_outside_the_domain_are_found(spark):
    rows = [(1, "star"), (2, "Star"), (3, None), (4, ""), (5, "bad ")]
    df = spark.createDataFrame(rows, "id int, quality_class string")
    found = domain_violations(df, "quality_class", ["star", "good", "average", "bad"], ["id"]).collect()
    assert sorted(r["id"] for r in found) == [2, 4, 5]


def test_broken_histories_are_found(spark):
    schema = "actor string, actorid string, quality_class string, is_active boolean, start_date int, end_date int, current_year int"
    sound = [("A", "ok", "bad", True, 2000, 2003, 2005), ("A", "ok", "bad", False, 2004, 2005, 2005)]
    broken = {
        "duplicate_key": [(2000, 2005, "bad"), (2000, 2005, "bad")], "reversed": [(2004, 2001, "bad")], "overlap": [(2000, 2003, "bad"), (2002, 2005, "good")],
        "gap": [(2000, 2001, "bad"), (2004, 2005, "good")], "unmerged": [(2000, 2002, "bad"), (2003, 2005, "bad")], "future_end": [(2000, 2009, "bad")],
    }
    rows = sound + [("A", name, label, True, a, b, 2005) for name, spans in broken.items() for a, b, label in spans]
    found = {(r["actorid"], r["violation"]) for r in scd.validate_history(spark.createDataFrame(rows, schema)).collect()}
    # A repeated row overlaps its copy, too.
    assert found == {(name, name) for name in broken} | {("duplicate_key", "overlap")}
