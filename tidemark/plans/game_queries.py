"""Box-score queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import games
from tidemark.operators.quality import key_violations
from tidemark.plans.state import replace_table, scratch_folder
from tidemark.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_details")


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole line per (game, team, player)."""
    return games.game_details_dedup(_lines(spark, data_dir))


def game_details_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(game_id, team_id, player_id) keys that repeat or have a null part."""
    return key_violations(_lines(spark, data_dir), list(games.LINE_KEY))


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: games played and total points, rebounds and assists."""
    return games.player_totals(_lines(spark, data_dir))


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and team: players listed, players who played and points."""
    return games.team_game_totals(_lines(spark, data_dir))


def player_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per two players who met in a game: games together and against each other, and points in these games."""
    return games.player_pairs(_lines(spark, data_dir))


def box_score_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The box-score job: store one line per game, team and player, then draw up the standings from the stored lines.

    ``table`` is replaced as a whole; without it, a new folder in the shared one is used.
    """
    table = table or scratch_folder(spark, "game-lines")
    return games.standings(replace_table(games.best_lines(_lines(spark, data_dir)), table, "game-lines", games.LINE_KEY))


# DuckDB statements stating what the queries above return, over views named
# after the tables; used as independent cross-checks in the tests.

COUNTED_LINES_CTE = """
counted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id
                                     ORDER BY pts DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, min DESC NULLS LAST) AS rn
        FROM game_details
    ) WHERE rn = 1
)"""

GAME_DETAILS_KEY_VIOLATIONS_SQL = """
SELECT game_id, team_id, player_id, count(*) AS row_count,
       count(DISTINCT (game_id, team_id, team_abbreviation, team_city, player_id, player_name, start_position, comment,
                       min, fgm, fga, fg3m, ftm, reb, ast, pts, plus_minus)) AS distinct_rows
FROM game_details GROUP BY game_id, team_id, player_id
HAVING count(*) > 1 OR game_id IS NULL OR team_id IS NULL OR player_id IS NULL"""

PLAYER_TOTALS_SQL = (
    "WITH "
    + COUNTED_LINES_CTE
    + " SELECT player_id, count(min) AS games, sum(pts) AS pts, sum(reb) AS reb, sum(ast) AS ast FROM counted GROUP BY player_id"
)

TEAM_GAME_TOTALS_SQL = (
    "WITH "
    + COUNTED_LINES_CTE
    + """
SELECT game_id, team_id, count(DISTINCT player_id) AS players, count(min) AS played, sum(pts) AS pts
FROM counted GROUP BY game_id, team_id"""
)

PLAYER_PAIRS_SQL = (
    "WITH "
    + COUNTED_LINES_CTE
    + """,
played AS (
    SELECT game_id, player_id, list(team_id) AS teams, coalesce(sum(pts), 0) AS pts
    FROM counted WHERE min IS NOT NULL GROUP BY game_id, player_id
)
SELECT a.player_id AS player_a, b.player_id AS player_b,
       count(*) FILTER (WHERE list_has_any(a.teams, b.teams)) AS games_together,
       count(*) FILTER (WHERE NOT list_has_any(a.teams, b.teams)) AS games_against,
       sum(a.pts) AS points_a, sum(b.pts) AS points_b
FROM played a JOIN played b ON a.game_id = b.game_id AND a.player_id < b.player_id GROUP BY ALL"""
)

BOX_SCORE_LOAD_SQL = (
    "WITH "
    + COUNTED_LINES_CTE
    + """,
teams AS (SELECT game_id, team_id, coalesce(sum(pts), 0) AS pts FROM counted GROUP BY game_id, team_id),
pairs AS (SELECT game_id FROM teams GROUP BY game_id HAVING count(*) = 2)
SELECT a.team_id, count(*) AS games, count(*) FILTER (WHERE a.pts > b.pts) AS wins, count(*) FILTER (WHERE a.pts < b.pts) AS losses,
       sum(a.pts) AS points_for, sum(b.pts) AS points_against
FROM teams a JOIN teams b ON a.game_id = b.game_id AND a.team_id <> b.team_id
WHERE a.game_id IN (SELECT game_id FROM pairs) GROUP BY a.team_id"""
)
