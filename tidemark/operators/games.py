"""Box-score lines: one line per (game, team, player) and totals over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import dedup_by_key

LINE_KEY = ("game_id", "team_id", "player_id")
# Order deciding which of a key's differing lines counts: the greatest in
# (pts, reb, ast, min), nulls lowest.
COUNTED_ORDER = ("pts", "reb", "ast", "min")


def game_details_dedup(lines: DataFrame) -> DataFrame:
    """One whole row per (game_id, team_id, player_id), all columns unchanged, key columns first."""
    out = dedup_by_key(lines, LINE_KEY)
    return out.select(*LINE_KEY, *[c for c in out.columns if c not in LINE_KEY])


def best_lines(lines: DataFrame) -> DataFrame:
    """One whole row per key, all columns unchanged: the one that :func:`counted_lines` counts."""
    return dedup_by_key(lines, LINE_KEY, prefer=list(COUNTED_ORDER))


def counted_lines(lines: DataFrame) -> DataFrame:
    """The counted line of every key: greatest in (pts, reb, ast, min), nulls lowest."""
    return dedup_by_key(lines.select(*LINE_KEY, *COUNTED_ORDER), LINE_KEY, prefer=list(COUNTED_ORDER))


def player_totals(lines: DataFrame) -> DataFrame:
    """Per player: games with minutes, and total points, rebounds and assists."""
    return counted_lines(lines).groupBy("player_id").agg(
        F.count("min").alias("games"),
        F.sum(F.col("pts").cast("long")).alias("pts"),
        F.sum(F.col("reb").cast("long")).alias("reb"),
        F.sum(F.col("ast").cast("long")).alias("ast"),
    )


def team_game_totals(lines: DataFrame) -> DataFrame:
    """Per game and team: players listed, players who played and total points."""
    return counted_lines(lines).groupBy("game_id", "team_id").agg(
        F.count("player_id").alias("players"),
        F.count("min").alias("played"),
        F.sum(F.col("pts").cast("long")).alias("pts"),
    )


def standings(lines: DataFrame) -> DataFrame:
    """Per team: games, wins, losses, points_for and points_against, from one line per key.

    Each game is reduced to one row that holds both teams, so that a team meets its opponent without a join.
    Games with fewer or more than two teams don't count.
    """
    teams = lines.groupBy("game_id", "team_id").agg(F.coalesce(F.sum(F.col("pts").cast("long")), F.lit(0)).alias("pts"))
    team = F.struct("team_id", "pts")
    games = teams.groupBy("game_id").agg(F.count(F.lit(1)).alias("teams"), F.min(team).alias("a"), F.max(team).alias("b"))
    sides = F.array(*[F.struct(F.col(f"{x}.team_id"), F.col(f"{x}.pts").alias("own"), F.col(f"{y}.pts").alias("other")) for x, y in ("ab", "ba")])
    played = games.filter(F.col("teams") == 2).select(F.explode(sides).alias("side")).select("side.*")
    return played.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"),
    )


def player_pairs(lines: DataFrame) -> DataFrame:
    """For every two players of one game: games_together, games_against, points_a and points_b.

    Players pair up within a game only, and a game's roster is small whatever the number of games.
    A player listed for both teams of a game counts once in it, with the points of both lines.
    """
    played = counted_lines(lines).filter(F.col("min").isNotNull()).groupBy("game_id", "player_id").agg(
        F.collect_set("team_id").alias("teams"), F.coalesce(F.sum(F.col("pts").cast("long")), F.lit(0)).alias("pts")
    )
    side = lambda name: played.select("game_id", *[F.col(c).alias(f"{c}_{name}") for c in ("player_id", "teams", "pts")])
    pairs = side("a").join(side("b"), "game_id").filter(F.col("player_id_a") < F.col("player_id_b"))
    together = F.arrays_overlap("teams_a", "teams_b")
    return pairs.groupBy(F.col("player_id_a").alias("player_a"), F.col("player_id_b").alias("player_b")).agg(
        F.count_if(together).alias("games_together"),
        F.count_if(~together).alias("games_against"),
        F.sum("pts_a").alias("points_a"),
        F.sum("pts_b").alias("points_b"),
    )
