"""How closely actors are connected through the films they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def costar_links(credits: DataFrame) -> DataFrame:
    """(``actorid``, ``costar``), once in each direction for two actors with a film in common.

    Pairs are formed within casts only, and a cast is small however many films there are.
    """
    casts = credits.select("actorid", "filmid").dropna().distinct()
    others = casts.select("filmid", F.col("actorid").alias("costar"))
    return casts.join(others, "filmid").where("actorid <> costar").select("actorid", "costar").distinct()


def busiest_actor(credits: DataFrame) -> DataFrame:
    """The ``actorid`` with the most films, the smallest one at a tie; no row if there are no actors."""
    films = credits.where("actorid is not null").groupBy("actorid").agg(F.countDistinct("filmid").alias("films"))
    return films.orderBy(F.desc("films"), "actorid").limit(1).select("actorid")


def distances(links: DataFrame, start: DataFrame, folder: str) -> DataFrame:
    """(``actorid``, ``distance``) of everyone whom links lead to from ``start``, by the fewest of them.

    Works outwards one step at a time. Each step is written to ``folder``, which must be new, so that plans stay
    short and a lost executor costs no earlier step. ``links`` is read once per step and should be a stored table.
    """
    spark = links.sparkSession
    step, newest = 0, start
    while True:
        newest.write.parquet(f"{folder}/distance={step}")
        reached = spark.read.schema("actorid string, distance int").parquet(folder)
        outermost = reached.where(F.col("distance") == step).select("actorid")
        if outermost.isEmpty():
            return reached
        further = links.join(outermost, "actorid", "left_semi").select(F.col("costar").alias("actorid")).distinct()
        newest = further.join(reached, "actorid", "left_anti")
        step += 1
