"""Actor queries: yearly scores, snapshots, Type 2 history and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.classes import QUALITY_CLASSES
from tidemark.operators import actors as A
from tidemark.operators import approx
from tidemark.operators import connections
from tidemark.operators import scd
from tidemark.operators.quality import domain_violations, key_violations
from tidemark.plans.state import scratch_folder
from tidemark.sources.tables import read_table

# Last year of the film facts; the yearly jobs advance state up to it.
LAST_YEAR = 2021
# Year the stored history is built as of before the yearly step.
HISTORY_YEAR = 2020


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "actor_films")


def actor_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor and year: distinct film entries, vote total, weighted score and class."""
    s = A.actor_year_scores(_facts(spark, data_dir))
    return s.select("actorid", "year", "film_count", "votes_total", "score", "quality_class")


def actors_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All yearly snapshots through the last fact year, in one job."""
    return A.cumulative_backfill(_facts(spark, data_dir), LAST_YEAR)


def actors_history_scd_backfill(spark: SparkSession, data_dir: str, as_of: int = HISTORY_YEAR) -> DataFrame:
    """Type 2 history of class and activity from the snapshots up to ``as_of``."""
    return scd.scd2_backfill(A.year_states(_facts(spark, data_dir), as_of), as_of)


def _history_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return actors_history_scd_backfill(spark, data_dir, LAST_YEAR)


def actor_state_as_of(spark: SparkSession, data_dir: str, year: int = 2010) -> DataFrame:
    """Each actor's class and activity in ``year``, read from the history."""
    return scd.state_as_of(_history_now(spark, data_dir), year)


def actor_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each actor's open history row and the year it began."""
    return scd.current_state(_history_now(spark, data_dir))


def actors_history_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history expanded back to one row per actor and year."""
    return scd.expand(_history_now(spark, data_dir))


def actors_history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the Type 2 invariants in the current history; empty when well formed."""
    return scd.validate_history(_history_now(spark, data_dir))


def actor_films_with_prior_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film fact with the actor's class and activity of the year before.

    The interval lookup is an equi-join on (actorid, year) against the
    expanded history, which has at most one row per actor and year, instead
    of a range join.
    """
    facts = _facts(spark, data_dir).filter(F.col("year").isNotNull()).select("actorid", "filmid", "year")
    prior = scd.expand(_history_now(spark, data_dir)).select(
        "actorid",
        (F.col("year") + 1).alias("year"),
        F.col("quality_class").alias("prior_class"),
        F.col("is_active").alias("prior_active"),
    )
    return facts.join(prior, ["actorid", "year"], "left").select("actorid", "filmid", "year", "prior_class", "prior_active")


def actor_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors per (year, class the year before, class that year)."""
    states = A.year_states(_facts(spark, data_dir), LAST_YEAR)
    w = Window.partitionBy("actorid").orderBy("current_year")
    moved = states.select(
        F.col("current_year").alias("year"),
        F.lag("current_year").over(w).alias("_prev_year"),
        F.lag("quality_class").over(w).alias("from_class"),
        F.col("quality_class").alias("to_class"),
    ).filter(F.col("_prev_year") == F.col("year") - 1)
    return moved.groupBy("year", "from_class", "to_class").agg(F.count(F.lit(1)).alias("actors"))


def actor_longest_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: star years, longest run of consecutive star years, first star year."""
    states = A.year_states(_facts(spark, data_dir), LAST_YEAR)
    star = F.coalesce(F.col("quality_class") == "star", F.lit(False))
    w = Window.partitionBy("actorid").orderBy("current_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = states.select(
        "actorid", "current_year", star.alias("_star"), F.sum(F.when(star, 0).otherwise(1)).over(w).alias("_run")
    )
    per_run = runs.groupBy("actorid", "_run").agg(
        F.sum(F.col("_star").cast("int")).alias("_len"),
        F.min(F.when(F.col("_star"), F.col("current_year"))).alias("_first"),
    )
    return per_run.groupBy("actorid").agg(
        F.sum("_len").cast("int").alias("star_years"),
        F.max("_len").cast("int").alias("longest_star_run"),
        F.min("_first").cast("int").alias("first_star_year"),
    )


def actors_per_year_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows per (current_year, quality_class, is_active)."""
    states = A.year_states(_facts(spark, data_dir), LAST_YEAR)
    return states.groupBy("current_year", "quality_class", "is_active").agg(F.count(F.lit(1)).alias("actors"))


def actor_films_flat(spark: SparkSession, data_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """The ``year`` snapshot flattened to one row per actor and film entry, with 1-based position."""
    snap = A.cumulative_backfill(_facts(spark, data_dir), year).filter(F.col("current_year") == year)
    flat = snap.select("actorid", F.posexplode("films").alias("pos", "f"))
    return flat.select(
        "actorid", (F.col("pos") + 1).cast("int").alias("position"), "f.film", "f.votes", "f.rating", "f.filmid"
    )


def actor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor ids credited under more than one exact name string."""
    per_name = _facts(spark, data_dir).groupBy("actorid", "actor").agg(F.count(F.lit(1)).alias("_n"))
    out = per_name.groupBy("actorid").agg(
        F.array_sort(F.collect_list("actor")).alias("names"), F.sum("_n").alias("row_count")
    )
    return out.withColumn("name_count", F.size("names").cast("int")).filter(F.col("name_count") > 1).select(
        "actorid", "names", "name_count", "row_count"
    )


def actor_score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: actors with a score and approximate 10th, 50th and 90th score percentiles."""
    return approx.actor_score_quantiles_approx(_facts(spark, data_dir))


def actor_films_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(actorid, filmid, year) keys that repeat or have a null part."""
    return key_violations(_facts(spark, data_dir), ["actorid", "filmid", "year"])


def quality_class_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose class is not one of the allowed labels."""
    states = A.year_states(_facts(spark, data_dir), LAST_YEAR)
    return domain_violations(states, "quality_class", QUALITY_CLASSES, keep=["actorid", "current_year"])


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: how many others share a film, and the fewest steps over shared films from the busiest actor.

    ``distance`` is null where no chain of films leads to the actor.
    """
    credits = _facts(spark, data_dir)
    folder = scratch_folder(spark, "actor-separation")
    connections.costar_links(credits).write.parquet(f"{folder}/links")
    links = spark.read.schema("actorid string, costar string").parquet(f"{folder}/links")
    steps = connections.distances(links, connections.busiest_actor(credits), f"{folder}/steps")
    costars = links.groupBy("actorid").agg(F.count("*").alias("costars"))
    actors = credits.select("actorid").dropna().distinct().join(costars, "actorid", "left").join(steps, "actorid", "left")
    return actors.select("actorid", F.coalesce("costars", F.lit(0)).cast("long").alias("costars"), "distance")


# DuckDB statements stating what the queries above return, over views named
# after the tables. They are written independently of the Spark operators
# (islands instead of running sums, correlated lists instead of windows) and
# serve as cross-checks in the tests.

YEARLY_SCORES_CTE = """
yearly AS (
    SELECT actorid, year, max(actor) AS actor,
           sum(votes) AS votes_total,
           CASE WHEN sum(votes) <> 0 THEN sum(CAST(rating AS DOUBLE) * votes) / sum(votes) END AS score
    FROM actor_films WHERE year IS NOT NULL GROUP BY actorid, year
),
scored AS (
    SELECT *, CASE WHEN score IS NULL THEN NULL WHEN score > 8 THEN 'star' WHEN score > 7 THEN 'good'
                   WHEN score > 6 THEN 'average' ELSE 'bad' END AS quality_class
    FROM yearly
)"""

YEAR_STATES_CTE = (
    YEARLY_SCORES_CTE
    + """,
firsts AS (SELECT actorid, min(year) AS first_year FROM scored GROUP BY actorid),
grid AS (SELECT actorid, first_year, unnest(generate_series(first_year, 2021)) AS current_year FROM firsts),
states AS (
    SELECT g.actorid, g.current_year,
           first_value(s.actor) OVER (PARTITION BY g.actorid ORDER BY g.current_year) AS actor,
           last_value(s.quality_class IGNORE NULLS) OVER (PARTITION BY g.actorid ORDER BY g.current_year
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quality_class,
           s.actorid IS NOT NULL AS is_active
    FROM grid g LEFT JOIN scored s ON s.actorid = g.actorid AND s.year = g.current_year
)"""
)

ACTOR_YEAR_SCORES_SQL = (
    "WITH "
    + YEARLY_SCORES_CTE
    + """,
films AS (
    SELECT actorid, year, count(*) AS film_count
    FROM (SELECT DISTINCT actorid, year, film, votes, rating, filmid FROM actor_films WHERE year IS NOT NULL)
    GROUP BY actorid, year
)
SELECT s.actorid, s.year, f.film_count, s.votes_total, s.score, s.quality_class
FROM scored s JOIN films f USING (actorid, year)"""
)

ACTORS_CUMULATIVE_BACKFILL_SQL = (
    "WITH "
    + YEAR_STATES_CTE
    + """,
entries AS (
    SELECT DISTINCT actorid, year, film, votes, rating, filmid FROM actor_films WHERE year IS NOT NULL
)
SELECT st.actor, st.actorid,
       (SELECT list({'film': e.film, 'votes': e.votes, 'rating': e.rating, 'filmid': e.filmid}
                    ORDER BY e.year, e.film NULLS FIRST, e.votes NULLS FIRST, e.rating NULLS FIRST, e.filmid NULLS FIRST)
        FROM entries e WHERE e.actorid = st.actorid AND e.year <= st.current_year) AS films,
       st.quality_class, st.is_active, st.current_year
FROM states st"""
)

SCD_FROM_STATES = """
islands AS (
    SELECT *, current_year - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS island
    FROM states WHERE current_year <= {as_of}
)
SELECT max(actor) AS actor, actorid, quality_class, is_active,
       min(current_year) AS start_date, max(current_year) AS end_date, {as_of} AS current_year
FROM islands GROUP BY actorid, quality_class, is_active, island"""

ACTORS_HISTORY_SCD_BACKFILL_SQL = "WITH " + YEAR_STATES_CTE + "," + SCD_FROM_STATES.format(as_of=2020)

_HISTORY_2021 = "WITH " + YEAR_STATES_CTE + ", history AS (WITH " + SCD_FROM_STATES.format(as_of=2021) + ")"

ACTOR_STATE_AS_OF_SQL = (
    _HISTORY_2021 + " SELECT actorid, actor, quality_class, is_active FROM history WHERE start_date <= 2010 AND end_date >= 2010"
)

ACTOR_CURRENT_STATE_SQL = (
    _HISTORY_2021
    + " SELECT actorid, actor, quality_class, is_active, start_date AS since_year FROM history WHERE end_date = 2021"
)

ACTORS_HISTORY_EXPAND_SQL = "WITH " + YEAR_STATES_CTE + " SELECT actorid, current_year AS year, quality_class, is_active FROM states"

ACTORS_HISTORY_VALIDATION_SQL = _HISTORY_2021 + " SELECT actorid, start_date, 'none' AS violation FROM history WHERE false"

ACTOR_FILMS_WITH_PRIOR_CLASS_SQL = (
    "WITH "
    + YEAR_STATES_CTE
    + """
SELECT f.actorid, f.filmid, f.year, st.quality_class AS prior_class, st.is_active AS prior_active
FROM actor_films f LEFT JOIN states st ON st.actorid = f.actorid AND st.current_year = f.year - 1
WHERE f.year IS NOT NULL"""
)

ACTOR_CLASS_TRANSITIONS_SQL = (
    "WITH "
    + YEAR_STATES_CTE
    + """
SELECT b.current_year AS year, a.quality_class AS from_class, b.quality_class AS to_class, count(*) AS actors
FROM states a JOIN states b ON a.actorid = b.actorid AND b.current_year = a.current_year + 1
GROUP BY ALL"""
)

ACTOR_LONGEST_STAR_RUN_SQL = (
    "WITH "
    + YEAR_STATES_CTE
    + """,
stars AS (
    SELECT actorid, current_year, current_year - row_number() OVER (PARTITION BY actorid ORDER BY current_year) AS island
    FROM states WHERE quality_class = 'star'
),
runs AS (SELECT actorid, count(*) AS len, min(current_year) AS first_year FROM stars GROUP BY actorid, island)
SELECT f.actorid, CAST(coalesce(sum(r.len), 0) AS INTEGER) AS star_years,
       CAST(coalesce(max(r.len), 0) AS INTEGER) AS longest_star_run, min(r.first_year) AS first_star_year
FROM firsts f LEFT JOIN runs r USING (actorid) GROUP BY f.actorid"""
)

ACTORS_PER_YEAR_BY_CLASS_SQL = (
    "WITH "
    + YEAR_STATES_CTE
    + " SELECT current_year, quality_class, is_active, count(*) AS actors FROM states GROUP BY ALL"
)

ACTOR_FILMS_FLAT_SQL = """
WITH entries AS (
    SELECT DISTINCT actorid, year, film, votes, rating, filmid FROM actor_films WHERE year IS NOT NULL AND year <= 2021
)
SELECT actorid,
       CAST(row_number() OVER (PARTITION BY actorid ORDER BY year, film NULLS FIRST, votes NULLS FIRST,
                                rating NULLS FIRST, filmid NULLS FIRST) AS INTEGER) AS position,
       film, votes, rating, filmid
FROM entries"""

ACTOR_NAME_VARIANTS_SQL = """
SELECT actorid, list(DISTINCT actor ORDER BY actor) AS names, CAST(count(DISTINCT actor) AS INTEGER) AS name_count,
       count(*) AS row_count
FROM actor_films GROUP BY actorid HAVING count(DISTINCT actor) > 1"""

ACTOR_FILMS_KEY_VIOLATIONS_SQL = """
SELECT actorid, filmid, year, count(*) AS row_count,
       count(DISTINCT (actor, actorid, film, filmid, year, votes, rating)) AS distinct_rows
FROM actor_films GROUP BY actorid, filmid, year
HAVING count(*) > 1 OR actorid IS NULL OR filmid IS NULL OR year IS NULL"""

ACTOR_SEPARATION_SQL = """
WITH RECURSIVE casts AS (SELECT DISTINCT actorid, filmid FROM actor_films WHERE actorid IS NOT NULL AND filmid IS NOT NULL),
links AS (SELECT DISTINCT a.actorid, b.actorid AS costar FROM casts a JOIN casts b ON a.filmid = b.filmid AND a.actorid <> b.actorid),
centre AS (
    SELECT actorid FROM actor_films WHERE actorid IS NOT NULL GROUP BY actorid ORDER BY count(DISTINCT filmid) DESC, actorid LIMIT 1
),
steps(actorid, distance) USING KEY (actorid) AS (
    SELECT actorid, 0 FROM centre
    UNION
    SELECT l.costar, min(s.distance) + 1 FROM steps s JOIN links l ON l.actorid = s.actorid
    WHERE l.costar NOT IN (SELECT actorid FROM recurring.steps) GROUP BY l.costar
)
SELECT a.actorid, (SELECT count(*) FROM links l WHERE l.actorid = a.actorid) AS costars, s.distance
FROM (SELECT DISTINCT actorid FROM actor_films WHERE actorid IS NOT NULL) a LEFT JOIN steps s ON s.actorid = a.actorid"""

QUALITY_CLASS_DOMAIN_VIOLATIONS_SQL = (
    "WITH "
    + YEAR_STATES_CTE
    + """
SELECT actorid, current_year, quality_class FROM states
WHERE quality_class IS NOT NULL AND quality_class NOT IN ('star', 'good', 'average', 'bad')"""
)
