"""The long-film actor report: credits in films of 90 minutes or more, per
actor name, with names that have none at 0.

The plan aggregates before every shuffle instead of materializing the
many-to-many bridge join and counting its rows:

1. only the ids of long film rows are kept; a repeated film row matches again;
2. credits (only ``film_id`` and ``actor_id`` are read) join those ids on
   ``film_id``, where adaptive execution can split a hot film, and are counted
   per ``actor_id``. The count is partial in each task, so an actor holding a
   tenth of all credits leaves every task as a single row;
3. actors (one row each) are left-joined to their sums on ``actor_id``, which
   reuses the hash partitioning of step 2;
4. display names are summed, again partial before the shuffle, so namesakes
   merge without a hot partition.

Spark decides per join whether a side is small enough to broadcast, from
the scan's size estimate and, under adaptive execution, from the measured
shuffle size; a side above ``spark.sql.autoBroadcastJoinThreshold`` is
sort-merge joined instead. The result equals counting the rows of
:func:`marquee.operators.join_films_and_actors` per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import actor_full_name, report_line
from marquee.operators.filters import LONG_FILM_MINUTES, filter_long_films


def long_film_ids(films: DataFrame, min_length: int | None = LONG_FILM_MINUTES) -> DataFrame:
    """``film_id`` of each long film row; repeated rows stay, as each adds to the counts.

    With ``min_length=None`` every film counts, whatever its length.
    """
    films = films.select("film_id", "length")
    if min_length is not None:
        films = filter_long_films(films, min_length)
    return films.select("film_id")


def long_credits_per_actor(
    films: DataFrame, credits: DataFrame, min_length: int | None = LONG_FILM_MINUTES
) -> DataFrame:
    """``(actor_id, film_count)``: (long film row, credit) matches per credited actor."""
    return (
        credits.select("film_id", "actor_id")
        .join(long_film_ids(films, min_length), "film_id")
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("film_count"))
    )


def long_film_credits_by_actor_id(
    films: DataFrame,
    credits: DataFrame,
    actors: DataFrame,
    min_length: int | None = LONG_FILM_MINUTES,
) -> DataFrame:
    """One row per actor row: ``(actor_id, actor_name, film_count)``.

    Namesakes stay apart; credits to missing films or actors add nothing.
    """
    per_actor = long_credits_per_actor(films, credits, min_length)
    return (
        actors.select("actor_id", actor_full_name().alias("actor_name"))
        .join(per_actor, "actor_id", "left")
        .select(
            "actor_id",
            "actor_name",
            F.coalesce(F.col("film_count"), F.lit(0)).cast("long").alias("film_count"),
        )
    )


def long_film_actor_report(
    films: DataFrame,
    credits: DataFrame,
    actors: DataFrame,
    min_length: int | None = LONG_FILM_MINUTES,
) -> DataFrame:
    """``(actor_name, film_count)``: one row per distinct display name.

    Repeated credits, repeated film rows and namesakes all add; a name
    without a long-film credit has 0; no actors gives no rows.
    """
    return (
        long_film_credits_by_actor_id(films, credits, actors, min_length)
        .groupBy("actor_name")
        .agg(F.sum("film_count").cast("long").alias("film_count"))
    )


def report_lines(report: DataFrame) -> DataFrame:
    """Each report row as the text line ``<name> -> <count>``."""
    return report.select(report_line("actor_name", "film_count").alias("line"))


def report_summary(report: DataFrame) -> DataFrame:
    """One row: ``result_rows``, ``film_count_sum`` and ``zero_rows``."""
    return report.agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.coalesce(F.sum("film_count"), F.lit(0)).cast("long").alias("film_count_sum"),
        F.count_if(F.col("film_count") == 0).cast("long").alias("zero_rows"),
    )


def film_credit_count(films: DataFrame, credits: DataFrame, actors: DataFrame) -> DataFrame:
    """``(film_id, credit_count)`` per distinct film: credits naming an existing actor.

    The credits are semi-joined to the actor ids, where adaptive execution
    can split a hot actor, and counted per film (partial count per task).
    Each distinct film then takes its count or 0. Both sides of the last join
    arrive hash-partitioned on ``film_id``.
    """
    counted = (
        credits.select("film_id", "actor_id")
        .join(actors.select("actor_id"), "actor_id", "left_semi")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("credit_count"))
    )
    return (
        films.select("film_id")
        .distinct()
        .join(counted, "film_id", "left")
        .select("film_id", F.coalesce("credit_count", F.lit(0)).cast("long").alias("credit_count"))
    )


# The report in SQL over tables film, actor and film_actor.
LONG_FILM_ACTOR_REPORT_SQL = """
WITH names AS (
    SELECT actor_id,
           coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null') AS actor_name
    FROM actor
), matches AS (
    SELECT fa.actor_id
    FROM film f JOIN film_actor fa ON f.film_id = fa.film_id
    WHERE f.length >= 90
)
SELECT n.actor_name, count(m.actor_id) AS film_count
FROM names n LEFT JOIN matches m ON n.actor_id = m.actor_id
GROUP BY n.actor_name
"""

# Credits per actor row rather than per name.
LONG_FILM_CREDITS_BY_ACTOR_ID_SQL = """
WITH matches AS (
    SELECT fa.actor_id
    FROM film f JOIN film_actor fa ON f.film_id = fa.film_id
    WHERE f.length >= 90
)
SELECT a.actor_id,
       coalesce(a.first_name, 'null') || ' ' || coalesce(a.last_name, 'null') AS actor_name,
       count(m.actor_id) AS film_count
FROM actor a LEFT JOIN matches m ON a.actor_id = m.actor_id
GROUP BY a.actor_id, actor_name
"""

# Report rows as text lines.
REPORT_LINES_SQL = f"""
SELECT actor_name || ' -> ' || CAST(film_count AS VARCHAR) AS line
FROM ({LONG_FILM_ACTOR_REPORT_SQL}) report
"""

# Size, total and zero rows of the report.
REPORT_SUMMARY_SQL = f"""
SELECT count(*) AS result_rows,
       CAST(coalesce(sum(film_count), 0) AS BIGINT) AS film_count_sum,
       count(*) FILTER (WHERE film_count = 0) AS zero_rows
FROM ({LONG_FILM_ACTOR_REPORT_SQL}) report
"""

# Credits naming an existing actor, per distinct film.
FILM_CREDIT_COUNT_SQL = """
WITH credited AS (
    SELECT fa.film_id FROM film_actor fa
    WHERE fa.actor_id IN (SELECT actor_id FROM actor)
)
SELECT f.film_id, count(c.film_id) AS credit_count
FROM (SELECT DISTINCT film_id FROM film) f LEFT JOIN credited c ON f.film_id = c.film_id
GROUP BY f.film_id
"""
