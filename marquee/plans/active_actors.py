"""How many different actors each year employs, estimated from small yearly summaries.

A summary is a HyperLogLog sketch of the actors credited in one release year. It
keeps its size whatever it has seen, and an actor it has seen before changes
nothing. Summaries of several years, or of credits that arrive in portions,
merge into the summary of all of them, so old credits are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.casts import known_credits

# 2^14 registers: estimates are off by 0.8% in the mean, by 5% practically never.
SKETCH_BITS = 14


def summarise_years(films: DataFrame, credits: DataFrame, actors: DataFrame) -> DataFrame:
    """One ``summary`` of the credited actors for each ``release_year``. Sketches fill in every task before they move."""
    years = films.select("film_id", "release_year").where("release_year IS NOT NULL").dropDuplicates(["film_id"])
    return (
        known_credits(films, credits, actors)
        .join(years, "film_id")
        .groupBy("release_year")
        .agg(F.hll_sketch_agg("actor_id", F.lit(SKETCH_BITS)).alias("summary"))
    )


def merge_summaries(summaries: DataFrame, more: DataFrame) -> DataFrame:
    """The summaries of both tables, one per year."""
    return summaries.unionByName(more).groupBy("release_year").agg(F.hll_union_agg("summary").alias("summary"))


def active_actors(summaries: DataFrame, years: int = 10) -> DataFrame:
    """Different actors in each year, and in it and those before it, ``years`` together."""
    reached = summaries.select("summary", F.explode(F.sequence("release_year", F.col("release_year") + years - 1)).alias("release_year"))
    together = reached.groupBy("release_year").agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double").alias("actors_in_ten_years"))
    return summaries.join(together, "release_year").select(
        "release_year", F.hll_sketch_estimate("summary").cast("double").alias("actors_in_year"), "actors_in_ten_years"
    )


# Exact counts, to hold the estimates against.
EXACT_ACTIVE_ACTORS_SQL = """
WITH seen AS (
  SELECT DISTINCT release_year, actor_id FROM film JOIN film_actor USING (film_id)
  WHERE release_year IS NOT NULL AND actor_id IN (SELECT actor_id FROM actor))
SELECT y.release_year, count(DISTINCT s.actor_id) FILTER (s.release_year = y.release_year) AS actors_in_year,
       count(DISTINCT s.actor_id) AS actors_in_ten_years
FROM (SELECT DISTINCT release_year FROM seen) y
JOIN seen s ON s.release_year BETWEEN y.release_year - 9 AND y.release_year
GROUP BY y.release_year
"""
