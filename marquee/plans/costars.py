"""Actors linked by the films they share: pairs of co-stars, and degrees of separation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.casts import ROWS_PER_TASK, casts, dealt, join_actors
from marquee.session import stored_step

# Actors of one film that are paired in one task.
BLOCK_ACTORS = 1000
PAIRS_PER_TASK = 2_000_000  # pairs that one task makes or counts


def costar_pairs(
    films: DataFrame, credits: DataFrame, actors: DataFrame, block_actors: int = BLOCK_ACTORS, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """``actor_id``, ``costar_id`` and ``film_count`` of all actors who share a film, the smaller id first.

    A large cast is cut into blocks, and each pair of blocks is joined on its
    own, so no task pairs more than ``block_actors`` with as many. The number of
    tasks follows from the number of pairs, which the sizes of the casts tell.
    """
    cast = stored_step(casts(films, credits, actors), "casts")
    size, blocks = F.col("cast_size"), F.ceil(F.col("cast_size") / block_actors)
    sizes = cast.groupBy("film_id").agg(F.count("*").alias("cast_size"))
    # Pairs, and the rows that are joined to them: an actor is in as many pairs of blocks as there are blocks.
    number, large_casts = sizes.agg(F.sum(size * (size - 1) / 2 + size * blocks).cast("long"), F.count_if(size > block_actors)).first()
    number = number or 0
    if large_casts:  # each has over block_actors rows, so there are few of them
        large = F.broadcast(sizes.where(size > block_actors).select("film_id", blocks.alias("blocks")))
        blocked = cast.join(large, "film_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    else:
        blocked = cast.withColumn("blocks", F.lit(1).cast("long"))
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("actor_id"), F.col("blocks")))
    # Block i meets block j in (i, j) for i <= j. Both sides of the join are the same rows, so they are shuffled once.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    seats = blocked.select("film_id", "actor_id", "block", other.alias("other")).select(
        "film_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "actor_id"
    )
    met = ["film_id", "i", "j"]
    seated = dealt(seats, met, number, pairs_per_task)
    pairs = (
        seated.alias("a")
        .join(seated.alias("b"), met)
        .where("a.block < b.block OR (i = j AND a.actor_id < b.actor_id)")
        .select(F.least("a.actor_id", "b.actor_id").alias("actor_id"), F.greatest("a.actor_id", "b.actor_id").alias("costar_id"))
    )
    pair = ["actor_id", "costar_id"]
    return dealt(pairs, pair, number, pairs_per_task).groupBy(*pair).agg(F.count("*").alias("film_count"))


def least_credited_actor(cast: DataFrame) -> int | None:
    """The actor with the fewest films in ``cast``, and of several the one of largest id; None without any."""
    first = cast.groupBy("actor_id").agg(F.count("*").alias("films")).orderBy("films", F.desc("actor_id")).first()
    return first["actor_id"] if first else None


def films_of(cast: DataFrame, people: DataFrame, number: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The different films of ``people``, by a ``cast`` of ``number`` rows."""
    theirs = join_actors(cast, people, "left_semi", rows_per_task, number).select("film_id")
    return dealt(theirs, "film_id", number, rows_per_task).distinct()


def actor_separation(
    films: DataFrame, credits: DataFrame, actors: DataFrame, start: int | None = None, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``degrees`` for every actor: over how many shared films ``start`` is linked to them, NULL if not at all.

    The search goes from the actors of one degree to their films, and from
    those films to the next actors, so co-stars are never paired. It ends when
    a degree has no new actor. A film or actor next to one degree can only
    belong to it or to a neighbouring one, so new ones are told from the last
    two alone. ``start`` defaults to :func:`least_credited_actor`.
    """
    cast = stored_step(casts(films, credits, actors), "casts")
    number = cast.count()
    if start is None:
        start = least_credited_actor(cast)
    reached = stored_step(actors.where(F.col("actor_id") == F.lit(start)).select("actor_id").distinct(), "separation")
    levels = [reached]
    earlier_films = None
    while not levels[-1].isEmpty():
        next_films = films_of(cast, levels[-1], number, rows_per_task)
        if earlier_films is not None:
            next_films = next_films.join(earlier_films, "film_id", "left_anti")
        earlier_films = stored_step(next_films, "separation-films")
        found = cast.join(dealt(earlier_films, "film_id", number, rows_per_task), "film_id", "left_semi").select("actor_id").distinct()
        levels.append(stored_step(found.join(levels[-1], "actor_id", "left_anti"), "separation"))
    degrees = levels[0].withColumn("degrees", F.lit(0).cast("long"))
    for degree, level in enumerate(levels[1:-1], 1):
        degrees = degrees.unionByName(level.withColumn("degrees", F.lit(degree).cast("long")))
    return actors.select("actor_id").join(degrees, "actor_id", "left")


# A plain self-join of the casts.
COSTAR_PAIRS_SQL = """
WITH cast_of AS (
  SELECT DISTINCT film_id, actor_id FROM film_actor
  WHERE film_id IN (SELECT film_id FROM film) AND actor_id IN (SELECT actor_id FROM actor))
SELECT a.actor_id, b.actor_id AS costar_id, count(*) AS film_count
FROM cast_of a JOIN cast_of b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY ALL
"""
