"""Who is credited in which film, leaving out credits of unknown films or actors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000  # credits that one task sorts or groups


def dealt(rows: DataFrame, key: str | list[str], credits: DataFrame | int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` dealt by ``key`` to a number of tasks that grows with ``credits``, a table or its number of rows.

    The memory of a task then stays the same for any catalogue. Small ones are
    left to adaptive execution.
    """
    number = credits if isinstance(credits, int) else credits.count()
    tasks = -(-number // rows_per_task)
    return rows.repartition(tasks, *([key] if isinstance(key, str) else key)) if tasks > 8 else rows


def join_actors(credits: DataFrame, actors: DataFrame, how: str, rows_per_task: int = ROWS_PER_TASK, total: int | None = None) -> DataFrame:
    """``credits`` joined to ``actors`` on ``actor_id``: ``inner`` or ``left_semi``.

    ``total`` is the number of credits; without it they are counted, which reads them once more.

    Actors with more credits than a task should hold are few, so theirs are
    joined where they are; only the other credits are dealt by actor, and only
    if there are too many actors to broadcast.
    """
    total = credits.count() if total is None else total
    if total <= 8 * rows_per_task:
        return credits.join(actors, "actor_id", how)
    busy = credits.groupBy("actor_id").agg(F.count("*").alias("count")).where(F.col("count") > rows_per_task).select("actor_id")
    theirs = credits.join(F.broadcast(actors.join(F.broadcast(busy), "actor_id", "left_semi")), "actor_id", how)
    others = credits.join(F.broadcast(busy), "actor_id", "left_anti")
    by_actor = dealt(actors, "actor_id", total, rows_per_task)
    if how == "left_semi":  # Spark moves a semi join before the dealing that follows; an inner join stays in place
        by_actor, how = by_actor.select("actor_id").distinct(), "inner"
    return others.join(by_actor, "actor_id", how).unionByName(theirs)


def known_credits(films: DataFrame, credits: DataFrame, actors: DataFrame | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``film_id`` and ``actor_id`` of every credit whose film, and actor if given, exists.

    Repeated credits stay. The result is dealt by film, so a busy actor is no
    hot task in what follows.
    """
    found, total = credits.select("film_id", "actor_id"), credits.count()
    if actors is not None:
        found = join_actors(found, actors.select("actor_id"), "left_semi", rows_per_task, total)
    # An inner join with different ids, as Spark would move a semi join before the dealing.
    film_ids = dealt(films.select("film_id"), "film_id", total, rows_per_task).distinct()
    return dealt(found, "film_id", total, rows_per_task).join(film_ids, "film_id").select("film_id", "actor_id")


def casts(films: DataFrame, credits: DataFrame, actors: DataFrame | None = None) -> DataFrame:
    """The different actors of each film: one row per ``film_id`` and ``actor_id``."""
    return known_credits(films, credits, actors).distinct()
