"""Null-safe equi-joins and the film/credit/actor bridge join.

Keys are compared with ``<=>``: two NULL keys match. Spark plans ``<=>`` as
an ordinary equi-join on ``(coalesce(k, 0), isnull(k))``, so these joins
use hash partitioning, sort-merge or broadcast like any other; note that
all NULL keys then share one partition.

Outer joins are planned as an inner join plus an anti join of the kept side
against the *distinct* keys of the other side. Adaptive execution splits a
hot key by cutting one side's partition into pieces and copying the other
side's partition to each piece. The side whose unmatched rows are kept must
not be copied, or those rows would come out once per piece. So in a plain
``credits RIGHT JOIN actors``, where one actor holds a tenth of all credits,
that actor's credits stay in one task. An inner join can be split on either
side, and the distinct keys of the anti join collapse the hot key map-side
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from marquee.functions import actor_full_name


def _key_condition(left_alias: str, left_key: str, right_alias: str, right_key: str) -> Column:
    return F.col(f"{left_alias}.{left_key}").eqNullSafe(F.col(f"{right_alias}.{right_key}"))


def null_safe_inner_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    left_alias: str = "l",
    right_alias: str = "r",
) -> DataFrame:
    """Inner join on ``left_key <=> right_key``; both sides keep their aliases.

    Select the output with alias-qualified names, e.g. ``"l.film_id"``.
    """
    right_key = right_key or left_key
    return left.alias(left_alias).join(
        right.alias(right_alias),
        _key_condition(left_alias, left_key, right_alias, right_key),
        "inner",
    )


def _struct_of(alias: str, df: DataFrame) -> Column:
    return F.struct(*[F.col(f"{alias}.`{c}`") for c in df.columns])


def pair_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join keeping each side as one whole record: columns ``_1`` and ``_2``.

    Equal column names never clash because each side stays a struct. With
    ``how="right"`` every right row survives; ``_1`` is NULL as a whole for a
    right row without a match, while a matched left record is never NULL,
    even when all its fields are. Keys are compared with ``<=>``.
    """
    right_key = right_key or left_key
    if how not in ("inner", "right"):
        raise ValueError(f"unsupported join type {how!r}; use 'inner' or 'right'")
    matched = null_safe_inner_join(left, right, left_key, right_key, "l", "r").select(
        _struct_of("l", left).alias("_1"), _struct_of("r", right).alias("_2")
    )
    if how == "inner":
        return matched
    left_type = matched.schema["_1"].dataType
    unmatched = (
        right.alias("r")
        .join(*_distinct_key_side(left, left_key, F.col(f"r.{right_key}")), "left_anti")
        .select(F.lit(None).cast(left_type).alias("_1"), _struct_of("r", right).alias("_2"))
    )
    return matched.unionByName(unmatched)


def _null_safe_zero(data_type: DataType) -> Column | None:
    """The stand-in value Spark pairs with ``isnull`` to plan ``<=>`` on this type."""
    if isinstance(data_type, NumericType):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, StringType):
        return F.lit("")
    if isinstance(data_type, BooleanType):
        return F.lit(False)
    return None


def _distinct_key_side(left: DataFrame, left_key: str, other: Column) -> tuple[DataFrame, Column]:
    """The distinct keys of ``left`` and the condition matching ``other`` to them by ``<=>``.

    Where possible the keys are grouped on the pair ``(coalesce(k, zero), isnull(k))``,
    which is how Spark plans ``<=>``; equal pairs mean ``<=>``-equal keys. The
    aggregate's partitioning then already suits the anti join, and the other
    side reuses the shuffle of the inner join, so neither side moves again.
    """
    key = F.col(left_key)
    zero = _null_safe_zero(left.schema[left_key].dataType)
    if zero is None:
        keys = left.select(key.alias("_key")).distinct()
        return keys, other.eqNullSafe(F.col("_key"))
    keys = left.select(F.coalesce(key, zero).alias("_k0"), key.isNull().alias("_k1")).distinct()
    condition = (F.coalesce(other, zero) == F.col("_k0")) & (other.isNull() == F.col("_k1"))
    return keys, condition


def null_safe_right_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
) -> DataFrame:
    """Right outer join on ``<=>``, as the pair ``(_1, _2)`` of whole records.

    Every right row survives; unmatched right rows have a NULL ``_1``.
    """
    return pair_join(left, right, left_key, right_key, how="right")


def project_film_actor(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Each (film, credit) pair with equal ``film_id`` (NULLs equal) as
    ``(film_id, actor_id, actor_name)``; the name slot is a NULL string."""
    return null_safe_inner_join(films, credits, "film_id", "film_id", "f", "c").select(
        F.col("f.film_id").alias("film_id"),
        F.col("c.actor_id").alias("actor_id"),
        F.lit(None).cast("string").alias("actor_name"),
    )


def attach_actor_name(
    pairs: DataFrame,
    actors: DataFrame,
    name: Column | None = None,
) -> DataFrame:
    """Right-join (film, actor) pairs to actors and give each row a name.

    One row per matching (pair, actor row) and one per actor row without a
    pair, whose ``film_id`` is NULL. ``actor_id`` comes from the actor row.
    ``name`` is an expression over the actor's columns; it defaults to the
    display name of :func:`marquee.functions.actor_full_name`.
    """
    name = name if name is not None else actor_full_name("first_name", "last_name")
    actor_cols = actors.select("actor_id", name.alias("_name"))
    joined = pair_join(pairs.select("film_id", "actor_id"), actor_cols, "actor_id", how="right")
    return joined.select(
        F.col("_1.film_id").alias("film_id"),
        F.col("_2.actor_id").alias("actor_id"),
        F.col("_2._name").alias("actor_name"),
    )


def join_films_and_actors(
    films: DataFrame,
    credits: DataFrame,
    actors: DataFrame,
    name: Column | None = None,
) -> DataFrame:
    """Many-to-many bridge join: one row per (film, credit, actor) match and
    one per actor without one.

    ``films`` is taken as given; pass long films for the report. Credits to
    missing films or actors vanish; repeats are kept.
    """
    return attach_actor_name(project_film_actor(films, credits), actors, name)


# Films joined to credits, NULL ids equal, in SQL.
NULL_SAFE_INNER_JOIN_SQL = """
SELECT f.film_id, f.length, fa.actor_id, fa.last_update
FROM film f JOIN film_actor fa ON f.film_id IS NOT DISTINCT FROM fa.film_id
"""

# Credits right-joined to actors, NULL ids equal.
NULL_SAFE_RIGHT_JOIN_SQL = """
SELECT a.actor_id, a.first_name, a.last_name, fa.film_id
FROM film_actor fa RIGHT JOIN actor a ON fa.actor_id IS NOT DISTINCT FROM a.actor_id
"""

# The same join with each side as one record; an unmatched credit is NULL as a whole.
PAIR_JOIN_SQL = """
SELECT CASE WHEN fa.matched IS NULL THEN NULL
            ELSE struct_pack(actor_id := fa.actor_id, film_id := fa.film_id,
                             last_update := fa.last_update) END AS _1,
       struct_pack(actor_id := a.actor_id, first_name := a.first_name,
                   last_name := a.last_name, last_update := a.last_update) AS _2
FROM (SELECT *, true AS matched FROM film_actor) fa
RIGHT JOIN actor a ON fa.actor_id IS NOT DISTINCT FROM a.actor_id
"""

# Film and credit pairs as two ids and an empty name.
PROJECT_FILM_ACTOR_SQL = """
SELECT f.film_id, fa.actor_id, CAST(NULL AS VARCHAR) AS actor_name
FROM film f JOIN film_actor fa ON f.film_id IS NOT DISTINCT FROM fa.film_id
"""

# Pairs over all films right-joined to named actors.
ATTACH_ACTOR_NAME_SQL = """
SELECT p.film_id, a.actor_id,
       coalesce(a.first_name, 'null') || ' ' || coalesce(a.last_name, 'null') AS actor_name
FROM (SELECT f.film_id, fa.actor_id
      FROM film f JOIN film_actor fa ON f.film_id IS NOT DISTINCT FROM fa.film_id) p
RIGHT JOIN actor a ON p.actor_id IS NOT DISTINCT FROM a.actor_id
"""

# Long films bridged to named actors.
JOIN_FILMS_AND_ACTORS_SQL = """
SELECT p.film_id, a.actor_id,
       coalesce(a.first_name, 'null') || ' ' || coalesce(a.last_name, 'null') AS actor_name
FROM (SELECT f.film_id, fa.actor_id
      FROM film f JOIN film_actor fa ON f.film_id IS NOT DISTINCT FROM fa.film_id
      WHERE f.length >= 90) p
RIGHT JOIN actor a ON p.actor_id IS NOT DISTINCT FROM a.actor_id
"""
