"""Keyed aggregations over bridge-join rows.

Every aggregate here is algebraic (count or sum), so Spark runs it as a
partial aggregate in each task followed by a final one after the shuffle:
a name shared by a third of all rows is collapsed to one row per task before
anything moves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import ATTACH_ACTOR_NAME_SQL, JOIN_FILMS_AND_ACTORS_SQL


def film_indicator(rows: DataFrame) -> DataFrame:
    """``(actor_name, 1)`` for a row with a film, ``(actor_name, 0)`` without.

    Rows with a NULL name give nothing. No grouping; repeats stay repeats.
    """
    return rows.where(F.col("actor_name").isNotNull()).select(
        F.col("actor_name"),
        F.col("film_id").isNotNull().cast("long").alias("film_count"),
    )


def reduce_by_key(rows: DataFrame, key: str = "actor_name", value: str = "film_count") -> DataFrame:
    """One row per distinct ``key`` with the sum of ``value``."""
    return rows.groupBy(key).agg(F.sum(value).cast("long").alias(value))


def actor_film_count(rows: DataFrame) -> DataFrame:
    """Per actor name, the bridge rows that carry a film; names with none get 0.

    Rows with a NULL name are ignored. Equivalent to
    ``reduce_by_key(film_indicator(rows))`` in one aggregate.
    """
    return (
        rows.where(F.col("actor_name").isNotNull())
        .groupBy("actor_name")
        .agg(F.count("film_id").alias("film_count"))
    )


def labelled_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One ``(label, row_count)`` row per named table, as a single Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Indicator rows of the long-film bridge join, in SQL.
FILM_INDICATOR_SQL = f"""
SELECT actor_name, CAST(CASE WHEN film_id IS NULL THEN 0 ELSE 1 END AS BIGINT) AS film_count
FROM ({JOIN_FILMS_AND_ACTORS_SQL}) bridge
WHERE actor_name IS NOT NULL
"""

# Indicator rows over all films, summed per name.
REDUCE_BY_KEY_SQL = f"""
SELECT actor_name, CAST(sum(CASE WHEN film_id IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS film_count
FROM ({ATTACH_ACTOR_NAME_SQL}) bridge
WHERE actor_name IS NOT NULL
GROUP BY actor_name
"""
