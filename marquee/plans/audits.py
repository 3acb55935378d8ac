"""Audits of the report's inputs: what the report counts, merges or drops.

Each audit is a lazy DataFrame. Multi-table audits are unions of per-table
aggregates, so one Spark job answers them and no table is collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import actor_full_name
from marquee.operators.filters import LONG_FILM_MINUTES


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _measures(df: DataFrame, measures: Mapping[str, F.Column]) -> DataFrame:
    """One aggregate over ``df`` turned into ``(measure, value)`` rows."""
    names = list(measures)
    agg = df.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(n) for n, e in measures.items()])
    pairs = [F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in names]
    return agg.select(F.inline(F.array(*pairs)))


def missing_keys(
    films: DataFrame, credits: DataFrame, actors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Credit ``film_id`` values with no film and ``actor_id`` values with no
    actor, each with its number of credits.

    Credits are counted per key first (partially in each task, so a hot key
    moves as one row per task); the anti joins then run on distinct keys. A
    NULL key matches nothing and is kept as missing.
    """
    return missing_film_keys(films, credits), missing_actor_keys(credits, actors)


def missing_film_keys(films: DataFrame, credits: DataFrame) -> DataFrame:
    """``(film_id, credits)`` for credit film ids that name no film."""
    per_film = credits.groupBy("film_id").agg(F.count(F.lit(1)).alias("credits"))
    return per_film.join(films.select("film_id"), "film_id", "left_anti")


def missing_actor_keys(credits: DataFrame, actors: DataFrame) -> DataFrame:
    """``(actor_id, credits)`` for credit actor ids that name no actor."""
    per_actor = credits.groupBy("actor_id").agg(F.count(F.lit(1)).alias("credits"))
    return per_actor.join(actors.select("actor_id"), "actor_id", "left_anti")


def orphan_credits(films: DataFrame, credits: DataFrame, actors: DataFrame) -> DataFrame:
    """Credits whose film or actor (or both) does not exist, with flags.

    The flags come from anti and semi joins on the tables' own rows, which
    never multiply a credit and let adaptive execution split the credits of a
    hot actor or film. A NULL id matches nothing and is flagged missing.
    """
    credits = credits.select("actor_id", "film_id", "last_update")
    film_ids, actor_ids = films.select("film_id"), actors.select("actor_id")
    no_actor = credits.join(actor_ids, "actor_id", "left_anti")
    with_actor = credits.join(actor_ids, "actor_id", "left_semi")

    def flagged(rows: DataFrame, missing_film: bool, missing_actor: bool) -> DataFrame:
        return rows.select(
            "actor_id",
            "film_id",
            "last_update",
            F.lit(missing_film).alias("missing_film"),
            F.lit(missing_actor).alias("missing_actor"),
        )

    return _union_all(
        [
            flagged(no_actor.join(film_ids, "film_id", "left_semi"), False, True),
            flagged(no_actor.join(film_ids, "film_id", "left_anti"), True, True),
            flagged(with_actor.join(film_ids, "film_id", "left_anti"), True, False),
        ]
    )


def repeated_credits(credits: DataFrame) -> DataFrame:
    """``(actor_id, film_id)`` pairs credited more than once.

    ``copies`` counts the rows; ``first_update``/``last_update`` are the
    earliest and latest non-NULL ``last_update``. Counted per task before the
    shuffle, so a hot pair moves as one row per task.
    """
    return (
        credits.groupBy("actor_id", "film_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("last_update").alias("first_update"),
            F.max("last_update").alias("last_update"),
        )
        .where(F.col("copies") >= 2)
    )


def namesake_groups(actors: DataFrame) -> DataFrame:
    """Display names held by two or more actor rows, with their id range."""
    return (
        actors.select("actor_id", actor_full_name().alias("actor_name"))
        .groupBy("actor_name")
        .agg(
            F.count(F.lit(1)).alias("actor_count"),
            F.min("actor_id").alias("min_actor_id"),
            F.max("actor_id").alias("max_actor_id"),
        )
        .where(F.col("actor_count") >= 2)
    )


# Collation under which two display names are taken for the same person: it
# ignores case and treats composed and decomposed accents as equal.
NAME_VARIANT_COLLATION = "UNICODE_CI"


def name_variants(report: DataFrame) -> DataFrame:
    """Report names that differ only in case, surrounding spaces or Unicode
    composition, which the report counts apart.

    One row per group of two or more such names: ``canonical_name`` is the
    group's smallest name in code-point order, ``variants`` the number of
    names and ``film_count`` the sum of their counts. Grouping is on the
    trimmed name under the ``UNICODE_CI`` collation, evaluated in the JVM
    and aggregated partially before the shuffle. That collation is ICU's
    comparison at secondary strength: besides case it ignores other
    third-level differences such as full-width letters, while accents,
    inner spaces and punctuation still tell names apart.
    """
    key = F.collate(F.trim(F.col("actor_name")), NAME_VARIANT_COLLATION)
    return (
        report.groupBy(key.alias("_key"))
        .agg(
            F.min("actor_name").alias("canonical_name"),
            F.count(F.lit(1)).alias("variants"),
            F.sum("film_count").cast("long").alias("film_count"),
        )
        .where(F.col("variants") >= 2)
        .select("canonical_name", "variants", "film_count")
    )


# Credits stamped this many days before the latest time already seen count as
# late: the delay of a watermark that would drop them.
LATE_CREDIT_DAYS = 90


def late_credits(
    credits: DataFrame, allowed_delay_days: int = LATE_CREDIT_DAYS, chunk_rows: int = 100_000
) -> DataFrame:
    """Credits stamped long before credits that arrived ahead of them.

    ``credits`` carries the arrival position of
    :func:`marquee.sources.arrival.with_arrival_order`. ``latest_before`` is
    the latest ``last_update`` of all credits that arrived earlier; a credit
    is late when its own ``last_update`` is more than ``allowed_delay_days``
    before that. A stream with a watermark of that delay may drop such credits
    (its watermark moves only between batches); the streaming report counts
    them. Credits without a ``last_update`` are never late.

    The running maximum is built in three levels, none of which puts more
    than a slice of the data in one task:

    1. each file is cut into chunks of ``chunk_rows`` consecutive rows, and
       each chunk's maximum is aggregated (one row per chunk);
    2. per file, a window over its chunks gives the latest time in the
       file's earlier chunks; a window over the files (one row per file)
       gives the latest time in all earlier files;
    3. per chunk, a window ordered by row adds the chunk's earlier rows.
    """
    file_keys = ["arrival_file_time", "arrival_file"]
    chunk_keys = [*file_keys, "_chunk"]
    row = F.col("arrival_row")
    chunked = credits.withColumn("_chunk", F.floor(row / F.lit(chunk_rows)))

    chunk_max = chunked.groupBy(*chunk_keys).agg(F.max("last_update").alias("_max"))
    earlier_in_file = (
        Window.partitionBy(*file_keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_files = Window.orderBy(*file_keys).rowsBetween(Window.unboundedPreceding, -1)
    file_carry = (
        chunk_max.groupBy(*file_keys)
        .agg(F.max("_max").alias("_file_max"))
        .select(*file_keys, F.max("_file_max").over(earlier_files).alias("_before_file"))
    )
    chunk_carry = chunk_max.select(
        *chunk_keys, F.max("_max").over(earlier_in_file).alias("_before_in_file")
    ).join(file_carry, file_keys)

    earlier_rows = (
        Window.partitionBy(*chunk_keys).orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_before = F.greatest(
        F.col("_before_file"),
        F.col("_before_in_file"),
        F.max("last_update").over(earlier_rows),
    )
    delay = F.make_dt_interval(days=F.lit(allowed_delay_days))
    return (
        chunked.join(chunk_carry, chunk_keys)
        .select(
            "actor_id",
            "film_id",
            "last_update",
            latest_before.alias("latest_before"),
            F.col("arrival_file"),
            row.alias("arrival_row"),
        )
        .where(F.col("last_update") < F.col("latest_before") - delay)
    )


def hot_credit_keys(credits: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` actors and the ``top`` films with the most credits.

    One row per key: ``key_kind`` (``actor`` or ``film``), ``key_id``,
    ``credits`` and ``share`` of all credits. Ties are broken by the smaller
    id. Counts are partial per task, and each top list is taken per task
    before it is merged, so no step holds more than ``top`` rows per task.
    The total is a single number computed first.
    """
    total = credits.agg(F.count(F.lit(1))).first()[0] or 0
    parts = []
    for kind, key in (("actor", "actor_id"), ("film", "film_id")):
        counted = credits.groupBy(key).agg(F.count(F.lit(1)).alias("credits"))
        parts.append(
            counted.orderBy(F.col("credits").desc(), F.col(key).asc_nulls_first())
            .limit(top)
            .select(
                F.lit(kind).alias("key_kind"),
                F.col(key).alias("key_id"),
                "credits",
                (F.col("credits") / F.lit(max(total, 1))).alias("share"),
            )
        )
    return _union_all(parts)


# The top twenty credited actors and films, in SQL.
HOT_CREDIT_KEYS_SQL = """
WITH total AS (SELECT greatest(count(*), 1) AS n FROM film_actor),
actors AS (
    SELECT 'actor' AS key_kind, actor_id AS key_id, count(*) AS credits
    FROM film_actor GROUP BY actor_id ORDER BY credits DESC, actor_id NULLS FIRST LIMIT 20
),
films AS (
    SELECT 'film' AS key_kind, film_id AS key_id, count(*) AS credits
    FROM film_actor GROUP BY film_id ORDER BY credits DESC, film_id NULLS FIRST LIMIT 20
)
SELECT key_kind, key_id, credits, credits / (SELECT n FROM total) AS share FROM actors
UNION ALL
SELECT key_kind, key_id, credits, credits / (SELECT n FROM total) AS share FROM films
"""


def required_null_counts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """``(table_name, column_name, null_count)`` per required column.

    ``tables`` maps a table name to the table and its required columns. Each
    table is scanned once, reading only those columns, over every row. The
    NULLs are the row count minus the column's count of values: plain
    counts, which a Parquet reader with aggregate pushdown takes from file
    footers.
    """
    parts = []
    for table, (df, columns) in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in columns])
        pairs = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                (F.col("_rows") - F.col(c)).alias("null_count"),
            )
            for c in columns
        ]
        parts.append(counts.select(F.inline(F.array(*pairs))))
    return _union_all(parts)


def input_quality_profile(
    films: DataFrame,
    credits: DataFrame,
    actors: DataFrame,
    min_length: int = LONG_FILM_MINUTES,
) -> DataFrame:
    """Eleven ``(measure, value)`` rows describing the report's inputs."""
    length = F.col("length")
    film_part = _measures(
        films,
        {
            "film_rows": F.count(F.lit(1)),
            "long_films": F.count_if(length >= min_length),
            "films_null_length": F.count_if(length.isNull()),
            # The two lengths on either side of the bound (89 and 90 by default).
            f"films_length_{min_length - 1}": F.count_if(length == min_length - 1),
            f"films_length_{min_length}": F.count_if(length == min_length),
        },
    )
    actor_part = _measures(
        actors,
        {
            "actor_rows": F.count(F.lit(1)),
            "actors_null_last_name": F.count_if(F.col("last_name").isNull()),
        },
    )
    # Raw credits are only aggregated, never joined: per (actor, film) pair for
    # the repeats, and per key for the missing films and actors.
    pairs = credits.groupBy("actor_id", "film_id").agg(F.count(F.lit(1)).alias("n"))
    pair_part = _measures(
        pairs,
        {
            "credit_rows": F.sum("n"),
            "credits_repeating_pair": F.sum("n") - F.count(F.lit(1)),
        },
    )
    missing_films, missing_actors = missing_keys(films, credits, actors)
    missing_part = _measures(
        missing_films, {"credits_missing_film": F.sum("credits")}
    ).unionByName(_measures(missing_actors, {"credits_missing_actor": F.sum("credits")}))
    return _union_all([film_part, actor_part, pair_part, missing_part])


# Orphan credits in SQL.
ORPHAN_CREDITS_SQL = """
SELECT fa.actor_id, fa.film_id, fa.last_update,
       fa.film_id IS NULL OR fa.film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL) AS missing_film,
       fa.actor_id IS NULL OR fa.actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL) AS missing_actor
FROM film_actor fa
WHERE fa.film_id IS NULL OR fa.actor_id IS NULL
   OR fa.film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)
   OR fa.actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL)
"""

# Pairs credited more than once.
REPEATED_CREDITS_SQL = """
SELECT actor_id, film_id, count(*) AS copies,
       min(last_update) AS first_update, max(last_update) AS last_update
FROM film_actor
GROUP BY actor_id, film_id
HAVING count(*) >= 2
"""

# Display names shared by several actors.
NAMESAKE_GROUPS_SQL = """
SELECT coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null') AS actor_name,
       count(*) AS actor_count, min(actor_id) AS min_actor_id, max(actor_id) AS max_actor_id
FROM actor
GROUP BY 1
HAVING count(*) >= 2
"""

# NULLs in the required columns.
REQUIRED_NULL_COUNTS_SQL = """
SELECT 'film' AS table_name, 'film_id' AS column_name, count(*) FILTER (WHERE film_id IS NULL) AS null_count FROM film
UNION ALL SELECT 'film', 'rental_duration', count(*) FILTER (WHERE rental_duration IS NULL) FROM film
UNION ALL SELECT 'actor', 'actor_id', count(*) FILTER (WHERE actor_id IS NULL) FROM actor
UNION ALL SELECT 'film_actor', 'actor_id', count(*) FILTER (WHERE actor_id IS NULL) FROM film_actor
UNION ALL SELECT 'film_actor', 'film_id', count(*) FILTER (WHERE film_id IS NULL) FROM film_actor
"""

# The eleven input measures.
INPUT_QUALITY_PROFILE_SQL = """
SELECT 'film_rows' AS measure, count(*) AS value FROM film
UNION ALL SELECT 'long_films', count(*) FILTER (WHERE length >= 90) FROM film
UNION ALL SELECT 'films_null_length', count(*) FILTER (WHERE length IS NULL) FROM film
UNION ALL SELECT 'films_length_89', count(*) FILTER (WHERE length = 89) FROM film
UNION ALL SELECT 'films_length_90', count(*) FILTER (WHERE length = 90) FROM film
UNION ALL SELECT 'actor_rows', count(*) FROM actor
UNION ALL SELECT 'actors_null_last_name', count(*) FILTER (WHERE last_name IS NULL) FROM actor
UNION ALL SELECT 'credit_rows', count(*) FROM film_actor
UNION ALL SELECT 'credits_repeating_pair',
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) p) FROM film_actor
UNION ALL SELECT 'credits_missing_film', count(*) FILTER (
    WHERE film_id IS NULL OR film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) FROM film_actor
UNION ALL SELECT 'credits_missing_actor', count(*) FILTER (
    WHERE actor_id IS NULL OR actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL)) FROM film_actor
"""

# Rows of the inputs and of the report.
ROW_COUNTS_SQL = """
SELECT 'film' AS table_name, count(*) AS row_count FROM film
UNION ALL SELECT 'actor', count(*) FROM actor
UNION ALL SELECT 'film_actor', count(*) FROM film_actor
UNION ALL SELECT 'result', count(DISTINCT coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null')) FROM actor
"""
