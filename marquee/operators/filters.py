"""Row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Films of at least this many minutes count as long; the bound is inclusive.
LONG_FILM_MINUTES = 90


def filter_long_films(
    films: DataFrame, min_length: int = LONG_FILM_MINUTES, length_col: str = "length"
) -> DataFrame:
    """Films whose length is at least ``min_length``, with all their columns.

    A NULL length is never long. Repeated rows are kept. The predicate is a
    plain column comparison, so Spark pushes it into the Parquet or JDBC scan.
    """
    return films.where(F.col(length_col) >= F.lit(min_length))


# Long films in SQL.
FILTER_LONG_FILMS_SQL = """
SELECT * FROM film WHERE length >= 90
"""
