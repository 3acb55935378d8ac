"""A word index of the films, built from their stored search text, and searches in it.

Search text is a list of ``'lexeme':position`` tokens between spaces. The index
weighs a lexeme by how often a film has it and how few other films do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = r"(?s)^'(.*)':([0-9]+)$"


def _tokens(text: str) -> Column:
    """``lexeme`` and ``position`` of each token in ``text``; other words are left out."""
    words = F.filter(F.split(text, " "), lambda w: w.rlike(_TOKEN))
    return F.transform(
        words,
        lambda w: F.struct(
            F.regexp_extract(w, _TOKEN, 1).alias("lexeme"), F.regexp_extract(w, _TOKEN, 2).try_cast("int").alias("position")
        ),
    )


def film_search_index(films: DataFrame) -> DataFrame:
    """``lexeme``, ``film_id``, ascending ``positions`` and ``weight``, one row per lexeme and film.

    The weight is the number of positions times ln(N / n), for n of N indexed
    films with the lexeme. Repeated film rows add nothing. A lexeme that all
    films have is counted in every task before it is shuffled.
    """
    index = (
        films.select("film_id", F.inline(_tokens("fulltext")))
        .where("position IS NOT NULL")
        .groupBy("lexeme", "film_id")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )
    indexed_films = index.agg(F.count_distinct("film_id")).scalar()
    spread = index.groupBy("lexeme").agg(F.count("*").alias("films_with_it"))
    weight = F.size("positions") * F.ln(indexed_films / F.col("films_with_it"))
    return index.join(spread, "lexeme").select("lexeme", "film_id", "positions", weight.alias("weight"))


def search_films(index: DataFrame, lexemes: Sequence[str]) -> DataFrame:
    """``film_id``, ``found`` and ``score`` of the films with any of ``lexemes``, in no order.

    ``found`` counts the lexemes a film has; ``score`` adds up their weights.
    """
    return (
        index.where(F.col("lexeme").isin(*lexemes))
        .groupBy("film_id")
        .agg(F.count("*").alias("found"), F.sum("weight").alias("score"))
    )


# Tokens by regular expression, then counts over the distinct ones.
FILM_SEARCH_INDEX_SQL = r"""
WITH words AS (
  SELECT film_id, unnest(string_split(fulltext, ' ')) AS word FROM film
), tokens AS (
  SELECT DISTINCT film_id, regexp_extract(word, '^''(.*)'':([0-9]+)$', 1) AS lexeme,
         CAST(regexp_extract(word, '^''(.*)'':([0-9]+)$', 2) AS INTEGER) AS position
  FROM words WHERE regexp_matches(word, '^''(.*)'':([0-9]+)$')
), entries AS (
  SELECT lexeme, film_id, list(position ORDER BY position) AS positions FROM tokens GROUP BY ALL)
SELECT lexeme, film_id, positions,
       len(positions) * ln((SELECT count(DISTINCT film_id) FROM tokens) / count(*) OVER (PARTITION BY lexeme)) AS weight
FROM entries
"""
