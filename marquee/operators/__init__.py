"""Reusable filters, joins and aggregations."""

from marquee.operators.aggregates import (
    actor_film_count,
    film_indicator,
    labelled_counts,
    reduce_by_key,
)
from marquee.operators.filters import LONG_FILM_MINUTES, filter_long_films
from marquee.operators.joins import (
    attach_actor_name,
    join_films_and_actors,
    null_safe_inner_join,
    null_safe_right_join,
    pair_join,
    project_film_actor,
)

__all__ = [
    "LONG_FILM_MINUTES",
    "actor_film_count",
    "attach_actor_name",
    "film_indicator",
    "filter_long_films",
    "join_films_and_actors",
    "labelled_counts",
    "null_safe_inner_join",
    "null_safe_right_join",
    "pair_join",
    "project_film_actor",
    "reduce_by_key",
]
