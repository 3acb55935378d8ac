"""Small catalogue tables built in the tests.

Each table has its full declared schema; columns a test does not set take
the values of one default row (a 95-minute film, actor Noor Example and the
credit linking them). The names, titles and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import ACTOR_SCHEMA, FILM_ACTOR_SCHEMA, FILM_SCHEMA

UTC = dt.timezone.utc

DEFAULT_FILM = {
    "film_id": 101,
    "title": "QUIET HARBOUR",
    "description": "A made-up film for the tests",
    "release_year": 2019,
    "language_id": 1,
    "original_language_id": None,
    "rental_duration": 6,
    "rental_rate": Decimal("2.75"),
    "length": 95,
    "replacement_cost": Decimal("21.30"),
    "rating": "G",
    "last_update": dt.datetime(2021, 5, 9, 8, 15, 0, tzinfo=UTC),
    "special_features": ["Trailers", "Commentary"],
    "fulltext": "'harbour':2 'quiet':1",
}

DEFAULT_ACTOR = {
    "actor_id": 111,
    "first_name": "Noor",
    "last_name": "Example",
    "last_update": dt.datetime(2021, 6, 2, 17, 5, 10, tzinfo=UTC),
}

DEFAULT_CREDIT = {
    "actor_id": 111,
    "film_id": 101,
    "last_update": dt.datetime(2021, 7, 11, 9, 45, 20, tzinfo=UTC),
}


def _rows(defaults: dict, overrides: list[dict]) -> list[tuple]:
    return [tuple({**defaults, **o}[k] for k in defaults) for o in overrides]


def _nullable(schema):
    from pyspark.sql.types import StructField, StructType

    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def films(spark: SparkSession, *overrides: dict) -> DataFrame:
    return spark.createDataFrame(_rows(DEFAULT_FILM, list(overrides)), _nullable(FILM_SCHEMA))


def actors(spark: SparkSession, *overrides: dict) -> DataFrame:
    return spark.createDataFrame(_rows(DEFAULT_ACTOR, list(overrides)), _nullable(ACTOR_SCHEMA))


def credits(spark: SparkSession, *overrides: dict) -> DataFrame:
    return spark.createDataFrame(
        _rows(DEFAULT_CREDIT, list(overrides)), _nullable(FILM_ACTOR_SCHEMA)
    )


def edge_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Films, credits and actors with namesakes, NULL name parts, repeated
    and orphan credits, short and unknown lengths, and an unlinked actor."""
    f = films(
        spark,
        {"film_id": 101, "length": 95},
        {"film_id": 102, "length": 90},
        {"film_id": 103, "length": 89},
        {"film_id": 104, "length": None},
        {"film_id": 105, "length": 120},
    )
    a = actors(
        spark,
        {"actor_id": 111, "first_name": "Noor", "last_name": "Example"},
        {"actor_id": 112, "first_name": "Ann", "last_name": "Short"},
        {"actor_id": 113, "first_name": "Cy", "last_name": "Idle"},
        {"actor_id": 114, "first_name": "Noor", "last_name": "Example"},
        {"actor_id": 115, "first_name": "Dee", "last_name": None},
        {"actor_id": 116, "first_name": "Eve", "last_name": "Twice"},
        {"actor_id": 117, "first_name": "Mary Jo", "last_name": "Lee"},
        {"actor_id": 118, "first_name": "Mary", "last_name": "Jo Lee"},
    )
    pairs = [
        (111, 101), (111, 102), (111, 103), (112, 103), (112, 104), (114, 101), (115, 102),
        (116, 101), (116, 101), (116, 999), (117, 101), (118, 102), (999, 105),
    ]
    c = credits(spark, *[{"actor_id": x, "film_id": y} for x, y in pairs])
    return f, c, a


EDGE_REPORT = {
    "Ann Short": 0,
    "Noor Example": 3,
    "Cy Idle": 0,
    "Dee null": 1,
    "Eve Twice": 2,
    "Mary Jo Lee": 2,
}
