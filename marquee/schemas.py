"""Declared record schemas of the catalogue tables and of the report.

A field declared ``nullable=False`` is *required*: binding a table fails when
any of its rows holds a NULL there. The other fields accept NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FILM_SCHEMA = StructType(
    [
        StructField("film_id", LongType(), nullable=False),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("release_year", LongType()),
        StructField("language_id", ShortType()),
        StructField("original_language_id", ShortType()),
        StructField("rental_duration", ShortType(), nullable=False),
        StructField("rental_rate", DecimalType(38, 18)),
        StructField("length", ShortType()),
        StructField("replacement_cost", DecimalType(38, 18)),
        StructField("rating", StringType()),
        StructField("last_update", TimestampType()),
        StructField("special_features", ArrayType(StringType())),
        StructField("fulltext", StringType()),
    ]
)

ACTOR_SCHEMA = StructType(
    [
        StructField("actor_id", LongType(), nullable=False),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("last_update", TimestampType()),
    ]
)

FILM_ACTOR_SCHEMA = StructType(
    [
        StructField("actor_id", LongType(), nullable=False),
        StructField("film_id", LongType(), nullable=False),
        StructField("last_update", TimestampType()),
    ]
)

# Changes to credits as they are delivered: recorded, or withdrawn again.
CREDIT_FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType(), nullable=False),
        StructField("delivered_at", TimestampType(), nullable=False),
        StructField("actor_id", LongType()),
        StructField("film_id", LongType()),
        StructField("last_update", TimestampType()),
        StructField("withdrawn", BooleanType(), nullable=False),
    ]
)

# Output of the bridge join: the film is absent for an actor without credits.
FILM_ACTOR_TUPLE_SCHEMA = StructType(
    [
        StructField("film_id", LongType()),
        StructField("actor_id", LongType(), nullable=False),
        StructField("actor_name", StringType()),
    ]
)

ACTOR_FILM_COUNT_SCHEMA = StructType(
    [
        StructField("actor_name", StringType()),
        StructField("film_count", LongType(), nullable=False),
    ]
)

# The catalogue tables by the names under which sources store them.
CATALOGUE_SCHEMAS: dict[str, StructType] = {
    "film": FILM_SCHEMA,
    "actor": ACTOR_SCHEMA,
    "film_actor": FILM_ACTOR_SCHEMA,
    "credit_feed": CREDIT_FEED_SCHEMA,
}


def required_columns(schema: StructType) -> list[str]:
    """Names of the fields that may never hold NULL."""
    return [f.name for f in schema.fields if not f.nullable]
