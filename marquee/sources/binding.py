"""Bind a table to a declared record schema.

Binding matches columns by name, drops extra columns, and casts each
declared column to its declared type. Only casts that lose nothing are
accepted (Spark's up-cast rule: ``int -> bigint``, ``int -> string``,
``decimal(4,2) -> decimal(38,18)`` and the like). A missing column or a
narrowing cast (``bigint -> smallint``, ``string -> bigint``,
``double -> decimal``) is refused before any data is read.

Required fields (``nullable=False``) are checked for NULLs over the whole
table by one aggregate that reads only those columns. The check must be an
aggregate of its own: a guard placed inside the query would be pruned with
its column, or skipped for row groups that a pushed-down filter never reads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marquee.schemas import required_columns


class SchemaBindingError(ValueError):
    """A table cannot be bound to its declared schema."""


# Numeric types in the order in which each may be widened to the next.
_NUMERIC_PRECEDENCE = [ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType]

# Smallest decimal that holds every value of an integral type.
_INTEGRAL_AS_DECIMAL = {
    ByteType: DecimalType(3, 0),
    ShortType: DecimalType(5, 0),
    IntegerType: DecimalType(10, 0),
    LongType: DecimalType(20, 0),
}


def _precedence(t: DataType) -> int:
    for i, cls in enumerate(_NUMERIC_PRECEDENCE):
        if type(t) is cls:
            return i
    return -1


def _decimal_wider(to: DecimalType, frm: DecimalType) -> bool:
    return to.precision - to.scale >= frm.precision - frm.scale and to.scale >= frm.scale


def can_up_cast(source: DataType, target: DataType) -> bool:
    """True when every value of ``source`` casts to ``target`` without loss."""
    if source == target:
        return True
    if isinstance(source, NullType):
        return True
    if isinstance(target, DecimalType):
        if isinstance(source, DecimalType):
            return _decimal_wider(target, source)
        as_dec = _INTEGRAL_AS_DECIMAL.get(type(source))
        return as_dec is not None and _decimal_wider(target, as_dec)
    if isinstance(source, DecimalType) and isinstance(target, DoubleType | FloatType):
        # A decimal fits a floating type only if the float holds its digits.
        digits = 15 if isinstance(target, DoubleType) else 7
        return source.precision <= digits
    if type(source) in _INTEGRAL_AS_DECIMAL and isinstance(target, DoubleType | FloatType):
        digits = 15 if isinstance(target, DoubleType) else 7
        return _INTEGRAL_AS_DECIMAL[type(source)].precision <= digits
    src_rank, tgt_rank = _precedence(source), _precedence(target)
    if src_rank >= 0 and tgt_rank >= 0:
        return src_rank < tgt_rank
    if isinstance(source, DateType) and isinstance(target, TimestampType | TimestampNTZType):
        return True
    if isinstance(source, TimestampType | TimestampNTZType) and isinstance(
        target, TimestampType | TimestampNTZType
    ):
        return True
    if isinstance(target, StringType):
        return isinstance(source, AtomicType)
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        if source.containsNull and not target.containsNull:
            return False
        return can_up_cast(source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        if source.valueContainsNull and not target.valueContainsNull:
            return False
        return can_up_cast(source.keyType, target.keyType) and can_up_cast(
            source.valueType, target.valueType
        )
    if isinstance(source, StructType) and isinstance(target, StructType):
        if len(source.fields) != len(target.fields):
            return False
        return all(
            can_up_cast(s.dataType, t.dataType) and (t.nullable or not s.nullable)
            for s, t in zip(source.fields, target.fields)
        )
    return False


def _resolve(df: DataFrame, name: str, case_sensitive: bool) -> str | None:
    """The source column bound to ``name``, matched as Spark's resolver does."""
    if case_sensitive:
        hits = [c for c in df.columns if c == name]
    else:
        hits = [c for c in df.columns if c.lower() == name.lower()]
    if len(hits) > 1:
        raise SchemaBindingError(f"column {name} is ambiguous: {hits}")
    return hits[0] if hits else None


def bind_columns(
    df: DataFrame, schema: StructType, table: str = "table", keep: Iterable[str] = ()
) -> DataFrame:
    """Project and cast ``df`` to ``schema`` by column name; no data is read.

    Raises :class:`SchemaBindingError` naming the column for a missing column
    or a cast that could lose values. Columns named in ``keep`` follow the
    declared ones unchanged.
    """
    case_sensitive = (
        df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    )
    source_types = {f.name: f.dataType for f in df.schema.fields}
    projection = []
    for field in schema.fields:
        src = _resolve(df, field.name, case_sensitive)
        if src is None:
            raise SchemaBindingError(f"{table}: missing column {field.name}")
        if not can_up_cast(source_types[src], field.dataType):
            raise SchemaBindingError(
                f"{table}: cannot safely cast column {field.name} from "
                f"{source_types[src].simpleString()} to {field.dataType.simpleString()}"
            )
        column = F.col(f"`{src}`")
        if source_types[src] != field.dataType:
            column = column.cast(field.dataType)
        projection.append(column.alias(field.name))
    return df.select(*projection, *[F.col(f"`{c}`") for c in keep])


def null_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row with the number of NULLs of each column, over the whole table.

    Each is the row count minus the column's count of values: plain counts,
    which a Parquet reader with aggregate pushdown takes from file footers.
    """
    columns = list(columns)
    if not columns:
        return df.sparkSession.range(1).select()
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in columns])
    return counts.select(*[(F.col("_rows") - F.col(c)).alias(c) for c in columns])


def check_required(df: DataFrame, schema: StructType, table: str = "table") -> None:
    """Fail if a required column of ``schema`` holds a NULL anywhere in ``df``.

    Runs one aggregate job that reads only the required columns.
    """
    required = required_columns(schema)
    if not required:
        return
    row = null_counts(df, required).first()
    offending = {c: row[c] for c in required if row[c]}
    if offending:
        detail = ", ".join(f"{c} ({n} rows)" for c, n in offending.items())
        raise SchemaBindingError(f"{table}: NULL in required column {detail}")


def bind_schema(
    df: DataFrame,
    schema: StructType,
    table: str = "table",
    check_nulls: bool = True,
) -> DataFrame:
    """Bind ``df`` to ``schema``: by-name projection, safe casts, NULL check.

    With ``check_nulls`` the required columns are checked over the whole
    table before the bound table is returned; callers that already checked
    them (for example together with other tables in one job) pass False.
    """
    bound = bind_columns(df, schema, table)
    if check_nulls:
        check_required(bound, schema, table)
    return bound


# The stored film table in its declared column order and types, in SQL.
BOUND_FILM_SQL = """
SELECT film_id, title, description, release_year, language_id, original_language_id,
       rental_duration, rental_rate, length, replacement_cost, rating, last_update,
       special_features, fulltext
FROM film
"""
