"""Resolve tables by name, without a database.

A *table source* maps a table name to a DataFrame. Two sources cover the
usual stores: a folder with one Parquet table per name, and the session's
catalog. An unknown name fails with ``could not load table <name>``.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.schemas import CATALOGUE_SCHEMAS
from marquee.sources.binding import bind_schema


class TableNotFoundError(LookupError):
    """No table is stored under the requested name."""


class TableSource(Protocol):
    def load(self, name: str) -> DataFrame: ...


# Spark error conditions that mean "no such table", as opposed to a table
# that exists but cannot be read.
_MISSING = {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}


def _not_found(name: str, cause: AnalysisException) -> Exception:
    if cause.getCondition() not in _MISSING:
        return cause
    err = TableNotFoundError(f"could not load table {name}")
    err.__cause__ = cause
    return err


@dataclass(frozen=True)
class ParquetFolderSource:
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of parts)."""

    spark: SparkSession
    root: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def load(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            raise _not_found(name, exc) from exc


@dataclass(frozen=True)
class CatalogSource:
    """Tables and views registered in the session catalog."""

    spark: SparkSession
    database: str | None = None

    def load(self, name: str) -> DataFrame:
        qualified = f"{self.database}.{name}" if self.database else name
        try:
            return self.spark.table(qualified)
        except AnalysisException as exc:
            raise _not_found(name, exc) from exc


def load_table(
    source: TableSource,
    name: str,
    schema: StructType | None = None,
    check_nulls: bool = True,
) -> DataFrame:
    """Load ``name`` from ``source`` and bind it to its declared schema.

    ``schema`` defaults to the catalogue schema registered under ``name``;
    a name with neither is loaded as stored.
    """
    df = source.load(name)
    schema = schema if schema is not None else CATALOGUE_SCHEMAS.get(name)
    if schema is None:
        return df
    return bind_schema(df, schema, table=name, check_nulls=check_nulls)


def load_tables(
    source: TableSource,
    names: Iterable[str],
    check_nulls: bool = True,
) -> dict[str, DataFrame]:
    """Load and bind several catalogue tables by name.

    Resolving a stored table reads its file listing and footers on the Spark
    driver; the names are resolved concurrently so that this metadata work
    overlaps. No table data is read unless ``check_nulls`` asks for the
    NULL check of required columns.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        tables = list(pool.map(lambda n: load_table(source, n, check_nulls=check_nulls), names))
    return dict(zip(names, tables))


# The actor table by name, in its declared column order, in SQL.
NAMED_ACTOR_SQL = """
SELECT actor_id, first_name, last_name, last_update FROM actor
"""
