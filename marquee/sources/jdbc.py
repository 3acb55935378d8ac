"""Read relational-database tables into Spark in parallel ranges.

A table is read as ``num_partitions`` range queries over a numeric column
(normally its id), so every executor pulls its own slice and no single
connection carries the whole table. The bounds come from one small
``MIN``/``MAX`` query pushed to the database. The bounds only split the
read; rows outside them still land in the first or last range, so nothing
is lost.

Connection details and credentials are parameters. The password is passed
to the JDBC driver only and is masked in every ``repr`` and message.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.sources.binding import bind_schema

# URL prefix and driver class for databases whose JDBC driver may be on the
# classpath. PostgreSQL is the catalogue's usual home.
JDBC_DIALECTS = {
    "postgresql": ("jdbc:postgresql://{host}:{port}/{database}", "org.postgresql.Driver"),
    "mysql": ("jdbc:mysql://{host}:{port}/{database}", "com.mysql.cj.jdbc.Driver"),
    "sqlserver": (
        "jdbc:sqlserver://{host}:{port};databaseName={database}",
        "com.microsoft.sqlserver.jdbc.SQLServerDriver",
    ),
}


@dataclass(frozen=True)
class JdbcConnection:
    """Where and as whom to connect. ``repr`` never shows the password."""

    host: str
    port: int
    database: str
    user: str
    password: str = field(repr=False)
    dialect: str = "postgresql"
    fetch_size: int = 10_000

    @property
    def url(self) -> str:
        template, _ = JDBC_DIALECTS[self.dialect]
        return template.format(host=self.host, port=int(self.port), database=self.database)

    @property
    def driver(self) -> str:
        return JDBC_DIALECTS[self.dialect][1]

    def properties(self) -> dict[str, str]:
        """Options for ``DataFrameReader.jdbc``; contains the password."""
        return {
            "user": self.user,
            "password": self.password,
            "driver": self.driver,
            "fetchsize": str(self.fetch_size),
        }


@dataclass(frozen=True)
class RangeSplit:
    """How to split a read: ``num_partitions`` ranges of ``column``."""

    column: str
    lower: int
    upper: int
    num_partitions: int


def partitions_for(rows_estimate: int, rows_per_partition: int = 1_000_000) -> int:
    """A partition count that keeps each range query near ``rows_per_partition``."""
    return max(1, -(-int(rows_estimate) // rows_per_partition))


def column_bounds(
    spark: SparkSession, conn: JdbcConnection, table: str, column: str
) -> tuple[int | None, int | None, int]:
    """``(min, max, count)`` of ``column``, computed inside the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT(*) AS n FROM {table}) bounds"
    row = spark.read.jdbc(conn.url, query, properties=conn.properties()).first()
    return row["lo"], row["hi"], int(row["n"])


def plan_split(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    column: str,
    num_partitions: int | None = None,
    rows_per_partition: int = 1_000_000,
) -> RangeSplit | None:
    """Range split of ``table`` over ``column``; None for an empty table."""
    lo, hi, n = column_bounds(spark, conn, table, column)
    if lo is None or hi is None:
        return None
    parts = num_partitions or partitions_for(n, rows_per_partition)
    return RangeSplit(column, int(lo), int(hi), parts)


def read_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    schema: StructType | None = None,
    check_nulls: bool = True,
    custom_schema: str | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, in parallel ranges of ``partition_column``.

    With ``schema`` the result is bound to it (by-name projection, safe
    casts and, with ``check_nulls``, a whole-table NULL check of required
    columns). Filters and projections applied later are pushed into the
    range queries by Spark. ``custom_schema`` is Spark's ``customSchema``
    option, for columns whose database type maps to a narrower Spark type.
    """
    props = conn.properties()
    if custom_schema:
        props["customSchema"] = custom_schema
    split = None
    if partition_column is not None:
        split = plan_split(spark, conn, table, partition_column, num_partitions)
    if split is not None and split.num_partitions > 1:
        df = spark.read.jdbc(
            conn.url,
            table,
            column=split.column,
            lowerBound=split.lower,
            upperBound=split.upper + 1,
            numPartitions=split.num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(conn.url, table, properties=props)
    if schema is None:
        return df
    return bind_schema(df, schema, table=table, check_nulls=check_nulls)


@dataclass(frozen=True)
class JdbcSource:
    """A table source over one database: each name is read in parallel ranges.

    ``partition_columns`` names the split column per table; a table without
    one is read by a single query. ``custom_schemas`` gives Spark's
    ``customSchema`` per table, for columns the driver reports wider than
    declared (``smallint`` read as ``int``, for instance), which binding
    would otherwise refuse as narrowing.
    """

    spark: SparkSession
    conn: JdbcConnection
    partition_columns: dict[str, str] = field(default_factory=dict)
    num_partitions: int | None = None
    custom_schemas: dict[str, str] = field(default_factory=dict)

    def load(self, name: str) -> DataFrame:
        return read_table(
            self.spark,
            self.conn,
            name,
            partition_column=self.partition_columns.get(name),
            num_partitions=self.num_partitions,
            custom_schema=self.custom_schemas.get(name),
        )


# The film table's smallint columns, for databases whose driver widens them.
FILM_SMALLINT_COLUMNS = (
    "language_id SMALLINT, original_language_id SMALLINT, rental_duration SMALLINT, length SMALLINT"
)
