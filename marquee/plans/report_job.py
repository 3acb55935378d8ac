"""The report as a batch job: load, validate, compute once, write.

1. The three tables are loaded from a :class:`~marquee.sources.TableSource`
   (a folder, the catalog or a database) and bound to their declared
   schemas; a missing column or narrowing cast fails before any data is read.
2. One Spark job counts the rows of each table and the NULLs of its required
   columns, reading only those columns. A NULL there fails the run.
3. One Spark job computes the report and writes it as a Parquet table, while
   an observation counts its rows during the write.
4. The text lines ``<name> -> <count>`` are rendered from that table and
   written by the executors.

The heavy joins run once; the table of step 3 cuts the lineage, so the lines
and any later reader start from the stored result.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators.filters import LONG_FILM_MINUTES
from marquee.plans.report import long_film_actor_report, report_lines
from marquee.schemas import CATALOGUE_SCHEMAS, required_columns
from marquee.sources.binding import SchemaBindingError
from marquee.sources.named import TableSource, load_tables
from marquee.sources.text_sink import write_lines

log = logging.getLogger("marquee.report")

# Columns of the stored report.
REPORT_SCHEMA = "actor_name string, film_count bigint"


@dataclass(frozen=True)
class InputTables:
    films: DataFrame
    credits: DataFrame
    actors: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"film": self.films, "actor": self.actors, "film_actor": self.credits}


@dataclass(frozen=True)
class ReportRun:
    """What one run of the report job produced."""

    film_rows: int
    actor_rows: int
    credit_rows: int
    result_rows: int
    report_path: str
    lines_path: str


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A stored report, read with its schema (so an empty report reads back too)."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def load_inputs(source: TableSource) -> InputTables:
    """The three tables bound to their schemas (types only; NULLs unchecked)."""
    tables = load_tables(source, ("film", "actor", "film_actor"), check_nulls=False)
    return InputTables(tables["film"], tables["film_actor"], tables["actor"])


def validate_inputs(inputs: InputTables) -> dict[str, int]:
    """Row count per table; fails on a NULL in any required column.

    One Spark job: each table is read once, only its required columns, by
    one aggregate of its row count and each such column's count of values;
    the difference is the column's NULLs. These are plain counts, which a
    Parquet reader with aggregate pushdown answers from file footers. The
    result is a handful of rows.
    """
    parts = []
    for name, df in inputs.by_name().items():
        required = required_columns(CATALOGUE_SCHEMAS[name])
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in required]
        )
        rows = F.col("_rows")
        cells = [F.struct(F.lit(None).cast("string").alias("column_name"), rows.alias("n"))]
        cells += [
            F.struct(F.lit(c).alias("column_name"), (rows - F.col(c)).alias("n")) for c in required
        ]
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))))
    checks = parts[0]
    for part in parts[1:]:
        checks = checks.unionByName(part)

    table_rows: dict[str, int] = {}
    offending = []
    for row in checks.collect():
        if row["column_name"] is None:
            table_rows[row["table_name"]] = row["n"]
        elif row["n"]:
            offending.append(f"{row['table_name']}.{row['column_name']} ({row['n']} rows)")
    if offending:
        raise SchemaBindingError("NULL in required column " + ", ".join(sorted(offending)))
    return table_rows


def run_report_job(
    spark: SparkSession,
    source: TableSource,
    output_folder: str,
    min_length: int = LONG_FILM_MINUTES,
    mode: str = "errorifexists",
) -> ReportRun:
    """Run the whole job; the report goes to ``<output_folder>/report`` as
    Parquet and the lines to ``<output_folder>/lines`` as text.

    ``mode`` is Spark's save mode for both outputs.
    """
    log.info("running app %s", spark.conf.get("spark.app.name", "marquee"))
    inputs = load_inputs(source)
    counts = validate_inputs(inputs)
    log.info("there are %d films", counts["film"])
    log.info("there are %d actors", counts["actor"])
    log.info("there are %d actor-film relationships", counts["film_actor"])

    report_path = f"{output_folder.rstrip('/')}/report"
    lines_path = f"{output_folder.rstrip('/')}/lines"
    observed = Observation("report")
    report = long_film_actor_report(inputs.films, inputs.credits, inputs.actors, min_length)
    report.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(report_path)
    result_rows = int(observed.get["rows"])
    log.info("there are %d rows", result_rows)

    write_lines(report_lines(read_report(spark, report_path)), lines_path, mode)
    return ReportRun(
        film_rows=counts["film"],
        actor_rows=counts["actor"],
        credit_rows=counts["film_actor"],
        result_rows=result_rows,
        report_path=report_path,
        lines_path=lines_path,
    )
