"""Input tables, and intermediate results kept in the shared folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marquee.session import fresh_folder


# Python workers stay between tasks. These make them give freed memory back to the
# system, so that idle ones take little of an executor's.
WORKER_MEMORY = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_ARENA_MAX": "2",
    "MALLOC_MMAP_THRESHOLD_": "262144",
    "MALLOC_TRIM_THRESHOLD_": "262144",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    # Python workers look for this package where the session's own process found it,
    # so a source checkout works without being installed.
    root = str(Path(__file__).resolve().parents[2])
    for variable, value in {"PYTHONPATH": root, **WORKER_MEMORY}.items():
        spark.sparkContext.environment.setdefault(variable, value)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a new folder and read back with their schema.

    Every executor sees the folder, so losing one costs no recomputation.
    """
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
