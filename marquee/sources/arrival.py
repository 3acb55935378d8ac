"""Arrival order of rows read from files.

Spark exposes each scanned row's file and its position in that file as
hidden metadata. Files are taken in the order they were last modified (then
by path), rows in file order, which is the order in which an append-only
feed delivered them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that carry a row's arrival position.
ARRIVAL_COLUMNS = ("arrival_file_time", "arrival_file", "arrival_row")


def with_arrival_order(scan: DataFrame) -> DataFrame:
    """``scan`` plus its arrival position; ``scan`` must be a file scan as read."""
    return scan.select(
        "*",
        F.col("_metadata.file_modification_time").alias("arrival_file_time"),
        F.col("_metadata.file_path").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"),
    )
