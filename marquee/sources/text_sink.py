"""Write a one-column DataFrame of lines as plain text, from the executors.

Each task writes its own part file, so the report never passes through the
Spark driver. Spark writes UTF-8 bytes as they are, so accented and
decomposed characters survive a round trip byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the single string column of ``lines`` to ``path``, one line per row.

    ``mode`` is Spark's save mode. The default refuses to write over an
    existing folder; pass ``"overwrite"`` to have Spark replace the folder's
    earlier output. A row containing a line feed would come back as two
    lines, so the write fails on such a row instead.
    """
    if len(lines.columns) != 1:
        raise ValueError(f"expected one text column, got {lines.columns}")
    text = F.col(f"`{lines.columns[0]}`")
    guarded = F.when(
        text.contains("\n"), F.raise_error(F.lit("a report line contains a line feed"))
    ).otherwise(text)
    lines.select(guarded.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back as one ``value`` row per line."""
    return spark.read.option("lineSep", "\n").text(path)
