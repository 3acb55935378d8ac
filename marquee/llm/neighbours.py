"""Rows in the order of their ids, each followed by the next one.

Comparing every row with the next needs the rows in order. One window over the
whole table would put them all into one task; ranges of ids spread them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1024
# The ranges' first keys are known to every task, so their number is bounded; beyond it, ranges grow.
MOST_RANGES = 1 << 16


def in_key_order(rows: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE, most_ranges: int = MOST_RANGES) -> DataFrame:
    """``rows`` ordered by ``key`` within each partition, each directly followed by the next one.

    Where a range of keys ends, the row that follows stands there as a copy with
    ``follows`` true: the next range's first row, or the table's first row after
    the last. So a task can read its partition as a stream and needs to hold only
    two rows at once, however long a range is. Keys are unique and not NULL.
    """
    ranges = min(most_ranges, max(1, math.ceil(rows.count() / rows_per_range)))
    # Approximate and rounded, which moves no row out of order: ranges begin at the first key that exists in them.
    shares = [k / ranges for k in range(1, ranges)]
    cuts = np.array(rows.approxQuantile(key, shares, 1 / (4 * ranges)) if shares else [], float)

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy().astype(float), "right"))

    firsts = rows.groupBy(range_of(key).alias("range")).agg(F.min(key).alias("first")).select("first").toPandas()
    starts = np.sort(firsts["first"].to_numpy(np.int64))
    known = rows.sparkSession.sparkContext.broadcast(starts)

    @F.pandas_udf("array<long>")
    def places(keys: pd.Series) -> pd.Series:
        starts = known.value
        at = np.searchsorted(starts, keys.to_numpy(), "right") - 1
        first = starts[at] == keys.to_numpy()
        return pd.Series([[r, (r - 1) % len(starts) + len(starts)] if f else [r] for r, f in zip(at, first, strict=True)])

    size = max(len(starts), 1)
    return (
        rows.withColumn("range", F.explode(places(key)))
        .withColumn("follows", F.col("range") >= size)
        .withColumn("range", F.col("range") % size)
        .repartition("range")
        .sortWithinPartitions("range", "follows", key)
    )
