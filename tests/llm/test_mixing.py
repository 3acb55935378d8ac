"""The order in which a source's blocks are taken."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.mixing import _permuted


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 4096])
def test_every_block_comes_once_and_a_short_pass_spreads_over_the_source(spark, size):
    def order(seed: int) -> np.ndarray:
        rows = spark.range(size).withColumn("size", F.lit(size).cast("long"))
        return np.array([r[0] for r in rows.orderBy("id").select(_permuted(F.col("id"), F.col("size"), F.lit(seed))).collect()])

    one, two = order(1), order(2)
    assert sorted(one) == sorted(two) == list(range(size))
    if size >= 1000:
        tenths = np.bincount(one[: size // 10] * 10 // size, minlength=10)
        assert tenths.min() > 0 and tenths.max() < size // 40
        assert (one == two).sum() < 10 and abs(np.corrcoef(one[1:], one[:-1])[0, 1]) < 0.15
