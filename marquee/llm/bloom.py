"""Blocked Bloom filters over 64-bit hashes, put together by Spark tasks.

A hash sets and tests one bit in each of the eight words of a single block,
which is one memory access.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ENTRY = 16
MOST_BLOCKS = 1 << 20  # 64 MB; with more entries than that suits, more others pass
_WORDS = 8


def bloom_filter(entries: DataFrame, key: str) -> np.ndarray:
    """Blocks of eight words over the hashes in ``key``, at most :data:`MOST_BLOCKS`.

    Only the filter itself reaches the Spark driver. NULL is never held.
    """
    blocks = int(min(MOST_BLOCKS, max(1, -(-entries.count() * BITS_PER_ENTRY // (64 * _WORDS)))))
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftright(key, 6 * k).bitwiseAND(63).cast("int")) for k in range(_WORDS)]
    rows = (
        entries.where(F.col(key).isNotNull())
        .select(F.pmod(key, F.lit(blocks)).alias("block"), *(b.alias(f"w{k}") for k, b in enumerate(bits)))
        .groupBy("block")
        .agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(_WORDS)))
        .toPandas()
    )
    found = np.zeros((blocks, _WORDS), np.int64)
    found[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.int64)
    return found


def may_hold(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each of the signed 64-bit ``hashes``; True for all that it does."""
    words = found[hashes % len(found)]
    hit = np.ones(len(hashes), bool)
    for k in range(_WORDS):
        hit &= (words[:, k] >> ((hashes >> (6 * k)) & 63)) & 1 == 1
    return hit


def held_by(entries: DataFrame, key: str, hashes: Column) -> Column:
    """A condition on ``hashes``: that the hashes in ``key`` of ``entries`` may hold them; never NULL."""
    known = entries.sparkSession.sparkContext.broadcast(bloom_filter(entries, key))

    @F.pandas_udf("boolean")
    def test(batch: pd.Series) -> pd.Series:
        return pd.Series(may_hold(known.value, batch.to_numpy(np.int64)))

    return test(F.coalesce(hashes, F.lit(0).cast("long")))
