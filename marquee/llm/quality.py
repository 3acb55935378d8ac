"""A text quality classifier: logistic regression over hashed word n-grams.

Training uses follow-the-regularised-leader (FTRL-Proximal) updates, one per
labelled text. Scoring is one sparse dot product per text, in a single pass
without a shuffle.

A gram is one token or two neighbouring ones. A token is a run of letters,
digits and non-ASCII characters, or a run of one ASCII sign such as ``***``.
Letters keep their case. All words in capitals count as one gram, and so do all
words that repeat the one before them. A text's features are its gram counts divided
by the square root of their number, so long texts weigh no more than short ones.

Defined cases: a NULL text counts as empty. An empty text scores the bias
alone. Repeated texts get equal scores. Labelled rows without a text or without
a label are not learned from. With no labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import gram_hashes, mix, span_hashes, text_chunks, _BYTE_VALUES

FEATURE_BITS = 18
MAX_TRAINING_ROWS = 20_000
TRAINING_SHARDS = 8
ROWS_PER_SHARD = 1_000
EPOCHS = 4

# 1 for letters, digits and non-ASCII bytes; 0 for white space and controls;
# each ASCII sign has a class of its own, so different signs don't merge.
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[0x21:0x7F] = np.arange(0x21, 0x7F)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _CLASSES[_first : _last + 1] = 1
_CAPITALS = np.zeros(256, bool)
_CAPITALS[0x41:0x5B] = True
_SHOUTED, _REPEATED = mix(np.array([1, 2], np.uint64))


def gram_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all grams, text after text, and where each text's begin."""
    classes = _CLASSES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = classes[1:] != classes[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    keep = classes[cuts[:-1]] > 0
    starts, ends = cuts[:-1][keep], cuts[1:][keep]
    hashes = span_hashes(_BYTE_VALUES[data], starts, ends)
    shouted = _CAPITALS[data[starts]] & _CAPITALS[data[ends - 1]] & (ends - starts > 1)
    shape = np.where(shouted, _SHOUTED, hashes)
    pairs = gram_hashes(shape, 2)
    pairs[shape[1:] == shape[:-1]] = _REPEATED
    first = np.searchsorted(starts, offsets)
    inside = np.ones(len(starts), bool)
    last = first[1:][first[1:] > first[:-1]] - 1
    inside[last] = False
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    at = np.concatenate([text_of, text_of[inside]])
    grams = np.concatenate([mix(shape), pairs[inside[:-1]] if len(pairs) else pairs])
    order = np.argsort(at, kind="stable")
    features = (grams >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)[order]
    return features, np.searchsorted(at[order], np.arange(len(offsets)))


def ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, float]],
    epochs: int = EPOCHS,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.5,
) -> np.ndarray:
    """Weights after FTRL-Proximal updates over (features, values, label); the last is the bias."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for features, values, label in examples:
            w = weights(features)
            p = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35)))
            g = (p - label) * values
            sigma = (np.sqrt(n[features] + g * g) - np.sqrt(n[features])) / alpha
            z[features] += g - sigma * w
            n[features] += g * g
    return weights(slice(None))


def _examples(texts: pa.Array, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    bias = 1 << FEATURE_BITS
    for first, data, offsets in text_chunks(texts):
        features, begin = gram_features(data, offsets)
        for k in range(len(offsets) - 1):
            own, counts = np.unique(features[begin[k] : begin[k + 1]], return_counts=True)
            values = counts / np.sqrt(max(counts.sum(), 1))
            yield np.append(own, bias), np.append(values, 1.0), float(labels[first + k])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    key: str = "doc_id",
    max_rows: int = MAX_TRAINING_ROWS,
) -> np.ndarray:
    """Weights learned from at most ``max_rows`` labelled texts.

    The rows are a fixed pseudorandom sample of ``labels`` by ``key``. They are
    trained in up to :data:`TRAINING_SHARDS` shards side by side, whose weights are
    averaged, so neither the sample nor the number of shards grows with the corpus.
    """

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["place", "label"])
        found = list(_examples(pa.array(shard["text"], pa.large_string()), shard["label"].to_numpy()))
        return pd.DataFrame({"rows": [len(shard)], "weights": [ftrl(found).astype(np.float32).tobytes()]})

    place = F.xxhash64(F.col(key).cast("string"))
    sample = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("key"), place.alias("place"), F.col(label).cast("double").alias("label"))
        .orderBy("place", "key")
        .limit(max_rows)
    )
    # A small sample is trained whole: each shard needs enough rows to learn from.
    shard_count = max(1, min(TRAINING_SHARDS, sample.count() // ROWS_PER_SHARD))
    texts = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    shards = (
        texts.join(F.broadcast(sample), "key")  # at most max_rows rows
        .groupBy(F.pmod("place", F.lit(shard_count)).alias("shard"))
        .applyInPandas(train, "rows long, weights binary")
        .collect()
    )
    if not shards:
        return np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    rows = [r["rows"] for r in shards]
    weights = [np.frombuffer(r["weights"], np.float32) for r in shards]
    return np.average(weights, axis=0, weights=rows).astype(np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with a column ``score``: from 0 to 1, higher for better texts.

    All other columns are kept; ``score`` replaces a column of that name.
    """
    known = documents.sparkSession.sparkContext.broadcast(weights)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = known.value
        for texts in batches:
            out = np.zeros(len(texts))
            for first, data, offsets in text_chunks(texts):
                features, begin = gram_features(data, offsets)
                total = np.concatenate([[0.0], np.cumsum(w[features], dtype=np.float64)])
                counts = np.diff(begin)
                out[first : first + len(counts)] = np.diff(total[begin]) / np.sqrt(np.maximum(counts, 1))
            yield pa.array(1 / (1 + np.exp(-np.clip(out + w[-1], -35, 35))))

    return documents.withColumn(score, F.arrow_udf(scores, "double")(F.col(text)))
