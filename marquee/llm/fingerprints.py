"""Document fingerprints by consistent weighted sampling.

A text is a bag of words: each lower-cased word weighs as often as it occurs.
For each of :data:`SAMPLES` samples, every weighted word draws from gamma
distributions seeded by the word alone, and the word with the least draw wins
(Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching",
2010). Two texts agree in a sample with a probability equal to the generalised
Jaccard similarity of their bags, so the share of equal samples estimates it.

Defined cases: a NULL text counts as empty. A text without words has a
fingerprint of zeros, which equals only that of other such texts. Equal texts
have equal fingerprints, whatever other rows stand near them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import mix, text_chunks, word_hashes, words

SAMPLES = 64
_TERM_BITS = 44
_SLAB = 1 << 17  # weighted words drawn for at a time
_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def _gamma_quantiles() -> np.ndarray:
    """The gamma(2, 1) distribution at 65,536 evenly spaced probabilities."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)


def _draws(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log of each weighted word's draw in each sample, and the sample's 16-bit name."""
    seed = terms[:, None] * _SEEDS[None, :]
    seed ^= seed >> np.uint64(29)
    seed *= np.uint64(0xBF58476D1CE4E5B9)
    seed ^= seed >> np.uint64(32)
    r = _GAMMA[(seed & np.uint64(0xFFFF)).astype(np.uint16)]
    log_c = _LOG_GAMMA[((seed >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.uint16)]
    beta = (seed >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
    t = np.floor(np.log(weights).astype(np.float32)[:, None] / r + beta)
    names = (seed >> np.uint64(24)) + t.astype(np.int64).astype(np.uint64) * np.uint64(40503)
    return log_c - r * (t - beta + 1), np.maximum(names.astype(np.uint16), 1)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of :data:`SAMPLES` 16-bit samples per text."""
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    samples = np.arange(SAMPLES)
    for first, data, offsets in text_chunks(texts):
        starts, ends, begin = words(data, offsets)
        hashes = word_hashes(data, starts, ends) >> np.uint64(64 - _TERM_BITS)
        text_of = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(begin))
        keys, counts = np.unique(text_of << np.uint64(_TERM_BITS) | hashes, return_counts=True)
        text_of = (keys >> np.uint64(_TERM_BITS)).astype(np.int64)
        terms = keys & np.uint64((1 << _TERM_BITS) - 1)
        least = np.full((len(offsets) - 1, SAMPLES), np.inf, np.float32)
        for low in range(0, len(keys), _SLAB):
            part = slice(low, low + _SLAB)
            # A slab has fewer different weights than 20 bits can number, however large they are.
            weights, number = np.unique(counts[part], return_inverse=True)
            distinct, row = np.unique(terms[part] << np.uint64(20) | number.astype(np.uint64), return_inverse=True)
            draws, names = _draws(distinct >> np.uint64(20), weights[distinct & np.uint64((1 << 20) - 1)])
            cuts = np.flatnonzero(np.diff(text_of[part], prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                k, own = text_of[low + a], row[a:b]
                drawn = draws[own]
                best = drawn.argmin(0)
                value = drawn[best, samples]
                better = value < least[k]
                least[k][better] = value[better]
                out[first + k][better] = names[own[best], samples][better]
    return out


def fingerprint_strings(found: np.ndarray) -> list[str]:
    """Signatures as hexadecimal text, four digits a sample."""
    return [row.astype(">u2").tobytes().hex() for row in found]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated generalised Jaccard similarity of paired signatures, from 0 to 1."""
    return (a == b).mean(axis=1)


def add_fingerprints(documents: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of ``text`` as a hexadecimal string; one narrow pass."""

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprint_strings(signatures(pa.array(texts, pa.large_string(), from_pandas=True))))

    return documents.withColumn(to, fingerprint(F.col(text)))
