"""Token counts of texts under a byte-level BPE tokenizer, without producing tokens.

Merging keeps the symbols of a slice in a linked list and the adjacent pairs
that may merge in a heap. The pair of lowest rank merges first, the leftmost of
equals. Each merge leaves one symbol less, so a slice has as many tokens as
bytes minus merges. Slices repeat a lot; each worker remembers their counts.

Defined cases: a NULL or empty text has 0 tokens. A special token's string
inside a text counts as one token, as the tokenizer's library reads it by default.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.pretokens import slice_starts
from marquee.llm.texts import _BYTE_VALUES, span_hashes, text_chunks

REMEMBERED = 200_000


def merge_by_heap(symbols: list[int], merge_of: Callable[[int], int | None]) -> list[int]:
    """``symbols`` after all merges.

    ``merge_of`` takes a pair as ``left << 20 | right`` and gives its rank and
    merged symbol as ``rank << 20 | symbol``, or None if the two don't merge.
    """
    n = len(symbols)
    heap = []
    for k in range(n - 1):
        if (found := merge_of(symbols[k] << 20 | symbols[k + 1])) is not None:
            heap.append(found >> 20 << 32 | k)
    if not heap:
        return symbols
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        least = heappop(heap)
        k = least & 0xFFFFFFFF
        m = after[k]
        if m >= n or symbols[k] < 0:
            continue
        found = merge_of(symbols[k] << 20 | symbols[m])
        if found is None or found >> 20 != least >> 32:
            continue  # one of the two has merged meanwhile
        symbols[k] = merged = found & 0xFFFFF
        symbols[m] = -1
        after[k] = end = after[m]
        if end < n:
            before[end] = k
            if (found := merge_of(merged << 20 | symbols[end])) is not None:
                heappush(heap, found >> 20 << 32 | k)
        if (start := before[k]) >= 0 and (found := merge_of(symbols[start] << 20 | merged)) is not None:
            heappush(heap, found >> 20 << 32 | start)
    return [s for s in symbols if s >= 0]


def distinct_slices(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Slices of a chunk: number of its distinct slice for each, then the hashes, starts and ends of those, and first slice per text."""
    starts = slice_starts(data, offsets)
    ends = np.append(starts[1:], len(data))
    hashes, example, number = np.unique(span_hashes(_BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True)
    return number, hashes.tolist(), starts[example], ends[example], np.searchsorted(starts, offsets)


class TokenCounter:
    """Counts tokens by the merges of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        ids = saved["model"]["vocab"]
        # Byte-level vocabularies write a byte as a printable character: itself,
        # or the next free one from U+0100 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        free = iter(range(0x100, 0x200))
        self.symbols = [ids[chr(b if b in printable else next(free))] for b in range(256)]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in saved["model"]["merges"]]
        self.merges = {ids[a] << 20 | ids[b]: rank << 20 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        self.special = [t["content"].encode() for t in saved["added_tokens"]]
        self.counts: dict[int, int] = {}

    def __getstate__(self):
        return self.__dict__ | {"counts": {}}

    def slice_count(self, piece: bytes) -> int:
        return len(merge_by_heap([self.symbols[b] for b in piece], self.merges.get))

    def chunk_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens in each text of a chunk."""
        raw = data.tobytes()
        cuts: list[int] = []
        for special in self.special:
            at = raw.find(special)
            while at >= 0:
                if offsets[np.searchsorted(offsets, at, "right")] >= at + len(special):
                    cuts += [at, at + len(special)]
                at = raw.find(special, at + len(special))
        parts = np.union1d(offsets, cuts).astype(np.int64)
        number, hashes, starts, ends, first = distinct_slices(data, parts)
        known = self.counts
        if len(known) > REMEMBERED:
            known.clear()
        for h, a, b in zip(hashes, starts.tolist(), ends.tolist(), strict=True):
            if h not in known:
                known[h] = self.slice_count(raw[a:b])
        counts = np.array([known[h] for h in hashes], np.int64)
        total = np.concatenate([[0], np.cumsum(counts[number])])
        in_part = np.diff(total[first])
        in_part[np.searchsorted(parts, cuts[::2])] = 1
        return np.diff(np.concatenate([[0], np.cumsum(in_part)])[np.searchsorted(parts, offsets)])


def add_token_counts(documents: DataFrame, tokenizer: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``documents`` with the number of tokens in ``text`` by the tokenizer file ``tokenizer``.

    The file is read on the Spark driver and sent to the workers; its size is
    the vocabulary's, whatever the corpus. One narrow pass.
    """
    known = documents.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = np.zeros(len(texts), np.int64)
            for first, data, offsets in text_chunks(texts):
                out[first : first + len(offsets) - 1] = known.value.chunk_counts(data, offsets)
            yield pa.array(out)

    return documents.withColumn(to, count(F.col(text)))
