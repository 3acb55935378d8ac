"""Byte-level BPE: texts to token ids, and ids back to bytes.

Texts are cut into slices by :mod:`marquee.llm.pretokens`, and every distinct
slice is merged once per worker. Ids are kept packed, four bytes each in
little-endian order, so a text's ids are one binary value. Decoding copies each
token's bytes to its offset, the sum of the lengths before it.

Defined cases: a NULL or empty text has no ids and decodes to no bytes. Any
other text decodes to exactly its own bytes. Special tokens are never produced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import text_chunks
from marquee.llm.token_counts import REMEMBERED, distinct_slices, merge_by_heap

_SHORT_SLICE = 48
NONE = np.int64(1 << 40)


class BytePairs:
    """Encodes and decodes by a file of ranks: base64 bytes and their id on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        tokens = {rank: token for token, rank in self.ranks.items()}
        for rank, token in tokens.items():
            lengths[rank] = len(token)
        self.tokens, self.lengths = tokens, lengths
        self.bytes = np.frombuffer(b"".join(tokens[k] for k in sorted(tokens)), np.uint8)
        self.first = np.cumsum(lengths) - lengths
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for k in range(1, len(token)):
                if (a := self.ranks.get(token[:k])) is not None and (b := self.ranks.get(token[k:])) is not None:
                    pairs[a << 20 | b] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.known: dict[int, bytes] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def _merge_long(self, piece: bytes) -> list[int]:
        """Ids of a long slice, by the heap's n log n."""
        ranks, tokens = self.ranks, self.tokens

        def merge_of(pair: int) -> int | None:
            rank = ranks.get(tokens[pair >> 20] + tokens[pair & 0xFFFFF])
            return None if rank is None else rank << 20 | rank

        return merge_by_heap([ranks[piece[k : k + 1]] for k in range(len(piece))], merge_of)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair of ids merges to, or NONE."""
        pair = left.astype(np.int64) << 20 | right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)

    def _merge_short(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Packed ids of many slices: in each round, every slice merges its lowest pair."""
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        ids = self.of_byte[data[np.repeat(starts - first, lengths) + np.arange(lengths.sum())]]
        slice_of = np.repeat(np.arange(len(starts)), lengths)
        inner = slice_of == np.append(slice_of[1:], -1)
        ranks = np.where(inner, self._ranks_of(ids, np.append(ids[1:], 0)), NONE)
        out: list[bytes] = [b""] * len(starts)
        while len(ids):
            first = np.flatnonzero(np.diff(slice_of, prepend=-1))
            least = np.minimum.reduceat(ranks, first)
            sizes = np.diff(np.append(first, len(ids)))
            done = least == NONE
            packed = ids.astype("<u4").tobytes()
            for k, a, n in zip(slice_of[first[done]].tolist(), first[done].tolist(), sizes[done].tolist(), strict=True):
                out[k] = packed[4 * a : 4 * (a + n)]
            hits = np.flatnonzero((ranks == np.repeat(least, sizes)) & (ranks != NONE))
            at = hits[np.flatnonzero(np.diff(slice_of[hits], prepend=-1))]  # the leftmost of equals
            ids[at] = ranks[at]
            keep = np.repeat(~done, sizes)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            at = place[at]
            ids, slice_of, ranks = ids[keep], slice_of[keep], ranks[keep]
            for k in (at, at[at > 0] - 1):  # only pairs with a new symbol change
                follows = np.minimum(k + 1, len(ids) - 1)
                same = (slice_of[k] == slice_of[follows]) & (k < follows)
                ranks[k] = np.where(same, self._ranks_of(ids[k], ids[follows]), NONE)
        return out

    def encode_slices(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Packed ids of slices; the pair that forms the lowest id always merges first."""
        out = [b""] * len(starts)
        short = ends - starts <= _SHORT_SLICE
        for k, ids in zip(np.flatnonzero(short).tolist(), self._merge_short(data, starts[short], ends[short]), strict=True):
            out[k] = ids
        for k in np.flatnonzero(~short).tolist():
            piece = data[starts[k] : ends[k]].tobytes()
            ids = [self.ranks[piece]] if piece in self.ranks else self._merge_long(piece)
            out[k] = np.array(ids, "<u4").tobytes()
        return out

    def encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Packed ids of each text of a chunk."""
        number, hashes, starts, ends, first = distinct_slices(data, offsets)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = np.array([k for k, h in enumerate(hashes) if h not in known], np.int64)
        for k, ids in zip(new.tolist(), self.encode_slices(data, starts[new], ends[new]), strict=True):
            known[hashes[k]] = ids
        pieces = [known[h] for h in hashes]
        order = number.tolist()
        return [b"".join([pieces[k] for k in order[a:b]]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        offsets = np.cumsum(lengths) - lengths
        return self.bytes[np.repeat(self.first[ids] - offsets, lengths) + np.arange(lengths.sum())].tobytes()


def add_token_ids(documents: DataFrame, ranks: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``documents`` with the packed token ids of ``text`` by the rank file ``ranks``; one narrow pass."""
    known = documents.sparkSession.sparkContext.broadcast(BytePairs(ranks))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[bytes] = []
            for _, data, offsets in text_chunks(texts):
                found += known.value.encode_chunk(data, offsets)
            yield pa.array(found, pa.binary())

    return documents.withColumn(to, encode(F.col(text)))


def add_decoded_bytes(documents: DataFrame, ranks: str, token_ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``documents`` with the bytes that the packed ``token_ids`` stand for."""
    known = documents.sparkSession.sparkContext.broadcast(BytePairs(ranks))

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([known.value.decode(p.as_py() or b"") for p in packed], pa.binary())

    return documents.withColumn(to, decode(F.col(token_ids)))


def token_count(token_ids: str = "token_ids") -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(token_ids) / 4).cast("long")
