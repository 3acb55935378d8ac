"""Align the tokens that two tokenizers give for the same text, byte by byte.

A tokenizer's tokens are rows of a 0/1 matrix whose columns are the text's
bytes. The product of one such matrix with the other's transpose holds, for
every pair of tokens, the bytes they share: its entries are the overlap links.
Bytes where a token of both ends cut the text into groups. With groups in place
of bytes as columns, the product links the tokens that lie in the same group.

Matrices are kept as compressed sparse rows, and a product is made row by row,
as Gustavson did: every entry of a left row adds the right row that it names.

The first tokenizer is byte-level BPE, read from a file of ranks, the second a
sentencepiece model. The second puts a space before the text, so the first gets
the text with a space before it. Where neither can join a word with the space
after it, every distinct word is encoded once per worker.

Defined cases: a text has no tokens and no links if it is NULL or empty, or if
the tokens' bytes, joined, are not the text's own for either tokenizer.
Special tokens' strings inside a text are plain text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marquee.llm.byte_pairs import BytePairs
from marquee.llm.pretokens import spaced_word_starts
from marquee.llm.texts import _BYTE_VALUES, span_hashes, text_chunks

# A pair of token ids as one number: the first tokenizer's id above these bits.
PAIR_BITS = 32
REMEMBERED_IDS = 1 << 21  # of either tokenizer, per worker


@dataclass
class SparseRows:
    """A 0/1 matrix: the columns of row i stand from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    columns: np.ndarray

    @staticmethod
    def one_each(columns: np.ndarray) -> SparseRows:
        """A matrix with one entry in every row."""
        return SparseRows(np.arange(len(columns) + 1), columns)

    @staticmethod
    def of_lengths(lengths: np.ndarray, columns: np.ndarray) -> SparseRows:
        """A matrix whose rows have the given numbers of entries."""
        return SparseRows(np.concatenate([[0], np.cumsum(lengths)]), columns)

    def picked(self, rows: np.ndarray) -> SparseRows:
        """The given rows, in that order; a row may come more than once."""
        lengths = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(lengths)])
        return SparseRows(first, self.columns[np.repeat(self.first[rows] - first[:-1], lengths) + np.arange(first[-1])])

    def followed_by(self, other: SparseRows) -> SparseRows:
        """The rows of both, one after the other."""
        return SparseRows(np.concatenate([self.first, self.first[-1] + other.first[1:]]), np.concatenate([self.columns, other.columns]))

    def transposed(self, width: int) -> SparseRows:
        """The transpose of a matrix with ``width`` columns."""
        rows = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        first = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))])
        return SparseRows(first, rows[np.argsort(self.columns, kind="stable")])


def row_product(left: SparseRows, right: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the product's entries, in order of row and column.

    The rows' columns must ascend from entry to entry, as they do for tokens
    that follow each other; equal columns of a row are then neighbours.
    """
    added = right.picked(left.columns)
    columns = added.columns
    rows = np.repeat(np.arange(len(left.first) - 1), np.diff(added.first[left.first]))
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    at = np.flatnonzero(new)
    return rows[at], columns[at], np.diff(np.append(at, len(rows)))


def link_tokens(a_lengths: np.ndarray, b_lengths: np.ndarray, links: str = "bytes") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens of either side, by position, and the columns they share.

    The two sides' tokens, of the given lengths in bytes, cover the same text.
    ``links`` says which are linked: those that share ``bytes``, the ones of
    these whose ``ends`` agree, or those that lie in the same one of the
    ``groups`` between such ends. A group with many tokens on both sides gives
    as many links as their product.
    """
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    size = int(a_ends[-1]) if len(a_ends) else 0
    if links == "groups":
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        groups = [SparseRows.one_each(np.searchsorted(ends, side)) for side in (a_ends, b_ends)]
        return row_product(groups[0], groups[1].transposed(len(ends)))
    tokens = SparseRows(np.concatenate([[0], a_ends]), np.arange(size))
    owners = SparseRows.one_each(np.repeat(np.arange(len(b_lengths)), b_lengths))  # of each byte: the transpose
    a, b, shared = row_product(tokens, owners)
    if links == "ends":
        together = a_ends[a] == b_ends[b]
        return a[together], b[together], shared[together]
    return a, b, shared


@dataclass
class AlignedTexts:
    """Token ids of some texts by both tokenizers; text i has those from ``first[i]`` to ``first[i + 1]``."""

    a_ids: np.ndarray
    a_first: np.ndarray
    b_ids: np.ndarray
    b_first: np.ndarray
    a_lengths: np.ndarray
    b_lengths: np.ndarray

    def links(self, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return link_tokens(self.a_lengths, self.b_lengths, kind)


class TokenizerPair:
    """A byte-level tokenizer's rank file and a sentencepiece model, to be used side by side."""

    def __init__(self, ranks: str, model: str):
        self.byte_pairs = BytePairs(ranks)
        self.pieces = SentencePieceProcessor(model_file=model)
        ids = range(self.pieces.get_piece_size())
        spelled = [
            bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(k) else piece.replace("\u2581", " ").encode()
            for k, piece in zip(ids, self.pieces.id_to_piece(list(ids)), strict=True)
        ]
        self.piece_lengths = np.array([len(p) for p in spelled], np.int64)
        self.spelled = SparseRows.of_lengths(self.piece_lengths, np.frombuffer(b"".join(spelled), np.uint8))
        # Merges stay inside words if no piece goes on with a space after something else.
        # Only models of merges score pieces by rank, in whole numbers; others weigh whole texts.
        ranked = all(score.is_integer() for score in self.pieces.get_score(list(ids)))
        self.by_word = ranked and not any(b" " in p.lstrip(b" ") for p in spelled)
        self._forget()

    def _forget(self) -> None:
        """Know a single word, of the highest hash and without tokens."""
        self.hashes, self.rows = np.array([np.iinfo(np.uint64).max]), np.zeros(1, np.int64)
        self.a_words = self.b_words = SparseRows(np.zeros(2, np.int64), np.zeros(0, np.int32))

    def _encode_words(self, words: SparseRows) -> tuple[SparseRows, SparseRows]:
        """Both tokenizers' ids of words that begin with a space; the second has none where its tokens don't spell the word."""
        packed = self.byte_pairs.encode_chunk(words.columns, words.first)
        a = SparseRows.of_lengths(np.array([len(p) // 4 for p in packed], np.int64), np.frombuffer(b"".join(packed), "<u4").astype(np.int32))
        raw, cuts = words.columns.tobytes(), words.first.tolist()
        found = self.pieces.encode([raw[k + 1 : m].decode() for k, m in zip(cuts[:-1], cuts[1:], strict=True)], num_threads=1)
        counts = np.array([len(f) for f in found], np.int64)
        b = SparseRows.of_lengths(counts, np.fromiter(chain.from_iterable(found), np.int32, counts.sum()))

        sizes = np.diff(words.first)
        right = np.diff(self.spelled.picked(b.columns).first[b.first]) == sizes
        at = np.flatnonzero(right)
        same = self.spelled.picked(b.picked(at).columns).columns == words.picked(at).columns
        right[np.repeat(at, sizes[at])[~same]] = False
        return a, SparseRows.of_lengths(counts * right, b.columns[np.repeat(right, counts)])

    def _known_rows(self, words: SparseRows, hashes: np.ndarray, example: np.ndarray) -> np.ndarray:
        """Where ``a_words`` and ``b_words`` hold the words of these ascending hashes; each has an example in ``words``."""
        if len(self.a_words.columns) > REMEMBERED_IDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = self.hashes[at] != hashes
        if new.any():
            a, b = self._encode_words(words.picked(example[new]))
            rows = len(self.a_words.first) - 1 + np.arange(new.sum())
            self.hashes, self.rows = np.insert(self.hashes, at[new], hashes[new]), np.insert(self.rows, at[new], rows)
            self.a_words, self.b_words = self.a_words.followed_by(a), self.b_words.followed_by(b)
            at += np.cumsum(new) - new
        return self.rows[at]

    def encode(self, texts: pa.Array) -> Iterator[AlignedTexts]:
        """Tokens of runs of ``texts``, in order; none where the tokens don't spell the text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        space, nothing = (pa.scalar(t, pa.large_string()) for t in (" ", ""))
        spaced = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        for _, data, offsets in text_chunks(spaced):
            starts = spaced_word_starts(data, offsets) if self.by_word else np.unique(offsets[:-1][np.diff(offsets) > 0])
            words = SparseRows(np.append(starts, len(data)), data)
            hashes, example, number = np.unique(
                span_hashes(_BYTE_VALUES[data], starts, words.first[1:]), return_index=True, return_inverse=True
            )
            rows = self._known_rows(words, hashes, example)[number]
            counts = np.diff(np.searchsorted(starts, offsets))
            text_of = np.repeat(np.arange(len(counts)), counts)
            right = np.ones(len(counts), bool)
            right[text_of[np.diff(self.b_words.first)[rows] == 0]] = False
            first = np.concatenate([[0], np.cumsum(counts * right)])
            a, b = (known.picked(rows[right[text_of]]) for known in (self.a_words, self.b_words))
            a_ids, b_ids = a.columns.astype(np.int64), b.columns.astype(np.int64)
            yield AlignedTexts(a_ids, a.first[first], b_ids, b.first[first], self.byte_pairs.lengths[a_ids], self.piece_lengths[b_ids])


def align_tokens(
    documents: DataFrame, ranks: str, model: str, links: str = "bytes", text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``key``, both tokenizers' ids ``a_ids`` and ``b_ids``, and the ``links`` between their tokens.

    A link names its two tokens by position in the text, from 0, and says how
    many bytes they share; see :func:`link_tokens` for the kinds of links. With
    ``links="groups"`` that number is 1. One narrow pass.
    """
    known = documents.sparkSession.sparkContext.broadcast(TokenizerPair(ranks, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for found in known.value.encode(batch.column(1)):
                a, b, shared = found.links(links)
                first = np.searchsorted(a, found.a_first)
                text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
                link = pa.StructArray.from_arrays(
                    [pa.array(v.astype(np.int32)) for v in (a - found.a_first[text_of], b - found.b_first[text_of], shared)], ["a", "b", "shared"]
                )
                columns = [
                    pa.ListArray.from_arrays(f.astype(np.int32), v)
                    for f, v in (
                        (found.a_first, pa.array(found.a_ids.astype(np.int32))),
                        (found.b_first, pa.array(found.b_ids.astype(np.int32))),
                        (first, link),
                    )
                ]
                keys = batch.column(0).slice(start, len(first) - 1)
                start += len(keys)
                yield pa.RecordBatch.from_arrays([keys, *columns], ["key", "a_ids", "b_ids", "links"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, a_ids array<int>, b_ids array<int>, links array<struct<a:int,b:int,shared:int>>"
    return rows.mapInArrow(align, schema).withColumnRenamed("key", key)


def _written_groups(found: AlignedTexts, a: np.ndarray, b: np.ndarray, numbers: np.ndarray) -> Iterator[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``a`` and ``b`` are the last tokens of every group.

    ``numbers`` holds every id in digits, followed by a comma, a bar and a semicolon.
    """
    parts = np.empty(len(found.a_ids) + len(found.b_ids), object)
    for ids, last, others, end in ((found.a_ids, a, np.concatenate([[0], b + 1]), 1), (found.b_ids, b, a + 1, 2)):
        closing = np.zeros(len(ids), np.int64)
        closing[last] = end
        group = np.cumsum(closing > 0) - (closing > 0)
        # Before a token stand the earlier ones of its side and the other side's groups.
        parts[np.arange(len(ids)) + others[group]] = numbers[closing, ids]
    first = found.a_first + found.b_first
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield b"".join(parts[start:stop])[:-1]


def summarise_alignments(documents: DataFrame, ranks: str, model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """What a corpus-wide comparison of two tokenizers needs of every document, in one narrow pass.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups between common
    ends. ``groups_sha256`` is a checksum of the groups' ids, as in
    ``a1,a2|b1;a3|b2,b3``, and '' for a text without tokens. ``pairs`` holds the
    ids of every link whose tokens end together, the first above :data:`PAIR_BITS`.
    """
    known = documents.sparkSession.sparkContext.broadcast(TokenizerPair(ranks, model))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(len(known.value.byte_pairs.lengths), len(known.value.piece_lengths))
        numbers = np.array([[b"%d%c" % (k, end) for k in range(most)] for end in b",|;"], object)
        for batch in batches:
            start = 0
            for found in known.value.encode(batch.column(1)):
                a, b, _ = found.links("ends")
                first = np.searchsorted(a, found.a_first)
                sums = [hashlib.sha256(t).hexdigest() if t else "" for t in _written_groups(found, a, b, numbers)]
                pairs = found.a_ids[a] << PAIR_BITS | found.b_ids[b]
                keys = batch.column(0).slice(start, len(sums))
                start += len(sums)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys,
                        *(pa.array(np.diff(f)) for f in (found.a_first, found.b_first, first)),
                        pa.array(sums, pa.string()),
                        pa.ListArray.from_arrays(first.astype(np.int32), pa.array(pairs)),
                    ],
                    ["key", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"],
                )

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>"
    return rows.mapInArrow(summarise, schema).withColumnRenamed("key", key)


def pair_counts(summaries: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in the corpus, and whether that is ``best`` for its second id.

    Of two tokens that end together, one is the other's end. So there are at
    most as many different pairs as the two vocabularies have bytes, whatever
    the corpus, and the table is small enough for every worker.
    """
    counts = summaries.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    second = F.col("pair").bitwiseAND((1 << PAIR_BITS) - 1)
    highest = counts.groupBy(second.alias("b_id")).agg(F.max("count").alias("highest"))
    return counts.join(highest, second == F.col("b_id")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def add_link_counts(summaries: DataFrame, counts: DataFrame) -> DataFrame:
    """``summaries`` with ``n_links``, the ``n_best`` of them that are best for their second id, and ``count_sum``.

    ``counts`` comes from :func:`pair_counts` and goes to every worker; see there for its bound.
    """
    table = counts.toPandas().sort_values("pair")
    known = summaries.sparkSession.sparkContext.broadcast([table[c].to_numpy(np.int64) for c in ("pair", "count", "best")])

    @F.arrow_udf("struct<n_links:long,n_best:long,count_sum:long>")
    def look_up(lists: pa.Array) -> pa.Array:
        pair, count, best = known.value
        at = np.searchsorted(pair, lists.flatten().to_numpy())
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        sums = [np.diff(np.concatenate([[0], np.cumsum(v[at])])[first]) for v in (best, count)]
        return pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in (np.diff(first), *sums)], ["n_links", "n_best", "count_sum"])

    return summaries.withColumn("found", look_up("pairs")).select(*summaries.columns, "found.*")
