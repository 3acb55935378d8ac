"""Group documents whose sets of word shingles have a high Jaccard similarity.

The join asks, for every document, which others share at least T of its
shingles. Of the inverted lists of a document's shingles, all but the shortest
few can be left out of the merge: a document in none of the short lists can't
reach T. That is DivideSkip's division. Shingles found in many documents form
the long lists; the others are ordered by their hash.

1. In each short list, every document is paired with the one next to it in size
   and with the list's first, often the original of the others. That links large
   groups of near copies with few pairs.
2. Where a short list holds several of the groups found so far, its documents are
   compared across them, so no link between groups is lost.
3. A parity sketch bounds every pair's difference from below; pairs above the
   limit are no links and go no further. The rest are decided by DivideSkip itself: heap-merge the
   short lists, look the long ones up by binary search, and count to T.

Documents with equal sets are compared once, whatever their number.

Defined cases: a text with one or two words has them as one shingle. A NULL,
empty or white text has no shingles and links with nothing. Document ids are
unique and not NULL.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.shingles import shingle_sets
from marquee.llm.stored import stored
from marquee.llm.texts import mix, text_chunks

# Documents link if 100 * shared >= similarity * all shingles of the two.
SIMILARITY = 80
SHINGLE_WORDS = 5
# A shingle in this share of the documents has a long list.
FREQUENT = 0.0001
_LEAST_FREQUENT = 2
BUCKET_BITS = 22
_BUCKET_SHIFT = np.uint64(64 - BUCKET_BITS)
BLOCK_ROWS = 1024  # of one short list, compared at once
PAIRS_PER_TASK = 256  # whose whole sets are compared at once


def needed_overlap(n: int, m: int, similarity: int) -> int:
    """Shared shingles that sets of ``n`` and ``m`` need to link."""
    return -(-similarity * (n + m) // (100 + similarity))


def divide_skip(query: list[int], candidates: dict[int, list[int]], similarity: int = SIMILARITY) -> list[int]:
    """The candidates that share enough elements with ``query``; all are ascending lists."""
    lists: dict[int, list[int]] = defaultdict(list)
    wanted = set(query)
    for k in sorted(candidates):
        for element in candidates[k]:
            if element in wanted:
                lists[element].append(k)
    need = {k: needed_overlap(len(query), len(found), similarity) for k, found in candidates.items()}
    least = min(need.values(), default=1)
    by_length = sorted(lists.values(), key=len)
    longest = len(by_length[-1]) if by_length else 1
    # The usual balance: the more the long lists hold, the fewer of them are skipped.
    skipped = min(least - 1, int(least / (0.01 * math.log2(longest) + 1)), len(by_length))
    short, long = by_length[: len(by_length) - skipped], by_length[len(by_length) - skipped :]
    found = []
    for k, run in groupby(merge(*short)):
        count = sum(1 for _ in run)
        if count + len(long) < need[k]:
            continue
        for entries in long:
            at = bisect_left(entries, k)
            count += at < len(entries) and entries[at] == k
        if count >= need[k]:
            found.append(k)
    return found


def _list_lengths(documents: DataFrame, words: int) -> np.ndarray:
    """About how long the lists of shingles are, on a scale of 0 to 255, for each bucket of their hashes.

    Any order of the shingles gives right results; this one keeps the long lists
    last. The table's size is fixed, whatever the corpus. A shingle frequent in
    all documents is frequent in some batch of them, so only those that are
    frequent in a batch are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_sets(data, offsets, words)[0] for _, data, offsets in text_chunks(batch.column("text"))]
            found, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            often = counts >= max(_LEAST_FREQUENT, FREQUENT * batch.num_rows)
            buckets = (found[often] >> _BUCKET_SHIFT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts[often])], ["bucket", "count"])

    least = max(2 * _LEAST_FREQUENT, FREQUENT / 2 * documents.count())
    rows = documents.select("text").mapInArrow(count, "bucket long, count long")
    long = rows.groupBy("bucket").agg(F.sum("count").alias("count")).where(F.col("count") >= least).toPandas()
    lengths = np.zeros(1 << BUCKET_BITS, np.uint8)
    lengths[long["bucket"].to_numpy(np.int64)] = np.minimum(8 * np.log2(long["count"].to_numpy(float)), 255)
    return lengths


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Which of some hundred bins, at least half as many as shingles, hold an odd number of them."""
    bins = max(512, (1 << (len(shingles) - 1).bit_length()) // 2)
    odd = np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(sketch: bytes) -> np.ndarray:
    """A sketch of any length as one of 512 bins, in eight words."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, 8), axis=0)


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the shingles that only one of two sketched sets has."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    x = np.bitwise_xor.reduce(x.reshape(-1, len(y)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def _described(documents: DataFrame, lengths: np.ndarray, words: int, similarity: int) -> DataFrame:
    """``doc_id``, set size ``n``, set name, parity sketch and short-list shingles of every document."""
    known = documents.sparkSession.sparkContext.broadcast(lengths)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, sketches, shorts = [], [], [], []
            for _, data, offsets in text_chunks(batch.column("text")):
                found, first = shingle_sets(data, offsets, words)
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                order = np.lexsort((found, known.value[found >> _BUCKET_SHIFT], owner))
                name = np.stack([mix(found), mix(found ^ np.uint64(0xA5A5A5A5))])
                for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                    n = b - a
                    sizes.append(n)
                    names.append(name[:, a:b].sum(axis=1, dtype=np.uint64).tobytes() + n.to_bytes(8, "little"))
                    sketches.append(parity_sketch(found[a:b]) if n else b"")
                    # Without this many lists, too few are left to reach the overlap.
                    merged = n - -(-similarity * n // 100) + 1 if n else 0
                    shorts.append(found[order[a : a + merged]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array(sketches, pa.binary()),
                    pa.array(shorts, pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "name", "sketch", "short"],
            )

    return documents.mapInArrow(describe, "doc_id long, n long, name binary, sketch binary, short array<long>")


def _across_groups(rows: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Pairs of different groups in the same list whose sketches allow a link."""
    rows = rows.sort_values("list", ignore_index=True)
    brief = np.stack([_folded(s) for s in rows["sketch"]])
    ids, sizes, groups = (rows[c].to_numpy() for c in ("doc_id", "n", "group_id"))
    share = (100 - similarity) / (100 + similarity)
    cuts = np.flatnonzero(np.diff(rows["list"].to_numpy(), prepend=rows["list"].iloc[0] - 1, append=rows["list"].iloc[-1] + 1))
    found = [np.zeros((0, 2), np.int64)]
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        for k in range(a, b - 1, 64):  # a few rows at a time against all later ones
            own, later = slice(k, min(k + 64, b)), slice(k + 1, b)
            differ = np.bitwise_count(brief[own, None] ^ brief[None, later]).sum(axis=2)
            n, m = sizes[own, None], sizes[None, later]
            possible = (differ <= share * (n + m) + 1e-9) & (100 * np.minimum(n, m) >= similarity * np.maximum(n, m))
            x, y = np.nonzero(possible & (groups[own, None] != groups[None, later]))
            found.append(np.stack([ids[own][x], ids[later][y]], axis=1))
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    # Few pairs are left for the whole sketches, which tell long texts apart.
    known = {k: (s, n) for k, s, n in zip(ids.tolist(), rows["sketch"], sizes.tolist(), strict=True)}
    likely = []
    for x, y in pairs.tolist():
        (sketch, n), (other, m) = known[x], known[y]
        if least_difference(sketch, other) <= share * (n + m) + 1e-9:
            likely.append((x, y))
    return pd.DataFrame(likely, columns=["a", "b"], dtype=np.int64)


def _likely(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The ``pairs`` of documents ``a`` and ``b`` whose sketches allow a link."""

    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, b: pd.Series, total: pd.Series) -> pd.Series:
        # Sets of together s elements link if they differ in at most this share of s.
        share = (100 - similarity) / (100 + similarity)
        return pd.Series([least_difference(x, y) <= share * s + 1e-9 for x, y, s in zip(a, b, total, strict=True)], dtype=bool)

    sketches = sets.select("doc_id", "n", "sketch")
    for end in ("a", "b"):
        pairs = pairs.join(sketches.toDF(end, f"n_{end}", f"sketch_{end}"), end)
    return pairs.where(may_link("sketch_a", "sketch_b", F.col("n_a") + F.col("n_b"))).select("a", "b")


def _links(likely: DataFrame, documents: DataFrame, words: int, similarity: int) -> DataFrame:
    """The ``likely`` pairs of documents ``a`` and ``b`` that link, decided on their whole sets."""
    likely = stored(likely, "pairs")

    def add_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_chunks(batch.column("text")):
                shingles, first = shingle_sets(data, offsets, words)
                found += [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    def decide(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        known = {k: np.frombuffer(s, np.uint64).tolist() for k, s in zip(rows["id"], rows["shingles"], strict=True)}
        found = [(a, b) for a, own in asked.groupby("a")["b"] for b in divide_skip(known[a], {k: known[k] for k in own}, similarity)]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    whole = stored(documents.join(wanted, "doc_id", "left_semi").mapInArrow(add_sets, "doc_id long, shingles binary"), "shingles")
    # Pairs are dealt evenly, so a document with very many partners is no hot task; a set goes to a task once.
    tasks = F.lit(max(1, likely.count() // PAIRS_PER_TASK))
    asked = likely.withColumn("task", F.pmod(F.xxhash64("a", "b"), tasks))
    needed = asked.select(F.col("task").alias("at"), F.col("a").alias("id")).union(asked.select("task", "b")).distinct()
    sets_of = needed.join(whole.withColumnRenamed("doc_id", "id"), "id")
    return stored(asked.groupBy("task").cogroup(sets_of.groupBy("at")).applyInPandas(decide, "a long, b long"), "links")


def jaccard_groups(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = stored(_described(documents, _list_lengths(documents, words), words, similarity), "sets")
    classes = stored(described.groupBy("name").agg(F.min("doc_id").alias("doc_id")), "classes")
    sets = described.join(classes.select("doc_id"), "doc_id", "left_semi").where("n > 0")

    # Most shingles are in one document only, or in others of quite different sizes. Where the
    # next smaller and the next larger set of a list are out of reach, so are all others.
    # In the first list that two sets share, neither shares anything that stands before its place,
    # so both need enough left for the overlap, the larger set at least with the smallest one in reach.
    in_list = Window.partitionBy("shingle")
    by_size = in_list.orderBy("n", "doc_id")
    left = (F.col("n") - F.col("place")) * (100 + similarity)
    smallest_in_reach = F.greatest(100 * F.col("smallest"), similarity * F.col("n"))
    entries = (
        sets.select(F.posexplode("short").alias("place", "shingle"), "doc_id", "n")
        .select("*", F.lag("n").over(by_size).alias("before"), F.lead("n").over(by_size).alias("after"), F.first("n").over(by_size).alias("smallest"))
        .where(
            ((F.col("n") + F.col("after")) * similarity <= left)
            | ((F.col("before") * 100 >= F.col("n") * similarity) & ((100 * F.col("n") + smallest_in_reach) * similarity <= 100 * left))
        )
    )
    entry = F.struct(F.col("doc_id").alias("id"), "n", "place")
    postings = stored(
        entries.select(
            "shingle", "doc_id", "n", "place",
            F.lag(entry).over(by_size).alias("next"), F.min(entry).over(in_list).alias("first"), F.count("*").over(in_list).alias("length"),
        )
        .where("length > 1"),
        "postings",
    )
    near = (
        postings
        .select("doc_id", "n", "place", F.explode(F.array("next", "first")).alias("other"))
        .where("other.id != doc_id")
        .where((F.col("n") + F.col("other.n")) * similarity <= F.least(F.col("n") - F.col("place"), F.col("other.n") - F.col("other.place")) * (100 + similarity))
        .select(F.least("other.id", "doc_id").alias("a"), F.greatest("other.id", "doc_id").alias("b"))
        .distinct()
    )
    links = _links(_likely(near, sets, similarity), documents, words, similarity)
    groups = stored(connected_components(links), "groups")

    # Short lists that hold several groups are compared whole, large ones in pairs of blocks.
    # Those of two documents have been compared above.
    # Sets of similar size are in one size band or in neighbouring ones, so a list is cut by bands,
    # each with the sets of the band below it as guests.
    band = F.floor(F.ln("n") / (1.001 * math.log(100 / similarity)))
    grouped = stored(
        postings.where("length > 2")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("shingle", "doc_id", F.coalesce("component", "doc_id").alias("group_id"), F.posexplode(F.array(band, band + 1)).alias("guest", "band")),
        "postings",
    )
    several = (
        grouped.groupBy("shingle", "band")
        .agg(F.count("*").alias("length"), F.min("group_id").alias("low"), F.max("group_id").alias("high"), F.min("guest").alias("guests_only"))
        .where("low < high AND guests_only = 0")
        .select("shingle", "band", F.ceil(F.col("length") / BLOCK_ROWS).alias("blocks"))
    )
    mixed = stored(grouped.join(several, ["shingle", "band"]).join(sets.select("doc_id", "n", "sketch"), "doc_id"), "postings")
    tasks = max(1, mixed.count() // (16 * BLOCK_ROWS))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    across = (
        mixed.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("list", F.xxhash64("shingle", "band", F.least("block", "other"), F.greatest("block", "other")))
        .select("list", "doc_id", "n", "group_id", "sketch", F.pmod("list", F.lit(tasks)).alias("task"))
        .groupBy("task")
        .applyInPandas(lambda rows: _across_groups(rows, similarity), "a long, b long")
        .distinct()
    )
    more = _links(across, documents, words, similarity)
    groups = connected_components(links.union(more))

    of_class = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select("name", F.coalesce("component", "doc_id").alias("component_id"))
    return described.join(of_class, "name").select(
        F.col("doc_id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
