"""Cut text that an earlier place of the corpus already has, by suffix sorting.

A byte goes if a string of :data:`WINDOW` bytes around it also starts earlier:
in a document of smaller id, or further up in its own. Matches never cross
documents.

Not every suffix of a corpus can be sorted, nor needs to be. Each window has an
anchor, its gram of lowest hash; equal windows have equal anchors.

0. Of equal texts only the first is searched; the others go as a whole.
1. Anchors that stand in one place only are dropped.
2. Runs of windows around one anchor that are equal as a whole are repeats of
   the first of them.
3. Where runs around an anchor differ, their windows are sorted as suffixes,
   deep-shallow: by eight bytes at a time to a shallow depth, and then by blind
   tries for those that still tie. Equal neighbours are repeats of the earliest.

An anchor with very many different runs is sorted in parts, and then what was
first in each part once more.

Defined cases: a NULL or empty text has no bytes. Texts under :data:`WINDOW`
bytes lose nothing. Of equal texts the one of smallest id stays. Document ids
are unique and not NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marquee.llm.bloom import bloom_filter, held_by, may_hold
from marquee.llm.stored import stored
from marquee.llm.texts import _BYTE_VALUES, mix, span_hashes, text_chunks

WINDOW = 100
_GRAM = 32
_REACH = WINDOW - _GRAM + 1  # grams in a window
_PIECE = 1 << 13  # windows whose anchors are looked for together
_SHALLOW = 4  # words of eight bytes sorted before the tries
RUNS_PER_PART = 512  # different runs of one anchor sorted together
RUNS_PER_TASK = 4096


def _lowest(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of every ``reach`` consecutive values."""
    width = 1
    while 2 * width <= reach:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = reach - width
    return np.minimum(values[: len(values) - rest], values[rest:])


def _run_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes of runs; only those bytes are read."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8).view(np.uint64)[:, 0]
    ends = last + WINDOW
    out = (ends - first).astype(np.uint64)
    for step in range(0, WINDOW + _REACH - 1, 8):  # a run has at most as many windows as a window has grams
        out = mix(out ^ words[np.minimum(first + step, ends - 8)])
    return out


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First windows of the runs that share an anchor, and the anchors' hashes and places.

    The data is taken in pieces, whatever its length, so that the work on every
    byte stays in a core's cache.
    """
    found = []
    for start in range(0, len(data) - WINDOW + 1, _PIECE):
        values = _BYTE_VALUES[data[start : start + _PIECE + WINDOW - 1]]
        at = np.arange(len(values) - _GRAM + 1)
        grams = span_hashes(values, at, at + _GRAM)
        # Of equal hashes the leftmost counts.
        lowest = _lowest(grams >> np.uint64(31) << np.uint64(31) | at.view(np.uint64), _REACH)
        first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        at = (lowest[first] & np.uint64((1 << 31) - 1)).astype(np.int64)
        found.append((first + start, grams[at], at + start))
    first, anchor, at = (np.concatenate(c) for c in zip(*found, strict=True))
    new = np.append(True, at[1:] != at[:-1])  # a run may go on in the next piece
    return first[new], anchor[new], at[new]


def anchored_stretches(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows that share their anchor, the gram of lowest hash inside them.

    Equal windows have equal anchors at equal places, wherever they are. Returns
    for each run its text, the anchor's hash and place, and the run's first and last window.
    """
    if len(data) < WINDOW:
        none = np.zeros(0, np.int64)
        return {"text": none, "anchor": none.view(np.uint64), "first": none, "last": none, "at": none}
    starts, anchor, at = _anchors(data)
    # Runs also end with the last whole window of a text.
    beyond = np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1])
    cuts = np.unique(np.concatenate([starts, offsets[:-1], beyond, [len(data) - WINDOW + 1]]))
    cuts = cuts[cuts <= len(data) - WINDOW + 1]
    first, last = cuts[:-1], cuts[1:] - 1
    text = np.searchsorted(offsets, first, "right") - 1
    inside = first + WINDOW <= offsets[text + 1]
    text, first, last = text[inside], first[inside], last[inside]
    run = np.searchsorted(starts, first, "right") - 1
    return {"text": text, "anchor": anchor[run], "first": first, "last": last, "at": at[run]}


def blind_trie_groups(strings: list[bytes]) -> list[list[int]]:
    """Positions of equal strings, in the order of the strings; all have one length.

    A node is (depth, its children by their byte there). A string first walks
    down by those bytes alone, blind to what lies between, to any leaf; one
    comparison with that leaf then shows where it branches off.
    """
    size = len(strings[0])
    root: list = [size, [0]]  # a leaf has the depth ``size`` and its positions
    for position in range(1, len(strings)):
        text, node = strings[position], root
        while node[0] < size:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        leaf = strings[node[1][0]]
        if leaf == text:
            node[1].append(position)
            continue
        differs = int.from_bytes(leaf) ^ int.from_bytes(text)
        depth = size - (differs.bit_length() + 7) // 8
        node = root
        while node[0] < depth:
            node = node[1][text[node[0]]]
        if node[0] == depth and depth < size:
            node[1][text[depth]] = [size, [position]]
        else:  # split the edge above this node
            node[:] = [depth, {leaf[depth]: [node[0], node[1]], text[depth]: [size, [position]]}]
    out: list[list[int]] = []
    stack = [root]
    while stack:
        depth, below = stack.pop()
        if depth == size:
            out.append(below)
        else:
            stack += [below[byte] for byte in sorted(below, reverse=True)]
    return out


def equal_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For windows at ``starts`` of ``data``, the number of their group of equal windows."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for depth in range(0, 8 * _SHALLOW, 8):
        # Sort only what still ties, by the next eight bytes.
        word = np.ascontiguousarray(words[starts[order] + depth]).view(">u8").ravel().astype(np.uint64)
        sort = np.lexsort((word, group))
        order, group, word = order[sort], group[sort], word[sort]
        new = np.ones(len(order), bool)
        new[1:] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        single = new & np.append(new[1:], True)
        number = np.cumsum(new)
        order, group = order[~single], number[~single]
    out = np.arange(len(starts))  # a window without an equal is its own group
    raw = data.tobytes()
    cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
    at, order = starts[order].tolist(), order.tolist()
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        deep = [raw[s + 8 * _SHALLOW : s + WINDOW] for s in at[a:b]]
        if b - a == 2:  # the smallest trie
            if deep[0] == deep[1]:
                out[order[a + 1]] = order[a]
            continue
        for equal in blind_trie_groups(deep):
            first = order[a + equal[0]]
            for k in equal[1:]:
                out[order[a + k]] = first
    return out


def _repeated_windows(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of some runs: row, place in the text, whether an earlier one is equal, and start in the joined bytes."""
    counts = rows["windows"].to_numpy(np.int64)
    lengths = counts + WINDOW - 1
    data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    row = np.repeat(np.arange(len(rows)), counts)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(lengths) - lengths)[row] + inner
    place = rows["first"].to_numpy(np.int64)[row] + inner
    group = equal_suffixes(data, starts)
    order = np.lexsort((place, rows["doc_id"].to_numpy()[row], group))
    repeated = np.zeros(len(order), bool)
    repeated[order[1:]] = group[order[1:]] == group[order[:-1]]
    return row, place, repeated, starts


def _spans(doc_ids: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    """Neighbouring windows of a document as one span each."""
    order = np.lexsort((places, doc_ids))
    doc_ids, places = doc_ids[order], places[order]
    new = np.ones(len(places) + 1, bool)
    new[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (places[1:] > places[:-1] + WINDOW)
    cuts = np.flatnonzero(new)
    return pd.DataFrame({"doc_id": doc_ids[cuts[:-1]], "start": places[cuts[:-1]], "end": places[cuts[1:] - 1] + WINDOW})


def _sort_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated spans among some runs, and the windows that other parts may have earlier."""
    row, place, repeated, starts = _repeated_windows(rows)
    doc_ids = rows["doc_id"].to_numpy()[row]
    found = _spans(doc_ids[repeated], place[repeated]).assign(bytes=None)
    left = np.flatnonzero(~repeated & (rows["parts"].to_numpy()[row] > 1))
    if not len(left):
        return found
    raw = b"".join(rows["bytes"])
    windows = [raw[s : s + WINDOW] for s in starts[left].tolist()]
    open_ = pd.DataFrame({"doc_id": doc_ids[left], "start": place[left], "end": place[left] + WINDOW, "bytes": windows})
    return pd.concat([found, open_])


def _sort_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated spans among single windows."""
    row, place, repeated, _ = _repeated_windows(rows.rename(columns={"start": "first"}).assign(windows=1))
    return _spans(rows["doc_id"].to_numpy()[row][repeated], place[repeated])


def _scan(documents: DataFrame, emit: Callable[[dict[str, np.ndarray], np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Rows that ``emit`` makes of each chunk's anchored runs and its bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_chunks(batch.column("text")):
                found = anchored_stretches(data, offsets)
                found["doc_id"] = doc_ids[found["text"] + first]
                found["place"] = found["first"] - offsets[found["text"]]
                yield emit(found, data)

    return documents.mapInArrow(scan, schema)


def _place_names(doc_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash for each place in a document."""
    return mix(doc_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + places.astype(np.uint64)).view(np.int64)


@F.pandas_udf(LongType())
def _place_name(doc_ids: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series(_place_names(doc_ids.to_numpy(np.int64), places.to_numpy(np.int64)))


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if isinstance(c, np.ndarray) else c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, list(columns))


def _copied_texts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that are the first with their text, as ``first_id``, and the spans of all others, from end to end.

    Texts under :data:`WINDOW` bytes are in neither.
    """
    digests = documents.select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"), F.octet_length("text").cast("long").alias("end"))
    digests = digests.where(F.col("end") >= WINDOW)
    firsts = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("count")), "texts")
    copies = digests.join(firsts.where("count > 1"), "digest").where("doc_id != first_id")
    return firsts.select("first_id"), copies.select("doc_id", F.lit(0).cast("long").alias("start"), "end")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` in bytes of repeated text; spans may overlap.

    ``documents`` has the columns ``doc_id`` and ``text``.
    """
    context = documents.sparkSession.sparkContext
    firsts, copies = _copied_texts(documents)
    # A copy that the filter lets through is searched for nothing, which changes no result.
    documents = documents.where(held_by(firsts.select(F.xxhash64("first_id").alias("hash")), "hash", F.xxhash64("doc_id")))

    def count(found: dict[str, np.ndarray], _: np.ndarray) -> pa.RecordBatch:
        anchors, counts = np.unique(found["anchor"], return_counts=True)
        return _batch({"anchor": anchors, "count": counts})

    anchors = _scan(documents, count, "anchor long, count long").groupBy("anchor").agg(F.sum("count").alias("count"))
    repeated = context.broadcast(bloom_filter(stored(anchors.where("count > 1").select("anchor"), "anchors"), "anchor"))

    def describe(found: dict[str, np.ndarray], data: np.ndarray) -> pa.RecordBatch:
        keep = may_hold(repeated.value, found["anchor"].view(np.int64))
        found = {k: v[keep] for k, v in found.items()}
        run = _run_hashes(data, found["first"], found["last"])
        run = mix(run + (found["at"] - found["first"]).astype(np.uint64)) ^ found["anchor"]
        return _batch({"run": run, "anchor": found["anchor"], "doc_id": found["doc_id"], "start": found["place"], "windows": found["last"] - found["first"] + 1})

    runs = stored(_scan(documents, describe, "run long, anchor long, doc_id long, start long, windows long"), "runs")
    kinds = stored(runs.groupBy("run", "anchor").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("count")), "kinds")
    repeats = runs.join(kinds.where("count > 1").select("run", "anchor", "first"), ["run", "anchor"])
    whole = repeats.where("doc_id != first.doc_id OR start != first.start").select("doc_id", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))

    differing = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = stored(
        kinds.join(differing, "anchor").select(
            _place_name("first.doc_id", "first.start").alias("name"), "anchor", F.ceil(F.col("kinds") / RUNS_PER_PART).alias("parts")
        ),
        "edges",
    )
    wanted = context.broadcast(bloom_filter(edges, "name"))

    def cut(found: dict[str, np.ndarray], data: np.ndarray) -> pa.RecordBatch:
        found["name"] = _place_names(found["doc_id"], found["place"])
        keep = may_hold(wanted.value, found["name"])
        found, raw = {k: v[keep] for k, v in found.items()}, data.tobytes()
        texts = [raw[a:b] for a, b in zip(found["first"].tolist(), (found["last"] + WINDOW).tolist(), strict=True)]
        return _batch({"name": found["name"], "doc_id": found["doc_id"], "first": found["place"], "windows": found["last"] - found["first"] + 1, "bytes": pa.array(texts, pa.binary())})

    tasks = max(1, edges.count() // RUNS_PER_TASK)
    part = F.xxhash64("anchor", F.pmod("name", "parts"))
    sorted_runs = stored(
        _scan(documents, cut, "name long, doc_id long, first long, windows long, bytes binary")
        .join(edges, "name")
        .withColumn("task", F.pmod(part, F.lit(tasks)))
        .select("task", "parts", "doc_id", "first", "windows", "bytes")
        .groupBy("task")
        .applyInPandas(_sort_runs, "doc_id long, start long, end long, bytes binary"),
        "sorted",
    )
    left = sorted_runs.where("bytes IS NOT NULL")
    tasks = max(1, left.count() // (16 * RUNS_PER_TASK))
    across = left.groupBy(F.pmod(F.xxhash64("bytes"), F.lit(tasks)).alias("task")).applyInPandas(_sort_windows, "doc_id long, start long, end long")
    return copies.union(whole).union(sorted_runs.where("bytes IS NULL").select("doc_id", "start", "end")).union(across)


def _cutter(whole_characters: bool) -> Callable[..., Column]:
    """A function of texts and their spans: what is left, and how many separate runs were cut."""

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            raw, kept, end, count = text.encode(), [], 0, 0
            for start, stop in sorted((s["start"], s["end"]) for s in found if s is not None):
                if whole_characters:
                    while raw[start] & 0xC0 == 0x80:
                        start -= 1
                    while stop < len(raw) and raw[stop] & 0xC0 == 0x80:
                        stop += 1
                count += start > end or not count
                if start > end:
                    kept.append(raw[end:start])
                end = max(end, stop)
            rows.append((b"".join([*kept, raw[end:]]), count))
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    return F.pandas_udf(cut, StructType([StructField("kept", BinaryType()), StructField("n_spans", LongType())]))


def cut_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", whole_characters: bool = False) -> DataFrame:
    """``documents`` with the columns ``kept``, the bytes that stay, and ``n_spans``, the runs cut out.

    Repeats are found in bytes, so a cut can split a character. With
    ``whole_characters``, the rest of such a character goes too, and ``kept``
    is valid UTF-8.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_spans(rows).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cut_spans"))
    spans = stored(spans.select(F.col("doc_id").alias("cut_id"), "cut_spans"), "spans")
    # Texts without repeats needn't be moved to meet their spans.
    touched = held_by(spans.select(F.xxhash64("cut_id").alias("hash")), "hash", F.xxhash64(F.col(key).cast("long")))
    marked = documents.withColumn("cut_text", F.coalesce(F.col(text), F.lit("")))
    found = marked.where(touched).join(spans, F.col(key) == F.col("cut_id"), "left")
    found = found.withColumn("cut", _cutter(whole_characters)("cut_text", F.coalesce("cut_spans", F.array().cast(dict(spans.dtypes)["cut_spans"]))))
    found = found.select(*documents.columns, "cut.kept", "cut.n_spans")
    others = marked.where(~touched).select(*documents.columns, F.col("cut_text").cast("binary").alias("kept"), F.lit(0).cast("long").alias("n_spans"))
    return found.union(others)
