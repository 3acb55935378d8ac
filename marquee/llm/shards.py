"""Deal documents into shards of nearly equal size in bytes.

Documents are ordered by a hash of their text, so the order is random but
copies lie side by side. A sample in which a document stands as often as its
size asks for gives splitters, whose quantiles cut the order into many ranges of
about equal size. A range that still holds too many documents for one task, as
it can where the sample was unlucky, is cut again by splitters of its own.
Running sums inside the ranges, and over them, give every document's place in
the corpus, and equal stretches of it are the shards.

A document that fills a good part of a shard by itself would tip any range. Such
documents, never more than some a shard, are dealt out first, largest first, each
to the emptiest shard. The stretches are then as long as the room that is left.

Everything runs as DataFrame expressions. Splitters are some hundred values,
whatever the corpus.

Defined cases: a NULL or empty text counts as no bytes, and its document still
has a slot. Copies are documents of their own. Document ids are unique and not
NULL. Reruns give the same shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.stored import stored

# What a document costs in a shard besides its text.
ROW_BYTES = 16
RANGES_PER_SHARD = 8
RANGE_ROWS = 1 << 20
LARGE_SHARE = 16  # a document with over this part of a shard is dealt by itself
_SAMPLES_PER_RANGE = 32
_STEPS = 20  # of a binary search: enough for a million splitters
_CHANCES = 1 << 30


def _chance(key: str, seed: int) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_CHANCES)) / _CHANCES


def _splitters(sample: Column, ranges: Column) -> Column:
    """The values that cut the ascending array ``sample`` into equal ``ranges``."""
    cuts = F.filter(F.sequence(F.lit(0), ranges), lambda k: (k > 0) & (k < ranges))
    return F.array_distinct(F.array_compact(F.transform(cuts, lambda k: F.get(sample, F.floor(k * F.size(sample) / ranges).cast("int")))))


def _range_of(place: Column, splitters: Column) -> Column:
    """How many of the ascending ``splitters`` are at or below ``place``, by binary search."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(_STEPS))))
    return F.aggregate(
        steps, F.lit(0), lambda at, step: at + F.when(F.get(splitters, at + step - 1) <= place, step).otherwise(0)
    )


def _deal_large(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with a ``shard`` and a ``slot``: the largest first, each to the shard with the least."""
    row = F.struct("size", "key", "text_crc32")
    row_type = rows.select(row.alias("row")).schema["row"].dataType.simpleString()
    empty = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast(f"array<struct<row:{row_type},shard:int>>").alias("dealt"),
    )

    def deal(state: Column, row: Column) -> Column:
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, k: F.when(k == least, load + row["size"]).otherwise(load)).alias("loads"),
            F.concat(state["dealt"], F.array(F.struct(row.alias("row"), least.alias("shard")))).alias("dealt"),
        )

    by_size = F.sort_array(F.collect_list(row), asc=False)
    dealt = rows.agg(by_size.alias("rows")).select(F.explode(F.aggregate("rows", empty, deal)["dealt"]).alias("dealt"))
    in_shard = Window.partitionBy("shard").orderBy(F.desc("size"), F.desc("key"))
    return dealt.select("dealt.row.*", "dealt.shard").withColumn("slot", F.row_number().over(in_shard).cast("long") - 1)


def _places(rows: DataFrame, ranges: int, range_rows: int) -> DataFrame:
    """``rows`` with the number of rows, ``before``, and of bytes, ``start``, that come earlier."""
    total = rows.agg(F.sum("size")).first()[0]
    place = F.struct("text_hash", "key")
    copies = F.floor(F.col("size") * F.lit(ranges * _SAMPLES_PER_RANGE) / F.lit(total) + _chance("key", 1)).cast("int")
    sample = F.sort_array(F.flatten(F.collect_list(F.array_repeat(place, copies))))
    found = rows.where(copies > 0).agg(_splitters(sample, F.lit(ranges)).alias("splitters")).first()["splitters"]
    place_type = rows.select(place.alias("place")).schema["place"].dataType
    known = F.array(*(F.struct(F.lit(s[0]), F.lit(s[1])).cast(place_type) for s in found)).cast(f"array<{place_type.simpleString()}>")
    ranged = rows.withColumn("range", _range_of(place, known))

    # Ranges with too many rows for one task get splitters of their own.
    full = ranged.groupBy("range").agg(F.count("*").alias("rows")).where(F.col("rows") > range_rows)
    full = stored(full.select("range", "rows", F.ceil(F.col("rows") * 2 / range_rows).cast("int").alias("pieces")), "ranges")
    sampled = ranged.join(full, "range").where(_chance("key", 2) * F.col("rows") < F.col("pieces") * _SAMPLES_PER_RANGE)
    inner = sampled.groupBy("range", "pieces").agg(F.sort_array(F.collect_list(place)).alias("sample"))
    inner = stored(inner.select("range", _splitters(F.col("sample"), F.col("pieces")).alias("splitters")), "splitters")
    pieced = ranged.join(inner, "range", "left").withColumn("piece", F.coalesce(_range_of(place, F.col("splitters")), F.lit(0)))

    earlier = (Window.unboundedPreceding, -1)
    in_order = Window.orderBy("range", "piece").rowsBetween(*earlier)
    starts = stored(
        pieced.groupBy("range", "piece")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range", "piece",
            F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("piece_start"),
            F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("piece_before"),
        ),
        "pieces",
    )
    in_piece = Window.partitionBy("range", "piece").orderBy("text_hash", "key")
    return (
        pieced.withColumn("bytes_before", F.coalesce(F.sum("size").over(in_piece.rowsBetween(*earlier)), F.lit(0)))
        .withColumn("rows_before", F.row_number().over(in_piece) - 1)
        .join(starts, ["range", "piece"])
        .select(
            "key", "size", "text_crc32",
            (F.col("piece_start") + F.col("bytes_before")).alias("start"),
            (F.col("piece_before") + F.col("rows_before")).alias("before"),
        )
    )


def shard_plan(
    documents: DataFrame, shards: int, text: str = "text", key: str = "doc_id", range_rows: int = RANGE_ROWS
) -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's length in UTF-8 plus :data:`ROW_BYTES`. Slots count
    the documents of a shard from 0, without gaps. The shards' sizes differ by
    about one small document, if no document is larger than a shard.
    ``range_rows`` is the most documents that one task puts in order.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        documents.select(
            F.col(key).alias("key"),
            (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("text_hash"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") * (LARGE_SHARE * shards) > total
    large = stored(_deal_large(rows.where(is_large), shards), "large")
    sums = {r["shard"]: r["bytes"] for r in large.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    loads = [sums.get(k, 0) for k in range(shards)]
    # The rest fills the shards up to one level; shards above it get none.
    rest = total - sum(loads)
    level = min((rest + filled) / (k + 1) for k, filled in enumerate(accumulate(sorted(loads))))
    cuts = F.array(*(F.lit(float(c)) for c in [*accumulate(max(0.0, level - load) for load in loads)][:-1])).cast("array<double>")
    placed = stored(
        _places(rows.where(~is_large), RANGES_PER_SHARD * shards, range_rows).select(
            "key", "size", "text_crc32", "before",
            F.size(F.filter(cuts, lambda cut: cut <= F.col("start") + F.col("size") / 2)).alias("shard"),
        ),
        "places",
    )
    taken = large.groupBy("shard").agg(F.count("*").alias("taken"))
    first = placed.groupBy("shard").agg(F.min("before").alias("first")).join(taken, "shard", "left")
    offsets = stored(first.select("shard", (F.coalesce("taken", F.lit(0)) - F.col("first")).alias("offset")), "offsets")
    small = placed.join(offsets, "shard").withColumn("slot", F.col("before") + F.col("offset"))
    columns = [F.col("key").alias(key), "size", "text_crc32", "shard", "slot"]
    return small.select(*columns).unionByName(large.select(*columns))


def write_shards(documents: DataFrame, plan: DataFrame, folder: str, key: str = "doc_id") -> None:
    """Write ``documents`` to ``folder``, one subfolder of Parquet files a shard, in order of their slots.

    Columns ``shard`` and ``slot`` come from ``plan``; those of the documents
    that have these names are left out.
    """
    places = plan.select(F.col(key).alias("_planned"), "shard", "slot")
    rows = documents.drop("shard", "slot").join(places, F.col(key) == F.col("_planned")).drop("_planned")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
