"""Mix the sources of a corpus to target weights, in blocks of equal length.

Every source's words are packed into blocks of :data:`BLOCK_WORDS`. A source
gets as many slots in the mix as its target has blocks, and its slots are
thrown into output shards at random: a multinomial draw, whose totals meet the
targets. The slots of a source count through a pseudorandom permutation of its
blocks, again and again under new permutations, so no block is taken twice
before all are taken once. Slots and blocks are then joined by block number.

A target is the source's weighted share of all words, but at most
:data:`MOST_REPEATS` times the words it has; what it can't use goes to the
others by weight.

Everything runs as DataFrame expressions. The only window over all rows of a
kind runs over one row per source.

Defined cases: a NULL or empty text has size 0 and is never taken. A NULL
source is a source of its own. Repeated texts count each time. Document ids are
unique and not NULL. Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.stored import stored

BLOCK_WORDS = 128
MOST_REPEATS = 3
SLOTS_PER_SHARD = 1024
_LEAST_PARTS = 1024  # in which a source's documents are lined up
_ROWS_PER_PART = 65_536
_PERMUTING_ROUNDS = 32
_SLOTS_PER_ROW = 4096
_WORD_GAP = r"[\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(F.col(text), _WORD_GAP), "")), F.lit(0)).cast("long")


def document_sizes(documents: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """``key``, ``source`` and ``size`` in words of every document, stored for repeated use."""
    return stored(documents.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")), "sizes")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source: ``source_size`` and ``target`` in words.

    Sources take the ``weights`` in turn, in the order of their names, NULL last.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    # Sources in the order in which they run out of words as all targets rise.
    before = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    turns = F.array(*(F.lit(float(w)) for w in weights))
    rows = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(turns, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(MOST_REPEATS))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("spent", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("most") / F.col("weight") < (F.col("total") - F.col("spent")) / F.col("weight_left"))
    )
    used = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    level = F.try_divide(F.col("total") - used, open_weight)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(F.col("most"), level * F.col("weight")))
    return rows.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def packed_blocks(sizes: DataFrame) -> DataFrame:
    """One row per document and block it has words in: ``source``, ``block``, ``key``, ``words``.

    A document's place is the number of words before it. Running sums inside
    small parts of a source, and over the parts, keep large sources spread out.
    """
    earlier = (Window.unboundedPreceding, -1)
    parts = max(_LEAST_PARTS, sizes.count() // _ROWS_PER_PART)
    rows = sizes.where("size > 0").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    in_part = Window.partitionBy("source", "part").orderBy("key").rowsBetween(*earlier)
    over_parts = Window.partitionBy("source").orderBy("part").rowsBetween(*earlier)
    starts = (
        rows.groupBy("source", "part")
        .agg(F.sum("size").alias("part_size"))
        .select(F.col("source").alias("part_source"), F.col("part").alias("of_part"), F.coalesce(F.sum("part_size").over(over_parts), F.lit(0)).alias("part_start"))
    )
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(in_part), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("of_part"))
    )
    start = F.col("start") + F.col("part_start")
    first, last = F.floor(start / BLOCK_WORDS), F.floor((start + F.col("size") - 1) / BLOCK_WORDS)
    return placed.select("source", "key", "size", start.alias("start"), F.explode(F.sequence(first, last)).alias("block")).select(
        "source",
        "block",
        "key",
        (
            F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
            - F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
        ).alias("words"),
    )


def _permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1, chosen by ``seed``.

    Each round pairs all numbers off by a random sum and swaps about half of the pairs.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, turn), size) - at, size)
        return F.when(F.xxhash64(seed, turn, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_PERMUTING_ROUNDS)), index, swap)


def mixed_slots(targets: DataFrame) -> DataFrame:
    """The mix: one row per slot with its ``shard``, ``source`` and ``block``."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    sources = targets.where("target > 0").select(
        "source",
        blocks.alias("blocks"),
        F.round(F.col("target") * blocks / F.col("source_size")).cast("long").alias("slots"),
        F.sum("source_size").over(Window.partitionBy()).alias("total"),
    )
    shards = F.ceil(F.col("total") / (BLOCK_WORDS * SLOTS_PER_SHARD))
    # Slots are thrown into shards in rows of some thousand, spread over all tasks.
    thrown = (
        sources.where("slots > 0")
        .select("*", shards.alias("shards"), F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / _SLOTS_PER_ROW))).alias("row"))
        .repartition("source", "row")
        .select("*", F.explode(F.sequence(F.col("row") * _SLOTS_PER_ROW, F.least(F.col("slots"), (F.col("row") + 1) * _SLOTS_PER_ROW) - 1)).alias("slot"))
        .withColumn("shard", F.pmod(F.xxhash64("source", "slot"), F.col("shards")))
    )
    counts = thrown.groupBy("source", "blocks", "shard").agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counts.withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0))).select(
        "shard", "source", "blocks", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("count") - 1)).alias("index")
    )
    turn = F.floor(F.col("index") / F.col("blocks"))
    return numbered.select(
        "shard", "source", _permuted(F.col("index") % F.col("blocks"), F.col("blocks"), F.xxhash64("source", turn)).alias("block")
    )


def taken_words(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``key`` and ``taken`` of every document in the mix: its words taken, repeats counted."""
    times = mixed_slots(targets).groupBy(F.col("source").alias("slot_source"), F.col("block").alias("slot_block")).agg(F.count("*").alias("times"))
    # The slots grow with the corpus though they come from a short table of sources,
    # so their size must not be guessed from that table.
    joined = packed_blocks(sizes).join(times.hint("merge"), F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot_block")))
    return joined.groupBy("key").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
