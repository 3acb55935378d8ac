"""Link near-equal vectors with codes from iterative quantisation.

A rotation is learned that makes the signs of the rotated, principal components
a good and balanced binary code (Gong and Lazebnik, "Iterative Quantization",
2011). Codes are cut into four parts, each an index of its own. Every vector is
also looked up with any one bit of a part flipped, so two codes that differ in
seven bits or fewer always meet: one part at least differs in no more than one
bit. Vectors that meet in an index are compared by their true cosine. Links of
vectors whose codes differ more can be missed, at a cosine of 0.98 less than one
in a hundred.

Equal vectors are compared once, whatever their number. Large index entries are
cut into blocks, and every pair of blocks is a task of its own that returns one
row per vector, not per pair.

Defined cases: vectors are compared within their label only. A vector links with
nothing if it or its label is NULL, if it is all zero, or if a component is
NULL, NaN or infinite. Vector ids are unique and not NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.stored import stored

TRAINING_ROWS = 10_000
PARTS = 4
PART_BITS = 16
BLOCK_ROWS = 512
SMALL_ENTRY = 16  # rows of an index entry
ROWS_PER_TASK = 20_000
_ROUNDS = 50


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled down first, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def learn_rotation(vectors: np.ndarray, bits: int = PARTS * PART_BITS, seed: int = 7) -> np.ndarray:
    """A matrix whose product with a unit vector has the code's bits as its signs."""
    rows, size = vectors.shape
    _, _, axes = np.linalg.svd(np.vstack([vectors, np.zeros((max(size - rows, 0), size))]), full_matrices=False)
    random = np.random.default_rng(seed)
    # Short vectors have fewer axes than the code has bits; random mixtures of them fill it up.
    principal = axes[:bits].T if size >= bits else axes.T @ np.linalg.qr(random.normal(size=(bits, bits)))[0][:size]
    projected = vectors @ principal
    rotation = np.linalg.qr(random.normal(size=(bits, bits)))[0]
    for _ in range(_ROUNDS):
        u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return principal @ rotation


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the vectors of one block, or of one block and another, of an index entry."""
    first = rows.iloc[0]
    x = np.array(rows["unit"].tolist())
    linked = x @ x.T >= cosine
    codes = np.array(rows["parts"].tolist())
    for earlier in range(first["part"]):  # such pairs meet in an earlier index
        linked &= np.bitwise_count(codes[:, None, earlier] ^ codes[None, :, earlier]) > 1
    own = rows["own"].to_numpy()
    linked &= own[:, None] | own[None, :]  # two that are only looked up here meet elsewhere, if at all
    if first["low"] != first["high"]:  # pairs inside a block have a task of their own
        linked &= rows["block"].to_numpy()[:, None] != rows["block"].to_numpy()[None, :]
    np.fill_diagonal(linked, False)
    ids = rows["vec_id"].to_numpy()
    # The smallest id that links lead to inside the block keeps it connected.
    reached, before = ids.copy(), None
    none = np.iinfo(np.int64).max
    while before is None or (reached != before).any():
        before = reached
        reached = np.minimum(before, np.where(linked, before[None, :], none).min(axis=1))
    found = pd.DataFrame({"vec_id": ids, "links": linked @ rows["copies"].to_numpy(), "joined": reached})
    return found[found["links"] > 0]


def _compare_entries(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links inside many index entries: small ones are compared together, larger ones each for itself."""
    entry = rows.groupby(["label", "part", "bits", "low", "high"], sort=False).ngroup().to_numpy()
    order = np.argsort(entry, kind="stable")
    rows, entry = rows.iloc[order].reset_index(drop=True), entry[order]
    sizes = np.bincount(entry)
    ends = np.cumsum(sizes)
    large = np.flatnonzero(sizes > SMALL_ENTRY)
    found = [_compare(rows.iloc[ends[k] - sizes[k] : ends[k]].reset_index(drop=True), cosine) for k in large]

    small = sizes[entry] <= SMALL_ENTRY
    rows, entry = rows[small], entry[small]
    if len(rows):
        x, codes = np.array(rows["unit"].tolist()), np.array(rows["parts"].tolist())
        ids, copies, part, own, block = (rows[c].to_numpy() for c in ("vec_id", "copies", "part", "own", "block"))
        cut = (rows["low"] != rows["high"]).to_numpy()
        for step in range(1, SMALL_ENTRY):  # each row with the one so many places after it
            a = np.flatnonzero(entry[:-step] == entry[step:])
            b = a + step
            keep = (own[a] | own[b]) & (~cut[a] | (block[a] != block[b]))
            for earlier in range(PARTS - 1):
                keep &= (part[a] <= earlier) | (np.bitwise_count(codes[a, earlier] ^ codes[b, earlier]) > 1)
            a, b = a[keep], b[keep]
            linked = np.einsum("ij,ij->i", x[a], x[b]) >= cosine
            a, b = a[linked], b[linked]
            found += [pd.DataFrame({"vec_id": ids[i], "links": copies[j], "joined": ids[j]}) for i, j in ((a, b), (b, a))]
    return pd.concat([pd.DataFrame({"vec_id": [], "links": [], "joined": []}, dtype=np.int64), *found])


def vector_groups(
    vectors: DataFrame, cosine: float = 0.98, vector: str = "embedding", label: str = "label", key: str = "vec_id"
) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every vector.

    ``n_links`` counts the other vectors with at least that ``cosine``;
    ``component_id`` is the smallest id that links lead to, the vector's own included.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    infinite = float("inf")
    usable = F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) & F.exists("vector", lambda x: x != 0)
    named = stored(
        rows.where(usable).select("vec_id", "label", F.size("vector").alias("size"), "vector", F.sha2(F.to_json(F.struct("vector")), 256).alias("name")), "vectors"
    )
    # One of each set of equal vectors stands for all of them.
    classes = stored(
        named.groupBy("label", "size", "name").agg(F.min_by("vector", "vec_id").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")),
        "classes",
    )
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).select("vector").toPandas()["vector"]
    if not len(sample):
        return rows.select(F.col("vec_id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sizes = {len(v) for v in sample}
    rotations = {}
    for size in sizes:
        known = np.array([v for v in sample if len(v) == size])
        rotations[size] = learn_rotation(_units(known))
    learned = vectors.sparkSession.sparkContext.broadcast(rotations)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            units = [_units(v) for v in batch["vector"]]
            for size, places in batch.groupby("size").indices.items():
                # Lengths absent from the sample are rare; the signs of their own components are their code.
                turn = learned.value.get(size, np.eye(size, PARTS * PART_BITS))
                bits = np.array([units[k] for k in places]) @ turn >= 0
                packed = np.packbits(bits, axis=1).view(">u2").astype(np.int64)
                parts += zip(places, packed.tolist(), strict=True)
            yield batch.assign(unit=units, parts=[p for _, p in sorted(parts)])[["vec_id", "label", "size", "copies", "unit", "parts"]]

    label_type = dict(rows.dtypes)["label"]
    coded = stored(classes.mapInPandas(encode, f"vec_id long, label {label_type}, size int, copies long, unit array<double>, parts array<long>"), "codes")
    entry = ["label", "size", "part", "bits"]
    indexed = coded.select("vec_id", "label", "size", F.posexplode("parts").alias("part", "bits"))
    # Of two codes that differ in one bit, the one that has it is looked up where the other stands.
    flips = F.array(*(F.lit(1 << k).cast("long") for k in range(PART_BITS)))
    flipped = F.transform(F.filter(flips, lambda f: F.col("bits").bitwiseAND(f) != 0), lambda f: F.col("bits").bitwiseXOR(f))
    looked_up = indexed.withColumn("bits", F.explode(flipped))
    met = indexed.withColumn("own", F.lit(True)).unionByName(looked_up.withColumn("own", F.lit(False)))
    full = stored(
        met.groupBy(*entry)
        .agg(F.count_if("own").alias("owners"), F.count_if(~F.col("own")).alias("guests"))
        .where("owners > 0 AND owners + guests > 1"),
        "entries",
    )
    # Large entries are cut into blocks of owners, then blocks of guests, which need no comparison among themselves.
    large = F.col("owners") + F.col("guests") > BLOCK_ROWS
    owner_blocks = F.when(large, F.ceil(F.col("owners") / BLOCK_ROWS)).otherwise(1)
    guest_blocks = F.when(large, F.ceil(F.col("guests") / BLOCK_ROWS)).otherwise(0)
    own_block = F.pmod(F.xxhash64("vec_id"), "owner_blocks")
    guest_block = F.when(F.col("guest_blocks") > 0, F.col("owner_blocks") + F.pmod(F.xxhash64("vec_id"), "guest_blocks")).otherwise(0)
    last = F.when(F.col("own"), F.col("owner_blocks") + F.col("guest_blocks")).otherwise(F.col("owner_blocks")) - 1
    placed = (
        met.join(full.select(*entry, owner_blocks.alias("owner_blocks"), guest_blocks.alias("guest_blocks")), entry)
        .withColumn("block", F.when(F.col("own"), own_block).otherwise(guest_block))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .select("vec_id", "part", "bits", "own", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    # Entries are compared many in a task; every one of them lies in one task as a whole.
    members = F.col("owners") + F.col("guests")
    tasks = max(1, (full.agg(F.sum(members * F.ceil(members / BLOCK_ROWS))).first()[0] or 0) // ROWS_PER_TASK)
    task = F.pmod(F.xxhash64(*entry, "low", "high"), F.lit(tasks))
    compared = stored(
        placed.join(coded, "vec_id")
        .groupBy("size", task.alias("task"))
        .applyInPandas(lambda rows: _compare_entries(rows, cosine), "vec_id long, links long, joined long"),
        "compared",
    )
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(compared, "vec_id", "joined")
    of_class = (
        classes.select("label", "size", "name", "copies", "vec_id")
        .join(links, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            "label", "size", "name",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    known = named.select("vec_id", "label", "size", "name").join(of_class, ["label", "size", "name"]).select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        F.col("vec_id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
