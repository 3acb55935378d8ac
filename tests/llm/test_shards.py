"""Shards of nearly equal size, on texts made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from marquee.llm.shards import ROW_BYTES, shard_plan, write_shards
from marquee.llm.stored import stored

SCHEMA = "doc_id long, text string, shard string, size string"


@pytest.fixture(scope="module")
def documents(spark):
    """Texts of very different lengths; a third are copies of one, and some are missing."""
    rng = random.Random(3)
    texts = [None, "", "é漢", *("same text " * 9 for _ in range(300)), *("x" * int(2 ** rng.uniform(0, 11)) + str(k) for k in range(600))]
    return stored(spark.createDataFrame([(3 * k - 7, t, "x", None) for k, t in enumerate(texts)], SCHEMA).repartition(5), "test")


def in_shards(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    return shards


@pytest.mark.parametrize("range_rows", [1 << 20, 20])
def test_shards_are_even_and_hold_every_document_once(documents, range_rows):
    plan = shard_plan(documents, 7, range_rows=range_rows).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in documents.collect()}
    assert sorted(r["doc_id"] for r in plan) == sorted(texts)
    assert all(r["size"] == len(texts[r["doc_id"]]) + ROW_BYTES and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]]) for r in plan)
    shards = in_shards(plan)
    assert set(shards) == set(range(7))
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in plan) and max(sizes) < 1.05 * min(sizes)
    assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_copies_lie_side_by_side_and_reruns_agree(documents):
    plan = shard_plan(documents, 7).collect()
    copies = zlib.crc32(b"same text " * 9)
    runs = 0
    for rows in in_shards(plan).values():
        slots = sorted(r["slot"] for r in rows if r["text_crc32"] == copies)
        runs += sum(b - a > 1 for a, b in zip(slots, slots[1:], strict=False)) + bool(slots)
    assert runs <= 3  # the copies fill a few neighbouring shards' ends
    again = shard_plan(documents.repartition(11), 7).collect()
    assert {tuple(r) for r in plan} == {tuple(r) for r in again}


def test_documents_larger_than_a_shard_get_one_for_themselves(spark):
    rows = [(k, "a" * n) for k, n in enumerate([9000, 5000, *range(100)])]
    shards = in_shards(shard_plan(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect())
    assert sorted(len(rows) for rows in shards.values())[:2] == [1, 1]
    left = [sum(r["size"] for r in rows) for rows in shards.values() if len(rows) > 1]
    assert len(left) == 2 and max(left) - min(left) < 232


def test_fewer_documents_than_shards_and_none(spark):
    schema = "doc_id long, text string"
    assert len({r["shard"] for r in shard_plan(spark.createDataFrame([(1, "a"), (2, None)], schema), 5).collect()}) == 2
    assert shard_plan(spark.createDataFrame([], schema), 5).collect() == []


def test_written_shards_hold_the_documents_in_order(spark, documents, scratch):
    plan = stored(shard_plan(documents, 3), "plan")
    write_shards(documents, plan, scratch + "/shards")
    for shard in range(3):
        expected = [r["doc_id"] for r in plan.where(f"shard = {shard}").orderBy("slot").collect()]
        written = spark.read.parquet(f"{scratch}/shards/shard={shard}")
        assert written.columns == ["doc_id", "text", "size", "slot"]
        assert [r["doc_id"] for r in written.orderBy("slot").collect()] == expected
