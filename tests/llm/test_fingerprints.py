"""Fingerprints of very frequent words, and every column of the fingerprint query; texts made up for the tests."""

from __future__ import annotations

import hashlib

import pyarrow as pa

from marquee.llm.fingerprints import likeness, signatures
from marquee.llm.neighbours import in_key_order
from marquee.llm.queries import document_fingerprints


def test_words_count_in_full_however_frequent():
    often = 1 << 20
    texts = ["a " * (often - 1) + "b", "a " * (often * 4) + "b", "a " * (often * 4) + "b"]
    found = signatures(pa.array(texts, pa.large_string()))
    assert likeness(found[1:2], found[2:3])[0] == 1
    assert likeness(found[:1], found[1:2])[0] < 0.5  # a quarter of the weight is shared


def test_edited_texts_end_with_the_next_document(spark, scratch):
    texts = {7: "one two three four", 3: "ÄÖÜß漢字 x" * 3, 12: None, 40: "", 41: "y", 5: "long enough to lend its first letters"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    found = {r["doc_id"]: r for r in document_fingerprints(spark, scratch).collect()}
    order = sorted(texts)
    assert sorted(found) == order
    prints = {}
    for key, after in zip(order, [*order[1:], order[0]], strict=True):
        text, following, row = texts[key] or "", texts[after] or "", found[key]
        changed = len(text) // 4
        edited = text[: len(text) - changed] + following[:changed]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        prints[key] = row["fingerprint"]
        assert row["near_edited"] == 1 or edited != text
    for key, after in zip(order, [*order[1:], order[0]], strict=True):
        samples = [[p[k : k + 4] for k in range(0, len(p), 4)] for p in (prints[key], prints[after], found[key]["edited_fingerprint"])]
        same = [sum(a == b for a, b in zip(samples[0], other, strict=True)) / len(samples[0]) for other in samples[1:]]
        assert (found[key]["near_next"], found[key]["near_edited"]) == tuple(same)


def test_every_row_is_followed_by_the_next_however_large_its_key(spark):
    keys = [*range(-40, 40, 3), *range(1 << 60, (1 << 60) + 90)]  # the last ones differ by less than a double can tell
    rows = spark.createDataFrame([(k,) for k in reversed(keys)], "doc_id long").repartition(5)
    for rows_per_range, most_ranges in ((4, 100), (4, 3), (1000, 100), (1, 1000)):
        parts = in_key_order(rows, "doc_id", rows_per_range, most_ranges).rdd.glom().collect()
        found = {}
        for part in parts:
            for row, after in zip(part, part[1:], strict=False):
                if not row["follows"]:
                    assert row["doc_id"] not in found
                    found[row["doc_id"]] = after["doc_id"]
            assert not part or part[-1]["follows"]
        assert found == dict(zip(keys, [*keys[1:], keys[0]], strict=True))
    assert in_key_order(rows.limit(0), "doc_id").count() == 0
