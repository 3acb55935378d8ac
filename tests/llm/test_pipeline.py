"""Every stage of the corpus pipeline on documents whose columns have the operators' own names.

The texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, keep_good_documents, keep_one_of_near_copies, mix_sources
from marquee.llm.stored import stored

CLASHING = ["kept", "cut", "cut_id", "n_spans", "times", "turn", "score", "quality_score", "rest", "key", "size", "component_id"]


def chinese(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    shared = chinese(0, 40)
    # The same passage after characters that begin alike, so a cut can fall inside one.
    texts = [None, "", "one two", *(chinese(k, 60) + chr(0x4E00 + k) + shared + chr(0x4E40 + k) + chinese(50 + k, 60) for k in range(1, 9)), shared]
    texts += [texts[4], texts[4] + " 完"]
    rows = [(k, t, "ab"[k % 2], len(t or ""), *(f"{c}{k}" for c in CLASHING)) for k, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)), "test")


@pytest.fixture
def labelled(spark, scratch, documents):
    """A folder with a label for each document: texts without Chinese words are junk."""
    rows = [(r["doc_id"], int(len(r["text"] or "") > 10), 0) for r in documents.collect()]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    return scratch


def test_stages_keep_all_columns_and_whole_characters(spark, documents, labelled):
    docs = documents
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, labelled), "test")
        assert docs.columns == documents.columns, name
        rows = docs.collect()
        assert rows, name
        for row in rows:
            assert all(row[c] == f"{c}{row['doc_id']}" for c in CLASHING), name
            assert "�" not in (row["text"] or "")
    encoded = STAGES[-1][1](spark, docs, labelled)
    assert encoded.columns == ["doc_id", "source", "n_tokens", "token_ids"] and encoded.count() == docs.count()


def test_stages_decide_as_stated(spark, documents, labelled):
    good = {r["doc_id"] for r in keep_good_documents(spark, documents, labelled).collect()}
    assert good >= set(range(3, 11)) and 2 not in good
    single = {r["doc_id"] for r in keep_one_of_near_copies(spark, documents, labelled).collect()}
    assert single == set(range(12))  # of the three near copies, the first stays
    cut = {r["doc_id"]: r for r in cut_repeated_passages(spark, documents, labelled).collect()}
    assert set(cut) == set(range(11)) | {13}  # a passage or a copy alone leaves nothing
    assert cut[0]["text"] is None and cut[1]["text"] == "" and cut[3]["text"] == documents.where("doc_id = 3").first()["text"]
    assert all(r["n_chars"] == len(r["text"] or "") for r in cut.values())
    originals = {r["doc_id"]: r["text"] for r in documents.collect()}
    for key in range(4, 11):  # what is left are the text's own two ends
        text, original = cut[key]["text"], originals[key]
        assert len(text) < len(original) - 150
        assert any(text == original[:k] + original[len(original) - len(text) + k :] for k in range(len(text) + 1))
    mixed = [r["doc_id"] for r in mix_sources(spark, documents, labelled).collect()]
    assert 0 not in mixed and 1 not in mixed and len(set(mixed)) > 5


def test_stages_on_no_documents(spark, documents, labelled):
    for name, stage in STAGES:
        assert stage(spark, documents.limit(0), labelled).collect() == [], name
