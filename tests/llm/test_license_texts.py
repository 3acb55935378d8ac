"""Whole licenses in texts, with small changes. The prose around them is made up for the test."""

from __future__ import annotations

from marquee.llm.license_scan import NOTICES, PHRASES, _template_pairs, find_licenses
from marquee.llm.license_texts import LICENSE_TEXTS


def test_whole_licenses_are_found_with_small_edits_and_prose_is_not(spark):
    texts, expected = [], []
    for text, label in LICENSE_TEXTS.items():
        words = text.split()
        # The beginning is lost, a word is changed and three are added.
        end = len(words)
        edited = [*words[end // 10 : end // 2], "changed", *words[end // 2 + 1 : end - 9], "and", "so", "on", *words[end - 9 :]]
        texts.append("Some words before. " + " ".join(edited) + " Some words after.")
        expected.append(label)
    prose = (
        "The use of the software in the office is subject to the rules of the house, and any person may obtain a copy of the "
        "list of conditions. In no event will the library be open on Sunday, without any express notice. "
    )
    texts += [prose * 40, " ".join(" ".join(t.split()[:20]) for t in LICENSE_TEXTS if "Permission to use" in t)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["label"]) for r in find_licenses(rows).collect()}
    assert found >= set(enumerate(expected))
    assert {k for k, _ in found} == set(range(len(expected)))


def test_votes_carry_numbers_instead_of_texts(spark):
    templates = _template_pairs(spark.range(1), PHRASES, NOTICES)
    assert dict(templates.dtypes)["template"] == "int"
