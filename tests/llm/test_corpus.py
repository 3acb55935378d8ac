"""The corpus operators against brute force, on small tables with odd rows.

All texts, addresses and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_good_documents
from marquee.llm.byte_pairs import BytePairs, add_decoded_bytes, add_token_ids, token_count
from marquee.llm.components import connected_components
from marquee.llm.fingerprints import add_fingerprints, likeness, signatures
from marquee.llm.jaccard_join import divide_skip, jaccard_groups
from marquee.llm.license_scan import find_licenses
from marquee.llm.mixing import MOST_REPEATS, document_sizes, source_targets, taken_words
from marquee.llm.quality import score_quality, train_quality_model
from marquee.llm.queries import page_verdicts
from marquee.llm.repeated_text import WINDOW, _copied_texts, anchored_stretches, blind_trie_groups, cut_repeats
from marquee.llm.stored import stored
from marquee.llm.token_counts import add_token_counts
from marquee.llm.url_filter import filter_urls
from marquee.llm.vector_links import vector_groups

RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, source string, score string, name string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(words)]


def odd_texts() -> list[str | None]:
    """Empty, white, tiny and long texts, repeats, near copies and shared passages."""
    long = prose(1, 400)
    near = [*long[:200], "changed", *long[201:]]
    passage = " ".join(prose(2, 60))
    return [
        None, "", " \n\t ", "one", "One two", "one two", " ".join(long), " ".join(near), " ".join(long),
        " ".join(prose(3, 30)) + " " + passage, passage + "\n" + " ".join(prose(4, 30)), passage * 3,
        "a" * 500, "<|endoftext|> it's we'll  x\n\n y'", "漢字 ½ ٣ 😀 !!", "All Rights reserved. CC-BY, cc by",
    ]


@pytest.fixture(scope="module")
def documents(spark):
    """The odd texts, with columns whose names the operators use themselves."""
    rows = [(i * 3 - 5, t, [None, "a", "b"][i % 3], "x", None) for i, t in enumerate(odd_texts())]
    return stored(spark.createDataFrame(rows, SCHEMA), "test")


def texts_of(documents) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


def test_tokens_equal_the_libraries_and_decode_to_the_text(documents):
    tiktoken, tokenizers = pytest.importorskip("tiktoken"), pytest.importorskip("tokenizers")
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=BytePairs(tokenizer(RANKS)).ranks, special_tokens={})
    counter = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = add_decoded_bytes(add_token_ids(documents, tokenizer(RANKS)), tokenizer(RANKS)).withColumn("n", token_count())
    for row in add_token_counts(found, tokenizer("byte_bpe_50k.json")).collect():
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode() and row["n"] == len(row["token_ids"]) / 4
        assert row["n_tokens"] == len(counter.encode(text, add_special_tokens=False).ids)


def test_random_texts_tokenise_as_in_the_library():
    tiktoken = pytest.importorskip("tiktoken")
    pairs = BytePairs(tokenizer(RANKS))
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(5)
    parts = [*"ab sreltdm'''  \n\t12!?é漢½", "'ll", "'re", "\x85", "\xa0", "　", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    from marquee.llm.texts import text_chunks

    found = [ids for _, data, offsets in text_chunks(pa.array(texts), 5000) for ids in pairs.encode_chunk(data, offsets)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [own.encode_ordinary(t) for t in texts]


def test_fingerprints_estimate_the_weighted_jaccard_similarity(documents):
    base = prose(7, 2000)
    texts = [" ".join(base[k:] + prose(8, k)) for k in range(0, 2000, 100)]
    found = signatures(pa.array(texts))
    bags = [Counter(t.split()) for t in texts]
    true = [sum((bags[0] & b).values()) / sum((bags[0] | b).values()) for b in bags]
    assert np.abs(np.mean(likeness(found[:1].repeat(len(found), 0), found) - true)) < 0.05
    prints = {r["doc_id"]: r["fingerprint"] for r in add_fingerprints(documents).collect()}
    texts = texts_of(documents)
    assert all(prints[a] == prints[b] for a in texts for b in texts if texts[a] == texts[b])


def test_equal_texts_are_searched_once(spark):
    rows = spark.createDataFrame([(4, "é" * 60), (2, "é" * 60), (3, "b" * 100), (5, "short"), (6, "short"), (7, "")], "doc_id long, text string")
    firsts, copies = _copied_texts(rows)
    assert {r["first_id"] for r in firsts.collect()} == {2, 3}
    assert [tuple(r) for r in copies.collect()] == [(4, 0, 120)]


def test_repeats_are_cut_as_by_brute_force(documents):
    seen, expected = set(), {}
    for key, text in sorted(texts_of(documents).items()):
        raw, gone = text.encode(), set()
        for k in range(len(raw) - WINDOW + 1):
            if raw[k : k + WINDOW] in seen:
                gone.update(range(k, k + WINDOW))
            seen.add(raw[k : k + WINDOW])
        expected[key] = (bytes(b for k, b in enumerate(raw) if k not in gone), len([k for k in gone if k - 1 not in gone]))
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in cut_repeats(documents).collect()}
    assert found == expected


def test_runs_of_windows_are_the_same_wherever_a_text_stands():
    text = np.frombuffer((" ".join(prose(9, 9000)) + "-" * 300).encode(), np.uint8)
    alone = anchored_stretches(text, np.array([0, len(text)]))
    for before in (1, 99, 12345):
        data = np.concatenate([np.full(before, 97, np.uint8), text, text[:50]])
        found = anchored_stretches(data, np.array([0, before, before, before + len(text), len(data)]))
        second = found["text"] == 2
        assert all((found[k][second] - before == alone[k]).all() for k in ("first", "last", "at"))
    assert (alone["last"][:-1] + 1 == alone["first"][1:]).all() and alone["last"][-1] == len(text) - WINDOW
    assert (alone["at"] >= alone["last"]).all() and (alone["at"] + 32 <= alone["first"] + WINDOW).all()


def test_finding_runs_takes_less_memory_than_a_number_per_byte():
    data = np.random.default_rng(1).integers(0, 256, 1 << 20, np.uint8)
    tracemalloc.start()
    anchored_stretches(data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(data)


def test_blind_tries_order_and_group_strings():
    rng = random.Random(3)
    strings = [bytes(rng.choices(b"\x00ab", k=6)) for _ in range(500)]
    groups = blind_trie_groups(strings)
    assert [strings[g[0]] for g in groups] == sorted(set(strings))
    assert all(strings[k] == strings[g[0]] for g in groups for k in g) and sum(map(len, groups)) == 500


def shingle_sets(texts: dict[int, str], n: int) -> dict[int, set]:
    out = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        out[key] = {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, min(len(words), 1)))}
    return out


def groups_by_hand(sets: dict[int, set], similarity: int) -> dict[int, int]:
    """The smallest id that links lead to, comparing every two sets."""
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize(("words", "similarity"), [(3, 90), (5, 80)])
def test_near_copies_are_grouped_as_by_brute_force(spark, words, similarity):
    rng, texts = random.Random(words), odd_texts()
    for group in range(6):
        base = prose(100 + group, rng.choice([12, 60, 200]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], SCHEMA)
    sets = shingle_sets({k: t or "" for k, t in enumerate(texts)}, words)
    group = groups_by_hand(sets, similarity)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups(rows, words, similarity).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}


def test_documents_that_meet_by_chance_are_compared_once_at_most(spark, monkeypatch):
    rng, few, texts = random.Random(5), prose(6, 16), [None, "", "one"]
    for _ in range(60):
        text = [rng.choice(few) for _ in range(rng.randint(30, 90))]
        texts += [" ".join(text), " ".join([*text, *rng.choices(few, k=rng.randint(0, 6))])]
    kept = {"postings": []}

    def noted(rows, purpose):
        kept.setdefault(purpose, []).append(stored(rows, purpose))
        return kept[purpose][-1]

    monkeypatch.setattr("marquee.llm.jaccard_join.stored", noted)
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_groups(rows, 3, 90).collect()}
    assert found == groups_by_hand(shingle_sets({k: t or "" for k, t in enumerate(texts)}, 3), 90)
    in_lists, across_groups = ([len(set(r[1])) for r in p.groupBy("shingle").agg(F.collect_set("doc_id")).collect()] for p in kept["postings"][:2])
    assert min(in_lists) == 2 and min(across_groups) > 2


def test_divide_skip_finds_exactly_the_candidates_with_enough_overlap():
    rng = random.Random(9)
    for _ in range(200):
        query = sorted(rng.sample(range(60), 40))
        others = {k: sorted({*rng.sample(query, rng.randint(25, 40)), *rng.sample(range(60, 90), rng.randint(0, 6))}) for k in range(8)}
        expected = [k for k, o in others.items() if 100 * len({*o} & {*query}) >= 80 * len({*o} | {*query})]
        assert divide_skip(query, others, 80) == expected


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 130)} | {200: 200, 201: 200}


def test_vectors_link_by_cosine_within_their_label(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 64))
    vectors = [b + rng.normal(size=64) * 0.03 for b in base for _ in range(6)] + [base[0], base[0], base[0] * 2]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 64, 0), (902, [float("nan")] * 64, 0), (903, [None] * 64, 0), (904, base[0].tolist(), None), (905, [], 0)]
    found = {r["vec_id"]: r for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    exact = same.sum(axis=1) - 1
    counts = np.array([found[k]["n_links"] for k in range(len(unit))])
    assert (counts <= exact).all() and counts.sum() >= 0.9 * exact.sum() > 0
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k for k in range(900, 906))


def test_vectors_just_above_the_cosine_link(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.9801, 0.99, size=(len(base), 1))
    near = cosine * base + np.sqrt(1 - cosine**2) * aside
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.concatenate([base, near]))]
    found = {r["vec_id"]: r for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    linked = [found[k + len(base)]["component_id"] == k and found[k]["n_links"] == 1 for k in range(len(base))]
    assert np.mean(linked) > 0.99


def test_large_index_entries_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.vector_links.BLOCK_ROWS", 8)
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(3, 64)), 40, axis=0) + rng.normal(size=(120, 64)) * 0.05
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    found = {r["vec_id"]: r["n_links"] for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {k: 39 for k in range(120)}


def test_mix_meets_its_targets(spark, documents):
    rows = [(k, " ".join(["w"] * (k % 97 + 50)), "abc"[k % 3] if k % 11 else None, None, None) for k in range(1500)]
    for table in (documents, spark.createDataFrame(rows, SCHEMA)):
        sizes = document_sizes(table)
        targets = source_targets(sizes)
        size = {r["key"]: (r["source"], r["size"]) for r in sizes.collect()}
        taken = {r["key"]: r["taken"] for r in taken_words(sizes, targets).collect()}
        assert all(t <= MOST_REPEATS * size[k][1] for k, t in taken.items())
        goals = {r["source"]: r["target"] for r in targets.collect()}
        assert sum(goals.values()) == pytest.approx(sum(n for _, n in size.values()))
    for source, goal in goals.items():
        assert sum(t for k, t in taken.items() if size[k][0] == source) == pytest.approx(goal, rel=0.02)


def test_licenses_are_found_whole_and_with_small_changes(spark, documents):
    texts = [
        "x Released, under the fine MIT license y", "General public\nlicense; ALL RIGHTS RESERVED", "general license public", None,
    ]
    rows = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], SCHEMA)
    found = {(r["doc_id"], r["label"], r["exact"], r["start"]) for r in find_licenses(rows).collect()}
    assert found == {(0, "mit", False, 1), (1, "gpl", True, 0), (1, "reserved", True, 3)}
    assert {r["start"] for r in find_licenses(documents).where("exact").collect()} == {0, 3, 5}


def test_notices_with_several_words_added_in_one_place_are_found(spark):
    notice = "released under the mit license"
    texts = [
        "Released under the terms of the MIT license", "released under the very same terms the MIT license",
        f"{notice} or under the {notice} and under the {notice}", "under the sun under the moon under the sea under the sky",
    ]
    rows = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], SCHEMA)
    assert {(r["doc_id"], r["label"]) for r in find_licenses(rows).collect()} == {(k, "mit") for k in range(3)}


def test_longest_rule_wins_and_lists_are_exact(spark):
    urls = [
        "http://A.example.org/x", "http://example.org/es/1?q", "https://example.org/en/12#a", "ftp://b.net/p/", "http://b.net/p?x",
        "http://b.net/q", "nothing", "", None, "http://badexample.org/es/", "http://org",
    ]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    listed = spark.createDataFrame([("=b.net/p",), ("=b.net/p",), (None,)], "key string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r["rule"], r["verdict"]) for r in filter_urls(pages, rules, listed).orderBy("page_id").collect()]
    assert found == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "block"), (None, "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow"), (None, "allow"),
    ]


def test_first_of_several_copies_of_a_page_is_allowed(spark, scratch):
    urls = [
        "http://a.net/x?utm_source=feed", "https://a.net/x/", "http://a.net/x?page=2", "http://a.net/x?page=2&utm_source=feed#top",
        "http://a.net/x?page=3", "http://a.net/y", "http://a.com/de/1", "http://a.com/fr/1", "http://a.com/fr/1", None, None,
    ]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    found = {r["page_id"]: r["verdict"] for r in page_verdicts(spark, scratch).collect()}
    assert len(found) == len(urls) and {k for k, v in found.items() if v == "block"} == {1, 3, 6}


def test_quality_is_learned_for_texts_not_seen_before(spark, documents):
    good = [(k, " ".join(prose(k, 60)), None, None, None) for k in range(300)]
    junk = [(k, " ".join(w + "$$$" for w in prose(k, 60)), None, None, None) for k in range(300, 600)]
    table = spark.createDataFrame(good + junk, SCHEMA)
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(600) if k % 4] + [(1, None), (9999, 1)], "doc_id long, quality int")
    weights = train_quality_model(table, labels)
    held_out = score_quality(table, weights).where("doc_id % 4 = 0").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] < 300) for r in held_out]) > 0.97
    scores = {r["doc_id"]: r["score"] for r in score_quality(documents, weights).collect()}
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores.values())
    none = train_quality_model(table, labels.limit(0))
    assert {r["score"] for r in score_quality(documents, none).collect()} == {0.5}


def test_all_documents_stay_without_usable_labels(spark, documents, scratch):
    spark.createDataFrame([(9999, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert keep_good_documents(spark, documents, scratch).count() == documents.count()


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    assert cut_repeats(none).count() == jaccard_groups(none).count() == find_licenses(none).count() == 0
    sizes = document_sizes(none)
    assert taken_words(sizes, source_targets(sizes)).count() == 0
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(pages, {"org/": "allow"}, spark.createDataFrame([], "key string")).count() == 0
    assert add_token_ids(none, tokenizer(RANKS)).count() == add_fingerprints(none).count() == 0
