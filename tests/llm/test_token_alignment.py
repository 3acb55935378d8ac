"""Token links against a plain comparison of byte ranges, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm.stored import stored
from marquee.llm.token_alignment import (
    SparseRows,
    TokenizerPair,
    add_link_counts,
    align_tokens,
    link_tokens,
    pair_counts,
    row_product,
    summarise_alignments,
)

TEXTS = [
    None, "", " ", "  two  spaces ", "plain words, plain words", "unbelievably internationalised", "▁ is not a space",
    "漢字 ½ ٣ 😀 !!\n\n\ttabs", "<s> <|endoftext|> </s>", "a" * 700, " " * 3000 + "x", "plain words, plain words", "é é naïve",
]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def documents(spark):
    return stored(spark.createDataFrame([(5 * k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs string"), "test")


@pytest.fixture(scope="module")
def expected():
    """Ids, and bytes of the tokens, of every text that both tokenizers spell."""
    first = Tokenizer.from_file(file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    with open(file("byte_bpe_50k.json"), encoding="utf-8") as opened:
        vocabulary = json.load(opened)["model"]["vocab"]
    # The first 256 ids stand for single bytes, the printable ones first.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    values = printable + [b for b in range(256) if b not in printable]
    byte_of = {token: values[k] for token, k in vocabulary.items() if k < 256}

    def piece(k: int) -> bytes:
        text = second.id_to_piece(k)
        return bytes([int(text[3:-1], 16)]) if second.is_byte(k) else text.replace("▁", " ").encode()

    out = {}
    for k, text in enumerate(TEXTS):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        spelled = bool(text) and all(b"".join(s) == (" " + text).encode() for s in sides)
        out[5 * k] = (a, b, *sides) if spelled else ([], [], [], [])
    assert sum(not a for a, *_ in out.values()) == 3  # NULL, empty, and the one with U+2581
    return out


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends[:-1], ends[1:], strict=True))


def test_overlaps_and_shared_groups_equal_a_comparison_of_all_pairs(documents, expected):
    for kind in ("bytes", "groups", "ends"):
        for row in align_tokens(documents, file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model"), kind).collect():
            a_ids, b_ids, a_tokens, b_tokens = expected[row["doc_id"]]
            assert (row["a_ids"], row["b_ids"]) == (a_ids, b_ids)
            a, b = spans(a_tokens), spans(b_tokens)
            cuts = sorted({end for _, end in a} & {end for _, end in b})
            links = []
            for i, (start, end) in enumerate(a):
                for j, (other, stop) in enumerate(b):
                    shared = min(end, stop) - max(start, other)
                    if kind == "groups":
                        shared = int(np.searchsorted(cuts, end) == np.searchsorted(cuts, stop))
                    if shared > 0 and (kind != "ends" or end == stop):
                        links.append((i, j, shared))
            assert [tuple(link) for link in row["links"]] == links


def test_summaries_count_links_over_the_whole_corpus(documents, expected):
    summaries = stored(summarise_alignments(documents, file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model")), "test")
    linked, groups = {}, {}
    for key, (a_ids, b_ids, a_tokens, b_tokens) in expected.items():
        a, b = ({end: k for k, (_, end) in enumerate(spans(tokens))} for tokens in (a_tokens, b_tokens))
        linked[key], groups[key], i, j = [], [], 0, 0
        for cut in sorted(a.keys() & b.keys()):
            groups[key].append(",".join(map(str, a_ids[i : a[cut] + 1])) + "|" + ",".join(map(str, b_ids[j : b[cut] + 1])))
            i, j = a[cut] + 1, b[cut] + 1
            linked[key].append((a_ids[i - 1], b_ids[j - 1]))
    counts = Counter(pair for pairs in linked.values() for pair in pairs)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row in add_link_counts(summaries, pair_counts(summaries)).collect():
        pairs, written = linked[row["doc_id"]], ";".join(groups[row["doc_id"]])
        assert row["n_groups"] == row["n_links"] == len(pairs)
        assert row["n_best"] == sum(counts[p] == highest[p[1]] for p in pairs)
        assert row["count_sum"] == sum(counts[p] for p in pairs)
        assert row["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if written else "")


class Recorder:
    """Passes texts on to a sentencepiece model, and keeps them."""

    def __init__(self, pieces: SentencePieceProcessor):
        self.pieces, self.seen = pieces, []

    def encode(self, texts: list[str], **options) -> list[list[int]]:
        self.seen += texts
        return self.pieces.encode(texts, **options)


def test_words_are_encoded_once_and_as_in_their_text():
    # Made up for the test: white space of all kinds between, before and after the same few words.
    gaps = [" ", "  ", "\n", "\n ", " \n", "\u00a0 ", "\u2003  ", "\u3000 ", "\u0085 ", "' ", " '"]
    texts = [f"{a}word{b}à{a}р{b}漢{a}it's{b}" for a in gaps for b in ["", *gaps]] + ["plain words again " * 500]
    pair = TokenizerPair(file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model"))
    first, second = Tokenizer.from_file(file("byte_bpe_50k.json")), pair.pieces
    pair.pieces = Recorder(second)
    for _ in range(2):
        (found,) = pair.encode(pa.array(texts))
        for k, text in enumerate(texts):
            assert found.a_ids[found.a_first[k] : found.a_first[k + 1]].tolist() == first.encode(" " + text).ids
            assert found.b_ids[found.b_first[k] : found.b_first[k + 1]].tolist() == second.encode(text)
    assert len(pair.pieces.seen) == len(set(pair.pieces.seen))
    assert sum(map(len, pair.pieces.seen)) < sum(map(len, texts)) / 2


def test_no_documents(documents):
    summaries = stored(summarise_alignments(documents.limit(0), file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model")), "test")
    assert add_link_counts(summaries, pair_counts(summaries)).collect() == []


def test_row_product_equals_a_dense_one():
    left, right = np.array([[1, 1, 0], [0, 0, 0], [0, 0, 1]]), np.array([[1, 0], [1, 0], [0, 1]])
    sparse = [SparseRows(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (left, right)]
    rows, columns, values = row_product(*sparse)
    dense = np.zeros((3, 2), int)
    dense[rows, columns] = values
    assert (dense == left @ right).all() and len(values) == 2
    assert [v.tolist() for v in link_tokens(np.zeros(0, int), np.zeros(0, int))] == [[], [], []]
