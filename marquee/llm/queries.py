"""Each corpus operator applied to its whole table.

Every function takes the session and the folder that holds the tables as
Parquet, and returns one row per document, page or vector.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import add_decoded_bytes, add_token_ids, token_count
from marquee.llm.fingerprints import fingerprint_strings, likeness, signatures
from marquee.llm.jaccard_join import jaccard_groups
from marquee.llm.license_scan import find_licenses, word_array
from marquee.llm.mixing import document_sizes, source_targets, taken_words
from marquee.llm.neighbours import in_key_order
from marquee.llm.quality import score_quality, train_quality_model
from marquee.llm.repeated_text import cut_repeats
from marquee.llm.shards import shard_plan
from marquee.llm.stored import read_table, stored
from marquee.llm.token_alignment import add_link_counts, pair_counts, summarise_alignments
from marquee.llm.token_counts import add_token_counts
from marquee.llm.url_filter import canonical_with_query, filter_urls
from marquee.llm.vector_links import vector_groups
from marquee.llm.whitening import whiten

KEEP_SCORE = 0.7
TOKEN_LIMIT = 512
SHARDS = 40
ROWS_AT_ONCE = 1024  # fingerprinted together

# Which parts of which sites a crawl keeps.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model that never saw the held-out quarter.

    ``held_out`` marks documents whose labels were not learned from;
    ``predicted`` is 1 for scores of 0.7 or more.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = train_quality_model(documents, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(documents, weights).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def _fingerprint_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Fingerprints of all rows but the last, and of their texts edited with the row after them."""
    texts = [t or "" for t in rows["text"]]
    own, following = texts[:-1], texts[1:]
    edited = []
    for text, after in zip(own, following, strict=True):
        changed = len(text) // 4
        edited.append(text[: len(text) - changed] + after[:changed])
    found = signatures(pa.array(texts, pa.large_string()))
    found_edited = signatures(pa.array(edited, pa.large_string()))
    compared = pd.DataFrame(
        {
            "doc_id": rows["doc_id"].to_numpy()[:-1],
            "n_chars": [len(t) for t in own],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": fingerprint_strings(found[:-1]),
            "edited_fingerprint": fingerprint_strings(found_edited),
            "near_edited": likeness(found[:-1], found_edited),
            "near_next": likeness(found[:-1], found[1:]),
        }
    )
    return compared[~rows["follows"].to_numpy(bool)[:-1]]


def _fingerprint_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprints of documents in order; the last one of each batch waits for its next document."""
    waiting = None
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.iloc[first : first + ROWS_AT_ONCE]
            rows = part if waiting is None else pd.concat([waiting, part])
            waiting = rows.iloc[-1:]
            yield _fingerprint_pairs(rows)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and show how the fingerprint follows a change of its text.

    The edited text ends with the beginning of the next document instead of its
    own last quarter. ``near_edited`` and ``near_next`` compare the document's
    fingerprint with that of its edited text and of the next document.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return in_key_order(documents, "doc_id").mapInPandas(
        _fingerprint_stream,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def _tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids and back, with a checksum of either.

    ``decoded_sha256`` equals the checksum of the text's own UTF-8 bytes.
    """
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return add_decoded_bytes(add_token_ids(documents, ranks), ranks).select(
        "doc_id",
        token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's bytes and tokens, and mark those over 512 tokens."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return add_token_counts(documents, _tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with the license phrases and notices in its text.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of whole
    phrases; ``score`` is the best share of a template that the text has.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    exact = F.col("exact")
    labels = (
        find_licenses(documents)
        .groupBy("doc_id")
        .agg(
            F.count(F.when(exact, 1)).alias("n_base"),
            F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max("share").alias("score"),
        )
    )
    words = documents.select("doc_id", F.size(word_array("text")).cast("long").alias("n_words"))
    return words.join(labels, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents' sources to weights of 1, 2 and 3 in turn.

    Shows for every document its size, its source's size and target, and how
    many of its words the mix takes.
    """
    sizes = document_sizes(read_table(spark, folder, "documents"))
    targets = stored(source_targets(sizes), "targets")
    of_source = targets.withColumnRenamed("source", "target_source")
    return (
        sizes.join(of_source, F.col("source").eqNullSafe(F.col("target_source")))
        .join(taken_words(sizes, targets), "key", "left")
        .select(F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the site rules.

    A page that no rule fits is blocked if a page of smaller id has the same
    canonical URL, with the same query parameters that select a page.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    copies = pages.groupBy(canonical_with_query("url").alias("key")).agg(F.min("page_id").alias("kept"), F.count("*").alias("pages"))
    return filter_urls(pages, SITE_RULES, copies.where("pages > 1 AND key IS NOT NULL").select("key", "kept"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(read_table(spark, folder, "documents"), words=3, similarity=90)


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings of each label that point the same way; ``kept`` marks one of each group."""
    groups = vector_groups(read_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut from every document what an earlier document, or an earlier place in it, already says."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut_repeats(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how two tokenizers cut every document, and how usual each pairing of their tokens is.

    Tokens that end at the same byte are linked. ``n_best`` counts the links
    whose first token is the second's most frequent partner in the corpus;
    ``count_sum`` adds up how often each link's two ids are linked anywhere.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    files = _tokenizer_file("byte_bpe_50k.tiktoken"), _tokenizer_file("piece_bpe_32k.model")
    summaries = stored(summarise_alignments(documents, *files), "alignments")
    return add_link_counts(summaries, pair_counts(summaries)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of nearly equal size in bytes.

    ``law`` names what the shards keep equal. Another number of shards moves
    documents between all of them, so ``grown_shard`` is NULL.
    """
    return shard_plan(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings' first eight whitened components, one row per vector and component."""
    found = whiten(read_table(spark, folder, "embeddings"))
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")
    return found.select("vec_id", "n", "deviation", "identity_error", component).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "found.whitened", "found.explained", "identity_error"
    )
