"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``run`` applies the stages in order. Each works on all that the one before it
kept, which is written as Parquet and read again, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import add_token_ids, token_count
from marquee.llm.jaccard_join import jaccard_groups
from marquee.llm.mixing import document_sizes, source_targets, taken_words
from marquee.llm.quality import score_quality, train_quality_model
from marquee.llm.repeated_text import cut_repeats
from marquee.llm.stored import read_table, stored

LEAST_QUALITY = 0.7


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all else as one column, so that no column's name meets one that an operator adds."""
    rest = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("rest"))


def _unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from packed ``rows``, with the ``changed`` ones replaced."""
    own = {c: F.col(c if c in ("doc_id", "text") else f"rest.`{c}`") for c in docs.columns}
    return rows.select(*(changed.get(c, value).alias(c) for c, value in own.items()))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier learned from ``labels`` holds for junk.

    All documents stay if there is nothing to learn from, as when no label
    belongs to a document with text. NULL and empty texts are scored like others.
    """
    weights = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    if not weights[:-1].any():  # the last one is the same for all texts
        return docs
    scored = score_quality(_packed(docs), weights)
    return _unpacked(scored.where(F.col("score") >= LEAST_QUALITY), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, keep the one of smallest id.

    Documents without words are no copies of each other; all stay.
    """
    kept = jaccard_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go.

    Documents that had no text to begin with stay as they are.
    """
    cut = cut_repeats(_packed(docs), whole_characters=True)
    changed = F.col("n_spans") > 0
    text = F.when(changed, F.col("kept").cast("string")).otherwise(F.col("text"))
    left = cut.where(~changed | (F.octet_length("kept") > 0))
    if "n_chars" not in docs.columns:
        return _unpacked(left, docs, text=text)
    n_chars = F.when(changed, F.length(text).cast("long")).otherwise(F.col("rest.n_chars"))
    return _unpacked(left, docs, text=text, n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words.

    A document stands in the mix as often as its words are taken; a remainder
    adds it once more with that probability. Documents without words add
    nothing to a mix of words and are left out.
    """
    sizes = document_sizes(docs)
    taken = taken_words(sizes, stored(source_targets(sizes), "targets")).join(sizes.select("key", "size"), "key")
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20)
    times = taken.select("key", F.floor(F.col("taken") / F.col("size") + chance).alias("times")).where("times > 0")
    repeated = _packed(docs).join(times, F.col("doc_id") == F.col("key")).withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return _unpacked(repeated, docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, packed as 32-bit integers; none for a NULL or empty text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return add_token_ids(docs.select("doc_id", "source", "text"), ranks).select("doc_id", "source", token_count().alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
