"""Find license notices in texts by diagonal voting.

Every two neighbouring words of a text are hashed and joined to the places
where the same two words stand in a template. A hit at word p of the text and
word q of the template votes for the diagonal p - q. A whole phrase puts all its
votes on one diagonal; a notice with words added or left out spreads them over
neighbouring ones, which are counted together. A span counts as the template if
it has enough of the template's word pairs and is at most about twice as long.

Everything runs as DataFrame expressions. Only votes are shuffled, summed per
task first; they name their template by its number, not by its text.

Defined cases: a NULL or empty text has no words and no labels. Of equal texts
each gets the same labels. A template needs two words at least.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.license_texts import LICENSE_TEXTS

# Phrases that count wherever their words stand together, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices and licenses that may differ in some words, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    **LICENSE_TEXTS,
}

SHARE = 0.75  # of a notice's word pairs that a span must have
SHIFT = 16  # words that may be added to a notice, or left out

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: str) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters; none for NULL."""
    words = F.array_remove(F.split(F.lower(F.col(text)), _BETWEEN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _pairs(words: str) -> Column:
    """Hashes of every two neighbouring words; the last word is hashed alone and matches nothing."""
    return F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))


def _template_pairs(documents: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template and word pair: its hash, place, and the template's number, label and kind."""
    rows = [(" ".join(re.findall(r"\w+", text.lower())), label, exact) for found, exact in ((phrases, True), (notices, False)) for text, label in found.items()]
    rows = [(number, *row) for number, row in enumerate(dict.fromkeys(rows))]
    templates = documents.sparkSession.createDataFrame(rows, "template int, phrase string, label string, exact boolean")
    return (
        templates.withColumn("words", F.split("phrase", " "))
        .select("template", "label", "exact", (F.size("words") - 1).alias("pairs"), F.posexplode(_pairs("words")).alias("at", "pair"))
        .where("at < pairs")
    )


def find_licenses(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """One row per license span: ``key``, ``label``, ``exact``, ``start`` and ``share``.

    ``start`` is the span's first word, from 0; ``share`` the part of the
    template's word pairs that it has, 1 for phrases.
    """
    hits = (
        documents.select(F.col(key).alias("key"), word_array(text).alias("words"))
        .select("key", F.posexplode(_pairs("words")).alias("word", "pair"))
        .join(F.broadcast(_template_pairs(documents, phrases, notices)), "pair")  # a fixed set of templates
    )
    votes = hits.groupBy("key", "template", "label", "exact", "pairs", (F.col("word") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("word").alias("start"), F.max("word").alias("end"), F.collect_set("at").alias("places")
    )
    whole = votes.where("exact AND votes = pairs").select("key", "label", "exact", "start", F.lit(1.0).alias("share"))
    # Each diagonal is taken together with the next ones, as far as their votes are close enough in the text.
    ordered = Window.partitionBy("key", "template").orderBy("diagonal")
    near = F.collect_list(F.struct("start", "end", "places")).over(ordered.rangeBetween(0, SHIFT))
    room = F.col("pairs") * 2
    together = F.filter(near, lambda v: (v["end"] - F.col("start") < room) & (F.col("end") - v["start"] < room))
    # Of overlapping spans of one notice, the first with the best share stands for all.
    begins = F.col("diagonal") - F.lag("diagonal").over(ordered) > F.col("pairs")
    spans = (
        votes.where("NOT exact")
        .withColumn("together", together)
        .withColumn("share", F.size(F.array_distinct(F.flatten("together.places"))) / F.col("pairs"))
        .where(F.col("share") >= SHARE)
        .withColumn("start", F.array_min("together.start"))
        .withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("begins").over(ordered))
        .groupBy("key", "template", "label", "exact", "span")
        .agg(F.max(F.struct("share", (-F.col("start")).alias("before"))).alias("best"))
        .select("key", "label", "exact", (-F.col("best.before")).alias("start"), "best.share")
    )
    return whole.unionByName(spans).withColumnRenamed("key", key)
