"""Filter addresses by rules and by lists of canonical URLs that may be very long.

All entries go into a blocked Bloom filter. Each address is looked up in it under
its canonical URL and under the forms that a rule could have. Only keys that pass the filter are joined to the entries, exactly, so a
false hit of the filter changes nothing.

Defined cases: an address that is NULL or has no ``://`` has an empty host and
path, fits no rule and is on no list. Repeated entries count once; if equal
entries disagree, ``block`` wins. Row ids are unique and not NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.bloom import held_by

# Query parameters that tell where a visitor came from; the page is the same without them.
_VISIT_ONLY = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: str, path: str) -> Column:
    """One form for addresses of the same page: without a final slash; NULL without a host."""
    return F.when(F.col(host) != "", F.concat(F.lit("="), host, F.regexp_replace(path, "/+$", "")))


def canonical_with_query(url: str) -> Column:
    """The canonical URL, a question mark and the query parameters that select the page; NULL without a host."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))
    selecting = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_VISIT_ONLY))
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.when(host_of(url) != "", F.concat(F.lit("="), host_of(url), path, F.lit("?"), F.array_join(selecting, "&")))


def filter_urls(pages: DataFrame, rules: dict[str, str], listed: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every address.

    ``rules`` maps a host and the beginning of a path, such as
    ``example.org/en/``, to ``allow`` or ``block``. A rule also fits the host's
    subdomains, and the longest fitting rule decides. Other addresses are
    blocked if ``listed`` has their canonical URL in its column ``key``, else allowed.
    A listed URL without a question mark stands for the path with any query, one
    with it (:func:`canonical_with_query`) for that query only. If ``listed`` has a
    column ``kept``, an entry does not block the row of that id.
    """
    addresses = pages.select(
        F.col(key).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), canonical_with_query(url).alias("with_query")
    )
    kept = F.col("kept") if "kept" in listed.columns else F.lit(None)
    id_type = dict(addresses.dtypes)["id"]
    entries = (
        listed.select("key", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"), kept.cast(id_type).alias("kept"))
        .unionByName(
            pages.sparkSession.createDataFrame([(r, r, v) for r, v in rules.items()], "key string, rule string, verdict string"),
            allowMissingColumns=True,
        )
        .groupBy("key", "rule", "kept")
        .agg(F.max("verdict").alias("verdict"))
    )
    # A rule's key is a domain above the host plus as much of the path as some rule has.
    lengths = F.array(*(F.lit(n) for n in sorted({len(r) - r.index("/") for r in rules})))
    domains = F.transform(
        F.sequence(F.lit(1), F.size(F.split("host", r"\."))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)
    )
    prefixes = F.flatten(F.transform(domains, lambda d: F.transform(lengths, lambda n: F.concat(d, F.substring("path", F.lit(1), n)))))
    keys = addresses.where("host != ''").select("id", F.explode(F.array_union(prefixes, F.array(canonical("host", "path"), "with_query"))).alias("key"))
    possible = held_by(entries.select(F.xxhash64("key").alias("hash")), "hash", F.xxhash64("key"))
    hits = keys.where(F.col("key").isNotNull() & possible).join(entries, "key").where("kept IS NULL OR kept != id")
    # Rules before lists, longer rules before shorter ones.
    best = hits.groupBy("id").agg(
        F.max_by(F.struct("rule", "verdict"), F.coalesce(F.length("rule"), F.lit(0))).alias("best")
    )
    return addresses.join(best, "id", "left").select(
        F.col("id").alias(key), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )
