"""Store the catalogue bucketed on its join keys, so the report never shuffles raw rows.

``film`` and ``film_actor`` are bucketed on ``film_id`` and ``actor`` on
``actor_id``, all with the same bucket count. Read back through
:class:`~marquee.sources.CatalogSource`, Spark knows each table's
partitioning. The ``film_id`` join then runs bucket by bucket, and the
per-actor sums meet the actor buckets without moving the actor table. The
report's only shuffles are of pre-aggregated rows: partial sums per actor,
then per name.

Use a bucket count equal to ``spark.sql.shuffle.partitions`` of the jobs
that read the tables, so the per-actor sums land in the actor buckets
directly.

A bucketed join has no shuffle, so adaptive execution cannot split a hot
bucket. If one film holds a large share of all credits, read with
``spark.sql.sources.bucketing.enabled=false``: the ``film_id`` join then
shuffles, and its hot key is split like any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from marquee.sources.named import TableSource, load_table

# Join key on which each catalogue table is bucketed.
BUCKET_KEYS = {"film": "film_id", "film_actor": "film_id", "actor": "actor_id"}


def store_bucketed(
    spark: SparkSession,
    source: TableSource,
    database: str,
    buckets: int,
    folder: str | None = None,
    names: Iterable[str] = ("film", "actor", "film_actor"),
) -> dict[str, str]:
    """Copy catalogue tables from ``source`` into ``database`` as bucketed tables.

    Each table is bound to its declared schema on the way (types checked,
    NULLs not), bucketed on its join key and sorted within buckets. With
    ``folder`` the data files go to ``<folder>/<name>``; otherwise they go to
    the database's location. Existing tables are never replaced. Returns the
    qualified table names.
    """
    out = {}
    for name in names:
        key = BUCKET_KEYS[name]
        table = f"{database}.{name}"
        writer = (
            load_table(source, name, check_nulls=False)
            .write.bucketBy(buckets, key)
            .sortBy(key)
            .format("parquet")
        )
        if folder:
            writer = writer.option("path", f"{folder.rstrip('/')}/{name}")
        writer.saveAsTable(table)
        out[name] = table
    return out
