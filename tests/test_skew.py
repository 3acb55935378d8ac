"""A hot key stays splittable: adaptive execution splits it in the bridge joins."""

from __future__ import annotations

import tempfile
from contextlib import contextmanager

from oracle import plan_text
from pyspark.sql import functions as F

from marquee import operators as ops
from marquee.plans import audits, report

# Tiny thresholds so that a few hundred kilobytes count as skew.
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _as_stored(*tables):
    """The tables written to Parquet and read back, without the partitioning they were made with."""
    folder = tempfile.mkdtemp(prefix="marquee-skew-")
    for number, table in enumerate(tables):
        table.write.parquet(f"{folder}/{number}")
    return [t.sparkSession.read.parquet(f"{folder}/{k}") for k, t in enumerate(tables)]


def hot_tables(spark):
    """Nine credits in ten name actor 7; the rest spread over 1000 actors."""
    credits = spark.range(0, 200_000, numPartitions=8).select(
        F.when(F.col("id") % 10 < 9, F.lit(7)).otherwise(F.col("id") % 1000).alias("actor_id"),
        (F.col("id") % 5000).alias("film_id"),
        F.lit(None).cast("timestamp").alias("last_update"),
    )
    actors = spark.range(0, 1000).select(
        F.col("id").alias("actor_id"),
        F.lit("A").alias("first_name"),
        F.col("id").cast("string").alias("last_name"),
        F.lit(None).cast("timestamp").alias("last_update"),
    )
    films = spark.range(0, 5000).select(
        F.col("id").alias("film_id"), (F.col("id") % 200).cast("smallint").alias("length")
    )
    return _as_stored(films, credits, actors)


def final_plan(df) -> str:
    df.collect()
    return plan_text(df)


def test_right_join_splits_the_hot_actor(spark):
    films, credits, actors = hot_tables(spark)
    with settings(spark, SKEW_CONF):
        pairs = ops.pair_join(credits, actors, "actor_id", how="right")
        plan = final_plan(pairs)
    assert "SortMergeJoin(skew=true)" in plan
    unmatched = 1000 - credits.select("actor_id").distinct().count()
    assert pairs.where(F.col("_1").isNull()).count() == unmatched
    assert pairs.count() == 200_000 + unmatched


def test_report_on_hot_tables_is_exact(spark):
    films, credits, actors = hot_tables(spark)
    with settings(spark, SKEW_CONF):
        got = {r["actor_name"]: r["film_count"] for r in
               report.long_film_actor_report(films, credits, actors).collect()}
    # Films 90..199 of every 200 are long: 110 of each 200 film ids.
    hot = credits.where("actor_id = 7").join(films.where("length >= 90"), "film_id").count()
    assert got["A 7"] == hot
    assert len(got) == 1000


def hot_film_tables(spark):
    """Nine credits in ten name film 42; actors spread evenly."""
    credits = spark.range(0, 200_000, numPartitions=8).select(
        (F.col("id") % 1000).alias("actor_id"),
        F.when(F.col("id") % 10 < 9, F.lit(42)).otherwise(F.col("id") % 5000).alias("film_id"),
        F.lit(None).cast("timestamp").alias("last_update"),
    )
    films = spark.range(0, 5000).select(
        F.col("id").alias("film_id"), F.lit(120).cast("smallint").alias("length")
    )
    actors = spark.range(0, 1000).select(
        F.col("id").alias("actor_id"),
        F.lit("A").alias("first_name"),
        F.col("id").cast("string").alias("last_name"),
    )
    return _as_stored(films, credits, actors)


def test_report_splits_a_hot_film(spark):
    films, credits, actors = hot_film_tables(spark)
    with settings(spark, SKEW_CONF):
        df = report.long_film_credits_by_actor_id(films, credits, actors)
        plan = final_plan(df)
        total = df.agg(F.sum("film_count")).first()[0]
    assert "SortMergeJoin(skew=true)" in plan
    assert total == 200_000


def test_film_credit_count_splits_a_hot_actor(spark):
    films, credits, actors = hot_tables(spark)
    with settings(spark, SKEW_CONF):
        df = report.film_credit_count(films, credits, actors)
        plan = final_plan(df)
        total = df.agg(F.sum("credit_count")).first()[0]
    assert "SortMergeJoin(skew=true)" in plan
    assert total == 200_000


def test_orphan_credits_split_a_hot_actor(spark):
    films, credits, actors = hot_tables(spark)
    with settings(spark, SKEW_CONF):
        df = audits.orphan_credits(films.where("film_id >= 10"), credits, actors.where("actor_id != 3"))
        plan = final_plan(df)
        found = df.count()
    assert "SortMergeJoin(skew=true)" in plan
    assert found == credits.where("film_id < 10 OR actor_id = 3").count() > 0
