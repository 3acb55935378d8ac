"""Physical plans: pushdown, pruning, no Python and no nested-loop joins."""

from __future__ import annotations

import pytest
from conftest import data_dir
from oracle import plan_text

from marquee import jobs


def plan_of(df) -> str:
    return plan_text(df)


@pytest.fixture
def root():
    return data_dir("sf0.01")


def test_long_film_filter_reaches_the_scan(spark, root):
    plan = plan_of(jobs.filter_long_films(spark, root))
    assert "PushedFilters: [IsNotNull(length), GreaterThanOrEqual(length,90)]" in plan


def test_report_reads_only_needed_columns(spark, root):
    t = jobs._inputs(spark, root)
    from marquee.plans.report import long_film_actor_report

    plan = plan_of(long_film_actor_report(t.films, t.credits, t.actors))
    assert "ReadSchema: struct<film_id:bigint,length:smallint>" in plan
    assert "ReadSchema: struct<actor_id:bigint,film_id:bigint>" in plan
    assert "ReadSchema: struct<actor_id:bigint,first_name:string,last_name:string>" in plan
    assert "GreaterThanOrEqual(length,90)" in plan


@pytest.mark.parametrize(
    "job",
    [jobs.long_film_credits_by_actor_id, jobs.film_credit_count, jobs.input_quality_profile,
     jobs.orphan_credits, jobs.pair_join, jobs.join_films_and_actors, jobs.reduce_by_key],
)
def test_no_python_and_no_nested_loops(spark, root, job):
    plan = plan_of(job(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_aggregates_are_partial_before_the_shuffle(spark, root):
    t = jobs._inputs(spark, root)
    from marquee.plans.report import long_film_actor_report

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(long_film_actor_report(t.films, t.credits, t.actors))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_count" in plan and "partial_sum(film_count" in plan


def test_null_check_is_answered_from_footers_when_pushdown_is_on(spark, root):
    from marquee.schemas import FILM_SCHEMA
    from marquee.sources import ParquetFolderSource, load_table, null_counts

    conf = {
        "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        films = load_table(ParquetFolderSource(spark, root), "film", FILM_SCHEMA, check_nulls=False)
        counts = null_counts(films, ["film_id", "rental_duration"])
        plan = plan_of(counts)
        assert counts.collect()[0].asDict() == {"film_id": 0, "rental_duration": 0}
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "count(film_id)" in plan and "count(rental_duration)" in plan
    assert "BatchScan" in plan


def test_report_plan_for_large_tables(spark, root):
    """With no side small enough to broadcast, the report shuffles five times:
    long films by film_id, credits by film_id, partial per-actor counts by actor_id, actors by actor_id, partial name sums by name."""
    from marquee.plans.report import long_film_actor_report

    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        t = jobs._inputs(spark, root)
        plan = plan_of(long_film_actor_report(t.films, t.credits, t.actors))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    shuffles = [line.strip() for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 5, plan
    keys = sorted(line.split("hashpartitioning(")[1].split("#")[0] for line in shuffles)
    assert keys == ["actor_id", "actor_id", "actor_name", "film_id", "film_id"]
    assert plan.count("SortMergeJoin") == 2
    for partial in ("partial_count", "partial_sum(film_count"):
        assert partial in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_right_join_shuffles_the_distinct_keys_once(spark, root):
    from marquee import operators as ops

    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        t = jobs._inputs(spark, root)
        plan = plan_of(ops.pair_join(t.credits, t.actors, "actor_id", how="right"))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # Inner join: credits and actors once each; anti join: the distinct keys
    # once, and the actors' shuffle is reused.
    shuffles = [
        line for line in plan.splitlines()
        if "Exchange hashpartitioning" in line and "ReusedExchange" not in line
    ]
    assert len(shuffles) == 3, plan
    assert "ReusedExchange" in plan
