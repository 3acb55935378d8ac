"""Bucketed storage: the report over it shuffles only pre-aggregated rows."""

from __future__ import annotations

import uuid

import pytest

from conftest import data_dir
from oracle import assert_same_bag, plan_text

from marquee.plans.report import LONG_FILM_ACTOR_REPORT_SQL, long_film_actor_report
from marquee.plans.report_job import load_inputs
from marquee.sources import CatalogSource, ParquetFolderSource, store_bucketed


def test_report_over_bucketed_tables(spark, scratch):
    root = data_dir("sf0.01")
    database = f"catalogue_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/db'")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store_bucketed(spark, ParquetFolderSource(spark, root), database, buckets)
        t = load_inputs(CatalogSource(spark, database))
        report = long_film_actor_report(t.films, t.credits, t.actors)
        assert_same_bag(report, root, LONG_FILM_ACTOR_REPORT_SQL)
        plan = plan_text(report)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Final plan: per-actor partial sums and per-name partial sums only.
    final = plan.split("== Initial Plan ==")[0]
    shuffled = [line for line in final.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffled) == 2, final
    assert any("actor_id" in line for line in shuffled)
    assert any("actor_name" in line for line in shuffled)


def test_command_line_reads_a_catalog_database(spark, scratch):
    from marquee.__main__ import main
    from marquee.plans.report_job import read_report

    root = data_dir("sf0.001")
    database = f"catalogue_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/db'")
    store_bucketed(spark, ParquetFolderSource(spark, root), database, 4)
    assert main(["report", "--database", database, "--output", f"{scratch}/out"]) == 0
    assert_same_bag(read_report(spark, f"{scratch}/out/report"), root, LONG_FILM_ACTOR_REPORT_SQL)


def test_store_bucketed_never_replaces_a_table(spark, scratch):
    root = data_dir("sf0.001")
    database = f"catalogue_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/db'")
    source = ParquetFolderSource(spark, root)
    store_bucketed(spark, source, database, 4, names=["actor"])
    with pytest.raises(Exception, match="(?i)already exists"):
        store_bucketed(spark, source, database, 4, names=["actor"])
    assert spark.table(f"{database}.actor").count() == source.load("actor").count()
