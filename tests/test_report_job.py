"""The batch job: validation, counts, the stored report and its lines."""

from __future__ import annotations

import pytest
from fixtures import EDGE_REPORT, edge_tables
from pyspark.sql import functions as F

from marquee.plans.report_job import run_report_job
from marquee.sources import CatalogSource, SchemaBindingError, read_lines


def _register(f, c, a, suffix):
    f.createOrReplaceTempView(f"film{suffix}")
    c.createOrReplaceTempView(f"film_actor{suffix}")
    a.createOrReplaceTempView(f"actor{suffix}")


class _Suffixed(CatalogSource):
    def load(self, name):
        return super().load(name + "_job")


def test_job_counts_and_outputs(spark, scratch):
    f, c, a = edge_tables(spark)
    _register(f, c, a, "_job")
    run = run_report_job(spark, _Suffixed(spark), scratch)
    assert (run.film_rows, run.actor_rows, run.credit_rows, run.result_rows) == (5, 8, 13, 6)
    stored = {r["actor_name"]: r["film_count"] for r in spark.read.parquet(run.report_path).collect()}
    assert stored == EDGE_REPORT
    lines = sorted(r["value"] for r in read_lines(spark, run.lines_path).collect())
    assert lines == sorted(f"{k} -> {v}" for k, v in EDGE_REPORT.items())


def test_job_refuses_null_ids(spark, scratch):
    f, c, a = edge_tables(spark)
    c = c.unionByName(c.limit(1).withColumn("film_id", F.lit(None).cast("bigint")))
    _register(f, c, a, "_job")
    with pytest.raises(SchemaBindingError, match="film_actor.film_id"):
        run_report_job(spark, _Suffixed(spark), scratch)


def test_job_refuses_missing_column(spark, scratch):
    f, c, a = edge_tables(spark)
    _register(f, c, a.drop("last_name"), "_job")
    with pytest.raises(SchemaBindingError, match="last_name"):
        run_report_job(spark, _Suffixed(spark), scratch)


def test_command_line_report(spark, scratch):
    from conftest import data_dir

    from marquee.__main__ import main

    assert main(["report", "--tables", data_dir("sf0.001"), "--output", f"{scratch}/out"]) == 0
    assert main(["report", "--tables", data_dir("sf0.001"), "--output", f"{scratch}/again",
                 "--print"]) == 0
    lines = read_lines(spark, f"{scratch}/out/lines").collect()
    assert len(lines) == spark.read.parquet(f"{scratch}/out/report").count() > 0


def test_job_with_no_actors_writes_an_empty_report(spark, scratch):
    from marquee.plans.report_job import read_report

    f, c, a = edge_tables(spark)
    _register(f, c, a.limit(0), "_job")
    run = run_report_job(spark, _Suffixed(spark), scratch)
    assert (run.actor_rows, run.result_rows) == (0, 0)
    assert read_report(spark, run.report_path).count() == 0
    assert read_lines(spark, run.lines_path).count() == 0


def test_job_over_a_jdbc_source(spark, scratch, monkeypatch):
    """The database form of the job, with Spark's JDBC reader serving stored
    tables: parallel range reads, binding, validation, counts and lines."""
    from conftest import data_dir
    from oracle import assert_same_bag
    from pyspark.sql import functions as F
    from pyspark.sql.readwriter import DataFrameReader

    from marquee.plans.report import LONG_FILM_ACTOR_REPORT_SQL
    from marquee.plans.report_job import read_report
    from marquee.sources import JdbcConnection, JdbcSource

    root = data_dir("sf0.01")
    stored = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("film", "actor", "film_actor")}

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None,
                  numPartitions=None, predicates=None, properties=None):
        if table.startswith("(SELECT MIN("):
            name = table.split(" FROM ")[1].split(")")[0]
            col = table.split("MIN(")[1].split(")")[0]
            return stored[name].agg(
                F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")
            )
        return stored[table]

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # Made-up connection for the test.
    conn = JdbcConnection("db.example", 5432, "catalogue", "reader", "not-a-real-secret")
    source = JdbcSource(spark, conn, {"film": "film_id", "actor": "actor_id", "film_actor": "film_id"}, 4)
    run = run_report_job(spark, source, scratch)
    assert (run.film_rows, run.actor_rows, run.credit_rows) == tuple(
        stored[n].count() for n in ("film", "actor", "film_actor")
    )
    assert_same_bag(read_report(spark, run.report_path), root, LONG_FILM_ACTOR_REPORT_SQL)
    assert read_lines(spark, run.lines_path).count() == run.result_rows


def test_report_sink_replaces_earlier_output_in_a_named_folder(spark, scratch):
    from conftest import data_dir

    from marquee import jobs

    folder = f"{scratch}/lines"
    first = jobs.report_sink(spark, data_dir("sf0.01"), folder).count()
    second = jobs.report_sink(spark, data_dir("sf0.001"), folder)
    expected = jobs.report_lines(spark, data_dir("sf0.001"))
    assert sorted(r[0] for r in second.collect()) == sorted(r[0] for r in expected.collect())
    assert second.count() < first


def test_a_missing_password_variable_is_an_error(monkeypatch):
    from argparse import Namespace

    from marquee.__main__ import _source

    monkeypatch.delenv("NO_SUCH_PASSWORD", raising=False)
    with pytest.raises(SystemExit, match="NO_SUCH_PASSWORD"):
        _source(None, Namespace(jdbc_host="db.example", password_env="NO_SUCH_PASSWORD"))
