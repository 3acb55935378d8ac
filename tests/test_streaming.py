"""The streaming report: batches, late credits, and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fixtures import edge_tables

from marquee.plans import report
from marquee.streaming import credit_stream, latest_result, publish_initial, start_report_stream


def _as_dict(df):
    return {r["actor_name"]: r["film_count"] for r in df.collect()}


def _write_credit_files(credits, folder, first, last):
    """Append credits ``first..last`` (in file order) as one file each."""
    rows = credits.collect()
    for i in range(first, last):
        part = credits.sparkSession.createDataFrame([rows[i]], credits.schema)
        part.coalesce(1).write.parquet(f"{folder}/part-{i:04d}")


def test_stream_equals_batch_report_across_restarts(spark, scratch):
    f, c, a = edge_tables(spark)
    incoming = f"{scratch}/incoming"
    out = f"{scratch}/report"
    expected = _as_dict(report.long_film_actor_report(f, c, a))
    n = c.count()
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)

    def run():
        stream = credit_stream(spark, f"{incoming}/*", max_files_per_trigger=2)
        start_report_stream(spark, stream, f, a, out).awaitTermination()

    _write_credit_files(c, incoming, 0, 5)
    run()
    partial = _as_dict(latest_result(spark, out))
    assert set(partial) == set(expected)
    assert sum(partial.values()) <= sum(expected.values())

    # A restart with nothing new changes nothing, and reads the same lookup tables.
    tables = {t.name for t in spark.catalog.listTables()}
    folders = set(os.listdir(out))
    run()
    assert _as_dict(latest_result(spark, out)) == partial
    assert {t.name for t in spark.catalog.listTables()} == tables
    assert set(os.listdir(out)) == folders
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == provider

    _write_credit_files(c, incoming, 5, n)
    run()
    assert _as_dict(latest_result(spark, out)) == expected


def test_restart_reads_the_films_and_actors_it_is_given(spark, scratch):
    f, c, a = edge_tables(spark)
    incoming = f"{scratch}/incoming"
    out = f"{scratch}/report"
    _write_credit_files(c, incoming, 0, 1)
    stream = credit_stream(spark, f"{incoming}/*")
    start_report_stream(spark, stream, f.limit(0), a.limit(0), out).awaitTermination()
    assert _as_dict(latest_result(spark, out)) == {}
    tables = {t.name for t in spark.catalog.listTables()}

    # The first credit came before its film was known; all later ones count.
    _write_credit_files(c, incoming, 1, c.count())
    start_report_stream(spark, credit_stream(spark, f"{incoming}/*"), f, a, out).awaitTermination()
    later = spark.createDataFrame(c.collect()[1:], c.schema)
    assert _as_dict(latest_result(spark, out)) == _as_dict(report.long_film_actor_report(f, later, a))
    assert {t.name for t in spark.catalog.listTables()} == tables


def test_late_credits_still_count(spark, scratch):
    f, c, a = edge_tables(spark)
    incoming = f"{scratch}/incoming"
    out = f"{scratch}/report"
    early = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    c.write.parquet(f"{incoming}/batch-0")
    stream = credit_stream(spark, f"{incoming}/*")
    start_report_stream(spark, stream, f, a, out).awaitTermination()
    # Credits stamped long before anything already seen arrive afterwards.
    spark.createDataFrame(
        [(r["actor_id"], r["film_id"], early) for r in c.where("actor_id = 111").collect()],
        c.schema,
    ).write.parquet(f"{incoming}/batch-1")
    stream = credit_stream(spark, f"{incoming}/*")
    start_report_stream(spark, stream, f, a, out).awaitTermination()
    got = _as_dict(latest_result(spark, out))
    assert got["Noor Example"] == 3 + 2


def test_results_published_before_any_credit(spark, scratch):
    f, c, a = edge_tables(spark)
    incoming = f"{scratch}/incoming"
    c.limit(0).write.parquet(f"{incoming}/empty")
    start_report_stream(
        spark, credit_stream(spark, f"{incoming}/*"), f, a, f"{scratch}/report"
    ).awaitTermination()
    got = _as_dict(latest_result(spark, f"{scratch}/report"))
    assert got == dict.fromkeys(got, 0) and len(got) == 6


def test_initial_result_has_every_name_at_zero(spark, scratch):
    f, c, a = edge_tables(spark)
    assert publish_initial(spark, a, f"{scratch}/report")
    assert not publish_initial(spark, a, f"{scratch}/report")
    got = _as_dict(latest_result(spark, f"{scratch}/report"))
    assert got == dict.fromkeys(got, 0) and len(got) == 6


def test_continuous_trigger_picks_up_new_files(spark, scratch):
    f, c, a = edge_tables(spark)
    incoming = f"{scratch}/incoming"
    out = f"{scratch}/report"
    expected = _as_dict(report.long_film_actor_report(f, c, a))
    n = c.count()
    _write_credit_files(c, incoming, 0, 4)
    query = start_report_stream(
        spark, credit_stream(spark, f"{incoming}/*"), f, a, out,
        available_now=False, processing_time="1 second",
    )
    try:
        query.processAllAvailable()
        _write_credit_files(c, incoming, 4, 9)
        query.processAllAvailable()
    finally:
        query.stop()
    # Restarted on the same folder, the query resumes after the files it read.
    _write_credit_files(c, incoming, 9, n)
    start_report_stream(spark, credit_stream(spark, f"{incoming}/*"), f, a, out).awaitTermination()
    assert _as_dict(latest_result(spark, out)) == expected


def test_command_line_stream(spark, scratch):
    from conftest import data_dir

    from marquee.__main__ import main

    root = data_dir("sf0.001")
    credits = spark.read.parquet(f"{root}/film_actor.parquet")
    credits.write.parquet(f"{scratch}/credits/part-0")
    out = f"{scratch}/report"
    assert main(["stream", "--tables", root, "--credits", f"{scratch}/credits/*", "--output", out]) == 0
    t_film = spark.read.parquet(f"{root}/film.parquet")
    t_actor = spark.read.parquet(f"{root}/actor.parquet")
    expected = _as_dict(report.long_film_actor_report(t_film, credits, t_actor))
    assert _as_dict(latest_result(spark, out)) == expected


def test_empty_manifest_folder_counts_as_nothing_published(spark, scratch):
    import os

    f, c, a = edge_tables(spark)
    out = f"{scratch}/report"
    # A manifest folder without committed files, as an interrupted first write leaves.
    os.makedirs(f"{out}/manifest")
    with pytest.raises(FileNotFoundError):
        latest_result(spark, out)
    assert publish_initial(spark, a, out)
    assert len(_as_dict(latest_result(spark, out))) == 6


def test_crash_inside_a_batch_replays_it(spark, scratch, monkeypatch):
    import marquee.streaming.report_stream as stream_module

    f, c, a = edge_tables(spark)
    incoming = f"{scratch}/incoming"
    out = f"{scratch}/report"
    expected = _as_dict(report.long_film_actor_report(f, c, a))
    _write_credit_files(c, incoming, 0, c.count())

    publish = stream_module.publish_snapshot
    crashed = []

    def crash_once(spark_, layout, batch_id, result):
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            result.write.parquet(layout.snapshot(batch_id))  # snapshot written, manifest not
            raise RuntimeError("simulated crash inside batch 1")
        publish(spark_, layout, batch_id, result)

    monkeypatch.setattr(stream_module, "publish_snapshot", crash_once)
    query = start_report_stream(
        spark, credit_stream(spark, f"{incoming}/*", max_files_per_trigger=5), f, a, out
    )
    with pytest.raises(Exception):
        query.awaitTermination()
    assert crashed == [1]

    # Restarted on the same folder, batch 1 runs again and the stream finishes.
    start_report_stream(
        spark, credit_stream(spark, f"{incoming}/*", max_files_per_trigger=5), f, a, out
    ).awaitTermination()
    assert _as_dict(latest_result(spark, out)) == expected
