"""Credits and the feed of their changes, on small feeds made up for the tests and on the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from oracle import assert_same_bag

from marquee import jobs
from marquee.plans.credit_feed import credit_history, credits_at, feed_backlog, refresh_credits, split_feed
from marquee.schemas import CREDIT_FEED_SCHEMA, FILM_ACTOR_SCHEMA
from marquee.streaming import change_counts, credit_feed_stream, late_changes, start_change_counts
from marquee.streaming.credit_changes import WEEKLY_CHANGES_SQL

UTC = dt.timezone.utc


def day(n: int | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


def feed_of(spark, *rows):
    """Feed rows (actor, film, day of the change, withdrawn), delivered on day 40, with ids in order."""
    return spark.createDataFrame([(k, day(40), a, f, day(d), w) for k, (a, f, d, w) in enumerate(rows)], CREDIT_FEED_SCHEMA)


def credits_of(spark, *rows):
    return spark.createDataFrame([(a, f, day(d)) for a, f, d in rows], FILM_ACTOR_SCHEMA)


def plain(df) -> set[tuple]:
    """Rows with days in place of times."""
    def number(v):
        return (v.astimezone(UTC) - day(0)).days if isinstance(v, dt.datetime) else v

    return {tuple(number(v) for v in row) for row in df.collect()}


def test_latest_record_decides(spark):
    credits = credits_of(spark, (1, 1, 5), (1, 2, 5), (1, 3, None), (1, 4, 5), (1, 4, 9), (1, 5, 7))
    feed = feed_of(
        spark,
        (1, 1, 5, True),  # equal time: the feed beats the stored credit
        (1, 2, 4, True),  # older than the stored credit
        (1, 3, None, True), (1, 3, None, False),  # no times: the larger feed id
        (1, 5, None, True),  # no time is older than any
        (2, 1, 3, False), (2, 2, 3, True), (None, 1, 3, False), (1, None, 3, True),
    )
    wanted = {(1, 2, 5), (1, 3, None), (1, 4, 9), (1, 5, 7), (2, 1, 3)}
    refreshed = refresh_credits(credits, feed)
    assert plain(refreshed) == wanted
    assert plain(refresh_credits(refreshed, feed)) == wanted  # a second time changes nothing
    assert {r["feed_id"] for r in split_feed(feed)[1].collect()} == {7, 8}


def test_job_writes_credits_and_quarantine(spark, scratch):
    root = data_dir("odd")
    refreshed = jobs.refresh_credits(spark, root, scratch + "/out")
    assert refreshed.inputFiles()[0].split("://")[-1].startswith(scratch)
    assert_same_bag(
        spark.read.parquet(scratch + "/out/quarantine"), root, "SELECT * FROM credit_feed WHERE actor_id IS NULL OR film_id IS NULL"
    )


def test_history_has_unbroken_periods(spark):
    credits = credits_of(spark, (1, 1, None), (1, 1, 6), (2, 2, 8))
    feed = feed_of(spark, (1, 1, 3, True), (1, 1, 5, False), (1, 1, 9, True), (1, 1, 9, False), (1, 1, 12, True), (2, 2, 1, True))
    history = credit_history(credits, feed)
    assert plain(history) == {(1, 1, None, 3), (1, 1, 5, 12), (2, 2, 8, None)}
    at = {n: plain(credits_at(history, day(n))) for n in (2, 3, 5, 8, 12)}
    assert at == {2: {(1, 1)}, 3: set(), 5: {(1, 1)}, 8: {(1, 1), (2, 2)}, 12: {(2, 2)}}


def test_history_ends_in_the_refreshed_credits(spark):
    t = jobs._tables(spark, data_dir("odd"), "film_actor", "credit_feed")
    lasting = credit_history(t["film_actor"], t["credit_feed"]).where("valid_to IS NULL").select("actor_id", "film_id")
    refreshed = refresh_credits(t["film_actor"], t["credit_feed"]).select("actor_id", "film_id")
    assert lasting.exceptAll(refreshed).isEmpty() and refreshed.exceptAll(lasting).isEmpty()


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_backlog_weeks_in_any_time_zone(spark, zone):
    rows = [
        (1, day(20), 1, 1, day(0), False), (2, day(13), 1, 1, day(0), False),  # one change, delivered on day 13
        (3, day(14), 1, 2, day(6), False),  # delivered as a week begins, so it waited at its end
        (4, day(1), 1, 3, day(30), True),  # delivered before it was made: it never waits
        (5, day(1), 1, 3, None, True),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = plain(feed_backlog(spark.createDataFrame(rows, CREDIT_FEED_SCHEMA)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {(0, 2, 1, 2, 0), (7, 0, 1, 1, 6), (14, 0, 1, 0, None), (21, 0, 0, 0, None), (28, 1, 0, 0, None)}


def run_stream(spark, source: str, out: str) -> None:
    for query in start_change_counts(spark, credit_feed_stream(spark, source, max_files_per_trigger=2), out):
        query.awaitTermination()
        assert query.exception() is None


def test_counts_do_not_depend_on_arrival_batches_or_restarts(spark, scratch):
    root = data_dir("odd")
    feed = spark.read.parquet(root + "/credit_feed.parquet")
    parts = feed.randomSplit([1.0] * 5, seed=5)
    for part in parts[:3]:
        part.coalesce(1).write.mode("append").parquet(scratch + "/feed")
    run_stream(spark, scratch + "/feed", scratch + "/out")
    for part in parts[3:]:
        part.coalesce(1).write.mode("append").parquet(scratch + "/feed")
    run_stream(spark, scratch + "/feed", scratch + "/out")
    assert assert_same_bag(change_counts(spark, scratch + "/out"), root, WEEKLY_CHANGES_SQL) > 100
    assert_same_bag(
        late_changes(spark, scratch + "/out"),
        root,
        "SELECT * FROM credit_feed WHERE last_update IS NULL OR delivered_at - last_update > INTERVAL 90 DAY",
    )


def test_ninety_days_are_not_late(spark):
    from marquee.streaming.credit_changes import weekly_changes

    edge = dt.timedelta(microseconds=1)
    rows = [(1, day(90), 1, 1, day(0), False), (2, day(90), 1, 1, day(0) - edge, False), (3, day(90) + edge, 1, 1, day(0), False)]
    counts = weekly_changes(spark.createDataFrame(rows, CREDIT_FEED_SCHEMA))
    assert plain(counts) == {(0, 1, 0, 1), (-7, 0, 0, 1)}
