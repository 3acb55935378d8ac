"""Credits and the feed of their changes: the current state, past states, and what is still on its way.

Stored credits and feed rows are *records* of the same thing: from its
``last_update`` on, an actor and a film are linked, or no longer. Later records
replace earlier ones. Records are compared inside an (actor, film) pair and
reduced in every task before they are shuffled, so neither an actor with many
credits nor a change that is sent again and again makes a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import WEEK_SECONDS, week_start

PAIR = ("actor_id", "film_id")


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The feed rows that name an actor and a film, and the others, which can't be applied."""
    usable = F.col("actor_id").isNotNull() & F.col("film_id").isNotNull()
    return feed.where(usable), feed.where(~usable)


def _records(credits: DataFrame, feed: DataFrame) -> DataFrame:
    """All that is said about each pair: ``last_update``, its ``rank`` among equal times, and ``present``."""
    stored = credits.select(
        *PAIR, "last_update", F.lit(None).cast("long").alias("rank"), F.lit(True).alias("present")
    )
    fed = split_feed(feed)[0].select(*PAIR, "last_update", F.col("feed_id").alias("rank"), (~F.col("withdrawn")).alias("present"))
    return stored.unionByName(fed)


def refresh_credits(credits: DataFrame, feed: DataFrame) -> DataFrame:
    """The credits that stand after the feed: one row per pair, with the time of its latest record.

    NULL is older than any time. At equal times the feed beats stored credits
    and the larger ``feed_id`` the smaller. Applying the feed again to the
    result changes nothing.
    """
    # Structs compare field by field, and NULL is the smallest value of each.
    latest = F.max(F.struct("last_update", "rank", "present"))
    return (
        _records(credits, feed)
        .groupBy(*PAIR)
        .agg(latest.alias("latest"))
        .where("latest.present")
        .select(*PAIR, "latest.last_update")
    )


def credit_history(credits: DataFrame, feed: DataFrame) -> DataFrame:
    """The unbroken periods in which each pair stood: ``valid_from`` until before ``valid_to``.

    ``valid_from`` is NULL for a period that began at an unknown time,
    ``valid_to`` for one that still lasts.
    """
    records = (
        _records(credits, feed)
        .groupBy(*PAIR, "last_update")
        .agg(F.max(F.struct("rank", "present"))["present"].alias("present"))
    )
    in_time = Window.partitionBy(*PAIR).orderBy(F.asc_nulls_first("last_update"))
    changes = records.withColumn("before", F.coalesce(F.lag("present").over(in_time), F.lit(False))).where("present != before")
    return (
        changes.withColumn("valid_to", F.lead("last_update").over(in_time))
        .where("present")
        .select(*PAIR, F.col("last_update").alias("valid_from"), "valid_to")
    )


def credits_at(history: DataFrame, moment) -> DataFrame:
    """The pairs that stood at ``moment``, a datetime, by :func:`credit_history`."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))
    return history.where(begun & lasting).select(*PAIR)


def feed_backlog(feed: DataFrame) -> DataFrame:
    """Per week: changes made, changes delivered, and those made but not delivered by its end.

    A change that waits enters at the end of the week it is made in and leaves
    in the week it is delivered in; running sums of both give the number
    waiting. For the oldest one, changes are first reduced to the earliest per
    pair of such weeks. From then on, the work depends on the length of the
    calendar alone, not on the number of changes.
    """
    changes = (
        feed.where(F.col("last_update").isNotNull())
        .groupBy(*PAIR, "last_update", "withdrawn")
        .agg(F.min("delivered_at").alias("delivered_at"))
        .groupBy(week_start("last_update").alias("made"), week_start("delivered_at").alias("delivered"))
        .agg(F.count("*").alias("changes"), F.min("last_update").alias("oldest"))
    )
    waits = F.col("made") < F.col("delivered")
    none, number = F.lit(0).cast("long"), F.col("changes")
    waiting = F.when(waits, number).otherwise(none)
    ends = (("made", number, none, waiting), ("delivered", none, number, -waiting))
    names = ("week_start", "made_count", "delivered_count", "more")
    rows = (F.struct(*(c.alias(n) for c, n in zip((F.col(week), *counts), names, strict=True))) for week, *counts in ends)
    events = changes.select(F.inline(F.array(*rows)))
    week = F.expr(f"interval {WEEK_SECONDS} seconds")
    # Of changes made in one week, those delivered in or after a given one wait until then.
    later = Window.partitionBy("made").orderBy(F.desc("delivered"))
    oldest = (
        changes.where(waits)
        .select("delivered", F.coalesce(F.lead("delivered").over(later), "made").alias("from"), F.min("oldest").over(later).alias("oldest"))
        .select(F.explode(F.sequence("from", F.col("delivered") - week, week)).alias("week_start"), "oldest")
        .groupBy("week_start")
        .agg(F.min("oldest").alias("oldest_waiting"))
    )
    weeks = events.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).where("first IS NOT NULL")
    sums = events.groupBy("week_start").agg(*(F.sum(c).alias(c) for c in ("made_count", "delivered_count", "more")))
    return (
        weeks.select(F.explode(F.sequence("first", "last", week)).alias("week_start"))
        .join(sums, "week_start", "left")
        .join(oldest, "week_start", "left")
        .select(
            "week_start",
            F.coalesce("made_count", F.lit(0)).cast("long").alias("made_count"),
            F.coalesce("delivered_count", F.lit(0)).cast("long").alias("delivered_count"),
            F.coalesce(F.sum("more").over(Window.orderBy("week_start")), F.lit(0)).cast("long").alias("waiting_count"),
            "oldest_waiting",
        )
    )


_RECORDS_SQL = """
WITH records AS (
  SELECT actor_id, film_id, last_update, -1 AS rank, true AS present FROM film_actor
  UNION ALL
  SELECT actor_id, film_id, last_update, feed_id, NOT withdrawn FROM credit_feed
  WHERE actor_id IS NOT NULL AND film_id IS NOT NULL
)"""

# The credits that stand after all changes.
REFRESHED_CREDITS_SQL = _RECORDS_SQL + """
SELECT actor_id, film_id, last_update FROM (
  SELECT *, row_number() OVER (PARTITION BY actor_id, film_id
                               ORDER BY last_update DESC NULLS LAST, rank DESC) AS place
  FROM records)
WHERE place = 1 AND present
"""

# Periods between a record that begins them and the next that ends them.
CREDIT_HISTORY_SQL = _RECORDS_SQL + """
, held AS (
  SELECT * FROM records
  QUALIFY row_number() OVER (PARTITION BY actor_id, film_id, last_update ORDER BY rank DESC) = 1
), changes AS (
  SELECT * FROM held
  QUALIFY present IS DISTINCT FROM coalesce(lag(present) OVER (
    PARTITION BY actor_id, film_id ORDER BY last_update NULLS FIRST), false)
), periods AS (
  SELECT actor_id, film_id, last_update AS valid_from, present,
         lead(last_update) OVER (PARTITION BY actor_id, film_id ORDER BY last_update NULLS FIRST) AS valid_to
  FROM changes)
SELECT actor_id, film_id, valid_from, valid_to FROM periods WHERE present
"""

# Every week of the calendar against every change.
FEED_BACKLOG_SQL = """
WITH changes AS (
  SELECT last_update AS made, min(delivered_at) AS delivered FROM credit_feed
  WHERE last_update IS NOT NULL GROUP BY actor_id, film_id, last_update, withdrawn
), weeks AS (
  SELECT unnest(generate_series(date_trunc('week', least(min(made), min(delivered))),
                                date_trunc('week', greatest(max(made), max(delivered))),
                                INTERVAL 7 DAY)) AS week_start
  FROM changes)
SELECT week_start,
       count(*) FILTER (made >= week_start AND made < week_start + INTERVAL 7 DAY) AS made_count,
       count(*) FILTER (delivered >= week_start AND delivered < week_start + INTERVAL 7 DAY) AS delivered_count,
       count(*) FILTER (made < week_start + INTERVAL 7 DAY AND delivered >= week_start + INTERVAL 7 DAY) AS waiting_count,
       min(made) FILTER (made < week_start + INTERVAL 7 DAY AND delivered >= week_start + INTERVAL 7 DAY) AS oldest_waiting
FROM weeks, changes GROUP BY week_start
"""
