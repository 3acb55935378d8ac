"""Recorded and withdrawn credits per week, counted while the feed of changes arrives.

Two queries read the feed. One counts: a change that was sent several times
counts once, a late row each time. The other sets late rows, and rows without a
time, aside in a table, as they are.

Lateness is the time from a change to its own delivery, not to what the stream
has already read. So the result doesn't depend on the order of arrival, the
split into batches or restarts, as it would with a watermark, which drops what
comes after it. In return, the state keeps one entry for every change, in RocksDB
on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions import week_start
from marquee.schemas import CREDIT_FEED_SCHEMA
from marquee.sources.binding import bind_columns
from marquee.streaming.report_stream import (
    FILES_PER_BATCH,
    StreamLayout,
    latest_path,
    publish_snapshot,
    start_with_state_on_disk,
)

LATE_DAYS = 90
COUNTS_SCHEMA = "week_start timestamp, recorded_count bigint, withdrawn_count bigint, late_count bigint"


def credit_feed_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Changes arriving as Parquet files in ``folder``; see ``credit_stream`` for the options."""
    reader = spark.readStream.schema(CREDIT_FEED_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return bind_columns(reader.parquet(folder), CREDIT_FEED_SCHEMA, "credit_feed")


def _is_late(days: int) -> Column:
    """Whether a row was delivered more than ``days`` times 24 hours after its change; NULL without a time."""
    return F.unix_micros("delivered_at") - F.unix_micros("last_update") > days * 24 * 3600 * 1_000_000


def weekly_changes(feed: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """The counts per week of ``last_update``, over a stream or a table."""
    late = F.col("late_id").isNotNull()
    return (
        feed.where(F.col("last_update").isNotNull())
        .withColumn("late_id", F.when(_is_late(late_days), F.col("feed_id")))
        .dropDuplicates(["actor_id", "film_id", "last_update", "withdrawn", "late_id"])
        .groupBy(week_start("last_update").alias("week_start"))
        .agg(
            F.count_if(~late & ~F.col("withdrawn")).alias("recorded_count"),
            F.count_if(~late & F.col("withdrawn")).alias("withdrawn_count"),
            F.count_if(late).alias("late_count"),
        )
    )


def start_change_counts(
    spark: SparkSession,
    feed: DataFrame,
    folder: str,
    late_days: int = LATE_DAYS,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries over ``feed``, a streaming DataFrame; results and progress are kept in ``folder``.

    Pass the same folder to resume after a stop. Without ``processing_time`` the
    queries process what has arrived and stop.
    """
    layout = StreamLayout(folder.rstrip("/"))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}

    def publish_batch(counts: DataFrame, batch_id: int) -> None:
        publish_snapshot(counts.sparkSession, layout, batch_id, counts)

    counting = (
        weekly_changes(feed, late_days)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", layout.checkpoint)
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    setting_aside = (
        feed.where(F.coalesce(_is_late(late_days), F.lit(True)))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{layout.folder}/late-checkpoint")
        .option("path", f"{layout.folder}/late")
        .trigger(**trigger)
    )
    return start_with_state_on_disk(spark, counting), setting_aside.start()


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts after the newest batch; none before the first."""
    path = latest_path(spark, StreamLayout(folder.rstrip("/")))
    return spark.read.schema(COUNTS_SCHEMA).parquet(path) if path else spark.createDataFrame([], COUNTS_SCHEMA)


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The feed rows set aside so far: late ones and those without a time."""
    return spark.read.schema(CREDIT_FEED_SCHEMA).parquet(f"{folder.rstrip('/')}/late")


# Distinct changes with a row in time, next to all late rows.
WEEKLY_CHANGES_SQL = """
WITH dated AS (
  SELECT *, date_trunc('week', last_update) AS week_start, delivered_at - last_update > INTERVAL 90 DAY AS late
  FROM credit_feed WHERE last_update IS NOT NULL
), counted AS (
  SELECT DISTINCT week_start, actor_id, film_id, last_update, withdrawn, NULL AS feed_id FROM dated WHERE NOT late
  UNION ALL
  SELECT week_start, actor_id, film_id, last_update, withdrawn, feed_id FROM dated WHERE late)
SELECT week_start, count(*) FILTER (feed_id IS NULL AND NOT withdrawn) AS recorded_count,
       count(*) FILTER (feed_id IS NULL AND withdrawn) AS withdrawn_count, count(feed_id) AS late_count
FROM counted GROUP BY week_start
"""
