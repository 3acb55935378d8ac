"""The long-film actor report kept current while credits arrive as files.

Credits are an append-only stream of Parquet files; films and actors are
lookup tables, taken as they are at each start. The streaming plan is:

* the long films are reduced to ``(film_id, copies)`` once per run and
  written to the output folder as a table bucketed on ``film_id``; each
  micro-batch then shuffles only its own credits to meet the buckets,
  instead of re-scanning, re-aggregating and re-shuffling the film table.
  The display names are stored the same way, bucketed on ``actor_id``;
* each micro-batch of credits joins that table on ``film_id`` and adds to a
  running sum per ``actor_id`` held in Spark's state store. There is no
  watermark: a late credit counts like any other, and ``last_update`` plays
  no part;
* after each batch the complete per-actor state is joined to the actors,
  summed per display name (names without credits get 0) and published as a
  new snapshot folder; a manifest row ``(batch_id, path)`` is appended only
  after the snapshot is written.

Adaptive execution does not run inside micro-batches, so a hot key is not
split there. Its work per batch is bounded by the batch itself: the per-actor
sum is partial in each task before the state shuffle, and
``max_files_per_trigger`` caps how many credits one batch joins.

The checkpoint location records which files each batch read and the state
after it, so a restarted query resumes after the last committed batch and
neither loses nor double-counts a credit. A batch that is replayed after a
failure publishes a fresh snapshot with the same content. Snapshots are
never overwritten, so readers never see a half-written result: they read the
snapshot of the newest batch in the manifest (:func:`latest_result`).
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.functions import actor_full_name
from marquee.operators.filters import LONG_FILM_MINUTES
from marquee.plans.report import long_film_ids
from marquee.schemas import FILM_ACTOR_SCHEMA
from marquee.sources.binding import bind_columns

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Columns of a published result.
RESULT_SCHEMA = "actor_name string, film_count bigint"

MANIFEST_SCHEMA = StructType(
    [StructField("batch_id", LongType(), False), StructField("path", StringType(), False)]
)


# Credit files read into one micro-batch.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamLayout:
    """Where one streaming report keeps its checkpoint and its results."""

    folder: str

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def manifest(self) -> str:
        return f"{self.folder}/manifest"

    def snapshot(self, batch_id: int) -> str:
        return f"{self.folder}/snapshots/batch={batch_id}-{uuid.uuid4().hex}"

    def lookup(self, name: str) -> tuple[str, str]:
        """Folder and catalog table name of a lookup table, the same name at every start."""
        report = hashlib.sha256(self.folder.encode()).hexdigest()[:16]
        return f"{self.folder}/{name}-{uuid.uuid4().hex}", f"marquee_{name}_{report}"


def _content(df: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for the same rows in any order."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(20,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def _bucketed(spark: SparkSession, df: DataFrame, key: str, path: str, table: str) -> DataFrame:
    """Write ``df`` as a table bucketed on ``key`` and read it.

    If an earlier start left the table with the same rows, it is read as it is.
    If the rows have changed, the table moves to the new ``path``; the earlier
    files stay. The bucket count is the session's shuffle partition count, so
    joins on ``key`` with shuffled data need no exchange on this side.
    """
    if spark.catalog.tableExists(table):
        if _content(spark.table(table).select(*df.columns)) == _content(df):
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")  # an external table: only its catalog entry goes
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return spark.table(table)


def credit_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Credits arriving as Parquet files in ``folder``, bound to their schema.

    ``file_glob`` limits the stream to matching file names;
    ``max_files_per_trigger`` bounds the size of each micro-batch, so a long
    backlog is read in several.
    """
    reader = spark.readStream.schema(FILM_ACTOR_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return bind_columns(reader.parquet(folder), FILM_ACTOR_SCHEMA, "film_actor")


def latest_path(spark: SparkSession, layout: StreamLayout) -> str | None:
    """Snapshot path of the newest batch in the manifest; None before any."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(layout.manifest)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = manifest.orderBy(F.col("batch_id").desc()).select("path").first()
    return newest["path"] if newest is not None else None


def publish_snapshot(spark: SparkSession, layout: StreamLayout, batch_id: int, result: DataFrame) -> None:
    """Write ``result`` as a new snapshot, then name it in the manifest."""
    path = layout.snapshot(batch_id)
    result.write.parquet(path)
    spark.createDataFrame([(batch_id, path)], MANIFEST_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(layout.manifest)


def _actor_names(actors: DataFrame) -> DataFrame:
    return actors.select("actor_id", actor_full_name().alias("actor_name"))


def _named_totals(names: DataFrame, per_actor: DataFrame) -> DataFrame:
    return (
        names.join(per_actor, "actor_id", "left")
        .groupBy("actor_name")
        .agg(F.coalesce(F.sum("film_count"), F.lit(0)).cast("long").alias("film_count"))
    )


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stateful query whose state lives in RocksDB on local disk, not in executor heap.

    A state store that the session names itself is kept.
    """
    if spark.conf.get(STATE_STORE_CONF, None):
        return writer.start()
    # The query copies the session's settings as it starts.
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE_CONF)


def start_report_stream(
    spark: SparkSession,
    credits: DataFrame,
    films: DataFrame,
    actors: DataFrame,
    folder: str,
    min_length: int = LONG_FILM_MINUTES,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming report over ``credits`` (a streaming DataFrame).

    ``folder`` holds the checkpoint, the snapshots and the manifest; pass the
    same folder to resume after a stop. A snapshot is published after every
    batch; :func:`publish_initial` publishes one for the time before the
    first batch. With ``available_now`` the query
    processes what has arrived and stops; otherwise it triggers every
    ``processing_time``.
    """
    layout = StreamLayout(folder.rstrip("/"))
    # The two lookup tables are independent jobs; Spark runs them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        long_job = pool.submit(
            _bucketed, spark, long_film_ids(films, min_length), "film_id",
            *layout.lookup(f"films_from_{min_length}"),
        )
        names_job = pool.submit(
            _bucketed, spark, _actor_names(actors), "actor_id", *layout.lookup("actor_names")
        )
        long_films, names = long_job.result(), names_job.result()

    per_actor = (
        credits.select("film_id", "actor_id")
        .join(long_films, "film_id")
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("film_count"))
    )

    def publish_batch(state: DataFrame, batch_id: int) -> None:
        publish_snapshot(state.sparkSession, layout, batch_id, _named_totals(names, state))

    writer = (
        per_actor.writeStream.outputMode("complete")
        .option("checkpointLocation", layout.checkpoint)
        .foreachBatch(publish_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_with_state_on_disk(spark, writer)


def publish_initial(spark: SparkSession, actors: DataFrame, folder: str) -> bool:
    """Publish the result before any credit (every name at 0) if nothing has
    been published under ``folder`` yet; returns whether it did."""
    layout = StreamLayout(folder.rstrip("/"))
    if latest_path(spark, layout) is not None:
        return False
    empty = spark.createDataFrame([], "actor_id bigint, film_count bigint")
    publish_snapshot(spark, layout, -1, _named_totals(_actor_names(actors), empty))
    return True


def latest_result(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot published by the newest batch in ``folder``'s manifest."""
    path = latest_path(spark, StreamLayout(folder.rstrip("/")))
    if path is None:
        raise FileNotFoundError(f"no report has been published under {folder}")
    return spark.read.schema(RESULT_SCHEMA).parquet(path)
