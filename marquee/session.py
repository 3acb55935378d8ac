"""Session settings and the shared folder for job outputs.

The reports are plain DataFrame plans; these settings let Spark run them
well at scale: adaptive execution re-plans joins from measured shuffle
sizes, coalesces small partitions and splits skewed ones.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce small shuffle partitions towards 128 MB rather than keeping as
    # many as possible; start from a high spark.sql.shuffle.partitions.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Split a hot join key even when that costs an extra shuffle: one key may
    # hold a third of all credits.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "marquee",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, plus ``conf`` on top.

    ``master`` is left to ``spark-submit`` when None. ``shuffle_partitions``
    should be about the number of cores times two to three; adaptive
    execution coalesces the partitions that turn out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Local-mode fallback folders, one per Spark application.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs: ``spark.checkpoint.dir``.

    Every executor and the Spark driver must see this folder, so job outputs,
    streaming checkpoints and tables that cut lineage go under it. Only when
    Spark runs in local mode, where all tasks share one machine, does an
    unset folder fall back to a new temporary folder for the application.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if spark.conf.get("spark.master", "").startswith("local"):
        app = spark.conf.get("spark.app.id", "")
        if app not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="marquee-")
        return _LOCAL_FOLDERS[app]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every "
        "executor shares, or pass output folders explicitly"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under :func:`shared_folder` for one run."""
    return f"{shared_folder(spark)}/marquee/{purpose}-{uuid.uuid4().hex}"


def stored_step(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back.

    What follows starts from the files: a lost executor repeats nothing that
    lies before them, and Spark knows their size.
    """
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
