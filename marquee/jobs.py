"""Each report as a function of a session and a folder of Parquet tables.

``root`` holds ``film.parquet``, ``actor.parquet``, ``film_actor.parquet`` and,
for the jobs on changes to credits, ``credit_feed.parquet``.
Every function reads the whole tables, binds them to their declared schemas
and returns a lazy DataFrame, except where noted: jobs that write (the report
job, the text sink, the stream) do so under a fresh folder inside the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import operators as ops
from marquee.functions import actor_full_name as full_name_column
from marquee.plans import active_actors as yearly_actors
from marquee.plans import audits, catalogue, costars, credit_feed, report, search_index
from marquee.plans.report_job import InputTables, load_inputs, read_report, run_report_job
from marquee.schemas import (
    ACTOR_SCHEMA,
    CATALOGUE_SCHEMAS,
    FILM_ACTOR_SCHEMA,
    FILM_SCHEMA,
    required_columns,
)
from marquee.session import fresh_folder, stored_step
from marquee.sources import ParquetFolderSource, load_table, load_tables, read_lines, write_lines
from marquee.sources.arrival import ARRIVAL_COLUMNS, with_arrival_order
from marquee.sources.binding import bind_columns
from marquee.streaming import (
    change_counts,
    credit_feed_stream,
    credit_stream,
    latest_result,
    publish_initial,
    start_change_counts,
    start_report_stream,
)


def _inputs(spark: SparkSession, root: str) -> InputTables:
    return load_inputs(ParquetFolderSource(spark, root))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One catalogue table, bound to its schema (NULLs not checked)."""
    return load_table(ParquetFolderSource(spark, root), name, check_nulls=False)


def _tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Some catalogue tables, bound to their schemas (NULLs not checked)."""
    return load_tables(ParquetFolderSource(spark, root), names, check_nulls=False)


# -- the report and its outputs ---------------------------------------------


def long_film_actor_report(spark: SparkSession, root: str) -> DataFrame:
    """Long-film credits per actor name, zeros kept: the full batch job.

    Validates the inputs (types and required NULLs, with row counts), writes
    the report table and its text lines under a fresh shared folder, and
    returns the stored report.
    """
    run = run_report_job(spark, ParquetFolderSource(spark, root), fresh_folder(spark, "report"))
    return read_report(spark, run.report_path)


def long_film_credits_by_actor_id(spark: SparkSession, root: str) -> DataFrame:
    """Long-film credits per actor row, so namesakes stay apart."""
    t = _inputs(spark, root)
    return report.long_film_credits_by_actor_id(t.films, t.credits, t.actors)


def film_credit_count(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct film, the credits that name an existing actor; 0 if none."""
    t = _inputs(spark, root)
    return report.film_credit_count(t.films, t.credits, t.actors)


def _report(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    return report.long_film_actor_report(t.films, t.credits, t.actors)


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The report as text lines ``<name> -> <count>``."""
    return report.report_lines(_report(spark, root))


def report_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the report lines as text from the executors and read them back.

    Given a ``folder``, Spark replaces the earlier output in it; without one,
    the lines go to a new folder.
    """
    lines = report.report_lines(_report(spark, root))
    if folder is None:
        folder = fresh_folder(spark, "report-lines")
        write_lines(lines, folder)
    else:
        write_lines(lines, folder, mode="overwrite")
    return read_lines(spark, folder)


def report_summary(spark: SparkSession, root: str) -> DataFrame:
    """Names in the report, credits counted, and names with zero."""
    return report.report_summary(_report(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of film, actor, film_actor and of the report, as labelled rows."""
    t = _inputs(spark, root)
    result = report.long_film_actor_report(t.films, t.credits, t.actors)
    return ops.labelled_counts({**t.by_name(), "result": result})


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter that stream the table stored at ``path``.

    A table stored as a folder of parts streams that folder; a table stored
    as one file streams its parent folder, filtered to that file name.
    """
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1]):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return parent, name
    return path, None


def streaming_long_film_actor_report(spark: SparkSession, root: str) -> DataFrame:
    """The report kept current over credits read as a stream of files.

    Runs the stream over every credit file present (one or more
    micro-batches), then returns the full result published after the last
    batch. Progress and state live under a fresh shared folder.
    """
    t = _tables(spark, root, "film", "actor")
    folder, glob = _stream_location(spark, ParquetFolderSource(spark, root).path("film_actor"))
    out = fresh_folder(spark, "report-stream")
    query = start_report_stream(
        spark, credit_stream(spark, folder, file_glob=glob), t["film"], t["actor"], out
    )
    query.awaitTermination()
    # Without any credit file no batch runs; every name then has 0.
    publish_initial(spark, t["actor"], out)
    return latest_result(spark, out)


# -- credits and the feed of their changes -----------------------------------


def refresh_credits(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply the feed of changes to the stored credits.

    Writes the refreshed ``credits``, and the feed rows that name no actor or no
    film to ``quarantine``, both under ``folder``, a new one by default. Returns
    the credits as written.
    """
    t = _tables(spark, root, "film_actor", "credit_feed")
    folder = folder or fresh_folder(spark, "refreshed-credits")
    credit_feed.split_feed(t["credit_feed"])[1].write.parquet(f"{folder}/quarantine")
    refreshed = credit_feed.refresh_credits(t["film_actor"], t["credit_feed"])
    refreshed.write.parquet(f"{folder}/credits")
    return spark.read.schema(refreshed.schema).parquet(f"{folder}/credits")


def credit_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each credit stood."""
    t = _tables(spark, root, "film_actor", "credit_feed")
    return credit_feed.credit_history(t["film_actor"], t["credit_feed"])


def feed_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Week by week, the changes that were made but not yet delivered."""
    return credit_feed.feed_backlog(_table(spark, root, "credit_feed"))


def streaming_credit_changes(spark: SparkSession, root: str) -> DataFrame:
    """Recorded, withdrawn and late changes per week, counted over the feed as a stream."""
    folder, glob = _stream_location(spark, ParquetFolderSource(spark, root).path("credit_feed"))
    out = fresh_folder(spark, "credit-changes")
    for query in start_change_counts(spark, credit_feed_stream(spark, folder, file_glob=glob), out):
        query.awaitTermination()
    return change_counts(spark, out)


# -- the catalogue at a glance -------------------------------------------------


def costar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All pairs of actors who share a film, and how many they share."""
    t = _tables(spark, root, "film", "film_actor", "actor")
    return costars.costar_pairs(t["film"], t["film_actor"], t["actor"])


def actor_separation(spark: SparkSession, root: str, start: int | None = None) -> DataFrame:
    """Over how many shared films the actor ``start`` is linked to every other one."""
    t = _tables(spark, root, "film", "film_actor", "actor")
    return costars.actor_separation(t["film"], t["film_actor"], t["actor"], start)


def film_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The words of the films' search text, with their positions and weights."""
    return search_index.film_search_index(_table(spark, root, "film"))


def catalogue_trends(spark: SparkSession, root: str) -> DataFrame:
    """Film length and cast size by audience rating and release year."""
    t = _tables(spark, root, "film", "film_actor", "actor")
    return catalogue.catalogue_trends(t["film"], t["film_actor"], t["actor"])


def catalogue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Films, credits and actors by rating, year and language, with all subtotals."""
    t = _tables(spark, root, "film", "film_actor", "actor")
    return catalogue.catalogue_totals(t["film"], t["film_actor"], t["actor"])


def actor_careers(spark: SparkSession, root: str) -> DataFrame:
    """First, last and busiest year of every actor, longest run of years and longest break."""
    t = _tables(spark, root, "film", "film_actor", "actor")
    return catalogue.actor_careers(t["film"], t["film_actor"], t["actor"])


def film_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write one JSON document per film to ``folder``, a new one by default, and read them back."""
    t = _tables(spark, root, "film", "film_actor", "actor")
    folder = folder or fresh_folder(spark, "film-documents")
    catalogue.write_film_documents(catalogue.film_documents(t["film"], t["film_actor"], t["actor"]), folder)
    return catalogue.read_film_documents(spark, folder)


def active_actors(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of the actors of each release year, and estimate from them how many were active."""
    t = _tables(spark, root, "film", "film_actor", "actor")
    summaries = yearly_actors.summarise_years(t["film"], t["film_actor"], t["actor"])
    return yearly_actors.active_actors(stored_step(summaries, "active-actors"))


# -- input audits -------------------------------------------------------------


def input_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sizes, long films, edge lengths, missing names, repeated and orphan credits."""
    t = _inputs(spark, root)
    return audits.input_quality_profile(t.films, t.credits, t.actors)


def orphan_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits whose film or actor does not exist."""
    t = _inputs(spark, root)
    return audits.orphan_credits(t.films, t.credits, t.actors)


def late_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits stamped earlier than a credit that arrived before them, in file order."""
    source = ParquetFolderSource(spark, root)
    scan = with_arrival_order(source.load("film_actor"))
    credits = bind_columns(scan, FILM_ACTOR_SCHEMA, "film_actor", keep=ARRIVAL_COLUMNS)
    return audits.late_credits(credits)


def hot_credit_keys(spark: SparkSession, root: str) -> DataFrame:
    """The twenty actors and twenty films with the most credits, and their share."""
    return audits.hot_credit_keys(_table(spark, root, "film_actor"))


def repeated_credits(spark: SparkSession, root: str) -> DataFrame:
    """Actor and film pairs credited more than once."""
    return audits.repeated_credits(_table(spark, root, "film_actor"))


def namesake_groups(spark: SparkSession, root: str) -> DataFrame:
    """Display names shared by several actors."""
    return audits.namesake_groups(_table(spark, root, "actor"))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Report names that differ only in case, outer spaces or accent encoding."""
    return audits.name_variants(_report(spark, root))


def required_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the required columns of the three tables, over every row."""
    t = _inputs(spark, root)
    return audits.required_null_counts(
        {
            name: (df, required_columns(CATALOGUE_SCHEMAS[name]))
            for name, df in t.by_name().items()
        }
    )


# -- sources ------------------------------------------------------------------


def bind_schema(spark: SparkSession, root: str) -> DataFrame:
    """The stored film table bound to its declared schema, NULLs checked."""
    return load_table(ParquetFolderSource(spark, root), "film", FILM_SCHEMA, check_nulls=True)


def named_table_source(spark: SparkSession, root: str) -> DataFrame:
    """The table named ``actor``, resolved by name and bound to its schema."""
    return load_table(ParquetFolderSource(spark, root), "actor", ACTOR_SCHEMA, check_nulls=True)


# -- the report's building blocks -------------------------------------------


def actor_full_name(spark: SparkSession, root: str) -> DataFrame:
    """Every actor with its display name."""
    actors = _table(spark, root, "actor")
    return actors.select("actor_id", full_name_column().alias("actor_name"))


def filter_long_films(spark: SparkSession, root: str) -> DataFrame:
    """Films of 90 minutes or more, with all their columns."""
    return ops.filter_long_films(_table(spark, root, "film"))


def null_safe_inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Films joined to their credits on ``film_id``, NULLs equal."""
    t = _tables(spark, root, "film", "film_actor")
    return ops.null_safe_inner_join(t["film"], t["film_actor"], "film_id", "film_id", "f", "c").select(
        "f.film_id", "f.length", "c.actor_id", "c.last_update"
    )


def null_safe_right_join(spark: SparkSession, root: str) -> DataFrame:
    """Credits right-joined to actors on ``actor_id``, NULLs equal; every actor kept."""
    t = _tables(spark, root, "film_actor", "actor")
    return ops.null_safe_right_join(t["film_actor"], t["actor"], "actor_id").select(
        "_2.actor_id", "_2.first_name", "_2.last_name", "_1.film_id"
    )


def pair_join(spark: SparkSession, root: str) -> DataFrame:
    """Credits right-joined to actors, each side kept as one whole record."""
    t = _tables(spark, root, "film_actor", "actor")
    return ops.pair_join(t["film_actor"], t["actor"], "actor_id", how="right")


def project_film_actor(spark: SparkSession, root: str) -> DataFrame:
    """Each (film, credit) pair as its two ids and an empty name slot."""
    t = _tables(spark, root, "film", "film_actor")
    return ops.project_film_actor(t["film"], t["film_actor"])


def attach_actor_name(spark: SparkSession, root: str) -> DataFrame:
    """(film, credit) pairs over all films right-joined to named actors."""
    t = _inputs(spark, root)
    return ops.attach_actor_name(ops.project_film_actor(t.films, t.credits), t.actors)


def join_films_and_actors(spark: SparkSession, root: str) -> DataFrame:
    """Bridge join of long films to actors: one row per match or unmatched actor."""
    t = _inputs(spark, root)
    return ops.join_films_and_actors(ops.filter_long_films(t.films), t.credits, t.actors)


def film_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Bridge-join rows as ``(name, 1)`` credits or ``(name, 0)`` placeholders."""
    return ops.film_indicator(join_films_and_actors(spark, root))


def reduce_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Credits per actor name in any existing film, summed by name.

    The rows summed are ``(name, count)`` per actor row, where count is that
    actor's matches over all films: the bridge join's indicator rows already
    added up per actor, partially in each task. Addition is associative, so
    summing these by name gives the same result as summing one indicator row
    per bridge row, without materializing the bridge join.
    """
    t = _inputs(spark, root)
    per_actor = report.long_film_credits_by_actor_id(t.films, t.credits, t.actors, min_length=None)
    return ops.reduce_by_key(per_actor.select("actor_name", "film_count"))
