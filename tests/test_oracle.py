"""Every job over the stored tables against SQL run by DuckDB.

Runs at sf0.01 and on the ``odd`` tables, which carry NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest
from conftest import data_dir
from oracle import assert_same_bag

from marquee import jobs
from marquee.functions import ACTOR_FULL_NAME_SQL
from marquee.operators.aggregates import FILM_INDICATOR_SQL, REDUCE_BY_KEY_SQL
from marquee.operators.filters import FILTER_LONG_FILMS_SQL
from marquee.operators.joins import (
    ATTACH_ACTOR_NAME_SQL,
    JOIN_FILMS_AND_ACTORS_SQL,
    NULL_SAFE_INNER_JOIN_SQL,
    NULL_SAFE_RIGHT_JOIN_SQL,
    PAIR_JOIN_SQL,
    PROJECT_FILM_ACTOR_SQL,
)
from marquee.plans import audits, catalogue, costars, credit_feed, report, search_index
from marquee.sources.binding import BOUND_FILM_SQL
from marquee.sources.named import NAMED_ACTOR_SQL
from marquee.streaming.credit_changes import WEEKLY_CHANGES_SQL

CASES = [
    (jobs.long_film_actor_report, report.LONG_FILM_ACTOR_REPORT_SQL),
    (jobs.streaming_long_film_actor_report, report.LONG_FILM_ACTOR_REPORT_SQL),
    (jobs.long_film_credits_by_actor_id, report.LONG_FILM_CREDITS_BY_ACTOR_ID_SQL),
    (jobs.film_credit_count, report.FILM_CREDIT_COUNT_SQL),
    (jobs.report_lines, report.REPORT_LINES_SQL),
    (jobs.report_sink, report.REPORT_LINES_SQL),
    (jobs.report_summary, report.REPORT_SUMMARY_SQL),
    (jobs.row_counts, audits.ROW_COUNTS_SQL),
    (jobs.input_quality_profile, audits.INPUT_QUALITY_PROFILE_SQL),
    (jobs.orphan_credits, audits.ORPHAN_CREDITS_SQL),
    (jobs.repeated_credits, audits.REPEATED_CREDITS_SQL),
    (jobs.hot_credit_keys, audits.HOT_CREDIT_KEYS_SQL),
    (jobs.namesake_groups, audits.NAMESAKE_GROUPS_SQL),
    (jobs.required_null_counts, audits.REQUIRED_NULL_COUNTS_SQL),
    (jobs.refresh_credits, credit_feed.REFRESHED_CREDITS_SQL),
    (jobs.credit_history, credit_feed.CREDIT_HISTORY_SQL),
    (jobs.feed_backlog, credit_feed.FEED_BACKLOG_SQL),
    (jobs.streaming_credit_changes, WEEKLY_CHANGES_SQL),
    (jobs.costar_pairs, costars.COSTAR_PAIRS_SQL),
    (jobs.film_search_index, search_index.FILM_SEARCH_INDEX_SQL),
    (jobs.catalogue_trends, catalogue.CATALOGUE_TRENDS_SQL),
    (jobs.catalogue_totals, catalogue.CATALOGUE_TOTALS_SQL),
    (jobs.film_documents, catalogue.FILM_DOCUMENTS_SQL),
    (jobs.actor_careers, catalogue.ACTOR_CAREERS_SQL),
    (jobs.bind_schema, BOUND_FILM_SQL),
    (jobs.named_table_source, NAMED_ACTOR_SQL),
    (jobs.actor_full_name, ACTOR_FULL_NAME_SQL),
    (jobs.filter_long_films, FILTER_LONG_FILMS_SQL),
    (jobs.null_safe_inner_join, NULL_SAFE_INNER_JOIN_SQL),
    (jobs.null_safe_right_join, NULL_SAFE_RIGHT_JOIN_SQL),
    (jobs.pair_join, PAIR_JOIN_SQL),
    (jobs.project_film_actor, PROJECT_FILM_ACTOR_SQL),
    (jobs.attach_actor_name, ATTACH_ACTOR_NAME_SQL),
    (jobs.join_films_and_actors, JOIN_FILMS_AND_ACTORS_SQL),
    (jobs.film_indicator, FILM_INDICATOR_SQL),
    (jobs.reduce_by_key, REDUCE_BY_KEY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_bag(job(spark, root), root, sql)


def test_result_columns(spark):
    root = data_dir("sf0.001")
    assert jobs.long_film_actor_report(spark, root).dtypes == [
        ("actor_name", "string"),
        ("film_count", "bigint"),
    ]
    assert jobs.orphan_credits(spark, root).dtypes == [
        ("actor_id", "bigint"),
        ("film_id", "bigint"),
        ("last_update", "timestamp"),
        ("missing_film", "boolean"),
        ("missing_actor", "boolean"),
    ]
    assert jobs.report_sink(spark, root).columns == ["value"]
