"""Every job runs on empty tables, with the result the definitions give."""

from __future__ import annotations

import pytest

from marquee import jobs
from marquee.schemas import CATALOGUE_SCHEMAS

# Rows each job returns when all three tables are empty.
EXPECTED_ROWS = {
    "long_film_actor_report": 0,
    "streaming_long_film_actor_report": 0,
    "long_film_credits_by_actor_id": 0,
    "film_credit_count": 0,
    "input_quality_profile": 11,
    "orphan_credits": 0,
    "repeated_credits": 0,
    "late_credits": 0,
    "refresh_credits": 0,
    "credit_history": 0,
    "feed_backlog": 0,
    "streaming_credit_changes": 0,
    "costar_pairs": 0,
    "actor_separation": 0,
    "film_search_index": 0,
    "catalogue_trends": 0,
    "catalogue_totals": 0,
    "film_documents": 0,
    "actor_careers": 0,
    "active_actors": 0,
    "hot_credit_keys": 0,
    "namesake_groups": 0,
    "name_variants": 0,
    "required_null_counts": 5,
    "bind_schema": 0,
    "named_table_source": 0,
    "report_lines": 0,
    "report_sink": 0,
    "row_counts": 4,
    "report_summary": 1,
    "filter_long_films": 0,
    "null_safe_inner_join": 0,
    "null_safe_right_join": 0,
    "pair_join": 0,
    "project_film_actor": 0,
    "attach_actor_name": 0,
    "join_films_and_actors": 0,
    "film_indicator": 0,
    "reduce_by_key": 0,
    "actor_full_name": 0,
}


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-catalogue"))
    for name, schema in CATALOGUE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name,rows", sorted(EXPECTED_ROWS.items()))
def test_job_on_empty_tables(spark, empty_root, name, rows):
    df = getattr(jobs, name)(spark, empty_root)
    assert df.count() == rows
    if name in ("input_quality_profile", "required_null_counts", "row_counts"):
        assert all(r[-1] == 0 for r in df.collect())
    if name == "report_summary":
        assert df.collect() == [(0, 0, 0)]
