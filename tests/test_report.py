"""The report and its building blocks on small tables built here."""

from __future__ import annotations

from collections import Counter

import pytest
from fixtures import EDGE_REPORT, actors, credits, edge_tables, films
from pyspark.sql import functions as F

from marquee import operators as ops
from marquee.functions import strict_full_name
from marquee.plans import report


def as_dict(df, key="actor_name", value="film_count"):
    rows = df.collect()
    out = {r[key]: r[value] for r in rows}
    assert len(out) == len(rows), "key repeated"
    return out


@pytest.mark.parametrize("length,kept", [(95, 1), (90, 1), (None, 0), (89, 0)])
def test_filter_long_films_bound(spark, length, kept):
    df = films(spark, {"length": length})
    assert ops.filter_long_films(df).count() == kept


def test_filter_keeps_all_columns_and_repeats(spark):
    df = films(spark, {"length": 0}, {"length": 400}, {"length": 400})
    out = ops.filter_long_films(df)
    assert out.schema == df.schema
    assert out.count() == 2


def test_default_rows_give_one_credit(spark):
    out = report.long_film_actor_report(films(spark, {}), credits(spark, {}), actors(spark, {}))
    assert out.collect() == [("Noor Example", 1)]


def test_edge_report(spark):
    f, c, a = edge_tables(spark)
    assert as_dict(report.long_film_actor_report(f, c, a)) == EDGE_REPORT


def test_edge_join_sizes(spark):
    f, c, a = edge_tables(spark)
    long_films = ops.filter_long_films(f)
    assert long_films.count() == 3
    assert ops.null_safe_inner_join(long_films, c, "film_id").count() == 9
    assert ops.join_films_and_actors(long_films, c, a).count() == 10


def test_composition_equals_report(spark):
    """Counting bridge rows per name equals the pre-aggregated plan."""
    f, c, a = edge_tables(spark)
    bridge = ops.join_films_and_actors(ops.filter_long_films(f), c, a)
    via_reduce = ops.reduce_by_key(ops.film_indicator(bridge))
    via_count = ops.actor_film_count(bridge)
    assert as_dict(via_reduce) == as_dict(via_count) == EDGE_REPORT


def test_empty_inputs(spark):
    f, c, a = edge_tables(spark)
    assert report.long_film_actor_report(f, c, a.limit(0)).count() == 0
    zeros = dict.fromkeys(EDGE_REPORT, 0)
    assert as_dict(report.long_film_actor_report(f.limit(0), c, a)) == zeros
    assert as_dict(report.long_film_actor_report(f, c.limit(0), a)) == zeros


def test_actor_film_count_ignores_nameless_rows(spark):
    rows = spark.createDataFrame(
        [(101, 111, None), (None, 112, "A"), (101, 113, "B")],
        "film_id bigint, actor_id bigint, actor_name string",
    )
    assert as_dict(ops.actor_film_count(rows)) == {"A": 0, "B": 1}
    assert as_dict(ops.reduce_by_key(ops.film_indicator(rows))) == {"A": 0, "B": 1}


def test_strict_names_drop_rows_with_a_null_part(spark):
    f, c, a = edge_tables(spark)
    bridge = ops.join_films_and_actors(ops.filter_long_films(f), c, a, name=strict_full_name())
    counts = as_dict(ops.actor_film_count(bridge))
    assert "Dee null" not in counts and None not in counts
    assert counts["Noor Example"] == 3


def test_null_keys_match_each_other(spark):
    left = spark.createDataFrame([(None, "l0"), (1, "l1")], "k bigint, lv string")
    right = spark.createDataFrame([(None, "r0"), (2, "r2")], "k bigint, rv string")
    inner = ops.null_safe_inner_join(left, right, "k")
    assert inner.select("lv", "rv").collect() == [("l0", "r0")]
    pairs = ops.pair_join(left, right, "k", how="right")
    got = {r["_2"]["rv"]: r["_1"] for r in pairs.collect()}
    assert got["r0"] is not None and got["r0"]["k"] is None
    assert got["r2"] is None


def test_pair_join_keeps_whole_records(spark):
    f, c, a = edge_tables(spark)
    pairs = ops.pair_join(c, a, "actor_id", how="right")
    assert pairs.schema["_1"].dataType.fieldNames() == ["actor_id", "film_id", "last_update"]
    assert pairs.schema["_2"].dataType.fieldNames() == [
        "actor_id", "first_name", "last_name", "last_update",
    ]
    unmatched = pairs.where(F.col("_1").isNull()).select("_2.actor_id").collect()
    assert [r[0] for r in unmatched] == [113]
    # 12 credits name an existing actor, plus the unlinked actor.
    assert pairs.count() == 13


def test_credits_by_actor_id_keep_namesakes_apart(spark):
    f, c, a = edge_tables(spark)
    by_id = report.long_film_credits_by_actor_id(f, c, a)
    got = {r["actor_id"]: r["film_count"] for r in by_id.collect()}
    assert got == {111: 2, 112: 0, 113: 0, 114: 1, 115: 1, 116: 2, 117: 1, 118: 1}
    by_name = Counter()
    for r in by_id.collect():
        by_name[r["actor_name"]] += r["film_count"]
    assert dict(by_name) == EDGE_REPORT


def test_film_credit_count(spark):
    f, c, a = edge_tables(spark)
    got = {r["film_id"]: r["credit_count"] for r in report.film_credit_count(f, c, a).collect()}
    # Film 105 is credited only to a missing actor; 999 is not a film.
    assert got == {101: 5, 102: 3, 103: 2, 104: 1, 105: 0}


def test_repeated_film_rows_multiply_matches(spark):
    f = films(spark, {"film_id": 1, "length": 100}, {"film_id": 1, "length": 100})
    c = credits(spark, {"actor_id": 7, "film_id": 1})
    a = actors(spark, {"actor_id": 7, "first_name": "X", "last_name": "Y"})
    assert as_dict(report.long_film_actor_report(f, c, a)) == {"X Y": 2}
    assert report.film_credit_count(f, c, a).collect() == [(1, 1)]


def test_report_lines_and_summary(spark):
    f, c, a = edge_tables(spark)
    rep = report.long_film_actor_report(f, c, a)
    lines = sorted(r["line"] for r in report.report_lines(rep).collect())
    assert lines[0] == "Ann Short -> 0" and "Noor Example -> 3" in lines
    assert report.report_summary(rep).collect() == [(6, 8, 2)]
    assert report.report_summary(rep.limit(0)).collect() == [(0, 0, 0)]


def test_repartitioning_changes_nothing(spark):
    f, c, a = edge_tables(spark)
    base = as_dict(report.long_film_actor_report(f, c, a))
    shuffled = report.long_film_actor_report(
        f.repartition(3), c.repartition(5, "film_id"), a.repartition(2)
    )
    assert as_dict(shuffled) == base


def test_reduce_over_per_actor_sums_equals_reduce_over_bridge_rows(spark):
    f, c, a = edge_tables(spark)
    bridge = ops.attach_actor_name(ops.project_film_actor(f, c), a)
    via_rows = ops.reduce_by_key(ops.film_indicator(bridge))
    per_actor = report.long_film_credits_by_actor_id(f, c, a, min_length=None)
    via_sums = ops.reduce_by_key(per_actor.select("actor_name", "film_count"))
    assert as_dict(via_rows) == as_dict(via_sums)
    assert as_dict(via_sums)["Ann Short"] == 2


def test_pair_join_refuses_other_join_types(spark):
    f, c, a = edge_tables(spark)
    with pytest.raises(ValueError, match="unsupported join type"):
        ops.pair_join(c, a, "actor_id", how="left")


def test_film_credit_count_skips_missing_and_null_actors(spark):
    f, c, a = edge_tables(spark)
    c = c.unionByName(spark.createDataFrame([(None, 101, None), (None, 101, None)], c.schema))
    expected = {101: 5, 102: 3, 103: 2, 104: 1, 105: 0}
    got = report.film_credit_count(f, c, a).collect()
    assert {r["film_id"]: r["credit_count"] for r in got} == expected
