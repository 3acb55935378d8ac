"""Null-safe joins against nested loops, on random keys that include NULL."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee import operators as ops

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
sides = st.lists(st.tuples(keys, st.integers(0, 99)), max_size=10)


def same(a, b):
    return a == b  # None == None is True: the <=> comparison


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=sides, right=sides)
def test_pair_join_matches_nested_loops(spark, left, right):
    l_df = spark.createDataFrame(left, "k bigint, lv int")
    r_df = spark.createDataFrame(right, "k bigint, rv int")

    inner = Counter(
        (lk, lv, rk, rv) for lk, lv in left for rk, rv in right if same(lk, rk)
    )
    got_inner = Counter(
        (r["_1"]["k"], r["_1"]["lv"], r["_2"]["k"], r["_2"]["rv"])
        for r in ops.pair_join(l_df, r_df, "k").collect()
    )
    assert got_inner == inner

    right_outer = inner + Counter(
        (None, None, rk, rv) for rk, rv in right if not any(same(lk, rk) for lk, _ in left)
    )
    rows = ops.null_safe_right_join(l_df, r_df, "k").collect()
    got_outer = Counter(
        (*(r["_1"] if r["_1"] is not None else (None, None)), r["_2"]["k"], r["_2"]["rv"])
        for r in rows
    )
    assert got_outer == right_outer
    # A matched left record is never NULL as a whole, even with a NULL key.
    assert sum(r["_1"] is not None for r in rows) == sum(inner.values())


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    films=st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(85, 95))), max_size=6),
    credits=st.lists(st.tuples(keys, keys), max_size=10),
    actors=st.lists(st.tuples(keys, st.sampled_from(["A", "B", None])), max_size=5),
)
def test_bridge_join_matches_nested_loops(spark, films, credits, actors):
    f = spark.createDataFrame(films, "film_id bigint, length smallint")
    c = spark.createDataFrame(credits, "actor_id bigint, film_id bigint")
    a = spark.createDataFrame(
        [(k, first, "X") for k, first in actors],
        "actor_id bigint, first_name string, last_name string",
    )
    long_films = [fid for fid, length in films if length is not None and length >= 90]
    expected = Counter()
    for actor_id, first in actors:
        name = f"{first if first is not None else 'null'} X"
        matches = [
            fid
            for c_actor, c_film in credits
            if same(c_actor, actor_id)
            for fid in long_films
            if same(fid, c_film)
        ]
        for fid in matches:
            expected[(fid, actor_id, name)] += 1
        if not matches:
            expected[(None, actor_id, name)] += 1
    got = Counter(
        tuple(r) for r in ops.join_films_and_actors(ops.filter_long_films(f), c, a).collect()
    )
    assert got == expected


string_keys = st.one_of(st.none(), st.sampled_from(["", "a", "b"]))
string_sides = st.lists(st.tuples(string_keys, st.integers(0, 99)), max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=string_sides, right=string_sides)
def test_right_join_on_string_keys_keeps_null_and_empty_apart(spark, left, right):
    l_df = spark.createDataFrame(left, "k string, lv int")
    r_df = spark.createDataFrame(right, "k string, rv int")
    expected = Counter(
        (lv, rk, rv) for lk, lv in left for rk, rv in right if same(lk, rk)
    ) + Counter(
        (None, rk, rv) for rk, rv in right if not any(same(lk, rk) for lk, _ in left)
    )
    got = Counter(
        (r["_1"]["lv"] if r["_1"] is not None else None, r["_2"]["k"], r["_2"]["rv"])
        for r in ops.null_safe_right_join(l_df, r_df, "k").collect()
    )
    assert got == expected
