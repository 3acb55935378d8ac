"""Co-stars, separation, search and yearly summaries against brute force."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import duckdb
import pytest
from conftest import data_dir
from fixtures import actors, credits, edge_tables, films
from oracle import duckdb_rows

from marquee import jobs
from marquee.operators.casts import known_credits
from marquee.plans.active_actors import EXACT_ACTIVE_ACTORS_SQL, active_actors, merge_summaries, summarise_years
from marquee.plans.catalogue import CATALOGUE_TOTALS_SQL, catalogue_totals, film_documents
from marquee.plans.costars import actor_separation, costar_pairs, films_of
from marquee.plans.search_index import film_search_index, search_films


def test_large_casts_are_paired_in_blocks(spark):
    people = range(10, 33)
    pairs = [(a, 1) for a in people] + [(a, 2) for a in range(10, 14)] + [(10, 1), (99, 1), (10, 7)]
    f = films(spark, {"film_id": 1}, {"film_id": 1}, {"film_id": 2})
    c = credits(spark, *({"actor_id": a, "film_id": b} for a, b in pairs))
    found = costar_pairs(f, c, actors(spark, *({"actor_id": a} for a in people)), block_actors=4).collect()
    assert {(r[0], r[1]): r[2] for r in found} == {(a, b): 1 + (b < 14) for a, b in combinations(people, 2)}
    assert len(found) == 23 * 22 // 2


def test_known_credits_are_dealt_to_more_tasks_as_they_grow(spark):
    pairs = [(1, film) for film in range(40)] + [(actor, actor) for actor in range(2, 12)] + [(1, 3), (77, 3), (78, 99)]
    c = credits(spark, *({"actor_id": a, "film_id": b} for a, b in pairs))
    f, a = films(spark, *({"film_id": i} for i in range(1, 30))), actors(spark, *({"actor_id": i} for i in range(1, 11)))
    found = known_credits(f, c, a, rows_per_task=4)
    assert found.rdd.getNumPartitions() == -(-len(pairs) // 4)
    assert sorted((r["actor_id"], r["film_id"]) for r in found.collect()) == sorted(p for p in pairs if p[0] < 11 and 0 < p[1] < 30)


def fixed_exchanges(frame, *columns: str) -> list[str]:
    """The shuffles by any of ``columns`` that take the session's number of partitions, 8 in these tests."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [keys for keys in re.findall(r"Exchange hashpartitioning\((.*), 8\), ", plan) if re.search(rf"\b({'|'.join(columns)})#", keys)]


def test_totals_are_counted_in_more_tasks_as_credits_grow(spark):
    pairs = [(1 + k % 9, 1 + k * k % 29) for k in range(70)] + [(1, film) for film in range(25)] + [(77, 3), (5, 99)]
    c = credits(spark, *({"actor_id": a, "film_id": b} for a, b in pairs))
    f = films(spark, *({"film_id": i, "rating": ("G", " g", None)[i % 3], "release_year": 2000 + i % 4, "language_id": i % 2} for i in range(1, 30)))
    a = actors(spark, *({"actor_id": i} for i in range(1, 9)))
    found = catalogue_totals(f, c, a, rows_per_task=4)
    assert not [keys for keys in fixed_exchanges(found, "film_id", "actor_id") if "," in keys or "film_id" in keys]
    con = duckdb.connect()
    for name, table in (("film", f), ("film_actor", c), ("actor", a)):
        con.register(name, table.toArrow())
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, con.execute(CATALOGUE_TOTALS_SQL).fetchall()))


def test_pairs_are_counted_in_more_tasks_as_they_grow(spark):
    people = range(10, 33)
    pairs = [(a, 1) for a in people] + [(a, 2) for a in range(10, 14)] + [(10, 1), (99, 1), (10, 7)]
    c = credits(spark, *({"actor_id": a, "film_id": b} for a, b in pairs))
    found = costar_pairs(films(spark, {"film_id": 1}, {"film_id": 2}), c, actors(spark, *({"actor_id": a} for a in people)), 4, pairs_per_task=9)
    assert not fixed_exchanges(found, "i", "costar_id")
    assert {(r[0], r[1]): r[2] for r in found.collect()} == {(a, b): 1 + (b < 14) for a, b in combinations(people, 2)}


def test_casts_are_shuffled_once_to_be_paired(spark):
    pairs = [(a, 1) for a in range(10, 21)] + [(a, 2) for a in (12, 10, 12)] + [(10, None), (None, 1), (None, None), (10, 3), (99, 2)]
    c = credits(spark, *({"actor_id": a, "film_id": b} for a, b in pairs))
    f, people = films(spark, *({"film_id": k} for k in (1, 2, 2, 3))), actors(spark, *({"actor_id": a} for a in range(10, 21)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = costar_pairs(f, c, people, block_actors=4)
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert len(re.findall(r"[-+] Exchange hashpartitioning\(film_id#\d+L?, i#", plan)) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, rows)) == [(a, b, 1 + ((a, b) == (10, 12))) for a, b in combinations(range(10, 21), 2)]


def test_separation_searches_in_more_tasks_as_credits_grow(spark):
    pairs = [(k, k + j) for k in range(4) for j in (0, 1)] + [(k, 20) for k in range(5, 12)] + [(3, 20)]
    c = credits(spark, *({"actor_id": a, "film_id": b} for a, b in pairs))
    f, a = films(spark, *({"film_id": k} for k in range(21))), actors(spark, *({"actor_id": k} for k in range(13)))
    assert {r[0]: r[1] for r in actor_separation(f, c, a, 0, rows_per_task=1).collect()} == {0: 0, 1: 1, 2: 2, 3: 3, **dict.fromkeys(range(5, 12), 4), 4: None, 12: None}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        next_films = films_of(c.select("film_id", "actor_id"), a.where("actor_id IN (1, 3)").select("actor_id"), len(pairs), rows_per_task=1)
        assert {r[0] for r in next_films.collect()} == {1, 2, 3, 4, 20}
        assert not fixed_exchanges(next_films, "film_id")
        assert next_films.rdd.getNumPartitions() == len(pairs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def separation_by_hand(folder: str) -> dict[int, int | None]:
    """Breadth-first search over a plain dictionary."""
    con = duckdb.connect()
    ids = [r[0] for r in con.execute(f"SELECT actor_id FROM '{folder}/actor.parquet'").fetchall()]
    by_film, by_actor = defaultdict(set), defaultdict(set)
    known = con.execute(
        f"SELECT DISTINCT film_id, actor_id FROM '{folder}/film_actor.parquet' "
        f"WHERE film_id IN (SELECT film_id FROM '{folder}/film.parquet') AND actor_id IN (SELECT actor_id FROM '{folder}/actor.parquet')"
    ).fetchall()
    for film, actor in known:
        by_film[film].add(actor)
        by_actor[actor].add(film)
    start = min(by_actor, key=lambda a: (len(by_actor[a]), -a))
    degrees, level = {start: 0}, [start]
    while level:
        level = list({b for a in level for film in by_actor[a] for b in by_film[film]} - set(degrees))
        degrees |= dict.fromkeys(level, max(degrees.values()) + 1)
    return {a: degrees.get(a) for a in ids}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_separation_equals_a_plain_search(spark, folder):
    found = {r["actor_id"]: r["degrees"] for r in jobs.actor_separation(spark, data_dir(folder)).collect()}
    assert found == separation_by_hand(data_dir(folder))


def test_separation_along_a_chain(spark):
    """Each film links two neighbours, so the last actor is as far as the chain is long."""
    n = 12
    f = films(spark, *({"film_id": k} for k in range(n)))
    a = actors(spark, *({"actor_id": k} for k in range(n + 2)))
    c = credits(spark, *({"film_id": k, "actor_id": k + j} for k in range(n) for j in (0, 1)))
    assert {r[0]: r[1] for r in actor_separation(f, c, a, start=0).collect()} == {**{k: k for k in range(n + 1)}, n + 1: None}
    assert {r[0]: r[1] for r in actor_separation(f, c, a, start=n + 1).collect()} == {**dict.fromkeys(range(n + 1)), n + 1: 0}


def test_search_prefers_rare_words(spark):
    texts = ["'sea':1 'sea':4 'storm':2", "'sea':3 'Sea':9 storm:1 'storm'", None, "'sea':2 'it''s':5 '':7 'x':99999999999", "no tokens"]
    index = film_search_index(films(spark, *({"film_id": k, "fulltext": t} for k, t in enumerate([*texts, texts[0]]))))
    entries = {(r["lexeme"], r["film_id"]): (r["positions"], round(r["weight"], 6)) for r in index.collect()}
    assert entries[("storm", 0)] == entries[("storm", 5)] == ([2], 0.693147)  # two of four films have it
    assert ("storm", 1) not in entries and entries[("Sea", 1)][0] == [9] and entries[("it''s", 3)][0] == [5]
    assert entries[("sea", 0)] == ([1, 4], 0.0)  # every indexed film has it
    best = search_films(index, ["sea", "storm", "absent"]).orderBy("found", "score", ascending=False).first()
    assert best["film_id"] in (0, 5) and best["found"] == 2


def test_documents_are_json_lines(spark, scratch):
    jobs.film_documents(spark, data_dir("sf0.001"), scratch + "/docs").count()
    lines = [json.loads(line) for part in Path(scratch, "docs").glob("part-*") for line in part.read_text("utf-8").splitlines()]
    ids = {r[0] for r in duckdb_rows(data_dir("sf0.001"), "SELECT DISTINCT film_id FROM film")}
    assert {d["film_id"] for d in lines} == ids and len(lines) == len(ids)
    assert all(d["actors"] == sorted(d["actors"], key=lambda a: a["actor_id"]) for d in lines)


def test_documents_count_credits_once_and_list_them_by_film(spark, monkeypatch):
    f = films(spark, {"film_id": 1}, {"film_id": 1}, {"film_id": 2, "title": None}, {"film_id": 3})
    a = actors(spark, {"actor_id": 7, "first_name": None}, {"actor_id": 8}, {"actor_id": 9, "last_name": None})
    pairs = [(9, 1), (7, 1), (9, 1), (8, 2), (8, None), (None, 1), (77, 2), (8, 99)]
    c = credits(spark, *({"actor_id": x, "film_id": y} for x, y in pairs))
    counted, count = [], type(c).count
    monkeypatch.setattr(type(c), "count", lambda self: counted.append(self) or count(self))
    found = film_documents(f, c, a)
    assert len(counted) == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(film_id#\d+L?, 8\), REPARTITION_BY_COL", plan)
    assert {r["film_id"]: [tuple(x) for x in r["actors"]] for r in found.collect()} == {
        1: [(7, "null Example"), (9, "Noor null")], 2: [(8, "Noor Example")], 3: []
    }


def test_lists_of_actors_stay_where_they_are_made(spark):
    pairs = [(actor, film) for film in (1, 2, 2, 3) for actor in (7, 8, 9)] + [(77, 2), (8, 99)]
    c = credits(spark, *({"actor_id": x, "film_id": y} for x, y in pairs))
    f, a = films(spark, *({"film_id": k} for k in (1, 1, 2, 3, 4))), actors(spark, *({"actor_id": k} for k in (7, 8, 9)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = film_documents(f, c, a, rows_per_task=1)
        assert not fixed_exchanges(found, "film_id")
        assert {r["film_id"]: [x["actor_id"] for x in r["actors"]] for r in found.collect()} == {1: [7, 8, 9], 2: [7, 8, 9], 3: [7, 8, 9], 4: []}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def assert_close(spark_rows, exact: dict) -> None:
    found = {r[0]: r[1:] for r in spark_rows}
    assert found.keys() == exact.keys()
    for year, counts in exact.items():
        assert all(abs(f - n) <= 0.05 * n for f, n in zip(found[year], counts, strict=True)), year


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_active_actors_are_close_to_exact_counts(spark, folder):
    exact = {r[0]: r[1:] for r in duckdb_rows(data_dir(folder), EXACT_ACTIVE_ACTORS_SQL)}
    assert_close(jobs.active_actors(spark, data_dir(folder)).collect(), exact)


def test_summaries_take_credits_in_portions_and_again(spark):
    t = jobs._tables(spark, data_dir("sf0.01"), "film", "film_actor", "actor")
    first, second = t["film_actor"].randomSplit([0.3, 0.7], seed=1)
    parts = [summarise_years(t["film"], c, t["actor"]) for c in (first, second, first)]
    merged = merge_summaries(merge_summaries(parts[0], parts[1]), parts[2])
    exact = {r[0]: r[1:] for r in duckdb_rows(data_dir("sf0.01"), EXACT_ACTIVE_ACTORS_SQL)}
    assert_close(active_actors(merged).collect(), exact)


def test_small_catalogue(spark):
    f, c, a = edge_tables(spark)
    pairs = {(r[0], r[1]): r[2] for r in costar_pairs(f, c, a).collect()}
    assert pairs[(111, 114)] == 1 and pairs[(111, 112)] == 1 and (111, 113) not in pairs
