"""Input audits on the edge tables, and the report against a brute force."""

from __future__ import annotations

from collections import Counter

from fixtures import credits, edge_tables
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import plan_text
from pyspark.sql import functions as F

from marquee.plans import audits, report
from marquee.schemas import CATALOGUE_SCHEMAS, required_columns


def test_orphan_credits(spark):
    f, c, a = edge_tables(spark)
    got = sorted(
        (r["actor_id"], r["film_id"], r["missing_film"], r["missing_actor"])
        for r in audits.orphan_credits(f, c, a).collect()
    )
    assert got == [(116, 999, True, False), (999, 105, False, True)]


def test_orphan_credit_missing_both(spark):
    f, c, a = edge_tables(spark)
    c = c.unionByName(credits(spark, {"actor_id": 998, "film_id": 997}))
    both = [r for r in audits.orphan_credits(f, c, a).collect() if r["actor_id"] == 998]
    assert [(r["missing_film"], r["missing_actor"]) for r in both] == [(True, True)]


def test_repeated_credits(spark):
    f, c, a = edge_tables(spark)
    got = [(r["actor_id"], r["film_id"], r["copies"]) for r in audits.repeated_credits(c).collect()]
    assert got == [(116, 101, 2)]


def test_namesake_groups(spark):
    f, c, a = edge_tables(spark)
    got = sorted(tuple(r) for r in audits.namesake_groups(a).collect())
    assert got == [("Mary Jo Lee", 2, 117, 118), ("Noor Example", 2, 111, 114)]


def test_input_quality_profile(spark):
    f, c, a = edge_tables(spark)
    got = {r["measure"]: r["value"] for r in audits.input_quality_profile(f, c, a).collect()}
    assert got == {
        "film_rows": 5,
        "long_films": 3,
        "films_null_length": 1,
        "films_length_89": 1,
        "films_length_90": 1,
        "actor_rows": 8,
        "actors_null_last_name": 1,
        "credit_rows": 13,
        "credits_repeating_pair": 1,
        "credits_missing_film": 1,
        "credits_missing_actor": 1,
    }


def test_required_null_counts(spark):
    f, c, a = edge_tables(spark)
    f = f.unionByName(f.limit(1).withColumn("rental_duration", F.lit(None).cast("smallint")))
    tables = {"film": f, "actor": a, "film_actor": c}
    got = {
        (r["table_name"], r["column_name"]): r["null_count"]
        for r in audits.required_null_counts(
            {n: (df, required_columns(CATALOGUE_SCHEMAS[n])) for n, df in tables.items()}
        ).collect()
    }
    assert got == {
        ("film", "film_id"): 0,
        ("film", "rental_duration"): 1,
        ("actor", "actor_id"): 0,
        ("film_actor", "actor_id"): 0,
        ("film_actor", "film_id"): 0,
    }


def brute_force_report(films, credits, actors):
    """Nested loops over plain tuples: the definition of the report."""
    out = Counter()
    for actor_id, first, last in actors:
        name = f"{first if first is not None else 'null'} {last if last is not None else 'null'}"
        out[name] += 0
        for c_actor, c_film in credits:
            if c_actor != actor_id:
                continue
            for film_id, length in films:
                if film_id == c_film and length is not None and length >= 90:
                    out[name] += 1
    return dict(out)


names = st.sampled_from(["A", "B", "A B", "B C", None, "null", " A"])
ids = st.integers(min_value=1, max_value=6)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    film_rows=st.lists(st.tuples(ids, st.one_of(st.none(), st.integers(80, 100))), max_size=8),
    credit_rows=st.lists(st.tuples(ids, ids), max_size=15),
    actor_rows=st.lists(st.tuples(ids, names, names), max_size=6, unique_by=lambda r: r[0]),
)
def test_report_matches_brute_force(spark, film_rows, credit_rows, actor_rows):
    f = spark.createDataFrame(film_rows, "film_id bigint, length smallint")
    c = spark.createDataFrame(credit_rows, "actor_id bigint, film_id bigint")
    a = spark.createDataFrame(actor_rows, "actor_id bigint, first_name string, last_name string")
    got = {r["actor_name"]: r["film_count"] for r in report.long_film_actor_report(f, c, a).collect()}
    assert got == brute_force_report(film_rows, credit_rows, actor_rows)


def brute_force_variants(report_rows):
    """Group names by NFC-normalized, trimmed, case-folded text."""
    import unicodedata

    groups: dict[str, list] = {}
    for name, count in report_rows:
        key = unicodedata.normalize("NFC", name.strip()).casefold()
        groups.setdefault(key, []).append((name, count))
    return sorted(
        (min(n for n, _ in g), len(g), sum(c for _, c in g))
        for g in groups.values()
        if len(g) >= 2
    )


def test_name_variants_match_brute_force(spark):
    # Made-up names for the test: case, outer spaces, composed and decomposed accents.
    rows = [
        ("ZOË KRAL", 3),
        ("Zoë Kral", 1),
        ("Zoë Kral", 2),
        (" ZOË KRAL ", 0),
        ("ZOE KRAL", 5),
        ("ANN LEE", 4),
        ("ann lee", 0),
        ("BOB ROSS", 7),
        ("BOB  ROSS", 1),
    ]
    report_df = spark.createDataFrame(rows, "actor_name string, film_count bigint")
    got = sorted(tuple(r) for r in audits.name_variants(report_df).collect())
    assert got == brute_force_variants(rows)
    assert ("ANN LEE", 2, 4) in got
    assert all(name != "ZOE KRAL" for name, _, _ in got)


def test_orphan_credits_with_null_and_missing_ids(spark):
    f, c, a = edge_tables(spark)
    c = c.unionByName(
        spark.createDataFrame([(None, 101, None), (111, None, None)], c.schema)
    )
    orphans = audits.orphan_credits(f, c, a)

    def rows(df):
        return sorted(
            (r["actor_id"] or -1, r["film_id"] or -1, r["missing_film"], r["missing_actor"])
            for r in df.collect()
        )

    assert rows(orphans) == [
        (-1, 101, False, True),
        (111, -1, True, False),
        (116, 999, True, False),
        (999, 105, False, True),
    ]


def test_late_credits_match_brute_force(spark, scratch):
    import datetime as dt

    from marquee.schemas import FILM_ACTOR_SCHEMA
    from marquee.sources import ParquetFolderSource, bind_columns
    from marquee.sources.arrival import ARRIVAL_COLUMNS, with_arrival_order

    day = dt.timedelta(days=1)
    t0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    # Arrival order: three files, written one after another.
    files = [
        [t0, t0 + 3 * day, t0 + day, None, t0 + 4 * day],
        [t0 + 2 * day, t0 + 10 * day, t0 + 5 * day],
        [t0 + 6 * day, t0, t0 + 11 * day, t0 + 9 * day],
    ]
    for i, stamps in enumerate(files):
        rows = [(i * 10 + j, 100 + j, ts) for j, ts in enumerate(stamps)]
        spark.createDataFrame(rows, FILM_ACTOR_SCHEMA).coalesce(1).write.parquet(
            f"{scratch}/film_actor.parquet/batch-{i}"
        )
    scan = with_arrival_order(
        spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/film_actor.parquet")
    )
    credits = bind_columns(scan, FILM_ACTOR_SCHEMA, keep=ARRIVAL_COLUMNS)

    def brute(delay_days):
        seen, late = None, []
        for i, stamps in enumerate(files):
            for j, ts in enumerate(stamps):
                if ts is not None and seen is not None and ts < seen - delay_days * day:
                    late.append((i * 10 + j, seen))
                if ts is not None and (seen is None or ts > seen):
                    seen = ts
        return sorted(late)

    for delay in (0, 1, 4):
        for chunk in (2, 100):
            got = sorted(
                (r["actor_id"], r["latest_before"].replace(tzinfo=dt.timezone.utc))
                for r in audits.late_credits(credits, delay, chunk_rows=chunk).collect()
            )
            assert got == brute(delay), (delay, chunk)


def test_hot_credit_keys_break_ties_by_id(spark):
    f, c, a = edge_tables(spark)
    rows = [tuple(r) for r in audits.hot_credit_keys(c, top=2).collect()]
    actors = [r for r in rows if r[0] == "actor"]
    films = [r for r in rows if r[0] == "film"]
    # Actors 111 and 116 have three credits each, more than any other actor;
    # film 101 has five, more than any other film.
    assert sorted(actors) == [("actor", 111, 3, 3 / 13), ("actor", 116, 3, 3 / 13)]
    assert ("film", 101, 5, 5 / 13) in films and len(films) == 2
