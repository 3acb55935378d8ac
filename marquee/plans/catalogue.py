"""The catalogue at a glance: trends, totals, careers, and one document per film.

Films may be stored repeatedly as exact copies; each ``film_id`` counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import actor_full_name
from marquee.operators.casts import ROWS_PER_TASK, casts, dealt, join_actors, known_credits
from marquee.operators.filters import LONG_FILM_MINUTES

FILM_DOCUMENT_SCHEMA = (
    "film_id bigint, title string, description string, release_year bigint, rating string, length smallint, "
    "special_features array<string>, actors array<struct<actor_id:bigint,actor_name:string>>"
)


def audience_rating(rating: str = "rating") -> Column:
    """A rating in upper case, without leading and trailing spaces."""
    return F.upper(F.trim(rating))


def _distinct_films(films: DataFrame, *columns: str | Column) -> DataFrame:
    return films.select("film_id", *columns).dropDuplicates(["film_id"])


def catalogue_trends(films: DataFrame, credits: DataFrame, actors: DataFrame) -> DataFrame:
    """Number, length and cast size of the films of each audience rating and release year.

    NULL is a rating and a year of its own. Films of unknown length are left out
    of ``average_length``; films without a known actor count as casts of 0.
    """
    cast_sizes = casts(films, credits, actors).groupBy("film_id").agg(F.count("*").alias("cast_size"))
    return (
        _distinct_films(films, audience_rating().alias("rating"), "release_year", "length")
        .join(cast_sizes, "film_id", "left")
        .groupBy("rating", "release_year")
        .agg(
            F.count("*").alias("film_count"),
            F.count_if(F.col("length") >= LONG_FILM_MINUTES).alias("long_film_count"),
            F.avg("length").alias("average_length"),
            F.avg(F.coalesce("cast_size", F.lit(0))).alias("average_cast"),
        )
    )


def _with_subtotals(rows: DataFrame, flags: dict[str, str]) -> DataFrame:
    """``rows`` once for every choice of attributes to total over: these are NULL, and their flag is true."""
    for attribute, flag in flags.items():
        rows = rows.withColumn(flag, F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(attribute, F.when(~F.col(flag), F.col(attribute)))
    return rows


def catalogue_totals(films: DataFrame, credits: DataFrame, actors: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Films, credits and actors by rating, release year and language, with every subtotal.

    ``all_ratings``, ``all_years`` and ``all_languages`` tell a total over an
    attribute from the films that have no value in it: both show NULL. All
    credits of an actor are dealt to one task, which counts the actor once in
    every total, so different actors are counted without moving the subtotals.
    """
    flags = {"rating": "all_ratings", "release_year": "all_years", "language_id": "all_languages"}
    by = [*flags, *flags.values()]
    zero = F.lit(0).cast("long")
    number = credits.count()
    known = _distinct_films(dealt(films, "film_id", number, rows_per_task), audience_rating().alias("rating"), "release_year", "language_id")
    credited = known_credits(films, credits, actors, rows_per_task).join(known, "film_id").select(*flags, "actor_id")
    # A task holds up to eight totals for each of its credits.
    per_actor = dealt(credited, "actor_id", number, -(-rows_per_task // 4)).groupBy(*flags, "actor_id").agg(F.count("*").alias("credits"))
    in_totals = _with_subtotals(per_actor, flags).groupBy(*by, "actor_id").agg(F.sum("credits").alias("credits"))
    film_counts = _with_subtotals(known.groupBy(*flags).agg(F.count("*").alias("films")), flags)
    return (
        film_counts.select(*by, "films", zero.alias("credits"), zero.alias("actors"))
        .unionByName(in_totals.select(*by, zero.alias("films"), "credits", F.lit(1).cast("long").alias("actors")))
        .groupBy(*by)
        .agg(F.sum("films").alias("film_count"), F.sum("credits").alias("credit_count"), F.sum("actors").alias("actor_count"))
    )


def actor_careers(films: DataFrame, credits: DataFrame, actors: DataFrame) -> DataFrame:
    """First, last and busiest year of every actor, the longest run of years with films and the longest break.

    From the second step on, an actor has one row per release year, however many credits.
    """
    dated = casts(films, credits).join(_distinct_films(films, "release_year"), "film_id").select("actor_id", "release_year")
    per_year = dealt(dated, "actor_id", credits).groupBy("actor_id", "release_year").agg(F.count("*").alias("films"))
    in_time = Window.partitionBy("actor_id").orderBy("release_year")
    # Consecutive years less their place in the list are one and the same number.
    years = per_year.where("release_year IS NOT NULL").select(
        "actor_id", "release_year", "films",
        (F.col("release_year") - F.lag("release_year").over(in_time) - 1).alias("break"),
        (F.col("release_year") - F.row_number().over(in_time)).alias("run"),
    )
    runs = years.groupBy("actor_id", "run").agg(
        F.count("*").alias("run_length"),
        F.max("break").alias("break"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.max(F.struct("films", (-F.col("release_year")).alias("earliest"))).alias("busiest"),
    )
    careers = runs.groupBy("actor_id").agg(
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        (-F.max("busiest")["earliest"]).alias("busiest_year"),
        F.max("run_length").alias("longest_run"),
        F.max("break").alias("longest_break"),
    )
    totals = per_year.groupBy("actor_id").agg(F.sum("films").alias("film_count"))
    zero = F.lit(0).cast("long")
    return (
        actors.select("actor_id")
        .join(totals, "actor_id", "left")
        .join(careers, "actor_id", "left")
        .select(
            "actor_id", F.coalesce("film_count", zero).alias("film_count"), "first_year", "last_year", "busiest_year",
            F.coalesce("longest_run", zero).alias("longest_run"), F.coalesce("longest_break", zero).alias("longest_break"),
        )
    )


def film_documents(films: DataFrame, credits: DataFrame, actors: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One self-contained row per film, with its cast by name in order of ``actor_id``.

    Credits are dealt by film before they are listed. A film's credits come from
    many tasks, so lists made earlier would be short and take more bytes than plain rows.
    """
    number = credits.count()
    person = F.struct("actor_id", actor_full_name().alias("actor_name"))
    named = join_actors(credits.select("film_id", "actor_id"), actors, "inner", rows_per_task, number).select("film_id", person.alias("actor"))
    listed = dealt(named.repartition("film_id"), "film_id", number, rows_per_task).groupBy("film_id").agg(F.sort_array(F.collect_set("actor")).alias("actors"))
    nobody = F.array().cast("array<struct<actor_id:bigint,actor_name:string>>")
    details = ["title", "description", "release_year", "rating", "length", "special_features"]
    # Films are dealt to as many tasks as the lists, which then stay where they are.
    return (
        _distinct_films(dealt(films, "film_id", number, rows_per_task), *details)
        .join(listed, "film_id", "left")
        .select("film_id", *details, F.coalesce("actors", nobody).alias("actors"))
    )


def write_film_documents(documents: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per film and line to ``folder``, from the executors."""
    documents.write.mode(mode).option("ignoreNullFields", "false").json(folder)


def read_film_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents written to ``folder``."""
    return spark.read.schema(FILM_DOCUMENT_SCHEMA).json(folder)


_FILMS_SQL = """
WITH films AS (
  SELECT DISTINCT film_id, upper(trim(rating, ' ')) AS rating, release_year, language_id, length FROM film
), known AS (
  SELECT film_id, actor_id FROM film_actor
  WHERE film_id IN (SELECT film_id FROM film) AND actor_id IN (SELECT actor_id FROM actor)
)"""

# Averages over a list of films with their cast sizes.
CATALOGUE_TRENDS_SQL = _FILMS_SQL + """
SELECT rating, release_year, count(*) AS film_count, count(*) FILTER (length >= 90) AS long_film_count,
       avg(length) AS average_length, avg(coalesce(cast_size, 0)) AS average_cast
FROM films LEFT JOIN (SELECT film_id, count(DISTINCT actor_id) AS cast_size FROM known GROUP BY film_id) USING (film_id)
GROUP BY rating, release_year
"""

# Films joined to their credits, so that films are counted by their ids.
CATALOGUE_TOTALS_SQL = _FILMS_SQL + """
SELECT rating, release_year, language_id, grouping(rating) = 1 AS all_ratings, grouping(release_year) = 1 AS all_years,
       grouping(language_id) = 1 AS all_languages, count(DISTINCT film_id) AS film_count,
       count(actor_id) AS credit_count, count(DISTINCT actor_id) AS actor_count
FROM films LEFT JOIN known USING (film_id) GROUP BY CUBE (rating, release_year, language_id)
HAVING count(DISTINCT film_id) > 0
"""

# Each film as one row with a list of its cast.
FILM_DOCUMENTS_SQL = """
SELECT film_id, any_value(title) AS title, any_value(description) AS description, any_value(release_year) AS release_year,
       any_value(rating) AS rating, any_value(length) AS length, any_value(special_features) AS special_features,
       coalesce(any_value(people), []) AS actors
FROM film LEFT JOIN (
  SELECT film_id, list(struct_pack(actor_id := actor_id, actor_name := name) ORDER BY actor_id) AS people
  FROM (SELECT DISTINCT c.film_id, a.actor_id, coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null') AS name
        FROM film_actor c JOIN actor a USING (actor_id))
  GROUP BY film_id) USING (film_id)
GROUP BY film_id
"""

# Years as islands: consecutive ones less their place agree.
ACTOR_CAREERS_SQL = """
WITH cast_of AS (
  SELECT DISTINCT actor_id, film_id, release_year FROM film_actor JOIN (SELECT DISTINCT film_id, release_year FROM film) USING (film_id)
), years AS (
  SELECT actor_id, release_year, count(*) AS films,
         release_year - lag(release_year) OVER w - 1 AS gap, release_year - row_number() OVER w AS island
  FROM cast_of WHERE release_year IS NOT NULL GROUP BY actor_id, release_year
  WINDOW w AS (PARTITION BY actor_id ORDER BY release_year)
), careers AS (
  SELECT actor_id, min(release_year) AS first_year, max(release_year) AS last_year,
         first(release_year ORDER BY films DESC, release_year) AS busiest_year, max(gap) AS longest_break
  FROM years GROUP BY actor_id
), runs AS (
  SELECT actor_id, max(n) AS longest_run FROM (SELECT actor_id, count(*) AS n FROM years GROUP BY actor_id, island) GROUP BY actor_id)
SELECT actor_id, coalesce((SELECT count(*) FROM cast_of c WHERE c.actor_id = a.actor_id), 0) AS film_count,
       first_year, last_year, busiest_year, coalesce(longest_run, 0) AS longest_run, coalesce(longest_break, 0) AS longest_break
FROM actor a LEFT JOIN careers USING (actor_id) LEFT JOIN runs USING (actor_id)
"""
