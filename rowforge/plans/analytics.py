"""Analytical queries over the movie model: genre, series, people and crew
reports. Each reads the raw dumps, stages them and composes the model builders,
then aggregates with built-in functions only."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowforge.functions.columns import MISSING, digits_to_long, prefixed_id
from rowforge.plans import credits, facts, people, titles
from rowforge.plans.people import PERSON_PROFESSION_CTE, PROFESSION_DIM_CTE, TRIPLES_CTE
from rowforge.sources.dumps import STAGED_SQL, sql_id, staged


def _credits(spark, data_dir):
    p = staged(spark, data_dir, "title_principals")
    category = credits.build_principal_category_dim(p)
    return p, category, credits.build_credit_table(p, category, credits.build_principal_job_dim(p))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated titles, total votes, mean and vote-weighted mean rating."""
    basics = staged(spark, data_dir, "title_basics")
    ratings = facts.build_rating(staged(spark, data_dir, "title_ratings"))
    rated = titles.title_genre_names(basics).join(ratings, "title_id")
    weighted = F.when(
        F.col("average_rating").isNotNull() & F.col("number_of_votes").isNotNull(),
        F.col("average_rating") * F.col("number_of_votes"),
    )
    per_genre = rated.groupBy("genre_name").agg(
        F.countDistinct("title_id").alias("rated_titles"),
        F.sum("number_of_votes").alias("total_votes"),
        F.avg("average_rating").alias("mean_rating"),
        F.try_divide(F.sum(weighted), F.sum("number_of_votes")).alias("weighted_rating"),
    )
    genres = titles.genre_names(basics).filter(F.col("genre_name") != MISSING).select("genre_name").distinct()
    return genres.join(per_genre, "genre_name", "left").select(
        "genre_name",
        F.coalesce("rated_titles", F.lit(0)).cast("long").alias("rated_titles"),
        F.coalesce("total_votes", F.lit(0)).cast("long").alias("total_votes"),
        "mean_rating",
        "weighted_rating",
    )


def top_titles_per_genre(spark: SparkSession, data_dir: str, k: int = 10, min_votes: int = 100) -> DataFrame:
    """The k best-rated titles of each genre among titles with at least
    ``min_votes`` votes (rating desc, votes desc, title id)."""
    basics = staged(spark, data_dir, "title_basics")
    ratings = facts.build_rating(staged(spark, data_dir, "title_ratings")).filter(
        F.col("number_of_votes") >= min_votes
    )
    title = basics.select(prefixed_id("tconst").alias("title_id"), F.col("primaryTitle").alias("primary_title"))
    ranked = titles.title_genre_names(basics).join(ratings, "title_id").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("genre_name").orderBy(
                F.col("average_rating").desc_nulls_last(), F.col("number_of_votes").desc_nulls_last(),
                F.col("title_id").asc(),
            )
        ),
    ).filter(F.col("rank") <= k)
    return ranked.join(title, "title_id", "left").select(
        "genre_name", F.col("rank").cast("int"), "title_id", "primary_title", "average_rating", "number_of_votes")


def titles_per_decade_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles by decade of first release and title type."""
    year = digits_to_long("startYear")
    rows = staged(spark, data_dir, "title_basics").filter(prefixed_id("tconst").isNotNull())
    return rows.groupBy((year - F.pmod(year, F.lit(10))).alias("decade"), F.col("titleType").alias("type_name")).agg(
        F.count(F.lit(1)).alias("titles"))


def series_episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: episodes, seasons, highest season and unnumbered episodes."""
    episodes = facts.build_episode(staged(spark, data_dir, "title_episode"))
    basics = staged(spark, data_dir, "title_basics")
    title = titles.build_title(basics, titles.build_title_type_dim(basics)).select(
        F.col("title_id").alias("series_id"), F.col("primary_title").alias("series_title")
    )
    per_series = episodes.groupBy(F.col("title_id").alias("series_id")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.countDistinct("season_number").alias("seasons"),
        F.max("season_number").alias("max_season"),
        F.count_if(F.col("season_number").isNull()).alias("unnumbered"),
    )
    return per_series.join(title, "series_id", "left").select(
        "series_id", "series_title", "episodes", "seasons", "max_season", "unnumbered"
    )


def series_season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and season: rated episodes, mean rating and total votes."""
    episodes = facts.build_episode(staged(spark, data_dir, "title_episode"))
    ratings = facts.build_rating(staged(spark, data_dir, "title_ratings"))
    rated = episodes.join(ratings, episodes.title_episode_id == ratings.title_id).select(
        episodes.title_id.alias("series_id"), "season_number", "average_rating", "number_of_votes"
    )
    return rated.groupBy("series_id", "season_number").agg(
        F.count(F.lit(1)).alias("rated_episodes"),
        F.avg("average_rating").alias("mean_rating"),
        F.sum("number_of_votes").cast("long").alias("total_votes"),
    )


def person_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and credit category: distinct titles and credit rows."""
    _, category, credit = _credits(spark, data_dir)
    counts = credit.groupBy("person_id", "category_id").agg(
        F.countDistinct("title_id").alias("titles"), F.count(F.lit(1)).alias("credits")
    )
    return counts.join(category, "category_id").select(
        "person_id", "category_name", "titles", "credits"
    )


def person_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited person: titles, dated titles, first and last start year."""
    _, _, credit = _credits(spark, data_dir)
    basics = staged(spark, data_dir, "title_basics")
    years = titles.build_title(basics, titles.build_title_type_dim(basics)).select("title_id", "start_year")
    person_titles = credit.select("person_id", "title_id").distinct()
    joined = person_titles.join(years, "title_id", "left")
    return joined.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("start_year").alias("dated_titles"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
    )


def _crew(spark, data_dir):
    names = staged(spark, data_dir, "name_basics")
    profession = people.build_profession_dim(names)
    return names, profession, facts.build_crew(staged(spark, data_dir, "title_crew"), profession)


def director_writer_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles on which one person both directs and writes."""
    _, profession, crew = _crew(spark, data_dir)
    # Names are unique in the dimension, so the two roles are at most two rows.
    roles = F.broadcast(profession.filter(F.col("profession_name").isin("director", "writer")))
    named = crew.join(roles, "profession_id")
    return named.groupBy("title_id", "person_id").agg(
        F.countDistinct("profession_name").alias("_roles")
    ).filter(F.col("_roles") == 2).select("title_id", "person_id")


def known_for_without_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-for titles of a person without a credit of that person on them."""
    names = staged(spark, data_dir, "name_basics")
    known = people.build_person_known_for(names)
    _, _, credit = _credits(spark, data_dir)
    basics = staged(spark, data_dir, "title_basics")
    title_ids = titles.build_title(basics, titles.build_title_type_dim(basics)).select(
        "title_id", F.lit(True).alias("title_exists")
    ).distinct()
    uncredited = known.join(credit.select("person_id", "title_id").distinct(), ["person_id", "title_id"], "left_anti")
    return uncredited.join(title_ids, "title_id", "left").select(
        "person_id", "title_id", F.coalesce("title_exists", F.lit(False)).alias("title_exists")
    )


def crew_profession_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors and writers whose own profession list lacks that profession."""
    names, profession, crew = _crew(spark, data_dir)
    listed = people.build_person_profession(names, profession).select("person_id", "profession_id").distinct()
    persons = people.build_person(names).select("person_id", F.lit(True).alias("person_known")).distinct()
    gaps = crew.join(listed, ["person_id", "profession_id"], "left_anti")
    per_role = gaps.groupBy("person_id", "profession_id").agg(F.countDistinct("title_id").alias("titles"))
    return (
        # At most two rows: profession names are unique in the dimension.
        per_role.join(F.broadcast(profession.filter(F.col("profession_name").isin("director", "writer"))),
                      "profession_id")
        .join(persons, "person_id", "left")
        .select("person_id", F.col("profession_name").alias("role"), "titles",
                F.coalesce("person_known", F.lit(False)).alias("person_known"))
    )


def _fold_title(v):
    return None if v is None else " ".join(unicodedata.normalize("NFC", v).casefold().split())


@F.pandas_udf(T.StringType())
def match_key(s: pd.Series) -> pd.Series:
    """Title match key: Unicode NFC, full case folding, end white space removed
    and inner runs of white space made one space. Spark has neither NFC nor full
    case folding built in, so this small per-value helper runs over Arrow batches."""
    return s.map(_fold_title)


def duplicate_title_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of one type and start year whose primary titles match once case,
    white space and Unicode form are ignored."""
    basics = staged(spark, data_dir, "title_basics")
    types = titles.build_title_type_dim(basics)
    title = titles.build_title(basics, types).filter(
        F.col("primary_title").isNotNull() & F.col("start_year").isNotNull()
    )
    keyed = title.select("title_id", "type_id", "start_year", match_key("primary_title").alias("match_key"))
    groups = keyed.groupBy("type_id", "start_year", "match_key").agg(
        F.count(F.lit(1)).alias("titles"), F.array_sort(F.collect_list("title_id")).alias("title_ids")
    ).filter(F.col("titles") >= 2)
    return groups.join(types, "type_id", "left").select(
        "type_name", "start_year", "match_key", "titles", "title_ids"
    )


def job_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job names that differ only in case or surrounding white space."""
    p = staged(spark, data_dir, "title_principals")
    jobs = p.filter(F.col("job").isNotNull() & (F.col("job") != "\\N")).groupBy(
        F.col("job").alias("name")
    ).agg(F.count(F.lit(1)).alias("credits"))
    trimmed = F.regexp_replace("name", r"(?U)^\s+|\s+$", "")
    # These two letters would else be lowered by their context or to two characters.
    folded = jobs.withColumn("folded", F.lower(F.translate(trimmed, "Σİ", "σi")))
    return folded.groupBy("folded").agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("credits").cast("long").alias("credits"),
    ).filter(F.col("variants") >= 2)


# --- reference SQL (DuckDB over the raw tables) ------------------------------------



def _with(*parts: str) -> str:
    return "WITH " + ", ".join(parts)


_S = STAGED_SQL
_GENRES = (_S["title_basics"], titles.GENRE_NAMES_CTE, titles.GENRE_DIM_CTE, titles.BRIDGE_CTE)
_TITLE = (titles.TYPE_DIM_CTE, titles.TITLE_CTE)
_CREDIT = (_S["title_principals"], credits.CATEGORY_DIM_CTE, credits.JOB_DIM_CTE, credits.CREDIT_CTE)

GENRE_RATING_SUMMARY_SQL = _with(*_GENRES, _S["title_ratings"], facts.RATING_CTE) + (
    " SELECT d.genre_name, count(DISTINCT r.title_id) AS rated_titles, CAST(coalesce(sum(r.number_of_votes), 0) "
    "AS BIGINT) AS total_votes, avg(r.average_rating) AS mean_rating, sum(r.average_rating * r.number_of_votes) / "
    "nullif(sum(r.number_of_votes), 0) AS weighted_rating FROM genre_dim d LEFT JOIN bridge b "
    "ON d.genre_id = b.genre_id LEFT JOIN rating r ON r.title_id = b.title_id GROUP BY d.genre_name"
)

TOP_TITLES_PER_GENRE_SQL = _with(*_GENRES, *_TITLE, _S["title_ratings"], facts.RATING_CTE) + (
    " SELECT genre_name, CAST(rank AS INTEGER) AS rank, title_id, primary_title, average_rating, "
    "number_of_votes FROM (SELECT d.genre_name, b.title_id, t.primary_title, r.average_rating, "
    "r.number_of_votes, row_number() OVER (PARTITION BY d.genre_id ORDER BY r.average_rating DESC NULLS LAST, "
    "r.number_of_votes DESC NULLS LAST, b.title_id) AS rank FROM bridge b JOIN rating r USING (title_id) "
    "JOIN genre_dim d ON d.genre_id = b.genre_id LEFT JOIN title t ON t.title_id = b.title_id "
    "WHERE r.number_of_votes >= 100) WHERE rank <= 10"
)

TITLES_PER_DECADE_AND_TYPE_SQL = _with(_S["title_basics"], *_TITLE) + (
    " SELECT t.start_year - (t.start_year % 10) AS decade, d.type_name, count(*) AS titles FROM title t "
    "LEFT JOIN type_dim d ON t.type_id = d.type_id GROUP BY 1, 2"
)

SERIES_EPISODE_SUMMARY_SQL = _with(_S["title_basics"], _S["title_episode"], *_TITLE, facts.EPISODE_CTE) + (
    " SELECT e.title_id AS series_id, any_value(t.primary_title) AS series_title, count(*) AS episodes, "
    "count(DISTINCT e.season_number) AS seasons, max(e.season_number) AS max_season, "
    "count(*) FILTER (WHERE e.season_number IS NULL) AS unnumbered FROM episode e LEFT JOIN title t "
    "ON t.title_id = e.title_id GROUP BY e.title_id"
)

SERIES_SEASON_RATINGS_SQL = _with(_S["title_episode"], _S["title_ratings"], facts.EPISODE_CTE, facts.RATING_CTE) + (
    " SELECT e.title_id AS series_id, e.season_number, count(*) AS rated_episodes, avg(r.average_rating) "
    "AS mean_rating, CAST(sum(r.number_of_votes) AS BIGINT) AS total_votes FROM episode e JOIN rating r "
    "ON e.title_episode_id = r.title_id GROUP BY 1, 2"
)

PERSON_CREDIT_COUNTS_SQL = _with(*_CREDIT) + (
    " SELECT c.person_id, cat.category_name, count(DISTINCT c.title_id) AS titles, count(*) AS credits "
    "FROM credit c JOIN cat USING (category_id) GROUP BY 1, 2"
)

PERSON_CAREER_SPAN_SQL = _with(*_CREDIT, _S["title_basics"], *_TITLE) + (
    " SELECT p.person_id, count(*) AS titles, count(t.start_year) AS dated_titles, min(t.start_year) "
    "AS first_year, max(t.start_year) AS last_year FROM (SELECT DISTINCT person_id, title_id FROM credit) p "
    "LEFT JOIN (SELECT title_id, any_value(start_year) AS start_year FROM title GROUP BY title_id) t "
    "USING (title_id) GROUP BY p.person_id"
)

_CREW = (_S["title_crew"], _S["name_basics"], facts.PROFESSION_CTE, facts.CREW_CTE)

DIRECTOR_WRITER_TITLES_SQL = _with(*_CREW) + (
    " SELECT c.title_id, c.person_id FROM crew c JOIN prof p USING (profession_id) WHERE p.profession_name "
    "IN ('director', 'writer') GROUP BY 1, 2 HAVING count(DISTINCT p.profession_name) = 2"
)

KNOWN_FOR_WITHOUT_CREDIT_SQL = _with(*_CREDIT, _S["title_basics"], *_TITLE, _S["name_basics"]) + (
    ", known AS (SELECT DISTINCT " + sql_id("nconst") + " AS person_id, " + sql_id("item") + " AS title_id "
    "FROM (SELECT nconst, l[i] AS item FROM (SELECT nconst, string_split(knownForTitles, ',') AS l FROM "
    "staged_name_basics WHERE knownForTitles IS NOT NULL AND knownForTitles NOT IN ('\\N', '')), "
    "range(1, 5) r(i) WHERE i <= len(l)) WHERE " + sql_id("nconst") + " IS NOT NULL AND " + sql_id("item")
    + " IS NOT NULL) SELECT k.person_id, k.title_id, EXISTS (SELECT 1 FROM title t WHERE t.title_id = "
    "k.title_id) AS title_exists FROM known k WHERE NOT EXISTS (SELECT 1 FROM credit c WHERE "
    "c.person_id = k.person_id AND c.title_id = k.title_id)"
)

CREW_PROFESSION_GAPS_SQL = _with(*_CREW, TRIPLES_CTE, PROFESSION_DIM_CTE, PERSON_PROFESSION_CTE) + (
    " SELECT c.person_id, p.profession_name AS role, count(DISTINCT c.title_id) AS titles, EXISTS (SELECT 1 "
    "FROM staged_name_basics n WHERE " + sql_id("n.nconst") + " = c.person_id) AS person_known FROM crew c "
    "JOIN prof p USING (profession_id) WHERE NOT EXISTS (SELECT 1 FROM pp WHERE pp.person_id = c.person_id "
    "AND pp.profession_id = c.profession_id) GROUP BY 1, 2"
)

JOB_SPELLING_VARIANTS_SQL = _with(_S["title_principals"]) + (
    ", jobs AS (SELECT job AS name, count(*) AS credits FROM staged_title_principals WHERE job IS NOT NULL "
    "AND job <> '\\N' GROUP BY job) SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS folded, "
    "CAST(count(*) AS INTEGER) AS variants, list_sort(list(name)) AS names, CAST(sum(credits) AS BIGINT) AS credits "
    "FROM jobs GROUP BY 1 HAVING count(*) >= 2"
)
