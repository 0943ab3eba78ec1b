"""Title tables of the movie model: Genre, Title_Genre, Title_Type and Title.

Each ``build_*`` function takes staged DataFrames and returns the table; each
query function of the same name without ``build_`` takes (spark, data_dir),
stages the dumps it reads and builds the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.columns import (
    MISSING,
    digits_to_long,
    flag_to_long,
    leading_digits_or_zero,
    prefixed_id,
)
from rowforge.operators.keys import dimension_by_name
from rowforge.operators.relational import lookup_key
from rowforge.sources.dumps import STAGED_SQL, sql_digits, sql_id, staged


def genre_names(basics: DataFrame) -> DataFrame:
    """(tconst, genre_name) for every name of a genres value.

    A value gives at most three names: the text before the first comma, the
    text between the first and second, and all the rest with its commas kept
    (``A,B,C,D`` gives A, B and ``C,D``). Null genres give none.
    """
    return basics.select(
        "tconst", F.explode(F.split(F.col("genres"), ",", 3)).alias("genre_name")
    )


def build_genre_dim(basics: DataFrame) -> DataFrame:
    """Genre names other than ``\\N``, numbered 1..n in byte order."""
    names = genre_names(basics).filter(F.col("genre_name") != MISSING)
    return dimension_by_name(names, "genre_name", "genre_id")


def title_genre_names(basics: DataFrame) -> DataFrame:
    """Distinct (title_id, genre_name) pairs, for reports that need no genre ids."""
    return (
        genre_names(basics)
        .filter(F.col("genre_name") != MISSING)
        .select(prefixed_id("tconst").alias("title_id"), "genre_name")
        .filter(F.col("title_id").isNotNull())
        .distinct()
    )


def build_title_genre(basics: DataFrame, genre_dim: DataFrame) -> DataFrame:
    """Distinct (title_id, genre_id) pairs."""
    joined = lookup_key(title_genre_names(basics), genre_dim, "genre_name", "genre_name", "genre_id")
    return joined.select("title_id", "genre_id").filter(F.col("genre_id").isNotNull())


def build_title_type_dim(basics: DataFrame) -> DataFrame:
    """Every non-null title format, numbered by name (``\\N`` is a format too)."""
    return dimension_by_name(
        basics.select(F.col("titleType").alias("type_name")), "type_name", "type_id"
    )


def build_title(basics: DataFrame, type_dim: DataFrame, compat: bool = False) -> DataFrame:
    """One typed row per staged title.

    Years and runtime are longs when the field is all digits, else null. With
    ``compat`` the legacy casts apply: the leading digits or 0, where an unknown
    start year becomes 0 and a shifted genre word in the runtime becomes 0.
    """
    if compat:
        start = leading_digits_or_zero("startYear")
        end = F.when(F.col("endYear") != MISSING, leading_digits_or_zero("endYear"))
        runtime = F.when(
            F.col("runtimeMinutes") != MISSING, leading_digits_or_zero("runtimeMinutes")
        )
    else:
        start = digits_to_long("startYear")
        end = digits_to_long("endYear")
        runtime = digits_to_long("runtimeMinutes")
    typed = basics.select(
        prefixed_id("tconst").alias("title_id"),
        "titleType",
        F.col("primaryTitle").alias("primary_title"),
        F.col("originalTitle").alias("original_title"),
        flag_to_long("isAdult").alias("is_adult"),
        start.alias("start_year"),
        end.alias("end_year"),
        runtime.alias("run_time_minutes"),
    ).filter(F.col("title_id").isNotNull())
    joined = lookup_key(typed, type_dim, "titleType", "type_name", "type_id")
    return joined.select(
        "title_id", "type_id", "primary_title", "original_title", "is_adult",
        "start_year", "end_year", "run_time_minutes",
    )


def build_genre_title_counts(genre_dim: DataFrame, title_genre: DataFrame) -> DataFrame:
    """Titles per genre; genres without titles count 0."""
    counts = title_genre.groupBy("genre_id").agg(
        F.countDistinct("title_id").alias("n_titles")
    )
    return (
        genre_dim.join(counts, "genre_id", "left")
        .select("genre_id", "genre_name", F.coalesce("n_titles", F.lit(0)).cast("long").alias("n_titles"))
    )


# --- queries over the raw tables -------------------------------------------------


def genre_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre dimension of the staged title dump."""
    return build_genre_dim(staged(spark, data_dir, "title_basics"))


def title_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-to-genre bridge by genre id."""
    basics = staged(spark, data_dir, "title_basics")
    return build_title_genre(basics, build_genre_dim(basics))


def title_type_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title format dimension."""
    return build_title_type_dim(staged(spark, data_dir, "title_basics"))


def title_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed title table."""
    basics = staged(spark, data_dir, "title_basics")
    return build_title(basics, build_title_type_dim(basics))


def title_table_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed title table with the legacy numeric casts."""
    basics = staged(spark, data_dir, "title_basics")
    return build_title(basics, build_title_type_dim(basics), compat=True)


def genre_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many titles each genre has."""
    basics = staged(spark, data_dir, "title_basics")
    dim = build_genre_dim(basics)
    return build_genre_title_counts(dim, build_title_genre(basics, dim))


# --- reference SQL (DuckDB over the raw tables) ------------------------------------

_GENRE_NAMES_SQL = (
    "genre_names AS (SELECT tconst, unnest(CASE WHEN len(p) <= 3 THEN p "
    "ELSE [p[1], p[2], array_to_string(p[3:], ',')] END) AS genre_name "
    "FROM (SELECT tconst, string_split(genres, ',') AS p FROM staged_title_basics "
    "WHERE genres IS NOT NULL))"
)
_GENRE_DIM_SQL = (
    "genre_dim AS (SELECT CAST(row_number() OVER (ORDER BY genre_name) AS BIGINT) AS genre_id, "
    "genre_name FROM (SELECT DISTINCT genre_name FROM genre_names WHERE genre_name <> '\\N'))"
)
_BRIDGE_SQL = (
    "bridge AS (SELECT DISTINCT " + sql_id("n.tconst") + " AS title_id, d.genre_id "
    "FROM genre_names n JOIN genre_dim d ON n.genre_name = d.genre_name "
    "WHERE " + sql_id("n.tconst") + " IS NOT NULL)"
)
_TYPE_DIM_SQL = (
    "type_dim AS (SELECT CAST(row_number() OVER (ORDER BY type_name) AS BIGINT) AS type_id, "
    "type_name FROM (SELECT DISTINCT titleType AS type_name FROM staged_title_basics "
    "WHERE titleType IS NOT NULL))"
)
_WITH = "WITH " + STAGED_SQL["title_basics"] + ", " + _GENRE_NAMES_SQL + ", " + _GENRE_DIM_SQL

GENRE_DIM_SQL = _WITH + " SELECT genre_id, genre_name FROM genre_dim"

TITLE_GENRE_BRIDGE_SQL = _WITH + ", " + _BRIDGE_SQL + " SELECT title_id, genre_id FROM bridge"

GENRE_TITLE_COUNTS_SQL = (
    _WITH + ", " + _BRIDGE_SQL + " SELECT d.genre_id, d.genre_name, "
    "CAST(count(DISTINCT b.title_id) AS BIGINT) AS n_titles "
    "FROM genre_dim d LEFT JOIN bridge b ON d.genre_id = b.genre_id GROUP BY 1, 2"
)

TITLE_TYPE_DIM_SQL = (
    "WITH " + STAGED_SQL["title_basics"] + ", " + _TYPE_DIM_SQL + " SELECT type_id, type_name FROM type_dim"
)


def _sql_leading(expr: str) -> str:
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif("
        f"regexp_extract({expr}, '^([0-9]+)', 1), '') AS BIGINT), 0) END)"
    )


def _title_sql(start: str, end: str, runtime: str) -> str:
    return (
        "WITH " + STAGED_SQL["title_basics"] + ", " + _TYPE_DIM_SQL + " SELECT "
        + sql_id("b.tconst") + " AS title_id, t.type_id, b.primaryTitle AS primary_title, "
        "b.originalTitle AS original_title, CAST(b.isAdult AS BIGINT) AS is_adult, "
        f"{start} AS start_year, {end} AS end_year, {runtime} AS run_time_minutes "
        "FROM staged_title_basics b LEFT JOIN type_dim t ON b.titleType = t.type_name "
        "WHERE " + sql_id("b.tconst") + " IS NOT NULL"
    )


TITLE_TABLE_SQL = _title_sql(
    sql_digits("b.startYear"), sql_digits("b.endYear"), sql_digits("b.runtimeMinutes")
)

TITLE_TABLE_COMPAT_SQL = _title_sql(
    _sql_leading("b.startYear"),
    "(CASE WHEN b.endYear <> '\\N' THEN " + _sql_leading("b.endYear") + " END)",
    "(CASE WHEN b.runtimeMinutes <> '\\N' THEN " + _sql_leading("b.runtimeMinutes") + " END)",
)

# CTE fragments shared with the SQL of queries built on these tables.
GENRE_NAMES_CTE = _GENRE_NAMES_SQL
GENRE_DIM_CTE = _GENRE_DIM_SQL
BRIDGE_CTE = _BRIDGE_SQL
TYPE_DIM_CTE = _TYPE_DIM_SQL
TITLE_CTE = (
    "title AS (SELECT " + sql_id("b.tconst") + " AS title_id, t.type_id, b.primaryTitle AS primary_title, "
    + sql_digits("b.startYear") + " AS start_year FROM staged_title_basics b LEFT JOIN type_dim t "
    "ON b.titleType = t.type_name WHERE " + sql_id("b.tconst") + " IS NOT NULL)"
)
