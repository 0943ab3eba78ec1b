"""Fact tables of the movie model keyed by title: Title_Episode, Title_Rating
and Title_Crew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.columns import MISSING, digits_to_long, is_present, prefixed_id
from rowforge.operators.relational import union_all
from rowforge.operators.reshape import split_list
from rowforge.plans.people import build_profession_dim
from rowforge.sources.dumps import STAGED_SQL, sql_digits, sql_id, staged

# A plain decimal or exponent number; Spark's own cast also takes forms such as
# "1d" or "NaN", which are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

CREW_ROLES = (("directors", "director"), ("writers", "writer"))


def to_double(c):
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def build_episode(episodes: DataFrame) -> DataFrame:
    """Episodes linked to their parent series, with nullable numbers."""
    return episodes.select(
        prefixed_id("tconst").alias("title_episode_id"),
        prefixed_id("parentTconst").alias("title_id"),
        digits_to_long("seasonNumber").alias("season_number"),
        digits_to_long("episodeNumber").alias("episode_number"),
    ).filter(F.col("title_episode_id").isNotNull())


def build_rating(ratings: DataFrame) -> DataFrame:
    """Ratings to one decimal and vote counts."""
    return ratings.select(
        prefixed_id("tconst").alias("title_id"),
        F.round(to_double("averageRating"), 1).alias("average_rating"),
        digits_to_long("numVotes").alias("number_of_votes"),
    ).filter(F.col("title_id").isNotNull())


def crew_members(crew: DataFrame, compat: bool = False) -> DataFrame:
    """(title_id, person_id, profession_name) for every listed director and writer.

    By default every item of both lists counts. With ``compat`` both lists are
    first cut to the length of the shorter, as the legacy build did by walking
    them in step (``\\N`` counts as one item, a null or empty list as none)."""
    title_id = prefixed_id("tconst").alias("title_id")
    if not compat:
        parts = [
            crew.filter(is_present(col)).select(
                title_id, F.explode(split_list(col)).alias("item"), F.lit(role).alias("profession_name")
            )
            for col, role in CREW_ROLES
        ]
        members = union_all(parts)
    else:
        def items(col):
            return F.when(F.col(col).isNull() | (F.col(col) == ""), F.array().cast("array<string>")) \
                .otherwise(split_list(col))

        lists = crew.select(
            title_id, items("directors").alias("_d"), items("writers").alias("_w")
        )
        n = F.least(F.size("_d"), F.size("_w"))
        cut = lists.filter(n > 0).select(
            "title_id", F.slice("_d", 1, n).alias("directors"), F.slice("_w", 1, n).alias("writers")
        )
        members = union_all([
            cut.select("title_id", F.explode(col).alias("item"), F.lit(role).alias("profession_name"))
            for col, role in CREW_ROLES
        ]).filter(F.col("item") != MISSING)
    return members.select(
        "title_id", prefixed_id("item").alias("person_id"), "profession_name"
    ).filter(F.col("title_id").isNotNull() & F.col("person_id").isNotNull())


def build_crew(crew: DataFrame, profession_dim: DataFrame, compat: bool = False) -> DataFrame:
    """Distinct (title_id, person_id, profession_id) keyed to the profession ids.

    The two role rows of the profession dimension are at most two rows (names
    are unique there), so they are broadcast; a role whose profession is absent
    gives no rows."""
    roles = profession_dim.filter(F.col("profession_name").isin([r for _, r in CREW_ROLES]))
    members = crew_members(crew, compat)
    return (
        members.join(F.broadcast(roles), "profession_name")
        .select("title_id", "person_id", "profession_id")
        .distinct()
    )


def episode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode table."""
    return build_episode(staged(spark, data_dir, "title_episode"))


def rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating table."""
    return build_rating(staged(spark, data_dir, "title_ratings"))


def crew_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew bridge with every director and writer."""
    return build_crew(
        staged(spark, data_dir, "title_crew"), build_profession_dim(staged(spark, data_dir, "name_basics"))
    )


def crew_table_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew bridge cut the legacy way."""
    return build_crew(
        staged(spark, data_dir, "title_crew"),
        build_profession_dim(staged(spark, data_dir, "name_basics")),
        compat=True,
    )


# --- reference SQL (DuckDB over the raw tables) ------------------------------------

_SQL_NUMBER = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"

EPISODE_TABLE_SQL = (
    "WITH " + STAGED_SQL["title_episode"] + " SELECT " + sql_id("tconst") + " AS title_episode_id, "
    + sql_id("parentTconst") + " AS title_id, " + sql_digits("seasonNumber") + " AS season_number, "
    + sql_digits("episodeNumber") + " AS episode_number FROM staged_title_episode WHERE "
    + sql_id("tconst") + " IS NOT NULL"
)

RATING_TABLE_SQL = (
    "WITH " + STAGED_SQL["title_ratings"] + " SELECT " + sql_id("tconst") + " AS title_id, "
    "round(CASE WHEN regexp_matches(averageRating, " + _SQL_NUMBER + ") THEN TRY_CAST(averageRating AS DOUBLE) END, 1) "
    "AS average_rating, " + sql_digits("numVotes") + " AS number_of_votes FROM staged_title_ratings "
    "WHERE " + sql_id("tconst") + " IS NOT NULL"
)

_PROF = (
    "prof AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, profession_name) AS BIGINT) "
    "AS profession_id, profession_name FROM (SELECT DISTINCT nconst, l[i] AS profession_name, i "
    "FROM (SELECT nconst, string_split(primaryProfession, ',') AS l FROM staged_name_basics "
    "WHERE primaryProfession IS NOT NULL AND primaryProfession NOT IN ('\\N', '')), range(1, 4) r(i) "
    "WHERE i <= len(l)) GROUP BY profession_name)"
)
_CREW_WITH = "WITH " + STAGED_SQL["title_crew"] + ", " + STAGED_SQL["name_basics"] + ", " + _PROF

CREW_TABLE_SQL = (
    _CREW_WITH + ", members AS (SELECT tconst, unnest(string_split(directors, ',')) AS item, 'director' AS role "
    "FROM staged_title_crew WHERE directors IS NOT NULL AND directors NOT IN ('\\N', '') UNION ALL "
    "SELECT tconst, unnest(string_split(writers, ',')), 'writer' FROM staged_title_crew "
    "WHERE writers IS NOT NULL AND writers NOT IN ('\\N', '')) SELECT DISTINCT " + sql_id("m.tconst")
    + " AS title_id, " + sql_id("m.item") + " AS person_id, p.profession_id FROM members m "
    "JOIN prof p ON p.profession_name = m.role WHERE " + sql_id("m.tconst") + " IS NOT NULL AND "
    + sql_id("m.item") + " IS NOT NULL"
)

CREW_TABLE_COMPAT_SQL = (
    _CREW_WITH + ", lists AS (SELECT tconst, CASE WHEN directors IS NULL OR directors = '' THEN [] "
    "ELSE string_split(directors, ',') END AS d, CASE WHEN writers IS NULL OR writers = '' THEN [] "
    "ELSE string_split(writers, ',') END AS w FROM staged_title_crew), cut AS (SELECT tconst, "
    "d[1:least(len(d), len(w))] AS d, w[1:least(len(d), len(w))] AS w FROM lists), "
    "members AS (SELECT tconst, unnest(d) AS item, 'director' AS role FROM cut UNION ALL "
    "SELECT tconst, unnest(w), 'writer' FROM cut) SELECT DISTINCT " + sql_id("m.tconst")
    + " AS title_id, " + sql_id("m.item") + " AS person_id, p.profession_id FROM members m "
    "JOIN prof p ON p.profession_name = m.role WHERE m.item <> '\\N' AND " + sql_id("m.tconst")
    + " IS NOT NULL AND " + sql_id("m.item") + " IS NOT NULL"
)

# CTE fragments shared with the SQL of queries built on these tables.
RATING_CTE = (
    "rating AS (SELECT " + sql_id("tconst") + " AS title_id, round(CASE WHEN regexp_matches(averageRating, "
    + _SQL_NUMBER + ") THEN TRY_CAST(averageRating AS DOUBLE) END, 1) AS average_rating, "
    + sql_digits("numVotes") + " AS number_of_votes FROM staged_title_ratings WHERE " + sql_id("tconst")
    + " IS NOT NULL)"
)
EPISODE_CTE = (
    "episode AS (SELECT " + sql_id("tconst") + " AS title_episode_id, " + sql_id("parentTconst")
    + " AS title_id, " + sql_digits("seasonNumber") + " AS season_number FROM staged_title_episode WHERE "
    + sql_id("tconst") + " IS NOT NULL)"
)
PROFESSION_CTE = _PROF
CREW_CTE = (
    "crew AS (SELECT DISTINCT " + sql_id("m.tconst") + " AS title_id, " + sql_id("m.item")
    + " AS person_id, p.profession_id FROM (SELECT tconst, unnest(string_split(directors, ',')) AS item, "
    "'director' AS role FROM staged_title_crew WHERE directors IS NOT NULL AND directors NOT IN ('\\N', '') "
    "UNION ALL SELECT tconst, unnest(string_split(writers, ',')), 'writer' FROM staged_title_crew "
    "WHERE writers IS NOT NULL AND writers NOT IN ('\\N', '')) m JOIN prof p ON p.profession_name = m.role "
    "WHERE " + sql_id("m.tconst") + " IS NOT NULL AND " + sql_id("m.item") + " IS NOT NULL)"
)
