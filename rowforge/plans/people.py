"""Person tables of the movie model: Profession, Person_Profession, Person and
Person_Title_Known_For, all from the staged name dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.columns import digits_to_long, is_present, prefixed_id
from rowforge.operators.keys import dimension_by_frequency
from rowforge.operators.relational import lookup_key
from rowforge.operators.reshape import ranked_items
from rowforge.sources.dumps import STAGED_SQL, sql_digits, sql_id, staged

PROFESSION_RANKS = 3  # professions after the third are dropped
KNOWN_FOR_CAP = 4  # known-for titles after the fourth are dropped


def profession_triples(names: DataFrame, compat: bool = False, ranks: int = PROFESSION_RANKS) -> DataFrame:
    """Distinct (nconst, item, rank) for the first ``ranks`` profession items.

    Null, ``\\N`` and empty values give none; with ``compat`` only null and
    empty do, so ``\\N`` becomes an item like the legacy build made it."""
    if compat:
        keep = F.col("primaryProfession").isNotNull() & (F.col("primaryProfession") != "")
    else:
        keep = is_present("primaryProfession")
    return ranked_items(
        names.filter(keep), ["nconst"], "primaryProfession", ranks,
        "profession_name", "profession_rank",
    ).distinct()


def build_profession_dim(names: DataFrame, compat: bool = False) -> DataFrame:
    """Professions numbered by how many (person, rank) listings they have."""
    return dimension_by_frequency(
        profession_triples(names, compat), "profession_name", "profession_id"
    )


def build_person_profession(names: DataFrame, profession_dim: DataFrame) -> DataFrame:
    """Ranked person-to-profession bridge."""
    triples = profession_triples(names).select(
        prefixed_id("nconst").alias("person_id"), "profession_name", "profession_rank"
    ).filter(F.col("person_id").isNotNull())
    joined = lookup_key(triples, profession_dim, "profession_name", "profession_name", "profession_id")
    return joined.select("person_id", "profession_id", "profession_rank").distinct()


def build_person(names: DataFrame) -> DataFrame:
    """One row per staged person, with nullable years."""
    return names.select(
        prefixed_id("nconst").alias("person_id"),
        F.col("primaryName").alias("person_name"),
        digits_to_long("birthYear").alias("birth_year"),
        digits_to_long("deathYear").alias("death_year"),
    ).filter(F.col("person_id").isNotNull())


def build_person_known_for(names: DataFrame, cap: int = KNOWN_FOR_CAP) -> DataFrame:
    """Distinct (person_id, title_id) from the first ``cap`` known-for items."""
    items = ranked_items(
        names.filter(is_present("knownForTitles")), ["nconst"], "knownForTitles", cap, "item", "rank"
    )
    return (
        items.select(prefixed_id("nconst").alias("person_id"), prefixed_id("item").alias("title_id"))
        .filter(F.col("person_id").isNotNull() & F.col("title_id").isNotNull())
        .distinct()
    )


def profession_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profession dimension by listing frequency."""
    return build_profession_dim(staged(spark, data_dir, "name_basics"))


def profession_dim_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profession dimension where ``\\N`` counts as a profession."""
    return build_profession_dim(staged(spark, data_dir, "name_basics"), compat=True)


def person_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-to-profession bridge with ranks."""
    names = staged(spark, data_dir, "name_basics")
    return build_person_profession(names, build_profession_dim(names))


def person_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person table."""
    return build_person(staged(spark, data_dir, "name_basics"))


def person_known_for(spark: SparkSession, data_dir: str, cap: int = KNOWN_FOR_CAP) -> DataFrame:
    """Person-to-title known-for bridge with the first ``cap`` titles of each person."""
    return build_person_known_for(staged(spark, data_dir, "name_basics"), cap)


# --- reference SQL (DuckDB over the raw tables) ------------------------------------


def _triples_sql(keep: str) -> str:
    return (
        "triples AS (SELECT DISTINCT nconst, l[i] AS profession_name, i AS profession_rank "
        "FROM (SELECT nconst, string_split(primaryProfession, ',') AS l FROM staged_name_basics "
        f"WHERE {keep}), range(1, 4) r(i) WHERE i <= len(l))"
    )


_PRESENT = "primaryProfession IS NOT NULL AND primaryProfession NOT IN ('\\N', '')"
_DIM_SQL = (
    "dim AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, profession_name) AS BIGINT) "
    "AS profession_id, profession_name FROM triples GROUP BY profession_name)"
)

PROFESSION_DIM_SQL = (
    "WITH " + STAGED_SQL["name_basics"] + ", " + _triples_sql(_PRESENT) + ", " + _DIM_SQL
    + " SELECT profession_id, profession_name FROM dim"
)

PROFESSION_DIM_COMPAT_SQL = (
    "WITH " + STAGED_SQL["name_basics"] + ", "
    + _triples_sql("primaryProfession IS NOT NULL AND primaryProfession <> ''") + ", " + _DIM_SQL
    + " SELECT profession_id, profession_name FROM dim"
)

PERSON_PROFESSION_SQL = (
    "WITH " + STAGED_SQL["name_basics"] + ", " + _triples_sql(_PRESENT) + ", " + _DIM_SQL
    + " SELECT DISTINCT " + sql_id("t.nconst") + " AS person_id, d.profession_id, "
    "CAST(t.profession_rank AS BIGINT) AS profession_rank FROM triples t JOIN dim d USING (profession_name) "
    "WHERE " + sql_id("t.nconst") + " IS NOT NULL"
)

PERSON_TABLE_SQL = (
    "WITH " + STAGED_SQL["name_basics"] + " SELECT " + sql_id("nconst") + " AS person_id, "
    "primaryName AS person_name, " + sql_digits("birthYear") + " AS birth_year, "
    + sql_digits("deathYear") + " AS death_year FROM staged_name_basics WHERE "
    + sql_id("nconst") + " IS NOT NULL"
)

PERSON_KNOWN_FOR_SQL = (
    "WITH " + STAGED_SQL["name_basics"] + ", items AS (SELECT nconst, l[i] AS item FROM "
    "(SELECT nconst, string_split(knownForTitles, ',') AS l FROM staged_name_basics WHERE "
    "knownForTitles IS NOT NULL AND knownForTitles NOT IN ('\\N', '')), range(1, 5) r(i) "
    "WHERE i <= len(l)) SELECT DISTINCT " + sql_id("nconst") + " AS person_id, "
    + sql_id("item") + " AS title_id FROM items WHERE " + sql_id("nconst") + " IS NOT NULL AND "
    + sql_id("item") + " IS NOT NULL"
)

# CTE fragments shared with the SQL of queries built on these tables.
PERSON_PROFESSION_CTE = (
    "pp AS (SELECT DISTINCT " + sql_id("t.nconst") + " AS person_id, d.profession_id FROM triples t "
    "JOIN dim d USING (profession_name) WHERE " + sql_id("t.nconst") + " IS NOT NULL)"
)
TRIPLES_CTE = _triples_sql(_PRESENT)
PROFESSION_DIM_CTE = _DIM_SQL
