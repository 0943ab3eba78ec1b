"""Credit tables of the movie model: Principal_Category, Principal_Job,
Principal_Character and Title_Principals, from the staged principals dump.

Category and job frequencies are counted over staged rows before credits are
deduplicated, so a credit repeated under another ordering counts each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.columns import MISSING, prefixed_id, sentinel_to_null
from rowforge.operators.keys import dimension_by_frequency
from rowforge.operators.relational import lookup_key
from rowforge.sources.dumps import STAGED_SQL, sql_id, staged


def build_principal_category_dim(principals: DataFrame) -> DataFrame:
    """Categories numbered by how many staged credit rows use them."""
    return dimension_by_frequency(
        principals.select(F.col("category").alias("category_name")), "category_name", "category_id"
    )


def build_principal_job_dim(principals: DataFrame) -> DataFrame:
    """Job texts (other than ``\\N``) numbered by staged row count; spellings
    that differ in case or spacing stay separate jobs."""
    jobs = principals.select(sentinel_to_null("job").alias("job_name"))
    return dimension_by_frequency(jobs, "job_name", "job_id")


_STRING = r'"(?:[^"\\]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
STRING_ARRAY = rf"^\s*+\[\s*+(?:{_STRING}\s*+(?:,\s*+{_STRING}\s*+)*+)?\]\s*+\z"


def character_names(col, compat: bool = False):
    """The character list of a credit as an array of names.

    By default the value is parsed as a JSON array of strings (escapes decoded,
    commas and pipes kept inside names); anything else gives no names. With
    ``compat`` the legacy text surgery applies: ``","`` becomes ``|``, ``["`` and
    ``"]`` are removed, and the text is split at ``|``, dropping one empty
    trailing piece."""
    c = F.col(col)
    if not compat:
        return F.filter(
            F.from_json(F.when(c.rlike(STRING_ARRAY), c), "array<string>", {"mode": "PERMISSIVE"}),
            lambda x: x.isNotNull() & (F.length(x) > 0),
        )
    text = F.replace(F.replace(F.replace(c, F.lit('","'), F.lit("|")), F.lit('["'), F.lit("")),
                     F.lit('"]'), F.lit(""))
    pieces = F.split(text, "\\|")
    return F.when(
        F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)


def build_principal_character(principals: DataFrame, compat: bool = False) -> DataFrame:
    """Distinct (title_id, person_id, character) from the credits' lists."""
    rows = principals.filter(F.col("characters").isNotNull() & (F.col("characters") != MISSING))
    return (
        rows.select(
            prefixed_id("tconst").alias("title_id"),
            prefixed_id("nconst").alias("person_id"),
            F.explode(character_names("characters", compat)).alias("character"),
        )
        .filter(F.col("title_id").isNotNull() & F.col("person_id").isNotNull())
        .distinct()
    )


def build_credit_table(principals: DataFrame, category_dim: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Deduplicated credits with category and job ids; ``ordering`` is dropped,
    and two jobs in one category of a title stay two rows."""
    credits = (
        principals.select(
            prefixed_id("tconst").alias("title_id"),
            prefixed_id("nconst").alias("person_id"),
            "category",
            sentinel_to_null("job").alias("job"),
        )
        .filter(F.col("title_id").isNotNull() & F.col("person_id").isNotNull())
        .distinct()
    )
    with_cat = lookup_key(credits, category_dim, "category", "category_name", "category_id")
    with_job = lookup_key(with_cat, job_dim, "job", "job_name", "job_id")
    return with_job.select("title_id", "person_id", "category_id", "job_id")


def principal_category_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit category dimension by frequency."""
    return build_principal_category_dim(staged(spark, data_dir, "title_principals"))


def principal_job_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit job dimension by frequency."""
    return build_principal_job_dim(staged(spark, data_dir, "title_principals"))


def principal_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters played, parsed from the JSON-like lists."""
    return build_principal_character(staged(spark, data_dir, "title_principals"))


def principal_character_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters played, split the legacy way."""
    return build_principal_character(staged(spark, data_dir, "title_principals"), compat=True)


def credit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated credits with category and job ids."""
    p = staged(spark, data_dir, "title_principals")
    return build_credit_table(p, build_principal_category_dim(p), build_principal_job_dim(p))


# --- reference SQL (DuckDB over the raw tables) ------------------------------------

_W = "WITH " + STAGED_SQL["title_principals"]
_CAT_DIM = (
    "cat AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS BIGINT) AS category_id, "
    "category AS category_name FROM staged_title_principals WHERE category IS NOT NULL GROUP BY category)"
)
_JOB_DIM = (
    "job AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, job) AS BIGINT) AS job_id, "
    "job AS job_name FROM staged_title_principals WHERE job IS NOT NULL AND job <> '\\N' GROUP BY job)"
)

PRINCIPAL_CATEGORY_DIM_SQL = _W + ", " + _CAT_DIM + " SELECT category_id, category_name FROM cat"
PRINCIPAL_JOB_DIM_SQL = _W + ", " + _JOB_DIM + " SELECT job_id, job_name FROM job"

PRINCIPAL_CHARACTER_SQL = (
    _W + ", parsed AS (SELECT tconst, nconst, CASE WHEN json_valid(characters) AND "
    "json_type(characters::JSON) = 'ARRAY' THEN from_json(characters, '[\"VARCHAR\"]') END AS l "
    "FROM staged_title_principals WHERE characters IS NOT NULL AND characters <> '\\N') "
    "SELECT DISTINCT " + sql_id("tconst") + " AS title_id, " + sql_id("nconst") + " AS person_id, c AS character "
    "FROM (SELECT tconst, nconst, unnest(l) AS c FROM parsed) WHERE c IS NOT NULL AND length(c) > 0 AND "
    + sql_id("tconst") + " IS NOT NULL AND " + sql_id("nconst") + " IS NOT NULL"
)

PRINCIPAL_CHARACTER_COMPAT_SQL = (
    _W + ", pieces AS (SELECT tconst, nconst, string_split(replace(replace(replace(characters, "
    "'\",\"', '|'), '[\"', ''), '\"]', ''), '|') AS l FROM staged_title_principals "
    "WHERE characters IS NOT NULL AND characters <> '\\N'), trimmed AS (SELECT tconst, nconst, "
    "CASE WHEN l[len(l)] = '' THEN l[1:len(l) - 1] ELSE l END AS l FROM pieces) "
    "SELECT DISTINCT " + sql_id("tconst") + " AS title_id, " + sql_id("nconst") + " AS person_id, c AS character "
    "FROM (SELECT tconst, nconst, unnest(l) AS c FROM trimmed) WHERE "
    + sql_id("tconst") + " IS NOT NULL AND " + sql_id("nconst") + " IS NOT NULL"
)

CREDIT_TABLE_SQL = (
    _W + ", " + _CAT_DIM + ", " + _JOB_DIM + ", credits AS (SELECT DISTINCT " + sql_id("tconst")
    + " AS title_id, " + sql_id("nconst") + " AS person_id, category, nullif(job, '\\N') AS job "
    "FROM staged_title_principals) SELECT c.title_id, c.person_id, cat.category_id, job.job_id "
    "FROM credits c LEFT JOIN cat ON c.category = cat.category_name LEFT JOIN job ON c.job = job.job_name "
    "WHERE c.title_id IS NOT NULL AND c.person_id IS NOT NULL"
)

# CTE fragments shared with the SQL of queries built on these tables.
CATEGORY_DIM_CTE = _CAT_DIM
JOB_DIM_CTE = _JOB_DIM
CREDIT_CTE = (
    "credit AS (SELECT c.title_id, c.person_id, cat.category_id, job.job_id FROM (SELECT DISTINCT "
    + sql_id("tconst") + " AS title_id, " + sql_id("nconst") + " AS person_id, category, nullif(job, '\\N') AS job "
    "FROM staged_title_principals) c LEFT JOIN cat ON c.category = cat.category_name LEFT JOIN job "
    "ON c.job = job.job_name WHERE c.title_id IS NOT NULL AND c.person_id IS NOT NULL)"
)
