"""Who did what on which title, from both sources of credits, and one readable row per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.columns import digits_to_long, prefixed_id, sentinel_to_null
from rowforge.plans import facts, people
from rowforge.plans.model import MODEL_TABLE_SQL
from rowforge.sources.dumps import staged


def build_unified_credits(principals: DataFrame, crew: DataFrame, names: DataFrame) -> DataFrame:
    """One row per title, person and role of the staged dumps: whether the crew lists and the
    principal credits have it, the jobs named there, the person's name, and whether the
    person is known for the title.

    Roles and jobs stay names throughout, so nothing is numbered only to be looked up again.
    A crew role counts only if some person has it as profession, as in the crew table."""
    listed = people.profession_triples(names).select("profession_name").where(
        F.col("profession_name").isin([role for _, role in facts.CREW_ROLES])).distinct()
    rows = principals.select(
        prefixed_id("tconst").alias("title_id"), prefixed_id("nconst").alias("person_id"), F.col("category").alias("role"),
        sentinel_to_null("job").alias("job"), F.lit(False).alias("crew"),
    ).where("title_id is not null and person_id is not null").unionByName(
        # At most two rows, one for each crew role.
        facts.crew_members(crew).join(F.broadcast(listed), "profession_name", "left_semi").select(
            "title_id", "person_id", F.col("profession_name").alias("role"), F.lit(None).cast("string").alias("job"),
            F.lit(True).alias("crew")))
    credits = rows.groupBy("title_id", "person_id", "role").agg(
        F.bool_or("crew").alias("in_crew"), F.bool_or(~F.col("crew")).alias("in_principals"),
        F.array_sort(F.collect_set("job")).alias("jobs"),
    )
    named = people.build_person(names).groupBy("person_id").agg(F.min("person_name").alias("person_name"))
    known = people.build_person_known_for(names).withColumn("known_for", F.lit(True))
    return credits.join(named, "person_id", "left").join(known, ["person_id", "title_id"], "left").select(
        "title_id", "person_id", "role", "in_crew", "in_principals", "jobs", "person_name",
        F.coalesce("known_for", F.lit(False)).alias("known_for"),
    )


def build_person_overview(names: DataFrame, basics: DataFrame, ratings: DataFrame, credits: DataFrame) -> DataFrame:
    """Each staged person with professions, roles, best-known titles, active years and ratings;
    ``credits`` are unified ones.

    Everything is brought to one row per person before it is joined, so no person is lost or
    repeated, and sums are combined in each task, so that busy people cost no more than others."""
    title = basics.select(prefixed_id("tconst").alias("title_id"), F.col("primaryTitle").alias("primary_title"),
                          digits_to_long("startYear").alias("start_year")).where("title_id is not null")
    ranked = people.profession_triples(names).select(
        prefixed_id("nconst").alias("person_id"), F.struct("profession_rank", "profession_name").alias("p")).distinct()
    professions = ranked.groupBy("person_id").agg(F.array_sort(F.collect_list("p"))["profession_name"].alias("professions"))
    known_for = people.build_person_known_for(names).join(title, "title_id").groupBy("person_id").agg(
        F.array_sort(F.collect_list("primary_title")).alias("known_for"))
    roles = credits.groupBy("person_id").agg(F.array_sort(F.collect_set("role")).alias("roles"))
    rating = facts.build_rating(ratings).dropna().dropDuplicates(["title_id"])
    figures = (
        credits.select("person_id", "title_id").distinct()
        .join(title.groupBy("title_id").agg(F.min("start_year").alias("first"), F.max("start_year").alias("last")), "title_id", "left")
        .join(rating, "title_id", "left")
        .groupBy("person_id").agg(
            F.count("*").alias("credited_titles"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
            F.try_divide(F.sum(F.col("average_rating") * F.col("number_of_votes")), F.sum("number_of_votes")).alias("mean_rating"))
    )
    out = people.build_person(names)
    for part in (professions, known_for, roles, figures):
        out = out.join(part, "person_id", "left")
    none = F.array().cast("array<string>")
    return out.select(
        "person_id", "person_name", "birth_year", "death_year",
        *(F.coalesce(c, none).alias(c) for c in ("professions", "known_for", "roles")),
        F.coalesce("credited_titles", F.lit(0)).cast("long").alias("credited_titles"), "first_year", "last_year", "mean_rating",
    )


def unified_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew lists and principal credits merged into one table of who did what."""
    return build_unified_credits(*(staged(spark, data_dir, n) for n in ("title_principals", "title_crew", "name_basics")))


def person_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable row per person."""
    principals, crew, names, basics, ratings = (
        staged(spark, data_dir, n) for n in ("title_principals", "title_crew", "name_basics", "title_basics", "title_ratings"))
    return build_person_overview(names, basics, ratings, build_unified_credits(principals, crew, names))


# --- reference SQL (DuckDB over the raw tables) ------------------------------------

_T = {name: f"({sql})" for name, sql in MODEL_TABLE_SQL.items()}
_CREDITS_CTE = f"""
person AS MATERIALIZED {_T['Person']}, known AS MATERIALIZED {_T['Person_Title_Known_For']},
work AS (
  SELECT title_id, person_id, category_name AS role, job_name AS job, false AS crew FROM {_T['Title_Principals']}
  LEFT JOIN {_T['Principal_Category']} USING (category_id) LEFT JOIN {_T['Principal_Job']} USING (job_id)
  UNION ALL SELECT title_id, person_id, profession_name, NULL, true FROM {_T['Title_Crew']} JOIN {_T['Profession']} USING (profession_id)
), credits AS MATERIALIZED (
  SELECT title_id, person_id, role, bool_or(crew) AS in_crew, bool_or(NOT crew) AS in_principals,
    coalesce(list_sort(list(DISTINCT job) FILTER (job IS NOT NULL)), []) AS jobs FROM work GROUP BY 1, 2, 3
)"""

UNIFIED_CREDITS_SQL = f"""
WITH {_CREDITS_CTE}
SELECT c.*, p.person_name, k.person_id IS NOT NULL AS known_for FROM credits c
LEFT JOIN person p ON p.person_id = c.person_id LEFT JOIN known k ON k.person_id = c.person_id AND k.title_id = c.title_id
"""

PERSON_OVERVIEW_SQL = f"""
WITH {_CREDITS_CTE}, title AS MATERIALIZED {_T['Title']},
professions AS (SELECT person_id, list(profession_name ORDER BY profession_rank) AS names
  FROM {_T['Person_Profession']} JOIN {_T['Profession']} USING (profession_id) GROUP BY 1),
best AS (SELECT person_id, list_sort(list(primary_title)) AS names FROM known JOIN title USING (title_id)
  WHERE primary_title IS NOT NULL GROUP BY 1),
roles AS (SELECT person_id, list_sort(list(DISTINCT role)) AS names FROM credits WHERE role IS NOT NULL GROUP BY 1),
figures AS (
  SELECT c.person_id, count(*) AS n, min(start_year) AS first_year, max(start_year) AS last_year,
    sum(average_rating * number_of_votes) / nullif(sum(number_of_votes) FILTER (average_rating IS NOT NULL), 0) AS mean_rating
  FROM (SELECT DISTINCT person_id, title_id FROM credits) c LEFT JOIN title t ON t.title_id = c.title_id
  LEFT JOIN {_T['Title_Rating']} r ON r.title_id = c.title_id GROUP BY 1
)
SELECT p.person_id, p.person_name, p.birth_year, p.death_year, coalesce(f.names, []) AS professions, coalesce(b.names, []) AS known_for,
  coalesce(r.names, []) AS roles, coalesce(n, 0) AS credited_titles, first_year, last_year, mean_rating
FROM person p LEFT JOIN professions f ON f.person_id = p.person_id LEFT JOIN best b ON b.person_id = p.person_id
LEFT JOIN roles r ON r.person_id = p.person_id LEFT JOIN figures g ON g.person_id = p.person_id
"""
