"""The normalized model joined back into one readable row per title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.plans.model import MODEL_TABLE_SQL, build_model, read_model
from rowforge.sources.dumps import DUMP_ORDER, staged


def build_title_overview(model: dict[str, DataFrame]) -> DataFrame:
    """Each title of ``model`` (its tables by name) with type, genres, directors,
    writers, series, rating and how many people and alternative titles it has.

    Everything is brought to one row per title before it is joined, so no title is lost
    or repeated. Lists are sorted and empty where there is nothing."""
    title = model["Title"]
    genres = model["Title_Genre"].join(model["Genre"], "genre_id").groupBy("title_id").agg(
        F.array_sort(F.collect_list("genre_name")).alias("genres"))
    crew = model["Title_Crew"].join(model["Profession"], "profession_id").join(model["Person"], "person_id")

    def names(role: str):
        return F.array_sort(F.collect_list(F.when(F.col("profession_name") == role, F.col("person_name"))))

    makers = crew.groupBy("title_id").agg(names("director").alias("directors"), names("writer").alias("writers"))
    series = model["Title_Episode"].select("title_episode_id", "title_id").join(
        title.select("title_id", F.col("primary_title").alias("series_title")), "title_id"
    ).groupBy(F.col("title_episode_id").alias("title_id")).agg(F.min("series_title").alias("series_title"))
    rating = model["Title_Rating"].dropDuplicates(["title_id"])
    people = model["Title_Principals"].groupBy("title_id").agg(F.countDistinct("person_id").alias("credited_people"))
    other_titles = model["AKAS_Title"].groupBy("title_id").agg(F.count("*").alias("alternative_titles"))
    out = title.join(model["Title_Type"], "type_id", "left")
    for part in (genres, makers, series, rating, people, other_titles):
        out = out.join(part, "title_id", "left")
    none = F.array().cast("array<string>")
    return out.select(
        "title_id", "primary_title", "type_name", "start_year",
        *(F.coalesce(c, none).alias(c) for c in ("genres", "directors", "writers")),
        "series_title", "average_rating", "number_of_votes",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("credited_people", "alternative_titles")),
    )


def title_overview(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """One readable row per title, from the model stored under ``built`` if given."""
    model = read_model(spark, built) if built else build_model({n: staged(spark, data_dir, n) for n in DUMP_ORDER})
    return build_title_overview(model)


_T = {name: f"({sql})" for name, sql in MODEL_TABLE_SQL.items()}
_MAKERS = (
    f"(SELECT c.title_id, p.profession_name AS role, list_sort(list(n.person_name)) AS names FROM {_T['Title_Crew']} c "
    f"JOIN {_T['Profession']} p USING (profession_id) JOIN {_T['Person']} n USING (person_id) "
    "WHERE n.person_name IS NOT NULL GROUP BY ALL)"
)

TITLE_OVERVIEW_SQL = f"""
WITH title AS MATERIALIZED {_T['Title']}, makers AS MATERIALIZED {_MAKERS},
genres AS (SELECT title_id, list_sort(list(genre_name)) AS names FROM {_T['Title_Genre']} JOIN {_T['Genre']} USING (genre_id) GROUP BY 1),
people AS (SELECT title_id, count(DISTINCT person_id) AS n FROM {_T['Title_Principals']} GROUP BY 1),
others AS (SELECT title_id, count(*) AS n FROM {_T['AKAS_Title']} GROUP BY 1)
SELECT t.title_id, t.primary_title, y.type_name, t.start_year, coalesce(g.names, []) AS genres,
  coalesce(d.names, []) AS directors, coalesce(w.names, []) AS writers, s.primary_title AS series_title,
  r.average_rating, r.number_of_votes, coalesce(p.n, 0) AS credited_people, coalesce(o.n, 0) AS alternative_titles
FROM title t LEFT JOIN {_T['Title_Type']} y USING (type_id) LEFT JOIN genres g ON g.title_id = t.title_id
LEFT JOIN makers d ON d.title_id = t.title_id AND d.role = 'director'
LEFT JOIN makers w ON w.title_id = t.title_id AND w.role = 'writer'
LEFT JOIN {_T['Title_Episode']} e ON e.title_episode_id = t.title_id LEFT JOIN title s ON s.title_id = e.title_id
LEFT JOIN {_T['Title_Rating']} r ON r.title_id = t.title_id
LEFT JOIN people p ON p.title_id = t.title_id LEFT JOIN others o ON o.title_id = t.title_id
"""
