"""How votes move from one rating delivery to the next: suspicious falls in deliveries
that are about to be accepted, and the titles that gained the most votes in a week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.plans import titles
from rowforge.plans.ratings import typed_deliveries
from rowforge.sources.dumps import STAGED_SQL, read_table, sql_digits, sql_id


def votes_by_date(deliveries: DataFrame) -> DataFrame:
    """(title_id, dump_date, votes): of several deliveries for a title and date the one
    received last counts, ties going to the larger votes."""
    typed = typed_deliveries(deliveries).where(F.col("number_of_votes").isNotNull())
    last = F.max(F.struct("received_at", "number_of_votes"))
    return typed.groupBy("title_id", "dump_date").agg(last.alias("last")).select(
        "title_id", "dump_date", F.col("last.number_of_votes").alias("votes")
    )


def build_vote_drops(deliveries: DataFrame) -> DataFrame:
    """Deliveries with fewer votes than the title's delivery just before."""
    before = Window.partitionBy("title_id").orderBy("dump_date")
    return votes_by_date(deliveries).select(
        "*", F.lag("dump_date").over(before).alias("previous_date"), F.lag("votes").over(before).alias("previous_votes")
    ).where("votes < previous_votes")


def build_weekly_gains(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """(week_start, rank, title_id, vote_gain): the k largest gains of each week, from the
    last delivery before the week to the last one in it."""
    week = F.date_trunc("week", F.col("dump_date")).cast("date")
    weeks = votes_by_date(deliveries).groupBy("title_id", week.alias("week_start")).agg(F.max_by("votes", "dump_date").alias("votes"))
    gain = F.col("votes") - F.lag("votes").over(Window.partitionBy("title_id").orderBy("week_start"))
    ranked = Window.partitionBy("week_start").orderBy(F.desc("vote_gain"), "title_id")
    gains = weeks.withColumn("vote_gain", gain).where("vote_gain > 0").withColumn("rank", F.row_number().over(ranked))
    return gains.where(F.col("rank") <= k).select("week_start", "rank", "title_id", "vote_gain")


def ratings_vote_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falling vote counts among accepted and incoming deliveries."""
    history, incoming = (read_table(spark, data_dir, name) for name in ("ratings_history", "ratings_incoming"))
    return build_vote_drops(history.unionByName(incoming))


def weekly_trending_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The weekly chart of titles that gained the most votes, with their names."""
    gains = build_weekly_gains(read_table(spark, data_dir, "ratings_history"), k)
    names = titles.title_table(spark, data_dir).select("title_id", "primary_title")
    return gains.join(names, "title_id", "left").select("week_start", "rank", "title_id", "primary_title", "vote_gain")


# --- reference SQL (DuckDB over the raw tables) ------------------------------------


def _votes(source: str) -> str:
    return (
        f"votes AS (SELECT title_id, dump_date, arg_max(v, (received_at, v)) AS votes FROM (SELECT {sql_id('tconst')} AS "
        f"title_id, CAST(dump_date AS DATE) AS dump_date, received_at, {sql_digits('numVotes')} AS v FROM {source}) "
        "WHERE title_id IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2)"
    )


RATINGS_VOTE_DROPS_SQL = (
    "WITH " + _votes("(SELECT * FROM ratings_history UNION ALL BY NAME SELECT * FROM ratings_incoming)")
    + " SELECT * FROM (SELECT title_id, dump_date, votes, lag(dump_date) OVER w AS previous_date, lag(votes) OVER w AS "
    "previous_votes FROM votes WINDOW w AS (PARTITION BY title_id ORDER BY dump_date)) WHERE votes < previous_votes"
)
WEEKLY_TRENDING_TITLES_SQL = (
    "WITH " + STAGED_SQL["title_basics"] + ", " + _votes("ratings_history") + ", weeks AS (SELECT title_id, "
    "CAST(date_trunc('week', dump_date) AS DATE) AS week_start, arg_max(votes, dump_date) AS votes FROM votes GROUP BY 1, 2), "
    "gains AS (SELECT *, votes - lag(votes) OVER (PARTITION BY title_id ORDER BY week_start) AS vote_gain FROM weeks), "
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY vote_gain DESC, title_id) AS INTEGER) "
    f"AS rank FROM gains WHERE vote_gain > 0), names AS (SELECT {sql_id('tconst')} AS title_id, primaryTitle FROM "
    "staged_title_basics) SELECT week_start, rank, title_id, primaryTitle AS primary_title, vote_gain FROM ranked "
    "LEFT JOIN names USING (title_id) WHERE rank <= 10"
)
