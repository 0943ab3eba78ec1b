"""Rating deliveries: the daily files of changed ratings merged into a current
ratings table, point-in-time lookups and per-title movement.

A delivery is a row of ``ratings_history`` (dump_date, received_at, tconst,
averageRating, numVotes); exact repeats count once. The winner for a title is
the delivery with the greatest dump_date, then the later received_at, then the
larger vote count - so arrival order never matters and re-delivery is a no-op.
Winners are picked with ``max_by`` aggregations, which combine partially before
the shuffle, so a title that changes every day costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowforge.functions.columns import digits_to_long, prefixed_id
from rowforge.plans.facts import to_double
from rowforge.session import work_dir
from rowforge.sources.dumps import STAGED_SQL, read_table, sql_digits, sql_id, staged
from rowforge.sources.batches import append_rows, read_batches

CURRENT_COLUMNS = ("title_id", "average_rating", "number_of_votes", "as_of")
CURRENT_SCHEMA = T.StructType([
    T.StructField("title_id", T.LongType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("number_of_votes", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def typed_deliveries(history: DataFrame) -> DataFrame:
    """Distinct deliveries typed: title_id, average_rating, number_of_votes,
    dump_date, received_at; rows whose title id is null are dropped."""
    return (
        history.select("dump_date", "received_at", "tconst", "averageRating", "numVotes")
        .distinct()
        .select(
            prefixed_id("tconst").alias("title_id"),
            to_double("averageRating").alias("average_rating"),
            digits_to_long("numVotes").alias("number_of_votes"),
            F.col("dump_date").cast("date").alias("dump_date"),
            F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        )
        .filter(F.col("title_id").isNotNull())
    )


def _winner_order():
    return F.struct(
        F.col("_priority"), F.col("dump_date"), F.col("received_at"), F.col("number_of_votes")
    )


def merge_current_ratings(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge typed deliveries into a current-ratings table.

    ``current`` has (title_id, average_rating, number_of_votes, as_of,
    received_at); base rows not yet replaced by any delivery have null as_of.
    The result has the same columns; merging the same deliveries again changes
    nothing, and merges commute, so batches may arrive in any order."""
    base = current.select(
        "title_id", "average_rating", "number_of_votes", F.col("as_of").alias("dump_date"), "received_at",
        F.when(F.col("as_of").isNull(), 0).otherwise(1).alias("_priority"),
    )
    new = deliveries.select(
        "title_id", "average_rating", "number_of_votes", "dump_date", "received_at", F.lit(1).alias("_priority")
    )
    row = F.struct("average_rating", "number_of_votes", "dump_date", "received_at")
    best = base.unionByName(new).groupBy("title_id").agg(F.max_by(row, _winner_order()).alias("w"))
    return best.select(
        "title_id", "w.average_rating", "w.number_of_votes", F.col("w.dump_date").alias("as_of"),
        "w.received_at",
    )


def base_ratings(ratings: DataFrame) -> DataFrame:
    """Staged title ratings as an undated current table."""
    return ratings.select(
        prefixed_id("tconst").alias("title_id"),
        to_double("averageRating").alias("average_rating"),
        digits_to_long("numVotes").alias("number_of_votes"),
        F.lit(None).cast("date").alias("as_of"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    ).filter(F.col("title_id").isNotNull())


def newest_ratings(rows: DataFrame) -> DataFrame:
    """The winning row of each title among ``rows`` shaped like the current table."""
    dated = F.col("as_of").isNotNull()
    return merge_current_ratings(rows.filter(~dated), rows.filter(dated).withColumnRenamed("as_of", "dump_date"))


def upsert_current_ratings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the rating deliveries into the current-ratings table stored in ``table_dir``
    (a fresh work folder by default) and return it.

    A new table starts from the staged title ratings. Each run only adds the winner of each
    delivered title, and readers take the best row of a title. Deliveries merged before
    change nothing, so a stopped run is simply repeated."""
    table_dir = table_dir or work_dir(spark, "current-ratings")
    new = merge_current_ratings(spark.createDataFrame([], CURRENT_SCHEMA),
                                typed_deliveries(read_table(spark, data_dir, "ratings_history")))
    if read_batches(spark, table_dir, CURRENT_SCHEMA).isEmpty():
        append_rows(base_ratings(staged(spark, data_dir, "title_ratings")), table_dir)
    append_rows(new, table_dir)
    return newest_ratings(read_batches(spark, table_dir, CURRENT_SCHEMA)).select(*CURRENT_COLUMNS)


def ratings_as_of_date(spark: SparkSession, data_dir: str, as_of: str | dt.date = "2026-02-15") -> DataFrame:
    """Each title's rating as of a date: its delivery for that dump date or the
    latest earlier one, whatever its arrival time."""
    d = typed_deliveries(read_table(spark, data_dir, "ratings_history")).filter(
        F.col("dump_date") <= F.lit(str(as_of)).cast("date")
    )
    row = F.struct("average_rating", "number_of_votes", "dump_date")
    order = F.struct("dump_date", "received_at", "number_of_votes")
    return d.groupBy("title_id").agg(F.max_by(row, order).alias("w")).select(
        "title_id", "w.average_rating", "w.number_of_votes", "w.dump_date"
    )


def rating_vote_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: first and last delivery dates, distinct deliveries, and the
    change in votes and rating between the first and the last."""
    d = typed_deliveries(read_table(spark, data_dir, "ratings_history"))
    row = F.struct("average_rating", "number_of_votes", "dump_date")
    late = F.unix_micros(F.col("received_at").cast("timestamp"))
    g = d.groupBy("title_id").agg(
        F.min_by(row, F.struct(F.col("dump_date"), -late)).alias("first"),
        F.max_by(row, F.struct(F.col("dump_date"), late)).alias("last"),
        F.countDistinct("dump_date").alias("deliveries"),
    )
    return g.select(
        "title_id",
        F.col("first.dump_date").alias("first_date"),
        F.col("last.dump_date").alias("last_date"),
        "deliveries",
        (F.col("last.number_of_votes") - F.col("first.number_of_votes")).alias("vote_gain"),
        (F.col("last.average_rating") - F.col("first.average_rating")).alias("rating_change"),
    )


# --- reference SQL (DuckDB over the raw tables) ------------------------------------


_NUM = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_DELIVERIES = (
    "d AS (SELECT " + sql_id("tconst") + " AS title_id, CASE WHEN regexp_matches(averageRating, " + _NUM
    + ") THEN TRY_CAST(averageRating AS DOUBLE) END AS average_rating, " + sql_digits("numVotes")
    + " AS number_of_votes, dump_date, received_at FROM (SELECT DISTINCT dump_date, received_at, tconst, "
    "averageRating, numVotes FROM ratings_history) WHERE " + sql_id("tconst") + " IS NOT NULL)"
)

UPSERT_CURRENT_RATINGS_SQL = (
    "WITH " + STAGED_SQL["title_ratings"] + ", " + _DELIVERIES + ", base AS (SELECT " + sql_id("tconst")
    + " AS title_id, CASE WHEN regexp_matches(averageRating, " + _NUM + ") THEN TRY_CAST(averageRating AS "
    "DOUBLE) END AS average_rating, " + sql_digits("numVotes") + " AS number_of_votes, NULL::DATE AS dump_date, "
    "NULL::TIMESTAMP AS received_at, 0 AS pri FROM staged_title_ratings WHERE " + sql_id("tconst")
    + " IS NOT NULL), u AS (SELECT * FROM base UNION ALL SELECT *, 1 FROM d) SELECT title_id, average_rating, "
    "number_of_votes, dump_date AS as_of FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY "
    "pri DESC, dump_date DESC NULLS LAST, received_at DESC NULLS LAST, number_of_votes DESC NULLS LAST) AS rn "
    "FROM u) WHERE rn = 1"
)

RATINGS_AS_OF_DATE_SQL = (
    "WITH " + _DELIVERIES + " SELECT title_id, average_rating, number_of_votes, dump_date FROM (SELECT *, "
    "row_number() OVER (PARTITION BY title_id ORDER BY dump_date DESC, received_at DESC, number_of_votes "
    "DESC NULLS LAST) AS rn FROM d WHERE dump_date <= DATE '2026-02-15') WHERE rn = 1"
)

RATING_VOTE_CHANGES_SQL = (
    "WITH " + _DELIVERIES + ", o AS (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY dump_date, "
    "received_at DESC) AS f, row_number() OVER (PARTITION BY title_id ORDER BY dump_date DESC, received_at "
    "DESC) AS l FROM d) SELECT a.title_id, a.dump_date AS first_date, b.dump_date AS last_date, "
    "(SELECT count(DISTINCT dump_date) FROM d WHERE d.title_id = a.title_id) AS deliveries, "
    "b.number_of_votes - a.number_of_votes AS vote_gain, b.average_rating - a.average_rating AS rating_change "
    "FROM o a JOIN o b ON a.title_id = b.title_id AND a.f = 1 AND b.l = 1"
)
