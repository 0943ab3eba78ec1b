"""The published movie model brought up to the next dumps, with every id kept.

A store of builds is a folder with one subfolder for each build and a table of finished ones.
A build writes all its tables to a new subfolder, and only then adds its line to that
table. Readers follow the newest line, so they see one whole build, never a mix; a build that
is stopped leaves no line, and its rerun starts afresh from the same earlier build.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.keys import number_rows
from rowforge.plans.model import build_numbers, read_dumps, read_model, write_model
from rowforge.plans.model_diff import next_dump
from rowforge.session import stored, work_dir
from rowforge.sources.dumps import DUMPS, read_table

FINISHED = "day string, folder string, finished_at timestamp"
NAME_TABLES = ("Genre", "Title_Type", "Profession", "Principal_Category", "Principal_Job",
               "AKAS_Region", "AKAS_Language", "AKAS_Type", "AKAS_Attribute")


def newest_build(spark: SparkSession, store: str, before: str | None = None) -> str | None:
    """The folder of the newest finished build, of a day before ``before`` if given."""
    finished = spark.read.schema(FINISHED).parquet(f"{store}/finished")
    if before is not None:
        finished = finished.where(F.col("day") < before)
    newest = finished.orderBy(F.desc("day"), F.desc("finished_at")).first()
    return newest and f"{store}/{newest.folder}"


def keep_ids(earlier: DataFrame, later: DataFrame, order: str) -> DataFrame:
    """The rows of both tables, whose first column is their id: earlier ones with their id,
    and those only in ``later`` numbered on from the largest, by ``order``. ``in_use`` says
    whether ``later`` has the row."""
    id_col, *columns = later.columns

    def same(other: DataFrame):
        return reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(other[f"_{c}"]) for c in columns))

    old = earlier.select(F.col(id_col).alias("_kept"), *(F.col(c).alias(f"_{c}") for c in columns))
    known = F.col("_kept").isNotNull()
    both = stored(later.join(old, same(old), "full_outer").select(
        "_kept", id_col, *(F.when(known, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in columns)), "matched-ids")
    last = earlier.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    new = number_rows(both.where(~known), [order], "_number")
    return both.where(known).select(F.col("_kept").alias(id_col), *columns, F.col(id_col).isNotNull().alias("in_use")).unionByName(
        new.select((F.col("_number") + last).alias(id_col), *columns, F.lit(True).alias("in_use")))


def refresh_model(spark: SparkSession, dumps: dict[str, DataFrame], store: str, day: str) -> DataFrame:
    """Build the model from the raw ``dumps`` of ``day`` and make it the newest in ``store``.

    Names and alternative titles keep the ids that earlier days gave them, also while a dump
    lacks them; new ones are numbered on, names in byte order. Returns (table_name, name, id,
    in_use) for every name ever numbered. The same dumps again change nothing."""
    spark.createDataFrame([], FINISHED).write.mode("append").parquet(f"{store}/finished")
    earlier = newest_build(spark, store, day)
    folder = f"{day}-{uuid.uuid4().hex[:12]}"
    out = f"{store}/{folder}"

    def numbering(staged: dict) -> dict[str, DataFrame]:
        numbers = build_numbers(staged)
        if earlier:
            known = read_model(spark, earlier) | {"akas_clean": spark.read.parquet(f"{earlier}/akas_ids")}
            numbers = {n: keep_ids(known[n], table, "akas_id") if n == "akas_clean" else stored(keep_ids(known[n], table, table.columns[1]), n)
                       for n, table in numbers.items()}
        else:
            numbers = {n: table.withColumn("in_use", F.lit(True)) for n, table in numbers.items()}
        numbers["akas_clean"].write.parquet(f"{out}/akas_ids")
        numbers["akas_clean"] = spark.read.schema(numbers["akas_clean"].schema).parquet(f"{out}/akas_ids")
        reduce(DataFrame.unionByName, [
            numbers[n].toDF("id", "name", "in_use").select(F.lit(n).alias("table_name"), "name", "id", "in_use") for n in NAME_TABLES
        ]).write.parquet(f"{out}/names")
        numbers["akas_clean"] = numbers["akas_clean"].where("in_use")
        return {n: table.drop("in_use") for n, table in numbers.items()}

    write_model(spark, dumps, out, numbering=numbering)
    line = spark.range(1).select(F.lit(day).alias("day"), F.lit(folder).alias("folder"), F.current_timestamp().alias("finished_at"))
    line.write.mode("append").parquet(f"{store}/finished")
    return spark.read.parquet(f"{out}/names")


def refresh_movie_model(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build the model of today's dumps and refresh it with the changes of the next day; the
    result lists every name with its lasting id."""
    store = store or work_dir(spark, "movie-builds")
    today, changes = read_dumps(spark, data_dir), read_table(spark, data_dir, "dump_changes")
    refresh_model(spark, today, store, "day-1")
    tomorrow = {n: stored(next_dump(df, changes.where(F.col("dump") == n), DUMPS[n]), n) for n, df in today.items()}
    return refresh_model(spark, tomorrow, store, "day-2")
