"""The movie model as a database that SQL users can query by name.

A build is first written whole to a folder of its own. Only then do the database's views
turn to it, so a build that is stopped leaves them on the one before. The turn itself is a
short statement for each table and reads no data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.plans.model import MODEL_TABLES, read_dumps, write_model
from rowforge.session import work_dir


def publish_tables(spark: SparkSession, folders: dict[str, str], database: str) -> None:
    """Make the finished Parquet tables in ``folders`` (by table name) the views of ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, folder in folders.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{folder}`")


def data_dictionary(spark: SparkSession, database: str, tables=MODEL_TABLES) -> DataFrame:
    """For every column of the named tables: (table_name, ordinal, column_name, column_type,
    row_count, filled), where ``filled`` counts the values that aren't null."""
    def described(name: str) -> DataFrame:
        table = spark.table(f"`{database}`.`{name}`")
        counts = table.agg(F.count("*").alias("n"), *(F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(table.columns)))
        rows = [
            F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"),
                     F.col("n").alias("row_count"), F.col(f"c{i}").alias("filled"))
            for i, (c, kind) in enumerate(table.dtypes)
        ]
        return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows)))

    return reduce(DataFrame.union, map(described, tables))


def publish_movie_database(spark: SparkSession, data_dir: str, database: str = "movies", out_dir: str | None = None) -> DataFrame:
    """Build the movie model from the dumps, publish its 21 tables in ``database`` and return
    their data dictionary. ``out_dir`` must be a new folder for each build, as readers may
    still use the one before."""
    out_dir = out_dir or work_dir(spark, "movie-database")
    write_model(spark, read_dumps(spark, data_dir), out_dir)
    publish_tables(spark, {name: f"{out_dir}/model/{name}" for name in MODEL_TABLES}, database)
    return data_dictionary(spark, database)
