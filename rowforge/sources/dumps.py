"""The seven raw movie-catalogue dumps and their staging step.

A dump arrives as tab-separated text with every field a string and ``\\N`` for a
missing value. ``read_dump`` reads one from Parquet (as the dumps are stored here)
or from gzipped TSV; ``stage_dump`` applies the staging rules shared by every
model job:

* exact repeated rows count once;
* a distinct row is quarantined when a key field is null (``null_key``), when a
  0/1 flag holds anything but null, ``0`` or ``1`` (``bad_flag``), or when its
  key is carried by two or more distinct rows (``duplicate_key``, all of them);
* every other distinct row is staged, its fields still text.

Keys are counted first, on their own (combined per task, so a hot key costs one
partial count each). A row whose key comes once can equal no other, so only rows
with a repeated key, few as a rule, are compared whole; all others are never
shuffled nor held in memory.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowforge.session import checkpoint_dir, stored


@dataclass(frozen=True)
class DumpSpec:
    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    flags: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])


DUMPS: dict[str, DumpSpec] = {
    s.name: s
    for s in [
        DumpSpec(
            "title_basics",
            ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
             "startYear", "endYear", "runtimeMinutes", "genres"),
            ("tconst",),
            ("isAdult",),
        ),
        DumpSpec(
            "name_basics",
            ("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
             "knownForTitles"),
            ("nconst",),
        ),
        DumpSpec(
            "title_principals",
            ("tconst", "ordering", "nconst", "category", "job", "characters"),
            ("tconst", "ordering"),
        ),
        DumpSpec(
            "title_episode",
            ("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
            ("tconst",),
        ),
        DumpSpec("title_ratings", ("tconst", "averageRating", "numVotes"), ("tconst",)),
        DumpSpec("title_crew", ("tconst", "directors", "writers"), ("tconst",)),
        DumpSpec(
            "title_akas",
            ("titleId", "ordering", "title", "region", "language", "types",
             "attributes", "isOriginalTitle"),
            ("titleId", "ordering"),
            ("isOriginalTitle",),
        ),
    ]
}

DUMP_ORDER = tuple(DUMPS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_dump(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw dump with every declared column as a string, in schema order."""
    spec = DUMPS[name]
    df = read_table(spark, data_dir, name)
    return df.select(*[F.col(c).cast("string").alias(c) for c in spec.columns])


def scan_tsv_gz(spark: SparkSession, paths, name: str) -> DataFrame:
    """Read gzipped dump files as delivered: a header line, tabs, no quoting.

    Fields bind by position to the dump's schema, all as strings. Quotes, backslashes
    and spaces are data, and an empty field is the empty string; so lines are read whole
    and cut at the tabs. The first line of each file is no row, whatever it says, and
    neither is a blank one. Missing fields at a line's end are null. Gzip is not
    splittable, so the result is repartitioned to spread later stages.
    """
    spec = DUMPS[name]
    # No line holds a line break, so the reader finds one field in each and only drops the header.
    whole = spark.read.options(sep="\r\n", quote="", lineSep="\n", header=True, enforceSchema=True, maxCharsPerColumn=-1)
    lines = whole.schema("value string").csv(paths)
    fields = F.split(F.regexp_replace("value", r"\r\z", ""), "\t")
    df = lines.select(*(F.get(fields, i).alias(c) for i, c in enumerate(spec.columns)))
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def _reason(spec: DumpSpec, repeated_key) -> F.Column:
    null_key = F.lit(False)
    for k in spec.key:
        null_key = null_key | F.col(k).isNull()
    bad_flag = F.lit(False)
    for f in spec.flags:
        bad_flag = bad_flag | (F.col(f).isNotNull() & ~F.col(f).isin("0", "1"))
    return (
        F.when(null_key, F.lit("null_key"))
        .when(bad_flag, F.lit("bad_flag"))
        .when(repeated_key, F.lit("duplicate_key"))
    )


def classify_dump(raw: DataFrame, spec: DumpSpec) -> DataFrame:
    """Distinct rows of a dump with a ``_reason`` column: null when staged,
    else the first rule the row breaks.

    ``raw`` is read several times, so it should be a stored table. Keys with a
    null part are counted like any other; such rows report ``null_key`` first
    whatever their count."""
    rows = raw.select(*spec.columns)

    def repeated(counted: DataFrame) -> DataFrame:
        keys = counted.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1)
        return keys.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(spec.key)], F.lit(True).alias("_repeated"))

    # Null-safe equality keeps the optimizer from adding a not-null filter to one branch
    # only, which would stop the two sharing a shuffle where the keys are too many to ship.
    on = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(spec.key)]
    several = stored(repeated(rows), "repeated-keys")
    single = rows.join(several, on, "left_anti").withColumn("_repeated", F.lit(False))
    alike = rows.join(several, on, "left_semi").distinct()
    alike = alike.join(repeated(alike), on, "left").select(*spec.columns, F.coalesce("_repeated", F.lit(False)).alias("_repeated"))
    return single.unionByName(alike).select(*spec.columns, _reason(spec, F.col("_repeated")).alias("_reason"))


def stage_dump(raw: DataFrame, spec: DumpSpec) -> DataFrame:
    """The staged rows of one dump: distinct rows that break no staging rule."""
    return classify_dump(raw, spec).filter(F.col("_reason").isNull()).drop("_reason")


def classified(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Distinct rows of one dump with their staging verdict (``_reason``),
    materialized once in the checkpoint folder, which cuts the lineage that
    every staged table and report built on it would otherwise recompute."""
    checkpoint_dir(spark)
    return classify_dump(read_dump(spark, data_dir, name), DUMPS[name]).checkpoint(eager=True)


def staged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and stage one dump: its distinct rows that break no staging rule."""
    return classified(spark, data_dir, name).filter(F.col("_reason").isNull()).drop("_reason")


# --- Reference SQL (DuckDB) for the staging rules, used by tests as an oracle ---

def _staged_sql(spec: DumpSpec) -> str:
    cols = ", ".join(f'"{c}"' for c in spec.columns)
    key = ", ".join(f'"{k}"' for k in spec.key)
    keep = " AND ".join(
        [f'"{k}" IS NOT NULL' for k in spec.key]
        + [f"(\"{f}\" IS NULL OR \"{f}\" IN ('0', '1'))" for f in spec.flags]
        + ["_copies = 1"]
    )
    return (
        f"staged_{spec.name} AS (SELECT {cols} FROM (SELECT *, count(*) OVER "
        f"(PARTITION BY {key}) AS _copies FROM (SELECT DISTINCT {cols} FROM {spec.name})) "
        f"WHERE {keep})"
    )


STAGED_SQL = {name: _staged_sql(spec) for name, spec in DUMPS.items()}


def sql_id(expr: str) -> str:
    """DuckDB text of id(v): v without two characters, as digits, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(substr({expr}, 3), '[0-9]+') "
        f"THEN TRY_CAST(substr({expr}, 3) AS BIGINT) END)"
    )


def sql_digits(expr: str) -> str:
    """DuckDB text of a field read as a long when it is all digits, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"
