"""The delimited-file loader, as Spark jobs over a table of file lines
(file_name, line_no, line).

Every step is a table operation, so many files load at once and one huge file
spreads over many tasks:

1. ``detect_dialects`` judges each file's delimiter, header flag and width
   from its first ten lines (a pushed-down filter on ``line_no``);
2. ``header_names`` cleans the header cells or names columns Column_1..n;
3. ``split_records`` splits every data line by CSV rules and numbers the
   records 1..n in file order with the distributed per-group numbering;
4. ``column_types`` votes each column's type from a systematic sample;
5. ``typed_records`` tests every record against the voted types; records that
   fit load as typed cells, the others are quarantined with a reason.

Per-file metadata (dialect, names, types) is stored once, so Spark knows its size
in bytes and joins it to the records without shuffling them where it is small.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions import cells as C
from rowforge.operators.keys import number_rows_within
from rowforge.session import stored, work_dir
from rowforge.sources.dumps import read_table
from rowforge.sources.sinks import partition_folder, write_partitions, write_tables

SNIFF_LINES = 10
SAMPLE_STEP = 10
SAMPLE_FIRST = 1000
ISO_DATE = "^[0-9]{4}-[0-9]{2}(-[0-9]{2})?$"


def detect_dialects(lines: DataFrame) -> DataFrame:
    """One row per file: delimiter, has_header, width (from lines 1-10).

    The delimiter is the candidate whose same non-zero count per line holds in
    the most lines; ties go to the larger count, then to ``,``, tab, ``;``."""
    head = lines.filter(F.col("line_no") <= SNIFF_LINES).select("file_name", "line_no", "line")
    counts = head.select(
        "file_name",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("delimiter"), F.lit(len(C.DELIMITERS) - i).alias("pref"),
                     C.count_char("line", d).alias("n"))
            for i, d in enumerate(C.DELIMITERS)
        ])).alias("c"),
    ).select("file_name", "c.*").filter(F.col("n") > 0)
    support = counts.groupBy("file_name", "delimiter", "pref", "n").agg(F.count(F.lit(1)).alias("lines"))
    best = support.groupBy("file_name").agg(
        F.max_by("delimiter", F.struct("lines", "n", "pref")).alias("delimiter")
    )
    files = head.select("file_name").distinct()
    dialect = files.join(best, "file_name", "left").select(
        "file_name", F.coalesce("delimiter", F.lit(C.DELIMITERS[0])).alias("delimiter")
    )
    pieces = head.join(dialect, "file_name").select(
        "file_name", "line_no",
        F.transform(C.split_plain("line", "delimiter"), lambda x: F.replace(x, F.lit('"'), F.lit(""))).alias("p"),
    )
    numeric = F.exists("p", lambda x: x.rlike(C.HEADER_NUMBER_PATTERN))
    flags = pieces.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, numeric.cast("int"))).alias("first_numeric"),
        F.max(F.when(F.col("line_no") > 1, numeric.cast("int"))).alias("rest_numeric"),
        F.max(F.when(F.col("line_no") == 1, F.size("p"))).alias("width"),
    )
    return stored(dialect.join(flags, "file_name").select(
        "file_name", "delimiter",
        ((F.coalesce("first_numeric", F.lit(0)) == 0) & (F.coalesce("rest_numeric", F.lit(0)) == 1)).alias("has_header"),
        F.coalesce("width", F.lit(0)).cast("int").alias("width"),
    ), "dialects")


def header_names(lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """(file_name, position, column_name) for each file's columns."""
    first = lines.filter(F.col("line_no") == 1).select("file_name", "line")
    d = first.join(dialects, "file_name")
    named = d.filter("has_header").select(
        "file_name", F.posexplode(C.split_plain("line", "delimiter")).alias("pos", "piece")
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("position"), C.header_name("piece").alias("column_name"))
    generic = dialects.filter(~F.col("has_header") & (F.col("width") > 0)).select(
        "file_name", F.explode(F.sequence(F.lit(1), F.col("width"))).alias("position")
    ).select("file_name", F.col("position").cast("int"), F.concat(F.lit("Column_"), F.col("position")).alias("column_name"))
    return stored(named.unionByName(generic), "headers")


def split_records(lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """(file_name, source_row_id, cells) for every data line: the header line
    and empty lines are not records; records are numbered in file order."""
    d = dialects.select("file_name", "delimiter", "has_header")
    data = lines.join(d, "file_name").filter(
        (F.col("line") != "") & ~(F.col("has_header") & (F.col("line_no") == 1))
    ).select("file_name", "line_no", C.split_csv("line", "delimiter").alias("cells"))
    numbered = number_rows_within(data, ["file_name"], [F.col("line_no").asc()], "source_row_id")
    return numbered.select("file_name", "source_row_id", "cells")


def sample_records(records: DataFrame, step: int = SAMPLE_STEP, first: int = SAMPLE_FIRST) -> DataFrame:
    """Records 1, 1+step, ... below ``first``: the sample that votes on types."""
    k = F.col("source_row_id") - 1
    return records.filter((F.pmod(k, F.lit(step)) == 0) & (k < first))


def first_lines(lines: DataFrame, n: int) -> DataFrame:
    """The beginning of each file, with at least its first ``n`` lines that aren't empty. Only
    files with many empty lines there are read further, twice as far each time."""
    limit = n
    while True:
        head = lines.where(F.col("line_no") <= limit)
        filled = head.groupBy("file_name").agg(F.max("line_no").alias("last"), F.count_if(F.col("line") != "").alias("filled"))
        if filled.where((F.col("last") == limit) & (F.col("filled") < n)).isEmpty():
            return head
        limit *= 2


def sample_of(lines: DataFrame, dialects: DataFrame, step: int = SAMPLE_STEP, first: int = SAMPLE_FIRST) -> DataFrame:
    """``sample_records`` of the files' lines, of which only the first are read and numbered."""
    return sample_records(split_records(first_lines(lines, first + 1), dialects), step, first)


def _with_width(records: DataFrame, dialects: DataFrame) -> DataFrame:
    return records.join(dialects.select("file_name", "width"), "file_name")


def cell_types(records: DataFrame, dialects: DataFrame, names: DataFrame, compat: bool = False) -> DataFrame:
    """(file_name, source_row_id, position, column_name, cell_type) for each
    record and column position up to the file's width."""
    r = _with_width(records, dialects)
    test = C.cell_type_compat if compat else C.cell_type
    exploded = r.select(
        "file_name", "source_row_id",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("width"), F.lit(1)))).alias("position"),
        "cells", "width",
    ).filter(F.col("position") <= F.col("width"))
    typed = exploded.select(
        "file_name", "source_row_id", F.col("position").cast("int"),
        test(F.get(F.col("cells"), F.col("position") - 1)).alias("cell_type"),
    )
    return typed.join(names, ["file_name", "position"], "left").select(
        "file_name", "source_row_id", "position", "column_name", "cell_type"
    )


def type_histogram(sample_cell_types: DataFrame, compat: bool = False) -> DataFrame:
    """Counts per file, column and type over sampled cells, with the first row
    seen. Without ``compat`` empty cells abstain (their type is null)."""
    return sample_cell_types.filter(F.col("cell_type").isNotNull()).groupBy(
        "file_name", "position", "column_name", "cell_type"
    ).agg(F.count(F.lit(1)).alias("cells"), F.min("source_row_id").alias("first_row"))


def vote_types(histogram: DataFrame, names: DataFrame) -> DataFrame:
    """Plurality vote per column; a tie goes to the type seen first; no votes
    gives TEXT."""
    won = histogram.groupBy("file_name", "position").agg(
        F.max_by("cell_type", F.struct(F.col("cells"), -F.col("first_row"))).alias("column_type")
    )
    return names.join(won, ["file_name", "position"], "left").select(
        "file_name", "position", "column_name", F.coalesce("column_type", F.lit("TEXT")).alias("column_type")
    )


def column_types(records: DataFrame, dialects: DataFrame, names: DataFrame, compat: bool = False,
                 step: int = SAMPLE_STEP, first: int = SAMPLE_FIRST) -> DataFrame:
    """Each column's type, voted by a systematic sample of the records."""
    sample = sample_records(records, step, first)
    return vote_types(type_histogram(cell_types(sample, dialects, names, compat)), names)


def typed_records(records: DataFrame, types: DataFrame) -> DataFrame:
    """Records with their file's types: cells cut to the width (missing cells
    null), the ``fit`` flags, and the first misfit's error message."""
    per_file = types.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "column_type"))).alias("cols")
    )
    r = records.join(per_file, "file_name")
    cols = F.col("cols")
    cells = F.transform(cols, lambda c: F.get(F.col("cells"), c["position"] - 1))
    r = r.select("file_name", "source_row_id", "cols", cells.alias("cells"))
    checks = F.zip_with(cols, F.col("cells"), lambda c, v: F.struct(
        c["position"].alias("position"), c["column_name"].alias("column_name"),
        c["column_type"].alias("column_type"), v.alias("value"), C.fits(v, c["column_type"]).alias("ok"),
    ))
    r = r.withColumn("checks", checks)
    bad = F.filter("checks", lambda x: ~x["ok"])
    first_bad = F.get(bad, 0)
    message = F.when(F.size(bad) > 0, F.format_string(
        "column %s (position %d) expects %s but holds %s",
        first_bad["column_name"], first_bad["position"], first_bad["column_type"],
        F.coalesce(F.concat(F.lit("'"), first_bad["value"], F.lit("'")), F.lit("no value")),
    ))
    return r.select("file_name", "source_row_id", "cells", "checks", message.alias("error_message"))


def loaded_cells(typed: DataFrame) -> DataFrame:
    """One row per cell of each record that fits, with its typed value."""
    ok = typed.filter(F.col("error_message").isNull()).select(
        "file_name", "source_row_id", F.explode("checks").alias("c")
    )
    v = F.col("c.value")
    t = F.col("c.column_type")
    return ok.select(
        "file_name", "source_row_id", F.col("c.position").cast("int").alias("position"),
        F.col("c.column_name").alias("column_name"), t.alias("column_type"),
        F.when(t == "INTEGER", C.int_value(v)).alias("int_value"),
        F.when(t == "REAL", C.real_value(v)).alias("real_value"),
        F.when(t == "TEXT", F.coalesce(v, F.lit(""))).alias("text_value"),
    )


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Records that do not fit, their text intact, with the first misfit."""
    return typed.filter(F.col("error_message").isNotNull()).select(
        "file_name", "source_row_id", "cells", "error_message"
    )


def table_name(file_name) -> F.Column:
    """``gold-daily.csv`` -> ``GOLD_DAILY``; folders become part of the name."""
    base = F.regexp_replace(F.col(file_name) if isinstance(file_name, str) else file_name, r"\.csv$", "")
    return F.translate(F.upper(base), "- /", "___")


# --- the pipeline as queries over the csv_lines table ------------------------------


class Loader:
    """The loader's intermediate tables for one set of lines, built once."""

    def __init__(self, lines: DataFrame, compat: bool = False, step: int = SAMPLE_STEP, first: int = SAMPLE_FIRST):
        self.lines = lines.select("file_name", "line_no", "line")
        self.dialects = detect_dialects(self.lines)
        self.names = header_names(self.lines, self.dialects)
        sample = sample_of(self.lines, self.dialects, step, first)
        self.types = stored(vote_types(type_histogram(cell_types(sample, self.dialects, self.names, compat)), self.names), "column-types")

    @cached_property
    def records(self) -> DataFrame:
        return split_records(self.lines, self.dialects)

    def typed(self) -> DataFrame:
        return typed_records(self.records, self.types)


def price_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all price files."""
    return read_table(spark, data_dir, "csv_lines").select("file_name", "line_no", "line").distinct()


def csv_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's delimiter, header flag and width."""
    return detect_dialects(price_file_lines(spark, data_dir))


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's column names."""
    lines = price_file_lines(spark, data_dir)
    return header_names(lines, detect_dialects(lines))


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record split into cells, numbered in file order."""
    lines = price_file_lines(spark, data_dir)
    return split_records(lines, detect_dialects(lines))


def csv_sample_records(spark: SparkSession, data_dir: str, step: int = SAMPLE_STEP,
                       first: int = SAMPLE_FIRST) -> DataFrame:
    """The systematic sample of records that votes on column types."""
    lines = price_file_lines(spark, data_dir)
    return sample_of(lines, detect_dialects(lines), step, first)


def csv_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell classified INTEGER, REAL or TEXT."""
    lines = price_file_lines(spark, data_dir)
    d = detect_dialects(lines)
    return cell_types(split_records(lines, d), d, header_names(lines, d))


def csv_type_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled cell types counted per file and column."""
    lines = price_file_lines(spark, data_dir)
    d = detect_dialects(lines)
    return type_histogram(cell_types(sample_of(lines, d), d, header_names(lines, d)))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's voted type."""
    return Loader(price_file_lines(spark, data_dir)).types


def csv_column_types_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's type voted the legacy way."""
    return Loader(price_file_lines(spark, data_dir), compat=True).types


def csv_loaded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cells of the records that fit their column types."""
    return loaded_cells(Loader(price_file_lines(spark, data_dir)).typed())


def csv_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that do not fit, with the reason."""
    return rejected_rows(Loader(price_file_lines(spark, data_dir)).typed())


def approx_csv_column_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty values per file and column position."""
    lines = price_file_lines(spark, data_dir)
    d = detect_dialects(lines)
    names = header_names(lines, d)
    r = _with_width(split_records(lines, d), d)
    cells = r.select(
        "file_name", F.posexplode("cells").alias("pos", "value"), "width"
    ).filter((F.col("pos") < F.col("width")) & (F.col("value") != ""))
    est = cells.groupBy("file_name", (F.col("pos") + 1).cast("int").alias("position")).agg(
        F.approx_count_distinct("value", rsd).alias("distinct_values")
    )
    return names.join(est, ["file_name", "position"], "left").select(
        "file_name", "position", "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("double").alias("distinct_values"),
    )


def date_disorder(records: DataFrame) -> DataFrame:
    """Records whose first cell is a date earlier than the previous record's:
    (file_name, source_row_id, date, previous_date). Cells that hold no ISO date
    are not compared.

    The previous record is found by joining each record to the one numbered
    one less in the same file, so no file is read in one task."""
    cur = records.select("file_name", "source_row_id", F.get(F.col("cells"), 0).alias("date"))
    prev = cur.select("file_name", (F.col("source_row_id") + 1).alias("source_row_id"),
                      F.col("date").alias("previous_date"))
    return cur.join(prev, ["file_name", "source_row_id"]).filter(
        F.col("date").rlike(ISO_DATE) & F.col("previous_date").rlike(ISO_DATE) & (F.col("date") < F.col("previous_date"))
    )


def price_file_date_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each price file dated before the record above them."""
    return date_disorder(csv_records(spark, data_dir))


def file_specs(types: DataFrame) -> DataFrame:
    """(file_name, spec): each file's columns as one JSON text, so files with
    the same names and types share a spec."""
    return types.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "column_type"))).alias("cols")
    ).select("file_name", F.to_json("cols").alias("spec"))


RESERVED_COLUMNS = ("table_name", "Source_Row_ID", "Date_Loaded", "Error_Message")


def stored_names(cols: list) -> list[str]:
    """The names under which a file's columns are stored: a name that is taken, by an
    earlier column or by the loader, gets the next free number (``Open``, ``Open_2``)."""
    taken, out = {c.lower() for c in RESERVED_COLUMNS}, []
    for c in cols:
        name, n = c["column_name"] or "Column", 1
        while name.lower() in taken:
            n += 1
            name = f"{c['column_name'] or 'Column'}_{n}"
        taken.add(name.lower())
        out.append(name)
    return out


def typed_tables(typed: DataFrame, cols: list, load_date: str) -> DataFrame:
    """Loaded records of files sharing one spec as wide typed rows:
    table_name, Source_Row_ID, Date_Loaded, then one column per position."""
    out = [table_name("file_name").alias("table_name"), F.col("source_row_id").alias("Source_Row_ID"),
           F.lit(load_date).alias("Date_Loaded")]
    for c, name in zip(cols, stored_names(cols)):
        v = F.get(F.col("cells"), c["position"] - 1)
        typed_v = {"INTEGER": C.int_value(v), "REAL": C.real_value(v)}.get(c["column_type"], F.coalesce(v, F.lit("")))
        out.append(typed_v.alias(name))
    return typed.filter(F.col("error_message").isNull()).select(*out)


def error_tables(typed: DataFrame, cols: list, load_date: str) -> DataFrame:
    """Rejected records of files sharing one spec: every column as text plus
    Error_Message, under table name + ``_ERROR``."""
    out = [F.concat(table_name("file_name"), F.lit("_ERROR")).alias("table_name"),
           F.col("source_row_id").alias("Source_Row_ID"), F.lit(load_date).alias("Date_Loaded")]
    out += [F.get(F.col("cells"), c["position"] - 1).alias(name) for c, name in zip(cols, stored_names(cols))]
    return typed.filter(F.col("error_message").isNotNull()).select(*out, F.col("error_message").alias("Error_Message"))


def load_summary(typed: DataFrame, types: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: table name, column types, rows loaded and rejected."""
    spec = types.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "column_type"))).alias("cols")
    ).select("file_name", F.array_join(F.transform("cols", lambda c: F.concat_ws(" ", c["column_name"], c["column_type"])), ", ").alias("column_types"))
    counts = typed.groupBy("file_name").agg(
        F.count_if(F.col("error_message").isNull()).alias("rows_loaded"),
        F.count_if(F.col("error_message").isNotNull()).alias("rows_rejected"),
    )
    files = records.select("file_name").distinct().unionByName(types.select("file_name").distinct()).distinct()
    return files.join(spec, "file_name", "left").join(counts, "file_name", "left").select(
        "file_name", table_name("file_name").alias("table_name"), "column_types",
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
    )


def _empty_tables(typed: DataFrame, specs: dict[str, list], load_date: str, tables: str) -> dict[str, DataFrame]:
    """Tables of the loaded files that get no rows, such as the error table of a clean
    file, by the path where they belong."""
    counts = typed.groupBy("spec_id", table_name("file_name").alias("table")).agg(
        F.count_if(F.col("error_message").isNull()).alias("good"), F.count_if(F.col("error_message").isNotNull()).alias("bad")
    )
    none = typed.limit(0)
    out = {}
    for r in counts.where("good = 0 or bad = 0").collect():  # at most one short row for each file
        for n, build, suffix in ((r["good"], typed_tables, ""), (r["bad"], error_tables, "_ERROR")):
            if n == 0:
                out[f"{tables}/{partition_folder('table_name', r['table'] + suffix)}"] = build(none, specs[r["spec_id"]], load_date).drop("table_name")
    return out


def refuse_shared_tables(files: DataFrame) -> None:
    """Stop if two of the files (``file_name``) would become one table."""
    shared = files.select("file_name").distinct().groupBy(table_name("file_name").alias("name")).agg(
        F.count("*").alias("n"), F.min("file_name").alias("a"), F.max("file_name").alias("b")
    ).where("n > 1").first()
    if shared:
        raise ValueError(f"{shared['a']} and {shared['b']} would both become the table {shared['name']}")


def load_files(lines: DataFrame, out_dir: str, load_date: str, step: int = SAMPLE_STEP,
               first: int = SAMPLE_FIRST) -> DataFrame:
    """Load the files whose lines are given: one typed table and one error
    table per file, ``<out_dir>/tables/table_name=<NAME>`` and
    ``.../table_name=<NAME>_ERROR``. Returns the per-file summary, read back
    from what was written."""
    refuse_shared_tables(lines)
    loader = Loader(lines, step=step, first=first)
    return write_loaded(loader.records, loader.types, out_dir, load_date)


def write_loaded(records: DataFrame, types: DataFrame, out_dir: str, load_date: str) -> DataFrame:
    """Write the typed and the error table of every file, and return the per-file summary.

    Files with the same column names and types are written by one job, as partitions of
    one dataset; only those schemas reach the driver. Tables without rows, such as the
    error tables of clean files, each take a short job of their own. Partitions are
    overwritten dynamically, so a rerun replaces exactly the tables of the files it loads."""
    spark = records.sparkSession
    specs = stored(file_specs(types).withColumn("spec_id", F.sha2("spec", 256)), "schemas")
    work = os.path.join(out_dir, "_typed_records")
    typed_records(records, types).join(specs, "file_name").select(
        "spec_id", "file_name", "source_row_id", "cells", "error_message"
    ).write.mode("overwrite").partitionBy("spec_id").parquet(work)
    typed = spark.read.schema("file_name string, source_row_id long, cells array<string>, error_message string, spec_id string").parquet(work)
    tables = os.path.join(out_dir, "tables")
    columns = {r["spec_id"]: json.loads(r["spec"]) for r in specs.select("spec_id", "spec").distinct().collect()}
    parts = []
    for spec_id, cols in columns.items():
        rows = typed.filter(F.col("spec_id") == spec_id)
        parts += [typed_tables(rows, cols, load_date), error_tables(rows, cols, load_date)]
    write_partitions(parts, tables, "table_name")
    write_tables(_empty_tables(typed, columns, load_date, tables))
    return load_summary(typed, types, typed.select("file_name"))


def load_paths(spark: SparkSession, paths, out_dir: str, load_date: str | None = None) -> DataFrame:
    """Load delimited files from storage (a path, glob or list) into their
    typed and error tables under ``out_dir``."""
    from rowforge.sources.text_lines import read_file_lines

    load_date = load_date or dt.date.today().isoformat()
    return load_files(read_file_lines(spark, paths), out_dir, load_date)


def load_price_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     load_date: str | None = None, step: int = SAMPLE_STEP, first: int = SAMPLE_FIRST) -> DataFrame:
    """Load every file of ``csv_lines`` into a typed table and an error table
    under ``out_dir`` (a fresh work folder by default) and report per file."""
    out_dir = out_dir or work_dir(spark, "price-files")
    load_date = load_date or dt.date.today().isoformat()
    return load_files(price_file_lines(spark, data_dir), out_dir, load_date, step, first)


# --- reference SQL (DuckDB over the raw tables) ------------------------------------

_SQL_LINES = "lines AS (SELECT DISTINCT file_name, line_no, line FROM csv_lines)"
_SQL_DIALECTS = """
counts AS (
  SELECT file_name, line_no, d.delimiter, d.pref,
         length(line) - length(replace(line, d.delimiter, '')) AS n
  FROM lines, (VALUES (',', 3), (chr(9), 2), (';', 1)) d(delimiter, pref)
  WHERE line_no <= 10),
support AS (
  SELECT file_name, delimiter, pref, n, count(*) AS lines FROM counts WHERE n > 0
  GROUP BY ALL),
best AS (
  SELECT file_name, arg_max(delimiter, (lines, n, pref)) AS delimiter FROM support GROUP BY file_name),
files AS (SELECT DISTINCT file_name FROM lines WHERE line_no <= 10),
dialect0 AS (
  SELECT f.file_name, coalesce(b.delimiter, ',') AS delimiter FROM files f LEFT JOIN best b USING (file_name)),
pieces AS (
  SELECT l.file_name, l.line_no,
         list_transform(string_split(l.line, d.delimiter), lambda x: replace(x, '"', '')) AS p
  FROM lines l JOIN dialect0 d USING (file_name) WHERE l.line_no <= 10),
flags AS (
  SELECT file_name,
         max(CASE WHEN line_no = 1 THEN
             CAST(len(list_filter(p, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?'))) > 0 AS INTEGER) END) AS first_numeric,
         max(CASE WHEN line_no > 1 THEN
             CAST(len(list_filter(p, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?'))) > 0 AS INTEGER) END) AS rest_numeric,
         max(CASE WHEN line_no = 1 THEN len(p) END) AS width
  FROM pieces GROUP BY file_name),
dialects AS (
  SELECT d.file_name, d.delimiter,
         coalesce(f.first_numeric, 0) = 0 AND coalesce(f.rest_numeric, 0) = 1 AS has_header,
         CAST(coalesce(f.width, 0) AS INTEGER) AS width
  FROM dialect0 d JOIN flags f USING (file_name))"""

_SQL_TITLE = (
    "array_to_string(list_transform(range(1, length(s) + 1), lambda i: CASE WHEN i = 1 OR NOT "
    "regexp_matches(substr(s, i - 1, 1), '\\p{L}') THEN upper(substr(s, i, 1)) ELSE lower(substr(s, i, 1)) END), '')"
)
_SQL_NAMES = """,
header_pieces AS (
  SELECT l.file_name, CAST(generate_subscripts(string_split(l.line, d.delimiter), 1) AS INTEGER) AS position,
         replace(unnest(string_split(l.line, d.delimiter)), '"', '') AS s
  FROM lines l JOIN dialects d USING (file_name) WHERE l.line_no = 1 AND d.has_header),
names AS (
  SELECT file_name, position,
         regexp_replace(translate(""" + _SQL_TITLE + """, '.-', '__'), ' +', '_', 'g') AS column_name
  FROM header_pieces
  UNION ALL
  SELECT file_name, CAST(i AS INTEGER), 'Column_' || i FROM dialects, range(1, width + 1) r(i) WHERE NOT has_header)"""

# Needs a line l and its file's dialect d.
SPLIT_LINE_SQL = """list_transform(regexp_extract_all(d.delimiter || l.line, CASE d.delimiter
               WHEN ',' THEN ',("(?:[^"]|"")*"|[^,]*)'
               WHEN ';' THEN ';("(?:[^"]|"")*"|[^;]*)'
               ELSE '\\t("(?:[^"]|"")*"|[^\\t]*)' END, 1),
           lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                     THEN replace(substr(c, 2, length(c) - 2), '""', '"') ELSE c END)"""

_SQL_RECORDS = """,
records AS (
  SELECT l.file_name, row_number() OVER (PARTITION BY l.file_name ORDER BY l.line_no) AS source_row_id,
         """ + SPLIT_LINE_SQL + """ AS cells
  FROM lines l JOIN dialects d USING (file_name)
  WHERE l.line <> '' AND NOT (d.has_header AND l.line_no = 1))"""

_SQL_CELL_TYPES = """,
cell_types AS (
  SELECT r.file_name, r.source_row_id, n.position, n.column_name, r.cells[n.position] AS cell,
         CASE WHEN r.cells[n.position] IS NULL OR r.cells[n.position] = '' THEN NULL
              WHEN regexp_full_match(r.cells[n.position], '[+-]?[0-9]+') THEN 'INTEGER'
              WHEN regexp_full_match(r.cells[n.position], '[+-]?(([0-9]+\\.[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)') THEN 'REAL'
              ELSE 'TEXT' END AS cell_type
  FROM records r JOIN names n USING (file_name))"""

_SQL_VOTE = """,
histogram AS (
  SELECT file_name, position, column_name, cell_type, count(*) AS cells, min(source_row_id) AS first_row
  FROM cell_types WHERE (source_row_id - 1) % 10 = 0 AND source_row_id - 1 < 1000 AND cell_type IS NOT NULL
  GROUP BY ALL),
types AS (
  SELECT n.file_name, n.position, n.column_name,
         coalesce((SELECT arg_max(h.cell_type, (h.cells, -h.first_row)) FROM histogram h
                   WHERE h.file_name = n.file_name AND h.position = n.position), 'TEXT') AS column_type
  FROM names n)"""

_WITH = "WITH " + _SQL_LINES + "," + _SQL_DIALECTS + _SQL_NAMES + _SQL_RECORDS

CSV_DIALECTS_SQL = "WITH " + _SQL_LINES + "," + _SQL_DIALECTS + " SELECT * FROM dialects"
CSV_HEADER_NAMES_SQL = "WITH " + _SQL_LINES + "," + _SQL_DIALECTS + _SQL_NAMES + " SELECT * FROM names"
CSV_RECORDS_SQL = _WITH + " SELECT file_name, source_row_id, cells FROM records"
CSV_SAMPLE_RECORDS_SQL = (
    _WITH + " SELECT file_name, source_row_id, cells FROM records "
    "WHERE (source_row_id - 1) % 10 = 0 AND source_row_id - 1 < 1000"
)
CSV_CELL_TYPES_SQL = _WITH + _SQL_CELL_TYPES + (
    " SELECT file_name, source_row_id, position, column_name, cell_type FROM cell_types"
)
CSV_TYPE_HISTOGRAM_SQL = _WITH + _SQL_CELL_TYPES + _SQL_VOTE + " SELECT * FROM histogram"
CSV_COLUMN_TYPES_SQL = _WITH + _SQL_CELL_TYPES + _SQL_VOTE + " SELECT * FROM types"

_SQL_FIT = _SQL_VOTE + """,
checks AS (
  SELECT r.file_name, r.source_row_id, t.position, t.column_name, t.column_type, r.cells[t.position] AS v,
         CASE WHEN t.column_type = 'TEXT' THEN TRUE
              WHEN r.cells[t.position] IS NULL OR r.cells[t.position] = '' THEN FALSE
              WHEN t.column_type = 'INTEGER' THEN
                (regexp_full_match(r.cells[t.position], '[+-]?[0-9]+') AND TRY_CAST(r.cells[t.position] AS BIGINT) IS NOT NULL)
                OR (regexp_full_match(r.cells[t.position], '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)')
                    AND regexp_full_match(regexp_extract(r.cells[t.position], '\\.([0-9]*)$', 1), '0*')
                    AND TRY_CAST(CASE WHEN regexp_matches(regexp_extract(r.cells[t.position], '^([+-]?[0-9]*)', 1), '[0-9]')
                                      THEN regexp_extract(r.cells[t.position], '^([+-]?[0-9]*)', 1) ELSE '0' END AS BIGINT) IS NOT NULL)
              ELSE regexp_full_match(r.cells[t.position], '[+-]?[0-9]+')
                   OR regexp_full_match(r.cells[t.position], '[+-]?(([0-9]+\\.[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)')
         END AS ok
  FROM records r JOIN types t USING (file_name)),
verdict AS (SELECT file_name, source_row_id, bool_and(ok) AS loads FROM checks GROUP BY ALL)"""

CSV_LOADED_CELLS_SQL = _WITH + _SQL_CELL_TYPES + _SQL_FIT + """
SELECT c.file_name, c.source_row_id, c.position, c.column_name, c.column_type,
       CASE WHEN c.column_type = 'INTEGER' THEN
         CASE WHEN regexp_full_match(c.v, '[+-]?[0-9]+') THEN TRY_CAST(c.v AS BIGINT)
              ELSE TRY_CAST(CASE WHEN regexp_matches(regexp_extract(c.v, '^([+-]?[0-9]*)', 1), '[0-9]')
                                 THEN regexp_extract(c.v, '^([+-]?[0-9]*)', 1) ELSE '0' END AS BIGINT) END END AS int_value,
       CASE WHEN c.column_type = 'REAL' THEN TRY_CAST(c.v AS DOUBLE) END AS real_value,
       CASE WHEN c.column_type = 'TEXT' THEN coalesce(c.v, '') END AS text_value
FROM checks c JOIN verdict v USING (file_name, source_row_id) WHERE v.loads"""

LOAD_PRICE_FILES_SQL = _WITH + _SQL_CELL_TYPES + _SQL_FIT + """
SELECT t.file_name, translate(upper(regexp_replace(t.file_name, '\\.csv$', '')), '- ', '__') AS table_name,
       t.column_types, coalesce(c.rows_loaded, 0) AS rows_loaded, coalesce(c.rows_rejected, 0) AS rows_rejected
FROM (SELECT file_name, string_agg(column_name || ' ' || column_type, ', ' ORDER BY position) AS column_types
      FROM types GROUP BY file_name) t
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE loads) AS rows_loaded,
                  count(*) FILTER (WHERE NOT loads) AS rows_rejected FROM verdict GROUP BY file_name) c
USING (file_name)"""

PRICE_FILE_DATE_DISORDER_SQL = _WITH + f"""
SELECT c.file_name, c.source_row_id, c.cells[1] AS date, p.cells[1] AS previous_date
FROM records c JOIN records p ON p.file_name = c.file_name AND p.source_row_id = c.source_row_id - 1
WHERE c.cells[1] < p.cells[1] AND regexp_matches(c.cells[1], '{ISO_DATE}') AND regexp_matches(p.cells[1], '{ISO_DATE}')"""
