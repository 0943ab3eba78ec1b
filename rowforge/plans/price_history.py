"""One table of prices from all price files, and the deep falls in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.functions.cells import INTEGER_PATTERN, REAL_PATTERN, fits, int_value
from rowforge.plans import price_files as P
from rowforge.session import work_dir
from rowforge.sources.sinks import write_tables

COLUMNS = ("Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume")  # also their order in files without a header
PRICES = COLUMNS[1:6]
MIN_FALL = 0.2


def _whole(number: Column) -> Column:
    """The value of a whole number that fits 64 bits, such as ``5``, ``5.0`` or ``5e3``."""
    exact = number.try_cast("decimal(38,15)")
    return F.when(fits(number, F.lit("INTEGER")), int_value(number)).when(number.rlike("[eE]") & (exact == F.floor(exact)), exact.try_cast("long"))


def build_price_history(records: DataFrame, dialects: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prices, errors) of the records of price files.

    Columns are found by name, the first of a name counting. A comma may stand for the
    decimal point. Cells that are missing or hold no number are null; records without a
    valid date go to the errors, their cells intact, with a reason."""
    headed = names.join(dialects.where("has_header"), "file_name", "left_semi")
    found = headed.groupBy("file_name").agg(*(F.min(F.when(F.col("column_name") == c, F.col("position"))).alias(c) for c in COLUMNS))
    plain = dialects.where("not has_header").select("file_name", *(F.lit(i + 1).alias(c) for i, c in enumerate(COLUMNS)))
    placed = records.join(found.union(plain), "file_name", "left")
    cell = {c: F.get("cells", F.col(c) - 1) for c in COLUMNS}
    date = F.when(cell["Date"].rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), cell["Date"].try_cast("date"))

    def number(c: str) -> Column:
        pointed = F.translate(cell[c], ",", ".")
        return F.when(pointed.rlike(INTEGER_PATTERN) | pointed.rlike(REAL_PATTERN), pointed)

    dated = placed.select(
        "file_name", "source_row_id", date.alias("trade_date"), *(number(c).try_cast("double").alias(c.lower()) for c in PRICES),
        _whole(number("Volume")).alias("volume"), "cells", cell["Date"].alias("_given"),
    )
    reason = F.when(F.col("_given").isNull(), "no date").otherwise(F.concat(F.lit("'"), F.col("_given"), F.lit("' is no date")))
    errors = dated.where("trade_date is null").select("file_name", "source_row_id", "cells", reason.alias("reason"))
    return dated.where("trade_date is not null").drop("cells", "_given"), errors


def price_history_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all price files as one table, ``<out_dir>/prices``, and the records without a
    date as ``<out_dir>/errors``; returns the first."""
    lines = P.price_file_lines(spark, data_dir)
    dialects = P.detect_dialects(lines)
    prices, errors = build_price_history(P.split_records(lines, dialects), dialects, P.header_names(lines, dialects))
    out_dir = out_dir or work_dir(spark, "price-history")
    write_tables({f"{out_dir}/prices": prices, f"{out_dir}/errors": errors})
    return spark.read.parquet(f"{out_dir}/prices")


def build_bear_markets(prices: DataFrame, min_fall: float = MIN_FALL) -> DataFrame:
    """The falls of at least ``min_fall`` in each file: from a close that no earlier one
    exceeds to the next such close."""
    order = Window.partitionBy("file_name").orderBy("trade_date", "source_row_id")
    highest = F.max("close").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = prices.where("close > 0").select(
        "file_name", "trade_date", "source_row_id", "close", F.coalesce(F.col("close") >= highest, F.lit(True)).alias("is_peak"))
    rows = rows.withColumn("fall", F.sum(F.col("is_peak").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    row = F.struct("trade_date", "source_row_id", "close")
    falls = rows.groupBy("file_name", "fall").agg(
        F.max(F.when(F.col("is_peak"), row)).alias("peak"),
        F.min_by(F.when(~F.col("is_peak"), row), F.when(~F.col("is_peak"), F.struct("close", "trade_date", "source_row_id"))).alias("bottom"),
    )
    recovery = F.lead("peak.trade_date").over(Window.partitionBy("file_name").orderBy("fall"))
    depth = 1 - F.col("bottom.close") / F.col("peak.close")
    return falls.withColumn("recovery_date", recovery).where(depth >= min_fall).select(
        "file_name", F.col("peak.source_row_id").alias("peak_row_id"), F.col("peak.trade_date").alias("peak_date"),
        F.col("bottom.trade_date").alias("bottom_date"), "recovery_date", depth.alias("depth"),
    )


def bear_markets(spark: SparkSession, data_dir: str, min_fall: float = MIN_FALL) -> DataFrame:
    """Every deep fall in each price file."""
    return build_bear_markets(price_history_table(spark, data_dir), min_fall)


# --- reference SQL (DuckDB over the raw tables) ------------------------------------


def _number_sql(column: str) -> str:
    cell = f"replace(cells[{column}], ',', '.')"
    pattern = r"[+-]?([0-9]+|([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN {cell} END"


_SQL_HISTORY = P._WITH + """,
places AS (
  SELECT d.file_name, """ + ", ".join(
    f"CASE WHEN any_value(has_header) THEN min(position) FILTER (WHERE column_name = '{c}') ELSE {i + 1} END AS {c}" for i, c in enumerate(COLUMNS)
) + """ FROM dialects d LEFT JOIN names USING (file_name) GROUP BY d.file_name),
history AS (
  SELECT file_name, source_row_id, TRY_CAST(cells[Date] AS DATE) AS trade_date, """ + ", ".join(
    f"TRY_CAST({_number_sql(c)} AS DOUBLE) AS {c.lower()}" for c in PRICES
) + f""", CASE WHEN TRY_CAST({_number_sql('Volume')} AS DECIMAL(38, 15)) % 1 = 0 THEN
         TRY_CAST(TRY_CAST({_number_sql('Volume')} AS DECIMAL(38, 15)) AS BIGINT) END AS volume
  FROM records JOIN places USING (file_name)
  WHERE regexp_full_match(cells[Date], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(cells[Date] AS DATE) IS NOT NULL)"""
PRICE_HISTORY_TABLE_SQL = _SQL_HISTORY + " SELECT * FROM history"
BEAR_MARKETS_SQL = _SQL_HISTORY + f""",
peaks AS (
  SELECT a.*, row_number() OVER (PARTITION BY file_name ORDER BY trade_date, source_row_id) AS n FROM history a
  WHERE close > 0 AND NOT EXISTS (SELECT 1 FROM history b WHERE b.file_name = a.file_name AND b.close > a.close
                                  AND (b.trade_date, b.source_row_id) < (a.trade_date, a.source_row_id))),
spans AS (SELECT p.*, q.trade_date AS next_date, q.source_row_id AS next_row FROM peaks p LEFT JOIN peaks q ON q.file_name = p.file_name AND q.n = p.n + 1),
bottoms AS (
  SELECT s.file_name, s.source_row_id AS peak_row_id, s.trade_date AS peak_date, s.next_date AS recovery_date, s.close AS top,
         arg_min(h.trade_date, (h.close, h.trade_date, h.source_row_id)) AS bottom_date, min(h.close) AS low
  FROM spans s JOIN history h ON h.file_name = s.file_name AND h.close > 0
   AND (h.trade_date, h.source_row_id) > (s.trade_date, s.source_row_id)
   AND (s.next_date IS NULL OR (h.trade_date, h.source_row_id) < (s.next_date, s.next_row))
  GROUP BY ALL)
SELECT file_name, peak_row_id, peak_date, bottom_date, recovery_date, 1 - low / top AS depth FROM bottoms WHERE 1 - low / top >= {MIN_FALL}"""
