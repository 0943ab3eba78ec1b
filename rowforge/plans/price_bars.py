"""Monthly open, high, low, close and volume from loaded price files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions import cells as C
from rowforge.plans.price_files import CSV_LOADED_CELLS_SQL, Loader, price_file_lines

PRICES = ("Open", "High", "Low", "Close", "Volume")


def build_monthly_bars(typed: DataFrame) -> DataFrame:
    """(file_name, month, open, high, low, close, volume, days) from typed records.

    Only files with exactly one column each named Date, Open, High, Low, Close and
    Volume count, the last five being numbers; records need an ISO date. The order
    within a month is by date, then by record number."""

    def column(name: str):
        return F.filter("checks", lambda c: c["column_name"] == name)

    def number(name: str):
        cell = column(name)[0]
        return F.when(cell["column_type"] == "INTEGER", C.int_value(cell["value"]).cast("double")).otherwise(
            C.real_value(cell["value"])
        )

    usable = F.col("error_message").isNull() & (F.size(column("Date")) == 1)
    for name in PRICES:
        usable = usable & (F.size(column(name)) == 1) & F.exists(column(name), lambda c: c["column_type"] != "TEXT")
    text = F.when(usable, F.get(column("Date"), 0)["value"])
    date = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    days = typed.withColumn("date", date).where(F.col("date").isNotNull()).select(
        "file_name", "source_row_id", "date", *(number(name).alias(name) for name in PRICES)
    )
    order = F.struct("date", "source_row_id")
    return days.groupBy("file_name", F.trunc("date", "month").alias("month")).agg(
        F.min_by("Open", order).alias("open"),
        F.max("High").alias("high"),
        F.min("Low").alias("low"),
        F.max_by("Close", order).alias("close"),
        F.sum("Volume").alias("volume"),
        F.count_distinct("date").alias("days"),
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bars of every price file that has dated prices."""
    return build_monthly_bars(Loader(price_file_lines(spark, data_dir)).typed())


MONTHLY_PRICE_BARS_SQL = f"""
WITH cells AS ({CSV_LOADED_CELLS_SQL}),
usable AS (
  SELECT file_name FROM (SELECT DISTINCT file_name, position, column_name, column_type FROM cells)
  WHERE column_name IN ('Date', 'Open', 'High', 'Low', 'Close', 'Volume')
  GROUP BY file_name
  HAVING count(*) = 6 AND count(DISTINCT column_name) = 6
     AND count(*) FILTER (WHERE column_name <> 'Date' AND column_type = 'TEXT') = 0),
wide AS (
  SELECT file_name, source_row_id,
         max(CASE WHEN column_name = 'Date' AND regexp_full_match(text_value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN TRY_CAST(text_value AS DATE) END) AS date,
         {", ".join(f"max(CASE WHEN column_name = '{n}' THEN coalesce(real_value, int_value) END) AS {n}_" for n in PRICES)}
  FROM cells JOIN usable USING (file_name) GROUP BY ALL)
SELECT file_name, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(Open_, (date, source_row_id)) AS open,
       max(High_) AS high, min(Low_) AS low, arg_max(Close_, (date, source_row_id)) AS close,
       CAST(sum(Volume_) AS DOUBLE) AS volume, count(DISTINCT date) AS days
FROM wide WHERE date IS NOT NULL GROUP BY 1, 2"""
