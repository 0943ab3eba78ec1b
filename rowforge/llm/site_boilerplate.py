"""Boilerplate lines by their frequency within a site.

A line that stands on more than ``RATIO`` of a site's pages, and on ``LEAST_PAGES`` of
them at least, belongs to the site rather than to a page, and is dropped from all its
pages. The same line stays on other sites where it is rare.

Lines are counted as hashes, once a page, and summed before they are shuffled, so a
large site or a very common line is no burden for one task. A site has fewer than
(lines a page) / ``RATIO`` boilerplate lines, whatever its size; these short lists are
stored, and Spark joins them by their size in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.session import work_dir

RATIO = 0.01
LEAST_PAGES = 5


def _key(line: Column) -> Column:
    """128 bits of a line without surrounding white space; null for a blank line."""
    line = F.trim(F.regexp_replace(line, r"[\t\r]", " "))
    return F.when(line != "", F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")))


def boilerplate_lines(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """(site, lines): the hashes of each site's boilerplate lines. Null is a site too."""
    pages = docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    keys = F.array_compact(F.array_distinct(F.transform(F.split("text", "\n"), _key)))
    counts = pages.select("site", F.explode(keys).alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= least_pages)
    return (
        counts.join(totals.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    ratio: float = RATIO,
    least_pages: int = LEAST_PAGES,
    dropped_col: str | None = None,
) -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of ``text_col``; all
    rows and other columns stay. ``dropped_col`` adds the number of lines taken out, in place of a column of that name.

    A page without any other line stays as it is: it is a copy of other pages, which is
    for deduplication to judge, not a page in a frame.
    Null texts stay null, and blank lines stay."""
    folder = f"{work_dir(docs.sparkSession, 'boilerplate')}"
    boilerplate_lines(docs, site_col, text_col, ratio, least_pages).write.parquet(folder)
    lists = docs.sparkSession.read.parquet(folder).select(F.struct("site", "lines").alias("_boilerplate"))
    joined = docs.join(lists, docs[site_col].eqNullSafe(F.col("_boilerplate.site")), "left")
    lines = F.split(docs[text_col], "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_boilerplate.lines", _key(line)), F.lit(False)))
    result = joined.withColumn("_boilerplate", F.struct(kept.alias("kept"), F.size(lines).alias("n")))
    has_own = F.exists("_boilerplate.kept", lambda line: _key(line).isNotNull())
    changed = has_own & (F.size("_boilerplate.kept") < F.col("_boilerplate.n"))
    text = F.when(changed, F.array_join("_boilerplate.kept", "\n")).otherwise(docs[text_col])
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != dropped_col]
    if dropped_col:
        dropped = F.when(changed, F.col("_boilerplate.n") - F.size("_boilerplate.kept")).otherwise(0)
        columns.append(dropped.cast("long").alias(dropped_col))
    return result.select(*columns)
