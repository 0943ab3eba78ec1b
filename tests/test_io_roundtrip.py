"""Sources and sinks round-trip through real files in a fresh folder."""

import csv
import gzip
import io
import os

from pyspark.sql import functions as F
from rowforge.sources.dumps import DUMPS, read_dump, scan_tsv_gz


def test_gzipped_tsv_reads_back(spark, odd, tmp_path):
    spec = DUMPS["title_basics"]
    rows = (read_dump(spark, odd, "title_basics").dropna()
            .filter(~F.exists(F.array(*spec.columns), lambda c: (c == "") | c.contains("\t") | c.contains("\n")))
            .collect())
    path = os.path.join(str(tmp_path), "title.basics.tsv.gz")
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("\t".join(["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                           "endYear", "runtimeMinutes", "genres"]) + "\n")
        for r in rows:
            f.write("\t".join(r) + "\n")
    back = scan_tsv_gz(spark, path, "title_basics").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, rows))
    # Titles that start with a quote stay as they are.
    assert any(r.primaryTitle.startswith('"') for r in back) == any(r.primaryTitle.startswith('"') for r in rows)


def test_first_line_of_a_dump_file_is_no_row(spark, tmp_path):
    # Made-up ratings under headers of other names and with other line ends.
    files = {"a": "title\trating\tvotes\r\ntt1\t1.0\t5\r\n", "b": "tconst\taverageRating\tnumVotes\ntt2\t\t\"6\\\n tt3 \n", "c": "x\n"}
    for name, text in files.items():
        with gzip.open(f"{tmp_path}/{name}.tsv.gz", "wt", encoding="utf-8", newline="") as f:
            f.write(text)
    rows = {tuple(r) for r in scan_tsv_gz(spark, str(tmp_path), "title_ratings").collect()}
    assert rows == {("tt1", "1.0", "5"), ("tt2", "", '"6\\'), (" tt3 ", None, None)}


def test_files_of_one_name_stay_apart(spark, tmp_path):
    from rowforge.plans.price_files import load_paths

    for day, value in (("day 1", "5"), ("day 2", "6")):
        (tmp_path / "in" / day).mkdir(parents=True)
        (tmp_path / "in" / day / "gold.csv").write_text(f"Date,Open\n2020-01-01,{value}\n")
    (tmp_path / "in" / "day 1" / "tin.csv").write_text("Date,Open\n2020-01-01,7\n")
    summary = load_paths(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out")).collect()
    assert len(summary) == 3 and all(r.rows_loaded == 1 for r in summary)
    stored = {r.table_name: r.Open for r in spark.read.parquet(str(tmp_path / "out" / "tables")).collect()}
    assert stored.pop("TIN") == 7
    assert sorted((name[-10:], value) for name, value in stored.items()) == [("DAY_1_GOLD", 5), ("DAY_2_GOLD", 6)]
