"""Hand-written odd inputs with their expected values, and the newer reports against
their reference SQL."""

import gzip

import pytest
from _compare import assert_same_rows
from conftest import duck_for

from rowforge.functions.cells import split_csv
from rowforge.plans import price_bars, price_files, rating_trends
from rowforge.plans.credits import character_names
from rowforge.sources.dumps import scan_tsv_gz


@pytest.mark.parametrize("line, cells", [
    (",a,b", ["", "a", "b"]),
    ('"a"b,c', ['"a"b', "c"]),
    ('"a,""b""",', ['a,"b"', ""]),
    ('x,"' + "y," * 100_000 + '",z', ["x", "y," * 100_000, "z"]),
    ('"open,b', ['"open', "b"]),
])
def test_cells_of_a_line(spark, line, cells):
    rows = spark.createDataFrame([(line, ","), (line.replace(",", "\t"), "\t")], "line string, delim string")
    found = [r[0] for r in rows.select(split_csv("line", "delim")).collect()]
    assert found == [cells, [c.replace(",", "\t") for c in cells]]


def test_characters_are_json_strings_only(spark):
    values = ['["Ann, a Pilot","Bo"]', '[1,"a"]', "['a']", '[{"k":1}]', '["a"] junk', "[]", '["a\\"b"]']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    found = [r[0] or [] for r in rows.orderBy("i").select(character_names("c")).collect()]
    assert found == [["Ann, a Pilot", "Bo"], [], [], [], [], [], ['a"b']]


def test_gzipped_dump_keeps_every_character(spark, tmp_path):
    with gzip.open(tmp_path / "r.tsv.gz", "wt", encoding="utf-8") as file:
        file.write('tconst\taverageRating\tnumVotes\ntt01\t\t"1\\n \n\t\\N\t\n')
    found = scan_tsv_gz(spark, str(tmp_path), "title_ratings").collect()
    assert sorted(map(tuple, found)) == [("", "\\N", ""), ("tt01", "", '"1\\n ')]


def _lines(spark, files):
    return spark.createDataFrame([(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def test_loading_again_clears_the_error_table(spark, tmp_path):
    head = ["Date,Open,Open,Date Loaded", "2024-01-01,1,2,3", "2024-01-02,1,2,3", "2024-01-03,1,2,3"]
    out = str(tmp_path / "out")
    price_files.load_files(_lines(spark, {"a.csv": head + ["2024-01-04,x,2,3"]}), out, "2024-02-01")
    errors = f"{out}/tables/table_name=A_ERROR"
    assert spark.read.parquet(errors).count() == 1
    price_files.load_files(_lines(spark, {"a.csv": head}), out, "2024-02-02")
    assert spark.read.parquet(errors).count() == 0
    table = spark.read.parquet(f"{out}/tables/table_name=A")
    assert table.columns == ["Source_Row_ID", "Date_Loaded", "Date", "Open", "Open_2", "Date_Loaded_2"] and table.count() == 3


def test_files_of_one_table_name_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="A_B"):
        price_files.load_files(_lines(spark, {"a-b.csv": ["x"], "a b.csv": ["x"]}), str(tmp_path / "out"), "2024-02-01")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("query, sql", [
    (rating_trends.ratings_vote_drops, rating_trends.RATINGS_VOTE_DROPS_SQL),
    (rating_trends.weekly_trending_titles, rating_trends.WEEKLY_TRENDING_TITLES_SQL),
    (price_bars.monthly_price_bars, price_bars.MONTHLY_PRICE_BARS_SQL),
])
def test_reports_match_reference_sql(spark, sf001, odd, query, sql):
    for folder in (sf001, odd):
        assert_same_rows(query(spark, folder), duck_for(folder).execute(sql).fetchall())
