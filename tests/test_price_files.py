from collections import Counter, defaultdict

import pytest
from _compare import assert_same_rows
from conftest import duck_for
from pyspark.sql import functions as F

from rowforge.plans import price_files as P

CASES = [
    ("csv_dialects", P.csv_dialects, P.CSV_DIALECTS_SQL),
    ("csv_header_names", P.csv_header_names, P.CSV_HEADER_NAMES_SQL),
    ("csv_records", P.csv_records, P.CSV_RECORDS_SQL),
    ("csv_sample_records", P.csv_sample_records, P.CSV_SAMPLE_RECORDS_SQL),
    ("csv_cell_types", P.csv_cell_types, P.CSV_CELL_TYPES_SQL),
    ("csv_type_histogram", P.csv_type_histogram, P.CSV_TYPE_HISTOGRAM_SQL),
    ("csv_column_types", P.csv_column_types, P.CSV_COLUMN_TYPES_SQL),
    ("csv_loaded_cells", P.csv_loaded_cells, P.CSV_LOADED_CELLS_SQL),
    ("load_price_files", P.load_price_files, P.LOAD_PRICE_FILES_SQL),
    ("price_file_date_disorder", P.price_file_date_disorder, P.PRICE_FILE_DATE_DISORDER_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())


def test_loaded_plus_rejected_equal_records(spark, odd):
    loader = P.Loader(P.price_file_lines(spark, odd))
    typed = loader.typed()
    loaded = P.loaded_cells(typed).select("file_name", "source_row_id").distinct()
    rejected = P.rejected_rows(typed)
    records = loader.records
    assert loaded.count() + rejected.count() == records.count()
    assert loaded.join(rejected, ["file_name", "source_row_id"]).count() == 0
    assert rejected.filter(F.length("error_message") == 0).count() == 0


def _legacy_vote(cell):
    """The legacy loader's test, run with Python's own int() and float()."""
    try:
        if int(cell):
            return "INTEGER"
    except ValueError:
        pass
    try:
        if float(cell):
            return "REAL"
    except ValueError:
        pass
    return "TEXT"


def test_compat_vote_matches_python_literals(spark, odd):
    sample = P.csv_sample_records(spark, odd).collect()
    names = {(r.file_name, r.position): r.column_name for r in P.csv_header_names(spark, odd).collect()}
    width = Counter()
    for (f, pos) in names:
        width[f] = max(width[f], pos)
    votes = defaultdict(Counter)
    first = {}
    for r in sample:
        for pos in range(1, width[r.file_name] + 1):
            if pos > len(r.cells):
                continue
            t = _legacy_vote(r.cells[pos - 1])
            votes[(r.file_name, pos)][t] += 1
            first.setdefault((r.file_name, pos, t), r.source_row_id)
            first[(r.file_name, pos, t)] = min(first[(r.file_name, pos, t)], r.source_row_id)
    want = {}
    for key in names:
        c = votes[key]
        want[key] = max(c, key=lambda t: (c[t], -first[(*key, t)])) if c else "TEXT"
    got = {(r.file_name, r.position): r.column_type for r in P.csv_column_types_compat(spark, odd).collect()}
    assert got == want


def test_cardinality_estimate_within_five_percent(spark, odd):
    exact = duck_for(odd).execute(
        "WITH " + P._SQL_LINES + "," + P._SQL_DIALECTS + P._SQL_NAMES + P._SQL_RECORDS +
        " SELECT r.file_name, n.position, count(DISTINCT r.cells[n.position]) FROM records r JOIN names n "
        "USING (file_name) WHERE r.cells[n.position] <> '' GROUP BY ALL"
    ).fetchall()
    want = {(f, p): n for f, p, n in exact}
    got = {(r.file_name, r.position): r.distinct_values for r in P.approx_csv_column_cardinality(spark, odd).collect()}
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


# Made-up price files for the test: odd dialects, headers and dirty cells.
ODD_FILES = {
    "semi.csv": ["Date;Open;a-b  c", "2020-01-01;1,5;7", "2020-01-02;2;8", "2020-01-03;3;x"],
    "quoted.csv": ['"Date","Adj.Close","Volume"', '"2020-01-01","1.5",5', '2020-01-02,"1,5",5.0',
                   "2020-01-03,2.5,5.5", "2020-01-04,3.5,", "2020-01-05,4.5,7,extra", "2020-01-06",
                   "2020-01-07,n'a,9", "2020-01-08,6.0,8.0", ""],
    "bare.csv": ["2020-01-01\t1\t0", "2020-01-02\t2\t0", "2020-01-03\t3\t0.0"],
}


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [(f, i + 1, line) for f, lines in ODD_FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_odd_files_end_to_end(spark, odd_lines):
    loader = P.Loader(odd_lines)
    d = {r.file_name: (r.delimiter, r.has_header, r.width) for r in loader.dialects.collect()}
    assert d == {"semi.csv": (";", True, 3), "quoted.csv": (",", True, 3), "bare.csv": ("\t", False, 3)}
    names = {(r.file_name, r.position): r.column_name for r in loader.names.collect()}
    assert names[("semi.csv", 3)] == "A_B_C" and names[("quoted.csv", 2)] == "Adj_Close"
    assert names[("bare.csv", 1)] == "Column_1"
    types = {(r.file_name, r.column_name): r.column_type for r in loader.types.collect()}
    assert types[("quoted.csv", "Volume")] == "INTEGER"
    assert types[("bare.csv", "Column_3")] == "INTEGER"
    records = {(r.file_name, r.source_row_id): r.cells for r in loader.records.collect()}
    assert records[("quoted.csv", 2)] == ["2020-01-02", "1,5", "5.0"]
    assert len([k for k in records if k[0] == "quoted.csv"]) == 8  # the empty last line is no record
    rejected = {(r.file_name, r.source_row_id): r for r in P.rejected_rows(loader.typed()).collect()}
    # "1,5" is not REAL, 5.5 is not INTEGER, a blank or missing number does not fit,
    # and the apostrophe survives intact in the quarantined cells.
    assert {k[1] for k in rejected if k[0] == "quoted.csv"} == {2, 3, 4, 6, 7}
    assert rejected[("quoted.csv", 7)].cells == ["2020-01-07", "n'a", "9"]
    assert rejected[("quoted.csv", 6)].cells == ["2020-01-06", None, None]
    loaded = {(r.file_name, r.source_row_id, r.position): r for r in P.loaded_cells(loader.typed()).collect()}
    assert loaded[("quoted.csv", 5, 3)].int_value == 7  # the extra cell is dropped
    assert loaded[("quoted.csv", 8, 3)].int_value == 8  # 8.0 is a whole number
    assert ("semi.csv", 3, 1) not in loaded  # "x" in an INTEGER column


def test_numbering_ignores_partitioning(spark, odd):
    before = Counter(map(lambda r: (r.file_name, r.source_row_id, tuple(r.cells)), P.csv_records(spark, odd).collect()))
    lines = P.price_file_lines(spark, odd).repartition(5)
    after = P.split_records(lines, P.detect_dialects(lines)).collect()
    assert Counter(map(lambda r: (r.file_name, r.source_row_id, tuple(r.cells)), after)) == before


def test_written_tables_per_file(spark, odd, tmp_path):
    import os

    out = str(tmp_path / "load")
    summary = {r.table_name: r for r in P.load_price_files(spark, odd, out_dir=out, load_date="2026-02-01").collect()}
    for name, s in summary.items():
        typed = spark.read.parquet(os.path.join(out, "tables", f"table_name={name}"))
        errors = spark.read.parquet(os.path.join(out, "tables", f"table_name={name}_ERROR"))
        assert typed.count() == s.rows_loaded and errors.count() == s.rows_rejected
        assert typed.columns[:2] == ["Source_Row_ID", "Date_Loaded"] and errors.columns[-1] == "Error_Message"
        assert [f"{c} {t}" for c, t in zip(typed.columns[2:], [f.dataType.simpleString() for f in typed.schema.fields[2:]])]
        ids = sorted(r[0] for r in typed.select("Source_Row_ID").union(errors.select("Source_Row_ID")).collect())
        assert ids == list(range(1, s.rows_loaded + s.rows_rejected + 1))
        assert typed.filter("Date_Loaded != '2026-02-01'").count() == 0
    # A rerun replaces the tables with the same content.
    again = {r.table_name: (r.rows_loaded, r.rows_rejected)
             for r in P.load_price_files(spark, odd, out_dir=out, load_date="2026-02-01").collect()}
    assert again == {k: (v.rows_loaded, v.rows_rejected) for k, v in summary.items()}
    for name, s in summary.items():
        assert spark.read.parquet(os.path.join(out, "tables", f"table_name={name}")).count() == s.rows_loaded


def test_sample_reads_only_the_beginning(spark):
    from rowforge.plans.price_files import first_lines, sample_of

    # Made-up lines; file b begins with many empty ones.
    long = spark.range(1, 50_001).selectExpr("'a' file_name", "id line_no", "concat('x,', id) line")
    sparse = spark.range(1, 5_001).selectExpr("'b' file_name", "id line_no", "if(id % 40 = 0, concat('y,', id), '') line")
    assert first_lines(long, 101).count() == 101
    dialects = spark.createDataFrame([("a", ",", False), ("b", ",", False)], "file_name string, delimiter string, has_header boolean")
    found = {(r.file_name, r.source_row_id): r.cells[1] for r in sample_of(long.union(sparse), dialects, 10, 100).collect()}
    assert found == {("a", i): str(i) for i in range(1, 100, 10)} | {("b", i): str(40 * i) for i in range(1, 100, 10)}
