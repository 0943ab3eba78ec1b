"""The joint price table and its falls, against reference SQL and on made-up records."""

import datetime as dt

import pytest
from _compare import assert_same_rows
from conftest import duck_for

from rowforge.plans import price_history as H


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(H.price_history_table, H.PRICE_HISTORY_TABLE_SQL), (H.bear_markets, H.BEAR_MARKETS_SQL)], ids=["history", "falls"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())


def test_cells_without_a_value_cost_nothing_else(spark):
    # Made-up records of a file without a header.
    cells = [["2026-01-05", "127,26", "1,234,567", "", "5e-1", "x", "5.0"], ["2026-02-30", "1"], ["2026-01-06", ".5", "0", "1", "2", "3", "5e3"],
             ["2026-01-07", "1", "1", "1", "1", "1", "5.5"], [""], ["2026-01-08"], ["2026-01-09", "1", "1", "1", "1", "1", "99999999999999999999"]]
    records = spark.createDataFrame([("f", i + 1, c) for i, c in enumerate(cells)], "file_name string, source_row_id long, cells array<string>")
    dialects = spark.createDataFrame([("f", False)], "file_name string, has_header boolean")
    names = spark.createDataFrame([("f", 1, "Column_1")], "file_name string, position int, column_name string")
    prices, errors = H.build_price_history(records, dialects, names)
    rows = {r.source_row_id: tuple(r)[2:] for r in prices.collect()}
    day = [dt.date(2026, 1, d) for d in range(5, 10)]
    assert rows == {1: (day[0], 127.26, None, None, 0.5, None, 5), 3: (day[1], 0.5, 0.0, 1.0, 2.0, 3.0, 5000), 4: (day[2], 1.0, 1.0, 1.0, 1.0, 1.0, None),
                    6: (day[3], None, None, None, None, None, None), 7: (day[4], 1.0, 1.0, 1.0, 1.0, 1.0, None)}
    assert {(r.source_row_id, r.reason) for r in errors.collect()} == {(2, "'2026-02-30' is no date"), (5, "'' is no date")}


def test_falls(spark):
    closes = [10, 12, 12, 9, 6, 6, 11, 12, 20, 18, 0, 5]  # made-up prices, one a day
    rows = [("f", i + 1, dt.date(2026, 1, i + 1), float(c)) for i, c in enumerate(closes)]
    found = H.build_bear_markets(spark.createDataFrame(rows, "file_name string, source_row_id long, trade_date date, close double")).collect()
    day = [None, *(r[2] for r in rows)]
    assert sorted(tuple(r)[1:5] for r in found if r.recovery_date) == [(3, day[3], day[5], day[8])]
    assert [tuple(r)[1:] for r in found if not r.recovery_date] == [(9, day[9], day[12], None, 0.75)]
