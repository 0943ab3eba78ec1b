import pytest
from _compare import assert_same_rows
from conftest import duck_for

from rowforge.plans import titles

CASES = [
    ("genre_dim", titles.genre_dim, titles.GENRE_DIM_SQL),
    ("title_genre_bridge", titles.title_genre_bridge, titles.TITLE_GENRE_BRIDGE_SQL),
    ("genre_title_counts", titles.genre_title_counts, titles.GENRE_TITLE_COUNTS_SQL),
    ("title_type_dim", titles.title_type_dim, titles.TITLE_TYPE_DIM_SQL),
    ("title_table", titles.title_table, titles.TITLE_TABLE_SQL),
    ("title_table_compat", titles.title_table_compat, titles.TITLE_TABLE_COMPAT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())
