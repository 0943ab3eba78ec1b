import pytest
from _compare import assert_same_rows
from conftest import duck_for

from rowforge.plans import  overview


def test_overview_matches_reference_sql(spark, odd):
    assert_same_rows(overview.title_overview(spark, odd), duck_for(odd).execute(overview.TITLE_OVERVIEW_SQL).fetchall())
