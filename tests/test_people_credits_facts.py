import pytest
from _compare import assert_same_rows
from conftest import duck_for

from rowforge.plans import credits, facts, people

CASES = [
    ("profession_dim", people.profession_dim, people.PROFESSION_DIM_SQL),
    ("profession_dim_compat", people.profession_dim_compat, people.PROFESSION_DIM_COMPAT_SQL),
    ("person_profession", people.person_profession, people.PERSON_PROFESSION_SQL),
    ("person_table", people.person_table, people.PERSON_TABLE_SQL),
    ("person_known_for", people.person_known_for, people.PERSON_KNOWN_FOR_SQL),
    ("principal_category_dim", credits.principal_category_dim, credits.PRINCIPAL_CATEGORY_DIM_SQL),
    ("principal_job_dim", credits.principal_job_dim, credits.PRINCIPAL_JOB_DIM_SQL),
    ("principal_character", credits.principal_character, credits.PRINCIPAL_CHARACTER_SQL),
    ("principal_character_compat", credits.principal_character_compat, credits.PRINCIPAL_CHARACTER_COMPAT_SQL),
    ("credit_table", credits.credit_table, credits.CREDIT_TABLE_SQL),
    ("episode_table", facts.episode_table, facts.EPISODE_TABLE_SQL),
    ("rating_table", facts.rating_table, facts.RATING_TABLE_SQL),
    ("crew_table", facts.crew_table, facts.CREW_TABLE_SQL),
    ("crew_table_compat", facts.crew_table_compat, facts.CREW_TABLE_COMPAT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())


def test_known_for_cap(spark):
    from rowforge.plans.people import build_person_known_for

    names = spark.createDataFrame([("nm1", "tt1,tt2,tt3,tt4,tt5")], "nconst string, knownForTitles string")
    assert [build_person_known_for(names, cap).count() for cap in (2, 4, 9)] == [2, 4, 5]
