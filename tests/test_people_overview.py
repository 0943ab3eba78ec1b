"""People and their credits, title matches by name, and ids that last over builds."""

import numpy as np
import pytest
from _compare import assert_same_rows
from conftest import duck_for

from rowforge.operators.influence import shared_group_influence
from rowforge.plans import people_overview
from rowforge.plans.titles import title_table


@pytest.mark.parametrize("query, sql", [
    (people_overview.unified_credits, people_overview.UNIFIED_CREDITS_SQL),
    (people_overview.person_overview, people_overview.PERSON_OVERVIEW_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_people_match_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())


@pytest.mark.parametrize("damping", [0.5, 0.85])
def test_influence_is_the_walkers_share(spark, damping):
    draw = np.random.default_rng(3)
    links = {(int(p), int(t)) for p, t in zip(draw.integers(0, 60, 300), draw.zipf(1.4, 300) % 90)}
    links |= {(1000, t) for t in range(90)} | {(2000, 5000), (2000, 5001), (2000, 5002)}
    people = sorted({p for p, _ in links})
    titles = sorted({t for _, t in links})
    on = np.array([[(p, t) in links for t in titles] for p in people], float)
    step = (on / on.sum(1, keepdims=True)) @ (on / on.sum(0)).T
    want = np.linalg.solve(np.eye(len(people)) - damping * step.T, np.full(len(people), 1 - damping))
    rows = spark.createDataFrame([*links, *links, (None, 1), (3, None)], "person long, title long")
    got = {r.person: r.influence for r in shared_group_influence(rows, "person", "title", damping).collect()}
    assert sorted(got) == people and got[2000] == 1
    np.testing.assert_allclose([got[p] for p in people], want, rtol=0.001)
    assert shared_group_influence(rows.limit(0), "person", "title").count() == 0


def test_influence_takes_few_jobs(spark):
    draw = np.random.default_rng(5)
    rows = spark.createDataFrame([(int(p), int(t)) for p, t in zip(draw.zipf(1.5, 2000) % 700, draw.integers(0, 400, 2000))], "p long, t long")
    spark.sparkContext.setJobGroup("influence", "one call")
    assert shared_group_influence(rows, "p", "t").count() == rows.select("p").distinct().count()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("influence"))
    spark.sparkContext.setJobGroup("", "")
    assert jobs < 60
