from collections import defaultdict, deque

from _compare import assert_same_rows
from conftest import duck_for

from rowforge.operators.graph import bfs_distances, shared_group_components
from rowforge.operators.overlap import pairs_sharing
from rowforge.plans import collaboration as G


def _adjacency(pairs):
    by_title = defaultdict(set)
    for person, title in pairs:
        by_title[title].add(person)
    adj = defaultdict(set)
    for people in by_title.values():
        for p in people:
            adj[p] |= people
    return adj


def test_pairs_match_reference_sql(spark, odd):
    assert_same_rows(G.frequent_collaborator_pairs(spark, odd),
                     duck_for(odd).execute(G.FREQUENT_COLLABORATOR_PAIRS_SQL).fetchall())


def test_distance_and_components_match_brute_force(spark, sf001):
    pt = G.person_titles(spark, sf001).checkpoint(eager=True)
    pairs = [(r.person_id, r.title_id) for r in pt.collect()]
    adj = _adjacency(pairs)
    dist = {7: 0} if 7 in adj else {}
    q = deque(dist)
    while q:
        p = q.popleft()
        for n in adj[p]:
            if n not in dist:
                dist[n] = dist[p] + 1
                q.append(n)
    got = {r.person_id: r.distance for r in bfs_distances(pt, "person_id", "title_id", 7).collect()}
    assert got == dist

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, ns in adj.items():
        for n in ns:
            a, b = find(p), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {p: find(p) for p in adj}
    got = {r.person_id: r.component_id for r in shared_group_components(pt, "person_id", "title_id").collect()}
    assert got == want


def test_made_up_graph(spark):
    # Two groups joined through a chain of titles, one loner, and a missing source.
    rows = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (5, 13), (6, 14), (6, 15), (7, 15)]
    pt = spark.createDataFrame(rows, "person_id long, title_id long")
    d = {r.person_id: r.distance for r in bfs_distances(pt, "person_id", "title_id", 1).collect()}
    assert d == {1: 0, 2: 1, 3: 2, 4: 3}
    assert bfs_distances(pt, "person_id", "title_id", 99).count() == 0
    c = {r.person_id: r.component_id for r in shared_group_components(pt, "person_id", "title_id").collect()}
    assert c == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6}
    pairs = {(r.a, r.b): r.shared for r in pairs_sharing(pt, "person_id", "title_id", 1).collect()}
    assert pairs == {(1, 2): 1, (2, 3): 1, (3, 4): 1, (6, 7): 1}


def test_pairs_that_meet_in_the_largest_groups_are_found(spark):
    # Everybody is in groups 1 to 3; 1 and 2 also share a small one.
    rows = [(p, g) for p in range(1, 9) for g in (1, 2, 3)] + [(1, 4), (2, 4), (9, 1), (9, 2)]
    links = spark.createDataFrame(rows * 2 + [(None, 1), (1, None)], "item long, group long")
    for least in (1, 2, 3, 4):
        groups = {i: {g for j, g in rows if i == j} for i in range(1, 10)}
        want = {(a, b): len(groups[a] & groups[b]) for a in groups for b in groups
                if a < b and len(groups[a] & groups[b]) >= least}
        assert {(r.a, r.b): r.shared for r in pairs_sharing(links, "item", "group", least).collect()} == want


def test_pairs_are_joined_with_their_groups_only(spark):
    links = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2), (1, 2)], "item long, group long")
    found = pairs_sharing(links, "item", "group", 1)
    # Joined are items with each other, then pairs with the groups of either.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 3
    assert {tuple(r) for r in found.collect()} == {(1, 2, 2), (1, 3, 1), (2, 3, 1)}
