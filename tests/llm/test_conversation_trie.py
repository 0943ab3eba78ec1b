"""The conversation trie against one built in plain Python, over few and many shards."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from rowforge.llm.conversation_trie import SpillingQueue, conversation_trie


def _brute(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        path = tuple(conversations[c])
        ends[path].append(str(c))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], hashlib.sha256(",".join(ends[n]).encode()).hexdigest())
        for n, m in members.items()
    )


def _found(spark, conversations, **options):
    # Made-up turns.
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, ids, **options).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in found)


def test_trie_matches_plain_python(spark):
    rng = random.Random(6)
    said = [(role, text) for role in ("user", "assistant", "") for text in ("", "yes", "nein é", "a:b")]
    conversations = {c: rng.choices(said, weights=[9] + [1] * 11, k=rng.randint(0, 6)) for c in range(400)}
    conversations |= {c: said[:5] for c in range(1000, 1300)}  # copies, which span shards
    conversations |= {5000: said * 100, 5001: said * 100 + said[:1], 5002: []}
    assert _found(spark, conversations) == _brute(conversations)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _found(spark, conversations) == _brute(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


def test_odd_turns(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, None, None, None), (1, 2, "user", "b"), (2, 0, "", ""), (2, 2, "user", "b"), (None, 1, "user", "x"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    found = {(r.conv_id, r.depth): r for r in conversation_trie(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (3, 1), (3, 2)}
    assert found[1, 2].n_convs == 2 and found[1, 0].saved_tokens == 1 and found[1, 0].n_convs == 3
    assert conversation_trie(spark.createDataFrame([], schema)).collect() == []


def test_queue_spills():
    rng = random.Random(7)
    items = [((rng.randint(0, 50), rng.randint(0, 50)), (i,)) for i in range(5000)]
    queue = SpillingQueue(limit=300)
    for key, message in items:
        queue.push(key, message)
    found = [(key, message) for key in sorted({key for key, _ in items}) for message in queue.take(key)]
    assert found == sorted(items) and len(queue.runs) == 0
