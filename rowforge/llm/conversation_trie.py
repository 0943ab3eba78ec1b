"""The prefix trie of conversations: which openings they share, and what sharing saves.

Each distinct sequence of first turns is a node. Totals of subtrees are found by
time-forward processing: nodes are visited deepest level first, and each sends its totals
to its parent through a priority queue, which hands them over when the parent's turn comes.

1. A conversation becomes its path, one hash for each turn. Sorted by path, conversations
   with a common opening are neighbours. Ranges of them are the shards, so that neither a
   frequent opening nor a group of copies has to fit into one task.
2. Each shard lists its nodes. Those on its first or last path may go on in other shards;
   they are the shard's roots. All others are complete.
3. Each shard's nodes are sorted by reverse level and pass totals up to its roots.
4. The roots of all shards do the same among themselves. Their number depends on that of
   shards and on the length of conversations, not on the number of conversations.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from heapq import heappop, heappush, heapreplace
from itertools import count, groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.session import stored

MARK = 16  # bytes that stand for a turn
MESSAGES = 200_000  # kept in memory by a queue
ROWS = 10_000  # handed to Spark at once


class SpillingQueue:
    """A priority queue of (key, message). What exceeds ``limit`` waits, sorted, in unnamed
    files of the running task, which vanish with it."""

    def __init__(self, limit: int = MESSAGES):
        self.limit, self.heap, self.runs, self.numbers = limit, [], [], count()

    def push(self, key: tuple, message: tuple) -> None:
        heappush(self.heap, (key, message))
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            self.heap.sort()
            for i in range(0, len(self.heap), 1000):
                pickle.dump(self.heap[i : i + 1000], file)
            file.seek(0)
            run = self._read(file)
            heappush(self.runs, (next(run), next(self.numbers), run))
            self.heap = []

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def take(self, key: tuple) -> Iterator[tuple]:
        """The messages for ``key``, which must be the smallest that is left, if it is there."""
        while self.heap or self.runs:
            spilled = bool(self.runs) and (not self.heap or self.runs[0][0] < self.heap[0])
            found, message = self.runs[0][0] if spilled else self.heap[0]
            if found != key:
                return
            if spilled:
                _, number, run = self.runs[0]
                after = next(run, None)
                heappop(self.runs) if after is None else heapreplace(self.runs, (after, number, run))
            else:
                heappop(self.heap)
            yield message


@dataclass
class Node:
    """A node, or a shard's part of one. ``name`` and ``parent`` identify nodes among those
    visited together; ``root`` and ``root_parent`` identify shard roots everywhere."""

    shard: int
    depth: int
    name: int | bytes
    parent: int | bytes
    root: bytes | None
    root_parent: bytes | None
    size: int  # of the last turn
    n_convs: int = 0
    conv_id: int = 2**63 - 1  # smallest member
    ends: str = ""  # ids of the conversations that end here; their digest once complete
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0


NODE = (
    "shard int, depth long, name long, parent long, root binary, root_parent binary, size long, n_convs long, "
    "conv_id long, ends string, n_children long, n_leaves long, saved long"
)
FIELDS = list(Node.__dataclass_fields__)
RESULT = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) >= ROWS:
            yield pd.DataFrame(batch, columns=columns)
            batch = []
    if batch:
        yield pd.DataFrame(batch, columns=columns)


def _records(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from frame.itertuples(index=False, name=None)


def _prefix_names(path: bytes) -> list[bytes]:
    """A name for each node on a path, which is the same in every shard."""
    digest, names = hashlib.sha256(), []
    for i in range(0, len(path) + 1, MARK):
        names.append(digest.digest()[:MARK])
        digest.update(path[i : i + MARK])
    return names


@dataclass
class _Open:
    """A node whose members are still being read."""

    name: int
    size: int
    root: bytes | None
    n_convs: int = 0
    conv_id: int = 2**63 - 1
    ends: list[str] = field(default_factory=list)


def shard_nodes(shard: int, conversations: Iterable[tuple[int, bytes, Iterable[int]]]) -> Iterator[Node]:
    """The nodes of (id, path, sizes of turns), sorted by path and id."""
    line: list[_Open] = []  # the nodes on the path read last, from the root down
    path, names = b"", count()

    def closed(roots: list[bytes] | None = None) -> Node:
        depth = len(line) - 1
        node = line.pop()
        if line:
            line[-1].n_convs += node.n_convs
            line[-1].conv_id = min(line[-1].conv_id, node.conv_id)
        root = roots[depth] if roots else node.root
        ends = ",".join(node.ends)
        return Node(
            shard, depth, node.name, line[-1].name if line else -1, root, None if root is None or not line else above(roots),
            node.size, node.n_convs, node.conv_id, ends if root else _digest(ends),
        )

    def above(roots: list[bytes] | None) -> bytes:
        return roots[len(line) - 1] if roots else line[-1].root

    for conv_id, own, sizes in conversations:
        first = _prefix_names(own) if not line else None
        shared = 0
        while shared < len(own) and shared < len(path) and own[shared : shared + MARK] == path[shared : shared + MARK]:
            shared += MARK
        while len(line) > shared // MARK + 1:
            yield closed()
        for depth in range(len(line), len(own) // MARK + 1):
            line.append(_Open(next(names), int(sizes[depth - 1]) if depth else 0, first[depth] if first else None))
        line[-1].n_convs += 1
        line[-1].conv_id = min(line[-1].conv_id, conv_id)
        line[-1].ends.append(str(conv_id))
        path = own
    last = _prefix_names(path)
    while line:
        yield closed(last)


def pass_totals_up(nodes: Iterable[Node], is_root: Callable[[Node], bool], limit: int = MESSAGES) -> Iterator[Node | tuple]:
    """Visit nodes sorted by falling depth, then name. Yields each node's result once its
    parent is reached, and nodes that are roots as such, with the totals from below."""
    queue = SpillingQueue(limit)
    for node in nodes:
        for below in queue.take((-node.depth, node.name)):
            conv_id, depth, n_convs, n_children, n_leaves, saved, ends = below
            node.n_children += 1
            node.n_leaves += n_leaves
            node.saved += saved
            yield conv_id, depth, node.conv_id, n_convs, n_children, n_leaves, saved, ends
        if is_root(node):
            yield node
            continue
        leaves = node.n_leaves if node.n_children else 1
        saved = node.saved + (node.n_convs - 1) * node.size
        row = (node.conv_id, node.depth, node.n_convs, node.n_children, leaves, saved, node.ends)
        if node.depth:
            queue.push((1 - node.depth, node.parent), row)
        else:
            yield *row[:2], None, *row[2:]


def _whole_roots(parts: Iterable[Node]) -> Iterator[Node]:
    """Shard roots put together from their parts, which come in the order of shards."""
    for name, own in groupby(parts, key=lambda part: (part.depth, part.root)):
        digest, whole = hashlib.sha256(), None
        for part in own:
            if part.ends:
                digest.update(("," if whole and whole.ends else "").encode() + part.ends.encode())
            if whole is None:
                whole = replace(part, name=part.root, parent=part.root_parent, ends="some" if part.ends else "")
                continue
            whole.ends = whole.ends or ("some" if part.ends else "")
            whole.n_convs += part.n_convs
            whole.n_children += part.n_children
            whole.n_leaves += part.n_leaves
            whole.saved += part.saved
        whole.ends = digest.hexdigest()
        yield whole


def _list_nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    nodes = shard_nodes(TaskContext.get().partitionId(), _records(frames))
    return _frames((tuple(getattr(node, f) for f in FIELDS) for node in nodes), FIELDS)


def _within_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Results of complete nodes, and shard roots with the totals from below."""

    def rows() -> Iterator[tuple]:
        for _, own in groupby((Node(*r) for r in _records(frames)), key=lambda node: node.shard):
            for found in pass_totals_up(own, lambda node: node.root is not None):
                if isinstance(found, Node):
                    yield None, tuple(getattr(found, f) for f in FIELDS)
                else:
                    yield found, None

    return _frames(rows(), ["result", "part"])


def _across_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    roots = _whole_roots(Node(*r) for r in _records(frames))
    return _frames(pass_totals_up(roots, lambda node: False), [c.split()[0] for c in RESULT.split(", ")])


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", size: Column | None = None,
) -> DataFrame:
    """One row for each node: ``conv_id`` (its smallest member), ``depth`` (turns; 0 for the
    root, which all conversations share), ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (what a cache of openings spares in its subtree: the size of each node's
    last turn for every member but one) and ``ends_sha256`` (of the comma-joined ids, in
    ascending order, of conversations that end there). The node's last turn is turn ``depth``
    of ``conv_id``.

    ``size`` measures a turn, by default in characters. ``conversations`` may name further
    ids, those without turns. Null roles and texts count as empty and a null turn number
    comes first; turns of equal number keep an order that depends on what they say, so
    repeated rows are turns of their own. Null ids are left out. Without conversations there
    is no row."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    mark = F.substring(F.sha2(said.cast("binary"), 256), 1, 2 * MARK)
    length = F.coalesce((F.length(text) if size is None else size).cast("long"), F.lit(0))
    marked = turns.select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(turn_col).alias("turn"), mark.alias("mark"), length.alias("size")).alias("said")
    )
    if conversations is not None:
        marked = marked.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")), allowMissingColumns=True)
    listed = marked.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = stored(listed.select("id", F.unhex(F.array_join("said.mark", "")).alias("path"), F.col("said.size").alias("sizes")), "paths")

    sharded = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    nodes = stored(sharded.mapInPandas(_list_nodes, NODE), "trie-nodes")
    # Children of a shard root are told its smallest member in all shards.
    roots = nodes.where("root is not null")
    smallest = roots.groupBy("root").agg(F.min("conv_id").alias("smallest"))
    roots = roots.join(smallest, "root").withColumn("conv_id", F.col("smallest")).select(nodes.columns)
    by_level = nodes.where("root is null").union(roots).repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "name")
    found = stored(by_level.mapInPandas(_within_shards, f"result struct<{RESULT}>, part struct<{NODE}>"), "trie-totals")

    parts = found.where("part is not null").select("part.*").repartition(1).sortWithinPartitions(F.desc("depth"), "root", "shard")
    return found.where("result is not null").select("result.*").union(parts.mapInPandas(_across_shards, RESULT))
