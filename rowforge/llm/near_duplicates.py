"""Near-duplicate documents by fast similarity sketching.

1. Every text becomes its set of word shingles and a sketch of ``COORDINATES``
   values. Rounds of hashed bin placement fill the sketch: in each of the first
   rounds every shingle lands in one bin, in the last rounds every shingle is
   offered to one named bin, so each coordinate is sure to fill. Two sketches
   agree on a coordinate with a probability of the sets' Jaccard similarity.
2. Documents with equal sets are one class; only its smallest id goes on.
3. Sketches are cut into bands; classes that share a band are candidates. At
   first each is compared with one hub per band only, which is linear however
   large the band is, and joins most of a group of copies at once.
4. What is still apart within a band is compared member by member, in blocks of
   ``BLOCK`` so that no task holds a whole large band, and only links are emitted.
5. Every link is confirmed on the full word sets, then links become components.

With bands of 4 coordinates, 25 of them, a pair at exactly 0.8 is missed with a
probability of 2 in a million, a closer pair less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.llm.words import grouped, mixed, spaced_words, word_hashes
from rowforge.operators.graph import edge_components
from rowforge.session import checkpoint_dir

COORDINATES = 100
BAND = 4  # coordinates of a band
BLOCK = 1000  # members of one band compared within a task
SIMILARITY = 80  # per cent


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of each text, and their
    numbers. A text of fewer words, but not none, is one run."""
    ends = np.cumsum(counts)
    numbers = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), numbers)
    place = np.arange(numbers.sum()) - np.repeat(np.cumsum(numbers) - numbers, numbers) + (ends - counts)[owner]
    out = np.full(len(place), size, np.uint64)
    for i in range(size):
        inside = place + i < ends[owner]
        out = np.where(inside, mixed(out ^ words[np.minimum(place + i, len(words) - 1)], i), out)
    return out, numbers


def sketches(shingles: np.ndarray, numbers: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` values for each text; zeros for a text without shingles."""
    empty = np.uint64(2**64 - 1)
    out = np.full((len(numbers), coordinates), empty)
    owner = np.repeat(np.arange(len(numbers)), numbers)
    out[numbers == 0] = 0
    flat = out.reshape(-1)
    for turn in range(2 * coordinates):
        if turn:
            open_texts = (out == empty).any(axis=1)
            if not open_texts.any():
                break
            left = open_texts[owner]
            shingles, owner = shingles[left], owner[left]
        hashed = mixed(shingles, turn + 100)
        value = (hashed & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32)
        if turn < coordinates:
            place = ((hashed >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - coordinates
        np.minimum.at(flat, owner * coordinates + place, value)
    return out


def _described(size: int):
    """A column function: text -> number of shingles, key of the set, band keys."""

    @F.pandas_udf("n long, set_key binary, bands array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in grouped(texts.tolist()):
            shingles, numbers = shingle_hashes(*word_hashes(group), size)
            sketch = sketches(shingles, numbers).reshape(len(group), -1, BAND)
            keys = np.full(sketch.shape[:2], 0, np.uint64) + np.arange(sketch.shape[1], dtype=np.uint64)
            for i in range(BAND):
                keys = mixed(keys ^ sketch[:, :, i], i)
            ends = np.cumsum(numbers)
            for i, (end, number) in enumerate(zip(ends, numbers)):
                if not number:
                    rows.append((0, None, []))
                    continue
                own = np.sort(shingles[end - number : end])
                own = own[np.append(True, own[1:] != own[:-1])]
                key = np.array([mixed(own, 1).sum(), mixed(own, 2).sum()])
                rows.append((len(own), key.tobytes(), keys[i].view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "set_key", "bands"])

    return describe


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full shingle sets are similar enough."""

    def words_of(text: bytes) -> set:
        words = spaced_words(text)
        runs = max(len(words) - size + 1, 1)
        return set(zip(*(words[i : i + runs] for i in range(size)))) if len(words) >= size else {tuple(words)}

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, hub_set = None, set()
        for frame in frames:
            keep = []
            for a, text_a, text_b in zip(frame["a"], frame["text_a"], frame["text_b"]):
                if a != hub:
                    hub, hub_set = a, words_of(text_a)
                other = words_of(text_b)
                shared = len(hub_set & other)
                keep.append(100 * shared >= similarity * (len(hub_set) + len(other) - shared))
            yield frame.loc[keep, ["a", "b"]]

    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "text_a", "b", "text_b").mapInPandas(compare, "a long, b long")


def _links_within(similarity: int):
    """Links between different components among the members of one block pair.

    Sets come as arrays of 32-bit shingle hashes; a member is compared with all
    others in one numpy pass, and components joined on the way are not compared
    again, so a block yields fewer links than it has members."""

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id").drop_duplicates("id")
        ids, label = frame["id"].to_numpy(), frame["component"].to_numpy().copy()
        sizes = frame["shingles"].map(len).to_numpy()
        _, codes = np.unique(np.concatenate(frame["shingles"].tolist()), return_inverse=True)
        begins = np.cumsum(sizes) - sizes
        marked = np.zeros(codes.max() + 1, np.int32)
        largest = pd.Series(label).mode()[0]
        found = []
        for i in np.flatnonzero(label != largest):
            own = codes[begins[i] : begins[i] + sizes[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[codes], begins)
            marked[own] = 0
            near = (100 * shared >= similarity * (sizes[i] + sizes - shared)) & (label != label[i])
            for other in np.flatnonzero(near):
                if label[other] != label[i]:
                    found.append((ids[i], ids[other]))
                    label[label == label[other]] = label[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, similarity: int = SIMILARITY
) -> DataFrame:
    """Per document: ``id_col``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest id it is linked with, directly or through others, itself
    included) and ``kept`` (it is that smallest id).

    Two documents are linked when their sets of ``shingle``-word runs have a
    Jaccard similarity of at least ``similarity`` per cent. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows that repeat an id
    are one document if their texts are alike; each row is returned. Rows with a
    null id are returned with null ``component_id`` and kept."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    described = texts.select("id", _described(shingle)("text").alias("d")).select("id", "d.*").checkpoint()

    classes = described.where("n > 0 and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands")
    )
    banded = classes.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = banded.join(hubs, "band").select("band", "id", "hub", "members").checkpoint()
    pairs = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    near = _confirmed(pairs, texts.where("id is not null"), shingle, similarity).checkpoint()

    labels = edge_components(near, "a", "b")
    labelled = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    apart = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = labelled.join(apart.where("low <> high").select("band"), "band").where("members > 2").select(
        "band", "id", "component", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")
    ).checkpoint()
    if not rest.isEmpty():
        near = near.union(_remaining_links(rest, texts, shingle, similarity)).checkpoint()
        labels = edge_components(near, "a", "b")

    smallest = classes.select("set_key", F.col("id").alias("class_id")).join(
        labels.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.coalesce("component", "class_id"))
    return (
        described.join(smallest, "set_key", "left")
        .withColumn("component", component)
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.col("component").alias("component_id"),
            F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
        )
    )


def _remaining_links(rest: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Confirmed links between members of a band that the hubs left apart."""

    @F.pandas_udf("array<int>")
    def short_sets(column: pd.Series) -> pd.Series:
        out = []
        for group in grouped(column.tolist()):
            shingles, numbers = shingle_hashes(*word_hashes(group), size)
            for end, number in zip(np.cumsum(numbers), numbers):
                own = np.sort((shingles[end - number : end] >> np.uint64(32)).astype(np.uint32))
                out.append(own[np.append(True, own[1:] != own[:-1])].view(np.int32))
        return pd.Series(out)

    sets = texts.join(rest.select("id").distinct(), "id").select("id", short_sets("text").alias("shingles"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = (
        rest.withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", "id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(sets, "id")
    )
    found = dealt.groupBy("band", "low", "high").applyInPandas(_links_within(similarity), "a long, b long")
    pairs = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return _confirmed(pairs, texts, size, similarity)
