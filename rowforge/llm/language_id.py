"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds those of its
letters: each is rotated by its place and they are multiplied. A text bundles (adds up)
the vectors of its n-grams, a language those of all its examples, and a text belongs to
the language with the closest vector by cosine. Whatever the amount of text, a profile
keeps the same ``DIMENSIONS`` numbers, and partial profiles simply add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
LETTERS = 4096  # vectors; 0 is for what is no letter, and letters 4,095 code points apart share one
UNKNOWN = "und"
GROUP_CHARS = 200_000  # texts encoded together; bounds the numpy work arrays


@cache
def _letter_table() -> np.ndarray:
    """Code point -> letter number, 0 for anything that is no letter."""
    table = np.arange(0x110000, dtype=np.uint64) % (LETTERS - 1) + 1
    table[[not chr(i).isalpha() for i in range(0x110000)]] = 0
    return table


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


def _ngram_vectors(keys: np.ndarray) -> np.ndarray:
    """One +1/-1 row for each three-letter key."""
    vectors = _letter_vectors()
    first, second, third = (vectors[(keys >> np.uint64(12 * i)) & np.uint64(LETTERS - 1)] for i in (2, 1, 0))
    return np.roll(first, 2, axis=1) * np.roll(second, 1, axis=1) * third


def _encoded(texts: list[str | None]) -> np.ndarray:
    """A row for each text: the sum of its n-grams' vectors; zeros without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float64)
    joined = "".join(f"  {t.lower()}  " if t else "    " for t in texts)
    letters = _letter_table()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum([len(t.lower()) + 4 if t else 4 for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(ends, prepend=0))
    keep = np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))  # runs of separators count once
    letters, owner = letters[keep], owner[keep]
    keys = (letters[:-2] << np.uint64(24)) | (letters[1:-1] << np.uint64(12)) | letters[2:]
    whole = (owner[:-2] == owner[2:]) & (letters[1:-1] != 0)
    found = np.sort((owner[:-2][whole] << np.uint64(36)) | keys[whole])
    if not len(found):
        return out
    begins = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    counts = np.diff(begins, append=len(found)).astype(np.float32)
    found = found[begins]
    owners, keys = (found >> np.uint64(36)).astype(np.int64), found & np.uint64(2**36 - 1)
    distinct, place = np.unique(keys, return_inverse=True)
    vectors = _ngram_vectors(distinct).astype(np.float32)
    for number in np.unique(owners):
        begin, end = np.searchsorted(owners, [number, number + 1])
        out[number] = counts[begin:end] @ vectors[place[begin:end]]
    return out


def encoded(texts: list[str | None]) -> Iterator[np.ndarray]:
    """``_encoded`` over groups of texts, so that work arrays stay small."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > GROUP_CHARS:
            yield _encoded(texts[begin:i])
            begin, size = i, 0
        size += len(text or "") + 4
    if len(texts) > begin:
        yield _encoded(texts[begin:])


def language_profiles(examples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The profile of every non-null language in ``examples``.

    Each task adds up its own texts, so what is shuffled and collected is one vector per
    language (and task), whatever the number of examples."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            langs, at = frame["lang"].tolist(), 0
            for rows in encoded(frame["text"].tolist()):
                for lang, row in zip(langs[at : at + len(rows)], rows):
                    sums[lang] = sums.get(lang, 0) + row
                at += len(rows)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": [v.astype(np.int64) for v in sums.values()]})

    rows = (
        examples.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .dropna()
        .mapInPandas(partial, "lang string, profile array<long>")
        .select("lang", F.posexplode("profile").alias("i", "v"))
        .groupBy("lang", "i")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    profiles: dict[str, np.ndarray] = {}
    for row in rows:
        profiles.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["i"]] = row["v"]
    return {lang: profiles[lang] for lang in sorted(profiles) if profiles[lang].any()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``lang_pred`` and ``score`` (the cosine, 0 to 1).

    A null text, one without letters, and any text when there are no profiles is
    ``und`` with score 0. Ties go to the first language by name."""
    names = list(profiles)
    matrix = np.array([v / np.linalg.norm(v) for v in profiles.values()]).T if names else None

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for rows in encoded(texts.tolist()) if names else [np.zeros((len(texts), DIMENSIONS))]:
            norms = np.linalg.norm(rows, axis=1)
            cosines = rows @ matrix / np.maximum(norms, 1e-9)[:, None] if names else np.zeros((len(rows), 1))
            best = cosines.argmax(axis=1)
            langs += [names[b] if n else UNKNOWN for b, n in zip(best, norms)]
            scores += np.clip(cosines.max(axis=1), 0, 1).tolist()
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    return docs.select(F.col(id_col), predict(F.col(text_col)).alias("p")).select(id_col, "p.*")
