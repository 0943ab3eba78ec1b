"""Encoding texts with a SentencePiece vocabulary of merge type, and decoding the ids.

A text begins as single characters. All adjacent pairs that form a piece wait in an
agenda, the best score first and the leftmost of equal ones; the pair taken from it
becomes one symbol, whose pairs with its neighbours join the agenda. Characters that are
no piece are written as their UTF-8 bytes. No piece goes on after a word's end, nor as a
rule from letters to other characters, so words and the signs around them are merged one
by one, and frequent ones only once in each worker.

Every Arrow batch is encoded a second time by the sentencepiece library, and each row
says whether the ids agree. The library also decodes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.llm.words import grouped

SPACE = "▁"
KNOWN_WORDS = 300_000  # a worker remembers the ids of up to twice as many words
PLACES = 1 << 32  # more than a text has characters
NO_PAIR = 1 << 62  # the rank of what is no piece
SHORT = 50
# Ways to cut a text into words, the finest first. Superscript digits count as signs.
WORDS = (
    f"{SPACE}*(?:[^\\W\\d_¹²³]+|(?:(?!{SPACE})[\\W\\d_¹²³])+)|{SPACE}+",  # letters apart from signs
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
    "(?s:.+)",
)


class KnownWords(dict):
    """The ids of words met lately; others are found and remembered."""

    def __init__(self, find: Callable[[str], tuple[int, ...]]):
        self.find, self.older = find, {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word) or self.find(word)
        if len(word) <= SHORT:
            if len(self) >= KNOWN_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        self.model = model
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in ids]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        # Scores as ranks, times the room that a pair's place and length take in an agenda's entry.
        scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {p: ranks[score] * PLACES for p, score in scores.items()}
        self.longest = max(map(len, self.ids), default=0) + 1
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(pieces) if self.library.is_byte(i)}
        # Where a way to cut depends on two neighbours only and cuts no piece, no merge crosses its cuts.
        self.words = next(w for w in map(re.compile, WORDS) if all(w.fullmatch(p) and len(w.findall(p)) == 1 for p in self.ids))
        self.known = KnownWords(self.word_ids)

    def __reduce__(self):
        return PieceCodec, (self.model,)

    def merged(self, word: str) -> list[str]:
        """The pieces of a word. Short ones keep their agenda in the order of places, which
        is quick to search; long ones keep it in a heap."""
        return self._merged_short(word) if len(word) <= SHORT else self._merged_long(word)

    def _merged_short(self, word: str) -> list[str]:
        rank_of, parts = self.ranks.get, list(word)
        agenda = [rank_of(pair, NO_PAIR) for pair in map(add, word, word[1:])]
        while agenda and (best := min(agenda)) != NO_PAIR:
            i = agenda.index(best)
            joined = parts[i] = parts[i] + parts[i + 1]
            del agenda[i], parts[i + 1]
            if i:
                agenda[i - 1] = rank_of(parts[i - 1] + joined, NO_PAIR)
            if i < len(agenda):
                agenda[i] = rank_of(joined + parts[i + 1], NO_PAIR)
        return parts

    def _merged_long(self, word: str) -> list[str]:
        rank_of, longest, parts = self.ranks.get, self.longest, list(word)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        parts.append("")
        agenda = []  # (rank, left place, joint length) of each pair, as one number
        for i in range(len(parts) - 2):
            rank = rank_of(word[i : i + 2])
            if rank is not None:
                agenda.append((rank + i) * longest + 2)
        heapify(agenda)
        while agenda:
            entry, length = divmod(heappop(agenda), longest)
            left = entry % PLACES
            first, right = parts[left], after[left]
            # If one of the two was merged with another neighbour since, their length has grown.
            if not first or len(first) + len(parts[right]) != length:
                continue
            parts[left] = first = first + parts[right]
            parts[right] = ""
            after[left] = right = after[right]
            previous = before[left]
            if parts[right]:
                before[right] = left
                rank = rank_of(first + parts[right])
                if rank is not None:
                    heappush(agenda, (rank + left) * longest + len(first) + len(parts[right]))
            if previous >= 0:
                rank = rank_of(parts[previous] + first)
                if rank is not None:
                    heappush(agenda, (rank + previous) * longest + len(parts[previous]) + len(first))
        return [p for p in parts if p]

    def word_ids(self, word: str) -> tuple[int, ...]:
        pieces = self.merged(word)
        try:
            return tuple(map(self.ids.__getitem__, pieces))
        except KeyError:  # it has unknown characters
            return tuple(self._with_unknown(pieces))

    def _with_unknown(self, pieces: list[str]) -> Iterator[int]:
        unknown = False
        for piece in pieces:
            if piece in self.ids:
                yield self.ids[piece]
            elif self.bytes:
                yield from (self.bytes[b] for b in piece.encode())
            elif not unknown:  # unknown characters in a row count as one
                yield self.library.unk_id()
            unknown = piece not in self.ids

    def encode(self, text: str) -> list[int]:
        words = self.words.findall(self.library.normalize(text))
        return list(chain.from_iterable(map(self.known.__getitem__, words)))


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``ids`` (those of the whole text, without begin or
    end), ``decoded`` (the text that they stand for) and ``agrees`` (the sentencepiece
    library gives the same ids).

    ``model_file`` is read once where the job starts and sent to the workers; its size is
    that of the vocabulary. A null text counts as empty, which has no ids; repeated rows
    and ids each give a row."""
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(PieceCodec(file.read()))

    @F.pandas_udf("ids array<int>, decoded string, agrees boolean")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        for batch in batches:
            rows = []
            for texts in grouped(batch.tolist()):
                found = [codec.encode(t) for t in texts]
                checked = codec.library.encode(texts, num_threads=1)
                decoded = map(codec.library.decode, found)
                rows += zip(found, decoded, map(list.__eq__, found, checked))
            yield pd.DataFrame(rows, columns=["ids", "decoded", "agrees"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), coded(text).alias("found")).select(id_col, "found.*")
