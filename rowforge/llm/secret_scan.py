"""Secrets in text, by fixed patterns and by reading assignments.

Three patterns find what looks like a credential anywhere: a value given to a
well-known name, an access key id, and a long hexadecimal run. Beyond them, the text
is read as source code or configuration: every ``name = literal``, ``name: literal``
or ``name => literal`` becomes a pair, names that stand for another name get all literals
that it ever has (through any number of names). A literal that reaches a name which can
only mean a credential is a secret; under a name with other uses, such as ``key``, it is
one if it looks random.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")  # in the order that spans of one start take

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"""(?:=>|:=|[:=])[ \t]*(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"'`,;(){}\[\]<>]++))""")
_NAME = re.compile(r"""([A-Za-z_$][\w$.-]*+)["'\])]*[ \t]*\Z""", re.ASCII)
NAME_SPACE = 200  # characters before an operator in which its name stands

#: Parts of names: 2 where the value is a credential, 1 where it may be something else.
SENSITIVE = {
    "password": 2, "passwd": 2, "pwd": 2, "passphrase": 2, "secret": 2, "token": 2, "apikey": 2, "credential": 2,
    "credentials": 2, "privatekey": 2, "accesskey": 2, "auth": 1, "key": 1, "signature": 1,
}
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
_CALL = re.compile(r"[(\[](?:[^\n]*[)\]]|[ \t]*$)", re.MULTILINE)
_PLACEHOLDER = re.compile(r"\$\{|<|%\(|\{\{|changeme|example|your[_-]|x{4,}|\*{3,}", re.IGNORECASE)
THRESHOLD = 0.5  # randomness of a secret under a name with other uses


def name_weight(name: str) -> int:
    """The weight of the most sensitive part, or pair of neighbouring parts, of a name."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    return max((SENSITIVE.get(p, 0) for p in parts + [a + b for a, b in zip(parts, parts[1:])]), default=0)


def randomness(value: str) -> float:
    """0 for a repeated character, towards 1 for long strings of many different ones."""
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    mixed = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, bits / 4) * min(1.0, len(value) / 12) * (0.5 + 0.25 * min(mixed - 1, 2))


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """(start, end) of every secret literal: one of 6 characters or more that is no
    placeholder and reaches a sensitive name."""
    literals: list[tuple[int, int, str]] = []
    references: dict[int, str] = {}  # by where they start
    sources: dict[str, list[str]] = {}
    for match in _OPERATOR.finditer(text):
        name = _NAME.search(text[max(0, match.start() - NAME_SPACE) : match.start()])
        if not name:
            continue
        if match.lastindex == 3 and re.fullmatch(r"[A-Za-z_$][\w$.]*", match[3]):
            if _CALL.match(text, match.end()):
                continue
            references[match.start(3)] = match[3].rstrip(".")
            sources.setdefault(name[1], []).append(references[match.start(3)])
        literals.append((*match.span(match.lastindex), name[1]))
    # The most sensitive names go first, so each name is reached by its highest weight.
    reached: dict[str, int] = {}
    for name in sorted(sources, key=name_weight, reverse=True):
        weight, ahead = name_weight(name), [name]
        while ahead:
            other = ahead.pop()
            if other not in reached:
                reached[other] = weight
                ahead += sources.get(other, ())
    names, out = {name for _, _, name in literals}, []
    for start, end, name in literals:
        value, weight = text[start:end], max(name_weight(name), reached.get(name, 0))
        if not weight or len(value) < 6 or references.get(start) in names or _PLACEHOLDER.search(value):
            continue
        if weight == 2 or randomness(value) >= THRESHOLD:
            out.append((start, end))
    return out


def secret_spans(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets, in code points, by start and then kind."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    assigned = sorted((end, start) for start, kind, end in found if kind == 0)
    known = {end for end, _ in assigned}
    found += [(start, 3, end) for start, end in assigned_literals(text) if end not in known]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col`` and ``spans``, an array of (kind, start, end) by
    start and then kind; start and end count code points, end exclusive. Null and
    empty texts have no spans."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for s, k, e in secret_spans(t)])

    return docs.select(F.col(id_col), F.coalesce(spans(F.col(text_col)), F.array()).alias("spans"))


def redacted(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mark``; overlapping ones by one mark."""
    if text is None:
        return None
    out, at = [], 0
    for start, _, end in secret_spans(text):
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], mark]
        at = end
    return "".join(out) + text[at:]
