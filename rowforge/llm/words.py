"""Words and stable word hashes of UTF-8 text, shared by the text operators.

Text reaches Python as bytes (a binary cast in Spark): ``bytes.translate``,
``lower`` and ``split`` run at C speed, touch ASCII letters only and never look
inside a non-ASCII character. Hashes are computed for many texts at once with
numpy and are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_LETTERS_AND_DIGITS = bytes(
    c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20
    for c in range(256)
)
GROUP_BYTES = 1 << 20  # texts hashed together; bounds the numpy work arrays


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_LETTERS_AND_DIGITS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return text.lower().split() if text else []


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finisher); ``seed`` selects the function."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LETTER = np.where(_SPACE, np.uint64(0), mixed(np.arange(256, dtype=np.uint64), 11))
_POWER = np.concatenate([[np.uint64(1)], np.full(65535, 0x9E3779B97F4A7C15, np.uint64)]).cumprod(dtype=np.uint64)


def word_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each text's ``spaced_words``, text after text, and how many
    words each text has. A word's hash is a polynomial of its bytes."""
    joined = b" " + b" ".join(t.lower() if t else b"" for t in texts) + b" "
    letters = np.frombuffer(joined, np.uint8)
    space = _SPACE[letters]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts = edges[::2]
    begins = np.cumsum([1] + [len(t or b"") + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, begins))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    first = starts[0]
    place = np.arange(first, len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    values = _LETTER[letters[first:]] * _POWER[place & 65535]
    return mixed(np.add.reduceat(values, starts - first)), counts


def grouped(texts: Sequence[bytes | None]) -> Iterator[Sequence[bytes | None]]:
    """Consecutive runs of texts of about ``GROUP_BYTES`` together; a longer text is
    a run of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > GROUP_BYTES:
            yield texts[begin:i]
            begin, size = i, 0
        size += len(text or b"") + 1
    if len(texts) > begin:
        yield texts[begin:]
