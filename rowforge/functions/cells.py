"""Cell-level expressions for delimited text: CSV splitting, header naming and
the INTEGER / REAL / TEXT tests. All are built-in Spark expressions over
strings and arrays, so no Python runs per cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowforge.functions import as_col

# Delimiters that files may use, in tie-break order.
DELIMITERS = (",", "\t", ";")

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
REAL_PATTERN = r"^[+-]?(([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z"
HEADER_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# The legacy loader's looser numeric tests (Python int()/float() literals).
_D = r"[0-9](_?[0-9])*"
LOOSE_INTEGER_PATTERN = rf"^[+-]?{_D}\z"
LOOSE_REAL_PATTERN = (
    rf"(?i)^[+-]?(({_D}\.({_D})?|\.{_D})([eE][+-]?{_D})?|{_D}[eE][+-]?{_D}|nan|inf|infinity)\z"
)


def regex_char(character: str) -> str:
    """A delimiter or quote as it is written in a pattern."""
    return "\\t" if character == "\t" else "\\" + character


def _cell_pattern(delim: str, quote: str = '"') -> str:
    """One cell with the delimiter in front of it: a quoted one that ends at the next
    delimiter, else everything up to there. Possessive, so long cells cost no stack."""
    d, q = regex_char(delim), regex_char(quote)
    return f"{d}({q}(?:[^{q}]++|{q}{q})*+{q}(?={d}|\\z)|[^{d}]*+)"


def _unquoted(cell: Column, quote: str = '"') -> Column:
    quoted = (F.length(cell) >= 2) & cell.startswith(quote) & cell.endswith(quote)
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit(quote * 2), F.lit(quote))).otherwise(cell)


def split_quoted(record, delimiter: str, quote: str) -> Column:
    """``split_csv`` with a known delimiter and any quote; cells may hold line breaks."""
    cells = F.regexp_extract_all(F.concat(F.lit(delimiter), as_col(record)), F.lit(_cell_pattern(delimiter, quote)), 1)
    return F.transform(cells, lambda cell: _unquoted(cell, quote))


def split_csv(line, delim) -> Column:
    """Split a line into cells by CSV rules: a cell wholly inside ``"`` keeps
    delimiters and ``""`` in it is one quote; enclosing quotes are removed.
    ``delim`` is a Column holding one of ``DELIMITERS``."""
    delim = as_col(delim)
    line = F.concat(delim, as_col(line))  # every cell follows a delimiter, the first too
    raw = F.when(delim == DELIMITERS[0], F.regexp_extract_all(line, F.lit(_cell_pattern(DELIMITERS[0])), 1))
    for d in DELIMITERS[1:]:
        raw = raw.when(delim == d, F.regexp_extract_all(line, F.lit(_cell_pattern(d)), 1))

    return F.transform(raw, lambda cell: _unquoted(cell))


def split_plain(line, delim) -> Column:
    """Split at every delimiter, quotes not parsed."""
    line = as_col(line)
    delim = as_col(delim)
    out = F.when(delim == DELIMITERS[0], F.split(line, DELIMITERS[0]))
    for d in DELIMITERS[1:]:
        out = out.when(delim == d, F.split(line, d))
    return out


def count_char(line, ch: str) -> Column:
    line = as_col(line)
    return F.length(line) - F.length(F.replace(line, F.lit(ch), F.lit("")))


def title_case(c) -> Column:
    """Python-style title case: the first letter of each run of letters upper
    case, the other letters lower case."""
    s = as_col(c)
    n = F.length(s)
    chars = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.when(
            (i == 1) | ~F.substr(s, i - 1, F.lit(1)).rlike(r"\p{L}"), F.upper(F.substr(s, i, F.lit(1)))
        ).otherwise(F.lower(F.substr(s, i, F.lit(1)))),
    )
    return F.when(n == 0, F.lit("")).otherwise(F.array_join(chars, ""))


def header_name(piece) -> Column:
    """Clean a header cell: drop quotes, title-case, then each ``.`` or ``-``
    becomes ``_`` and each run of spaces one ``_``."""
    t = title_case(F.replace(as_col(piece), F.lit('"'), F.lit("")))
    return F.regexp_replace(F.translate(t, ".-", "__"), " +", "_")


def cell_type(cell) -> Column:
    """INTEGER, REAL or TEXT; null for an empty or missing cell. No trimming."""
    c = as_col(cell)
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
        .when(c.rlike(INTEGER_PATTERN), F.lit("INTEGER"))
        .when(c.rlike(REAL_PATTERN), F.lit("REAL"))
        .otherwise(F.lit("TEXT"))
    )


def cell_type_compat(cell) -> Column:
    """The legacy test: surrounding white space ignored; a non-zero integer
    literal is INTEGER, else a non-zero real literal (or nan/inf) REAL, else
    TEXT - so zeros and empty cells vote TEXT. Null (a missing cell) stays null."""
    c = F.regexp_replace(as_col(cell), r"^\s+|\s+$", "")
    nonzero = c.rlike("[1-9]")
    mantissa_nonzero = F.regexp_replace(c, "[eE].*$", "").rlike("[1-9]")
    return (
        F.when(as_col(cell).isNull(), F.lit(None).cast("string"))
        .when(c.rlike(LOOSE_INTEGER_PATTERN) & nonzero, F.lit("INTEGER"))
        .when(c.rlike(LOOSE_REAL_PATTERN) & (mantissa_nonzero | c.rlike("(?i)[na]")), F.lit("REAL"))
        .otherwise(F.lit("TEXT"))
    )


def _int_part(c: Column) -> Column:
    head = F.regexp_extract(c, r"^([+-]?[0-9]*)", 1)
    return F.when(head.rlike("[0-9]"), head).otherwise(F.lit("0"))


def fits(cell, col_type) -> Column:
    """Whether a cell fits a column type; a missing cell is null here."""
    c = as_col(cell)
    t = as_col(col_type)
    whole = c.rlike(DECIMAL_PATTERN) & F.regexp_extract(c, r"\.([0-9]*)$", 1).rlike("^0*$")
    int_ok = (c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull()) | (
        whole & _int_part(c).try_cast("long").isNotNull()
    )
    real_ok = c.rlike(INTEGER_PATTERN) | c.rlike(REAL_PATTERN)
    return (
        F.when(t == "TEXT", F.lit(True))
        .when(c.isNull() | (c == ""), F.lit(False))
        .when(t == "INTEGER", int_ok)
        .when(t == "REAL", real_ok)
        .otherwise(F.lit(False))
    )


def int_value(cell) -> Column:
    c = as_col(cell)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long")).otherwise(_int_part(c).try_cast("long"))


def real_value(cell) -> Column:
    return as_col(cell).try_cast("double")
