"""Column expressions used by the model jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation and never throw under ANSI mode."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowforge.functions import as_col

MISSING = "\\N"  # the two-character missing-value marker of the dumps


def digits_to_long(c) -> Column:
    """The value as a long when it is one or more ASCII digits, else null."""
    c = as_col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def prefixed_id(c) -> Column:
    """``tt0000012`` -> 12: drop two characters, then read the rest as digits."""
    return digits_to_long(F.substring(as_col(c), 3, 1 << 30))


def sentinel_to_null(c) -> Column:
    """Exact ``\\N`` becomes null; every other value is kept."""
    c = as_col(c)
    return F.when(c != F.lit(MISSING), c)


def is_present(c) -> Column:
    """True for a value that is neither null, ``\\N`` nor empty."""
    c = as_col(c)
    return c.isNotNull() & (c != F.lit(MISSING)) & (c != F.lit(""))


def leading_digits_or_zero(c) -> Column:
    """The legacy numeric cast: the leading run of digits as a long, 0 when the
    value does not start with a digit. Null stays null."""
    c = as_col(c)
    head = F.regexp_extract(c, "^([0-9]+)", 1)
    return F.when(c.isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(F.when(head != "", head.try_cast("long")), F.lit(0).cast("long"))
    )


def flag_to_long(c) -> Column:
    """A ``0``/``1`` flag as a long; anything else is null."""
    c = as_col(c)
    return F.when(c.isin("0", "1"), c.cast("long"))


def head_tail(c, sep: str):
    """Cut at the first ``sep``: (text before it, text after it or null)."""
    parts = F.split(as_col(c), re.escape(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)
