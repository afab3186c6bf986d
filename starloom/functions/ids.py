"""Parsing of identifiers and numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_in_digits(text) -> Column:
    """INT of a text made only of ASCII digits; NULL otherwise (or on overflow)."""
    t = _col(text)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def int_in_digits_padded(text) -> Column:
    """Like :func:`int_in_digits`, but blanks around the digits are allowed."""
    t = _col(text)
    core = F.regexp_replace(t, r"^[ \t]+|[ \t]+$", "")
    return F.when(t.rlike(r"^[ \t]*[0-9]+[ \t]*$"), core.try_cast("int"))


def lenient_int(text) -> Column:
    """INT of a numeric text such as ``'12'`` or ``'12.0'``; NULL when it does
    not parse or has a fraction."""
    t = _col(text)
    as_double = t.try_cast("double")
    return F.when(as_double == F.floor(as_double), as_double.try_cast("int"))


def lenient_long(text) -> Column:
    """BIGINT of a numeric text, ``'.0'`` endings allowed; NULL otherwise."""
    t = _col(text)
    exact = t.try_cast("bigint")
    as_double = t.try_cast("double")
    return F.coalesce(exact, F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")))


def strict_int(text) -> Column:
    """INT of an optionally signed integer text; NULL for anything else."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def double_code_text(code) -> Column:
    """Integer text of a DOUBLE code; NULL for NULL or NaN."""
    c = _col(code)
    return F.when(c.isNotNull() & ~F.isnan(c), F.floor(c).cast("bigint").cast("string"))
