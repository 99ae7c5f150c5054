"""Text cleaning: missing-value spellings, units in numbers, type labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" found in hand-entered text columns.
EMPTY_AND_NULL_TEXT = ("", "null")
NULL_TEXT = ("null",)


def null_if_missing(col: Column, spellings: Iterable[str] = EMPTY_AND_NULL_TEXT) -> Column:
    """The value, or NULL when it is NULL or one of ``spellings`` in any letter case."""
    lowered = [s.lower() for s in spellings]
    return F.when(~F.lower(col).isin(lowered), col)


def number_without_units(col: Column) -> Column:
    """Read text such as ``13.4 km`` or ``27mins`` as a double.

    All letters are removed and surrounding white space ignored; whatever is
    left must be a number, otherwise the result is NULL (as for NULL input).
    """
    digits = F.regexp_replace(col, r"\p{L}+", "")
    trimmed = F.regexp_replace(digits, r"^\s+|\s+$", "")
    return trimmed.try_cast("double")


def normalised(col: Column) -> Column:
    """Label compared without surrounding spaces and ignoring letter case."""
    return F.lower(F.trim(col))
