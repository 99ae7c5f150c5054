"""Decoding of the two-character customer segment code (letter + age digit)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band by the last character of the segment code.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the first character of the segment code.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "Unknown"
# Segment spellings that mean "not recorded".
MISSING_SEGMENTS = ("", "null")


def _missing(segment: Column) -> Column:
    return segment.isin(list(MISSING_SEGMENTS))


def age_band(segment: Column) -> Column:
    """Age band of a segment code.

    NULL code gives NULL; a missing spelling gives ``Unknown``. Otherwise the
    last character decides: 1 to 4 map to a band, 0 or a non-digit give
    ``Unknown`` and 5 to 9 give NULL.
    """
    last = F.substring(segment, -1, 1)
    band = F.when(segment.isNull(), F.lit(None).cast("string"))
    band = band.when(_missing(segment), F.lit(UNKNOWN))
    for digit, label in AGE_BANDS.items():
        band = band.when(last == digit, F.lit(label))
    return band.when(~last.rlike("^[5-9]$"), F.lit(UNKNOWN))


def demographic(segment: Column) -> Column:
    """Demographic of a segment code: by first letter, ``Unknown`` when missing."""
    first = F.substring(segment, 1, 1)
    label = F.when(segment.isNull(), F.lit(None).cast("string"))
    label = label.when(_missing(segment), F.lit(UNKNOWN))
    for letter, name in DEMOGRAPHICS.items():
        label = label.when(first == letter, F.lit(name))
    return label
