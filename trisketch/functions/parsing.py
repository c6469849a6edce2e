"""Strict integer parsing for text inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits; leading zeros are allowed. \z, unlike $, does not match before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def looks_integer(text: Column) -> Column:
    """True when ``text`` is an optional sign followed by ASCII digits."""
    return text.rlike(INTEGER_PATTERN)


def strict_long(text: Column) -> Column:
    """The 64-bit value of ``text`` if it is a signed ASCII integer in range, else NULL."""
    return F.when(looks_integer(text), text.try_cast("long"))
