"""Word expressions that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Words between ASCII blanks; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
