"""CSV text held in a column, cut into records and fields with column functions.

Text between quote marks is every second piece when a text is split at its quote marks, so
commas and line breaks outside quotes can be marked without looking at single characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that never stand in a text.
FIELD_END, RECORD_END = "﷐", "﷑"


def records(text: Column) -> Column:
    """Records of a CSV text in order, each as an array of fields.

    A field in double quotes may hold commas, line breaks and doubled quotes; other fields are
    kept as written. A leading byte order mark and blank lines are skipped; any line end works.
    A null text has no records.
    """
    lines = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), "^﻿", ""), "\r\n?", "\n")
    pieces = F.transform(F.split(lines, '"', -1), lambda x, i: F.when(i % 2 == 0, F.translate(x, ",\n", FIELD_END + RECORD_END)).otherwise(x))
    rows = F.filter(F.split(F.array_join(pieces, '"'), RECORD_END, -1), lambda row: F.trim(row) != "")
    return F.transform(rows, lambda row: F.transform(F.split(row, FIELD_END, -1), _unquoted))


def _unquoted(field: Column) -> Column:
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) > 1)
    return F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)
