"""Delimited-text splitting with the semantics of a JVM ``String.split``.

The line formats this library reads (free text, tab-separated page views,
comma-separated shop events, HTTP request lines) are all cut at every single
separator character, keeping leading and inner empty fields but dropping
trailing empty ones.  ``pyspark.sql.functions.split`` keeps trailing empty
fields, so the trailing run of separators is stripped first.  Two inputs need
special care: the empty string gives one empty field, and a string made only
of separators gives none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F



def split_fields(col: Column, separator: str) -> Column:
    """Split ``col`` at every ``separator`` (a single literal character).

    Returns ``array<string>``; null input gives null.  All work is done with
    built-in expressions, so the split stays inside whole-stage codegen.
    """
    sep = re.escape(separator)
    stripped = F.regexp_replace(col, f"(?:{sep})+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def field_count(col: Column, separator: str) -> Column:
    """Number of fields ``split_fields`` gives; 0 for null input."""
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(split_fields(col, separator)))
