"""Typed values from landed text.

Landed snapshots and CSV lines carry every field as text. A value converts when it
is a plain integer, a plain decimal/scientific number (or nan/inf), or true/false in
any case; anything else is "does not convert". Number shapes are checked with a
regular expression first so Java-only spellings (``1.5d``, hex) are not accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = r"^\s*[+-]?\d+\s*$"
_NUM = r"(?i)^\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def strip_text(c: Column) -> Column:
    """Leading and trailing whitespace removed; empty text becomes null."""
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(s == "", F.lit(None)).otherwise(s)


def typed(text: Column, spark_type: str) -> Column:
    """The text converted to ``spark_type`` (string, bigint, int, double, boolean), null if it does not."""
    if spark_type == "string":
        return text
    if spark_type in ("bigint", "int"):
        return F.when(text.rlike(_INT), F.trim(text).try_cast(spark_type))
    if spark_type == "double":
        return F.when(text.rlike(_NUM), F.trim(text).try_cast("double"))
    if spark_type == "boolean":
        low = F.lower(F.trim(text))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    raise ValueError(f"unsupported type {spark_type}")


def converts(text: Column, spark_type: str) -> Column:
    """True when the text is null or converts to ``spark_type``."""
    return text.isNull() | typed(text, spark_type).isNotNull()
