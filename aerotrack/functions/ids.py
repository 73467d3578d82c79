"""Facility ids.

Movement and flight tables keep the facility id as text; the facility table keys it as
a long. An id "reads as an integer" when the text casts to a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_number(id_text) -> Column:
    """The facility id as a long, null when the text is not an integer."""
    return _col(id_text).try_cast("bigint")


def id_rank(id_text) -> Column:
    """Sort key that puts integer ids first, numerically, then the others by text.

    Used with ``min`` to keep the "numerically smallest" id among tied candidates.
    """
    n = id_number(id_text)
    return F.struct(n.isNull().alias("not_int"), n.alias("num"), _col(id_text).alias("txt"))
