"""Hour keys.

A batch is one UTC clock hour written ``YYYY-MM-DD-HH``. Landed hourly files carry the
hour only in their name: ``.../YYYY-MM-DD-HH_data.csv``. All expressions assume the
session time zone is UTC (see :func:`aerotrack.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_PATTERN = "yyyy-MM-dd-HH"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_key(ts) -> Column:
    """UTC hour of a timestamp as ``YYYY-MM-DD-HH``."""
    return F.date_format(_col(ts), HOUR_PATTERN)


def epoch_hour_key(seconds) -> Column:
    """UTC hour of epoch seconds as ``YYYY-MM-DD-HH``."""
    return F.date_format(F.timestamp_seconds(_col(seconds)), HOUR_PATTERN)


def hour_index(ts) -> Column:
    """Whole hours since the epoch of a timestamp (a long, easy to step by one)."""
    return F.floor(F.unix_seconds(_col(ts)) / 3600)


def hour_index_key(index) -> Column:
    """``YYYY-MM-DD-HH`` of an hour index."""
    return F.date_format(F.timestamp_seconds(_col(index) * 3600), HOUR_PATTERN)


def key_to_hour_start(key) -> Column:
    """Parse ``YYYY-MM-DD-HH`` into the hour's start timestamp; null if it does not parse."""
    return F.try_to_timestamp(_col(key), F.lit(HOUR_PATTERN))


def key_to_hour_index(key) -> Column:
    return F.floor(F.unix_seconds(key_to_hour_start(key)) / 3600)


def file_hour_key(file_name) -> Column:
    """Batch hour of a landed file: its last path segment up to the first ``_``."""
    last = F.element_at(F.split(_col(file_name), "/"), -1)
    return F.substring_index(last, "_", 1)


def previous_hour_key(key) -> Column:
    """The hour before ``YYYY-MM-DD-HH``, across day, month and year boundaries."""
    return F.date_format(key_to_hour_start(key) - F.expr("INTERVAL 1 HOUR"), HOUR_PATTERN)
