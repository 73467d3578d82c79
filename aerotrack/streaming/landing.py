"""Landing folders for file-stream sources.

A stream source watches a folder; rows arrive as new Parquet files. Landing a table
in waves (split by poll time) lets a stream run, stop, and pick up the rest from its
checkpoint, as it would when files keep arriving.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Files each wave lands as, so one wave still arrives as several micro-batches.
FILES_PER_WAVE = 6
# Micro-batches of one wave that lands in table order, and rows in each of its files.
BATCHES_PER_WAVE = 3
ROWS_PER_FILE = 500_000


def land(df: DataFrame, folder: str, files: int = FILES_PER_WAVE) -> None:
    """Append ``df`` to the landing folder as about ``files`` Parquet files, in its row order."""
    rows = df.count()
    per_file = max(1, -(-rows // files))
    df.write.mode("append").option("maxRecordsPerFile", per_file).parquet(folder)


def poll_midpoint(df: DataFrame, time_col: str = "poll_time"):
    """The middle of the poll-time range, to split a table into an early and a late wave."""
    row = df.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if row.lo is None:
        return None
    return row.lo + (row.hi - row.lo) / 2


def land_in_waves(
    df: DataFrame, folder: str, run_stream, time_col: str = "poll_time", files: int = FILES_PER_WAVE
) -> None:
    """Land the early half of ``df``, run the stream, land the rest, run it again."""
    mid = poll_midpoint(df, time_col)
    if mid is None:
        run_stream()
        return
    early = F.col(time_col) < F.lit(mid)
    land(df.where(early), folder, files)
    run_stream()
    land(df.where(~early | F.col(time_col).isNull()), folder, files)
    run_stream()


def _file_order(path: str) -> list:
    """Sorts file names as they were numbered: ``part-2`` comes before ``part-10``."""
    return [(int(p), "") if p.isdigit() else (-1, p) for p in re.split(r"(\d+)", path)]


def land_in_table_order(
    df: DataFrame, folder: str, run_stream: Callable[[int], None], batches: int = BATCHES_PER_WAVE
) -> None:
    """Land ``df`` in its stored row order, the order rows arrived in, in two waves.

    The first half of the rows lands, the stream runs, then the second half lands and
    the stream runs again from its checkpoint. Rows that arrived late stay late.

    ``df`` reads Parquet files. Their rows are numbered through all files, and each wave lands
    as ``batches`` equal parts, one after the other, since a stream takes files by their age.
    ``run_stream`` gets the number of files in a part: what one micro-batch should take.
    """
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    counts = df.groupBy(path.alias("path")).agg(F.max(row + 1).alias("rows")).collect()
    stored = sorted(((r.path, r.rows) for r in counts), key=lambda r: _file_order(r[0]))
    ends = list(accumulate(rows for _, rows in stored))
    if not stored:
        run_stream(1)
        return
    size = -(-ends[-1] // (2 * batches))
    files = -(-size // ROWS_PER_FILE)
    for part, start in enumerate(range(0, ends[-1], size), 1):
        first, last = bisect_right(ends, start), bisect_left(ends, min(start + size, ends[-1]))
        since, until = start - ends[first] + stored[first][1], start + size - ends[last] + stored[last][1]
        rows = df.where(path.isin([name for name, _ in stored[first : last + 1]]))
        rows = rows.where((path != stored[first][0]) | (row >= since)).where((path != stored[last][0]) | (row < until))
        rows.coalesce(files).write.mode("append").option("compression", "zstd").parquet(folder)
        if part == batches:
            run_stream(files)
    run_stream(files)
