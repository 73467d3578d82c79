"""Previous and next row per key, safe against hot keys.

``Window.partitionBy(key).orderBy(time)`` sends every row of a key to one task. One
transmitter address can carry a large share of all reports, so a plain window would
sort that share in a single task. Here each key is cut into time buckets: the window
runs per (key, bucket), and only the first and last row of each bucket look across
the bucket edge, through a small per-(key, bucket) summary. The result equals a
single window over the whole key when the order starts with the time column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BUCKET = "_bucket"
PREV = "_prev"
NEXT = "_next"


def _order(fields: Sequence[str]) -> list[Column]:
    return [F.col(f).asc_nulls_first() for f in fields]


def by_bucket(
    df: DataFrame, keys: Sequence[str], time_col: str, bucket_seconds: int, tasks: int | None = None
) -> DataFrame:
    """Deal rows by key and time bucket, for :func:`with_neighbours` with these or more keys.

    Worth it where rows are copied or widened in between: they are shuffled as they are here.
    Rows go to ``tasks`` tasks, or to as many as Spark finds right for their size here.
    """
    bucketed = df.withColumn(BUCKET, F.floor(F.col(time_col) / bucket_seconds))
    if tasks is None:
        return bucketed.repartition(*keys, BUCKET)
    return bucketed.repartition(tasks, *keys, BUCKET)


def _beside(step: Callable[[str], Column], order: Sequence[str], w: WindowSpec) -> Column:
    """The ``order`` fields of the row one ``step`` (lag or lead) away, null where there is none."""
    fields = F.struct(*[step(f).over(w).alias(f) for f in order])
    return F.when(step(order[0]).over(w).isNotNull(), fields)


def _wanted_neighbours(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], in_bucket: WindowSpec, wanted: Column
) -> DataFrame:
    """The rows that meet ``wanted``, and each bucket's first and last row, with their neighbours.

    All rows are sorted once, without copies of their fields. The few that are kept are then
    ordered per key, where the row before a bucket's first row is the previous bucket's last row.
    """
    inner = df.withColumns({PREV: _beside(F.lag, order, in_bucket), NEXT: _beside(F.lead, order, in_bucket)})
    first, last = F.col(PREV).isNull(), F.col(NEXT).isNull()
    # Among equal rows a bucket's first row stays first and its last row last.
    w = Window.partitionBy(*keys).orderBy(*_order(order), first.desc(), last.asc())
    found = {
        PREV: F.when(first, _beside(F.lag, order, w)).otherwise(F.col(PREV)),
        NEXT: F.when(last, _beside(F.lead, order, w)).otherwise(F.col(NEXT)),
    }
    return inner.where(first | last | wanted).withColumns(found).drop(BUCKET)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket_seconds: int | None = 3600,
    wanted: Column | None = None,
) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of the ``order`` fields of the adjacent rows.

    ``order`` must start with a non-null epoch-seconds column and should list every
    field the caller reads from a neighbour, so ties are broken the same way in the
    window and in the bucket-edge summary. Fields sort ascending, nulls first. Rows
    at the ends of a key get a null struct. ``keys`` must be non-null.

    With ``bucket_seconds=None`` one window per key is used (for keys already split
    finely, such as per-hour runs). Rows from :func:`by_bucket` keep the buckets they have.

    ``wanted`` is a condition on a row and its neighbours. Rows that do not meet it may be
    left out of the result. Worth it where few rows do: all rows are then sorted only once.
    """
    keys = list(keys)
    order = list(order)
    rec = F.struct(*[F.col(f) for f in order])
    if bucket_seconds is None:
        w = Window.partitionBy(*keys).orderBy(*_order(order))
        return df.withColumn(PREV, F.lag(rec).over(w)).withColumn(NEXT, F.lead(rec).over(w))

    time_col = order[0]
    if BUCKET not in df.columns:
        df = df.withColumn(BUCKET, F.floor(F.col(time_col) / bucket_seconds))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order(order))
    if wanted is not None:
        return _wanted_neighbours(df, keys, order, w, wanted)
    inner = (
        df.withColumn("_rec", rec)
        .withColumn(PREV, F.lag("_rec").over(w))
        .withColumn(NEXT, F.lead("_rec").over(w))
    )
    first, last = F.col(PREV).isNull(), F.col(NEXT).isNull()
    # Interior rows already know both neighbours. The first and last row of each
    # bucket (at most two per key and bucket) are ordered once more per key alone:
    # there the row before a bucket's first row is the previous bucket's last row.
    interior = inner.where(~first & ~last)
    edges = inner.where(first | last)
    we = Window.partitionBy(*keys).orderBy(*_order(order))
    edges = edges.withColumn(
        PREV, F.when(first, F.lag("_rec").over(we)).otherwise(F.col(PREV))
    ).withColumn(NEXT, F.when(last, F.lead("_rec").over(we)).otherwise(F.col(NEXT)))
    cols = [c for c in df.columns if c != BUCKET] + [PREV, NEXT]
    return interior.select(*cols).unionByName(edges.select(*cols))
