"""Running counts along a key's ordered rows, safe against hot keys.

Like :mod:`aerotrack.operators.neighbours`, the key is cut into time buckets; each
bucket counts locally and adds the totals of the key's earlier buckets, taken from a
small per-(key, bucket) summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``_count``: rows with ``flag`` true at or before each row, per key, in ``order``.

    ``order`` starts with a non-null epoch-seconds column; fields sort ascending,
    nulls first; equal rows are counted one after the other. ``flag`` may also be an integer
    column, which is added up.
    """
    keys = list(keys)
    bucket = F.floor(F.col(order[0]) / bucket_seconds)
    df = df.withColumn("_cbucket", bucket).withColumn("_cflag", F.col(flag).cast("int"))
    w = (
        Window.partitionBy(*keys, "_cbucket")
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumn("_local", F.sum("_cflag").over(w))
    totals = local.groupBy(*keys, "_cbucket").agg(F.sum("_cflag").alias("_tot"))
    we = (
        Window.partitionBy(*keys)
        .orderBy("_cbucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys, "_cbucket", F.coalesce(F.sum("_tot").over(we), F.lit(0)).alias("_offset")
    )
    out = local.join(offsets, [*keys, "_cbucket"], "inner")
    return out.select(
        *[c for c in df.columns if c not in ("_cbucket", "_cflag")],
        (F.col("_local") + F.col("_offset")).alias("_count"),
    )
