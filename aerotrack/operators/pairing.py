"""Forward as-of pairing: for each left row, the first right row at or after it.

Spark has no as-of join, and a range join (``right.t >= left.t``) followed by ``MIN``
is quadratic per key. Instead both sides are unioned and ordered by time,
*descending*, with right rows before left rows on equal times (so equal times pair);
a running ``min`` of the right rows then gives, for every left row, the smallest
right row at or after it.

As with track neighbours, each key is cut into time buckets so that one busy key
never lands in a single task; a left row with no match inside its bucket takes the
first right row of the key's later buckets from a small per-(key, bucket) summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Movements are sparse in time; hour buckets still keep one busy address's movements
# spread over many tasks.
DAY_SECONDS = 86400
HOUR_SECONDS = 3600


def next_at_or_after(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_values: Sequence[str] = (),
    bucket_seconds: int = HOUR_SECONDS,
    name: str = "_match",
) -> DataFrame:
    """Add ``name``: struct(time, *right_values) of the first right row at or after each left row.

    "First" is the smallest right time; among equal times the smallest values. Null
    when the key has no right row at or after. Keys and times must be non-null.
    """
    keys = list(keys)
    lcols = left.columns
    rval = F.struct(
        F.col(right_time).alias("time"), *[F.col(v) for v in right_values]
    )
    rtype_src = right.select(rval.alias("_r"))
    lrow = F.struct(*[F.col(c) for c in lcols])

    lpart = left.select(
        *[F.col(k) for k in keys],
        F.col(left_time).cast("bigint").alias("_t"),
        F.lit(1).alias("_side"),
        lrow.alias("_l"),
        F.lit(None).cast(rtype_src.schema["_r"].dataType).alias("_r"),
    )
    rpart = right.select(
        *[F.col(k) for k in keys],
        F.col(right_time).cast("bigint").alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(left.select(lrow.alias("_l")).schema["_l"].dataType).alias("_l"),
        rval.alias("_r"),
    )
    both = lpart.unionByName(rpart).withColumn(
        "_b", F.floor(F.col("_t") / bucket_seconds)
    )
    w = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col("_t").desc(), F.col("_side").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = both.withColumn("_within", F.min("_r").over(w)).where(F.col("_side") == 1)

    # First right row of each later bucket: summary per (key, bucket), one row each.
    rsum = (
        both.where(F.col("_side") == 0)
        .groupBy(*keys, "_b")
        .agg(F.min("_r").alias("_r"))
        .withColumn("_side", F.lit(0))
    )
    lsum = (
        both.where(F.col("_side") == 1)
        .select(*keys, "_b")
        .distinct()
        .withColumn("_r", F.lit(None).cast(rtype_src.schema["_r"].dataType))
        .withColumn("_side", F.lit(1))
    )
    ws = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_b").desc(), F.col("_side").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later = (
        rsum.unionByName(lsum)
        .withColumn("_later", F.min("_r").over(ws))
        .where(F.col("_side") == 1)
        .select(*keys, "_b", "_later")
    )
    out = within.join(later, [*keys, "_b"], "left")
    return out.select(
        *[F.col(f"_l.{c}").alias(c) for c in lcols],
        F.coalesce(F.col("_within"), F.col("_later")).alias(name),
    )

