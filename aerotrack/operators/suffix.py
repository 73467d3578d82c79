"""Totals over "everything at or after" a marker, per key, safe against hot keys.

For each marker row (key, time m) this adds sums and maxima over the event rows of
the same key whose time is at or after m. Events and markers are unioned and ordered
by time, descending, events before markers on equal times; running sums and maxima
then hold the suffix totals at each marker. As elsewhere, keys are cut into time
buckets; a marker adds the totals of its key's later buckets from a small
per-(key, bucket) summary, so no task ever holds all events of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600


def suffix_totals(
    events: DataFrame,
    markers: DataFrame,
    keys: Sequence[str],
    event_time: str,
    marker_time: str,
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Markers plus, per name, the sum or max over events of the key at or after the marker.

    ``sums`` and ``maxes`` map output names to Columns over ``events``. Sums over no
    events are 0; maxima over no events (or only nulls) are null. Keys and times must
    be non-null.
    """
    keys = list(keys)
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    names = list(sums) + list(maxes)
    mcols = markers.columns
    mrow = F.struct(*[F.col(c) for c in mcols])
    mtype = markers.select(mrow.alias("_m")).schema["_m"].dataType
    etyped = events.select(*[c.alias(n) for n, c in {**sums, **maxes}.items()])
    types = {f.name: f.dataType for f in etyped.schema.fields}

    ev = events.select(
        *[F.col(k) for k in keys],
        F.col(event_time).cast("bigint").alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(mtype).alias("_m"),
        *[c.alias(n) for n, c in {**sums, **maxes}.items()],
    )
    mk = markers.select(
        *[F.col(k) for k in keys],
        F.col(marker_time).cast("bigint").alias("_t"),
        F.lit(1).alias("_side"),
        mrow.alias("_m"),
        *[F.lit(None).cast(types[n]).alias(n) for n in names],
    )
    both = ev.unionByName(mk).withColumn("_b", F.floor(F.col("_t") / bucket_seconds))
    w = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col("_t").desc(), F.col("_side").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = [F.sum(n).over(w).alias(f"_in_{n}") for n in sums] + [
        F.max(n).over(w).alias(f"_in_{n}") for n in maxes
    ]
    within = both.select(*keys, "_b", "_side", "_m", *running).where(F.col("_side") == 1)

    # Totals of each later bucket, from one summary row per (key, bucket).
    per_bucket = (
        both.where(F.col("_side") == 0)
        .groupBy(*keys, "_b")
        .agg(*[F.sum(n).alias(n) for n in sums], *[F.max(n).alias(n) for n in maxes])
        .withColumn("_side", F.lit(0))
    )
    marked = (
        both.where(F.col("_side") == 1)
        .select(*keys, "_b")
        .distinct()
        .select(*keys, "_b", *[F.lit(None).cast(types[n]).alias(n) for n in names])
        .withColumn("_side", F.lit(1))
    )
    ws = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_b").desc(), F.col("_side").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later = (
        per_bucket.unionByName(marked)
        .select(
            *keys,
            "_b",
            "_side",
            *[F.sum(n).over(ws).alias(f"_later_{n}") for n in sums],
            *[F.max(n).over(ws).alias(f"_later_{n}") for n in maxes],
        )
        .where(F.col("_side") == 1)
        .drop("_side")
    )
    out = within.join(later, [*keys, "_b"], "left")
    totals = [
        (F.coalesce(F.col(f"_in_{n}"), F.lit(0)) + F.coalesce(F.col(f"_later_{n}"), F.lit(0))).alias(n)
        for n in sums
    ] + [F.greatest(F.col(f"_in_{n}"), F.col(f"_later_{n}")).alias(n) for n in maxes]
    return out.select(*[F.col(f"_m.{c}").alias(c) for c in mcols], *totals)
