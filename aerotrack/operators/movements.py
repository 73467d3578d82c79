"""Movements: whole-track detection, hourly runs and nearest-facility matching.

An hourly run for hour H sees the batches H-1 and H (batch = UTC hour of poll time)
and reports:

* observed rules whose next row is in H,
* inferred departures whose row is in H,
* inferred arrivals whose row is in H-1 (signal loss is only known an hour later).

A run reports nothing unless batch H-1 has rows. Every report belongs to exactly one
run, so all runs can be computed in one pass: each row is copied into the two runs
that see it (H = its batch and H = its batch + 1) and the window is partitioned by
(run, aircraft). That partitioning also splits a busy aircraft by hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import hour_index_key, key_to_hour_index
from aerotrack.operators.neighbours import NEXT, by_bucket
from aerotrack.operators.sizing import broadcast_if_small
from aerotrack.operators.spatial import radius_join, with_nearest
from aerotrack.operators.tracks import GAP_SECONDS, fire_rules, rule_conditions, track_neighbours

MATCHED_COLUMNS = ["kind", "icao24", "time_position", "id"]
# Time buckets inside one hourly run.
RUN_BUCKET_SECONDS = 3600
HOURLY_COLUMNS = ["kind", "icao24", "time_position", "id", "batch_hour"]


def nearest_single(
    moves: DataFrame,
    airports: DataFrame,
    extra: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """One facility per kind, icao24, time_position: nearest under 5 km, lowest id on ties.

    ``moves`` has kind, icao24, time_position, lat, lon (+ ``extra`` tie-break columns,
    minimised after distance and id, and ``by`` extra grouping columns). Output: kind,
    icao24, time_position, *by, id (text), distance_km, *extra. Groups with no facility
    in range give no row.
    """
    near = with_nearest(moves, airports).where(F.col("nearest_id").isNotNull())
    best = near.groupBy("kind", "icao24", "time_position", *by).agg(
        F.min(
            F.struct(
                F.col("nearest_km").alias("d"),
                F.col("nearest_id").alias("id"),
                *[F.col(e) for e in extra],
            )
        ).alias("_b")
    )
    return best.select(
        "kind",
        "icao24",
        "time_position",
        *by,
        F.col("_b.id").cast("string").alias("id"),
        F.col("_b.d").alias("distance_km"),
        *[F.col(f"_b.{e}").alias(e) for e in extra],
    )


def nearest_with_ties(moves: DataFrame, airports: DataFrame) -> DataFrame:
    """Every candidate at the group's smallest distance (all ties, repeats kept)."""
    cands = radius_join(moves, airports)
    w = Window.partitionBy("kind", "icao24", "time_position")
    return (
        cands.withColumn("_min", F.min("distance_km").over(w))
        .where(F.col("distance_km") == F.col("_min"))
        .select("kind", "icao24", "time_position", F.col("id").cast("string").alias("id"))
    )


def batch_hours(batches: DataFrame, batch_col: str = "batch_hour") -> DataFrame:
    """Distinct batch hour indexes present (``_h``)."""
    return batches.select(key_to_hour_index(batch_col).alias("_h")).where("_h IS NOT NULL").distinct()


def runnable_hours(present: DataFrame, own: bool = True) -> DataFrame:
    """Hours H (as ``_run``) whose previous batch has rows, and with ``own`` also their own."""
    prev = present.select((F.col("_h") + 1).alias("_h"))
    if not own:
        return prev.select(F.col("_h").alias("_run"))
    return present.join(prev, "_h", "left_semi").select(F.col("_h").alias("_run"))


def hourly_reports(
    clean: DataFrame,
    present: DataFrame,
    runs: Sequence[int] | None = None,
    gap_seconds: int = GAP_SECONDS,
    own: bool | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Movements as hourly runs report them, over every run (or only ``runs``).

    ``clean`` holds icao24, time_position, onground, lat, lon, batch_hour (rows with a
    fix time); ``present`` the hour indexes (``_h``) that have any rows at all. ``own``:
    whether a run needs rows in its own hour too; by default so unless ``runs`` names it.
    ``tasks`` as in :func:`by_bucket`.
    Output: kind, rule, icao24, time_position, lat, lon, run (hour index).
    """
    b = key_to_hour_index("batch_hour")
    rows = clean.withColumn("_b", b).where(F.col("_b").isNotNull())
    # Each run already splits an aircraft by hour; time buckets split it further so a
    # busy address's two hours are never sorted in one task. Rows are dealt by bucket before
    # they are copied into their two runs, so only one copy is shuffled.
    rows = by_bucket(rows.drop("batch_hour"), ("icao24",), "time_position", RUN_BUCKET_SECONDS, tasks)
    rows = rows.withColumn("run", F.explode(F.array(F.col("_b"), F.col("_b") + 1)))
    if runs is not None:
        rows = rows.where(F.col("run").isin(list(runs)))
    # A run asked for by hour still reports signal losses of the hour before if its own is empty.
    own = runs is None if own is None else own
    ok = broadcast_if_small(runnable_hours(present, own=own)).withColumnRenamed("_run", "run")
    rows = rows.join(ok, "run", "left_semi")
    rows = rows.withColumn("_cur", F.col("_b") == F.col("run"))
    cur = F.col("_cur")
    next_cur = F.coalesce(F.col(NEXT)["_cur"], F.lit(False))
    extra = {
        ("departure", "observed"): next_cur,
        ("arrival", "observed"): next_cur,
        ("departure", "inferred"): cur,
        ("arrival", "inferred"): ~cur,
    }
    # Few reports are movements; the others are not needed past the search for neighbours.
    rules = rule_conditions(gap_seconds)
    fires = [F.coalesce(rules[r] & extra[r], F.lit(False)) for r in extra]
    neigh = track_neighbours(
        rows,
        keys=("run", "icao24"),
        extra_order=("_cur",),
        bucket_seconds=RUN_BUCKET_SECONDS,
        wanted=reduce(or_, fires),
    )
    return fire_rules(neigh, gap_seconds, extra=extra, keep=("run",))


def hourly_movements(
    clean: DataFrame,
    present: DataFrame,
    airports: DataFrame,
    runs: Sequence[int] | None = None,
    gap_seconds: int = GAP_SECONDS,
    per_run: bool = False,
    own: bool | None = None,
) -> DataFrame:
    """Matched movements of hourly runs: kind, icao24, time_position, id, batch_hour, distance_km.

    One row per kind, icao24, time_position: nearest facility, lowest id on ties,
    then the earliest reporting hour. With ``per_run`` each run keeps its own row.
    ``own`` as in :func:`hourly_reports`.
    """
    return matched_reports(hourly_reports(clean, present, runs, gap_seconds, own), airports, per_run)


def matched_reports(reports: DataFrame, airports: DataFrame, per_run: bool = False) -> DataFrame:
    """The rows of :func:`hourly_reports` with their facility, as :func:`hourly_movements` gives them."""
    if per_run:
        best = nearest_single(reports, airports, by=("run",))
    else:
        best = nearest_single(reports, airports, extra=("run",))
    return best.select(
        "kind",
        "icao24",
        "time_position",
        "id",
        hour_index_key("run").alias("batch_hour"),
        "distance_km",
    )

