"""Tracks and the four movement rules.

A track is one aircraft's reports with a fix time, in ascending ``time_position``;
equal times are ordered by ``onground`` (null, false, true), then ``lat``, then
``lon``, nulls first. On a track:

* observed departure: on the ground, and the next row is airborne;
* inferred departure: airborne, and no previous row or more than ``gap`` s since it;
* observed arrival: airborne, and the next row is on the ground;
* inferred arrival: airborne, and no next row or more than ``gap`` s until it.

A null ground flag fires nothing. Each rule emits the firing row's own time and
place. Exactly ``gap`` seconds is not a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import hour_key
from aerotrack.operators.neighbours import NEXT, PREV, with_neighbours
from aerotrack.operators.ordinals import with_running_count

# Seconds of silence after which an airborne track counts as ended or restarted.
GAP_SECONDS = 900
# Tie-break order of rows with equal fix time.
TRACK_ORDER = ["time_position", "onground", "lat", "lon"]

MOVEMENT_COLUMNS = ["kind", "rule", "icao24", "time_position", "lat", "lon"]


def clean_positions(positions: DataFrame, batch: Column | None = None) -> DataFrame:
    """Reports with a fix time, narrowed to the columns the rules read.

    ``batch`` defaults to the UTC hour of ``poll_time``.
    """
    batch = hour_key("poll_time") if batch is None else batch
    return positions.where(F.col("time_position").isNotNull()).select(
        "icao24",
        F.col("time_position").cast("bigint").alias("time_position"),
        "onground",
        F.col("lon").cast("double").alias("lon"),
        F.col("lat").cast("double").alias("lat"),
        batch.alias("batch_hour"),
    )


def track_neighbours(
    clean: DataFrame,
    keys: Sequence[str] = ("icao24",),
    extra_order: Sequence[str] = ("batch_hour",),
    bucket_seconds: int | None = 3600,
    wanted: Column | None = None,
) -> DataFrame:
    """Attach ``_prev`` / ``_next`` neighbour structs along each track.

    ``extra_order`` fields break ties beyond the track order and are carried in the
    neighbour structs (the batch of the next row, for instance). Rows that do not meet
    ``wanted`` may be left out.
    """
    order = TRACK_ORDER + [c for c in extra_order if c not in TRACK_ORDER]
    return with_neighbours(clean, keys, order, bucket_seconds, wanted)


def neighbour_columns(df: DataFrame) -> DataFrame:
    """Flatten the neighbour structs into the named columns of a neighbour table."""
    return df.select(
        "icao24",
        "time_position",
        "onground",
        "lat",
        "lon",
        "batch_hour",
        F.col(f"{NEXT}.onground").alias("next_onground"),
        F.col(f"{NEXT}.batch_hour").alias("next_batch_hour"),
        F.col(f"{NEXT}.time_position").alias("next_time_position"),
        F.col(f"{PREV}.time_position").alias("previous_time_position"),
    )


def rule_conditions(gap_seconds: int = GAP_SECONDS) -> dict[tuple[str, str], Column]:
    """The four rules as boolean Columns over a frame with ``_prev`` / ``_next``."""
    t = F.col("time_position")
    og = F.col("onground")
    nxt, prv = F.col(NEXT), F.col(PREV)
    airborne = og == F.lit(False)
    return {
        ("departure", "observed"): (og == F.lit(True))
        & (nxt["onground"] == F.lit(False)),
        ("departure", "inferred"): airborne
        & (prv.isNull() | (t - prv["time_position"] > gap_seconds)),
        ("arrival", "observed"): airborne & (nxt["onground"] == F.lit(True)),
        ("arrival", "inferred"): airborne
        & (nxt.isNull() | (nxt["time_position"] - t > gap_seconds)),
    }


def fire_rules(
    df: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    extra: dict[tuple[str, str], Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per track row and rule that fires, in a single pass (no unions).

    ``extra`` adds conditions per rule (the hour conditions of an hourly run).
    Output: kind, rule, icao24, time_position, lat, lon and the ``keep`` columns.
    """
    conds = rule_conditions(gap_seconds)
    labels = []
    for (kind, rule), cond in conds.items():
        if extra and (kind, rule) in extra:
            cond = cond & extra[(kind, rule)]
        labels.append(
            F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(kind).alias("kind"), F.lit(rule).alias("rule")))
        )
    fired = df.select(
        "*", F.explode(F.array_compact(F.array(*labels))).alias("_fired")
    )
    return fired.select(
        F.col("_fired.kind").alias("kind"),
        F.col("_fired.rule").alias("rule"),
        "icao24",
        "time_position",
        "lat",
        "lon",
        *keep,
    )


def track_movements(
    positions: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = 3600
) -> DataFrame:
    """All four rules over whole tracks: kind, rule, icao24, time_position, lat, lon."""
    neigh = track_neighbours(clean_positions(positions), bucket_seconds=bucket_seconds)
    return fire_rules(neigh, gap_seconds)


def airborne_stretches(
    positions: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = 3600
) -> DataFrame:
    """Maximal runs of airborne rows with no gap over ``gap_seconds``.

    A stretch starts at an airborne row whose previous row is missing, not airborne,
    or more than ``gap`` s older; it ends at an airborne row whose next row is
    missing, not airborne, or more than ``gap`` s newer. The two ends are paired by
    a second neighbour pass over the (few) boundary rows, so no per-aircraft group is
    ever collected.
    """
    neigh = track_neighbours(clean_positions(positions), bucket_seconds=bucket_seconds)
    t = F.col("time_position")
    air = F.col("onground") == F.lit(False)
    prv, nxt = F.col(PREV), F.col(NEXT)
    starts = air & (
        prv.isNull()
        | ~F.coalesce(prv["onground"] == F.lit(False), F.lit(False))
        | (t - prv["time_position"] > gap_seconds)
    )
    ends = air & (
        nxt.isNull()
        | ~F.coalesce(nxt["onground"] == F.lit(False), F.lit(False))
        | (nxt["time_position"] - t > gap_seconds)
    )
    marked = neigh.select(
        "icao24",
        "time_position",
        "onground",
        "lat",
        "lon",
        "batch_hour",
        F.coalesce(starts, F.lit(False)).alias("_start"),
        F.coalesce(ends, F.lit(False)).alias("_end"),
        F.coalesce(air, F.lit(False)).alias("_air"),
    )
    # Among exact copies a start must come first and an end last.
    marked = marked.withColumn("_nstart", ~F.col("_start"))
    return _pair_stretch_ends(marked, bucket_seconds)


def _pair_stretch_ends(marked: DataFrame, bucket_seconds: int) -> DataFrame:
    """Pair each stretch start with its end and count the airborne rows between them."""
    counted = with_running_count(
        marked,
        keys=["icao24"],
        order=TRACK_ORDER + ["batch_hour", "_nstart", "_end"],
        flag="_air",
        bucket_seconds=bucket_seconds,
    )
    bounds = counted.where(F.col("_start") | F.col("_end")).select(
        "icao24",
        "time_position",
        "onground",
        "lat",
        "lon",
        "batch_hour",
        "_start",
        "_end",
        "_count",
    )
    # After keeping only boundary rows, every start is followed by its own end (a lone
    # row is both). Look one boundary ahead to pair a start with the next end.
    ordered = with_neighbours(
        bounds,
        ["icao24"],
        TRACK_ORDER + ["batch_hour", "_count", "_start", "_end"],
        bucket_seconds,
    )
    nxt = F.col(NEXT)
    end_time = F.when(F.col("_end"), F.col("time_position")).otherwise(nxt["time_position"])
    end_count = F.when(F.col("_end"), F.col("_count")).otherwise(nxt["_count"])
    return ordered.where(F.col("_start")).select(
        "icao24",
        F.col("time_position").alias("start_time"),
        end_time.alias("end_time"),
        (end_count - F.col("_count") + 1).alias("reports"),
        (end_time - F.col("time_position")).alias("seconds"),
    )


def signal_gaps(
    positions: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = 3600
) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive fixed reports."""
    neigh = track_neighbours(clean_positions(positions), bucket_seconds=bucket_seconds)
    nxt = F.col(NEXT)
    return neigh.where(nxt["time_position"] - F.col("time_position") > gap_seconds).select(
        "icao24",
        F.col("time_position").alias("gap_start"),
        nxt["time_position"].alias("gap_end"),
        (nxt["time_position"] - F.col("time_position")).alias("seconds"),
        F.col("onground").alias("onground_before"),
        nxt["onground"].alias("onground_after"),
    )
