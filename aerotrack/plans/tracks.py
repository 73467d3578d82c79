"""Jobs over whole position tracks (no hour conditions).

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import hour_index_key, key_to_hour_index
from aerotrack.operators import tracks as T
from aerotrack.operators.neighbours import NEXT
from aerotrack.operators.sizing import broadcast_if_small
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import positions, present_hours


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with a fix time, narrowed to icao24, time, ground flag, lon, lat and batch hour."""
    return T.clean_positions(positions(spark, data_dir))


def track_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fixed report with the next row's flag, batch and time and the previous row's time."""
    clean = T.clean_positions(positions(spark, data_dir))
    return T.neighbour_columns(T.track_neighbours(clean))


def track_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four movement rules in one pass: kind, rule, icao24, time_position, lat, lon."""
    return T.track_movements(positions(spark, data_dir))


def _rule(spark: SparkSession, data_dir: str, kind: str, rule: str) -> DataFrame:
    moves = T.track_movements(positions(spark, data_dir))
    return moves.where((F.col("kind") == kind) & (F.col("rule") == rule)).select(
        "icao24", "time_position", "lat", "lon"
    )


def departures_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-offs seen from the ground: the last ground report before an airborne one."""
    return _rule(spark, data_dir, "departure", "observed")


def departures_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """First airborne report of a track or after more than 900 s of silence."""
    return _rule(spark, data_dir, "departure", "inferred")


def arrivals_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings: the last airborne report before a ground report."""
    return _rule(spark, data_dir, "arrival", "observed")


def arrivals_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal-loss arrivals: airborne, then over 900 s of silence or the end of the data."""
    return _rule(spark, data_dir, "arrival", "inferred")


def airborne_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of airborne reports ended by ground reports or more than 900 s of silence."""
    return T.airborne_stretches(positions(spark, data_dir))


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences over 900 s between consecutive fixed reports of one aircraft."""
    return T.signal_gaps(positions(spark, data_dir))


def movement_owner_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly run that reports each whole-track movement, and whether it can run.

    Observed rules belong to the next row's batch, inferred departures to their own,
    inferred arrivals to the batch after their own. A run can report when its hour
    and the hour before have rows; an observed rule also needs its next row at most
    one batch later.
    """
    pos = positions(spark, data_dir)
    clean = T.clean_positions(pos)
    neigh = T.track_neighbours(clean)
    fired = T.fire_rules(neigh, keep=("batch_hour", NEXT))
    b = key_to_hour_index("batch_hour")
    nb = key_to_hour_index(F.col(NEXT)["batch_hour"])
    owner = (
        F.when(F.col("rule") == "observed", nb)
        .when(F.col("kind") == "departure", b)
        .otherwise(b + 1)
    )
    fired = fired.withColumn("_owner", owner).withColumn("_b", b).withColumn("_nb", nb)
    hours = broadcast_if_small(present_hours(pos))
    have = hours.select(F.col("_h").alias("_owner"), F.lit(True).alias("_has_owner"))
    have_prev = hours.select(
        (F.col("_h") + 1).alias("_owner"), F.lit(True).alias("_has_prev")
    )
    out = fired.join(have, "_owner", "left").join(have_prev, "_owner", "left")
    ok = F.coalesce(F.col("_has_owner"), F.lit(False)) & F.coalesce(
        F.col("_has_prev"), F.lit(False)
    )
    ok = ok & F.when(F.col("rule") == "observed", F.col("_nb") <= F.col("_b") + 1).otherwise(
        F.lit(True)
    )
    return out.select(
        "kind",
        "rule",
        "icao24",
        "time_position",
        hour_index_key("_owner").alias("owner_hour"),
        F.coalesce(ok, F.lit(False)).alias("reportable"),
    )


# Reference SQL (DuckDB) for the jobs above.
CLEAN_POSITIONS_SQL = f"""
SELECT icao24, time_position, onground, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat,
       {S.hour_of_ts('poll_time')} AS batch_hour
FROM positions WHERE time_position IS NOT NULL
"""

TRACK_NEIGHBOURS_SQL = f"""
WITH {S.TRACKS}
SELECT icao24, time_position, onground, lat, lon, batch_hour, next_og AS next_onground,
       next_batch AS next_batch_hour, next_t AS next_time_position, prev_t AS previous_time_position
FROM nb
"""

TRACK_MOVEMENTS_SQL = f"""
WITH {S.TRACKS}, {S.MOVES}
SELECT kind, rule, icao24, time_position, lat, lon FROM mv
"""


def _rule_sql(kind: str, rule: str) -> str:
    return f"""
WITH {S.TRACKS}, {S.MOVES}
SELECT icao24, time_position, lat, lon FROM mv WHERE kind = '{kind}' AND rule = '{rule}'
"""


DEPARTURES_OBSERVED_SQL = _rule_sql("departure", "observed")
DEPARTURES_INFERRED_SQL = _rule_sql("departure", "inferred")
ARRIVALS_OBSERVED_SQL = _rule_sql("arrival", "observed")
ARRIVALS_INFERRED_SQL = _rule_sql("arrival", "inferred")

SIGNAL_GAPS_SQL = f"""
WITH {S.TRACKS}
SELECT icao24, time_position AS gap_start, next_t AS gap_end, next_t - time_position AS seconds,
       onground AS onground_before, next_og AS onground_after
FROM nb WHERE next_t - time_position > 900
"""

# A stretch starts where an airborne row does not continue the previous row and ends
# where the next row does not continue it; the i-th start pairs with the i-th end.
AIRBORNE_STRETCHES_SQL = f"""
WITH {S.TRACKS},
marked AS (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY {S.TRACK_ORDER}) AS rn,
         onground = false AND (prev_t IS NULL OR prev_og IS DISTINCT FROM false OR time_position - prev_t > 900) AS is_start,
         onground = false AND (next_t IS NULL OR next_og IS DISTINCT FROM false OR next_t - time_position > 900) AS is_end
  FROM nb
),
starts AS (SELECT icao24, time_position, rn, row_number() OVER (PARTITION BY icao24 ORDER BY rn) AS k FROM marked WHERE is_start),
ends AS (SELECT icao24, time_position, rn, row_number() OVER (PARTITION BY icao24 ORDER BY rn) AS k FROM marked WHERE is_end)
SELECT s.icao24, s.time_position AS start_time, e.time_position AS end_time,
       e.rn - s.rn + 1 AS reports, e.time_position - s.time_position AS seconds
FROM starts s JOIN ends e ON s.icao24 = e.icao24 AND s.k = e.k
"""

MOVEMENT_OWNER_HOUR_SQL = f"""
WITH {S.TRACKS}, {S.MOVES},
hours AS (SELECT DISTINCT {S.hour_of_ts('poll_time')} AS h FROM positions),
owned AS (
  SELECT *,
    CASE WHEN rule = 'observed' THEN next_batch
         WHEN kind = 'departure' THEN batch_hour
         ELSE strftime(strptime(batch_hour, '%Y-%m-%d-%H') + INTERVAL 1 HOUR, '%Y-%m-%d-%H') END AS owner_hour
  FROM mv
)
SELECT kind, rule, icao24, time_position, owner_hour,
  coalesce(owner_hour IN (SELECT h FROM hours)
    AND strftime(strptime(owner_hour, '%Y-%m-%d-%H') - INTERVAL 1 HOUR, '%Y-%m-%d-%H') IN (SELECT h FROM hours)
    AND (rule <> 'observed' OR strptime(next_batch, '%Y-%m-%d-%H') <= strptime(batch_hour, '%Y-%m-%d-%H') + INTERVAL 1 HOUR),
    false) AS reportable
FROM owned
"""
