"""Jobs over the stored movement and flight tables: pairing, building and refreshing flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.ids import id_rank
from aerotrack.functions.timekeys import key_to_hour_start
from aerotrack.operators.flights import (
    build_flights,
    flight_candidates as _candidates,
    one_id_per_movement,
    pair_departures,
)
from aerotrack.operators.neighbours import NEXT, with_neighbours
from aerotrack.operators.pairing import DAY_SECONDS, next_at_or_after
from aerotrack.operators.quality import assert_checks, check_rows
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, epoch, flights, movements
from aerotrack.session import fresh_dir
from aerotrack.sources import tables
from aerotrack.sources.tables import FLIGHT_COLUMNS

# Columns a stored flight must always fill (all but the aircraft address).
FLIGHT_NOT_NULL = FLIGHT_COLUMNS[1:]
FLIGHT_KEY = ("icao24", "departure_time_ts")


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct departure time with the aircraft's earliest arrival at or after it, or null."""
    moves = movements(spark, data_dir)
    deps = moves.where(F.col("kind") == "departure").select(
        "icao24", F.col("time_position").alias("departure_time_ts")
    ).distinct()
    arrs = moves.where(F.col("kind") == "arrival").select(
        "icao24", F.col("time_position").alias("arrival_time_ts")
    ).distinct()
    paired = next_at_or_after(deps, arrs, ["icao24"], "departure_time_ts", "arrival_time_ts")
    return paired.select(
        "icao24", "departure_time_ts", F.col("_match.time").alias("arrival_time_ts")
    )


def _pending(spark: SparkSession, data_dir: str, kind: str, flight_time: str) -> DataFrame:
    table = tables.departures if kind == "departure" else tables.arrivals
    rows = table(spark, data_dir)
    done = flights(spark, data_dir).select(
        "icao24", F.col(flight_time).alias("time_position")
    ).distinct()
    return rows.join(done, ["icao24", "time_position"], "left_anti").select(
        *tables.MOVEMENT_COLUMNS
    )


def pending_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures not yet turned into a flight (no flight with that aircraft and departure time)."""
    return _pending(spark, data_dir, "departure", "departure_time_ts")


def pending_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals not yet used as a flight's arrival."""
    return _pending(spark, data_dir, "arrival", "arrival_time_ts")


def flight_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every departure's pairing before the airport filters, with the reason it is not a flight."""
    return _candidates(movements(spark, data_dir), airports(spark, data_dir))


def flight_checks(flights_df: DataFrame, table_name: str = "flights") -> DataFrame:
    """The flight table's key and non-null checks."""
    return check_rows(flights_df, table_name, not_null=FLIGHT_NOT_NULL, unique=[FLIGHT_KEY])


def flight_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flight table in full from the stored movements, write it, check it, read it back."""
    built = build_flights(movements(spark, data_dir), airports(spark, data_dir))
    path = fresh_dir(spark, "flight_table")
    built.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    assert_checks(flight_checks(table))
    return table


def new_flights(moves: DataFrame, airports_df: DataFrame, current: DataFrame) -> DataFrame:
    """Flights whose departure the flight table does not hold yet; arrivals are never filtered."""
    held = current.select(
        "icao24", F.col("departure_time_ts").alias("time_position")
    ).distinct()
    deps = moves.where(F.col("kind") == "departure").join(
        held, ["icao24", "time_position"], "left_anti"
    )
    arrs = moves.where(F.col("kind") == "arrival")
    return build_flights(deps.unionByName(arrs), airports_df)


def refresh_flight_table(
    spark: SparkSession, table_path: str, moves: DataFrame, airports_df: DataFrame, name: str
) -> DataFrame:
    """Append the new flights to the table at ``table_path``; returns the appended rows."""
    fresh = new_flights(moves, airports_df, spark.read.parquet(table_path))
    staged = fresh_dir(spark, name)
    fresh.write.parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(table_path)
    return appended


def flight_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a copy of the flight table the flights whose departure it lacks; a rerun adds nothing."""
    table_path = fresh_dir(spark, "flight_table")
    tables.ensure_flight_table(spark, table_path)
    flights(spark, data_dir).write.mode("append").parquet(table_path)
    moves = movements(spark, data_dir)
    apt = airports(spark, data_dir)
    appended = refresh_flight_table(spark, table_path, moves, apt, "flight_refresh")
    again = new_flights(moves, apt, spark.read.parquet(table_path))
    if again.limit(1).count():
        raise RuntimeError("a second refresh would append rows again")
    return appended


# Flights arriving within this many seconds of the cut-off may still gain an
# earlier, later-reported signal-loss arrival, so they are held back.
HOLD_BACK_SECONDS = 3600
CUTOFF = "2026-05-10 12:00:00"


def flights_before_cutoff(moves: DataFrame, airports_df: DataFrame, cutoff_epoch: int) -> DataFrame:
    """Flights from movements reported before the cut-off, holding back late arrivals."""
    start = F.unix_seconds(key_to_hour_start("batch_hour"))
    seen = moves.where(start < cutoff_epoch)
    built = build_flights(seen, airports_df)
    return built.where(F.col("arrival_time_ts") < cutoff_epoch - HOLD_BACK_SECONDS)


def flight_arrival_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights as of 2026-05-10 12:00 UTC, holding back those that could still change."""
    return flights_before_cutoff(
        movements(spark, data_dir), airports(spark, data_dir), epoch(CUTOFF)
    )


COMPARE_BEFORE = "2026-05-10 00:00:00"
_COMPARE_COLS = ["icao24", "departure_time_ts", "arrival_time_ts", "departure_id", "arrival_id"]


def flight_table_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights against a rebuild over the same day: tuples found on one side only."""
    built = build_flights(movements(spark, data_dir), airports(spark, data_dir)).where(
        F.col("departure_time_ts") < epoch(COMPARE_BEFORE)
    ).select(*_COMPARE_COLS)
    stored = flights(spark, data_dir).select(*_COMPARE_COLS)
    only_stored = stored.subtract(built).select(F.lit("stored_only").alias("side"), "*")
    only_built = built.subtract(stored).select(F.lit("built_only").alias("side"), "*")
    return only_stored.unionByName(only_built)


def shared_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals that several departures pair with, the source of repeated flights."""
    pairs = pair_departures(one_id_per_movement(movements(spark, data_dir)))
    return (
        pairs.where(F.col("arrival_time_ts").isNotNull())
        .groupBy("icao24", "arrival_time_ts")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.min("departure_time_ts").alias("first_departure"),
            F.max("departure_time_ts").alias("last_departure"),
        )
        .where("departures > 1")
    )


def double_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive departures of one aircraft with no arrival between them."""
    moves = one_id_per_movement(movements(spark, data_dir))
    deps = moves.where(F.col("kind") == "departure").select("icao24", "time_position", "id")
    arrs = moves.where(F.col("kind") == "arrival").select(
        "icao24", F.col("time_position").alias("arrival_time")
    )
    nxt = with_neighbours(deps, ["icao24"], ["time_position", "id"], DAY_SECONDS)
    nxt = nxt.where(F.col(NEXT).isNotNull()).select(
        "icao24",
        F.col("time_position").alias("first_departure"),
        F.col(f"{NEXT}.time_position").alias("second_departure"),
        F.col("id").alias("first_id"),
        F.col(f"{NEXT}.id").alias("second_id"),
    )
    paired = next_at_or_after(nxt, arrs, ["icao24"], "first_departure", "arrival_time")
    arrival = F.col("_match.time")
    return paired.where(arrival.isNull() | (arrival >= F.col("second_departure"))).select(
        "icao24",
        "first_departure",
        "second_departure",
        (F.col("second_departure") - F.col("first_departure")).alias("seconds"),
        "first_id",
        "second_id",
    )


def raw_flights_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the five declared checks on the raw departure-arrival pairing."""
    raw = raw_flights(spark, data_dir)
    report = check_rows(
        raw,
        "raw_flights",
        not_null=["departure_time_ts", "arrival_time_ts"],
        unique=[("icao24",), ("icao24", "departure_time_ts"), ("icao24", "arrival_time_ts")],
    )
    return report.select("check_name", "columns", "violations", "failed")


def aircraft_last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's latest stored movement; on equal times an arrival wins, then the smallest id."""
    moves = movements(spark, data_dir).select("icao24", "kind", "time_position", "id").distinct()
    pick = F.struct(
        (-F.col("time_position")).alias("neg_time"),
        (F.col("kind") != "arrival").alias("not_arrival"),
        id_rank("id").alias("rank"),
        F.col("kind").alias("kind"),
        F.col("time_position").alias("time_position"),
        F.col("id").alias("id"),
    )
    best = moves.groupBy("icao24").agg(
        F.min(pick).alias("_b"), F.count(F.lit(1)).alias("movements")
    )
    return best.select(
        "icao24",
        F.col("_b.kind").alias("kind"),
        F.col("_b.time_position").alias("time_position"),
        F.col("_b.id").alias("id"),
        "movements",
    )


def movement_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movement tables without the repeats left by hours loaded twice."""
    return movements(spark, data_dir).select(
        "kind", "icao24", "time_position", "id", "batch_hour"
    ).distinct()



# Reference SQL (DuckDB) for the jobs above: range joins with MIN for the pairing.
RAW_FLIGHTS_SQL = """
WITH d AS (SELECT DISTINCT icao24, time_position AS t FROM departures),
     a AS (SELECT DISTINCT icao24, time_position AS t FROM arrivals)
SELECT d.icao24, d.t AS departure_time_ts, min(a.t) AS arrival_time_ts
FROM d LEFT JOIN a ON a.icao24 = d.icao24 AND a.t >= d.t
GROUP BY d.icao24, d.t
"""

PENDING_DEPARTURES_SQL = """
SELECT icao24, time_position, id, batch_hour FROM departures d
WHERE NOT EXISTS (SELECT 1 FROM flights f
                  WHERE f.icao24 = d.icao24 AND f.departure_time_ts = d.time_position)
"""

PENDING_ARRIVALS_SQL = """
SELECT icao24, time_position, id, batch_hour FROM arrivals a
WHERE NOT EXISTS (SELECT 1 FROM flights f
                  WHERE f.icao24 = a.icao24 AND f.arrival_time_ts = a.time_position)
"""

FLIGHT_TABLE_BUILD_SQL = f"""
WITH {S.STORED_MOVES}, {S.flights_from('one_id')}
SELECT * FROM fl
"""

FLIGHT_CANDIDATES_SQL = f"""
WITH {S.STORED_MOVES}, {S.flights_from('one_id')}
SELECT p.icao24, d AS departure_time_ts, did AS departure_id, p.a AS arrival_time_ts, aid AS arrival_id,
  CASE WHEN p.a IS NULL THEN 'open'
       WHEN da.id IS NULL OR aa.id IS NULL THEN 'unknown_facility'
       WHEN da.id = aa.id THEN 'same_facility' ELSE 'ok' END AS status
FROM pairs p
LEFT JOIN served da ON da.id = TRY_CAST(did AS BIGINT)
LEFT JOIN served aa ON aa.id = TRY_CAST(aid AS BIGINT)
"""

FLIGHT_INCREMENTAL_REFRESH_SQL = f"""
WITH {S.STORED_MOVES},
fresh AS (
  SELECT * FROM one_id o WHERE kind = 'arrival' OR NOT EXISTS (
    SELECT 1 FROM flights f WHERE f.icao24 = o.icao24 AND f.departure_time_ts = o.time_position)
), {S.flights_from('fresh')}
SELECT * FROM fl
"""

FLIGHT_ARRIVAL_CUTOFF_SQL = f"""
WITH smv AS (
  SELECT * FROM (SELECT 'departure' AS kind, * FROM departures UNION ALL SELECT 'arrival', * FROM arrivals)
  WHERE strptime(batch_hour, '%Y-%m-%d-%H') < TIMESTAMP '{CUTOFF}'
), one_id AS (
  SELECT kind, icao24, time_position,
         arg_min(id, (TRY_CAST(id AS BIGINT) IS NULL, TRY_CAST(id AS BIGINT), id)) AS id
  FROM smv GROUP BY kind, icao24, time_position
), {S.flights_from('one_id')}
SELECT * FROM fl WHERE arrival_time_ts < epoch(TIMESTAMP '{CUTOFF}') - {HOLD_BACK_SECONDS}
"""

FLIGHT_TABLE_COMPARE_SQL = f"""
WITH {S.STORED_MOVES}, {S.flights_from('one_id')},
built AS (SELECT DISTINCT icao24, departure_time_ts, arrival_time_ts, departure_id, arrival_id FROM fl
          WHERE departure_time_ts < epoch(TIMESTAMP '{COMPARE_BEFORE}')),
stored AS (SELECT DISTINCT icao24, departure_time_ts, arrival_time_ts, departure_id, arrival_id FROM flights)
SELECT 'stored_only' AS side, * FROM (SELECT * FROM stored EXCEPT SELECT * FROM built)
UNION ALL
SELECT 'built_only', * FROM (SELECT * FROM built EXCEPT SELECT * FROM stored)
"""

SHARED_ARRIVALS_SQL = f"""
WITH {S.STORED_MOVES}, {S.flights_from('one_id')}
SELECT icao24, a AS arrival_time_ts, count(*) AS departures, min(d) AS first_departure,
       max(d) AS last_departure
FROM pairs WHERE a IS NOT NULL GROUP BY icao24, a HAVING count(*) > 1
"""

DOUBLE_DEPARTURES_SQL = f"""
WITH {S.STORED_MOVES},
d AS (
  SELECT icao24, time_position AS d1, id AS first_id,
         lead(time_position) OVER w AS d2, lead(id) OVER w AS second_id
  FROM one_id WHERE kind = 'departure'
  WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)
)
SELECT icao24, d1 AS first_departure, d2 AS second_departure, d2 - d1 AS seconds, first_id, second_id
FROM d WHERE d2 IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM one_id a WHERE a.kind = 'arrival' AND a.icao24 = d.icao24
    AND a.time_position >= d1 AND a.time_position < d2)
"""

RAW_FLIGHTS_QUALITY_SQL = f"""
WITH raw AS ({RAW_FLIGHTS_SQL})
SELECT check_name, columns, violations, violations > 0 AS failed FROM (
  SELECT 'unique' AS check_name, 'icao24' AS columns,
    (SELECT count(*) FROM (SELECT icao24 FROM raw WHERE icao24 IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'not_null', 'departure_time_ts', (SELECT count(*) FROM raw WHERE departure_time_ts IS NULL)
  UNION ALL SELECT 'not_null', 'arrival_time_ts', (SELECT count(*) FROM raw WHERE arrival_time_ts IS NULL)
  UNION ALL SELECT 'unique', 'icao24,departure_time_ts',
    (SELECT count(*) FROM (SELECT 1 FROM raw WHERE icao24 IS NOT NULL AND departure_time_ts IS NOT NULL
                           GROUP BY icao24, departure_time_ts HAVING count(*) > 1))
  UNION ALL SELECT 'unique', 'icao24,arrival_time_ts',
    (SELECT count(*) FROM (SELECT 1 FROM raw WHERE icao24 IS NOT NULL AND arrival_time_ts IS NOT NULL
                           GROUP BY icao24, arrival_time_ts HAVING count(*) > 1))
)
"""

AIRCRAFT_LAST_STATE_SQL = """
WITH m AS (
  SELECT DISTINCT * FROM (
    SELECT 'departure' AS kind, icao24, time_position, id FROM departures
    UNION ALL SELECT 'arrival', icao24, time_position, id FROM arrivals)
), k AS (
  SELECT *, (-time_position, kind <> 'arrival', TRY_CAST(id AS BIGINT) IS NULL,
             TRY_CAST(id AS BIGINT), id) AS key FROM m
)
SELECT icao24, arg_min(kind, key) AS kind, arg_min(time_position, key) AS time_position,
       arg_min(id, key) AS id, count(*) AS movements
FROM k GROUP BY icao24
"""

MOVEMENT_DEDUP_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'departure' AS kind, icao24, time_position, id, batch_hour FROM departures
  UNION ALL SELECT 'arrival', icao24, time_position, id, batch_hour FROM arrivals)
"""
