"""Rebuild the movement and flight tables over many days in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import hour_index_key
from aerotrack.operators.flight_history import first_known_flights
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, present_hours
from aerotrack.plans.hourly import per_run_movements, read_movement_table
from aerotrack.session import fresh_dir, use_utc
from aerotrack.sources import tables


def rebuild_tables(
    spark: SparkSession, pos: DataFrame, airports_df: DataFrame, movement_table: str, flight_table: str
) -> DataFrame:
    """Replace both tables by what hourly runs over all of ``pos`` would leave; gives the flights.

    Runs go from the first hour with reports to the last one. Movements are stored under the
    run that reported them, flights under the refresh that appended them. The flights are
    built from the stored movements, so a failed run can be started again as it is.
    """
    last = present_hours(pos).agg(hour_index_key(F.max("_h"))).first()[0]
    runs = per_run_movements(pos, airports_df).where(F.col("batch_hour") <= F.lit(last))
    # An hour's movements meet in one task, so that each hour has one file for each kind.
    runs.repartition("batch_hour", "kind").write.mode("overwrite").partitionBy("batch_hour", "kind").parquet(
        movement_table
    )
    found = first_known_flights(read_movement_table(spark, movement_table), airports_df)
    found.repartition("refresh_hour").write.mode("overwrite").partitionBy("refresh_hour").parquet(flight_table)
    return spark.read.schema(f"{tables.FLIGHT_DDL}, refresh_hour string").parquet(flight_table)


def hourly_flight_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights of all archived days, each with the hour whose refresh would have appended it."""
    use_utc(spark)
    archive = tables.read_table(spark, data_dir, "position_archive")
    return rebuild_tables(
        spark, archive, airports(spark, data_dir), fresh_dir(spark, "movements"), fresh_dir(spark, "flight_table")
    )


# Reference SQL (DuckDB): the flight table is built anew from all that is known at each hour.
HOURLY_FLIGHT_BACKFILL_SQL = f"""
WITH prow AS (SELECT icao24, time_position, onground, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon,
                     CAST(floor(epoch(poll_time) / 3600) AS BIGINT) AS bh FROM position_archive),
phours AS (SELECT DISTINCT bh AS h FROM prow),
{S.hourly_sql('prow', 'phours', per_run=True, own=False)},
hrs AS (SELECT DISTINCT batch_hour AS h FROM hourly),
known AS (
  SELECT kind, h || ' ' || icao24 AS icao24, time_position,
         arg_min(id, (TRY_CAST(id AS BIGINT) IS NULL, TRY_CAST(id AS BIGINT), id)) AS id
  FROM hourly JOIN hrs ON batch_hour <= h GROUP BY kind, h, hourly.icao24, time_position
),
{S.flights_from('known')}
SELECT * REPLACE (split_part(icao24, ' ', 2) AS icao24), split_part(icao24, ' ', 1) AS refresh_hour FROM fl
QUALIFY row_number() OVER (PARTITION BY split_part(icao24, ' ', 2), departure_time_ts ORDER BY icao24) = 1
"""
