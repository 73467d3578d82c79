"""Keep the movement and flight tables up to date from landed hourly CSV files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import key_to_hour_start
from aerotrack.plans.common import airports, flights
from aerotrack.plans.flights import new_flights
from aerotrack.plans.hourly import (
    STORED_PARTITION,
    hour_key_of,
    hour_of,
    movements_of_lines,
    read_movement_table,
    stored_movement_table,
    write_movement_hour,
)
from aerotrack.session import fresh_dir, use_utc
from aerotrack.sources import tables
from aerotrack.sources.hourfiles import hour_files, read_hour_files, store_lines

FLIGHT_TABLE_DDL = f"{tables.FLIGHT_DDL}, refresh_hour string"


def load_landed_hours(
    spark: SparkSession,
    landed: str,
    airports_df: DataFrame,
    movement_table: str,
    flight_table: str,
    hours: Collection[str] | None = None,
) -> DataFrame:
    """Run every landed hour whose previous hour has landed too; gives the flights appended.

    For each hour, in order, only its own and the previous hour's files are read. The hour's
    movements replace those stored for it; then the flights that the table lacks are appended
    under ``refresh_hour``. A run that failed half-way can be started again, and a second run
    appends nothing. ``hours`` limits the run, for a job that is started every hour.
    """
    files = hour_files(spark, landed)
    appended = fresh_dir(spark, "appended_flights")
    spark.createDataFrame([], tables.FLIGHT_DDL).write.parquet(f"{appended}/refresh_hour={STORED_PARTITION}")
    tables.ensure_flight_table(spark, f"{flight_table}/refresh_hour={STORED_PARTITION}")
    for hour in files:
        before = hour_key_of(hour_of(hour) - 1)
        if before not in files or (hours is not None and hour not in hours):
            continue
        lines = read_hour_files(spark, files[before] + files[hour])
        moves = movements_of_lines(spark, lines, airports_df, hour, fresh_dir(spark, "position_lines_scan"))
        write_movement_hour(moves, movement_table, hour)
        current = spark.read.schema(FLIGHT_TABLE_DDL).parquet(flight_table)
        # The new rows are stored first: the table that they depend on is about to change.
        fresh = f"{appended}/refresh_hour={hour}"
        new_flights(read_movement_table(spark, movement_table), airports_df, current).write.parquet(fresh)
        spark.read.schema(tables.FLIGHT_DDL).parquet(fresh).write.mode("append").parquet(
            f"{flight_table}/refresh_hour={hour}"
        )
    return spark.read.schema(FLIGHT_TABLE_DDL).parquet(appended)


def landed_files_to_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lines as hourly files, loaded into copies of the movement and flight tables."""
    use_utc(spark)
    landed, flight_table = fresh_dir(spark, "landed"), fresh_dir(spark, "flight_table")
    lines = tables.read_table(spark, data_dir, "position_lines")
    store_lines(lines.where(key_to_hour_start(F.regexp_extract("file_name", r"([^/_]*)_[^/]*$", 1)).isNotNull()), landed)
    flights(spark, data_dir).write.parquet(f"{flight_table}/refresh_hour={STORED_PARTITION}")
    table = stored_movement_table(spark, data_dir)
    return load_landed_hours(spark, landed, airports(spark, data_dir), table, flight_table)
