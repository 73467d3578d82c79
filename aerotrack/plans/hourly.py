"""The hourly movement job, its one-pass backfill, table loads and the hour-by-hour replay.

Movement tables are stored partitioned by ``batch_hour``. Loading an hour overwrites
that hour's partition folder itself, so reloading never duplicates it and an empty
result still clears the hour.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import file_hour_key, hour_index_key
from aerotrack.operators.movements import hourly_movements, runnable_hours
from aerotrack.operators.tracks import clean_positions
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, poll_between, positions, present_hours
from aerotrack.plans.flights import new_flights
from aerotrack.session import checkpointed, fresh_dir, use_utc
from aerotrack.sources import tables
from aerotrack.sources.csvfiles import parse_position_lines
from aerotrack.sources.files import list_files
from aerotrack.sources.snapshots import flatten_snapshots

MOVEMENT_TABLE_COLUMNS = ["kind", "icao24", "time_position", "id", "batch_hour"]


def hour_of(key: str) -> int:
    """Hour index (hours since the epoch) of ``YYYY-MM-DD-HH``."""
    dt = datetime.strptime(key, "%Y-%m-%d-%H").replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) // 3600


def hour_key_of(hour: int) -> str:
    """``YYYY-MM-DD-HH`` of an hour index."""
    return datetime.fromtimestamp(hour * 3600, tz=timezone.utc).strftime("%Y-%m-%d-%H")


def extract_hour(pos: DataFrame, airports_df: DataFrame, hour: int) -> DataFrame:
    """Movements the hourly job reports for ``hour`` (an hour index) from batches hour-1 and hour.

    Only the two batches are read: the poll-time range reaches the Parquet scan.
    """
    window = poll_between(pos, (hour - 1) * 3600, (hour + 1) * 3600)
    present = present_hours(window)
    return hourly_movements(clean_positions(window), present, airports_df, runs=[hour]).drop(
        "distance_km"
    )


def write_movement_hour(df: DataFrame, table: str, hour_key: str) -> None:
    """Overwrite one hour of a movement table (folder ``batch_hour=<hour>``), even with no rows."""
    (
        df.where(F.col("batch_hour") == hour_key)
        .drop("batch_hour")
        .write.mode("overwrite")
        .partitionBy("kind")
        .parquet(f"{table}/batch_hour={hour_key}")
    )


def read_movement_table(spark: SparkSession, table: str) -> DataFrame:
    schema = "icao24 string, time_position bigint, id string, batch_hour string, kind string"
    return spark.read.schema(schema).parquet(table).select(*MOVEMENT_TABLE_COLUMNS)


# The hour the single-hour jobs run for.
EXTRACTION_HOUR = "2026-05-11-12"


def hourly_movement_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job for 2026-05-11 12 UTC; its output hour is written and read back."""
    pos = positions(spark, data_dir)
    moves = extract_hour(pos, airports(spark, data_dir), hour_of(EXTRACTION_HOUR))
    table = fresh_dir(spark, "movements")
    write_movement_hour(moves, table, EXTRACTION_HOUR)
    return read_movement_table(spark, table)


def backfill_movements(pos: DataFrame, airports_df: DataFrame) -> DataFrame:
    """All hourly runs in one pass: one row per kind, icao24, time_position, with its batch hour."""
    return hourly_movements(clean_positions(pos), present_hours(pos), airports_df).drop(
        "distance_km"
    )


def write_movements_by_hour(df: DataFrame, table: str, runs: DataFrame) -> None:
    """Replace the movements of all hours in ``runs`` (``_run``, hour indexes); other hours stay.

    A run that finds nothing for an hour clears what an earlier one stored there.
    """
    spark = df.sparkSession
    before = set(list_files(spark, table))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_hour", "kind")
        .parquet(table)
    )
    # Files that are still there belong to an hour and kind without new movements.
    left = before & set(list_files(spark, table))
    kept = {re.search(r"/batch_hour=([^/]+)/kind=([^/]+)/", f.path).groups() for f in left}
    if kept:
        ran = {r.h for r in runs.select(hour_index_key("_run").alias("h")).collect()}
        nothing = spark.createDataFrame([], df.drop("batch_hour", "kind").schema)
        for hour, kind in sorted(kept):
            if hour in ran:
                nothing.write.mode("overwrite").parquet(f"{table}/batch_hour={hour}/kind={kind}")


def backfill_hours(pos: DataFrame, airports_df: DataFrame, table: str) -> None:
    """Run every hour of ``pos`` in one pass and replace these hours in the movement table."""
    write_movements_by_hour(backfill_movements(pos, airports_df), table, runnable_hours(present_hours(pos)))


def movement_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of the position day recomputed in one pass, written by batch hour."""
    table = fresh_dir(spark, "movements")
    backfill_hours(positions(spark, data_dir), airports(spark, data_dir), table)
    return read_movement_table(spark, table)


def stored_movement_table(spark: SparkSession, data_dir: str) -> str:
    """Copy the stored departure and arrival tables into a table partitioned by batch hour."""
    table = fresh_dir(spark, "movements")
    stored = tables.movements(spark, data_dir).select(*MOVEMENT_TABLE_COLUMNS)
    stored.write.partitionBy("batch_hour", "kind").parquet(table)
    return table


LOAD_HOUR = "2026-05-11-12"


def movement_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one hour into the movement tables twice; the second load changes nothing."""
    use_utc(spark)
    table = stored_movement_table(spark, data_dir)
    moves = extract_hour(positions(spark, data_dir), airports(spark, data_dir), hour_of(LOAD_HOUR))
    moves = checkpointed(spark, moves.withColumn("batch_hour", F.lit(LOAD_HOUR)))
    write_movement_hour(moves, table, LOAD_HOUR)
    write_movement_hour(moves, table, LOAD_HOUR)
    return read_movement_table(spark, table)


def per_run_movements(pos: DataFrame, airports_df: DataFrame) -> DataFrame:
    """What each hourly run reports, run by run (the same movement may appear in two runs).

    A run needs rows in the hour before; its own hour may have none, as after an outage.
    """
    return hourly_movements(
        clean_positions(pos), present_hours(pos), airports_df, per_run=True, own=False
    ).drop("distance_km")


# Partition of the replay's flight table that holds the flights stored before it.
STORED_PARTITION = "stored"


def hourly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the position day hour by hour: load the hour, then refresh the flight table.

    Each hour's movements come from one pass over all runs; then, in hour order, the
    hour is loaded into the movement table and the flights whose departure the flight
    table lacks are appended. The flight table is partitioned by the refresh that
    wrote its rows, so each refresh is a single write and the state one hour leaves is
    exactly what the next hour reads.
    """
    pos = positions(spark, data_dir)
    apt = airports(spark, data_dir)
    runs = checkpointed(spark, per_run_movements(pos, apt))
    # The replay steps through the hours of the days with reports: a few dozen values, not data.
    present = present_hours(pos)
    days = present.select(F.floor(F.col("_h") / 24).alias("_day")).distinct()
    runnable = runnable_hours(present, own=False).withColumn("_day", F.floor(F.col("_run") / 24))
    runnable = runnable.join(days, "_day", "left_semi").select(hour_index_key("_run").alias("h"))
    hours = sorted(r.h for r in runnable.collect())
    table = stored_movement_table(spark, data_dir)
    flight_table = fresh_dir(spark, "flight_table")
    tables.ensure_flight_table(spark, f"{flight_table}/refresh_hour={STORED_PARTITION}")
    tables.flights(spark, data_dir).write.mode("append").parquet(
        f"{flight_table}/refresh_hour={STORED_PARTITION}"
    )
    schema = new_flights_schema(spark, data_dir)
    for h in hours:
        write_movement_hour(runs, table, h)
        moves = read_movement_table(spark, table)
        current = spark.read.schema(schema).parquet(flight_table)
        fresh = new_flights(moves, apt, current.drop("refresh_hour"))
        fresh.write.mode("overwrite").parquet(f"{flight_table}/refresh_hour={h}")
    out = spark.read.schema(schema).parquet(flight_table)
    return out.where(F.col("refresh_hour") != STORED_PARTITION)


def new_flights_schema(spark: SparkSession, data_dir: str):
    return tables.with_fields(tables.flights(spark, data_dir).schema, ("refresh_hour", "string"))


CSV_HOUR = "2026-05-12-01"


def movements_of_lines(
    spark: SparkSession, lines: DataFrame, airports_df: DataFrame, hour: str, scan: str, previous: bool = True
) -> DataFrame:
    """What the run for ``hour`` reports from landed CSV lines of that hour and the one before.

    ``lines`` holds file_name, line_no and line; a line's batch comes from its file's name.
    Lines are parsed once and stored under ``scan``, good ones beside those that do not parse
    (with file name, line number and problem). ``previous`` tells whether the hour before has
    a file; without one the run reports nothing.
    """
    run = hour_of(hour)
    parsed = parse_position_lines(lines).withColumn(
        "status", F.when(F.col("problem").isNull(), "good").otherwise("quarantined")
    )
    parsed.write.partitionBy("status").parquet(scan)
    good = spark.read.schema(parsed.schema).parquet(scan).where(F.col("status") == "good")
    clean = good.where(F.col("time_position").isNotNull()).select(
        "icao24", "time_position", "onground", "lon", "lat", "batch_hour"
    )
    present = spark.createDataFrame([(run - 1,)] if previous else [], "_h bigint")
    return hourly_movements(clean, present, airports_df, runs=[run]).drop("distance_km")


def csv_hour_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly job as landed: the lines of the current and the previous hour's CSV files."""
    use_utc(spark)
    before = hour_key_of(hour_of(CSV_HOUR) - 1)
    lines = tables.read_table(spark, data_dir, "position_lines")
    two_files = lines.where(file_hour_key("file_name").isin(CSV_HOUR, before))
    previous = not lines.where(file_hour_key("file_name") == before).isEmpty()
    moves = movements_of_lines(
        spark, two_files, airports(spark, data_dir), CSV_HOUR, fresh_dir(spark, "position_lines_scan"), previous
    )
    table = fresh_dir(spark, "movements")
    write_movement_hour(moves, table, CSV_HOUR)
    return read_movement_table(spark, table)


def snapshot_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements of every hour detected straight from landed JSON snapshots, by hour of poll time."""
    use_utc(spark)
    table = fresh_dir(spark, "movements")
    backfill_hours(flatten_snapshots(tables.read_table(spark, data_dir, "snapshots")), airports(spark, data_dir), table)
    return read_movement_table(spark, table)


# Reference SQL (DuckDB): every run explodes its two batches and takes a full window.
MOVEMENT_BACKFILL_SQL = f"""
WITH {S.POSITION_HOURS}, {S.hourly_sql('prow', 'phours')}
SELECT * FROM hourly
"""

HOURLY_MOVEMENT_EXTRACTION_SQL = f"""
WITH {S.POSITION_HOURS},
{S.hourly_sql('prow', 'phours', f"h = CAST(epoch(TIMESTAMP '{EXTRACTION_HOUR[:10]} {EXTRACTION_HOUR[11:]}:00:00') / 3600 AS BIGINT)")}
SELECT * FROM hourly
"""

MOVEMENT_TABLE_LOAD_SQL = f"""
WITH {S.POSITION_HOURS},
{S.hourly_sql('prow', 'phours', f"h = CAST(epoch(TIMESTAMP '{LOAD_HOUR[:10]} {LOAD_HOUR[11:]}:00:00') / 3600 AS BIGINT)")}
SELECT 'departure' AS kind, icao24, time_position, id, batch_hour FROM departures
WHERE batch_hour <> '{LOAD_HOUR}'
UNION ALL
SELECT 'arrival', icao24, time_position, id, batch_hour FROM arrivals WHERE batch_hour <> '{LOAD_HOUR}'
UNION ALL
SELECT * FROM hourly
"""

CSV_HOUR_MOVEMENTS_SQL = f"""
WITH {S.CSV_LINES},
crow AS (
  SELECT icao24, time_position, onground, lat, lon,
         CAST(floor(epoch(try_strptime(batch_hour, '%Y-%m-%d-%H')) / 3600) AS BIGINT) AS bh
  FROM csv WHERE good
),
chours AS (
  SELECT DISTINCT CAST(floor(epoch(try_strptime(batch_hour, '%Y-%m-%d-%H')) / 3600) AS BIGINT) AS h
  FROM csv WHERE try_strptime(batch_hour, '%Y-%m-%d-%H') IS NOT NULL
),
{S.hourly_sql('crow', 'chours', f"h = CAST(epoch(TIMESTAMP '{CSV_HOUR[:10]} {CSV_HOUR[11:]}:00:00') / 3600 AS BIGINT)")}
SELECT * FROM hourly
"""

SNAPSHOT_MOVEMENTS_SQL = f"""
WITH {S.SNAPSHOT_ROWS},
srow AS (SELECT icao24, time_position, onground, lat, lon,
                CAST(floor(epoch(poll_time) / 3600) AS BIGINT) AS bh FROM snap),
shours AS (SELECT DISTINCT CAST(floor(epoch(poll_time) / 3600) AS BIGINT) AS h FROM snap),
{S.hourly_sql('srow', 'shours')}
SELECT * FROM hourly
"""
