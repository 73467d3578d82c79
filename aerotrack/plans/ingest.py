"""Ingest jobs: snapshots, landed CSV lines and files, hourly compaction, the facility dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import (
    file_hour_key,
    hour_key,
    key_to_hour_start,
    previous_hour_key,
)
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, positions
from aerotrack.session import fresh_dir, use_utc
from aerotrack.sources import tables
from aerotrack.sources.csvfiles import (
    LANDED_SCHEMA,
    parse_position_lines,
    read_airport_csv,
    read_position_csv,
    write_airport_csv,
    write_position_csv,
)
from aerotrack.sources.hourfiles import PollFiles, hour_files
from aerotrack.sources.snapshots import audit_snapshots, flatten_snapshots

ALL_POSITION_COLUMNS = tables.POSITION_COLUMNS + ["poll_time"]


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON snapshots flattened into typed position rows, one per aircraft state."""
    use_utc(spark)
    return flatten_snapshots(tables.read_table(spark, data_dir, "snapshots"))


def snapshot_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed snapshot classified, with retried copies pointed at their first landing."""
    use_utc(spark)
    return audit_snapshots(tables.read_table(spark, data_dir, "snapshots"))


def position_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines typed with the fixed schema; unparsable lines go to a quarantine folder.

    One parse and one write: good rows and quarantined lines (with file name, line
    number and problem) land in two folders of the same output.
    """
    use_utc(spark)
    parsed = parse_position_lines(tables.read_table(spark, data_dir, "position_lines"))
    out = fresh_dir(spark, "position_lines_scan")
    parsed.withColumn(
        "status", F.when(F.col("problem").isNull(), "good").otherwise("quarantined")
    ).write.partitionBy("status").parquet(out)
    schema = tables.with_fields(parsed.schema, ("status", "string"))
    back = spark.read.schema(schema).parquet(out)
    return back.where(F.col("status") == "good").drop("problem", "status")


def position_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions written as headerless CSV, one file per poll, read back and checked.

    The check compares rows per poll on both sides, a small aggregate; a mismatch
    (a cut-off file, say) raises instead of returning a short result.
    """
    pos = positions(spark, data_dir).select(*ALL_POSITION_COLUMNS)
    path = fresh_dir(spark, "position_csv")
    write_position_csv(pos, path)
    back = read_position_csv(spark, path)
    sent = pos.groupBy("poll_time").agg(F.count(F.lit(1)).alias("sent"))
    got = back.groupBy("poll_time").agg(F.count(F.lit(1)).alias("got"))
    bad = sent.join(got, "poll_time", "full_outer").where(
        ~F.coalesce(F.col("sent") == F.col("got"), F.lit(False))
    )
    if bad.limit(1).count():
        raise RuntimeError("position CSV round trip lost or added rows")
    return back


def file_hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's batch hour, previous hour and previous file name, from the name alone."""
    use_utc(spark)
    names = tables.read_table(spark, data_dir, "position_lines").select("file_name").distinct()
    hour = file_hour_key("file_name")
    prev = previous_hour_key(hour)
    folder = F.regexp_extract("file_name", r"^(.*/)?", 1)
    last = F.element_at(F.split("file_name", "/"), -1)
    tail = F.regexp_extract(last, r"^[^_]*(.*)$", 1)
    keyed = names.select(
        "file_name",
        hour.alias("batch_hour"),
        key_to_hour_start(hour).alias("hour_start"),
        prev.alias("previous_hour"),
        F.concat(folder, prev, tail).alias("previous_file_name"),
    )
    present = names.select(F.col("file_name").alias("previous_file_name"), F.lit(True).alias("_p"))
    out = keyed.join(present, "previous_file_name", "left")
    return out.select(
        "file_name",
        "batch_hour",
        "hour_start",
        "previous_hour",
        "previous_file_name",
        F.coalesce("_p", F.lit(False)).alias("previous_present"),
    )


# Reports of one hour that go into one file.
HOUR_ROWS = 5_000_000


def write_hourly_batches(df: DataFrame, path: str, rows_per_file: int = HOUR_ROWS) -> None:
    """Store rows as one partition per batch hour; rewriting an hour replaces only that hour.

    An hour is one file, or several of about ``rows_per_file`` rows.
    """
    files = F.ceil(F.count("*") / rows_per_file).alias("_files")
    sized = df.join(F.broadcast(df.groupBy("batch_hour").agg(files)), "batch_hour")
    sized = sized.withColumn("_file", F.pmod(F.xxhash64("icao24", "time_position", "poll_time"), F.col("_files")))
    (
        sized.repartition("batch_hour", "_file")
        .select(*df.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_hour")
        .parquet(path)
    )


def hourly_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's polls landed one file each, then joined into one file for each hour.

    Gives, per hour, the polls joined, the records and fixes read back, and the files stored.
    """
    polls = PollFiles(spark)
    polls.land(positions(spark, data_dir).select(*ALL_POSITION_COLUMNS))
    target = fresh_dir(spark, "hour_files")
    joined = polls.merge(target)
    stored = hour_files(spark, target)
    counts = spark.createDataFrame(
        [(hour, joined[hour], len(files)) for hour, files in stored.items()],
        "batch_hour string, poll_files bigint, stored_files bigint",
    )
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    records = spark.read.schema(LANDED_SCHEMA).option("nullValue", "None").option("escape", '"').csv(target)
    records = records.groupBy(F.substring_index(name, "_", 1).alias("batch_hour")).agg(
        F.count("*").alias("reports"), F.count("time_position").alias("fixes")
    )
    return records.join(F.broadcast(counts), "batch_hour").select(
        "batch_hour", "poll_files", "reports", "fixes", "stored_files"
    )


def hourly_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports gathered into one stored batch per hour of poll time, nothing dropped."""
    pos = positions(spark, data_dir).select(*ALL_POSITION_COLUMNS)
    path = fresh_dir(spark, "hourly_batches")
    write_hourly_batches(pos.withColumn("batch_hour", hour_key("poll_time")), path)
    # The hour is read back as text, never re-inferred as a date.
    schema = tables.with_fields(pos.schema, ("batch_hour", "string"))
    back = spark.read.schema(schema).parquet(path)
    return back.select(*ALL_POSITION_COLUMNS, "batch_hour")


def replace_dimension(airports_df: DataFrame, location: str) -> None:
    """Put the facility list in place of whatever the dimension at ``location`` held."""
    airports_df.select(*tables.AIRPORT_COLUMNS).write.mode("overwrite").parquet(location)


def airport_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility dimension replaced as a whole from the landed list, every type kept."""
    location = fresh_dir(spark, "airports_dim")
    replace_dimension(airports(spark, data_dir), location)
    return spark.read.parquet(location).select(*tables.AIRPORT_COLUMNS)


def airport_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility list landed as CSV with a header and read back without shifting columns."""
    path = fresh_dir(spark, "airports_csv")
    write_airport_csv(airports(spark, data_dir), path)
    return read_airport_csv(spark, path)


# Reference SQL (DuckDB) for the jobs above.
_POS_COLS = ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" if t == "double" else c for c, t in tables.POSITION_FIELDS
) + ", poll_time"

SNAPSHOT_INGEST_SQL = f"""
WITH {S.SNAPSHOT_ROWS}
SELECT * FROM snap
"""

POSITION_CSV_SCAN_SQL = f"""
WITH {S.CSV_LINES}
SELECT * EXCLUDE (good) FROM csv WHERE good
"""

POSITION_CSV_WRITE_SQL = ", ".join(
    f"nullif({c}, 'None') AS {c}" if t == "string" else (
        f"CAST({c} AS DOUBLE) AS {c}" if t == "double" else c
    )
    for c, t in tables.POSITION_FIELDS
)
POSITION_CSV_WRITE_SQL = f"SELECT {POSITION_CSV_WRITE_SQL}, poll_time FROM positions"

FILE_HOUR_KEYS_SQL = """
WITH n AS (SELECT DISTINCT file_name FROM position_lines),
k AS (
  SELECT file_name, split_part(regexp_extract(file_name, '[^/]*$'), '_', 1) AS batch_hour,
         regexp_extract(file_name, '^(.*/)?', 1) AS folder,
         regexp_extract(regexp_extract(file_name, '[^/]*$'), '^[^_]*(.*)$', 1) AS tail
  FROM n
), p AS (
  SELECT *, try_strptime(batch_hour, '%Y-%m-%d-%H') AS hour_start FROM k
), q AS (
  SELECT *, strftime(hour_start - INTERVAL 1 HOUR, '%Y-%m-%d-%H') AS previous_hour FROM p
)
SELECT file_name, batch_hour, hour_start, previous_hour,
       folder || previous_hour || tail AS previous_file_name,
       coalesce(folder || previous_hour || tail IN (SELECT file_name FROM n), false) AS previous_present
FROM q
"""

HOURLY_FILE_MERGE_SQL = f"""
SELECT {S.hour_of_ts('poll_time')} AS batch_hour, count(DISTINCT poll_time) AS poll_files,
       count(*) AS reports, count(time_position) AS fixes, 1 AS stored_files
FROM positions GROUP BY 1
"""

HOURLY_COMPACTION_SQL = f"""
SELECT {_POS_COLS}, {S.hour_of_ts('poll_time')} AS batch_hour FROM positions
"""

AIRPORT_DIMENSION_REFRESH_SQL = "SELECT * FROM airports"
AIRPORT_CSV_ROUNDTRIP_SQL = "SELECT * FROM airports"

SNAPSHOT_DOCUMENT_AUDIT_SQL = """
WITH d AS (
  SELECT file_name, poll_time, payload,
         json_valid(payload) AND json_type(payload) = 'OBJECT' AS is_obj FROM snapshots
), c AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'invalid'
         WHEN NOT list_contains(json_keys(payload), 'states') THEN 'missing'
         WHEN json_type(payload, '$.states') = 'NULL' THEN 'null'
         WHEN json_array_length(payload, '$.states') = 0 THEN 'empty'
         ELSE 'ok' END AS status
  FROM d
), s AS (
  SELECT *, CASE WHEN status = 'ok' THEN CAST(json_extract(payload, '$.states') AS JSON[]) END AS st
  FROM c
)
SELECT file_name, poll_time, status,
       CAST(coalesce(len(st), 0) AS INTEGER) AS states,
       CAST(coalesce(len(list_filter(st, lambda x: json_array_length(x) < 17)), 0) AS INTEGER) AS short_states,
       CAST(coalesce(len(list_filter(st, lambda x: json_array_length(x) > 17)), 0) AS INTEGER) AS long_states,
       (SELECT min(o.file_name) FROM snapshots o
        WHERE o.payload = s.payload AND o.file_name < s.file_name) AS copy_of
FROM s
"""
