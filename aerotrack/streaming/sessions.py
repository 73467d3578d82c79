"""Airborne sessions on the position stream: when each aircraft is in the air.

A session is a run of one aircraft's airborne reports with no silence of more than ``gap``
seconds. Each micro-batch reduces its reports to one row per aircraft and slot of ``gap``
seconds: the first report, the last one and their number. Reports of one slot always belong
to one session, so sessions follow from these rows alone, whatever batch they came in. A late
report is never lost, and can join two sessions. A micro-batch run again overwrites its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotrack.operators.tracks import GAP_SECONDS
from aerotrack.session import fresh_dir, use_utc
from aerotrack.sources import tables
from aerotrack.streaming.landing import land_in_table_order

FILES_PER_TRIGGER = 2
_SLOTS = "icao24 string, slot bigint, start_time bigint, end_time bigint, reports bigint, batch_id bigint"


def airborne_slots(reports: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Airborne reports with a fix time, reduced to one row per aircraft and slot."""
    flown = reports.where((F.col("onground") == F.lit(False)) & F.col("time_position").isNotNull())
    return flown.groupBy("icao24", F.floor(F.col("time_position") / gap_seconds).alias("slot")).agg(
        F.min("time_position").alias("start_time"),
        F.max("time_position").alias("end_time"),
        F.count(F.lit(1)).alias("reports"),
    )


def follow_airborne(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    schema: StructType,
    every: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
):
    """Store the slots of landed reports, batch by batch.

    With ``every`` the stream keeps running and its query is returned; without it, the call
    handles what has landed since the last one and returns.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        airborne_slots(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    writer = stream.select("icao24", "onground", "time_position").writeStream.foreachBatch(store)
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()


def read_sessions(spark: SparkSession, sink: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All sessions by what the stream has stored so far; the latest ones may still go on.

    An aircraft has at most one row per slot here, however many reports it sent.
    """
    slots = spark.read.schema(_SLOTS).parquet(sink).groupBy("icao24", "slot").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("reports").alias("reports")
    )
    track = Window.partitionBy("icao24").orderBy("slot")
    silence = F.col("start_time") - F.lag("end_time").over(track)
    begins = slots.withColumn("begins", F.coalesce(silence > gap_seconds, F.lit(True)).cast("int"))
    numbered = begins.withColumn("session", F.sum("begins").over(track))
    return numbered.groupBy("icao24", "session").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("reports").alias("reports")
    ).drop("session")


def stream_airborne_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airborne sessions of the position day, read as a stream that is stopped and restarted."""
    use_utc(spark)
    pos = tables.read_table(spark, data_dir, "positions")
    base = fresh_dir(spark, "airborne_sessions")
    landing, sink = f"{base}/landing", f"{base}/slots"

    def follow(files: int) -> None:
        follow_airborne(spark, landing, sink, f"{base}/checkpoint", pos.schema, files_per_trigger=files)

    land_in_table_order(pos, landing, follow)
    return read_sessions(spark, sink)


# Reference SQL (DuckDB): one window over each aircraft's airborne reports.
STREAM_AIRBORNE_SESSIONS_SQL = f"""
WITH air AS (
  SELECT icao24, time_position AS t FROM positions WHERE onground = false AND time_position IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= {GAP_SECONDS} THEN 0 ELSE 1 END AS begins
  FROM air WINDOW w AS (PARTITION BY icao24 ORDER BY t)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY icao24 ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT icao24, min(t) AS start_time, max(t) AS end_time, count(*) AS reports FROM numbered GROUP BY icao24, session
"""
