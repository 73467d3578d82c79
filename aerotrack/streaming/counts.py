"""Hourly report and aircraft counts on the position stream.

Each micro-batch counts its rows per (one-hour window, aircraft) and writes the
partial counts under its batch id, overwriting on replay, so a restart never counts a
batch twice. The final counts add the partials per window: exact, and rows landing
out of poll order still count in their own window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.session import fresh_dir, use_utc
from aerotrack.sources import tables
from aerotrack.streaming.landing import land_in_waves

FILES_PER_TRIGGER = 2


def _write_partials(batch: DataFrame, batch_id: int, sink: str) -> None:
    partial = batch.groupBy(
        F.window("poll_time", "1 hour").start.alias("window_start"), "icao24"
    ).agg(F.count(F.lit(1)).alias("n"))
    partial.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def count_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, schema) -> None:
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(landing)
    )
    query = (
        stream.select("icao24", "poll_time")
        .writeStream.foreachBatch(lambda df, i: _write_partials(df, i, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hourly_counts(partials: DataFrame) -> DataFrame:
    per_aircraft = partials.groupBy("window_start", "icao24").agg(F.sum("n").alias("n"))
    return per_aircraft.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("reports"), F.count(F.lit(1)).alias("aircraft")
    )


def stream_hourly_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct aircraft per one-hour window of poll time, from the position stream."""
    use_utc(spark)
    pos = tables.read_table(spark, data_dir, "positions")
    base = fresh_dir(spark, "position_counts_stream")
    landing, sink, checkpoint = f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"
    land_in_waves(pos, landing, lambda: count_stream(spark, landing, sink, checkpoint, pos.schema))
    partials = spark.read.schema(
        "window_start timestamp, icao24 string, n bigint, batch_id bigint"
    ).parquet(sink)
    return hourly_counts(partials)


# Reference SQL (DuckDB) for the final counts.
STREAM_HOURLY_POSITION_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(epoch(poll_time) / 3600) AS BIGINT) * 3600 * 1000000) AS window_start,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM positions GROUP BY 1
"""
