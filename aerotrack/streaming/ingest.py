"""Continuous snapshot ingest: landed JSON documents -> typed position rows by hour of poll time.

The file sink records every committed micro-batch in its own log, so a restart from
the checkpoint neither loses nor repeats a document. No lateness cut-off applies to
ingestion: late documents land in their own poll hour whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotrack.functions.timekeys import hour_key
from aerotrack.plans import sqlparts as S
from aerotrack.session import fresh_dir, use_utc
from aerotrack.sources import tables
from aerotrack.sources.snapshots import SNAPSHOT_ROW_COLUMNS, flatten_snapshots
from aerotrack.streaming.landing import land_in_waves

# Files per micro-batch when replaying a landing folder.
FILES_PER_TRIGGER = 2


def ingest_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    doc_schema,
    every: str | None = None,
):
    """Ingest landed documents into the sink partitioned by batch hour.

    With ``every`` (for example "2 minutes", the polling cadence) the query keeps
    running and is returned; without it, every document landed so far is processed
    and the call returns when done. The checkpoint keeps the progress either way.
    """
    docs = (
        spark.readStream.schema(doc_schema)
        .option("maxFilesPerTrigger", FILES_PER_TRIGGER)
        .parquet(landing)
    )
    rows = flatten_snapshots(docs).withColumn("batch_hour", hour_key("poll_time"))
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("batch_hour")
    )
    if every:
        return writer.trigger(processingTime=every).start(sink)
    writer.trigger(availableNow=True).start(sink).awaitTermination()
    return None


def snapshot_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed snapshots in two waves with a restart between them; read the sink back."""
    use_utc(spark)
    docs = tables.read_table(spark, data_dir, "snapshots")
    base = fresh_dir(spark, "snapshot_stream")
    landing, sink, checkpoint = f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"
    land_in_waves(docs, landing, lambda: ingest_stream(spark, landing, sink, checkpoint, docs.schema))
    schema = tables.with_fields(flatten_snapshots(docs).schema, ("batch_hour", "string"))
    return spark.read.schema(schema).parquet(sink).select(*SNAPSHOT_ROW_COLUMNS, "batch_hour")


# Reference SQL (DuckDB) for the final sink contents.
SNAPSHOT_STREAM_INGEST_SQL = f"""
WITH {S.SNAPSHOT_ROWS}
SELECT *, {S.hour_of_ts('poll_time')} AS batch_hour FROM snap
"""
