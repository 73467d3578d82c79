"""Loading helpers shared by the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import hour_index
from aerotrack.session import use_utc
from aerotrack.sources import tables


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.positions(spark, data_dir)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.airports(spark, data_dir)


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.movements(spark, data_dir)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.flights(spark, data_dir)


def present_hours(positions_df: DataFrame) -> DataFrame:
    """Hour indexes (``_h``) of poll time that have any position rows."""
    return positions_df.select(hour_index("poll_time").alias("_h")).distinct()


def epoch(ts: str) -> int:
    """Epoch seconds of a UTC time written ``YYYY-MM-DD HH:MM:SS``."""
    from datetime import datetime, timezone

    return int(datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp())


def poll_between(df: DataFrame, start_epoch: int, end_epoch: int) -> DataFrame:
    """Rows polled in ``[start, end)``; a plain range predicate that reaches the Parquet scan."""
    return df.where(
        (F.col("poll_time") >= F.timestamp_seconds(F.lit(start_epoch)))
        & (F.col("poll_time") < F.timestamp_seconds(F.lit(end_epoch)))
    )
