"""Readers for the stored tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet``. Readers only select and
widen columns, so Catalyst still pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 17 position fields in landed order (CSV column order and JSON state order).
POSITION_FIELDS: list[tuple[str, str]] = [
    ("icao24", "string"),
    ("callsign", "string"),
    ("origin_country", "string"),
    ("time_position", "bigint"),
    ("last_contact", "bigint"),
    ("lon", "double"),
    ("lat", "double"),
    ("baro_altitude", "double"),
    ("onground", "boolean"),
    ("velocity", "double"),
    ("true_track", "double"),
    ("vertical_rate", "double"),
    ("sensors", "int"),
    ("geo_altitude", "double"),
    ("squawk", "string"),
    ("spi", "boolean"),
    ("position_source", "int"),
]
POSITION_COLUMNS = [n for n, _ in POSITION_FIELDS]

_SPARK_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
}
POSITION_SCHEMA = StructType(
    [StructField(n, _SPARK_TYPES[t], True) for n, t in POSITION_FIELDS]
)

# The facility dimension, in column order.
AIRPORT_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("ident", "string"),
    ("type", "string"),
    ("name", "string"),
    ("latitude_deg", "double"),
    ("longitude_deg", "double"),
    ("elevation_ft", "int"),
    ("continent", "string"),
    ("iso_country", "string"),
    ("iso_region", "string"),
    ("municipality", "string"),
    ("scheduled_service", "string"),
    ("gps_code", "string"),
    ("iata_code", "string"),
    ("local_code", "string"),
    ("home_link", "string"),
    ("wikipedia_link", "string"),
    ("keywords", "string"),
]
AIRPORT_COLUMNS = [n for n, _ in AIRPORT_FIELDS]
AIRPORT_SCHEMA = StructType(
    [StructField(n, _SPARK_TYPES[t], True) for n, t in AIRPORT_FIELDS]
)

MOVEMENT_COLUMNS = ["icao24", "time_position", "id", "batch_hour"]

FLIGHT_COLUMNS = [
    "icao24",
    "departure_time_ts",
    "arrival_time_ts",
    "departure_time",
    "arrival_time",
    "departure_id",
    "arrival_id",
    "departure_name",
    "departure_country",
    "arrival_name",
    "arrival_country",
    "duration",
    "distance",
]


# The flight table's columns and types.
FLIGHT_DDL = (
    "icao24 string, departure_time_ts bigint, arrival_time_ts bigint, departure_time timestamp, "
    "arrival_time timestamp, departure_id string, arrival_id string, departure_name string, "
    "departure_country string, arrival_name string, arrival_country string, duration bigint, "
    "distance double"
)


def ensure_flight_table(spark: SparkSession, location: str) -> DataFrame:
    """The flight table at ``location``, created empty with its 13 columns if it is absent.

    Later steps read the table by location, so a first refresh needs it to exist.
    """
    try:
        return spark.read.schema(FLIGHT_DDL).parquet(location)
    except AnalysisException:
        spark.createDataFrame([], FLIGHT_DDL).write.mode("ignore").parquet(location)
        return spark.read.schema(FLIGHT_DDL).parquet(location)


def with_fields(schema: StructType, *fields: tuple[str, str]) -> StructType:
    """A new schema: ``schema`` plus the given (name, type) fields (the input is not changed)."""
    extra = {"string": StringType(), "bigint": LongType(), "timestamp": TimestampType()}
    return StructType(list(schema.fields) + [StructField(n, extra[t], True) for n, t in fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def typed_positions(df: DataFrame) -> DataFrame:
    """Position rows with the 17 fields in their declared types (floats widened) plus poll_time."""
    cols = [F.col(n).cast(t).alias(n) for n, t in POSITION_FIELDS]
    extra = [c for c in df.columns if c not in POSITION_COLUMNS]
    return df.select(*cols, *extra)


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_positions(read_table(spark, data_dir, "positions"))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "airports")
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in AIRPORT_FIELDS])


def departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departures").select(*MOVEMENT_COLUMNS)


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrivals").select(*MOVEMENT_COLUMNS)


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both movement tables as one, with ``kind`` 'departure' or 'arrival' first."""
    d = departures(spark, data_dir).select(F.lit("departure").alias("kind"), "*")
    a = arrivals(spark, data_dir).select(F.lit("arrival").alias("kind"), "*")
    return d.unionByName(a)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights").select(*FLIGHT_COLUMNS)
