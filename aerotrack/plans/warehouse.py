"""The warehouse's stored tables: their setup, and movement files packed by day."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.plans.common import airports, flights, movements
from aerotrack.plans.ingest import replace_dimension
from aerotrack.session import fresh_dir, use_utc
from aerotrack.sources import tables
from aerotrack.sources.files import exists, list_files, remove

# A day's movements of one kind go into one file unless it would be larger than this.
DAY_FILE_BYTES = 128 << 20
DIMENSION, FACTS = "airports_dim", "flights_fact"


class MovementStore:
    """Both movement tables in one folder, kept as complete generations.

    Readers take the newest complete generation, so a rewrite that stops half-way is never
    seen. The files before it are removed once it is complete, and only if this object wrote
    them itself.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.own: list[str] = []

    def _generations(self) -> list[str]:
        names = {m[1] for f in list_files(self.spark, self.folder) if (m := re.search(r"/(generation=\d+)/", f.path))}
        return [f"{self.folder}/{name}" for name in sorted(names)]

    def newest(self) -> str | None:
        """Folder of the newest generation whose write was completed."""
        return next((g for g in reversed(self._generations()) if exists(self.spark, f"{g}/_SUCCESS")), None)

    def _write(self, rows: DataFrame, *parts: str) -> None:
        last = self._generations()[-1:]
        number = int(last[0].rsplit("=", 1)[1]) + 1 if last else 1
        target = f"{self.folder}/generation={number:08d}"
        rows.write.partitionBy(*parts).parquet(target)
        done, self.own = self.own, [target]
        for old in done:
            remove(self.spark, old)

    def store_hours(self, moves: DataFrame) -> None:
        """Store movements as hourly loads leave them: files for each kind and batch hour."""
        self._write(moves.repartition("kind", "batch_hour"), "kind", "batch_hour")

    def pack_days(self, max_bytes: int = DAY_FILE_BYTES) -> None:
        """Rewrite the files into one for each kind and day, or more where it would be too large."""
        sizes = Counter()
        for file in list_files(self.spark, self.newest()):
            sizes[re.search(r"/kind=([^/]+)/(?:batch_hour|day)=([\d-]{10})", file.path).groups()] += file.size
        parts = [(kind, day, math.ceil(size / max_bytes)) for (kind, day), size in sizes.items()]
        parts = F.broadcast(self.spark.createDataFrame(parts, "kind string, day string, parts int"))
        rows = self.read().join(parts, ["kind", "day"])
        part = F.pmod(F.xxhash64("icao24", "time_position"), F.col("parts"))
        rows = rows.withColumn("part", part).repartition("kind", "day", "part").sortWithinPartitions("kind", "day", "batch_hour")
        self._write(rows.drop("part", "parts"), "kind", "day")

    def read(self) -> DataFrame:
        """Rows (kind, icao24, time_position, id, batch_hour, day) as stored, repeats included."""
        schema = "icao24 string, time_position bigint, id string, batch_hour string, kind string"
        rows = self.spark.read.schema(schema).parquet(self.newest())
        return rows.select("kind", "icao24", "time_position", "id", "batch_hour", F.substring("batch_hour", 1, 10).alias("day"))


def movement_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored movements, packed from one file per hour into one per day, no row changed."""
    store = MovementStore(spark, fresh_dir(spark, "movement_store"))
    store.store_hours(movements(spark, data_dir))
    store.pack_days()
    return store.read()


def set_up_warehouse(spark: SparkSession, namespace: str, location: str, airports_df: DataFrame) -> None:
    """Create the namespace and its two tables at ``location``; safe to repeat.

    The facility dimension is replaced as a whole. The flight table is created empty where it
    is absent; flights that are already stored there stay, also for a new session's catalog.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    replace_dimension(airports_df, f"{location}/{DIMENSION}")
    columns = {DIMENSION: ", ".join(f"{n} {t}" for n, t in tables.AIRPORT_FIELDS), FACTS: tables.FLIGHT_DDL}
    for table, ddl in columns.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{table} ({ddl}) USING parquet LOCATION '{location}/{table}'")
        spark.catalog.refreshTable(f"{namespace}.{table}")


def table_columns(table: DataFrame, name: str) -> DataFrame:
    """Type, rows and non-null values of every column, counted in one pass."""
    counts = table.agg(F.count("*").alias("_rows"), *(F.count(c).alias(c) for c in table.columns))
    columns = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("filled"))
        for f in table.schema.fields
    ]
    rows = counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*columns)).alias("c"))
    return rows.select(F.lit(name).alias("table_name"), "c.column_name", "c.data_type", "rows", "c.filled")


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse, load the flights, set it up again, and describe what it then holds."""
    use_utc(spark)
    location, namespace = fresh_dir(spark, "warehouse"), f"warehouse_{uuid.uuid4().hex}"
    facilities = airports(spark, data_dir)
    set_up_warehouse(spark, namespace, location, facilities)
    flights(spark, data_dir).write.mode("append").insertInto(f"{namespace}.{FACTS}")
    set_up_warehouse(spark, namespace, location, facilities)
    found = [table_columns(spark.table(f"{namespace}.{t}"), t) for t in (DIMENSION, FACTS)]
    return found[0].union(found[1])


# Reference SQL (DuckDB).
MOVEMENT_TABLE_COMPACTION_SQL = """
SELECT 'departure' AS kind, icao24, time_position, id, batch_hour, batch_hour[:10] AS day FROM departures
UNION ALL
SELECT 'arrival', icao24, time_position, id, batch_hour, batch_hour[:10] FROM arrivals
"""


def _described(name: str, source: str, columns: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, count({c}) AS filled FROM {source}"
        for c, t in columns
    )


WAREHOUSE_SETUP_SQL = " UNION ALL ".join(
    [
        _described(DIMENSION, "airports", tables.AIRPORT_FIELDS),
        _described(FACTS, "flights", [tuple(c.split()) for c in tables.FLIGHT_DDL.split(", ")]),
    ]
)
