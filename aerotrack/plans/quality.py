"""Data-quality jobs over the stored movement, flight and facility tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.ids import id_number
from aerotrack.functions.timekeys import epoch_hour_key
from aerotrack.operators.quality import check_rows, null_counts, repeated_keys
from aerotrack.operators.sizing import broadcast_if_small
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, flights, movements
from aerotrack.plans.flights import FLIGHT_KEY, FLIGHT_NOT_NULL
from aerotrack.sources import tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 declared checks on the movement and flight tables, with violation counts."""
    deps = tables.departures(spark, data_dir)
    arrs = tables.arrivals(spark, data_dir)
    fl = flights(spark, data_dir)
    parts = [
        check_rows(deps, "departures", unique=[("icao24", "time_position")]),
        check_rows(arrs, "arrivals", unique=[("icao24", "time_position")]),
        check_rows(fl, "flights", not_null=FLIGHT_NOT_NULL, unique=[("icao24",), FLIGHT_KEY]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the movement and flight tables, one aggregation pass per table."""
    return (
        null_counts(tables.departures(spark, data_dir), "departures")
        .unionByName(null_counts(tables.arrivals(spark, data_dir), "arrivals"))
        .unionByName(null_counts(flights(spark, data_dir), "flights"))
    )


def quality_unique_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of flights.icao24 and airports.id (as text)."""
    fl = repeated_keys(flights(spark, data_dir), ["icao24"]).select(
        F.lit("flights").alias("table_name"),
        F.lit("icao24").alias("column_name"),
        F.col("icao24").alias("value"),
        "rows",
    )
    apt = repeated_keys(
        airports(spark, data_dir).select(F.col("id").cast("string").alias("id")), ["id"]
    ).select(
        F.lit("airports").alias("table_name"),
        F.lit("id").alias("column_name"),
        F.col("id").alias("value"),
        "rows",
    )
    return fl.unionByName(apt)


def _key_repeats(df: DataFrame, table_name: str, time_col: str, id_col: str) -> DataFrame:
    keyed = df.where(F.col("icao24").isNotNull() & F.col(time_col).isNotNull())
    per_id = keyed.groupBy("icao24", time_col, id_col).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_id.groupBy("icao24", time_col).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(id_col).alias("ids")
    )
    return per_key.where("rows > 1").select(
        F.lit(table_name).alias("table_name"),
        "icao24",
        F.col(time_col).alias("time_position"),
        "rows",
        "ids",
    )


def quality_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (icao24, time) keys of the movement tables and the flight table."""
    return (
        _key_repeats(tables.departures(spark, data_dir), "departures", "time_position", "id")
        .unionByName(_key_repeats(tables.arrivals(spark, data_dir), "arrivals", "time_position", "id"))
        .unionByName(
            _key_repeats(flights(spark, data_dir), "flights", "departure_time_ts", "arrival_id")
        )
    )


def unknown_airport_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility ids in movements and flights that are missing, invalid or not airports."""
    fl = flights(spark, data_dir)
    refs = (
        tables.departures(spark, data_dir).select(
            F.lit("departures").alias("table_name"), F.lit("id").alias("column_name"), "id"
        )
        .unionByName(
            tables.arrivals(spark, data_dir).select(
                F.lit("arrivals").alias("table_name"), F.lit("id").alias("column_name"), "id"
            )
        )
        .unionByName(
            fl.select(
                F.lit("flights").alias("table_name"),
                F.lit("departure_id").alias("column_name"),
                F.col("departure_id").alias("id"),
            )
        )
        .unionByName(
            fl.select(
                F.lit("flights").alias("table_name"),
                F.lit("arrival_id").alias("column_name"),
                F.col("arrival_id").alias("id"),
            )
        )
    )
    counted = refs.where(F.col("id").isNotNull()).groupBy("table_name", "column_name", "id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    types = broadcast_if_small(
        airports(spark, data_dir).select(
            F.col("id").alias("_num"), F.col("type").alias("_type"), F.lit(True).alias("_known")
        )
    )
    out = counted.withColumn("_num", id_number("id")).join(types, "_num", "left")
    problem = (
        F.when(F.col("_num").isNull(), "invalid")
        .when(F.col("_known").isNull(), "missing")
        .when(~F.coalesce(F.col("_type").endswith("airport"), F.lit(False)), "not_airport")
    )
    return out.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "table_name", "column_name", "id", "problem", "rows"
    )


def movement_batch_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per kind and reporting lag: 0 same hour, 1 the hour after, -1 anything else.

    The stored hour text is compared with the fix hour written the same way, so text
    that is not an hour key always counts as -1.
    """
    moves = movements(spark, data_dir)
    lag = (
        F.when(F.col("batch_hour") == epoch_hour_key("time_position"), 0)
        .when(F.col("batch_hour") == epoch_hour_key(F.col("time_position") + 3600), 1)
        .otherwise(-1)
    )
    return moves.groupBy("kind", lag.cast("int").alias("lag")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# Reference SQL (DuckDB) for the checks above.
def _repeats_sql(table: str, key: str) -> str:
    cond = " AND ".join(f"{k} IS NOT NULL" for k in key.split(","))
    return (
        f"(SELECT count(*) FROM (SELECT 1 FROM {table} WHERE {cond} "
        f"GROUP BY {key} HAVING count(*) > 1))"
    )


def _nulls_sql(table: str, column: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE {column} IS NULL)"


_REPORT_ROWS = (
    [("departures", "unique", "icao24,time_position"), ("arrivals", "unique", "icao24,time_position")]
    + [("flights", "not_null", c) for c in FLIGHT_NOT_NULL]
    + [("flights", "unique", "icao24"), ("flights", "unique", "icao24,departure_time_ts")]
)

QUALITY_REPORT_SQL = "SELECT *, violations > 0 AS failed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS check_name, '{cols}' AS columns, "
    + (_repeats_sql(t, cols) if c == "unique" else _nulls_sql(t, cols))
    + " AS violations"
    for t, c, cols in _REPORT_ROWS
) + "\n)"

_TABLE_COLUMNS = {
    "departures": tables.MOVEMENT_COLUMNS,
    "arrivals": tables.MOVEMENT_COLUMNS,
    "flights": tables.FLIGHT_COLUMNS,
}

QUALITY_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_nulls_sql(t, c)} AS nulls, "
    f"(SELECT count(*) FROM {t}) AS total"
    for t, cols in _TABLE_COLUMNS.items()
    for c in cols
)

QUALITY_UNIQUE_COLUMN_SQL = """
SELECT 'flights' AS table_name, 'icao24' AS column_name, icao24 AS value, count(*) AS rows
FROM flights WHERE icao24 IS NOT NULL GROUP BY icao24 HAVING count(*) > 1
UNION ALL
SELECT 'airports', 'id', CAST(id AS VARCHAR), count(*) FROM airports
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

QUALITY_COMPOSITE_KEY_SQL = """
SELECT 'departures' AS table_name, icao24, time_position, count(*) AS rows, count(DISTINCT id) AS ids
FROM departures WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
GROUP BY icao24, time_position HAVING count(*) > 1
UNION ALL
SELECT 'arrivals', icao24, time_position, count(*), count(DISTINCT id)
FROM arrivals WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
GROUP BY icao24, time_position HAVING count(*) > 1
UNION ALL
SELECT 'flights', icao24, departure_time_ts, count(*), count(DISTINCT arrival_id)
FROM flights WHERE icao24 IS NOT NULL AND departure_time_ts IS NOT NULL
GROUP BY icao24, departure_time_ts HAVING count(*) > 1
"""

UNKNOWN_AIRPORT_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'departures' AS table_name, 'id' AS column_name, id FROM departures
  UNION ALL SELECT 'arrivals', 'id', id FROM arrivals
  UNION ALL SELECT 'flights', 'departure_id', departure_id FROM flights
  UNION ALL SELECT 'flights', 'arrival_id', arrival_id FROM flights
), c AS (
  SELECT table_name, column_name, id, count(*) AS rows FROM refs WHERE id IS NOT NULL GROUP BY ALL
), p AS (
  SELECT c.*, CASE WHEN TRY_CAST(c.id AS BIGINT) IS NULL THEN 'invalid'
                   WHEN a.id IS NULL THEN 'missing'
                   WHEN a.type NOT LIKE '%airport' THEN 'not_airport' END AS problem
  FROM c LEFT JOIN airports a ON a.id = TRY_CAST(c.id AS BIGINT)
)
SELECT table_name, column_name, id, problem, rows FROM p WHERE problem IS NOT NULL
"""

MOVEMENT_BATCH_CONSISTENCY_SQL = f"""
WITH m AS (
  SELECT 'departure' AS kind, * FROM departures UNION ALL SELECT 'arrival', * FROM arrivals
)
SELECT kind, CAST(CASE WHEN batch_hour = {S.hour_of_epoch('time_position')} THEN 0
                  WHEN batch_hour = strftime(make_timestamp(time_position * 1000000) + INTERVAL 1 HOUR, '%Y-%m-%d-%H') THEN 1
                  ELSE -1 END AS INTEGER) AS lag,
       count(*) AS rows
FROM m GROUP BY ALL
"""
