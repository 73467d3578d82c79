"""Diagnostics of the position reports and the facility list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.geo import haversine_km
from aerotrack.functions.timekeys import epoch_hour_key, hour_index, hour_key
from aerotrack.operators.neighbours import NEXT, with_neighbours
from aerotrack.operators.sizing import broadcast_if_small
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, positions, present_hours
from aerotrack.session import fresh_dir
from aerotrack.sources.tables import POSITION_COLUMNS, POSITION_FIELDS

# A fix older than this when polled counts as stale.
STALE_SECONDS = 900
# Fastest plausible ground speed of any aircraft, m/s.
MAX_SPEED_MPS = 350.0

ALL_POSITION_COLUMNS = POSITION_COLUMNS + ["poll_time"]


def stale_position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose fix is more than 900 s older than the poll that fetched them."""
    pos = positions(spark, data_dir).where(F.col("time_position").isNotNull())
    lag = F.unix_seconds("poll_time") - F.col("time_position")
    return pos.where(lag > STALE_SECONDS).select(
        "icao24",
        "time_position",
        "poll_time",
        lag.alias("lag_seconds"),
        epoch_hour_key("time_position").alias("fix_hour"),
        hour_key("poll_time").alias("batch_hour"),
    )


def duplicate_position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that landed more than once, identical in all 18 columns, with their copy count."""
    pos = positions(spark, data_dir)
    return (
        pos.groupBy(*ALL_POSITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )


def repeated_fix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft times held by several rows, and how many places or ground states they give."""
    pos = positions(spark, data_dir).where(F.col("time_position").isNotNull())
    per_variant = pos.groupBy("icao24", "time_position", "lat", "lon", "onground").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_variant.groupBy("icao24", "time_position")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where("rows > 1")
    )


def implausible_speed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive fixes of one aircraft implying a ground speed over 350 m/s."""
    pos = (
        positions(spark, data_dir)
        .where(
            F.col("time_position").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        )
        .select(*ALL_POSITION_COLUMNS)
        .distinct()
        .select("icao24", "time_position", "lat", "lon")
    )
    # Rows with equal time are not segments: step from each time's last row to the
    # next time's first row, which is what consecutive rows with different times are
    # once equal-time rows are adjacent.
    neigh = with_neighbours(pos, ["icao24"], ["time_position", "lat", "lon"], 3600)
    nxt = F.col(NEXT)
    seg = neigh.where(nxt.isNotNull() & (nxt["time_position"] != F.col("time_position")))
    km = haversine_km("lat", "lon", nxt["lat"], nxt["lon"])
    secs = nxt["time_position"] - F.col("time_position")
    speed = km * 1000 / secs
    return seg.select(
        "icao24",
        F.col("time_position").alias("from_time"),
        nxt["time_position"].alias("to_time"),
        km.alias("km"),
        speed.alias("speed_mps"),
    ).where(F.col("speed_mps") > MAX_SPEED_MPS)


def bogus_aircraft_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses reporting several different places in one poll, such as shared placeholders."""
    pos = positions(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per_place = pos.groupBy("icao24", "poll_time", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    per_poll = per_place.groupBy("icao24", "poll_time").agg(
        F.count(F.lit(1)).alias("places"), F.sum("n").alias("n")
    )
    per_icao = per_poll.groupBy("icao24").agg(
        F.sum((F.col("places") > 1).cast("bigint")).alias("conflicting_polls"),
        F.count(F.lit(1)).alias("polls"),
        F.sum("n").cast("bigint").alias("reports"),
    )
    return per_icao.where("conflicting_polls > 0")


def coordinate_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and aircraft per coordinate problem: missing, out of range, or valid."""
    pos = positions(spark, data_dir)
    lat, lon = F.col("lat"), F.col("lon")
    problem = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when((lat < -90) | (lat > 90), "lat_out_of_range")
        .when((lon < -180) | (lon > 180), "lon_out_of_range")
        .otherwise("valid")
    )
    per = pos.groupBy(problem.alias("problem"), "icao24").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("problem").agg(
        F.sum("n").cast("bigint").alias("reports"), F.count(F.lit(1)).alias("aircraft")
    )


def position_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position column: nulls, the text 'None', blank text and distinct non-null values.

    The 18 columns are unpivoted into (column, value-as-text) and counted per value
    with map-side combining, then per column: one shuffle, no per-column distinct.
    """
    pos = positions(spark, data_dir)
    types = dict(POSITION_FIELDS)
    types["poll_time"] = "timestamp"

    def as_text(c: str) -> F.Column:
        # -0.0 and 0.0 are one value, as in any numeric DISTINCT.
        if types[c] == "double":
            return F.when(F.col(c) == 0, F.lit("0.0")).otherwise(F.col(c).cast("string"))
        return F.col(c).cast("string")

    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(types[c] == "string").alias("is_text"),
                    as_text(c).alias("v"),
                )
                for c in ALL_POSITION_COLUMNS
            ]
        )
    ).alias("_c")
    per_value = (
        pos.select(cells)
        .select("_c.*")
        .groupBy("column_name", "is_text", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    v, n, text = F.col("v"), F.col("n"), F.col("is_text")
    blank = F.regexp_replace(v, r"^\s+|\s+$", "") == ""
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), n).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(text & (v == "None"), n).otherwise(0)).cast("bigint").alias("none_text"),
        F.sum(F.when(text & blank, n).otherwise(0)).cast("bigint").alias("blank_text"),
        F.count(v).alias("distinct_values"),
    )


def quarantine_reason(lat: str = "lat", lon: str = "lon") -> F.Column:
    """First reason a report cannot feed the movement rules, or null when it can."""
    la, lo = F.col(lat), F.col(lon)
    return (
        F.when(F.col("time_position").isNull(), "no_fix")
        .when(
            la.isNull() | lo.isNull() | (la < -90) | (la > 90) | (lo < -180) | (lo > 180),
            "bad_coordinates",
        )
        .when(F.col("onground").isNull(), "no_ground_flag")
    )


def positions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports into accepted and quarantined rows; both sides are written, then read back."""
    pos = positions(spark, data_dir).select(*ALL_POSITION_COLUMNS)
    tagged = pos.withColumn("reason", quarantine_reason())
    out = fresh_dir(spark, "positions_quarantine")
    # One write splits the rows into two folders, accepted and quarantined.
    tagged.withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    ).write.partitionBy("status").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*ALL_POSITION_COLUMNS, "reason")


def hourly_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly batch: reports, aircraft, reports without fix, airborne reports, runnable flag."""
    pos = positions(spark, data_dir)
    h = hour_index("poll_time")
    per = pos.groupBy(h.alias("_h"), "icao24").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("time_position").isNull().cast("bigint")).alias("no_fix"),
        F.sum((F.col("onground") == F.lit(False)).cast("bigint")).alias("airborne"),
    )
    batches = per.groupBy("_h").agg(
        F.sum("n").cast("bigint").alias("reports"),
        F.count(F.lit(1)).alias("aircraft"),
        F.sum("no_fix").cast("bigint").alias("no_fix"),
        F.coalesce(F.sum("airborne"), F.lit(0)).cast("bigint").alias("airborne"),
    )
    prev = broadcast_if_small(
        present_hours(pos).select((F.col("_h") + 1).alias("_h"), F.lit(True).alias("_p"))
    )
    out = batches.join(prev, "_h", "left")
    return out.select(
        F.date_format(F.timestamp_seconds(F.col("_h") * 3600), "yyyy-MM-dd-HH").alias("batch_hour"),
        "reports",
        "aircraft",
        "no_fix",
        "airborne",
        F.coalesce(F.col("_p"), F.lit(False)).alias("has_previous"),
    )


# Text columns of the facility list checked for values that break naive CSV handling.
AIRPORT_TEXT_COLUMNS = ["ident", "name", "municipality", "keywords"]
# Longest text value a fixed-width consumer is assumed to accept.
MAX_TEXT_LENGTH = 255


def airport_text_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility text values with commas, quotes, outer blanks, non-ASCII letters or over 255 chars."""
    apt = airports(spark, data_dir)
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                for c in AIRPORT_TEXT_COLUMNS
            ]
        )
    ).alias("_c")
    v = F.col("_c.v")
    flags = apt.select("id", cells).select(
        "id",
        F.col("_c.column_name").alias("column_name"),
        v.contains(",").alias("has_comma"),
        v.contains('"').alias("has_quote"),
        (v.rlike(r"^\s") | v.rlike(r"\s$")).alias("outer_blank"),
        v.rlike(r"[^\x00-\x7F]").alias("non_ascii"),
        (F.char_length(v) > MAX_TEXT_LENGTH).alias("too_long"),
        F.char_length(v).cast("int").alias("length"),
    )
    return flags.where(
        F.col("has_comma")
        | F.col("has_quote")
        | F.col("outer_blank")
        | F.col("non_ascii")
        | F.col("too_long")
    )


# Reference SQL (DuckDB) for the diagnostics above.
_POS_COLS = ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" if t == "double" else c for c, t in POSITION_FIELDS
) + ", poll_time"

STALE_POSITION_REPORT_SQL = f"""
SELECT icao24, time_position, poll_time, CAST(epoch(poll_time) AS BIGINT) - time_position AS lag_seconds,
       {S.hour_of_epoch('time_position')} AS fix_hour, {S.hour_of_ts('poll_time')} AS batch_hour
FROM positions
WHERE time_position IS NOT NULL AND CAST(epoch(poll_time) AS BIGINT) - time_position > 900
"""

DUPLICATE_POSITION_REPORT_SQL = f"""
SELECT *, count(*) AS copies FROM (SELECT {_POS_COLS} FROM positions)
GROUP BY ALL HAVING count(*) > 1
"""

REPEATED_FIX_REPORT_SQL = """
SELECT icao24, time_position, count(*) AS rows,
       count(DISTINCT (lat, lon, onground)) AS variants
FROM positions WHERE time_position IS NOT NULL
GROUP BY icao24, time_position HAVING count(*) > 1
"""

IMPLAUSIBLE_SPEED_SEGMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT {_POS_COLS} FROM positions
           WHERE time_position IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
s AS (
  SELECT icao24, time_position, lat, lon, lead(time_position) OVER w AS t2,
         lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
  FROM d WINDOW w AS (PARTITION BY icao24 ORDER BY time_position, lat, lon)
), k AS (
  SELECT icao24, time_position AS from_time, t2 AS to_time,
         {S.haversine('lat', 'lon', 'lat2', 'lon2')} AS km
  FROM s WHERE t2 IS NOT NULL AND t2 <> time_position
)
SELECT icao24, from_time, to_time, km, km * 1000 / (to_time - from_time) AS speed_mps
FROM k WHERE km * 1000 / (to_time - from_time) > {MAX_SPEED_MPS}
"""

BOGUS_AIRCRAFT_DETECTION_SQL = """
WITH p AS (SELECT * FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL),
polls AS (SELECT icao24, poll_time, count(DISTINCT (lat, lon)) AS places, count(*) AS n
          FROM p GROUP BY icao24, poll_time)
SELECT icao24, count(*) FILTER (WHERE places > 1) AS conflicting_polls, count(*) AS polls,
       sum(n) AS reports
FROM polls GROUP BY icao24 HAVING count(*) FILTER (WHERE places > 1) > 0
"""

COORDINATE_VALIDITY_SQL = """
SELECT problem, count(*) AS reports, count(DISTINCT icao24) AS aircraft FROM (
  SELECT icao24, CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
                      WHEN lat < -90 OR lat > 90 THEN 'lat_out_of_range'
                      WHEN lon < -180 OR lon > 180 THEN 'lon_out_of_range'
                      ELSE 'valid' END AS problem
  FROM positions) GROUP BY problem
"""

POSITION_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (
        f"count(*) FILTER (WHERE {c} = 'None') AS none_text, "
        f"count(*) FILTER (WHERE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '') AS blank_text, "
        if t == "string"
        else "0 AS none_text, 0 AS blank_text, "
    )
    + f"count(DISTINCT {c}) AS distinct_values FROM positions"
    for c, t in POSITION_FIELDS + [("poll_time", "timestamp")]
)

POSITIONS_QUARANTINE_SQL = f"""
SELECT {_POS_COLS},
  CASE WHEN time_position IS NULL THEN 'no_fix'
       WHEN lat IS NULL OR lon IS NULL OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
         THEN 'bad_coordinates'
       WHEN onground IS NULL THEN 'no_ground_flag' END AS reason
FROM positions
"""

HOURLY_BATCH_SUMMARY_SQL = f"""
WITH b AS (SELECT {S.hour_of_ts('poll_time')} AS batch_hour, * FROM positions),
hours AS (SELECT DISTINCT batch_hour FROM b)
SELECT batch_hour, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (WHERE time_position IS NULL) AS no_fix,
       count(*) FILTER (WHERE onground = false) AS airborne,
       strftime(strptime(batch_hour, '%Y-%m-%d-%H') - INTERVAL 1 HOUR, '%Y-%m-%d-%H')
         IN (SELECT batch_hour FROM hours) AS has_previous
FROM b GROUP BY batch_hour
"""

AIRPORT_TEXT_ISSUES_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS column_name, contains({c}, ',') AS has_comma, "
    f"contains({c}, '\"') AS has_quote, regexp_matches({c}, '^\\s|\\s$') AS outer_blank, "
    f"regexp_matches({c}, '[^\\x00-\\x7F]') AS non_ascii, length({c}) > {MAX_TEXT_LENGTH} AS too_long, "
    f"CAST(length({c}) AS INTEGER) AS length FROM airports"
    for c in AIRPORT_TEXT_COLUMNS
) + "\n) WHERE has_comma OR has_quote OR outer_blank OR non_ascii OR too_long"
