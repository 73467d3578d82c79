"""Aircraft that came closer to each other in the air than they should."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.geo import grid_cell, haversine_km, reach_cells
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import positions

# The usual separation: 5 nautical miles and 1000 feet.
SEPARATION_KM = 9.26
SEPARATION_M = 304.8
# Fixes of one poll further apart in time than this do not show the same moment.
SAME_MOMENT_SECONDS = 10
# So that rounding never drops a pair at the edge of a cell.
_SLACK = 1e-6


def find_encounters(
    pos: DataFrame, km: float = SEPARATION_KM, metres: float = SEPARATION_M, seconds: int = SAME_MOMENT_SECONDS
) -> DataFrame:
    """Pairs of aircraft under both limits in one poll, with their closest reports.

    Reports are dealt by poll, place and height: space is cut into cubes and the air above into
    bands. One side of a pair looks up its own cell, the other is listed in every cell within
    reach, so each pair meets exactly once. A busy airport is parted by height, and reports
    without a place, ground reports and repeated rows are gone before.
    """
    fixes = pos.where(
        (F.col("onground") == F.lit(False))
        & F.col("time_position").isNotNull()
        & F.col("baro_altitude").isNotNull()
        & F.col("lat").between(-90, 90)
        & F.col("lon").between(-180, 180)
    ).select("icao24", "poll_time", "time_position", "lat", "lon", F.col("baro_altitude").alias("height"))
    fixes = fixes.distinct()
    # Cells of twice the least size: a report is listed in two to five of them on average.
    side, band = 4 * km, 4 * metres
    cell = grid_cell("lat", "lon", side)
    own = fixes.select(
        "poll_time",
        *(cell[c].alias(c) for c in ("cx", "cy", "cz")),
        F.floor(F.col("height") / band).alias("band"),
        F.struct("icao24", "time_position", "lat", "lon", "height").alias("a"),
    )
    bands = F.sequence(
        F.floor((F.col("height") - metres - _SLACK) / band), F.floor((F.col("height") + metres + _SLACK) / band)
    )
    listed = fixes.select(
        "poll_time",
        F.explode(reach_cells("lat", "lon", km + _SLACK, side)).alias("_cell"),
        bands.alias("_bands"),
        F.struct("icao24", "time_position", "lat", "lon", "height").alias("b"),
    ).select("poll_time", "_cell.*", F.explode("_bands").alias("band"), "b")
    met = own.join(listed, ["poll_time", "cx", "cy", "cz", "band"]).where(
        (F.col("a.icao24") < F.col("b.icao24"))
        & (F.abs(F.col("a.time_position") - F.col("b.time_position")) <= seconds)
        & (F.abs(F.col("a.height") - F.col("b.height")) < metres)
    )
    met = met.withColumn("km", haversine_km("a.lat", "a.lon", "b.lat", "b.lon")).where(F.col("km") < km)
    closest = met.groupBy(
        F.col("a.icao24").alias("aircraft_a"), F.col("b.icao24").alias("aircraft_b"), "poll_time"
    ).agg(F.min(F.struct("km", F.abs(F.col("a.height") - F.col("b.height")).alias("metres"))).alias("_c"))
    return closest.select(
        "aircraft_a",
        "aircraft_b",
        "poll_time",
        F.col("_c.km").alias("distance_km"),
        F.col("_c.metres").alias("altitude_difference"),
    )


def aircraft_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of aircraft that came under the usual separation on the position day."""
    return find_encounters(positions(spark, data_dir))


# Reference SQL (DuckDB): all pairs of one poll.
AIRCRAFT_ENCOUNTERS_SQL = f"""
WITH p AS (
  SELECT DISTINCT icao24, poll_time, time_position, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon,
         CAST(baro_altitude AS DOUBLE) AS h
  FROM positions WHERE onground = false AND time_position IS NOT NULL AND baro_altitude IS NOT NULL
   AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), m AS (
  SELECT a.icao24 AS aircraft_a, b.icao24 AS aircraft_b, a.poll_time,
         {S.haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km, abs(a.h - b.h) AS dh
  FROM p a JOIN p b ON a.poll_time = b.poll_time AND a.icao24 < b.icao24
  WHERE abs(a.time_position - b.time_position) <= {SAME_MOMENT_SECONDS} AND abs(a.h - b.h) < {SEPARATION_M}
)
SELECT aircraft_a, aircraft_b, poll_time, min(km) AS distance_km, arg_min(dh, (km, dh)) AS altitude_difference
FROM m WHERE km < {SEPARATION_KM} GROUP BY 1, 2, 3
"""
