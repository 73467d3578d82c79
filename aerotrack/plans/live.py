"""The live picture: which aircraft are in the air at the latest poll, and where they took off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.operators.spatial import with_nearest
from aerotrack.operators.tracks import GAP_SECONDS, TRACK_ORDER, clean_positions, fire_rules, track_neighbours
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, positions


def in_flight(pos: DataFrame, facilities: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Aircraft whose track ends in the air at most ``gap_seconds`` before the latest poll.

    Last reports and last departures are maxima per aircraft, which Spark combines before it
    shuffles, so an address with very many reports costs no more than others. Departures are
    looked for on the tracks of aircraft in flight only. The departure is null when the track
    has none, and so is its facility when none is near; no earlier departure takes its place.
    """
    now = pos.agg(F.unix_seconds(F.max("poll_time"))).scalar()
    clean = clean_positions(pos)
    latest = F.max(F.struct(*TRACK_ORDER))
    last = clean.groupBy("icao24").agg(latest.alias("last")).where(
        (F.col("last.onground") == F.lit(False)) & (F.col("last.time_position") >= now - gap_seconds)
    )
    tracks = clean.join(last, "icao24", "left_semi")
    fired = fire_rules(track_neighbours(tracks), gap_seconds, keep=["onground"])
    departures = fired.where(F.col("kind") == "departure").groupBy("icao24").agg(latest.alias("departure"))
    found = last.join(departures, "icao24", "left").select(
        "icao24",
        F.col("last.time_position").alias("time_position"),
        F.col("last.lat").alias("lat"),
        F.col("last.lon").alias("lon"),
        F.col("departure.time_position").alias("departure_time"),
        F.col("departure.lat").alias("from_lat"),
        F.col("departure.lon").alias("from_lon"),
    )
    return with_nearest(found, facilities, "from_lat", "from_lon").select(
        "icao24", "time_position", "lat", "lon", "departure_time", F.col("nearest_id").cast("string").alias("departure_id")
    )


def aircraft_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft in the air at the latest poll of the position day, with their last departure."""
    return in_flight(positions(spark, data_dir), airports(spark, data_dir))


# Reference SQL (DuckDB): whole tracks ordered backwards, and every facility measured.
AIRCRAFT_IN_FLIGHT_SQL = f"""
WITH {S.TRACKS}, {S.MOVES},
last_row AS (
  SELECT * FROM tr QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY time_position DESC, onground DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
), dep AS (
  SELECT * FROM mv WHERE kind = 'departure' QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY time_position DESC, rule = 'observed' DESC, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
), near AS (
  SELECT dep.icao24, a.id, {S.haversine('dep.lat', 'dep.lon', 'a.latitude_deg', 'a.longitude_deg')} AS km
  FROM dep, airports a
), best AS (
  SELECT icao24, CAST(arg_min(id, (km, id)) AS VARCHAR) AS id FROM near WHERE km < 5 GROUP BY icao24
)
SELECT l.icao24, l.time_position, l.lat, l.lon, dep.time_position AS departure_time, best.id AS departure_id
FROM last_row l LEFT JOIN dep USING (icao24) LEFT JOIN best USING (icao24)
WHERE l.onground = false
  AND l.time_position >= (SELECT CAST(floor(epoch(max(poll_time))) AS BIGINT) FROM positions) - 900
"""
