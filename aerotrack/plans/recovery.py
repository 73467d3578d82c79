"""Flights that the stored movements miss, found from where each aircraft turned up next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.geo import haversine_km
from aerotrack.operators.flights import SHARED_ADDRESS, one_id_per_movement, with_facilities
from aerotrack.operators.neighbours import NEXT, with_neighbours
from aerotrack.operators.pairing import DAY_SECONDS
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, movements

# Facilities nearer to each other than this may be one place under two ids.
SAME_PLACE_KM = 10.0


def find_missed_flights(moves: DataFrame, facilities: DataFrame, same_place_km: float = SAME_PLACE_KM) -> DataFrame:
    """Flights between two neighbouring movements of an aircraft that lie at different airports.

    A departure and the arrival after it are a known flight. Any other two neighbours at
    different airports mean that the aircraft flew in between without both ends being seen:
    ``missing`` tells which movement is not stored. Both ends must be served airports.
    """
    each = one_id_per_movement(moves.where(F.col("icao24") != SHARED_ADDRESS))
    each = each.withColumn("landed", F.col("kind") == "arrival")
    nxt = F.col(NEXT)
    legs = with_neighbours(each, ["icao24"], ["time_position", "landed", "id"], DAY_SECONDS).where(
        nxt.isNotNull() & (F.col("landed") | ~nxt["landed"])
    )
    missing = F.when(~F.col("landed"), "arrival").when(nxt["landed"], "departure").otherwise("both")
    pairs = legs.select(
        "icao24",
        F.col("time_position").alias("from_time"),
        nxt["time_position"].alias("to_time"),
        F.col("id").alias("departure_id"),
        nxt["id"].alias("arrival_id"),
        missing.alias("missing"),
    )
    placed = with_facilities(pairs, facilities).where(F.col("dep_found") & F.col("arr_found"))
    far = placed.withColumn("distance", haversine_km("dep_lat", "dep_lon", "arr_lat", "arr_lon"))
    return far.where(F.col("distance") > same_place_km).select(*pairs.columns, "distance")


def missed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that the stored movement tables miss."""
    return find_missed_flights(movements(spark, data_dir), airports(spark, data_dir))


# Reference SQL (DuckDB): one window over each aircraft's movements.
MISSED_FLIGHTS_SQL = f"""
WITH {S.STORED_MOVES}, legs AS (
  SELECT icao24, kind, time_position AS t, id, lead(kind) OVER w AS kind2, lead(time_position) OVER w AS t2, lead(id) OVER w AS id2
  FROM one_id WHERE icao24 <> '{SHARED_ADDRESS}'
  WINDOW w AS (PARTITION BY icao24 ORDER BY time_position, kind = 'arrival')
), far AS (
  SELECT legs.*, {S.haversine('a.latitude_deg', 'a.longitude_deg', 'b.latitude_deg', 'b.longitude_deg')} AS distance
  FROM legs JOIN airports a ON a.id = TRY_CAST(legs.id AS BIGINT) JOIN airports b ON b.id = TRY_CAST(id2 AS BIGINT)
  WHERE a.type LIKE '%airport' AND b.type LIKE '%airport' AND NOT (kind = 'departure' AND kind2 = 'arrival')
)
SELECT icao24, t AS from_time, t2 AS to_time, id AS departure_id, id2 AS arrival_id,
       CASE WHEN kind <> kind2 THEN 'both' WHEN kind = 'departure' THEN 'arrival' ELSE 'departure' END AS missing, distance
FROM far WHERE distance > {SAME_PLACE_KM}
"""
