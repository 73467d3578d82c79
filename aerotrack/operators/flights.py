"""From movements to flights.

A flight is a departure paired with the same aircraft's first arrival at or after it,
kept only when both facilities are airports (type ending in 'airport') and differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrack.functions.geo import haversine_km
from aerotrack.functions.ids import id_number, id_rank
from aerotrack.operators.pairing import next_at_or_after
from aerotrack.operators.sizing import broadcast_if_small
from aerotrack.sources.tables import FLIGHT_COLUMNS

# Many unconfigured transmitters share this address, so its movements are no single aircraft's.
SHARED_ADDRESS = "000000"


def served_airports(airports: DataFrame) -> DataFrame:
    """Facilities flights may be enriched with: type ends in 'airport' (case-sensitive)."""
    return airports.where(F.col("type").endswith("airport"))


def one_id_per_movement(movements: DataFrame) -> DataFrame:
    """One row per kind, icao24 and time_position, keeping the numerically smallest id.

    Ids that are not integers rank after all integers, then by text. Repeated rows
    collapse. Output: kind, icao24, time_position, id.
    """
    best = (
        movements.groupBy("kind", "icao24", "time_position")
        .agg(F.min(id_rank("id")).alias("_r"))
    )
    return best.select("kind", "icao24", "time_position", F.col("_r.txt").alias("id"))


def pair_departures(moves: DataFrame) -> DataFrame:
    """Each departure with the first arrival at or after it (equal times pair).

    Input: one row per kind, icao24, time_position with id. Output: icao24,
    departure_time_ts, departure_id, arrival_time_ts, arrival_id (null when open).
    """
    deps = moves.where(F.col("kind") == "departure").select(
        "icao24",
        F.col("time_position").alias("departure_time_ts"),
        F.col("id").alias("departure_id"),
    )
    arrs = moves.where(F.col("kind") == "arrival").select(
        "icao24", F.col("time_position").alias("arrival_time_ts"), F.col("id").alias("arrival_id")
    )
    paired = next_at_or_after(
        deps, arrs, ["icao24"], "departure_time_ts", "arrival_time_ts", ["arrival_id"]
    )
    return paired.select(
        "icao24",
        "departure_time_ts",
        "departure_id",
        F.col("_match.time").alias("arrival_time_ts"),
        F.col("_match.arrival_id").alias("arrival_id"),
    )


def _facility_lookup(airports: DataFrame, prefix: str) -> DataFrame:
    return broadcast_if_small(
        served_airports(airports).select(
            F.col("id").alias(f"{prefix}_num"),
            F.lit(True).alias(f"{prefix}_found"),
            F.col("name").alias(f"{prefix}_name"),
            F.col("iso_country").alias(f"{prefix}_country"),
            F.col("latitude_deg").alias(f"{prefix}_lat"),
            F.col("longitude_deg").alias(f"{prefix}_lon"),
        )
    )


def with_facilities(pairs: DataFrame, airports: DataFrame) -> DataFrame:
    """Attach served-airport details for both ends (null when the id is not one)."""
    dep = _facility_lookup(airports, "dep")
    arr = _facility_lookup(airports, "arr")
    out = pairs.withColumn("dep_num", id_number("departure_id")).withColumn(
        "arr_num", id_number("arrival_id")
    )
    out = out.join(dep, "dep_num", "left").join(arr, "arr_num", "left")
    return out


def flights_from_pairs(pairs: DataFrame, airports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Completed flights between two different served airports: the 13 flight columns and ``keep``."""
    out = with_facilities(pairs, airports).where(
        F.col("arrival_time_ts").isNotNull()
        & F.col("dep_found").isNotNull()
        & F.col("arr_found").isNotNull()
        & (F.col("dep_num") != F.col("arr_num"))
    )
    return out.select(
        "icao24",
        "departure_time_ts",
        "arrival_time_ts",
        F.timestamp_seconds("departure_time_ts").alias("departure_time"),
        F.timestamp_seconds("arrival_time_ts").alias("arrival_time"),
        "departure_id",
        "arrival_id",
        F.col("dep_name").alias("departure_name"),
        F.col("dep_country").alias("departure_country"),
        F.col("arr_name").alias("arrival_name"),
        F.col("arr_country").alias("arrival_country"),
        F.floor((F.col("arrival_time_ts") - F.col("departure_time_ts")) / 60)
        .cast("bigint")
        .alias("duration"),
        haversine_km("dep_lat", "dep_lon", "arr_lat", "arr_lon").alias("distance"),
        *keep,
    ).select(*FLIGHT_COLUMNS, *keep)


def build_flights(movements: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights from movement rows (kind, icao24, time_position, id, ...)."""
    return flights_from_pairs(pair_departures(one_id_per_movement(movements)), airports)


def flight_candidates(movements: DataFrame, airports: DataFrame) -> DataFrame:
    """Every departure's pairing with the reason it would not become a flight."""
    pairs = pair_departures(one_id_per_movement(movements))
    out = with_facilities(pairs, airports)
    status = (
        F.when(F.col("arrival_time_ts").isNull(), "open")
        .when(F.col("dep_found").isNull() | F.col("arr_found").isNull(), "unknown_facility")
        .when(F.col("dep_num") == F.col("arr_num"), "same_facility")
        .otherwise("ok")
    )
    return out.select(
        "icao24",
        "departure_time_ts",
        "departure_id",
        "arrival_time_ts",
        "arrival_id",
        status.alias("status"),
    )
