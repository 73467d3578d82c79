"""Flights as they stood hour by hour, found in one pass.

A movement has two times: when it happened, and the hour whose run reported it. A flight
table refreshed every hour pairs each departure with the first arrival known by then, and
keeps the first flight that this gives. Replaying the hours one by one is slow over many
days. Here each departure meets only the arrivals that can ever be the first known one.

Call the hours between an arrival and its report its delay. Arrivals with equal delays are
reported in the order in which they happened, so of each delay only the first one at or
after the departure matters. Delays are few, so each departure has a handful of candidates,
however long it stays open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrack.functions.ids import id_rank
from aerotrack.functions.timekeys import hour_index_key, key_to_hour_index
from aerotrack.operators.flights import flights_from_pairs
from aerotrack.operators.pairing import next_at_or_after
from aerotrack.sources.tables import FLIGHT_COLUMNS


def pairs_by_hour(reports: DataFrame) -> DataFrame:
    """Every pairing that a departure has at some hour, with the hours at which it can change.

    ``reports`` holds kind, icao24, time_position, id and batch_hour, the run that reported
    the row; one movement may be reported by several runs. Output: icao24,
    departure_time_ts, departure_id, arrival_time_ts, arrival_id, hour (an hour index).
    """
    rows = reports.select(
        "kind",
        "icao24",
        "time_position",
        id_rank("id").alias("place"),
        key_to_hour_index("batch_hour").alias("hour"),
    )
    departures = (
        rows.where(F.col("kind") == "departure")
        .groupBy("icao24", F.col("time_position").alias("departure_time_ts"))
        .agg(F.collect_set(F.struct("hour", "place")).alias("departures"))
    )
    arrivals = rows.where(F.col("kind") == "arrival").select(
        "icao24",
        (F.col("hour") - F.floor(F.col("time_position") / 3600)).alias("delay"),
        F.col("time_position").alias("arrival_time_ts"),
        "hour",
        "place",
    )
    delays = arrivals.select("icao24", "delay").distinct()
    first = next_at_or_after(
        departures.join(delays, "icao24"),
        arrivals,
        ["icao24", "delay"],
        "departure_time_ts",
        "arrival_time_ts",
        ["hour", "place"],
    )
    met = (
        first.where(F.col("_match").isNotNull())
        .groupBy("icao24", "departure_time_ts")
        .agg(F.first("departures").alias("departures"), F.collect_list("_match").alias("arrivals"))
    )

    def reported(rows: str) -> Column:
        return F.filter(rows, lambda r: r["hour"] <= F.col("hour"))

    changes = F.array_union(
        F.transform("departures", lambda r: r["hour"]), F.transform("arrivals", lambda r: r["hour"])
    )
    known = met.withColumn("hour", F.explode(changes)).select(
        "icao24",
        "departure_time_ts",
        "hour",
        F.array_min(F.transform(reported("departures"), lambda r: r["place"])).alias("_from"),
        F.array_min(
            F.transform(reported("arrivals"), lambda r: F.struct(r["time"].alias("time"), r["place"].alias("place")))
        ).alias("_to"),
    )
    return known.where(F.col("_from").isNotNull() & F.col("_to").isNotNull()).select(
        "icao24",
        "departure_time_ts",
        F.col("_from.txt").alias("departure_id"),
        F.col("_to.time").alias("arrival_time_ts"),
        F.col("_to.place.txt").alias("arrival_id"),
        "hour",
    )


def first_known_flights(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """The flights that hourly refreshes append, with ``refresh_hour``, the hour that appends each.

    A departure gives a flight at the first hour at which its pairing links two different
    airports; what is reported later does not change it.
    """
    flights = flights_from_pairs(pairs_by_hour(reports), airports, keep=["hour"])
    kept = [c for c in FLIGHT_COLUMNS if c not in ("icao24", "departure_time_ts")]
    first = flights.groupBy("icao24", "departure_time_ts").agg(
        F.min_by(F.struct(*kept), "hour").alias("_flight"), F.min("hour").alias("_hour")
    )
    flight = first.select("icao24", "departure_time_ts", "_flight.*", hour_index_key("_hour").alias("refresh_hour"))
    return flight.select(*FLIGHT_COLUMNS, "refresh_hour")
