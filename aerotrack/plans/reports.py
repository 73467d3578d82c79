"""Traffic reports over the stored movement and flight tables, and fix-time hour counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrack.functions.geo import haversine_km
from aerotrack.functions.ids import id_number, id_rank
from aerotrack.operators.ordinals import with_running_count
from aerotrack.operators.neighbours import NEXT, PREV, with_neighbours
from aerotrack.operators.pairing import DAY_SECONDS, next_at_or_after
from aerotrack.operators.sizing import broadcast_if_small
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, flights, movements, positions


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per facility id and UTC day (distinct aircraft-time pairs)."""
    moves = movements(spark, data_dir).select(
        "kind",
        "id",
        F.to_date(F.timestamp_seconds("time_position")).alias("day"),
        "icao24",
        "time_position",
    ).distinct()
    return moves.groupBy("id", "day").agg(
        F.sum((F.col("kind") == "departure").cast("bigint")).alias("departures"),
        F.sum((F.col("kind") == "arrival").cast("bigint")).alias("arrivals"),
    )


def busiest_airports_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten facility ids with the most distinct stored movements, ranked 1 to 10."""
    moves = movements(spark, data_dir).select("kind", "icao24", "time_position", "id").distinct()
    counts = moves.groupBy("id").agg(F.count(F.lit(1)).alias("movements"))
    order = [F.col("movements").desc(), id_rank("id").asc()]
    # A top-10 report: the limit is the feature; Spark keeps a bounded heap per task.
    top = counts.orderBy(*order).limit(10)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = broadcast_if_small(
        airports(spark, data_dir).select(F.col("id").alias("_num"), "name")
    )
    out = ranked.withColumn("_num", id_number("id")).join(names, "_num", "left")
    return out.select("rank", "id", "name", "movements")


def route_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed route: flights, distinct aircraft, mean minutes and mean km."""
    fl = flights(spark, data_dir)
    per_aircraft = fl.groupBy("departure_id", "arrival_id", "icao24").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration").alias("minutes"),
        F.sum("distance").alias("km"),
        F.count("duration").alias("n_duration"),
        F.count("distance").alias("n_distance"),
    )
    per_route = per_aircraft.groupBy("departure_id", "arrival_id").agg(
        F.sum("n").cast("bigint").alias("flights"),
        F.count("icao24").alias("aircraft"),
        (F.sum("minutes") / F.sum("n_duration")).cast("double").alias("avg_duration"),
        (F.sum("km") / F.sum("n_distance")).alias("avg_distance"),
    )
    return per_route


def country_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and total great-circle km between each pair of countries."""
    fl = flights(spark, data_dir)
    return fl.groupBy("departure_country", "arrival_country").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("distance").alias("total_km"),
    ).withColumn("domestic", F.col("departure_country") == F.col("arrival_country"))


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft: flights, minutes, km, first departure and last arrival."""
    fl = flights(spark, data_dir)
    return fl.groupBy("icao24").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("duration").cast("bigint").alias("minutes"),
        F.sum("distance").alias("km"),
        F.min("departure_time").alias("first_departure"),
        F.max("arrival_time").alias("last_arrival"),
    )


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight linked to the aircraft's next departure, with the turnaround in minutes."""
    fl = flights(spark, data_dir).distinct()
    legs = fl.select("icao24", "departure_time_ts", "arrival_time_ts", "arrival_id").withColumn(
        "_after", F.col("departure_time_ts") + 1
    )
    starts = fl.select(
        "icao24", F.col("departure_time_ts").alias("_dep"), F.col("departure_id").alias("_dep_id")
    ).distinct()
    linked = next_at_or_after(legs, starts, ["icao24"], "_after", "_dep", ["_dep_id"])
    nxt = F.col("_match.time")
    out = linked.select(
        "icao24",
        "departure_time_ts",
        "arrival_id",
        nxt.alias("next_departure_ts"),
        F.col("_match._dep_id").alias("next_departure_id"),
        F.floor((nxt - F.col("arrival_time_ts")) / 60).cast("bigint").alias("turnaround_minutes"),
        (F.col("arrival_id") == F.col("_match._dep_id")).alias("same_place"),
    )
    return out.distinct()


# Legs continue a chain when the next one leaves within this many seconds.
CHAIN_WINDOW_SECONDS = 86400


def aircraft_itinerary_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of legs where each leaves, within a day, from where the previous one landed."""
    fl = flights(spark, data_dir)
    legs = fl.groupBy("icao24", "departure_time_ts").agg(
        F.min(
            F.struct(
                F.col("arrival_id").alias("arrival_id"),
                F.col("arrival_time_ts").alias("arrival_time_ts"),
                F.col("departure_id").alias("departure_id"),
            )
        ).alias("_l")
    ).select(
        "icao24",
        "departure_time_ts",
        F.col("_l.arrival_id").alias("arrival_id"),
        F.col("_l.arrival_time_ts").alias("arrival_time_ts"),
        F.col("_l.departure_id").alias("departure_id"),
    )
    neigh = with_neighbours(
        legs,
        ["icao24"],
        ["departure_time_ts", "arrival_id", "arrival_time_ts", "departure_id"],
        DAY_SECONDS,
    )
    prv = F.col(PREV)
    wait = F.col("departure_time_ts") - prv["arrival_time_ts"]
    continues = (
        prv.isNotNull()
        & (F.col("departure_id") == prv["arrival_id"])
        & (wait >= 0)
        & (wait <= CHAIN_WINDOW_SECONDS)
    )
    marked = neigh.withColumn("_new", ~F.coalesce(continues, F.lit(False))).drop(PREV, NEXT)
    numbered = with_running_count(
        marked, ["icao24"], ["departure_time_ts"], "_new", DAY_SECONDS
    )
    chains = numbered.groupBy("icao24", "_count").agg(
        F.min(F.struct("departure_time_ts", "departure_id")).alias("_first"),
        F.count(F.lit(1)).alias("legs"),
        F.sort_array(F.collect_list(F.struct("departure_time_ts", "arrival_id"))).alias("_arr"),
    )
    return chains.select(
        "icao24",
        F.col("_first.departure_time_ts").alias("chain_start"),
        "legs",
        F.concat(
            F.array(F.col("_first.departure_id")),
            F.transform("_arr", lambda x: x["arrival_id"]),
        ).alias("facilities"),
    )


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights whose distance or duration disagrees with a recomputation."""
    fl = flights(spark, data_dir)
    apt = airports(spark, data_dir)
    dep = broadcast_if_small(
        apt.select(F.col("id").alias("_dn"), F.col("latitude_deg").alias("_dlat"), F.col("longitude_deg").alias("_dlon"))
    )
    arr = broadcast_if_small(
        apt.select(F.col("id").alias("_an"), F.col("latitude_deg").alias("_alat"), F.col("longitude_deg").alias("_alon"))
    )
    out = (
        fl.withColumn("_dn", id_number("departure_id"))
        .withColumn("_an", id_number("arrival_id"))
        .join(dep, "_dn", "left")
        .join(arr, "_an", "left")
    )
    expected_km = F.when(
        F.col("_dlat").isNotNull() & F.col("_alat").isNotNull(),
        haversine_km("_dlat", "_dlon", "_alat", "_alon"),
    )
    expected_min = F.floor((F.col("arrival_time_ts") - F.col("departure_time_ts")) / 60).cast("bigint")
    out = out.withColumn("expected_km", expected_km).withColumn("expected_minutes", expected_min)
    bad = (
        F.col("expected_km").isNull()
        | ~F.coalesce(F.abs(F.col("distance") - F.col("expected_km")) <= 0.001, F.lit(False))
        | ~F.coalesce(F.col("expected_minutes") == F.col("duration"), F.lit(False))
    )
    return out.where(bad).select(
        "icao24",
        "departure_time_ts",
        "departure_id",
        "arrival_id",
        "distance",
        "expected_km",
        "duration",
        "expected_minutes",
    )


def hourly_airborne_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of fix time: reports, aircraft seen airborne and aircraft seen on the ground."""
    pos = positions(spark, data_dir).where(F.col("time_position").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.col("time_position") / 3600) * 3600)
    per = pos.groupBy(hour.alias("hour"), "icao24").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("onground") == F.lit(False)).cast("int")).alias("air"),
        F.max((F.col("onground") == F.lit(True)).cast("int")).alias("ground"),
    )
    return per.groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("reports"),
        F.sum(F.coalesce("air", F.lit(0))).cast("bigint").alias("airborne_aircraft"),
        F.sum(F.coalesce("ground", F.lit(0))).cast("bigint").alias("ground_aircraft"),
    )


# Reference SQL (DuckDB) for the reports above.
_STORED = """
smv AS (SELECT 'departure' AS kind, * FROM departures UNION ALL SELECT 'arrival', * FROM arrivals)"""

AIRPORT_DAILY_TRAFFIC_SQL = f"""
WITH {_STORED},
m AS (SELECT DISTINCT kind, id, CAST(make_timestamp(time_position * 1000000) AS DATE) AS day,
                      icao24, time_position FROM smv)
SELECT id, day, count(*) FILTER (WHERE kind = 'departure') AS departures,
       count(*) FILTER (WHERE kind = 'arrival') AS arrivals
FROM m GROUP BY id, day
"""

BUSIEST_AIRPORTS_TOP10_SQL = f"""
WITH {_STORED},
m AS (SELECT DISTINCT kind, icao24, time_position, id FROM smv),
c AS (SELECT id, count(*) AS n FROM m GROUP BY id),
r AS (SELECT id, n, row_number() OVER (
        ORDER BY n DESC, TRY_CAST(id AS BIGINT) IS NULL, TRY_CAST(id AS BIGINT), id) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, r.id, a.name, n AS movements
FROM r LEFT JOIN airports a ON a.id = TRY_CAST(r.id AS BIGINT) WHERE rk <= 10
"""

ROUTE_FLIGHT_COUNTS_SQL = """
SELECT departure_id, arrival_id, count(*) AS flights, count(DISTINCT icao24) AS aircraft,
       avg(duration) AS avg_duration, avg(distance) AS avg_distance
FROM flights GROUP BY departure_id, arrival_id
"""

COUNTRY_PAIR_FLOWS_SQL = """
SELECT departure_country, arrival_country, count(*) AS flights, sum(distance) AS total_km,
       departure_country = arrival_country AS domestic
FROM flights GROUP BY departure_country, arrival_country
"""

AIRCRAFT_UTILIZATION_SQL = """
SELECT icao24, count(*) AS flights, CAST(sum(duration) AS BIGINT) AS minutes, sum(distance) AS km,
       min(departure_time) AS first_departure, max(arrival_time) AS last_arrival
FROM flights GROUP BY icao24
"""

AIRCRAFT_ROTATIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights),
nx AS (SELECT DISTINCT icao24, departure_time_ts AS nd, departure_id AS nid FROM f),
firsts AS (
  SELECT f.icao24, f.departure_time_ts, f.arrival_id, f.arrival_time_ts,
         (SELECT min(nd) FROM nx WHERE nx.icao24 = f.icao24 AND nx.nd > f.departure_time_ts) AS nd
  FROM f
)
SELECT DISTINCT c.icao24, c.departure_time_ts, c.arrival_id, c.nd AS next_departure_ts,
       (SELECT min(nid) FROM nx WHERE nx.icao24 = c.icao24 AND nx.nd = c.nd) AS next_departure_id,
       CAST(floor((c.nd - c.arrival_time_ts) / 60) AS BIGINT) AS turnaround_minutes,
       c.arrival_id = (SELECT min(nid) FROM nx WHERE nx.icao24 = c.icao24 AND nx.nd = c.nd) AS same_place
FROM firsts c
"""

AIRCRAFT_ITINERARY_CHAINS_SQL = """
WITH legs AS (
  SELECT icao24, departure_time_ts,
         arg_min(arrival_id, (arrival_id, arrival_time_ts, departure_id)) AS arrival_id,
         arg_min(arrival_time_ts, (arrival_id, arrival_time_ts, departure_id)) AS arrival_time_ts,
         arg_min(departure_id, (arrival_id, arrival_time_ts, departure_id)) AS departure_id
  FROM flights GROUP BY icao24, departure_time_ts
), marked AS (
  SELECT *, CASE WHEN lag(arrival_id) OVER w = departure_id
                  AND departure_time_ts - lag(arrival_time_ts) OVER w BETWEEN 0 AND 86400
             THEN 0 ELSE 1 END AS new_chain
  FROM legs WINDOW w AS (PARTITION BY icao24 ORDER BY departure_time_ts)
), numbered AS (
  SELECT *, sum(new_chain) OVER (PARTITION BY icao24 ORDER BY departure_time_ts
                                 ROWS UNBOUNDED PRECEDING) AS chain
  FROM marked
)
SELECT icao24, min(departure_time_ts) AS chain_start, count(*) AS legs,
       list_concat([arg_min(departure_id, departure_time_ts)],
                   list(arrival_id ORDER BY departure_time_ts)) AS facilities
FROM numbered GROUP BY icao24, chain
"""

ROUTE_DISTANCE_CHECK_SQL = f"""
WITH c AS (
  SELECT f.icao24, f.departure_time_ts, f.departure_id, f.arrival_id, f.distance, f.duration,
         CASE WHEN da.id IS NOT NULL AND aa.id IS NOT NULL THEN
           {S.haversine('da.latitude_deg', 'da.longitude_deg', 'aa.latitude_deg', 'aa.longitude_deg')}
         END AS expected_km,
         CAST(floor((f.arrival_time_ts - f.departure_time_ts) / 60) AS BIGINT) AS expected_minutes
  FROM flights f
  LEFT JOIN airports da ON da.id = TRY_CAST(f.departure_id AS BIGINT)
  LEFT JOIN airports aa ON aa.id = TRY_CAST(f.arrival_id AS BIGINT)
)
SELECT icao24, departure_time_ts, departure_id, arrival_id, distance, expected_km, duration,
       expected_minutes
FROM c
WHERE expected_km IS NULL OR NOT coalesce(abs(distance - expected_km) <= 0.001, false)
   OR NOT coalesce(expected_minutes = duration, false)
"""

HOURLY_AIRBORNE_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(time_position / 3600) AS BIGINT) * 3600 * 1000000) AS hour,
       count(*) AS reports,
       count(DISTINCT icao24) FILTER (WHERE onground = false) AS airborne_aircraft,
       count(DISTINCT icao24) FILTER (WHERE onground = true) AS ground_aircraft
FROM positions WHERE time_position IS NOT NULL GROUP BY 1
"""
