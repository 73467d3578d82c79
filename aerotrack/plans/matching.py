"""Jobs that match movements and reports to facilities, and flights found in the position day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrack.functions.geo import haversine_km
from aerotrack.operators import tracks as T
from aerotrack.operators.flights import (
    flights_from_pairs,
    pair_departures,
    served_airports as _served,
)
from aerotrack.operators.movements import nearest_single, nearest_with_ties
from aerotrack.operators.neighbours import NEXT, with_neighbours
from aerotrack.operators.pairing import next_at_or_after
from aerotrack.operators.suffix import suffix_totals
from aerotrack.operators.spatial import (
    nearest_any_distance,
    radius_join,
    with_candidates,
    with_nearest,
)
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import airports, positions
from aerotrack.session import checkpointed


def airport_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole-track movement with every facility strictly within 5 km, and the distance."""
    moves = T.track_movements(positions(spark, data_dir))
    return radius_join(moves, airports(spark, data_dir)).select(
        "kind", "rule", "icao24", "time_position", "id", "distance_km"
    )


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movement, the facilities at the smallest distance under 5 km, every tie kept."""
    moves = T.track_movements(positions(spark, data_dir))
    return nearest_with_ties(moves, airports(spark, data_dir))


def nearest_airport_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movement, one facility: the nearest within 5 km, ties to the lowest id."""
    moves = T.track_movements(positions(spark, data_dir))
    return nearest_single(moves, airports(spark, data_dir))


def matched_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-track movements with one facility each: kind, icao24, time_position, id."""
    moves = T.track_movements(positions(spark, data_dir))
    return nearest_single(moves, airports(spark, data_dir)).select(
        "kind", "icao24", "time_position", "id"
    )


def unmatched_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements no facility claims, with the distance to the nearest facility anywhere.

    The unmatched rows are written once to the shared checkpoint folder, because the
    widening nearest search reads them once per level.
    """
    apt = airports(spark, data_dir)
    moves = T.track_movements(positions(spark, data_dir))
    lonely = with_candidates(moves, apt).where(F.size("_cands") == 0).drop("_cands")
    lonely = checkpointed(spark, lonely)
    return nearest_any_distance(lonely, apt).select(
        "kind", "rule", "icao24", "time_position", "lat", "lon", "nearest_km"
    )


def antimeridian_pole_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate matches across the antimeridian or above 85 degrees of latitude."""
    moves = T.track_movements(positions(spark, data_dir))
    cands = radius_join(
        moves, airports(spark, data_dir), payload=("latitude_deg", "longitude_deg")
    )
    lon, flon = F.col("lon"), F.col("longitude_deg")
    across = (F.signum(lon) * F.signum(flon) < 0) & (F.abs(lon) > 179) & (F.abs(flon) > 179)
    polar = (F.abs(F.col("lat")) > 85) | (F.abs(F.col("latitude_deg")) > 85)
    return cands.where(across | polar).select(
        "kind", "rule", "icao24", "time_position", "id", "distance_km"
    )


def served_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities flights may be enriched with: type ends in 'airport'."""
    return _served(airports(spark, data_dir))


def close_airport_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of facilities closer than 5 km, where one movement can match several."""
    apt = airports(spark, data_dir)
    points = apt.select(
        F.col("id").alias("id_a"),
        F.col("type").alias("type_a"),
        F.col("latitude_deg").alias("lat"),
        F.col("longitude_deg").alias("lon"),
    )
    pairs = radius_join(points, apt, payload=("type",))
    return pairs.where(F.col("id_a") < F.col("id")).select(
        "id_a",
        F.col("id").alias("id_b"),
        "type_a",
        F.col("type").alias("type_b"),
        "distance_km",
    )


def airport_ground_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground reports and distinct aircraft at each facility's nearest-match area over the day."""
    pos = positions(spark, data_dir).where(
        (F.col("onground") == F.lit(True)) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("icao24", "lat", "lon", "poll_time")
    near = with_nearest(pos, airports(spark, data_dir)).where(F.col("nearest_id").isNotNull())
    per_aircraft = near.groupBy("nearest_id", "icao24").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("poll_time").alias("first_poll"),
        F.max("poll_time").alias("last_poll"),
    )
    return per_aircraft.groupBy(F.col("nearest_id").alias("id")).agg(
        F.sum("n").cast("bigint").alias("ground_reports"),
        F.count(F.lit(1)).alias("aircraft"),
        F.min("first_poll").alias("first_poll"),
        F.max("last_poll").alias("last_poll"),
    )


def _day_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    moves = T.track_movements(positions(spark, data_dir))
    # Matching already leaves one facility per kind, aircraft and time. Pairing reads these few
    # rows several times; stored, they don't shuffle all positions again for each read.
    matched = checkpointed(spark, nearest_single(moves, airports(spark, data_dir)))
    return flights_from_pairs(pair_departures(matched), airports(spark, data_dir))


def positions_to_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights between two different airports found in the whole position day."""
    return _day_flights(spark, data_dir)


def reports_in_flights(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Reports that lie inside a flight, tagged with the arrival their flights end at.

    A flight runs from its departure to the first arrival at or after it. Flights of
    one aircraft that end at different arrivals therefore never overlap, and flights
    that share an arrival are nested ranges ending there. So every report belongs to
    at most one such group. The group's departures cut it into legs, each ending a second
    before the next one or at the arrival, and a report belongs to the first leg that ends
    at or after it, if it is not earlier than the leg's departure. An as-of lookup
    finds it, so reports are never paired with every flight of their aircraft.
    Output: the report columns plus ``_arrival`` and the leg's departure, ``_since``.
    """
    legs = flights.select(
        "icao24", F.col("arrival_time_ts").alias("_arrival"), F.col("departure_time_ts").alias("_since")
    ).distinct()
    following = F.lead("_since").over(Window.partitionBy("icao24", "_arrival").orderBy("_since"))
    legs = legs.withColumn("_until", F.coalesce(following - 1, F.col("_arrival")))
    reps = reports.where(F.col("time_position").isNotNull())
    found = next_at_or_after(
        reps, legs, ["icao24"], "time_position", "_until", ["_since", "_arrival"]
    )
    return found.where(F.col("_match._since") <= F.col("time_position")).select(
        *reps.columns, F.col("_match._arrival").alias("_arrival"), F.col("_match._since").alias("_since")
    )


def _stored_day_flights(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The position day's flights, computed once and written to the checkpoint folder.

    The jobs below read the flights three times (groups, markers, result); the cut
    keeps them from re-running the whole track and matching plan for each read.
    """
    flights = _day_flights(spark, data_dir).select(
        "icao24", "departure_time_ts", "arrival_time_ts", *columns
    )
    return checkpointed(spark, flights)


def _flight_markers(flights: DataFrame, *extra: str) -> DataFrame:
    return flights.select(
        "icao24", F.col("arrival_time_ts").alias("_arrival"), "departure_time_ts", *extra
    )


def flight_position_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight of the position day: reports flown, airborne reports and top altitude.

    A flight's reports are those of its group at or after its departure, so the
    counts and the maximum are suffix totals within the group.
    """
    flights = _stored_day_flights(spark, data_dir)
    reps = positions(spark, data_dir).select("icao24", "time_position", "onground", "baro_altitude")
    inside = reports_in_flights(flights, reps)
    totals = suffix_totals(
        inside,
        _flight_markers(flights),
        ["icao24", "_arrival"],
        "time_position",
        "departure_time_ts",
        sums={
            "reports": F.lit(1).cast("bigint"),
            "airborne_reports": (F.col("onground") == F.lit(False)).cast("bigint"),
        },
        maxes={"max_baro_altitude": F.col("baro_altitude").cast("double")},
    )
    return totals.select(
        "icao24",
        "departure_time_ts",
        F.col("reports").cast("bigint").alias("reports"),
        F.col("airborne_reports").cast("bigint").alias("airborne_reports"),
        "max_baro_altitude",
    )


def flight_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance flown along each flight's reported track against the airport-to-airport distance.

    The group's distinct points are put in time order once; each point carries the
    step to the next one, and a flight's path is the sum of steps from its first point.
    """
    flights = _stored_day_flights(spark, data_dir, "distance")
    reps = positions(spark, data_dir).select("icao24", "time_position", "lat", "lon")
    points = (
        reports_in_flights(flights, reps)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("icao24", "_arrival", "time_position", "lat", "lon")
        .distinct()
    )
    neigh = with_neighbours(points, ["icao24", "_arrival"], ["time_position", "lat", "lon"], 3600)
    step = F.coalesce(
        haversine_km(F.col("lat"), F.col("lon"), F.col(NEXT)["lat"], F.col(NEXT)["lon"]),
        F.lit(0.0),
    )
    totals = suffix_totals(
        neigh,
        _flight_markers(flights, "distance"),
        ["icao24", "_arrival"],
        "time_position",
        "departure_time_ts",
        sums={"points": F.lit(1).cast("bigint"), "path_km": step},
    )
    return totals.select(
        "icao24",
        "departure_time_ts",
        F.col("points").cast("bigint").alias("points"),
        F.col("path_km").cast("double").alias("path_km"),
        "distance",
        (F.col("path_km") / F.col("distance")).alias("ratio"),
    )


def callsign_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The callsign each flight's reports used most (ties to the smallest text).

    Reports are counted per leg and callsign first, and only these counts are kept. Per
    group and callsign, the counts of the legs from each departure on are added up as
    suffix totals; markers are the group's flights times the group's callsigns, a
    product bounded by what one group holds, never by the aircraft's whole history.
    """
    flights = _stored_day_flights(spark, data_dir)
    reps = positions(spark, data_dir).select("icao24", "time_position", "callsign")
    cs = F.regexp_replace("callsign", r"^\s+|\s+$", "")
    named = reps.select("icao24", "time_position", cs.alias("cs")).where(~F.col("cs").isin("", "None"))
    heard = reports_in_flights(flights, named).groupBy("icao24", "_arrival", "_since", "cs").agg(
        F.count(F.lit(1)).alias("n")
    )
    heard = checkpointed(spark, heard)
    names = heard.select("icao24", "_arrival", "cs").distinct()
    markers = _flight_markers(flights).join(names, ["icao24", "_arrival"], "inner")
    counts = suffix_totals(
        heard,
        markers,
        ["icao24", "_arrival", "cs"],
        "_since",
        "departure_time_ts",
        sums={"n": F.col("n")},
    ).where(F.col("n") > 0)
    best = counts.groupBy("icao24", "departure_time_ts").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("cs").alias("cs"))).alias("_b"),
        F.count(F.lit(1)).alias("callsigns"),
    )
    out = flights.select("icao24", "departure_time_ts").join(
        best, ["icao24", "departure_time_ts"], "left"
    )
    return out.select(
        "icao24",
        "departure_time_ts",
        F.col("_b.cs").alias("callsign"),
        F.coalesce("callsigns", F.lit(0)).cast("bigint").alias("callsigns"),
    )


# Reference SQL (DuckDB) for the jobs above: cross joins with the distance predicate.
AIRPORT_CANDIDATES_SQL = f"""
WITH {S.TRACKS}, {S.MOVES}, {S.CANDIDATES}
SELECT kind, rule, icao24, time_position, id, distance_km FROM cand
"""

NEAREST_AIRPORT_SQL = f"""
WITH {S.TRACKS}, {S.MOVES}, {S.CANDIDATES}
SELECT kind, icao24, time_position, CAST(id AS VARCHAR) AS id FROM (
  SELECT *, min(distance_km) OVER (PARTITION BY kind, icao24, time_position) AS m FROM cand
) WHERE distance_km = m
"""

NEAREST_AIRPORT_SINGLE_SQL = f"""
WITH {S.TRACKS}, {S.MOVES}, {S.CANDIDATES}, {S.MATCHED}
SELECT kind, icao24, time_position, id, distance_km FROM matched
"""

MATCHED_MOVEMENTS_SQL = f"""
WITH {S.TRACKS}, {S.MOVES}, {S.CANDIDATES}, {S.MATCHED}
SELECT kind, icao24, time_position, id FROM matched
"""

UNMATCHED_MOVEMENTS_SQL = f"""
WITH {S.TRACKS}, {S.MOVES},
dist AS (
  SELECT mv.kind, mv.rule, mv.icao24, mv.time_position, mv.lat, mv.lon, mv.batch_hour, mv.next_batch,
         min({S.haversine('mv.lat', 'mv.lon', 'a.latitude_deg', 'a.longitude_deg')}) AS nearest_km
  FROM (SELECT *, row_number() OVER () AS rid FROM mv) mv, airports a
  GROUP BY mv.rid, mv.kind, mv.rule, mv.icao24, mv.time_position, mv.lat, mv.lon, mv.batch_hour, mv.next_batch
)
SELECT kind, rule, icao24, time_position, lat, lon, nearest_km FROM dist
WHERE nearest_km IS NULL OR nearest_km >= 5
"""

SERVED_AIRPORTS_SQL = "SELECT * FROM airports WHERE type LIKE '%airport'"

CLOSE_AIRPORT_PAIRS_SQL = f"""
SELECT a.id AS id_a, b.id AS id_b, a.type AS type_a, b.type AS type_b,
       {S.haversine('a.latitude_deg', 'a.longitude_deg', 'b.latitude_deg', 'b.longitude_deg')} AS distance_km
FROM airports a, airports b
WHERE a.id < b.id
  AND {S.haversine('a.latitude_deg', 'a.longitude_deg', 'b.latitude_deg', 'b.longitude_deg')} < 5
"""

ANTIMERIDIAN_POLE_MATCHES_SQL = f"""
WITH {S.TRACKS}, {S.MOVES}
SELECT mv.kind, mv.rule, mv.icao24, mv.time_position, a.id,
       {S.haversine('mv.lat', 'mv.lon', 'a.latitude_deg', 'a.longitude_deg')} AS distance_km
FROM mv, airports a
WHERE {S.haversine('mv.lat', 'mv.lon', 'a.latitude_deg', 'a.longitude_deg')} < 5
  AND ((sign(mv.lon) * sign(a.longitude_deg) < 0 AND abs(mv.lon) > 179 AND abs(a.longitude_deg) > 179)
       OR abs(mv.lat) > 85 OR abs(a.latitude_deg) > 85)
"""

AIRPORT_GROUND_ACTIVITY_SQL = f"""
WITH g AS (
  SELECT row_number() OVER () AS rid, icao24, poll_time, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon
  FROM positions WHERE onground AND lat IS NOT NULL AND lon IS NOT NULL
), c AS (
  SELECT g.rid, g.icao24, g.poll_time, a.id,
         {S.haversine('g.lat', 'g.lon', 'a.latitude_deg', 'a.longitude_deg')} AS d
  FROM g, airports a
  WHERE {S.haversine('g.lat', 'g.lon', 'a.latitude_deg', 'a.longitude_deg')} < 5
), best AS (
  SELECT rid, any_value(icao24) AS icao24, any_value(poll_time) AS poll_time, arg_min(id, (d, id)) AS id
  FROM c GROUP BY rid
)
SELECT id, count(*) AS ground_reports, count(DISTINCT icao24) AS aircraft,
       min(poll_time) AS first_poll, max(poll_time) AS last_poll
FROM best GROUP BY id
"""

_DAY_FLIGHTS = f"WITH {S.TRACKS}, {S.MOVES}, {S.CANDIDATES}, {S.MATCHED}, {S.flights_from('matched')}"

POSITIONS_TO_FLIGHTS_SQL = f"""
{_DAY_FLIGHTS}
SELECT * FROM fl
"""

_FLIGHT_REPORTS = """
rep AS (
  SELECT fl.icao24, fl.departure_time_ts, p.time_position, p.onground, p.baro_altitude, p.callsign,
         CAST(p.lat AS DOUBLE) AS lat, CAST(p.lon AS DOUBLE) AS lon
  FROM fl JOIN positions p ON p.icao24 = fl.icao24
   AND p.time_position BETWEEN fl.departure_time_ts AND fl.arrival_time_ts
)"""

FLIGHT_POSITION_TRACKS_SQL = f"""
{_DAY_FLIGHTS}, {_FLIGHT_REPORTS}
SELECT icao24, departure_time_ts, count(*) AS reports,
       count(*) FILTER (WHERE onground = false) AS airborne_reports,
       CAST(max(baro_altitude) AS DOUBLE) AS max_baro_altitude
FROM rep GROUP BY icao24, departure_time_ts
"""

FLIGHT_PATH_LENGTH_SQL = f"""
{_DAY_FLIGHTS}, {_FLIGHT_REPORTS},
pts AS (SELECT DISTINCT icao24, departure_time_ts, time_position, lat, lon FROM rep
        WHERE lat IS NOT NULL AND lon IS NOT NULL),
steps AS (
  SELECT icao24, departure_time_ts, lat, lon,
         lead(lat) OVER w AS nlat, lead(lon) OVER w AS nlon
  FROM pts WINDOW w AS (PARTITION BY icao24, departure_time_ts ORDER BY time_position, lat, lon)
),
per AS (
  SELECT icao24, departure_time_ts, count(*) AS points,
         coalesce(sum({S.haversine('lat', 'lon', 'nlat', 'nlon')}), 0.0) AS path_km
  FROM steps GROUP BY icao24, departure_time_ts
)
SELECT per.icao24, per.departure_time_ts, points, path_km, fl.distance, path_km / fl.distance AS ratio
FROM per JOIN fl USING (icao24, departure_time_ts)
"""

CALLSIGN_PER_FLIGHT_SQL = f"""
{_DAY_FLIGHTS}, {_FLIGHT_REPORTS},
cs AS (
  SELECT icao24, departure_time_ts, regexp_replace(callsign, '^\\s+|\\s+$', '', 'g') AS c FROM rep
),
counted AS (
  SELECT icao24, departure_time_ts, c, count(*) AS n FROM cs
  WHERE c IS NOT NULL AND c <> '' AND c <> 'None' GROUP BY ALL
),
best AS (
  SELECT icao24, departure_time_ts, arg_min(c, (-n, c)) AS callsign, count(*) AS callsigns
  FROM counted GROUP BY ALL
)
SELECT fl.icao24, fl.departure_time_ts, best.callsign, coalesce(best.callsigns, 0) AS callsigns
FROM fl LEFT JOIN best USING (icao24, departure_time_ts)
"""
