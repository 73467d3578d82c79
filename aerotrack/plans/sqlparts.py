"""Shared pieces of the DuckDB reference SQL kept beside each job.

The reference SQL states each result the plain way (full windows per aircraft,
cross joins with a distance predicate, range joins with MIN) so that it is
independent of the Spark plans it checks. Times in DuckDB are converted to UTC
explicitly, so the SQL does not depend on the DuckDB session time zone.
"""

from __future__ import annotations


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle km between two points in degrees (radius 6371.0), as SQL."""
    h = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN ({h}) > 1 THEN 1.0 ELSE ({h}) END)))"


def hour_of_ts(ts: str) -> str:
    """UTC hour of a timestamp column as YYYY-MM-DD-HH."""
    return f"strftime(({ts}) AT TIME ZONE 'UTC', '%Y-%m-%d-%H')"


def hour_of_epoch(seconds: str) -> str:
    return f"strftime(make_timestamp(({seconds}) * 1000000), '%Y-%m-%d-%H')"


TRACK_ORDER = (
    "time_position, onground NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, batch_hour"
)

# Fixed reports with their batch hour, and their neighbours along each track.
TRACKS = f"""
tr AS (
  SELECT icao24, time_position, onground, CAST(lat AS DOUBLE) AS lat,
         CAST(lon AS DOUBLE) AS lon, {hour_of_ts('poll_time')} AS batch_hour
  FROM positions WHERE time_position IS NOT NULL
), nb AS (
  SELECT *, lag(time_position) OVER w AS prev_t, lead(time_position) OVER w AS next_t,
         lead(onground) OVER w AS next_og, lead(batch_hour) OVER w AS next_batch,
         lag(onground) OVER w AS prev_og
  FROM tr WINDOW w AS (PARTITION BY icao24 ORDER BY {TRACK_ORDER})
)"""

# The four rules over whole tracks.
MOVES = """
mv AS (
  SELECT 'departure' AS kind, 'observed' AS rule, icao24, time_position, lat, lon, batch_hour, next_batch
  FROM nb WHERE onground AND next_og = false
  UNION ALL
  SELECT 'departure', 'inferred', icao24, time_position, lat, lon, batch_hour, next_batch
  FROM nb WHERE onground = false AND (prev_t IS NULL OR time_position - prev_t > 900)
  UNION ALL
  SELECT 'arrival', 'observed', icao24, time_position, lat, lon, batch_hour, next_batch
  FROM nb WHERE onground = false AND next_og = true
  UNION ALL
  SELECT 'arrival', 'inferred', icao24, time_position, lat, lon, batch_hour, next_batch
  FROM nb WHERE onground = false AND (next_t IS NULL OR next_t - time_position > 900)
)"""

# Every movement with every facility strictly within 5 km (cross join).
CANDIDATES = f"""
cand AS (
  SELECT mv.kind, mv.rule, mv.icao24, mv.time_position, a.id,
         {haversine('mv.lat', 'mv.lon', 'a.latitude_deg', 'a.longitude_deg')} AS distance_km
  FROM mv, airports a
  WHERE {haversine('mv.lat', 'mv.lon', 'a.latitude_deg', 'a.longitude_deg')} < 5
)"""

# One facility per kind, icao24, time: nearest, ties to the lowest id.
MATCHED = """
matched AS (
  SELECT kind, icao24, time_position, CAST(arg_min(id, (distance_km, id)) AS VARCHAR) AS id,
         min(distance_km) AS distance_km
  FROM cand GROUP BY kind, icao24, time_position
)"""


def flights_from(moves_cte: str) -> str:
    """Flight rows from a CTE ``{moves_cte}(kind, icao24, time_position, id)`` with one id per key."""
    dep_lat, dep_lon = "da.latitude_deg", "da.longitude_deg"
    arr_lat, arr_lon = "aa.latitude_deg", "aa.longitude_deg"
    return f"""
deps AS (SELECT icao24, time_position AS d, id AS did FROM {moves_cte} WHERE kind = 'departure'),
arrs AS (SELECT icao24, time_position AS a, id AS aid FROM {moves_cte} WHERE kind = 'arrival'),
paired AS (
  SELECT deps.icao24, d, did, min(a) AS a FROM deps LEFT JOIN arrs
    ON deps.icao24 = arrs.icao24 AND a >= d GROUP BY deps.icao24, d, did
),
pairs AS (
  SELECT p.icao24, d, did, p.a, arrs.aid FROM paired p
  LEFT JOIN arrs ON arrs.icao24 = p.icao24 AND arrs.a = p.a
),
served AS (SELECT * FROM airports WHERE type LIKE '%airport'),
fl AS (
  SELECT p.icao24, d AS departure_time_ts, p.a AS arrival_time_ts,
         make_timestamp(d * 1000000) AS departure_time, make_timestamp(p.a * 1000000) AS arrival_time,
         did AS departure_id, aid AS arrival_id, da.name AS departure_name,
         da.iso_country AS departure_country, aa.name AS arrival_name, aa.iso_country AS arrival_country,
         CAST(floor((p.a - d) / 60) AS BIGINT) AS duration,
         {haversine(dep_lat, dep_lon, arr_lat, arr_lon)} AS distance
  FROM pairs p
  JOIN served da ON da.id = TRY_CAST(did AS BIGINT)
  JOIN served aa ON aa.id = TRY_CAST(aid AS BIGINT)
  WHERE p.a IS NOT NULL AND da.id <> aa.id
)"""


# Stored movement rows, one per kind, icao24, time: the numerically smallest id.
STORED_MOVES = """
smv AS (
  SELECT 'departure' AS kind, * FROM departures UNION ALL SELECT 'arrival', * FROM arrivals
), one_id AS (
  SELECT kind, icao24, time_position,
         arg_min(id, (TRY_CAST(id AS BIGINT) IS NULL, TRY_CAST(id AS BIGINT), id)) AS id
  FROM smv GROUP BY kind, icao24, time_position
)"""


def strip_sql(expr: str) -> str:
    """Outer whitespace removed; empty text becomes null."""
    return f"nullif(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '')"


def typed_sql(expr: str, spark_type: str) -> str:
    """Text converted like :func:`aerotrack.functions.parsing.typed`, null when it does not convert."""
    if spark_type == "string":
        return expr
    if spark_type in ("bigint", "int"):
        target = "BIGINT" if spark_type == "bigint" else "INTEGER"
        return (
            f"(CASE WHEN regexp_matches({expr}, '^\\s*[+-]?\\d+\\s*$') "
            f"THEN TRY_CAST(trim({expr}) AS {target}) END)"
        )
    if spark_type == "double":
        return (
            f"(CASE WHEN regexp_matches({expr}, "
            f"'(?i)^\\s*[+-]?((\\d+(\\.\\d*)?|\\.\\d+)(e[+-]?\\d+)?|nan|inf|infinity)\\s*$') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"
        )
    if spark_type == "boolean":
        low = f"lower(trim({expr}))"
        return f"(CASE WHEN {low} = 'true' THEN true WHEN {low} = 'false' THEN false END)"
    raise ValueError(spark_type)


# The 17 landed position fields and their types, in landed order.
FIELDS = [
    ("icao24", "string"), ("callsign", "string"), ("origin_country", "string"),
    ("time_position", "bigint"), ("last_contact", "bigint"), ("lon", "double"), ("lat", "double"),
    ("baro_altitude", "double"), ("onground", "boolean"), ("velocity", "double"),
    ("true_track", "double"), ("vertical_rate", "double"), ("sensors", "int"),
    ("geo_altitude", "double"), ("squawk", "string"), ("spi", "boolean"), ("position_source", "int"),
]

# Snapshot documents flattened: one row per element of states.
SNAPSHOT_ROWS = (
    """
docs AS (
  SELECT file_name, poll_time,
         CASE WHEN json_valid(payload) THEN json_extract(payload, '$.states') END AS states
  FROM snapshots
), st AS (
  SELECT file_name, poll_time, states,
         unnest(range(CAST(json_array_length(states) AS BIGINT))) AS i
  FROM docs WHERE json_type(states) = 'ARRAY'
), el AS (
  SELECT file_name, poll_time, i, json_extract(states, '$[' || i || ']') AS s FROM st
), snap AS (
  SELECT file_name, poll_time, CAST(i AS INTEGER) AS state_index, """
    + ",\n         ".join(
        typed_sql(strip_sql(f"json_extract_string(s, '$[{k}]')"), t) + f" AS {n}"
        for k, (n, t) in enumerate(FIELDS)
    )
    + """
  FROM el
)"""
)

# Landed CSV lines tokenised (quoted fields may hold commas; "" is one quote).
CSV_LINES = (
    """
tok AS (
  SELECT file_name, line_no,
         list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
           lambda f: CASE WHEN regexp_matches(f, '^".*"$')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS f
  FROM position_lines WHERE trim(line) <> ''
), raw AS (
  SELECT file_name, line_no, len(f) AS n, """
    + ",\n         ".join(
        f"CASE WHEN f[{k + 1}] IN ('None', '') THEN NULL ELSE f[{k + 1}] END AS r{k}"
        for k in range(len(FIELDS))
    )
    + """
  FROM tok
), csv AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
         split_part(regexp_extract(file_name, '[^/]*$'), '_', 1) AS batch_hour, """
    + ",\n         ".join(typed_sql(f"r{k}", t) + f" AS {n}" for k, (n, t) in enumerate(FIELDS))
    + """,
         n = 17 AND """
    + " AND ".join(
        f"(r{k} IS NULL OR {typed_sql(f'r{k}', t)} IS NOT NULL)" for k, (_, t) in enumerate(FIELDS)
    )
    + """ AS good
  FROM raw
)"""
)


def hourly_sql(
    rows: str, present: str, runs_filter: str = "", per_run: bool = False, own: bool = True
) -> str:
    """Movements of hourly runs, one row per kind, icao24, time (nearest, lowest id, earliest run).

    ``rows`` is a CTE with icao24, time_position, onground, lat, lon, bh (batch hour
    index); ``present`` a CTE with the hour indexes ``h`` that have rows. Without ``own`` a
    run needs rows only in the hour before, up to the last hour with rows.
    """
    hours = present if own else (
        f"(SELECT unnest(range((SELECT min(h) FROM {present}), (SELECT max(h) FROM {present}) + 1)) AS h)"
    )
    run_cond = f"AND {runs_filter}" if runs_filter else ""
    cand_dist = haversine("mv.lat", "mv.lon", "a.latitude_deg", "a.longitude_deg")
    return f"""
runs AS (SELECT h AS run FROM {hours} WHERE h - 1 IN (SELECT h FROM {present}) {run_cond}),
rr AS (SELECT x.*, run, x.bh = run AS cur FROM {rows} x JOIN runs ON x.bh = run OR x.bh = run - 1
       WHERE x.time_position IS NOT NULL),
hn AS (
  SELECT *, lag(time_position) OVER w AS prev_t, lead(time_position) OVER w AS next_t,
         lead(onground) OVER w AS next_og, lead(cur) OVER w AS next_cur
  FROM rr WINDOW w AS (PARTITION BY run, icao24
                       ORDER BY time_position, onground NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, cur)
), mv AS (
  SELECT 'departure' AS kind, icao24, time_position, lat, lon, run FROM hn
  WHERE onground AND next_og = false AND next_cur
  UNION ALL SELECT 'departure', icao24, time_position, lat, lon, run FROM hn
  WHERE onground = false AND cur AND (prev_t IS NULL OR time_position - prev_t > 900)
  UNION ALL SELECT 'arrival', icao24, time_position, lat, lon, run FROM hn
  WHERE onground = false AND next_og = true AND next_cur
  UNION ALL SELECT 'arrival', icao24, time_position, lat, lon, run FROM hn
  WHERE onground = false AND NOT cur AND (next_t IS NULL OR next_t - time_position > 900)
), hc AS (
  SELECT mv.kind, mv.icao24, mv.time_position, mv.run, a.id, {cand_dist} AS d
  FROM mv, airports a WHERE {cand_dist} < 5
), hb AS (
  {"SELECT kind, icao24, time_position, arg_min(id, (d, id)) AS id, run FROM hc GROUP BY kind, icao24, time_position, run" if per_run else
   "SELECT kind, icao24, time_position, arg_min(id, (d, id, run)) AS id, arg_min(run, (d, id, run)) AS run FROM hc GROUP BY kind, icao24, time_position"}
), hourly AS (
  SELECT kind, icao24, time_position, CAST(id AS VARCHAR) AS id,
         strftime(make_timestamp(CAST(run AS BIGINT) * 3600 * 1000000), '%Y-%m-%d-%H') AS batch_hour
  FROM hb
)"""


# Position rows with their batch hour index, and the hours that have rows.
POSITION_HOURS = """
prow AS (SELECT icao24, time_position, onground, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon,
                CAST(floor(epoch(poll_time) / 3600) AS BIGINT) AS bh FROM positions),
phours AS (SELECT DISTINCT CAST(floor(epoch(poll_time) / 3600) AS BIGINT) AS h FROM positions)"""
