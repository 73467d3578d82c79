"""Hand-made tracks and flight-table loads with known results.

All rows here are made up for the tests. Times are seconds after 2024-01-01 00:00 UTC;
the hour being processed is 3600-7199 and the hour before it 0-3599. Each case is one
aircraft; a row is (time, ground flag, lat, lon).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerotrack.operators.flights import build_flights
from aerotrack.operators.movements import hourly_reports
from aerotrack.operators.spatial import radius_join
from aerotrack.operators.tracks import clean_positions, fire_rules, track_neighbours
from aerotrack.plans.flights import new_flights
from aerotrack.plans.matching import callsign_per_flight, reports_in_flights
from aerotrack.sources.tables import AIRPORT_FIELDS
from aerotrack.streaming.movements import ROWS_PER_TASK, sorting_tasks

BASE = 1704067200
RUN = (BASE + 3600) // 3600

# Facilities (made up): id, type, latitude, longitude.
FACILITIES = [
    (1, "large_airport", 10.0, 20.0),
    (2, "small_airport", 11.0, 20.0),
    (3, "heliport", 12.02, 20.0),
    (4, "medium_airport", 12.0, 20.0),
    (5, "small_airport", 0.0, 179.99),
    (6, "small_airport", 30.0, 20.0),
    (7, "small_airport", 30.0, 20.0),
    (8, "small_airport", 89.99, -160.0),
]

G, A = True, False
# case -> rows (time after BASE or None, ground flag, lat, lon)
TRACKS = {
    "ordinary": [(3700, G, 10.001, 20.0), (3820, A, 10.02, 20.0), (4500, A, 10.5, 20.0),
                 (5300, A, 10.98, 20.0), (5420, G, 11.0, 20.0)],
    "takeoff_across_hour": [(3540, G, 10.001, 20.0), (3660, A, 10.02, 20.0)],
    "previous_run": [(1000, G, 10.001, 20.0), (1120, A, 10.01, 20.0), (1240, G, 10.001, 20.0)],
    "gap_900": [(3000, A, 10.01, 20.0), (3900, A, 10.01, 20.0)],
    "gap_901": [(3000, A, 10.01, 20.0), (3901, A, 10.01, 20.0)],
    "double_arrival": [(3000, A, 10.98, 20.0), (4000, G, 11.0, 20.0)],
    "double_departure": [(3700, G, 10.001, 20.0), (4700, A, 10.02, 20.0), (5400, A, 10.98, 20.0),
                         (5520, G, 11.0, 20.0)],
    "heliport_nearer": [(3700, G, 10.001, 20.0), (3820, A, 12.03, 20.0), (3940, G, 12.0, 20.0)],
    "same_airport": [(3700, G, 10.001, 20.0), (3820, A, 10.01, 20.0), (3940, G, 10.001, 20.0)],
    "inside_radius": [(3700, A, 10.044, 20.0)],
    "outside_radius": [(3700, A, 10.045, 20.0)],
    "antimeridian": [(3700, A, 0.0, -179.99)],
    "across_pole": [(3700, A, 89.99, 20.0)],
    "distance_tie": [(3700, A, 30.01, 20.0)],
    "null_coordinate": [(3700, A, None, 20.0)],
    "null_time_skipped": [(3700, G, 10.001, 20.0), (None, G, 10.001, 20.0), (3820, A, 10.02, 20.0)],
    "null_state": [(3700, G, 10.001, 20.0), (3820, None, 10.01, 20.0), (3940, A, 10.02, 20.0)],
}

# case -> movements the hour reports, as (rule, time, facility).
EXPECTED_MOVES = {
    "ordinary": {("dep_seen", 3700, 1), ("arr_seen", 5300, 2)},
    "takeoff_across_hour": {("dep_seen", 3540, 1)},
    "previous_run": set(),
    "gap_900": set(),
    "gap_901": {("arr_inferred", 3000, 1), ("dep_inferred", 3901, 1)},
    "double_arrival": {("arr_seen", 3000, 2), ("arr_inferred", 3000, 2)},
    "double_departure": {("dep_seen", 3700, 1), ("dep_inferred", 4700, 1), ("arr_seen", 5400, 2)},
    "heliport_nearer": {("dep_seen", 3700, 1), ("arr_seen", 3820, 3)},
    "same_airport": {("dep_seen", 3700, 1), ("arr_seen", 3820, 1)},
    "inside_radius": {("dep_inferred", 3700, 1)},
    "outside_radius": set(),
    "antimeridian": {("dep_inferred", 3700, 5)},
    "across_pole": {("dep_inferred", 3700, 8)},
    "distance_tie": {("dep_inferred", 3700, 6), ("dep_inferred", 3700, 7)},
    "null_coordinate": set(),
    "null_time_skipped": {("dep_seen", 3700, 1)},
    "null_state": set(),
}

RULE_CODE = {
    ("departure", "observed"): "dep_seen",
    ("departure", "inferred"): "dep_inferred",
    ("arrival", "observed"): "arr_seen",
    ("arrival", "inferred"): "arr_inferred",
}


def _airports(spark):
    rows = []
    for fid, ftype, lat, lon in FACILITIES:
        row = {n: None for n, _ in AIRPORT_FIELDS}
        row.update(id=fid, ident=f"F{fid}", type=ftype, name=f"Facility {fid}",
                   latitude_deg=lat, longitude_deg=lon, iso_country="XX")
        rows.append(tuple(row[n] for n, _ in AIRPORT_FIELDS))
    schema = ", ".join(f"{n} {t}" for n, t in AIRPORT_FIELDS)
    return spark.createDataFrame(rows, schema)


def _positions(spark):
    rows = []
    for case, track in TRACKS.items():
        last = 0
        for t, ground, lat, lon in track:
            when = BASE + (t if t is not None else last + 60)
            last = t if t is not None else last
            poll = dt.datetime.fromtimestamp(when + 5, tz=dt.timezone.utc).replace(tzinfo=None)
            rows.append((case, BASE + t if t is not None else None, ground, lat, lon, poll))
    schema = "icao24 string, time_position bigint, onground boolean, lat double, lon double, poll_time timestamp"
    return spark.createDataFrame(rows, schema)


def _nearest_per_rule(cands):
    best = cands.groupBy("kind", "rule", "icao24", "time_position").agg(
        F.min("distance_km").alias("m")
    )
    return cands.join(best, ["kind", "rule", "icao24", "time_position"]).where(
        F.col("distance_km") == F.col("m")
    )


def test_hourly_rules_on_hand_made_tracks(spark):
    pos = _positions(spark)
    present = spark.createDataFrame([(RUN - 1,), (RUN,)], "_h long")
    reports = hourly_reports(clean_positions(pos), present, runs=[RUN])
    found = _nearest_per_rule(radius_join(reports, _airports(spark))).collect()
    got = {case: set() for case in TRACKS}
    for r in found:
        got[r.icao24].add((RULE_CODE[(r.kind, r.rule)], r.time_position - BASE, r.id))
    assert got == EXPECTED_MOVES


def test_hour_without_previous_batch_reports_nothing(spark):
    pos = _positions(spark)
    present = spark.createDataFrame([(RUN,)], "_h long")
    assert hourly_reports(clean_positions(pos), present, runs=[RUN]).count() == 0


def test_hourly_run_deals_and_sorts_reports_once(spark):
    present = spark.createDataFrame([(RUN - 1,), (RUN,)], "_h long")
    reports = hourly_reports(clean_positions(_positions(spark)), present, own=False)
    plan = reports._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1


def test_sorting_tasks_grow_with_the_rows(spark):
    assert sorting_tasks(0, cores=8) is None
    assert sorting_tasks(8 * ROWS_PER_TASK, cores=8) is None
    assert sorting_tasks(50 * ROWS_PER_TASK + 1, cores=8) == 51
    present = spark.createDataFrame([(RUN - 1,), (RUN,)], "_h long")
    clean = clean_positions(_positions(spark))
    dealt = hourly_reports(clean, present, own=False, tasks=51)
    assert "_bucket" in (plan := dealt._jdf.queryExecution().optimizedPlan().toString()) and "], 51" in plan
    assert sorted(dealt.collect()) == sorted(hourly_reports(clean, present, own=False).collect())


def test_flights_from_hand_made_tracks(spark):
    pos = _positions(spark)
    present = spark.createDataFrame([(RUN - 1,), (RUN,)], "_h long")
    reports = hourly_reports(clean_positions(pos), present, runs=[RUN])
    cands = radius_join(reports, _airports(spark))
    one = cands.groupBy("kind", "icao24", "time_position").agg(
        F.min(F.struct("distance_km", "id")).alias("b")
    ).select("kind", "icao24", "time_position", F.col("b.id").cast("string").alias("id"))
    flights = build_flights(one, _airports(spark)).collect()
    got = {(f.icao24, f.departure_time_ts - BASE, f.arrival_time_ts - BASE, f.duration) for f in flights}
    assert got == {
        ("ordinary", 3700, 5300, 26),
        ("double_departure", 3700, 5400, 28),
        ("double_departure", 4700, 5400, 11),
    }
    ordinary = [f for f in flights if f.icao24 == "ordinary"][0]
    assert ordinary.distance == pytest.approx(111.195, abs=1e-3)


def test_whole_track_rules_ignore_hours(spark):
    # Over the whole track the take-off reported by an earlier hour is found as well.
    pos = _positions(spark).where(F.col("icao24") == "previous_run")
    moves = fire_rules(track_neighbours(clean_positions(pos))).collect()
    got = {(RULE_CODE[(m.kind, m.rule)], m.time_position - BASE) for m in moves}
    assert got == {("dep_seen", 1000), ("arr_seen", 1120)}


def _moves(spark, rows):
    return spark.createDataFrame(rows, "kind string, icao24 string, time_position long, id string")


def test_incremental_refresh_pairs_with_all_arrivals(spark):
    apt = _airports(spark)
    moves = [
        ("departure", "a1", 100, "2"),
        ("departure", "a1", 200, "1"),
        ("arrival", "a1", 300, "2"),
        ("arrival", "a1", 900, "4"),
    ]
    empty = spark.createDataFrame([], "icao24 string, departure_time_ts long")
    first = new_flights(_moves(spark, moves), apt, empty).collect()
    assert {(f.departure_time_ts, f.arrival_time_ts) for f in first} == {(200, 300)}

    table = spark.createDataFrame([(f.icao24, f.departure_time_ts) for f in first], empty.schema)
    # A second refresh adds nothing: 100 still pairs with 300 (same facility), never 900.
    assert new_flights(_moves(spark, moves), apt, table).count() == 0

    later = moves + [("departure", "a1", 1000, "4"), ("arrival", "a1", 2000, "1")]
    third = new_flights(_moves(spark, later), apt, table).collect()
    assert {(f.departure_time_ts, f.arrival_time_ts) for f in third} == {(1000, 2000)}


def test_sql_distance_function_equals_column_function(spark):
    from aerotrack.functions.geo import haversine_km, register_sql_functions

    register_sql_functions(spark)
    pairs = [(10.0, 20.0, 11.0, 20.0), (0.0, 179.99, 0.0, -179.99), (89.99, 0.0, 89.99, 180.0),
             (1.0, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    rows = df.select(
        F.expr("gcd_distance(a, b, c, d)").alias("sql"), haversine_km("a", "b", "c", "d").alias("col")
    ).collect()
    for r in rows[:-1]:
        assert r.sql == pytest.approx(r.col, abs=1e-9)
    assert rows[-1].sql is None and rows[-1].col is None
    assert rows[0].col == pytest.approx(111.195, abs=1e-3)


def test_flight_table_is_created_when_absent(spark):
    from aerotrack.session import fresh_dir
    from aerotrack.sources.tables import FLIGHT_COLUMNS, ensure_flight_table

    path = fresh_dir(spark, "test_flight_table")
    first = ensure_flight_table(spark, path)
    assert first.columns == FLIGHT_COLUMNS and first.count() == 0
    assert ensure_flight_table(spark, path).count() == 0


def test_reports_belong_to_the_leg_they_were_sent_on(spark):
    # The first two flights end at the same arrival.
    flights = spark.createDataFrame(
        [("a", 10, 50), ("a", 30, 50), ("a", 60, 90), ("b", 0, 20)],
        "icao24 string, departure_time_ts long, arrival_time_ts long",
    )
    times = [5, 10, 29, 30, 30, 50, 55, 60, 90, 91, None]
    reports = spark.createDataFrame([("a", t) for t in times] + [("c", 10)], "icao24 string, time_position long")
    found = sorted((r.time_position, r._since, r._arrival) for r in reports_in_flights(flights, reports).collect())
    assert found == [
        (10, 10, 50), (29, 10, 50), (30, 30, 50), (30, 30, 50), (50, 30, 50), (60, 60, 90), (90, 60, 90),
    ]


def test_callsigns_are_chosen_without_reading_positions_again(spark, small_dir):
    found = callsign_per_flight(spark, small_dir)
    assert found.inputFiles() == []
    assert found.count() > 0
