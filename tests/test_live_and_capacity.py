"""Live picture, facility peaks, missed flights and airborne sessions on small made-up rows."""

from __future__ import annotations

import datetime as dt

from aerotrack.plans.capacity import parking_peaks, peak_spans
from aerotrack.plans.live import in_flight
from aerotrack.plans.recovery import find_missed_flights
from aerotrack.session import fresh_dir
from aerotrack.streaming.sessions import follow_airborne, read_sessions

MOVES = "kind string, icao24 string, time_position long, id string"
REPORTS = "icao24 string, time_position long, lat double, lon double, onground boolean, poll_time timestamp"
PLACES = "id long, type string, name string, iso_country string, latitude_deg double, longitude_deg double"


def places(spark):
    rows = [(1, "small_airport", "A", "XX", 0.0, 0.0), (2, "large_airport", "B", "XX", 0.0, 1.0)]
    rows += [(3, "heliport", "C", "XX", 1.0, 1.0), (4, "small_airport", "D", "XX", 0.0, 0.05)]
    return spark.createDataFrame(rows, PLACES)


def reports(spark, rows, poll=2000):
    at = dt.datetime.fromtimestamp(poll, dt.timezone.utc)
    return spark.createDataFrame([(*r, at) for r in rows], REPORTS)


def test_aircraft_in_flight(spark):
    rows = [("a", 1000, 0.0, 0.01, True), ("a", 1100, 0.0, 0.1, False), ("a", 1900, 0.5, 0.5, False)]
    rows += [("old", 1099, 0.0, 0.0, False), ("edge", 1100, 5.0, 5.0, False)]
    rows += [("down", 1800, 0.0, 0.0, False), ("down", 1800, 0.0, 0.0, True)]
    # The latest departure has no place; the one before, at facility 1, does not count.
    rows += [("b", 100, 0.0, 0.0, False), ("b", 1500, None, None, False), ("b", 1600, 0.0, 1.0, False)]
    found = in_flight(reports(spark, rows + rows), places(spark)).collect()
    assert {r.icao24: (r.time_position, r.departure_time, r.departure_id) for r in found} == {
        "a": (1900, 1000, "1"),
        "edge": (1100, 1100, None),
        "b": (1600, 1500, None),
    }


def test_peak_span_crosses_hours_and_leaves_its_last_second_out(spark):
    times = [0, 3500, 3600, 7099, 7100, 7199]
    rows = [("arrival" if t % 2 else "departure", "a", t, "7") for t in times]
    rows += [rows[1], ("departure", "a", 50, "8"), ("departure", "a", 3650, "8")]
    found = {r.id: tuple(r)[1:] for r in peak_spans(spark.createDataFrame(rows, MOVES)).collect()}
    # From 3500: 3500, 3600 and 7099, but not 7100. From 3600: four.
    assert found == {"7": (3600, 4, 2, 2), "8": (50, 1, 1, 0)}


def test_parking_ends_with_the_next_movement_anywhere(spark):
    rows = [("arrival", "a", 10, "7"), ("departure", "a", 20, "9"), ("arrival", "b", 20, "7")]
    rows += [("arrival", "c", 200_000, "7"), ("arrival", "c", 200_000, "12"), ("arrival", "000000", 15, "7")]
    found = {r.id: (r.aircraft, r.peak_start) for r in parking_peaks(spark.createDataFrame(rows, MOVES)).collect()}
    assert found == {"7": (2, 200_000)}
    assert parking_peaks(spark.createDataFrame([], MOVES)).count() == 0


def test_missed_flights(spark):
    rows = [("departure", "a", 10, "1"), ("departure", "a", 50, "2"), ("arrival", "a", 90, "1"), ("arrival", "a", 95, "2")]
    rows += [("departure", "a", 99, "1"), ("departure", "a", 200, "4"), ("departure", "a", 300, "3")]
    rows += [("departure", "000000", 1, "1"), ("departure", "000000", 2, "2"), ("departure", "a", 400, "none")]
    found = find_missed_flights(spark.createDataFrame(rows, MOVES), places(spark)).collect()
    # 1 and 4 lie under 10 km apart, 3 is a heliport.
    assert sorted((r.from_time, r.departure_id, r.arrival_id, r.missing) for r in found) == [
        (10, "1", "2", "arrival"),
        (90, "1", "2", "departure"),
        (95, "2", "1", "both"),
    ]


def test_late_report_joins_two_sessions_after_a_restart(spark):
    base = fresh_dir(spark, "test_sessions")
    landing, sink, checkpoint = f"{base}/landing", f"{base}/slots", f"{base}/checkpoint"

    def run(rows):
        batch = reports(spark, rows)
        batch.write.mode("append").parquet(landing)
        follow_airborne(spark, landing, sink, checkpoint, batch.schema)
        found = read_sessions(spark, sink).collect()
        return sorted((r.icao24, r.start_time, r.end_time, r.reports) for r in found)

    first = [("a", t, 0.0, 0.0, False) for t in (899, 1799, 2700, 2700)]
    first += [("a", 2000, 0.0, 0.0, True), ("a", 2100, 0.0, 0.0, None), ("a", None, 0.0, 0.0, False)]
    assert run(first) == [("a", 899, 1799, 2), ("a", 2700, 2700, 2)]
    assert run([("a", 2200, 0.0, 0.0, False), ("b", 5, 0.0, 0.0, False)]) == [("a", 899, 2700, 5), ("b", 5, 5, 1)]
