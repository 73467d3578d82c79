"""The one-pass flight history against a replay of every hour, on made-up reports."""

from __future__ import annotations

import random

from aerotrack.operators.flight_history import first_known_flights
from aerotrack.sources.tables import AIRPORT_FIELDS

BASE = 473_000  # an hour index
AIRPORTS = {1: "small_airport", 2: "large_airport", 3: "heliport", 4: "medium_airport"}


def hour_text(hour: int) -> str:
    import datetime as dt

    return dt.datetime.fromtimestamp(hour * 3600, dt.timezone.utc).strftime("%Y-%m-%d-%H")


def replay(reports):
    """Refresh the flight table after each hour, with all that was reported by then."""
    found = {}
    for hour in sorted({r[4] for r in reports}):
        known = {}
        for kind, plane, time, place, reported in reports:
            if reported <= hour:
                rank = (not place.isdigit(), int(place) if place.isdigit() else 0, place)
                known[kind, plane, time] = min(known.get((kind, plane, time), rank), rank)
        for (kind, plane, time), start in known.items():
            if kind != "departure" or (plane, time) in found:
                continue
            later = [(t, end) for (k, p, t), end in known.items() if k == "arrival" and p == plane and t >= time]
            if later:
                arrival, end = min(later)
                ends = start[2], end[2]
                if all(AIRPORTS.get(int(e) if e.isdigit() else 0, "").endswith("airport") for e in ends) and ends[0] != ends[1]:
                    found[plane, time] = (arrival, *ends, hour_text(hour))
    return found


def test_flights_equal_a_replay_of_every_hour(spark):
    """Reports come late, twice, in the wrong order and with other places; departures stay open for days."""
    rng = random.Random(7)
    reports = []
    for plane in ("aa", "bb", "000000"):
        for _ in range(200 if plane == "000000" else 80):
            hour = BASE + rng.randrange(60)
            kind, time = rng.choice(["departure", "arrival"]), hour * 3600 + rng.randrange(0, 3600, 900)
            for _ in range(rng.choice([1, 1, 2])):
                place = rng.choice(["1", "2", "3", "4", "1", "2", "99", "x"])
                reports.append((kind, plane, time, place, hour + rng.choice([-1, 0, 0, 0, 1, 1, 2, 5])))
    fields = ", ".join(f"{n} {t}" for n, t in AIRPORT_FIELDS)
    rows = [(i, f"A{i}", kind, f"Field {i}", 10.0 * i, 5.0, *[None] * 4, None, "no", *[None] * 6) for i, kind in AIRPORTS.items()]
    airports = spark.createDataFrame(rows, fields)
    table = spark.createDataFrame([(*r[:4], hour_text(r[4])) for r in reports], "kind string, icao24 string, time_position long, id string, batch_hour string")
    got = {
        (r.icao24, r.departure_time_ts): (r.arrival_time_ts, r.departure_id, r.arrival_id, r.refresh_hour)
        for r in first_known_flights(table, airports).collect()
    }
    assert got == replay(reports) and len(got) > 20
    assert first_known_flights(table.where("false"), airports).count() == 0
