"""Operators against brute-force versions on generated rows.

Generated data is deliberately hostile: a hot key holding most rows, repeated rows,
equal times, tiny time buckets (so every neighbour crosses a bucket edge), points at
the poles and on both sides of the antimeridian.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerotrack.operators.neighbours import NEXT, PREV, with_neighbours
from aerotrack.operators.ordinals import with_running_count
from aerotrack.operators.pairing import next_at_or_after
from aerotrack.operators.spatial import facilities_near, nearest_any_distance, radius_join
from aerotrack.operators.suffix import suffix_totals

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

keys = st.sampled_from(["hot", "hot", "hot", "a", "b"])
times = st.integers(min_value=0, max_value=60)


@SETTINGS
@given(st.lists(st.tuples(keys, times, st.integers(0, 3)), min_size=1, max_size=40))
def test_bucketed_neighbours_equal_one_window(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long, v int")
    got = with_neighbours(df, ["k"], ["t", "v"], bucket_seconds=7).select(
        "k", "t", "v", F.col(f"{PREV}.t").alias("pt"), F.col(f"{PREV}.v").alias("pv"),
        F.col(f"{NEXT}.t").alias("nt"), F.col(f"{NEXT}.v").alias("nv"),
    ).collect()
    expected = []
    for k in {r[0] for r in rows}:
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, v) in enumerate(seq):
            p = seq[i - 1] if i else (None, None)
            n = seq[i + 1] if i + 1 < len(seq) else (None, None)
            expected.append((k, t, v, p[0], p[1], n[0], n[1]))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


@SETTINGS
@given(st.lists(st.tuples(keys, times, st.sampled_from([None, 1, 2])), min_size=1, max_size=40))
def test_wanted_rows_have_the_neighbours_of_one_window(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long, v int")
    # Rows at the end of a key, before another value, or more than 9 s after the row before.
    wanted = F.col(NEXT).isNull() | ~F.col(f"{NEXT}.v").eqNullSafe(F.col("v")) | (F.col("t") - F.col(f"{PREV}.t") > 9)
    got = with_neighbours(df, ["k"], ["t", "v"], bucket_seconds=7, wanted=F.coalesce(wanted, F.lit(False)))
    got = got.where(wanted).select("k", "t", "v", f"{PREV}.t", f"{PREV}.v", f"{NEXT}.t", f"{NEXT}.v").collect()
    expected = []
    for k in {r[0] for r in rows}:
        seq = sorted(((t, v) for kk, t, v in rows if kk == k), key=lambda r: (r[0], r[1] or 0))
        for p, (t, v), n in zip([None, *seq], seq, [*seq[1:], None]):
            if n is None or n[1] != v or (p and t - p[0] > 9):
                expected.append((k, t, v, *(p or (None, None)), *(n or (None, None))))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


@SETTINGS
@given(st.lists(st.tuples(keys, times, st.booleans()), min_size=1, max_size=40))
def test_bucketed_running_count_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long, f boolean")
    got = with_running_count(df, ["k"], ["t", "f"], "f", bucket_seconds=5).collect()
    # Rows equal in (k, t, f) are interchangeable: compare the multiset of counts.
    expected = []
    for k in {r[0] for r in rows}:
        seq = sorted((t, f) for kk, t, f in rows if kk == k)
        c = 0
        for t, f in seq:
            c += int(f)
            expected.append((k, t, f, c))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


@SETTINGS
@given(
    st.lists(st.tuples(keys, times), min_size=1, max_size=30),
    st.lists(st.tuples(keys, times, st.integers(0, 2)), max_size=30),
)
def test_as_of_pairing_equals_range_join_and_min(spark, left, right):
    lf = spark.createDataFrame(left, "k string, t long")
    rf = spark.createDataFrame(right or [("none", 0, 0)], "k string, rt long, v int")
    if not right:
        rf = rf.where("false")
    got = next_at_or_after(lf, rf, ["k"], "t", "rt", ["v"], bucket_seconds=6).select(
        "k", "t", F.col("_match.time").alias("mt"), F.col("_match.v").alias("mv")
    ).collect()
    expected = []
    for k, t in left:
        later = sorted((rt, v) for kk, rt, v in right if kk == k and rt >= t)
        m = later[0] if later else (None, None)
        expected.append((k, t, m[0], m[1]))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lon2) - math.radians(lon1)) / 2
    ) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


# Facility sites (made up) near the poles, the antimeridian and the equator.
SITES = [(89.98, 10.0), (-89.99, -120.0), (0.0, 179.99), (0.01, -179.995), (45.0, 7.0), (45.03, 7.0)]
offsets = st.floats(min_value=-0.08, max_value=0.08, allow_nan=False)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, len(SITES) - 1), offsets, offsets), min_size=1, max_size=25))
def test_grid_radius_join_equals_cross_join(spark, picks):
    points = []
    for i, (s, dlat, dlon) in enumerate(picks):
        lat = max(-90.0, min(90.0, SITES[s][0] + dlat))
        lon = SITES[s][1] + dlon
        lon = lon - 360 if lon > 180 else lon + 360 if lon < -180 else lon
        points.append((i, lat, lon))
    facilities = [(j + 1, lat, lon) for j, (lat, lon) in enumerate(SITES)]
    pf = spark.createDataFrame(points, "pid int, lat double, lon double")
    ff = spark.createDataFrame(facilities, "id long, latitude_deg double, longitude_deg double")
    got = {(r.pid, r.id) for r in radius_join(pf, ff).collect()}
    expected, borderline = set(), set()
    for pid, lat, lon in points:
        for fid, flat, flon in facilities:
            d = _haversine(lat, lon, flat, flon)
            if abs(d - 5.0) < 1e-9:
                borderline.add((pid, fid))
            elif d < 5.0:
                expected.add((pid, fid))
    assert got - borderline == expected


@SETTINGS
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=10))
def test_unbounded_nearest_distance_equals_brute_force(spark, pts):
    facilities = [(j + 1, lat, lon) for j, (lat, lon) in enumerate(SITES)]
    pf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "pid int, lat double, lon double")
    ff = spark.createDataFrame(facilities, "id long, latitude_deg double, longitude_deg double")
    got = {r.pid: r.nearest_km for r in nearest_any_distance(pf, ff).collect()}
    for i, (lat, lon) in enumerate(pts):
        want = min(_haversine(lat, lon, fa, fo) for _, fa, fo in facilities)
        assert math.isclose(got[i], want, abs_tol=1e-6)


def test_nearest_of_a_dense_region_seen_from_far_away(spark):
    pts = [(-60.0, -150.0), (-60.0, -149.9), (35.0, -40.0), (89.9, 10.0), (0.0, 179.99), (48.0, 8.0)]
    facilities = [(i, 40 + i % 15 + i / 1000, i % 20 - i / 900) for i in range(300)]
    pf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "pid int, lat double, lon double")
    ff = spark.createDataFrame(facilities, "id long, latitude_deg double, longitude_deg double")
    got = {r.pid: r.nearest_km for r in nearest_any_distance(pf, ff).collect()}
    want = [min(_haversine(lat, lon, fa, fo) for _, fa, fo in facilities) for lat, lon in pts]
    assert all(math.isclose(got[i], km, abs_tol=1e-6) for i, km in enumerate(want))
    assert [r.nearest_km for r in nearest_any_distance(pf, ff.where("false")).collect()] == [None] * len(pts)



@SETTINGS
@given(
    st.lists(st.tuples(keys, times, st.integers(-5, 5)), max_size=40),
    st.lists(st.tuples(keys, times), min_size=1, max_size=15),
)
def test_suffix_totals_equal_brute_force(spark, events, markers):
    ef = spark.createDataFrame(events or [("none", 0, 0)], "k string, t long, v int")
    if not events:
        ef = ef.where("false")
    mf = spark.createDataFrame(markers, "k string, m long")
    got = suffix_totals(
        ef, mf, ["k"], "t", "m", sums={"n": F.lit(1).cast("bigint"), "s": F.col("v")},
        maxes={"top": F.col("v")}, bucket_seconds=7,
    ).collect()
    expected = []
    for k, m in markers:
        vs = [v for kk, t, v in events if kk == k and t >= m]
        expected.append((k, m, len(vs), sum(vs), max(vs) if vs else None))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_only_facilities_near_points_are_kept(spark):
    from helpers import assert_same_rows

    places = [(lat / 10, lon / 10) for lat in range(-900, 901, 60) for lon in range(-1800, 1801, 90)]
    facilities = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id long, latitude_deg double, longitude_deg double")
    spots = [(0.03, 0.0), (0.03, 0.01), (-6.0, 179.98), (90.0, 12.0), (3.0, 3.0), (None, 1.0)]
    points = spark.createDataFrame(spots, "lat double, lon double")
    near = facilities_near(points, facilities)
    assert radius_join(points, near).count() > 0
    assert_same_rows(radius_join(points, near).collect(), radius_join(points, facilities).collect())
    # One at 0, 0, two on the antimeridian, and a row of them at the north pole.
    assert near.count() == 3 + 41
