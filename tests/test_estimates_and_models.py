"""Jobs whose results are estimates, learned, or built step by step, checked by their laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from aerotrack.plans import hourly, models, sqlparts as S
from conftest import duck_views
from helpers import assert_same_rows


def test_distinct_aircraft_estimates_within_five_percent(spark, small_dir):
    got = {r.batch_hour: r.aircraft_estimate for r in models.approx_distinct_aircraft_per_hour(spark, small_dir).collect()}
    exact = duck_views(small_dir).execute(
        f"SELECT {S.hour_of_ts('poll_time')}, count(DISTINCT icao24) FROM positions GROUP BY 1"
    ).fetchall()
    assert set(got) == {h for h, _ in exact}
    for h, n in exact:
        assert abs(got[h] - n) <= 0.05 * n


def test_route_quantiles_are_route_durations_near_the_rank(spark, small_dir):
    got = models.approx_route_duration_quantiles(spark, small_dir).collect()
    con = duck_views(small_dir)
    routes = {}
    for dep, arr, dur in con.execute("SELECT departure_id, arrival_id, duration FROM flights").fetchall():
        routes.setdefault((dep, arr), []).append(dur)
    assert len(got) == len(routes)
    for r in got:
        durations = sorted(routes[(r.departure_id, r.arrival_id)])
        assert r.flights == len(durations)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(durations))
            slack = max(1, 0.01 * len(durations))
            ranks = [i + 1 for i, d in enumerate(durations) if d == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_top_airports_include_heavy_and_exclude_light_ids(spark, small_dir):
    got = {r.id: r.movements_estimate for r in models.approx_top_airports(spark, small_dir).collect()}
    rows = duck_views(small_dir).execute(
        "SELECT id, count(*) FROM (SELECT id FROM departures UNION ALL SELECT id FROM arrivals) GROUP BY id"
    ).fetchall()
    n = sum(c for _, c in rows)
    for fid, c in rows:
        if c >= 0.01 * n:
            assert fid in got and abs(got[fid] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert fid not in got


def test_ground_classifier_accuracy_on_held_out_rows(spark, small_dir):
    out = models.ground_state_classifier(spark, small_dir)
    test = out.where(F.col("onground").isNotNull())
    acc = test.select(F.avg((F.col("predicted") == F.col("onground")).cast("double"))).first()[0]
    assert acc >= 0.95
    assert test.where(F.col("last_contact") % 10 != 0).count() == 0
    pos = spark.read.parquet(f"{small_dir}/positions.parquet")
    assert out.where(F.col("onground").isNull()).count() == pos.where("onground IS NULL").count()
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_duration_model_beats_the_median_on_held_out_rows(spark, small_dir):
    out = models.flight_duration_model(spark, small_dir)
    mae = out.select(F.avg(F.abs(F.col("predicted_duration") - F.col("duration")))).first()[0]
    fl = spark.read.parquet(f"{small_dir}/flights.parquet").distinct()
    train = fl.where(F.col("departure_time_ts") % 5 != 0)
    median = train.select(F.percentile("duration", 0.5)).first()[0]
    base = out.select(F.avg(F.abs(F.col("duration") - F.lit(median)))).first()[0]
    assert out.count() == fl.where(F.col("departure_time_ts") % 5 == 0).select(
        "icao24", "departure_time_ts", "arrival_id").distinct().count()
    assert mae < base


# One refresh of the flight table, written the plain way: one id per movement, pending
# departures, then the range join with MIN of the shared flight SQL.
REFRESH_SQL = f"""
WITH one_id AS (
  SELECT kind, icao24, time_position,
         arg_min(id, (TRY_CAST(id AS BIGINT) IS NULL, TRY_CAST(id AS BIGINT), id)) AS id
  FROM mv GROUP BY kind, icao24, time_position
), fresh AS (
  SELECT * FROM one_id o WHERE kind = 'arrival' OR NOT EXISTS (
    SELECT 1 FROM flight_table f WHERE f.icao24 = o.icao24 AND f.departure_time_ts = o.time_position)
), {S.flights_from('fresh')}
SELECT * FROM fl
"""


def test_hourly_replay_equals_hour_by_hour_sql(spark, small_dir):
    got = hourly.hourly_replay(spark, small_dir).collect()
    con = duck_views(small_dir)
    con.execute(
        "CREATE TABLE mv AS SELECT 'departure' AS kind, * FROM departures "
        "UNION ALL SELECT 'arrival', * FROM arrivals"
    )
    con.execute("CREATE TABLE flight_table AS SELECT * FROM flights")
    con.execute(
        f"CREATE TABLE runs AS WITH {S.POSITION_HOURS}, "
        f"{S.hourly_sql('prow', 'phours', per_run=True)} SELECT * FROM hourly"
    )
    hours = [h for (h,) in con.execute(
        f"WITH {S.POSITION_HOURS} SELECT strftime(make_timestamp(h * 3600 * 1000000), '%Y-%m-%d-%H') "
        "FROM phours WHERE h - 1 IN (SELECT h FROM phours) ORDER BY 1").fetchall()]
    expected = []
    for h in hours:
        con.execute("DELETE FROM mv WHERE batch_hour = ?", [h])
        con.execute(
            "INSERT INTO mv SELECT kind, icao24, time_position, id, batch_hour FROM runs WHERE batch_hour = ?",
            [h],
        )
        new = con.execute(REFRESH_SQL).fetchall()
        if new:
            con.executemany("INSERT INTO flight_table VALUES (" + ",".join("?" * 13) + ")", [list(r) for r in new])
        expected += [tuple(r) + (h,) for r in new]
    assert expected
    assert_same_rows(got, expected)
