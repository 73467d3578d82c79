"""Hourly files made from polls, and the tables loaded from them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import key_to_hour_start
from aerotrack.plans import sqlparts as S
from aerotrack.plans.backfill import rebuild_tables
from aerotrack.plans.common import airports, positions
from aerotrack.plans.hourly import CSV_HOUR_MOVEMENTS_SQL, read_movement_table
from aerotrack.plans.landed import landed_files_to_flights, load_landed_hours
from aerotrack.session import fresh_dir
from aerotrack.sources.csvfiles import parse_position_lines
from aerotrack.sources.files import list_files
from aerotrack.sources.hourfiles import PollFiles, hour_files, joined_polls, read_hour_files, store_lines
from conftest import duck_views
from helpers import assert_same_rows


def midday(spark, folder):
    """Reports of six hours."""
    noon = dt.datetime(2026, 5, 11, 12, tzinfo=dt.timezone.utc)
    return positions(spark, folder).where(F.col("poll_time").between(noon, noon + dt.timedelta(hours=5, minutes=59)))


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    """Hourly files made from polls, and the polls that each holds."""
    target = fresh_dir(spark, "test_hours")
    polls = PollFiles(spark)
    polls.land(midday(spark, small_dir))
    joined = polls.merge(target)
    assert not list_files(spark, polls.folder)
    return target, joined, polls


def test_merged_hours_hold_every_record_once(spark, small_dir, landed):
    target, joined, polls = landed
    expected = midday(spark, small_dir).groupBy(F.date_format("poll_time", "yyyy-MM-dd-HH").alias("h"))
    expected = {r.h: (r.n, r.p) for r in expected.agg(F.count("*").alias("n"), F.countDistinct("poll_time").alias("p")).collect()}
    files = hour_files(spark, target)
    assert joined == {h: p for h, (_, p) in expected.items()}
    assert {h: read_hour_files(spark, f).count() for h, f in files.items()} == {h: n for h, (n, _) in expected.items()}
    assert all(len(f) == 1 for f in files.values())
    # Late polls of an hour that has its file stay where they are; other hours are joined.
    polls.land(midday(spark, small_dir).where("hour(poll_time) = 12"))
    assert polls.merge(target) == {} and hour_files(spark, target) == files
    split = fresh_dir(spark, "test_hours")
    assert polls.merge(split, max_bytes=2000) and 1 < len(list_files(spark, split)) <= expected["2026-05-11-12"][1]


def test_line_numbers_across_blocks(spark):
    """A file that several tasks read keeps its line numbers, blank lines included."""
    folder = fresh_dir(spark, "test_lines")
    rows = [("a/2026-01-01-00_data.csv", i, "" if i % 7 == 0 else f"line {i}") for i in range(1, 5001)]
    store_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(4), folder)
    files = hour_files(spark, folder)
    assert list(files) == ["2026-01-01-00"] and files["2026-01-01-00"][0].path.endswith(rows[0][0])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = read_hour_files(spark, files["2026-01-01-00"])
        assert lines.rdd.getNumPartitions() > 3
        assert sorted((r.line_no, r.line) for r in lines.collect()) == [r[1:] for r in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_hours_loaded_one_by_one_equal_the_one_pass_backfill(spark, small_dir, landed):
    target, apt = landed[0], airports(spark, small_dir)
    moves, flights = fresh_dir(spark, "test_movements"), fresh_dir(spark, "test_flights")
    first = load_landed_hours(spark, target, apt, moves, flights)
    rows = parse_position_lines(read_hour_files(spark, [f for files in hour_files(spark, target).values() for f in files]))
    rows = rows.withColumn("poll_time", key_to_hour_start("batch_hour"))
    other = fresh_dir(spark, "test_movements")
    expected = rebuild_tables(spark, rows, apt, other, fresh_dir(spark, "test_flights"))
    assert first.count() > 0
    assert_same_rows(first.collect(), expected.collect())
    assert_same_rows(read_movement_table(spark, moves).collect(), read_movement_table(spark, other).collect())
    # A second run finds the same movements and appends nothing.
    assert load_landed_hours(spark, target, apt, moves, flights).count() == 0
    assert_same_rows(read_movement_table(spark, moves).collect(), read_movement_table(spark, other).collect())


def test_stored_lines_to_flights(spark, small_dir):
    """The stored lines cover two hours, so one hour runs; its flights follow from plain SQL."""
    sql = CSV_HOUR_MOVEMENTS_SQL.replace("SELECT * FROM hourly", "").rstrip()
    query = f"""{sql},
    state AS (
      SELECT * FROM hourly
      UNION ALL SELECT 'departure', icao24, time_position, id, batch_hour FROM departures WHERE batch_hour <> '2026-05-12-01'
      UNION ALL SELECT 'arrival', icao24, time_position, id, batch_hour FROM arrivals WHERE batch_hour <> '2026-05-12-01'
    ), one_id AS (
      SELECT kind, icao24, time_position, arg_min(id, (TRY_CAST(id AS BIGINT) IS NULL, TRY_CAST(id AS BIGINT), id)) AS id
      FROM state GROUP BY kind, icao24, time_position
    ), {S.flights_from('one_id')}
    SELECT *, '2026-05-12-01' FROM fl WHERE (icao24, departure_time_ts) NOT IN (SELECT (icao24, departure_time_ts) FROM flights)
    """
    assert_same_rows(landed_files_to_flights(spark, small_dir).collect(), duck_views(small_dir).execute(query).fetchall())


def test_polls_are_joined_whole_and_without_a_shuffle(spark, tmp_path):
    """The records are made up; one of them spans two lines."""
    texts = {"a": '1,"x\ny"\n2,z\n', "b": "3,\n", "c": "4,w\n\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    polls = list_files(spark, str(tmp_path))
    joined = joined_polls(spark, polls, 1)
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    joined.write.text(str(tmp_path / "joined"))
    (stored,) = list_files(spark, str(tmp_path / "joined"))
    with open(stored.path.removeprefix("file:")) as file:
        text = file.read()
    assert len(text) == sum(map(len, texts.values())) and all(t in text for t in texts.values())
