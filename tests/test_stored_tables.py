"""Stored tables that are written again: hours, days, the facility dimension and the warehouse."""

from __future__ import annotations

import re
import uuid
from collections import Counter

from pyspark.sql import functions as F

from aerotrack.functions.timekeys import hour_key
from aerotrack.plans.common import airports, flights, movements, positions
from aerotrack.plans.hourly import read_movement_table, write_movements_by_hour
from aerotrack.plans.ingest import replace_dimension, write_hourly_batches
from aerotrack.plans.warehouse import FACTS, MovementStore, set_up_warehouse
from aerotrack.session import fresh_dir
from aerotrack.sources.files import list_files
from helpers import assert_same_rows

HOUR = 494_000  # an hour index; its key is 2026-05-10-08


def test_a_rerun_clears_hours_that_are_empty_now(spark):
    """Made-up movements: of three hours run again, one is empty now; a fourth is not run."""
    table, ddl = fresh_dir(spark, "test"), "kind string, icao24 string, time_position bigint, id string, batch_hour string"
    hours = [r.h for r in spark.range(4).select(F.date_format(F.timestamp_seconds((F.col("id") + HOUR) * 3600), "yyyy-MM-dd-HH").alias("h")).collect()]
    runs = spark.range(HOUR, HOUR + 4).withColumnRenamed("id", "_run")
    first = [("departure", "aa", 1, "1", h) for h in hours] + [("arrival", "bb", 2, "2", h) for h in hours]
    write_movements_by_hour(spark.createDataFrame(first, ddl), table, runs)
    assert_same_rows(read_movement_table(spark, table).collect(), first)
    again = [("departure", "cc", 3, "1", hours[0]), ("departure", "cc", 3, "1", hours[2])]
    write_movements_by_hour(spark.createDataFrame(again, ddl), table, runs.where(F.col("_run") < HOUR + 3))
    assert_same_rows(read_movement_table(spark, table).collect(), again + [r for r in first if r[4] == hours[3]])


def files_per_day(spark, store):
    return Counter(re.search(r"kind=(\w+)/(?:batch_hour|day)=([\d-]{10})", f.path).groups() for f in list_files(spark, store.folder))


def test_movements_packed_by_day(spark, small_dir):
    store = MovementStore(spark, fresh_dir(spark, "test"))
    moves = movements(spark, small_dir)
    store.store_hours(moves)
    hours = {(r.kind, r.day): r.n for r in store.read().groupBy("kind", "day").agg(F.countDistinct("batch_hour").alias("n")).collect()}
    assert all(files_per_day(spark, store)[k] >= n for k, n in hours.items())
    stored = store.read().collect()
    assert len(stored) == moves.count()
    store.pack_days()
    assert set(files_per_day(spark, store).values()) == {1}
    assert_same_rows(store.read().collect(), stored)
    # Another object packs again, with a small limit, and leaves the files that it did not write.
    # Spark would write parts as small as these together.
    other = MovementStore(spark, store.folder)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        other.pack_days(max_bytes=400)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(other.read().collect(), stored)
    assert any(n > 2 for n in files_per_day(spark, other).values())


def test_an_incomplete_rewrite_is_not_read(spark, small_dir):
    store = MovementStore(spark, fresh_dir(spark, "test"))
    moves = movements(spark, small_dir)
    store.store_hours(moves)
    before = store.newest()
    part = moves.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    part.partitionBy("kind", "batch_hour").parquet(f"{store.folder}/generation=00000002")
    assert store.newest() == before and store.read().count() == moves.count()
    store.pack_days()
    assert store.newest().endswith("3") and store.read().count() == moves.count()


def test_hours_are_stored_in_few_files(spark, small_dir):
    rows = positions(spark, small_dir).withColumn("batch_hour", hour_key("poll_time")).repartition(7)
    path = fresh_dir(spark, "test")
    write_hourly_batches(rows, path)
    assert len(list_files(spark, path)) == rows.select("batch_hour").distinct().count()
    write_hourly_batches(rows.where("hour(poll_time) = 3"), path, rows_per_file=20)
    assert spark.read.parquet(path).count() == rows.count()


def test_a_dimension_is_replaced_not_extended(spark, small_dir):
    facilities, location = airports(spark, small_dir), fresh_dir(spark, "test")
    replace_dimension(facilities, location)
    replace_dimension(facilities.where("id % 2 = 0"), location)
    assert_same_rows(spark.read.parquet(location).collect(), facilities.where("id % 2 = 0").collect())


def test_setup_can_be_repeated_by_another_session(spark, small_dir):
    """A catalog that does not know the tables finds the flights stored at the location."""
    facilities, location = airports(spark, small_dir), fresh_dir(spark, "test")
    first, second = (f"w{uuid.uuid4().hex}" for _ in range(2))
    set_up_warehouse(spark, first, location, facilities)
    assert spark.table(f"{first}.{FACTS}").count() == 0
    flights(spark, small_dir).write.insertInto(f"{first}.{FACTS}")
    set_up_warehouse(spark, second, location, facilities)
    assert spark.table(f"{second}.{FACTS}").count() == flights(spark, small_dir).count()
