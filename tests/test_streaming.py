"""Streams survive restarts: rerunning from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

from aerotrack.session import fresh_dir
from aerotrack.sources import tables
from aerotrack.sources.snapshots import flatten_snapshots
from aerotrack.streaming.counts import count_stream, hourly_counts
from aerotrack.streaming.ingest import ingest_stream
from aerotrack.streaming.landing import land


def test_snapshot_stream_restart_adds_nothing(spark, small_dir):
    docs = tables.read_table(spark, small_dir, "snapshots")
    base = fresh_dir(spark, "test_snapshot_stream")
    landing, sink, ck = f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"
    land(docs, landing)
    ingest_stream(spark, landing, sink, ck, docs.schema)
    first = spark.read.parquet(sink).count()
    ingest_stream(spark, landing, sink, ck, docs.schema)
    assert spark.read.parquet(sink).count() == first == flatten_snapshots(docs).count()


def test_count_stream_replay_does_not_double_count(spark, small_dir):
    pos = tables.read_table(spark, small_dir, "positions")
    base = fresh_dir(spark, "test_count_stream")
    landing, sink, ck = f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"
    land(pos, landing)
    count_stream(spark, landing, sink, ck, pos.schema)
    count_stream(spark, landing, sink, ck, pos.schema)
    partials = spark.read.schema("window_start timestamp, icao24 string, n bigint, batch_id bigint").parquet(sink)
    total = hourly_counts(partials).agg({"reports": "sum"}).first()[0]
    assert total == pos.count()


def test_movement_stream_reruns_hours_when_rows_arrive_late(spark, small_dir):
    from pyspark.sql import functions as F

    from aerotrack.functions.timekeys import hour_key
    from aerotrack.plans.hourly import MOVEMENT_BACKFILL_SQL
    from aerotrack.streaming.movements import MovementStream, run_position_stream
    from conftest import duck_views
    from helpers import assert_same_rows

    pos = tables.positions(spark, small_dir).select(*tables.POSITION_COLUMNS, "poll_time")
    hours = sorted(r.h for r in pos.select(hour_key("poll_time").alias("h")).distinct().collect())
    held_back = hours[3]
    base = fresh_dir(spark, "test_movement_stream")
    stream = MovementStream(spark, tables.airports(spark, small_dir), base)
    stream.init_state()
    landing, ck = f"{base}/landing", f"{base}/checkpoint"
    late = hour_key("poll_time") == held_back
    land(pos.where(~late), landing)
    run_position_stream(stream, landing, ck, pos.schema)
    land(pos.where(late), landing)
    run_position_stream(stream, landing, ck, pos.schema)
    stream.close_all()

    late_rows = spark.read.parquet(stream.late).where(F.col("batch_hour") == held_back)
    assert late_rows.count() == pos.where(late).count()
    expected = duck_views(small_dir).execute(MOVEMENT_BACKFILL_SQL).fetchall()
    assert_same_rows(stream.read_movements().collect(), expected)


def test_scattered_rows_do_not_run_all_hours_with_every_batch(spark, small_dir):
    """Every batch holds rows of all hours, so nearly all of them come late."""
    from pyspark.sql import functions as F

    from aerotrack.plans.hourly import MOVEMENT_BACKFILL_SQL
    from aerotrack.streaming.movements import PROGRESS_SCHEMA, MovementStream
    from conftest import duck_views
    from helpers import assert_same_rows

    pos = tables.positions(spark, small_dir).select(*tables.POSITION_COLUMNS, "poll_time")
    stream = MovementStream(spark, tables.airports(spark, small_dir), fresh_dir(spark, "test_scattered"))
    stream.init_state()
    batches = 8
    for i in range(batches):
        stream.process(pos.where(F.pmod(F.xxhash64("icao24", "poll_time"), F.lit(batches)) == i), i)
    stream.close_all()
    log = spark.read.schema(PROGRESS_SCHEMA).parquet(stream.progress).collect()
    hours = max(len(r.seen) for r in log)
    assert sum(len(r.ran) for r in log) <= 5 * hours
    assert_same_rows(stream.read_movements().collect(), duck_views(small_dir).execute(MOVEMENT_BACKFILL_SQL).fetchall())


def test_table_order_holds_across_files(spark, tmp_path):
    from pyspark.sql import functions as F

    from aerotrack.streaming.landing import land_in_table_order

    # Later files are larger, and their names sort as text in another order.
    for i in range(12):
        start = i * (i + 1) // 2
        part = spark.range(start, start + i + 1).coalesce(1)
        part.write.parquet(str(tmp_path / "parts" / str(i)))
        (stored,) = (tmp_path / "parts" / str(i)).glob("*.parquet")
        (tmp_path / "table").mkdir(exist_ok=True)
        (tmp_path / "table" / f"part-{i}.parquet").write_bytes(stored.read_bytes())
    landing, seen = str(tmp_path / "landing"), []
    land_in_table_order(
        spark.read.parquet(str(tmp_path / "table")), landing, lambda _: seen.append(spark.read.parquet(landing).count()), 3
    )
    assert seen == [39, 78]
    files = spark.read.parquet(landing).groupBy(F.col("_metadata.file_modification_time").alias("at"), "_metadata.file_path")
    ranges = files.agg(F.min("id").alias("first"), F.max("id").alias("last")).orderBy("at").collect()
    assert [(r.first, r.last) for r in ranges] == [(i, i + 12) for i in range(0, 78, 13)]


def test_flight_updates_are_complete_and_can_be_replayed(spark, small_dir):
    from aerotrack.plans.flights import new_flights
    from aerotrack.streaming.movements import START_BATCH, _run
    from helpers import assert_same_rows

    stream = _run(spark, small_dir, refresh_flights=True)
    table = stream.read_flights()
    appended = table.where(f"batch_id > {START_BATCH}").collect()
    assert appended and table.where(f"batch_id = {START_BATCH}").count() == tables.flights(spark, small_dir).count()
    moves = stream.read_movements(deduplicate=False)
    assert new_flights(moves, stream.airports, table).isEmpty()
    # The last batch stopped before its flights were stored, and is run again.
    last = max(r.batch_id for r in appended)
    table.where("false").drop("batch_id").write.mode("overwrite").parquet(f"{stream.flights}/batch_id={last}")
    stream.close_all()
    assert_same_rows(stream.read_flights().where(f"batch_id > {START_BATCH}").collect(), appended)


def test_late_rows_are_position_rows(spark, small_dir):
    from aerotrack.streaming.movements import stream_late_rows

    late = stream_late_rows(spark, small_dir)
    cols = tables.POSITION_COLUMNS + ["poll_time"]
    pos = tables.positions(spark, small_dir).select(*cols)
    assert late.select(*cols).exceptAll(pos).count() == 0
