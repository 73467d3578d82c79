"""Movement detection on the position stream, hour by hour.

``lag``/``lead`` windows are not available on streaming DataFrames, and the movement
rules need each aircraft's neighbours across the hour boundary. So every micro-batch
(via ``foreachBatch``) does four things:

1. lands its rows under its batch id, partitioned by batch hour (poll time), with the
   columns that the movement rules read;
2. advances a watermark: the latest poll time seen minus the allowed lateness;
3. runs the hourly job for every hour the watermark has closed, reading the two
   landed hours it needs, and writes that hour's movements under the batch id; the
   latest batch that ran an hour is the one that counts;
4. records rows that arrive late for an already closed hour, and marks this hour (and
   the hour after it) to be run again. That happens once the marked hours hold no more
   rows than twice those landed since the last reruns, so however many rows come late,
   reruns read no more than a fixed multiple of what lands.

All writes are keyed by batch id or hour and overwrite, so replaying a micro-batch
after a failure gives the same state. A small progress log (one row per batch) keeps
the hours seen, closed and due again. When the stream has drained, ``close_all`` closes
the remaining hours and runs those still due. Movements reported by two hours are reduced to one row per kind,
aircraft and time (nearest facility, lowest id, earliest hour) when read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import hour_index, hour_index_key, hour_key
from aerotrack.operators.movements import hourly_reports, matched_reports
from aerotrack.operators.spatial import facilities_near
from aerotrack.operators.tracks import clean_positions
from aerotrack.plans import hourly
from aerotrack.plans.flights import new_flights
from aerotrack.session import fresh_dir, use_utc
from aerotrack.sources import tables
from aerotrack.streaming.landing import BATCHES_PER_WAVE, land_in_table_order

# An hour is closed this long after it ends (later rows still trigger a rerun).
LATENESS_SECONDS = 600
FILES_PER_TRIGGER = 2
# Late hours are run again when they hold at most this many times the rows landed since.
RERUN_FACTOR = 2
# Most rows, on average, that one task sorts when many hours run.
ROWS_PER_TASK = 200_000
# State files are written once and read a few times.
STATE_CODEC = "zstd"

MOVEMENT_SCHEMA = (
    "kind string, icao24 string, time_position bigint, id string, distance_km double"
)
PROGRESS_SCHEMA = (
    "batch_id bigint, max_poll bigint, seen map<bigint, bigint>, closed array<bigint>, ran array<bigint>, "
    "due array<bigint>, fresh_rows bigint"
)
FLIGHT_SCHEMA = f"{tables.FLIGHT_DDL}, refresh_hour string, batch_id bigint"
# Progress-log ids before the first and after the last micro-batch.
START_BATCH = -1
FINAL_BATCH = 2**62
# Landed rows: what the movement rules read, plus the batch hour they were filed under.
LANDED_SCHEMA = "icao24 string, time_position bigint, onground boolean, lon double, lat double, batch_hour string"
LATE_SCHEMA = tables.with_fields(
    tables.POSITION_SCHEMA, ("poll_time", "timestamp"), ("batch_hour", "string"), ("arrived_batch", "bigint")
)


def sorting_tasks(rows: int, cores: int) -> int | None:
    """How many tasks sort ``rows`` landed rows, or None to let Spark decide.

    Spark goes by the size of shuffled rows, but each is copied into two runs before it is
    sorted. Where the rows fit the cores in one go, Spark uses all cores anyway.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return tasks if tasks > cores else None


@dataclass
class Progress:
    """What a stream has done: rows landed for each hour seen, hours closed, hours due again.

    ``fresh_rows`` counts the rows landed since hours were last run again.
    """

    max_poll: int | None = None
    seen: dict[int, int] = field(default_factory=dict)
    closed: set[int] = field(default_factory=set)
    due: set[int] = field(default_factory=set)
    fresh_rows: int = 0


@dataclass
class MovementStream:
    """State folders of one movement stream; see the module docstring."""

    spark: SparkSession
    airports: DataFrame
    base: str
    refresh_flights: bool = False

    @property
    def landed(self) -> str:
        return f"{self.base}/landed"

    @property
    def reports(self) -> str:
        return f"{self.base}/reports"

    @property
    def movements(self) -> str:
        return f"{self.base}/movements"

    @property
    def progress(self) -> str:
        return f"{self.base}/progress"

    @property
    def late(self) -> str:
        return f"{self.base}/late_rows"

    @property
    def flights(self) -> str:
        return f"{self.base}/flights"

    # -- state ---------------------------------------------------------------

    def init_state(self) -> None:
        """Create the progress log and the late-row folder, so reads always find them."""
        self._save(START_BATCH, Progress(), set())
        self.spark.createDataFrame([], MOVEMENT_SCHEMA).write.mode("overwrite").parquet(
            f"{self.movements}/batch_id={START_BATCH}/batch_hour=none"
        )
        self.spark.createDataFrame([], LATE_SCHEMA).write.mode("overwrite").parquet(
            f"{self.late}/batch_id={START_BATCH}"
        )

    def _state(self, before_batch: int) -> Progress:
        """The progress made by batches before ``before_batch``."""
        log = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress)
        rows = log.where(F.col("batch_id") < before_batch).orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not rows:
            return Progress()
        r = rows[0]
        return Progress(r.max_poll, dict(r.seen), set(r.closed), set(r.due), r.fresh_rows)

    def _save(self, batch_id: int, now: Progress, ran: set[int]) -> None:
        row = [(batch_id, now.max_poll, now.seen, sorted(now.closed), sorted(ran), sorted(now.due), now.fresh_rows)]
        self.spark.createDataFrame(row, PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.progress}/batch={batch_id}"
        )

    # -- work ----------------------------------------------------------------

    def _landed_rows(self, hours: set[int]) -> DataFrame:
        keys = [self._key(h) for h in sorted(hours)]
        rows = self.spark.read.schema(LANDED_SCHEMA).parquet(self.landed)
        return rows.where(F.col("batch_hour").isin(keys))

    @staticmethod
    def _key(hour: int) -> str:
        return datetime.fromtimestamp(hour * 3600, tz=timezone.utc).strftime("%Y-%m-%d-%H")

    def run_hours(self, hours: set[int], seen: dict[int, int], batch_id: int) -> None:
        """Run the hourly job for ``hours``; their movements are written under ``batch_id``.

        ``seen`` has the number of rows landed for each hour.
        """
        if not hours:
            return
        # A run needs rows in the hour before. These hours alone name the runs to be made.
        before = {h - 1 for h in hours} & seen.keys()
        present = self.spark.createDataFrame([(h,) for h in sorted(before)], "_h bigint")
        read = (before | hours) & seen.keys()
        rows = self._landed_rows(read)
        tasks = sorting_tasks(sum(seen[h] for h in read), self.spark.sparkContext.defaultParallelism)
        # Reports are few and stored first, so each run shuffles only the facilities near them.
        found = hourly_reports(rows, present, own=False, tasks=tasks)
        folder = f"{self.reports}/batch_id={batch_id}"
        found.write.mode("overwrite").option("compression", STATE_CODEC).parquet(folder)
        reports = self.spark.read.schema(found.schema).parquet(folder)
        moves = matched_reports(reports, facilities_near(reports, self.airports), per_run=True)
        moves.write.mode("overwrite").partitionBy("batch_hour").parquet(
            f"{self.movements}/batch_id={batch_id}"
        )

    def start_flights(self, flights: DataFrame) -> None:
        """Begin the flight table with the flights known before the stream."""
        flights.withColumn("refresh_hour", F.lit(None).cast("string")).write.mode("overwrite").parquet(
            f"{self.flights}/batch_id={START_BATCH}"
        )

    def read_flights(self) -> DataFrame:
        """The flight table, with the refresh and the batch that appended each row."""
        return self.spark.read.schema(FLIGHT_SCHEMA).parquet(self.flights)

    def refresh(self, ran: set[int], batch_id: int) -> None:
        """Append the flights that the table lacks, once the progress log names the hours that ran.

        They are one write under the batch id, made from what earlier batches appended, so a
        batch that is replayed puts the same rows in place.
        """
        if not self.refresh_flights or not ran:
            return
        current = self.read_flights().where(F.col("batch_id") < batch_id)
        fresh = new_flights(self.read_movements(deduplicate=False), self.airports, current)
        staged = fresh_dir(self.spark, "flight_stream_stage")
        fresh.withColumn("refresh_hour", F.lit(self._key(max(ran)))).write.parquet(staged)
        self.spark.read.parquet(staged).write.mode("overwrite").parquet(f"{self.flights}/batch_id={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body."""
        rows = batch.withColumn("batch_hour", hour_key("poll_time"))
        clean_positions(batch).write.mode("overwrite").option("compression", STATE_CODEC).partitionBy("batch_hour").parquet(
            f"{self.landed}/batch_id={batch_id}"
        )
        hour = hour_index("poll_time").alias("hour")
        polls = rows.groupBy(hour).agg(F.max(F.unix_seconds("poll_time")).alias("last"), F.count("*").alias("rows"))
        polls = {r.hour: r for r in polls.where("hour is not null").collect()}
        now = self._state(batch_id)
        # A row is late when the watermark had already passed its hour, whether or not
        # that hour had any rows then.
        mark = None if now.max_poll is None else now.max_poll - LATENESS_SECONDS
        late_hours = {h for h in polls if h in now.closed or (mark is not None and (h + 1) * 3600 <= mark)}
        if late_hours:
            keys = [self._key(h) for h in late_hours]
            rows.where(F.col("batch_hour").isin(keys)).withColumn(
                "arrived_batch", F.lit(batch_id)
            ).write.mode("overwrite").option("compression", STATE_CODEC).parquet(f"{self.late}/batch_id={batch_id}")
        # New rows for hour h change the runs of h and of h + 1 (which reads h as its
        # previous hour); closed runs among them are due again.
        now.due |= late_hours | {h + 1 for h in polls if h + 1 in now.closed}
        for h, r in polls.items():
            now.seen[h] = now.seen.get(h, 0) + r.rows
            now.fresh_rows += r.rows
        now.max_poll = max([x for x in (now.max_poll, *(r.last for r in polls.values())) if x is not None], default=None)
        ran = set()
        if now.max_poll is not None:
            ran = {h for h in now.seen.keys() - now.closed - now.due if (h + 1) * 3600 <= now.max_poll - LATENESS_SECONDS}
        now.closed |= ran | late_hours
        if sum(now.seen[h] for h in now.due) <= RERUN_FACTOR * now.fresh_rows:
            ran |= now.due
            now.due, now.fresh_rows = set(), 0 if now.due else now.fresh_rows
        now.due -= ran
        # The progress row is written after the movements, so a batch that failed half
        # way is simply run again.
        self.run_hours(ran, now.seen, batch_id)
        self._save(batch_id, now, ran)
        self.refresh(ran, batch_id)

    def close_all(self) -> None:
        """Close every hour still open, and run those due again, once the source has drained."""
        now = self._state(FINAL_BATCH)
        ran = (now.seen.keys() - now.closed) | now.due
        self.run_hours(ran, now.seen, FINAL_BATCH)
        self._save(FINAL_BATCH, Progress(now.max_poll, now.seen, set(now.seen)), ran)
        self.refresh(ran, FINAL_BATCH)

    # -- results -------------------------------------------------------------

    def read_movements(self, deduplicate: bool = True) -> DataFrame:
        """Each hour's movements from the latest batch that ran the hour."""
        log = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress)
        latest = (
            log.select("batch_id", F.explode("ran").alias("_h"))
            .groupBy("_h")
            .agg(F.max("batch_id").alias("batch_id"))
            .select("batch_id", hour_index_key("_h").alias("batch_hour"))
        )
        written = self.spark.read.schema(
            MOVEMENT_SCHEMA + ", batch_id bigint, batch_hour string"
        ).parquet(self.movements)
        moves = written.join(F.broadcast(latest), ["batch_id", "batch_hour"], "left_semi")
        if not deduplicate:
            return moves.select("kind", "icao24", "time_position", "id", "batch_hour")
        best = moves.groupBy("kind", "icao24", "time_position").agg(
            F.min(
                F.struct(
                    "distance_km",
                    F.col("id").cast("bigint").alias("num"),
                    "batch_hour",
                    "id",
                )
            ).alias("_b")
        )
        return best.select(
            "kind",
            "icao24",
            "time_position",
            F.col("_b.id").alias("id"),
            F.col("_b.batch_hour").alias("batch_hour"),
        )


def run_position_stream(
    stream: MovementStream,
    landing: str,
    checkpoint: str,
    schema,
    every: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
):
    """Feed landed position files through ``stream.process``.

    With ``every`` (for example "10 minutes") the query keeps running and is returned;
    without it, the files landed so far are processed and the call returns.
    """
    source = (
        stream.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    writer = source.writeStream.foreachBatch(stream.process).option(
        "checkpointLocation", checkpoint
    )
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def _run(
    spark: SparkSession, data_dir: str, refresh_flights: bool = False, batches: int = BATCHES_PER_WAVE
) -> MovementStream:
    use_utc(spark)
    pos = tables.positions(spark, data_dir).select(*tables.POSITION_COLUMNS, "poll_time")
    apt = tables.airports(spark, data_dir)
    base = fresh_dir(spark, "movement_stream")
    stream = MovementStream(spark, apt, base, refresh_flights)
    stream.init_state()
    if refresh_flights:
        stream.start_flights(tables.flights(spark, data_dir))
    landing, checkpoint = f"{base}/landing", f"{base}/checkpoint"

    def follow(files: int) -> None:
        run_position_stream(stream, landing, checkpoint, pos.schema, files_per_trigger=files)

    land_in_table_order(pos, landing, follow, batches)
    stream.close_all()
    return stream


def stream_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals detected from the position stream, each hour reported once closed."""
    return _run(spark, data_dir).read_movements()


def stream_airport_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility and batch hour: departures and arrivals from the movement stream."""
    moves = _run(spark, data_dir).read_movements()
    return moves.groupBy("id", "batch_hour").agg(
        F.sum((F.col("kind") == "departure").cast("bigint")).alias("departures"),
        F.sum((F.col("kind") == "arrival").cast("bigint")).alias("arrivals"),
    )


def stream_flight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights appended to the flight table as the movement stream reports their arrivals."""
    stream = _run(spark, data_dir, refresh_flights=True)
    return stream.read_flights().where(F.col("batch_id") > START_BATCH).drop("batch_id")


# Late rows only show when micro-batches are short: land each half as this many.
LATE_ROW_BATCHES_PER_WAVE = 12


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position rows that arrived after the watermark had closed their hour.

    Positions land in the order they arrived, in short micro-batches, so polls that
    landed late reach the stream after later hours have moved the watermark on.
    """
    stream = _run(spark, data_dir, batches=LATE_ROW_BATCHES_PER_WAVE)
    return spark.read.schema(LATE_SCHEMA).parquet(stream.late)


# Reference SQL (DuckDB): the stream's final rows equal the one-pass backfill.
STREAM_MOVEMENTS_SQL = hourly.MOVEMENT_BACKFILL_SQL

STREAM_AIRPORT_ACTIVITY_SQL = f"""
WITH b AS ({hourly.MOVEMENT_BACKFILL_SQL})
SELECT id, batch_hour, count(*) FILTER (WHERE kind = 'departure') AS departures,
       count(*) FILTER (WHERE kind = 'arrival') AS arrivals
FROM b GROUP BY id, batch_hour
"""
