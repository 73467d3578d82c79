"""Landed hourly CSV files: ``.../YYYY-MM-DD-HH_<anything>``, found, read and made from polls."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrack.session import fresh_dir
from aerotrack.sources.csvfiles import write_position_csv
from aerotrack.sources.files import StoredFile, list_files, move, remove

_HOUR_FILE = re.compile(r"/(\d{4}-\d\d-\d\d-\d\d)_[^/]*$")
_STAGED = re.compile(r"/hour=([^/]+)/[^/]*$")
_POLL = re.compile(r"/poll=(\d{4}-\d\d-\d\d-\d\d)[^/]*/[^/]*$")
# Larger hours are split into files of about this size.
HOUR_FILE_BYTES = 100_000_000
# Hours that are joined at the same time, each by a job of its own.
HOURS_AT_ONCE = 8


def _by_hour(files: list[StoredFile], pattern: re.Pattern) -> dict[str, list[StoredFile]]:
    hours = defaultdict(list)
    for file in files:
        if found := pattern.search(file.path):
            hours[found[1]].append(file)
    return dict(sorted(hours.items()))


def hour_files(spark: SparkSession, folder: str) -> dict[str, list[StoredFile]]:
    """The landed files of each hour, from their names alone, in ascending order."""
    return _by_hour(list_files(spark, folder), _HOUR_FILE)


def read_hour_files(spark: SparkSession, files: list[StoredFile]) -> DataFrame:
    """Lines of the given files: file_name, line_no (from 1) and line.

    Large files are read in blocks by several tasks. A line's number is its place in the block
    plus the lines of the blocks before, which are counted first.
    """
    lines = spark.read.option("lineSep", "\n").text([f.path for f in files]).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
    )
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    numbered = lines.join(F.broadcast(blocks.drop("_lines")), ["file_name", "_block"])
    return numbered.select(
        "file_name", (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line"
    )


def store_lines(lines: DataFrame, folder: str) -> None:
    """Put lines (file_name, line_no, line) back into the files that they came from, below ``folder``."""
    spark = lines.sparkSession
    staged = fresh_dir(spark, "lines")
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.option("lineSep", "\n")
        .partitionBy("file_name")
        .text(staged)
    )
    for file in list_files(spark, staged):
        name = unquote(re.search(r"/file_name=([^/]+)/", file.path)[1])
        move(spark, file.path, f"{folder}/{name}")


def joined_polls(spark: SparkSession, polls: list[StoredFile], parts: int) -> DataFrame:
    """The records of poll files in at most ``parts`` partitions, without a shuffle.

    A poll is read as a whole, so a record that spans lines stays in one piece.
    """
    texts = spark.read.option("wholetext", True).text([p.path for p in polls])
    # The writer ends every text with a line feed of its own.
    return texts.select(F.regexp_replace("value", r"\n\z", "").alias("value")).coalesce(parts)


class PollFiles:
    """Files of single polls, landed by this object, joined by hour and then removed.

    It removes nothing but the files that it landed itself, and these only once the file of
    their hour is complete.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = fresh_dir(spark, "polls")

    def land(self, positions: DataFrame) -> None:
        """Write positions as headerless CSV, one file for each poll."""
        write_position_csv(positions, self.folder)

    def merge(self, target: str, max_bytes: int = HOUR_FILE_BYTES) -> dict[str, int]:
        """Join the files of each hour into ``<target>/<hour>_data.csv``; gives the polls joined.

        Records are copied as they are. An hour over ``max_bytes`` gets several files, never more
        than it had polls. Hours that already have a file are left alone, polls included.
        """
        polls = _by_hour(list_files(self.spark, self.folder), _POLL)
        polls = {h: files for h, files in polls.items() if h not in hour_files(self.spark, target)}
        if not polls:
            return {}
        parts = {h: min(len(f), math.ceil(sum(p.size for p in f) / max_bytes) or 1) for h, f in polls.items()}
        staged = fresh_dir(self.spark, "hours")

        def join(hour: str) -> None:
            joined = joined_polls(self.spark, polls[hour], parts[hour])
            joined.write.option("lineSep", "\n").text(f"{staged}/hour={hour}")

        with ThreadPool(HOURS_AT_ONCE) as pool:
            pool.map(join, polls, chunksize=1)
        for hour, files in _by_hour(list_files(self.spark, staged), _STAGED).items():
            for part, file in enumerate(files):
                move(self.spark, file.path, f"{target}/{hour}_data{f'-{part}' if part else ''}.csv")
        for files in polls.values():
            for file in files:
                remove(self.spark, file.path)
        return {hour: len(files) for hour, files in polls.items()}
