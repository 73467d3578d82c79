"""Facility capacity: the busiest hour of runways and the fullest moment of parking space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrack.functions.ids import id_rank
from aerotrack.operators.flights import SHARED_ADDRESS
from aerotrack.operators.neighbours import NEXT, with_neighbours
from aerotrack.operators.ordinals import with_running_count
from aerotrack.operators.pairing import DAY_SECONDS
from aerotrack.plans import sqlparts as S
from aerotrack.plans.common import movements


def peak_spans(moves: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per facility id, the span of ``seconds`` with the most movements, the earliest if several.

    A span begins at any movement and leaves its last second out. Repeated movements count once.
    Each facility's time is cut into pieces as long as a span. A movement is listed in its own
    piece and in the one before, where spans reach over the edge, so the movements of a busy
    facility are counted piece by piece and in different tasks.
    """
    each = moves.select("kind", "icao24", "time_position", "id").distinct()
    per_second = each.groupBy("id", "time_position").agg(
        F.count_if(F.col("kind") == "departure").alias("departures"),
        F.count_if(F.col("kind") == "arrival").alias("arrivals"),
    )
    piece = F.floor(F.col("time_position") / seconds)
    listed = per_second.select("*", F.explode(F.array(piece, piece - 1)).alias("piece"))
    span = Window.partitionBy("id", "piece").orderBy("time_position").rangeBetween(0, seconds - 1)
    counted = listed.select(
        "id",
        "piece",
        "time_position",
        F.sum("departures").over(span).alias("departures"),
        F.sum("arrivals").over(span).alias("arrivals"),
    ).where(F.col("piece") == piece)
    best = F.max(
        F.struct(
            (F.col("departures") + F.col("arrivals")).alias("movements"),
            (-F.col("time_position")).alias("before"),
            "departures",
            "arrivals",
        )
    )
    return counted.groupBy("id").agg(best.alias("best")).select(
        "id", (-F.col("best.before")).alias("peak_start"), "best.movements", "best.departures", "best.arrivals"
    )


def parking_peaks(moves: DataFrame) -> DataFrame:
    """Per facility id, the most aircraft that stood there at one time, and since when.

    An aircraft stands where it arrived until its next movement, wherever that is. Arrivals and
    ends of stays are added up per second first, then along each facility's time, day by day, so
    that a busy facility is not one task's work.
    """
    own = moves.where(F.col("icao24") != SHARED_ADDRESS)
    arrival = F.when(F.col("kind") == "arrival", id_rank("id"))
    times = own.groupBy("icao24", "time_position").agg(F.min(arrival).alias("arrival"))
    stays = with_neighbours(times, ["icao24"], ["time_position"], DAY_SECONDS).where(F.col("arrival").isNotNull())
    ends = F.struct(F.col(f"{NEXT}.time_position").alias("time_position"), F.lit(-1).alias("change"))
    changes = stays.select(
        F.col("arrival.txt").alias("id"),
        F.explode(F.array(F.struct("time_position", F.lit(1).alias("change")), ends)).alias("_c"),
    ).select("id", "_c.*")
    per_second = changes.where(F.col("time_position").isNotNull()).groupBy("id", "time_position").agg(F.sum("change").alias("change"))
    standing = with_running_count(per_second, ["id"], ["time_position"], "change", DAY_SECONDS)
    fullest = F.max(F.struct("_count", (-F.col("time_position")).alias("before"))).alias("fullest")
    return standing.groupBy("id").agg(fullest).select(
        "id", F.col("fullest._count").alias("aircraft"), (-F.col("fullest.before")).alias("peak_start")
    )


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest 60 minutes of every facility in the stored movements."""
    return peak_spans(movements(spark, data_dir))


def airport_parking_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most aircraft standing at each facility at one time, by the stored movements."""
    return parking_peaks(movements(spark, data_dir))


# Reference SQL (DuckDB): each span joined with all movements in it.
AIRPORT_PEAK_HOUR_SQL = f"""
WITH {S.STORED_MOVES}, m AS (SELECT DISTINCT kind, icao24, time_position, id FROM smv),
starts AS (SELECT DISTINCT id, time_position AS t FROM m),
spans AS (
  SELECT s.id, s.t, count(*) AS n, count_if(m.kind = 'departure') AS d, count_if(m.kind = 'arrival') AS a
  FROM starts s JOIN m ON m.id = s.id AND m.time_position >= s.t AND m.time_position < s.t + 3600
  GROUP BY s.id, s.t
)
SELECT id, t AS peak_start, n AS movements, CAST(d AS BIGINT) AS departures, CAST(a AS BIGINT) AS arrivals
FROM spans QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, t) = 1
"""

# Reference SQL (DuckDB): aircraft present counted at each arrival.
AIRPORT_PARKING_PEAK_SQL = f"""
WITH {S.STORED_MOVES}, m AS (SELECT * FROM one_id WHERE icao24 <> '{SHARED_ADDRESS}'),
stays AS (
  SELECT a.icao24, a.id, a.time_position AS s, min(b.time_position) AS e
  FROM m a LEFT JOIN m b ON b.icao24 = a.icao24 AND b.time_position > a.time_position
  WHERE a.kind = 'arrival' GROUP BY 1, 2, 3
), present AS (
  SELECT t.id, t.s, count(*) AS n FROM (SELECT DISTINCT id, s FROM stays) t
  JOIN stays x ON x.id = t.id AND x.s <= t.s AND (x.e IS NULL OR x.e > t.s) GROUP BY 1, 2
)
SELECT id, n AS aircraft, s AS peak_start FROM present
QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, s) = 1
"""
