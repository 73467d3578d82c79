"""Journeys over the network of stored flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.plans.common import flights
from aerotrack.session import checkpointed


def earliest_arrivals(flights_df: DataFrame, start: str) -> DataFrame:
    """The soonest arrival at every facility reachable from ``start``: id, earliest_arrival_ts.

    Whoever is somewhere earlier can take every flight that a later arrival could, so one time
    per facility is enough. Each round takes only the flights out of facilities that the round
    before improved, and the rounds end when none was. Their number is that of the flights in
    the longest of the soonest journeys. State is one row per facility and is stored each round.
    """
    spark = flights_df.sparkSession
    legs = flights_df.select(
        F.col("departure_id").alias("from"), F.col("departure_time_ts").alias("leaves"),
        F.col("arrival_id").alias("to"), F.col("arrival_time_ts").alias("lands"),
    )
    # Many flights of one pair of facilities at one time are one leg.
    legs = checkpointed(spark, legs.groupBy("from", "leaves", "to").agg(F.min("lands").alias("lands")))
    first = legs.where(F.col("from") == start)
    known = None
    while True:
        reached = first.where(F.col("to") != start).groupBy(F.col("to").alias("id")).agg(F.min("lands").alias("at"))
        if known is None:
            known = checkpointed(spark, reached.withColumn("better", F.lit(True)))
        else:
            old = known.select("id", F.col("at").alias("old"))
            after = old.join(reached, "id", "full_outer")
            better = F.coalesce(F.col("at") < F.col("old"), F.col("old").isNull())
            known = checkpointed(spark, after.select("id", F.least("at", "old").alias("at"), better.alias("better")))
        improved = known.where("better").select(F.col("id").alias("from"), "at")
        if improved.isEmpty():
            return known.select("id", F.col("at").alias("earliest_arrival_ts"))
        first = legs.join(improved, "from").where(F.col("leaves") >= F.col("at"))


def connecting_flight_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon connecting flights reach every facility from the one with the most departures."""
    table = flights(spark, data_dir)
    busiest = table.distinct().groupBy("departure_id").count().orderBy(F.desc("count"), "departure_id").first()
    return earliest_arrivals(table, busiest.departure_id if busiest else "")


# Reference SQL (DuckDB): every place and time at which some journey ends.
CONNECTING_FLIGHT_REACH_SQL = """
WITH RECURSIVE start AS (
  SELECT departure_id AS s FROM (SELECT DISTINCT * FROM flights) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), ends AS (
  SELECT arrival_id AS id, arrival_time_ts AS t FROM flights, start WHERE departure_id = s
  UNION
  SELECT arrival_id, arrival_time_ts FROM flights JOIN ends ON departure_id = id AND departure_time_ts >= t
)
SELECT id, min(t) AS earliest_arrival_ts FROM ends, start WHERE id <> s GROUP BY id
"""
