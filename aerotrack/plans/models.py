"""Approximate summaries and learned models over positions and stored flights."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrack.functions.timekeys import hour_key
from aerotrack.plans.common import flights, movements, positions

# log2 of the HLL sketch buckets per hour: 4096 buckets, about 1.6% standard error.
HLL_LG_K = 12
# Accuracy parameter of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Share of all movements a facility must carry to be reported.
TOP_SHARE = 0.01


def approx_distinct_aircraft_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft per hour of poll time from a fixed-size HLL sketch per hour."""
    pos = positions(spark, data_dir)
    return pos.groupBy(hour_key("poll_time").alias("batch_hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("icao24", HLL_LG_K)).cast("double").alias(
            "aircraft_estimate"
        )
    )


def approx_route_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile duration per route, from mergeable quantile summaries."""
    fl = flights(spark, data_dir)
    q = F.percentile_approx("duration", [0.5, 0.9], QUANTILE_ACCURACY)
    out = fl.groupBy("departure_id", "arrival_id").agg(
        F.count(F.lit(1)).alias("flights"), q.alias("_q")
    )
    return out.select(
        "departure_id",
        "arrival_id",
        "flights",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )


def approx_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility ids carrying at least 1% of all stored movements, with their counts.

    Counting per id with map-side combining is already bounded by the number of
    facilities, so the counts are exact (well inside the allowed error).
    """
    moves = movements(spark, data_dir).select("id")
    total = moves.count()
    counts = moves.groupBy("id").agg(F.count(F.lit(1)).cast("double").alias("movements_estimate"))
    return counts.where(F.col("movements_estimate") >= TOP_SHARE * total)


_GROUND_FEATURES = ["baro_altitude", "geo_altitude", "velocity", "vertical_rate"]


def _ground_features(df: DataFrame) -> DataFrame:
    cols = []
    for c in _GROUND_FEATURES:
        cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(f"{c}_v"))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    return df.select("*", *cols)


def ground_state_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the ground flag from altitudes, speed and climb rate; predict held-out and missing flags.

    Test rows are labelled rows whose last_contact is divisible by 10; they are kept
    out of training. Output: unlabelled rows and test rows with the prediction and
    the probability of being on the ground.
    """
    pos = _ground_features(
        positions(spark, data_dir).select(
            "icao24", "poll_time", "last_contact", "onground", *_GROUND_FEATURES
        )
    )
    labelled = pos.where(F.col("onground").isNotNull())
    held_out = F.col("last_contact") % 10 == 0
    train = labelled.where(~held_out).withColumn("label", F.col("onground").cast("double"))
    inputs = [f"{c}_v" for c in _GROUND_FEATURES] + [f"{c}_missing" for c in _GROUND_FEATURES]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            DecisionTreeClassifier(maxDepth=6, labelCol="label", seed=7),
        ]
    ).fit(train)
    scored = model.transform(
        pos.where(F.col("onground").isNull() | (F.col("onground").isNotNull() & held_out))
    )
    return scored.select(
        "icao24",
        "poll_time",
        "last_contact",
        "onground",
        (F.col("prediction") == 1.0).alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )


def flight_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn minutes from great-circle km on stored flights; predict flights held out for testing."""
    fl = flights(spark, data_dir).distinct()
    rows = fl.select("icao24", "departure_time_ts", "arrival_id", "duration", "distance").where(
        F.col("distance").isNotNull() & F.col("duration").isNotNull()
    )
    held_out = F.col("departure_time_ts") % 5 == 0
    train = rows.where(~held_out).withColumn("label", F.col("duration").cast("double"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["distance"], outputCol="features"),
            # Huber loss: pairings with implausible durations do not drag the fit.
            LinearRegression(labelCol="label", loss="huber"),
        ]
    ).fit(train)
    test = fl.select("icao24", "departure_time_ts", "arrival_id", "duration", "distance").where(
        held_out
    )
    scored = model.transform(test.fillna({"distance": 0.0}))
    return scored.select(
        "icao24",
        "departure_time_ts",
        "arrival_id",
        "duration",
        F.col("prediction").alias("predicted_duration"),
    ).distinct()
