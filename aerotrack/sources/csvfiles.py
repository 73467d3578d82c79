"""Position and facility CSV: parsing landed lines, writing and reading files.

Landed hourly position files are headerless CSV in the 17-field order, nulls written
as ``None`` and booleans as ``True``/``False``; a field may be double-quoted, with a
doubled quote inside standing for one quote. Facility files carry a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructField, StructType

from aerotrack.functions.parsing import converts, typed
from aerotrack.functions.timekeys import file_hour_key
from aerotrack.sources.tables import (
    AIRPORT_COLUMNS,
    AIRPORT_SCHEMA,
    POSITION_COLUMNS,
    POSITION_FIELDS,
    POSITION_SCHEMA,
)

# Split on commas outside double quotes (an even number of quotes follows).
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Fields the reports store as 32-bit floats.
FLOAT_FIELDS = {"lon", "lat", "baro_altitude", "velocity", "true_track", "vertical_rate", "geo_altitude"}


def _unquote(field):
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    quoted = field.rlike(r'^".*"$')
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_position_lines(lines: DataFrame) -> DataFrame:
    """Parse landed lines (file_name, line_no, line) into typed rows with a ``problem``.

    Lines empty after trimming are dropped. ``problem`` is null for a good line,
    'field_count' when it does not have 17 fields and 'bad_value' when a non-null
    field does not convert. Output: file_name, line_no, batch_hour, the 17 fields,
    problem.
    """
    kept = lines.where(F.trim(F.col("line")) != "")
    split = kept.select(
        "file_name",
        "line_no",
        F.transform(F.split("line", _FIELD_SPLIT, -1), _unquote).alias("_f"),
    )
    raw = [
        F.when(
            (F.get(F.col("_f"), i) == "None") | (F.get(F.col("_f"), i) == ""), F.lit(None)
        ).otherwise(F.get(F.col("_f"), i))
        for i in range(len(POSITION_FIELDS))
    ]
    good_values = F.lit(True)
    for i, (_, t) in enumerate(POSITION_FIELDS):
        good_values = good_values & converts(raw[i], t)
    problem = (
        F.when(F.size("_f") != len(POSITION_FIELDS), "field_count")
        .when(~good_values, "bad_value")
    )
    return split.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        file_hour_key("file_name").alias("batch_hour"),
        *[typed(raw[i], t).alias(n) for i, (n, t) in enumerate(POSITION_FIELDS)],
        problem.alias("problem"),
    )


def _text_fields(df: DataFrame) -> DataFrame:
    """Position fields as landed text: booleans True/False, floats as 32-bit values."""
    cols = []
    for name, t in POSITION_FIELDS:
        c = F.col(name)
        if t == "boolean":
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif name in FLOAT_FIELDS:
            c = c.cast("float").cast("string")
        else:
            c = c.cast("string")
        cols.append(c.alias(name))
    return df.select(*cols, *[x for x in df.columns if x not in POSITION_COLUMNS])


# Poll time in file names, without colons (some local readers reject them).
POLL_KEY_PATTERN = "yyyy-MM-dd-HHmmss-SSSSSS"


def write_position_csv(df: DataFrame, path: str) -> None:
    """Write positions as headerless CSV, one file per poll under ``poll=<time>`` folders."""
    # Typed values are smaller than their text, so they are dealt by poll first.
    polls = df.repartition("poll_time").withColumn("poll", F.date_format("poll_time", POLL_KEY_PATTERN))
    (
        _text_fields(polls.drop("poll_time"))
        .write.mode("overwrite")
        .partitionBy("poll")
        .option("header", False)
        .option("nullValue", "None")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


LANDED_SCHEMA = StructType(
    [
        StructField(f.name, FloatType() if f.name in FLOAT_FIELDS else f.dataType, True)
        for f in POSITION_SCHEMA.fields
    ]
)


def read_position_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless position CSV with the fixed schema; poll_time comes from the folder name."""
    df = (
        spark.read.schema(LANDED_SCHEMA)
        .option("header", False)
        .option("nullValue", "None")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    poll = F.regexp_extract(F.col("_metadata.file_path"), r"poll=([0-9-]+)", 1)
    cols = [
        F.col(n).cast("double").alias(n) if n in FLOAT_FIELDS else F.col(n) for n in POSITION_COLUMNS
    ]
    return df.select(*cols, F.to_timestamp(poll, POLL_KEY_PATTERN).alias("poll_time"))


def write_airport_csv(df: DataFrame, path: str) -> None:
    """Write the facility list as CSV files with a header; quotes doubled, nulls as empty fields."""
    (
        df.select(*AIRPORT_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the facility CSV with its 18 typed columns; quoted fields may span lines."""
    return (
        spark.read.schema(AIRPORT_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
