"""Landed JSON snapshot documents: ``{"time": epoch, "states": [[17 values], ...]}``.

Each state is a positional list in the order of the 17 position fields. Values are
taken as text, stripped, and typed; a value that does not convert becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrack.functions.parsing import strip_text, typed
from aerotrack.sources.tables import POSITION_FIELDS

# Parsing the states as lists of text keeps numbers, booleans and strings alike.
STATES_SCHEMA = "struct<states: array<array<string>>>"

SNAPSHOT_ROW_COLUMNS = ["file_name", "poll_time", "state_index"] + [n for n, _ in POSITION_FIELDS]


def flatten_snapshots(docs: DataFrame) -> DataFrame:
    """One row per element of ``states`` with its 0-based ``state_index`` and the 17 typed fields.

    Documents whose states are null, empty, missing or unparsable give no rows. Short
    state lists give nulls for the missing places; extra places are ignored.
    """
    parsed = docs.select(
        "file_name",
        "poll_time",
        F.from_json("payload", STATES_SCHEMA)["states"].alias("_states"),
    )
    states = parsed.select(
        "file_name", "poll_time", F.posexplode("_states").alias("state_index", "_s")
    )
    fields = [
        typed(strip_text(F.get(F.col("_s"), i)), t).alias(name)
        for i, (name, t) in enumerate(POSITION_FIELDS)
    ]
    return states.select(
        "file_name", "poll_time", F.col("state_index").cast("int").alias("state_index"), *fields
    )


def audit_snapshots(docs: DataFrame) -> DataFrame:
    """Classify each document and point retried copies at their first landing.

    status: invalid (not a JSON object), missing (no states), null, empty or ok;
    states / short_states / long_states count elements and those with fewer or more
    than 17 values; copy_of names the smallest other file with a byte-identical
    payload when that name sorts below this row's.
    """
    keys = F.json_object_keys("payload")
    raw_states = F.get_json_object("payload", "$.states")
    parsed = F.from_json(raw_states, "array<array<string>>")
    status = (
        F.when(keys.isNull(), "invalid")
        .when(~F.array_contains(keys, "states"), "missing")
        .when(raw_states.isNull(), "null")
        .when(F.json_array_length(raw_states) == 0, "empty")
        .otherwise("ok")
    )
    n = F.size(F.coalesce(parsed, F.array()))
    short = F.size(F.filter(F.coalesce(parsed, F.array()), lambda s: F.size(s) < 17))
    long_ = F.size(F.filter(F.coalesce(parsed, F.array()), lambda s: F.size(s) > 17))
    ok = F.col("status") == "ok"
    rows = docs.select(
        "file_name",
        "poll_time",
        F.sha2("payload", 256).alias("_digest"),
        F.length("payload").alias("_len"),
        status.alias("status"),
        n.alias("_n"),
        short.alias("_short"),
        long_.alias("_long"),
    )
    # Identical payloads meet through their digest and length; only names move.
    firsts = rows.groupBy("_digest", "_len").agg(F.min("file_name").alias("_first"))
    out = rows.join(firsts, ["_digest", "_len"], "left")
    return out.select(
        "file_name",
        "poll_time",
        "status",
        F.when(ok, F.col("_n")).otherwise(0).cast("int").alias("states"),
        F.when(ok, F.col("_short")).otherwise(0).cast("int").alias("short_states"),
        F.when(ok, F.col("_long")).otherwise(0).cast("int").alias("long_states"),
        F.when(F.col("_first") < F.col("file_name"), F.col("_first")).alias("copy_of"),
    )
