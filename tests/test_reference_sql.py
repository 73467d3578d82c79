"""Each job against its DuckDB reference SQL on the small tables and on the odd tables.

A job ``name`` in a plan module with a constant ``NAME_SQL`` beside it is compared
with that SQL, row for row (floats rounded to 1e-6).
"""

from __future__ import annotations

import os

import pytest

from aerotrack.plans import (
    backfill,
    capacity,
    diagnostics,
    encounters,
    flights,
    hourly,
    ingest,
    live,
    matching,
    network,
    quality,
    recovery,
    reports,
    tracks,
    warehouse,
)
from aerotrack.streaming import counts, ingest as stream_ingest, movements as stream_movements, sessions
from conftest import data_root, duck_views
from helpers import assert_same_rows

MODULES = [backfill, encounters, network, warehouse, tracks, matching, flights, reports, quality, diagnostics, ingest, hourly, counts,
           stream_ingest, stream_movements, sessions, live, capacity, recovery]
# Stream jobs replay the whole table several times; they are checked on one folder.
SLOW = {"stream_movements", "stream_airport_activity"}


def cases():
    out = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                out.append((name, getattr(module, name), getattr(module, attr)))
    return out


CASES = cases()


def folders():
    root = data_root()
    found = [f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        found.append(f"{root}/odd")
    return found


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    if name in SLOW and not folder.endswith("sf0.001"):
        pytest.skip("stream replay checked on the small tables")
    actual = job(spark, folder).collect()
    expected = duck_views(folder).execute(sql).fetchall()
    assert_same_rows(actual, expected)


def test_every_job_has_columns_in_reference_order(spark, small_dir):
    for name, job, sql in CASES:
        cols = job(spark, small_dir).columns
        ref = [d[0] for d in duck_views(small_dir).execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
        assert cols == ref, name
