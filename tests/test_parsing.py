"""Landed CSV lines and JSON snapshot documents, including broken ones.

Every line and document here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from aerotrack.sources.csvfiles import parse_position_lines
from aerotrack.sources.snapshots import audit_snapshots, flatten_snapshots

GOOD = "abc123,TST1,Atlantis,1704070900,1704070901,20.0,10.0,None,True,4.5,90.0,None,None,None,0421,False,0"
FILE = "staging/base/feed-000/2024-01-01-01_data.csv"


def _lines(spark, lines):
    rows = [(FILE, i + 1, line) for i, line in enumerate(lines)]
    return parse_position_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))


def test_csv_lines_parse_and_quarantine(spark):
    lines = [
        GOOD,
        'abc124,None,"Vell, Republic of",1704070900,1704070901,20.0,10.0,1.0,false,4.5,90.0,0.0,1,2.0,"say ""hi""",TRUE,1',
        "abc125,,Atlantis,,,,,,,,,,,,,,",
        "abc126,TST1,Atlantis,1704070900",  # cut off
        GOOD + ",extra",  # 18 fields
        GOOD.replace("1704070900", "17040709x0"),  # bad integer
        GOOD.replace("True", "yes"),  # not a boolean
        "   ",  # blank, ignored
        "icao24,callsign,origin_country",  # header text
    ]
    rows = {r.line_no: r for r in _lines(spark, lines).collect()}
    assert 8 not in rows
    assert rows[1].problem is None and rows[1].time_position == 1704070900 and rows[1].onground is True
    assert rows[1].baro_altitude is None and rows[1].squawk == "0421" and rows[1].batch_hour == "2024-01-01-01"
    second = rows[2]
    assert second.problem is None
    assert second.callsign is None and second.origin_country == "Vell, Republic of"
    assert second.squawk == 'say "hi"' and second.spi is True and second.onground is False
    assert rows[3].problem is None and rows[3].callsign is None and rows[3].time_position is None
    assert rows[4].problem == "field_count"
    assert rows[5].problem == "field_count"
    assert rows[6].problem == "bad_value"
    assert rows[7].problem == "bad_value"
    assert rows[9].problem == "field_count"


POLL = dt.datetime(2024, 1, 1, 1, 0, 0)


def _docs(spark, payloads):
    rows = [(f"raw_data/box-000/states_{i:03d}.json", POLL, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "file_name string, poll_time timestamp, payload string")


STATE = '["abc123", "TST100  ", "Atlantis", 1704070900, 1704070901, 20.0, 10.0, null, true, 4.5, 90.0, null, null, null, "0421", false, 0]'


def test_snapshot_flattening(spark):
    payloads = [
        '{"time": 1, "states": [' + STATE + "]}",
        '{"time": 1, "states": null}',
        '{"time": 1, "states": []}',
        '{"time": 1}',
        "not json",
        '{"states": [["abc124", "X", "Y", "1704070900", "1704070901", " 20.5 ", "10", "", "TRUE",'
        ' "1", "2", "3", "4", "5", "None", "false"]]}',
        '{"states": [' + STATE[:-1] + ', "extra"]]}',
    ]
    rows = {(r.file_name[-8:-5], r.state_index): r for r in flatten_snapshots(_docs(spark, payloads)).collect()}
    assert set(rows) == {("000", 0), ("005", 0), ("006", 0)}
    first = rows[("000", 0)]
    assert first.callsign == "TST100" and first.time_position == 1704070900 and first.onground is True
    assert first.baro_altitude is None and first.squawk == "0421" and first.position_source == 0
    short = rows[("005", 0)]
    assert short.lon == 20.5 and short.lat == 10.0 and short.baro_altitude is None
    assert short.onground is True and short.squawk == "None" and short.position_source is None
    assert rows[("006", 0)].position_source == 0


def test_snapshot_audit(spark):
    payloads = [
        '{"states": [' + STATE + "]}",
        '{"states": null}',
        '{"states": []}',
        '{"time": 5}',
        "[1, 2]",
        '{"states": [' + STATE + "]}",
        '{"states": [["a", "b"], ' + STATE + "]}",
    ]
    rows = {r.file_name[-8:-5]: r for r in audit_snapshots(_docs(spark, payloads)).collect()}
    assert [rows[k].status for k in sorted(rows)] == ["ok", "null", "empty", "missing", "invalid", "ok", "ok"]
    assert rows["000"].copy_of is None and rows["005"].copy_of == "raw_data/box-000/states_000.json"
    assert (rows["006"].states, rows["006"].short_states, rows["006"].long_states) == (2, 1, 0)
