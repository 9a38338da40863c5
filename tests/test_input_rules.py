"""What counts as valid JSON, how arrivals are numbered, and history that follows the numbers.

All rows are made up for the tests; the broken messages are broken on purpose.
"""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from perrong.functions.display import clock_label
from perrong.operators.history import delay_change_events, departure_history
from perrong.operators.messages import decode_messages, field_discovery, split_decodable, validation_report
from perrong.operators.network import connected_components, hops_from
from perrong.operators.snapshots import ARRIVAL, cancellation_report, flatten, late_share_by_transport_mode
from perrong.schemas import TABLES
from perrong.sources.sinks import append_arrivals

GOOD = [b'{"line":"a"}', b' {"line":"a"}\n', b'{"line":"a","x":[1,{"y":null}]}', b'{"line":"b","line":"a"}']
BAD = [
    b"{'line':'a'}", b'{"line":"a"} more', b'{"line":"a"}{"line":"b"}', b'{"line":"a"},{"line":"b"}', b'{"line":"\xff"}',
    b'{"line":NaN}', b'{"line":"a\nb"}', b'{"line":"a"}]', b'["a"]', b'"a"', b"null", b"", None,
]


def test_report_decoder_and_quarantine_agree_on_json(spark):
    stamp = datetime(2026, 3, 1)
    rows = [(None, bytearray(v) if v is not None else None, "t", 0, i, stamp, 0) for i, v in enumerate(GOOD + BAD)]
    messages = spark.createDataFrame(rows, TABLES["departure_messages"])
    good = set(range(len(GOOD)))
    assert {r["offset"] for r in decode_messages(messages).filter("line = 'a'").collect()} == good
    assert {r["offset"] for r in validation_report(messages).filter("outcome = 'ok'").collect()} == good
    decoded, quarantined = split_decodable(messages)
    assert {r["offset"] for r in decoded.collect()} == good
    assert {r["offset"] for r in quarantined.collect()} == set(range(len(GOOD), len(rows)))
    assert {r["field_name"]: r["messages"] for r in field_discovery(messages).collect()} == {"line": 4, "x": 1}


def board(n, **more):
    part = {"route": {"designation": "1", "direction": "D", "transport_mode": "BUS"}, "agency": {"name": "A"}}
    return json.dumps({"departures": [{**part, "scheduled": f"t{i}", "delay": 5, **more} for i in range(n)]})


def snapshots(spark, rows):
    day = datetime(2026, 3, 1)
    rows = [(i, "S", day + timedelta(minutes=m), 200, body) for i, m, body in rows]
    return spark.createDataFrame(rows, TABLES["board_snapshots"])


def test_arrival_numbers_are_unique_and_follow_the_polls(spark, tmp_path):
    path, key = str(tmp_path / "log"), ["snapshot_id", "position"]
    polls = [(2**62 + 5, 0, board(5000)), (7, 1, board(3)), (2**62, 2, board(2))]
    append_arrivals(flatten(snapshots(spark, polls[:2])), path, key, ARRIVAL)
    append_arrivals(flatten(snapshots(spark, polls)), path, key, ARRIVAL)
    append_arrivals(flatten(snapshots(spark, polls)), path, key, ARRIVAL)
    log = [tuple(r) for r in spark.read.parquet(path).select("ingest_seq", *ARRIVAL).collect()]
    assert [r[0] for r in sorted(log)] == list(range(1, 5006))
    assert sorted(log) == sorted(log, key=lambda r: r[1:])


def test_modes_and_cancellations_of_current_departures(spark):
    # The first poll cancels both departures, the second lets one run, late; landed out of order and twice.
    polls = [(1, 5, board(1, canceled=False, delay=9)), (9, 0, board(2, canceled=True, delay=None)), (1, 5, board(1, canceled=False, delay=9))]
    rows = snapshots(spark, polls)
    assert [tuple(r) for r in cancellation_report(rows).collect()] == [("A", "1", 2, 1, 1, 0.5)]
    assert [tuple(r) for r in late_share_by_transport_mode(rows).collect()] == [("BUS", 2, 1, 1, 1.0)]
    assert [tuple(r) for r in cancellation_report(snapshots(spark, [(1, 0, board(1, canceled="true"))])).collect()][0][3] == 0


def test_history_follows_arrival_numbers_not_storage_times(spark):
    rng = random.Random(4)
    rows = []
    for seq in rng.sample(range(1, 900_000), 400):
        stored = datetime(2026, 3, 1) + timedelta(minutes=rng.randrange(10_000))
        rows.append((seq, "A", rng.choice("12"), "D", "t", None, rng.choice([None, 0, 30]), "S", stored))
    log = spark.createDataFrame(rows, TABLES["departure_log"])
    numbers, events = {}, set()
    for line in "12":
        own = sorted(r for r in rows if r[2] == line)
        numbers |= {r[0]: i + 1 for i, r in enumerate(own)}
        events |= {(b[0], a[6], b[6]) for a, b in zip(own, own[1:]) if a[6] != b[6]}
    assert {r["ingest_seq"]: r["observation_number"] for r in departure_history(log).collect()} == numbers
    got = delay_change_events(log).select("ingest_seq", "previous_delay", "delay_seconds").collect()
    assert {tuple(r) for r in got} == events


def test_a_long_chain_of_stops_is_one_network(spark):
    rows = [(i, "A", str(i // 2), None, None, None, None, f"S{(i + 1) // 2:03}", None) for i in range(120)]
    log = spark.createDataFrame(rows, TABLES["departure_log"])
    assert {tuple(r)[1:] for r in connected_components(log).collect()} == {("S000", 61)}
    near = log.filter("ingest_seq < 12")
    assert {r["stop_id"]: r["hops"] for r in hops_from(near, "S000").collect()} == {f"S{i:03}": i for i in range(7)}


@pytest.mark.parametrize(
    "text, shown",
    [
        ("2026-03-10T08:15", "08:15:00"), ("2026-03-10T08:15:01.25", "08:15:01"), ("2026-03-10T08:15:00.5Z", "09:15:00"),
        ("2026-03-10T08:15+0300", "06:15:00"), ("2026-03-10T08:15:09-01", "10:15:09"), ("2026-13-10T08:15", "Invalid Date"),
    ],
)
def test_clock_of_every_time_form(spark, text, shown):
    assert spark.range(1).select(clock_label(F.lit(text))).first()[0] == shown
