"""Edge cases of the board, display, snapshot, message and search rules.

All rows here are small invented examples built by the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from perrong.functions.display import clock_label, delay_class, delay_label, placeholder, round2
from perrong.operators import board, catalogue, messages, searches, snapshots
from perrong.schemas import (
    BOARD_SNAPSHOTS,
    DEPARTURE_LOG,
    DEPARTURE_MESSAGES,
    STOP_AREAS,
    STOP_SEARCH_RESPONSES,
)

T0 = datetime(2025, 10, 1, 6, 0, 0)

# (ingest_seq, operator, line, destination, scheduled, realtime, delay, stop_id)
EDGE_LOG = [
    (1, "A", "14", "Mörby", "2025-10-01T08:00:00", "2025-10-01T08:00:30", 30, "S1"),
    (2, "A", "14", "Mörby", "2025-10-01T08:00:00", "2025-10-01T08:01:30", 90, "S1"),
    (3, "A", "17", "Åkeshov", "2025-10-01T08:05:00", "2025-10-01T08:15:00", 600, "S1"),
    (4, "A", "17", "Åkeshov", "2025-10-01T08:05:00", None, None, "S1"),
    (5, None, None, "", "2025-10-01T08:10:00", "2025-10-01T08:10:00", 0, "S1"),
    (6, None, None, "", "2025-10-01T08:10:00", "2025-10-01T08:09:40", -20, "S1"),
    (7, "B", "1", "Solna", "2025-10-01T08:10:00", "2025-10-01T08:10:00", 0, "S1"),
    (8, "B", "2", "Solna", None, None, None, "S1"),
    (9, "A", "14", "Mörby", "2025-10-01T08:00:00", "2025-10-01T08:00:05", 5, "S2"),
    (10, None, None, None, None, None, None, None),
    (11, "C", "3", "Kista", "2025-10-01T09:00:00", None, None, "S3"),
]


@pytest.fixture(scope="module")
def edge_log(spark):
    rows = [r + (T0 + timedelta(minutes=r[0]),) for r in EDGE_LOG]
    return spark.createDataFrame(rows, DEPARTURE_LOG)


def _fields(seq):
    r = next(x for x in EDGE_LOG if x[0] == seq)
    return r[1:]


@pytest.mark.parametrize(
    "stop, total, unique, avg, mx, mn, order, pages",
    [
        ("S1", 8, 5, 23.33, 90, -20, [6, 7, 4, 2, 8], 3),
        ("S2", 1, 1, 5.0, 5, 5, [9], 1),
        ("S3", 1, 1, 0.0, 0, 0, [11], 1),
        ("S9", 0, 0, 0.0, 0, 0, [], 0),
        ("", 11, 7, -5.0, 5, -20, [11, 6, 7, 4, 9, 10, 8], 4),
    ],
)
def test_board_of_each_stop(edge_log, stop, total, unique, avg, mx, mn, order, pages):
    s = board.board_summary(edge_log, stop).collect()[0]
    assert (s.total_records, s.unique_departures, s.avg_delay, s.max_delay, s.min_delay) == (
        total,
        unique,
        avg,
        mx,
        mn,
    )
    full = [tuple(r)[1:] for r in board.full_board(edge_log, stop).orderBy("position").collect()]
    assert full == [_fields(q) for q in order]
    p = board.pagination(edge_log, stop, 1, 2).collect()[0]
    assert (p.total_pages, p.total_items) == (pages, unique)
    # Pages of two tile the whole board.
    tiles = []
    for page in range(1, pages + 2):
        rows = board.board_page(edge_log, stop, page, 2).orderBy("position").collect()
        assert [r.position for r in rows] == list(range((page - 1) * 2 + 1, (page - 1) * 2 + 1 + len(rows)))
        tiles += [tuple(r)[1:] for r in rows]
    assert tiles == full


def test_newest_null_delay_hides_older_delay(edge_log):
    stats = board.board_summary(edge_log, "S1").collect()[0]
    # Row 3 had 600 but row 4 (newer, null) is the departure's state.
    assert stats.max_delay == 90


def test_paging_rejects_values_below_one(edge_log):
    with pytest.raises(ValueError):
        board.board_page(edge_log, "S1", 0, 50)
    with pytest.raises(ValueError):
        board.pagination(edge_log, "S1", 1, 0)


def test_board_response_shape(edge_log):
    r = board.board_response(edge_log, "S1", 1, 2, as_of="2025-10-01T08:00:00").collect()[0]
    assert r.success is True
    assert [d.delay_seconds for d in r.data] == [-20, 0]
    assert r.stats.total_records == 8 and r.stats.unique_departures == 5
    assert (r.pagination.page, r.pagination.per_page, r.pagination.total_pages) == (1, 2, 3)
    assert r.timestamp == "2025-10-01T08:00:00"


def test_python_rounding(spark):
    df = spark.createDataFrame([(1 / 8,), (-1 / 8,), (1 / 40,), (3 / 40,), (107 / 40,)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in (1 / 8, -1 / 8, 1 / 40, 3 / 40, 107 / 40)]
    assert got == [0.12, -0.12, 0.03, 0.07, 2.67]


def test_display_labels(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
    try:
        times = [
            ("2025-10-01T08:05:00", "08:05:00"),
            ("2025-10-01T06:05:00Z", "08:05:00"),
            ("2025-10-01T08:05:00+02:00", "08:05:00"),
            ("2025-03-30T02:30:00", "02:30:00"),
            (None, "-"),
            ("", "-"),
            ("bad", "Invalid Date"),
        ]
        df = spark.createDataFrame([(t,) for t, _ in times], "t string")
        got = [r[0] for r in df.select(clock_label(F.col("t"), "Europe/Stockholm")).collect()]
        assert got == [want for _, want in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    d = spark.createDataFrame([(30,), (-20,), (0,), (None,)], "d int")
    rows = d.select(delay_label(F.col("d")), delay_class(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [
        ("+30s", "delay-positive"),
        ("-20s", "delay-negative"),
        ("On time", None),
        ("-", None),
    ]
    p = spark.createDataFrame([(None,), ("",), ("0",)], "s string")
    assert [r[0] for r in p.select(placeholder(F.col("s"))).collect()] == ["-", "-", "0"]


def test_stop_labels(spark):
    df = spark.createDataFrame([("1", "Solna", "META_STOP", ["BUS", "TRAIN"])],
                               "stop_id string, name string, area_type string, transport_modes array<string>")
    r = catalogue.stop_labels(df).collect()[0]
    assert (r.title, r.detail) == ("Solna (1)", "META_STOP - BUS, TRAIN")


GOOD = {
    "route": {"designation": "14", "direction": "Mörby"},
    "agency": {"name": "A"},
    "scheduled": "2025-10-01T08:00:00",
    "realtime": "2025-10-01T08:00:30",
    "delay": 30,
}

SNAPSHOT_CASES = [
    ([GOOD, GOOD], 2, 2),
    ([GOOD, {"agency": {"name": "A"}}, GOOD], 1, 2),
    ([GOOD, {"route": {}, "agency": {}}, GOOD], 1, 2),
    ([GOOD, {"route": {}, "agency": {"name": None}}, GOOD], 3, 3),
    ([{"route": None, "agency": {"name": "A"}}, GOOD], 0, 1),
    ([GOOD, {"route": "x", "agency": {"name": "A"}}, GOOD], 1, 2),
    ([GOOD, None, GOOD], 1, 2),
]


@pytest.fixture(scope="module")
def snapshot_table(spark):
    rows = []
    for i, (deps, _, _) in enumerate(SNAPSHOT_CASES):
        rows.append((i + 1, "S1", T0, 200, json.dumps({"departures": deps}, ensure_ascii=False)))
    extra = ["{}", '{"departures":null}', "not json", json.dumps({"departures": [GOOD]})]
    for j, body in enumerate(extra):
        status = 500 if j == 3 else 200
        rows.append((100 + j, "S2", T0, status, body))
    rows.append((1, "S1", T0, 200, rows[0][4]))  # a copy landed twice
    return spark.createDataFrame(rows, BOARD_SNAPSHOTS)


@pytest.mark.parametrize("mode, index", [("truncate", 1), ("skip", 2)])
def test_first_invalid_element_rule(snapshot_table, mode, index):
    counts = {
        r.snapshot_id: r["count"]
        for r in snapshots.flatten(snapshot_table, mode).groupBy("snapshot_id").count().collect()
    }
    for i, case in enumerate(SNAPSHOT_CASES):
        assert counts.get(i + 1, 0) == case[index], (mode, i)
    assert not any(k >= 100 for k in counts)


def test_flattened_fields(snapshot_table):
    r = snapshots.flatten(snapshot_table).filter("snapshot_id = 1 AND position = 0").collect()[0]
    assert (r.operator, r.line, r.destination, r.delay_seconds, r.stop_id) == (
        "A", "14", "Mörby", 30, "S1",
    )


def test_validation_report_outcomes(snapshot_table):
    out = {r.snapshot_id: r for r in snapshots.validation_report(snapshot_table).collect()}
    assert out[2].outcome == "ok" and (out[2].elements, out[2].valid_elements, out[2].kept_elements) == (3, 2, 1)
    assert out[100].outcome == "no_departures"
    assert out[101].outcome == "no_departures"
    assert out[102].outcome == "unparseable"
    assert out[103].outcome == "failed"


MESSAGE_CASES = [
    ('{\n  "line": "14",\n  "destination": "Mörby"\n}', ("14", "Mörby", None)),
    ('{"line":14,"delay_seconds":5}', ("14", None, 5)),
    ('{"line":"a","delay_seconds":"5"}', ("a", None, None)),
    ('{"line":"a","delay_seconds":5.0}', ("a", None, None)),
    ('{"line":"a","delay_seconds":3000000000}', ("a", None, None)),
    ('{"line":"a","x":1}', ("a", None, None)),
    ('{"Line":"a"}', (None, None, None)),
    ("not json", (None, None, None)),
    ('{"line":"a","stop_id":', (None, None, None)),
    ('[{"line":"a"}]', (None, None, None)),
    ("{}", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
]


@pytest.fixture(scope="module")
def message_table(spark):
    rows = []
    for i, (text, _) in enumerate(MESSAGE_CASES):
        value = None if text is None else text.encode("utf-8")
        rows.append((None, value, "t", 0, i, T0 + timedelta(seconds=i), 0))
    rows.append((None, MESSAGE_CASES[1][0].encode(), "t", 0, 1, T0 + timedelta(seconds=1), 0))
    return spark.createDataFrame(rows, DEPARTURE_MESSAGES)


def test_message_decoding(message_table):
    got = {
        r.offset: (r.line, r.destination, r.delay_seconds)
        for r in messages.decode_messages(message_table).collect()
    }
    for i, (_, want) in enumerate(MESSAGE_CASES):
        assert got[i] == want, MESSAGE_CASES[i][0]


def test_message_quarantine_split(message_table):
    good, bad = messages.split_decodable(message_table)
    good_offsets = {r.offset for r in good.collect()}
    bad_offsets = {r.offset for r in bad.collect()}
    assert good_offsets.isdisjoint(bad_offsets)
    assert good_offsets | bad_offsets == set(range(len(MESSAGE_CASES)))
    assert bad_offsets == {7, 8, 9, 11, 12}


def test_message_validation(message_table):
    out = {r.offset: r for r in messages.validation_report(message_table).collect()}
    assert out[2].outcome == "type_error" and out[3].outcome == "type_error"
    assert out[4].outcome == "type_error"
    assert out[1].outcome == "ok" and out[1].missing_fields == 5
    assert out[7].outcome == "undecodable" and out[7].missing_fields == 7


def test_publish_round_trip(edge_log):
    msgs = messages.publish_messages(edge_log).withColumn("offset", F.col("ingest_seq"))
    back = messages.decode_messages(
        msgs.withColumn("partition", F.lit(0)).withColumn("topic", F.lit("t"))
    )
    got = {r.offset: tuple(r)[3:] for r in back.collect()}
    assert got == {r[0]: r[1:] for r in EDGE_LOG}
    text = msgs.filter("ingest_seq = 1").collect()[0].value.decode("utf-8")
    assert "Mörby" in text and json.loads(text)["delay_seconds"] == 30
    assert json.loads(msgs.filter("ingest_seq = 10").collect()[0].value) == {
        k: None
        for k in ["operator", "line", "destination", "scheduled", "realtime", "delay_seconds", "stop_id"]
    }


@pytest.fixture(scope="module")
def catalogue_table(spark):
    rows = []
    for i in range(25):
        kind = "STOP_AREA" if i < 3 else ("META_STOP" if i % 2 else "RIKSHALLPLATS")
        modes = None if i == 5 else ["BUS"]
        rows.append((str(100 + i), f"Ringvägen {i}", kind, modes, i + 1))
    rows.append(("200", "ringvägen x", None, ["BUS"], 30))
    return spark.createDataFrame(rows, STOP_AREAS)


def test_search_cuts_before_filtering(catalogue_table):
    assert catalogue.stop_search(catalogue_table, "ring").count() == 17
    assert catalogue.stop_search(catalogue_table, " RING ").count() == 17
    for q in ["", "a", " a ", None]:
        assert catalogue.stop_search(catalogue_table, q).count() == 0
    row = catalogue.stop_search(catalogue_table, "ring").filter("stop_id = '105'").collect()[0]
    assert row.transport_modes == []


def test_recorded_search_answers(spark):
    groups = [{"id": str(i), "name": f"n{i}", "area_type": "STOP_AREA" if i < 3 else "META_STOP"}
              for i in range(25)]
    groups[4].pop("area_type")
    bodies = [
        (1, "ring", 200, json.dumps({"query": "ring", "stop_groups": groups})),
        (2, "ring", 200, json.dumps({"query": "ring"})),
        (3, "x", None, None),
        (4, "Ring ", 500, None),
    ]
    df = spark.createDataFrame([(a, b, T0, c, d) for a, b, c, d in bodies], STOP_SEARCH_RESPONSES)
    rows = searches.recorded_results(df).collect()
    assert len(rows) == 16 and all(r.transport_modes == [] for r in rows)
    loss = {r.response_id: r for r in searches.truncation_loss(df).collect()}
    assert (loss[1].groups_returned, loss[1].results, loss[1].qualifying) == (25, 16, 21)
    assert (loss[2].groups_returned, loss[2].results) == (0, 0)
    pop = {r.query_text: r for r in searches.query_popularity(df).collect()}
    assert (pop["ring"].searches, pop["ring"].failed, pop["ring"].stops_found) == (3, 1, 16)
    assert "x" not in pop


def test_trim_matches_python_strip(spark):
    from perrong.functions.text import fold

    # Invented names padded with assorted white space.
    texts = ["  Solna ", "\tKISTA\n", "　Mörby ", "", None, " x y ", " "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fold(F.col("t"))).collect()]
    assert got == [None if t is None else t.strip().lower() for t in texts]


def test_whitespace_set_is_pythons():
    import sys

    from perrong.functions.text import WHITESPACE

    assert WHITESPACE == "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())


def test_exploded_elements_parse_back_to_the_board(snapshot_table):
    got = {
        (r.snapshot_id, r.position): (None if r.element is None else json.loads(r.element))
        for r in snapshots.explode_departures(snapshot_table).collect()
    }
    want = {}
    for i, (deps, _, _) in enumerate(SNAPSHOT_CASES):
        for p, e in enumerate(deps):
            want[(i + 1, p)] = e
    # Snapshot 103 failed (status 500), so its board is not exploded.
    assert got == want
