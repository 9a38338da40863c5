"""Announcements, headways, disruptions, vanished departures and the topic check against plain Python."""

import json
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from perrong.operators import reliability
from perrong.operators.departure_table import departure_table, merged_departures, unplaced_rows
from perrong.operators.messages import missing_observations, reconciled_stops, reconciliation
from perrong.schemas import OBSERVATION_FIELDS, TABLES
from perrong.sources.tables import read_table

UTC, STOCKHOLM = timezone.utc, ZoneInfo("Europe/Stockholm")
KEY = ("operator", "line", "destination", "scheduled")


def instant(text):
    """The instant of a time; wall times follow the offset before a clock change."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?", text or "", re.ASCII):
        return None
    try:
        at = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (at if at.tzinfo else at.replace(tzinfo=STOCKHOLM, fold=0)).astimezone(UTC)


def made_up_log(spark):
    """Observations around both changes of the clock, some of them broken on purpose."""
    rng, rows = random.Random(11), []
    times = [f"2026-03-29T{h:02}:{m}:00" for h in range(5) for m in ("00", "30")] + [f"2026-10-25T{h:02}:30:00" for h in range(5)]
    times += ["2026-03-29T02:30:00Z", "2026-03-29T02:30:00+02:00", "2026-02-30T10:00:00", "2026-03-29T02:30", None, "x"]
    for seq in rng.sample(range(10_000), 900):
        text, start = rng.choice(times), datetime(2026, 3, 28, 23) if rng.random() < 0.7 else datetime(2026, 10, 24, 22)
        stored = start + timedelta(seconds=rng.randrange(6 * 3600), microseconds=rng.randrange(3))
        row = (rng.choice(["A", "A", None]), rng.choice("12"), rng.choice(["D", "E", None]), text, rng.choice(times))
        rows.append((seq, *row, rng.choice([None, 0, 299, 300, 400, 900]), rng.choice(["S", "S", "T", None]), stored))
    return spark.createDataFrame(rows, TABLES["departure_log"])


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def log(request, spark, data_dir):
    if request.param == "made up":
        return made_up_log(spark)
    return read_table(spark, f"{data_dir}/{request.param}", "departure_log")


def rows_of_log(log):
    rows = log.withColumn("us", F.unix_micros("ingested_at")).drop("ingested_at").collect()
    return sorted(rows, key=lambda r: r["ingest_seq"])


def by_departure(rows, stop=True):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["stop_id"], *(r[k] for k in KEY))].append(r)
    return groups


def test_announced_delays(log):
    found = defaultdict(list)
    for (stop, *_, scheduled), rows in by_departure(rows_of_log(log)).items():
        at, final = instant(scheduled), rows[-1]["delay_seconds"]
        if stop is None or at is None or final is None:
            continue
        for r in rows[:-1]:
            left = int(at.timestamp()) * 1_000_000 - r["us"]
            if r["delay_seconds"] is not None and left >= 0:
                found[left // 60_000_000].append(r["delay_seconds"] - final)
    want = {m: (len(e), sum(e) / len(e), sum(map(abs, e)) / len(e)) for m, e in found.items()}
    got = {r[0]: tuple(r)[1:] for r in reliability.announced_delay_accuracy(log).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[m] == pytest.approx(want[m]) and got[m][0] == want[m][0] for m in want)


def test_departure_table(spark, log):
    groups, clean = defaultdict(list), lambda s: (s or "").strip() or None
    rows = rows_of_log(log)
    for r in rows:
        at = instant(r["scheduled"])
        if r["stop_id"] is not None and at:
            names = [clean(r[c]) for c in KEY[:3]]
            groups[r["stop_id"], at, *[n and n.lower() for n in names]].append((names, r))
    want = set()
    for (stop, at, *_), found in groups.items():
        (names, newest), times = found[-1], [r["us"] for _, r in found]
        due = instant(newest["realtime"])
        seconds = [t and int(t.timestamp()) for t in (at, due)]
        want.add((stop, *names, *seconds, newest["delay_seconds"], len(found), min(times), max(times)))
    table = departure_table(log)
    assert unplaced_rows(log).count() + sum(r["observations"] for r in table.collect()) == len(rows)
    parts = [departure_table(log.filter(f"ingest_seq % 2 = {k}")) for k in (1, 0)]
    for built in table, merged_departures(*parts):
        times = [F.unix_seconds(c) for c in ("scheduled_at", "expected_at")] + ["delay_seconds", "observations"]
        times += [F.unix_micros(c) for c in ("first_seen_at", "last_seen_at")]
        got = built.select("stop_id", *KEY[:3], *times).collect()
        assert set(map(tuple, got)) == want and len(got) == len(want)


def test_headways(log):
    lines = defaultdict(list)
    for (stop, operator, line, destination, scheduled), rows in by_departure(rows_of_log(log)).items():
        times = [t if t and len(t) == 19 and instant(t) else None for t in (scheduled, rows[-1]["realtime"])]
        if None not in (stop, operator, line, destination, *times):
            lines[stop, operator, line, destination].append(times)
    want, wall = set(), datetime.fromisoformat
    for line, times in lines.items():
        times.sort()
        for (s0, r0), (s1, r1) in zip(times, times[1:]):
            want.add((*line, s1, (wall(s1) - wall(s0)).total_seconds(), (wall(r1) - wall(r0)).total_seconds()))
    got = reliability.line_headways(log).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_disruptions(log):
    lines = defaultdict(list)
    for (stop, operator, line, _, scheduled), rows in by_departure(rows_of_log(log)).items():
        at, delay = instant(scheduled), rows[-1]["delay_seconds"]
        if None not in (stop, operator, line, at, delay):
            lines[stop, operator, line].append((at, -delay))
    want = []
    for line, departures in lines.items():
        run = []
        for at, delay in [*sorted(departures), (None, 0)]:
            if -delay >= 300:
                run.append((at, -delay))
                continue
            if len(run) >= 2:
                delays = [d for _, d in run]
                times = [int(t.timestamp()) for t in (run[0][0], run[-1][0])]
                want.append((*line, *times, len(run), max(delays), round(sum(delays) / len(run), 6)))
            run = []
    got = reliability.line_disruptions(log, min_run=2)
    got = got.withColumn("started_at", F.unix_seconds("started_at")).withColumn("ended_at", F.unix_seconds("ended_at"))
    assert sorted((*tuple(r)[:-1], round(r["mean_delay"], 6)) for r in got.collect()) == sorted(want)


def made_up_boards(spark):
    rng, rows = random.Random(12), []
    for i in range(80):
        def listed():
            entry = {"scheduled": f"2026-03-29T0{rng.randrange(6)}:00:00", "realtime": rng.choice([None, "?", "2026-03-29T04:30:00Z"]),
                     "agency": {"name": "A"}, "route": {"designation": rng.choice("12")}}
            return entry | rng.choice([{}, {}, {"canceled": True}, {"canceled": "true"}, {"route": None}])
        body = json.dumps({"departures": rng.choice([[listed() for _ in range(rng.randrange(6))], None, []])})
        polled = datetime(2026, 3, 28, 23) + timedelta(minutes=rng.randrange(400))
        rows.append((i, rng.choice("ST"), polled, rng.choice([200, 200, 200, 500]), body))
    return spark.createDataFrame(rows + rows[:9], TABLES["board_snapshots"])


@pytest.mark.parametrize("source", ["made up", "sf0.001", "odd"])
def test_vanished_departures(spark, data_dir, source):
    full = 4 if source == "made up" else 100
    snapshots = made_up_boards(spark) if source == "made up" else read_table(spark, f"{data_dir}/{source}", "board_snapshots")
    boards = {}
    for r in snapshots.withColumn("us", F.unix_micros("polled_at")).collect():
        try:
            body = json.loads(r["body"] or "")
        except ValueError:
            continue
        if r["status"] < 400 and isinstance(body, dict) and isinstance(body.get("departures"), list):
            boards[r["stop_id"], r["us"], r["snapshot_id"]] = body["departures"]
    last, want = {}, set()
    for (stop, us, number), listed in sorted(boards.items()):
        for d in listed:
            if isinstance(d, dict) and isinstance(d.get("route"), dict) and isinstance(d.get("agency"), dict) and "name" in d["agency"]:
                key = (stop, d["agency"]["name"], d["route"].get("designation"), d["route"].get("direction"), d.get("scheduled"))
                last[key] = (us, number, d)
    for key, (us, number, d) in last.items():
        due = instant(d.get("realtime")) or instant(key[4])
        after = (u for (s, u, n), listed in sorted(boards.items()) if s == key[0] and (u, n) > (us, number) and len(listed) < full)
        missing = next(after, None)
        if due and d.get("canceled") is not True and missing is not None and missing < due.timestamp() * 1_000_000:
            want.add((*key, int(due.timestamp()) * 1_000_000, us, missing))
    got = reliability.vanished_departures(snapshots, full_board=full)
    times = [F.unix_micros(c).alias(c) for c in got.columns[5:]]
    assert {tuple(r) for r in got.select(*got.columns[:5], *times).collect()} == want
    assert want or source != "made up"


def test_topic_and_log_are_reconciled(spark):
    rng, stored = random.Random(13), datetime(2026, 3, 1)
    row = lambda: ("A", rng.choice(["1", None]), None, rng.choice("tu"), None, rng.choice([0, None]), rng.choice(["S", None]))
    sent, kept = [row() for _ in range(60)], [row() for _ in range(40)] + [("A", "1", None, "t", None, 0, "only here")]
    values = [json.dumps(dict(zip(OBSERVATION_FIELDS, r))).encode() for r in sent]
    messages = [(None, v, "t", 0, i, stored, 0) for i, v in enumerate(values)]
    counts = reconciliation(
        spark.createDataFrame(messages + messages[:7], TABLES["departure_messages"]),
        spark.createDataFrame([(i, *r, stored) for i, r in enumerate(kept)], TABLES["departure_log"]),
    )
    lacking, extra = Counter(sent) - Counter(kept), Counter(kept) - Counter(sent)
    assert Counter(map(tuple, missing_observations(counts, step=2).collect())) == lacking
    want = {}
    for stop in ("S", None, "only here"):
        want[stop] = tuple(sum(n for r, n in Counter(c).items() if r[6] == stop) for c in (sent, kept, lacking, extra))
    assert {r[0]: tuple(r)[1:] for r in reconciled_stops(counts).collect()} == want
