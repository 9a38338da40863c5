"""Random small inputs checked against plain-Python versions of the rules.

All rows are invented by the generators below.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from perrong.operators import board, snapshots
from perrong.schemas import BOARD_SNAPSHOTS, DEPARTURE_LOG

T0 = datetime(2026, 3, 2, 6, 0, 0)

text = st.sampled_from([None, "", "A", "a", "B "])
sched = st.sampled_from([None, "2026-03-02T08:00:00", "2026-03-02T08:10:00", "2026-03-02T09:00:00Z"])
delay = st.one_of(st.none(), st.integers(min_value=-300, max_value=900))
row = st.tuples(text, text, text, sched, delay, st.sampled_from([None, "S1", "S2"]))

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _python_summary(rows, stop):
    kept = [r for r in rows if not stop or r[7] == stop]
    newest = {}
    for r in kept:
        key = r[1:5]
        if key not in newest or r[0] > newest[key][0]:
            newest[key] = r
    known = [r[6] for r in newest.values() if r[6] is not None]
    avg = round(sum(known) / len(known), 2) if known else 0.0
    return (len(kept), len(newest), avg, max(known, default=0), min(known, default=0))


@SETTINGS
@given(st.lists(row, min_size=0, max_size=25), st.sampled_from(["", "S1"]))
def test_summary_matches_python(spark, rows, stop):
    log_rows = [
        (i + 1, o, l, d, s, None, dl, sid, T0 + timedelta(seconds=i))
        for i, (o, l, d, s, dl, sid) in enumerate(rows)
    ]
    df = spark.createDataFrame(log_rows, DEPARTURE_LOG)
    got = tuple(board.board_summary(df, stop).first())
    assert got == _python_summary(log_rows, stop)


VALID = {"route": {"designation": "1"}, "agency": {"name": "A"}, "delay": 5}
INVALID = [None, {"agency": {"name": "A"}}, {"route": None, "agency": {"name": "A"}},
           {"route": {}, "agency": {}}, {"route": "x", "agency": {"name": "A"}}, 7]
element = st.one_of(st.just(VALID), st.just({"route": {}, "agency": {"name": None}}),
                    st.sampled_from(INVALID))


def _valid(e):
    return (isinstance(e, dict) and isinstance(e.get("route"), dict)
            and isinstance(e.get("agency"), dict) and "name" in e["agency"])


@SETTINGS
@given(st.lists(st.lists(element, max_size=6), min_size=1, max_size=5))
def test_first_invalid_rule_matches_python(spark, boards):
    rows = [(i, "S1", T0, 200, json.dumps({"departures": b})) for i, b in enumerate(boards)]
    df = spark.createDataFrame(rows, BOARD_SNAPSHOTS)
    got = {(r.snapshot_id, r.position) for r in snapshots.flatten(df, "truncate").collect()}
    skip = {(r.snapshot_id, r.position) for r in snapshots.flatten(df, "skip").collect()}
    want, want_skip = set(), set()
    for i, b in enumerate(boards):
        for p, e in enumerate(b):
            if _valid(e):
                want_skip.add((i, p))
        for p, e in enumerate(b):
            if not _valid(e):
                break
            want.add((i, p))
    assert got == want and skip == want_skip


command = st.tuples(
    st.sampled_from(["m1", "m2"]),
    st.sampled_from([None, "S1", "S2", "S3"]),
    st.sampled_from(["start", "start", "stop", "exit"]),
    st.integers(min_value=0, max_value=8),
)


def _python_runs(cmds):
    """Replay commands per manager in (issued_at, command_id) order."""
    runs = []
    for mgr in sorted({c[1] for c in cmds}):
        running = None
        for cid, _, stop, action, t in sorted((c for c in cmds if c[1] == mgr), key=lambda c: (c[4], c[0])):
            if action == "start" and stop is not None:
                if running is not None and running[0] == stop:
                    continue
                if running is not None:
                    runs.append((mgr, running[0], running[1], t))
                running = (stop, t)
            elif action in ("stop", "exit") and running is not None and running[0] == stop:
                runs.append((mgr, running[0], running[1], t))
                running = None
        if running is not None:
            runs.append((mgr, running[0], running[1], None))
    return sorted(runs, key=str)


@SETTINGS
@given(st.lists(command, min_size=1, max_size=20))
def test_poller_replay_matches_python(spark, cmds):
    from perrong.operators import pollers
    from perrong.schemas import POLLER_COMMANDS

    rows = [(i + 1, m, s, a, T0 + timedelta(minutes=t)) for i, (m, s, a, t) in enumerate(cmds)]
    df = spark.createDataFrame(rows, POLLER_COMMANDS)
    got = sorted(
        ((r.manager_id, r.stop_id, r.started_at, r.ended_at) for r in pollers.runs(df).collect()),
        key=str,
    )
    assert got == _python_runs(rows)
    active = {(r.manager_id, r.stop_id, r.started_at) for r in pollers.active_pollers(df).collect()}
    assert active == {(m, s, a) for m, s, a, e in _python_runs(rows) if e is None}


@SETTINGS
@given(
    st.lists(command, min_size=1, max_size=12),
    st.lists(
        st.tuples(st.integers(0, 30), st.sampled_from(["S1", "S2", "S3"]), st.integers(0, 600)),
        max_size=30,
    ),
)
def test_coverage_matches_python(spark, cmds, snaps):
    from perrong.operators import pollers
    from perrong.schemas import POLLER_COMMANDS

    # Commands every 20 minutes apart on average so runs span several hours.
    rows = [(i + 1, m, s, a, T0 + timedelta(minutes=20 * t)) for i, (m, s, a, t) in enumerate(cmds)]
    snap_rows = [(sid, stop, T0 + timedelta(minutes=m), 200, None) for sid, stop, m in snaps]
    got = pollers.monitored_stop_coverage(
        spark.createDataFrame(rows, POLLER_COMMANDS),
        spark.createDataFrame(snap_rows, BOARD_SNAPSHOTS) if snap_rows
        else spark.createDataFrame([], BOARD_SNAPSHOTS),
    )
    got = sorted(((r.manager_id, r.stop_id, r.started_at, r.ended_at, r.snapshots)
                  for r in got.collect()), key=str)
    want = []
    for mgr, stop, start, end in _python_runs(rows):
        ids = {sid for sid, s, t in ((a, b, T0 + timedelta(minutes=c)) for a, b, c in snaps)
               if s == stop and start <= t and (end is None or t < end)}
        want.append((mgr, stop, start, end, len(ids)))
    assert got == sorted(want, key=str)


FIELDS = ["operator", "line", "destination", "scheduled", "realtime", "delay_seconds", "stop_id"]
scalar = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x24F), max_size=8),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.booleans(),
)
message = st.dictionaries(st.sampled_from(FIELDS + ["Line", "platform"]), scalar, max_size=8)


FLOAT_TEXT = object()


def _expected(obj):
    out = []
    for f in FIELDS:
        v = obj.get(f)
        if f == "delay_seconds":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out.append(v if ok else None)
        elif v is None or isinstance(v, str):
            out.append(v)
        elif isinstance(v, float):
            # Floats in text fields come out in Spark's number formatting (1.0E7).
            out.append(FLOAT_TEXT)
        else:
            out.append(json.dumps(v))
    return tuple(out)


def _same(got, want):
    return all(
        (w is FLOAT_TEXT and g is not None) or g == w for g, w in zip(got, want, strict=True)
    )


@SETTINGS
@given(st.lists(message, min_size=1, max_size=10))
def test_message_decoding_matches_the_rules(spark, objs):
    from perrong.operators.messages import decode_messages
    from perrong.schemas import DEPARTURE_MESSAGES

    rows = [
        (None, json.dumps(o, indent=2, ensure_ascii=False).encode("utf-8"), "t", 0, i, T0, 0)
        for i, o in enumerate(objs)
    ]
    got = {
        r.offset: tuple(r[c] for c in FIELDS)
        for r in decode_messages(spark.createDataFrame(rows, DEPARTURE_MESSAGES)).collect()
    }
    assert set(got) == set(range(len(objs)))
    for i, o in enumerate(objs):
        assert _same(got[i], _expected(o)), (o, got[i])


text_value = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x24F), max_size=6),
    st.integers(min_value=-(2**40), max_value=2**40),
)
delay_value = st.one_of(
    st.none(),
    st.integers(min_value=-(2**33), max_value=2**33),
    st.sampled_from(["5", "x"]),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
)
ABSENT = object()


def _maybe(strategy):
    return st.one_of(st.just(ABSENT), strategy)


departure = st.fixed_dictionaries(
    {
        "designation": _maybe(text_value),
        "direction": _maybe(text_value),
        "name": _maybe(text_value),
        "scheduled": _maybe(text_value),
        "realtime": _maybe(text_value),
        "delay": _maybe(delay_value),
    }
)


def _element(d):
    route = {k: d[k] for k in ("designation", "direction") if d[k] is not ABSENT}
    el = {"route": route, "agency": {"name": None if d["name"] is ABSENT else d["name"]}}
    for k in ("scheduled", "realtime", "delay"):
        if d[k] is not ABSENT:
            el[k] = d[k]
    return el


def _text(v):
    if v is ABSENT or v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


@SETTINGS
@given(st.lists(departure, min_size=1, max_size=8))
def test_snapshot_fields_match_the_rules(spark, deps):
    body = json.dumps({"departures": [_element(d) for d in deps]}, ensure_ascii=False)
    df = spark.createDataFrame([(1, "S1", T0, 200, body)], BOARD_SNAPSHOTS)
    got = {
        r.position: (r.operator, r.line, r.destination, r.scheduled, r.realtime, r.delay_seconds)
        for r in snapshots.flatten(df).collect()
    }
    want = {}
    for p, d in enumerate(deps):
        v = d["delay"]
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        want[p] = (
            _text(d["name"]), _text(d["designation"]), _text(d["direction"]),
            _text(d["scheduled"]), _text(d["realtime"]), v if ok else None,
        )
    assert got == want


raw_message = st.one_of(
    message.map(lambda o: json.dumps(o, indent=2, ensure_ascii=False)),
    # Deliberately broken or non-object values, made up for the test.
    st.sampled_from(["", "not json", '{"line": "a", "stop_id": ', "[1, 2]", "5", "null"]),
    st.none(),
)


@SETTINGS
@given(st.lists(raw_message, min_size=1, max_size=10))
def test_validation_report_matches_the_rules(spark, values):
    from perrong.operators.messages import validation_report
    from perrong.schemas import DEPARTURE_MESSAGES

    rows = [
        (None, None if v is None else v.encode("utf-8"), "t", 0, i, T0, 0)
        for i, v in enumerate(values)
    ]
    got = {
        r.offset: (r.outcome, r.missing_fields)
        for r in validation_report(spark.createDataFrame(rows, DEPARTURE_MESSAGES)).collect()
    }
    want = {}
    for i, v in enumerate(values):
        try:
            obj = json.loads(v) if v else None
        except json.JSONDecodeError:
            obj = None
        if not isinstance(obj, dict):
            want[i] = ("undecodable", 7)
            continue
        d = obj.get("delay_seconds")
        int32 = isinstance(d, int) and not isinstance(d, bool) and -(2**31) <= d < 2**31
        bad = "delay_seconds" in obj and d is not None and not int32
        want[i] = ("type_error" if bad else "ok", sum(f not in obj for f in FIELDS))
    assert got == want


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1]), st.integers(0, 450_000), st.integers(0, 50)),
        min_size=1, max_size=30,
    )
)
def test_offset_audit_across_buckets_matches_python(spark, msgs):
    from perrong.operators.messages import partition_offset_audit
    from perrong.schemas import DEPARTURE_MESSAGES

    # One timestamp per position, so copies at a position are identical.
    stamp = {}
    for part, off, minute in msgs:
        stamp.setdefault((part, off), T0 + timedelta(minutes=minute))
    rows = [(None, b"{}", "t", p, o, stamp[(p, o)], 0) for p, o, _ in msgs]
    got = {
        r.partition: (r.messages, r.min_offset, r.max_offset, r.missing_offsets,
                      r.backward_timestamps)
        for r in partition_offset_audit(spark.createDataFrame(rows, DEPARTURE_MESSAGES)).collect()
    }
    want = {}
    for part in {p for p, _ in stamp}:
        offs = sorted(o for p, o in stamp if p == part)
        backward, best = 0, None
        for o in offs:
            t = stamp[(part, o)]
            if best is not None and t < best:
                backward += 1
            best = t if best is None else max(best, t)
        want[part] = (len(offs), offs[0], offs[-1], offs[-1] - offs[0] + 1 - len(offs), backward)
    assert got == want


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["S1", "S2"]), st.integers(0, 60 * 30)),
        min_size=1, max_size=30, unique_by=lambda x: x,
    )
)
def test_poll_gaps_across_hours_matches_python(spark, polls):
    rows = [(i, stop, T0 + timedelta(minutes=m), 200, None) for i, (stop, m) in enumerate(polls)]
    got = sorted(
        (r.stop_id, r.gap_start, r.gap_end, r.gap_seconds_observed)
        for r in snapshots.poll_gaps(spark.createDataFrame(rows, BOARD_SNAPSHOTS), 120).collect()
    )
    want = []
    for stop in {s for s, _ in polls}:
        times = sorted({T0 + timedelta(minutes=m) for s, m in polls if s == stop})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 120:
                want.append((stop, a, b, int((b - a).total_seconds())))
    assert got == sorted(want)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["s1", "s2", "s3", "s4", "s5", "s6", None]),
                  st.sampled_from(["A", "B", None]), st.sampled_from(["1", "2", "3", None])),
        min_size=1, max_size=15,
    ),
    st.sampled_from(["s1", "s4", "zz"]),
)
def test_network_matches_python(spark, links, origin):
    from collections import deque

    from perrong.operators import network

    rows = [(i + 1, op, ln, "d", "2026-03-02T08:00:00", None, 0, s, T0)
            for i, (s, op, ln) in enumerate(links)]
    log = spark.createDataFrame(rows, DEPARTURE_LOG)
    stops = sorted({s for s, _, _ in links if s is not None})
    serves = {}
    for s, op, ln in links:
        if s is not None and op is not None and ln is not None:
            serves.setdefault((op, ln), set()).add(s)
    adj = {s: set() for s in stops}
    for members in serves.values():
        for a in members:
            adj[a] |= members
    comp = {}
    for s in stops:
        if s in comp:
            continue
        seen, todo = {s}, [s]
        while todo:
            for t in adj[todo.pop()]:
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        for t in seen:
            comp[t] = (min(seen), len(seen))
    got = {r.stop_id: (r.component_id, r.component_stops)
           for r in network.connected_components(log).collect()}
    assert got == comp
    hops, queue = {origin: 0}, deque([origin])
    while queue:
        s = queue.popleft()
        for t in adj.get(s, ()):
            if t not in hops:
                hops[t] = hops[s] + 1
                queue.append(t)
    assert {r.stop_id: r.hops for r in network.hops_from(log, origin).collect()} == hops


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "S2", None]),
                  st.integers(0, 40), st.one_of(st.none(), st.integers(-100, 400))),
        min_size=1, max_size=40,
    )
)
def test_percentiles_match_nearest_rank(spark, obs):
    import math
    from fractions import Fraction

    from perrong.operators import delays

    rows = [(i + 1, "A", "1", "d", f"2026-03-02T08:{k:02d}:00", None, d, s, T0)
            for i, (s, k, d) in enumerate(obs)]
    got = {r.stop_id: (r.known_delays, r.p50, r.p90, r.p99)
           for r in delays.delay_percentiles(spark.createDataFrame(rows, DEPARTURE_LOG)).collect()}
    newest = {}
    for r in rows:
        newest[(r[7], r[4])] = r  # rows arrive in ingest_seq order, so the last wins
    want = {}
    for stop in {s for s, _ in newest if s is not None}:
        vals = sorted(r[6] for (s, _), r in newest.items() if s == stop and r[6] is not None)
        if vals:
            n = len(vals)
            ranks = [math.ceil(Fraction(p) * n) for p in ("1/2", "9/10", "99/100")]
            want[stop] = (n, *[vals[r - 1] for r in ranks])
    assert got == want


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "a", " A", None, ""]), st.sampled_from(["Dal", "dal ", None]),
                  st.sampled_from([None, 5]), st.sampled_from(["S1", None])),
        min_size=1, max_size=25,
    )
)
def test_text_variants_and_repeats_match_python(spark, obs):
    from perrong.operators import history, quality

    rows = [(i + 1, op, "1", dest, "2026-03-02T08:00:00", None, d, s, T0)
            for i, (op, dest, d, s) in enumerate(obs)]
    df = spark.createDataFrame(rows, DEPARTURE_LOG)
    norm = lambda v: None if v is None else v.strip().lower()
    groups = {}
    for r in rows:
        k = (norm(r[1]), norm(r[2]), norm(r[3]), r[4])
        groups.setdefault(k, []).append(r[1:5])
    want = {k: (len(set(v)), len(v)) for k, v in groups.items() if len(set(v)) > 1}
    got = {(r.operator_norm, r.line_norm, r.destination_norm, r.scheduled): (r.variants, r.rows)
           for r in quality.key_text_variants(df).collect()}
    assert got == want
    first, repeats = {}, {}
    for r in rows:
        fields = r[1:8]
        if all(v is None for v in fields):
            continue
        if fields in first:
            repeats[r[0]] = first[fields]
        else:
            first[fields] = r[0]
    got_rep = {r.ingest_seq: r.first_ingest_seq for r in history.repeated_observations(df).collect()}
    assert got_rep == repeats


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["Ö", "A", "å", None, ""]), st.sampled_from(["1", "10", "2", None]),
                  st.sampled_from(["2026-03-02T08:00:00", "2026-03-02T08:00:00Z", "ä", None])),
        min_size=1, max_size=25,
    ),
    st.integers(1, 4),
)
def test_board_order_matches_python(spark, obs, per_page):
    rows = [(i + 1, op, ln, "d", sc, None, None, "S1", T0) for i, (op, ln, sc) in enumerate(obs)]
    df = spark.createDataFrame(rows, DEPARTURE_LOG)
    newest = {}
    for r in rows:
        newest[r[1:5]] = r
    asc = lambda v: (v is not None, v or "")

    def key(r):
        # scheduled descending with nulls last, then the rest ascending with nulls first.
        return (r[4] is None, tuple(-ord(c) for c in (r[4] or "")) + (1,), asc(r[1]), asc(r[2]),
                asc(r[3]))

    want = [r[1:5] for r in sorted(newest.values(), key=key)]
    got = [tuple(r)[1:5] for r in board.full_board(df, "").orderBy("position").collect()]
    assert got == want
    paged = []
    for page in range(1, len(want) // per_page + 2):
        paged += [tuple(r)[1:5] for r in board.board_page(df, "", page, per_page)
                  .orderBy("position").collect()]
    assert paged == want


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["x", None]), st.sampled_from(["x", None]),
                  st.sampled_from(["x", None]), st.sampled_from(["x", None]),
                  st.sampled_from(["S1", "S2"])),
        min_size=1, max_size=30,
    )
)
def test_unique_estimate_tells_null_parts_apart(spark, keys):
    from perrong.operators import delays

    rows = [(i + 1, a, b, c, d, None, None, s, T0) for i, (a, b, c, d, s) in enumerate(keys)]
    got = {r.stop_id: r.unique_departures_est
           for r in delays.approx_unique_departures(spark.createDataFrame(rows, DEPARTURE_LOG)).collect()}
    want = {}
    for *k, s in keys:
        want.setdefault(s, set()).add(tuple(k))
    # At most 16 distinct keys per stop: the estimate is exact at this size.
    assert got == {s: float(len(v)) for s, v in want.items()}


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(0, 60 * 24 * 40),
            st.sampled_from(["", "Z", "+02:00", "-05:30", "bad"]),
            st.integers(-3 * 3600, 3 * 3600),
            st.sampled_from(["S1", "S2"]),
        ),
        min_size=1, max_size=20,
    )
)
def test_stale_rows_match_zoneinfo(spark, obs):
    from datetime import timezone
    from zoneinfo import ZoneInfo

    from perrong.operators import quality

    stockholm = ZoneInfo("Europe/Stockholm")
    rows, want = [], {}
    base = datetime(2026, 3, 1)
    for i, (minute, suffix, lag, stop) in enumerate(obs):
        wall = base + timedelta(minutes=minute)
        text = "garbage" if suffix == "bad" else wall.strftime("%Y-%m-%dT%H:%M:%S") + suffix
        if suffix == "":
            instant = wall.replace(tzinfo=stockholm).astimezone(timezone.utc)
        elif suffix == "Z":
            instant = wall.replace(tzinfo=timezone.utc)
        elif suffix == "bad":
            instant = None
        else:
            sign = 1 if suffix[0] == "+" else -1
            off = timedelta(hours=int(suffix[1:3]), minutes=int(suffix[4:6])) * sign
            instant = (wall - off).replace(tzinfo=timezone.utc)
        stored = (instant or datetime(2026, 3, 1, tzinfo=timezone.utc)) + timedelta(seconds=lag, microseconds=250)
        rows.append((i + 1, "A", "1", "d", None, text, None, stop, stored.replace(tzinfo=None)))
        if instant is not None and stored > instant:
            late = int((stored - instant).total_seconds() // 1)
            n, worst = want.get(stop, (0, None))
            want[stop] = (n + 1, late if worst is None else max(worst, late))
    df = spark.createDataFrame(rows, DEPARTURE_LOG)
    got = {r.stop_id: (r.stale_rows, r.max_lateness_seconds)
           for r in quality.post_departure_observations(df, "Europe/Stockholm").collect()}
    assert got == want


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 23), st.sampled_from(["", "Z", "+01:00", "x", None]),
                  st.one_of(st.none(), st.integers(-120, 300)), st.integers(0, 5)),
        min_size=1, max_size=25,
    )
)
def test_hourly_profile_matches_python(spark, obs):
    from perrong.operators import delays

    rows = []
    for i, (hour, suffix, d, line) in enumerate(obs):
        sched = None if suffix is None else f"2026-03-02T{hour:02d}:15:00{suffix}"
        rows.append((i + 1, "A", str(line), "d", sched, None, d, "S1", T0))
    newest = {}
    for r in rows:
        newest[r[1:5]] = r
    want = {}
    import re

    for r in newest.values():
        s = r[4]
        if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?", s):
            continue
        h = int(s[11:13])
        deps, known, total, late = want.get(h, (0, 0, 0, 0))
        d = r[6]
        want[h] = (deps + 1, known + (d is not None), total + (d or 0), late + (d is not None and d > 0))
    want = {h: (a, b, (c / b if b else None), e) for h, (a, b, c, e) in want.items()}
    got = {r.hour: (r.departures, r.known_delays, r.avg_delay, r.late)
           for r in delays.hourly_delay_profile(spark.createDataFrame(rows, DEPARTURE_LOG)).collect()}
    assert got.keys() == want.keys()
    for h, (a, b, c, e) in want.items():
        g = got[h]
        assert (g[0], g[1], g[3]) == (a, b, e)
        assert (g[2] is None and c is None) or abs(g[2] - c) < 1e-9
