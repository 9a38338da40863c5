"""Streams over files landing batch by batch, with restarts and replays.

Rows are small invented observations and messages built by the tests.
"""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from perrong.operators import  messages
from perrong.schemas import BOARD_SNAPSHOTS, DEPARTURE_LOG, DEPARTURE_MESSAGES
from perrong.sources.sinks import append_batch, append_new_positions, read_batches
from perrong.sources.tables import stream_folder
from perrong.streaming import ingest, live
from tests.helpers import assert_same

T0 = datetime(2026, 3, 2, 6, 0, 0)


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _run(q):
    q.awaitTermination()
    q.stop()
    assert q.exception() is None


def _log_rows(spark, rows):
    full = [
        (seq, "A", "1", "Dal", "2026-03-02T08:00:00", None, d, stop, T0 + timedelta(seconds=seq))
        for seq, d, stop in rows
    ]
    return spark.createDataFrame(full, DEPARTURE_LOG)


def test_delay_batch_that_runs_again_adds_what_is_missing(spark):
    path = f"{tempfile.mkdtemp(prefix='stream-')}/delays"
    batches = [_log_rows(spark, [(1, 10, "S1"), (2, 20, "S1")]), _log_rows(spark, [(3, 20, "S1"), (4, 5, "S1")])]
    for i in (0, 1, 1, 0):
        live.record_delays(batches[i], i, path)
    got = live.delay_events(spark, path).collect()
    assert sorted((r.ingest_seq, r.previous_delay, r.delay_seconds) for r in got) == [(2, 10, 20), (4, 20, 5)]


def _messages(spark, offsets):
    rows = [
        (None, f'{{"line":"{o}","delay_seconds":{o}}}'.encode(), "t", 0, o, T0, 0) for o in offsets
    ]
    return spark.createDataFrame(rows, DEPARTURE_MESSAGES)


def test_topic_ingest_restart_and_replay(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, log, ck = f"{base}/src", f"{base}/log", f"{base}/ck"
    for part in [[0, 1, 2], [3, 4], [5]]:
        _land(_messages(spark, part), src)
        _run(ingest.message_ingest(stream_folder(spark, src, "departure_messages"), log, ck))
    # Forget that the last batch was committed: the restart re-runs it.
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(ck, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    _run(ingest.message_ingest(stream_folder(spark, src, "departure_messages"), log, ck))
    got = spark.read.parquet(log)
    want = messages.decode_messages(spark.read.schema(DEPARTURE_MESSAGES).parquet(src))
    assert_same(got.select(*want.columns), want.toPandas())
    assert got.count() == 6


def test_topic_dedup_drops_later_copies(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/src"
    for part in [[0, 1], [1, 2], [0, 3]]:
        _land(_messages(spark, part), src)
        _run(
            ingest.message_ingest_once(
                stream_folder(spark, src, "departure_messages"), f"{base}/log", f"{base}/ck"
            )
        )
    got = sorted(r.offset for r in read_batches(spark, f"{base}/log").collect())
    assert got == [0, 1, 2, 3]


def test_stored_positions_stay_few_ranges(spark):
    rng, path = random.Random(6), f"{tempfile.mkdtemp(prefix='stream-')}/log"
    offsets = list(range(999_900, 1_000_100)) + [5]
    rng.shuffle(offsets)
    sent = []
    for number in range(4):
        sent = offsets[number * 60 :][:60] + rng.choices(sent or offsets, k=20)
        append_new_positions(_messages(spark, sent), path, number)
    done = {r["offset"] for r in read_batches(spark, path).collect()}
    assert read_batches(spark, path).count() == len(done) == 201
    newest = spark.read.parquet(f"{path}/batches").orderBy(F.desc("batch")).first()
    ranges = spark.read.parquet(newest["positions"]).select("first", "last").collect()
    assert sorted(map(tuple, ranges)) == [(5, 5), (999_900, 999_999), (1_000_000, 1_000_099)]


def test_snapshot_stream_counts_copies_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/src"
    # A made-up answer that repeats a key, which is valid.
    body = '{"departures":[{"route":{"designation":"1"},"agency":{"name":"A"},"delay":4,"delay":5}]}'
    snap = lambda i: (i, "S1", T0 + timedelta(minutes=i), 200, body)
    for part in [[snap(1)], [snap(2), snap(1), snap(2)], [snap(1)], []]:
        _land(spark.createDataFrame(part, BOARD_SNAPSHOTS), src)
        _run(
            ingest.snapshot_ingest(
                stream_folder(spark, src, "board_snapshots"), f"{base}/log", f"{base}/ck"
            )
        )
    rows = read_batches(spark, f"{base}/log").collect()
    assert sorted((r.snapshot_id, r.position, r.delay_seconds) for r in rows) == [(1, 0, 5), (2, 0, 5)]
    assert len({r.ingest_seq for r in rows}) == 2
    newest = spark.read.parquet(f"{base}/log/batches").orderBy(F.desc("batch")).first()
    assert [tuple(r) for r in spark.read.parquet(newest["positions"]).select("first", "last").collect()] == [(1, 2)]


def test_appended_batches_are_numbered_on_and_count_once(spark):
    path = f"{tempfile.mkdtemp(prefix='stream-')}/log"
    batch = lambda *names: spark.createDataFrame([(n,) for n in names], "name string").repartition(2)
    append_batch(batch("b", "a"), path, 0, ["name"])
    append_batch(batch(), path, 1, ["name"])
    # An interrupted batch leaves rows that no record names.
    batch("half", "written").write.parquet(f"{path}/rows/interrupted")
    append_batch(batch("d", "c", "c"), path, 5, ["name"])
    append_batch(batch("d", "c", "c"), path, 5, ["name"])
    append_batch(batch("b", "a"), path, 0, ["name"])
    got = sorted((r["ingest_seq"], r["name"]) for r in read_batches(spark, path).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "c"), (5, "d")]
