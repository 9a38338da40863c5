"""The feed poller and search client against local files (no server involved).

The board and search answers are invented for the test.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from perrong.operators.pollers import active_pollers
from perrong.operators.snapshots import flatten
from perrong.schemas import POLLER_COMMANDS
from perrong.sources.feed import poll_boards


def test_poll_monitored_stops_from_files(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    board = {"departures": [{"route": {"designation": "4", "direction": "Dal"},
                             "agency": {"name": "A"}, "scheduled": "2026-03-02T08:00:00",
                             "realtime": "2026-03-02T08:01:00", "delay": 60}]}
    with open(os.path.join(folder, "S1.json"), "w", encoding="utf-8") as fh:
        json.dump(board, fh)
    commands = spark.createDataFrame(
        [
            (1, "m1", "S1", "start", datetime(2026, 3, 2, 6)),
            (2, "m2", "S9", "start", datetime(2026, 3, 2, 6)),
            (3, "m3", "S1", "start", datetime(2026, 3, 2, 6)),
            (4, "m3", "S1", "stop", datetime(2026, 3, 2, 7)),
        ],
        POLLER_COMMANDS,
    )
    stops = active_pollers(commands)
    assert sorted(r.stop_id for r in stops.collect()) == ["S1", "S9"]
    snaps = poll_boards(stops, "file://" + folder + "/{stop_id}.json").cache()
    rows = {r.stop_id: r for r in snaps.collect()}
    # S9 has no file: no response, so no snapshot.
    assert set(rows) == {"S1"} and rows["S1"].status == 200
    obs = flatten(snaps).collect()
    assert [(o.operator, o.line, o.delay_seconds, o.stop_id) for o in obs] == [("A", "4", 60, "S1")]
