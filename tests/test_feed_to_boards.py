"""The chain from snapshots to boards: any landing order, repeated landings and stops between its steps.

All boards are made up for the tests.
"""

import json
import random
from datetime import datetime, timedelta

import pytest

from perrong.plans.feed import FEED_TO_BOARDS_SQL, feed_to_boards
from perrong.schemas import BOARD_SNAPSHOTS
from tests.helpers import assert_same, duckdb_answer


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_boards_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(feed_to_boards(spark, root), duckdb_answer(FEED_TO_BOARDS_SQL, root))


def polls(seed, n=12):
    rng, rows = random.Random(seed), []
    for i in range(n):
        listed = [
            {"scheduled": f"t{rng.randrange(4)}", "delay": rng.choice([None, 0, 60]), "agency": {"name": rng.choice("AB")},
             "route": {"designation": "1", "direction": rng.choice(["D", None])}}
            for _ in range(rng.randrange(4))
        ]
        polled = datetime(2026, 3, 1) + timedelta(minutes=rng.randrange(5))
        rows.append((i, rng.choice("ST"), polled, 200, json.dumps({"departures": listed})))
    return rows


def land(spark, root, rows):
    spark.createDataFrame(rows, BOARD_SNAPSHOTS).coalesce(1).write.mode("append").parquet(f"{root}/board_snapshots.parquet")
