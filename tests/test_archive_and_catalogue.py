"""The day archive and the stop catalogue: whole and mergeable, against plain Python.

All rows are made up for the tests.
"""

import json
import random
from datetime import datetime, timedelta

import pytest

from perrong.operators import archive
from perrong.operators.catalogue_build import catalogue_of, catalogue_values, merged_catalogues
from perrong.plans.maintenance import LOG_DAY_ARCHIVE_SQL, log_day_archive
from perrong.plans.searches import stop_catalogue_build
from perrong.schemas import TABLES
from perrong.sources.tables import read_table
from tests.helpers import assert_same, duckdb_answer, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(log_day_archive(spark, root), duckdb_answer(LOG_DAY_ARCHIVE_SQL, root))


def log(spark, rows):
    stored = datetime(2026, 3, 1)
    return spark.createDataFrame([(i, "A", "1", "D", s, None, 0, "S", stored) for i, s in rows], TABLES["departure_log"])


def test_archive_and_live_log_hold_every_row_once(spark, tmp_path):
    times = ["2026-03-01T08:00:00", "2026-03-02T08:00:00Z", "2026-03-03T08:00:00+01:00", "2026-03-03", None, "", "2026-03-01T08:00:00\n"]
    rows = list(enumerate(times * 3))
    path = str(tmp_path)

    def state():
        return (
            sorted((r["ingest_seq"], r["service_date"]) for r in archive.archived_log(spark, path).collect()),
            sorted(r["ingest_seq"] for r in archive.live_log(spark, path).collect()),
        )

    archive.archive_days(log(spark, rows[:10]), path, "2026-03-02")
    assert state() == ([(0, "2026-03-01"), (7, "2026-03-01")], [1, 2, 3, 4, 5, 6, 8, 9])
    runs = len(list((tmp_path / "runs").glob("*.parquet")))
    archive.archive_days(log(spark, rows[:10]), path, "2026-03-02")
    assert len(list((tmp_path / "runs").glob("*.parquet"))) == runs
    # The log has grown, with a late row of a day that is archived already.
    archive.archive_days(log(spark, rows), path, "2026-03-03")
    past, live = state()
    assert past == [(i, t[:10]) for i, t in rows if t in times[:2]]
    assert sorted([i for i, _ in past] + live) == list(range(len(rows)))


def plain_catalogue(responses):
    stops = {}
    for r in sorted(responses, key=lambda r: (r["requested_at"], r["response_id"])):
        try:
            body = json.loads(r["body"] or "")
        except ValueError:
            continue
        groups = body.get("stop_groups") if isinstance(body, dict) and r["status"] == 200 else None
        for g in groups if isinstance(groups, list) else []:
            if not isinstance(g, dict) or not isinstance(g.get("id"), str):
                continue
            stop = stops.setdefault(g["id"], {"ids": set(), "times": []})
            stop["ids"].add(r["response_id"])
            stop["times"].append(r["requested_at"])
            for c in ("name", "area_type"):
                if isinstance(g.get(c), str):
                    stop[c] = g[c]
            modes = g.get("transport_modes")
            if isinstance(modes, list) and all(isinstance(m, str) for m in modes):
                stop["transport_modes"] = tuple(modes)
    fields = ("name", "area_type", "transport_modes")
    return {i: (*map(s.get, fields), len(s["ids"]), min(s["times"]), max(s["times"])) for i, s in stops.items()}


def found(catalogue):
    return {r[0]: (r[1], r[2], r[3] if r[3] is None else tuple(r[3]), *r[4:]) for r in map(tuple, catalogue.collect())}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_matches_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = plain_catalogue(read_table(spark, root, "stop_search_responses").collect())
    assert want and found(stop_catalogue_build(spark, root)) == want


def test_merged_catalogues_equal_one_of_all_answers(spark):
    rng, rows = random.Random(8), []
    for i in range(60):
        group = lambda: {
            k: v for k, v in {
                "id": rng.choice(["1", "2", "3", 4, None]), "name": rng.choice(["a", "b", None, 5]),
                "area_type": rng.choice(["X", None]), "transport_modes": rng.choice([[], ["BUS"], None, ["BUS", 1], "BUS"]),
            }.items() if rng.random() < 0.8
        }
        body = json.dumps({"stop_groups": rng.choice([[group() for _ in range(3)], None, {}])})
        rows.append((i, "q", datetime(2026, 3, 1) + timedelta(minutes=rng.randrange(9)), rng.choice([200, 200, 500]), body))
    answers = spark.createDataFrame(rows, TABLES["stop_search_responses"])
    whole = catalogue_of(answers)
    late, early = (catalogue_of(answers.filter(f"response_id % 2 = {k}")) for k in (0, 1))
    assert rows_of(merged_catalogues(late, early)) == rows_of(whole)
    assert found(catalogue_values(whole)) == plain_catalogue(answers.collect())
