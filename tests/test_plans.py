"""The physical plans have the shape the design relies on."""

from __future__ import annotations

import contextlib
import io

from perrong.operators import board, delays, history, latest, messages, reliability, snapshots
from perrong.sources.tables import read_table


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _no_python(text: str) -> None:
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in text, marker


def test_stop_filter_reaches_the_scan(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    text = plan_text(board.board_page(log, "962400015", 1, 50))
    assert "PushedFilters: [IsNotNull(stop_id), EqualTo(stop_id,962400015)]" in text
    assert "ingested_at" not in text.split("ReadSchema:")[1].splitlines()[0]
    assert "TakeOrderedAndProject" in text
    _no_python(text)


def test_newest_row_combines_before_the_shuffle(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    text = plan_text(latest.departures(log, ""))
    assert "partial_max(struct(ingest_seq" in text
    _no_python(text)


def test_summary_is_one_scan_of_needed_columns(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    text = plan_text(board.board_summary(log, ""))
    assert plan_text(board.board_summary(log, ""), "simple").count("FileScan parquet") == 1
    schema = text.split("ReadSchema:")[1].splitlines()[0]
    assert "realtime" not in schema and "stop_id" not in schema
    assert "partial_max_by" in text
    _no_python(text)


def test_board_response_aggregates_the_log_once(spark, sf001):
    response = board.board_response(read_table(spark, sf001, "departure_log"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(response, "simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("FileScan parquet") == 1
    assert "ReusedExchange" in text


def test_rank_filter_limits_groups_in_map_tasks(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    text = plan_text(delays.most_delayed_departures(log, 10))
    assert "WindowGroupLimit" in text
    _no_python(text)


def test_json_rules_stay_in_the_jvm(spark, sf001):
    snaps = read_table(spark, sf001, "board_snapshots")
    msgs = read_table(spark, sf001, "departure_messages")
    for df in (
        snapshots.flatten(snaps),
        snapshots.validation_report(snaps),
        messages.validation_report(msgs),
        messages.decode_messages(msgs),
    ):
        text = plan_text(df)
        _no_python(text)
        assert "Window" not in text


def test_history_windows_are_bucketed(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    text = plan_text(history.delay_change_events(log))
    # Every window is partitioned by the hour bucket as well as the group.
    assert "FLOOR((cast(ingest_seq" in text
    _no_python(text)


def _shuffles_by_key(df) -> int:
    """Shuffles by key in the plan as it ran, once branches without rows were dropped."""
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in ran
    return ran.count("Exchange hashpartitioning")


def test_history_shuffles_ordinary_departures_once(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    assert _shuffles_by_key(history.departure_history(log)) == 1
    assert _shuffles_by_key(history.delay_change_events(log)) == 1


def test_headways_shuffle_departures_twice_and_gather_nothing(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    headways = reliability.line_headways(log)
    # Once to find the newest rows, once to pair the departures of a line.
    assert _shuffles_by_key(headways) == 2
    # Only sums of the slot counts meet in one task, not the counts.
    lines = [line.strip(" :+-") for line in plan_text(headways, "simple").splitlines()]
    gathered = [below for line, below in zip(lines, lines[1:]) if line.startswith("Exchange SinglePartition")]
    assert gathered and all("partial_sum" in below for below in gathered)
