"""Laws the jobs rely on, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from perrong.operators import board, maintenance
from perrong.operators.latest import latest_per_key
from perrong.schemas import KEY
from perrong.sources.tables import read_table
from perrong.streaming import live
from tests.helpers import assert_same, rows_of


def test_newest_row_is_idempotent_and_partition_free(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    once = latest_per_key(log.drop("ingested_at"), KEY)
    twice = latest_per_key(once, KEY)
    shuffled = latest_per_key(log.drop("ingested_at").repartition(11, "stop_id"), KEY)
    assert rows_of(once) == rows_of(twice) == rows_of(shuffled)


def test_unique_never_exceeds_total(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    for r in board.per_stop_summary(log).collect():
        assert 0 < r.unique_departures <= r.total_records
        assert r.min_delay <= r.avg_delay <= r.max_delay


def test_compacted_log_answers_like_the_log(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    compacted = maintenance.compact(log).cache()
    stop = log.groupBy("stop_id").count().orderBy(F.desc("count")).first()["stop_id"]
    for s in ["", stop]:
        assert_same(board.full_board(compacted.drop("observations"), s),
                    board.full_board(log, s).toPandas())
        want = board.board_summary(log, s).first()
        rows = compacted if not s else compacted.filter(F.col("stop_id") == s)
        got = board.summarize(
            rows.groupBy(*KEY).agg(
                F.sum("observations").alias("rows"),
                F.max_by("delay_seconds", "ingest_seq").alias("last_delay"),
            )
        ).first()
        assert got == want
    assert compacted.agg(F.sum("observations")).first()[0] == log.count()


def test_merging_the_same_rows_again_changes_nothing(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    cut = log.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    before, after = log.filter(F.col("ingest_seq") <= cut), log.filter(F.col("ingest_seq") > cut)
    state = maintenance.merge_state(maintenance.initial_state(before), after).cache()
    again = maintenance.merge_state(state, after)
    assert rows_of(state) == rows_of(again)
    assert rows_of(state) == rows_of(maintenance.initial_state(log))


def test_live_board_state_gives_the_full_board(spark, sf001):
    log = read_table(spark, sf001, "departure_log")
    # A change log holding every key once, as after one uninterrupted run.
    changes = log.groupBy("stop_id", *KEY).agg(
        F.max(F.struct("ingest_seq", "realtime", "delay_seconds")).alias("newest"),
        F.count(F.lit(1)).alias("observations"),
    ).withColumn("batch_id", F.lit(0).cast("long"))
    state = live.board_state(changes)
    rebuilt = state.select("ingest_seq", *KEY, "realtime", "delay_seconds", "stop_id")
    assert_same(board.full_board(rebuilt.withColumn("ingested_at", F.current_timestamp()), ""),
                board.full_board(log, "").toPandas())


def test_snapshot_ingest_rerun_appends_nothing(spark, sf001):
    import tempfile

    from perrong.plans.snapshots import snapshot_ingest

    target = tempfile.mkdtemp(prefix="ingest-") + "/log"
    first = snapshot_ingest(spark, sf001, log_path=target).count()
    again = snapshot_ingest(spark, sf001, log_path=target)
    assert again.count() == first
    seqs = spark.read.parquet(target).select("ingest_seq")
    assert seqs.distinct().count() == first
