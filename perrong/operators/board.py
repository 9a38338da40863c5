"""The departure board: current departures, pages, summary and response.

A board is the newest observation of every departure of a stop, ordered by
scheduled time, latest first.  Pages are cut with a top-k (each task keeps
only ``page * per_page`` rows before the merge); the whole board is numbered
in parallel ranges of its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perrong.functions.display import (
    clock_label,
    delay_class,
    delay_label,
    placeholder,
    round2,
)
from perrong.operators.latest import departures, filter_stop
from perrong.operators.ordering import numbered
from perrong.schemas import KEY, OBSERVATION_FIELDS


def board_order() -> list[Column]:
    """Scheduled text descending (nulls last), then the other key parts ascending.

    Scheduled ties are broken on operator, line and destination ascending with
    nulls first, which makes the order total over departures, so consecutive
    pages never overlap or skip a row.
    """
    return [
        F.col("scheduled").desc_nulls_last(),
        F.col("operator").asc_nulls_first(),
        F.col("line").asc_nulls_first(),
        F.col("destination").asc_nulls_first(),
    ]


def check_paging(page: int, per_page: int) -> None:
    """Pages and page sizes start at 1."""
    if int(page) < 1 or int(per_page) < 1:
        raise ValueError(f"page and per_page must be at least 1, got {page} and {per_page}")


def board_page(log: DataFrame, stop_id: str = "", page: int = 1, per_page: int = 50) -> DataFrame:
    """One page of the current board: ``position`` and the seven fields.

    Positions run from ``(page-1)*per_page + 1``; a page past the end is empty.
    """
    return _page_of(departures(log, stop_id), page, per_page).select("position", *OBSERVATION_FIELDS)


def _page_of(deps: DataFrame, page: int, per_page: int) -> DataFrame:
    """The rows of one page of ``deps`` with their ``position`` on the whole board."""
    check_paging(page, per_page)
    skip = (int(page) - 1) * int(per_page)
    top = deps.orderBy(*board_order()).offset(skip).limit(int(per_page))
    return top.withColumn(
        "position", (F.row_number().over(Window.orderBy(*board_order())) + F.lit(skip)).cast("long")
    )


def full_board(log: DataFrame, stop_id: str = "") -> DataFrame:
    """The whole current board with positions 1..n in board order."""
    board = numbered(departures(log, stop_id), board_order(), "position")
    return board.select("position", *OBSERVATION_FIELDS)


def key_figures(log: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per departure key (and ``group``): row count and newest delay.

    One aggregation with map-side combining; the newest delay is the delay of
    the row with the greatest ``ingest_seq``, null when that row has none.
    """
    group = list(group or [])
    return log.groupBy(*group, *KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by(F.col("delay_seconds"), F.col("ingest_seq")).alias("last_delay"),
    )


def summarize(per_key: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Board summary figures from :func:`key_figures` output.

    total_records sums the rows, unique_departures counts keys; the delay
    figures cover the newest known delays (null newest delays are dropped
    after deduplication) and are 0 when none is known; the mean is rounded
    like Python's ``round(x, 2)``.
    """
    group = list(group or [])
    agg = per_key.groupBy(*group).agg(
        F.sum("rows").alias("total_records"),
        F.count(F.lit(1)).alias("unique_departures"),
        F.avg("last_delay").alias("_avg"),
        F.max("last_delay").alias("_max"),
        F.min("last_delay").alias("_min"),
    )
    return agg.select(
        *group,
        F.coalesce(F.col("total_records"), F.lit(0)).cast("long").alias("total_records"),
        F.col("unique_departures").cast("long").alias("unique_departures"),
        F.coalesce(round2(F.col("_avg")), F.lit(0.0)).alias("avg_delay"),
        F.coalesce(F.col("_max"), F.lit(0)).cast("int").alias("max_delay"),
        F.coalesce(F.col("_min"), F.lit(0)).cast("int").alias("min_delay"),
    )


def board_summary(log: DataFrame, stop_id: str = "") -> DataFrame:
    """One row: total_records, unique_departures, avg/max/min of newest delays."""
    rows = filter_stop(log, stop_id).select("ingest_seq", *KEY, "delay_seconds")
    return summarize(key_figures(rows))


def per_stop_summary(log: DataFrame) -> DataFrame:
    """The board summary of every stop at once (rows without stop_id left out)."""
    rows = log.filter(F.col("stop_id").isNotNull()).select(
        "stop_id", "ingest_seq", *KEY, "delay_seconds"
    )
    return summarize(key_figures(rows, ["stop_id"]), ["stop_id"])


def pagination(
    log: DataFrame, stop_id: str = "", page: int = 1, per_page: int = 50
) -> DataFrame:
    """One row: page, per_page, total_pages and total_items (unique departures)."""
    check_paging(page, per_page)
    items = filter_stop(log, stop_id).select(*KEY).distinct().agg(
        F.count(F.lit(1)).alias("total_items")
    )
    return _pagination_of(items, page, per_page)


def _pagination_of(items: DataFrame, page: int, per_page: int) -> DataFrame:
    k = int(per_page)
    return items.select(
        F.lit(int(page)).cast("int").alias("page"),
        F.lit(k).cast("int").alias("per_page"),
        F.expr(f"(CAST(total_items AS BIGINT) + {k - 1}) div {k}").alias("total_pages"),
        F.col("total_items").cast("long").alias("total_items"),
    )


def board_response(
    log: DataFrame,
    stop_id: str = "",
    page: int = 1,
    per_page: int = 50,
    as_of: str | None = None,
) -> DataFrame:
    """The dashboard's departures answer as one row.

    ``data`` holds the page rows in position order (at most ``per_page``
    structs), ``stats`` the summary, ``pagination`` the page figures and
    ``timestamp`` ``as_of`` or the local generation time in ISO-8601.

    Page and figures come from one aggregation of the stop's rows: both use
    the same columns of it, ``rows`` included, so Spark computes it once.
    """
    deps = departures(log, stop_id, count_as="rows")
    shown = F.struct("position", *OBSERVATION_FIELDS, "rows")
    data = _page_of(deps, page, per_page).agg(
        F.sort_array(F.collect_list(shown)).alias("_rows")
    ).select(
        F.transform(
            "_rows", lambda r: F.struct(*[r[f].alias(f) for f in OBSERVATION_FIELDS])
        ).alias("data"),
        F.lit(1).alias("_one"),
    )
    summary = summarize(deps.withColumnRenamed("delay_seconds", "last_delay"))
    k = int(per_page)
    stats = summary.select(
        F.struct(
            "total_records", "unique_departures", "avg_delay", "max_delay", "min_delay"
        ).alias("stats"),
        F.struct(
            F.lit(int(page)).cast("int").alias("page"),
            F.lit(k).cast("int").alias("per_page"),
            F.expr(f"(unique_departures + {k - 1}) div {k}").alias("total_pages"),
            F.col("unique_departures").alias("total_items"),
        ).alias("pagination"),
        F.lit(1).alias("_one"),
    )
    if as_of is not None:
        stamp = F.lit(as_of)
    else:
        stamp = F.regexp_replace(F.localtimestamp().cast("string"), " ", "T")
    # Both sides are global aggregates of exactly one row.
    joined = data.join(F.broadcast(stats), on="_one")
    return joined.select(
        F.lit(True).alias("success"), "data", "stats", "pagination", stamp.alias("timestamp")
    )


def board_display(page_rows: DataFrame, display_tz: str = "Europe/Stockholm") -> DataFrame:
    """Format board rows for display: placeholders, clock times, delay labels."""
    return page_rows.select(
        "position",
        placeholder(F.col("operator")).alias("operator_label"),
        placeholder(F.col("line")).alias("line_label"),
        placeholder(F.col("destination")).alias("destination_label"),
        clock_label(F.col("scheduled"), display_tz).alias("scheduled_label"),
        clock_label(F.col("realtime"), display_tz).alias("realtime_label"),
        delay_label(F.col("delay_seconds")).alias("delay_label"),
        delay_class(F.col("delay_seconds")).alias("delay_class"),
    )
