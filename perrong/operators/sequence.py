"""Ordered operations that stay parallel when one group is huge.

A plain window partitioned by a group sends the whole group to one task.  When
a group may hold a large share of all rows (one busy stop, the all-null key,
one topic partition), these helpers split each group into ordered buckets --
contiguous ranges of the sort order -- work inside each bucket in parallel, and
carry the state across bucket borders through a small per-bucket summary.
Numbers and predecessors split only the groups that are too large for one task;
all others go through a plain window, which shuffles their rows once.

The caller supplies ``bucket``: a column whose value never decreases along
the order within a group (for example the hour of a timestamp that follows
the order column, or ``offset div 100000`` for topic offsets).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one task orders at most, unless the table is huge (see ``_by_size``).
LARGE_GROUP = 100_000

#: Groups are counted in this many hash slots (a power of two), so the counts stay small at any number of groups.
SLOTS = 65_536


def _cols(names: list[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _by_size(df: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in groups that one task can order, and the rows in larger groups.

    A slot is crowded if it holds over ``LARGE_GROUP`` rows and over four times
    its even share of the table.  All groups of a crowded slot count as large.
    """
    slot = F.xxhash64(*_cols(group)).bitwiseAND(SLOTS - 1)
    counts = df.groupBy(slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_rows"))
    total = F.broadcast(counts.agg(F.sum("_rows").alias("_total")))
    above_share = F.col("_rows") * SLOTS > 4 * F.col("_total")
    crowded = counts.filter(F.col("_rows") > LARGE_GROUP).join(total, above_share)
    crowded = F.broadcast(crowded.select("_slot"))
    in_crowded = slot == F.col("_slot")
    return df.join(crowded, in_crowded, "left_anti"), df.join(crowded, in_crowded, "left_semi")


def number_within(
    df: DataFrame,
    group: list[str],
    order: str,
    bucket: Column,
    number_as: str = "number",
    size_as: str | None = None,
) -> DataFrame:
    """1-based place of each row in its group by ``order`` (unique per group).

    In large groups it is the rank inside the row's bucket plus the row counts
    of all earlier buckets of the group.  With ``size_as`` the group's row count
    is added too.
    """
    ordinary, large = _by_size(df, group)
    window = Window.partitionBy(*_cols(group)).orderBy(F.col(order))
    added = {number_as: F.row_number().over(window).cast("long")}
    if size_as:
        whole = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        added = {size_as: F.count(F.lit(1)).over(whole)} | added
    numbered = ordinary.withColumns(added)
    return numbered.unionByName(_number_in_buckets(large, group, order, bucket, number_as, size_as))


def _number_in_buckets(
    df: DataFrame, group: list[str], order: str, bucket: Column, number_as: str, size_as: str | None
) -> DataFrame:
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*_cols(group), F.col("_bucket")).orderBy(F.col(order))
    ranked = b.withColumn("_rn", F.row_number().over(inner))
    summary = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*_cols(group)).orderBy("_bucket")
    summary = summary.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    if size_as:
        summary = summary.withColumn(
            size_as, F.sum("_n").over(Window.partitionBy(*_cols(group)))
        )
    keep = ["_before"] + ([size_as] if size_as else [])
    joined = ranked.join(
        summary.select(*group, "_bucket", *keep), on=_null_safe(group + ["_bucket"], ranked, summary)
    )
    out = joined.withColumn(number_as, (F.col("_before") + F.col("_rn")).cast("long"))
    return _drop_join_dupes(out, ranked, group + ["_bucket"]).drop("_bucket", "_rn", "_before")


def running_sum_within(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: Column,
    bucket: Column,
    result: str = "running_sum",
) -> DataFrame:
    """Add ``result``: the sum of ``value`` over the group's rows up to this one.

    ``order`` (column names) must be total within a group; ``bucket`` must
    never decrease along it.  Sums run inside each bucket in parallel and are
    shifted by the totals of the group's earlier buckets.
    """
    b = df.withColumn("_bucket", bucket).withColumn("_v", value)
    inner = (
        Window.partitionBy(*_cols(group), F.col("_bucket"))
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = b.withColumn("_local", F.sum("_v").over(inner))
    summary = b.groupBy(*group, "_bucket").agg(F.sum("_v").alias("_total"))
    by_group = (
        Window.partitionBy(*_cols(group)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = summary.select(
        *group, "_bucket", F.coalesce(F.sum("_total").over(by_group), F.lit(0)).alias("_before")
    )
    joined = local.join(summary, on=_null_safe(group + ["_bucket"], local, summary))
    out = _drop_join_dupes(joined, local, group + ["_bucket"])
    out = out.withColumn(result, F.col("_before") + F.col("_local"))
    return out.drop("_bucket", "_v", "_local", "_before")


def previous_within(
    df: DataFrame,
    group: list[str],
    order: str,
    values: list[str],
    bucket: Column,
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``previous_<v>`` for each value: the value of the row before in the group.

    Also adds ``has_previous``.  In large groups this is ``lag`` inside each
    bucket; the first row of a bucket takes the last row of the nearest earlier
    non-empty bucket of its group, found through a per-bucket summary.
    """
    ordinary, large = _by_size(df, group)
    window = Window.partitionBy(*_cols(group)).orderBy(F.col(order))
    added = {f"{prefix}{v}": F.lag(v).over(window) for v in values}
    paired = ordinary.withColumns(added | {"has_previous": F.row_number().over(window) > 1})
    return paired.unionByName(_previous_in_buckets(large, group, order, values, bucket, prefix))


def _previous_in_buckets(
    df: DataFrame, group: list[str], order: str, values: list[str], bucket: Column, prefix: str
) -> DataFrame:
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*_cols(group), F.col("_bucket")).orderBy(F.col(order))
    lagged = b.withColumn("_first", F.row_number().over(inner) == 1)
    for v in values:
        lagged = lagged.withColumn(f"_lag_{v}", F.lag(v).over(inner))
    # Last row of each bucket, then the previous bucket's last row per group.
    last = b.groupBy(*group, "_bucket").agg(
        F.max_by(F.struct(*_cols(values)), F.col(order)).alias("_last")
    )
    by_group = Window.partitionBy(*_cols(group)).orderBy("_bucket")
    carry = last.select(
        *group,
        "_bucket",
        F.lag("_last").over(by_group).alias("_carry"),
        (F.lag("_bucket").over(by_group).isNotNull()).alias("_has_carry"),
    )
    joined = lagged.join(carry, on=_null_safe(group + ["_bucket"], lagged, carry))
    out = _drop_join_dupes(joined, lagged, group + ["_bucket"])
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}",
            F.when(F.col("_first"), F.col(f"_carry.{v}")).otherwise(F.col(f"_lag_{v}")),
        ).drop(f"_lag_{v}")
    out = out.withColumn(
        "has_previous", F.when(F.col("_first"), F.col("_has_carry")).otherwise(F.lit(True))
    )
    return out.drop("_bucket", "_first", "_carry", "_has_carry")


def running_max_before(
    df: DataFrame,
    group: list[str],
    order: str,
    value: str,
    bucket: Column,
    result: str = "max_before",
) -> DataFrame:
    """Add ``result``: the greatest ``value`` over the group's rows strictly before."""
    b = df.withColumn("_bucket", bucket)
    inner = (
        Window.partitionBy(*_cols(group), F.col("_bucket"))
        .orderBy(F.col(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = b.withColumn("_local", F.max(value).over(inner))
    summary = b.groupBy(*group, "_bucket").agg(F.max(value).alias("_bmax"))
    by_group = (
        Window.partitionBy(*_cols(group)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = summary.select(*group, "_bucket", F.max("_bmax").over(by_group).alias("_carry"))
    joined = local.join(summary, on=_null_safe(group + ["_bucket"], local, summary))
    out = _drop_join_dupes(joined, local, group + ["_bucket"])
    out = out.withColumn(
        result,
        F.when(F.col("_carry").isNull(), F.col("_local"))
        .when(F.col("_local").isNull(), F.col("_carry"))
        .otherwise(F.greatest("_local", "_carry")),
    )
    return out.drop("_bucket", "_local", "_carry")


def _null_safe(names: list[str], left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for n in names:
        c = left[n].eqNullSafe(right[n])
        cond = c if cond is None else cond & c
    return cond


def _drop_join_dupes(joined: DataFrame, left: DataFrame, names: list[str]) -> DataFrame:
    # After a null-safe join both sides' key columns remain; keep the left ones.
    keep = [left[c] for c in left.columns]
    extra = [c for c in joined.columns if c not in left.columns]
    return joined.select(*keep, *[F.col(c) for c in extra])
