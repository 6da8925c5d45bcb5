"""Operators over inclusive integer intervals, such as ranges of days or months.

Intervals have ``start`` and ``end`` columns and must be non-empty. Each operator first
aggregates a key's rows to its distinct endpoints, so the work per key is bounded by the date
range rather than the row count. None of the operators compares intervals pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.operators.joins import lookup_join
from rxveil.operators.relational import union_all

# Bin size for the range join between points and intervals; twenty years if the unit is months.
BLOCK = 240
# Shifts every signed 32-bit value into the non-negative range.
SIGN_OFFSET = 2**31


def _aggregate_by_start(intervals: DataFrame, key: str) -> DataFrame:
    """Return one row per key and start, with ``reach``: the maximum end over earlier starts."""
    preceding = (
        Window.partitionBy(key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("intervals"))
        .withColumn("reach", F.max("end").over(preceding))
    )


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals (gaps and islands).

    Returns the key, ``start``, ``end``, the number of ``intervals`` merged, and ``gap``:
    the number of uncovered points since the previous island, or null for the first.
    """
    gap = F.col("start") - F.col("reach") - 1
    island_start = F.when(gap.isNull() | (gap > 0), F.col("start"))
    return (
        _aggregate_by_start(intervals, key)
        .withColumn(
            "run", F.max(island_start).over(Window.partitionBy(key).orderBy("start"))
        )
        .groupBy(key, "run")
        .agg(
            F.max("end").alias("end"),
            F.sum("intervals").alias("intervals"),
            F.max(F.when(gap > 0, gap)).alias("gap"),
        )
        .withColumnRenamed("run", "start")
    )


def find_overlapping_intervals(
    intervals: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the intervals that overlap another interval with the same key."""
    next_start = F.lead("start").over(Window.partitionBy(key).orderBy("start"))
    has_overlap = (F.col("intervals") > 1) | (F.col("reach") >= F.col("start"))
    overlapping_starts = (
        _aggregate_by_start(intervals, key)
        .withColumn("clashes", has_overlap | (next_start <= F.col("end")))
        .where("clashes")
        .select(key, "start")
    )
    return lookup_join(
        intervals, overlapping_starts, [key, "start"], "left_semi", spread=row_id
    )


def resolve_overlaps_by_latest_start(
    intervals: DataFrame, key: str, ties: str, partitions: int | None = None
) -> DataFrame:
    """Split each key's intervals into disjoint ones, with the latest start winning any overlap.

    Ties are broken by the lowest ``ties`` value. An interval resumes when one nested inside it
    ends, so the winner can change at every start and after every end.

    These points are queried against an interval tree implemented with window functions. An
    interval's level is the highest bit in which its endpoints differ. At that level it covers a
    suffix of one aligned block and a prefix of the next. Within a block, the intervals containing
    a point are therefore exactly those seen so far when scanning towards the shared boundary.

    The windows process many times more data than is shuffled to them, which Spark ignores when
    sizing their tasks. Set ``partitions`` explicitly for large tables.
    """
    payload_cols = [
        name for name in intervals.columns if name not in (key, "start", "end", ties)
    ]
    start, end = (F.col(name).cast("long") + SIGN_OFFSET for name in ("start", "end"))
    candidate = F.struct(
        "start", F.bitwise_not(ties).alias("_precedence"), *payload_cols
    )
    endpoints = (
        intervals.select(
            key,
            (F.length(F.bin(start.bitwiseXOR(end))) - 1).alias("level"),
            F.posexplode(F.array(start, end)).alias("is_end", "at"),
            candidate.alias("claim"),
        )
        .groupBy(key, "level", "is_end", "at")
        .agg(F.max("claim").alias("claim"))
        .transform(_repartition_by_key, key, partitions)
        .withColumn("levels", F.collect_set("level").over(Window.partitionBy(key)))
    )

    def build_query(level: Column) -> Column:
        point = (F.col("at") + F.col("is_end")).alias("at")
        return F.struct(level.alias("level"), point, F.lit(None).alias("claim"))

    endpoint_entry = F.array(F.struct("level", "at", "claim"))
    block = F.expr("shiftright(at, level)")
    scan_order = F.when(block % 2 == 0, F.col("at")).otherwise(-F.col("at"))
    winner = F.max("claim").over(
        Window.partitionBy(key, "level", block).orderBy(scan_order)
    )
    point = (F.col("at") - SIGN_OFFSET).cast(intervals.schema["start"].dataType)
    return (
        endpoints.select(
            key, F.inline(F.concat(endpoint_entry, F.transform("levels", build_query)))
        )
        .withColumn("owner", winner)
        .where(F.isnull("claim"))
        .groupBy(key, point.alias("start"))
        .agg(F.max("owner").alias("owner"))
        .withColumn(
            "end", F.lead("start").over(Window.partitionBy(key).orderBy("start")) - 1
        )
        .where(F.isnotnull("owner"))
        .select(
            "start",
            "end",
            key,
            *[F.col("owner")[name].alias(name) for name in payload_cols]
        )
    )


def join_as_of(
    points: DataFrame,
    disjoint_intervals: DataFrame,
    key: str,
    point_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the payload columns of the interval containing each point, or nulls if there is none.

    This is a sort-based as-of join. Aggregate ``points`` to one row per key and point first.
    ``partitions`` sets the number of sort tasks.
    """
    payload_cols = [
        name for name in disjoint_intervals.columns if name not in (key, "start", "end")
    ]
    interval = F.struct("end", *payload_cols)
    start_events = disjoint_intervals.select(
        key, F.col("start").alias(point_col), interval.alias("_opened")
    )
    latest = F.last("_opened", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(point_col)
    )
    is_active = F.col(point_col) <= F.col("_latest.end")
    return (
        union_all([points, start_events], fill_missing=True)
        .transform(_repartition_by_key, key, partitions)
        .withColumn("_latest", latest)
        .where(F.col("_opened").isNull())
        .select(
            *points.columns,
            *[F.when(is_active, F.col("_latest")[c]).alias(c) for c in payload_cols]
        )
    )


def count_active_intervals(
    intervals: DataFrame, points: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the per-group ``count`` of intervals containing each value in one-column ``points``.

    Identical intervals are pre-aggregated, so the join input is bounded by the date range.
    """
    (point_col,) = points.columns
    start = F.greatest("start", points.agg(F.min(point_col)).scalar())
    end = F.least("end", points.agg(F.max(point_col)).scalar())
    return (
        intervals.groupBy(*by, "start", "end")
        .count()
        .withColumn(
            "_block",
            F.explode(
                F.sequence(_block_index(start), _block_index(F.greatest(start, end)))
            ),
        )
        .join(points.withColumn("_block", _block_index(F.col(point_col))), "_block")
        .where(F.col(point_col).between(F.col("start"), F.col("end")))
        .groupBy(point_col, *by)
        .agg(F.sum("count").alias("count"))
    )


def _repartition_by_key(rows: DataFrame, key: str, partitions: int | None) -> DataFrame:
    return rows if partitions is None else rows.repartition(partitions, key)


def _block_index(point: Column) -> Column:
    return F.floor(point / BLOCK)
