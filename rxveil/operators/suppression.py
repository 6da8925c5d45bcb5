"""Complementary cell suppression for two-way tables with published totals.

Suppressing a small cell is not enough, since it can be recovered by subtracting its neighbours
from a total. Each small inner cell is therefore made a corner of a rectangle of suppressed cells.
Counts can be shifted around that rectangle without changing any published value, so no combination
of published values determines the cell. This is the hypercube method of statistical disclosure
control. It needs no iteration, because the same rectangle also protects the complementary cells.

Each cell has a ``table_name``, ``row``, ``column`` and ``member_count``. ``row`` and ``column``
are label arrays, which are empty for totals. The grand total is never used as a corner, because
tables may share it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.sources.scratch import stage_as_parquet

CELL_KEY_COLUMNS = ["table_name", "row", "column"]
# Number of small neighbours, and of non-small ones, to try in each direction. This only affects
# how many cells are suppressed: a cell with no feasible rectangle falls back to a donor cell.
MAX_NEIGHBOUR_CANDIDATES = 2


def suppress_small_cells(cells_df: DataFrame, k: int) -> DataFrame:
    """Add a ``status`` to each cell: 'small', 'complementary' or 'published'.

    A small cell has fewer than ``k`` members. The cells suppressed with it are large enough
    that the published values cannot rule out a count of ``k``.
    """
    cells_df = stage_as_parquet(
        cells_df.withColumn("small", F.col("member_count") < k), "cells"
    )
    primary_df = cells_df.where(F.col("small") & _is_inner())
    rectangles_df = _find_min_cost_rectangles(cells_df, primary_df, k)
    assignments_df = stage_as_parquet(
        primary_df.select(*CELL_KEY_COLUMNS).join(
            rectangles_df, CELL_KEY_COLUMNS, "left"
        ),
        "rectangles",
    )
    corners = [
        ("row", "other_column"),
        ("other_row", "column"),
        ("other_row", "other_column"),
    ]
    suppressed_df = _explode_cell_keys(
        assignments_df.where(F.isnotnull("other_row")), corners
    ).unionByName(
        _suppress_via_donor(
            cells_df,
            assignments_df.where(F.isnull("other_row")).select(*CELL_KEY_COLUMNS),
        )
    )
    status = F.when(F.col("small"), "small").when(F.col("hidden"), "complementary")
    return (
        cells_df.join(
            suppressed_df.distinct().withColumn("hidden", F.lit(True)),
            CELL_KEY_COLUMNS,
            "left",
        )
        .withColumn("status", status.otherwise("published"))
        .drop("small", "hidden")
    )


def _find_min_cost_rectangles(
    cells_df: DataFrame, primary_df: DataFrame, k: int
) -> DataFrame:
    """For each small inner cell, find the opposite corner that suppresses the fewest members.

    Column totals are few and widely used, so rectangles that would suppress an extra one are
    excluded: the donor fallback costs only one for the whole table.
    """
    opposite_key_cols = ["table_name", "other_row", "other_column"]
    candidates_df = (
        primary_df.join(
            _find_candidate_neighbours(cells_df, "row", "column"), ["table_name", "row"]
        )
        .join(
            _find_candidate_neighbours(cells_df, "column", "row"),
            ["table_name", "column"],
        )
        .where("other_row != row AND other_column != column")
        .join(
            cells_df.select(*CELL_KEY_COLUMNS, "member_count").toDF(
                *opposite_key_cols, "opposite"
            ),
            opposite_key_cols,
        )
    )
    # Increasing the cell increases an adjacent corner that is a total, and decreases an inner one.
    row_decreases = ~_is_total("other_row")
    column_decreases = ~_is_total("other_column")
    decreases_by_corner = {
        "in_row": column_decreases,
        "in_column": row_decreases,
        "opposite": row_decreases != column_decreases,
    }
    slack_checks = [
        ~decreases | (F.col(corner) + F.col("member_count") > k)
        for corner, decreases in decreases_by_corner.items()
    ]
    cost = sum(
        F.when(F.col(corner) >= k, F.col(corner)).otherwise(0)
        for corner in decreases_by_corner
    )
    return (
        candidates_df.where(
            (row_decreases | (column_decreases & (cost == 0))) & F.least(*slack_checks)
        )
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(F.min(F.struct(cost, "other_row", "other_column")).alias("best"))
        .select(*CELL_KEY_COLUMNS, "best.other_row", "best.other_column")
    )


def _find_candidate_neighbours(
    cells_df: DataFrame, axis: str, cross_axis: str
) -> DataFrame:
    """Return the total, largest small cells and smallest non-small cells of each row or column.

    If the total is itself small, it is the only candidate, so that it is protected too.
    """
    member_count = F.col("member_count")
    totals_df = cells_df.where(_is_total(cross_axis))
    cost_window = Window.partitionBy("table_name", axis, "small").orderBy(
        F.when(F.col("small"), -member_count).otherwise(member_count), cross_axis
    )
    return (
        cells_df.where(_is_inner())
        .withColumn("rank", F.row_number().over(cost_window))
        .where(F.col("rank") <= MAX_NEIGHBOUR_CANDIDATES)
        .join(totals_df.where(~F.col("small")), ["table_name", axis], "left_semi")
        .unionByName(totals_df, allowMissingColumns=True)
        .select("table_name", axis, cross_axis, member_count)
        .toDF("table_name", axis, f"other_{cross_axis}", f"in_{axis}")
    )


def _suppress_via_donor(cells_df: DataFrame, unprotected_df: DataFrame) -> DataFrame:
    """Return the cell keys to suppress for small inner cells that have no feasible rectangle.

    Counts can always be shifted to an inner cell from any large one (the donor), provided the row
    and column totals of both are suppressed. A table with no donor publishes only its grand total.
    """
    table_names_df = unprotected_df.select("table_name").distinct()
    donors_df = (
        cells_df.where(_is_inner() & ~F.col("small"))
        .groupBy("table_name")
        .agg(F.min(F.struct("member_count", "row", "column")).alias("least"))
        .join(table_names_df, "table_name")
        .select("table_name", "least.row", "least.column")
    )
    inner_cells_df = unprotected_df.unionByName(donors_df).withColumn(
        "total", F.slice("row", 1, 0)
    )
    with_totals_df = _explode_cell_keys(
        inner_cells_df, [("row", "column"), ("row", "total"), ("total", "column")]
    )
    no_donor_df = cells_df.join(
        table_names_df.join(donors_df, "table_name", "left_anti"), "table_name"
    )
    is_grand_total = _is_total("row") & _is_total("column")
    return with_totals_df.unionByName(
        no_donor_df.where(~is_grand_total).select(*CELL_KEY_COLUMNS)
    )


def _explode_cell_keys(
    df: DataFrame, coordinate_cols: list[tuple[str, str]]
) -> DataFrame:
    cell_keys = [
        F.struct(F.col(r).alias("row"), F.col(c).alias("column"))
        for r, c in coordinate_cols
    ]
    return df.select("table_name", F.inline(F.array(*cell_keys)))


def _is_total(labels_col: str) -> Column:
    return F.size(labels_col) == 0


def _is_inner() -> Column:
    return ~_is_total("row") & ~_is_total("column")
