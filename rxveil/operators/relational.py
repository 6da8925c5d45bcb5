"""Small, deterministic building blocks: projection, deduplication, sorting and unions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def project_allowed(
    table: DataFrame,
    columns: Iterable[str],
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select only the allowlisted columns, so new source columns are excluded by default."""
    derived = derived or {}
    return table.select(*[derived[c].alias(c) if c in derived else c for c in columns])


def drop_incomplete(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return table.where(
        reduce(Column.__and__, [F.col(name).isNotNull() for name in columns])
    )


def with_computed_once(table: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expression only once per row.

    Catalyst would otherwise inline expensive expressions into a downstream filter and evaluate
    them twice. A generator prevents this while still allowing predicate pushdown on other columns.
    """
    computed = F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )
    return table.select(
        *[name for name in table.columns if name not in columns], computed
    )


def dedup_keep_first(
    table: DataFrame, keys: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``. Null keys form one group.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in table.columns if name not in keys]
    agg_exprs = [F.min_by(name, order).alias(name) for name in value_cols]
    return table.groupBy(*keys).agg(*agg_exprs).select(*table.columns)


def dedup_keep_last(
    table: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Keep the last row per key by ``order``, totalling ``summed`` columns over the whole group."""
    other_cols = [
        name for name in table.columns if name not in (*keys, *order, *summed)
    ]
    return (
        table.groupBy(*keys)
        .agg(
            F.max(F.struct(*order, *other_cols)).alias("_last"),
            *[F.sum(c).alias(c) for c in summed],
        )
        .select(*keys, "_last.*", *summed)
        .select(*table.columns)
    )


def distinct_keys(table: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` as a DataFrame."""
    return table.select(key).where(F.col(key).isNotNull()).distinct()


def anti_join_aggregated(
    aggregated_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of a per-key aggregate whose key is missing from ``parent_df``.

    Uses a left join and a null filter, because Catalyst would push an anti join below the
    aggregation, where hot keys cause skew.
    """
    parent_keys_df = distinct_keys(parent_df, key).withColumn("_known", F.lit(True))
    return (
        aggregated_df.join(parent_keys_df, key, "left")
        .where(F.isnull("_known"))
        .drop("_known")
    )


def sum_by(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving their names and types."""
    value_dtypes = [(name, dtype) for name, dtype in table.dtypes if name not in keys]
    return table.groupBy(*keys).agg(
        *[F.sum(name).cast(dtype).alias(name) for name, dtype in value_dtypes]
    )


def cube_within(
    table: DataFrame, keys: Sequence[str], cube_cols: Sequence[str]
) -> GroupedData:
    """Group by ``keys`` plus each subset of ``cube_cols``. Columns outside a subset are null."""
    subsets = [
        subset
        for size in range(len(cube_cols) + 1)
        for subset in combinations(cube_cols, size)
    ]
    return table.groupingSets(
        [[*keys, *subset] for subset in subsets], *keys, *cube_cols
    )


def union_all(tables: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the tables by column name, keeping duplicates."""
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=fill_missing), tables
    )


def cross_join_single_rows(single_row_dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_all(single_row_dfs, fill_missing=True)
    return union_df.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in union_df.columns]
    )


def fingerprint(tables: Iterable[DataFrame]) -> str:
    """Return a checksum of the tables' contents that is independent of row order."""
    checksum_dfs = (
        table.agg(
            F.sum(F.xxhash64(*table.columns).cast("decimal(38, 0)")).alias(f"table_{n}")
        )
        for n, table in enumerate(tables)
    )
    return ",".join(map(str, cross_join_single_rows(checksum_dfs).first()))


def sort_metric(metric_df: DataFrame, by: str, ties: Sequence[str] = ()) -> DataFrame:
    """Sort descending on ``by``, breaking ties on the ``ties`` columns in ascending order."""
    return metric_df.orderBy(F.desc(by), *ties)


def top_group(metric_df: DataFrame, by: str, ties: Sequence[str] = ()) -> DataFrame:
    """Return the row with the highest ``by`` value, or no rows if the input is empty."""
    return sort_metric(metric_df, by, ties).limit(1)


def latest_period(metric_df: DataFrame, period_col: str) -> DataFrame:
    """Return the row for the most recent period."""
    return top_group(metric_df, period_col)


def isin_integers(expression: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate for a long list of integers, avoiding one JVM call per value."""
    in_list = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"{expression} IN ({in_list})") if in_list else F.lit(False)


def collection_literal(values: Sequence | Mapping, schema: str) -> Column:
    """Build a collection literal from one JSON constant, avoiding one JVM call per value."""
    return F.from_json(F.lit(json.dumps(values)), schema)
