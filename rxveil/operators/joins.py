"""Skew-resistant equi-joins that salt hot keys across multiple tasks.

Payer data is naturally skewed by keys such as pooled accounts, blank ids and placeholder SSNs.
Adaptive query execution does not split them when the other side comes directly from an
aggregation on the join key, as a deduplicated member table does.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.text import ColumnOrName
from rxveil.operators.relational import isin_integers
from rxveil.session import get_setting_in_bytes, get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# Fewer sampled rows than this cannot reliably estimate a key's frequency.
MIN_SAMPLED_ROWS = 8
# Several salt buckets can hash to the same partition; small buckets keep the load balanced.
PIECES_PER_PARTITION = 16
PIECE = "_piece"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Approximate minimum size of a row in a broadcast join's hash table.
HASHED_ROW_BYTES = 64

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    spread: ColumnOrName = "row_no",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-safe ``facts.join(dimension, on, how)`` for a dimension with few rows per key.

    Spark broadcasts a dimension that fits its threshold, which makes skew harmless. Otherwise,
    fact rows with hot keys are salted by a hash of ``spread``, and only those keys' dimension
    rows are replicated to every salt bucket. If given, ``sample_from`` is used to detect hot
    keys; it should be a cheaper DataFrame with a similar key distribution.
    """
    keys = [on] if isinstance(on, str) else list(on)
    num_buckets = (
        None
        if fits_broadcast(dimension)
        else _estimate_salt_buckets(sample_from or facts, keys)
    )
    if num_buckets is None:
        return facts.join(dimension, keys, how)
    facts, dimension = _salt_join_sides(facts, dimension, num_buckets, spread, PIECE)
    return facts.join(dimension, [*keys, PIECE], how).drop(PIECE)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    Each side is salted by its own row id, which distributes a hot key's matches over a grid
    of tasks. Use this only when every matching pair is needed in the result.
    """
    keys, salt_cols = list(on), []
    left_buckets = _estimate_salt_buckets(left, keys)
    right_buckets = _estimate_salt_buckets(right, keys)
    if left_buckets is not None:
        salt_cols.append(f"{PIECE}_left")
        left, right = _salt_join_sides(
            left, right, left_buckets, left_id, salt_cols[-1]
        )
    if right_buckets is not None:
        salt_cols.append(f"{PIECE}_right")
        right, left = _salt_join_sides(
            right, left, right_buckets, right_id, salt_cols[-1]
        )
    if salt_cols:
        # Stop Spark from coalescing these partitions, which are small only before the join.
        partitions = get_shuffle_partitions(left.sparkSession)
        left, right = (
            side.repartition(partitions, *keys, *salt_cols) for side in (left, right)
        )
    return shuffled_join(left, right, keys + salt_cols).drop(*salt_cols)


def shuffled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with a sort-merge hint so that neither side is broadcast.

    Spark's size estimate ignores rows added by an explode, so it is unreliable for such inputs.
    """
    return left.hint("merge").join(right, list(on))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = get_setting_in_bytes(df.sparkSession, BROADCAST_SETTING)
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def keys_fit_broadcast(keys: DataFrame) -> bool:
    """Return whether a DataFrame of keys can be broadcast, by both size estimate and row count.

    Spark estimates stored tables from file sizes, where a key can compress to two or three bytes.
    """
    threshold = get_setting_in_bytes(keys.sparkSession, BROADCAST_SETTING)
    return fits_broadcast(keys) and keys.count() * HASHED_ROW_BYTES <= threshold


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return salt bucket counts by key hash, for keys larger than half a shuffle partition.

    There are always fewer than twice as many such keys as partitions, so the limit drops none.
    Sampling only affects how the work is distributed, never the result.
    """
    partitions = get_shuffle_partitions(df.sparkSession)
    top_keys = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .select(F.xxhash64(*keys).alias("key"))
        .rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(2 * partitions + 1)
    )
    key_counts = dict(top_keys.collect())
    rows_per_partition = key_counts.pop(None, 0) / partitions
    return {
        key: min(math.ceil(PIECES_PER_PARTITION * count / rows_per_partition), count)
        for key, count in key_counts.items()
        if count > max(rows_per_partition / 2, MIN_SAMPLED_ROWS)
    }


def salt_bucket_count(bucket_counts: Mapping[int, int], keys: Sequence[str]) -> Column:
    """Return each row's salt bucket count from the ``hot_keys`` result, or 1 for other keys.

    Counts are rounded up to powers of two, so each row needs only a few set lookups.
    """
    hashes_by_count = defaultdict(list)
    for key_hash, count in bucket_counts.items():
        hashes_by_count[1 << (count - 1).bit_length()].append(key_hash)
    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    cases = [
        F.when(isin_integers(hash_expr, hashes), count)
        for count, hashes in hashes_by_count.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def _estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    bucket_counts = hot_keys(df, keys)
    return salt_bucket_count(bucket_counts, keys) if bucket_counts else None


def _salt_join_sides(
    skewed: DataFrame,
    other: DataFrame,
    num_buckets: Column,
    spread: ColumnOrName,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed`` row to one salt bucket and replicate ``other`` rows to all of them."""
    return (
        skewed.withColumn(name, F.pmod(F.hash(spread), num_buckets)),
        other.withColumn(name, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )
