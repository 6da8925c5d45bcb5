"""Semi and anti joins that use a Bloom filter to reduce shuffling.

Orphaned, rejected and duplicate rows are a small fraction of a table, but still too many to
broadcast, so a fixed-size Bloom filter of their keys is broadcast instead. Rows that miss the
filter are resolved map-side, and the rest go through an exact join. A saturated filter only sends
more false positives to that join, so its size never affects the result.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxveil.operators.joins import fits_broadcast, lookup_join
from rxveil.sources.scratch import stage_as_parquet

# Maximum number of 64-bit words in the Bloom filter, one per row. The false positive rate is
# about 1 in 400 with one million keys, and 1 in 15 with five million.
WORDS = 1 << 19
BITS_PER_KEY = 3


class PrefilterResult(NamedTuple):
    """Definite non-matches (``clear``) and possible matches (``doubtful``). No key is in both."""

    clear: DataFrame
    doubtful: DataFrame


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> PrefilterResult:
    """Split ``rows`` by whether their key may be in ``keys_df``, without shuffling them.

    Null is treated as a regular key.
    """
    hash_expr = f"xxhash64(`{key}`)"
    shifts = (
        f"int(shiftright({hash_expr}, {6 * n}) & 63)" for n in range(BITS_PER_KEY)
    )
    bitmask = F.expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))
    word_index = F.expr(f"pmod(shiftright({hash_expr}, {6 * BITS_PER_KEY}), {WORDS})")
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    is_hit = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return PrefilterResult(
        *(
            probed_df.where(condition).drop(*bloom_df.columns)
            for condition in (~is_hit, is_hit)
        )
    )


def find_unknown_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys in ``rows`` that are missing from ``known``, staged as Parquet.

    Null keys never match. Both sides are unioned into one aggregation, which can spill to disk.
    With a join, a task would either hold all of ``known`` or aggregate and sort each side.
    """
    input_keys_df = rows.select(key, F.lit(False).alias("_known"))
    all_keys_df = input_keys_df.unionByName(
        known.select(key, F.isnotnull(key).alias("_known"))
    )
    flagged_keys_df = all_keys_df.groupBy(key).agg(F.bool_or("_known").alias("_known"))
    return stage_as_parquet(
        flagged_keys_df.where(~F.col("_known")).select(key), "unknown"
    )


def prefilter_by_unknown_keys(
    rows: DataFrame, known: DataFrame, key: str, keys_from: DataFrame | None = None
) -> PrefilterResult:
    """Apply ``prefilter_by_keys`` using the keys that are missing from ``known``.

    ``keys_from`` is an optional, cheaper DataFrame that contains every key in ``rows``.
    """
    return prefilter_by_keys(
        rows, find_unknown_keys(keys_from or rows, known, key), key
    )


def semi_join_dense(
    rows: DataFrame,
    known: DataFrame,
    key: str,
    spread: str = "row_no",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Semi join for inputs where most rows match. See ``lookup_join`` for ``spread``."""
    if fits_broadcast(known):
        return rows.join(known, key, "left_semi")
    matched_df, candidates_df = prefilter_by_unknown_keys(rows, known, key, keys_from)
    return matched_df.unionByName(
        lookup_join(candidates_df, known, key, "left_semi", spread)
    )


def semi_join_sparse(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join for inputs where few rows match and the join key is not skewed."""
    candidates_df = (
        rows
        if fits_broadcast(keys_df)
        else prefilter_by_keys(rows, keys_df, key).doubtful
    )
    return candidates_df.join(keys_df, key, "left_semi")


def anti_join_sparse(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti join for inputs where few rows match and the join key is not skewed."""
    if fits_broadcast(keys_df):
        return rows.join(keys_df, key, "left_anti")
    unmatched_df, candidates_df = prefilter_by_keys(rows, keys_df, key)
    return unmatched_df.unionByName(candidates_df.join(keys_df, key, "left_anti"))
