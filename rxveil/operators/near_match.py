"""Fuzzy matching at edit distance 1, using an equi-join instead of pairwise comparison.

A single insertion, deletion or substitution leaves the surrounding prefix and suffix unchanged.
Each string therefore gets one blocking key per wildcard: its length, the wildcard position, and
the prefix and suffix around it. Strings one edit apart always share a key, and strings that share
a key differ only within the wildcard, so a common first name does not create a large bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.operators.joins import shuffled_join

# Longer strings get wider wildcards rather than more of them, keeping cost linear in length.
# For a person's name, a wildcard spans one or two characters.
MAX_WILDCARDS = 10


def find_pairs_one_edit_apart(
    texts: DataFrame, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Find all unordered pairs at Levenshtein distance 1 that match on the ``within`` columns.

    ``texts`` must be distinct. Returns the ``within`` columns, ``text_a`` and ``text_b``.
    """
    patterns = _with_wildcards(
        texts.select(*within, F.col(text_col).alias("text_b")), F.col("text_b")
    )
    base_patterns = patterns.where("_grown = 0").select(
        *within, "_hole", F.col("text_b").alias("text_a")
    )
    return (
        shuffled_join(base_patterns, patterns, ["_hole", *within])
        .where((F.col("_grown") == 1) | (F.col("text_a") < F.col("text_b")))
        .where(F.levenshtein("text_a", "text_b", 1) == 1)
        .select(*within, "text_a", "text_b")
        .distinct()
    )


def _with_wildcards(texts: DataFrame, text: Column) -> DataFrame:
    """Explode into blocking keys (``_hole``) at the text's length plus ``_grown`` (0 or 1)."""
    length, num_wildcards, position = map(F.col, ("_length", "_holes", "_place"))
    prefix_len = F.floor(position * length / num_wildcards).cast("int")
    suffix_len = (length - F.floor((position + 1) * length / num_wildcards)).cast("int")
    blocking_key = F.xxhash64(
        length, position, F.left(text, prefix_len), F.right(text, suffix_len)
    )
    return (
        texts.withColumn("_grown", F.explode(F.lit([0, 1])))
        .withColumn("_length", F.length(text).cast("long") + F.col("_grown"))
        .where(length > 0)
        .withColumn("_holes", F.least(length, F.lit(MAX_WILDCARDS)))
        .withColumn("_place", F.explode(F.sequence(F.lit(0), num_wildcards - 1)))
        .select(*texts.columns, "_grown", blocking_key.alias("_hole"))
    )
