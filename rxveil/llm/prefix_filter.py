"""Prefix filtering: group texts by rare shingles so any pair meeting the threshold shares a group.

With shingles sorted rarest first, two similar sets must share a shingle in their prefixes (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). At a threshold of 0.8, the
prefix is the first fifth of the larger set and the first ninth of the smaller. Frequent shingles
sort last, so they only group texts that contain little else.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from rxveil.llm.arrow_rows import to_record_batch, iter_row_chunks
from rxveil.llm.minhash import SimilarityConfig, lower_words
from rxveil.operators.joins import lookup_join
from rxveil.sources.scratch import stage_as_parquet

SHINGLE_SET_SCHEMA = pa.schema({"doc_id": pa.int64(), "shingles": pa.list_(pa.int64())})


def group_by_rare_shingles(
    texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return one row per group ``hub`` and member ``doc_id``, with its shingle set's ``size``.

    ``is_passive`` marks members that can only be the larger set of a pair in that group, so two
    passive members need no comparison. Shingle groups with the same smallest id are merged to
    avoid comparing near duplicates once per shared shingle.
    """
    numerator, denominator = resemblance.exact_threshold.as_integer_ratio()
    size, suffix_length = F.col("size"), F.col("left")
    is_passive = suffix_length * (denominator + numerator) < size * 2 * numerator
    prefixes = _find_shared_shingles(texts, resemblance).where(
        suffix_length * denominator >= size * numerator
    )
    prefixes = stage_as_parquet(
        prefixes.withColumn("is_passive", is_passive), "prefixes"
    )

    active_size = F.when(~F.col("is_passive"), size)
    groups = (
        prefixes.groupBy("shingle")
        .agg(F.count("*"), F.min("doc_id"), F.min(active_size), F.max(active_size))
        .toDF("shingle", "members", "hub", "smallest", "largest")
        .where("members > 1 AND smallest IS NOT NULL")
    )
    size_filter = (size >= F.col("smallest")) & (
        size * numerator <= F.col("largest") * denominator
    )
    positional_filter = (
        suffix_length * (denominator + numerator)
        >= (size + F.col("smallest")) * numerator
    )
    return (
        lookup_join(prefixes, groups, "shingle", spread="doc_id")
        .where(size_filter & positional_filter)
        .groupBy("hub", "doc_id", "size")
        .agg(F.bool_and("is_passive").alias("is_passive"))
    )


def _find_shared_shingles(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return each document's shingles that also occur in another document.

    ``left`` is the length of the suffix starting at that ``shingle``, in rarest-first order.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_shingles(text: bytes) -> np.ndarray:
            shingles = resemblance.shingles(lower_words(text))
            return np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64).view(
                np.int64
            )

        for rows in iter_row_chunks(batches):
            yield to_record_batch(
                [(doc_id, hash_shingles(text)) for doc_id, text in rows],
                SHINGLE_SET_SCHEMA,
            )

    shingle_sets = stage_as_parquet(
        texts.mapInArrow(hash_batches, from_arrow_schema(SHINGLE_SET_SCHEMA)), "sets"
    )
    size = F.size("shingles").cast("long").alias("size")
    shingles = shingle_sets.select(
        "doc_id", size, F.explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    # Prevent a broadcast: Spark's size estimate ignores the rows added by the explode.
    shared_shingles = lookup_join(
        shingles.hint("merge"), doc_frequencies, "shingle", spread="doc_id"
    )
    return shared_shingles.withColumn(
        "left", F.row_number().over(frequency_window).cast("long")
    )
