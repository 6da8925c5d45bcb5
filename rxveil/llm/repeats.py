"""Find and remove repeated passages with a distributed enhanced suffix array.

Sorting every suffix of a corpus would shuffle many times its size. Instead, suffixes are
partitioned by anchor (see ``anchors``), so those that share a long prefix land in the same bucket:

1. Documents are hashed into blocks, and each block sends its anchor hashes to their buckets.
2. Each bucket returns the anchors that occur more than once. No other text can be in a repeat.
3. Each block sends the deduplicated fragments around those anchors.
4. Each bucket builds the suffix array of its fragments, scans the interval tree for maximal
   repeats, and returns the repeat groups that each fragment belongs to.
5. Each block applies the responses to every local occurrence of that fragment.

Hashes are used only for routing; repeats are found by comparing bytes. To limit skew, even a
passage found in a third of all documents is sent only once per block, and the windows around such
hot anchors are routed individually. Block and bucket sizes grow with the square root of the corpus
size, from a 2 MB minimum to 160 MB at 100 TB.

Groups found in a bucket stop at fragment boundaries, which is enough for exact removal. To list
repeats, ``find_maximal_repeats`` extends the groups over the full texts.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxveil.llm.anchors import AnchorConfig
from rxveil.llm.corpus import document_texts
from rxveil.llm.maximal_repeats import MaximalRepeats, find_maximal_repeats
from rxveil.llm.parcels import MESSAGE_SCHEMA
from rxveil.llm.repeat_steps import CLEANED_SCHEMA, START_SCHEMA, RepeatSearch
from rxveil.operators.joins import lookup_join
from rxveil.session import get_shuffle_partitions
from rxveil.sources.scratch import stage_as_parquet

MIN_BLOCK_BYTES = 2 << 20
# Bytes a bucket may receive from each block when all blocks contain the same passage.
BYTES_PER_SENDER = 256
# An anchor is hot once its fragments could exceed the size of a few blocks.
BLOCK_BYTES_PER_HOT_OCCURRENCE = 32


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in a document
    with a smaller id. Texts of any length are processed as UTF-8 bytes, so removal may split a
    character. Matches never span documents, and a repeat confined to one document is not removed.

    Null texts are treated as empty. Rows with a null id are dropped, rows that share an id count
    as one document, other columns are ignored, and empty input returns an empty result.
    """
    texts = document_texts(docs)
    digests = texts.select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), _text_size_bytes()
    )
    digests = stage_as_parquet(digests, "digests")
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original_id"))
    # Exact duplicates are removed whole and add no new matches, so exclude them from the search.
    duplicates = lookup_join(digests, originals, "digest", spread="doc_id").where(
        "doc_id > original_id"
    )
    marked_texts = texts.unionByName(
        duplicates.select("doc_id"), allowMissingColumns=True
    )
    search = _plan_search(digests, min_bytes, block_bytes)
    return _run_search(search, marked_texts, search.cut, CLEANED_SCHEMA)


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int | None = None
) -> MaximalRepeats:
    """Return every maximal repeat of at least ``min_bytes`` as a sparse suffix array interval.

    A repeat is maximal if its occurrences are neither all preceded nor all followed by the same
    byte. Text boundaries never match anything. Repeats may have any length, nest, overlap or occur
    within a single document. Input edge cases are handled as in ``remove_repeats``.
    """
    texts = document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    search = _plan_search(texts.select(_text_size_bytes()), min_bytes, block_bytes)
    starts = stage_as_parquet(
        _run_search(search, texts, search.list_starts, START_SCHEMA), "starts"
    )
    return find_maximal_repeats(texts, starts, min_bytes)


def list_repeat_occurrences(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Expand the result of ``find_repeats`` into one row per occurrence of each repeat.

    Each row has the ``passage``, its ``length`` and number of ``occurrences``, the ``first_doc_id``
    and ``first_start`` of the earliest one, and this occurrence's ``doc_id`` and ``start`` offset
    in bytes.
    """
    repeats = find_repeats(docs, min_bytes, block_bytes)
    group_cols = ["first_rank", "length"]
    occurrences = stage_as_parquet(repeats.occurrences(), "occurrences")
    location = F.struct("doc_id", "start")
    repeat_stats = (
        occurrences.groupBy(*group_cols)
        .agg(F.count("*").alias("occurrences"), F.min(location).alias("first"))
        .join(repeats.suffixes.selectExpr("rank AS first_rank", "suffix"), "first_rank")
        .withColumn("passage", F.substring("suffix", F.lit(1), F.col("length")))
    )
    return lookup_join(
        occurrences, repeat_stats.drop("suffix"), group_cols, spread=location
    ).select(
        "passage",
        "length",
        "occurrences",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
        "doc_id",
        "start",
    )


def _text_size_bytes() -> Column:
    return F.octet_length("text").alias("size")


def _plan_search(
    sizes: DataFrame, min_bytes: int, block_bytes: int | None
) -> RepeatSearch:
    """Choose equal block and bucket counts that saturate the cluster and keep each one small."""
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    block_bytes = block_bytes or max(
        math.isqrt(BYTES_PER_SENDER * total_bytes), MIN_BLOCK_BYTES
    )
    n_partitions = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(sizes.sparkSession)
    )
    return RepeatSearch(
        AnchorConfig(min_bytes),
        n_partitions,
        block_bytes // BLOCK_BYTES_PER_HOT_OCCURRENCE,
    )


def _run_search(
    search: RepeatSearch, texts: DataFrame, final_step: Callable, schema: pa.Schema
) -> DataFrame:
    """Build a single query plan that shuffles the texts once and reads that shuffle three times."""
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(search.parts)).alias("block")
    blocks = texts.select(block_id, "doc_id", F.col("text").cast("binary")).groupBy(
        "block"
    )
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)

    def cogroup_responses(
        messages: DataFrame, bucket_step: Callable
    ) -> PandasCogroupedOps:
        responses = messages.groupBy("to").applyInArrow(
            lambda key, rows: bucket_step(key, rows), message_schema
        )
        return blocks.cogroup(responses.groupBy("to"))

    # Wrap methods in lambdas: Spark uses arity to decide whether to pass the key, and would count ``self``.
    anchors = blocks.applyInArrow(
        lambda key, rows: search.send_anchors(key, rows), message_schema
    )
    fragments = cogroup_responses(anchors, search.find_repeated_anchors).applyInArrow(
        lambda key, rows, responses: search.send_fragments(key, rows, responses),
        message_schema,
    )
    return cogroup_responses(fragments, search.find_groups).applyInArrow(
        lambda rows, responses: final_step(rows, responses), from_arrow_schema(schema)
    )
