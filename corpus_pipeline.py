"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are staged in shared storage and read back, so losing an executor recomputes at most part of one
stage. Every stage except the last preserves the input columns, whatever their names. The last
returns chunks with their token ids, from which ``assemble_sequences`` builds the training rows.

Every stage processes texts of any length without truncation, drops rows without an id, and returns
empty output for empty input. See each stage for its handling of nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from rxveil.llm.corpus import read_corpus
from rxveil.llm.exact_dedup import drop_exact_duplicates
from rxveil.llm.minhash import SimilarityConfig
from rxveil.llm.mixing import mix_sources
from rxveil.llm.near_dedup import drop_near_duplicates
from rxveil.llm.quality_rules import filter_by_quality
from rxveil.llm.queries import SOURCE_WEIGHTS, pack_documents
from rxveil.sources.scratch import stage_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no id or fail a quality rule, including null and empty texts.

    There is no maximum length. Duplicate rows are evaluated separately; other columns pass through.
    """
    return filter_by_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping the lowest id.

    Null text equals empty text. Texts are compared in full, and other columns pass through.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are all retained.

    Texts are compared in full, duplicate rows are collapsed, and other columns pass through.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, null source included.

    Texts are never truncated, and texts with no words are never sampled. Duplicate rows count
    as one document, and other columns pass through.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences; a document sampled twice is packed twice.

    Long texts are chunked, null text yields only the end token id, and other columns are ignored.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in the folder, and return the packed pieces."""
    docs = read_corpus(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir), name)
    return docs
