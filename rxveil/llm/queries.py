"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Texts and token ids are reported as digests, so that two runs can be compared cheaply.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.functions.text import or_empty
from rxveil.llm.clustering import cluster_vectors, quantise
from rxveil.llm.corpus import read_corpus
from rxveil.llm.exact_dedup import find_exact_duplicates
from rxveil.llm.language_id import fit_dictionaries, identify_languages
from rxveil.llm.line_dedup import drop_frequent_lines
from rxveil.llm.minhash import SimilarityConfig
from rxveil.llm.mixing import plan_mix
from rxveil.llm.near_dedup import find_near_duplicates
from rxveil.llm.packing import pack_pieces
from rxveil.llm.prefix_trie import Trie, build_prefix_trie, with_ending_digests
from rxveil.llm.quality_rules import BASE_RULES, assess_quality
from rxveil.llm.quotations import thread_messages
from rxveil.llm.repeats import remove_repeats
from rxveil.llm.sharding import assign_shards
from rxveil.llm.tokens import tokenize_into_pieces
from rxveil.llm.toxicity import score_toxicity
from rxveil.llm.toxicity_fit import fit_toxicity
from rxveil.operators.relational import collection_literal

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
FOLDS, HELD_OUT_FOLD = 4, 2
TOXIC_FROM = 0.3
DIMENSIONS = 64
CLUSTERS = 8
CLUSTERING_ROUNDS = 10
CLUSTERING_SEED = 3


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document and return per-document stats."""
    return remove_repeats(read_corpus(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, by language, source and length."""
    checksum = {"text_crc32": F.crc32(or_empty("text").cast("binary"))}
    docs = read_corpus(spark, data_dir)
    return assign_shards(docs, SHARD_DIMENSIONS, SHARDS, "rows", carry=checksum).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    return plan_mix(read_corpus(spark, data_dir), SOURCE_WEIGHTS).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return pack_pieces(
        _tokenize_documents(read_corpus(spark, data_dir)).drop("ids"), SEQUENCE_LENGTH
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` as in ``packed_pieces``, keeping the ``ids`` for ``assemble_sequences``."""
    return pack_pieces(_tokenize_documents(docs, tokenizer_dir), SEQUENCE_LENGTH)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% word-bigram similarity."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and return per-document stats."""
    return drop_frequent_lines(read_corpus(spark, data_dir), min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and the quality rules it fails."""
    base_rules = F.lit([rule.name for rule in BASE_RULES])
    return assess_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages in reply order, with quoted text removed."""
    return thread_messages(read_corpus(spark, data_dir, "conversations"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three of four folds and return each document's predicted language and confidence."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out()
    return identify_languages(docs, fit_dictionaries(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        F.col("lang").alias("lang_accepted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three labelled folds and return each document's toxicity and most toxic clause."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    clause_scores = F.transform(
        "clauses", lambda clause: F.struct(clause["score"], clause["pattern"])
    )
    return score_toxicity(
        docs, fit_toxicity(docs, labels.where(~_is_held_out()))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("clauses").cast("long").alias("n_clauses"),
        F.array_max(clause_scores)["pattern"].alias("worst_pattern"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into eight clusters in ten iterations and return assignments and inertia."""
    vectors = quantise(read_corpus(spark, data_dir, "embeddings"), DIMENSIONS)
    result = cluster_vectors(vectors, CLUSTERS, CLUSTERING_ROUNDS, CLUSTERING_SEED)
    encoded_centroids = (
        ",".join(map(str, centroid)).encode() for centroid in result.centroids
    )
    digests = collection_literal(
        [hashlib.sha256(text).hexdigest() for text in encoded_centroids],
        "array<string>",
    )
    inertias = collection_literal(
        [*result.inertias, sum(result.inertias)], "array<decimal(38, 0)>"
    )
    return result.assignments.select(
        "*",
        inertias[F.col("cluster")].try_cast("long").alias("cluster_inertia"),
        F.element_at(inertias, -1).try_cast("long").alias("inertia"),
        digests[F.col("cluster")].alias("centroid_sha256"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the tokens saved by sharing it."""
    return describe_trie(
        build_prefix_trie(read_corpus(spark, data_dir, "conversations"))
    )


def describe_trie(trie: Trie) -> DataFrame:
    """Return trie nodes with a digest of the conversations ending at each. A token is one byte."""
    return with_ending_digests(trie).withColumnRenamed("saved_bytes", "saved_tokens")


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _is_held_out() -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )
