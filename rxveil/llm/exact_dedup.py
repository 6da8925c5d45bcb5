"""Exact deduplication using an extendible hash index on shared storage.

A directory maps the leading bits of a text's hash to a bucket. A bucket over capacity is split on
its next bit, and the directory doubles when the split exceeds its global depth. Each bucket covers
a key range and is processed by one task, which compares texts with the same key byte for byte, so
hash collisions cannot merge distinct texts.

Splitting does not shrink a bucket that is skewed by duplicates. Such a bucket is salted across
overflow pages, each processed by one task, and only one entry per page and text is then merged.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.functions.text import ColumnOrName, or_empty
from rxveil.llm.corpus import SPACE, document_texts, drop_ids, deduplicate_by_id
from rxveil.operators.joins import lookup_join
from rxveil.operators.relational import collection_literal, with_computed_once
from rxveil.session import get_shuffle_partitions
from rxveil.sources.formats import write_files
from rxveil.sources.location import Location
from rxveil.sources.scratch import create_scratch_folder, stage_as_parquet

# Caps the directory at about a million slots, since it is built in memory and broadcast.
MAX_DEPTH = 20
# Extra splits allowed beyond the average bucket depth before a bucket uses overflow pages.
SPARE_DEPTH = 3
BUCKET_BYTES = 64 << 20
MIN_BUCKET_BYTES = 1 << 10
BUCKETS_PER_TASK = 4
ENTRY_BYTES = 64


class Bucket(NamedTuple):
    """A bucket of keys whose leading ``depth`` bits equal ``prefix``, stored in ``pages`` pages."""

    depth: int
    prefix: int
    pages: int = 1


def normalise(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null becomes ''."""
    return F.regexp_replace(or_empty(text), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")


def build_hash_directory(prefix_sizes: Sequence[int], capacity: int) -> list[Bucket]:
    """Return each directory slot's bucket, given the byte totals of ``2**n`` key prefixes."""
    max_depth = len(prefix_sizes).bit_length() - 1
    offsets = list(accumulate(prefix_sizes, initial=0))
    slots, global_depth, pending = [Bucket(0, 0)], 0, [Bucket(0, 0)]
    while pending:
        bucket = pending.pop()
        width = 1 << max_depth - bucket.depth
        bucket_size = (
            offsets[(bucket.prefix + 1) * width] - offsets[bucket.prefix * width]
        )
        if bucket_size > capacity and bucket.depth < max_depth:
            if bucket.depth == global_depth:
                slots, global_depth = [
                    slot for slot in slots for _ in range(2)
                ], global_depth + 1
            pending += [
                Bucket(bucket.depth + 1, 2 * bucket.prefix + bit) for bit in range(2)
            ]
        else:
            span = 1 << global_depth - bucket.depth
            leaf = bucket._replace(pages=max(math.ceil(bucket_size / capacity), 1))
            slots[bucket.prefix * span : (bucket.prefix + 1) * span] = [leaf] * span
    return slots


@dataclass(frozen=True)
class HashIndex:
    """An index of normalised texts, stored in a folder as the tables ``directory`` and ``pages``.

    ``hash_of`` maps a text to a 64-bit key. It affects partitioning but not the result.
    """

    location: Location
    hash_of: Callable[[Column], Column] = F.xxhash64

    def build(self, docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> "HashIndex":
        """Index the documents. Their texts are shuffled once and stored once per page."""
        keyed = self._with_keys(docs)
        self._write_directory(keyed, bucket_bytes)
        page = F.pmod(F.xxhash64("doc_id"), F.col("pages"))
        bucketed = (
            self._with_buckets(keyed)
            .withColumn("page", page)
            .repartition("bucket", "page")
        )
        text_window = Window.partitionBy("key", "bucket", "page", "text")
        entries = bucketed.withColumns(
            {
                "head_id": F.min("doc_id").over(text_window),
                "copies": F.count("*").over(text_window),
            }
        )
        pages = entries.select(
            "bucket",
            "key",
            "doc_id",
            "head_id",
            "copies",
            (F.col("pages") > 1).alias("overflows"),
            F.sha2("text", 256).alias("text_sha256"),
            F.when(F.col("doc_id") == F.col("head_id"), F.col("text")).alias("text"),
        )
        write_files(pages, self.location / "pages")
        return self

    def directory(self) -> DataFrame:
        """Return each ``slot`` with its ``bucket`` and that bucket's ``depth`` and ``pages``."""
        return self._read("directory")

    def groups(self) -> DataFrame:
        """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per ``doc_id``."""
        pages = self._read("pages")
        single_page = pages.where("NOT overflows").select(
            "doc_id",
            F.col("head_id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            "text_sha256",
        )
        heads = pages.where("overflows AND doc_id = head_id")
        merged = lookup_join(
            heads, _merge_entries(heads), ["key", "text"], spread="doc_id"
        )
        multi_page = pages.where("overflows").join(
            merged.select("head_id", "keep_id", "group_size"), "head_id"
        )
        return single_page.unionByName(multi_page.select(single_page.columns)).select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            "text_sha256",
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each input ``doc_id`` with the ``keep_id`` of its matching indexed text, or null.

        Only index entries in the probed buckets are shuffled.
        """
        probes = stage_as_parquet(self._with_buckets(self._with_keys(docs)), "probes")
        buckets = F.broadcast(probes.select("bucket").distinct())
        heads = (
            self._read("pages")
            .where("doc_id = head_id")
            .join(buckets, "bucket", "left_semi")
        )
        joined = lookup_join(
            probes, _merge_entries(heads), ["key", "text"], "left", spread="doc_id"
        )
        return joined.select("doc_id", "keep_id")

    def _read(self, table: str) -> DataFrame:
        return self.location.spark.read.parquet((self.location / table).pattern)

    def _with_keys(self, docs: DataFrame) -> DataFrame:
        normalised = with_computed_once(
            document_texts(docs), {"text": normalise("text")}
        )
        return normalised.withColumn("key", self.hash_of(F.col("text")))

    def _with_buckets(self, keyed: DataFrame) -> DataFrame:
        directory = self.directory()
        global_depth = directory.count().bit_length() - 1
        slot = F.shiftright(_max_depth_prefix(), MAX_DEPTH - global_depth)
        return keyed.withColumn("slot", slot).join(F.broadcast(directory), "slot")

    def _write_directory(self, keyed: DataFrame, bucket_bytes: int) -> None:
        spark = self.location.spark
        size = F.octet_length("text").cast("long") + ENTRY_BYTES
        by_prefix = keyed.groupBy(_max_depth_prefix().alias("prefix")).agg(
            F.sum(size).alias("bytes")
        )
        prefix_sizes = stage_as_parquet(by_prefix, "loads")
        total_bytes = prefix_sizes.agg(F.sum("bytes")).first()[0] or 0
        target_bytes = total_bytes // (BUCKETS_PER_TASK * get_shuffle_partitions(spark))
        capacity = min(bucket_bytes, max(target_bytes, MIN_BUCKET_BYTES))
        depth = min((total_bytes // capacity).bit_length() + SPARE_DEPTH, MAX_DEPTH)
        rolled_up = prefix_sizes.groupBy(F.shiftright("prefix", MAX_DEPTH - depth)).sum(
            "bytes"
        )
        sizes = dict(rolled_up.collect())

        slots = build_hash_directory(
            [sizes.get(prefix, 0) for prefix in range(1 << depth)], capacity
        )
        # A bucket's id is the lowest prefix in its range, so buckets sort in key order.
        entries = [
            (prefix << MAX_DEPTH - bits, bits, pages) for bits, prefix, pages in slots
        ]
        exploded = F.posexplode(collection_literal(entries, "array<array<int>>")).alias(
            "slot", "entry"
        )
        directory = (
            spark.range(0, 1, numPartitions=1)
            .select(exploded)
            .selectExpr(
                "slot", "entry[0] AS bucket", "entry[1] AS depth", "entry[2] AS pages"
            )
        )
        write_files(directory, self.location / "directory")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts of any length are duplicates if they match after ``normalise``, so null equals empty.
    The smallest id in each group is kept. Rows with a null id are dropped, rows that share an id
    count as one document, other columns are ignored, and empty input returns an empty result.
    """
    return (
        HashIndex(create_scratch_folder(docs.sparkSession, "hash-index"))
        .build(docs)
        .groups()
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all their columns."""
    docs = deduplicate_by_id(docs)
    return drop_ids(docs, find_exact_duplicates(docs).where("NOT kept"))


def _max_depth_prefix() -> Column:
    return F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")


def _merge_entries(heads: DataFrame) -> DataFrame:
    return heads.groupBy("key", "text").agg(
        F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
