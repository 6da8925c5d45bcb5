"""Find maximal repeats of any length in full texts, given their candidate start offsets.

A maximal repeat starts with a left-diverse string: one whose occurrences have different preceding
bytes. Only suffixes at those offsets are sorted, each truncated once its prefix is no longer
left-diverse. The result is a sparse suffix array in which every repeat is one rank interval, so
storing all occurrences of all repeats takes no more space than the suffixes.

The LCP interval tree is scanned in chunks of ranks. Intervals that touch a chunk boundary are
deferred to a second pass, which treats each closed subtree as a single leaf. This avoids skew: even
a passage found in a third of all documents does not send all its occurrences to one task.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxveil.functions.binding import let
from rxveil.llm.arrow_rows import iter_record_batches, iter_row_chunks
from rxveil.llm.corpus import keep_ids
from rxveil.llm.suffix_array import DIVERSE, find_maximal_intervals
from rxveil.operators.joins import lookup_join
from rxveil.operators.ordering import number_rows
from rxveil.operators.relational import union_all
from rxveil.session import get_shuffle_partitions
from rxveil.sources.scratch import stage_as_parquet

GROWTH = 8
CHUNK_RANKS = 1 << 16
# Rows with a non-null ``length`` are repeats; the rest are runs of suffixes for the second pass.
SCANNED = pa.schema(
    {"opening": pa.binary()}
    | dict.fromkeys(
        ("first_rank", "end_rank", "length", "common", "preceding"), pa.int64()
    )
)


class MaximalRepeats(NamedTuple):
    """Repeat ``groups``, each with a ``length`` and a rank interval [``first_rank``, ``end_rank``).

    ``suffixes`` holds each suffix's ``rank``, ``doc_id``, ``start`` and leading bytes (``suffix``).
    """

    groups: DataFrame
    suffixes: DataFrame

    def occurrences(self) -> DataFrame:
        """Return one row per occurrence, with its group's columns, ``doc_id`` and ``start``."""
        first = F.col("first_rank")
        last = F.col("end_rank") - 1
        chunks = self.groups.withColumn(
            "lot", F.explode(F.sequence(first, last, F.lit(CHUNK_RANKS)))
        )
        partitioned = chunks.repartition(
            get_shuffle_partitions(chunks.sparkSession), "lot", "length"
        )
        ranks = F.sequence("lot", F.least(F.col("lot") + (CHUNK_RANKS - 1), last))
        ranked = partitioned.withColumn("rank", F.explode(ranks)).hint("merge")
        return ranked.join(self.suffixes.drop("suffix"), "rank").drop("lot", "rank")


def find_maximal_repeats(
    texts: DataFrame, starts: DataFrame, min_bytes: int
) -> MaximalRepeats:
    """Find repeats of at least ``min_bytes`` in binary texts. ``starts`` must cover all offsets."""
    prefixes = stage_as_parquet(
        _distinguishing_prefixes(texts, starts, min_bytes), "suffixes"
    )
    suffixes = number_rows(prefixes, ["suffix", "doc_id", "start"], "rank").rows

    # Replicate each chunk's last suffix to the next chunk, which needs it to compute its first LCP.
    chunk_ids = F.array(
        *[F.expr(f"(rank + {offset}) div {CHUNK_RANKS}") for offset in (0, 1)]
    )
    chunked = suffixes.withColumn("chunk", F.explode(F.array_distinct(chunk_ids)))
    is_primary = F.col("chunk") == chunk_ids[0]
    rows = chunked.select(
        "chunk", "rank", is_primary.alias("is_own"), "suffix", "preceding"
    )
    scanned = stage_as_parquet(
        _scan(rows, lambda chunk: _scan_chunk(chunk, min_bytes)), "intervals"
    )

    runs = scanned.where(F.isnull("length")).drop("length")
    groups = scanned.where(F.isnotnull("length")).union(_scan(runs, _scan_runs))
    groups = stage_as_parquet(
        groups.select("length", "first_rank", "end_rank"), "repeats"
    )
    return MaximalRepeats(groups, suffixes.drop("preceding"))


def _distinguishing_prefixes(
    texts: DataFrame, starts: DataFrame, length: int
) -> DataFrame:
    """Extend each ``suffix`` while an identical one has a different ``preceding`` byte."""
    resolved = []
    while True:
        offsets = starts.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
        prefixes = (
            keep_ids(texts, starts)
            .join(offsets, "doc_id")
            .select("doc_id", _prefixes(length))
        )
        prefixes = stage_as_parquet(
            prefixes.withColumn("digest", F.unhex(F.sha2("suffix", 256))), "prefixes"
        )
        left_diverse = (
            prefixes.where(F.length("suffix") == length)
            .groupBy("digest")
            .agg(F.count("*"), F.min("preceding"), F.max("preceding"))
            .toDF("digest", "n", "low", "high")
            .where(f"n > 1 AND (low = {DIVERSE} OR low < high)")
        )
        left_diverse = stage_as_parquet(left_diverse.select("digest", "n"), "diverse")
        joined = lookup_join(
            prefixes, left_diverse, "digest", "left", spread=F.hash("doc_id", "start")
        )
        resolved.append(joined.where(F.isnull("n")).drop("digest", "n"))
        if left_diverse.isEmpty():
            # Prefixes that were not left-diverse in the first iteration cannot start a repeat.
            return union_all([resolved[0].limit(0), *resolved[1:]])
        starts = stage_as_parquet(
            joined.where(F.isnotnull("n")).select("doc_id", "start"), "starts"
        )
        length *= GROWTH


def _prefixes(length: int) -> Column:
    def extract_prefixes(text: Column) -> Column:
        def extract_prefix(start: Column) -> Column:
            prev_byte = F.conv(F.hex(F.substring(text, start, 1)), 16, 10).cast("int")
            preceding = (
                F.when(start > 0, prev_byte).otherwise(DIVERSE).alias("preceding")
            )
            suffix = F.substring(
                text, start + 1, F.least(F.lit(length), F.length(text))
            )
            return F.struct(start.alias("start"), preceding, suffix.alias("suffix"))

        return F.transform("starts", extract_prefix)

    return F.inline(let(F.col("text"), extract_prefixes))


def _scan(
    rows: DataFrame, scan_group: Callable[[Iterable[tuple]], Iterator[tuple]]
) -> DataFrame:
    """Stream rows through ``scan_group``, grouped by the first column and sorted by the second."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(chain.from_iterable(iter_row_chunks(batches)), itemgetter(0))
        return iter_record_batches(
            chain.from_iterable(scan_group(group) for _, group in groups), SCANNED
        )

    sorted_rows = rows.repartition(rows.columns[0]).sortWithinPartitions(
        rows.columns[:2]
    )
    return sorted_rows.mapInArrow(scan_partition, from_arrow_schema(SCANNED))


def _scan_chunk(rows: Iterable[tuple], min_bytes: int) -> Iterator[tuple]:
    """For each prefix, yield the closed repeats and the runs that make up open intervals."""
    for prefix, group in groupby(rows, lambda row: row[3][:min_bytes]):
        ranks = []
        lcp = []
        preceding = []
        prev_suffix = b""
        for _, rank, is_primary, suffix, prev_byte in group:
            if is_primary:
                ranks.append(rank)
                lcp.append(_common_prefix_length(prev_suffix, suffix))
                preceding.append(prev_byte)
            prev_suffix = suffix
        if not ranks:
            continue
        for length, first, end in find_maximal_intervals(lcp, preceding):
            if first > 0 and end < len(ranks):
                yield None, ranks[first], ranks[end], length, None, None
        boundaries = {0, len(ranks), *(1 + _running_min_indices(lcp[1:])).tolist()}
        boundaries |= {*(len(ranks) - 1 - _running_min_indices(lcp[:0:-1])).tolist()}
        for first, end in pairwise(sorted(boundaries)):
            prev_byte = (
                preceding[first] if len({*preceding[first:end]}) == 1 else DIVERSE
            )
            yield prefix, ranks[0] + first, ranks[0] + end, None, lcp[first], prev_byte


def _scan_runs(runs: Iterable[tuple]) -> Iterator[tuple]:
    _, first_ranks, end_ranks, lcp, preceding = zip(*runs)
    for length, first, end in find_maximal_intervals(lcp, preceding):
        yield None, first_ranks[first], end_ranks[end - 1], length, None, None


def _running_min_indices(values: list[int]) -> np.ndarray:
    """Return the indices of values strictly smaller than all earlier values."""
    return np.flatnonzero(np.diff(np.minimum.accumulate(values), prepend=np.inf))


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = (
        np.frombuffer(left, np.uint8)[:size] != np.frombuffer(right, np.uint8)[:size]
    )
    return int(mismatches.argmax()) if mismatches.any() else size
