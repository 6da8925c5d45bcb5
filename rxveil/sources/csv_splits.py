"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot tell whether it is inside a quoted field. However, each line can
be parsed for both cases, which gives a transition function on the quote state. The first pass
composes those functions for each file split, a prefix scan over the splits gives each split's
initial state, and a second pass assembles lines into records within the task that reads them.
Only records that cross a split or Arrow batch boundary remain fragmented.

A quote opens a field only at the start of the field, so a stray quote cannot shift later records.
All files use this code path. File size affects only the number of splits.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rxveil.functions.csv_records import ends_in_quotes
from rxveil.sources.location import Location

MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
# A non-splittable file is summarised in chunks of about a million lines.
CHUNK_BITS = 20
FRAGMENT_SCHEMA = "split int, layout int, serial long, line long, continues boolean, goes_on boolean, text binary"


class Split(NamedTuple):
    """A split of ``file`` starting at byte offset ``block``, with the ``header`` if it contains it."""

    file: str
    block: int
    key: int
    starts_in_quotes: bool
    header: str | None


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Pin split boundaries across both passes. By default they depend on the active executors."""
    if spark.conf.get(MIN_SPLITS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(MIN_SPLITS_SETTING)


def list_splits(source: Location) -> list[Split]:
    """Return the input splits that Spark plans for a file or folder, in source order."""

    def source_order_key(row: Row) -> tuple[str, int, int]:
        # Spark zero-pads part file numbers to only five digits, so pad further to sort correctly.
        padded_path = re.sub(
            r"(?<=/part-)\d{5,}", lambda match: match[0].zfill(9), unquote(row.file)
        )
        return padded_path, row.block, row.stretch

    splits: list[Split] = []
    chunks = sorted(
        _summarise_quote_state(_read_lines(source)).collect(), key=source_order_key
    )
    for file, rows in groupby(chunks, lambda row: row.file):
        in_quotes, needs_header = False, True
        for row in rows:
            if not splits or splits[-1].key != row.key:
                splits.append(Split(file, row.block, row.key, in_quotes, None))
            if needs_header and row.first_line is not None:
                splits[-1] = splits[-1]._replace(
                    header=row.first_line.removesuffix("\r")
                )
                needs_header = False
            in_quotes = (in_quotes if row.settled is None else row.settled) ^ row.flips
    return splits


def read_record_fragments(
    source: Location, splits: Sequence[Split], layouts: Sequence[int]
) -> DataFrame:
    """Read the ``text`` of each record or record fragment, skipping headers and empty lines.

    ``split`` is an index into ``splits``, ``layout`` the matching entry of ``layouts``, and
    ``serial`` the running count of records started in that split. ``continues`` marks a fragment
    with a preceding fragment and ``goes_on`` one with a following fragment, ordered by ``line``.
    """
    split_metadata = source.spark.sparkContext.broadcast(
        {
            split.key: (
                split_index,
                layout,
                split.starts_in_quotes,
                0 if split.header is None else -1,
            )
            for split_index, (split, layout) in enumerate(zip(splits, layouts))
        }
    )

    def compute_quote_states(lines: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
        opens_quote, stays_quoted = (
            np.asarray(lines[name]) for name in ("opens", "stays")
        )
        toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
        last_reset = np.maximum.accumulate(
            np.where(opens_quote == stays_quoted, np.arange(len(opens_quote)), -1)
        )
        return (
            np.where(
                last_reset < 0, in_quotes, (opens_quote ^ toggle_parity)[last_reset]
            )
            ^ toggle_parity
        )

    def assemble_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = None
        for batch in batches:
            keys = batch["key"].to_numpy()
            split_offsets = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            for start, end in (
                zip(split_offsets, split_offsets[1:]) if len(keys) else ()
            ):
                if keys[start] != current_key:
                    current_key = keys[start]
                    split_index, layout, in_quotes, record_no = split_metadata.value[
                        current_key
                    ]
                lines = batch.slice(start, end - start)
                ends_quoted = compute_quote_states(lines, in_quotes)
                is_empty = np.asarray(lines["is_empty"])
                starts_quoted = np.append(in_quotes, ends_quoted[:-1])
                record_numbers = record_no + np.cumsum(~starts_quoted & ~is_empty)
                fragment_offsets = np.flatnonzero(
                    np.concatenate([[True], ~starts_quoted[1:], [True]])
                )
                fragment_lines = pa.ListArray.from_arrays(
                    fragment_offsets, lines["text"].cast(pa.binary())
                )
                first = fragment_offsets[:-1]
                last = fragment_offsets[1:] - 1
                columns = {
                    "split": np.full(len(first), split_index, np.int32),
                    "layout": np.full(len(first), layout, np.int32),
                    "serial": record_numbers[first],
                    "line": lines["line"].take(first),
                    "continues": starts_quoted[first],
                    "goes_on": ends_quoted[last],
                    "text": pc.binary_join(fragment_lines, b"\n"),
                }
                yield pa.record_batch(columns).filter(
                    (starts_quoted | ~is_empty & (record_numbers > 0))[first]
                )
                in_quotes = ends_quoted[-1]
                record_no = record_numbers[-1]

    lines = _read_lines(source).drop("file", "block")
    fragments = lines.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        assemble_fragments, FRAGMENT_SCHEMA
    )
    return fragments.withColumn("text", F.col("text").cast("string"))


def _read_lines(source: Location) -> DataFrame:
    """Read lines with their split metadata and quote state transitions.

    ``opens`` is whether a line ends in quotes if it starts outside them, ``stays`` if inside.
    """
    text = F.col("value")
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    return source.spark.read.text(
        source.pattern, lineSep="\n", recursiveFileLookup=True
    ).select(
        file_path.alias("file"),
        block_start.alias("block"),
        F.xxhash64(file_path, block_start).alias("key"),
        F.monotonically_increasing_id().alias("line"),
        text.alias("text"),
        ends_in_quotes(text, starts_in_quotes=False).alias("opens"),
        ends_in_quotes(text, starts_in_quotes=True).alias("stays"),
        text.isin("", "\r").alias("is_empty"),
    )


def _summarise_quote_state(lines: DataFrame) -> DataFrame:
    """Return the net quote state transition and first non-empty line of each chunk of lines.

    A line preserves the state, toggles it, or resets it to a fixed value. A chunk's final state is
    its last reset value (``settled``), or else its initial state, toggled if ``flips`` is true.
    """
    line_id, opens_quote, stays_quoted = map(F.col, ("line", "opens", "stays"))
    reset_line = F.when(opens_quote == stays_quoted, line_id)
    chunk_id = F.shiftright(line_id, CHUNK_BITS).alias("stretch")
    chunks = lines.groupBy("file", "block", chunk_id).agg(
        F.min("key").alias("key"),
        F.min_by("text", F.when(~F.col("is_empty"), line_id)).alias("first_line"),
        F.max_by(opens_quote, reset_line).alias("settled"),
        F.coalesce(F.max(reset_line), F.lit(-1)).alias("settled_at"),
        F.collect_list(F.when(opens_quote & ~stays_quoted, line_id)).alias("flips"),
    )
    toggles_since_reset = F.filter(
        "flips", lambda toggle_line: toggle_line > F.col("settled_at")
    )
    return chunks.withColumn("flips", F.size(toggles_since_reset) % 2 == 1)
