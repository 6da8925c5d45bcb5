"""Pack tokenized pieces into fixed-length sequences with shortest-pack-first histogram packing.

The plan is computed from the length histogram alone (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021), whose size does not grow with the corpus. Sequences that hold
the same lengths form a pattern with a count. Pieces are then assigned to sequences by rank.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.llm.arrow_rows import to_record_batch
from rxveil.llm.corpus import named
from rxveil.llm.tokens import ID_BYTES
from rxveil.operators.ordering import number_rows, with_running_total
from rxveil.sources.scratch import stage_as_parquet


class PackingPattern(NamedTuple):
    """``count`` sequences with consecutive ids and the same piece lengths, summing to ``used``."""

    used: int
    first_sequence: int
    count: int


class Placement(NamedTuple):
    """Equal-length pieces put in ``count`` sequences, ``each`` per sequence, at offset ``used``."""

    length: int
    each: int
    used: int
    first_sequence: int
    count: int


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> Iterator[Placement]:
    """Assign piece lengths, longest first, to the least-filled sequences with enough capacity.

    New sequences are created only when none has capacity, and are filled with as many pieces of
    that length as fit, so even a corpus of uniform length is packed tightly. Each length adds at
    most two patterns, so there are at most ``2 * max_length`` patterns.
    """
    patterns: list[PackingPattern] = []
    n_sequences = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= max_length:
                used, first_id, available = heapq.heappop(patterns)
                per_sequence, count = 1, min(available, remaining)
                if count < available:
                    heapq.heappush(
                        patterns,
                        PackingPattern(used, first_id + count, available - count),
                    )
            else:
                per_sequence = min(max_length // length, remaining)
                used = 0
                first_id = n_sequences
                count = remaining // per_sequence
                n_sequences += count
            yield Placement(length, per_sequence, used, first_id, count)
            heapq.heappush(
                patterns, PackingPattern(used + per_sequence * length, first_id, count)
            )
            remaining -= per_sequence * count


def pack_pieces(
    pieces: DataFrame, max_length: int, n_epoch_groups: int = 4
) -> DataFrame:
    """Add or overwrite each piece's ``epoch``, ``sequence_id`` and contiguous ``offset``.

    Requires ``doc_id``, ``start`` and ``length``, as produced by ``tokenize_into_pieces``. Other
    columns are passed through and shuffled at most once. Raises ``ValueError`` if a length is null
    or not between 1 and ``max_length``. Empty input returns an empty result.

    ``epoch`` numbers the copies of a piece from 0. Epochs are grouped modulo ``n_epoch_groups`` and
    each group is packed separately, so up to that many copies never share a sequence. Pieces of
    equal length are ranked by a hash of their source and epoch.
    """
    added_columns = ("epoch", "sequence_id", "offset")
    piece = F.struct(
        *[named(name) for name in pieces.columns if name.lower() not in added_columns]
    )
    wrapped = pieces.select(F.struct("doc_id", "start"), "length", piece)
    wrapped = wrapped.toDF("source", "length", "piece")
    staged = stage_as_parquet(
        wrapped.withColumn("piece_no", F.monotonically_increasing_id()), "pieces"
    )
    piece_keys = staged.drop("piece").withColumn("one", F.lit(1))
    epoch = F.col("running_total") - 1
    origins = with_running_total(piece_keys, ["source"], "piece_no", "one").select(
        "piece_no",
        "length",
        (epoch % n_epoch_groups).alias("turn"),
        F.struct(F.xxhash64("source", epoch), "source", epoch.alias("epoch")).alias(
            "origin"
        ),
    )
    origins = stage_as_parquet(origins, "origins")
    plan = _plan_placements(origins, max_length)
    ranked, total = number_rows(origins, ["turn", F.desc("length"), "origin"], "rank")
    # Bin the range join on rank, using as many bins as placements. Each piece is then checked
    # against two placements on average, even if a third of all pieces have its length.
    bin_size = total // max(len(plan), 1) + 1
    placements = F.broadcast(
        _build_placement_table(pieces.sparkSession, plan, bin_size)
    )
    index = F.col("rank") - F.col("first_rank")
    count = F.col("count")
    assignments = (
        ranked.withColumn("stretch", F.expr(f"rank div {bin_size}"))
        .join(placements, ["length", "stretch"])
        .where(index.between(0, F.col("each") * count - 1))
        .select(
            "piece_no",
            "origin.epoch",
            (F.col("first_sequence") + index % count).alias("sequence_id"),
            (
                F.col("used") + F.call_function("div", index, count) * F.col("length")
            ).alias("offset"),
        )
    )
    return staged.join(stage_as_parquet(assignments, "places"), "piece_no").select(
        "piece.*", *added_columns
    )


def assemble_sequences(
    packed: DataFrame, max_length: int, pad_id: int = 0
) -> DataFrame:
    """Return the padded token ``ids``, ``n_tokens`` and ``pieces`` for each ``sequence_id``.

    ``pieces`` records where each document begins, for resetting positions and masking attention.
    A sequence has at most ``max_length`` pieces.
    """
    part = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        F.rpad(ids, max_length * ID_BYTES, padding).alias("ids"),
        "n_tokens",
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _plan_placements(pieces: DataFrame, max_length: int) -> list[Placement]:
    """Plan placements per epoch group (``turn``), with consecutive sequence ids across groups."""
    length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for epoch_group, valid_length, count in (
        pieces.groupBy("turn", length).count().collect()
    ):
        if valid_length is None:
            raise ValueError(f"some pieces are not 1 to {max_length} ids long")
        histograms[epoch_group][valid_length] = count
    plan: list[Placement] = []
    for _, histogram in sorted(histograms.items()):
        n_sequences = max(
            (placement.first_sequence + placement.count for placement in plan),
            default=0,
        )
        for placement in shortest_pack_first(histogram, max_length):
            plan.append(
                placement._replace(
                    first_sequence=n_sequences + placement.first_sequence
                )
            )
    return plan


def _build_placement_table(
    spark: SparkSession, plan: list[Placement], bin_size: int
) -> DataFrame:
    """Build one row per placement and overlapping rank bin, with the rank of its first piece.

    Each pattern has at most ``max_length`` placements, regardless of corpus size.
    """
    rows, rank = [], 1
    for placement in plan:
        last_rank = rank + placement.each * placement.count - 1
        rows += [
            (*placement, rank, bin_id)
            for bin_id in range(rank // bin_size, last_rank // bin_size + 1)
        ]
        rank = last_rank + 1
    schema = pa.schema(
        dict.fromkeys((*Placement._fields, "first_rank", "stretch"), pa.int64())
    )
    return spark.createDataFrame(pa.Table.from_batches([to_record_batch(rows, schema)]))
