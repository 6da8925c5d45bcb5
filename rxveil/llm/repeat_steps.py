"""Per-block and per-bucket task logic for the five search steps described in ``repeats``."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rxveil.llm.anchors import AnchorConfig, Fragments, hash_words
from rxveil.llm.arrow_rows import to_record_batch
from rxveil.llm.parcels import build_records, deserialize_messages, serialize_messages
from rxveil.llm.suffix_array import (
    rows_to_byte_keys,
    enhanced_suffix_array,
    find_maximal_intervals,
    concat_ranges,
)

EMPTY_ADDRESSES = np.empty(0, np.int64)
ANCHOR_DTYPE = np.dtype([("key", "u4"), ("log_count", "u1")])
REPEATED_ANCHOR_DTYPE = np.dtype([("key", "u4"), ("is_hot", "?")])
# Common to fragment messages and group responses, including the earliest document id and count.
SHARED_FIELDS = [("anchor", "u4"), ("is_hot", "?"), ("first_id", "i8"), ("count", "i8")]
OCCURRENCE_DTYPE = np.dtype(
    [*SHARED_FIELDS, ("edges", "u1", 2), ("column", "u1"), ("length", "u2")]
)
SPAN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64())])
CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(SPAN_TYPE),
        "kept": pa.binary(),
    }
)
START_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int64()})


class _Block:
    """One block's texts, concatenated in id order. A null-text row flags its id as a duplicate."""

    def __init__(self, rows: pa.Table, anchor_config: AnchorConfig):
        has_text = rows["text"].is_valid()
        texts = rows.filter(has_text).sort_by("doc_id")
        self.ids = texts["doc_id"].to_numpy()
        self.is_copy = np.isin(
            self.ids, rows["doc_id"].to_numpy()[~has_text.to_numpy()]
        )
        contents = texts["text"].to_pylist()
        self.bounds = np.cumsum([0, *map(len, contents)])
        self.anchoring = anchor_config
        padding = bytes(anchor_config.reach)
        self.padded = np.frombuffer(b"".join([padding, *contents, padding]), np.uint8)
        self.data = self.padded[len(padding) : len(padding) + self.bounds[-1]]

    def fragments(self) -> Iterator[Fragments]:
        """Yield batches of fragments for windows that lie within a single non-duplicate text."""
        lengths = np.diff(self.bounds)
        window_counts = np.where(
            self.is_copy, 0, np.maximum(lengths - self.anchoring.window + 1, 0)
        )
        run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
        is_window_start = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        return self.anchoring.fragments(self.data, is_window_start)

    def document_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the block-local index of the document containing each byte offset."""
        return np.searchsorted(self.bounds, offsets, side="right") - 1


@dataclass(frozen=True)
class RepeatSearch:
    """The five steps of the repeat search, each applied to a single block or bucket."""

    anchoring: AnchorConfig
    parts: int
    hot_occurrences: int

    def send_anchors(self, key: tuple, rows: pa.Table) -> pa.Table:
        """Step 1: send the block's anchor hashes to their buckets.

        The bucket id is part of the hash, so a four-byte key is enough to distinguish anchors.
        """
        batches = [
            self._address(batch.hashes)
            for batch in _Block(rows, self.anchoring).fragments()
        ]
        addresses, counts = np.unique(
            np.concatenate([EMPTY_ADDRESSES, *batches]), return_counts=True
        )
        anchors = build_records(
            ANCHOR_DTYPE, key=addresses.astype("u4"), log_count=np.log2(counts)
        )
        return serialize_messages(key, addresses >> 32, anchors)

    def find_repeated_anchors(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Step 2: return the bucket's repeated anchors to their blocks, flagging hot ones."""
        block_ids, anchors = deserialize_messages(messages, ANCHOR_DTYPE)
        _, inverse = np.unique(anchors["key"], return_inverse=True)
        totals = np.bincount(inverse, 2.0 ** anchors["log_count"])[inverse]
        is_hot = totals > self.hot_occurrences
        is_repeated = totals > 1
        responses = build_records(
            REPEATED_ANCHOR_DTYPE, key=anchors["key"], is_hot=is_hot
        )
        return serialize_messages(key, block_ids[is_repeated], responses[is_repeated])

    def send_fragments(
        self, key: tuple, rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Step 3: send the block's distinct fragments around repeated anchors to their buckets."""
        block = _Block(rows, self.anchoring)
        bucket_ids, anchors = deserialize_messages(messages, REPEATED_ANCHOR_DTYPE)
        batches = [np.empty(0, self._fragment_type)]
        for fragments, is_hot in self._around(
            block, bucket_ids << 32 | anchors["key"], anchors["is_hot"]
        ):
            records = build_records(
                self._fragment_type,
                spelling=self.anchoring.spell(block.padded, fragments),
                anchor=fragments.anchor,
                is_hot=is_hot,
                first_id=block.ids[block.document_at(fragments.first)],
                count=1,
            )
            batches.append(_deduplicate_fragments(records)[0])
        distinct, _ = _deduplicate_fragments(np.concatenate(batches))
        hashes = self.anchoring.anchor_hashes(distinct["spelling"])
        hot_mask = distinct["is_hot"]
        hashes[hot_mask] = hash_words(list(distinct["spelling"][hot_mask].T))
        return serialize_messages(key, self._address(hashes) >> 32, distinct)

    def find_groups(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Step 4: find the bucket's maximal repeats and send each block its fragments' groups."""
        block_ids, fragments = deserialize_messages(messages, self._fragment_type)
        distinct, inverse = _deduplicate_fragments(fragments)
        fragment_idx, groups = self._maximal_repeats(distinct)
        sender_idx, group_idx = _find_matching_indices(inverse, fragment_idx)
        responses = groups[group_idx]
        responses["edges"] = fragments["spelling"][:, -2:][sender_idx]
        for name in ("anchor", "is_hot"):
            responses[name] = fragments[name][sender_idx]
        return serialize_messages(key, block_ids[sender_idx], responses)

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Step 5 (removal): remove each occurrence outside its group's earliest document."""
        block = _Block(rows, self.anchoring)
        lengths = np.diff(block.bounds)
        removal_mask = np.repeat(
            block.is_copy & (lengths >= self.anchoring.window), lengths
        )
        for starts, groups in self._occurrences(block, messages):
            in_later_doc = block.ids[block.document_at(starts)] > groups["first_id"]
            _mask_ranges(
                removal_mask, starts[in_later_doc], groups["length"][in_later_doc]
            )
        cleaned = []
        for doc_id, begin, end in zip(block.ids, block.bounds, block.bounds[1:]):
            is_removed = removal_mask[begin:end]
            span_bounds = np.flatnonzero(
                np.diff(is_removed, prepend=False, append=False)
            ).reshape(-1, 2)
            spans = [(start, stop - start) for start, stop in span_bounds.tolist()]
            cleaned.append(
                (
                    doc_id,
                    end - begin,
                    spans,
                    block.data[begin:end][~is_removed].tobytes(),
                )
            )
        return pa.Table.from_batches([to_record_batch(cleaned, CLEANED_SCHEMA)])

    def list_starts(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Step 5 (listing): return the distinct start offsets of all repeat occurrences."""
        block = _Block(rows, self.anchoring)
        batches = [
            np.unique(starts) for starts, _ in self._occurrences(block, messages)
        ]
        starts = np.unique(np.concatenate([EMPTY_ADDRESSES, *batches]))
        doc_idx = block.document_at(starts)
        return pa.table(
            [block.ids[doc_idx], starts - block.bounds[doc_idx]], schema=START_SCHEMA
        )

    @property
    def _fragment_type(self) -> np.dtype:
        return np.dtype([("spelling", "u1", self.anchoring.width + 2), *SHARED_FIELDS])

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a bucket id (upper 32 bits) and a key in that bucket (lower 32 bits)."""
        return (hashes % np.uint64(self.parts << 32)).astype(np.int64)

    def _around(
        self, block: _Block, addresses: np.ndarray, is_hot: np.ndarray
    ) -> Iterator[tuple[Fragments, bool]]:
        """Yield the block's fragments for the given anchors, split into windows for hot anchors."""
        cold_addresses = np.sort(addresses[~is_hot])
        hot_addresses = np.sort(addresses[is_hot])
        for batch in block.fragments() if len(addresses) else ():
            batch_addresses = self._address(batch.hashes)
            yield batch.where(_isin_sorted(batch_addresses, cold_addresses)), False
            if len(hot_addresses):
                yield batch.where(
                    _isin_sorted(batch_addresses, hot_addresses)
                ).window_by_window(), True

    def _maximal_repeats(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fragment index and group record for each suffix in each maximal repeat."""
        fragment_bytes = distinct["spelling"]
        fragment_idx, column = self.anchoring.possible_starts(fragment_bytes)
        # A fragment that occurs more than once is itself a repeat, so duplicate its suffixes.
        n_originals = len(fragment_idx)
        is_repeated = distinct["count"][fragment_idx] > 1
        fragment_idx = np.append(fragment_idx, fragment_idx[is_repeated])
        column = np.append(column, column[is_repeated])
        suffixes, lengths, preceding = self.anchoring.suffixes(
            fragment_bytes, fragment_idx, column
        )
        order, lcp = enhanced_suffix_array(suffixes, lengths)
        lcp[lcp < self.anchoring.window] = 0
        intervals = find_maximal_intervals(lcp.tolist(), preceding[order].tolist())
        length, first, end = np.fromiter(intervals, (np.int64, 3)).T

        duplicates_before = np.cumsum(np.append(False, order >= n_originals))
        first = first - duplicates_before[first]
        end = end - duplicates_before[end]
        sizes = end - first
        members = order[order < n_originals][concat_ranges(first, sizes)]
        starts = np.cumsum(sizes) - sizes
        fragment_idx = fragment_idx[members]
        return fragment_idx, build_records(
            OCCURRENCE_DTYPE,
            column=column[members],
            length=np.repeat(length, sizes),
            first_id=np.repeat(
                np.minimum.reduceat(distinct["first_id"][fragment_idx], starts), sizes
            ),
            count=np.repeat(
                np.add.reduceat(distinct["count"][fragment_idx], starts), sizes
            ),
        )

    def _occurrences(
        self, block: _Block, messages: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of occurrence start offsets within the block, with their groups."""
        _, groups = deserialize_messages(messages, OCCURRENCE_DTYPE)
        if not len(groups):
            return
        anchor = groups["anchor"].astype(np.int64)
        first, last = groups["edges"].T + (anchor - self.anchoring.reach)
        group_bytes = self.anchoring.spell(
            block.padded, Fragments(first, last, anchor, anchor)
        )
        addresses = self._address(self.anchoring.anchor_hashes(group_bytes))
        order = np.argsort(rows_to_byte_keys(group_bytes))
        for fragments, _ in self._around(block, addresses, groups["is_hot"]):
            fragment_keys = rows_to_byte_keys(
                self.anchoring.spell(block.padded, fragments)
            )
            fragment_idx, group_idx = _find_matching_indices(
                fragment_keys, rows_to_byte_keys(group_bytes), order
            )
            yield fragments.anchor[fragment_idx] - self.anchoring.reach + groups[
                "column"
            ][group_idx], groups[group_idx]


def _deduplicate_fragments(fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge fragments with identical bytes, returning the distinct records and inverse indices."""
    keys = rows_to_byte_keys(fragments["spelling"])
    _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    distinct = fragments[first_idx]
    min_doc_ids = np.array(distinct["first_id"])
    np.minimum.at(min_doc_ids, inverse, np.array(fragments["first_id"]))
    distinct["first_id"], distinct["count"] = min_doc_ids, np.bincount(
        inverse, fragments["count"]
    )
    return distinct, inverse


def _find_matching_indices(
    left: np.ndarray, right: np.ndarray, right_order: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of every pair of equal values, as in an inner join."""
    order = np.argsort(right) if right_order is None else right_order
    low, high = (
        np.searchsorted(right, left, side, order) for side in ("left", "right")
    )
    return (
        np.repeat(np.arange(len(left)), high - low),
        order[concat_ranges(low, high - low)],
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _mask_ranges(mask: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Set ``mask`` in place over the given ranges, which should be close and may overlap."""
    if len(starts):
        ends = starts + lengths
        low, high = starts.min(), ends.max()
        start_counts, end_counts = (
            np.bincount(offsets - low, minlength=high - low + 1)
            for offsets in (starts, ends)
        )
        mask[low:high] |= np.cumsum(start_counts - end_counts)[:-1] > 0
