"""A tamper-evident audit log: one Merkle tree per batch, with a hash chain across batches.

Events are numbered as they are appended. Let H be the lower-case hex SHA-256 of UTF-8 text:

- An event's digest is H of the concatenated H values of its number and its seven fields. Numbers
  are decimal, the timestamp is in microseconds since the Unix epoch, and null is ''.
- A batch's root is computed by replacing consecutive pairs of digests with H of their concatenation
  until one is left. An unpaired last digest is carried up unchanged.
- A batch's seal is H of the previous seal ('' for the first batch) followed by the batch's root.

Digests and seals contain no event text and are stored in a separate folder, to which writers of the
log should not have write access. The latest seal covers all earlier events, so an auditor who
records it elsewhere can also detect truncation or rewriting of that folder.
"""

import hashlib
import threading
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.text import labels_where, or_empty
from rxveil.operators.joins import lookup_join
from rxveil.operators.ordering import number_rows
from rxveil.operators.relational import sum_by, union_all
from rxveil.schemas import (
    AUDIT_FIELDS,
    AUDIT_LOG_SCHEMA,
    LONG,
    TEXT,
    extend_schema,
    build_schema,
    columns_of_type,
)
from rxveil.sources.batches import BatchLog
from rxveil.sources.formats import FileFormat
from rxveil.sources.location import Location
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.tables import create_table_via_arrow

# One task reduces a subtree of this height (1,024 digests), and the next pass reduces their roots.
LEVELS_PER_PASS = 10
NUMBERED_EVENTS = extend_schema(AUDIT_LOG_SCHEMA, event_no=LONG)
DIGESTS = build_schema(
    **columns_of_type(LONG, "first_event_no", "event_no"), digest=TEXT
)
SEALS = build_schema(
    **columns_of_type(LONG, "first_event_no", "last_event_no"),
    **columns_of_type(TEXT, "root", "seal")
)
FINDINGS = build_schema(event_no=LONG, finding=TEXT)


class Seal(NamedTuple):
    """One link in the hash chain."""

    first_event_no: int
    last_event_no: int
    root: str
    seal: str


BEFORE_THE_FIRST = Seal(0, 0, "", "")


class SealedLog(BatchLog):
    """An audit log that assigns each event an ``event_no`` and keeps seals in ``seal_store``."""

    def __init__(
        self,
        location: Location,
        seal_store: Location,
        file_format: FileFormat = "parquet",
    ):
        super().__init__(location, NUMBERED_EVENTS, file_format)
        self.digests = BatchLog(seal_store / "digests", DIGESTS)
        self.seals = open_seal_store(seal_store)
        self._appending = threading.Lock()

    def append(self, batch: str, rows: DataFrame, period: Column | None = None) -> None:
        """Number the events oldest first, then seal and store them. Idempotent per batch name.

        Given a ``period`` derived from the timestamp, such as the month, each period gets its own
        seal. Events are sealed before they are stored, so events inserted directly into the log are
        never sealed. After a failure, retry with the same events; until then they count as dropped.
        """
        with self._appending:
            if batch in self:
                return
            is_sealed = batch in self.seals
            if is_sealed:
                start = min(
                    (link.first_event_no for link in self.chain([batch])), default=1
                )
            else:
                previous = self.latest()
                start = previous.last_event_no + 1
            events_df = _assign_event_numbers(rows, start)
            if not is_sealed:
                self._seal(
                    batch, events_df, F.lit("") if period is None else period, previous
                )
            super().append(batch, events_df)

    def chain(self, batches: list[str] | None = None) -> list[Seal]:
        """Return the seals of the given batches (all by default), oldest first."""
        return sorted(
            map(Seal._make, self.seals.read(batches).fillna("").fillna(0).collect())
        )

    def latest(self) -> Seal:
        """Return the latest seal, which an auditor can record for later verification."""
        return max(self.chain(), default=BEFORE_THE_FIRST)

    def digests_of(self, chain: list[Seal]) -> DataFrame:
        """Read the digests covered by the chain, excluding those orphaned by failed attempts."""
        return self.digests.read(
            sorted({link.seal for link in chain} & {*self.digests.batches()})
        )

    def verify(self, noted_seal: str | None = None) -> DataFrame:
        """Return an ``event_no`` and ``finding`` for each change, or no rows if the log is intact.

        Events are reported as 'edited', 'dropped' or 'inserted'. A batch whose digests or seal do
        not match the chain is reported as 'seal_broken' at its last event. A ``noted_seal`` missing
        from the chain is reported as 'chain_replaced'.
        """
        chain = self.chain()
        seals = {link.seal for link in chain}
        digests_df = self.digests_of(chain)
        store_errors = _find_seal_store_errors(chain, digests_df)
        if noted_seal and noted_seal not in seals:
            store_errors.append((None, "chain_replaced"))
        store_errors_df = create_table_via_arrow(
            self.location.spark, store_errors, FINDINGS
        )
        return _diff_events_against_digests(self.read(), digests_df).union(
            store_errors_df
        )

    def _seal(
        self, batch: str, events_df: DataFrame, period: Column, previous: Seal
    ) -> None:
        period = or_empty(period.cast("string")).alias("period")
        hashed_df = stage_as_parquet(
            events_df.select(
                "event_no", compute_event_digest().alias("digest"), period
            ),
            "digests",
        )
        period_starts_df = hashed_df.groupBy("period").agg(
            F.min("event_no").alias("first_event_no")
        )
        digests_df = lookup_join(
            hashed_df,
            stage_as_parquet(period_starts_df, "periods"),
            "period",
            spread="event_no",
        )
        links = []
        for first_event_no, last_event_no, root in sorted(
            compute_merkle_roots(digests_df).collect()
        ):
            previous = Seal(
                first_event_no,
                last_event_no,
                root,
                _compute_chain_hash(previous.seal, root),
            )
            links.append(previous)
        # Key the digests by their last seal, so any orphaned by a failed attempt are never read.
        if links:
            self.digests.append(previous.seal, digests_df)
        self.seals.append(
            batch, create_table_via_arrow(self.location.spark, links, SEALS).coalesce(1)
        )


def open_seal_store(seal_store: Location) -> BatchLog:
    """Open the seals in ``seal_store``, which can be read without the audit log."""
    return BatchLog(seal_store / "seals", SEALS)


def compute_event_digest() -> Column:
    """Return the SHA-256 digest expression for a numbered event."""
    since_epoch = F.col("timestamp") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    epoch_micros = (since_epoch.cast("decimal(20, 6)") * 10**6).cast("long")
    fields = [F.col("event_no"), epoch_micros, *map(F.col, AUDIT_FIELDS)]
    return F.sha2(
        F.concat(*[F.sha2(or_empty(field.cast("string")), 256) for field in fields]),
        256,
    )


def compute_parent_digests(level: Column) -> Column:
    """Compute the parent level of a Merkle tree from an array of digests."""

    def hash_pair(left_index: Column) -> Column:
        return F.coalesce(
            F.sha2(F.concat(level[left_index], F.get(level, left_index + 1)), 256),
            level[left_index],
        )

    return F.transform(F.sequence(F.lit(0), F.size(level) - 1, F.lit(2)), hash_pair)


def compute_merkle_roots(digests_df: DataFrame) -> DataFrame:
    """Return each batch's ``first_event_no``, ``last_event_no`` and Merkle root as ``digest``."""
    leaf_index = F.col("event_no") - F.col("first_event_no")
    nodes_df = digests_df.withColumns(
        {"place": leaf_index, "last_event_no": F.col("event_no")}
    )
    height = (nodes_df.agg(F.max("place")).first()[0] or 1).bit_length()
    leaves = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
    iterations = F.array_repeat(F.lit(0), LEVELS_PER_PASS)
    root = F.aggregate(
        iterations, leaves, lambda level, _: compute_parent_digests(level)
    )[0]
    for _ in range(0, height, LEVELS_PER_PASS):
        subtree_index = F.shiftright("place", LEVELS_PER_PASS).alias("place")
        nodes_df = nodes_df.groupBy("first_event_no", subtree_index).agg(
            F.max("last_event_no").alias("last_event_no"), root.alias("digest")
        )
    return nodes_df.drop("place")


def _assign_event_numbers(rows: DataFrame, start: int) -> DataFrame:
    """Number the events from ``start``, oldest first.

    The staged ``serial`` tiebreaker avoids skew by spreading identical events across tasks.
    """
    events_df = rows.select(
        *AUDIT_LOG_SCHEMA.names, F.monotonically_increasing_id().alias("serial")
    )
    sort_keys = ["timestamp", *map(F.desc, AUDIT_FIELDS), "serial"]
    numbered_df = number_rows(
        stage_as_parquet(events_df.fillna(""), "events"), sort_keys
    ).rows
    return numbered_df.withColumn("event_no", F.col("position") + (start - 1))


def _compute_chain_hash(previous_seal: str, root: str) -> str:
    return hashlib.sha256((previous_seal + root).encode()).hexdigest()


def _find_seal_store_errors(chain: list[Seal], digests_df: DataFrame) -> list[tuple]:
    """Validate the chain against recomputed roots on the driver, as there is only one per seal."""
    roots = set(map(tuple, compute_merkle_roots(digests_df).collect()))
    unmatched_ranges = {
        first: last for first, last, _ in roots - {link[:3] for link in chain}
    }
    broken_seal_event_nos = [
        link.last_event_no
        for previous, link in zip([BEFORE_THE_FIRST, *chain], chain)
        if unmatched_ranges.pop(link.first_event_no, None) is not None
        or link[:3] not in roots
        or link.first_event_no != previous.last_event_no + 1
        or link.seal != _compute_chain_hash(previous.seal, link.root)
    ]
    return [
        (event_no, "seal_broken")
        for event_no in {*broken_seal_event_nos, *unmatched_ranges.values()}
    ]


def _diff_events_against_digests(
    events_df: DataFrame, digests_df: DataFrame
) -> DataFrame:
    """Reconcile events with sealed digests. Matches net to zero, so only mismatches are classified."""
    signed_dfs = [
        events_df.select(
            "event_no",
            compute_event_digest().alias("digest"),
            F.lit(1).cast(LONG).alias("net"),
        ),
        digests_df.select("event_no", "digest", F.lit(-1).cast(LONG).alias("net")),
    ]
    net, surplus, missing = map(F.col, ("net", "surplus", "missing"))
    finding_conditions = {
        "edited": F.least(surplus, missing) > 0,
        "dropped": missing > surplus,
        "inserted": surplus > missing,
    }
    return (
        sum_by(union_all(signed_dfs), ["event_no", "digest"])
        .where(net != 0)
        .groupBy("event_no")
        .agg(
            F.sum(F.greatest(net, F.lit(0))).alias("surplus"),
            F.sum(F.greatest(-net, F.lit(0))).alias("missing"),
        )
        .select(
            "event_no", F.explode(labels_where(finding_conditions)).alias("finding")
        )
    )
