"""Current-state member and claim tables, maintained from feeds with late or duplicate records."""

from collections.abc import Iterable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

from rxveil.analytics.member_changes import DELETE, filter_valid_changes
from rxveil.functions.masking import TokenKey, salted_digest
from rxveil.functions.text import is_blank
from rxveil.operators.relational import dedup_keep_last
from rxveil.privacy.safe_layer import (
    MEMBER_ATTRIBUTES,
    build_member_profiles,
    pharmacy_claims_safe,
    with_safe_attributes,
    with_member_token,
)
from rxveil.schemas import LONG, SAFE_SCHEMAS, TIMESTAMP, extend_schema
from rxveil.sources.batches import UpsertTable
from rxveil.sources.location import Location

# Key members by their full salted digest so that a token collision does not merge two members.
STORED_MEMBERS = extend_schema(
    SAFE_SCHEMAS["members_safe"],
    digest=BinaryType(),
    changed_at=TIMESTAMP,
    change_id=LONG,
    deleted=BooleanType(),
)
STORED_CLAIMS = extend_schema(
    SAFE_SCHEMAS["pharmacy_claims_safe"],
    received_at=TIMESTAMP,
    row_no=LONG,
    message_count=LONG,
)
ARRIVAL_ORDER = ("received_at", "row_no")


class CurrentMembers:
    """The safe member table, maintained from a change feed. Stores no raw identifiers.

    A delete leaves a tombstone with the deletion time, so that an older, late-arriving upsert
    cannot restore the member.
    """

    def __init__(self, spark: SparkSession, folder: str, key: TokenKey):
        self.key = key
        self.table = UpsertTable(
            Location(spark, folder) / "current_members",
            STORED_MEMBERS,
            keys=["digest"],
            merge=partial(dedup_keep_last, order=["changed_at", "change_id"]),
        )

    def load(self, members: DataFrame) -> None:
        """Load the initial member snapshot. Its records are treated as older than any change."""
        change_defaults = {
            "changed_at": F.lit(None).cast(TIMESTAMP),
            "change_id": F.lit(None).cast(LONG),
            "deleted": F.lit(False),
        }
        self._upsert(
            "member-file", build_member_profiles(members).withColumns(change_defaults)
        )

    def merge(self, batch: str, changes: DataFrame) -> None:
        """Apply a batch of member inserts, updates and deletes. Idempotent per batch name."""
        is_deleted = F.col("change_type") == DELETE
        attributes = {
            name: F.when(~is_deleted, F.col(name)) for name in MEMBER_ATTRIBUTES
        }
        records = with_safe_attributes(filter_valid_changes(changes))
        self._upsert(batch, records.withColumns({**attributes, "deleted": is_deleted}))

    def read(self) -> DataFrame:
        """Return the non-deleted members, each with the id of its latest change."""
        return (
            self.table.read()
            .where(~F.col("deleted"))
            .select(
                *SAFE_SCHEMAS["members_safe"].names,
                F.col("change_id").alias("last_change_id"),
            )
        )

    def _upsert(self, batch: str, records: DataFrame) -> None:
        digest = F.unhex(salted_digest("member_id", self.key))
        self.table.upsert(
            batch, with_member_token(records, self.key).withColumn("digest", digest)
        )


class CurrentClaims:
    """The latest safe message per claim id, updated as reversals and resubmissions arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(
            Location(spark, folder) / "current_claims",
            STORED_CLAIMS,
            keys=["claim_id"],
            merge=partial(
                dedup_keep_last, order=ARRIVAL_ORDER, summed=["message_count"]
            ),
        )

    def upsert(self, batch: str, claims: DataFrame, tokens: DataFrame) -> None:
        """Upsert a batch of raw claim messages. Idempotent per batch name."""
        claims_with_id = claims.where(~is_blank("claim_id"))
        messages = pharmacy_claims_safe(
            claims_with_id, tokens, keep=("received_at", "row_no")
        )
        self.table.upsert(
            batch, messages.withColumn("message_count", F.lit(1).cast(LONG))
        )

    def read(self) -> DataFrame:
        """Return one row per claim, with ``net_paid`` set to its amount if paid, otherwise 0."""
        net_paid = F.when(
            F.col("claim_status") == "Paid", F.col("paid_amount")
        ).otherwise(0)
        return self.table.read().drop("row_no").withColumn("net_paid", net_paid)


def backfill_batches(
    feed: DataFrame, sequence_col: str, num_batches: int, done: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Split a feed into up to ``num_batches`` named, consecutive ranges of ``sequence_col``.

    Ranges start after the high-water mark parsed from the batch names in ``done``, so no row
    is processed twice if the backfill was interrupted or the feed has since grown.
    """
    sequence = F.col(sequence_col)
    range_ends = [
        int(name.rpartition("_to_")[2])
        for name in done
        if name.startswith(f"{sequence_col}_")
    ]
    pending = feed.where(sequence > max(range_ends)) if range_ends else feed
    low, high = pending.agg(F.min(sequence), F.max(sequence)).first()
    if low is None:
        return {}
    boundaries = [
        low + (high + 1 - low) * i // num_batches for i in range(num_batches + 1)
    ]
    return {
        f"{sequence_col}_{start}_to_{stop - 1}": feed.where(
            sequence.between(start, stop - 1)
        )
        for start, stop in pairwise(boundaries)
        if start < stop
    }
