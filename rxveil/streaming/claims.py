"""Streaming jobs that process claims.

Claims can arrive months late, so none of these jobs sets a watermark. Aggregates are persisted
in tables rather than in streaming state, and each micro-batch updates them incrementally.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from rxveil.analytics.metrics import plan_per_member
from rxveil.functions.masking import TokenKey
from rxveil.functions.months import month_bucket
from rxveil.jobs.claim_store import ClaimStore
from rxveil.operators.relational import sum_by
from rxveil.privacy.safe_layer import (
    enrollment_safe,
    build_token_mapping,
    get_distinct_member_ids,
    get_valid_claims,
)
from rxveil.quality.checks import (
    CLAIM_RULES,
    COUNTS,
    REVIEW_AT,
    with_quality_status,
    aggregate_check_counts,
)
from rxveil.schemas import (
    CLAIM_FIELDS,
    LONG,
    MONEY_TOTAL,
    PLAN_COLUMNS,
    TEXT,
    build_schema,
    columns_of_type,
)
from rxveil.sources.batches import BatchLog, UpsertTable
from rxveil.sources.location import Location
from rxveil.sources.scratch import stage_as_parquet
from rxveil.streaming.runner import write_to_noop_sink, start

PLAN_MONTH_COLUMNS = (*PLAN_COLUMNS, "claim_month")
PLAN_TOTALS_SCHEMA = build_schema(
    **columns_of_type(TEXT, *PLAN_MONTH_COLUMNS),
    total_pbm_spend=MONEY_TOTAL,
    claim_count=LONG,
)
CLAIM_COUNT_COLUMNS = tuple(name for name in COUNTS if name != "invalid_ssns")
DAILY_QUALITY_SCHEMA = build_schema(
    received_date=DateType(),
    **columns_of_type(LONG, *CLAIM_COUNT_COLUMNS),
    issue_count=LONG,
    status=TEXT,
)


class SafeClaimsStream:
    """Appends valid claims to the safe table of a ``ClaimStore`` and quarantines the rest."""

    def __init__(
        self, spark: SparkSession, safe_dir: str, quarantine_dir: str, key: TokenKey
    ):
        self.folder = safe_dir
        self.store = ClaimStore(spark, safe_dir, quarantine_dir, key)

    def start(
        self, claims: DataFrame, members: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a snapshot of the current member ids."""
        member_ids = stage_as_parquet(get_distinct_member_ids(members), "members")
        return start(
            claims, self.folder, partial(self.store.load, known=member_ids), every
        )


class PlanSpendStream:
    """Maintains total spend and claim counts by the member's first plan and month of service."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.totals = UpsertTable(
            Location(spark, folder) / "plan_spend_by_month",
            PLAN_TOTALS_SCHEMA,
            keys=PLAN_MONTH_COLUMNS,
            merge=sum_by,
            rewrite_every=1,
        )

    def start(
        self,
        claims: DataFrame,
        members: DataFrame,
        enrollment: DataFrame,
        key: TokenKey,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with a snapshot of the current member-to-plan mapping."""
        token_mapping = build_token_mapping(members, key)
        member_plans = plan_per_member(
            token_mapping, enrollment_safe(enrollment, token_mapping)
        )
        member_plans = stage_as_parquet(
            member_plans.select("member_id", *PLAN_COLUMNS), "plans"
        )

        def process_batch(batch_name: str, batch_df: DataFrame) -> None:
            increments = get_valid_claims(batch_df, member_plans).select(
                *PLAN_COLUMNS,
                month_bucket("claim_date").alias("claim_month"),
                F.col("paid_amount").cast(MONEY_TOTAL).alias("total_pbm_spend"),
                F.lit(1).cast(LONG).alias("claim_count"),
            )
            self.totals.upsert(batch_name, increments)

        return start(claims, self.folder, process_batch, every)


class DistinctClaimsStream:
    """Deduplicates claim messages, regardless of how late the duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        location = Location(spark, folder) / "claim_messages"
        self.messages = BatchLog(
            location, build_schema(**columns_of_type(TEXT, *CLAIM_FIELDS))
        )

    def start(self, claims: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Deduplication state persists across restarts."""
        return start(
            deduplicate_stream(claims, CLAIM_FIELDS), self.folder, self._add, every
        )

    def _add(self, batch_name: str, batch_df: DataFrame) -> None:
        if batch_name in self.messages:
            write_to_noop_sink(batch_df)
        else:
            self.messages.append(batch_name, batch_df)


class DailyQualityStream:
    """Maintains data quality counts and status for claims by received date."""

    def __init__(self, spark: SparkSession, folder: str, review_at: int = REVIEW_AT):
        def merge_quality_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            return with_quality_status(
                sum_by(df.drop("issue_count", "status"), keys), review_at
            )

        self.folder = folder
        self.grades = UpsertTable(
            Location(spark, folder) / "daily_claim_quality",
            DAILY_QUALITY_SCHEMA,
            keys=["received_date"],
            merge=merge_quality_counts,
            rewrite_every=1,
        )

    def start(
        self, claims: DataFrame, members: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a snapshot of the current member ids."""
        member_ids = stage_as_parquet(get_distinct_member_ids(members), "members")
        dated_claims = claims.select(
            F.to_date("received_at").alias("received_date"), *CLAIM_FIELDS
        )
        # Count every row as a duplicate, then subtract one for its first occurrence on each day.
        received_claims = dated_claims.withColumns(
            {"copies": F.lit(1), "repeats": F.lit(1)}
        )
        adjustments = deduplicate_stream(
            dated_claims, dated_claims.columns
        ).withColumns({"copies": F.lit(0).cast(LONG), "repeats": F.lit(-1).cast(LONG)})

        def process_batch(batch_name: str, batch_df: DataFrame) -> None:
            if batch_name in self.grades:
                write_to_noop_sink(batch_df)
            else:
                counts = aggregate_check_counts(
                    batch_df, CLAIM_RULES, member_ids, by=["received_date"]
                )
                self.grades.upsert(batch_name, with_quality_status(counts))

        return start(
            received_claims.unionByName(adjustments), self.folder, process_batch, every
        )


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit the first occurrence of each distinct combination of values in ``columns``.

    State holds one SHA-256 fingerprint per combination, keeping it small and free of raw
    identifiers. Streaming deduplication has no map-side step, so rows are pre-deduplicated within
    each task; otherwise all duplicates of a heavily resent message would skew a single partition.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    selected_df = stream_df.select(*columns)
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
    return (
        selected_df.mapInArrow(deduplicate_arrow_batches, selected_df.schema)
        .withColumn("_fingerprint", fingerprint)
        .dropDuplicates(["_fingerprint"])
        .drop("_fingerprint")
    )
