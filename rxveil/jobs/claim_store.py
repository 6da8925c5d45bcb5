"""Incrementally loaded safe claims, with a quarantine table and a monthly trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxveil.analytics.member_changes import UPSERT, get_ids_by_latest_change_type
from rxveil.functions.amounts import money_total, or_zero
from rxveil.functions.masking import TokenKey
from rxveil.operators.joins import fits_broadcast, lookup_join
from rxveil.operators.relational import sum_by, union_all
from rxveil.operators.sieve import semi_join_sparse, anti_join_sparse
from rxveil.privacy.safe_layer import (
    to_safe_claims,
    get_distinct_member_ids,
    filter_parseable_claims,
    get_valid_claims,
    with_member_token,
)
from rxveil.quality.rejects import get_rejected_claims
from rxveil.schemas import (
    INPUT_SCHEMAS,
    LONG,
    MONEY_TOTAL,
    SAFE_SCHEMAS,
    TEXT,
    TEXT_LIST,
    extend_schema,
    build_schema,
)
from rxveil.sources.batches import BatchLog, UpsertTable
from rxveil.sources.location import Location
from rxveil.sources.scratch import stage_as_parquet

SAFE_CLAIMS = StructType(
    [*build_schema(row_no=LONG), *SAFE_SCHEMAS["pharmacy_claims_safe"]]
)
QUARANTINED_CLAIMS = extend_schema(INPUT_SCHEMAS["pharmacy_claims"], reasons=TEXT_LIST)
TREND = build_schema(claim_month=TEXT, total_pbm_spend=MONEY_TOTAL, claim_count=LONG)
LOAD, RELEASE = "load-", "release-"


class ClaimStore:
    """Stores each loaded claim row exactly once, either as a safe row or raw in quarantine.

    The quarantine table has a separate folder because it contains raw member ids.
    """

    def __init__(
        self, spark: SparkSession, safe_dir: str, quarantine_dir: str, key: TokenKey
    ):
        safe_root = Location(spark, safe_dir)
        quarantine_root = Location(spark, quarantine_dir)
        self.key = key
        self.safe = BatchLog(safe_root / "pharmacy_claims_safe", SAFE_CLAIMS)
        self.quarantine = UpsertTable(
            quarantine_root / "claims",
            QUARANTINED_CLAIMS,
            ["row_no"],
            merge=lambda df, keys: df,
        )
        self._trend = UpsertTable(
            safe_root / "claims_trend", TREND, ["claim_month"], sum_by
        )

    def load(self, batch: str, claims: DataFrame, known: DataFrame) -> None:
        """Idempotently load a named batch of raw claims, validated against ``known`` member ids.

        Rejected rows are written first, and all other rows go to the safe table. Retrying an
        interrupted load reuses that split, even if the members have changed in the meantime.
        """
        self.quarantine.upsert(batch, get_rejected_claims(claims, known))
        rejects = self.quarantine.written_by(batch).select("row_no")
        self._append_safe(
            batch, filter_parseable_claims(anti_join_sparse(claims, rejects, "row_no"))
        )

    def load_new(self, claims: DataFrame, known: DataFrame) -> None:
        """Load only rows with a new ``row_no``, so a feed can be replayed even after it has grown.

        Each write rechecks what is stored, so a failure between the two loses or duplicates no rows.
        """

        def get_pending_claims() -> DataFrame:
            loaded = union_all(
                table.read().select("row_no") for table in (self.safe, self.quarantine)
            )
            if not fits_broadcast(loaded):
                loaded = stage_as_parquet(
                    loaded.join(claims.select("row_no"), "row_no", "left_semi"), "held"
                )
            return anti_join_sparse(claims, loaded, "row_no")

        rejects = get_rejected_claims(get_pending_claims(), known)
        self.quarantine.upsert(
            _next_batch_name(LOAD, self.quarantine.batches()), rejects
        )
        self._append_safe(
            _next_batch_name(LOAD, self.safe.batches()),
            filter_parseable_claims(get_pending_claims()),
        )

    def retry_quarantine(
        self, members: DataFrame, changes: DataFrame | None = None
    ) -> DataFrame:
        """Release valid claims of late-arriving members, and return all claims released so far."""
        member_ids = members.select("member_id")
        if changes is not None:
            member_ids = member_ids.unionByName(
                get_ids_by_latest_change_type(changes, UPSERT)
            )
        known = stage_as_parquet(get_distinct_member_ids(member_ids), "members")
        for interrupted_batch in sorted(
            set(self._releases()) - set(self.quarantine.batches())
        ):
            self._drop_released(interrupted_batch, known)

        batch = _next_batch_name(RELEASE, self._releases())
        self._append_safe(batch, get_valid_claims(self.quarantine.read(), known))
        self._drop_released(batch, known)
        return self.safe.read(self._releases())

    def refresh_trend(self) -> None:
        """Upsert monthly totals into the trend, reading only the unprocessed safe batches."""
        for batch in sorted(set(self.safe.batches()) - set(self._trend.batches())):
            self._trend.upsert(
                batch, _aggregate_by_month(self.safe.read([batch]), *TREND.names[1:])
            )

    def trend(self, increment: DataFrame) -> DataFrame:
        """Return stored monthly totals with a loaded increment's contribution and ``change`` type."""
        increment_claims = semi_join_sparse(
            self.safe.read(), increment.select("row_no"), "row_no"
        )
        increment_totals = _aggregate_by_month(
            increment_claims, "added_spend", "added_claims"
        )
        change_type = (
            F.when(F.isnull("added_claims"), "unchanged")
            .when(F.col("added_claims") == F.col("claim_count"), "new")
            .otherwise("restated")
        )
        zero_filled = {name: or_zero(name) for name in ("added_spend", "added_claims")}
        joined = self._trend.read().join(increment_totals, "claim_month", "left")
        return joined.withColumns({**zero_filled, "change": change_type})

    def _releases(self) -> list[str]:
        return [batch for batch in self.safe.batches() if batch.startswith(RELEASE)]

    def _append_safe(self, batch: str, valid_claims: DataFrame) -> None:
        self.safe.append(
            batch,
            to_safe_claims(with_member_token(valid_claims, self.key), keep=("row_no",)),
        )

    def _drop_released(self, batch: str, known: DataFrame) -> None:
        """Remove released rows from quarantine and clear ``unmatched_member_id`` for known ids."""
        remaining = self.quarantine.read().join(
            self.safe.read([batch]), "row_no", "left_anti"
        )
        flagged = lookup_join(
            remaining, known.withColumn("known", F.lit(True)), "member_id", "left"
        )
        cleared = F.when(
            F.col("known"), F.array_remove("reasons", "unmatched_member_id")
        )
        reasons = cleared.otherwise(F.col("reasons"))
        self.quarantine.replace(batch, flagged.withColumn("reasons", reasons))


def _next_batch_name(prefix: str, batches: list[str]) -> str:
    return f"{prefix}{len(batches) + 1:09d}"


def _aggregate_by_month(
    claims_safe: DataFrame, spend_alias: str, count_alias: str
) -> DataFrame:
    totals = money_total("paid_amount").alias(spend_alias), F.count("*").alias(
        count_alias
    )
    return claims_safe.groupBy("claim_month").agg(*totals)
