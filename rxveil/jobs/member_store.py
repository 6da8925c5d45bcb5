"""Safe tables bucketed and sorted by member for shuffle-free joins.

All four tables are bucketed by ``slot``, a salted member key. Most members have one salt value.
The claims and enrollments of a hot key, such as a pooled account, are spread over many salts,
and its member and plan rows are replicated for each. Joins between the tables therefore need no
shuffle at any size, and no single task processes all rows of a hot key.

A new claims batch is shuffled once, for both the member join and the bucketed write. A store
that retains rows with unknown ids first looks up just the distinct ids, so that only those rows
are shuffled again. Member changes and erasures are applied by ``store_changes``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rxveil.analytics.metrics import MEMBER_KEY, first_plans, with_member_key
from rxveil.functions.amounts import money_total, or_zero
from rxveil.functions.masking import TokenKey, salted_digest
from rxveil.functions.risk import high_risk_flag
from rxveil.operators.joins import hot_keys, salt_bucket_count
from rxveil.operators.relational import union_all
from rxveil.operators.sieve import prefilter_by_keys
from rxveil.privacy.safe_layer import (
    to_safe_claims,
    filter_enrollment_with_valid_start,
    deduplicate_members,
    filter_parseable_claims,
    with_safe_attributes,
    with_member_token,
)
from rxveil.schemas import (
    LONG,
    PLAN_COLUMNS,
    SAFE_SCHEMAS,
    TEXT,
    extend_schema,
    build_schema,
    columns_of_type,
)
from rxveil.session import run_concurrently, get_shuffle_partitions
from rxveil.sources.batches import BatchLog
from rxveil.sources.bucketed import BucketedLog
from rxveil.sources.location import Location
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.tables import RawSources

SALTED_KEY = "slot"
INITIAL_BATCH = "start"
LAYOUT_FILE = "layout.json"
# ``owner`` is the full salted digest of the member id, which disambiguates token collisions.
SCHEMAS = {
    "members": extend_schema(SAFE_SCHEMAS["members_safe"], owner=BinaryType()),
    "enrollment": extend_schema(SAFE_SCHEMAS["enrollment_safe"], row_no=LONG),
    "first_plans": build_schema(**columns_of_type(TEXT, *PLAN_COLUMNS)),
    "claims": SAFE_SCHEMAS["pharmacy_claims_safe"],
}
FACT_TABLES = ("enrollment", "claims")


class MemberStore:
    """The bucketed tables in a folder written by ``build``. Reading them needs no token key."""

    def __init__(self, spark: SparkSession, folder: str):
        self.root = root = Location(spark, folder)
        self.layout = (root / LAYOUT_FILE).read_json()
        if not self.layout:
            raise FileNotFoundError(f"{folder} holds no member store")
        self.members, self.enrollment, self.first_plans, self.claims = (
            BucketedLog(
                root / name,
                extend_schema(schema, slot=TEXT),
                SALTED_KEY,
                self.layout["buckets"],
            )
            for name, schema in SCHEMAS.items()
        )
        self.facts = dict(zip(FACT_TABLES, (self.enrollment, self.claims)))
        self.waiting = {
            name: BatchLog(
                root / f"waiting_{name}",
                extend_schema(SCHEMAS[name], owner=BinaryType()),
            )
            for name in FACT_TABLES
        }

    @classmethod
    def build(
        cls, sources: RawSources, folder: str, key: TokenKey, hold_unknown: bool = False
    ) -> "MemberStore":
        """Pseudonymize the sources into a new folder, or resume an interrupted build.

        The bucket count equals the session's shuffle partition count. With ``hold_unknown``, rows
        with unknown member ids are kept, pseudonymized, until the member arrives instead of dropped.
        """
        spark = sources.members.sparkSession
        layout_file = Location(spark, folder) / LAYOUT_FILE
        if not layout_file.exists():
            member_ids = union_all(table.select("member_id") for table in sources[1:])
            settings = {
                "buckets": get_shuffle_partitions(spark),
                "key_check": key.check(SALTED_KEY),
                "hot_keys": find_hot_members(with_member_token(member_ids, key)),
                "hold_unknown": hold_unknown,
            }
            layout_file.write_json(settings)
        store = cls(spark, folder)
        members = store.identified(
            with_safe_attributes(deduplicate_members(sources.members)), key
        )
        store.members.append(INITIAL_BATCH, store.in_all_slots(members))

        def add_enrollment() -> None:
            valid_enrollment = store.identified(
                filter_enrollment_with_valid_start(sources.enrollment), key
            )
            store.admit("enrollment", INITIAL_BATCH, valid_enrollment)
            store.derive_first_plans()

        add_claims = partial(
            store.add_claims, INITIAL_BATCH, sources.pharmacy_claims, key
        )
        run_concurrently(spark, add_claims, add_enrollment)
        return store

    def is_complete(self) -> bool:
        """Return whether the job that builds this store has completed."""
        return INITIAL_BATCH in self.first_plans and INITIAL_BATCH in self.claims

    def deliveries(self) -> list[str]:
        """Return the names of the claim batches ingested by this store or its predecessors."""
        return sorted({*self.layout.get("deliveries", ()), *self.claims.batches()})

    def add_claims(self, batch: str, claims: DataFrame, key: TokenKey) -> None:
        """Idempotently append the valid claims of a named raw batch, without shuffling members."""
        valid_claims = self.identified(filter_parseable_claims(claims), key)
        if batch not in self.layout.get("deliveries", ()):
            self.admit(
                "claims", batch, to_safe_claims(valid_claims, keep=("owner", "row_no"))
            )

    def admit(self, table_name: str, batch: str, rows: DataFrame) -> None:
        """Append safe fact rows whose ``owner`` is a member; hold the rest if ``hold_unknown``."""
        if batch in self.facts[table_name]:
            return
        salted = self.in_one_slot(rows)
        if not self.layout.get("hold_unknown"):
            self.facts[table_name].append(
                batch, self._meet_members(salted, "left_semi")
            )
            return
        owners = (
            salted.select(MEMBER_KEY, "owner")
            .distinct()
            .withColumn(SALTED_KEY, _salted_key(F.lit(0)))
        )
        unknown_owners = stage_as_parquet(
            self._meet_members(owners, "left").where("known IS NULL"), "unknown"
        )
        matched, maybe_unmatched = prefilter_by_keys(salted, unknown_owners, "owner")
        # Write the fact table last, since its batch acts as the commit marker.
        self.waiting[table_name].append(
            batch, self._meet_members(maybe_unmatched, "left_anti")
        )
        all_matched = matched.unionByName(
            self._meet_members(maybe_unmatched, "left_semi")
        )
        self.facts[table_name].append(batch, all_matched)

    def _meet_members(self, salted: DataFrame, how: str) -> DataFrame:
        member_keys = self.members.read().selectExpr(
            f"{SALTED_KEY} AS known_slot", "owner AS known"
        )
        # An equality would make ``owner`` a second join key, which the tables are not bucketed by.
        owner_matches = F.col("owner").between(F.col("known"), F.col("known"))
        join_condition = (F.col(SALTED_KEY) == F.col("known_slot")) & owner_matches
        return self.members.aligned(salted).join(member_keys, join_condition, how)

    def derive_first_plans(self) -> None:
        """Store each member's first plan. Call this after all enrollments are loaded."""
        self.first_plans.append(
            INITIAL_BATCH, self.in_all_slots(first_plans(self.enrollment.read()))
        )

    def with_first_plan(self, rows: DataFrame) -> DataFrame:
        """Join stored claims or enrollments to the plan of their member's first enrollment."""
        return rows.join(self.first_plans.read(), SALTED_KEY)

    def with_member(self, rows: DataFrame, *attributes: str) -> DataFrame:
        """Join the given member attributes onto stored claims or enrollments."""
        return rows.join(
            self.members.read().select(SALTED_KEY, *attributes), SALTED_KEY
        )

    def rows_of(self, table: BucketedLog, token: str) -> DataFrame:
        """Return one member's claims or enrollments, using bucket pruning."""
        member = table.location.spark.range(1).select(F.lit(token).alias(MEMBER_KEY))
        salted_keys = [row[SALTED_KEY] for row in self.in_all_slots(member).collect()]
        return table.read().where(F.col(SALTED_KEY).isin(salted_keys)).drop(SALTED_KEY)

    def identified(self, rows: DataFrame, key: TokenKey) -> DataFrame:
        """Add the member token and ``owner`` to raw rows. Raise if ``key`` is not this store's."""
        if self.layout["key_check"] != key.check(SALTED_KEY):
            raise ValueError("the member store was built under another token key")
        digest = F.unhex(salted_digest("member_id", key))
        return with_member_key(with_member_token(rows, key)).withColumn("owner", digest)

    def in_one_slot(self, rows: DataFrame) -> DataFrame:
        """Assign each safe row one of its member's salted keys by hashing all its columns."""
        return with_member_key(rows).withColumn(
            SALTED_KEY, _salted_key(F.pmod(F.hash(*rows.columns), self.pieces()))
        )

    def in_all_slots(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its member key."""
        salts = F.sequence(F.lit(0), self.pieces() - 1)
        return rows.withColumn(SALTED_KEY, F.explode(F.transform(salts, _salted_key)))

    def pieces(self) -> Column:
        """Return the number of salt values for each row's member key."""
        return salt_bucket_count(dict(self.layout["hot_keys"]), [MEMBER_KEY])


def find_hot_members(rows: DataFrame) -> list[tuple[int, int]]:
    """Return the ``hot_keys`` of safe rows by member, as sorted pairs for the layout file."""
    return sorted(hot_keys(with_member_key(rows), [MEMBER_KEY]).items())


def plan_age_profile(store: MemberStore) -> DataFrame:
    """Return claim count, spend, and total and high-risk enrollments per plan and age group."""
    group_cols = [*PLAN_COLUMNS, "age_group"]
    claims = store.with_member(store.with_first_plan(store.claims.read()), "age_group")
    enrollment = store.with_member(store.enrollment.read(), "age_group", "risk_score")
    claim_aggs = F.count("*").alias("claim_count"), F.sum("paid_amount").alias(
        "total_spend"
    )
    high_risk_count = F.count_if(high_risk_flag("risk_score")).alias(
        "high_risk_enrollments"
    )
    partial_aggs = [
        claims.groupBy(*group_cols).agg(*claim_aggs),
        enrollment.groupBy(*group_cols).agg(
            F.count("*").alias("enrollments"), high_risk_count
        ),
    ]
    count_cols = ("claim_count", "enrollments", "high_risk_enrollments")
    totals = [or_zero(F.sum(name)).alias(name) for name in count_cols]
    grouped = union_all(partial_aggs, fill_missing=True).groupBy(*group_cols)
    return grouped.agg(money_total("total_spend").alias("total_spend"), *totals)


def _salted_key(piece: Column) -> Column:
    return F.concat_ws("#", MEMBER_KEY, piece.cast("string"))
