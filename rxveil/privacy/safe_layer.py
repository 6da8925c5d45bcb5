"""Convert raw string data to typed tables in which a token replaces each member's identifiers.

The result is pseudonymised, not anonymous: claim ids, drug classes and enrollment dates
stay at row level. Ids match exactly, without trimming; a blank id joins like any other
but gets a null token. Duplicate enrollments and claims, and all statuses, are kept.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.masking import TokenKey, tokenize_id
from rxveil.functions.months import month_bucket
from rxveil.functions.parsing import coerce_number, parse_declared_date
from rxveil.functions.risk import condition_flag, parse_risk_score
from rxveil.functions.text import is_blank
from rxveil.operators.joins import fits_broadcast, lookup_join
from rxveil.operators.relational import (
    dedup_keep_first,
    distinct_keys,
    drop_incomplete,
    project_allowed,
    with_computed_once,
)
from rxveil.operators.sieve import semi_join_dense
from rxveil.schemas import DATE_FIELDS, SAFE_SCHEMAS
from rxveil.sources.tables import RawSources

MEMBER_ATTRIBUTES = (
    "age_group",
    "county",
    "state",
    "risk_score",
    "chronic_condition_flag",
)
SAFE_CLAIM_COLUMNS = tuple(SAFE_SCHEMAS["pharmacy_claims_safe"].names)


class SafeLayer(NamedTuple):
    """The three safe tables. Enrollments still have ``row_no``, which is not published."""

    members_safe: DataFrame
    enrollment_safe: DataFrame
    pharmacy_claims_safe: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by published name."""
        return self._asdict()


def build_safe_layer(sources: RawSources, key: TokenKey) -> SafeLayer:
    """Pseudonymise all three sources."""
    return SafeLayer(
        *(build_safe_table(name, sources, key) for name in SafeLayer._fields)
    )


def build_safe_table(
    name: str, sources: RawSources, key: TokenKey, claimants: DataFrame | None = None
) -> DataFrame:
    """Build the safe table with the given published name.

    See ``pharmacy_claims_safe`` for ``claimants``.
    """
    if name == "members_safe":
        return members_safe(sources.members, key)
    if name == "enrollment_safe":
        return enrollment_safe(
            sources.enrollment, build_token_mapping(sources.members, key), key
        )
    if name == "pharmacy_claims_safe":
        tokens = build_token_mapping(sources.members, key)
        return pharmacy_claims_safe(
            sources.pharmacy_claims, tokens, key=key, claimants=claimants
        )
    raise KeyError(name)


def get_distinct_member_ids(members: DataFrame) -> DataFrame:
    """Return the distinct member ids that enrollments and claims may reference."""
    return distinct_keys(members, "member_id")


def build_token_mapping(members: DataFrame, key: TokenKey) -> DataFrame:
    """Map each member id to its token. Never publish this: it reverses the pseudonymisation."""
    return with_member_token(get_distinct_member_ids(members), key)


def with_member_token(df: DataFrame, key: TokenKey) -> DataFrame:
    """Add a ``member_token`` column derived from ``member_id``."""
    return df.withColumn("member_token", tokenize_id("member_id", key))


def identified(df: DataFrame) -> DataFrame:
    """Return the rows with a non-blank member id."""
    return df.where(~is_blank("member_id"))


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Keep only the first raw record for each member id."""
    return dedup_keep_first(members, ["member_id"])


def with_safe_attributes(members: DataFrame) -> DataFrame:
    """Parse the risk score of raw member records and add the chronic condition flag."""
    return members.withColumns(
        {
            "risk_score": parse_risk_score("risk_score"),
            "chronic_condition_flag": condition_flag("chronic_condition"),
        }
    )


def build_member_profiles(members: DataFrame) -> DataFrame:
    """Return one row per non-blank id, with the ``row_no`` and safe attributes of its first record."""
    profiles = with_safe_attributes(deduplicate_members(identified(members)))
    return profiles.select("member_id", "row_no", *MEMBER_ATTRIBUTES)


def members_safe(members: DataFrame, key: TokenKey) -> DataFrame:
    """Return one row per member id, with its token and the safe attributes of its first record."""
    # Pack the attributes into a struct so the shuffle carries one row number, not one per attribute.
    attributes = F.struct(*MEMBER_ATTRIBUTES).alias("attributes")
    deduplicated = deduplicate_members(
        with_safe_attributes(members).select("member_id", "row_no", attributes)
    )
    records = with_member_token(deduplicated.select("member_id", "attributes.*"), key)
    return project_allowed(records, SAFE_SCHEMAS["members_safe"].names)


def cast_enrollment_dates(enrollment: DataFrame) -> DataFrame:
    """Parse the enrollment date columns, setting invalid values to null."""
    dates = {
        name: parse_declared_date(enrollment, name)
        for name in DATE_FIELDS["enrollment"]
    }
    return with_computed_once(enrollment, dates)


def filter_enrollment_with_valid_start(enrollment: DataFrame) -> DataFrame:
    """Parse dates and keep enrollments with a valid start. An invalid end date becomes open-ended."""
    return drop_incomplete(cast_enrollment_dates(enrollment), ["effective_date"])


def has_claim_status(*statuses: str) -> Column:
    """Check whether a claim's status exactly matches one of ``statuses``."""
    return F.col("claim_status").isin(*statuses)


def cast_claim_columns(claims: DataFrame) -> DataFrame:
    """Parse the claim date and paid amount, setting invalid values to null."""
    claim_date = parse_declared_date(claims, "claim_date")
    amount = coerce_number("paid_amount")
    return with_computed_once(claims, {"claim_date": claim_date, "paid_amount": amount})


def filter_parseable_claims(claims: DataFrame) -> DataFrame:
    """Return claims with a valid date and amount, whether or not their member is known.

    Intended for jobs that aggregate per member first and drop unmatched ids afterwards.
    """
    return drop_incomplete(cast_claim_columns(claims), ["claim_date", "paid_amount"])


def get_valid_enrollment(enrollment: DataFrame, member_lookup: DataFrame) -> DataFrame:
    """Return typed enrollments with a valid start date, joined to their member's columns.

    ``member_lookup`` has one row per known member id; unmatched enrollments are dropped.
    """
    return lookup_join(
        filter_enrollment_with_valid_start(enrollment),
        member_lookup,
        "member_id",
        sample_from=enrollment,
    )


def get_valid_claims(claims: DataFrame, member_lookup: DataFrame) -> DataFrame:
    """Like ``get_valid_enrollment``, for claims. The raw id, full date and pharmacy are retained."""
    return lookup_join(
        filter_parseable_claims(claims), member_lookup, "member_id", sample_from=claims
    )


def enrollment_safe(
    enrollment: DataFrame, tokens: DataFrame, key: TokenKey | None = None
) -> DataFrame:
    """Pseudonymise enrollments with a known member and valid start, keeping ``row_no`` for ordering.

    See ``pharmacy_claims_safe`` for ``key``.
    """
    if key is None or fits_broadcast(tokens):
        valid_df = get_valid_enrollment(enrollment, tokens)
    else:
        matched_df = semi_join_dense(
            enrollment, tokens.select("member_id"), "member_id"
        )
        valid_df = with_member_token(
            filter_enrollment_with_valid_start(matched_df), key
        )
    return project_allowed(valid_df, [*SAFE_SCHEMAS["enrollment_safe"].names, "row_no"])


def pharmacy_claims_safe(
    claims: DataFrame,
    tokens: DataFrame,
    keep: tuple[str, ...] = (),
    key: TokenKey | None = None,
    claimants: DataFrame | None = None,
) -> DataFrame:
    """Return the valid claims of known members, projected with ``to_safe_claims``.

    If ``tokens`` is too large to broadcast and its ``key`` is given, claims are semi-joined on
    member id and their tokens are recomputed map-side, which avoids shuffling the claims.
    ``claimants`` is an optional smaller table containing every member id in the claims.
    """
    if key is None or fits_broadcast(tokens):
        return to_safe_claims(get_valid_claims(claims, tokens), keep)
    matched_df = semi_join_dense(
        claims, tokens.select("member_id"), "member_id", keys_from=claimants
    )
    return to_safe_claims(
        with_member_token(filter_parseable_claims(matched_df), key), keep
    )


def to_safe_claims(valid_claims: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project typed, tokenized claims to the ``keep`` columns followed by the safe schema.

    The safe schema generalises dates to months and omits the member id and pharmacy.
    """
    generalised_columns = {
        "drug_class_category": F.col("drug_class"),
        "claim_month": month_bucket("claim_date"),
    }
    return project_allowed(valid_claims, keep + SAFE_CLAIM_COLUMNS, generalised_columns)
