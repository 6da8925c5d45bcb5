"""Pharmacy spend reports that supplement the published metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxveil.analytics import sketches, spend, timing
from rxveil.analytics.metrics import plan_per_member
from rxveil.functions.masking import TokenKey
from rxveil.models.forecast import forecast_class_spend
from rxveil.plans.defaults import DEMO_KEY, resolve_output_folder
from rxveil.privacy.safe_layer import (
    enrollment_safe,
    has_claim_status,
    build_token_mapping,
)
from rxveil.sources.formats import store
from rxveil.sources.tables import read_sources, read_table

DEMO_FORECAST_START = date(2025, 7, 1)


def _read_claims_and_members(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> tuple[DataFrame, DataFrame]:
    status_filter = None if status is None else has_claim_status(status)
    claims = read_table(spark, data_dir, "pharmacy_claims", where=status_filter)
    return claims, read_table(spark, data_dir, "members")


def drug_class_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per drug class, with trailing-quarter spend and growth rates.

    Growth is month over month and year over year by calendar month, and is null if the earlier
    spend was not positive.
    """
    return spend.drug_class_trend(*_read_claims_and_members(spark, data_dir))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spend cube over state, age band, drug class and month, including subtotals.

    A dashboard can drill down without reading claims. '*' marks a rolled-up dimension.
    """
    return spend.spend_cube(*_read_claims_and_members(spark, data_dir))


def top_drug_classes_by_plan(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Return the top three drug classes by spend for each plan."""
    sources = read_sources(spark, data_dir)
    tokens = build_token_mapping(sources.members, key)
    member_plans = plan_per_member(tokens, enrollment_safe(sources.enrollment, tokens))
    return spend.top_drug_classes(sources.pharmacy_claims, member_plans)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest-cost members' share of spend, by percentile.

    This shows how much spend a programme targeting the top few percent could address. No member
    is identified.
    """
    return spend.spend_concentration(*_read_claims_and_members(spark, data_dir))


def risk_band_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend per member by risk band and condition flag.

    If the risk scores are predictive, mean and median spend increase with the band.
    """
    return spend.risk_band_spend(*_read_claims_and_members(spark, data_dir))


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lag triangle of how each month's spend accumulates as late claims arrive.

    This shows how incomplete the latest months of a trend still are.
    """
    return timing.lag_triangle(*_read_claims_and_members(spark, data_dir))


def outstanding_spend_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incurred but not reported (IBNR) spend for each recent month."""
    return timing.outstanding_spend(*_read_claims_and_members(spark, data_dir))


def refill_gaps_by_drug_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refill intervals and the frequency of therapy lapses per drug class."""
    return timing.refill_gaps(*_read_claims_and_members(spark, data_dir, "Paid"))


def claim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid claims with unusually high amounts for their drug class.

    The outlier threshold is Q3 + 3 * IQR, using exact quartiles.
    """
    return spend.amount_outliers(*_read_claims_and_members(spark, data_dir, "Paid"))


def approx_paid_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of paid amounts per drug class."""
    return sketches.amount_quantiles(*_read_claims_and_members(spark, data_dir))


def approx_members_with_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a member sketch per month and drug class, and estimate all distinct counts from them.

    Exact distinct counts are not additive, but sketches can be merged and are accurate to within
    about two percent.
    """
    member_sketches = sketches.build_member_sketches(
        *_read_claims_and_members(spark, data_dir)
    )
    stored = store(
        member_sketches,
        resolve_output_folder(spark, out_dir) / "member_sketches.parquet",
    )
    return sketches.estimate_members(stored)


def forecast_drug_class_spend(
    spark: SparkSession, data_dir: str, first_month: date = DEMO_FORECAST_START
) -> DataFrame:
    """Forecast a quarter's monthly spend per drug class from prior data and compare to actuals."""
    return forecast_class_spend(*_read_claims_and_members(spark, data_dir), first_month)
