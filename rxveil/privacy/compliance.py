"""A compliance score computed from the data rather than self-reported.

It is a management indicator with subjective weights, not evidence of legal compliance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.metrics import GovernanceMetrics
from rxveil.functions.amounts import or_zero, ratio
from rxveil.functions.identifiers import IDENTIFIER_PATTERNS, contains_identifier
from rxveil.insights.audit import BLOCKED
from rxveil.insights.routing import screen_questions
from rxveil.operators.relational import union_all
from rxveil.privacy.disclosure import PASSTHROUGH_COLUMNS, scan_for_identifiers
from rxveil.privacy.policy import (
    DEFAULT_POLICY,
    Policy,
    classify_columns,
    phi_pii_classification,
)
from rxveil.quality.checks import build_quality_summary
from rxveil.sources.tables import RawSources

OVERALL = "overall"
# Maximum points that each component contributes, out of 100.
COMPONENT_WEIGHTS = {
    "data_quality": 20,
    "policy_coverage": 20,
    "identifier_leaks": 25,
    "unsafe_requests_blocked": 25,
    "audit_log_hygiene": 10,
}


def compliance_score(
    sources: RawSources, audit_log: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a score from 0 to 100 per component, plus their weighted mean as 'overall'.

    Each score is a pass rate derived from the ``checked`` and ``failed`` counts, so it is
    independent of data volume. A component with nothing to check scores 100. Passing items are:

    - data_quality: source rows, minus one for each quality issue;
    - policy_coverage: non-empty source cells covered by a policy rule;
    - identifier_leaks: columns copied into safe tables that contain no SSN, phone or email;
    - unsafe_requests_blocked: logged requests with a blocklisted term or an identifier that
      were blocked;
    - audit_log_hygiene: audit events whose text contains no identifier.
    """
    classified = classify_columns(
        sources, phi_pii_classification(audit_log.sparkSession, policy)
    )
    unclassified_cells = F.when(F.isnull("action"), F.col("filled_cells"))
    leak_scan = scan_for_identifiers(sources, PASSTHROUGH_COLUMNS)
    has_identifier = F.greatest(
        *[
            contains_identifier("question_or_action", id_type)
            for id_type in IDENTIFIER_PATTERNS
        ]
    )
    events = screen_questions(audit_log, text="question_or_action").withColumn(
        "typed", has_identifier
    )
    is_unsafe = F.col("blocked") | F.col("typed")
    is_unsafe_allowed = is_unsafe & (F.col("allowed_or_blocked") != BLOCKED)
    component_counts = [
        _aggregate_components(
            build_quality_summary(sources),
            data_quality=(
                F.sum("row_count"),
                F.sum(F.least("issue_count", "row_count")),
            ),
        ),
        _aggregate_components(
            classified,
            policy_coverage=(F.sum("filled_cells"), F.sum(unclassified_cells)),
        ),
        _aggregate_components(
            leak_scan, identifier_leaks=(F.count("*"), F.count_if("leak_risk"))
        ),
        _aggregate_components(
            events,
            unsafe_requests_blocked=(
                F.count_if(is_unsafe),
                F.count_if(is_unsafe_allowed),
            ),
            audit_log_hygiene=(F.count("*"), F.count_if("typed")),
        ),
    ]
    score = 100 * (1 - or_zero(ratio("failed", "checked")))
    is_component_row = F.grouping("component") == 0
    return (
        union_all(component_counts)
        .rollup("component")
        .agg(
            F.sum("weight").alias("weight"),
            F.when(is_component_row, F.sum("checked")).alias("checked"),
            F.when(is_component_row, F.sum("failed")).alias("failed"),
            F.round(F.sum(score * F.col("weight")) / F.sum("weight"), 2).alias("score"),
        )
        .fillna(OVERALL, "component")
    )


def measure_governance(sources: RawSources, audit_log: DataFrame) -> GovernanceMetrics:
    """Compute the KPI row's blocked query count and compliance score from the data."""
    overall = (
        compliance_score(sources, audit_log)
        .where(F.col("component") == OVERALL)
        .first()
    )
    blocked_count = audit_log.where(F.col("allowed_or_blocked") == BLOCKED).count()
    return GovernanceMetrics(
        blocked_query_count=blocked_count, compliance_score=round(overall.score)
    )


def _aggregate_components(
    df: DataFrame, **components: tuple[Column, Column]
) -> DataFrame:
    """Return one row per component from its (checked, failed) aggregate expressions."""
    component_structs = [
        F.struct(
            F.lit(name).alias("component"),
            F.lit(COMPONENT_WEIGHTS[name]).alias("weight"),
            or_zero(checked).alias("checked"),
            or_zero(failed).alias("failed"),
        )
        for name, (checked, failed) in components.items()
    ]
    return df.agg(F.array(*component_structs).alias("rows")).select(F.inline("rows"))
