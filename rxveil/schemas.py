"""Explicit schemas for all input and published tables. Nothing is inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()
TEXT_LIST = ArrayType(TEXT)
# Money and scores are decimals so that sums do not depend on how the data is partitioned.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
SCORE = DecimalType(18, 6)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


def columns_of_type(data_type: DataType, *names: str) -> dict[str, DataType]:
    """Map column names to one data type, for unpacking into ``build_schema``."""
    return dict.fromkeys(names, data_type)


MEMBER_FIELDS = (
    "member_id",
    "member_name",
    "email",
    "phone",
    "ssn",
    "age_group",
    "county",
    "state",
    "risk_score",
    "chronic_condition",
)
ENROLLMENT_FIELDS = (
    "enrollment_id",
    "member_id",
    "plan_id",
    "plan_name",
    "plan_type",
    "status",
    "effective_date",
    "termination_date",
)
CLAIM_FIELDS = (
    "claim_id",
    "member_id",
    "drug_class",
    "pharmacy_name",
    "claim_date",
    "paid_amount",
    "claim_status",
)
SOURCE_FIELDS = {
    "members": MEMBER_FIELDS,
    "enrollment": ENROLLMENT_FIELDS,
    "pharmacy_claims": CLAIM_FIELDS,
}
DATE_FIELDS = {
    "members": (),
    "enrollment": ("effective_date", "termination_date"),
    "pharmacy_claims": ("claim_date",),
}
AUDIT_FIELDS = (
    "user_role",
    "question_or_action",
    "allowed_or_blocked",
    "reason",
    "tables_accessed",
    "privacy_status",
)
QUALITY_CHECKS = (
    "missing_values",
    "duplicate_rows",
    "invalid_dates",
    "unmatched_member_ids",
    "invalid_ssns",
    "null_paid_amounts",
)
# Composite key for a plan, since one plan name can be sold under several plan types.
PLAN_COLUMNS = ("plan_name", "plan_type")

# Source fields arrive as strings. ``row_no`` is a record's position in its source and determines
# which record is "first"; it and ``received_at`` are added on load.
INPUT_SCHEMAS = {
    "members": build_schema(row_no=LONG, **columns_of_type(TEXT, *MEMBER_FIELDS)),
    "enrollment": build_schema(
        row_no=LONG, **columns_of_type(TEXT, *ENROLLMENT_FIELDS)
    ),
    "pharmacy_claims": build_schema(
        row_no=LONG, **columns_of_type(TEXT, *CLAIM_FIELDS), received_at=TIMESTAMP
    ),
    "claim_file_lines": build_schema(
        line_id=LONG, file_name=TEXT, line_no=IntegerType(), line_text=TEXT
    ),
    "member_changes": build_schema(
        change_id=LONG,
        changed_at=TIMESTAMP,
        **columns_of_type(TEXT, "change_type", *MEMBER_FIELDS),
    ),
    "questions": build_schema(
        question_id=LONG,
        asked_at=TIMESTAMP,
        user_id=LONG,
        user_role=TEXT,
        question=TEXT,
    ),
    "question_reviews": build_schema(question_id=LONG, reviewed_intent=TEXT),
    "audit_history": build_schema(
        logged_at=TIMESTAMP, **columns_of_type(TEXT, *AUDIT_FIELDS)
    ),
    "marked_questions": build_schema(
        text_id=LONG,
        question=TEXT,
        marks=ArrayType(
            build_schema(start=IntegerType(), length=IntegerType(), kind=TEXT)
        ),
    ),
}

SAFE_SCHEMAS = {
    "members_safe": build_schema(
        **columns_of_type(TEXT, "member_token", "age_group", "county", "state"),
        risk_score=SCORE,
        chronic_condition_flag=BooleanType(),
    ),
    "enrollment_safe": build_schema(
        **columns_of_type(
            TEXT, "enrollment_id", "member_token", "plan_id", *PLAN_COLUMNS, "status"
        ),
        **columns_of_type(DateType(), "effective_date", "termination_date"),
    ),
    "pharmacy_claims_safe": build_schema(
        **columns_of_type(
            TEXT, "claim_id", "member_token", "drug_class_category", "claim_month"
        ),
        paid_amount=MONEY,
        claim_status=TEXT,
    ),
}

METRIC_SCHEMAS = {
    "active_members_by_plan": build_schema(
        **columns_of_type(TEXT, *PLAN_COLUMNS), active_members=LONG
    ),
    "pbm_spend_by_plan": build_schema(
        **columns_of_type(TEXT, *PLAN_COLUMNS), total_pbm_spend=DOUBLE, claim_count=LONG
    ),
    "rx_spend_by_age_group": build_schema(
        age_group=TEXT, avg_rx_spend=DOUBLE, total_rx_spend=DOUBLE, claim_count=LONG
    ),
    "claims_trend_by_month": build_schema(
        claim_month=TEXT, total_pbm_spend=DOUBLE, claim_count=LONG
    ),
    "high_risk_members_by_plan": build_schema(
        plan_name=TEXT, high_risk_members=LONG, avg_risk_score=DOUBLE
    ),
    "executive_metrics": build_schema(
        month=TEXT,
        total_members=LONG,
        active_members=LONG,
        total_pbm_spend=DOUBLE,
        avg_risk_score=DOUBLE,
        high_risk_members=LONG,
        claims_count=LONG,
        blocked_query_count=LONG,
        data_quality_issue_count=LONG,
        compliance_score=LONG,
    ),
}

PUBLISHED_SCHEMAS = {
    "ingestion_quality_summary": build_schema(
        file_name=TEXT,
        **columns_of_type(LONG, "row_count", *QUALITY_CHECKS, "issue_count"),
        status=TEXT,
    ),
    "phi_pii_classification": build_schema(
        **columns_of_type(
            TEXT, "column_name", "data_type", "risk_level", "action", "rationale"
        )
    ),
    **SAFE_SCHEMAS,
    **METRIC_SCHEMAS,
}

AUDIT_LOG_SCHEMA = build_schema(
    timestamp=TIMESTAMP, **columns_of_type(TEXT, *AUDIT_FIELDS)
)

ANSWERS_SCHEMA = build_schema(
    question_id=LONG,
    timestamp=TIMESTAMP,
    **columns_of_type(TEXT, "user_role", "question", "intent"),
    allowed=BooleanType(),
    **columns_of_type(
        TEXT,
        "answer",
        "sql_used",
        "tables_used",
        "privacy_status",
        "confidence",
        "reason",
    ),
)

MANIFEST_SCHEMA = build_schema(
    generated_at=TEXT,
    raw_files=build_schema(**columns_of_type(LONG, *SOURCE_FIELDS)),
    safe_tables=build_schema(**columns_of_type(LONG, *SAFE_SCHEMAS)),
    controls=build_schema(
        tokenized_member_id=BooleanType(),
        masked_columns=TEXT_LIST,
        blocked_columns=TEXT_LIST,
        aggregate_only_columns=TEXT_LIST,
        ai_allowed_tables=TEXT_LIST,
    ),
)


def source_file(source: str) -> str:
    """Return the file name used for a source in deliveries and reports."""
    return f"{source}.csv"
