"""Batch question classification and answering. Only watch list matching shuffles the questions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.text import or_empty
from rxveil.insights.catalog import CATALOG, SafeQuery
from rxveil.insights.headlines import metric_headlines
from rxveil.insights.routing import BLOCKED, route_questions
from rxveil.insights.watch_list import block_watch_list_matches
from rxveil.schemas import ANSWERS_SCHEMA

# Keep these values stable: audit log consumers filter on them.
DEFAULT_ROLE = "Executive"
CONFIDENCE = "High"
ALLOWED_REASON = "Mapped to predefined safe aggregate query."
ALLOWED_STATUS = "Allowed: aggregate-only executive-safe data"
BLOCKED_REASON = "Unsafe query terms detected."
BLOCKED_STATUS = "Blocked: potential PHI/PII/member-level request"
NO_SQL = "No SQL executed."
NO_TABLES = "None"

REFUSAL = (
    "This request was refused because it seems to be about identifiable people. "
    "Ask for totals by plan, age band or month instead."
)
AGGREGATE_NOTE = "This answer draws on published aggregates only."


def classify_questions(
    questions: DataFrame, watch_list: DataFrame | None = None
) -> DataFrame:
    """Return every answer column except the answer text, without reading any metrics.

    The user's role is recorded but does not affect the decision. A question that contains a
    ``term`` from ``watch_list`` is blocked in the same way as one that contains a block term.
    """
    routed_df = route_questions(questions)
    if watch_list is not None:
        routed_df = block_watch_list_matches(routed_df, watch_list)
    is_allowed = F.col("intent") != BLOCKED

    def lookup_catalog(
        getter: Callable[[SafeQuery], str], blocked_value: str
    ) -> Column:
        cases = [
            F.when(F.col("intent") == name, getter(q)) for name, q in CATALOG.items()
        ]
        return F.coalesce(*cases, F.lit(blocked_value))

    return routed_df.select(
        "question_id",
        F.col("asked_at").alias("timestamp"),
        F.coalesce(F.nullif("user_role", F.lit("")), F.lit(DEFAULT_ROLE)).alias(
            "user_role"
        ),
        or_empty("question").alias("question"),
        "intent",
        is_allowed.alias("allowed"),
        lookup_catalog(lambda query: query.sql, NO_SQL).alias("sql_used"),
        lookup_catalog(lambda query: ",".join(query.tables), NO_TABLES).alias(
            "tables_used"
        ),
        F.when(is_allowed, ALLOWED_STATUS)
        .otherwise(BLOCKED_STATUS)
        .alias("privacy_status"),
        F.lit(CONFIDENCE).alias("confidence"),
        F.when(is_allowed, ALLOWED_REASON).otherwise(BLOCKED_REASON).alias("reason"),
    )


def build_answer_texts(metrics: Mapping[str, DataFrame]) -> dict[str, str]:
    """Build the answer text for each of the five allowed intents from the published metrics."""
    headlines = metric_headlines(metrics).select("intent", "headline").collect()
    return {intent: f"{headline} {AGGREGATE_NOTE}" for intent, headline in headlines}


def answer_questions(
    questions: DataFrame,
    answer_texts: Mapping[str, str],
    watch_list: DataFrame | None = None,
) -> DataFrame:
    """Answer each question with its intent's text from ``build_answer_texts``, or a refusal."""
    cases = [
        F.when(F.col("intent") == intent, text) for intent, text in answer_texts.items()
    ]
    answer = F.coalesce(*cases, F.lit(REFUSAL))
    return (
        classify_questions(questions, watch_list)
        .withColumn("answer", answer)
        .select(*ANSWERS_SCHEMA.names)
    )
