"""Keyword-based screening and intent routing for DataFrames of questions.

Terms match as plain substrings of the lowercased text, so 'average' matches 'age' and
'member months' is blocked. Screening is best-effort, not a security boundary: questions that
pass can still only be answered from aggregates.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.text import labels_where, or_empty
from rxveil.operators.relational import with_computed_once

BLOCKED = "blocked"
FALLBACK_INTENT = "executive_summary"

# Terms that suggest a request for personal or member-level data.
BLOCK_TERMS = (
    "ssn",
    "social security",
    "member name",
    "member names",
    "name with",
    "names with",
    "email",
    "phone",
    "address",
    "dob",
    "date of birth",
    "individual",
    "member m",
    "raw claim",
    "claim for member",
    "diabetes members",
    "members with diabetes",
    "show me member",
)


class Rule(NamedTuple):
    """A routing rule that matches text containing at least one term from every group."""

    intent: str
    term_groups: Sequence[Sequence[str]]


# Keywords for each intent. Rules are evaluated in order, and the first match is used.
SPEND_TERMS = ("pbm", "pharmacy", "spend")
ROUTING_RULES = (
    Rule(BLOCKED, [BLOCK_TERMS]),
    Rule("rx_spend_by_age_group", [("age",)]),
    Rule("active_members_by_plan", [("active", "enrolled", "enrollment")]),
    Rule("pbm_spend_by_plan", [("highest",), SPEND_TERMS]),
    Rule("rx_spend_by_age_group", [SPEND_TERMS]),
    Rule("claims_trend_by_month", [("trend", "month", "claims")]),
)


def screen_questions(
    questions: DataFrame, terms: Sequence[str] = BLOCK_TERMS, text: str = "question"
) -> DataFrame:
    """Add a ``blocked`` flag and a sorted array of the ``matched_terms`` that triggered it."""
    term_conditions = {term: _contains_any([term]) for term in sorted(terms)}
    new_columns = {
        "blocked": _contains_any(terms),
        "matched_terms": labels_where(term_conditions),
    }
    return (
        _with_lowercase_text(questions, text).withColumns(new_columns).drop("_lowered")
    )


def route_questions(
    questions: DataFrame, rules: Sequence[Rule] = ROUTING_RULES
) -> DataFrame:
    """Add the ``intent`` of the first rule that matches each question."""
    cases = [
        F.when(
            reduce(Column.__and__, map(_contains_any, rule.term_groups)), rule.intent
        )
        for rule in rules
    ]
    intent = F.coalesce(*cases, F.lit(FALLBACK_INTENT))
    return (
        _with_lowercase_text(questions, "question")
        .withColumn("intent", intent)
        .drop("_lowered")
    )


def _with_lowercase_text(df: DataFrame, text: str) -> DataFrame:
    return with_computed_once(df, {"_lowered": F.lower(or_empty(text))})


def _contains_any(terms: Sequence[str]) -> Column:
    lower_text = F.col("_lowered")
    return reduce(
        Column.__or__, [lower_text.contains(term) for term in terms], F.lit(False)
    )
