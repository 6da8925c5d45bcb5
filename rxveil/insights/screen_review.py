"""Block term evaluation: per-term effectiveness and evasion detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.amounts import ratio
from rxveil.functions.text import ColumnOrName, normalize_text
from rxveil.insights.routing import BLOCK_TERMS, BLOCKED, screen_questions
from rxveil.operators.relational import sum_by, with_computed_once
from rxveil.sources.tables import with_zero_rows

VISIBLE_ASCII = range(0x21, 0x7F)
FULL_WIDTH_OFFSET = 0xFEE0


def term_effectiveness(
    questions: DataFrame, labels: DataFrame, terms: Sequence[str] = BLOCK_TERMS
) -> DataFrame:
    """Count each term's total blocks, blocks where it is the only match, and false positives.

    A false positive (``needless_count``) is a blocked question labelled with an allowed intent.
    """
    is_labelled = F.col("reviewed_intent") != ""
    conditions = {
        "blocked_count": F.lit(True),
        "only_reason_count": F.size("matched_terms") == 1,
        "labelled_count": is_labelled,
        "needless_count": is_labelled & (F.col("reviewed_intent") != BLOCKED),
    }
    counts_df = (
        screen_questions(questions, terms)
        .select(
            "question_id", "matched_terms", F.explode("matched_terms").alias("term")
        )
        .join(labels, "question_id", "left")
        .groupBy("term")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    all_terms_df = sum_by(with_zero_rows(counts_df, zip(terms)), ["term"])
    return all_terms_df.withColumn(
        "needless_share", ratio("needless_count", "labelled_count")
    )


def find_evasions(
    questions: DataFrame, terms: Sequence[str] = BLOCK_TERMS
) -> DataFrame:
    """Return questions that pass screening only because a block term is obfuscated."""
    allowed_df = screen_questions(questions, terms).where(~F.col("blocked"))
    deobfuscated_df = with_computed_once(
        allowed_df, {"question": deobfuscate("question")}
    )
    return (
        screen_questions(deobfuscated_df, terms)
        .where("blocked")
        .select(
            "question_id", "user_id", F.col("matched_terms").alias("disguised_terms")
        )
    )


def deobfuscate(text: ColumnOrName) -> Column:
    """Normalize full-width forms, invisible characters, whitespace and spaced letters ('S S N')."""
    full_width_chars = "".join(chr(code + FULL_WIDTH_OFFSET) for code in VISIBLE_ASCII)
    half_width_text = F.translate(
        text, full_width_chars, "".join(map(chr, VISIBLE_ASCII))
    )
    normalized = normalize_text(F.regexp_replace(half_width_text, r"\p{Cf}", ""))
    return F.regexp_replace(
        normalized, r"[ .-](?<=(?<![a-z])[a-z].)(?=[a-z](?![a-z]))", ""
    )
