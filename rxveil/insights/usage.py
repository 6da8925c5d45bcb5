"""Usage analytics: frequent questions, routing accuracy and sessions that probe for PII."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxveil.functions.text import is_blank, normalize_text
from rxveil.insights.routing import route_questions, screen_questions
from rxveil.operators.relational import isin_integers
from rxveil.schemas import LONG, TIMESTAMP, build_schema
from rxveil.sources.scratch import checkpoint

SESSION_GAP = timedelta(minutes=30)
SESSIONS = build_schema(
    user_id=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    question_count=LONG,
    blocked_count=LONG,
)


def confusion_matrix(questions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return question counts and shares for each pair of reviewed and routed intents."""
    count = F.col("question_count")
    return (
        route_questions(questions)
        .select("question_id", F.col("intent").alias("routed_intent"))
        .join(labels.where(F.col("reviewed_intent") != ""), "question_id")
        .groupBy("reviewed_intent", "routed_intent")
        .agg(F.count("*").alias("question_count"))
        .withColumns(
            {
                f"share_of_{axis}": count
                / F.sum(count).over(Window.partitionBy(f"{axis}_intent"))
                for axis in ("reviewed", "routed")
            }
        )
    )


def find_frequent_questions(questions: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Count the normalized texts that make up at least ``1 / one_in_n`` of allowed questions.

    A heavy-hitter sketch yields a few hundred candidates with no false negatives. Only
    those are counted, so the long tail of one-off texts is never shuffled.
    """
    allowed_df = screen_questions(questions).where(
        ~F.col("blocked") & ~is_blank("question")
    )
    normalized_df = allowed_df.select(normalize_text("question").alias("wording"))
    hashed_df = normalized_df.withColumn("hash", F.xxhash64("wording"))
    (candidates,) = hashed_df.freqItems(["hash"], support=1 / (2 * one_in_n)).first()
    is_candidate = isin_integers("hash", candidates)
    counts_df = checkpoint(
        hashed_df.groupBy(F.when(is_candidate, F.col("wording")).alias("wording")).agg(
            F.count("*").alias("approx_count")
        )
    )
    total = counts_df.agg(F.sum("approx_count")).scalar()
    return counts_df.where(
        F.isnotnull("wording") & (F.col("approx_count") * one_in_n >= total)
    )


def single_question_sessions(questions: DataFrame) -> DataFrame:
    """Create one session per question with a non-null user ID, as input to ``merge_sessions``."""
    return screen_questions(questions.where(F.isnotnull("user_id"))).select(
        "user_id",
        F.col("asked_at").alias("first_at"),
        F.col("asked_at").alias("last_at"),
        F.lit(1).cast("long").alias("question_count"),
        F.col("blocked").cast("long").alias("blocked_count"),
    )


def merge_sessions(
    sessions: DataFrame, user: Sequence[str], pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each user's sessions that are separated by a gap of at most ``pause``.

    Sessions starting in the same ``pause``-sized time bucket always merge, so they are aggregated
    first. This limits skew from shared logins: the window gets a row per bucket, not per question.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("question_count").alias("question_count"),
        F.sum("blocked_count").alias("blocked_count"),
    ]
    start_seconds = F.expr("cast(first_at - TIMESTAMP_NTZ '0001-01-01' AS bigint)")
    window = Window.partitionBy(*user).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(*user, F.floor(start_seconds / pause.total_seconds()))
        .agg(*agg_exprs)
        .withColumn("after_pause", F.col("first_at") > prev_max_end + F.lit(pause))
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy(*user, "session")
        .agg(*agg_exprs)
        .drop("session")
    )
