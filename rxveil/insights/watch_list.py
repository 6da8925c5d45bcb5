"""Screen questions against a watch list of any size, such as all member names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxveil.functions.amounts import or_zero
from rxveil.functions.text import normalize_text
from rxveil.insights.routing import BLOCKED, screen_questions
from rxveil.operators.joins import lookup_join
from rxveil.operators.substrings import find_terms
from rxveil.sources.scratch import stage_as_parquet


def member_names(members: DataFrame) -> DataFrame:
    """Return normalized member names as ``term``, excluding single words as too common."""
    names = members.select(normalize_text("member_name").alias("term"))
    return names.where(F.col("term").contains(" "))


def screen_by_watch_list(questions: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``term_count``, ``first_position`` and ``newly_blocked`` per ``question_id``.

    Terms match as substrings after normalizing case and whitespace on both sides. The position is a
    1-based code point offset into the normalized question. A question is newly blocked if it matches
    the watch list but no fixed block term. Terms are not returned, as the list may be sensitive.
    """
    screened = screen_questions(questions).withColumn(
        "text", normalize_text("question")
    )
    texts = stage_as_parquet(
        screened.selectExpr("question_id AS text_id", "text", "blocked"), "questions"
    )
    matches = (
        find_terms(texts, _normalize_terms(terms))
        .groupBy("text_id")
        .agg(
            F.count_distinct("term").alias("term_count"), F.min("start").alias("start")
        )
    )
    prefix = F.substring(
        F.col("text").cast("binary"), F.lit(1), F.col("start") - 1
    ).cast("string")
    return texts.join(stage_as_parquet(matches, "matches"), "text_id", "left").select(
        F.col("text_id").alias("question_id"),
        or_zero("term_count").alias("term_count"),
        (F.length(prefix) + 1).alias("first_position"),
        (F.isnotnull("start") & ~F.col("blocked")).alias("newly_blocked"),
    )


def block_watch_list_matches(routed: DataFrame, terms: DataFrame) -> DataFrame:
    """Set ``intent`` to blocked for routed questions that contain a watch list term.

    Question texts are deduplicated first, so each distinct text is searched only once.
    """
    normalized_text = normalize_text("question")
    keyed = routed.withColumn("text_id", F.unhex(F.sha2(normalized_text, 224)))
    texts = stage_as_parquet(
        keyed.select("text_id", normalized_text.alias("text")).distinct(), "wordings"
    )
    matches = find_terms(texts, _normalize_terms(terms)).select(
        "text_id", F.lit(BLOCKED).alias("verdict")
    )
    joined = lookup_join(
        keyed,
        stage_as_parquet(matches.distinct(), "listed"),
        "text_id",
        "left",
        "question_id",
    )
    return joined.withColumn("intent", F.coalesce("verdict", "intent")).select(
        *routed.columns
    )


def _normalize_terms(terms: DataFrame) -> DataFrame:
    return terms.select(normalize_text("term").alias("term"))
