"""Detection of known member IDs, SSNs and emails in free text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.identifiers import is_valid_ssn
from rxveil.functions.masking import TokenKey, salted_digest
from rxveil.functions.text import lower_words
from rxveil.insights.audit import BLOCKED
from rxveil.insights.routing import screen_questions
from rxveil.operators.joins import join_many_to_many, lookup_join
from rxveil.privacy.safe_layer import deduplicate_members, identified, with_member_token
from rxveil.sources.scratch import stage_as_parquet

# Matches a sequence of ID, SSN or email characters, excluding leading and trailing dots.
IDENTIFIER_WORD = "[A-Za-z0-9_%+@-](?:[A-Za-z0-9._%+@-]*[A-Za-z0-9_%+@-])?"
MAX_SIGNATURE_LENGTH = 255


def find_member_mentions(
    questions: DataFrame, members: DataFrame, key: TokenKey
) -> DataFrame:
    """Return one row per question, mentioned member and matching identifier type."""
    screened_df = screen_questions(questions).select(
        "question_id", "blocked", "question"
    )
    ids_df = stage_as_parquet(_hash_identifiers(members, key), "identifiers")
    candidates_df = _extract_candidate_digests(screened_df, "question", ids_df, key)
    joined_df = join_many_to_many(
        candidates_df, ids_df, ["digest"], "question_id", "member_row_no"
    )
    return joined_df.select(
        "question_id", "member_row_no", "kind", "member_token", "blocked"
    )


def requests_about_members(
    audit_log: DataFrame, members: DataFrame, key: TokenKey
) -> DataFrame:
    """Return total and unblocked request counts and first and last times per mentioned member.

    Use this when a member asks whether anyone has looked them up. A shared identifier, including
    a placeholder value, matches every member who has it. A request counts once per member, even
    if it mentions several of their identifiers.

    Requests are never joined directly to members. Each member's identifiers are ranked by
    descending mention frequency, and each counts only the requests that mention it and no
    higher-ranked identifier. Members who share a placeholder therefore reuse one aggregate.
    """
    events_df = audit_log.select(
        F.monotonically_increasing_id().alias("event_no"),
        "timestamp",
        (F.col("allowed_or_blocked") != BLOCKED).alias("got_through"),
        "question_or_action",
    )
    ids_df = stage_as_parquet(_hash_identifiers(members, key), "identifiers")
    grouped_df = (
        _extract_candidate_digests(events_df, "question_or_action", ids_df, key)
        .groupBy("event_no", "timestamp", "got_through")
        .agg(F.sort_array(F.collect_list("digest")).alias("quotes"))
        .groupBy("quotes")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("got_through").alias("unblocked_count"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )
    requests_df = stage_as_parquet(
        grouped_df.withColumn("digest", F.explode("quotes")), "requests"
    )
    rarity_df = requests_df.groupBy("digest").agg((-F.count("*")).alias("rarity"))
    ranked_df = (
        lookup_join(ids_df, rarity_df, "digest", spread="member_row_no")
        .groupBy("member_row_no", "member_token")
        .agg(
            F.sort_array(F.collect_list(F.struct("rarity", "digest")))["digest"].alias(
                "held"
            )
        )
        .select("*", F.posexplode("held").alias("rank", "digest"))
        .withColumn("before", F.slice("held", 1, F.col("rank")))
    )
    ranked_df = stage_as_parquet(ranked_df.drop("held", "rank"), "ranked")

    agg_exprs = [
        *[F.sum(name).alias(name) for name in ("request_count", "unblocked_count")],
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    counts_df = (
        lookup_join(
            requests_df,
            ranked_df.select("digest", "before").distinct(),
            "digest",
            spread="quotes",
        )
        .where(~F.arrays_overlap("quotes", "before"))
        .groupBy("digest", "before")
        .agg(*agg_exprs)
    )
    joined_df = lookup_join(
        ranked_df, counts_df, ["digest", "before"], spread="member_row_no"
    )
    return joined_df.groupBy("member_row_no", "member_token").agg(*agg_exprs)


def _extract_candidate_digests(
    df: DataFrame, text_col: str, identifiers: DataFrame, key: TokenKey
) -> DataFrame:
    """Explode ``text_col`` into a ``digest`` per distinct candidate word, keeping other columns.

    Words are prefiltered to those whose signature matches a known identifier's, which removes
    nearly all ordinary text. There are at most 4 * 256 signatures, so they are safe to broadcast.
    """
    signatures_df = F.broadcast(identifiers.select("outline").distinct())
    words = F.explode(F.array_distinct(lower_words(text_col, IDENTIFIER_WORD)))
    candidates_df = (
        df.withColumn("word", words)
        .join(signatures_df, _word_signature() == F.col("outline"), "left_semi")
        .withColumn("digest", salted_digest("word", key))
    )
    return stage_as_parquet(candidates_df.drop(text_col, "word"), "quoted")


def _hash_identifiers(members: DataFrame, key: TokenKey) -> DataFrame:
    """Replace member identifiers with salted digests, since matching only needs equality."""
    id_columns = {
        "member_id": F.col("member_id"),
        "ssn": F.when(is_valid_ssn("ssn"), F.col("ssn")),
        "email": F.when(F.col("email").contains("@"), F.col("email")),
    }
    ids_by_type = F.map_from_arrays(
        F.lit(list(id_columns)), F.array(*id_columns.values())
    )
    return (
        with_member_token(deduplicate_members(identified(members)), key)
        .select("row_no", "member_token", F.explode(ids_by_type).alias("kind", "word"))
        .where(F.col("word").rlike(rf"\A{IDENTIFIER_WORD}\z"))
        .select(
            F.col("row_no").alias("member_row_no"),
            "member_token",
            "kind",
            _word_signature().alias("outline"),
            salted_digest(F.lower("word"), key).alias("digest"),
        )
    )


def _word_signature() -> Column:
    word = F.col("word")
    length = F.least(F.length(word), F.lit(MAX_SIGNATURE_LENGTH))
    ends_in_digit = F.substring(word, -1, 1).between("0", "9")
    return 4 * length + 2 * ends_in_digit.cast("int") + word.contains("@").cast("int")
