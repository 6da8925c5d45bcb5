"""Reports for screening, routing, answering and auditing questions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxveil.functions.masking import TokenKey
from rxveil.functions.months import month_bucket
from rxveil.insights import (
    audit,
    catalog,
    headlines,
    mentions,
    routing,
    screen_review,
    usage,
)
from rxveil.insights.catalog import ANSWERABLE_METRICS
from rxveil.insights.watch_list import member_names, screen_by_watch_list
from rxveil.jobs.answer import QuestionDesk, log_decisions, import_audit_history
from rxveil.models.intent import predict_intents
from rxveil.plans.defaults import (
    DEMO_KEY,
    DEMO_RUN_TIME,
    resolve_output_folder,
    publish_tables,
)
from rxveil.privacy.safe_layer import SafeLayer, build_safe_layer
from rxveil.session import map_concurrently, run_concurrently
from rxveil.sources.proofs import verify_proofs, with_proofs
from rxveil.sources.publication import Publication
from rxveil.sources.scratch import create_scratch_folder, stage_as_parquet
from rxveil.sources.seals import SealedLog
from rxveil.sources.tables import read_sources, read_table


def screen_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each question is blocked and which blocklist terms it matched.

    A question is blocked if its lower-cased text contains a term for personal or member-level
    data.
    """
    screened_df = routing.screen_questions(read_table(spark, data_dir, "questions"))
    return screened_df.select("question_id", "blocked", "matched_terms")


def screen_for_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member full names per question and flag questions that only a name would block.

    A request can target an individual without using any blocklist term. Names are not returned.
    """
    names_df = member_names(read_table(spark, data_dir, "members"))
    return screen_by_watch_list(read_table(spark, data_dir, "questions"), names_df)


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an intent to each question using the keyword rules.

    Blocking takes precedence, then the first matching rule applies. The summary is the fallback.
    """
    routed_df = routing.route_questions(read_table(spark, data_dir, "questions"))
    return routed_df.select("question_id", "intent")


def run_safe_queries(
    spark: SparkSession,
    data_dir: str,
    key: TokenKey = DEMO_KEY,
    run_time: datetime = DEMO_RUN_TIME,
) -> DataFrame:
    """Run all five approved queries against the safe tables.

    Results are in long format (one row per query, result row and measure) so they share a schema.
    """
    tables = build_safe_layer(read_sources(spark, data_dir), key)
    staged_layer = SafeLayer(
        *map_concurrently(spark, lambda df: stage_as_parquet(df, "safe"), tables)
    )
    return catalog.run_catalog(catalog.safe_views(staged_layer, run_time))


def metric_headlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: TokenKey = DEMO_KEY,
    run_time: datetime = DEMO_RUN_TIME,
) -> DataFrame:
    """Publish the metrics and generate a one-sentence headline per intent.

    Each headline describes the metric's top or latest row and is used to answer allowed questions.
    """
    folder = resolve_output_folder(spark, out_dir)
    publication = publish_tables(
        spark, data_dir, folder, ANSWERABLE_METRICS, key, run_time
    )
    return headlines.metric_headlines(
        {name: publication.read(name) for name in ANSWERABLE_METRICS}
    )


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: TokenKey = DEMO_KEY,
    run_time: datetime = DEMO_RUN_TIME,
) -> DataFrame:
    """Publish the metrics, then answer or refuse each question and record it in the audit log.

    Answers cannot contain member-level data, because only five aggregate tables are read.
    """
    folder = resolve_output_folder(spark, out_dir)
    service = QuestionDesk(
        publish_tables(spark, data_dir, folder, ANSWERABLE_METRICS, key, run_time)
    )
    service.answer_waiting(read_table(spark, data_dir, "questions"))
    return service.answers.read()


def audit_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the audit history, append the decision for each question, and return the log.

    The log is append-only. Rerunning with the same ``out_dir`` adds only new questions and
    new history events.
    """
    publication = Publication(
        spark, (resolve_output_folder(spark, out_dir) / "audit").path
    )
    run_concurrently(
        spark,
        lambda: import_audit_history(
            read_table(spark, data_dir, "audit_history"), publication
        ),
        lambda: log_decisions(read_table(spark, data_dir, "questions"), publication),
    )
    return publication.audit_log.read()


def blocked_request_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal the audit history by month and extract each blocked request with its inclusion proof.

    A verifier who has only the seals can check these events without seeing any others.
    """
    folder = create_scratch_folder(spark, "audit")
    log = SealedLog(folder / "log", folder / "seals")
    events_df = audit.history_events(read_table(spark, data_dir, "audit_history"))
    log.append("history", events_df, period=month_bucket("timestamp"))
    blocked_df = with_proofs(log.read().where("allowed_or_blocked = 'Blocked'"), log)
    return verify_proofs(blocked_df, log.seals.read())


def audit_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full audit history, newest first, with a position for pagination.

    Timestamp ties are broken by the remaining columns, so pagination is stable.
    """
    return audit.sort_newest_first(
        audit.history_events(read_table(spark, data_dir, "audit_history"))
    )


def audit_activity_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise requests, blocked requests and tables accessed per month and role."""
    history_df = read_table(spark, data_dir, "audit_history")
    return audit.activity_by_role(audit.history_events(history_df))


def audit_rule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged decisions that would change under the current blocklist.

    Use this to assess a blocklist change before or after it is made.
    """
    return audit.replay_block_terms(read_table(spark, data_dir, "audit_history"))


def routing_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the keyword router's intents against the labelled intents.

    It shows which questions are misrouted, incorrectly blocked or incorrectly allowed.
    """
    labels_df = read_table(spark, data_dir, "question_reviews")
    return usage.confusion_matrix(read_table(spark, data_dir, "questions"), labels_df)


def block_term_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total blocks, sole-match blocks and the share of false positives per blocklist term.

    A term that is never the sole match can be removed. Narrow terms with mostly false positives.
    """
    labels_df = read_table(spark, data_dir, "question_reviews")
    return screen_review.term_effectiveness(
        read_table(spark, data_dir, "questions"), labels_df
    )


def screen_evasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions that evaded screening with an obfuscated blocklist term, and who asked them.

    Detects full-width letters, invisible characters, unusual whitespace and spellings like 'S S N'.
    """
    return screen_review.find_evasions(read_table(spark, data_dir, "questions"))


def learn_question_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each question's intent with a model trained on the labelled questions.

    Every fifth labelled question is held out as 'test' for model evaluation.
    """
    labels_df = read_table(spark, data_dir, "question_reviews")
    return predict_intents(read_table(spark, data_dir, "questions"), labels_df)


def questions_naming_members(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Find questions containing a real member's id, SSN or email, and whether they were blocked.

    Keyword screening misses many of these. The identifier itself is not returned.
    """
    members_df = read_table(spark, data_dir, "members")
    return mentions.find_member_mentions(
        read_table(spark, data_dir, "questions"), members_df, key
    )


def requests_about_members(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Summarise the logged requests that mention each member and how many were not blocked.

    A shared identifier, such as a placeholder SSN, counts as a mention of every member who has it.
    """
    audit_log_df = audit.history_events(read_table(spark, data_dir, "audit_history"))
    return mentions.requests_about_members(
        audit_log_df, read_table(spark, data_dir, "members"), key
    )


def approx_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find question texts that account for at least 0.5% of allowed questions.

    These are candidates for new dashboard views. Case and whitespace differences are ignored.
    """
    return usage.find_frequent_questions(read_table(spark, data_dir, "questions"))
