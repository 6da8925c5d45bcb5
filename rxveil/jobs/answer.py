"""Answer questions from a completed publication and log one audit event per question."""

from datetime import datetime

from pyspark.sql import DataFrame

from rxveil.functions.masking import TokenKey
from rxveil.insights.answers import (
    answer_questions,
    build_answer_texts,
    classify_questions,
)
from rxveil.insights.audit import history_events, question_events
from rxveil.insights.catalog import ANSWERABLE_METRICS
from rxveil.jobs.publish import publish_files
from rxveil.schemas import ANSWERS_SCHEMA, AUDIT_LOG_SCHEMA, LONG, extend_schema
from rxveil.sources.batches import BatchLog
from rxveil.sources.publication import Publication

DECISIONS = extend_schema(AUDIT_LOG_SCHEMA, question_id=LONG)


class QuestionDesk:
    """Stores answers and their audit events. Reads published metrics, never row-level data.

    Answers are written first, and audit events are derived from the stored answers under the
    same batch name. The next call therefore recovers from a failure between the two writes.

    Questions that contain a ``term`` from ``watch_list``, such as a member's name, are also blocked.
    """

    def __init__(
        self,
        publication: Publication,
        answers: BatchLog | None = None,
        audit_log: BatchLog | None = None,
        watch_list: DataFrame | None = None,
    ):
        self.publication = publication
        self.watch_list = watch_list
        self.answers = answers or BatchLog(
            publication.folder / "answers.parquet", ANSWERS_SCHEMA
        )
        self.audit_log = audit_log or publication.audit_log
        self._texts: dict[str, str] = {}
        self._texts_manifest: dict | None = None

    def answer_waiting(self, questions: DataFrame) -> DataFrame:
        """Answer the questions whose id has no stored answer yet, and return the new answers."""
        self.publication.manifest()
        stored_batches = self.answers.batches()
        for batch in sorted(set(stored_batches) - set(self.audit_log.batches())):
            self._audit(batch)
        if stored_batches:
            questions = questions.join(
                self.answers.read(stored_batches), "question_id", "left_anti"
            )
        if questions.isEmpty():
            return self.answers.read([])
        return self.answer_batch(f"questions-{len(stored_batches) + 1:09d}", questions)

    def answer_batch(self, batch: str, questions: DataFrame) -> DataFrame:
        """Answer and audit a batch of questions. Idempotent per batch name."""
        if batch not in self.answers:
            answers = answer_questions(
                questions, self._current_texts(), self.watch_list
            )
            self.answers.append(batch, answers)
        self._audit(batch)
        return self.answers.read([batch])

    def _audit(self, batch: str) -> None:
        self.audit_log.append(batch, question_events(self.answers.read([batch])))

    def _current_texts(self) -> dict[str, str]:
        """Return the five cached answer texts, refreshed only after a new publication completes."""
        if self._texts and self.publication.unfinished_job():
            return self._texts
        manifest = self.publication.manifest()
        if manifest != self._texts_manifest:
            metrics = {name: self.publication.read(name) for name in ANSWERABLE_METRICS}
            self._texts, self._texts_manifest = build_answer_texts(metrics), manifest
        return self._texts


def log_decisions(questions: DataFrame, publication: Publication) -> None:
    """Append one audit event for each question whose id has none yet. Requires no metrics.

    The audit log has no question ids, so events are first stored with their ids, as answers are.
    """
    decisions = BatchLog(publication.folder / "decisions.parquet", DECISIONS)
    audit_log = publication.audit_log
    stored_batches = decisions.batches()
    if stored_batches:
        questions = questions.join(
            decisions.read(stored_batches), "question_id", "left_anti"
        )
    if not stored_batches or not questions.isEmpty():
        decisions.append(
            f"decisions-{len(stored_batches) + 1:09d}",
            question_events(classify_questions(questions)),
        )
    for batch in sorted(set(decisions.batches()) - set(audit_log.batches())):
        audit_log.append(batch, decisions.read([batch]))


def import_audit_history(history: DataFrame, publication: Publication) -> None:
    """Append legacy audit events that have not been imported yet, preserving duplicate counts."""
    audit_log = publication.audit_log
    events = history_events(history)
    imported_batches = [
        batch for batch in audit_log.batches() if batch.startswith("history")
    ]
    if imported_batches:
        events = events.exceptAll(
            audit_log.read(imported_batches).select(*AUDIT_LOG_SCHEMA.names)
        )
    if not imported_batches or not events.isEmpty():
        audit_log.append(f"history-{len(imported_batches) + 1:09d}", events)


def answer_and_audit(
    questions: DataFrame, output_dir: str, watch_list: DataFrame | None = None
) -> DataFrame:
    """Answer and audit pending questions from a published folder, and return the new answers."""
    publication = Publication.open(questions.sparkSession, output_dir)
    return QuestionDesk(publication, watch_list=watch_list).answer_waiting(questions)


def publish_and_answer(
    source_dir: str,
    questions: DataFrame,
    output_dir: str,
    key: TokenKey,
    run_time: datetime,
    **options,
) -> QuestionDesk:
    """Publish the source files, then answer and audit the questions.

    ``options`` are passed to ``publish_files``. If interrupted, rerun with the same arguments.
    """
    spark = questions.sparkSession
    service = QuestionDesk(
        publish_files(spark, source_dir, output_dir, key, run_time, **options)
    )
    service.answer_waiting(questions)
    return service
