"""Streaming jobs that process user questions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rxveil.insights.usage import SESSIONS, merge_sessions, single_question_sessions
from rxveil.jobs.answer import QuestionDesk
from rxveil.schemas import (
    ANSWERS_SCHEMA,
    AUDIT_LOG_SCHEMA,
    LONG,
    TEXT,
    extend_schema,
    build_schema,
)
from rxveil.sources.batches import BatchLog, UpsertTable
from rxveil.sources.location import Location
from rxveil.sources.publication import Publication
from rxveil.streaming.runner import start

# Sessions with at least this many blocked questions are flagged as possible probing.
PROBING_THRESHOLD = 3


class AnswerStream:
    """Screens, answers and audits incoming questions using the latest publication.

    The audit log prepends ``question_id`` to the standard columns as a join key to the answers.
    """

    def __init__(self, publication: Publication, folder: str):
        root = Location(publication.spark, folder)
        self.folder = folder
        self.desk = QuestionDesk(
            publication,
            BatchLog(root / "answers", ANSWERS_SCHEMA),
            BatchLog(
                root / "audit_log",
                StructType([*build_schema(question_id=LONG), *AUDIT_LOG_SCHEMA]),
            ),
        )

    def start(self, questions: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        return start(questions, self.folder, self.desk.answer_batch, every)


class ProbingStream:
    """Flags sessions in which a user sent several blocked questions.

    All sessions are stored, one row each, because an arbitrarily late question can extend a
    session or merge two. Each micro-batch recomputes flagged sessions only for its own users.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        probing_threshold: int = PROBING_THRESHOLD,
    ):
        root = Location(spark, folder)
        self.folder = folder
        self.probing_from = probing_threshold
        self.sessions = UpsertTable(
            root / "sessions", SESSIONS, ["user_id"], merge_sessions
        )
        self._flagged = UpsertTable(
            root / "flagged_sessions",
            extend_schema(SESSIONS, batch=TEXT),
            ["user_id"],
            _keep_latest_batch,
        )

    def start(self, questions: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        return start(single_question_sessions(questions), self.folder, self._add, every)

    def flagged(self) -> DataFrame:
        """Return all sessions flagged so far, including open ones."""
        return self._flagged.read().drop("batch")

    def _add(self, batch_name: str, batch_df: DataFrame) -> None:
        self.sessions.upsert(batch_name, batch_df)
        merged_sessions = self.sessions.read(only=batch_df)
        flagged = merged_sessions.where(F.col("blocked_count") >= self.probing_from)
        self._flagged.upsert(batch_name, flagged.withColumn("batch", F.lit(batch_name)))


def _keep_latest_batch(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest batch per key. Sessions only grow, so it covers all earlier flags."""
    latest_batch = F.max("batch").over(Window.partitionBy(*keys))
    return (
        flagged.withColumn("latest", latest_batch)
        .where("batch = latest")
        .drop("latest")
    )
