"""Remove lines shared by many documents, using LSM-style sorted runs of line hashes.

Each batch of documents adds one run of sorted line hashes and their document frequencies. A
sort-merge anti-join first drops hashes that earlier runs already show to be frequent. Once a level
has enough runs, they are compacted into one run at the next level, so each hash is rewritten only
a logarithmic number of times and earlier texts are never reread.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from rxveil.functions.binding import let
from rxveil.llm.corpus import SPACES, document_texts
from rxveil.operators.joins import lookup_join
from rxveil.operators.relational import with_computed_once
from rxveil.sources.batches import BatchLog
from rxveil.sources.location import Location
from rxveil.sources.scratch import create_scratch_folder, stage_as_parquet

HASH_BYTES = 16
RUN_SCHEMA = StructType().add("line_hash", BinaryType()).add("documents", LongType())
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Run(NamedTuple):
    """A sorted run of counts covering batches ``first`` through ``last``."""

    first: int
    last: int
    level: int

    @classmethod
    def parse(cls, name: str) -> "Run":
        """Parse a run name produced by ``str``."""
        return cls(*map(int, name.split(".")))

    def __str__(self) -> str:
        return f"{self.first:09d}.{self.last:09d}.{self.level}"


def hash_lines(texts: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no`` and ``line_hash`` per line of ``document_texts``.

    Before hashing, ASCII whitespace is trimmed and A-Z is lowercased. Lines shorter than
    ``min_chars`` after trimming get a null hash and are never removed.
    """
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line = F.col("line")
    # ``lower`` is much faster but also changes non-ASCII letters, so use it only on ASCII lines.
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, UPPER_CASE, UPPER_CASE.lower())
    )
    digest = F.unhex(F.substring(F.sha2(key, 256), 1, 2 * HASH_BYTES))
    return with_computed_once(lines, {"line": F.btrim(line, F.lit(SPACES))}).select(
        "doc_id",
        "line_no",
        F.when(F.length(line) >= min_chars, digest).alias("line_hash"),
    )


@dataclass(frozen=True)
class LineCountStore:
    """Per-line document frequencies, updated incrementally in a shared folder.

    Counts stop growing once they reach ``min_documents``, so a folder must always be opened with
    the same value. A compacted run supersedes its inputs as soon as it is complete; their folders
    are no longer read and can be expired.
    """

    location: Location
    min_documents: int = 10
    runs_per_level: int = 3

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Count a batch of ``hash_lines`` output. Batches must not share documents.

        Batch ids start at 0. The call is idempotent: a stored batch is not counted again, so it
        is safe to retry after a failure.
        """
        next_batch_id = max((run.last + 1 for run in self.runs()), default=0)
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            counts = (
                lines.where(F.isnotnull("line_hash"))
                .groupBy("line_hash")
                .agg(F.count_distinct("doc_id").alias("documents"))
            )
            known_frequent = self._read(self.runs()).where(self._is_frequent())
            self._write(
                Run(batch_id, batch_id, 0), _merge_anti_join(counts, known_frequent)
            )
        self._compact()

    def runs(self) -> list[Run]:
        """Return the runs not superseded by compaction, oldest first."""
        active_runs: list[Run] = []
        for run in sorted(
            map(Run.parse, self._log.batches()), key=lambda r: (r.first, -r.level)
        ):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def frequent(self) -> DataFrame:
        """Return each ``line_hash`` seen in at least ``min_documents`` documents across batches."""
        return self._merge(self.runs()).where(self._is_frequent()).select("line_hash")

    def clean(self, texts: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove frequent lines from ``document_texts``, given their ``hash_lines`` output."""
        frequent_hashes = stage_as_parquet(self.frequent(), "frequent-lines")
        retained_lines = (
            lookup_join(
                lines, frequent_hashes, "line_hash", "left_anti", spread="doc_id"
            )
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("line_no")).alias("staying"))
        )
        line_numbers = F.coalesce("staying", F.array().cast("array<int>"))

        def rebuild_text(all_lines: Column) -> Column:
            return F.struct(
                F.size(all_lines).cast("long").alias("n_lines"),
                (F.size(all_lines) - F.size(line_numbers))
                .cast("long")
                .alias("n_dropped"),
                F.array_join(
                    F.transform(line_numbers, lambda n: all_lines[n]), "\n"
                ).alias("text"),
            )

        rebuilt = F.inline(F.array(let(F.split("text", "\n"), rebuild_text)))
        return texts.join(retained_lines, "doc_id", "left").select("doc_id", rebuilt)

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.location, RUN_SCHEMA)

    def _is_frequent(self) -> Column:
        return F.col("documents") >= self.min_documents

    def _read(self, runs: list[Run]) -> DataFrame:
        return self._log.read(list(map(str, runs)))

    def _merge(self, runs: list[Run]) -> DataFrame:
        return (
            self._read(runs)
            .groupBy("line_hash")
            .agg(F.sum("documents").alias("documents"))
        )

    def _write(self, run: Run, counts: DataFrame) -> None:
        self._log.append(str(run), counts.sortWithinPartitions("line_hash"))

    def _compact(self) -> None:
        while runs := self.runs():
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < max(self.runs_per_level, 2):
                return
            compacted = Run(
                level_runs[0].first, level_runs[-1].last, level_runs[0].level + 1
            )
            self._write(compacted, self._merge(level_runs))


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the cleaned ``text`` for each document.

    A line found in at least ``min_documents`` documents is removed from all of them, including
    the first. Repeats within a document count once. Counting is split into ``batches`` batches,
    which keeps each shuffle small and does not affect the result.

    A null or empty text is one empty line, and texts may have any length. Rows with a null id
    are dropped, rows that share an id count as one document, other columns are ignored, and empty
    input returns an empty result.
    """
    texts = document_texts(docs)
    lines = stage_as_parquet(hash_lines(texts, min_chars), "line-hashes")
    store = LineCountStore(
        create_scratch_folder(docs.sparkSession, "line-runs"), min_documents
    )
    doc_batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for batch_id in range(batches):
        store.add(batch_id, lines.where(doc_batch_id == batch_id))
    return store.clean(texts, lines)


def _merge_anti_join(counts: DataFrame, known: DataFrame) -> DataFrame:
    """Anti-join via a left join; Catalyst would push ``left_anti`` below the hot-key aggregate."""
    flagged = known.select("line_hash", F.lit(True).alias("known")).hint("merge")
    return (
        counts.join(flagged, "line_hash", "left").where(F.isnull("known")).drop("known")
    )
