"""Tables written incrementally in named batches, so that replaying a batch is idempotent.

Each batch is one Spark write into its own folder and is committed only once its success
marker exists. A table supports one writer at a time and any number of readers.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rxveil.operators.joins import fits_broadcast
from rxveil.sources.formats import SUCCESS_MARKER, FileFormat, read_files, write_files
from rxveil.sources.location import Location
from rxveil.sources.tables import create_literal_table

FOLDER_PREFIX = "batch="
BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class BatchLog:
    """An append-only table. Committed batches are immutable."""

    def __init__(
        self,
        location: Location,
        schema: StructType,
        file_format: FileFormat = "parquet",
    ):
        self.location = location
        self.schema = schema
        self.file_format = file_format

    def __contains__(self, batch: str) -> bool:
        return (self._folder(batch) / SUCCESS_MARKER).exists()

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        return self._names(f"{FOLDER_PREFIX}*/{SUCCESS_MARKER}")

    def attempts(self) -> list[str]:
        """Return all batch names, including uncommitted ones, from a single directory listing."""
        return self._names(f"{FOLDER_PREFIX}*")

    def append(self, batch: str, df: DataFrame) -> None:
        """Write ``df`` as a new batch, unless a batch of that name is already committed."""
        if batch not in self:
            write_files(
                df.select(*self.schema.names), self._folder(batch), self.file_format
            )

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        spark = self.location.spark
        folders = [
            self._folder(name)
            for name in (self.batches() if batches is None else batches)
        ]
        if not folders:
            return create_literal_table(spark, [], self.schema)
        return read_files(spark, folders, self.schema, self.file_format)

    def _names(self, glob: str) -> list[str]:
        folders = (path.partition("/")[0] for path in self.location.find(glob))
        return sorted(folder.removeprefix(FOLDER_PREFIX) for folder in folders)

    def _folder(self, batch: str) -> Location:
        if not BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"batch name {batch!r} must match {BATCH_NAME_PATTERN.pattern}"
            )
        return self.location / f"{FOLDER_PREFIX}{batch}"


class Version(NamedTuple):
    """One commit to an ``UpsertTable``: a batch's changes, or a full snapshot including them."""

    number: int
    is_whole: bool
    batch: str

    @classmethod
    def parse(cls, name: str) -> "Version":
        """Parse a version from its string representation."""
        number, kind, batch = name.split(".", 2)
        return cls(int(number), kind == "whole", batch)

    def __str__(self) -> str:
        return (
            f"{self.number:09d}.{'whole' if self.is_whole else 'changes'}.{self.batch}"
        )


class UpsertTable:
    """A merge-on-read table that is upserted in batches.

    ``merge`` reduces any rows of the table's schema to the current ones for each value of
    ``keys``, and must give the same result regardless of how the rows are batched. An
    upsert then only has to write its own keys, at a cost independent of table size;
    the changes are merged at read time.

    Every ``rewrite_every``-th batch compacts the table into a snapshot, which keeps reads fast.
    The part files of earlier versions are no longer read and can be expired; their success
    markers must be retained, as the record of which batches were applied.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame, Sequence[str]], DataFrame],
        rewrite_every: int = 32,
    ):
        self.log = BatchLog(location, schema)
        self.keys = list(keys)
        self.merge = merge
        self.rewrite_every = rewrite_every

    def __contains__(self, batch: str) -> bool:
        return batch in self.batches()

    def batches(self) -> list[str]:
        """Return the names of the applied batches, oldest first."""
        return [version.batch for version in self._versions()]

    def upsert(self, batch: str, df: DataFrame) -> None:
        """Merge ``df`` into the table, unless a batch of that name was already applied."""
        live_versions = self._live_versions()
        df = df.select(*self.log.schema.names)
        should_compact = len(live_versions) >= self.rewrite_every
        if should_compact:
            df = df.unionByName(self.log.read(live_versions))
        self._commit(
            batch,
            self.merge(df, self.keys),
            is_whole=should_compact or not live_versions,
        )

    def replace(self, batch: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, unless that batch was already applied."""
        self._commit(batch, df, is_whole=True)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in ``only``."""

        def read_versions(versions: list[str]) -> DataFrame:
            df = self.log.read(versions)
            return df if only is None else self._filter(df, only, "left_semi")

        live_versions = self._live_versions()
        if len(live_versions) <= 1:
            return read_versions(live_versions)
        snapshot = read_versions(live_versions[:1])
        changes = read_versions(live_versions[1:])
        if fits_broadcast(snapshot) or not fits_broadcast(changes.select(*self.keys)):
            return self.merge(read_versions(live_versions), self.keys)
        # Large snapshot, few changes: merge only the affected keys to avoid shuffling the rest.
        affected = self._filter(snapshot, changes, "left_semi").unionByName(changes)
        return self._filter(snapshot, changes, "left_anti").unionByName(
            self.merge(affected, self.keys)
        )

    def written_by(self, batch: str) -> DataFrame:
        """Read the rows written by a batch: its changes, or the full snapshot at that time."""
        return self.log.read(
            [str(version) for version in self._versions() if version.batch == batch]
        )

    def _filter(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return df.join(keys_df.select(*self.keys).distinct(), self.keys, how).select(
            *df.columns
        )

    def _commit(self, batch: str, df: DataFrame, is_whole: bool) -> None:
        versions = self._versions()
        if all(version.batch != batch for version in versions):
            next_number = versions[-1].number + 1 if versions else 1
            self.log.append(str(Version(next_number, is_whole, batch)), df)

    def _versions(self) -> list[Version]:
        """Return the committed versions, oldest first.

        A number is used only after the previous one is committed, so few markers need checking.
        """
        attempts = [Version.parse(name) for name in self.log.attempts()]
        attempt_counts = Counter(version.number for version in attempts)
        return [
            version
            for version in attempts
            if (
                attempt_counts[version.number] == 1
                and attempt_counts[version.number + 1]
            )
            or str(version) in self.log
        ]

    def _live_versions(self) -> list[str]:
        versions = self._versions()
        snapshot_number = max(
            (version.number for version in versions if version.is_whole), default=0
        )
        return [
            str(version) for version in versions if version.number >= snapshot_number
        ]
