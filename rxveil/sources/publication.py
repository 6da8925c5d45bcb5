"""The output folder: published tables, the audit log and the manifest that marks them complete."""

import logging
from functools import cached_property
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from rxveil.schemas import AUDIT_LOG_SCHEMA, MANIFEST_SCHEMA, PUBLISHED_SCHEMAS
from rxveil.sources.batches import BatchLog
from rxveil.sources.formats import (
    SUCCESS_MARKER,
    FileFormat,
    read_files,
    write_and_count_rows,
)
from rxveil.sources.location import Location
from rxveil.sources.monthly import MonthlyTable
from rxveil.sources.seals import SealedLog
from rxveil.sources.tables import create_literal_table

log = logging.getLogger(__name__)

CLAIMS_TABLE = "pharmacy_claims_safe"
UNFINISHED_MARKER = "unfinished"
# Manifest key for publications that support incremental refresh.
REFRESH_STATE = "refresh_state"


class NotPublishedError(FileNotFoundError):
    """A table is absent, or the run that was writing the folder has not finished."""


class Publication:
    """A folder of published tables, each named ``<table>.<file_format>``.

    A job that changes tables first replaces the manifest with an in-progress marker, and writes
    the final manifest last, so readers never mistake partial output for a complete result.
    CSV suits spreadsheets; choose Parquet for large row-level tables.

    With ``by_month``, the safe claims are partitioned by month. With ``seals_dir``, every audit log
    event is sealed there. Both settings are persisted in the folder and apply to later jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: FileFormat = "csv",
        by_month: bool = False,
        seals_dir: str | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.file_format = file_format
        self._manifest_file = self.folder / "manifest.json"
        self._layout_file = self.folder / "_layout.json"
        stored_layout = self._layout_file.read_json()
        self.by_month = by_month or stored_layout.get("by_month", False)
        self.seals_dir = str(seals_dir) if seals_dir else stored_layout.get("seals_dir")

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, seals_dir: str | None = None
    ) -> "Publication":
        """Open an existing publication, detecting its file format."""
        is_parquet = (Location(spark, folder) / "audit_log.parquet").exists()
        return cls(
            spark, folder, "parquet" if is_parquet else "csv", seals_dir=seals_dir
        )

    @cached_property
    def audit_log(self) -> BatchLog:
        """The audit log, with one event per run and request. A ``SealedLog`` if sealing is enabled."""
        location = self.location("audit_log")
        if self.seals_dir:
            return SealedLog(
                location, Location(self.spark, self.seals_dir), self.file_format
            )
        return BatchLog(location, AUDIT_LOG_SCHEMA, self.file_format)

    @property
    def monthly_claims(self) -> MonthlyTable:
        """The partitioned safe claims table, used when ``by_month`` is set."""
        schema = PUBLISHED_SCHEMAS[CLAIMS_TABLE]
        return MonthlyTable(
            self.location(CLAIMS_TABLE), schema, "claim_month", self.file_format
        )

    def location(self, table_name: str) -> Location:
        """Return the storage location of a table."""
        return self.folder / f"{table_name}.{self.file_format}"

    def write(self, table_name: str, df: DataFrame) -> int:
        """Overwrite a table with its declared columns from ``df`` and return the row count."""
        if table_name == CLAIMS_TABLE and self.by_month:
            return self.monthly_claims.write(df)
        output_df = df.select(*PUBLISHED_SCHEMAS[table_name].names)
        return write_and_count_rows(
            output_df, self.location(table_name), self.file_format
        )

    def read(self, table_name: str, missing_ok: bool = False) -> DataFrame:
        """Read a table from a finished run.

        With ``missing_ok``, log a warning and return an empty DataFrame if it is not published.
        """
        try:
            self.manifest()
            return self.read_written(table_name)
        except NotPublishedError as error:
            if not missing_ok:
                raise NotPublishedError(f"cannot read {table_name}: {error}") from None
            log.warning("showing no %s: %s", table_name, error)
            return create_literal_table(self.spark, [], PUBLISHED_SCHEMAS[table_name])

    def read_written(self, table_name: str) -> DataFrame:
        """Read a table without checking the manifest, for use by the job writing the folder."""
        location = self.location(table_name)
        if not (
            location / SUCCESS_MARKER if location.is_folder() else location
        ).exists():
            raise NotPublishedError(f"{location} is not published")
        if table_name == CLAIMS_TABLE and location.count("month=*"):
            return self.monthly_claims.read()
        return read_files(
            self.spark, [location], PUBLISHED_SCHEMAS[table_name], self.file_format
        )

    def begin(self, job: str, **recovery_state) -> None:
        """Mark the publication as unavailable until ``finish``, saving recovery state for a rerun.

        A folder's format cannot change, or tables in the old format would be missed by erasure
        and rotation.
        """
        for other_format in set(get_args(FileFormat)) - {self.file_format}:
            if (self.folder / f"audit_log.{other_format}").exists():
                raise FileExistsError(
                    f"{self.folder} is published as {other_format}; use a new folder"
                )
        was_sealed = self._layout_file.read_json().get("seals_dir")
        if self.seals_dir and not was_sealed and self.audit_log.batches():
            raise FileExistsError(
                f"{self.folder} has an unsealed audit log; use a new folder"
            )
        if self.by_month or self.seals_dir:
            self._layout_file.write_json(
                {"by_month": self.by_month, "seals_dir": self.seals_dir}
            )
        self._manifest_file.write_json(
            {UNFINISHED_MARKER: {"job": job, **recovery_state}}
        )

    def finish(self, manifest: dict) -> None:
        """Write the manifest, making the tables available to readers."""
        self._manifest_file.write_json(manifest)

    def unfinished_job(self) -> dict | None:
        """What ``begin`` noted, if that job has not finished."""
        return self._manifest_file.read_json().get(UNFINISHED_MARKER)

    def manifest(self) -> dict:
        """Return the manifest of the finished run."""
        document = self._manifest_file.read_json()
        if UNFINISHED_MARKER in document:
            job = document[UNFINISHED_MARKER]["job"]
            raise NotPublishedError(f"{job} has not finished in {self.folder}")
        if not document:
            raise NotPublishedError(f"nothing is published in {self.folder}")
        return document

    def manifest_table(self) -> DataFrame:
        """Read the manifest as a single-row DataFrame with nested columns."""
        self.manifest()
        return self.spark.read.json(
            self._manifest_file.pattern, schema=MANIFEST_SCHEMA, multiLine=True
        )
