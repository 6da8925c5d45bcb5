"""Raw-layer jobs: ingest claim files, quarantine rejected rows and generate synthetic sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.operators.joins import lookup_join
from rxveil.quality.claim_files import parse_lines
from rxveil.quality.rejects import get_rejected_rows
from rxveil.schemas import (
    CLAIM_FIELDS,
    INPUT_SCHEMAS,
    TEXT,
    build_schema,
    columns_of_type,
)
from rxveil.session import map_concurrently, run_concurrently
from rxveil.sources.batches import BatchLog
from rxveil.sources.formats import store
from rxveil.sources.location import Location
from rxveil.sources.raw_csv import write_sources
from rxveil.sources.tables import RawSources
from rxveil.synthetic.defects import generate_sample_sources
from rxveil.synthetic.generators import DEFAULT_SEED

LINE_FIELDS = {
    field.name: field.dataType for field in INPUT_SCHEMAS["claim_file_lines"]
}
PROVENANCE_FIELDS = {
    name: dtype for name, dtype in LINE_FIELDS.items() if name != "line_text"
}


class ClaimDeliveries:
    """Ingested claim files, stored as a raw claims table and a quarantine of unparsed lines."""

    def __init__(self, spark: SparkSession, folder: str):
        root = Location(spark, folder)
        self.claims = BatchLog(
            root / "raw_claims",
            build_schema(**PROVENANCE_FIELDS, **columns_of_type(TEXT, *CLAIM_FIELDS)),
        )
        self.quarantine = BatchLog(
            root / "quarantined_lines", build_schema(**LINE_FIELDS, outcome=TEXT)
        )

    def ingest(self, lines: DataFrame) -> None:
        """Ingest the lines of complete files, skipping file names that were already ingested.

        Each table is checked separately, so a rerun recovers if only one of the writes completed.
        """
        is_loaded = F.col("outcome") == "loaded"
        parsed = parse_lines(lines)
        run_concurrently(
            lines.sparkSession,
            lambda: _append_new_files(self.claims, parsed.where(is_loaded)),
            lambda: _append_new_files(self.quarantine, parsed.where(~is_loaded)),
        )


def _append_new_files(table: BatchLog, df: DataFrame) -> None:
    stored_batches = table.batches()
    if stored_batches:
        ingested_files = table.read(stored_batches).select("file_name").distinct()
        df = lookup_join(df, ingested_files, "file_name", "left_anti", spread="line_id")
    table.append(f"load-{len(stored_batches) + 1:09d}", df)


def quarantine_sources(sources: RawSources, quarantine_dir: str) -> RawSources:
    """Write and return the raw rows that the safe layer rejects, with their rejection reasons.

    They contain identifiers, so ``quarantine_dir`` needs the same protection as the raw sources.
    """
    spark = sources.members.sparkSession
    folder = Location(spark, quarantine_dir)
    rejected = get_rejected_rows(sources).by_name()

    def write_rejected(name: str) -> DataFrame:
        return store(rejected[name], folder / f"rejected_{name}.parquet")

    return RawSources(*map_concurrently(spark, write_rejected, rejected))


def generate_source_files(
    spark: SparkSession, member_count: int, source_dir: str, seed: int = DEFAULT_SEED
) -> None:
    """Write three synthetic CSV sources with the sample defects, overwriting existing files."""
    write_sources(generate_sample_sources(spark, member_count, seed), source_dir)
