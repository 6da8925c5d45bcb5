"""Default token key, run time and output folder for reports."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import SparkSession

from rxveil.functions.masking import TokenKey
from rxveil.jobs.publish import publish
from rxveil.sources.formats import FileFormat
from rxveil.sources.location import Location
from rxveil.sources.publication import Publication
from rxveil.sources.scratch import create_scratch_folder
from rxveil.sources.tables import read_sources

# This salt is public, so its tokens are not secure. Pass your own key for real data.
DEMO_KEY = TokenKey("test-salt")
# A fixed timestamp keeps the reports reproducible.
DEMO_RUN_TIME = datetime(2026, 1, 1)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return the location of ``out_dir``, or a new scratch folder if it is None."""
    return (
        create_scratch_folder(spark, "report")
        if out_dir is None
        else Location(spark, out_dir)
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    folder: Location,
    table_names: Collection[str],
    key: TokenKey = DEMO_KEY,
    run_time: datetime = DEMO_RUN_TIME,
    file_format: FileFormat = "parquet",
) -> Publication:
    """Publish the named tables from the Parquet sources into ``<folder>/published``."""
    publication = Publication(spark, (folder / "published").path, file_format)
    publish(read_sources(spark, data_dir), publication, key, run_time, table_names)
    return publication
