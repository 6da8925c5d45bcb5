"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rxveil.sources.formats import store
from rxveil.sources.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """This application's part of the folder named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or not Location(spark, current_dir).is_in(
            Location(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = Location(spark, tempfile.mkdtemp(prefix="rxveil-"))
        sc.setCheckpointDir(_register_cleanup(temp_dir).path)
    return Location(spark, sc.getCheckpointDir())


def _create_folder(spark: SparkSession, purpose: str) -> Location:
    folder = get_shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    return folder


def _register_cleanup(folder: Location) -> Location:
    """Register a folder just created by this module for deletion when the application exits."""
    fs, path = folder.hadoop()
    fs.deleteOnExit(path)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty shared folder that is deleted when the application exits."""
    return _register_cleanup(_create_folder(spark, purpose))


@contextmanager
def recovery_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a new shared folder that is deleted on success and kept for a rerun on failure."""
    folder = _create_folder(spark, purpose)
    yield folder
    _delete_folder(folder)


def _delete_folder(folder: Location) -> None:
    """Recursively delete a folder that this run created with ``_create_folder``."""
    fs, path = folder.hadoop()
    fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows and truncate their lineage. The checkpoint files are deleted on exit."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    _register_cleanup(Location(rows.sparkSession, checkpoint_file.get()))
    return checkpointed_df


def stage_as_parquet(rows: DataFrame, purpose: str, **options) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet to allow column pruning on wide tables."""
    return store(
        rows, create_scratch_folder(rows.sparkSession, purpose) / "rows", **options
    )


class IterationStager:
    """Stages iteration state like ``stage_as_parquet``, keeping only the latest version."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose = spark, purpose
        self._latest: Location | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Stage the next version before deleting the previous one, which it may depend on."""
        folder = create_scratch_folder(self._spark, self._purpose)
        staged_df = store(rows, folder / "rows")
        if self._latest is not None:
            _delete_folder(self._latest)
        self._latest = folder
        return staged_df
