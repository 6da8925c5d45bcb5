"""Helpers for creating a Spark session and running concurrent actions on it."""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so an externally configured session works as well.
SPARK_SETTINGS = {
    # Disable the Spark UI because query plans expose the token salt.
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoints can hold raw member data; let Spark clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Enlarge and share the codegen cache: one job generates hundreds of classes, and streaming
    # queries would otherwise recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of each column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("rxveil").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, rows_per_task: int) -> int:
    """Return the partitions needed for ``rows_per_task``, at least the shuffle partition count."""
    return max(
        get_shuffle_partitions(df.sparkSession), math.ceil(df.count() / rows_per_task)
    )


def get_setting_in_bytes(spark: SparkSession, name: str) -> int:
    """Parse a size setting such as '10MB', '134217728b' or '-1' into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small jobs use the cores that large ones leave idle. All actions have finished
    by the time this returns or raises.
    """
    with ThreadPoolExecutor(thread_name_prefix="rxveil") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
