"""Spark session setup and the shared directory for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Records take about 20x their on-disk size in memory; this limit is roughly a million records.
SCAN_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
MAX_SCAN_BYTES = 16 * 1024**2

DEFAULT_SETTINGS = {
    SCAN_SIZE_SETTING: str(MAX_SCAN_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `spark-submit` may supply the master."""
    builder = SparkSession.builder.appName("spendlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def limit_scan_size(spark: SparkSession) -> None:
    """Cap the session's input partition size at `MAX_SCAN_BYTES`, keeping any lower setting.

    Deduplication sorts each input partition, and Spark's default of 128 MB expands to gigabytes
    in memory. Files are only split at execution time, so the setting must stay in effect.
    """
    size = spark.conf.get(SCAN_SIZE_SETTING).strip().lower()
    number, unit = re.match(r"(\d+)([kmgtp]?)", size).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit or "b") > MAX_SCAN_BYTES:
        spark.conf.set(SCAN_SIZE_SETTING, str(MAX_SCAN_BYTES))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendlens-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/spendlens_{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Any], names: Iterable[str]
) -> dict[str, Any]:
    """Run `job` concurrently for all `names`, so that straggler tasks do not leave cores idle."""
    # Each job gets its own copy of the caller's job group and other thread-local properties.
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
