"""The daily refresh: bronze, then silver, then the four reports, restartable after a failure."""

import json
import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.kpis import DEFAULT_RULE, WasteRule
from spendlens.plans import stages
from spendlens.plans.stages import BRONZE, Counts
from spendlens.sources.warehouse import Warehouse

PROGRESS = "refresh_progress"

log = logging.getLogger(__name__)


def _save_progress(
    warehouse: Warehouse, run_time: datetime, finished_stages: list[str], counts: Counts
) -> None:
    progress_df = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(run_time).alias("run_time"),
        F.lit(finished_stages).cast("array<string>").alias("finished_stages"),
        F.lit(json.dumps(counts)).alias("row_counts"),
    )
    warehouse.publish(PROGRESS, progress_df)


def _load_progress(
    warehouse: Warehouse, run_time: datetime
) -> tuple[list[str], Counts]:
    """Return this run's finished stages and row counts; empty if another run has superseded it."""
    if warehouse.exists(PROGRESS):
        progress = (
            warehouse.read_folder(PROGRESS)
            .filter(F.col("run_time") == run_time)
            .first()
        )
        if progress:
            return progress.finished_stages, json.loads(progress.row_counts)
    return [], {}


def refresh(
    warehouse: Warehouse,
    records: DataFrame,
    run_time: datetime,
    *,
    rule: WasteRule = DEFAULT_RULE,
    by_date: bool = False,
    resume: bool = False,
) -> Counts:
    """Rebuild all six tables from raw `records` and return the run's row counts.

    Each stage reads the previous stage's persisted output. Failures propagate immediately:
    downstream stages do not run, and their tables remain unchanged and readable. Finished stages
    are recorded in the `refresh_progress` table, so any process can resume the run by passing the
    same `run_time` with `resume=True`.
    """
    stage_runners: dict[str, Callable[[], Counts]] = {
        "bronze": lambda: stages.publish_bronze(warehouse, records, run_time),
        "silver": lambda: stages.publish_silver(
            warehouse, warehouse.read(BRONZE), run_time, rule, by_date
        ),
        "gold": lambda: stages.publish_reports(warehouse, run_time),
    }
    finished_stages, counts = (
        _load_progress(warehouse, run_time) if resume else ([], {})
    )
    if not finished_stages and warehouse.exists(PROGRESS):
        # Reset the previous run's progress, which becomes stale once this run overwrites a table.
        _save_progress(warehouse, run_time, finished_stages, counts)
    for stage, run_stage in stage_runners.items():
        if stage in finished_stages:
            log.info("%s was finished before and is skipped", stage)
            continue
        counts.update(run_stage())
        finished_stages.append(stage)
        _save_progress(warehouse, run_time, finished_stages, counts)
    return counts
