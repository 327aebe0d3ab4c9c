"""Recovery drill that verifies a failed refresh can resume on a cluster's storage and catalog."""

from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendlens.plans.refresh import refresh
from spendlens.plans.stages import SILVER, TABLES
from spendlens.sources.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised by the drill to simulate a failure."""


class _FailingSilverWarehouse(Warehouse):
    """A warehouse that raises `InjectedFailure` when publishing silver."""

    def publish(self, name: str, rows: DataFrame, **measures: Column) -> dict[str, Any]:
        if name == SILVER:
            raise InjectedFailure(f"{name} cannot be written during the drill")
        return super().publish(name, rows, **measures)


def _table_states(warehouse: Warehouse) -> dict[str, Row]:
    """Return each table's row count (`rows`) and `first_file`, which changes on every rewrite."""

    def get_table_state(name: str) -> DataFrame:
        files_df = warehouse.spark.read.format("binaryFile").load(
            warehouse.folder(name)
        )
        count_df = warehouse.read(name).agg(
            F.lit(name).alias("name"), F.count("*").alias("rows")
        )
        return count_df.withColumn("first_file", files_df.agg(F.min("path")).scalar())

    return {
        row.name: row
        for row in reduce(DataFrame.union, map(get_table_state, TABLES)).collect()
    }


def run_restart_drill(
    warehouse: Warehouse, records_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Refresh a populated warehouse, inject a failure in the silver stage, and resume.

    Returns each table's row counts after the failure and after the restart, and whether the
    restart rewrote it.
    """
    try:
        refresh(_FailingSilverWarehouse(**vars(warehouse)), records_df, run_time)
    except InjectedFailure:
        after_failure = _table_states(warehouse)
    else:
        raise RuntimeError("the refresh did not stop at the planned outage")
    refresh(warehouse, records_df, run_time, resume=True)
    after_restart = _table_states(warehouse)
    results = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(after_failure[name].rows).cast("long").alias("rows_after_failure"),
            F.lit(after_restart[name].rows).cast("long").alias("rows_after_restart"),
            F.lit(after_failure[name] != after_restart[name]).alias(
                "rebuilt_on_restart"
            ),
        )
        for name in TABLES
    ]
    return warehouse.spark.tvf.inline(F.array(*results))
