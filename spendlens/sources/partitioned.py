"""Tables that are updated incrementally by partition, usually one partition per reporting day."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spendlens.operators.partitions import (
    rebalance_by_partition,
    in_partitions,
    partition_values,
)
from spendlens.sources.warehouse import (
    Warehouse,
    empty_dataframe,
    with_observation,
    sql_string_literal,
)

# The staging table holds the new rows, one marker per target partition, and the caller's metadata.
_ROLE = "pending_as"
_ROW = "row"
_MARKER = "marker"
_NOTE = "note"


class StagedChange(NamedTuple):
    """A partition overwrite that is staged but not yet committed."""

    values: list[Any]
    rows: DataFrame
    notes: DataFrame


@dataclass(frozen=True)
class PartitionedTable:
    """A warehouse table partitioned by `column`, which comes last in the table's schema."""

    warehouse: Warehouse
    name: str
    column: str = "date"

    def declare(self, schema: StructType) -> "PartitionedTable":
        """Register the table with `schema` if needed, keeping any data already in its folder."""
        if not self.warehouse.is_registered(self.name):
            self.warehouse.register(self.name, schema, [self.column])
        return self

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.warehouse.read(self.name)
        return (
            df
            if partitions is None
            else df.filter(in_partitions(partitions, self.column))
        )

    def publish(
        self, rows: DataFrame, *, is_clustered: bool = False, **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite the whole table, like `Warehouse.publish`.

        Only a schema or partitioning change clears the folder before the new rows are computed.
        Set `is_clustered` to skip the shuffle if `rows` is already clustered by partition.
        """
        rows = rows if is_clustered else rebalance_by_partition(rows, self.column)
        if self.can_hold(rows):
            stats = self.replace(
                partition_values(self.read(), self.column), rows, **metrics
            )
        else:
            observed_df, observation = with_observation(rows, metrics)
            writer = self.warehouse.overwriter(observed_df).option(
                "overwriteSchema", True
            )
            writer.partitionBy(self.column).save(self.warehouse.folder(self.name))
            self.warehouse.register(self.name, rows.schema, [self.column])
            stats = observation.get
        if self.warehouse.exists(self._pending):
            self._clear_pending()
        return stats

    def append(
        self, rows: DataFrame, *sort_columns: str, is_clustered: bool = False
    ) -> None:
        """Append `rows` to their partitions as new files, sorted by `sort_columns`.

        Set `is_clustered` to skip the shuffle if `rows` is already clustered by partition.
        """
        rows = rows if is_clustered else rebalance_by_partition(rows, self.column)
        sorted_df = rows.sortWithinPartitions(self.column, *sort_columns)
        self._aligned(sorted_df).write.insertInto(self._sql_name)

    def replace(
        self, partitions: Collection[Any], rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite the given partitions with `rows`, leaving all others untouched.

        The partitions are replaced only once the job has succeeded. A listed partition with no new
        rows is truncated. Use `rewrite` for rows that are derived from those partitions.
        """
        # Cast to string, because observed dates are rebased to another calendar when retrieved.
        written = F.collect_set(F.struct(self.column)).cast(
            "array<struct<value: string>>"
        )
        observed_df, observation = with_observation(
            self._aligned(rows), {**metrics, "written": written}
        )
        observed_df.write.insertInto(self._sql_name, overwrite=True)
        stats = dict(observation.get)
        target_partitions = {
            None if value is None else str(value) for value in partitions
        }
        for value in target_partitions - {row[0] for row in stats.pop("written")}:
            self._empty(value, observed_df.drop(self.column).schema)
        self.warehouse.spark.catalog.refreshTable(self._sql_name)
        return stats

    def rewrite(
        self,
        partitions: Collection[Any],
        rows: DataFrame,
        *,
        is_clustered: bool = False,
    ) -> None:
        """Run a recoverable `replace`, for rows that cannot be recomputed without those partitions.

        Spark overwrites a partition by deleting its folder and then renaming the new one. The rows
        are therefore written to a staging table first, so `recover` can complete the overwrite.
        Set `is_clustered` to skip the shuffle if `rows` is already clustered by partition.
        """
        self.swap_in(
            self.stage(
                partitions,
                rows if is_clustered else rebalance_by_partition(rows, self.column),
            )
        )

    def recover(self) -> "PartitionedTable":
        """Complete an interrupted `rewrite`. Call this before reading rows for the next one."""
        if staged := self.staged():
            self.swap_in(staged)
        return self

    def stage(
        self,
        partitions: Collection[Any],
        rows: DataFrame,
        notes: DataFrame | None = None,
    ) -> StagedChange:
        """Stage a change without modifying the target table (the first phase of `rewrite`).

        `notes` are metadata rows with a subset of the table's columns. They are saved in the same
        write, for use by the job that commits the change.
        """
        string_values = F.lit(
            [None if value is None else str(value) for value in partitions]
        )
        typed_values = string_values.cast(ArrayType(rows.schema[self.column].dataType))
        markers = self.warehouse.spark.tvf.explode(typed_values).toDF(self.column)
        staging_df = self._aligned(rows).withColumn(_ROLE, F.lit(_ROW))
        for role, role_df in ((_MARKER, markers), (_NOTE, notes)):
            if role_df is not None:
                staging_df = staging_df.unionByName(
                    role_df.withColumn(_ROLE, F.lit(role)), True
                )
        self.warehouse.publish(self._pending, staging_df)
        return self._read_staged(list(partitions))

    def staged(self) -> StagedChange | None:
        """Return the uncommitted change left by an interrupted job, if any."""
        if not self.warehouse.exists(self._pending):
            return None
        markers = self.warehouse.read(self._pending).filter(F.col(_ROLE) == _MARKER)
        partitions = partition_values(markers, self.column)
        return self._read_staged(partitions) if partitions else None

    def swap_in(self, staged: StagedChange) -> None:
        """Commit a staged change and clear the staging table (the second phase of `rewrite`)."""
        self.replace(staged.values, staged.rows)
        self._clear_pending()

    def has_layout(self) -> bool:
        """Check whether the table is partitioned by `column` and belongs to this warehouse."""
        # With an externally created catalog entry, an insert could overwrite all partitions.
        is_partitioned = self.warehouse.partition_columns(self.name) == [self.column]
        return is_partitioned and self.warehouse.owns(self.name)

    def can_hold(self, rows: DataFrame) -> bool:
        """Check whether the table exists with the expected layout and the schema of `rows`."""
        return (
            self.warehouse.exists(self.name)
            and dict(self.read().dtypes) == dict(rows.dtypes)
            and self.has_layout()
        )

    @property
    def _sql_name(self) -> str:
        return self.warehouse.sql_name(self.name)

    @property
    def _pending(self) -> str:
        return f"{self.name}_pending"

    def _read_staged(self, partitions: list[Any]) -> StagedChange:
        staging_df = self.warehouse.read(self._pending)
        rows, notes = (
            staging_df.filter(F.col(_ROLE) == role).drop(_ROLE)
            for role in (_ROW, _NOTE)
        )
        return StagedChange(partitions, rows, notes)

    def _clear_pending(self) -> None:
        schema = StructType().add(self.column, "string").add(_ROLE, "string")
        self.warehouse.truncate(self._pending, schema)

    def _aligned(self, rows: DataFrame) -> DataFrame:
        """Reorder the columns to match the table, since `insertInto` resolves them by position."""
        columns = self.warehouse.spark.table(
            self.warehouse.own_sql_name(self.name)
        ).columns
        if self.warehouse.partition_columns(self.name) != [self.column]:
            raise ValueError(
                f"{self.name} is not partitioned by {self.column} in this warehouse"
            )
        return rows.select(*columns)

    def _empty(self, partition: str | None, schema: StructType) -> None:
        spark = self.warehouse.spark
        literal = "NULL" if partition is None else sql_string_literal(partition)
        spark.sql(
            f"INSERT OVERWRITE {self._sql_name} "
            f"PARTITION ({self.column} = {literal}) SELECT * FROM {{nothing}}",
            nothing=empty_dataframe(spark, schema),
        )
