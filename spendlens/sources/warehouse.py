"""Warehouse tables, each stored in a folder under a common root and registered in one database.

A static Spark overwrite deletes the old files before it computes the new ones, so a failed job
loses the data. A dynamic partition overwrite writes to a staging folder and commits only when
the job has succeeded. To overwrite a whole table in that way, it is written as the partition
`table=<name>` of the root folder, which leaves everything else under the root untouched.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.session import limit_scan_size, new_scratch_folder

COMPRESSION = "zstd"

_TABLE_LEVEL = "table"

# Table properties that record the location and definition a catalog entry was created with. They
# store hashes, because Spark redacts any property that looks like a URL or a secret.
_FOLDER = "spendlens.folder"
_DEFINITION = "spendlens.definition"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _spare(name: str) -> str:
    return f"{name}_spare"


def sql_string_literal(value: object) -> str:
    """Escape a value as a SQL string literal, for statements that cannot be parameterized."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def with_observation(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that collects the row count and `metrics` when `rows` is written."""
    observation = Observation()
    exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *exprs), observation


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


@dataclass
class Warehouse:
    """Manages the storage and catalog entries of published tables.

    `table_format` is "parquet" or "orc", or "delta" on a cluster that has Delta Lake.
    """

    spark: SparkSession
    root: str
    database: str
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        # Writers resolve relative paths against the working directory; the catalog uses its own.
        path, file_system = self._locate(self.root)
        absolute_path = path if path.isAbsolute() else file_system.makeQualified(path)
        self.root = absolute_path.toString().rstrip("/")
        limit_scan_size(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse in the cluster's shared folder."""
        root = new_scratch_folder(spark)
        return cls(spark, root, database=root.rpartition("/")[2])

    def folder(self, name: str) -> str:
        """Return a table's storage location."""
        return f"{self.root}/{_TABLE_LEVEL}={name}"

    def sql_name(self, name: str) -> str:
        """Return a table's quoted, database-qualified name for SQL statements."""
        return ".".join(
            f"`{part.replace('`', '``')}`" for part in (self.database, name)
        )

    def exists(self, name: str) -> bool:
        """Check whether the table has been written, by this process or an earlier one.

        Hidden files left behind by a killed job are ignored.
        """
        path, file_system = self._locate(self.folder(name))
        if file_system.exists(path):
            entries = file_system.listStatusIterator(path)
            while entries.hasNext():
                if not entries.next().getPath().getName().startswith(("_", ".")):
                    return True
        return False

    def is_registered(self, name: str) -> bool:
        """Check whether the table is registered in this session's catalog."""
        return self.spark.catalog.tableExists(self.sql_name(name))

    def owns(self, name: str) -> bool:
        """Check whether a table's catalog entry was created by `register` for this root folder."""
        properties = self._catalog_entry(name).get("table_properties", {})
        return properties.get(_FOLDER) == _digest(self.folder(name))

    def own_sql_name(self, name: str) -> str:
        """Return `sql_name` after ensuring the catalog resolves it to this warehouse's table."""
        if not self.is_registered(name):
            self.register(name)
        elif not self.owns(name):
            raise ValueError(
                f"{self.sql_name(name)} names a table that is not in this warehouse"
            )
        return self.sql_name(name)

    def read(self, name: str) -> DataFrame:
        """Read the table's current data, including writes from other sessions or processes.

        Falls back to reading by path if the catalog entry points to a different table.
        """
        if not self.is_registered(name):
            self.register(name)
        elif self.owns(name):
            self.spark.catalog.refreshTable(self.sql_name(name))
        else:
            return self.read_folder(name)
        return self.spark.table(self.sql_name(name))

    def read_folder(self, name: str) -> DataFrame:
        """Read the table by path, bypassing the catalog."""
        return self.spark.read.format(self.table_format).load(self.folder(name))

    def publish(self, name: str, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Overwrite a table's data and schema with `rows`, which may be derived from that table.

        If computing `rows` fails, the existing table is unchanged. Returns the number of
        `rows` written and the value of each aggregate in `metrics`.
        """
        observed_df, observation = with_observation(rows, metrics)
        if self.table_format == "delta":
            self.overwriter(observed_df).option("overwriteSchema", True).save(
                self.folder(name)
            )
        else:
            output_df = observed_df.withColumn(_TABLE_LEVEL, F.lit(name))
            self.overwriter(output_df, "dynamic").partitionBy(_TABLE_LEVEL).save(
                self.root
            )
            if observation.get["rows"] == 0:
                # A dynamic overwrite with no rows replaces no partition, so truncate explicitly.
                self.truncate(name, rows.schema)
        self.register(name, rows.schema)
        return observation.get

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Run a recoverable `publish`, for rows that cannot be recomputed without the table.

        The commit deletes the old folder before it renames the new one. The rows are therefore
        written to a staging table first, from which `restore` can recover them.
        """
        self.publish(_spare(name), rows)
        self._publish_spare(name)

    def restore(self, name: str) -> None:
        """Restore a table from its staging table if an interrupted `rewrite` deleted it."""
        if not self.exists(name) and self.exists(_spare(name)):
            self._publish_spare(name)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append `rows` to an unpartitioned table as new files, creating it if it is missing."""
        self._writer(rows).mode("append").save(self.folder(name))
        self.register(name, rows.schema)

    def truncate(self, name: str, schema: StructType) -> None:
        """Replace a table with an empty one that has the given schema."""
        self.overwriter(empty_dataframe(self.spark, schema)).save(self.folder(name))
        self.register(name, schema)

    def overwriter(self, rows: DataFrame, mode: str = "static") -> DataFrameWriter:
        """Return a writer in this warehouse's format, with the given partition overwrite `mode`."""
        return (
            self._writer(rows).mode("overwrite").option("partitionOverwriteMode", mode)
        )

    def ensure_database(self) -> None:
        """Create the database if it does not exist."""
        # Dropping a database deletes its folder, so that folder must not hold the tables.
        location = sql_string_literal(f"{self.root}/_database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {location}",
            args={"name": self.database},
        )

    def register(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register a table's folder in the catalog as an external table. No files are modified.

        An unpartitioned table whose schema, format and location are unchanged keeps its entry,
        including any comments and grants. Without a `schema`, columns and partitions are inferred
        from the folder.
        """
        table = self.sql_name(name)
        catalog = self.spark.catalog
        columns = f"({schema.toNullable().toDDL()})" if schema else ""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        definition = (
            f"{columns} USING {self.table_format} "
            f"OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}') "
            f"{partition_clause} LOCATION {sql_string_literal(self.folder(name))}"
        )
        if self.is_registered(name):
            entry = self._catalog_entry(name)
            if entry["type"] != "EXTERNAL":
                raise ValueError(
                    f"{table} is not an external table and cannot be replaced"
                )
            is_unchanged = entry.get("table_properties", {}).get(
                _DEFINITION
            ) == _digest(definition)
            if schema and not partition_by and is_unchanged:
                catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")
        else:
            self.ensure_database()
        self.spark.sql(
            f"CREATE TABLE {table} {definition} TBLPROPERTIES ("
            f"'{_FOLDER}' '{_digest(self.folder(name))}', '{_DEFINITION}' '{_digest(definition)}')"
        )
        is_partitioned = partition_by if schema else self.partition_columns(name)
        if is_partitioned and self.table_format != "delta" and self.exists(name):
            catalog.recoverPartitions(table)

    def register_view(self, name: str, query: str) -> None:
        """Create or replace a view over this warehouse's tables, readable like any of them."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(name)} "
            f"TBLPROPERTIES ('{_FOLDER}' '{_digest(self.folder(name))}') AS {query}"
        )

    def partition_columns(self, name: str) -> list[str]:
        """Return the partition columns of a registered table."""
        return self._catalog_entry(name).get("partition_columns", [])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.table_format).option("compression", COMPRESSION)

    def _publish_spare(self, name: str) -> None:
        staging_df = self.read(_spare(name))
        self.publish(name, staging_df)
        self.truncate(_spare(name), staging_df.schema)

    def _locate(self, folder: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `Path` and `FileSystem` for a folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _catalog_entry(self, name: str) -> dict[str, Any]:
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {self.sql_name(name)} AS JSON"
        ).first()
        return json.loads(description.json_metadata)
