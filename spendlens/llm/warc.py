"""A Spark data source for WARC files, registered as `warc`.

| Column                           | Description                                             |
| -------------------------------- | ------------------------------------------------------- |
| `record_type`, `record_id`, ...  | the standard headers listed in `HEADER_COLUMNS`         |
| `content_length`                 | the length of the record's content block                |
| `headers`                        | all record headers, keyed by lowercase name             |
| any other, such as `x_crawl_id`  | the corresponding header, such as X-Crawl-ID            |
| `file`                           | the archive's path                                      |
| `http_status`, `http_headers`    | status and headers, if the block is an HTTP message     |
| `payload`                        | the raw HTTP body, or the whole block if it is not HTTP |

Record headers are parsed first. The content block is read only if the record passes the pushed-down
header filters and at least one of the last three columns is requested.

Paths can be local or any URI supported by `pyarrow.fs`, such as HDFS and S3.
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import PurePosixPath
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.llm.warc_format import (
    MalformedArchiveError,
    encode_record,
    encode_gzip_member,
    open_archive,
    read_exactly,
    read_fields,
    read_record_headers,
    skip_record,
)

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_BLOCK_COLUMNS = {
    "http_status": "int",
    "http_headers": "map<string,string>",
    "payload": "binary",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string,string>",
    "file": "string",
    **_BLOCK_COLUMNS,
}

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 2_048


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str | None = None,
    **options,
) -> DataFrame:
    """Read records from a file, or from all `.warc` and `.warc.gz` files under a directory.

    Specify the required `columns`, since Spark does not push column pruning to Python data sources.
    `where` filters on those columns, and predicates on headers are pushed down to the reader.
    Small files are packed into partitions of about `partition_bytes` (default 32 MB). Larger files
    are split if they are gzipped per record, as crawlers write them. Files and directories under
    `path` whose names start with a dot or an underscore are treated as uncommitted and skipped.

    Missing headers are null, and a directory without archives returns no rows. A corrupt file fails
    the read. With `skip_damaged`, only the remainder of the affected file split is dropped.
    """
    _register_data_source(spark)
    reader = (
        spark.read.format(WarcSource.name()).schema(_schema(columns)).options(**options)
    )
    if where is None:
        return reader.load(path)
    # Spark 4.1 reuses the filters last pushed to a Python source for all queries on that DataFrame,
    # which drops rows. This always-true predicate blocks pushdown of any filter except `where`.
    pushdown_barrier = F.spark_partition_id() >= 0
    return (
        reader.option("push_filters", True)
        .load(path)
        .where(where)
        .where(pushdown_barrier)
    )


def write_warc(records: DataFrame, output_dir: str, **options) -> None:
    """Append WARC files of at most about `file_bytes` (default 256 MB) each to `output_dir`.

    `records` has a binary `block` column (null is treated as empty), any of the `HEADER_COLUMNS`,
    and an optional `headers` map of additional headers. Null headers are omitted. `gzip_level`
    defaults to 1. Files become visible only after all tasks succeed, and task retries do not
    produce duplicates.
    """
    _register_data_source(records.sparkSession)
    records.write.format(WarcSource.name()).mode("append").options(**options).save(
        output_dir
    )


class WarcSource(api.DataSource):
    """Spark data source entry point; see `read_warc` and `write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added; write to a new folder instead"
            )
        return WarcWriter(self.options)


class _FileSplit(NamedTuple):
    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


@dataclass
class _WarcPartition(api.InputPartition):
    splits: list[_FileSplit]


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Plans input partitions and reads records, with filter pushdown on header columns."""

    def __init__(self, schema: StructType, options: dict):
        self._schema = to_arrow_schema(schema)
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 32 << 20))
        self._skip_damaged = str(options.get("skip_damaged")).lower() == "true"
        self._takes_filters = str(options.get("push_filters")).lower() == "true"
        self._conditions: list[Callable[[dict], bool]] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        predicates = [
            _build_predicate(f) if self._takes_filters else None for f in filters
        ]
        self._conditions = list(filter(None, predicates))
        return [f for f, predicate in zip(filters, predicates) if predicate is None]

    def partitions(self) -> list[_WarcPartition]:
        splits = (
            s
            for file in _list_archives(self._uri)
            for s in _split_file(file, self._partition_bytes)
        )
        partitions = [_WarcPartition([])]
        current_bytes = 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if current_bytes and current_bytes + split.size > self._partition_bytes:
                partitions.append(_WarcPartition([]))
                current_bytes = 0
            partitions[-1].splits.append(split)
            current_bytes += split.size
        return partitions

    def read(self, partition: _WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._read_split(*split) for split in partition.splits
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _read_split(self, path: str, start: int, stop: int) -> Iterator[dict]:
        filesystem, _ = _locate(self._uri)
        needs_block = not _BLOCK_COLUMNS.keys().isdisjoint(self._schema.names)
        needs_payload = "payload" in self._schema.names
        header_names = {
            column: HEADER_COLUMNS.get(column, column.replace("_", "-")).lower()
            for column in ("content_type", *self._schema.names)
            if column in HEADER_COLUMNS or column not in COLUMNS
        }
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            stream = open_archive(file, start, stop)
            try:
                while headers := read_record_headers(stream):
                    row = {
                        column: headers.get(name)
                        for column, name in header_names.items()
                    }
                    length = int(headers["content-length"])
                    row.update(content_length=length, headers=headers, file=path)
                    end = stream.tell() + length
                    passes_filters = all(
                        predicate(row) for predicate in self._conditions
                    )
                    if passes_filters and needs_block:
                        row |= _read_block(
                            stream, end, row["content_type"], needs_payload
                        )
                    skip_record(stream, end)
                    if passes_filters:
                        yield row
            except MalformedArchiveError as error:
                if not self._skip_damaged:
                    raise MalformedArchiveError(f"{path}: {error}") from error


class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden staging files per task and renames those of successful attempts on commit."""

    def __init__(self, options: dict):
        self._uri = options["path"]
        self._file_bytes = int(options.get("file_bytes", 256 << 20))
        self._level = int(options.get("gzip_level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _locate(self._uri)
        filesystem.create_dir(output_dir)
        members = (
            encode_gzip_member(record, self._level)
            for record in _encode_batches(iterator)
        )
        message = _WarcCommitMessage([])
        for first_member in members:
            message.paths.append(f"{output_dir}/.part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                message.paths[-1], None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return message

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _locate(self._uri)
        filesystem.create_dir(output_dir)
        for path in _written_paths(messages):
            filesystem.move(
                path, f"{output_dir}/{PurePosixPath(path).name.lstrip('.')}"
            )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _ = _locate(self._uri)
        for path in _written_paths(messages):
            filesystem.delete_file(path)


def _register_data_source(spark: SparkSession) -> None:
    # Spark rejects readers that implement `pushFilters` unless this setting is enabled.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves the format name through the thread's active session, which new threads lack.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMNS.get(name, 'string')}" for name in columns)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or ":/" not in uri:
        local_path = (
            "/" + uri.removeprefix("file:").lstrip("/")
            if uri.startswith("file:")
            else uri
        )
        return fs.LocalFileSystem(), local_path.rstrip("/")
    return fs.FileSystem.from_uri(uri.rstrip("/"))


def _list_archives(uri: str) -> list[fs.FileInfo]:
    filesystem, path = _locate(uri)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [file_info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
        and file.base_name.endswith((".warc", ".warc.gz"))
        and not any(
            name[0] in "._" for name in PurePosixPath(file.path).relative_to(path).parts
        )
    ]


def _split_file(file: fs.FileInfo, max_bytes: int) -> list[_FileSplit]:
    """Split a gzipped file into equal byte ranges.

    Uncompressed files are not split, since only gzip members reliably mark record boundaries.
    """
    n_splits = file.size // max_bytes + 1 if file.base_name.endswith(".gz") else 1
    offsets = (file.size * i // n_splits for i in range(n_splits + 1))
    return [
        _FileSplit(file.path, start, stop)
        for start, stop in pairwise(offsets)
        if start < stop
    ]


def _written_paths(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _build_predicate(spark_filter: api.Filter) -> Callable[[dict], bool] | None:
    """Convert a filter to a predicate on header columns, or return None if Spark must apply it."""
    is_negated = isinstance(spark_filter, api.Not)
    base_filter = spark_filter.child if is_negated else spark_filter
    column, *nested_fields = getattr(base_filter, "attribute", [None])
    if nested_fields or column in (None, *_BLOCK_COLUMNS):
        return None
    if isinstance(base_filter, (api.IsNull, api.IsNotNull)):
        expects_null = isinstance(base_filter, api.IsNull) != is_negated
        return lambda row: (row[column] is None) == expects_null
    compare = _COMPARISONS.get(type(base_filter))
    if compare is None or None in (
        base_filter.value if isinstance(base_filter, api.In) else [base_filter.value]
    ):
        return None
    return (
        lambda row: row[column] is not None
        and compare(row[column], base_filter.value) != is_negated
    )


def _read_block(
    stream: BinaryIO, end: int, content_type: str | None, needs_payload: bool
) -> dict:
    block = {}
    if (content_type or "").lower().startswith("application/http"):
        version, status, *_ = [*stream.readline(end - stream.tell()).split(), b"", b""]
        if version.startswith(b"HTTP/") and status.isdigit() and len(status) == 3:
            block["http_status"] = int(status)
        block["http_headers"] = read_fields(stream, end)
    if needs_payload:
        block["payload"] = read_exactly(stream, end - stream.tell())
    return block


def _encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            for row in batch.slice(start, _BATCH_ROWS).to_pylist():
                headers = [
                    (name, row.get(column)) for column, name in HEADER_COLUMNS.items()
                ]
                headers += row.get("headers") or []
                non_null_headers = [
                    (name, value) for name, value in headers if value is not None
                ]
                yield encode_record(non_null_headers, row["block"] or b"")
