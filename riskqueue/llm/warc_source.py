"""A Spark data source for WARC files: `spark.read.format("warc")` and `.write.format("warc")`.

The reader evaluates pushed-down predicates on each record's headers and skips the block if they
don't match. Payloads are also skipped when the read schema has no `payload` column; otherwise they
are returned as stored. A corrupt archive fails the read with an error that names the file.

Spark 4.1 reuses a Python source's last pushed-down predicates for later queries on the same
DataFrame that push none. Reload for each query, or use `web_archive.read_archives`, which works
around this.

The target partition size is `partitionBytes`. Small files are packed together, and large files are
split at the offsets in the `.offsets` sidecar file produced by the writer. A file with no sidecar
is read by a single task, since payload bytes can be indistinguishable from the start of a record.

Paths may be on any filesystem that PyArrow supports. Null fields are omitted from the headers on
write, and missing headers are read as null. Writing an empty DataFrame creates no files, and
reading an empty directory returns no rows.
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskqueue.llm import warc_format
from riskqueue.operators.batches import distribute_package

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
METADATA_DDL = (
    f"{', '.join(f'{name} string' for name in HEADER_COLUMNS)}, content_length bigint, "
    "file string, offset bigint, headers map<string, string>, "
    "http_status int, http_headers map<string, string>"
)
RECORDS_DDL = f"{METADATA_DDL}, payload binary"

_BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}
_PUSHDOWN_COLUMNS = {*HEADER_COLUMNS, "content_length", "file", "offset"}
_OFFSETS_SUFFIX = ".offsets"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 1024

_COMPARISONS: dict[type, Callable] = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def register_warc(spark: SparkSession) -> None:
    """Register the WARC data source with the session and enable predicate pushdown."""
    distribute_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves formats through the calling thread's active session, which new threads lack.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


class WarcSource(source.DataSource):
    """Data source for WARC files.

    Read options: `partitionBytes`. Write options: `compression`, `fileBytes` and `splitBytes`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS_DDL

    def reader(self, schema: StructType) -> "WarcReader":
        if unknown_columns := set(schema.names) - {
            *_PUSHDOWN_COLUMNS,
            *_BLOCK_COLUMNS,
            "headers",
        }:
            raise ValueError(f"Records have no columns {sorted(unknown_columns)}")
        partition_bytes = int(self.options.get("partitionBytes", 128 << 20))
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), partition_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "Archives can only be appended to, with compression gzip or none"
            )
        file_bytes = int(self.options.get("fileBytes", 1 << 30))
        split_bytes = int(self.options.get("splitBytes", 4 << 20))
        return WarcWriter(
            self.options["path"], compression == "gzip", file_bytes, split_bytes
        )


@dataclass
class WarcInputPartition(source.InputPartition):
    """The (file, start, end) byte ranges that one task reads."""

    ranges: list[tuple[str, int, int]]


class WarcReader(source.DataSourceReader):
    """Reads a `.warc` or `.warc.gz` file, or all such files under a directory, recursively."""

    def __init__(self, path: str, schema: pa.Schema, partition_bytes: int) -> None:
        self.path = path
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.predicates: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.predicates = [
            predicate for predicate in filters if _can_push_down(predicate)
        ]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[WarcInputPartition]:
        partitions = [WarcInputPartition([])]
        current_bytes = 0
        for file, start, end in self._pieces():
            if current_bytes and current_bytes + end - start > self.partition_bytes:
                partitions.append(WarcInputPartition([]))
                current_bytes = 0
            current_bytes += end - start
            ranges = partitions[-1].ranges
            if ranges and ranges[-1][0] == file:
                _, start, _ = ranges.pop()
            ranges.append((file, start, end))
        return partitions

    def read(self, partition: WarcInputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(*byte_range) for byte_range in partition.ranges
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _pieces(self) -> Iterator[tuple[str, int, int]]:
        """Yield the file splits: the smallest byte ranges that can be read independently."""
        filesystem, path = _resolve_filesystem(self.path)
        file_infos = [filesystem.get_file_info(path)]
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        file_sizes = {info.path: info.size for info in file_infos if info.is_file}
        for file in sorted(
            name for name in file_sizes if name.endswith((".warc", ".warc.gz"))
        ):
            split_offsets = {0, file_sizes[file]}
            if (
                file_sizes[file] > self.partition_bytes
                and file + _OFFSETS_SUFFIX in file_sizes
            ):
                with filesystem.open_input_stream(
                    file + _OFFSETS_SUFFIX
                ) as offsets_file:
                    split_offsets.update(map(int, offsets_file.read().split()))
            yield from (
                (file, start, end) for start, end in pairwise(sorted(split_offsets))
            )

    def _rows(self, file: str, start: int, end: int) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.path)
        requested_block_columns = _BLOCK_COLUMNS.intersection(self.schema.names)
        with io.BufferedReader(filesystem.open_input_file(file), 1 << 18) as stream:
            try:
                for record in warc_format.read_records(
                    stream, start, end, file.endswith(".gz")
                ):
                    row = _header_columns(record, file)
                    if not all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self.predicates
                    ):
                        continue
                    if requested_block_columns:
                        row["http_status"], row["http_headers"] = (
                            record.read_http_head()
                        )
                    if "payload" in requested_block_columns:
                        row["payload"] = record.read_rest()
                    yield row
            except warc_format.CorruptArchiveError as error:
                raise warc_format.CorruptArchiveError(f"{file}: {error}") from error


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    """The final paths of the files written by one task."""

    files: list[str]


@dataclass
class WarcWriter(source.DataSourceArrowWriter):
    """Appends files to a directory, renaming them to their final paths once all tasks succeed.

    Rows may contain the `HEADER_COLUMNS`, extra `headers`, `http_status` with `http_headers`, and
    `payload`. Other columns are ignored.
    """

    path: str
    compressed: bool
    file_bytes: int
    split_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        records = (
            _encode_row(row, self.compressed)
            for batch in iterator
            for start in range(0, len(batch), _BATCH_ROWS)
            for row in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        files = []
        for first_record in records:
            file = f"{output_dir}/{uuid.uuid4().hex}.warc{'.gz' if self.compressed else ''}"
            with filesystem.open_output_stream(
                _in_progress_path(file), buffer_size=1 << 20
            ) as archive:
                split_offsets = self._fill(archive, chain([first_record], records))
            with filesystem.open_output_stream(
                _in_progress_path(file + _OFFSETS_SUFFIX)
            ) as offsets_file:
                offsets_file.write(
                    "".join(f"{offset}\n" for offset in split_offsets).encode()
                )
            files += [file + _OFFSETS_SUFFIX, file]
        return WarcCommitMessage(files)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for file in chain.from_iterable(message.files for message in messages):
            filesystem.move(_in_progress_path(file), file)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, _ = _resolve_filesystem(self.path)
        for file in chain.from_iterable(
            message.files for message in messages if message
        ):
            filesystem.delete_file(_in_progress_path(file))

    def _fill(self, archive: pa.NativeFile, records: Iterator[bytes]) -> list[int]:
        """Write records until the file reaches `file_bytes`, and return its split offsets."""
        split_offsets, bytes_written = [0], 0
        for record in records:
            if bytes_written - split_offsets[-1] >= self.split_bytes:
                split_offsets.append(bytes_written)
            bytes_written += archive.write(record)
            if bytes_written >= self.file_bytes:
                break
        return split_offsets


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    has_scheme = ":" in path.partition("/")[0]
    return fs.FileSystem.from_uri(path) if has_scheme else (fs.LocalFileSystem(), path)


def _in_progress_path(file: str) -> str:
    return f"{file}.open"


def _header_columns(record: warc_format.WarcRecord, file: str) -> dict:
    row = {
        column: record.headers.get(name.lower())
        for column, name in HEADER_COLUMNS.items()
    }
    length = int(record.headers["content-length"])
    return dict(
        row,
        content_length=length,
        file=file,
        offset=record.offset,
        headers=record.headers,
    )


def _encode_row(row: dict, compressed: bool) -> bytes:
    headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
    reserved_names = {
        "content-length",
        *(name.lower() for name in headers if headers[name] is not None),
    }
    extra_headers = row.get("headers") or ()
    headers |= {
        name: value
        for name, value in extra_headers
        if name.lower() not in reserved_names
    }
    block = row.get("payload") or b""
    if row.get("http_status") is not None:
        http_headers = dict(row.get("http_headers") or ())
        block = (
            warc_format.encode_headers(f"HTTP/1.1 {row['http_status']} ", http_headers)
            + block
        )
    return warc_format.encode_record(headers, block, compressed)


def _can_push_down(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _can_push_down(predicate.child)
    supported_types = (
        *_COMPARISONS,
        source.IsNull,
        source.IsNotNull,
        source.EqualNullSafe,
    )
    return (
        isinstance(predicate, supported_types)
        and ".".join(predicate.attribute) in _PUSHDOWN_COLUMNS
    )


def _evaluate_predicate(predicate: source.Filter, row: dict) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic: comparisons with null return None."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    match predicate:
        case source.IsNull():
            return value is None
        case source.IsNotNull():
            return value is not None
        case source.EqualNullSafe():
            return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
