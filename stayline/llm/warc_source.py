"""The `warc` data source: web archives as a table of records, for reading and appending.

Executors open the files through PyArrow, so a path is a URI of a file system that PyArrow supports (`hdfs:`, `s3:`,
`gs:` and others) or a folder that is mounted everywhere.
"""

import contextlib
import io
import operator
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayline.errors import SourceError, ValidationError
from stayline.llm import warc_format

# The headers that have a column of their own. Filters on these and on `content_length` are applied while reading.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_type": "WARC-Identified-Payload-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "truncated": "WARC-Truncated",
}
HEADERS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in HEADER_COLUMNS),
        "content_length bigint, headers map<string, string>, file string",
    ]
)
SCHEMA = f"{HEADERS_SCHEMA}, http_head string, payload binary"

SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
PARTITION_BYTES = 128 * 2**20
FILE_BYTES = 128 * 2**20
BATCH_BYTES = 4 * 2**20

COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcDataSource(api.DataSource):
    """Options: `path`, a file or folder; `partitionBytes` for reading; `fileBytes` and `compression` for writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partitionBytes", PARTITION_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValidationError("Archives are never overwritten; use the append mode")
        compress = self.options.get("compression", "gzip") != "none"
        return WarcWriter(
            self.options["path"],
            int(self.options.get("fileBytes", FILE_BYTES)),
            compress,
        )


@dataclass
class FileGroup(api.InputPartition, api.WriterCommitMessage):
    """The files that one task reads or has written."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Reads a block only if the record's headers pass the filters and the schema has a column for it."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[FileGroup]:
        """Whole files, largest first, grouped up to the partition size. A file has no safe place to be split."""
        file_system, root = _resolve_path(self._path)
        found = [file_system.get_file_info(root)]
        if found[0].type == fs.FileType.NotFound:
            raise SourceError(f"No archives at {self._path}")
        if not found[0].is_file:
            listed = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            found = [
                file
                for file in listed
                if file.is_file and file.base_name.endswith(SUFFIXES)
            ]
        groups, size = [FileGroup([])], 0
        for file in sorted(found, key=lambda file: (-file.size, file.path)):
            if groups[-1].paths and size + file.size > self._partition_bytes:
                groups.append(FileGroup([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in self._rows(partition.paths):
            rows.append(row)
            if (size := size + len(row.get("payload", b"")) + 1024) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, paths: list[str]) -> Iterator[dict[str, object]]:
        file_system, _ = _resolve_path(self._path)
        wants_block = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        for path in paths:
            with io.BufferedReader(
                file_system.open_input_file(path), warc_format.CHUNK_BYTES
            ) as file:
                for record in warc_format.read_records(file):
                    row = {
                        column: record.headers.get(name.lower())
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row.update(
                        content_length=record.length, headers=record.headers, file=path
                    )
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield row | _parse_content(record) if wants_block else row


class WarcWriter(api.DataSourceArrowWriter):
    """Appends rows with any of the source's columns as records; `headers` adds those that have no column.

    A missing type is `resource`, and a missing id, date or payload digest is filled in. Every task attempt writes
    files of its own ending in `.open`, which readers ignore. They get their names only when the whole job has
    succeeded, so an attempt that is lost or repeated adds no record twice.
    """

    def __init__(self, path: str, file_bytes: int, compress: bool):
        self._path = path
        self._file_bytes = file_bytes
        self._compress = compress
        self._date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        file_system, root = _resolve_path(self._path)
        file_system.create_dir(root)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._record(row) for rows in slices for row in rows.to_pylist())
        written = FileGroup([])
        while record := next(records, None):
            written.paths.append(
                f"{root}/{uuid.uuid4().hex}.warc{'.gz' * self._compress}.open"
            )
            with file_system.open_output_stream(
                written.paths[-1], None, BATCH_BYTES
            ) as file:
                size = file.write(record)
                while size < self._file_bytes and (record := next(records, None)):
                    size += file.write(record)
        return written

    def commit(self, messages: list[FileGroup]) -> None:
        file_system, root = _resolve_path(self._path)
        file_system.create_dir(root)
        for path in (path for message in messages for path in message.paths):
            file_system.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[FileGroup | None]) -> None:
        file_system, _ = _resolve_path(self._path)
        for path in (path for message in messages if message for path in message.paths):
            with contextlib.suppress(FileNotFoundError):
                file_system.delete_file(path)

    def _record(self, row: Mapping[str, object]) -> bytes:
        payload = row.get("payload") or b""
        head = row.get("http_head")
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        headers["WARC-Type"] = row.get("record_type") or "resource"
        headers["WARC-Record-ID"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        headers["WARC-Date"] = row.get("date") or self._date
        headers["WARC-Payload-Digest"] = row.get(
            "payload_digest"
        ) or warc_format.format_warc_digest(payload)
        taken = {"content-length", *map(str.lower, headers)}
        headers.update(
            (name, value)
            for name, value in row.get("headers") or ()
            if name.lower() not in taken
        )
        block = (
            payload
            if head is None
            else head.encode("latin-1", "replace") + b"\r\n\r\n" + payload
        )
        return warc_format.serialize_record(headers, block, self._compress)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    local = re.sub(r"^file:(//)?", "", path)
    if "://" in local:
        return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(local)


def _parse_content(record: warc_format.Record) -> dict[str, object]:
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": record.block()}
    head, body = warc_format.split_http_message(record.block())
    return {"http_head": head.decode("latin-1"), "payload": body}


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_known = isinstance(
        condition, (*COMPARISONS, api.In, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return is_known and ".".join(condition.attribute) in (
        *HEADER_COLUMNS,
        "content_length",
        "file",
    )


def _evaluate_filter(condition: api.Filter, row: Mapping[str, object]) -> bool | None:
    """A filter's value as in SQL, where None is unknown."""
    if isinstance(condition, api.Not):
        inner = _evaluate_filter(condition.child, row)
        return None if inner is None else not inner
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, api.In):
        return value in condition.value or (None if None in condition.value else False)
    return COMPARISONS[type(condition)](value, condition.value)
