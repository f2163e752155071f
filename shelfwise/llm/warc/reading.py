"""Streaming reader for WARC files.

Records are parsed into narrow rows that store the payload's location instead of its bytes. This
keeps payloads out of shuffles: they are fetched last, only for the rows that are still needed.
"""

import io
import re
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.llm.support.batches import (
    MAX_BATCH_BYTES,
    Batches,
    Columns,
    map_batches,
    slices_by_size,
)
from shelfwise.llm.support.scratch import locate

COMPANION_TYPES = ("request", "metadata")

_RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, "
    "headers map<string,string>, http_head string, body binary, "
    "payload_at struct<file:string,offset:long,size:long>"
)
_RECORDS_PER_BATCH = 2000

# Archives store raw HTTP messages, and some servers end lines with a bare LF instead of CRLF.
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files at ``path``, one row per record.

    Files are streamed, so they can be any size. A corrupt or truncated file fails the job with an
    error that includes its path.

    Returns:
        ``record_id`` (derived from the file path and offset if missing), ``record_type``,
        ``concurrent_to``, the remaining ``headers`` keyed by lowercase name, ``http_head``, the
        ``body`` of a request or metadata record, and ``payload_at`` for ``with_payloads``.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_batches(reader.load(path).select("path"), _scan_files, _RECORD_SCHEMA)


def with_payloads(rows: DataFrame) -> DataFrame:
    """Add the raw ``payload`` referenced by ``payload_at``, or null if ``payload_at`` is null.

    Rows are range-partitioned so that each task reads a contiguous range of the archives. To avoid
    skew, rows sharing a heavily duplicated payload are split by ``capture_id`` or ``record_id``.
    """
    rows = rows.drop("payload")
    tiebreaker = "capture_id" if "capture_id" in rows.columns else "record_id"
    sort_keys = [col("payload_at.file"), col("payload_at.offset")]
    sorted_df = rows.repartitionByRange(*sort_keys, tiebreaker).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        sorted_df, _fetch_payloads, f"{rows.schema.toDDL()}, payload binary"
    )


def _scan_files(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            try:
                with _open_archive(path) as stream:
                    for records in batched(
                        _parse_records(stream, path), _RECORDS_PER_BATCH
                    ):
                        yield list(map(list, zip(*records)))
            except (OSError, ValueError) as error:
                raise ValueError(f"Can't read the archive {path}: {error}") from error


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple]:
    position = 0
    while line := stream.readline():
        position += len(line)
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins at byte {position - len(line)}")
        headers, concurrent_to, header_size = _read_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError(
                f"the record before byte {position + header_size} is incomplete"
            )
        position += header_size + len(block)

        http_head, payload = None, block
        if headers.get("content-type", "").lower().startswith("application/http"):
            head, payload = _HEADER_END_PATTERN.split(block, maxsplit=1)
            http_head = head.decode(errors="replace")
        record_type = headers.pop("warc-type", None)
        body = payload if record_type in COMPANION_TYPES else None
        payload_location = (path, position - len(payload), len(payload))
        record_id = headers.pop("warc-record-id", None) or f"<{path}#{position}>"
        yield record_id, record_type, concurrent_to, headers, http_head, body, payload_location


def _read_headers(stream: BinaryIO) -> tuple[dict[str, str], list[str], int]:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    raw = b"".join(lines)
    unfolded = raw.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    headers, concurrent_to = {}, []
    for field in unfolded.split("\n")[:-1]:
        name, _, value = field.partition(":")
        if (name := name.lower()) == "warc-concurrent-to":
            concurrent_to.append(value.strip())
        else:
            headers[name] = value.strip()
    return headers, concurrent_to, len(raw) + len(line)


def _fetch_payloads(batches: Batches) -> Iterator[Columns]:
    reader = _ArchiveRangeReader()
    for batch in batches:
        sizes = batch["payload_at"].flatten()[2].fill_null(0).to_numpy()
        for row_slice in slices_by_size(sizes, 4 * MAX_BATCH_BYTES):
            chunk = batch[row_slice]
            locations = zip(
                *(field.to_pylist() for field in chunk["payload_at"].flatten())
            )
            yield *chunk.columns, [reader.read(*location) for location in locations]
    reader.close()


class _ArchiveRangeReader:
    """Reads archive byte ranges in ascending offset order, decompressing each file only once."""

    def __init__(self):
        self._stream = io.BytesIO()
        self._path = None
        self._position = 0
        self._last = b""

    def read(self, path: str | None, offset: int, size: int) -> bytes | None:
        if path is None:
            return None
        if path != self._path:
            self.close()
            self._stream, self._path, self._position = _open_archive(path), path, 0
        if self._position != offset + size:
            for start in range(self._position, offset, MAX_BATCH_BYTES):
                self._stream.read(min(offset - start, MAX_BATCH_BYTES))
            self._last, self._position = self._stream.read(size), offset + size
        if len(self._last) != size:
            raise ValueError(
                f"The archive {path} has changed since its records were read"
            )
        return self._last

    def close(self) -> None:
        self._stream.close()


def _open_archive(path: str) -> BinaryIO:
    file_system, location = locate(path)
    return io.BufferedReader(file_system.open_input_stream(location), MAX_BATCH_BYTES)
