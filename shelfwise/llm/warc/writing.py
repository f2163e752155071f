"""Write captures as WARC 1.1 files, deduplicating payloads with revisit records."""

import uuid
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    map_entries,
    md5,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from shelfwise.llm.support.batches import Batches, Columns, map_batches
from shelfwise.llm.support.corpus import select_exact_columns
from shelfwise.llm.support.scale import broadcast_if_small, salted_join
from shelfwise.llm.support.scratch import Scratch, published
from shelfwise.sources import files

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"


def write_captures(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = 1,
) -> int:
    """Write a response record for each capture, plus request and metadata records if present.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the
    highest ``precedence`` stores the payload and the others become revisit records. Null precedence
    ranks lowest, and ties, including duplicate rows, resolve to exactly one row.

    A null payload is written as empty; any other null omits the corresponding header or record.
    Line breaks in URLs are percent-encoded. Payloads are never truncated, extra columns are
    ignored, and empty input produces no WARC files.

    Args:
        captures: ``precedence``, ``url``, ``fetched_at`` (in UTC), ``media_type``, the binary
            ``payload``, the HTTP ``request`` as a string, and ``metadata`` as a string map.
        folder: Output directory, with one file per task. Must be empty and on shared storage.
        min_revisit_bytes: Payloads below this size are never deduplicated.
        level: The gzip compression level. Each record is compressed separately.

    Returns:
        The number of captures written.
    """
    spark = captures.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    columns = (
        "precedence",
        "url",
        "fetched_at",
        "media_type",
        "payload",
        "request",
        "metadata",
    )
    rows = select_exact_columns(captures, *columns).withColumn(
        "payload", coalesce("payload", lit(b""))
    )
    is_large = octet_length("payload") >= min_revisit_bytes
    payload_hash = when(is_large, unhex(sha2("payload", 256)))
    with Scratch(spark) as scratch:
        rows = scratch.store(
            rows.withColumns(
                {"row": monotonically_increasing_id(), "content": payload_hash}
            )
        )
        rows = rows.join(
            broadcast_if_small(_find_revisits(rows, scratch)), "row", "left"
        )
        write_partition = partial(
            _write_file, folder=files.qualify_path(spark, folder), level=level
        )
        counts = scratch.store(
            map_batches(_serialize_records(rows), write_partition, "captures long")
        )
        num_written = counts.agg(F.sum("captures")).first()[0] or 0
    files.touch(spark, f"{folder}/_SUCCESS")
    return num_written


def _find_revisits(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``row`` with a duplicate payload to the ``original`` row that stores it."""
    hashed_df = rows.filter(col("content").isNotNull())
    original_row = F.max(struct("precedence", "row"))["row"].alias("original")
    groups = hashed_df.groupBy("content").agg(count("*").alias("copies"), original_row)
    duplicates = scratch.store(groups.filter(col("copies") > 1))
    joined = salted_join(
        hashed_df.select("content", "row"), duplicates, ["content"], "copies", ["row"]
    )
    return scratch.store(joined.filter("row != original").select("row", "original"))


def _serialize_records(rows: DataFrame) -> DataFrame:
    """Serialize each capture into binary ``request``, ``main`` and ``metadata`` record columns."""
    run_id = uuid.uuid4().hex

    def build_record_id(id_column: str, role: str) -> Column:
        digest = md5(concat(lit(run_id + role), col(id_column).cast("string")))
        first, second, third, fourth, fifth = (
            substring(digest, start, size)
            for start, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        )
        parts = (
            "<urn:uuid:",
            first,
            "-",
            second,
            "-3",
            third,
            "-8",
            fourth,
            "-",
            fifth,
            ">",
        )
        return concat(*map(lit, parts))

    def build_record(
        record_type: Column, role: str, fields: Mapping[str, Column], block: Column
    ) -> Column:
        date = date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id("row", role),
            "WARC-Date": date,
            "WARC-Target-URI": _escape_newlines(col("url")),
            **fields,
            "Content-Length": octet_length(block),
        }
        return concat(
            _serialize_headers("WARC/1.1", headers), block, lit(_HEADER_TERMINATOR)
        ).alias(role)

    def build_companion_record(role: str, media_type: str, text: Column) -> Column:
        fields = {
            "WARC-Concurrent-To": build_record_id("row", "main"),
            "Content-Type": lit(media_type),
        }
        return build_record(lit(role), role, fields, text.cast("binary"))

    is_revisit = col("original").isNotNull()
    http_headers = {
        "Content-Type": _escape_newlines(col("media_type")),
        "Content-Length": octet_length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Refers-To": build_record_id("original", "main"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    metadata_lines = transform(
        map_entries("metadata"),
        lambda e: concat(
            _escape_newlines(e["key"]),
            lit(": "),
            _escape_newlines(e["value"]),
            lit("\r\n"),
        ),
    )
    blocks = rows.withColumn(
        "block", concat(_serialize_headers("HTTP/1.1 200 OK", http_headers), body)
    )
    return blocks.select(
        build_companion_record(
            "request", "application/http; msgtype=request", col("request")
        ),
        build_record(
            when(is_revisit, "revisit").otherwise("response"),
            "main",
            fields,
            col("block"),
        ),
        build_companion_record(
            "metadata", "application/warc-fields", array_join(metadata_lines, "")
        ),
    )


def _serialize_headers(start_line: str, headers: Mapping[str, Column]) -> Column:
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    text = concat_ws("\r\n", lit(start_line), *lines)
    return concat(text.cast("binary"), lit(_HEADER_TERMINATOR))


def _escape_newlines(text: Column) -> Column:
    return replace(replace(text, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _write_file(batches: Batches, folder: str, level: int) -> Iterator[Columns]:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    num_captures = 0
    with published(
        f"{folder}/archive-{TaskContext.get().partitionId():06d}.warc.gz"
    ) as file:
        for batch in chain([first_batch], batches):
            num_captures += len(batch)
            for records in zip(*batch.columns):
                for record in records:
                    if record.is_valid:
                        file.write(
                            zlib.compress(record.as_buffer(), level, _GZIP_WBITS)
                        )
    yield ([num_captures],)
