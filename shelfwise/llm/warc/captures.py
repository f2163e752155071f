"""Assembling WARC records into captures: a response with its request and metadata records.

Records of one capture reference each other via ``WARC-Concurrent-To``. Crawlers differ in link
direction and may split the records across files, so joins follow the links in both directions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_sort,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm.support.corpus import select_exact_columns
from shelfwise.llm.support.scale import broadcast_if_small, salted_join
from shelfwise.llm.support.scratch import Scratch, materialize
from shelfwise.llm.warc.reading import COMPANION_TYPES

CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
MAX_NESTED_RECORDS = 1000

_NESTED_RECORD_COLUMNS = ("record_id", "record_type", "headers", "http_head")


def assemble_captures(
    records: DataFrame, max_nested: int = MAX_NESTED_RECORDS
) -> DataFrame:
    """Build one nested row per response, revisit or resource record from ``read_records``.

    Each companion (request or metadata) record is assigned to the capture that is fewest links
    away, with ties broken by smallest id. An unmatched companion becomes a capture without a
    response. Records are deduplicated by id, and other record types are dropped. A capture with
    more than ``max_nested`` companions overflows into extra rows with ``part`` > 0 and no response.
    A missing header yields null, other columns are ignored, and empty input yields no rows.

    Returns:
        ``capture_id``, ``part``, ``target_uri``, ``captured_at``, ``response``, ``requests``,
        ``metadata`` (with parsed ``fields``), and ``payload_at``. For a revisit, ``payload_at``
        points to the payload of the capture described in ``original``; both are null if that
        capture is not in the input.
    """
    records = select_exact_columns(
        records, *_NESTED_RECORD_COLUMNS, "concurrent_to", "body", "payload_at"
    )
    with Scratch(records.sparkSession) as scratch:
        records = scratch.store(records.dropDuplicates(["record_id"]))
        primary_records = records.filter(
            col("record_type").isin(*CAPTURE_RECORD_TYPES)
        ).select(
            col("record_id").alias("capture_id"),
            lit(0).cast("long").alias("part"),
            struct(*_NESTED_RECORD_COLUMNS).alias("response"),
            "payload_at",
        )
        companions = records.filter(col("record_type").isin(*COMPANION_TYPES))
        assignments = _resolve_capture_ids(
            records, primary_records, companions, scratch
        )
        grouped = _group_companions(companions, assignments, max_nested, scratch)
        captures = materialize(
            _build_capture_rows(
                primary_records.join(grouped, ["capture_id", "part"], "full")
            )
        )
    return _resolve_revisits(captures)


def _resolve_capture_ids(
    records: DataFrame,
    primary_records: DataFrame,
    companions: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Map each companion's ``record_id`` to a ``capture_id`` using breadth-first search."""
    directed_edges = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    unassigned = companions.select("record_id")
    frontier = primary_records.select(
        col("capture_id").alias("record_id"), "capture_id"
    )
    assignments = frontier.limit(0)
    num_unassigned = unassigned.count()
    while num_unassigned:
        candidates = edges.join(frontier.toDF("other", "capture_id"), "other")
        min_capture_ids = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        frontier = scratch.store(
            min_capture_ids.join(unassigned, "record_id", "left_semi")
        )
        if not (frontier_size := frontier.count()):
            break
        assignments = assignments.union(frontier)
        num_unassigned = num_unassigned - frontier_size
        unassigned = unassigned.join(frontier, "record_id", "left_anti")
    return assignments


def _group_companions(
    companions: DataFrame, assignments: DataFrame, max_nested: int, scratch: Scratch
) -> DataFrame:
    part_counts = assignments.groupBy("capture_id").agg(
        ceil(count("*") / max_nested).alias("parts")
    )
    oversized_captures = broadcast_if_small(
        scratch.store(part_counts.filter(col("parts") > 1))
    )
    part = pmod(xxhash64("record_id"), coalesce("parts", lit(1)))
    return (
        companions.join(
            assignments.join(oversized_captures, "capture_id", "left"),
            "record_id",
            "left",
        )
        .groupBy(
            coalesce("capture_id", "record_id").alias("capture_id"), part.alias("part")
        )
        .agg(collect_list(struct(*_NESTED_RECORD_COLUMNS, "body")).alias("companions"))
    )


def _build_capture_rows(joined: DataFrame) -> DataFrame:
    def compare_ids(left: Column, right: Column) -> Column:
        return when(left["record_id"] < right["record_id"], -1).otherwise(1)

    def filter_companions(record_type: str) -> Column:
        companions = coalesce("companions", array())
        return array_sort(
            F.filter(companions, lambda record: record["record_type"] == record_type),
            compare_ids,
        )

    def get_header(name: str) -> Column:
        companion_values = transform(
            "companions", lambda record: record["headers"][name]
        )
        return coalesce(col("response.headers")[name], array_min(companion_values))

    return joined.select(
        "capture_id",
        "part",
        get_header("warc-target-uri").alias("target_uri"),
        get_header("warc-date").try_cast("timestamp_ntz").alias("captured_at"),
        "response",
        filter_companions("request").alias("requests"),
        transform(filter_companions("metadata"), _with_body_fields).alias("metadata"),
        "payload_at",
    )


def _with_body_fields(record: Column) -> Column:
    """Parse the body's ``name: value`` lines into ``fields``, an array because names may repeat."""

    def parse_field(line: Column) -> Column:
        name_value = split(line, ":", 2)
        value = btrim(name_value[1], lit(" \t\r"))
        return struct(name_value[0].alias("name"), value.alias("value"))

    lines = split(record["body"].cast("string"), "\n")
    fields = transform(F.filter(lines, lambda line: line.contains(":")), parse_field)
    is_warc_fields = record["headers"]["content-type"] == "application/warc-fields"
    return record.withField("fields", when(is_warc_fields, fields))


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    revisits = captures.filter(is_revisit).drop("payload_at")
    revisits = revisits.withColumn("wanted", col("response.headers")["warc-refers-to"])
    non_revisits = captures.filter(~is_revisit)
    capture_lookup = non_revisits.select(
        col("capture_id").alias("wanted"),
        struct("capture_id", "target_uri", "captured_at", "metadata").alias("original"),
        "payload_at",
    )
    revisits = revisits.fillna({"wanted": ""})
    originals = materialize(
        revisits.groupBy("wanted").count().join(capture_lookup, "wanted", "left")
    )
    resolved = salted_join(revisits, originals, ["wanted"], "count", ["capture_id"])
    resolved = resolved.select(*captures.columns, "original")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
