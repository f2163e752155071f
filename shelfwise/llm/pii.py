"""PII detection and redaction.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm
them, and context words raise or lower their score. Only candidate matching runs in Python, because
Spark does not report match positions. No shuffle is required.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    concat,
    conv,
    forall,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from shelfwise.llm.support.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    make_text_udf,
)
from shelfwise.llm.support.corpus import sanitize_utf8, select_texts

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context words that indicate a false positive: a number that only looks like PII.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_CANDIDATES_TYPE = (
    "array<struct<start:int,rank:int,end:int,value:string,context:string>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    Attributes:
        kind: The label assigned to detected spans.
        trigger: A cheap prefilter pattern that every match contains. Texts without it are skipped.
        pattern: Finds leftmost non-overlapping candidates. A rejected match is not retried.
        min_length: Minimum candidate length. Shorter matches cannot pass validation.
        confirm: Validator that checks whether a matched value is well-formed.
        score: The base score of a validated span, before context adjustments.
        context: Lowercase words that raise the score when they appear near the match.
        certain: Whether validated spans are reported regardless of their score.
    """

    kind: str
    trigger: str
    pattern: str
    min_length: int
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    certain: bool = False


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""
    doubled = split(translate(reverse(digits), "0123456789", "0246813579"), "")
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, index: when(index % 2 == 1, doubled[index])
        .otherwise(digit)
        .cast("int"),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an account number without spaces has valid ISO 13616 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(account, lit(5)), substring(account, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _always_valid(_: Column) -> Column:
    return lit(True)


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    return when(
        length(_extract_digits(value)).between(14, 19),
        passes_luhn(_extract_digits(value)),
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    account = replace(value, lit(" "))
    return when(length(account).between(15, 34), passes_mod_97(account))


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


# The email and ip lookbehinds don't affect the matches. They keep the search linear on long runs.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        min_length=5,
        confirm=_always_valid,
        score=0.8,
        context=("contact", "e-mail", "email", "mail", "mailto", "write"),
        certain=True,
    ),
    Recognizer(
        kind="ip",
        trigger="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        min_length=7,
        confirm=_is_ipv4_address,
        score=0.6,
        context=("address", "client", "host", "ip", "login", "server"),
        certain=True,
    ),
    Recognizer(
        kind="card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        min_length=14,
        confirm=_is_card_number,
        score=0.7,
        context=("amex", "card", "credit", "debit", "mastercard", "payment", "visa"),
        certain=True,
    ),
    Recognizer(
        kind="phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        min_length=11,
        confirm=_is_phone_number,
        score=0.6,
        context=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
        certain=True,
    ),
    Recognizer(
        kind="iban",
        trigger="[0-9]",
        pattern=(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
        ),
        min_length=15,
        confirm=_is_iban,
        score=0.8,
        context=("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        kind="ssn",
        trigger="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        min_length=11,
        confirm=_is_social_security_number,
        score=0.35,
        context=("security", "social", "ssn", "taxpayer"),
    ),
    Recognizer(
        kind="local_phone",
        trigger="[0-9]",
        pattern=(
            r"(?<![\w+]|[0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])"
            r"[0-9]{3}[ .-][0-9]{4}\b"
        ),
        min_length=12,
        confirm=_is_phone_number,
        score=0.35,
        context=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect the PII spans in each document.

    Produces one row per input row, including duplicates. A null or empty text has no spans.
    Spans of different kinds may overlap.
    Long texts are not truncated, other columns are ignored, and empty input yields no rows.

    Returns:
        ``doc_id``, ``text`` and ``spans``: structs of ``kind``, ``start`` and exclusive ``end`` in
        code points, and ``score``. Spans are sorted by start, then by recognizer order.
    """
    searches = [(rec.trigger, rec.pattern, rec.min_length) for rec in recognizers]
    candidates_udf = make_text_udf(
        partial(_find_candidate_spans, searches=searches), _CANDIDATES_TYPE
    )
    texts = select_texts(docs).withColumn("text", sanitize_utf8(col("text")))
    scored_spans = transform(
        "proposals", lambda span: _score_candidate(span, recognizers, min_score)
    )
    return texts.withColumn("proposals", candidates_udf("text")).select(
        "doc_id", "text", array_compact(scored_spans).alias("spans")
    )


def redact(detections: DataFrame) -> DataFrame:
    """Replace the spans found by ``detect_pii`` with tags like ``<EMAIL>``.

    Returns ``doc_id`` and the redacted ``text``. Overlapping spans merge into the first span's tag.
    """
    return map_batches(
        detections.select("doc_id", "text", "spans"),
        _mask_spans,
        "doc_id long, text string",
    )


def _find_candidate_spans(
    batch: pa.Array, searches: Sequence[tuple[str, str, int]]
) -> list[list[tuple]]:
    rows_by_trigger = {
        trigger: np.flatnonzero(pc.match_substring_regex(batch, trigger))
        for trigger in {search[0] for search in searches}
    }
    candidates = [[] for _ in range(len(batch))]
    for rank, (trigger, pattern, min_length) in enumerate(searches):
        compiled, rows = regex.compile(pattern), rows_by_trigger[trigger]
        for row, text in zip(rows, batch.take(rows).to_pylist()):
            for start, end in (match.span() for match in compiled.finditer(text)):
                if end - start >= min_length:
                    left_context = text[max(0, start - CONTEXT_CHARS) : start]
                    context = (
                        f"{left_context} {text[end : end + CONTEXT_CHARS]}".lower()
                    )
                    candidates[row].append((start, rank, end, text[start:end], context))
    return [sorted(spans) for spans in candidates]


def _score_candidate(
    span: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Validate and score a candidate span, returning null if it is rejected."""

    def context_weight(words: Sequence[str], weight: float) -> Column:
        context_words = split(span["context"], r"[^\p{L}-]+")
        keywords = lit(list(words)).cast("array<string>")
        return when(arrays_overlap(context_words, keywords), weight).otherwise(0.0)

    branches = []
    for rank, rec in enumerate(recognizers):
        raw_score = (
            rec.score
            + context_weight(rec.context, POSITIVE_CONTEXT_BONUS)
            - context_weight(NEGATIVE_CONTEXT_WORDS, NEGATIVE_CONTEXT_PENALTY)
        )
        score = F.round(least(greatest(raw_score, lit(0.0)), lit(1.0)), 2)
        scored_span = struct(
            lit(rec.kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            score.alias("score"),
        )
        is_accepted = rec.confirm(span["value"]) & (
            lit(rec.certain) | (score >= min_score)
        )
        branches.append(when(span["rank"] == rank, when(is_accepted, scored_span)))
    return coalesce(*branches)


def _mask_spans(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        masked = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            parts, cursor = [], 0
            for span in spans:
                if span["start"] >= cursor:
                    parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
                cursor = max(cursor, span["end"])
            masked.append("".join(parts) + text[cursor:])
        yield batch["doc_id"], masked
