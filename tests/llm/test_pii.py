"""Test PII detection and redaction. All addresses, card and account numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from shelfwise.llm.pii import detect_pii, redact
from shelfwise.llm.queries import personal_data
from tests.llm.samples import collect_multiset, make_edge_case_rows, table


def is_luhn_valid(digits):
    terms = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 14 <= len(extract_digits(t)) <= 19
        and is_luhn_valid(extract_digits(t)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def build_expected_report(doc_id, text):
    spans = sorted(
        (match.start(), rank, pii_type, match.end())
        for rank, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
    )
    counts = [
        sum(span[2] == pii_type for span in spans) for pii_type in REFERENCE_DETECTORS
    ]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_high_confidence_pii_types_match_reference_regexes(spark, tmp_path):
    fragments = [
        *"ab@@..-- _+(1🙂\n",
        "255.",
        "256.",
        "007.",
        "1.2.3",
        "x@y.z",
        "4111111111111111",
    ]
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices([*fragments, "+1 555 0100"], k=60))) for i in range(400)
    ]
    rows += make_edge_case_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [build_expected_report(*row) for row in rows]
    assert all(
        any(report[count_index] for report in expected) for count_index in range(1, 5)
    )
    assert collect_multiset(
        personal_data(spark, str(tmp_path)).drop("spans")
    ) == Counter(expected)


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 4, 31, 0.8)],
        "bank GB82WEST12345698765432": [("iban", 5, 27, 1.0)],
        "bank GB83WEST12345698765432": [],
        "4111-1111-1111-1111": [("card", 0, 19, 0.7)],
        "Visa: 4111-1111-1111-1111": [("card", 6, 25, 1.0)],
        "Visa: 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", 8, 15, 0.4)],
        "SSN 123-45-6789": [("ssn", 4, 15, 0.65)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "call (202) 555-0143": [("local_phone", 5, 19, 0.65)],
        "call about order 202-555-0143": [],
        "call +1 (202) 555-0143": [("phone", 5, 22, 0.9)],
    }
    result = detect_pii(table(spark, enumerate(cases))).collect()
    assert {row.text: list(map(tuple, row.spans)) for row in result} == cases


def test_redaction_and_long_character_runs(spark):
    long_runs = "@ " + "a" * 300_000 + " " + "7" * 300_000
    rows = [(1, "é me@1.2.3.4.org or 10.0.0.1!"), (2, None), (3, long_runs)]
    redacted_df = redact(detect_pii(table(spark, rows))).select("doc_id", "text")
    assert dict(redacted_df.collect()) == {1: "é <EMAIL> or <IP>!", 2: "", 3: long_runs}


def test_malformed_bytes_and_empty_table(spark):
    # The first byte is deliberately invalid UTF-8.
    malformed_col = lit(b"\xff a@b.c").cast("string").alias("text")
    (row,) = detect_pii(
        spark.range(1).select(lit(1).alias("doc_id"), malformed_col)
    ).collect()
    assert list(map(tuple, row.spans)) == [("email", 2, 7, 0.8)]
    assert detect_pii(table(spark, [])).collect() == []
