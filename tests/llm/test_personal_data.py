"""Personal data. Every address, number and credential here is made up for the tests."""

import random

from hoopcast.llm.personal_data import BASE_RECOGNIZERS, find_personal_data, redact
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_colliding_columns_preserved,
    documents,
    read_sample_documents,
    with_colliding_columns,
)

FRAGMENTS = ["a@b.example", "_x", "@", ".", "-", " ", " ", "🏀é", "\n"]
FRAGMENTS += ["1.2.3.4", "0255.", "256", "7"]
FRAGMENTS += [
    "4111 1111 1111 1111",
    "4111111111111112",
    "+1 (555) 555-0100",
    "+",
    " order ",
]


def findings_by_text(spark, texts) -> dict:
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    return {row.text: row.findings for row in rows}


def test_base_recognizers_match_reference_patterns_in_any_context(spark, small_dir):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(1500)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "a@b.c_d@e.f", "é 1.2.3.4 " * 700]
    rows = read_sample_documents(small_dir) + [(None, text) for text in texts]
    result_df = find_personal_data(
        with_colliding_columns(documents(spark, rows), "findings")
    )
    assert_no_python_udfs(result_df)
    result_rows = result_df.collect()
    base_kinds = {recognizer.kind for recognizer in BASE_RECOGNIZERS}
    assert len(result_rows) == len(rows)
    assert_colliding_columns_preserved(result_rows)
    for row in result_rows:
        spans = [tuple(span[:3]) for span in row.findings if span.kind in base_kinds]
        assert spans == brute_force.find_basic_pii(row.text)


def test_findings_are_validated_by_checksum_and_scored_by_context(spark):
    expected = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 70)],
        "IBAN: GB82WEST12345698765432.": [("iban", 100)],
        "IBAN: GB83WEST12345698765432.": [],
        "serial GB82WEST12345698765432": [],
        "routing 123456780": [("routing_number", 55)],
        "routing 123456789": [],
        "just 123456780": [],
        "Visa 4222222222222": [("short_card", 60)],
        "123-45-6789 is my SSN": [("ssn", 65)],
        "SSN 666-45-6789": [],
        f"SSN {'far ' * 20}123-45-6789": [],
        "call (555) 555-0100": [("local_phone", 65)],
        "recall 555-555-0100": [],
        "call +1 (555) 555-0100": [("phone", 100)],
        f'api_key = "{"made0up" * 5}"': [("credential", 55)],
        f"commit {'made0up' * 5}": [],
        "version 1.2.3.4": [("ip", 50)],
    }
    findings = findings_by_text(spark, expected)
    assert {
        text: [(s.kind, s.score) for s in spans] for text, spans in findings.items()
    } == expected


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000]
    texts = [f"{run} or a@b.example" for run in runs] + ["x@" + "a." * 150_000]
    for spans in findings_by_text(spark, texts).values():
        assert [span.kind for span in spans] == ["email"]


def test_fully_redacts_overlapping_spans(spark):
    expected = {
        "🏀 a@b.example, é 10.0.0.1.": "🏀 [EMAIL], é [IP].",
        "me@10.0.0.1 wrote": "[EMAIL] wrote",
        "+1 555 555 0100@b.example": "[PHONE][EMAIL]",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted = redact(
        find_personal_data(documents(spark, enumerate(expected)))
    ).orderBy("doc_id")
    assert [row.text for row in redacted.collect()] == list(expected.values())


def test_handles_empty_input(spark):
    assert findings_by_text(spark, []) == {}
