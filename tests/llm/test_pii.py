"""Test PII detection and redaction. All addresses, numbers and secrets here are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import re
import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftbite.llm import pii, queries
from tests.comparison import values
from tests.llm.corpora import create_documents_df, prose

CARD_NUMBER = "4111 1111 1111 1111"


def reference_find_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn(value):
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(n - 9 * (n > 9) for n in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


def find_pii_matches(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in pii.find_spans(text)]


FRAGMENTS = [
    *"@.+- (\n0a😀٣",
    *"b.c x@y.z 1.2. 255 256 0001".split(),
    "+1 555",
    CARD_NUMBER,
    " order ",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_core_pii_kinds_match_reference_regexes_in_any_context(text):
    core_spans = [
        span[:3] for span in pii.find_spans(text) if span.kind in queries.CORE_PII_KINDS
    ]
    assert core_spans == reference_find_spans(text)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("BE68 5390 0754 7034 EUR", [("iban", "BE68 5390 0754 7034")]),
        ("pay GB83 WEST 1234 5698 7654 32 now", []),
        ("4111 1111 1111 1112", []),
        ("amex 378282246310005", [("short_card", "378282246310005")]),
        ("lot 378282246310005", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("part 202-555-0143", []),
        ("SSN 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN 666-45-6789", []),
        ('token = "0123456789abcdef0123"', [("secret", "0123456789abcdef0123")]),
        ('width = "0123456789abcdef0123"', []),
    ],
)
def test_matches_are_validated_by_checksum_and_context(text, wanted):
    assert find_pii_matches(text) == wanted


def test_context_words_adjust_score():
    scores = [
        pii.find_spans(f"{word} {CARD_NUMBER}")[0].score
        for word in ("invoice", "see", "visa")
    ]
    assert scores == [0.6, 0.8, 1.0]


def test_adversarial_inputs_run_in_linear_time():
    start_time = time.process_time()
    for unit in ("a", "1", "1.", "1 ", "+1", "a@", "AB12", "=a"):
        assert not [
            span for span in pii.find_spans(unit * 200_000) if span.kind != "ip"
        ]
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    ("kind", "plain", "opening", "alphabet"),
    [
        ("card", r"[0-9]([ -]?[0-9])+", "", "1 -x"),
        ("short_card", r"[0-9]([ -]?[0-9]){12,}", "1" * 11, "1 -x"),
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "a@", "a.@_"),
    ],
)
def test_candidate_spans_match_reference_regexes(kind, plain, opening, alphabet):
    (find_candidates,) = [
        recognizer.propose for recognizer in pii.RECOGNIZERS if recognizer.kind == kind
    ]
    for suffix in itertools.product(alphabet, repeat=8):
        text = opening + "".join(suffix)
        assert list(find_candidates(text)) == [
            match.span() for match in re.finditer(plain, text)
        ]


@pytest.mark.parametrize("repeated", ["7", "1 ", ".c"])
def test_long_candidate_spans_are_found_in_constant_memory(repeated):
    text = "a@b" + repeated * 200_000
    tracemalloc.start()
    candidates = [
        span for recognizer in pii.RECOGNIZERS for span in recognizer.propose(text)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert candidates and peak_bytes < 1024**2


def test_redaction_changes_only_pii_spans(spark):
    long_text = prose(1, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3)),
        (None, f"{long_text} a@b.example", None, None),
    ]
    docs_df = create_documents_df(
        spark, [*rows, *[(4, f"é😀 {CARD_NUMBER}, 10.0.0.1@host.example")] * 2]
    )
    redacted_df = pii.redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert values(redacted_df, "text", by="doc_id") == [
        f"{long_text} [EMAIL]",
        None,
        "",
        prose(3),
        *["é😀 [CARD], [EMAIL]"] * 2,
    ]
    span_counts_df = pii.detect_pii(docs_df).selectExpr(
        "doc_id", "size(spans) AS spans"
    )
    assert values(span_counts_df, "spans", by="doc_id") == [1, 0, 0, 0, 3, 3]
    assert pii.detect_pii(create_documents_df(spark, [])).isEmpty()


def test_job_hashes_and_counts_core_spans(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    report_df = queries.personal_data(spark, input_dir)
    for row in report_df.join(
        queries.read_table(spark, input_dir, "documents"), "doc_id"
    ).collect():
        spans = reference_find_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
