"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from districtlens.llm.pii import BASE_KINDS, AnchorScanner, redact_pii
from tests.llm.corpus import assert_same_rows, documents, make_edge_case_documents

SCANNER = AnchorScanner()
TEXT_FRAGMENTS = [
    *(
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "é",
        "٣",
        "_",
        "tel",
        "\n",
    ),
    *("0", "1", "25", "256", "1.2", "0000", "4242", "424242424242", "+1 555 010"),
]


def passes_luhn(digits):
    weighted = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def find_pii_with_regex(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=30).map("".join))
@example("a@b.c@d.e.@f.g 999.1.2.3.4.5.6.7 0001.2.3.4 " + "x" * 200 + "@b.c")
def test_anchor_scanner_matches_regex_reference(text):
    actual = [span for span in SCANNER(text) if span[0] in BASE_KINDS]
    assert sorted(actual) == sorted(find_pii_with_regex(text))


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("intl_email", "an ", "jörg@müller.example", "."),
        ("spelled_email", "write ", "kim [at] mail [dot] example", " today"),
        ("handle", "ask ", "@kim_77", ", please"),
        ("ipv6", "host ", "2001:db8::8a2e:370", " is down"),
        ("local_phone", "Phone no. ", "(020) 7946-0018", "."),
        ("link", "see ", "https://example.org/users/kim", "."),
        ("link", "(", "ftp://kim:pw@example.org", ")"),
        ("address", "lives at ", "221B Old Mill Street, Apt 4", " now"),
        ("iban", "IBAN: ", "GB82 WEST 1234 5698 7654 32", " OK"),
        ("ssn", "SSN ", "078-05-1120", ""),
        ("account", "account number is ", "0012-345678", "."),
        ("account", "paid with ", "4242424242424241", "."),
        ("account", "from 10.0.0.173 ", "4242424242424242", ""),
    ],
)
def test_detects_pii_in_context_with_exact_offsets(kind, before, value, after):
    assert (kind, len(before), len(before + value)) in SCANNER(before + value + after)


@pytest.mark.parametrize(
    "text",
    [
        "The hotel 12345678 is on Main Street, at 10:30:15, see https://example.org/docs.",
        "std::vector\n  @property\nmy account is empty since 1999; pi is 3.141592653589793",
        "IBAN GB00 WEST 1234 5698 7654 32, SSN 000-12-3456",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "@", "+1 ", "1:", "http://", "a.(at)", "tel 1"]
)
def test_detects_pii_after_long_runs_of_anchors(unit):
    text = unit * 30_000 + " , kim@mail.example"
    assert SCANNER(text)[-1] == ("email", len(text) - 16, len(text))


def test_redaction_merges_overlapping_spans_and_updates_n_chars(spark):
    row = redact_pii(documents(spark, ["😀 kim@10.0.0.1 or +44 20 7946 0019."])).first()
    assert (row.text, row.n_chars) == ("😀 [EMAIL] or [PHONE].", 21)


def test_edge_case_rows_and_empty_tables_are_unchanged(spark):
    for docs in (make_edge_case_documents(spark), documents(spark, [])):
        assert_same_rows(redact_pii(docs), docs)
        assert redact_pii(docs).dtypes == docs.dtypes
