"""Detect personally identifiable information (PII) in text by anchor expansion.

A single Aho-Corasick pass finds every anchor: at-signs, digits, URL schemes and keywords. Parsers
then inspect only the text around each anchor, so ordinary prose is scanned once. A parser never
rescans text it has already consumed, whether or not that text was a valid match.
"""

from collections import defaultdict
from string import digits

from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame

from districtlens.llm import pii_parsers as parse
from districtlens.llm.spans import Span, find_spans, sort_unique_spans, redact

BASE_KINDS = ("email", "ip", "card", "phone")


def _case_variants(*words: str) -> list[str]:
    return [
        to_case(word)
        for word in words
        for to_case in (str.lower, str.capitalize, str.upper)
    ]


# Each rule is (span kind, parser, anchors that trigger the parser).
RULES = [
    ("email", parse.email, ["@"]),
    ("ip", parse.ipv4, [f"{digit}." for digit in digits]),
    ("card", parse.card, list(digits)),
    ("phone", parse.phone, [f"+{digit}" for digit in digits]),
    ("intl_email", parse.international_email, ["@"]),
    ("spelled_email", parse.spelled_email, _case_variants("[at]", "(at)")),
    ("handle", parse.handle, ["@"]),
    ("ipv6", parse.ipv6, ["::", *(f"{digit}:" for digit in digits)]),
    (
        "local_phone",
        parse.national_phone,
        _case_variants("tel", "phone", "telephone", "mobile", "fax"),
    ),
    (
        "link",
        parse.personal_link,
        _case_variants("http://", "https://", "ftp://", "sftp://", "ssh://"),
    ),
    (
        "address",
        parse.street_address,
        [
            "Street",
            "Avenue",
            "Ave",
            "Road",
            "Boulevard",
            "Blvd",
            "Lane",
            "Drive",
            "Court",
            "Place",
        ],
    ),
    ("iban", parse.iban, _case_variants("iban")),
    (
        "ssn",
        parse.social_security,
        [*_case_variants("ssn", "social security"), "Social Security"],
    ),
    (
        "account",
        parse.identifier,
        _case_variants("account", "acct", "routing", "passport", "customer"),
    ),
    ("account", parse.long_number, list(digits)),
]
KINDS = tuple(dict.fromkeys(kind for kind, _, _ in RULES))


def pii_spans(text: Column) -> Column:
    """Return the PII spans (kind, start, end) in `text`, sorted by start and then by KINDS order.

    Spans of different kinds may overlap. Null or empty text has no spans.
    """
    return find_spans(AnchorScanner, text)


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each document's `pii_spans` with placeholders."""
    return redact(docs, AnchorScanner)


class AnchorScanner:
    """A reusable scanner that finds the PII spans in a text."""

    def __init__(self):
        rules_by_anchor = defaultdict(list)
        for kind, parser, anchors in RULES:
            for anchor in set(anchors):
                rules_by_anchor[anchor].append((kind, parser))
        self._automaton = Automaton()
        for anchor, rules in rules_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), anchor[0].isalpha(), rules))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        spans, parser_offsets = [], {}
        for last_index, (length, is_word, rules) in self._automaton.iter(text):
            anchor_start = last_index + 1 - length
            if is_word and text[anchor_start - 1 : anchor_start].isalnum():
                continue
            for kind, parser in rules:
                min_start = parser_offsets.get(parser, 0)
                if anchor_start >= min_start and (
                    result := parser(text, anchor_start, last_index + 1, min_start)
                ):
                    span_start, parser_offsets[parser], is_valid = result
                    if is_valid:
                        spans.append((kind, span_start, parser_offsets[parser]))
        return sort_unique_spans(spans, KINDS)
