"""Detect and redact personal data (PII) in text by parsing around anchor strings.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords such as
"IBAN". From each anchor, a small deterministic parser scans outward to the value's boundaries and
validates it. Within a kind, matches are leftmost and non-overlapping, and a match that fails
validation is dropped without retrying its substrings. Matches of different kinds may overlap.
"""

import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.llm.texts import apply_text_udf, text_or_empty, with_struct_fields

BASE_KINDS = ("email", "ip", "card", "phone")
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
_LOCAL_PART_CHARS = _ALPHANUMERIC | frozenset("._%+-")

# Patterns for the text next to an anchor. Each is applied there only, never across the whole text.
_DOMAIN_RE = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN_RE = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]+)+"
)
_IP_TAIL_RE = re.compile(r"(?:\.[0-9]+){3}")
_DIGIT_RUN_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_TAIL_RE = re.compile(r"[ ().0-9-]+[0-9]")
_URL_CREDENTIALS_RE = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_KEYWORD_SEPARATOR_PATTERN = r"(?: (?:number|no\.?))?[ :#=]{1,4}"
_IBAN_RE = re.compile(
    _KEYWORD_SEPARATOR_PATTERN
    + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_ACCOUNT_RE = re.compile(_KEYWORD_SEPARATOR_PATTERN + r"([0-9](?:[ -]?[0-9]){5,19})\b")
_SSN_RE = re.compile(
    _KEYWORD_SEPARATOR_PATTERN
    + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})\b"
)
_SECRET_RE = re.compile(r"""["']? ?[:=] ?["']?([A-Za-z0-9_+/.!#$%&*-]{8,}=*)""")
_STREET_PREFIX_RE = re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]{1,20}){1,3}\Z")


class Match(NamedTuple):
    start: int
    end: int
    valid: bool = True


# Takes the text, the anchor's start and end, and the end of the previous match of the same kind.
Parser = Callable[[str, int, int, int], Match | None]


def _scan_left(
    text: str, position: int, min_position: int, allowed_chars: frozenset
) -> int:
    while position > min_position and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in _DIGITS]


def _parse_email(text: str, start: int, end: int, prev_end: int) -> Match | None:
    domain = _DOMAIN_RE.match(text, end)
    local_start = _scan_left(text, start, prev_end, _LOCAL_PART_CHARS)
    return Match(local_start, domain.end()) if domain and local_start < start else None


def _parse_obfuscated_email(
    text: str, start: int, end: int, prev_end: int
) -> Match | None:
    domain = _OBFUSCATED_DOMAIN_RE.match(text, end)
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _scan_left(text, local_end, prev_end, _LOCAL_PART_CHARS)
    return (
        Match(local_start, domain.end()) if domain and local_start < local_end else None
    )


def _parse_ip(text: str, start: int, end: int, prev_end: int) -> Match | None:
    tail = _IP_TAIL_RE.match(text, start + 1)
    if not tail:
        return None
    ip_start = _scan_left(text, start, prev_end, _DIGITS)
    octets = [
        octet.lstrip("0") or "0" for octet in text[ip_start : tail.end()].split(".")
    ]
    return Match(
        ip_start,
        tail.end(),
        all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, prev_end: int) -> Match | None:
    digit_run = _DIGIT_RUN_RE.match(text, start)
    if not digit_run:
        return None
    digits = _extract_digits(digit_run.group())
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return Match(start, digit_run.end(), 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, start: int, end: int, prev_end: int) -> Match | None:
    tail = _PHONE_TAIL_RE.match(text, end)
    return tail and Match(
        start, tail.end(), 8 <= 1 + len(_extract_digits(tail.group())) <= 15
    )


def _parse_url_credentials(
    text: str, start: int, end: int, prev_end: int
) -> Match | None:
    match = _URL_CREDENTIALS_RE.match(text, end)
    return match and Match(*match.span())


def _parse_street_address(
    text: str, start: int, end: int, prev_end: int
) -> Match | None:
    match = _STREET_PREFIX_RE.search(text, max(prev_end, start - 80), start)
    return match and Match(match.start(), end, not text[end : end + 1].isalpha())


def _make_keyword_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for the value after a keyword. The keyword must not be a longer word's suffix."""

    def parse(text: str, start: int, end: int, prev_end: int) -> Match | None:
        match = None if text[start - 1 : start].isalpha() else pattern.match(text, end)
        return match and Match(*match.span(1), is_valid(match.group(1)))

    return parse


def _has_valid_iban_checksum(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4])) % 97
        == 1
    )


def _contains_digit(value: str) -> bool:
    return any(character in _DIGITS for character in value)


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for word in keywords
        for variant in (word, word.upper(), word.title(), word.capitalize())
    }


# Maps each kind to its anchors and parser, in the order in which spans are reported.
_DETECTORS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": ([f"{digit}." for digit in string.digits], _parse_ip),
    "card": (string.digits, _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "spelled_email": (_case_variants("[at]", "(at)"), _parse_obfuscated_email),
    "url_credentials": (["://"], _parse_url_credentials),
    "address": (
        [" Street", " Avenue", " Road", " Boulevard", " Lane", " Drive"],
        _parse_street_address,
    ),
    "iban": (
        _case_variants("iban"),
        _make_keyword_parser(_IBAN_RE, _has_valid_iban_checksum),
    ),
    "account": (_case_variants("account", "acct"), _make_keyword_parser(_ACCOUNT_RE)),
    "ssn": (_case_variants("ssn", "social security"), _make_keyword_parser(_SSN_RE)),
    "secret": (
        _case_variants(
            "token", "secret", "password", "passwd", "api_key", "apikey", "access_key"
        ),
        _make_keyword_parser(_SECRET_RE, _contains_digit),
    ),
}


class Scanner:
    """Reusable scanner that finds ``(kind, start, end)`` spans for the given kinds of PII."""

    def __init__(self, kinds: Iterable[str] | None = None):
        self._kinds = list(_DETECTORS if kinds is None else kinds)
        self._parsers = [_DETECTORS[kind][1] for kind in self._kinds]
        self._anchors = ahocorasick.Automaton()
        for kind_index, kind in enumerate(self._kinds):
            for anchor in _DETECTORS[kind][0]:
                self._anchors.add_word(anchor, (kind_index, len(anchor)))
        self._anchors.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        prev_ends = [0] * len(self._kinds)
        spans = []
        for last_index, (kind_index, length) in self._anchors.iter(text):
            start = last_index + 1 - length
            if start >= prev_ends[kind_index]:
                match = self._parsers[kind_index](
                    text, start, last_index + 1, prev_ends[kind_index]
                )
                if match:
                    prev_ends[kind_index] = match.end
                    if match.valid:
                        spans.append((kind_index, match.start, match.end))
        return [
            (self._kinds[kind_index], start, end)
            for kind_index, start, end in sorted(spans)
        ]


def find_personal_data(
    docs: DataFrame, kinds: Iterable[str] | None = None
) -> DataFrame:
    """Add ``spans``: the ``(kind, start, end)`` PII matches in ``text``, ordered by kind and start.

    Offsets are in code points and ``end`` is exclusive. ``kinds`` selects from email, ip, card,
    phone, spelled_email, url_credentials, address, iban, account, ssn and secret (default: all).
    Every row is preserved and scanned in full, without a shuffle. A null or empty text has no
    spans, empty input produces empty output, and an existing ``spans`` column is overwritten.
    """
    scanner = Scanner(kinds)

    def find_spans(texts: pa.Array) -> dict:
        return {"spans": [scanner.scan(text) for text in texts.to_pylist()]}

    return with_struct_fields(
        docs, apply_text_udf(find_spans, _SPANS_SCHEMA, text_or_empty())
    )


def redact_personal_data(
    docs: DataFrame, kinds: Iterable[str] | None = None
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All other text, null values and other columns
    are unchanged. Every row, including duplicates, is preserved and scanned in full at any length.
    """
    scanner = Scanner(kinds)

    def redact(texts: pa.Array) -> dict:
        return {
            "text": [
                _redact_text(text, scanner.scan(text)) for text in texts.to_pylist()
            ]
        }

    redacted = apply_text_udf(redact, "text string", text_or_empty())["text"]
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _redact_text(text: str, spans: list[tuple[str, int, int]]) -> str | None:
    """Return the redacted text, or None if unchanged to avoid serializing it back to the JVM."""
    segments, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]]) if spans else None
