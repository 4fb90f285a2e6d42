"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass finds candidate positions (anchors): at-signs, digits, URL schemes and context keywords. A
recognizer for each PII type then matches a pattern around the anchor and validates the match. Each recognizer resumes
after its previous match, valid or not, so its spans never overlap and the scan is linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from regimewatch.llm.batches import map_texts
from regimewatch.llm.rows import (
    column,
    pack_input_columns,
    text_or_empty,
    unpack_input_columns,
)
from regimewatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Recognizer:
    """Detects one type of PII.

    Starting at one of the lowercase ``anchors``, the parser scans left over characters in ``leftwards`` and matches
    the ``shape`` regex from there. The span is the ``value`` group if present, otherwise the full match, and must pass
    ``valid``. If ``look_back`` is set, the regex is instead searched within that many characters of the anchor, and
    the match must contain the anchor. Set ``may_overrun`` if the regex can consume following words; these are then
    trimmed one at a time until the span is valid.
    """

    kind: str
    anchors: Sequence[str]
    shape: re.Pattern
    valid: Callable[[str], bool] = bool
    leftwards: str = ""
    look_back: int = 0
    may_overrun: bool = False

    def parse(self, text: str, anchor_pos: int, min_start: int) -> re.Match | None:
        """Return the regex match around an anchor that starts at or after ``min_start``, or None."""
        if self.look_back:
            matches = self.shape.finditer(
                text,
                max(anchor_pos - self.look_back, min_start),
                anchor_pos + self.look_back,
            )
            return next(
                (
                    match
                    for match in matches
                    if match.start() <= anchor_pos < match.end()
                ),
                None,
            )
        start = anchor_pos
        while start > min_start and text[start - 1] in self.leftwards:
            start -= 1
        return self.shape.match(text, start)

    def valid_span(self, match: re.Match) -> tuple[int, int] | None:
        """Return the start and end offsets of the PII in a match, or None if validation fails."""
        start, end = match.span(match.lastgroup or 0)
        while end > start and not self.valid(match.string[start:end]):
            end = match.string.rfind(" ", start, end) if self.may_overrun else start
        return (start, end) if end > start else None


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(_extract_digits(value)) >= 3


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    luhn_products = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(product // 10 + product % 10 for product in luhn_products) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _make_context_recognizer(
    kind: str, keywords: Sequence[str], value: str, **options
) -> Recognizer:
    """Build a recognizer that matches the ``value`` pattern only when it follows a context keyword."""
    prefix_pattern = rf"\b(?i:(?:{'|'.join(keywords)})(?: (?:number|no\.?|id))?(?: is)?)[ :#=]{{1,4}}"
    return Recognizer(
        kind, keywords, re.compile(rf"{prefix_pattern}(?P<value>{value})\b"), **options
    )


_STREET_SUFFIXES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive", "Square")
_URL_SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
_IBAN_PATTERN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        ["@"],
        re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++"),
        leftwards=string.ascii_letters + string.digits + "._%+-",
    ),
    Recognizer(
        "ip",
        [f"{digit}." for digit in string.digits],
        re.compile(r"[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        string.digits,
    ),
    Recognizer(
        "card", list(string.digits), re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    Recognizer(
        "phone",
        [f"+{digit}" for digit in string.digits],
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
)
CONTEXT_RECOGNIZERS = (
    Recognizer(
        "url_login", _URL_SCHEMES, re.compile(r"[A-Za-z]+://(?P<value>[^\s/?#@]++)@")
    ),
    Recognizer(
        "dial_link",
        ["tel:", "sms:"],
        re.compile(r"\b[A-Za-z]+: ?(?P<value>\+?[0-9][0-9().-]{5,18}[0-9])"),
    ),
    Recognizer(
        "ipv6",
        ["::", *(f"{digit}:" for digit in string.digits)],
        re.compile(r"(?<![\w:])[0-9A-Fa-f:]{6,39}(?![\w:])"),
        _is_ipv6,
        look_back=40,
    ),
    Recognizer(
        "street_address",
        [f" {suffix.lower()}" for suffix in _STREET_SUFFIXES],
        re.compile(
            rf"\b[0-9]{{1,5}}[A-Za-z]?(?: [A-Z][\w'.-]{{0,20}}){{1,3}} (?:{'|'.join(_STREET_SUFFIXES)})\b"
        ),
        look_back=72,
    ),
    _make_context_recognizer(
        "iban", ["iban", "account"], _IBAN_PATTERN, valid=_is_iban, may_overrun=True
    ),
    _make_context_recognizer(
        "national_id",
        ["ssn", "social security"],
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    _make_context_recognizer(
        "passport",
        ["passport"],
        r"[A-Z0-9]{6,9}",
        valid=lambda value: len(_extract_digits(value)) >= 5,
    ),
    _make_context_recognizer(
        "account", ["account", "acct"], r"[0-9](?:[ -]?[0-9]){5,19}"
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + CONTEXT_RECOGNIZERS


def with_pii_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_col: str = "text",
) -> DataFrame:
    """Append a ``personal_data`` array of detected PII spans, overwriting any existing column with that name.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are sorted by start, then by
    recognizer order, and spans of different kinds may overlap. Null and empty texts have no spans, and long texts are
    not truncated. Each row is scanned independently of its other columns. Empty input returns an empty DataFrame.
    """

    def make_finder():
        find_spans = _make_span_finder(recognizers)
        return lambda texts: [find_spans(text) for text in texts]

    return docs.withColumn(
        "personal_data", map_texts(text_or_empty(text_col), make_finder, SPANS_TYPE)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_col: str = "text",
) -> DataFrame:
    """Append ``redacted``, the text with each ``with_pii_spans`` span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null.
    """

    def make_redactor():
        find_spans = _make_span_finder(recognizers)
        return lambda texts: [
            _mask_spans(text.decode(errors="replace"), find_spans(text))
            for text in texts
        ]

    packed_df = pack_input_columns(
        docs,
        is_null=column(text_col).isNull(),
        masked=map_texts(text_or_empty(text_col), make_redactor, "string"),
    )
    return unpack_input_columns(
        packed_df.selectExpr("*", "IF(is_null, NULL, masked) AS redacted"), "redacted"
    )


def _make_span_finder(
    recognizers: Sequence[Recognizer],
) -> Callable[[bytes], list[Span]]:
    automaton = ahocorasick.Automaton()
    for index, recognizer in enumerate(recognizers):
        for anchor in recognizer.anchors:
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (index, len(anchor))]
            )
    automaton.make_automaton()

    def find_spans(text_bytes: bytes) -> list[Span]:
        # Lowercasing the bytes only affects A-Z, so offsets are identical in both strings.
        text = text_bytes.decode(errors="replace")
        lower_text = text_bytes.lower().decode(errors="replace")
        resume_at, spans = [0] * len(recognizers), []
        for last_char_pos, anchors in automaton.iter(lower_text):
            for index, length in anchors:
                recognizer = recognizers[index]
                anchor_pos = last_char_pos + 1 - length
                if anchor_pos >= resume_at[index] and (
                    match := recognizer.parse(text, anchor_pos, resume_at[index])
                ):
                    resume_at[index] = match.end()
                    if span := recognizer.valid_span(match):
                        spans.append((span[0], index, span[1]))
        return [
            (recognizers[index].kind, start, end) for start, index, end in sorted(spans)
        ]

    return find_spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
