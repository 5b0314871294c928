"""Detect and mask personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. All patterns run in linear time on any input.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from hourlake.llm.batches import with_arrow_columns

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2
# Context words suggesting that a number or address is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy invoice isbn order placeholder sample serial sku version".split()
)


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A detector for one PII entity type.

    ``hint`` is a simple prefilter pattern, evaluated in Arrow to skip texts quickly; it must match
    every text that contains a full match. ``score`` is the base score of a validated match, and
    ``context`` lists the words that boost it, lowercase and space-separated. If ``fills_gaps`` is
    set, spans fully covered by earlier recognizers are dropped.
    """

    kind: str
    pattern: str
    hint: str
    confirms: Callable[[str], bool]
    score: float
    context: str
    fills_gaps: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation. Failures are not retried."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                after = text[end : end + CONTEXT_CHARS]
                context_words = set(
                    regex.findall(r"\p{L}+", f"{before} {after}".lower())
                )
                score = self.score + SUPPORT * (
                    not context_words.isdisjoint(self.context.split())
                )
                score -= DOUBT * (not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS))
                yield Span(self.kind, start, end, round(min(max(score, 0.0), 1.0), 6))


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def is_card_number(text: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Check for 15 to 34 characters with a valid IBAN mod-97 checksum."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Check for a valid IPv6 address with at least three groups, to exclude code like ``a::b``."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def is_social_security_number(text: str) -> bool:
    """Check that the area, group and serial numbers are all in issuable ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_health_number(text: str) -> bool:
    """Validate the mod-11 checksum of a ten-digit number, using weights from 10 down to 1."""
    return (
        sum(digit * (10 - i) for i, digit in enumerate(_extract_digits(text))) % 11 == 0
    )


_CARD_CONTEXT_WORDS = "amex card carte credit debit karte mastercard tarjeta visa"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone téléphone teléfono"
)
_IP_CONTEXT_WORDS = "address client host ip login"

# These base scores are high enough that negative context alone cannot take them below MIN_SCORE.
# The lookbehinds only prevent a failed match from being retried at every character of a long run.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.9,
        "contact correo courriel email kontakt mailto write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        is_ipv4,
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"(?:[0-9][ -]?){13}",
        is_card_number,
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        is_phone_number,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    # Fallbacks for card and phone numbers adjacent to other digits, such as an expiry date. The
    # patterns above match the whole run, which then fails validation.
    Recognizer(
        "card_number",
        r"\b(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        r"(?:[0-9][ -]?){14}",
        is_card_number,
        0.6,
        _CARD_CONTEXT_WORDS,
        fills_gaps=True,
    ),
    Recognizer(
        "phone_number",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}\b",
        r"\+[0-9]",
        is_phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
        fills_gaps=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        r"[A-Z]{2}[0-9]{2}",
        is_iban,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        r":[0-9A-Fa-f]{0,4}:",
        is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    # The next three are prone to false positives, so they need a context word to reach MIN_SCORE.
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"-[0-9]{2}-[0-9]{4}",
        is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "health_number",
        r"(?<![\w-])[0-9]{3} ?[0-9]{3} ?[0-9]{4}(?![\w-])",
        r"[0-9]{3} ?[0-9]{3} ?[0-9]{4}",
        is_health_number,
        0.3,
        "health nhs patient",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        r"[0-9]{3}[ .-][0-9]{4}",
        is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
        fills_gaps=True,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``spans`` column with the PII matches that score at least ``min_score``.

    Each span has ``kind``, ``start``, ``end`` and ``score``. Spans are ordered by recognizer, then
    by start, and spans of different kinds may overlap. Null and empty texts have no spans. Each row
    is scanned independently and in full, without a shuffle. The columns in ``keep`` (all by
    default) are retained; an existing ``spans`` column is replaced.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
    }

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                _find_spans(texts, recognizers, min_score), pa.list_(pa.struct(fields))
            )
        ]

    output_schema = (
        "spans array<struct<kind: string, start: int, end: int, score: double>>"
    )
    return with_arrow_columns(docs, [text], detect_batch, output_schema, keep)


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the earliest span (the longest on
    ties). Texts without PII, null texts and all other columns are unchanged, and no rows are added
    or dropped.
    """

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        spans_by_row = _find_spans(texts, recognizers, min_score)
        return [
            pa.array(map(_mask_spans, texts.to_pylist(), spans_by_row), pa.string())
        ]

    masked_df = with_arrow_columns(docs, [text], mask_batch, f"`{text}` string")
    return masked_df.select(*(f"`{name}`" for name in docs.columns))


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            text = texts[row].as_py()
            spans = [span for span in recognizer.find(text) if span.score >= min_score]
            if recognizer.fills_gaps:
                spans = _drop_covered_spans(spans, spans_by_row[row], len(text))
            spans_by_row[row] += spans
    return spans_by_row


def _drop_covered_spans(
    spans: list[Span], existing_spans: list[Span], text_length: int
) -> list[Span]:
    is_covered = np.zeros(text_length, bool)
    for span in existing_spans:
        is_covered[span.start : span.end] = True
    return [span for span in spans if not is_covered[span.start : span.end].all()]


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]
