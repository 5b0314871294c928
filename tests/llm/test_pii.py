"""Test PII detection and masking. All addresses and numbers are fictional."""

import re
from hashlib import sha256
from random import Random

from hourlake.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, detect_pii, mask_pii
from hourlake.llm.queries import personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    with_extra_columns,
    make_docs_with_ids,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def luhn(text: str) -> bool:
    values = (
        d * 2 - 9 * (d > 4) if i % 2 else d
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(values) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def found_by_hand(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def found(spark, texts, **options) -> list[list]:
    return [
        row.spans
        for row in collect_sorted(detect_pii(documents(spark, texts), **options))
    ]


def test_high_confidence_recognizers_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        *"@@..--+_ ()aé🙂٣\n",
        "1",
        "00",
        "25",
        "256",
        "a@b.c",
        "1.2.3.4",
        "+49 30",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "@a.b@c.d",
        "999.1.2.3.4",
        f"sample order {CARD_NUMBER}",
    ]
    spans = found(spark, texts, recognizers=HIGH_CONFIDENCE_RECOGNIZERS)
    assert [[span[:3] for span in row] for row in spans] == list(
        map(found_by_hand, texts)
    )
    assert {span.kind for row in spans for span in row} == set(REFERENCE_PATTERNS)


def test_long_repeated_runs_do_not_hang_or_hide_later_matches(spark):
    fragments = ["a", "7", "1.", "1 ", "+1(", "a@", ":", "AB12", "-"]
    texts = [f"@ {fragment * 300_000} 0.0 x@y.example" for fragment in fragments]
    for text, spans in zip(texts, found(spark, texts)):
        assert ("email", len(text) - 11, len(text)) in [span[:3] for span in spans]


def test_validates_ambiguous_matches_by_checksum_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": ["iban"],
        "pay GB82WEST12345698765432.": ["iban"],
        "pay GB83WEST12345698765432.": [],
        "4111 1111 1111 1112": [],
        f"{CARD_NUMBER} 12/29": ["card_number"],
        "+1 (212) 555-0142 4111111111111111 10.0.0.1": [
            "ip",
            "card_number",
            "phone_number",
        ],
        "call +1 (212) 555-0142": ["phone"],
        "at 2001:db8::8a2e:370:7334 today": ["ipv6"],
        "call abc::def at 12:30:45": [],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "NHS number 9434765919": ["health_number"],
        "NHS number 9434765918": [],
        "Tel. (212) 555-0142": ["local_phone"],
        "(212) 555-0142": [],
        "phone serial 212-555-0142": [],
    }
    assert [[span.kind for span in row] for row in found(spark, cases)] == list(
        cases.values()
    )


def test_only_nearby_context_words_affect_score(spark):
    texts = [
        "host 10.0.0.1",
        "10.0.0.1",
        f"host {'x' * 50} 10.0.0.1",
        "version 10.0.0.1",
    ]
    assert [span.score for (span,) in found(spark, texts)] == [1.0, 0.7, 0.7, 0.5]
    assert [len(row) for row in found(spark, texts, min_score=0.6)] == [1, 1, 1, 0]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    text = f"🙂 a@10.0.0.1 paid {CARD_NUMBER}, +49 30 1234567."
    rows = [(1, text), (1, text), *enumerate(EDGE_CASE_TEXTS, 2), (None, "b@c.example")]
    docs = with_extra_columns(make_docs_with_ids(spark, rows), "spans", "c0", "a.b")
    masked = mask_pii(docs)
    assert masked.columns == docs.columns
    expected = [*["🙂 [EMAIL] paid [CARD], [PHONE]."] * 2, *EDGE_CASE_TEXTS, "[EMAIL]"]
    assert [row[1:] for row in collect_sorted(masked)] == [
        (t, "spans", "c0", "a.b") for t in expected
    ]
    assert len(collect_sorted(detect_pii(docs))[0].spans) == 4
    assert mask_pii(docs.limit(0)).isEmpty()


def test_sample_report_matches_reference_regexes(spark, sample_dir, sample):
    for row, doc in zip(
        collect_sorted(personal_data(spark, sample_dir)), sample, strict=True
    ):
        spans = found_by_hand(doc.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[:6] == (doc.doc_id, *counts, sha256(serialized.encode()).hexdigest())
        assert row.spans.startswith(serialized) and (
            not row.spans or re.search("[0-9@]", doc.text)
        )
