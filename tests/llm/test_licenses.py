"""Test license detection. The copyright holders and custom licenses are fictional."""

import re
from importlib.resources import files
from textwrap import fill, indent

import pytest

from hourlake.llm.known_licenses import known_licenses
from hourlake.llm.licenses import scan_licenses
from hourlake.llm.queries import document_licenses
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_executed_plan,
    random_words,
    with_extra_columns,
    make_docs_with_ids,
)

FULL_TEXTS = {
    name: text for name, _, text in reversed(list(known_licenses())) if len(text) > 150
}


def run_license_scan(spark, texts, **options):
    return collect_sorted(scan_licenses(documents(spark, texts), **options))


def test_each_known_text_matches_only_its_own_license(spark):
    entries = list(known_licenses())
    rows = run_license_scan(spark, [text for _, _, text in entries])
    assert [row[2:] for row in rows] == [
        (name, [name], terms) for name, terms, _ in entries
    ]


@pytest.mark.parametrize(
    "restyle",
    [
        str.upper,
        lambda text: indent(text, " * ", bool).replace("\n", "\r\n"),
        lambda text: re.sub(r"(?m)^\d\. ", "- ", text)
        .replace('"', "“")
        .replace(",", " ;"),
        lambda text: f"Copyright (c) 1999-2026 Example Ltd.\nAll rights reserved.\n\n{text}",
        lambda text: f"# © Example\n# Copyright 2026 Someone\n{text}",
        lambda text: text.replace("icense", "icence").replace("HOLDER", "OWNER"),
        lambda text: text.replace(" and ", " & "),
        lambda text: text.replace("http:", "https:").replace(
            "sublicense", "sub-license"
        ),
    ],
)
def test_digest_ignores_style_differences(spark, restyle):
    rows = run_license_scan(spark, map(restyle, FULL_TEXTS.values()))
    assert [row.license for row in rows] == list(FULL_TEXTS)


def test_digest_ignores_line_wrapping(spark):
    rows = run_license_scan(
        spark, [fill(FULL_TEXTS["MIT"], width) for width in range(20, 120)]
    )
    assert {row.license for row in rows} == {"MIT"}


def test_modified_terms_and_incidental_mentions_are_not_matched(spark):
    texts = [
        FULL_TEXTS["MIT"].replace("free of charge", "for a fee"),
        FULL_TEXTS["MIT"] + "It shall be used for good.",
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 3.0.",
        *EDGE_CASE_TEXTS,
    ]
    assert [row[2:] for row in run_license_scan(spark, texts)] == [
        (None, [], None)
    ] * len(texts)


def test_multiple_notices_in_long_text_resolve_to_most_restrictive_terms(spark):
    body = "\n".join(random_words(1, 100_000))
    header = "Released under the MIT licence"
    footer = "Licensed under CC BY-NC 4.0."
    text = "\n".join([header, body, FULL_TEXTS["MPL-2.0"], footer])
    (row,) = run_license_scan(spark, [text])
    assert row[2:] == (None, ["CC-BY-NC-4.0", "MIT", "MPL-2.0"], "non_commercial")


def test_matches_full_text_of_long_licenses(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    license_dir = files("hourlake.llm") / "license_texts"
    rows = run_license_scan(
        spark, [(license_dir / f"{name}.txt").read_text("utf-8") for name in names]
    )
    assert [(row.license, row.licenses) for row in rows] == [
        (name, [name]) for name in names
    ]


def test_detects_embedded_multi_paragraph_licenses(spark):
    body = "\n\n".join(random_words(2, 300))
    cases = {
        f"{indent(text, '# ', bool)}\n\n{body}": [name]
        for name, text in FULL_TEXTS.items()
    }
    one_word_paragraphs = "\n\n".join(FULL_TEXTS["MIT"].split())
    cases[f"{body}\n\n{one_word_paragraphs}\n\n\n{body}"] = ["MIT"]
    gpl_variants = ["GPL-3.0", "GPL-3.0-or-later"]
    cases["\n\n".join(FULL_TEXTS[name] for name in gpl_variants)] = gpl_variants
    cases[f"{FULL_TEXTS['MIT'].replace('sell', 'lend')}\n{body}"] = []
    assert [row[2:4] for row in run_license_scan(spark, cases)] == [
        (None, names) for names in cases.values()
    ]


def test_custom_catalog_allows_duplicate_texts_and_nulls(spark):
    entries = [
        ("B", "permissive", "Do as you like"),
        ("A", "house", "do as you like!"),
        ("C",),
    ]
    catalog = frame(spark, "license string, terms string, text string", entries)
    rows = run_license_scan(spark, ["DO AS YOU LIKE", None], catalog=catalog)
    assert [row[2:] for row in rows] == [("A", ["A", "B"], "house"), (None, [], None)]


@pytest.mark.usefixtures("any_ansi_mode")
def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, "All rights reserved"),
        (1, "All rights reserved"),
        (None, "All rights reserved"),
    ]
    docs = with_extra_columns(
        make_docs_with_ids(spark, rows), "license", "terms", "digest", "passage", "all"
    )
    result = scan_licenses(docs)
    assert {row.doc_id: row.terms for row in result.collect()} == {
        1: "reserved",
        None: "reserved",
    }
    assert result.count() == 2
    assert "BroadcastHashJoin" in get_executed_plan(result) and not re.search(
        "Python|Arrow", get_executed_plan(result)
    )
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_sample_licenses_match_notice_lines(spark, sample_dir, sample):
    license_by_keyword = {
        "MIT": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword["All rights"] = "All-Rights-Reserved"
    notice_pattern = re.compile(
        r"(?m)^(?:This work is licensed|Released|Licensed|All rights) .*"
    )
    for row, doc in zip(
        collect_sorted(document_licenses(spark, sample_dir)), sample, strict=True
    ):
        notices = "\n".join(notice_pattern.findall(doc.text))
        assert row.licenses == sorted(
            name for keyword, name in license_by_keyword.items() if keyword in notices
        )
