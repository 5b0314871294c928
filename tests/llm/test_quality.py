"""Test the quality filter cascade. The texts are synthetic, many deliberately low quality."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, concat, lit, sequence, sha1, transform

from hourlake.llm.quality import (
    RULES,
    QualityRule,
    apply_cascade,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from hourlake.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_executed_plan,
    random_words,
    with_extra_columns,
    make_docs_with_ids,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORDS = random_words(1, 80)
GOOD_TEXT = " ".join(WORDS)


def counted_by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeat_positions = {i + offset for i in repeat_starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_counts_match_reference_implementation(spark):
    rng = Random(0)
    fragments = ["a", "b", "A", "é#", " ", " ", " ", "\n", "\t", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)),
        "x x x",
        "x x x x",
        "ab c d a bc d",
        " ".join(random_words(2, 100_000, "abc")),
        "again " * 100_000,
    ]
    evaluated = collect_sorted(
        evaluate_quality(documents(spark, texts), report=COUNT_COLUMNS)
    )
    counts = [tuple(row[name] for name in COUNT_COLUMNS) for row in evaluated]
    assert counts == list(map(counted_by_hand, texts))


def test_each_rule_rejects_matching_low_quality_text(spark):
    text_by_rule = {
        "too_short": " ".join(WORDS[:49]),
        "repeated_phrases": f"{GOOD_TEXT} {' '.join(WORDS[:30])}",
        "repeated_lines": GOOD_TEXT
        + "".join(f"\nmenu\nhome\n{word}" for word in random_words(3, 12)),
        "symbols": " | ".join(WORDS),
        "capitals": GOOD_TEXT.upper(),
        "word_length": " ".join(word * 6 for word in WORDS),
        "few_letters": GOOD_TEXT + "".join(f" {number}" for number in range(100, 200)),
        "cut_off_lines": "...\n".join(WORDS),
        None: " ".join(WORDS[:50]),
    }
    evaluated = collect_sorted(
        apply_cascade(documents(spark, text_by_rule.values()), RULES)
    )
    assert [(row.rejected_by, row.kept) for row in evaluated] == [
        (name, not name) for name in text_by_rule
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_expensive(condition):
        rounds = sequence(lit(1), lit(300))
        digests = transform(rounds, lambda n: sha1(concat("text", n)))
        return (F.size(digests) > 0) & condition

    rules = [
        QualityRule("never", lambda stats: make_expensive(stats["n_words"] < 0)),
        QualityRule(
            "slow_half", lambda stats: make_expensive(stats["n_words"] % 2 == 0)
        ),
        QualityRule(
            "part_of_quick", lambda stats: make_expensive(stats["n_words"] < 10)
        ),
        QualityRule("quick_quarter", lambda stats: stats["n_words"] < 25),
    ]
    plan = plan_cascade(
        documents(spark, ["w " * (size % 100) for size in range(1000)]), rules
    )
    assert [(step.rule.name, round(step.selectivity, 2)) for step in plan[:2]] == [
        ("quick_quarter", 0.25),
        ("slow_half", 0.49),
    ]
    assert [step.selectivity for step in plan[2:]] == [0, 0]
    assert plan[0].nanoseconds < plan[1].nanoseconds


def test_cascade_short_circuits_after_first_rejection(spark):
    asserting_rule = QualityRule(
        "tripwire", lambda stats: assert_true(stats["n_words"] >= 50).isNotNull()
    )
    evaluated = apply_cascade(
        documents(spark, ["short", GOOD_TEXT]), [RULES[0], asserting_rule]
    )
    assert [row.kept for row in collect_sorted(evaluated)] == [False, True]
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(evaluated))


def test_handles_edge_case_rows_and_column_collisions(spark):
    base_docs = make_docs_with_ids(
        spark, [(1, GOOD_TEXT), (1, GOOD_TEXT), (None, GOOD_TEXT), (2, None)]
    )
    docs = with_extra_columns(
        base_docs, "Kept", "judged", "words", "rejected_by", "trial", "a.b"
    )
    evaluated = collect_sorted(evaluate_quality(docs))
    assert [(row.kept, row.judged) for row in evaluated] == [
        (k, "judged") for k in (1, 1, 0, 1)
    ]
    assert collect_sorted(drop_low_quality(docs)) == collect_sorted(
        docs.filter("text IS NOT NULL")
    )
    assert evaluate_quality(docs.limit(0)).isEmpty()


def test_sample_verdicts_match_quality_labels(spark, sample_dir, sample):
    for verdict, doc in zip(
        collect_sorted(quality_verdicts(spark, sample_dir)), sample, strict=True
    ):
        n_words, *_, n_repeat_words = counts = counted_by_hand(doc.text)
        assert verdict[:7] == (
            doc.doc_id,
            *counts,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
        if verdict.base_failed or doc.quality is not None:
            assert verdict.kept == (doc.quality == 1 and not verdict.base_failed)
