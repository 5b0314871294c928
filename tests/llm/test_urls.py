"""Test URL rules and character n-gram models, using synthetic URLs."""

from collections import Counter
from math import exp, log
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from hourlake.llm.queries import URL_RULES, url_verdicts
from hourlake.llm.urls import (
    HOLDOUT_MODULUS,
    UrlRule,
    apply_rules,
    filter_urls,
    fit_url_classifier,
)
from tests.builders import frame
from tests.llm.corpus import collect_sorted, with_extra_columns

BENIGN_WORDS = "library science history garden school museum atlas letters".split()
SPAM_WORDS = "casino jackpot pills bonus winner cheap xxx loans".split()


def pages(spark, urls):
    return frame(spark, "page_id long, url string", enumerate(urls))


def make_labelled_urls(spark, rows):
    return frame(spark, "url string, accepted boolean", rows)


def generate_urls(
    words: list[str], count: int, seed: int, domain: str = "test"
) -> list[str]:
    rng = Random(seed)
    url_parts = (
        rng.choices(words, k=3) + [domain, rng.randrange(999)] for _ in range(count)
    )
    return ["https://{0}-{1}.{3}/{2}/{4}".format(*parts) for parts in url_parts]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/en/2?x=/es/": (
            "a.example.org",
            "/en/2",
            "org/",
            "allow",
        ),
        "https://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "ftp://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "https://x.com/FR/": ("x.com", "/FR/", None, None),
        "https://example.org": ("example.org", "", None, None),
        "https://É.org:80/a\nb": ("É.org:80", "/a\nb", None, None),
        "://?x": ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    results = collect_sorted(apply_rules(pages(spark, cases), URL_RULES), "page_id")
    assert [row[2:] for row in results] == list(cases.values())


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("allow", "test", "/"), UrlRule("block", "test", "/")]
    assert (
        apply_rules(pages(spark, ["http://a.test/"]), rules).first().verdict == "block"
    )


def test_log_ratio_matches_reference_witten_bell_models(spark):
    rows = [(url, True) for url in generate_urls(BENIGN_WORDS, 40, 1)] + [
        ("🙂🙂é", True)
    ] * 2
    examples_df = make_labelled_urls(
        spark, rows + [(url, False) for url in generate_urls(SPAM_WORDS, 40, 2)]
    )
    train_rows = examples_df.filter(
        pmod(xxhash64("url"), lit(HOLDOUT_MODULUS)) > 0
    ).collect()

    def extract_ngrams(url):
        padded = f"\x02\x02{url}\x03"
        return [
            [padded[i - n : i + 1] for n in range(3)] for i in range(2, len(padded))
        ]

    def log_likelihood(url, label):
        urls = [row.url for row in train_rows if row.accepted == label]
        ngram_counts = Counter(
            gram
            for train_url in urls
            for grams in extract_ngrams(train_url)
            for gram in grams
        )
        log_probs = []
        for grams in extract_ngrams(url):
            probability = 1 / 256
            for gram in grams:
                if counts := [
                    n for other, n in ngram_counts.items() if other[:-1] == gram[:-1]
                ]:
                    backoff_mass = (len(counts) + counts.count(1)) * probability
                    direct_count = ngram_counts[gram] * (ngram_counts[gram] > 1)
                    probability = (direct_count + backoff_mass) / (
                        sum(counts) + len(counts)
                    )
            log_probs.append(log(probability))
        return fmean(log_probs)

    urls = [*generate_urls(BENIGN_WORDS + SPAM_WORDS, 10, 3), "x", "🙂é"]
    scored_rows = collect_sorted(
        fit_url_classifier(examples_df, order=2).score(pages(spark, urls)), "page_id"
    )
    expected = [log_likelihood(url, True) - log_likelihood(url, False) for url in urls]
    assert [row.log_ratio for row in scored_rows] == pytest.approx(expected)


def test_pruned_model_has_bounded_size_and_probabilities_sum_to_one(spark):
    rows = [(url, True) for url in generate_urls(BENIGN_WORDS + SPAM_WORDS, 500, 1)]
    model = fit_url_classifier(
        make_labelled_urls(spark, rows), order=3, min_share=0.02
    ).accepted
    assert {len(gram) for gram in model.direct} == {1, 2, 3, 4} and len(
        model.direct
    ) <= 4 / 0.02
    for context in ("htt", "cas", "???"):
        total = sum(
            exp(model.log_probability(context + chr(code))) for code in range(256)
        )
        assert total == pytest.approx(1)


def test_ngrams_of_rare_host_in_large_class_are_not_pruned(spark):
    rows = [(url, True) for url in generate_urls(BENIGN_WORDS, 200, 1)]
    rows += [(url, False) for url in generate_urls(SPAM_WORDS, 20_000, 2)]
    rows += [(f"https://qzqvwq.test/{n}", False) for n in range(8)]
    assert (
        "qzqvw" in fit_url_classifier(make_labelled_urls(spark, rows)).rejected.direct
    )


def test_table_backed_models_match_in_memory_scores(spark, monkeypatch):
    rows = [(url, True) for url in generate_urls(BENIGN_WORDS, 60, 1)] + [
        ("🙂🙂é", True)
    ] * 2
    examples_df = make_labelled_urls(
        spark, rows + [(url, False) for url in generate_urls(SPAM_WORDS, 60, 2)]
    )
    pages_df = pages(
        spark,
        [*generate_urls(BENIGN_WORDS + SPAM_WORDS, 10, 3), "x", "x", "🙂é", "", None],
    )
    pages_df = with_extra_columns(pages_df, "address", "log_ratio", "window")
    expected = collect_sorted(
        fit_url_classifier(examples_df).score(pages_df), "page_id"
    )

    monkeypatch.setattr("hourlake.llm.urls.MAX_SENT_GRAMS", 10)
    classifier = fit_url_classifier(examples_df)
    assert not classifier.accepted.direct and not classifier.rejected.direct
    for row, expected_row in zip(
        collect_sorted(classifier.score(pages_df), "page_id"), expected, strict=True
    ):
        assert row.asDict() == pytest.approx(expected_row.asDict())


def test_unmatched_urls_fall_back_to_classifier(spark):
    rules = [UrlRule("allow", "one", "/"), UrlRule("block", "two", "/")]
    unmatched_urls = generate_urls(BENIGN_WORDS, 100, 3) + generate_urls(
        SPAM_WORDS, 100, 4
    )
    urls = [
        *unmatched_urls,
        *generate_urls(BENIGN_WORDS, 600, 1, "one"),
        *generate_urls(SPAM_WORDS, 200, 2, "two"),
    ]
    urls.append("https://casino-xxx.one/pills")
    results = collect_sorted(filter_urls(pages(spark, urls), rules), "page_id")
    assert [row.verdict for row in results[:200]] == ["allow"] * 100 + ["block"] * 100
    assert results[-1].p_allow < 0.5 and results[-1].verdict == "allow"


def test_probabilities_are_calibrated_on_noisy_labels(spark):
    def make_noisy_examples(seed):
        rng = Random(seed)
        rows = [
            (url, rng.random() < 0.8)
            for url in generate_urls(BENIGN_WORDS, 3000, seed + 1)
        ]
        rows += [
            (url, rng.random() < 0.2)
            for url in generate_urls(SPAM_WORDS, 3000, seed + 2)
        ]
        return make_labelled_urls(spark, rows)

    scored_rows = collect_sorted(
        fit_url_classifier(make_noisy_examples(0)).score(make_noisy_examples(10)),
        "p_allow",
    )
    for tercile in (scored_rows[:2000], scored_rows[2000:4000], scored_rows[4000:]):
        acceptance_rate = fmean(row.accepted for row in tercile)
        assert fmean(row.p_allow for row in tercile) == pytest.approx(
            acceptance_rate, abs=0.05
        )
    assert scored_rows[1000].p_allow < 0.3 and scored_rows[-1000].p_allow > 0.7


@pytest.mark.usefixtures("any_ansi_mode")
def test_all_edge_case_rows_get_a_verdict(spark):
    matched_urls = [
        f"http://a.com/{language}/{n}" for language in ("fr", "de") for n in range(20)
    ]
    urls = [
        None,
        "",
        "no scheme",
        "no scheme",
        "http://a.com/de/" + "é🙂" * 200_000,
        *matched_urls,
    ]
    pages_df = with_extra_columns(
        pages(spark, urls), "Host", "rule", "verdict", "accepted", "p_allow", "count"
    )
    results = collect_sorted(filter_urls(pages_df, URL_RULES), "page_id")
    assert [(row.verdict, row.p_allow) for row in results[:2]] == [("allow", None)] * 2
    assert results[2][1:] == results[3][1:] and results[4].verdict == "block"
    assert {row.accepted for row in results} == {"accepted"} and len(results) == len(
        urls
    )


def test_only_rules_block_when_a_training_class_is_missing(spark):
    pages_df = pages(spark, ["http://a.com/de/", "http://a.net/de/"])
    results = collect_sorted(filter_urls(pages_df, URL_RULES), "page_id")
    assert [row.verdict for row in results] == ["block", "allow"]
    assert filter_urls(pages_df.limit(0), URL_RULES).isEmpty()


def test_sample_model_mostly_agrees_with_rules(spark, sample_dir):
    results = url_verdicts(spark, sample_dir).collect()
    assert {row.verdict for row in results if row.rule is None} == {"allow", "block"}
    matched_rows = [row for row in results if row.rule]
    assert (
        fmean((row.p_allow >= 0.5) == (row.verdict == "allow") for row in matched_rows)
        > 0.8
    )
