"""Document quality rules, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects the cost but not which documents
pass. Each rule is profiled on a sample, and the one with the most rejections per nanosecond runs
first. All rules are row-level Spark expressions, so applying them needs no shuffle or Python UDF.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hourlake.llm.columns import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    unique_column_name,
    extract_words,
)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(array_distinct(items))


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _filter_duplicated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. It must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), keep_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Integers sort much faster than strings, so only n-grams with a duplicate hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(ngram_size)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashed = transform(
        sequence(lit(0), F.size(words) - ngram_size), pack_hash_and_start
    )
    candidates = transform(
        _filter_duplicated(hashed, lambda item: shiftright(item, 32)), unpack_ngram
    )
    starts = sort_array(
        _filter_duplicated(candidates, lambda item: item["text"])["start"]
    )
    return when(
        F.size(words) > ngram_size, bind_once(starts, count_covered_words)
    ).otherwise(0)


# Available text measures, each a function of the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: _count_characters(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_characters(text, r"\p{Lu}"),
    "n_letter_words": lambda text, words: regexp_count(
        text, lit(r"\p{L}[^\x20\x09-\x0D]*")
    ),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: bind_once(
        _non_blank_lines(text), _count_duplicates
    ),
    "n_cut_lines": lambda text, words: regexp_count(
        text, lit(r"(?m)(?:\.\.\.|…)[ \t]*+$")
    ),
    "n_repeat_words": lambda text, words: _count_repeated_ngram_words(words),
}


@dataclass(frozen=True)
class DocumentMeasures:
    """The per-document input to a rule. Index it by a ``MEASURES`` key, as in ``doc["n_words"]``."""

    content: Column
    words: Column
    known: dict[str, Column]

    def __getitem__(self, measure: str) -> Column:
        if measure in self.known:
            return self.known[measure]
        return MEASURES[measure](self.content, self.words).cast("long")


@dataclass(frozen=True)
class QualityRule:
    """A named predicate for rejecting documents. A null result does not reject."""

    name: str
    rejects: Callable[[DocumentMeasures], Column]


TOO_SHORT = QualityRule("too_short", lambda doc: doc["n_words"] < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule(
        "repeated_lines", lambda doc: 100 * doc["n_dup_lines"] > 50 * doc["n_lines"]
    ),
    QualityRule("symbols", lambda doc: 100 * doc["n_symbols"] > 10 * doc["n_words"]),
    QualityRule(
        "capitals", lambda doc: 100 * doc["n_capitals"] > 30 * doc["word_chars"]
    ),
    QualityRule(
        "word_length",
        lambda doc: ~try_divide(doc["word_chars"], doc["n_words"]).between(2, 15),
    ),
    QualityRule(
        "few_letters", lambda doc: 100 * doc["n_letter_words"] < 60 * doc["n_words"]
    ),
    QualityRule(
        "cut_off_lines",
        lambda doc: 10 * doc["n_cut_lines"] > 3 * greatest(doc["n_lines"], lit(5)),
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost and selectivity, estimated from a sample.

    ``selectivity`` is its rejection rate among the documents that passed all earlier rules.
    """

    rule: QualityRule
    nanoseconds: float
    selectivity: float


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
    text: str = "text",
) -> DataFrame:
    """Order ``rules`` using about ``sample_size`` random documents, then evaluate all documents.

    See :func:`apply_cascade` for the output columns. To avoid the sampling scan, call
    :func:`plan_cascade` on a few files instead and reuse its order.
    """
    plan = plan_cascade(_sample_documents(docs, sample_size), rules, report, text)
    return apply_cascade(docs, [estimate.rule for estimate in plan], report, text)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = 2000,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    ordered_rules = [
        estimate.rule
        for estimate in plan_cascade(
            _sample_documents(docs, sample_size), rules, (), text
        )
    ]
    return docs.filter(
        _evaluate_with_measures(
            text, (), lambda doc: _first_rejection(ordered_rules, doc)
        ).isNull()
    )


def plan_cascade(
    sample: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    text: str = "text",
) -> list[RuleEstimate]:
    """Profile every rule on all of ``sample`` and return the estimates, ordered to minimise cost.

    Rules are chosen greedily by rejections per unit cost among the documents not yet rejected, so
    redundant rules run later. Ties go to the cheaper rule. The measures in ``report`` are always
    computed, so they do not count towards a rule's cost. An empty sample preserves the input order.
    """

    def profile_rules(doc: DocumentMeasures) -> Column:
        nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        predicates = [*(rule.rejects(doc) for rule in rules), lit(False)]
        return array(
            *(struct(nano_time.alias("at"), p.alias("rejects")) for p in predicates)
        )

    profile_df = sample.select(
        _evaluate_with_measures(text, report, profile_rules).alias("trial")
    )
    timestamps = col("trial.at")
    pending_indices = list(range(len(rules)))
    elapsed_ns = array(
        *(F.sum(timestamps[i + 1] - timestamps[i]) for i in pending_indices)
    )
    outcomes_df = profile_df.groupBy("trial.rejects").agg(
        count("*").alias("n"), elapsed_ns.alias("spent")
    )
    passing_groups = outcomes_df.collect()
    sample_size = max(sum(row.n for row in passing_groups), 1)
    costs = [
        max(sum(row.spent[i] for row in passing_groups) / sample_size, 1.0)
        for i in pending_indices
    ]
    plan = []
    while pending_indices:
        rejection_counts = {
            i: sum(row.n for row in passing_groups if row.rejects[i])
            for i in pending_indices
        }
        best_index = max(
            pending_indices, key=lambda i: (rejection_counts[i] / costs[i], -costs[i])
        )
        selectivity = rejection_counts[best_index] / max(
            sum(row.n for row in passing_groups), 1
        )
        plan.append(RuleEstimate(rules[best_index], costs[best_index], selectivity))
        pending_indices.remove(best_index)
        passing_groups = [row for row in passing_groups if not row.rejects[best_index]]
    return plan


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Apply ``rules`` in order, adding the measures in ``report``, ``rejected_by`` and ``kept``.

    ``rejected_by`` names the first rule that rejects the text; later rules are not evaluated. Null
    text is treated as empty, and texts are not truncated. Rows are evaluated independently, so
    duplicates get the same result. Output columns replace input columns with the same name.
    """

    def evaluate_document(doc: DocumentMeasures) -> Column:
        reason = _first_rejection(rules, doc).alias("rejected_by")
        return struct(*(doc[name].alias(name) for name in report), reason)

    result_col = unique_column_name(docs, "judged")
    fields = {name: col(result_col)[name] for name in (*report, "rejected_by")}
    return (
        docs.withColumn(
            result_col, _evaluate_with_measures(text, report, evaluate_document)
        )
        .withColumns(fields | {"kept": fields["rejected_by"].isNull()})
        .drop(result_col)
    )


def _sample_documents(docs: DataFrame, size: int) -> DataFrame:
    return docs.sample(min(1.0, size / max(docs.count(), 1)), seed=0)


def _first_rejection(rules: Sequence[QualityRule], doc: DocumentMeasures) -> Column:
    reasons = (when(rule.rejects(doc), rule.name) for rule in rules)
    return coalesce(*reasons, lit(None).cast("string"))


def _evaluate_with_measures(
    text: str, report: Sequence[str], func: Callable[[DocumentMeasures], Column]
) -> Column:
    """Apply ``func`` to each document, computing its words and the reported measures only once."""
    content = null_to_empty(text)

    def bind_measures(words: Column) -> Column:
        measures = array(
            *(DocumentMeasures(content, words, {})[name] for name in report)
        )
        return bind_once(
            measures,
            lambda values: func(
                DocumentMeasures(
                    content, words, {m: values[i] for i, m in enumerate(report)}
                )
            ),
        )

    return bind_once(extract_words(text), bind_measures)
