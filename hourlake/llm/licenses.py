"""Licence detection by hashing canonicalized text.

Texts are normalized to a canonical form that ignores case, punctuation, layout, copyright lines and
spelling variants. The digests of that form are hash-joined to those of known licences. Matching
is therefore exact: a licence with one changed word, or a sentence that merely mentions a licence,
is not reported. All steps are Spark expressions.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    expr,
    flatten,
    from_json,
    inline_outer,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hourlake.llm.columns import bind_once, literal_table, null_to_empty
from hourlake.llm.known_licenses import LICENSE_CATEGORIES, known_licenses
from hourlake.operators.dimensions import broadcast_if_small

# Maps equivalent spellings to their canonical form. Applied as substring replacements.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}
# Require a copyright symbol or year, so wrapped sentences starting with "copyright" do not match.
_LINE_START = r"(?m)^[^\p{L}\p{N}\n]{0,20}?"
_COPYRIGHT_LINE = (
    r"(?:©|\(c\) *[0-9]{4}|copyright[ :]*(?:©|\(c\)|[0-9]{4}|[<\[{](?:year|yyyy))).*+"
    r"(?:\r?\n[^\p{L}\p{N}\n]*+all rights reserved\b)?"
)
_LIST_MARKER = r"(?:[0-9]{1,2}[.)]|[a-z]\))[ \t]"
# Number of leading characters used to check whether a known text may start at a paragraph.
_PREFIX_LENGTH = 16


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Return known licences as ``license``, ``terms`` and ``text`` rows. Extend with a union."""
    return literal_table(spark, known_licenses(), "license", "terms", "text")


def canonical_lines(text: Column | str) -> Column:
    """Normalize text for licence matching, keeping only letters, digits and line breaks."""
    lowered = lower(null_to_empty(text))
    stripped = regexp_replace(
        lowered, f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    normalized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        SPELLING_VARIANTS.items(),
        stripped,
    )
    return regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect each document's licences using ``catalog``, which defaults to the built-in catalog.

    ``digest`` is the hash of the full canonical text, and ``license`` is the licence matching that
    full text. Licences are usually embedded in a longer document, so each complete line, paragraph
    and run of consecutive paragraphs is looked up too. A run nested in a longer matching run, such
    as the sample header in the GPL's appendix, is part of that licence and not reported separately.
    ``licenses`` lists all matches sorted by name, and ``terms`` is their most restrictive category;
    categories missing from the built-in catalog are treated as the most restrictive.

    Returns one row per distinct ``doc_id`` and canonical text, so repeated rows are deduplicated.
    A null id is treated like any other id. Null, empty and unmatched texts have no licences. If
    several licences share a text, all are listed and ``license`` is the first by name.
    """
    catalog = built_in_catalog(docs.sparkSession) if catalog is None else catalog
    known = catalog.select(
        "license", "terms", _digest(canonical_lines("text")).alias("passage")
    )
    lengths = _lengths_by_prefix(catalog)
    candidates = bind_once(
        canonical_lines("text"), lambda lines: _candidate_passages(lines, lengths)
    )
    passages = docs.select("doc_id", candidates.alias("all")).select(
        "doc_id", col("all")[0]["passage"].alias("digest"), inline_outer("all")
    )
    lookup = broadcast_if_small(known.withColumn("is_known", lit(True)))
    match = when(col("is_known"), struct("license", "terms", "first", "last"))
    matched = (
        passages.join(lookup, "passage", "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(col("passage") == col("digest"), col("license"))).alias(
                "license"
            ),
            bind_once(collect_set(match), _drop_nested_matches).alias("matches"),
        )
    )
    order = lit(list(reversed(LICENSE_CATEGORIES)))
    ranked = transform(
        array_compact("matches.terms"),
        lambda terms: struct(
            array_position(order, terms).alias("rank"), terms.alias("terms")
        ),
    )
    licenses = sort_array(array_distinct(array_compact("matches.license")))
    summary = {"licenses": licenses, "terms": array_min(ranked)["terms"]}
    return matched.withColumns(summary).drop("matches")


def _digest(lines: Column) -> Column:
    return sha2(when(lines.rlike("[^\n]"), replace(lines, lit("\n"))), 256)


def _lengths_by_prefix(catalog: DataFrame) -> dict[str, list[int]]:
    """Index canonical text lengths by prefix, truncating prefixes to the shortest non-empty one."""
    text = replace(canonical_lines("text"), lit("\n"))
    rows = (
        catalog.select(left(text, lit(_PREFIX_LENGTH)), F.length(text))
        .distinct()
        .collect()
    )
    width = min((len(prefix) for prefix, length in rows if length), default=0)
    lengths: dict[str, set[int]] = {}
    for prefix, length in rows:
        if length:
            lengths.setdefault(prefix[:width], set()).add(length)
    return {prefix: sorted(text_lengths) for prefix, text_lengths in lengths.items()}


def _passage_struct(lines: Column, first: Column, last: Column) -> Column:
    return struct(
        _digest(lines).alias("passage"), first.alias("first"), last.alias("last")
    )


def _candidate_passages(lines: Column, lengths: dict[str, list[int]]) -> Column:
    """Return the full text, its other distinct paragraphs and lines, then its paragraph runs."""
    null_index = lit(None).cast("int")

    def build_passages(paragraphs: Column) -> Column:
        segments = array_distinct(concat(array(lines), paragraphs, split(lines, "\n")))
        non_empty = array_remove(
            transform(paragraphs, lambda p: replace(p, lit("\n"))), ""
        )
        return concat(
            transform(
                segments, lambda text: _passage_struct(text, null_index, null_index)
            ),
            bind_once(non_empty, lambda bound: _paragraph_runs(bound, lengths)),
        )

    return bind_once(split(lines, "\n\n"), build_passages)


def _paragraph_runs(paragraphs: Column, lengths: dict[str, list[int]]) -> Column:
    """Return the multi-paragraph runs whose prefix and length match a known text.

    No other run can match, and hashing every run would be cubic in the number of paragraphs.
    """
    width = max(map(len, lengths), default=1)
    by_prefix = from_json(lit(json.dumps(lengths)), "map<string, array<int>>")

    def find_runs_by_length(first: Column, target_lengths: Column) -> Column:
        def extend_run(acc: Column, paragraph: Column) -> Column:
            size = acc["size"] + F.length(paragraph)
            count = acc["count"] + 1
            is_match = (count > 1) & array_contains(target_lengths, size)
            counts = when(is_match, array_append(acc["counts"], count)).otherwise(
                acc["counts"]
            )
            return struct(
                size.alias("size"), count.alias("count"), counts.alias("counts")
            )

        def build_passage(count: Column) -> Column:
            text = array_join(F.slice(paragraphs, first, count), "")
            return _passage_struct(text, first, first + count - 1)

        # Paragraphs are non-empty, so a run's character count bounds its paragraph count.
        lookahead = F.slice(paragraphs, first, array_max(target_lengths))
        initial = expr(
            "named_struct('size', 0, 'count', 0, 'counts', cast(array() AS array<int>))"
        )
        return transform(
            aggregate(lookahead, initial, extend_run)["counts"], build_passage
        )

    def find_runs_from(paragraph: Column, index: Column) -> Column:
        n_needed = when(F.length(paragraph) < width, width).otherwise(1)
        prefix = left(
            array_join(F.slice(paragraphs, index + 1, n_needed), ""), lit(width)
        )
        return when(
            prefix.isin(*lengths), find_runs_by_length(index + 1, by_prefix[prefix])
        )

    return flatten(array_compact(transform(paragraphs, find_runs_from)))


def _drop_nested_matches(matches: Column) -> Column:
    """Drop matching runs that are contained in a longer one."""

    def contains(outer: Column, inner: Column) -> Column:
        before = inner["first"] - outer["first"]
        after = outer["last"] - inner["last"]
        return coalesce((before >= 0) & (after >= 0) & (before + after > 0), lit(False))

    return F.filter(
        matches, lambda inner: ~exists(matches, lambda outer: contains(outer, inner))
    )
