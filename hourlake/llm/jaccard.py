"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending document frequency, two similar sets must share a shingle among
their first few (the prefix). Documents with the same prefix and size get the same result from every
filter, so they are grouped. Group pairs are filtered, then expanded into document pairs and
verified. See Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012).

Two preprocessing steps run first, neither of which causes false negatives. Identical sets are
deduplicated to one representative. A set is also pruned once it is known to have too many shingles
that occur in no other document, which rules out most of a corpus using a third of its shingles.

All functions read ``doc_id`` and ``text``. Null texts and texts without words match nothing. Rows
that share an id are treated as one document, using the text with the smallest hash. Rows with a
null id are excluded from matching. Empty input produces an empty result.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    md5,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from hourlake.llm.columns import unique_column_name
from hourlake.llm.shingles import with_shingles
from hourlake.llm.staging import StagingArea, save_result
from hourlake.operators.components import find_component_roots
from hourlake.operators.groups import join_grouped, with_group_summary

# Target number of groups per slice when a shingle's postings are salted to limit join skew.
SLICE_GROUPS = 256
_CELL = ("group", "component")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the minimum Jaccard similarity for a link, in ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive and the percentage from 1 to 100"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of ``size`` shingles needs to meet the threshold."""
        return floor((size * self.percent + 99) / 100)

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )


class SimilarPairs(NamedTuple):
    """``members`` maps each ``doc_id`` to the ``representative`` of its shingle set.

    ``links`` has one row per similar pair of representatives: ``doc_id``, a smaller ``other_id``
    and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents similar to each.

        Duplicates are counted individually without materializing their pairs: each link is weighted
        by the neighbour's member count. A document without words has no links.
        """
        sizes = self.members.groupBy("representative").count()
        edges = self.links.select("doc_id", "other_id")
        symmetric = edges.union(edges.select("other_id", "doc_id")).toDF(
            "near", "representative"
        )
        neighbors = join_grouped(symmetric, sizes, ["representative"]).select(
            "near", "count"
        )
        n_links = (F.sum("count") - 1).alias("n_links")
        totals = sizes.union(neighbors).groupBy("representative").agg(n_links)
        return join_grouped(self.members, totals, ["representative"])


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets.

    A cluster of n distinct near-duplicates has about n² / 2 links. If only the clusters matter,
    :func:`find_similar_components` finds them without enumerating every pair.
    """
    with StagingArea(docs.sparkSession) as steps:
        members, sets, groups = _index(docs, similarity, steps)
        labeled = groups.withColumn("component", col("group"))
        peers = groups.select("group", col("doc_id").alias("other_id"))
        intra_group = (
            groups.join(peers, "group")
            .filter("other_id < doc_id")
            .select("doc_id", "other_id")
        )
        pairs = _cross_component_pairs(labeled, similarity, steps).unionByName(
            intra_group
        )
        return SimilarPairs(
            save_result(members.select("doc_id", "n_shingles", "representative")),
            save_result(_verified(pairs, sets, similarity)),
        )


def find_similar_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its smallest connected id.

    Each document is first verified against a few hub documents, which connects a cluster of any
    size in linear work. The prefix join then covers all pairs that are not connected yet, so the
    result is exactly the connected components of the full similarity graph.
    """
    with StagingArea(docs.sparkSession) as steps:
        members, sets, groups = _index(docs, similarity, steps)

        def build_edges(pairs: DataFrame) -> DataFrame:
            return (
                _verified(pairs, sets, similarity)
                .drop("jaccard")
                .toDF("node", "parent")
            )

        roots = find_component_roots(
            build_edges(_hub_candidate_pairs(groups, similarity, steps)), steps
        )
        labeled = steps.save(_with_root(groups, "doc_id", roots, "component"))
        cross_edges = steps.save(
            build_edges(_cross_component_pairs(labeled, similarity, steps))
        )
        if not cross_edges.isEmpty():
            roots = find_component_roots(roots.unionByName(cross_edges), steps)
        components = _with_root(members, "representative", roots, "component_id")
        return save_result(components.select("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, plus all rows with a null id."""
    root_ids = (
        find_similar_components(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    root_docs = docs.join(root_ids, docs["doc_id"] == root_ids["doc_id"], "left_semi")
    deduped = root_docs.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    return deduped.drop(rank_col).union(docs.filter(isnull("doc_id")))


def _index(
    docs: DataFrame, similarity: SimilarityConfig, steps: StagingArea
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents, the candidate shingle sets, and those sets' prefixes and groups."""
    texts = docs.filter(isnotnull("doc_id")).select(
        "doc_id", "text", xxhash64("text").alias("version")
    )
    members = _prefilter_members(texts, similarity, steps)
    candidates = members.filter("doc_id = representative AND may_link")
    join_keys = ["doc_id", "version"]
    candidate_texts = texts.join(candidates, join_keys, "left_semi").dropDuplicates(
        join_keys
    )
    sets = steps.save(
        with_shingles(candidate_texts, similarity.width, ["doc_id"]).drop("digest")
    )
    return members, sets, _prefix_groups(sets, similarity, steps)


def _prefilter_members(
    texts: DataFrame, similarity: SimilarityConfig, steps: StagingArea
) -> DataFrame:
    """Return one row per document, with its ``representative`` and a ``may_link`` candidate flag.

    Shingles in one hash range are counted across all documents. A shingle that occurs once cannot
    be in any overlap, and shingles outside the range are all assumed to be shared.
    """
    fraction = 1.75 * (100 - similarity.percent) / 100
    sampled = steps.save(
        with_shingles(texts, similarity.width, ["doc_id", "version"], fraction)
    )
    unshared = (
        sampled.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    min_version = F.min(struct("version", "n_shingles", "digest")).alias("chosen")
    documents = sampled.groupBy("doc_id").agg(min_version, count("*").alias("n_rows"))
    doc_stats = documents.select("doc_id", "chosen.*", "n_rows").join(
        unshared, "doc_id", "left"
    )
    size = col("n_shingles")
    n_unshared = coalesce(when(col("n_rows") == 1, col("unshared")), lit(0))
    may_link = (size > 0) & (size - n_unshared >= similarity.least_overlap(size))
    flagged = steps.save(
        doc_stats.withColumn("may_link", may_link).drop("n_rows", "unshared")
    )
    representative = when(size > 0, col("smallest")).otherwise(col("doc_id"))
    return steps.save(
        with_group_summary(flagged, ["digest"], "doc_id").select(
            "doc_id",
            "version",
            "n_shingles",
            "may_link",
            representative.alias("representative"),
        )
    )


def _prefix_groups(
    sets: DataFrame, similarity: SimilarityConfig, steps: StagingArea
) -> DataFrame:
    """Compute each set's ``prefix`` and ``group``, the smallest id with the same prefix and size.

    Shingles unique to one set sort first and cannot match, so they are excluded from the prefix;
    ``n_shared`` counts the remaining shingles. Sets left with an empty prefix are dropped.
    """
    exploded = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    frequency = steps.save(exploded.groupBy("shingle").count().filter("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    by_doc = exploded.join(frequency, "shingle").groupBy("doc_id", "n_shingles")
    prefix_length = F.size("shared") - similarity.least_overlap(col("n_shingles")) + 1
    prefixes = steps.save(
        by_doc.agg(rarest_first.alias("shared"))
        .filter(prefix_length > 0)
        .withColumn("n_shared", F.size("shared"))
        .withColumn("prefix", F.slice("shared", 1, prefix_length.cast("int")))
        .drop("shared")
    )
    group_key = unhex(md5(struct("n_shingles", "prefix").cast("string")))
    grouped = with_group_summary(
        prefixes.withColumn("key", group_key), ["key"], "doc_id"
    )
    return steps.save(grouped.select(*prefixes.columns, col("smallest").alias("group")))


def _build_postings(groups: DataFrame) -> DataFrame:
    """Explode prefixes to one row per shingle. ``rest`` counts the set's shingles from there on."""
    exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    return exploded.withColumn("rest", col("n_shared") - col("place")).drop(
        "prefix", "place"
    )


def _may_match(similarity: SimilarityConfig) -> Column:
    """Build the length and positional filters for a posting and ``other`` of the same shingle."""
    max_overlap = least("rest", "other.rest")
    return similarity.reached(max_overlap, col("n_shingles"), col("other.n_shingles"))


def _hub_candidate_pairs(
    groups: DataFrame, similarity: SimilarityConfig, steps: StagingArea
) -> DataFrame:
    """Pair every document with its group's smallest id and with the hub of each prefix shingle.

    A shingle's hub is the group with the lowest fraction of unshared shingles, which is the most
    likely original in a cluster of near-duplicates.
    """
    postings = _build_postings(groups.filter("doc_id = group"))
    unshared_ratio = 1 - col("n_shared") / col("n_shingles")
    hub = F.min(struct(unshared_ratio.alias("own"), "group", "n_shingles", "rest"))
    hubs = steps.save(postings.groupBy("shingle").agg(hub.alias("other")))
    matched = postings.join(hubs, "shingle").filter(_may_match(similarity))
    group_pairs = matched.select(
        "group", col("other.group").alias("other_id")
    ).distinct()
    hub_pairs = groups.join(group_pairs, "group").select("doc_id", "other_id")
    return (
        hub_pairs.union(groups.select("doc_id", "group"))
        .filter("doc_id != other_id")
        .distinct()
    )


def _cross_component_pairs(
    labeled: DataFrame, similarity: SimilarityConfig, steps: StagingArea
) -> DataFrame:
    """Return all pairs that pass the prefix filters and have different ``component`` values."""
    is_wanted = (col("other.turn") < col("turn")) & _may_match(similarity)
    cell_keys = struct(*_CELL), struct(*(f"other.{name}" for name in _CELL))
    cell_pairs = (
        _meetings(
            steps.save(_cross_component_postings(labeled, steps)), is_wanted, steps
        )
        .filter(is_wanted)
        .select(
            least(*cell_keys).alias("cell"), greatest(*cell_keys).alias("other_cell")
        )
        .distinct()
    )
    members = labeled.select(struct(*_CELL), "doc_id")
    expanded = cell_pairs.join(members.toDF("cell", "doc_id"), "cell")
    return expanded.join(members.toDF("other_cell", "other_id"), "other_cell").select(
        "doc_id", "other_id"
    )


def _cross_component_postings(labeled: DataFrame, steps: StagingArea) -> DataFrame:
    """Return postings for shingles that span multiple components, with ``turn`` and ``shelf``.

    ``turn`` is a sort key: a component only probes those that sort before it, and a shingle's
    largest component sorts first. ``shelf`` is a bucket key: each bucket holds sets of one size,
    and a large component gets dedicated buckets.
    """
    cells = labeled.select(*_CELL).distinct()
    sizes = cells.groupBy(col("component").alias("owner")).count()
    large = steps.save(sizes.filter(col("count") > SLICE_GROUPS).drop("count"))
    prefixes = labeled.filter("doc_id = group").drop("doc_id", "component")
    with_owner = cells.join(large, expr("component = owner"), "left").join(
        prefixes, "group"
    )
    postings = _build_postings(
        with_owner.withColumn("shelf", struct("n_shingles", "owner"))
    )
    shared_shingles = steps.save(
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    sort_key = struct(expr("component != largest").alias("seeks"), "component").alias(
        "turn"
    )
    return postings.join(shared_shingles, "shingle").select(
        "shingle", *_CELL, "n_shingles", "rest", "shelf", sort_key
    )


def _meetings(postings: DataFrame, is_wanted: Column, steps: StagingArea) -> DataFrame:
    """Join each posting to every ``other`` posting in the buckets of its shingle that may match.

    Buckets are pruned before the salted join by applying the filters to their best-case values.
    This avoids pairwise comparisons between two large clusters that share text without being
    similar, as well as within either cluster.
    """
    bucket_keys = ["shingle", "shelf"]
    bounds = struct(
        "shelf.n_shingles", F.max("rest").alias("rest"), F.min("turn").alias("turn")
    )
    n_slices = ceil(count("*") / SLICE_GROUPS).alias("slices")
    buckets = steps.save(
        postings.groupBy(*bucket_keys).agg(bounds.alias("other"), n_slices)
    )
    probes = postings.filter("turn.seeks").drop("shelf")
    replicated_probes = (
        probes.join(buckets, "shingle")
        .filter(is_wanted)
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .drop("other", "slices")
    )
    salted_postings = postings.join(buckets.drop("other"), bucket_keys).select(
        *bucket_keys,
        pmod(xxhash64(*_CELL), "slices").alias("slice"),
        struct(*_CELL, "n_shingles", "rest", "turn").alias("other"),
    )
    return replicated_probes.join(salted_postings, [*bucket_keys, "slice"])


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs whose full sets meet the threshold, larger id first, with their ``jaccard``."""
    other_sets = sets.toDF("other_id", "other_size", "other_shingles")
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    size = col("n_shingles")
    other_size = col("other_size")
    return (
        pairs.join(sets, "doc_id")
        .join(other_sets, "other_id")
        .filter(similarity.reached(overlap, size, other_size))
        .select(
            greatest("doc_id", "other_id").alias("doc_id"),
            least("doc_id", "other_id").alias("other_id"),
            (overlap / (size + other_size - overlap)).alias("jaccard"),
        )
    )


def _with_root(df: DataFrame, node_col: str, roots: DataFrame, name: str) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(name, coalesce("parent", node_col)).drop("parent")
