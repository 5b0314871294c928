"""A naive Bayes domain classifier for text, fitted and applied with Spark expressions."""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from hourlake.llm.columns import bind_once, extract_words
from hourlake.llm.staging import StagingArea, save_result

# Words are hashed into this many features, which bounds the size of the broadcast weights table.
NUM_FEATURES = 1 << 17
SMOOTHING = 0.1


def document_key() -> Column:
    """Build a composite key from the id and text hash, since ids may be null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _feature_index(word_col: str) -> Column:
    return when(isnotnull(word_col), pmod(xxhash64(word_col), lit(NUM_FEATURES)))


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted naive Bayes model.

    ``weights`` has one row per observed ``feature``, with its ``log_likelihood`` in each domain.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return one row per :func:`document_key` (``document``) with its ``posterior`` per domain.

        ``n_tokens`` is the word count of a single row and ``n_rows`` the number of rows per key.
        Words are not independent, so the log-likelihood is divided by the square root of the word
        count. This keeps the assignment soft for mixed-domain texts. A text with no known words
        falls back to the priors.
        """
        words_df = docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            extract_words("text").alias("words"),
        ).select(
            "doc_id", "text_hash", posexplode_outer("words").alias("place", "word")
        )
        weighted_df = words_df.withColumn("feature", _feature_index("word")).join(
            broadcast(self.weights), "feature", "left"
        )
        domain_indices = range(len(self.domains))
        totals_df = weighted_df.groupBy("doc_id", "text_hash").agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
            count("word").alias("n_words"),
            array(*(F.sum(col("log_likelihood")[d]) for d in domain_indices)).alias(
                "evidence"
            ),
        )
        n_tokens = (col("n_words") / col("n_rows")).cast("long")
        damping = col("n_rows") * sqrt(greatest(n_tokens, lit(1)))
        logits = array(
            *(
                coalesce(col("evidence")[d], lit(0.0)) / damping + log_prior
                for d, log_prior in enumerate(self.log_priors)
            )
        )
        return totals_df.select(
            struct("doc_id", "text_hash").alias("document"),
            "n_rows",
            n_tokens.alias("n_tokens"),
            bind_once(logits.cast("array<double>"), _softmax).alias("posterior"),
        )


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda denom: transform(exp_logits, lambda x: x / denom)
        )

    return bind_once(
        transform(logits, lambda logit: exp(logit - array_max(logits))), normalize
    )


def fit_domain_classifier(
    labelled_df: DataFrame, domain_col: str = "domain"
) -> DomainClassifier:
    """Fit a classifier on the word counts of rows that have both ``text`` and a domain label.

    If there are no such rows, the classifier has no domains and its posteriors are empty.
    """
    words_df = labelled_df.filter(isnotnull(domain_col)).select(
        col(domain_col).cast("string").alias("domain"),
        posexplode(extract_words("text")).alias("place", "word"),
    )
    with StagingArea(labelled_df.sparkSession) as staging:
        counts_df = staging.save(
            words_df.groupBy("domain", _feature_index("word").alias("feature")).agg(
                count("*").alias("words"), count_if(col("place") == 0).alias("texts")
            )
        )
        totals = sorted(counts_df.groupBy("domain").sum("words", "texts").collect())

        def log_likelihood(name: str, total_words: int) -> Column:
            feature_count = F.sum(
                when(col("domain") == name, col("words")).otherwise(0)
            )
            return F.log(
                (feature_count + SMOOTHING) / (total_words + SMOOTHING * NUM_FEATURES)
            )

        log_likelihoods = array(
            *(log_likelihood(name, n_words) for name, n_words, _ in totals)
        )
        weights_df = counts_df.groupBy("feature").agg(
            log_likelihoods.cast("array<double>").alias("log_likelihood")
        )
        total_texts = sum(n_texts for _, _, n_texts in totals)
        return DomainClassifier(
            tuple(name for name, _, _ in totals),
            tuple(log(n_texts / total_texts) for _, _, n_texts in totals),
            save_result(weights_df),
        )
