"""Score toxicity from a text's likelihood under toxic and non-toxic language models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.batches import cache_per_worker, iter_bounded_slices
from pigeonhole.llm.kneser_ney import PAIR, STEM, WORD, ClassModels, count_ngrams
from pigeonhole.llm.shingles import (
    compute_minhashes,
    generate_permutations,
    shingle_set,
)
from pigeonhole.operators.staging import materialize, materialize_with_metrics
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DEDUP_PROBES = 16
_NGRAM_KEYS = ["level", "context", "item"]
# The hash of the empty string, which is never a real word's stem.
_POOLED_STEM = 0


class ToxicityModel(NamedTuple):
    """Per-class language models and a linear calibration from log ratio to toxicity log-odds."""

    models: ClassModels
    intercept: float
    slope: float


def _class_sizes(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first())


def _sample_texts(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    non_toxic, toxic = (
        labels.where(F.col("toxic") == is_toxic)
        .orderBy(*sort_keys)
        .limit(examples_per_class)
        for is_toxic in (False, True)
    )
    sampled_labels = F.broadcast(non_toxic.union(toxic))
    texts = docs.select("doc_id", "text").dropna().join(sampled_labels, "doc_id")
    return materialize(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep texts with roughly 75% or more of their shingles unseen in earlier texts of their class.

    Otherwise, a heavily duplicated toxic text would make all its harmless words look toxic.
    """
    multipliers = generate_permutations(_DEDUP_PROBES, seed=0)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = [
            compute_minhashes(shingle_set(text.as_py(), 3), multipliers)
            for text in texts
        ]
        return pa.array(signatures, pa.list_(pa.int64()))

    minhashes = F.posexplode(
        F.arrow_udf(compute_signatures, "array<long>")("text")
    ).alias("probe", "value")
    buckets = sample.select("doc_id", "toxic", minhashes).groupBy(
        "toxic", "probe", "value"
    )
    first_seen_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    unique_docs = materialize(
        first_seen_counts.where(F.col("count") >= 0.75 * _DEDUP_PROBES)
    )
    return sample.join(F.broadcast(unique_docs), "doc_id", "left_semi")


def _g_statistic(
    non_toxic: Column, toxic: Column, class_sizes: tuple[int, int]
) -> Column:
    """Compute an n-gram's G statistic from its document frequency in each class."""

    def log_likelihood(doc_freq: Column, num_docs: int) -> Column:
        present, absent = (
            F.when(count > 0, count * F.log(count / num_docs)).otherwise(0)
            for count in (doc_freq, num_docs - doc_freq)
        )
        return present + absent

    per_class_ll = log_likelihood(non_toxic, class_sizes[0]) + log_likelihood(
        toxic, class_sizes[1]
    )
    return 2 * (per_class_ll - log_likelihood(non_toxic + toxic, sum(class_sizes)))


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for chunk in iter_bounded_slices(batch["text"]):
            yield from count_ngrams(batch["text"][chunk], is_toxic[chunk]).to_batches()


def count_ngrams_by_class(
    examples: DataFrame, min_evidence: float | None = None
) -> DataFrame:
    """Count the ``ordinary`` and ``toxic`` occurrences of each n-gram.

    All words are returned. Stems and bigrams are returned only if discriminative (``telling``).
    """
    counts = examples.select("text", "toxic").mapInArrow(
        _count_batch_ngrams,
        "level byte, context long, item long, toxic boolean, uses long, texts long",
    )

    def sum_for_class(col_name: str, is_toxic: bool) -> Column:
        return F.sum(F.when(F.col("toxic") == is_toxic, F.col(col_name)).otherwise(0))

    class_sizes = _class_sizes(examples)
    g_stat = _g_statistic(
        sum_for_class("texts", False), sum_for_class("texts", True), class_sizes
    )
    if min_evidence is None:
        min_evidence = 2 * math.log(max(sum(class_sizes), 2))
    ngrams = counts.groupBy(*_NGRAM_KEYS).agg(
        (g_stat >= min_evidence).alias("telling"),
        sum_for_class("uses", False).alias("ordinary"),
        sum_for_class("uses", True).alias("toxic"),
    )
    return ngrams.where(F.col("telling") | (F.col("level") == WORD))


def pool_neutral_words(counts: DataFrame, max_expressions: int) -> DataFrame:
    """Pool the counts of neutral words in the output of :func:`count_ngrams_by_class`.

    A word is neutral if it is neither discriminative nor part of a discriminative bigram. Both
    classes give such a word the same probability given its stem, and a neutral stem the same
    fraction of the shared counts. These factors cancel, so pooling preserves likelihood ratios. The
    result has at most five rows per discriminative n-gram plus one, regardless of vocabulary size.
    """
    counts, (num_discriminative,) = materialize_with_metrics(
        counts, F.count_if("telling"), as_table=True
    )
    if num_discriminative > max_expressions:
        raise ValueError(
            f"{num_discriminative} expressions are telling: raise min_evidence or max_expressions"
        )
    discriminative = counts.where("telling")
    words = counts.where(F.col("level") == WORD)
    bigrams = discriminative.where(F.col("level") == PAIR)
    bigram_words = bigrams.select(F.explode(F.array("context", "item")).alias("item"))
    vocab = F.broadcast(
        words.where("telling").select("item").union(bigram_words).distinct()
    )
    retained = words.join(vocab, "item", "left_semi")
    neutral = words.join(vocab, "item", "left_anti")

    discriminative_stems = discriminative.where(F.col("level") == STEM).selectExpr(
        "item AS stem"
    )
    stems = F.broadcast(
        discriminative_stems.union(retained.select("context")).distinct()
    )
    by_stem = neutral.join(stems, F.col("context") == F.col("stem"), "left").groupBy(
        "level", "telling", F.coalesce("stem", F.lit(_POOLED_STEM)).alias("context")
    )
    pooled = by_stem.agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    return retained.unionByName(
        pooled.withColumn("item", F.xxhash64("context"))
    ).unionByName(discriminative.where(F.col("level") != WORD))


def _log_ratio(docs: DataFrame, models: ClassModels) -> Column:
    """Return the toxic minus non-toxic log-likelihood per word, or null for text with no words."""
    get_models = cache_per_worker(docs.sparkSession, lambda: models)

    def log_ratio(texts: pa.Array) -> pa.Array:
        ratios = np.zeros(len(texts))
        for chunk in iter_bounded_slices(texts):
            non_toxic, toxic = get_models().mean_log_likelihoods(texts[chunk]).T
            ratios[chunk] = toxic - non_toxic
        return pa.array(ratios, mask=np.isnan(ratios))

    return F.arrow_udf(log_ratio, "double")("text")


def _fit_calibration(
    ratios: np.ndarray, labels: np.ndarray, class_sizes: tuple[int, int]
) -> np.ndarray:
    """Fit a logistic regression's intercept and slope, weighting each class to its true size.

    A small L2 penalty keeps both coefficients finite when the classes are perfectly separable.
    """
    if not len(ratios):
        return np.zeros(2)
    weights = np.divide(class_sizes, np.maximum(np.bincount(labels, minlength=2), 1))[
        labels.astype(int)
    ]
    features, coefs = np.column_stack([np.ones(len(ratios)), ratios]), np.zeros(2)
    penalties = 0.01 * np.array([1, ratios.var() + 1e-9])

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        log_losses = np.logaddexp(0, log_odds) - labels * log_odds
        return weights @ log_losses + penalties @ candidate**2 / 2

    while True:
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.diag(
            penalties
        )
        step = np.linalg.solve(
            hessian, weights * (labels - probs) @ features - penalties * coefs
        )
        best_coefs = min(
            (coefs + step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(best_coefs) >= loss(coefs) * (1 - 1e-12):
            return coefs
        coefs = best_coefs


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 20_000,
    max_expressions: int = 1_000_000,
    min_evidence: float | None = None,
) -> ToxicityModel:
    """Fit and calibrate both language models from the n-gram counts of labelled documents.

    Labels that are null, have a null id or have no text are ignored. An id with several labels is
    toxic if any of them is, and an id with several texts uses the lexicographically greatest. If a
    class has no examples, all texts with words get the same score, which is 0.5 if both are empty.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``toxic``, which is 0 or 1.
        examples_per_class: Maximum number of training documents per class, sampled by hash.
        max_expressions: Maximum number of discriminative n-grams; exceeding it raises an error.
            This bounds the size of the broadcast model. The vocabulary size is not limited.
        min_evidence: Minimum G statistic for an n-gram to be discriminative. Defaults to twice the
            log of the example count, since larger samples have more n-grams that can pass by chance.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    )
    examples = _deduplicate_sample(_sample_texts(docs, doc_labels, examples_per_class))
    counts = pool_neutral_words(
        count_ngrams_by_class(examples, min_evidence), max_expressions
    )
    models = ClassModels(counts.toArrow().to_pandas().sort_values(_NGRAM_KEYS))

    scored = (
        examples.select(_log_ratio(docs, models).alias("ratio"), "toxic")
        .toArrow()
        .drop_null()
    )
    ordered = scored.sort_by([("ratio", "ascending"), ("toxic", "ascending")])
    coefs = _fit_calibration(
        *[column.to_numpy() for column in ordered], _class_sizes(doc_labels)
    )
    return ToxicityModel(models, *coefs.tolist())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``log_ratio``, ``score`` (0 to 1) and ``predicted`` (0 or 1) for each full text.

    The log ratio is the toxic minus non-toxic log-likelihood per word. The score is the calibrated
    probability that the text is toxic, and ``predicted`` is 1 if it is at least ``threshold``. Text
    that is null or has no letters gets a null ratio and a score of 0. Only ``text`` is read, there
    is no shuffle, and duplicate rows get the same score. Empty input returns no rows.
    """
    log_odds = model.intercept + model.slope * F.col("log_ratio")
    return (
        docs.withColumn("log_ratio", _log_ratio(docs, model.models))
        .withColumn("score", F.zeroifnull(1 / (1 + F.exp(-log_odds))))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
