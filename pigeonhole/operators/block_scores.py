"""Task-local scoring of one block of bags, after Spark has fetched the model rows for its terms.

Scoring is a sparse matrix product, which Spark SQL lacks. The equivalent aggregation needs a row or
a column for every (term, label) pair, and is several times slower.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pigeonhole.operators.variants import ModelFamily, ModelVariant
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Treat scores this close as tied, so floating-point summation order never decides the prediction.
TIE_TOLERANCE = 1e-9

# Decode model rows in batches, since they expand to several times their input size.
_BATCH_ROWS = 2048


class VariantWeights(NamedTuple):
    """One variant's sparse weights: term indices, label indices and log-likelihood lifts."""

    terms: np.ndarray
    labels: np.ndarray
    lifts: np.ndarray


class BagFeatures(NamedTuple):
    """Sparse in-vocabulary features of a variant's test bags: bag index, term index and value."""

    variant: int
    bags: np.ndarray
    terms: np.ndarray
    amounts: np.ndarray
    learned: VariantWeights


class BlockScorer:
    """Scores one block of bags against the model rows for their terms.

    Args:
        bags: Rows with a ``bag``, and a flag for each variant in ``tested_by``.
        model_rows: A sparse row per term, plus null-term rows with each label's ``figures``.
        keep_bags: Whether to include ``bag`` in the results, after the other columns of the bags.

    Attributes:
        variants: The variants that score this block.
    """

    def __init__(
        self,
        bags: pa.Table,
        model_rows: pa.Table,
        family: ModelFamily,
        keep_bags: bool = False,
    ) -> None:
        self.family = family
        self.variants = (
            [bags["variant"][0].as_py()] if family.scored_apart else [*family.indices]
        )
        output_bags = bags.drop_columns(
            ["tested_by"] + ["variant"] * family.scored_apart
        )
        self.bags = output_bags if keep_bags else output_bags.drop_columns("bag")
        self.terms = model_rows["term"]
        self._model_rows = model_rows
        self._tested_by = bags["tested_by"]
        label_stats = model_rows["figures"].drop_null().combine_chunks()
        self._labels = pa.Table.from_struct_array(label_stats).sort_by("label")

        items = bags["bag"].combine_chunks()
        item_terms, item_counts = items.flatten().flatten()
        term_indices = pc.index_in(item_terms, self.terms).cast(pa.int64())
        in_vocab = term_indices.is_valid()
        self._item_bags = items.value_parent_indices().filter(in_vocab).to_numpy()
        self._item_terms = term_indices.filter(in_vocab).to_numpy()
        self._item_counts = item_counts.filter(in_vocab)

    def tested(self, variant: int) -> np.ndarray:
        """Return a boolean mask of the bags in the variant's test set."""
        return pc.list_element(self._tested_by, variant).fill_null(False).to_numpy()

    def labels(self, variant: int) -> pa.Table:
        """Return the variant's rows of the label table, sorted by label in code-point order."""
        return self._labels.filter(pc.equal(self._labels["variant"], variant))

    def _rarity(self, variant: int, ctf: np.ndarray | int) -> np.ndarray | float:
        train_issues = self.labels(variant)["issue_count"].to_numpy().sum()
        return self.family.variants[variant].rarity(train_issues, ctf)

    def _learned(self, variant: int) -> VariantWeights:
        """Decode a variant's weights from the model rows in batches."""
        family, width, column = self.family, 1, 0
        if not family.scored_apart:
            width = len(family.distinct_weights)
            column = family.distinct_weights.index(family.weighed_as[variant])
        batches = self._model_rows.to_batches(_BATCH_ROWS)
        count = sum(
            np.count_nonzero(_learned_flags(batch)[column::width]) for batch in batches
        )
        weights = VariantWeights(
            np.empty(count, np.int32), np.empty(count, np.int32), np.empty(count)
        )
        label_keys = self.labels(variant)["label_key"]
        rarity = self._rarity(variant, 1)
        term_offset, span = 0, slice(0, 0)
        for batch in batches:
            entries, columns = np.divmod(np.flatnonzero(_learned_flags(batch)), width)
            cells = np.flatnonzero(columns == column)
            keys = batch["label_keys"]
            entries = entries[cells]
            span = slice(span.stop, span.stop + len(cells))
            weights.terms[span] = (
                term_offset + keys.value_parent_indices().to_numpy()[entries]
            )
            weights.labels[span] = pc.index_in(
                keys.flatten().take(entries), label_keys
            ).to_numpy()
            weight_sums = batch["shares"].flatten().to_numpy()[cells] * rarity
            weights.lifts[span] = np.log1p(
                weight_sums / family.variants[variant].smoothing
            )
            term_offset += len(batch)
        return weights

    def evidence(self, variant: int) -> BagFeatures:
        """Build sparse features for the variant's test bags, skipping out-of-vocabulary terms."""
        settings = self.family.variants[variant]
        weights = self._learned(variant)
        in_vocab = np.zeros(len(self.terms), bool)
        in_vocab[weights.terms] = True
        selected = np.flatnonzero(
            in_vocab[self._item_terms] & self.tested(variant)[self._item_bags]
        )
        bag_indices = self._item_bags[selected]
        term_indices = self._item_terms[selected]
        values = _combine_part_counts(settings, self._item_counts)[selected].astype(
            float
        )
        if settings.weighted_scoring:
            lengths = _combine_part_counts(
                settings, self.bags["bag_length"].combine_chunks()
            )
            ctf = (
                pc.list_element(self._model_rows["ctf"], variant)
                .take(term_indices)
                .to_numpy()
            )
            values = settings.mass(values, lengths[bag_indices]) * self._rarity(
                variant, ctf
            )
        return BagFeatures(variant, bag_indices, term_indices, values, weights)

    def term_scores(self, features: BagFeatures) -> Iterator[np.ndarray]:
        """Yield the feature values multiplied by their log likelihoods, one array per label."""
        labels, (term_indices, label_indices, lifts) = (
            self.labels(features.variant),
            features.learned,
        )
        for label, unseen in enumerate(labels["unseen_log_likelihood"].to_numpy()):
            seen = np.flatnonzero(label_indices == label)
            log_likelihoods = np.full(len(self.terms), unseen)
            log_likelihoods[term_indices[seen]] += lifts[seen]
            yield features.amounts * log_likelihoods.take(features.terms)

    def scores(self, features: BagFeatures, with_priors: bool = True) -> np.ndarray:
        """Return a bag-by-label matrix of log priors plus summed :meth:`term_scores`."""
        priors = self.labels(features.variant)["log_prior"].to_numpy()
        scores = np.tile(
            priors if with_priors else np.zeros(len(priors)), (len(self.bags), 1)
        )
        starts = np.flatnonzero(np.diff(features.bags, prepend=-1))
        for label, term_scores in enumerate(self.term_scores(features)):
            scores[features.bags[starts], label] += np.add.reduceat(term_scores, starts)
        return scores


def _learned_flags(model_rows: pa.RecordBatch) -> np.ndarray:
    return model_rows["learned"].flatten().to_numpy(zero_copy_only=False)


def _combine_part_counts(variant: ModelVariant, counts: pa.Array) -> np.ndarray:
    """Return counts as a NumPy array, taking the weighted sum of the parts for itemized bags."""
    if variant.mix is None:
        return counts.to_numpy()
    return sum(
        weight * counts.field(part).to_numpy() for part, weight in variant.mix.items()
    )


def _with_columns(table: pa.Table, **columns: object) -> pa.Table:
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def _iter_ranked_indices(scores: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each row's column index at each rank, best first. Ties go to the lowest index."""
    remaining = scores.copy()
    for _ in range(scores.shape[1]):
        best = (
            remaining >= remaining.max(axis=1, keepdims=True) - TIE_TOLERANCE
        ).argmax(axis=1)
        yield best
        remaining[np.arange(len(scores)), best] = -np.inf


def _iter_ranked_predictions(
    bags: pa.Table, labels: pa.Array, scores: np.ndarray
) -> Iterator[pa.Table]:
    """Yield the bags with their predicted label at each rank, best first."""
    row_indices = np.arange(len(bags))
    if len(labels) == 0:
        nulls = pa.nulls(len(bags), pa.float64())
        null_scores = dict.fromkeys(("score", "confidence", "label_score"), nulls)
        yield _with_columns(
            bags, predicted=pa.nulls(len(bags), labels.type), **null_scores
        )
        return
    # Subtract the row maximum before exponentiating to avoid underflow on long tickets.
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    true_indices = np.full(len(bags), -1)
    if "label" in bags.column_names:
        true_indices = pc.index_in(bags["label"], labels).fill_null(-1).to_numpy()
    for predicted_indices in _iter_ranked_indices(scores):
        yield _with_columns(
            bags,
            predicted=labels.take(predicted_indices),
            score=scores[row_indices, predicted_indices],
            confidence=exp_scores[row_indices, predicted_indices]
            / exp_scores.sum(axis=1),
            label_score=pa.array(
                scores[row_indices, true_indices], mask=true_indices < 0
            ),
        )


def rank_labels(
    bags: pa.Table, labels: pa.Array, scores: np.ndarray, variant: int, count: int
) -> Iterator[pa.Table]:
    """Yield a variant's predictions for the bags, one table per ``rank`` up to ``count``."""
    ones = np.ones(len(bags), np.int32)
    for rank, rows in enumerate(
        islice(_iter_ranked_predictions(bags, labels, scores), count), start=1
    ):
        yield _with_columns(rows, variant=variant * ones, rank=rank * ones)


def _filter_rows(table: pa.Table, mask: np.ndarray) -> pa.Table:
    """Filter a table by a boolean mask, avoiding a copy if every row is selected."""
    return table if mask.all() else table.filter(mask)


def best_labels(scorer: BlockScorer, count: int) -> pa.Table:
    """Compute one block's output for :func:`~pigeonhole.operators.scoring.rank_labels`."""
    ranked = []
    for variant in scorer.variants:
        labels = scorer.labels(variant)["label"]
        scores = scorer.scores(scorer.evidence(variant))
        for rows in rank_labels(scorer.bags, labels, scores, variant, count):
            ranked.append(_filter_rows(rows, scorer.tested(variant)))
    return pa.concat_tables(ranked)


def contributions(scorer: BlockScorer) -> pa.Table:
    """Compute one block's output for :func:`~pigeonhole.operators.scoring.explain_predictions`."""
    labels = scorer.labels(0)["label"]
    features = scorer.evidence(0)
    # A single label is its own runner-up, and a model without labels yields no features.
    top_two = [*islice(_iter_ranked_indices(scorer.scores(features)), 2)] or [
        np.zeros(len(scorer.bags), int)
    ]
    predicted = top_two[0][features.bags]
    runner_up = top_two[-1][features.bags]
    margins = np.zeros(len(features.bags))
    for label, term_scores in enumerate(scorer.term_scores(features)):
        margins += term_scores * (predicted == label) - term_scores * (
            runner_up == label
        )
    positive_indices = np.flatnonzero(margins > 0)
    return _with_columns(
        scorer.bags.take(features.bags[positive_indices]),
        predicted=labels.take(predicted[positive_indices]),
        runner_up=labels.take(runner_up[positive_indices]),
        term=scorer.terms.take(features.terms[positive_indices]),
        contribution=margins[positive_indices],
    )
