"""Two interpolated Kneser-Ney bigram models that back off to shared counts.

Each class predicts a word from the previous word, then from the word's continuation count, then
from its stem, and finally from the shared counts. At each level an n-gram retains its count minus
a discount, and the remainder is passed to the next level. This is Kneser-Ney
smoothing with pruning (Siivola, Hirsimäki and Virpioja, 2007).

Only discriminative n-grams (flagged ``telling``) retain any count: those frequent enough to show a
difference between the classes. All others pass their full count to the shared counts, so sampling
noise alone cannot make a word look toxic.

N-grams are 64-bit hashes. Two-column arrays hold the ordinary class, then the toxic class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from pigeonhole.llm.letters import BLANK, extract_letters
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

DISCOUNT = 0.75
STEM_LETTERS = 5
STEM, WORD, PAIR = range(3)


class HashedWords(NamedTuple):
    """The text index, word hash and stem hash of each word in a batch of texts."""

    owners: np.ndarray
    words: np.ndarray
    stems: np.ndarray

    @property
    def followers(self) -> np.ndarray:
        """Indices of the words that are not first in their text."""
        return np.flatnonzero(self.owners[1:] == self.owners[:-1]) + 1


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return (values ^ (values >> 31)).view(np.int64)


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _splitmix64(contexts) + words


def extract_words(texts: pa.Array) -> HashedWords:
    """Tokenize texts into runs of letters and hash them. A word's stem is its first few letters."""
    letters = extract_letters(texts)
    in_word = letters.symbols != BLANK
    starts, stops = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    lengths = stops - starts
    offsets = np.cumsum(lengths) - lengths
    positions = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    # A hash is the sum of one pseudorandom value per (letter, position) pair.
    letter_hashes = _splitmix64(
        letters.alphabet[letters.symbols[in_word]] + (positions << 21)
    )
    sums = np.concatenate([[0], np.cumsum(letter_hashes)])
    stems = sums[offsets + np.minimum(lengths, STEM_LETTERS)] - sums[offsets]
    return HashedWords(
        letters.owners[starts], sums[offsets + lengths] - sums[offsets], stems
    )


def count_ngrams(texts: pa.Array, is_toxic: np.ndarray) -> pa.Table:
    """Count occurrences (``uses``) and documents (``texts``) per stem, word and bigram by class.

    The ``context`` is the stem for a word, and the first word for a bigram.
    """
    tokens = extract_words(texts)
    bigram_ends = tokens.followers
    levels = {
        STEM: (tokens.owners, np.zeros_like(tokens.stems), tokens.stems),
        WORD: (tokens.owners, tokens.stems, tokens.words),
        PAIR: (
            tokens.owners[bigram_ends],
            tokens.words[bigram_ends - 1],
            tokens.words[bigram_ends],
        ),
    }
    tables = []
    for level, (text_ids, contexts, items) in levels.items():
        codes, unique_keys = pd.factorize(
            _bigram_keys(contexts, items) + is_toxic[text_ids]
        )
        example_idx = np.empty(len(unique_keys), np.int64)
        example_idx[codes] = np.arange(len(codes))
        distinct_per_text = pd.unique(codes * len(texts) + text_ids) // len(texts)
        columns = {
            "level": np.full(len(unique_keys), level, np.int8),
            "context": contexts[example_idx],
            "item": items[example_idx],
            "toxic": is_toxic[text_ids[example_idx]],
            "uses": np.bincount(codes),
            "texts": np.bincount(distinct_per_text),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, count) for column in values.T], 1, dtype=float
    )


def _discount_counts(counts: np.ndarray, is_discriminative: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0) * is_discriminative[:, None]


class ClassModels:
    """The ordinary and toxic models. Each table has an extra row for out-of-vocabulary items."""

    def __init__(self, ngrams: pd.DataFrame):
        """Build the models from the ``ordinary`` and ``toxic`` n-gram counts.

        Stems and bigrams are only needed if flagged ``telling``. Words missing from ``ngrams`` are
        treated as out of vocabulary.
        """
        stems, words, bigrams = (
            ngrams[ngrams["level"] == n] for n in (STEM, WORD, PAIR)
        )
        self._words = pd.Index(words["item"])
        stem_ids, self._stems = pd.factorize(words["context"])
        bigrams = bigrams[
            bigrams["context"].isin(self._words) & bigrams["item"].isin(self._words)
        ]
        self._pairs = pd.Index(
            _bigram_keys(bigrams["context"].to_numpy(), bigrams["item"].to_numpy())
        )

        word_counts = words[["ordinary", "toxic"]].to_numpy(float)
        prev_ids, next_ids = (
            self._words.get_indexer(bigrams[name]) for name in ("context", "item")
        )
        bigram_mass = _discount_counts(
            bigrams[["ordinary", "toxic"]].to_numpy(float),
            bigrams["telling"].to_numpy(),
        )
        bigram_probs = bigram_mass / np.maximum(word_counts[prev_ids], 1)
        self._pair_chances = np.vstack([bigram_probs, [0, 0]])
        self._backoffs = 1 - _sum_by_group(prev_ids, bigram_probs, len(words) + 1)

        continuations = word_counts - _sum_by_group(next_ids, bigram_mass, len(words))
        word_mass = _discount_counts(continuations, words["telling"].to_numpy())
        stem_counts = _sum_by_group(
            stem_ids, continuations - word_mass, len(self._stems) + 1
        )
        is_discriminative_stem = self._stems.isin(stems["item"][stems["telling"]])
        stem_mass = _discount_counts(
            stem_counts, np.append(is_discriminative_stem, False)
        )

        # Add one pseudocount per class for unknown stems, and one per stem for unknown words.
        stem_counts[-1] = 1
        totals = continuations.sum(axis=0) + 1
        backoff_mass = stem_counts - stem_mass
        shared_probs = backoff_mass.sum(axis=1, keepdims=True) / backoff_mass.sum()
        stem_probs = (stem_mass + backoff_mass.sum(axis=0) * shared_probs) / totals
        self._unknown_chances = stem_probs / (
            stem_counts.sum(axis=1, keepdims=True) + 1
        )
        self._unknown_chances[-1] = stem_probs[-1]
        within_stem_counts = (continuations - word_mass).sum(axis=1, keepdims=True)
        word_probs = (
            word_mass / totals + within_stem_counts * self._unknown_chances[stem_ids]
        )
        self._word_chances = np.vstack([word_probs, [0, 0]])

    def chances(self, tokens: HashedWords) -> np.ndarray:
        """Return the probability of each word given the previous word, under both models."""
        word_ids = self._words.get_indexer(tokens.words)
        probs = self._word_chances[word_ids]
        is_oov = word_ids < 0
        probs[is_oov] = self._unknown_chances[
            self._stems.get_indexer(tokens.stems[is_oov])
        ]
        bigram_ends = tokens.followers
        bigram_ids = self._pairs.get_indexer(
            _bigram_keys(tokens.words[bigram_ends - 1], tokens.words[bigram_ends])
        )
        backoff_probs = self._backoffs[word_ids[bigram_ends - 1]] * probs[bigram_ends]
        probs[bigram_ends] = self._pair_chances[bigram_ids] + backoff_probs
        return probs

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood per word under both models; NaN if it has no words."""
        tokens = extract_words(texts)
        totals = _sum_by_group(tokens.owners, np.log(self.chances(tokens)), len(texts))
        lengths = np.bincount(tokens.owners, minlength=len(texts))
        return totals / np.where(lengths, lengths, np.nan)[:, None]
