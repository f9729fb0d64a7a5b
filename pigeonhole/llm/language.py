"""Language identification with hyperdimensional profiles.

Follows Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Every letter
has a random vector of +1 and -1. Each trigram is bound into one vector by rotating its letter
vectors by position and multiplying them. A text's profile bundles (sums) its trigram vectors, and
a language's prototype bundles the profiles of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.batches import cache_per_worker, iter_bounded_slices
from pigeonhole.llm.documents import with_struct_fields
from pigeonhole.llm.letters import EncodedLetters, extract_letters
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 2048
_GRAM_LENGTH = 3
_GRAMS_PER_PRODUCT = 1024


class Prototypes(NamedTuple):
    """The known languages sorted by name, with one row of ``vectors`` per language."""

    languages: list[str]
    vectors: np.ndarray
    seed: int


def letter_vector(code_point: int, dimensions: int, seed: int) -> np.ndarray:
    """Return a letter's random vector, which is deterministic across tasks."""
    return (
        np.random.default_rng([seed, code_point]).integers(0, 2, dimensions, np.int8)
        * 2
        - 1
    )


def bundle_profiles(
    letters: EncodedLetters, target_rows: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Sum each text's profile into the output row given by ``target_rows``.

    An n-gram is weighted by the square root of its count in the text, rounded up. This stops a
    repeated line from dominating and keeps all sums integral, so summation order does not matter.
    """
    base = len(letters.alphabet)
    n_texts = len(target_rows)
    n_rows = target_rows.max() + 1
    n_windows = max(len(letters.symbols) - _GRAM_LENGTH + 1, 0)
    codes = np.zeros(n_windows, np.int64)
    for position in range(_GRAM_LENGTH):
        codes = codes * base + letters.symbols[position : position + n_windows]
    text_ids = letters.owners[:n_windows]
    in_same_text = text_ids == letters.owners[_GRAM_LENGTH - 1 :]
    entries, counts = np.unique(
        (codes * n_texts + text_ids)[in_same_text], return_counts=True
    )
    ngrams, ngram_ids = np.unique(entries // n_texts, return_inverse=True)
    row_ids = target_rows[entries % n_texts]
    weights = np.ceil(np.sqrt(counts))

    letter_vectors = np.array(
        [letter_vector(cp, dimensions, seed) for cp in letters.alphabet]
    )
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in range(_GRAM_LENGTH)]
    profiles = np.zeros((n_rows, dimensions))
    for offset in range(0, len(ngrams), _GRAMS_PER_PRODUCT):
        chunk = ngrams[offset : offset + _GRAMS_PER_PRODUCT]
        ngram_vectors = rotated[0][chunk % base]
        for shift in range(1, _GRAM_LENGTH):
            ngram_vectors *= rotated[shift][chunk // base**shift % base]
        span = slice(*np.searchsorted(ngram_ids, [offset, offset + len(chunk)]))
        flat_idx = row_ids[span] * len(chunk) + ngram_ids[span] - offset
        weight_matrix = np.bincount(
            flat_idx, weights[span], n_rows * len(chunk)
        ).reshape(n_rows, -1)
        profiles += weight_matrix.astype(np.float32) @ ngram_vectors.astype(np.float32)
    return profiles


def fit_prototypes(
    docs: DataFrame, dimensions: int = 2048, seed: int = 0
) -> Prototypes:
    """Fit one prototype per ``lang`` by summing the profiles of its texts.

    Rows with a null text or language are dropped, and duplicate rows count each time. Each task
    emits one vector per language. To bound the model size, more than ``MAX_LANGUAGES`` languages
    raise a ``ValueError``.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for span in iter_bounded_slices(batch["text"], most_rows=1024):
                labels = batch["lang"][span].dictionary_encode()
                letters = extract_letters(batch["text"][span])
                vectors = bundle_profiles(
                    letters, labels.indices.to_numpy(), dimensions, seed
                )
                for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                    sums[language] = sums.get(language, 0) + vector.astype(np.int64)
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    labelled = docs.select("text", "lang").dropna()
    partition_sums = labelled.mapInArrow(
        sum_partition, "lang string, vector array<long>"
    ).select("lang", F.posexplode("vector").alias("dimension", "amount"))
    totals = partition_sums.groupBy("lang", "dimension").agg(
        F.sum("amount").alias("amount")
    )
    table = totals.limit(MAX_LANGUAGES * dimensions + 1).toArrow()
    if len(table) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    table = table.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    vectors = table["amount"].to_numpy().reshape(-1, dimensions)
    return Prototypes(
        table["lang"][::dimensions].to_pylist(), vectors.astype(float), seed
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _predict_nearest_language(texts: pa.Array, prototypes: Prototypes) -> pa.Array:
    labels = pa.array([*prototypes.languages, UNDETERMINED])
    predictions = np.full(len(texts), len(labels) - 1)
    scores = np.zeros(len(texts))
    unit_vectors = _normalize_rows(prototypes.vectors)
    for span in (
        iter_bounded_slices(texts, most_rows=1024) if prototypes.languages else ()
    ):
        letters, n_texts = extract_letters(texts[span]), span.stop - span.start
        profiles = bundle_profiles(
            letters, np.arange(n_texts), unit_vectors.shape[1], prototypes.seed
        )
        cosines = (_normalize_rows(profiles) @ unit_vectors.T).round(12)
        is_letter = np.array([chr(cp).isalpha() for cp in letters.alphabet])
        has_letters = (
            np.bincount(letters.owners[is_letter[letters.symbols]], minlength=n_texts)
            > 0
        )
        predictions[span][has_letters] = cosines.argmax(axis=1)[has_letters]
        scores[span][has_letters] = cosines.max(axis=1).clip(0, 1)[has_letters]
    return pa.StructArray.from_arrays(
        [labels.take(predictions), scores], ["lang_pred", "score"]
    )


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add each full text's nearest language as ``lang_pred`` and cosine similarity as ``score``.

    Reads only ``text`` and does not shuffle. Ties go to the first language by name, and negative
    similarities are clipped to 0. A text that is null or has no letters gets ``und`` with score 0,
    as does every text if the model has no languages. Duplicate rows get the same prediction.
    """
    get_prototypes = cache_per_worker(docs.sparkSession, lambda: prototypes)

    def predict_language(texts: pa.Array) -> pa.Array:
        return _predict_nearest_language(texts, get_prototypes())

    prediction = F.arrow_udf(predict_language, "lang_pred string, score double")("text")
    return with_struct_fields(docs, prediction, "lang_pred", "score")
