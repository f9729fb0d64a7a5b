"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pigeonhole.llm.batches import WordCache, iter_bounded_slices
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  a test,\nof line\t2 . End.\r\n"


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes full texts with the tokenizer in ``tokenizer_json``, adding no special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = _load_tokenizer(tokenizer_json)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Null text yields an empty array."""
        for chunk in iter_bounded_slices(texts):
            batch = texts[chunk].fill_null("").to_pylist()
            for encoded in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoded.ids, np.uint32)


def _encode_by_word(texts: pa.Array, cache: WordCache) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts)
    ids = cache(words.flatten())
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


class WordEncoder:
    """Like :class:`Encoder`, but several times faster because it encodes each distinct word once.

    The tokenizer must discard whitespace and never merge a letter with a following full stop or
    comma. Raises ``ValueError`` if word-level and full-text encoding differ on a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = _load_tokenizer(tokenizer_json)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._added_ids = [*self._tokenizer.get_added_tokens_decoder()]
        normalizer, self._tokenizer.normalizer = self._tokenizer.normalizer, None
        self._normalize = normalizer.normalize_str if normalizer else str
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocab = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocab.values()) + 1, int)
        self._widths[[*vocab.values()]] = [
            len(token.removesuffix(word_suffix)) for token in vocab
        ]
        # Many cache misses differ from a known word only by case or trailing punctuation, so a
        # second cache is keyed by the normalized form.
        self._as_written = WordCache(self._written_ids)
        self._normalized = WordCache(self._normalized_ids)
        if next(self(pa.array([_PROBE_TEXT]))).tolist() != expected_ids:
            raise ValueError(
                "This tokenizer gives other ids for a text than for its words"
            )

    @cached_property
    def _whole(self) -> Encoder:
        return Encoder(self._definition)

    def _ids_and_counts(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of normalized words and the token count per word.

        Encoding the words as one text is twice as fast. That result is used when the token byte
        offsets align exactly with the word boundaries, so tokens can be mapped back to words.
        """
        text = " ".join(words)
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        word_ends = np.cumsum([0, *map(len, text.encode().split(b" "))])
        token_ends = np.append(0, np.cumsum(self._widths[ids]))
        boundaries = np.searchsorted(token_ends, word_ends)
        if (
            word_ends[-1] == token_ends[-1]
            and (token_ends[boundaries] == word_ends).all()
        ):
            return ids, np.diff(boundaries)
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
        return np.array(encoded.ids, np.uint32), counts

    def _normalized_ids(self, words: list[str]) -> pa.ListArray:
        if not words:
            return pa.array([], _TOKEN_IDS_TYPE)
        ids, counts = zip(*map(self._ids_and_counts, batched(words, _WORDS_PER_CALL)))
        offsets = np.cumsum(np.concatenate([[0], *counts]), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def _written_ids(self, words: list[str]) -> pa.ListArray:
        if not words:
            return pa.array([], _TOKEN_IDS_TYPE)
        normalized = []
        for batch in batched(words, _WORDS_PER_CALL):
            normalized_batch = self._normalize(" ".join(batch)).split(" ")
            is_aligned = (
                len(normalized_batch) == len(batch)
                and all(batch)
                and "".join(batch).isprintable()
            )
            normalized += (
                normalized_batch if is_aligned else map(self._normalize, batch)
            )
        spaced = pc.replace_substring_regex(
            normalized, r"([a-zß-öø-ÿ])([.,])$", r"\1 \2"
        )
        return _encode_by_word(spaced, self._normalized)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Null text yields an empty array."""
        for chunk in iter_bounded_slices(texts, most_bytes=2**23, most_rows=len(texts)):
            ids = _encode_by_word(texts[chunk].fill_null(""), self._as_written)
            flat_ids = ids.values.to_numpy()
            row_ends = ids.offsets.to_numpy()[1:]
            # Added tokens are matched before normalization, so fall back to full-text encoding.
            added_positions = np.flatnonzero(
                np.isin(flat_ids, self._added_ids, kind="sort")
            )
            fallback_rows = set(
                np.searchsorted(row_ends, added_positions, side="right").tolist()
            )
            for row, token_ids in enumerate(np.split(flat_ids, row_ends[:-1])):
                yield (
                    next(self._whole(texts[chunk][row : row + 1]))
                    if row in fallback_rows
                    else token_ids
                )
