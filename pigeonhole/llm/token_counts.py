"""Count tokens under a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds all vocabulary pieces that occur in a text. The Viterbi recurrence
then tracks the best score and its token count at each position, so no path is stored or
backtracked. The counts match the ``Unigram`` model of the ``tokenizers`` library, whose rules are:

- Ties between paths are broken in favour of the longer last piece.
- A character with no single-character piece can be unknown, scoring the minimum piece score less 10.
- Unknown characters count as one token per UTF-8 byte, or one per run without byte fallback.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pigeonhole.llm.batches import WordCache, cache_per_worker, iter_bounded_slices
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts tokens using a unigram vocabulary.

    Args:
        scores: The score of each piece.
        byte_fallback: Whether unknown characters are encoded as byte tokens.
        normalize: Normalizes a text for matching, replacing spaces with ``SPACE``.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str],
    ):
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        # Words can be counted independently unless a token can span a word boundary.
        spans_words = SPACE not in scores or any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        self._words = re.compile(
            r"(?s).+" if spans_words else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        )
        self._cache = WordCache(
            lambda words: pa.array(map(self.count, words), pa.int64())
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in the best segmentation of a normalized text."""
        matches = self._matcher.iter(text)
        if not self._characters.issuperset(text):
            unknown = [
                (pos, (1, None))
                for pos, c in enumerate(text)
                if c not in self._characters
            ]
            matches = sorted([*matches, *unknown], key=lambda match: match[0])

        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_run_end = -1
        # Matches are ordered by end position, then longest first, so ties keep the longer piece.
        for last_pos, (length, score) in matches:
            start, stop = last_pos + 1 - length, last_pos + 1
            path_score = best_scores[start] + (
                self._unknown_score if score is None else score
            )
            if path_score > best_scores[stop]:
                increment = 1
                if score is None:
                    num_bytes = len(text[last_pos].encode())
                    starts_run = unknown_run_end != start
                    increment = num_bytes if self._byte_fallback else starts_run
                    unknown_run_end = stop
                best_scores[stop], counts[stop] = path_score, counts[start] + increment
        return counts[-1]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, caching the counts of repeated words."""
        counts = np.zeros(len(texts), np.int64)
        for chunk in iter_bounded_slices(texts, most_bytes=2**22):
            normalized = (self._normalize(text.as_py() or "") for text in texts[chunk])
            words = [
                pa.array(self._words.findall(text), pa.string()) for text in normalized
            ]
            prefix_sums = np.append(
                0, np.cumsum(self._cache(pa.concat_arrays(words)).to_numpy())
            )
            counts[chunk] = np.diff(prefix_sums[np.cumsum([0, *map(len, words)])])
        return pa.array(counts)


def load_sentencepiece_counter(model: bytes) -> UnigramCounter:
    """Build a counter from the pieces, scores and normalizer of a serialized SentencePiece model."""
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    piece_ids = range(processor.get_piece_size())
    regular_ids = [
        i for i in piece_ids if not any(check(i) for check in special_checks)
    ]
    scores = {processor.id_to_piece(i): processor.get_score(i) for i in regular_ids}
    return UnigramCounter(
        scores, any(map(processor.is_byte, piece_ids)), processor.normalize
    )


def count_tokens(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add ``n_tokens``, the length of each full text's best segmentation, without special tokens.

    ``model_file`` is a SentencePiece model and only needs to exist on the driver. Its pieces and
    scores are treated as a unigram vocabulary, so for a BPE-trained model the counts differ from
    those produced by applying its merges.

    Null or empty text has zero tokens, and duplicate rows get the same count. Only ``text`` is
    read, and there is no shuffle. Empty input returns no rows.
    """
    model = Path(model_file).read_bytes()
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: load_sentencepiece_counter(model)
    )

    def count(texts: pa.Array) -> pa.Array:
        return get_counter()(texts)

    return docs.withColumn("n_tokens", F.arrow_udf(count, "long")("text"))
