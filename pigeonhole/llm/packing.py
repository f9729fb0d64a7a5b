"""Sequence packing for training examples, as three-dimensional vector bin packing.

Each sequence has limits on tokens, segments and loss tokens (those included in the loss). It is
filled using the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011): among the pieces that fit, pick the one whose demand has the largest dot product with the
remaining capacity, both normalized by the limits. Pieces are hash-partitioned into pools of bounded
size, which are packed in parallel. Token ids are stored as little-endian uint32 bytes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pigeonhole.llm.batches import cache_per_worker
from pigeonhole.llm.tokenizing import Encoder, WordEncoder
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "repeat", "start", "doc_tokens"], pa.int64())
    | dict.fromkeys(["token_ids", "loss_mask"], pa.binary())
)
_SEGMENT_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "loss_mask": pa.binary(),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)


class PackingConfig(NamedTuple):
    """Per-sequence limits and packing settings.

    Attributes:
        tokens: Maximum sequence length. Shorter sequences are padded to it, unless their length
            is a power of two.
        segments: Maximum number of example pieces per sequence.
        loss_tokens: Maximum number of loss tokens per sequence.
        max_gap: If more than this many tokens are unused and no whole piece fits, split one to fit.
            If None, only examples that exceed the limits on their own are split.
        pad_id: Padding token id. Padding is excluded from the loss.
        pool_size: Mean number of pieces packed together in one pool.
    """

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    max_gap: int | None = None
    pad_id: int = 0
    pool_size: int = 2048


def _find_span_end(
    cumulative_loss: np.ndarray, start: int, max_tokens: int, max_loss_tokens: int
) -> int:
    """Return the exclusive end of the longest span from ``start`` within both limits."""
    loss_limit_end = (
        np.searchsorted(
            cumulative_loss, cumulative_loss[start] + max_loss_tokens, side="right"
        )
        - 1
    )
    return int(min(start + max_tokens, loss_limit_end))


def _loss_prefix_sums(loss_mask: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(loss_mask, dtype=np.int64)])


def place(
    offsets: np.ndarray, loss_mask: np.ndarray, config: PackingConfig
) -> Iterator[list[tuple[int, int, int]]]:
    """Greedily pack the contiguous pieces delimited by ``offsets`` into sequences.

    Each piece must be within the limits. Yields each sequence as a list of (piece, start, stop).
    """
    limits = np.array([config.tokens, config.segments, config.loss_tokens])
    cumulative_loss = _loss_prefix_sums(loss_mask)
    starts = offsets[:-1].copy()
    tokens = np.diff(offsets)
    loss_tokens = np.diff(cumulative_loss[offsets])
    while tokens.any():
        capacity, sequence = limits.copy(), []
        while capacity[0] and capacity[1]:
            candidates = np.flatnonzero(
                (tokens > 0) & (tokens <= capacity[0]) & (loss_tokens <= capacity[2])
            )
            if (
                not len(candidates)
                and config.max_gap is not None
                and min(capacity[::2]) > config.max_gap
            ):
                candidates = np.flatnonzero(tokens)
            if not len(candidates):
                break
            token_weight, segment_weight, loss_weight = capacity / limits**2
            scores = (
                token_weight * tokens[candidates]
                + segment_weight
                + loss_weight * loss_tokens[candidates]
            )
            piece = int(candidates[scores.argmax()])
            start = int(starts[piece])
            starts[piece] = stop = _find_span_end(
                cumulative_loss, start, min(tokens[piece], capacity[0]), capacity[2]
            )
            consumed = (stop - start, 1, cumulative_loss[stop] - cumulative_loss[start])
            capacity -= consumed
            tokens[piece] -= consumed[0]
            loss_tokens[piece] -= consumed[2]
            sequence.append((piece, start, stop))
        yield sequence


def _split_examples(
    examples: Iterable[tuple[int | None, np.ndarray, np.ndarray]], config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Split (doc_id, token_ids, loss_mask) examples into pieces that fit the sequence limits."""
    doc_id_counts = Counter()

    def split_example(
        doc_id: int | None, token_ids: np.ndarray, loss_mask: np.ndarray
    ) -> Iterator[tuple]:
        doc_id_counts[doc_id] += 1
        cumulative_loss = _loss_prefix_sums(loss_mask)
        start = 0
        while start < len(token_ids):
            span = slice(
                start,
                _find_span_end(
                    cumulative_loss, start, config.tokens, config.loss_tokens
                ),
            )
            buffers = (
                token_ids[span].astype(_TOKEN_ID_DTYPE, copy=False).tobytes(),
                loss_mask[span].tobytes(),
            )
            yield doc_id, doc_id_counts[doc_id], start, len(token_ids), *buffers
            start = span.stop

    for batch in batched(
        (piece for example in examples for piece in split_example(*example)), 512
    ):
        yield pa.record_batch(list(zip(*batch)), schema=_PIECE_SCHEMA)


def _pack_pool(pool: pa.Table, config: PackingConfig) -> pa.Table:
    pool = pool.sort_by("draw")
    token_ids = np.frombuffer(b"".join(pool["token_ids"].to_pylist()), _TOKEN_ID_DTYPE)
    masks = pool["loss_mask"].to_pylist()
    loss_mask = np.frombuffer(b"".join(masks), bool)
    offsets = np.cumsum([0, *map(len, masks)])
    piece_metadata = pool.select(["doc_id", "start", "doc_tokens"]).to_pylist()
    base_sequence_id = pool["pool"][0].as_py() << 32
    sequences = []
    for index, spans in enumerate(place(offsets, loss_mask, config)):
        sequence = np.full(config.tokens, config.pad_id, _TOKEN_ID_DTYPE)
        sequence_mask = np.zeros(config.tokens, bool)
        segments = []
        used = 0
        for piece, start, stop in spans:
            metadata = piece_metadata[piece]
            length = stop - start
            sequence[used : used + length] = token_ids[start:stop]
            sequence_mask[used : used + length] = loss_mask[start:stop]
            start_in_example = metadata["start"] + start - offsets[piece]
            segments.append(
                metadata | {"start": start_in_example, "length": length, "offset": used}
            )
            used += length
        output_span = slice(used if used.bit_count() == 1 else config.tokens)
        buffers = sequence[output_span].tobytes(), sequence_mask[output_span].tobytes()
        sequences.append((base_sequence_id + index, *buffers, segments))
    return pa.table(list(zip(*sequences)), schema=_SEQUENCE_SCHEMA)


def _estimate_pool_count(
    examples: DataFrame, token_count: Column, config: PackingConfig
) -> int:
    """Estimate the number of pools from an approximate ``token_count`` per example."""
    if min(config.tokens, config.segments, config.loss_tokens, config.pool_size) < 1:
        raise ValueError(f"All limits must be positive: {config}")
    n_rows, total_tokens = examples.agg(
        F.count("*"), F.zeroifnull(F.sum(token_count))
    ).first()
    n_pieces = n_rows + total_tokens / min(config.tokens, config.loss_tokens)
    return max(math.ceil(n_pieces / config.pool_size), 1)


def _pack_pieces(pieces: DataFrame, n_pools: int, config: PackingConfig) -> DataFrame:
    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, config)

    hashed = pieces.withColumn("draw", F.xxhash64(*pieces.columns))
    pooled = hashed.withColumn("pool", F.pmod("draw", F.lit(n_pools)))
    return pooled.groupBy("pool").applyInArrow(
        pack, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def pack_examples(
    examples: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack tokenized examples so that each token appears in exactly one sequence.

    Examples with null or empty ``token_ids`` are skipped, and null token ids become padding. Tokens
    not covered by the mask are included in the loss. Duplicate rows are each packed, usually into
    different sequences, and a null ``doc_id`` is preserved. Ties between pieces are broken by hash.
    Other columns are not read. Empty input returns no rows.

    Args:
        examples: Rows with ``doc_id``, a ``token_ids`` array and a boolean ``loss_mask`` array.

    Returns:
        One row per sequence: ``sequence_id``, ``token_ids`` and ``loss_mask`` as bytes, and
        ``segments``. Each segment holds the example's ``doc_id`` and ``doc_tokens``, the piece's
        ``start`` and ``length`` within the example, and its ``offset`` in the sequence.
    """

    def parse_example(
        doc_id: pa.Scalar, token_ids: pa.ListScalar, mask: pa.ListScalar
    ) -> tuple:
        loss_mask = token_ids.values.is_valid().to_numpy(zero_copy_only=False)
        if mask.is_valid:
            input_mask = (
                mask.values[: len(token_ids)]
                .fill_null(True)
                .to_numpy(zero_copy_only=False)
            )
            loss_mask[: len(input_mask)] &= input_mask
        return (
            doc_id.as_py(),
            token_ids.values.fill_null(config.pad_id).to_numpy(),
            loss_mask,
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_examples(
            (parse_example(*row) for batch in batches for row in zip(*batch.columns)),
            config,
        )

    inputs = examples.where(F.isnotnull("token_ids")).selectExpr(
        "doc_id", "CAST(token_ids AS ARRAY<LONG>)", "CAST(loss_mask AS ARRAY<BOOLEAN>)"
    )
    n_pools = _estimate_pool_count(inputs, F.size("token_ids"), config)
    return _pack_pieces(
        inputs.mapInArrow(split_batches, from_arrow_schema(_PIECE_SCHEMA)),
        n_pools,
        config,
    )


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    prompt: str | None = None,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and pack as in :func:`pack_examples`.

    Null texts and prompts are treated as empty, so every row yields at least the EOS token.

    Args:
        tokenizer_file: Path to a ``tokenizers`` library file. Only needed on the driver.
        prompt: Name of a prompt column. Its tokens precede the text and are excluded from the loss.
        by_word: Use the faster :class:`~pigeonhole.llm.tokenizing.WordEncoder`.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = WordEncoder if by_word else Encoder
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: encoder_cls(tokenizer_json)
    )
    eos = np.array([eos_id], _TOKEN_ID_DTYPE)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoded_prompts = get_encoder()(batch["prompt"]) if prompt else repeat(eos[:0])
        encoded_texts = get_encoder()(batch["text"])
        for doc_id, prompt_ids, text_ids in zip(
            batch["doc_id"].to_pylist(), encoded_prompts, encoded_texts
        ):
            token_ids = np.concatenate([prompt_ids, text_ids, eos])
            loss_mask = np.ones(len(token_ids), bool)
            loss_mask[: len(prompt_ids)] = False
            yield doc_id, token_ids, loss_mask

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _split_examples(
            (example for batch in batches for example in tokenize_batch(batch)), config
        )

    inputs = docs.select(
        "doc_id", "text", (F.col(prompt) if prompt else F.lit("")).alias("prompt")
    )
    n_pools = _estimate_pool_count(
        inputs, F.octet_length(F.concat_ws("", "prompt", "text")) / 3, config
    )
    return _pack_pieces(
        inputs.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA)),
        n_pools,
        config,
    )
