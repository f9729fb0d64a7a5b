"""Check that packed sequences respect their limits and that every example round-trips exactly."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pigeonhole.llm.batches import WordCache
from pigeonhole.llm.packing import PackingConfig, pack_examples, pack_texts, place
from pigeonhole.llm.queries import PACKING_TOKENIZER, tokenizer_path
from pigeonhole.llm.tokenizing import Encoder, WordEncoder
from tests.llm.corpus import make_df, edge_case_docs, read_sample_rows

EXAMPLES_SCHEMA = "doc_id long, token_ids array<int>, loss_mask array<boolean>"
FRAGMENTS = [
    *"aJΣİé1.,' \n\u00a0\u030c\x1c\x85",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "क\u093c",
]


def _validate_and_unpack_tokens(sequences, config):
    """Validate the packing limits and count each (doc ID, position, token ID, loss flag) tuple."""
    tokens = Counter()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        mask = row.loss_mask
        used = 0
        for segment in row.segments:
            assert (
                segment.offset == used
                and segment.start + segment.length <= segment.doc_tokens
            )
            for n in range(segment.length):
                tokens[
                    segment.doc_id, segment.start + n, ids[used + n], mask[used + n]
                ] += 1
            used += segment.length
        assert len(row.segments) <= config.segments and sum(mask) <= config.loss_tokens
        assert (
            used
            <= len(ids)
            == len(mask)
            == (used if used.bit_count() == 1 else config.tokens)
        )
        assert set(ids[used:]) <= {config.pad_id} and not any(mask[used:])
    return tokens


def _place_pieces(pieces, config):
    bounds = np.cumsum([0, *(tokens for tokens, _ in pieces)])
    mask = np.concatenate(
        [np.arange(tokens) < loss_tokens for tokens, loss_tokens in pieces]
    )
    return [
        [(piece, end - start) for piece, start, end in spans]
        for spans in place(bounds, mask, config)
    ]


def test_dot_product_heuristic_picks_best_fit_for_remaining_capacity():
    # A sequence near its loss-token limit gets the longer piece; one with no loss tokens, the shorter.
    candidates = [(3, 1), (4, 0)]
    config = PackingConfig(tokens=15, segments=2, loss_tokens=10)
    assert _place_pieces([(9, 9), *candidates], config) == [[(0, 9), (2, 4)], [(1, 3)]]
    assert _place_pieces([(11, 0), *candidates], config) == [
        [(0, 11), (1, 3)],
        [(2, 4)],
    ]


def test_pieces_are_split_to_fill_gaps_only_when_max_gap_is_set():
    assert len(_place_pieces([(6, 6)] * 5, PackingConfig(10, 9, 10))) == 5
    assert len(_place_pieces([(6, 6)] * 5, PackingConfig(10, 9, 10, max_gap=0))) == 3


@pytest.mark.parametrize("max_gap", [None, 3])
def test_examples_round_trip_under_token_segment_and_loss_limits(spark, max_gap):
    rng = random.Random(0)
    config = PackingConfig(50, 4, 20, max_gap, pad_id=7, pool_size=40)
    lengths = [rng.choice([1, 2, 9, 30, 130]) for _ in range(150)]
    masks = [rng.choices([True, False], k=length) for length in lengths]
    rows = [(n % 140, [n] * len(mask), mask) for n, mask in enumerate(masks)]
    rows += [(None, [1, 2], [True, False]), rows[0]]
    expected = Counter(
        (doc_id, n, *pair)
        for doc_id, *ids_and_mask in rows
        for n, pair in enumerate(zip(*ids_and_mask))
    )
    edge_cases = [
        (-1, None, None),
        (-2, [], [True]),
        (-3, [4, None], None),
        (-4, [5, 6], [False]),
    ]
    expected.update([(-3, 0, 4, 1), (-3, 1, 7, 0), (-4, 0, 5, 0), (-4, 1, 6, 1)])
    packed = pack_examples(
        make_df(spark, rows + edge_cases, EXAMPLES_SCHEMA), config
    ).collect()
    assert _validate_and_unpack_tokens(packed, config) == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_prompts_precede_texts_and_are_masked_from_loss(spark, name, by_word):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    expected = Counter()
    for doc_id, text, prompt, _ in edge_case_docs():
        prompt_ids, text_ids = (
            tokenizer.encode(part or "").ids for part in (prompt, text)
        )
        for n, token_id in enumerate([*prompt_ids, *text_ids, 2]):
            expected[doc_id, n, token_id, n >= len(prompt_ids)] += 1
    docs = make_df(spark, edge_case_docs())
    packed = pack_texts(docs, tokenizer_path(name), 2, prompt="lang", by_word=by_word)
    assert _validate_and_unpack_tokens(packed.collect(), PackingConfig()) == expected


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = tokenizer_path(PACKING_TOKENIZER).read_text("utf-8")
    return Encoder(tokenizer_json), WordEncoder(tokenizer_json)


def _assert_same_ids(encoders, texts):
    full_text_ids, by_word_ids = (
        [ids.tolist() for ids in encoder(pa.array(texts, "string"))]
        for encoder in encoders
    )
    assert by_word_ids == full_text_ids


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_word_encoder_matches_full_text_encoder(encoders, texts):
    _assert_same_ids(encoders, texts)


def test_word_encoder_matches_full_text_encoder_on_sample_data(encoders):
    _assert_same_ids(
        encoders, [row["text"] for row in read_sample_rows("documents", "sf0.001")]
    )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="other ids"):
        WordEncoder(tokenizer_path("byte_bpe_50k.json").read_text("utf-8"))


def test_word_cache_returns_correct_results_when_full():
    cache = WordCache(lambda words: pa.array(map(len, words), "int64"), most_bytes=20)
    for words in (["a", "bb", "a"], ["ccc", "bb"], ["dddd", "a", "ccc"], []):
        assert cache(pa.array(words, "string")).to_pylist() == [*map(len, words)]
