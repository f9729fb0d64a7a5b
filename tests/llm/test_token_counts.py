"""Check token counts against the ``tokenizers`` library using the same vocabulary."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from pigeonhole.llm.queries import COUNTING_MODEL, tokenizer_path
from pigeonhole.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import doc, make_df, edge_case_docs, read_sample_rows


def _build_reference_model(scores, byte_fallback):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] * byte_fallback
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


def test_tie_break_prefers_longer_last_piece_even_with_more_tokens():
    scores = {"a": -1, "b": -1, "c": -9, "d": -9, "e": -1, "abcd": -2, "cde": -1}
    assert UnigramCounter(scores, False, str).count("abcde") == 3


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aab▁é😀", max_size=30)),
)
def test_counts_match_reference_on_vocabularies_with_tied_scores(
    scores, byte_fallback, texts
):
    model = _build_reference_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback, str)(pa.array(texts, "string"))
    assert counts.to_pylist() == [len(model.tokenize(text)) for text in texts]


def test_document_token_counts_match_reference_on_real_vocabulary(spark):
    model_path = tokenizer_path(COUNTING_MODEL)
    processor = SentencePieceProcessor(model_file=str(model_path))
    normal_piece_ids = range(
        processor.piece_to_id("<0xFF>") + 1, processor.get_piece_size()
    )
    model = _build_reference_model(
        {processor.id_to_piece(n): processor.get_score(n) for n in normal_piece_ids},
        True,
    )
    docs = edge_case_docs() + [
        doc(1, row["text"]) for row in read_sample_rows("documents", "sf0.001")
    ]
    expected = [
        len(model.tokenize(processor.normalize(text or ""))) for _, text, *_ in docs
    ]
    assert expected[:2] == [0, 0]
    assert [
        row.n_tokens for row in count_tokens(make_df(spark, docs), model_path).collect()
    ] == expected
