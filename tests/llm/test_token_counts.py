"""Tests comparing token counts against two independent unigram tokenizers."""

import struct
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    odd_rows,
    with_conflicting_columns,
)
from wattloom.llm.corpus import COUNTING_VOCABULARY
from wattloom.llm.subwords import tokenizer_file
from wattloom.llm.token_counts import TokenCounter, Vocabulary, count_tokens

PIECES = st.from_regex("▁{0,2}[abc]{0,3}", fullmatch=True).filter(bool)
# Appended to a SentencePiece model, this protobuf field sets its type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(tokenizer_file(COUNTING_VOCABULARY))


def build_unigram_model(vocabulary: Vocabulary) -> Unigram:
    reserved_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    return Unigram(
        [*reserved_tokens, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        PIECES, st.sampled_from([-1.0, -2.0, -3.0]), min_size=1, max_size=15
    ),
    st.booleans(),
    st.lists(st.text("abc é▁", max_size=20), min_size=1),
)
def test_counts_match_reference_tokenizer_for_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    vocabulary = Vocabulary(
        scores if byte_fallback else {"▁": -2.0, **scores}, byte_fallback
    )
    expected = [
        len(build_unigram_model(vocabulary).tokenize(text.replace(" ", "▁")))
        for text in texts
    ]
    assert TokenCounter(vocabulary)(pa.array(texts)).to_pylist() == expected


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert TokenCounter(Vocabulary(scores)).count_word("abcd") == 3


def test_counts_match_sentencepiece_in_unigram_mode(vocabulary, data_dir, tmp_path):
    # The model scores runs of spaces at -1e9, so adding any other score has no effect in SentencePiece's float32 arithmetic.
    patched_model = (
        vocabulary.model.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
        + UNIGRAM_TRAINER_SPEC
    )
    (tmp_path / "unigram.model").write_bytes(patched_model)
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")["text"].drop_null().to_pylist()
    )
    texts += ["  two  spaces ", "a\nb", "<s> 😀 漢字", "▁x", " "]
    counts = TokenCounter(Vocabulary.from_sentencepiece(tmp_path / "unigram.model"))(
        pa.array(texts)
    )
    assert counts.to_pylist() == list(
        map(len, SentencePieceProcessor(model_proto=patched_model).encode(texts))
    )


def test_counts_all_tokens_in_every_edge_case_row(spark, vocabulary):
    model = build_unigram_model(vocabulary)
    normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
    expected = Counter(
        (doc_id, len(model.tokenize(normalize(text or ""))))
        for doc_id, text in odd_rows()
    )
    assert (
        count_row_occurrences(
            count_tokens(
                with_conflicting_columns(documents(spark, odd_rows())), vocabulary
            )
        )
        == expected
    )
    assert {(1, 0), (2, 0)} <= expected.keys()


def test_empty_input_returns_no_counts(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


@pytest.mark.parametrize("scores", [{"▁": -1.0, "a▁b": -1.0}, {"a": -1.0}])
def test_rejects_vocabulary_whose_tokens_could_span_words(scores):
    with pytest.raises(ValueError):
        Vocabulary(scores)
