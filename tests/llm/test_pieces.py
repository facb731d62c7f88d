from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from dealflow.llm import jobs
from dealflow.llm.pieces import PieceModel, decode_documents, encode_documents
from dealflow.llm.tables import read_corpus_table
from dealflow.llm.vocabularies import read_vocabulary
from dealflow.session import create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

text_strategy = st.text("the ringas\n\t-=.1é漢🌿▁ ", max_size=80) | st.text(max_size=40)
many_examples = search_settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@pytest.fixture(
    scope="module",
    params=["bpe", "bpe with symbols", "unigram", "unigram without bytes"],
)
def both(request):
    """Return a PieceModel and its SentencePiece reference. The variants use synthetic scores and symbols."""
    proto = ModelProto.FromString(read_vocabulary(jobs.PIECE_MODEL))
    rng = Random(0)
    if request.param == "bpe with symbols":
        for symbol in ("\n", "\n\t", "1=", "▁🌿"):
            proto.pieces.add(piece=symbol, type="USER_DEFINED")
    if request.param.startswith("unigram"):
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for piece in proto.pieces:
            piece.score = -rng.randrange(1, 2**14) / 1024
    if request.param == "unigram without bytes":
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    return PieceModel(proto.SerializeToString()), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(jobs.PIECE_MODEL))


@many_examples
@given(text_strategy)
def test_encode_and_decode_match_sentencepiece(both, text):
    model, reference = both
    ids = model.encode(text).tolist()
    assert ids == reference.encode(text)
    assert model.decode(ids) == reference.decode(ids)


def test_edge_case_long_and_duplicate_texts_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        "ab" * 20_000,
        " " * 5001,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "result", "ids"
    )
    encoded_df = encode_documents(
        docs_df, jobs.PIECE_MODEL, verify=True
    ).withColumnRenamed("text", "original")
    rows = decode_documents(encoded_df, jobs.PIECE_MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.text, row.round_trips, row.result) == (
            row.original,
            True,
            "my result",
        )
        assert row.ids == (None if row.text is None else library.encode(row.text))
        assert row.n_tokens == len(row.ids or [])


def test_literal_whitespace_marker_is_reported_as_round_trip_failure(spark):
    assert (
        not encode_documents(
            make_documents(spark, ["a▁b"]), jobs.PIECE_MODEL, verify=True
        )
        .first()
        .round_trips
    )


def test_decodes_invalid_ids_control_tokens_and_incomplete_utf8(spark, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    encoded_df = create_literal_df(
        spark,
        [([1, word_id, 2],), ([word_id, None, -5, 10**6],), ([lead_byte_id],)],
        "ids array<int>",
    )
    decoded_df = decode_documents(encoded_df, jobs.PIECE_MODEL).select("text")
    assert_same_rows(decoded_df, [("the",), ("the" + " ⁇ " * 3,), ("�",)])


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(make_documents(spark, []), jobs.PIECE_MODEL).collect() == []


def test_job_matches_sentencepiece_on_sample_documents(spark, sample_dir, library):
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    encoded = {
        row.doc_id: (row.ids, row.round_trips)
        for row in jobs.piece_ids(spark, sample_dir).collect()
    }
    assert encoded == {doc.doc_id: (library.encode(doc.text), True) for doc in docs}
