"""Tests for encoding, decoding and token counting, compared against the SentencePiece library."""

import itertools
import math
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfpulse.llm.lockstep import VectorizedViterbi
from shelfpulse.llm.piece_model import (
    BPE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    WORD_MARK,
    PieceModel,
)
from shelfpulse.llm.queries import PIECE_MODEL_FILE, encoded_documents, token_counts
from shelfpulse.llm.tables import read_corpus
from shelfpulse.llm.tokenizer import decode, encode, encode_and_verify, token_count
from shelfpulse.llm.viterbi import Automaton, Viterbi
from tests.llm.support import make_documents_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    " " * 70,
    "<s>a</s><unk><0x41>",
    "a▁b",
    "\n\t\r\0",
    "😀𒀀 梦é́",
]


def encode_protobuf_field(field_number, payload):
    assert len(payload) < 128
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_model_type(model_type):
    """Return a protobuf field that overrides the model type when appended to a model file."""
    return encode_protobuf_field(2, bytes([3 << 3, model_type]))


def encode_vocabulary(entries):
    pieces = [
        encode_protobuf_field(1, piece.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in entries
    ]
    return b"".join(encode_protobuf_field(1, piece) for piece in pieces)


def build_model_file(scores, model_type, piece_type=NORMAL):
    """Serialize a model with a synthetic vocabulary. The model collapses repeated spaces and has no byte fallback."""
    entries = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((piece, score, piece_type) for piece, score in scores.items()),
    ]
    return encode_vocabulary(entries) + encode_model_type(model_type)


def with_zipf_scores(model):
    """Serialize a unigram model with the pieces of ``model`` and synthetic log probabilities based on their ranks."""
    scores = [-math.log(10 * rank) for rank in range(1, len(model.pieces) + 1)]
    entries = zip(
        (piece.replace(" ", WORD_MARK) for piece in model.pieces), scores, model.kinds
    )
    byte_fallback = encode_protobuf_field(2, b"\x98\x02\x01")
    preserve_whitespace = encode_protobuf_field(3, b"\x20\x00")
    return (
        encode_vocabulary(entries)
        + encode_model_type(UNIGRAM)
        + byte_fallback
        + preserve_whitespace
    )


@pytest.fixture(scope="module")
def public_model():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()


@settings(deadline=None, database=None)
@given(st.sets(st.text("abc", min_size=1, max_size=4)), st.text("abcd", max_size=30))
def test_output_links_list_every_piece_that_ends_at_a_position(pieces, text):
    for end, output in enumerate(Automaton(pieces).scan(text), 1):
        matches = []
        while output:
            piece, output = output
            matches.append(piece)
        assert matches == sorted(
            filter(text[:end].endswith, pieces), key=len, reverse=True
        )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "levels", [[-1, -2, -3], [-0.1, -0.2, -0.3, -0.7], [-0.3, -7.7, -40_000.1, -1e9]]
)
def test_tie_breaking_and_rounding_match_sentencepiece(model_type, levels):
    rng = random.Random(7)
    for _ in range(40):
        ngrams = [
            "".join(letters)
            for size in (2, 3, 4)
            for letters in itertools.product("ab▁", repeat=size)
        ]
        proto = build_model_file(
            {piece: rng.choice(levels) for piece in [*"ab▁", *rng.sample(ngrams, 30)]},
            model_type,
        )
        model = PieceModel.parse(proto)
        reference = SentencePieceProcessor(model_proto=proto)
        viterbi = Viterbi(model)
        normalize = model.normalizer()
        for _ in range(25):
            text = "".join(rng.choices("aaabbb x", k=rng.randint(0, 80)))
            expected = reference.encode(text)
            assert viterbi.encode(normalize(text.encode()))[0] == expected
            assert viterbi.count(normalize(text.encode()))[0] == len(expected)


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_udfs_match_sentencepiece_on_edge_case_and_long_texts(
    spark, small_dir, public_model, model_type
):
    proto = public_model + encode_model_type(model_type)
    model = PieceModel.parse(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    texts = [row.text for row in read_corpus(spark, small_dir, "documents").collect()]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ab" * 100_000, " ".join(texts)]
    ids = encode("text", model)
    result_df = (
        make_documents_df(spark, texts)
        .coalesce(2)
        .select("text", ids, token_count("text", model), decode(ids, model))
    )
    for text, actual_ids, count, decoded in result_df.collect():
        expected = reference.encode(text or "")
        assert (actual_ids, count, decoded) == (
            expected,
            len(expected),
            (text or "").replace("▁", " "),
        )


@pytest.mark.parametrize(
    "longer",
    [["ab", "ba", "aa", "aab", "▁a", "▁ab", "abab"], ["a▁", "▁b", "a▁b", "bb", "bbb"]],
)
def test_udfs_match_sentencepiece_when_merges_tie_or_span_words(spark, longer):
    rng = random.Random(3)
    proto = build_model_file(
        {piece: rng.choice([-1, -2]) for piece in [*"ab▁", *longer]}, BPE
    )
    model = PieceModel.parse(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    texts = [
        "".join(rng.choices("aaaabbbb x", k=rng.randint(0, 200))) for _ in range(300)
    ]
    result_df = (
        make_documents_df(spark, texts)
        .coalesce(1)
        .select(encode("text", model), token_count("text", model))
    )
    assert result_df.collect() == [(ids, len(ids)) for ids in reference.encode(texts)]


@pytest.mark.parametrize(
    "levels",
    [[-0.1, -0.2, -0.3], [-70.1, -140.203, -210.3], [-0.3, -7.7, -40_000.1, -1e9]],
)
def test_cumulative_score_breaks_near_ties_within_words(spark, levels):
    rng = random.Random(5)
    ngrams = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in itertools.product("ab▁", *["ab"] * size)
    ]
    proto = build_model_file(
        {piece: rng.choice(levels) for piece in [*"ab▁", *rng.sample(ngrams, 25)]},
        UNIGRAM,
    )
    model = PieceModel.parse(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    texts = [
        "".join(rng.choices("ab x", [20, 20, 8, 1], k=size))
        for size in [*range(200), 20_000, 50_000]
    ]
    result_df = (
        make_documents_df(spark, texts)
        .coalesce(1)
        .select(encode("text", model), token_count("text", model))
    )
    assert result_df.collect() == [(ids, len(ids)) for ids in reference.encode(texts)]
    assert reference.encode(texts[-1]) != [
        token_id for ids in reference.encode(texts[-1].split()) for token_id in ids
    ]


def test_only_words_with_near_tied_segmentations_are_ambiguous():
    model = PieceModel.parse(
        build_model_file({"a": -2, "b": -3, "aa": -3, "ab": -1, "bb": -6.001}, UNIGRAM)
    )
    words = pa.array(["a", "ab", "aab", "aaa", "bb", "aaab"], pa.large_string())
    assert VectorizedViterbi(model, Viterbi(model)).search(words).swings().tolist() == [
        2,
        2,
        3,
        np.inf,
        np.inf,
        5,
    ]


def test_token_ids_match_sentencepiece_with_log_probability_scores(
    spark, data_dir, public_model
):
    proto = with_zipf_scores(PieceModel.parse(public_model))
    model = PieceModel.parse(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    texts = [row.text for row in read_corpus(spark, data_dir, "documents").collect()]
    texts += [*EDGE_CASE_TEXTS, " ".join(texts)]
    result_df = (
        make_documents_df(spark, texts)
        .coalesce(2)
        .select(encode("text", model), token_count("text", model))
    )
    assert result_df.collect() == [
        (ids, len(ids)) for ids in reference.encode([text or "" for text in texts])
    ]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("text", [None, "\n"])
def test_handles_batch_with_only_null_or_newline_text(
    spark, public_model, text, model_type
):
    proto = public_model + encode_model_type(model_type)
    model = PieceModel.parse(proto)
    expected = SentencePieceProcessor(model_proto=proto).encode(text or "")
    ids = encode("text", model)
    row = (
        make_documents_df(spark, [text])
        .select(ids, token_count("text", model), decode(ids, model))
        .first()
    )
    assert row == (expected, len(expected), text or "")


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, public_model):
    model = PieceModel.parse(public_model)
    reference = SentencePieceProcessor(model_proto=public_model)
    rng = random.Random(2)
    sequences = [
        [rng.randrange(rng.choice([3, 270, 32_000])) for _ in range(rng.randint(1, 8))]
        for _ in range(500)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [], [None, -1, 32_000]]], "ids array<int>"
    )
    expected = [*map(reference.decode, sequences), "", "", reference.decode([0, 0, 0])]
    assert [
        text for (text,) in ids_df.select(decode("ids", model)).collect()
    ] == expected


def test_round_trip_failure_is_flagged(spark, public_model):
    verified = encode_and_verify("text", PieceModel.parse(public_model))
    failed_df = (
        make_documents_df(spark, EDGE_CASE_TEXTS)
        .coalesce(1)
        .filter(~verified["round_trip"])
    )
    assert [row.text for row in failed_df.collect()] == ["a▁b"]


def test_rejects_unsupported_models():
    for proto in (
        build_model_file({"a": -1}, model_type=3),
        build_model_file({"a": -1}, UNIGRAM, USER_DEFINED),
    ):
        with pytest.raises(ValueError):
            PieceModel.parse(proto)


def test_sample_documents_match_sentencepiece(spark, data_dir, public_model):
    reference = SentencePieceProcessor(model_proto=public_model)
    expected = {
        row.doc_id: reference.encode(row.text)
        for row in read_corpus(spark, data_dir, "documents").collect()
    }
    assert sorted(encoded_documents(spark, data_dir).collect()) == sorted(
        (doc_id, ids, True, len(ids)) for doc_id, ids in expected.items()
    )
    assert dict(token_counts(spark, data_dir).collect()) == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
