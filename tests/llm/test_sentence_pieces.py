"""Compare chunked tokenization with whole-text encoding by the SentencePiece library."""

import random
import struct
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cabcarbon.llm.sentence_pieces import (
    find_viterbi_path,
    decoded_text,
    encode_documents,
    read_model,
)
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents_frame, with_clashing_columns


def assert_matches_unchunked_encoding(spark, texts, model, chunk_chars):
    tokenizer = SentencePieceProcessor(model_proto=model)
    expected = [tokenizer.encode(text or "") for text in texts]
    encoded_df = encode_documents(documents_frame(spark, texts), model, chunk_chars)
    assert collect_rows(encoded_df, "doc_id", "token_ids", "lossless") == [
        (doc_id, ids, tokenizer.decode(ids) == (texts[doc_id] or ""))
        for doc_id, ids in enumerate(expected)
    ]


@pytest.mark.parametrize("chunk_chars", [32, 101, 16_384])
def test_chunk_boundaries_inside_words_and_runs_preserve_token_ids(spark, chunk_chars):
    rng = random.Random(chunk_chars)
    fragments = [
        *"   \n\tae-日本😀𐍈",
        "the",
        "tion",
        "international",
        " " * 19,
        "=" * 23,
        "<s>",
        "ﬁ",
        "12",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)]
    texts += [
        "a▁b " * 30,
        " " * 31,
        " " * 200,
        "a" * 63,
        "the quick fox " * 3000,
        *EDGE_CASE_TEXTS[:-1],
    ]
    assert_matches_unchunked_encoding(spark, texts, read_model(), chunk_chars)


def build_synthetic_unigram_model():
    """Serialize a small unigram model as protobuf, including a piece that spans a space."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    scores = {
        "▁": -4,
        "a": -5.25,
        "b": -5.5,
        "ab": -6.125,
        "ba": -6.0625,
        "bab": -9.75,
        "a▁b": -7,
    }
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    return b"".join(pieces) + encode_field(2, unigram_with_byte_fallback)


def test_unigram_encoding_is_optimal_across_chunks(spark):
    rng = random.Random(1)
    model = build_synthetic_unigram_model()
    tokenizer = SentencePieceProcessor(model_proto=model)
    texts = [
        "ab" * 100 + "a",
        *("".join(rng.choices("aabb é", k=200)) for _ in range(40)),
    ]
    for doc_id, ids in collect_rows(
        encode_documents(documents_frame(spark, texts), model, 7), "doc_id", "token_ids"
    ):
        reference_ids = tokenizer.encode(texts[doc_id])
        assert tokenizer.decode(ids) == tokenizer.decode(reference_ids)
        assert sum(tokenizer.get_score(ids)) == sum(tokenizer.get_score(reference_ids))


def test_viterbi_path_matches_brute_force():
    rng = np.random.default_rng(2)
    sizes = [1, 3, 2, 4, 3, 2, 3, 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(m[a, b] for m, a, b in zip(matrices, path, path[1:])),
    )
    assert find_viterbi_path(matrices) == list(best_path)


def test_duplicate_rows_round_trip_and_preserve_columns(spark):
    rows = [(None, "a long text, " * 9), (1, "short")] * 2
    encoded_df = encode_documents(
        with_clashing_columns(documents_frame(spark, rows)), read_model(), 32
    )
    decoded_rows = collect_rows(
        encoded_df, "doc_id", decoded_text("token_ids", read_model()), "digest"
    )
    assert decoded_rows == [(*rows[0], "mine")] * 2 + [(*rows[1], "mine")] * 2


def test_invalid_token_ids_decode_to_null(spark):
    ids = spark.sql(
        "VALUES (NULL), (array(-1)), (array(32000)), (array(1, NULL)), (array()), (array(1, 2))"
    )
    assert (
        collect_rows(ids, decoded_text("col1", read_model()))
        == [(None,)] * 4 + [("",)] * 2
    )
