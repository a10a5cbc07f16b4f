import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from closebook.llm.piece_model import PieceModel
from closebook.llm.tokenizer import MODEL_FILE, Tokenizer, encode_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_id, prose
from tests.support import get_final_plan, create_df, values


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@settings(max_examples=500, deadline=None)
@given(text=st.text() | st.text(" ▁aeint=-\n\r.*"))
def test_encode_matches_sentencepiece_for_arbitrary_text(model, library, text):
    assert model.encode(text).tolist() == library.encode(text)


def test_encode_matches_sentencepiece_for_all_pieces_and_repeated_characters(
    model, library
):
    rng = random.Random(0)
    pieces = [piece.text for piece in model.pieces]
    texts = [
        piece + rng.choice(pieces).lstrip("▁") + rng.choice(pieces) for piece in pieces
    ]
    texts += [
        f"{char * length}{suffix}"
        for char in " =a-"
        for length in range(70)
        for suffix in ("", "the")
    ]
    assert [model.encode(text).tolist() for text in texts] == library.encode(texts)


@settings(max_examples=500, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 280) | st.integers(0, 31_999) | st.just(28_705), max_size=8
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    assert model.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_document_round_trip_matches_sentencepiece(spark, library):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(600)), prose(0, 50_000)]
    tokenizer = Tokenizer(spark)
    encoded_df = encode_documents(documents(spark, texts).coalesce(1), tokenizer)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("text", tokenizer.decode(F.col("ids")))
    )
    expected_ids = library.encode([text or "" for text in texts])
    assert [row[1:] for row in rows] == [
        (ids, len(ids), library.decode(ids)) for ids in expected_ids
    ]


def test_round_trip_uses_single_python_udf(spark, library):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(300))]
    round_trip_col = Tokenizer(spark).round_trip(F.col("text")).alias("trip")
    round_trip_df = (
        documents(spark, texts)
        .coalesce(1)
        .select("doc_id", round_trip_col)
        .select("doc_id", "trip.*")
    )
    expected_ids = library.encode([text or "" for text in texts])
    assert [row[1:] for row in collect_sorted_by_id(round_trip_df)] == [
        (ids, library.decode(ids)) for ids in expected_ids
    ]
    plan = get_final_plan(round_trip_df)
    assert plan.count("ArrowEvalPython") == 1 and "pythonUDF1" not in plan


def test_handles_invalid_utf8_and_null_ids(spark, library):
    # These bytes are deliberately not valid UTF-8.
    invalid_utf8 = b"a\xe2\x96 b\xff"
    tokenizer = Tokenizer(spark)
    df = create_df(
        spark, [(invalid_utf8, None), (b"", [None, 264])], "data binary, ids array<int>"
    )
    encoded_df = df.coalesce(1).select(
        tokenizer.encode(F.col("data").cast("string")).alias("ids")
    )
    assert values(encoded_df, "ids") == [library.encode(invalid_utf8), []]
    decoded_df = df.coalesce(1).select(tokenizer.decode(F.col("ids")).alias("text"))
    assert values(decoded_df, "text") == ["", "a"]


def test_rejects_unsupported_model_type_and_out_of_range_ids(model, model_file):
    unigram_type = b"\x12\x02\x18\x01"
    with pytest.raises(ValueError, match="merge type"):
        PieceModel(model_file + unigram_type)
    with pytest.raises(ValueError, match="Ids must be"):
        model.decode(np.array([-1]))
