import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flowlens.llm import queries
from flowlens.llm.sentence_pieces import UnigramModel, decode_pieces, encode_pieces
from flowlens.llm.trie import DoubleArrayTrie
from flowlens.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import index_by_key, collect_records

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    generate_text(1, 80),
    generate_text(2, 80, "de"),
    " " * 40 + "=" * 70 + "\n\n  end ",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_path) -> UnigramModel:
    return UnigramModel.load(model_path)


@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.sampled_from([b"a", b"ab", b"abab"])
    ),
    st.binary(max_size=20),
)
@settings(max_examples=60, deadline=None, database=None)
def test_trie_finds_all_key_occurrences(keys, noise):
    entries = {key: index for index, key in enumerate(keys)}
    text = noise + b"".join(keys)
    matches = DoubleArrayTrie.build(entries).matches(
        np.frombuffer(text, np.uint8), np.full(len(text), len(text))
    )
    actual = {
        (start, length, value)
        for length, starts, values in matches
        for start, value in zip(starts, values)
    }
    expected = {
        (start, len(key), value)
        for key, value in entries.items()
        for start in range(len(text))
        if text.startswith(key, start)
    }
    assert actual == expected


def test_encode_selects_highest_scoring_segmentation(model):
    scores = {}
    for surface, score in zip(model.surfaces.to_pylist()[3:], model.scores[3:]):
        scores[surface] = max(score, scores.get(surface, -np.inf))
    for text, ids in zip(TEXTS, model.encode(pa.array(TEXTS)).to_pylist()):
        data, best_scores = (text and " " + text).encode(), [0.0]
        for end in range(1, len(data) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(data[start:end], -np.inf)
                    for start in range(max(0, end - 48), end)
                )
            )
        assert model.scores[ids].sum() == pytest.approx(best_scores[-1])


def test_unigram_ids_match_sentencepiece_library(model_path, tmp_path):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    model_proto.ParseFromString(
        SentencePieceProcessor(model_file=model_path).serialized_model_proto()
    )
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    rng = random.Random(1)
    for piece in model_proto.pieces:
        if piece.type == piece.NORMAL:
            piece.score = rng.uniform(-12, -4)
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())
    texts = [
        generate_text(seed, 12, lang) + "\n測 😀"
        for seed in range(40)
        for lang in ("en", "de")
    ]
    expected = SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    ).encode(texts)
    assert (
        UnigramModel.load(tmp_path / "unigram.model")
        .encode(pa.array(texts))
        .to_pylist()
        == expected
    )


@given(texts=st.lists(st.text() | st.text(" ▁\nab"), min_size=1, max_size=5))
@settings(max_examples=100, deadline=None, database=None)
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts))).to_pylist() == texts


def test_dataframe_round_trips_with_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(3, 2000) * 400,
        "測試" * 20_000,
    ]
    df = create_documents_df(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'x' AS piece_ids"
    )
    rows = collect_records(
        decode_pieces(encode_pieces(df, model), model).drop("piece_ids")
    )
    assert [row["decoded_text"] for row in rows] == [text or "" for text in texts]
    assert all(row["decodes_exactly"] for row in rows)
    assert [
        (row["n_pieces"], row["n_byte_pieces"]) for row in (rows[0], rows[3], rows[4])
    ] == [(0, 0), (1, 0), (5, 2)]


def test_decode_handles_control_unknown_and_invalid_ids(spark, model):
    utf8_lead_byte_id = int(model.byte_ids[0xC3])
    id_lists = [None, [1, 2], [0], [None, -1, 10**6], [utf8_lead_byte_id]]
    decoded = decode_pieces(
        create_local_dataframe(spark, zip(id_lists), "piece_ids array<int>"), model
    ).collect()
    assert [row.decoded_text for row in decoded] == ["", "", "�", "�" * 3, "�"]


def test_sentencepiece_library_decodes_query_result(spark, data_dir, model_path):
    encoded = index_by_key(queries.encode_documents(spark, data_dir), "doc_id")
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    for row in collect_records(queries.read_documents(spark, data_dir)):
        assert (
            reference_tokenizer.decode(encoded[row["doc_id"]]["piece_ids"])
            == row["text"]
        )


def test_empty_input_returns_no_encodings(spark, model):
    assert encode_pieces(create_documents_df(spark, []), model).collect() == []
