import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from flowlens.llm import queries, token_files
from flowlens.llm.pfor import BLOCK_IDS, decode_blocks, encode_blocks
from flowlens.llm.token_files import TokenDataset, TokenFileReader, TokenFileWriter
from flowlens.llm.tokenizing import TextTokenizer
from flowlens.session import temporary_conf
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows_by_repr,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer() -> TextTokenizer:
    return TextTokenizer.load(
        queries.tokenizer_path(queries.WORD_TOKENIZER_FILE), end_id=1, by_word=True
    )


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    """Return a function that encodes a full text with the tokenizers library and packs the token IDs as bytes."""
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    ).tobytes()


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [rng.integers(0, 2**width, BLOCK_IDS) for width in range(33)] * 2
    )[:-5]
    values[33 * BLOCK_IDS :: 37] = 2**32 - 1
    assert np.array_equal(
        decode_blocks(*encode_blocks(values, percentile))[: len(values)], values
    )


def test_block_stores_minimum_bit_packed_offsets_and_patched_outliers():
    values = 70_000 + np.arange(BLOCK_IDS) % 4
    values[9] += 4 * 0x1234
    data, block_offsets = encode_blocks(values, 90)
    assert block_offsets.tolist() == [0]
    assert data.tobytes() == struct.pack(
        "<IBBB", 70_000, 2, 1, 2
    ) + b"\xe4" * 64 + struct.pack("<BH", 9, 0x1234)


def test_reads_arbitrary_ranges_using_file_index():
    ids = np.random.default_rng(2).zipf(1.5, 3000).astype(np.uint32)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, 90)
    writer.append(pa.array([None, 4]), ids[:100], np.array([1, 99]))
    writer.append(pa.array([6]), ids[100:], np.array([2900]))
    writer.finish()
    content = stream.getvalue()
    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.documents.tolist() == [(0, False, 1), (4, True, 99), (6, True, 2900)]
    assert len(content) == writer.n_bytes < ids.nbytes / 2
    for start, stop in ((0, 3000), (255, 257), (256, 512), (2999, 3000), (7, 7)):
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    with pytest.raises(ValueError, match="unfinished"):
        TokenFileReader(pa.BufferReader(content[:-1]))


@given(
    texts=st.lists(
        st.text() | st.text("aΣ's1. \t\n\x0b\x0c\r\x1c\x85\xa0́"),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=200, deadline=None, database=None)
def test_per_word_tokenization_matches_full_text_tokenization(
    tokenizer, expected_ids, texts
):
    assert tokenizer.encode(pa.array(texts))[0].tobytes() == b"".join(
        map(expected_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    bpe_tokenizer = TextTokenizer.load(
        queries.tokenizer_path("byte_bpe_50k.json"), end_id=50256
    )
    expected = Tokenizer.from_str(bpe_tokenizer.definition).encode("two  words\n").ids
    assert bpe_tokenizer.encode(pa.array(["two  words\n", ""]))[0].tolist() == [
        *expected,
        50256,
        50256,
    ]


def test_token_file_summary_matches_tokenizers_library(spark, data_dir, expected_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    ):
        ids = expected_ids(text)
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids) // 4,
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids) // 4
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert_same_rows(
            queries.write_and_summarize_token_files(spark, data_dir), expected
        )


def test_edge_case_rows_are_stored_in_order_across_files(
    spark, tmp_path, tokenizer, expected_ids
):
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        *[(3, "again")] * 3,
        (3, "other"),
        (-2, generate_text(1, 30_000)),
    ]
    df = create_documents_df(spark, rows).selectExpr("*", "'x' AS id", "1 AS start")
    dataset = TokenDataset(spark, str(tmp_path / "with space"))
    with temporary_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        dataset.write(df, tokenizer, ids_per_file=6)
    stored_rows = sorted(dataset.read().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in stored_rows] == [None] * len(EDGE_CASE_TEXTS) + [
        -2,
        3,
        3,
        3,
        3,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    assert sort_rows_by_repr(
        (row.doc_id, row.ids) for row in stored_rows
    ) == sort_rows_by_repr((doc_id, expected_ids(text)) for doc_id, text in rows)
    assert dataset.manifest().count() > 2
    with pytest.raises(FileExistsError):
        dataset.write(df, tokenizer)


def test_read_ignores_files_from_failed_task_attempts(
    spark, tmp_path, tokenizer, monkeypatch
):
    write_range = token_files._write_range

    def fail_once(*args):
        yield from write_range(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this attempt is lost")

    monkeypatch.setattr(token_files, "_write_range", fail_once)
    dataset = TokenDataset(spark, str(tmp_path))
    dataset.write(create_documents_df(spark, ["a b"] * 50), tokenizer)
    assert sorted(dataset.read().select("doc_id", "start").collect()) == [
        (n, 3 * n) for n in range(50)
    ]
    assert len(list(tmp_path.glob("data/*.pfor"))) == 2 * dataset.manifest().count()


def test_empty_input_writes_empty_dataset(spark, tmp_path, tokenizer):
    dataset = TokenDataset(spark, str(tmp_path))
    dataset.write(create_documents_df(spark, []), tokenizer)
    assert dataset.read().collect() == []
