from collections import Counter

from pyspark import TaskContext

import corpus_pipeline
from flowlens.llm import queries
from flowlens.llm.sentence_pieces import UnigramModel, decode_pieces
from flowlens.sources.tables import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows_by_repr,
    create_documents_df,
    generate_text,
    split_words,
)

CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 150), "en", "abc"[doc_id % 3])
    for doc_id in range(30)
]
# The low-quality text and the credential are synthetic test data.
LOW_QUALITY_DOCUMENT = (
    40,
    generate_text(40, 150).upper().replace(" ", "!! "),
    "en",
    "a",
)
DOCUMENT_WITH_SECRET = (41, f"{generate_text(41, 150)} password = hunter22", "en", "a")
DUPLICATE_DOCUMENT = (42, CLEAN_DOCUMENTS[0][1].replace(" ", "\n"), "en", "b")
CONFLICTING_COLUMN_EXPRS = [
    "'mine' AS kept",
    "1 AS row",
    "2 AS epoch",
    "3 AS redacted_text",
    "4 AS _key",
    "5 AS size",
]


def test_pipeline_applies_all_stages(spark, tmp_path):
    create_documents_df(
        spark,
        [
            *CLEAN_DOCUMENTS,
            LOW_QUALITY_DOCUMENT,
            DOCUMENT_WITH_SECRET,
            DUPLICATE_DOCUMENT,
        ],
    ).write.parquet(str(tmp_path / "documents.parquet"))
    model = UnigramModel.load(queries.tokenizer_path(queries.PIECE_MODEL_FILE))
    result = decode_pieces(corpus_pipeline.run(spark, str(tmp_path)), model).collect()

    expected_texts = {doc_id: text for doc_id, text, *_ in CLEAN_DOCUMENTS} | {
        DOCUMENT_WITH_SECRET[0]: DOCUMENT_WITH_SECRET[1].replace("hunter22", "[SECRET]")
    }
    assert all(
        expected_texts[row.doc_id].startswith(row.decoded_text) for row in result
    )
    assert all(row.n_chars == len(row.decoded_text) for row in result)
    assert expected_texts[DOCUMENT_WITH_SECRET[0]] in [
        row.decoded_text for row in result
    ]
    word_counts = Counter(
        row.source for row in result for _ in split_words(row.decoded_text)
    )
    total_words = sum(len(split_words(text)) for text in expected_texts.values())
    assert word_counts == {
        "a": round(total_words * 5 / 8),
        "b": round(total_words * 2 / 8),
        "c": round(total_words / 8),
    }


def test_stages_handle_edge_case_rows_extra_columns_and_task_retries(spark):
    def fail_once(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("this attempt is lost")
            yield batch

    long_document = (50, generate_text(50, 40_000), None, None)
    rows = [
        *CLEAN_DOCUMENTS,
        *CLEAN_DOCUMENTS[:3],
        long_document,
        *((None, text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    df = (
        create_documents_df(spark, rows)
        .selectExpr("*", *CONFLICTING_COLUMN_EXPRS)
        .coalesce(1)
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(
            stage(spark, df.mapInArrow(fail_once, df.schema), "unused"), "stage"
        )
        assert result_df.select(df.columns[5:]).distinct().collect() == [
            ("mine", 1, 2, 3, 4, 5)
        ]
        assert result_df.dtypes == df.dtypes or stage is corpus_pipeline.encode
        results[name] = result_df.collect()
    assert sort_rows_by_repr(
        row[:4] for row in results["quality_rules"]
    ) == sort_rows_by_repr([*CLEAN_DOCUMENTS, *CLEAN_DOCUMENTS[:3], long_document])
    assert len(results["simhash_near_dedup"]) == len(rows) - 3 - 2
    assert sort_rows_by_repr(results["secret_scan"]) == sort_rows_by_repr(df.collect())
    assert len(results["sentencepiece"]) == len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
