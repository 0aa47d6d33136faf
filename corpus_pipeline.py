"""Corpus pipeline that converts raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns, including extra
columns of any name. Stages accept nulls in any column and duplicate rows, never truncate text, and return an empty
DataFrame for empty input.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from flowlens.llm import queries
from flowlens.llm.sentence_pieces import UnigramModel, encode_pieces
from flowlens.session import create_session
from flowlens.sources.tables import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or blank text. Duplicates get the same result."""
    return (
        queries.QUALITY_RULES.apply(_wrap_rows(docs, "text", "lang"))
        .filter("kept")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, choosing the smallest ID. Null and blank texts form one group."""
    return queries.SIMHASH_DEDUP.drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped; rows with no secrets or no text are unchanged."""
    redacted_df = queries.SECRET_SCANNER.redact(_wrap_rows(docs, "text"))
    return _unwrap_rows(redacted_df, col("redacted_text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget. Documents appear once per epoch that selects them; empty ones never do."""
    mixed_df = queries.SOURCE_MIX.apply(_wrap_rows(docs, "doc_id", "source", "text"))
    return _unwrap_rows(mixed_df, col("text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token IDs. Null or empty text produces no tokens."""
    return encode_pieces(
        docs, UnigramModel.load(queries.tokenizer_path(queries.PIECE_MODEL_FILE))
    ).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet in shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and encode a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the new Parquet table of piece ids")
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


def _wrap_rows(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct that keeps the originals from being overwritten."""
    return docs.select(*input_columns, struct("*").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` and ``n_chars`` where ``new_text`` is non-null and differs."""
    row_schema = wrapped_df.schema["row"].dataType
    updated_row = col("row").withField("text", new_text)
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length(new_text).cast(row_schema["n_chars"].dataType)
        )
    row = when(new_text != col("row.text"), updated_row).otherwise(col("row"))
    return wrapped_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
