"""Runs the operators with production settings on the ``documents`` and ``embeddings`` tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from flowlens.llm.embedding_dedup import EmbeddingDedup
from flowlens.llm.mixing import SourceMix
from flowlens.llm.quality import QualityRules
from flowlens.llm.secret_scan import KINDS, SecretScanner
from flowlens.llm.sentence_pieces import UnigramModel, encode_pieces
from flowlens.llm.sharding import ShardLayout
from flowlens.llm.simhash import SimHashDedup
from flowlens.llm.substring_dedup import SubstringDedup
from flowlens.llm.token_files import TokenDataset
from flowlens.llm.tokenizing import TextTokenizer
from flowlens.llm.words import word_count
from flowlens.sources.storage import scratch_folder
from flowlens.sources.tables import materialize

SECRET_SCANNER = SecretScanner()
QUALITY_RULES = QualityRules()
EMBEDDING_DEDUP = EmbeddingDedup(min_cosine=0.98)
SIMHASH_DEDUP = SimHashDedup(shingle_words=3, max_distance=2)
SUBSTRING_DEDUP = SubstringDedup(window_words=50)
SOURCE_MIX = SourceMix(weights=(5, 2, 1), total_share=1.0, max_epochs=3)
SHARD_LAYOUT = ShardLayout.even(40)

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
RECORD_OVERHEAD_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Returns the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / filename)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each document's secret counts by kind, non-``random`` span hash and spans as ``kind:start:end``."""
    scanned = SECRET_SCANNER.scan(read_documents(spark, data_dir))

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(count_secrets(kind) for kind in KINDS if kind != "random"),
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret.kind != "random")),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def group_by_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each vector's near duplicates with the same label, its group, and whether it represents the group."""
    return EMBEDDING_DEDUP.groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each document's quality metrics, pass/fail flags and distances from its language profile."""
    return QUALITY_RULES.apply(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir),
        UnigramModel.load(tokenizer_path(PIECE_MODEL_FILE)),
    )
    return encoded.select(
        "doc_id", "n_pieces", "n_byte_pieces", "decodes_exactly", "piece_ids"
    )


def summarize_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts each document's words removed as passages duplicated from earlier documents, and hashes the rest."""
    return SUBSTRING_DEDUP.apply(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        "longest_repeat",
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each document's word count, its source's size and target, and the number of words sampled from it."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    planned = SOURCE_MIX.plan(materialize(sizes, "sizes"))
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source")


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each document's stored size, checksum, shard and slot, and its shard after one more shard is added."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return SHARD_LAYOUT.assign(materialize(records, "records")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        SHARD_LAYOUT.grown(1.0).shard().alias("grown_shard"),
    )


def write_and_summarize_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files, then reads them back to return each document's offset, length and checksum."""
    tokenizer = TextTokenizer.load(
        tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID, by_word=True
    )
    dataset = TokenDataset(spark, scratch_folder(spark, "tokens"))
    dataset.write(read_documents(spark, data_dir), tokenizer)
    return dataset.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def group_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each document's fingerprint as 16 hexadecimal digits, and the smallest id among its near duplicates."""
    groups = SIMHASH_DEDUP.groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))
