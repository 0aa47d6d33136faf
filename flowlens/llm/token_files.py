"""Store a corpus as binary files of token IDs, ordered by document ID.

A dataset is a directory containing ``data/*.pfor`` and ``manifest``, a Parquet table that lists each file with its
global token offset. Each task attempt writes to unique file names, and Spark commits the manifest rows of only one
attempt. Orphaned files from a lost executor are therefore never read, and no renames are needed.

File layout (all values are little-endian):

    blocks      concatenated token IDs of all documents, encoded as described in ``pfor``
    index       start offset of each block, followed by the end offset of the last block (8 bytes each)
    documents   document ID (8 bytes), non-null flag (1 byte) and token count (8 bytes) for each document
    trailer     block count and document count (8 bytes each), followed by ``MAGIC``
"""

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from flowlens.llm.batches import (
    Columns,
    bounded_slices,
    column,
    map_batches,
    lengths_to_offsets,
    text_column,
    split_text_batches,
)
from flowlens.llm.pfor import BLOCK_IDS, decode_blocks, encode_blocks
from flowlens.llm.prefix_sums import with_prefix_sum
from flowlens.llm.tokenizing import TextTokenizer
from flowlens.llm.words import WordCache
from flowlens.session import get_shuffle_partitions
from flowlens.sources.storage import Folder, resolve_arrow_location, scratch_scope
from flowlens.sources.tables import materialize

MAGIC = b"PFORIDS1"

_TRAILER = struct.Struct("<QQ8s")
_DOCUMENT_ENTRY = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_INDEX_ENTRY = np.dtype("<i8")
_FILES_SCHEMA = (
    "file string, task int, number int, n_documents long, n_tokens long, n_bytes long"
)
_IDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class TokenDataset:
    """A dataset of token files at a path accessible to both Spark and PyArrow."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents_df: DataFrame,
        tokenizer: TextTokenizer,
        percentile: float = 90,
        ids_per_file: int = 2**27,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Range-partition and sort documents by ID, then tokenize and write each partition in one task.

        The dataset must not already exist. Null text is treated as empty and produces only the end token; long texts
        are not truncated. Null IDs sort first. Rows with duplicate IDs are all written, ordered by text hash. Other
        columns are ignored. Empty input produces a dataset with no token files.

        Args:
            percentile: Percentage of a block's token IDs that must fit its bit width. The rest become PFOR exceptions.
            ids_per_file: Token count at which a task rolls over to a new file. Documents are never split across files.
        """
        folder = Folder(self.spark, self.path)
        if not 0 < percentile <= 100:
            raise ValueError("percentile must be above 0 and at most 100")
        if folder.exists("manifest"):
            raise FileExistsError(f"{self.path} holds a dataset already")
        folder.create("data")
        texts_df = documents_df.select(
            column(id_col).cast("long").alias("id"), text_column(text_col).alias("text")
        )
        # Salt with the input partition ID so that heavily duplicated rows can spread across range partitions.
        keyed_df = texts_df.withColumns(
            {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        )
        sorted_df = keyed_df.repartitionByRange(
            "id", "text_hash", "origin"
        ).sortWithinPartitions("id", "text_hash")
        # Broadcast a fresh copy to avoid serializing the tokenizer's word cache.
        broadcast_tokenizer = self.spark.sparkContext.broadcast(replace(tokenizer))
        write_partition = partial(
            _write_range,
            folder.uri("data"),
            broadcast_tokenizer,
            percentile,
            ids_per_file,
        )
        with scratch_scope():
            files_df = materialize(
                map_batches(
                    sorted_df.select("id", "text"), write_partition, _FILES_SCHEMA
                ),
                "token-files",
            )
            manifest_df = with_prefix_sum(
                files_df, "start", col("n_tokens"), [col("task"), col("number")]
            )
            manifest_df.drop("task", "number").write.parquet(folder.child("manifest"))

    def manifest(self) -> DataFrame:
        """Return ``n_documents``, ``n_tokens``, ``n_bytes`` and ``start`` (global token offset) for each ``file``."""
        return self.spark.read.parquet(Folder(self.spark, self.path).child("manifest"))

    def read(self) -> DataFrame:
        """Read the dataset as one row per document.

        The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).
        """
        files_df = (
            self.manifest()
            .select("file", "start")
            .repartition(get_shuffle_partitions(self.spark))
        )
        read_files = partial(_read_files, Folder(self.spark, self.path).uri("data"))
        return map_batches(
            files_df, read_files, "doc_id long, start long, n_tokens long, ids binary"
        )


class TokenFileWriter:
    """Streaming token file writer that buffers only the index, the document table and one partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._unfinished = np.empty(0, np.uint32)
        self._block_starts, self._documents = [], []
        self.n_tokens = self.n_documents = self.n_bytes = 0

    def append(
        self, doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token IDs and per-document token counts."""
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            token_counts,
        ]
        self._documents.append(
            np.rec.fromarrays(fields, dtype=_DOCUMENT_ENTRY).tobytes()
        )
        self.n_documents += len(token_counts)
        self.n_tokens += len(ids)
        ids = np.concatenate((self._unfinished, ids))
        full_blocks, self._unfinished = np.split(
            ids, [len(ids) // BLOCK_IDS * BLOCK_IDS]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush the last block, then write the index, document table and trailer required to read the file."""
        self._write_blocks(self._unfinished)
        index = np.concatenate([*self._block_starts, [self.n_bytes]]).astype(
            _INDEX_ENTRY
        )
        for chunk in (
            index.tobytes(),
            *self._documents,
            _TRAILER.pack(len(index) - 1, self.n_documents, MAGIC),
        ):
            self.n_bytes += self._stream.write(chunk)

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), _IDS_PER_BATCH):
            data, block_offsets = encode_blocks(
                ids[start : start + _IDS_PER_BATCH], self._percentile
            )
            self._block_starts.append(self.n_bytes + block_offsets)
            self.n_bytes += self._stream.write(data)


class TokenFileReader:
    """Random-access token file reader that fetches only the blocks covering the requested range.

    Attributes:
        documents: The file's document table, with fields ``id``, ``has_id`` and ``n_tokens``.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER.size, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("not a token file, or an unfinished one")
        n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        index_bytes = (n_blocks + 1) * _INDEX_ENTRY.itemsize
        document_bytes = n_documents * _DOCUMENT_ENTRY.itemsize
        metadata = file.read_at(
            index_bytes + document_bytes, trailer_offset - index_bytes - document_bytes
        )
        self._block_starts = np.frombuffer(metadata[:index_bytes], _INDEX_ENTRY)
        self.documents = np.frombuffer(metadata[index_bytes:], _DOCUMENT_ENTRY)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token IDs from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if start >= stop:
            return np.empty(0, np.uint32)
        block_offsets = self._block_starts[
            start // BLOCK_IDS : (stop - 1) // BLOCK_IDS + 2
        ]
        data = np.frombuffer(
            self._file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_IDS :
        ][: stop - start]


def _write_range(
    uri: str,
    tokenizer: Broadcast,
    percentile: float,
    ids_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    file_system, data_dir = resolve_arrow_location(uri)
    partition_id = TaskContext.get().partitionId()
    slices = split_text_batches(batches, WordCache.SLICE_BYTES)
    for file_index, first_slice in enumerate(slices):
        file_name = f"ids-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.pfor"
        with file_system.open_output_stream(f"{data_dir}/{file_name}") as stream:
            writer = TokenFileWriter(stream, percentile)
            for batch in chain([first_slice], slices):
                writer.append(batch["id"], *tokenizer.value.encode(batch["text"]))
                if writer.n_tokens >= ids_per_file:
                    break
            writer.finish()
        file_stats = {
            "n_documents": [writer.n_documents],
            "n_tokens": [writer.n_tokens],
            "n_bytes": [writer.n_bytes],
        }
        yield {
            "file": [file_name],
            "task": [partition_id],
            "number": [file_index],
            **file_stats,
        }


def _read_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    file_system, data_dir = resolve_arrow_location(uri)
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{data_dir}/{manifest_row['file']}") as file:
            reader = TokenFileReader(file)
            offsets = lengths_to_offsets(reader.documents["n_tokens"])
            for doc_slice in bounded_slices(
                reader.documents["n_tokens"], _IDS_PER_BATCH
            ):
                documents, doc_offsets = (
                    reader.documents[doc_slice],
                    offsets[doc_slice.start : doc_slice.stop + 1],
                )
                ids = reader.ids(doc_offsets[0], doc_offsets[-1]).astype(
                    "<u4", copy=False
                )
                yield {
                    "doc_id": pa.array(
                        documents["id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": manifest_row["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(
                            ids, doc_offsets[1:-1] - doc_offsets[0]
                        )
                    ],
                }
