"""SentencePiece encoding and decoding, using the most probable segmentation of a text into vocabulary pieces.

A double-array trie finds the matching pieces at each position, and the Viterbi algorithm selects the path with the
highest total log score. Byte fallback pieces score lower than every regular piece and ensure that any text can be
encoded and round-trips losslessly.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from flowlens.llm.batches import (
    Columns,
    bounded_slices,
    column,
    flatten_lists,
    lengths_to_offsets,
    text_column,
    with_arrow_columns,
)
from flowlens.llm.trie import DoubleArrayTrie
from flowlens.llm.words import WordCache, Words

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_BYTE_PENALTY = 10.0
_BYTES_PER_BATCH = 2**17
_CACHE_BYTES = 24 * 2**20
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer backed by a vocabulary with log scores.

    Text is not normalised, but a space is prepended, as the vocabulary expects. The whitespace marker in a piece
    represents a space; a literal marker in the input is encoded as bytes so that decoding can distinguish the two.

    Attributes:
        surfaces: Surface form (decoded bytes) of each piece, indexed by id.
        scores: Log probability of each piece, indexed by id.
        byte_ids: Byte fallback piece id for each of the 256 byte values.
        trie: Maps the surface form of each regular piece to its id.
        splits_at_spaces: True if no piece has a space after a non-space, so words can be encoded independently.
    """

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    splits_at_spaces: bool

    @classmethod
    def load(cls, path: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file, which must include byte fallback pieces.

        BPE models store integer merge ranks instead of log probabilities. Their pieces are listed in descending
        frequency order, so probabilities are estimated from rank using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        ids = range(processor.get_piece_size())
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, byte_ids.tolist())):
            raise ValueError(f"{path} has no byte pieces to fall back on")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]

        surfaces = [
            _REPLACEMENT if processor.is_unknown(piece_id) else b"" for piece_id in ids
        ]
        for piece_id in regular_ids:
            surfaces[piece_id] = (
                processor.id_to_piece(piece_id).replace(WHITESPACE_MARKER, " ").encode()
            )
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])

        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, np.rint(scores)):
            weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores[regular_ids] = np.log(weights / weights.sum())
        scores[byte_ids] = scores[regular_ids].min(initial=0) - _BYTE_PENALTY
        trie = DoubleArrayTrie.build(
            {surfaces[piece_id]: piece_id for piece_id in regular_ids}
        )
        splits_at_spaces = not any(
            b" " in surfaces[piece_id].lstrip(b" ") for piece_id in regular_ids
        )
        return cls(
            pa.array(surfaces, pa.binary()), scores, byte_ids, trie, splits_at_spaces
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids. Empty text produces an empty list."""
        texts = texts.cast(pa.string())
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = _to_bytes_and_offsets(prefixed_texts)
        bounds = offsets
        if self.splits_at_spaces:
            is_space = data == ord(" ")
            bounds = np.union1d(
                offsets, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
            )
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
        )
        return self._cache.ids(
            Words.from_lists(
                pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), words)
            )
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Control ids are dropped; unknown ids and malformed bytes become U+FFFD."""
        values = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(values, 0), pc.less(values, len(self.surfaces))),
            values,
            None,
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        surfaces = self.surfaces.take(valid_ids).fill_null(_REPLACEMENT)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        return pa.array(
            [
                text.removeprefix(b" ").decode(errors="replace")
                for text in joined.to_pylist()
            ],
            pa.string(),
        )

    @cached_property
    def _cache(self) -> WordCache:
        def encode_words(words: pa.Array) -> pa.ListArray:
            chunks = bounded_slices(
                pc.binary_length(words).to_numpy(), _BYTES_PER_BATCH
            )
            return pa.concat_arrays(
                [
                    self._viterbi(*_to_bytes_and_offsets(words[chunk]))
                    for chunk in chunks
                ]
            )

        return WordCache(encode_words, _CACHE_BYTES)

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the highest-scoring segmentation of each word, breaking ties by the shorter final piece."""
        matches = list(
            self.trie.matches(data, limits=np.repeat(offsets[1:], np.diff(offsets)))
        )
        # ``lattice[end, length - 1]`` is the id of the piece of that length ending at position ``end`` (exclusive).
        lattice = np.full((len(data) + 1, len(matches)), -1, np.int32)
        lattice[1:, 0] = self.byte_ids[data]
        max_ends = np.arange(1, len(data) + 1)
        for length, starts, ids in matches:
            lattice[starts + length, length - 1] = ids
            max_ends[starts] = starts + length

        # All paths go through positions that no piece spans, so the segments between them are solved in parallel.
        segment_ends = (
            np.flatnonzero(
                np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
            )
            + 1
        )
        segment_lengths = np.diff(segment_ends, prepend=0)
        scores = np.append(self.scores, -np.inf)
        best_scores = np.zeros(len(data) + 1)
        last_piece_lengths = np.zeros(len(data) + 1, np.int64)
        ends = segment_ends - segment_lengths
        remaining = segment_lengths
        for step in range(1, segment_lengths.max() + 1):
            ends, remaining = ends + 1, remaining - 1
            lengths = np.arange(1, min(step, len(matches)) + 1)
            path_scores = (
                best_scores[ends[:, None] - lengths]
                + scores[lattice[ends, : len(lengths)]]
            )
            last_piece_lengths[ends] = path_scores.argmax(axis=1) + 1
            # Skip finished segments: each one ends at the start of the next, whose score must remain 0.
            ends = ends[remaining > 0]
            path_scores = path_scores[remaining > 0]
            remaining = remaining[remaining > 0]
            best_scores[ends] = path_scores.max(axis=1)

        on_path = np.zeros(len(data) + 1, bool)
        ends, remaining = segment_ends, segment_lengths
        while len(ends):
            on_path[ends] = True
            ends, remaining = (
                ends - last_piece_lengths[ends],
                remaining - last_piece_lengths[ends],
            )
            ends = ends[remaining > 0]
            remaining = remaining[remaining > 0]
        path = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            np.cumsum(on_path)[offsets], lattice[path, last_piece_lengths[path] - 1]
        )


def encode_pieces(
    documents: DataFrame, model: UnigramModel, text_col: str = "text"
) -> DataFrame:
    """Tokenize documents without a shuffle, adding or replacing the following columns.

    - ``piece_ids``, ``n_pieces``: the piece ids of the full, untruncated text and their count.
    - ``n_byte_pieces``: the number of byte fallback pieces.
    - ``decodes_exactly``: whether decoding the ids reproduces the original text.

    Null text is treated as empty and has no ids. Rows are encoded independently; empty input produces empty output.
    """
    model_bc = _broadcast_model(documents, model)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = model_bc.value.encode(texts)
        values, lengths = flatten_lists(ids)
        return {
            "piece_ids": ids,
            "n_pieces": lengths,
            "n_byte_pieces": np.diff(
                lengths_to_offsets(np.isin(values, model_bc.value.byte_ids))[
                    lengths_to_offsets(lengths)
                ]
            ),
            "decodes_exactly": pc.equal(model_bc.value.decode(ids), texts),
        }

    schema = "piece_ids array<int>, n_pieces long, n_byte_pieces long, decodes_exactly boolean"
    return with_arrow_columns(documents, encode_batch, schema, text_column(text_col))


def decode_pieces(
    df: DataFrame, model: UnigramModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add or replace ``decoded_text``. Null lists decode to an empty string, and null or unknown ids to U+FFFD."""
    model_bc = _broadcast_model(df, model)

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded_text": model_bc.value.decode(ids)}

    return with_arrow_columns(df, decode_batch, "decoded_text string", column(ids_col))


def _broadcast_model(df: DataFrame, model: UnigramModel) -> Broadcast:
    """Broadcast a copy of the model without its word cache, so only the fixed-size vocabulary is sent."""
    return df.sparkSession.sparkContext.broadcast(replace(model))


def _to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a null-free string array and its start offsets, plus the final end offset."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
