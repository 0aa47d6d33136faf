"""Tokenizes text using a tokenizer file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flowlens.llm.batches import bounded_slices, flatten_lists, lengths_to_offsets
from flowlens.llm.words import WordCache, Words

_BYTES_PER_BATCH = 2**16


@dataclass(frozen=True)
class TextTokenizer:
    """Encodes texts without truncation or the tokenizer's own special tokens, and appends ``end_id`` to each.

    Attributes:
        definition: The tokenizer serialized as JSON.
        by_word: Tokenize each distinct word only once, which is several times faster. Produces the same ids only if
            the tokenizer drops whitespace and no token depends on an adjacent word.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> "TextTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Returns the concatenated token ids of all texts and the token count of each."""
        ids, counts = flatten_lists(
            self._cache.ids(Words.of(texts))
            if self.by_word
            else self._encode_each(texts)
        )
        return (
            np.insert(
                ids.astype(np.uint32), lengths_to_offsets(counts)[1:], self.end_id
            ),
            counts + 1,
        )

    @cached_property
    def _cache(self) -> WordCache:
        """The word cache, which persists across a job's tasks because workers reuse broadcast objects."""
        return WordCache(self._encode_each)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encodes texts in small batches, since the library's encodings use many times the memory of the input."""
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        chunks = []
        for batch_slice in bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
        ):
            encodings = self._tokenizer.encode_batch_fast(
                strings[batch_slice], add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(chunks)
