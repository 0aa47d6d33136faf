"""Words, the runs of characters other than ASCII white space, in SQL and in Arrow batches."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

from flowlens.llm.batches import lengths_to_offsets, text_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(name: str) -> Column:
    """The number of words in a text column; 0 for null."""
    return regexp_count(text_column(name), lit(WORD_PATTERN)).cast("long")


@dataclass(frozen=True)
class Words:
    """The words of several texts, as numbers.

    Attributes:
        distinct: Each word once.
        codes: For every word of every text in turn, its place in ``distinct``.
        offsets: Where each text starts in ``codes``, followed by the end of the last.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Splits texts, none of them null, at white space."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Words":
        """Takes texts that are split already. Empty strings are no words."""
        parts = lists.flatten()
        is_word = pc.binary_length(parts).to_numpy() > 0
        encoded = parts.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Adds up, for each text, whole numbers that are given per word."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def covered_by(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For every word, whether it lies in one of the ranges, which may overlap."""
        size = len(self.codes) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )


class WordCache:
    """Tokenizes texts word by word and remembers the ids of each word, since most words of a corpus are repeats.

    Args:
        encode: Gives the list of ids for each of some words.
        max_bytes: The cache starts afresh when it has grown beyond this.
    """

    # Every call looks through the whole cache, so it pays to hand over this much text at once.
    SLICE_BYTES = 4 * 2**20

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 64 * 2**20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids(self, words: Words) -> pa.ListArray:
        """For each text, the ids of its words in order."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        distinct = words.distinct.cast(pa.string())
        # Looking the cache up in the batch builds the smaller hash table.
        places = pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        entries = np.full(len(distinct), -1)
        entries[places[places >= 0]] = np.flatnonzero(places >= 0)
        unseen = np.flatnonzero(entries < 0)
        if len(unseen):
            entries[unseen] = len(self._words) + np.arange(len(unseen))
            new_words = distinct.take(unseen)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(new_words).cast(self._ids.type)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        by_word = self._ids.take(entries).take(words.codes)
        return pa.ListArray.from_arrays(
            by_word.offsets.take(words.offsets), by_word.values
        )
