"""Per-text counts and histograms for a batch of texts."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.llm.words import Words

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other_letter",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "control",
)
BASE_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

REPEAT_WINDOW_WORDS = 5

# Characters that are rare in prose and common in markup, tables and spam.
_SYMBOLS = b"#*$%&|<>"
# Characters that Unicode classifies as punctuation but that act as symbols in prose.
_SYMBOLIC_PUNCTUATION = "#%&*/@\\_{}"
# Leading and trailing punctuation to strip from words.
_WORD_STRIP_CHARS = ".,;:!?¡¿\"'()[]«»„“”‘’…"


def base_measures(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Computes the columns in ``BASE_MEASURES``."""
    encoded = texts.cast(pa.binary()).to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in encoded]),
        "n_repeat_words": _count_repeated_ngram_words(words),
    }


def class_histograms(texts: pa.Array) -> np.ndarray:
    """Counts the code points in each of the ``CHARACTER_CLASSES``, returning one row per text."""
    class_lookup = _class_lookup_table()
    histograms = np.zeros((len(texts), len(CHARACTER_CLASSES)), np.int64)
    for row, text in zip(histograms, texts.to_pylist()):
        row[:] = np.bincount(
            class_lookup[np.frombuffer(text.encode("utf-32-le"), "<u4")],
            minlength=len(row),
        )
    return histograms


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercases words and strips surrounding punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, _WORD_STRIP_CHARS))


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Computes each row's distance from a reference histogram: 0 for identical distributions, 1 for disjoint ones.

    Bins are on the last axis. The other axes broadcast, so multiple histograms can be passed at once.
    """
    observed = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    expected = expected / expected.sum(axis=-1, keepdims=True)

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    return np.sqrt(
        np.maximum(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
        )
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: Words) -> np.ndarray:
    """Counts the words covered by n-grams that repeat within each text.

    N-grams are extended one word at a time. Identical prefixes in a text share an id, and unique ones are pruned.
    """
    prefix_ids = words.owners
    starts = np.flatnonzero(
        np.arange(len(prefix_ids)) + REPEAT_WINDOW_WORDS
        <= words.offsets[prefix_ids + 1]
    )
    prefix_ids = prefix_ids[starts]
    for offset in range(REPEAT_WINDOW_WORDS):
        prefix_keys = pa.array(
            prefix_ids.astype(np.int64) << 32 | words.codes[starts + offset]
        )
        prefix_ids = prefix_keys.dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    return words.sum_by_text(words.covered_by(starts, starts + REPEAT_WINDOW_WORDS))


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category in ("Lu", "Lt"):
        return "upper"
    if category[0] in "LM":
        return "lower" if character.isascii() else "other_letter"
    if category[0] == "P" and character not in _SYMBOLIC_PUNCTUATION:
        return "punctuation"
    return {"N": "digit", "C": "control"}.get(category[0], "symbol")


@cache
def _class_lookup_table() -> np.ndarray:
    class_ids = {name: index for index, name in enumerate(CHARACTER_CLASSES)}
    return np.fromiter(
        (
            class_ids[_classify_character(chr(code))]
            for code in range(sys.maxunicode + 1)
        ),
        np.uint8,
    )
