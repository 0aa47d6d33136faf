"""Removes passages that already occur in an earlier document, found by doubling the length of duplicate windows.

A window of words can only occur in two documents if all of its sub-windows do. The search therefore starts with short
windows, and each level extends only the duplicates to twice their length, until no candidates remain.

Below the removal threshold, a level does not need to look up every short window. One probe per candidate is enough,
provided that identical candidates select the same one. The minimum-hash window is used, which adjacent candidates
usually share. This misses no duplicates, and the only level that scans the full corpus shuffles about one row per
fifteen words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from flowlens.functions.rows import unique_column_name
from flowlens.llm.batches import (
    Columns,
    column,
    map_batches,
    lengths_to_offsets,
    expand_ranges,
    text_column,
    split_text_batches,
    with_arrow_columns,
)
from flowlens.llm.windows import sliding_argmin, window_hashes, word_hashes
from flowlens.llm.words import Words
from flowlens.operators.side_tables import salted_join
from flowlens.session import temporary_conf
from flowlens.sources.storage import Folder, scratch_folder, scratch_scope
from flowlens.sources.tables import materialize, write_table

# A hash of the text distinguishes rows with the same id.
_DOCUMENT_KEY = ["id", "variant"]
_FULL_RANGE = "array(named_struct('start', 0, 'stop', 2147483647))"
_PROBE_SCHEMA = "id long, variant int, key long, key_2 int, start int, run int"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: int, stop: int>>, kept_text string, longest_repeat long"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word covered by a window that also occurs in a document with a smaller id.

    Windows are matched against the original input and compared by 96-bit hashes. A null text has no words, and a
    text shorter than the window keeps all its words; long texts are never truncated. Duplicates within one document,
    or among rows with the same id, are not removed. Rows with a null id are excluded from matching: they keep all
    their words and do not affect other rows. An empty input returns an empty result.

    Attributes:
        window_words: The minimum length, in words, of a duplicate passage to remove.
        filter_levels: How many times that length is halved for the first level. Does not affect the result.
        id_col: The name of an integer id column.
    """

    window_words: int = 50
    filter_levels: int = 2
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if not 1 <= 2**self.filter_levels <= self.window_words:
            raise ValueError(
                "window_words must be at least 2 ** filter_levels, and filter_levels at least 0"
            )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Returns the documents with the following columns added, replacing any of the same name.

        - ``n_words``, ``n_removed``: the total and removed word counts.
        - ``removed``: the removed word ranges, zero-based, with ``stop`` exclusive.
        - ``kept_text``: the remaining words, joined by single spaces.
        - ``longest_repeat``: the largest level length, at least ``window_words``, at which a window also occurs
          in an earlier document, or 0. Distinguishes shared boilerplate from large-scale copying.
        """
        key_col = unique_column_name("_document", documents)
        matches_col = unique_column_name("_found", documents)
        text = text_column(self.text_col)
        key_fields = [
            column(self.id_col).cast("long").alias("id"),
            F.hash(text).alias("variant"),
        ]
        texts = documents.select(*key_fields, text.alias("text")).filter(
            "id IS NOT NULL"
        )
        # Every level is materialized, so its shuffle files can be deleted without waiting for garbage collection.
        with temporary_conf(documents.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            repeats = self._repeats(texts)
        matches = repeats.select(
            struct(*_DOCUMENT_KEY).alias(key_col),
            struct("windows", "longest").alias(matches_col),
        )
        joined = documents.withColumn(key_col, struct(*key_fields)).join(
            matches, key_col, "left"
        )
        return with_arrow_columns(
            joined, self._cut, _RESULT_SCHEMA, text, col(matches_col)
        ).drop(key_col, matches_col)

    def level_lengths(self) -> Iterator[int]:
        """Yields each level's window length indefinitely: 13, 25, 50, 100 and so on by default."""
        for level in count(-self.filter_levels):
            yield (
                self.window_words << level
                if level >= 0
                else -(-self.window_words >> -level)
            )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Returns the starts of duplicate ``windows`` and the ``longest`` level reached, per affected document."""
        exact_duplicates = _find_exact_duplicates(texts)
        match_dfs = [
            exact_duplicates.selectExpr(
                *_DOCUMENT_KEY, f"{_FULL_RANGE} AS earlier", "2147483647 AS length"
            )
        ]
        for length, matches in self._levels(texts, exact_duplicates):
            if length >= self.window_words:
                match_dfs.append(
                    matches.selectExpr(*_DOCUMENT_KEY, "earlier", f"{length} AS length")
                )
        return (
            reduce(DataFrame.union, match_dfs)
            .filter("size(earlier) > 0")
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                min_by("earlier", "length").alias("windows"),
                F.max("length").alias("longest"),
            )
        )

    def _levels(
        self, texts: DataFrame, exact_duplicates: DataFrame
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yields each level's window length and ``_find_matching_ranges`` result until no candidates remain."""
        scratch = Folder(
            texts.sparkSession, scratch_folder(texts.sparkSession, "levels")
        )
        candidates = texts.selectExpr("*", f"{_FULL_RANGE} AS candidates")
        current_table = None
        for length, next_length in pairwise(self.level_lengths()):
            span = max(length, self.window_words)
            next_span = max(next_length, self.window_words)
            with scratch_scope():
                probes = map_batches(
                    candidates,
                    partial(_generate_probes, length=length, span=span),
                    _PROBE_SCHEMA,
                )
                if current_table is None:
                    probes = probes.join(exact_duplicates, _DOCUMENT_KEY, "left_anti")
                matches = write_table(
                    _find_matching_ranges(materialize(probes, "probes")),
                    scratch.child(f"level-{length}"),
                )
            remaining = candidates.drop("candidates").join(
                _extend_candidates(matches, next_span - span), _DOCUMENT_KEY
            )
            previous_table = current_table
            current_table = scratch.new_name("texts")
            candidates = write_table(remaining, scratch.child(current_table))
            scratch.discard(previous_table)
            yield length, matches
            if candidates.isEmpty():
                return

    def _cut(self, texts: pa.Array, matches: pa.Array) -> Columns:
        words = Words.of(texts)
        windows, longest = matches.flatten()
        starts, lengths = _window_ranges(words, windows, self.window_words)
        is_removed = words.covered_by(starts, starts + lengths + self.window_words - 1)
        kept_words = pa.ListArray.from_arrays(
            lengths_to_offsets(~is_removed)[words.offsets],
            words.distinct.take(words.codes[~is_removed]),
        )
        # An exact duplicate matches at every level up to its own length.
        multiples = (
            np.minimum(longest.fill_null(0).to_numpy(), words.counts)
            // self.window_words
        )
        return {
            "n_words": words.counts,
            "n_removed": words.sum_by_text(is_removed),
            "removed": _mask_to_ranges(words, is_removed),
            "kept_text": pc.binary_join(kept_words, pa.scalar(" ", texts.type)),
            "longest_repeat": [
                self.window_words * (1 << n.bit_length() >> 1)
                for n in multiples.tolist()
            ],
        }


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Finds documents with the same text as an earlier one. All their windows match, so they skip the search."""
    digests = materialize(
        texts.selectExpr(*_DOCUMENT_KEY, "unhex(sha2(text, 256)) AS digest"), "digests"
    )
    id_bounds = digests.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    duplicate_digests = materialize(
        id_bounds.filter("first_id < last_id").drop("last_id"), "copied"
    )
    duplicates = salted_join(digests, duplicate_digests, ["digest"]).filter(
        "id > first_id"
    )
    return materialize(duplicates.select(*_DOCUMENT_KEY).distinct(), "copies")


def _generate_probes(
    batches: Iterator[pa.RecordBatch], length: int, span: int
) -> Iterator[Columns]:
    """Yields the windows of ``length`` words to look up, each with the run of candidates it represents.

    Candidates are windows of ``span`` words. While they are longer than the probes, a hash collision only adds
    work at the next level, so 64 bits are enough.
    """
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"])
        starts = expand_ranges(*_window_ranges(words, batch["candidates"], span))
        if not len(starts):
            continue
        hashes = window_hashes(
            word_hashes(words, lanes=2 if length == span else 1), length
        )
        probe_positions = sliding_argmin(hashes[0], span - length + 1)[starts]
        run_starts = np.flatnonzero(
            (np.diff(probe_positions, prepend=-1) != 0)
            | (np.diff(starts, prepend=-1) != 1)
        )
        text_indices = words.owners[starts[run_starts]]
        start = starts[run_starts] - words.offsets[text_indices]
        yield {
            "id": batch["id"].take(text_indices),
            "variant": batch["variant"].take(text_indices),
            "key": hashes[0, probe_positions[run_starts]].view(np.int64),
            "key_2": (
                hashes[1, probe_positions[run_starts]].astype(np.int32)
                if length == span
                else np.zeros_like(start)
            ),
            "start": start,
            "run": np.diff(run_starts, append=len(starts)),
        }


def _find_matching_ranges(probes: DataFrame) -> DataFrame:
    """Finds each document's candidate ranges whose probe matches any other (``shared``) or an ``earlier`` document."""
    keys = ["key", "key_2"]
    id_bounds = probes.groupBy(*keys).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    # This table grows with the corpus, so it should never be broadcast.
    duplicate_keys = materialize(
        id_bounds.filter("first_id < last_id").drop("last_id"), "repeated"
    )

    def merge_ranges_sql(condition: str) -> str:
        """Builds SQL that merges adjacent ranges. They never overlap, so matching stops to starts is enough."""
        starts, stops = (
            f"collect_set({bound}) FILTER (WHERE {condition})"
            for bound in ("start", "start + run")
        )
        return (
            f"zip_with(sort_array(array_except({starts}, {stops})), sort_array(array_except({stops}, {starts})), "
            "(a, b) -> named_struct('start', a, 'stop', b))"
        )

    return (
        salted_join(probes, duplicate_keys, keys)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            expr(f"{merge_ranges_sql('true')} AS shared"),
            expr(f"{merge_ranges_sql('id > first_id')} AS earlier"),
        )
    )


def _extend_candidates(matches: DataFrame, extra_words: int) -> DataFrame:
    """Extends ``candidates`` by ``extra_words``, keeping those whose sub-windows of the current length all matched."""
    shortened = f"transform(shared, r -> named_struct('start', r.start, 'stop', r.stop - {extra_words}))"
    extended = matches.selectExpr(
        *_DOCUMENT_KEY, f"filter({shortened}, r -> r.start < r.stop) AS candidates"
    )
    return extended.filter("size(candidates) > 0")


def _window_ranges(
    words: Words, ranges: pa.Array, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Converts per-text ranges of window starts to batch offsets and lengths, clipped so that ``span`` words fit."""
    text_indices = np.repeat(
        np.arange(len(ranges)), pc.list_value_length(ranges).fill_null(0).to_numpy()
    )
    starts, stops = (bounds.to_numpy() for bounds in ranges.flatten().flatten())
    lengths = np.minimum(stops, words.counts[text_indices] - span + 1) - starts
    return (words.offsets[text_indices] + starts)[lengths > 0], lengths[lengths > 0]


def _mask_to_ranges(words: Words, mask: np.ndarray) -> pa.ListArray:
    """Converts a boolean word mask to ranges of consecutive selected words for each text."""
    positions = np.flatnonzero(mask)
    text_indices = words.owners[positions]
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) != 1) | (np.diff(text_indices, prepend=-1) != 0)
    )
    starts = positions[run_starts] - words.offsets[text_indices[run_starts]]
    ranges = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(positions))], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(
            np.bincount(text_indices[run_starts], minlength=len(words.counts))
        ),
        ranges,
    )
