"""Quality filtering: count-based checks, followed by a comparison of each text's histograms to its language profile.

Two histograms are compared by Jensen-Shannon distance. The character class histogram detects tables, markup, all-caps
text and numeric dumps. The histogram of the language's most common words, with an extra bin for all other words,
detects keyword lists and gibberish, which lack stop words.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextvars import copy_context
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number, xxhash64

from flowlens.llm.batches import (
    Columns,
    column,
    flatten_lists,
    map_batches,
    expand_ranges,
    text_column,
    split_text_batches,
    with_arrow_columns,
)
from flowlens.llm.text_measures import (
    BASE_MEASURES,
    CHARACTER_CLASSES,
    base_measures,
    class_histograms,
    jensen_shannon_distance,
    normalize_words,
)
from flowlens.llm.words import Words
from flowlens.operators.side_tables import SideTable
from flowlens.sources.storage import resolve_arrow_location, scratch_scope
from flowlens.sources.tables import to_arrow_table, materialize

_RESULT_SCHEMA = f"{BASE_MEASURES}, base_failed boolean, class_distance double, word_distance double, kept boolean"
_COUNTS_SCHEMA = "lang string, word string, class int, permille int, n long"
_PROFILE_SCHEMA = "lang string, class_shares array<double>, common_words array<string>, word_counts array<long>"
_UNLABELLED = ""
# Characters of one class come in runs, such as numbers, so roughly one word's length counts as one independent sample.
_CHARS_PER_DRAW = 6
# Numbers, symbols and overlong words never qualify as common words, and are counted under the empty string.
_COMMON_WORD_CANDIDATE_PATTERN = r"^[\pL\pM']{1,24}$"
# A repeated text that exceeds this fraction of all rows would skew its language's profile, so it is deduplicated.
# There can be at most 1,000 such texts.
_MASS_DUPLICATE_FRACTION = 0.001
# The number of text/profile pairs compared at a time, which bounds worker memory.
_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class LanguageProfile:
    """The reference histograms for a language.

    Attributes:
        class_shares: The median share of each character class across texts.
        common_words: The most frequent words, in normalized form.
        word_counts: The count of each common word, followed by the total count of all other words.
    """

    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_counts: tuple[int, ...]


@dataclass(frozen=True)
class StoredProfiles:
    """Profiles too large to broadcast, stored as Parquet in the shared scratch folder for workers to read in batches."""

    files: tuple[str, ...]

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for uri in self.files:
            file_system, path = resolve_arrow_location(uri)
            with file_system.open_input_file(path) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    _PAIRS_PER_BATCH, use_threads=False
                )


Profiles = Mapping[str, LanguageProfile] | StoredProfiles


@dataclass(frozen=True)
class QualityRules:
    """Determines which documents are suitable for training.

    A null or blank text has no words and fails. Texts are never truncated, and every row is evaluated independently,
    including duplicates. A row with a null or empty language is compared to the nearest profile, as is a row that
    fails its own language's profile, since it may just be mislabelled. Both distances always come from the same
    profile. A row whose language has no profile is compared to the nearest one by character classes only, ignoring
    script, since its common words are unknown. The count-based checks alone decide only if there are no profiles at
    all. Empty input produces an empty result.

    Attributes:
        min_words: The minimum number of words required to pass.
        max_repeat_percent: The maximum percentage of words in 5-grams that occur more than once in the text.
        max_class_distance: The character class distance limit for a very long text. The limit is relaxed for
            shorter texts, whose histograms have more sampling noise.
        max_word_distance: The equivalent limit for common words. The two limits are the axes of an ellipse, so a
            text that comes close to both is also rejected.
        min_chars_compared: The minimum length for comparing character classes; shorter texts carry too little signal.
        min_words_compared: The minimum word count for comparing common words.
        common_words: The number of words in a profile.
        min_profile_documents: The minimum number of passing documents required to build a language's profile.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.28
    max_word_distance: float = 0.35
    min_chars_compared: int = 300
    min_words_compared: int = 50
    common_words: int = 24
    min_profile_documents: int = 10
    text_col: str = "text"
    lang_col: str = "lang"

    def apply(
        self, documents: DataFrame, profiles: Profiles | None = None
    ) -> DataFrame:
        """Adds quality metrics and pass/fail flags to the documents, replacing any columns with the same name.

        - ``n_words``, ``word_chars``: the number of words, and of code points in them.
        - ``n_symbols``: the number of characters from ``#*$%&|<>``.
        - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line.
        - ``n_repeat_words``: the number of words in 5-grams that occur more than once.
        - ``base_failed``: whether the text is too short or too repetitive.
        - ``class_distance``, ``word_distance``: from 0 to 1; null where not compared.
        - ``kept``: whether the text passes the base checks and its distances are within the limits.

        Args:
            profiles: Per-language profiles from ``fit``. By default they are fitted on the input documents.
        """
        profiles = self.fit(documents) if profiles is None else profiles
        evaluate_batch = partial(
            self._judge,
            documents.sparkSession.sparkContext.broadcast(_profile_batches(profiles)),
        )
        return with_arrow_columns(
            documents,
            evaluate_batch,
            _RESULT_SCHEMA,
            text_column(self.text_col),
            text_column(self.lang_col),
        )

    def fit(self, documents: DataFrame) -> Profiles:
        """Fits a profile for each language on all its documents that pass the count-based checks.

        Medians make a profile robust to low-quality documents as long as they are a minority of the language.
        Otherwise, fit on trusted documents. Profiles are collected to the driver only if their measured size is small.

        Rows without a language get no profile, since a mixed-language profile would let low-quality text pass in
        every language. However, if no language has enough documents, all rows are pooled into a single profile keyed
        by the empty string.
        """
        texts = documents.select(
            text_column(self.text_col).alias("text"),
            text_column(self.lang_col).alias("lang"),
            xxhash64(column(self.text_col)).alias("text_hash"),
        )
        outer_scope = copy_context()
        with scratch_scope():
            duplicate_threshold = max(1, _MASS_DUPLICATE_FRACTION * texts.count())
            duplicate_counts = (
                texts.groupBy("text_hash")
                .count()
                .where(col("count") > duplicate_threshold)
            )
            mass_duplicates = broadcast(materialize(duplicate_counts, "copies"))
            deduplicated = texts.join(
                mass_duplicates, "text_hash", "left_semi"
            ).distinct()
            profile_texts = (
                texts.join(mass_duplicates, "text_hash", "left_anti")
                .union(deduplicated)
                .drop("text_hash")
            )
            counts = map_batches(profile_texts, self._tally, _COUNTS_SCHEMA).groupBy(
                "lang", "word", "class", "permille"
            )
            counts = materialize(counts.agg(F.sum("n").alias("n")), "tallies")
            profiles = SideTable.store(
                self._profiles(counts.where(col("lang") != _UNLABELLED)), "profiles"
            )
            if profiles.rows.isEmpty():
                pooled_counts = counts.groupBy("word", "class", "permille").agg(
                    F.sum("n").alias("n")
                )
                profiles = SideTable.store(
                    self._profiles(pooled_counts.withColumn("lang", lit(_UNLABELLED))),
                    "profiles",
                )
            if profiles.is_small:
                return {
                    lang: LanguageProfile(*map(tuple, fields))
                    for lang, *fields in profiles.rows.collect()
                }
            # Materialize in the outer scope so these files survive cleanup of the intermediate counts.
            return StoredProfiles(
                tuple(
                    outer_scope.run(materialize, profiles.rows, "profiles").inputFiles()
                )
            )

    def _base_failed(self, measures: Columns) -> np.ndarray:
        too_repetitive = (
            100 * measures["n_repeat_words"]
            > self.max_repeat_percent * measures["n_words"]
        )
        return (measures["n_words"] < self.min_words) | too_repetitive

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yields partial counts per language: occurrences by word, and texts by character class and share."""
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"])
            is_valid = ~self._base_failed(base_measures(batch["text"], words)) & (
                words.counts > 0
            )
            languages = batch["lang"].dictionary_encode()
            lang_indices = languages.indices.to_numpy().astype(np.int64)

            normalized_words = normalize_words(words.distinct)
            normalized_words = pc.if_else(
                pc.match_substring_regex(
                    normalized_words, _COMMON_WORD_CANDIDATE_PATTERN
                ),
                normalized_words,
                "",
            ).dictionary_encode()
            lang_word_keys = (
                lang_indices[words.owners] << 32
                | normalized_words.indices.to_numpy()[words.codes]
            )
            keys, counts = np.unique(
                lang_word_keys[is_valid[words.owners]], return_counts=True
            )
            yield {
                "lang": languages.dictionary.take(keys >> 32),
                "word": normalized_words.dictionary.take(keys & 0xFFFFFFFF),
                "class": pa.nulls(len(keys)),
                "permille": pa.nulls(len(keys)),
                "n": counts,
            }

            class_counts = class_histograms(batch["text"].filter(is_valid))
            yield {
                "lang": languages.dictionary.take(
                    np.repeat(lang_indices[is_valid], len(CHARACTER_CLASSES))
                ),
                "word": pa.nulls(class_counts.size),
                "class": np.tile(np.arange(len(CHARACTER_CLASSES)), len(class_counts)),
                "permille": np.rint(
                    1000 * class_counts / class_counts.sum(axis=1, keepdims=True)
                )
                .astype(np.int32)
                .ravel(),
                "n": np.ones(class_counts.size, np.int64),
            }

    def _profiles(self, counts: DataFrame) -> DataFrame:
        """Builds one ``_PROFILE_SCHEMA`` row for each language with enough documents."""
        class_counts = counts.where("word IS NULL")
        word_counts = counts.where("word IS NOT NULL")
        # Shares are integer permilles, so each median is computed over at most 1,001 distinct values.
        shares = (
            class_counts.groupBy("lang", "class")
            .agg(
                expr("percentile(permille, 0.5, n) / 1000 AS share"),
                F.sum("n").alias("documents"),
            )
            .where(col("documents") >= self.min_profile_documents)
            .groupBy("lang")
            .agg(
                expr(
                    "sort_array(collect_list(struct(class, share))).share AS class_shares"
                )
            )
        )
        totals = word_counts.groupBy("lang").agg(F.sum("n").alias("total"))
        # Spark applies the top-k limit within each task before shuffling by language.
        rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
        common_words = (
            word_counts.where("word != ''")
            .select("lang", "word", "n", rank.alias("rank"))
            .where(col("rank") <= self.common_words)
            .groupBy("lang")
            .agg(
                expr("sort_array(collect_list(struct(rank, word, n))) AS common"),
                F.sum("n").alias("covered"),
            )
        )
        profiles = shares.join(totals, "lang").join(common_words, "lang", "left")
        return profiles.selectExpr(
            "lang",
            "class_shares",
            "nvl(common.word, array()) AS common_words",
            "array_append(nvl(common.n, array()), total - nvl(covered, 0)) AS word_counts",
        )

    def _judge(
        self, profiles: Broadcast, texts: pa.Array, languages: pa.Array
    ) -> Columns:
        words = Words.of(texts)
        class_counts = class_histograms(texts)
        measures = base_measures(texts, words)
        base_failed = self._base_failed(measures)
        sizes = np.array([class_counts.sum(axis=1), words.counts])
        too_short = sizes < np.maximum(
            [[self.min_chars_compared], [self.min_words_compared]], 1
        )
        class_limit = _adjust_limit_for_sample_size(
            self.max_class_distance, len(CHARACTER_CLASSES), sizes[0] / _CHARS_PER_DRAW
        )
        word_limit = _adjust_limit_for_sample_size(
            self.max_word_distance, self.common_words + 1, sizes[1]
        )
        limits = np.array([class_limit, word_limit])
        normalized_words = normalize_words(words.distinct)
        distances = np.full(sizes.shape, np.nan)
        best_scores = np.full(len(texts), np.nan)

        def update_nearest(
            row_indices: np.ndarray, batch: pa.RecordBatch, classes_only: bool = False
        ) -> None:
            """Records each given row's distances to the nearest profile in the batch, if it is the closest so far."""
            if not len(row_indices):
                return
            chunk_size = max(1, _PAIRS_PER_BATCH // len(row_indices))
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                pair_distances = np.full((2, len(row_indices), len(chunk)), np.nan)
                pair_distances[0] = _class_distances(
                    class_counts[row_indices], chunk, any_script=classes_only
                )
                if not classes_only:
                    pair_distances[1] = _word_distances(
                        words, normalized_words, row_indices, chunk
                    )
                pair_distances[too_short[:, row_indices]] = np.nan
                scores = _combined_distance(
                    pair_distances, limits[:, row_indices, None]
                )
                improved = np.flatnonzero(
                    np.isnan(best_scores[row_indices])
                    | (scores.min(axis=1) < best_scores[row_indices])
                )
                nearest = scores[improved].argmin(axis=1)
                (
                    distances[:, row_indices[improved]],
                    best_scores[row_indices[improved]],
                ) = (pair_distances[:, improved, nearest], scores[improved, nearest])

        labels = languages.to_numpy(zero_copy_only=False)
        has_profile = np.zeros(len(texts), bool)
        for batch in profiles.value:
            matching_profiles = batch.filter(
                pc.is_in(batch["lang"], value_set=languages.cast(batch["lang"].type))
            )
            for profile_index, lang in enumerate(matching_profiles["lang"].to_pylist()):
                lang_rows = np.flatnonzero(labels == lang)
                has_profile[lang_rows] = True
                update_nearest(lang_rows, matching_profiles.slice(profile_index, 1))

        is_unlabelled = labels == _UNLABELLED
        is_comparable = ~too_short.all(axis=0)
        fallback_rows = np.flatnonzero(
            is_comparable & (is_unlabelled | (best_scores > 1))
        )
        unprofiled_rows = np.flatnonzero(is_comparable & ~is_unlabelled & ~has_profile)
        if len(fallback_rows) or len(unprofiled_rows):
            for batch in profiles.value:
                update_nearest(fallback_rows, batch)
                update_nearest(unprofiled_rows, batch, classes_only=True)
        exceeds_limit = best_scores > 1
        class_distance, word_distance = distances
        return {
            **measures,
            "base_failed": base_failed,
            "class_distance": pa.array(class_distance, from_pandas=True),
            "word_distance": pa.array(word_distance, from_pandas=True),
            "kept": ~base_failed & ~exceeds_limit,
        }


def _profile_batches(profiles: Profiles) -> Iterable[pa.RecordBatch]:
    """Returns the profiles as ``_PROFILE_SCHEMA`` record batches that can be iterated more than once."""
    if isinstance(profiles, StoredProfiles):
        return profiles
    return to_arrow_table(
        ((lang, *astuple(profile)) for lang, profile in profiles.items()),
        _PROFILE_SCHEMA,
    ).to_batches()


def _class_distances(
    class_counts: np.ndarray, profiles: pa.RecordBatch, any_script: bool
) -> np.ndarray:
    """Returns a text-by-profile distance matrix. ``any_script`` merges all non-uppercase letters into one class."""
    shares = flatten_lists(profiles["class_shares"])[0].reshape(len(profiles), -1)
    if any_script:
        class_counts = _merge_letter_classes(class_counts)
        shares = _merge_letter_classes(shares)
    return jensen_shannon_distance(class_counts[:, None], shares)


def _merge_letter_classes(histograms: np.ndarray) -> np.ndarray:
    letter_mask = np.isin(CHARACTER_CLASSES, ("lower", "other_letter"))
    return np.column_stack(
        (histograms[:, letter_mask].sum(axis=1), histograms[:, ~letter_mask])
    )


def _word_distances(
    words: Words,
    normalized_words: pa.Array,
    row_indices: np.ndarray,
    profiles: pa.RecordBatch,
) -> np.ndarray:
    """Returns a text-by-profile matrix of common-word distances for the texts at ``row_indices``."""
    common_words = profiles["common_words"].flatten().dictionary_encode()
    lengths = words.counts[row_indices]
    n_columns = len(common_words.dictionary) + 1
    vocab_indices = (
        pc.index_in(
            normalized_words,
            value_set=common_words.dictionary.cast(normalized_words.type),
        )
        .fill_null(-1)
        .to_numpy()
    )
    vocab_indices = vocab_indices[
        words.codes[expand_ranges(words.offsets[row_indices], lengths)]
    ]
    flat_indices = (
        np.repeat(np.arange(len(row_indices)), lengths) * n_columns + vocab_indices
    )
    occurrences = np.bincount(
        flat_indices[vocab_indices >= 0], minlength=len(row_indices) * n_columns
    ).reshape(-1, n_columns)

    # A profile with fewer words is padded with empty bins, which map to the all-zero last column of ``occurrences``.
    profile_counts, n_bins = flatten_lists(profiles["word_counts"])
    bin_indices = np.arange(n_bins.max())
    expected = np.zeros((len(profiles), len(bin_indices)))
    expected[bin_indices < n_bins[:, None]] = profile_counts
    column_indices = np.full(expected.shape, n_columns - 1)
    column_indices[bin_indices < n_bins[:, None] - 1] = common_words.indices.to_numpy()
    observed = occurrences[:, column_indices]
    observed[:, np.arange(len(profiles)), n_bins - 1] = lengths[:, None] - observed.sum(
        axis=2
    )
    return jensen_shannon_distance(observed, expected)


def _combined_distance(distances: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Combines both distances into a score that is 1 on the ellipse of their limits. Missing distances count as 0."""
    return np.hypot(*np.nan_to_num(distances / limits))


def _adjust_limit_for_sample_size(
    limit: float, n_bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Relaxes a limit by the expected divergence between a profile and a finite sample drawn from it."""
    return np.sqrt(
        limit**2 + (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    )
