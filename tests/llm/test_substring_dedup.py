import hashlib
import random
from itertools import groupby, islice

import pytest

from flowlens.llm import queries
from flowlens.llm.substring_dedup import SubstringDedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import index_by_key, collect_records


def find_duplicate_windows(documents, length: int) -> list[list[int]]:
    """For each (doc_id, text) pair, return the start offsets of word windows that also occur under a smaller doc_id."""
    windows, min_doc_ids = [], {}
    for doc_id, text in documents:
        words = [] if doc_id is None else split_words(text)
        windows.append(
            [
                " ".join(words[start : start + length])
                for start in range(len(words) - length + 1)
            ]
        )
        for window in windows[-1]:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    return [
        [
            start
            for start, window in enumerate(doc_windows)
            if min_doc_ids[window] < doc_id
        ]
        for (doc_id, _), doc_windows in zip(documents, windows)
    ]


def assert_matches_brute_force(rows: list[dict], window_words: int) -> None:
    documents = [(row["doc_id"], row["text"]) for row in rows]
    longest_repeats, length = [0] * len(rows), window_words
    while any(duplicate_starts := find_duplicate_windows(documents, length)):
        longest_repeats = [
            length if starts else previous
            for starts, previous in zip(duplicate_starts, longest_repeats)
        ]
        length *= 2
    for row, starts, longest_repeat in zip(
        rows, find_duplicate_windows(documents, window_words), longest_repeats
    ):
        words, removed_indices = split_words(row["text"]), {
            start + offset for start in starts for offset in range(window_words)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        assert row["kept_text"] == " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        assert row["removed"] == [
            {"start": run[0], "stop": run[-1] + 1} for run in runs
        ]
        assert (row["n_words"], row["n_removed"], row["longest_repeat"]) == (
            len(words),
            len(removed_indices),
            longest_repeat,
        )


def test_small_vocabulary_texts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b\n", "A  "], k=rng.randrange(28)))
        for _ in range(150)
    ]
    rows = [
        (rng.choice([None, *range(-5, 120)]), text)
        for text in [*texts, *texts[:30], *EDGE_CASE_TEXTS, "a " * 25]
    ]
    df = create_documents_df(spark, rows + rows[:20]).selectExpr(
        "*", "1 AS id", "'x' AS n_words", "3 AS _found"
    )
    result = collect_records(SubstringDedup(window_words=7).apply(df))
    assert len(result) == len(rows) + 20 and all(
        (row["id"], row["_found"]) == (1, 3) for row in result
    )
    assert_matches_brute_force(result, 7)


def test_removes_duplicates_of_at_least_window_length_even_at_end_of_long_text(spark):
    passage = generate_text(0, 110).split()
    texts = [
        f"{generate_text(1, 30)} {' '.join(passage)} {' '.join(passage)}",
        f"start {' '.join(passage[:49])} end",
        f"begin {' '.join(passage[5:55])} finish",
        f"{generate_text(2, 60_000)} last {' '.join(passage)}",
        *(f"flood{index} " + "\n".join(passage[20:90]) for index in range(300)),
    ]
    result = sorted(
        collect_records(SubstringDedup().apply(create_documents_df(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    assert [row["n_removed"] for row in result] == [0, 0, 50, 110, *[70] * 300]
    assert_matches_brute_force(result, 50)


def test_summarize_substring_dedup_matches_brute_force(spark, data_dir):
    documents = (
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    removals = index_by_key(
        queries.summarize_substring_dedup(spark, data_dir), "doc_id"
    )
    assert len(removals) == len(documents)
    for (doc_id, text), starts in zip(documents, find_duplicate_windows(documents, 50)):
        removed_indices = {start + offset for start in starts for offset in range(50)}
        expected_text = " ".join(
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        )
        assert removals[doc_id]["n_removed"] == len(removed_indices)
        assert (
            removals[doc_id]["kept_sha256"]
            == hashlib.sha256(expected_text.encode()).hexdigest()
        )


def test_level_lengths_double_and_include_window_length():
    assert list(islice(SubstringDedup().level_lengths(), 5)) == [13, 25, 50, 100, 200]
    with pytest.raises(ValueError, match="window_words"):
        SubstringDedup(window_words=3)


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().apply(create_documents_df(spark, [])).collect() == []
