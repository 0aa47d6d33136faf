import random
from collections import Counter
from itertools import cycle

import pytest

from flowlens.llm import queries
from flowlens.llm.mixing import SourceMix
from flowlens.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import index_by_key, collect_records

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"


def sum_by_source(rows, value_fn) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row["source"]] += value_fn(row)
    return sums


def expected_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_exact_plan(plan: list[dict]) -> None:
    sizes = sum_by_source(plan, lambda row: row["size"] or 0)
    targets = expected_targets(sizes)
    for source, sampled_size in sum_by_source(plan, lambda row: row["taken"]).items():
        assert abs(sampled_size - targets[source]) <= 0.5 + 1e-6
    for row in plan:
        size = row["size"] or 0
        epochs = int(targets[row["source"]] + 0.5) // max(sizes[row["source"]], 1)
        assert row["source_size"] == sizes[row["source"]] and row[
            "target"
        ] == pytest.approx(targets[row["source"]])
        assert epochs * size <= row["taken"] <= min(epochs + 1, 3) * size
    assert (
        max(
            sum_by_source(
                plan, lambda row: row["taken"] % (row["size"] or 1) > 0
            ).values()
        )
        == 1
    )


def test_plan_source_mix_meets_budgets_exactly(spark, data_dir):
    plan = index_by_key(queries.plan_source_mix(spark, data_dir), "doc_id")
    documents = collect_records(queries.read_documents(spark, data_dir))
    assert {row["doc_id"]: len(split_words(row["text"])) for row in documents} == {
        doc_id: plan[doc_id]["size"] for doc_id in plan
    }
    assert_exact_plan(list(plan.values()))


def test_redistributes_excess_iteratively_with_skewed_empty_and_null_sources(
    spark, either_join
):
    rng = random.Random(1)
    counts = {"": 2, "Z": 30, "a": 900, "é": 100, "￿": 200, "😀": 10, None: 135}
    rows = [
        (source, rng.choice([None, 0, *range(5, 16)]))
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate([*rows, ("😁 blank", 0)])]
    df = create_local_dataframe(spark, rows, SIZED_DOCUMENT_SCHEMA).selectExpr(
        "*", "'x' AS taken", "1 AS _cut"
    )
    plan = collect_records(SourceMix((5, 2, 1)).plan(df))
    assert len(plan) == len(rows) and all(row["_cut"] == 1 for row in plan)
    assert_exact_plan(plan)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(200).selectExpr(
        "id AS doc_id", "IF(id < 190, 'a', 'unnamed') AS source", "10 AS size"
    )

    def get_sampled_sizes(input_df, seed):
        return dict(
            SourceMix({"a": 1}, total_share=0.5, seed=seed)
            .plan(input_df)
            .select("doc_id", "taken")
            .collect()
        )

    baseline = get_sampled_sizes(df, 0)
    assert (
        baseline == get_sampled_sizes(df.repartition(3), 0) != get_sampled_sizes(df, 1)
    )
    assert sum(baseline.values()) == 1000 and not any(
        baseline[doc_id] for doc_id in range(190, 200)
    )


def test_rows_with_duplicate_id_and_size_get_equal_allocations(spark):
    plan_df = SourceMix([1], total_share=1.3).plan(
        create_local_dataframe(spark, [(None, None, 10)] * 4, SIZED_DOCUMENT_SCHEMA)
    )
    assert [row.taken for row in plan_df.collect()] == [13] * 4


def test_mix_repeats_documents_per_epoch_and_truncates_last_document(spark):
    rows = [
        (
            n,
            f" {generate_text(n, 20 + n)}\n",
            "en",
            ("small", "large", "large", None)[n % 4],
        )
        for n in range(40)
    ]
    rows += [
        (100 + n, text, None, "large")
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)])
    ]
    documents_df = create_documents_df(spark, rows).selectExpr(
        "*", "'x' AS epoch", "1 AS _size"
    )
    mixed = collect_records(SourceMix((5, 2, 1)).apply(documents_df))
    targets = expected_targets(
        sum_by_source(
            collect_records(documents_df), lambda row: len(split_words(row["text"]))
        )
    )
    assert sum_by_source(mixed, lambda row: len(split_words(row["text"]))) == {
        source: round(n) for source, n in targets.items()
    }
    originals = {row[0]: row[1] for row in rows}
    assert all(
        originals[row["doc_id"]].startswith(row["text"]) and row["_size"] == 1
        for row in mixed
    )
    assert sum(originals[row["doc_id"]] != row["text"] for row in mixed) == 1
    assert sorted(row["epoch"] for row in mixed if row["doc_id"] == 0) == [0, 1, 2]


def test_empty_input_returns_empty_mix(spark):
    assert SourceMix((5, 2, 1)).apply(create_documents_df(spark, [])).collect() == []
