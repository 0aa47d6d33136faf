import math
import random
from collections import defaultdict

import numpy as np
import pytest

from flowlens.operators.quantiles import QUARTILES, compute_box_stats
from flowlens.operators.sampling import sample_rows, with_split
from flowlens.plans import messages, profiles, streams, training
from flowlens.plans.inputs import read_table
from flowlens.schema import FEATURES, VOLUME_FEATURES
from flowlens.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, index_by_key, collect_records


def expected_box_plot_stats(feature, values, scale=1.0) -> dict:
    values = np.array(values, dtype=float)
    q1, median, q3 = np.percentile(values, [25, 50, 75])
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    stats = {
        "q1": q1,
        "median": median,
        "q3": q3,
        "lower_whisker": inliers.min(),
        "upper_whisker": inliers.max(),
    }
    scaled_stats = {
        stat: value / scale if scale else 0.0 for stat, value in stats.items()
    }
    return {
        "feature": feature,
        "value_count": len(values),
        **scaled_stats,
        "outliers": len(values) - len(inliers),
    }


def assert_quartiles_within_rank_error(row, values, rank_error):
    values = np.array(values)
    assert (row["value_count"], row["min_value"], row["max_value"]) == (
        len(values),
        values.min(),
        values.max(),
    )
    for name, probability in QUARTILES.items():
        assert (values < row[name]).sum() <= (probability + rank_error) * len(
            values
        ) + 1
        assert (values <= row[name]).sum() >= (probability - rank_error) * len(
            values
        ) - 1


@pytest.mark.parametrize("count", [0, 1, 1002])
def test_box_stats_are_exact(spark, either_join, count):
    rng = random.Random(count)
    columns = {
        "heavy_tailed": [int(rng.paretovariate(0.7)) for _ in range(count)],
        "mostly_one_value": [
            rng.choice([5, 5, rng.randrange(-900, 900)]) for _ in range(count)
        ],
        "all_different": rng.sample(range(10**12), count),
        "constant": [3] * count,
    }
    df = create_local_dataframe(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} bigint" for name in columns),
    )
    non_empty_columns = {name: values for name, values in columns.items() if values}
    assert_same_rows(
        compute_box_stats(df, list(columns)),
        [
            expected_box_plot_stats(name, values)
            for name, values in non_empty_columns.items()
        ],
    )
    assert_same_rows(
        compute_box_stats(df, list(columns), scaled=True),
        [
            expected_box_plot_stats(
                f"{name}_scaled", values, count > 1 and np.std(values, ddof=1)
            )
            for name, values in non_empty_columns.items()
        ],
    )


def test_approximate_box_stats_by_class_stay_within_error_bound(
    spark, data_dir, either_join
):
    values_by_group = defaultdict(list)
    for flow in collect_records(read_table(spark, data_dir, "labelled_flows")):
        for feature in FEATURES:
            if flow[feature] is not None and math.isfinite(flow[feature]):
                values_by_group[
                    "BENIGN" if flow["label"] == "BENIGN" else "ANOMALY", feature
                ].append(flow[feature])
    rows = collect_records(profiles.box_stats_approx_by_class(spark, data_dir))
    assert len(rows) == len(values_by_group)
    for row in rows:
        values, fence_offset = values_by_group[row["label"], row["feature"]], 1.5 * (
            row["q3"] - row["q1"]
        )
        assert_quartiles_within_rank_error(row, values, 0.001)
        assert row["outliers"] == sum(
            not row["q1"] - fence_offset <= value <= row["q3"] + fence_offset
            for value in values
        )


def test_streaming_hourly_quartiles_stay_within_error_bound_across_restarts(
    spark, data_dir
):
    messages_by_id = index_by_key(
        read_table(spark, data_dir, "flow_messages"), "message_id"
    )
    values_by_group = defaultdict(list)
    for flow in collect_records(messages.json_decode_flows(spark, data_dir)):
        hour = messages_by_id[flow["message_id"]]["sent_at"].replace(
            minute=0, second=0, microsecond=0
        )
        for feature in VOLUME_FEATURES:
            if flow[feature] is not None and math.isfinite(flow[feature]):
                values_by_group[hour, feature].append(flow[feature])
    rows = collect_records(
        streams.stream_quartiles_approx(spark, data_dir, deliveries=3)
    )
    assert len(rows) == len(values_by_group)
    for row in rows:
        assert_quartiles_within_rank_error(
            row, values_by_group[row["hour_start"], row["feature"]], 0.01
        )


def test_splits_and_samples_are_independent_of_partitioning_and_row_order(spark):
    df = spark.range(5000, numPartitions=1)
    reordered_df = spark.range(4999, -1, -1, numPartitions=7)
    assert set(with_split(df, "id").collect()) == set(
        with_split(reordered_df, "id").collect()
    )
    assert set(with_split(df, "id").collect()) != set(
        with_split(df, "id", seed=1).collect()
    )
    sampled_ids = {row.id for row in sample_rows(df, 1000, "id").collect()}
    assert sampled_ids == {
        row.id for row in sample_rows(reordered_df, 1000, "id").collect()
    }
    assert len(sampled_ids) == 1000
    assert (
        max(
            abs(rank / 1000 - row_id / 5000)
            for rank, row_id in enumerate(sorted(sampled_ids))
        )
        < 0.08
    )


def test_split_ratio_is_consistent_across_labels_and_flow_id_ranges(spark, data_dir):
    flows = [
        flow
        for _, flow in sorted(
            index_by_key(training.train_test_split(spark, data_dir), "flow_id").items()
        )
    ]
    assert len(flows) == read_table(spark, data_dir, "labelled_flows").count()
    label_groups = (
        [flow for flow in flows if flow["label"] == label]
        for label in {flow["label"] for flow in flows}
    )
    for group in (
        flows,
        flows[: len(flows) // 2],
        flows[len(flows) // 2 :],
        *label_groups,
    ):
        train_count = sum(flow["split"] == "train" for flow in group)
        assert abs(train_count - 0.7 * len(group)) <= 4.5 * math.sqrt(0.21 * len(group))
