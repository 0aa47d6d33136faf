import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from flowlens.models.categories import CategoryIndex, index_label
from flowlens.models.components import Projection
from flowlens.models.scaler import Moments
from flowlens.operators.vectors import assemble_array, to_vector, expand_vector
from flowlens.plans import features, messages, streams
from flowlens.plans.inputs import read_table
from flowlens.schema import FEATURES
from flowlens.sources.tables import create_local_dataframe
from tests.support import NAN, assert_same_rows, index_by_key, collect_records

COMPONENTS = ("pc1", "pc2", "pc3")


def rank_by_frequency(values) -> dict:
    counts = Counter(value for value in values if value is not None)
    return {
        value: rank
        for rank, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))
        )
    }


def has_finite_features(flow) -> bool:
    return all(
        flow[feature] is not None and math.isfinite(flow[feature])
        for feature in FEATURES
    )


def to_matrix(records, columns) -> np.ndarray:
    return np.array(
        [[record[column] for column in columns] for record in records], dtype=float
    )


def compute_reference_pca(matrix):
    """Compute column scale factors, the top three principal axes and their explained variance ratios with NumPy."""
    has_variance = matrix.min(axis=0) < matrix.max(axis=0)
    scale_factors = np.divide(
        1, matrix.std(axis=0, ddof=1), out=np.zeros(matrix.shape[1]), where=has_variance
    )
    variances, axes = np.linalg.eigh(np.cov((matrix * scale_factors).T))
    top_axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[::-1][:3]
    ]
    return scale_factors, np.array(top_axes), variances[::-1][:3] / variances.sum()


def test_categories_are_ranked_by_frequency_then_code_point(spark, either_join):
    names = (
        ["hot"] * 900
        + ["", "a", "A", " a", "ﬀ", "\U0001f600", None] * 2
        + [f"rare {n}" for n in range(300)]
    )
    df = create_local_dataframe(
        spark,
        [(n, name, str(n % 3)) for n, name in enumerate(names)],
        "n int, name string, k string",
    )
    encoded_df = CategoryIndex.fit(df, ["name", "k"]).apply(df, keep_unseen=True)
    name_ranks = rank_by_frequency(names)
    k_ranks = rank_by_frequency(str(n % 3) for n in range(len(names)))
    expected = [
        {
            "n": n,
            "name_idx": name_ranks.get(name, len(name_ranks)),
            "k_idx": k_ranks[str(n % 3)],
        }
        for n, name in enumerate(names)
    ]
    assert_same_rows(encoded_df.select("n", "name_idx", "k_idx"), expected)


@pytest.mark.parametrize("stranger", ["new", None])
def test_strict_index_fails_on_unseen_and_null_values(spark, stranger):
    index = CategoryIndex.fit(
        create_local_dataframe(spark, [("known",)], "name string"), ["name"]
    )
    with pytest.raises(SparkRuntimeException, match="unseen value in name"):
        index.apply(
            create_local_dataframe(spark, [(stranger,)], "name string")
        ).collect()


def test_index_label_handles_string_numeric_and_missing_labels(spark):
    tied_df = create_local_dataframe(spark, [("BENIGN",), ("ANOMALY",)], "Label string")
    assert dict(index_label(tied_df).collect()) == {"ANOMALY": 0.0, "BENIGN": 1.0}
    assert index_label(
        create_local_dataframe(spark, [(7,)], "label int")
    ).collect() == [(7, 7.0)]
    assert index_label(create_local_dataframe(spark, [(7,)], "other int")).columns == [
        "other"
    ]


def test_vectors_are_assembled_and_expanded(spark):
    df = create_local_dataframe(spark, [(1, 0.0), (2, NAN)], "a int, b double")
    valid_df = df.filter("a = 1")
    assert expand_vector(
        assemble_array(valid_df, ["b", "a"]), "features", ["x", "y"]
    ).collect() == [(1, 0.0, 0.0, 1.0)]
    assert expand_vector(
        valid_df.select(to_vector(["a", "b"]).alias("v")), "v", ["x"]
    ).collect() == [(1.0,)]
    with pytest.raises(SparkRuntimeException, match="null or NaN in b"):
        assemble_array(df, ["a", "b"]).collect()


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_constant_column_has_exactly_zero_stddev(spark, count):
    moments = Moments.of(
        spark.range(count, numPartitions=7).selectExpr("0.1D AS flat"), ["flat"]
    )
    assert (moments.row_count, moments.scaler.deviations) == (count, (0.0,))
    assert moments.means == (pytest.approx(0.1) if count else None,)


def test_projection_handles_constant_and_collinear_columns_and_round_trips(
    spark, tmp_path
):
    df = spark.range(50).selectExpr(
        "3 AS flat", "-id AS falling", "id * 2 + 1e9 AS rising"
    )
    assert Projection.fit(df, ["flat"]).describe(spark).collect() == []
    projection = Projection.fit(df, df.columns)
    assert projection.loadings[0] == (
        0.0,
        pytest.approx(0.5**0.5),
        pytest.approx(-(0.5**0.5)),
    )
    assert projection.explained_variance == pytest.approx((1, 0, 0), abs=1e-9)
    projection.save(spark, str(tmp_path))
    assert Projection.load(spark, str(tmp_path)) == projection


@pytest.fixture(scope="module")
def by_numpy(spark, data_dir):
    """Return the NumPy reference results: projected valid flows, principal axes and explained variance."""
    flows = collect_records(read_table(spark, data_dir, "flows"))
    valid_flows = [
        flow
        for flow in flows
        if flow["application_name"] is not None and has_finite_features(flow)
    ]
    application_ranks = rank_by_frequency(
        flow["application_name"] for flow in valid_flows
    )
    for flow in valid_flows:
        flow["application_name_idx"] = application_ranks[flow["application_name"]]
    matrix = to_matrix(valid_flows, ["application_name_idx", *FEATURES])
    scale_factors, axes, explained_variance = compute_reference_pca(matrix)
    columns = ("flow_id", "application_name", "application_name_idx")
    projected_flows = [
        {column: flow[column] for column in columns}
        | dict(zip(COMPONENTS, point, strict=True))
        for flow, point in zip(
            valid_flows, (matrix * scale_factors) @ axes.T, strict=True
        )
    ]
    return projected_flows, axes, explained_variance


def test_preprocessing_matches_numpy(spark, data_dir, by_numpy):
    assert_same_rows(features.preprocess_flows(spark, data_dir), by_numpy[0])


def test_components_match_numpy(spark, data_dir, by_numpy):
    _, axes, explained_variance = by_numpy
    expected = [
        {
            "component": n,
            "slot": slot,
            "feature": name,
            "loading": axis[slot],
            "explained_variance": ratio,
        }
        for n, (axis, ratio) in enumerate(zip(axes, explained_variance, strict=True), 1)
        for slot, name in enumerate(["application_name_idx", *FEATURES])
    ]
    assert_same_rows(features.pca_components(spark, data_dir), expected)


def test_density_grid_counts_every_flow(spark, data_dir, by_numpy):
    cells = defaultdict(list)
    for flow in by_numpy[0]:
        cells[tuple(math.floor(flow[name] / 0.5) for name in COMPONENTS)].append(
            flow["application_name"]
        )
    expected = [
        {
            "cell1": x,
            "cell2": y,
            "cell3": z,
            "flow_count": len(names),
            "top_application": next(iter(rank_by_frequency(names))),
        }
        for (x, y, z), names in cells.items()
    ]
    assert_same_rows(features.pca_density_grid(spark, data_dir), expected)


def test_chart_sample_uses_pca_fitted_on_full_table(spark, data_dir, by_numpy):
    sample = index_by_key(features.chart_sample(spark, data_dir), "flow_id")
    assert len(sample) == min(1000, len(by_numpy[0]))
    columns = ("flow_id", "application_name", *COMPONENTS)
    expected = [
        {column: flow[column] for column in columns}
        for flow in by_numpy[0]
        if flow["flow_id"] in sample
    ]
    assert_same_rows(list(sample.values()), expected)


def test_stream_projection_uses_pca_fitted_on_labelled_flows(spark, data_dir):
    labelled_flows = filter(
        has_finite_features,
        collect_records(read_table(spark, data_dir, "labelled_flows")),
    )
    scale_factors, axes, _ = compute_reference_pca(to_matrix(labelled_flows, FEATURES))
    expected = []
    for flow in collect_records(messages.fill_defaults(spark, data_dir)):
        point = (
            axes @ (to_matrix([flow], FEATURES)[0] * scale_factors)
            if has_finite_features(flow)
            else [None] * 3
        )
        expected.append(
            {
                "message_id": flow["message_id"],
                **dict(zip(COMPONENTS, point, strict=True)),
            }
        )
    assert_same_rows(
        streams.stream_pca_project(spark, data_dir, deliveries=2), expected
    )
