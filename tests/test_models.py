import math
import time
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler

from flowlens.jobs.compare import ModelComparison
from flowlens.jobs.exchange import import_pipeline, score_with_export
from flowlens.jobs.score import score_flows
from flowlens.jobs.train import train_detector, select_training_rows
from flowlens.models import evaluation
from flowlens.models.attack_types import AttackClassifier
from flowlens.models.detector import DetectorDefinition
from flowlens.models.mixture import Mixture
from flowlens.models.mllib_export import export_detector
from flowlens.models.registry import DetectorRegistry
from flowlens.models.scaler import NoTrainingRowsError
from flowlens.operators.cleaning import binarize_label
from flowlens.operators.columns import MissingColumnsError
from flowlens.operators.metrics import compute_class_metrics, compute_binary_metrics
from flowlens.plans import features, training
from flowlens.plans.cleaning_sql import (
    ALL_FINITE,
    IS_VALID_FOR_TRAINING,
    TRAINING_FLOWS,
)
from flowlens.plans.csv_files_sql import CSV_SCAN_FLOWS_SQL
from flowlens.plans.inputs import read_table
from flowlens.plans.messages_sql import DECODED_MESSAGES
from flowlens.schema import FEATURES
from flowlens.sources.storage import Folder
from flowlens.sources.tables import create_local_dataframe
from tests.support import (
    INFINITY,
    NAN,
    assert_same_rows,
    create_flows_df,
    index_by_key,
    collect_records,
    run_sql,
    create_stump_detector,
)


def count_rows(source, data_dir) -> int:
    return run_sql(f"SELECT count(*) AS n FROM {source}", data_dir)[0]["n"]


def assert_probabilities_match_leaf_frequencies(train_flows):
    leaves = defaultdict(list)
    for flow in train_flows:
        leaves[flow["anomaly_probability"]].append(flow["label"] == "ANOMALY")
        assert flow["prediction"] == (
            "ANOMALY" if flow["anomaly_probability"] > 0.5 else "BENIGN"
        )
    assert 1 < len(leaves) <= 32
    assert all(
        np.mean(flags) == pytest.approx(probability)
        for probability, flags in leaves.items()
    )


def assert_beats_baseline(flows):
    baseline_errors = len(flows) - max(
        Counter(flow["label"] for flow in flows).values()
    )
    assert (
        sum(flow["label"] != flow["prediction"] for flow in flows)
        <= baseline_errors / 2
    )


def create_separable_flows_df(spark, attack="SYN Flood", normal="BENIGN"):
    """Create 30 attack flows with high packet counts and 10 normal flows with low packet counts."""
    return create_flows_df(
        spark,
        [
            {"src2dst_packets": n, "label": attack if n >= 10 else normal}
            for n in range(40)
        ],
    )


def test_metrics_match_mllib_evaluators(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0), (1.0, 3.0)]
    predictions_df = create_local_dataframe(
        spark, pairs, "label double, prediction double"
    )
    metrics = index_by_key(compute_class_metrics(predictions_df), "label")
    assert set(metrics) == {0.0, 1.0, 2.0}
    assert (metrics[2.0]["precision"], metrics[2.0]["recall"], metrics[2.0]["f1"]) == (
        0,
        0,
        0,
    )
    for metric, mllib_metric in (("accuracy", "accuracy"), ("weighted_f1", "f1")):
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_metric)
        assert metrics[0.0][metric] == pytest.approx(evaluator.evaluate(predictions_df))


def test_binary_metrics_match_hand_computed_values(spark):
    pairs = [
        ("BENIGN", "BENIGN"),
        ("BENIGN", "BENIGN"),
        ("BENIGN", "ANOMALY"),
        ("ANOMALY", "ANOMALY"),
    ]
    metrics = compute_binary_metrics(
        create_local_dataframe(spark, pairs, "label string, prediction string")
    ).first()
    assert tuple(metrics) == pytest.approx((4, 2, 1, 0, 1, 0.75, 23 / 30))


def test_scoring_takes_left_branch_at_threshold_and_fills_missing_features(spark):
    values = [10.0, 10.5, INFINITY, -INFINITY, NAN, None]
    flows_df = create_flows_df(
        spark, [{"src2dst_mean_ps": value} for value in values]
    ).drop("protocol")
    scored_rows = score_flows(
        flows_df, create_stump_detector("src2dst_mean_ps", threshold=5, deviation=2)
    ).collect()
    assert [row.prediction[0] for row in scored_rows] == list("BAABBB")
    assert [row.n_filled for row in scored_rows] == [1, 1, 1, 1, 2, 2]
    zero_stddev_rows = score_flows(
        flows_df, create_stump_detector("src2dst_mean_ps", threshold=0, deviation=0)
    ).collect()
    assert {row.prediction for row in zero_stddev_rows} == {"BENIGN"}


def test_retraining_supersedes_detector_and_label_indices_ignore_frequency(
    spark, tmp_path
):
    registry = DetectorRegistry(spark, str(tmp_path / "models"))
    with pytest.raises(FileNotFoundError):
        registry.newest()
    first_run = train_detector(create_separable_flows_df(spark), registry)
    assert all(
        row.anomaly_probability == (row.label == "ANOMALY")
        for row in first_run.scored().collect()
    )

    swapped_labels_df = create_separable_flows_df(
        spark, attack="BENIGN", normal="Beacon"
    )
    second_run = train_detector(
        swapped_labels_df.selectExpr("src2dst_packets", "label AS Label"), registry
    )
    assert registry.history() == [first_run.detector, second_run.detector]
    assert registry.definition() == DetectorDefinition(numeric=("src2dst_packets",))
    assert all(
        row.prediction != row.label
        for row in registry.newest().score(first_run.rows).collect()
    )


def test_training_cleans_before_relabelling_and_requires_labelled_rows(spark, tmp_path):
    registry = DetectorRegistry(spark, str(tmp_path))
    invalid_rows = [
        {"label": None},
        {"label": " nan"},
        {"protocol": None},
        {"src2dst_mean_ps": INFINITY},
    ]
    single_class_run = train_detector(
        create_flows_df(spark, [{}, *invalid_rows]), registry
    )
    assert [
        (row.label, row.anomaly_probability)
        for row in single_class_run.scored().collect()
    ] == [("BENIGN", 0.0)]
    with pytest.raises(NoTrainingRowsError):
        train_detector(create_flows_df(spark, invalid_rows), registry)
    with pytest.raises(MissingColumnsError, match="label"):
        train_detector(create_separable_flows_df(spark).drop("label"), registry)
    assert registry.history() == [single_class_run.detector]


def test_saved_detector_includes_application_index(spark, tmp_path, either_join):
    labelled_df = create_flows_df(
        spark, [{}] * 5 + [{"application_name": "IRC", "label": "Beacon"}] * 3
    )
    train_detector(
        labelled_df,
        DetectorRegistry(spark, str(tmp_path)),
        categorical=["application_name"],
    )
    new_flows_df = create_flows_df(
        spark, [{"application_name": name} for name in ("TLS", "IRC", "new", None)]
    ).drop("label")
    scored_by_id = index_by_key(
        DetectorRegistry(spark, str(tmp_path)).newest().score(new_flows_df), "flow_id"
    )
    actual = [
        (scored_by_id[n]["application_name_idx"], scored_by_id[n]["prediction"])
        for n in range(4)
    ]
    assert actual == [(0, "BENIGN"), (1, "ANOMALY"), (2, "ANOMALY"), (2, "ANOMALY")]


def test_evaluates_every_detector_in_long_history(spark):
    detectors = [
        replace(create_stump_detector("src2dst_packets", threshold=n), detector_id=n)
        for n in range(40)
    ]
    actual_df = evaluation.accuracy_by_detector(
        create_separable_flows_df(spark), detectors
    ).select("detector_id", "accuracy")
    assert_same_rows(
        actual_df,
        [{"detector_id": n, "accuracy": 1 - abs(n - 9) / 40} for n in range(40)],
    )


@pytest.mark.parametrize("centred", [False, True])
def test_imported_pipeline_matches_mllib_scores(spark, data_dir, tmp_path, centred):
    labelled_df = read_table(spark, data_dir, "labelled_flows")
    df = binarize_label(
        select_training_rows(labelled_df, ["flow_id", "application_name"])
    )
    stages = [
        StringIndexer(
            inputCols=["application_name"], outputCols=["app"], handleInvalid="keep"
        ),
        StringIndexer(
            inputCol="label",
            outputCol="target",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=["app", *FEATURES[: 3 if centred else None]], outputCol="raw"
        ),
        StandardScaler(inputCol="raw", outputCol="features", withMean=centred),
        DecisionTreeClassifier(labelCol="target"),
    ]
    model = Pipeline(stages=stages).fit(df.filter("flow_id % 2 = 0"))
    model.save(str(tmp_path / "model"))
    expected = [
        {
            "flow_id": row.flow_id,
            "application_name_idx": int(row.app),
            "anomaly_probability": row.probability[0],
        }
        for row in model.transform(df).select("flow_id", "app", "probability").collect()
    ]
    detector = import_pipeline(
        spark,
        str(tmp_path / "model"),
        DetectorRegistry(spark, str(tmp_path / "detectors")),
    )
    assert_same_rows(detector.score(df).select(list(expected[0])), expected)


def test_export_preserves_predictions_at_threshold_and_overwrites_only_exports(
    spark, tmp_path
):
    boundary_values = [0.3 + step * math.ulp(0.3) for step in range(-4, 5)]
    flows_df = create_flows_df(
        spark,
        [{"src2dst_mean_ps": value} for value in [*boundary_values, -1e308, 1e308]],
    )
    output_columns = ["flow_id", "anomaly_probability", "prediction"]
    for threshold, stddev in ((0.1, 3), (0, 0), (-1, 0)):
        detector = create_stump_detector("src2dst_mean_ps", threshold, stddev)
        export_detector(spark, detector, str(tmp_path / "export"))
        scored_df = score_with_export(flows_df, str(tmp_path / "export"))
        assert (
            scored_df.select(output_columns).collect()
            == detector.score(flows_df).select(output_columns).collect()
        )
    with pytest.raises(FileExistsError, match="left as it is"):
        export_detector(spark, detector, str(tmp_path))


def test_detector_with_application_index_round_trips_through_export(spark, tmp_path):
    labelled_df = create_flows_df(
        spark, [{}] * 5 + [{"application_name": "IRC", "label": "Beacon"}] * 3
    )
    registry = DetectorRegistry(spark, str(tmp_path / "detectors"))
    export_detector(
        spark,
        train_detector(labelled_df, registry, ["application_name"]).detector,
        str(tmp_path / "export"),
    )
    new_flows_df = create_flows_df(
        spark, [{"application_name": name} for name in ("TLS", "IRC", "new", None)]
    )
    imported_detector = import_pipeline(spark, str(tmp_path / "export"), registry)
    for scored_df in (
        score_with_export(new_flows_df, str(tmp_path / "export")),
        imported_detector.score(new_flows_df),
    ):
        assert [
            row.prediction[0] for row in scored_df.orderBy("flow_id").collect()
        ] == list("BAAA")


def test_detector_is_visible_before_effective_time_despite_slow_write(
    spark, tmp_path, monkeypatch
):
    original_overwrite = Folder.overwrite
    monkeypatch.setattr(
        Folder, "overwrite", lambda *args: (time.sleep(0.3), original_overwrite(*args))
    )
    registry = DetectorRegistry(spark, str(tmp_path))
    saved_detector = registry.save(
        create_stump_detector("protocol", 6), notice_seconds=0.2
    )
    assert time.time_ns() // 1000 < saved_detector.saved_at_us
    assert registry.history() == [saved_detector]


@pytest.mark.parametrize(
    ("query", "sources"),
    [
        (training.train_detector, ["labelled_flows"]),
        (training.train_detector_from_csv, [f"({CSV_SCAN_FLOWS_SQL})"]),
        (training.retrain_with_stream_labels, ["labelled_flows", DECODED_MESSAGES]),
    ],
)
def test_training_uses_all_valid_rows(spark, data_dir, query, sources):
    flows = collect_records(query(spark, data_dir))
    assert len(flows) == sum(
        count_rows(f"{source} WHERE {IS_VALID_FOR_TRAINING}", data_dir)
        for source in sources
    )
    assert_probabilities_match_leaf_frequencies(flows)
    assert_beats_baseline(flows)


def test_detector_with_application_feature_scores_unlabelled_flows(spark, data_dir):
    flows = collect_records(training.train_detector_with_application(spark, data_dir))
    train_flows = [flow for flow in flows if flow["table_name"] == "labelled_flows"]
    assert len(flows) - len(train_flows) == count_rows(
        f"flows WHERE {ALL_FINITE}", data_dir
    )
    known_application_count = len(
        {flow["application_name"] for flow in run_sql(TRAINING_FLOWS, data_dir)}
        - {None}
    )
    assert (
        max(flow["application_name_idx"] for flow in flows) == known_application_count
    )
    assert_probabilities_match_leaf_frequencies(train_flows)
    assert_beats_baseline(train_flows)


def test_tree_fits_train_split_and_generalizes_to_test_split(spark, data_dir):
    flows = collect_records(training.tree_classify(spark, data_dir))
    assert len(flows) == count_rows(f"labelled_flows WHERE {ALL_FINITE}", data_dir)
    assert_probabilities_match_leaf_frequencies(
        [flow for flow in flows if flow["split"] == "train"]
    )
    assert_beats_baseline([flow for flow in flows if flow["split"] == "test"])


def test_classifies_attack_types_on_test_split(spark, data_dir):
    flows = collect_records(training.tree_classify_attack_types(spark, data_dir))
    leaves = defaultdict(list)
    for flow in flows:
        if flow["split"] == "train":
            leaves[flow["prediction"], flow["probability"]].append(
                flow["label"] == flow["prediction"]
            )
    assert all(
        np.mean(matches) == pytest.approx(probability)
        for (_, probability), matches in leaves.items()
    )
    assert_beats_baseline([flow for flow in flows if flow["split"] == "test"])


def test_attack_classifier_preserves_empty_and_special_character_labels(spark):
    flows_df = create_separable_flows_df(
        spark, attack="it's ${system:user.name} \\ \\% \n 測", normal=""
    )
    assert all(
        row.prediction == row.label
        for row in AttackClassifier.fit(flows_df).classify(flows_df).collect()
    )


def test_tree_split_rules_reproduce_node_row_counts(spark, data_dir):
    nodes = index_by_key(training.detector_tree_nodes(spark, data_dir), "path")
    row_counts = Counter()
    for flow in run_sql(TRAINING_FLOWS, data_dir):
        path = "T"
        while True:
            row_counts[path, flow["label"] == "BENIGN"] += 1
            if nodes[path]["feature"] is None:
                break
            path += (
                "L" if flow[nodes[path]["feature"]] <= nodes[path]["threshold"] else "R"
            )
    assert len(nodes) > 1
    for path, node in nodes.items():
        assert (node["benign_rows"], node["anomaly_rows"]) == (
            row_counts[path, True],
            row_counts[path, False],
        )


def test_gmm_separates_two_clusters_and_assigns_extreme_outliers(spark):
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(0, 1, (700, 2)), rng.normal(12, 2, (300, 2))])
    df = create_local_dataframe(spark, points.tolist(), "x double, y double")
    mixture = Mixture.fit(df, ["x", "y"])
    assert mixture.weights == pytest.approx([0.7, 0.3], abs=0.01)
    assert [row.component for row in mixture.assign(df).collect()] == [0] * 700 + [
        1
    ] * 300
    outlier = mixture.assign(
        create_local_dataframe(spark, [(900.0, 900.0)], "x double, y double")
    ).first()
    assert (outlier.component, outlier.probability) == (1, 1.0)


@pytest.mark.parametrize("count", [1, 30])
def test_gmm_handles_identical_points(spark, count):
    df = spark.range(count).selectExpr("2D AS x", "0D AS y")
    assignments = Mixture.fit(df, ["x", "y"]).assign(df).collect()
    assert all(
        row.component == 0 and np.isfinite(row.log_likelihood) for row in assignments
    )


def test_gmm_on_pca_features_matches_data_moments_and_beats_single_gaussian(
    spark, data_dir
):
    points = np.array(
        features.preprocess_flows(spark, data_dir).select("pc1", "pc2", "pc3").collect()
    )

    def log_density(mean, covariance):
        distances = np.einsum(
            "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
        )
        return -(distances + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2

    rows = [
        row
        for _, row in sorted(
            index_by_key(training.gmm_fit_reduced(spark, data_dir), "component").items()
        )
    ]
    weights = np.array([row["weight"] for row in rows])
    means = np.array([[row[f"mean{i}"] for i in "123"] for row in rows])
    covariances = np.array(
        [
            [[row[f"cov{min(i, j)}{max(i, j)}"] for j in "123"] for i in "123"]
            for row in rows
        ]
    )
    joint_log_probs = np.log(weights)[:, None] + np.array(
        list(map(log_density, means, covariances))
    )

    assert weights[0] >= weights[1] > 0
    assert np.linalg.eigvalsh(covariances).min() > 0
    assert weights @ means == pytest.approx(points.mean(axis=0), abs=1e-3)
    total_covariance = np.tensordot(weights, covariances, 1) + np.cov(
        means.T, aweights=weights, bias=True
    )
    assert total_covariance == pytest.approx(np.cov(points.T, bias=True), abs=1e-3)
    assert [row["flow_count"] for row in rows] == np.bincount(
        joint_log_probs.argmax(axis=0)
    ).tolist()
    assert rows[0]["mean_log_likelihood"] == pytest.approx(
        np.logaddexp(*joint_log_probs).mean()
    )
    assert (
        rows[0]["mean_log_likelihood"]
        > log_density(points.mean(axis=0), np.cov(points.T, bias=True)).mean() + 0.1
    )


def test_comparison_evaluates_both_models_on_same_test_split(spark, data_dir):
    metrics = index_by_key(training.compare_models(spark, data_dir), "model")
    test_flows = [
        flow
        for flow in collect_records(training.tree_classify(spark, data_dir))
        if flow["split"] == "test"
    ]
    assignments = index_by_key(training.gmm_cluster(spark, data_dir), "flow_id")
    assert set(assignments) == {flow["flow_id"] for flow in test_flows}
    for row in metrics.values():
        assert (
            row["test_rows"] == row["kept_rows"] - row["train_rows"] == len(test_flows)
        )
    matches = [flow["label"] == flow["prediction"] for flow in test_flows]
    assert metrics["tree"]["accuracy"] == pytest.approx(np.mean(matches))
    comparison = ModelComparison(read_table(spark, data_dir, "labelled_flows"))
    train_flows = collect_records(
        comparison.mixture.assign(comparison.rows.filter("split = 'train'"))
    )

    def compute_accuracy(flows, benign_component):
        return np.mean(
            [
                (flow["component"] == benign_component) == (flow["label"] == "BENIGN")
                for flow in flows
            ]
        )

    best_benign_component = max(
        (0, 1), key=lambda component: compute_accuracy(train_flows, component)
    )
    assert metrics["gmm"]["accuracy"] == pytest.approx(
        compute_accuracy(assignments.values(), best_benign_component)
    )
    gmm_metrics = index_by_key(comparison.scores(), "model")["gmm"]
    assert gmm_metrics["unnamed_accuracy"] == pytest.approx(
        compute_accuracy(assignments.values(), 0)
    )


def test_comparison_reports_both_models_when_test_split_is_empty(spark):
    metrics_df = ModelComparison(
        create_separable_flows_df(spark), train_share=0.9999
    ).scores()
    actual = metrics_df.select(
        "model", "test_rows", "benign_as_benign", "accuracy"
    ).collect()
    assert sorted(actual) == [("gmm", 0, 0, None), ("tree", 0, 0, None)]


def test_clusters_are_mapped_to_classes_using_training_labels(spark):
    sizes = [*range(100, 160), *range(10_000, 10_020)]
    for small_label, large_label in (("BENIGN", "Beacon"), ("Beacon", "BENIGN")):
        flows_df = create_flows_df(
            spark,
            [
                {"src2dst_bytes": n, "label": small_label if n < 1000 else large_label}
                for n in sizes
            ],
        )
        assert (
            index_by_key(ModelComparison(flows_df).scores(), "model")["gmm"]["accuracy"]
            == 1
        )


def test_comparison_fits_only_gmm_without_labels(spark):
    reports = ModelComparison(create_separable_flows_df(spark).drop("label")).reports()
    assert list(reports) == ["Test flows per cluster"]
    assert sum(
        row.percent for row in reports["Test flows per cluster"].collect()
    ) == pytest.approx(100)
