"""End-to-end tests that chain jobs through the CLI."""

import csv
import json

import pytest

from flowlens.cli import main
from flowlens.schema import FEATURES
from flowlens.sources.tables import append_part, read_parts
from flowlens.sources.topics import FolderTopic
from flowlens.streaming.sinks import SummaryTable
from tests.support import create_flows_df, create_messages_df
from tests.traffic import ethernet, ipv4, pcap, tcp


def run(*arguments):
    main([str(argument) for argument in arguments])


@pytest.fixture
def captures(tmp_path):
    """Return a directory with a pcap of six flows (one to six packets each) and a non-capture file."""
    capture_dir = tmp_path / "captures"
    capture_dir.mkdir()
    frames = [
        ethernet(ipv4(6, tcp(50_000 + flow, (22, 443)[flow % 2])))
        for flow in range(1, 7)
        for _ in range(flow)
    ]
    (capture_dir / "office.pcap").write_bytes(pcap(frames))
    (capture_dir / "readme.txt").write_text("not a capture")
    return capture_dir


@pytest.fixture(scope="module")
def labelled(tmp_path_factory):
    """Return the path of a CSV file that labels flows with more than three packets as attacks."""
    path = tmp_path_factory.mktemp("labelled") / "flows.csv"
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, [*FEATURES, "Label"], restval=0)
        writer.writeheader()
        writer.writerows(
            {"src2dst_packets": n % 8, "Label": "BENIGN" if n % 8 <= 3 else "Flood"}
            for n in range(80)
        )
    return path


@pytest.fixture(scope="module")
def model(spark, labelled, tmp_path_factory):
    path = tmp_path_factory.mktemp("model")
    run("train", labelled, path)
    return path


def test_captures_are_collected_preprocessed_and_scored(
    spark, captures, model, tmp_path, capsys
):
    run("collect", captures, tmp_path / "flows", "--server-names")
    run("preprocess", tmp_path / "flows", tmp_path / "reduced")
    reduced_df = spark.read.parquet(str(tmp_path / "reduced"))
    assert dict(reduced_df.groupBy("application_name").count().collect()) == {
        "SSH": 3,
        "TLS": 3,
    }
    assert {"pc3", "src2dst_bytes_scaled"} <= set(reduced_df.columns)
    assert "Flows per application" in capsys.readouterr().out
    run("profile", tmp_path / "flows")
    assert "src2dst_bytes_scaled" in capsys.readouterr().out

    run("score", tmp_path / "flows", model, tmp_path / "scored")
    assert (
        spark.read.parquet(str(tmp_path / "scored"))
        .filter("prediction = 'ANOMALY'")
        .count()
        == 3
    )
    run(
        "export",
        tmp_path / "scored",
        tmp_path / "short",
        "--columns",
        "dst_port",
        "prediction",
        "--no-header",
    )
    assert (
        spark.read.text(str(tmp_path / "short")).filter("value = '22,ANOMALY'").count()
        == 2
    )

    run("screen", captures, model, tmp_path / "screened")
    summary_df = spark.read.parquet(str(tmp_path / "screened")).select(
        "flow_count", "anomaly_count"
    )
    assert sorted(summary_df.collect()) == [(0, 0), (6, 3)]


def test_models_are_compared_trained_and_evaluated_from_csv(
    spark, labelled, tmp_path, capsys
):
    run("compare", labelled)
    run("inspect-csv", labelled.parent, tmp_path / "inspection")
    run("load-csv", labelled.parent, tmp_path / "typed")
    run("train-mixed-csv", labelled.parent, tmp_path / "model")
    run("evaluate", tmp_path / "typed", tmp_path / "model", "--format", "parquet")
    stdout = capsys.readouterr().out
    assert all(
        title in stdout
        for title in ("after relabelling", "|gmm", "|tree", "Lines per file", "|Flood")
    )


def test_published_captures_feed_scoring_monitoring_archiving_and_retraining(
    spark, captures, labelled, model, tmp_path
):
    topic = tmp_path / "topic"

    def run_consumer(name, *command):
        run(*command, tmp_path / name, tmp_path / f"{name}-checkpoint", "--once")
        return str(tmp_path / name)

    run("publish", captures, topic)
    predictions_path = run_consumer(
        "verdicts", "stream-score", "--start", "earliest", topic, model
    )
    assert (
        spark.read.parquet(predictions_path).filter("prediction = 'ANOMALY'").count()
        == 3
    )
    rollover_path = run_consumer(
        "rolled", "stream-rollover", "--start", "earliest", topic, model
    )
    assert (
        read_parts(spark, rollover_path).filter("prediction = 'ANOMALY'").count() == 3
    )
    counts_df = SummaryTable(
        spark, run_consumer("counts", "monitor", "--model", model, "verdicts", topic)
    ).read()
    assert counts_df.select("message_count", "anomaly_count").collect() == [(6, 3)]

    run("fit-projection", labelled, tmp_path / "projection")
    assert (
        spark.read.parquet(
            run_consumer("projected", "stream-project", topic, tmp_path / "projection")
        ).count()
        == 6
    )
    run(
        "retrain",
        labelled,
        run_consumer("archive", "archive", topic),
        tmp_path / "retrained",
    )
    assert spark.read.parquet(str(tmp_path / "retrained")).count() == 1


@pytest.mark.parametrize("keep_at", [None, "elsewhere"])
def test_console_sink_stores_all_predictions_and_prints_preview(
    spark, model, tmp_path, capsys, keep_at
):
    topic = tmp_path / "topic"
    output_path = tmp_path / (keep_at or "checkpoint/console")
    append_part(
        create_messages_df(spark, ['{"src2dst_packets": 99}'] * 52),
        str(topic),
        "backlog",
    )
    options = [
        "--start",
        "earliest",
        "--once",
        *(["--keep-at", output_path] if keep_at else []),
    ]
    run("stream-score", topic, model, "console", tmp_path / "checkpoint", *options)
    stdout = capsys.readouterr().out
    assert (
        f"20 of 52 rows; all are in {output_path}" in stdout
        and stdout.count("ANOMALY") == 20
    )
    assert sorted(
        row.message_id for row in read_parts(spark, str(output_path)).collect()
    ) == list(range(52))


def test_future_timestamp_does_not_mark_next_capture_as_late(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    frame = ethernet(ipv4(6, tcp(50_000, 443)))
    for mode, seconds in (
        ("--once", [1000, 2**31, 1001]),
        ("--end", range(1002, 1052)),
    ):
        (tmp_path / "in" / f"{mode[2:]}.pcap").write_bytes(
            pcap([frame] * len(seconds), seconds=seconds)
        )
        run(
            "stream-decode",
            tmp_path / "in",
            tmp_path / "packets",
            tmp_path / "decode-checkpoint",
            "--once",
        )
        run(
            "stream-flows",
            tmp_path / "packets",
            tmp_path / "flows",
            tmp_path / "flows-checkpoint",
            mode,
            "--as-table",
        )
    assert sorted(
        flow.src2dst_packets
        for flow in read_parts(spark, str(tmp_path / "flows")).collect()
    ) == [1, 52]
    assert capsys.readouterr().out.count("Late packets so far: 0") == 2


def test_saved_reports_and_profile_output_are_not_truncated(spark, tmp_path, capsys):
    flows_df = create_flows_df(
        spark,
        [{"application_name": f"app-{n}", "src2dst_bytes": n} for n in range(150)],
    )
    flows_df.write.parquet(str(tmp_path / "flows"))
    run("preprocess", tmp_path / "flows", tmp_path / "reduced", "--format", "parquet")
    assert (
        spark.read.parquet(
            str(tmp_path / "reduced" / "_reports" / "flows-per-application")
        ).count()
        == 150
    )
    assert "20 of 150 rows" in capsys.readouterr().out
    run("profile", tmp_path / "flows", "--format", "parquet")
    assert capsys.readouterr().out.count("|app-") == 150


def test_models_round_trip_through_mllib(spark, model, tmp_path, capsys):
    run("export-models", model, tmp_path / "exports")
    run("import-model", tmp_path / "exports" / "detector-1", tmp_path / "imported")
    assert "|T|src2dst_packets|3." in capsys.readouterr().out


def test_missing_model_exits_with_clear_error(spark, labelled, tmp_path):
    with pytest.raises(SystemExit, match="flowlens score: no detector has been saved"):
        run("score", labelled, tmp_path / "nowhere", tmp_path / "scored")


def test_records_are_ingested(spark, tmp_path):
    FolderTopic(str(tmp_path / "topic")).publish(
        create_messages_df(spark, ['{"id": 4, "value": "four"}']), "first"
    )
    run(
        "ingest",
        tmp_path / "topic",
        tmp_path / "records",
        tmp_path / "checkpoint",
        "--once",
    )
    assert spark.read.json(str(tmp_path / "records")).select(
        "id", "value"
    ).collect() == [(4, "four")]
