import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from flowlens.models.registry import DetectorRegistry
from flowlens.operators.flows import FlowMeter
from flowlens.operators.side_tables import SMALL_BYTES_SETTING
from flowlens.plans import streams
from flowlens.plans.flows_sql import flow_records_sql
from flowlens.plans.inputs import read_table
from flowlens.session import temporary_conf
from flowlens.sources.snapshots import SnapshotStore
from flowlens.sources.storage import get_working_folder
from flowlens.sources.tables import append_part, read_parts
from flowlens.sources.topics import LATEST, FolderTopic
from flowlens.streaming import landing, monitoring, scoring
from flowlens.streaming.flows import FlowStream, read_packet_stream, create_table_sink
from flowlens.streaming.sinks import ConsoleSink, FileSink, Schedule, SummaryTable
from tests.support import (
    assert_same_rows,
    index_by_key,
    create_messages_df,
    collect_records,
    run_sql,
    create_stump_detector,
)
from tests.traffic import (
    SHORT_LIMITS,
    expected_flows,
    create_packet,
    create_packets_df,
    generate_packets,
)

LATENESS_MS = 40
QUIET = '{"src2dst_packets": 1}'
NOISY = '{"src2dst_packets": 99}'


class StreamingJobPaths:
    """Directories and helpers for a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.source = str(base_dir / "source")
        self.output = str(base_dir / "output")
        self.topic = FolderTopic(self.source)
        self.registry = DetectorRegistry(spark, str(base_dir / "models"))
        self.schedule = Schedule(str(base_dir / "checkpoint"), interval=None)
        self._sent = 0

    def send(self, *values, at_us=0):
        append_part(
            create_messages_df(self.spark, values, self._sent, at_us),
            self.source,
            f"from-{self._sent}",
        )
        self._sent += len(values)

    def capture(self, packets):
        append_part(
            create_packets_df(self.spark, packets).coalesce(1),
            self.source,
            f"from-{self._sent}",
        )
        self._sent += len(packets)

    def flow_stream(self, files_per_batch=None):
        packets_df = read_packet_stream(self.spark, self.source, files_per_batch)
        meter = FlowMeter(SHORT_LIMITS, application=True)
        return FlowStream(
            packets_df,
            create_table_sink(self.output),
            self.schedule,
            meter,
            LATENESS_MS,
        )

    def score(self, sink=None, **options):
        sink = sink or FileSink(self.output)
        return scoring.score_stream(
            self.spark, self.topic, self.registry, sink, self.schedule, **options
        )


@pytest.fixture
def job(spark, tmp_path):
    return StreamingJobPaths(spark, tmp_path)


def test_flow_stream_emits_incrementally_and_matches_reference(spark, job):
    packets = sorted(generate_packets(seed=4), key=lambda packet: packet["received_at"])
    on_time_packets = [
        packet
        for packet in packets
        if packet["received_at"] <= (packet["ts_ms"] + LATENESS_MS) * 1000
    ]
    flow_counts = [0]
    for offset in range(0, len(packets), 450):
        job.capture(packets[offset : offset + 450])
        job.flow_stream().start().awaitTermination()
        flow_counts.append(read_parts(spark, job.output).count())
    assert flow_counts == sorted(set(flow_counts))
    for _ in range(2):
        job.flow_stream().run_to_end()
    assert_same_rows(
        read_parts(spark, job.output), expected_flows(on_time_packets, SHORT_LIMITS)
    )
    assert job.flow_stream().late_packets == len(packets) - len(on_time_packets)


def test_multi_batch_backlog_matches_reference_and_cleans_up_temp_dirs(spark, job):
    packets = sorted(
        generate_packets(seed=6, count=600), key=lambda packet: packet["received_at"]
    )
    for offset in range(0, len(packets), 250):
        job.capture(packets[offset : offset + 250])
    initial_dir_count = get_working_folder(spark).count("*")
    with temporary_conf(spark, SMALL_BYTES_SETTING, -1):
        job.flow_stream(files_per_batch=1).run_to_end()
    on_time_packets = [
        packet
        for packet in packets
        if packet["received_at"] <= (packet["ts_ms"] + LATENESS_MS) * 1000
    ]
    assert_same_rows(
        read_parts(spark, job.output), expected_flows(on_time_packets, SHORT_LIMITS)
    )
    assert (
        len(
            {
                path.rsplit("/", 2)[1]
                for path in read_parts(spark, job.output).inputFiles()
            }
        )
        == 4
    )
    assert get_working_folder(spark).count("*") == initial_dir_count


def test_crash_between_write_and_commit_does_not_duplicate_flows(
    spark, job, monkeypatch
):
    packets = [create_packet(1, 0), create_packet(2, 500), create_packet(3, 510)]
    job.capture(packets)
    original_commit = SnapshotStore.commit

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(SnapshotStore, "commit", lambda *_: 1 / 0)
        job.flow_stream().start().awaitTermination()
    assert list(index_by_key(read_parts(spark, job.output), "flow_id")) == [1]

    def fail_after_closing(self, *args):
        return (
            1 / 0
            if (self.latest() or {}).get("is_closing")
            else original_commit(self, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotStore, "commit", fail_after_closing)
        job.flow_stream().run_to_end()

    job.capture([create_packet(4, 9000)])
    job.flow_stream().run_to_end()
    assert_same_rows(
        read_parts(spark, job.output),
        expected_flows([*packets, create_packet(4, 9000)], SHORT_LIMITS),
    )


def test_live_flows_are_published_without_statistics(spark, data_dir):
    published = collect_records(
        streams.stream_publish_live_flows(spark, data_dir, deliveries=2)
    )
    for message in published:
        assert json.loads(message.pop("value")) == message
    on_time_sql = (
        "(SELECT * FROM packets WHERE epoch_ms(received_at) - ts_ms <= 600000)"
    )
    assert_same_rows(
        published,
        run_sql(
            f"SELECT {', '.join(published[0])} FROM ({flow_records_sql(on_time_sql)})",
            data_dir,
        ),
    )


def test_scorer_fails_to_start_without_model(job):
    with pytest.raises(FileNotFoundError, match="no detector"):
        job.score()


def test_running_scorer_processes_new_messages_on_each_trigger(spark, job):
    job.registry.save(create_stump_detector("src2dst_packets", threshold=10))
    job.schedule = replace(job.schedule, interval="100 milliseconds")
    query = job.score()
    try:
        for value in (QUIET, NOISY):
            job.send(value)
            query.processAllAvailable()
    finally:
        query.stop()
    verdicts = (
        scoring.read_verdicts(spark, job.output)
        .select("message_id", "prediction")
        .collect()
    )
    assert sorted(verdicts) == [(0, "BENIGN"), (1, "ANOMALY")]


def test_start_from_latest_skips_backlog_only_on_first_run(spark, job):
    job.registry.save(create_stump_detector("src2dst_packets", threshold=10))
    for at_us in range(3):
        job.send(NOISY, at_us=at_us)
        job.score(start=LATEST).awaitTermination()
    assert sorted(
        index_by_key(scoring.read_verdicts(spark, job.output), "message_id")
    ) == [1, 2]


@pytest.mark.parametrize("name", ["plain", "with space+plus%25"])
def test_messages_sent_after_subscribing_are_scored_regardless_of_timestamp(
    spark, tmp_path, name
):
    job = StreamingJobPaths(spark, tmp_path)
    job.registry.save(create_stump_detector("src2dst_packets", threshold=10))
    append_part(
        create_messages_df(spark, [NOISY], first_id=-1, at_us=5), job.source, name
    )
    job.score(start=LATEST).awaitTermination()
    for at_us in (5, 4):
        job.send(NOISY, at_us=at_us)
        job.score(start=LATEST).awaitTermination()
    assert sorted(
        index_by_key(scoring.read_verdicts(spark, job.output), "message_id")
    ) == [0, 1]


def test_console_sink_prints_all_verdicts_without_truncation(job, capsys):
    job.registry.save(create_stump_detector("src2dst_packets", threshold=10))
    job.send(*[json.dumps({"src2dst_packets": 99, "Label": "long " * 30})] * 52)
    job.score(ConsoleSink()).awaitTermination()
    stdout = capsys.readouterr().out
    assert stdout.count("long " * 30) == stdout.count("ANOMALY") == 52


def test_running_scorer_loads_newly_saved_detectors(spark, job):
    schedule = replace(job.schedule, interval="100 milliseconds")
    query = scoring.score_stream_with_rollover(
        spark, job.topic, job.registry, job.output, schedule
    )
    try:
        for threshold in (None, 10, 1000):
            saved_at_us = (
                job.registry.save(
                    create_stump_detector("src2dst_packets", threshold)
                ).saved_at_us
                if threshold
                else 0
            )
            job.send(NOISY, at_us=saved_at_us)
            query.processAllAvailable()
    finally:
        query.stop()
    verdicts_df = scoring.read_rollover_verdicts(spark, job.output).select(
        "message_id", "detector_id", "prediction"
    )
    assert sorted(verdicts_df.collect()) == [
        (0, None, None),
        (1, 1, "ANOMALY"),
        (2, 2, "BENIGN"),
    ]


def test_scoring_uses_latest_detector_as_of_append_time(spark):
    detectors = [
        replace(
            create_stump_detector("src2dst_packets", 0),
            detector_id=n,
            saved_at_us=n // 2 + 1,
        )
        for n in range(40)
    ]
    messages_df = create_messages_df(spark, [NOISY] * 23).selectExpr(
        "* EXCEPT (appended_at)", "timestamp_micros(message_id) AS appended_at"
    )
    verdicts = (
        scoring.score_as_of_append_time(messages_df, detectors)
        .select("message_id", "detector_id")
        .collect()
    )
    assert sorted(verdicts) == [
        (0, None),
        *((n, min(2 * n - 1, 39)) for n in range(1, 23)),
    ]


def test_quarantine_preserves_raw_bytes_of_corrupt_messages(spark, job):
    # The first two messages are corrupted on purpose.
    job.send(b"\xc3(\xff", None, NOISY)
    landing.archive_flows(spark, job.topic, job.output, job.schedule).awaitTermination()
    archive_df = landing.read_archive(spark, job.output).select(
        "message_id", "output", "value", "src2dst_packets"
    )
    assert sorted(archive_df.collect()) == [
        (0, "quarantine", b"\xc3(\xff", None),
        (1, "quarantine", None, None),
        (2, "archive", None, 99),
    ]


def test_very_late_message_updates_existing_window(spark, job):
    table = SummaryTable(spark, job.output)
    monitor = monitoring.verdict_counts(create_stump_detector("src2dst_packets", 10))
    one_year_us = 365 * 86_400 * 10**6
    for value, at_us in ((QUIET, 0), (QUIET, one_year_us), (NOISY, 299_999_999)):
        job.send(value, at_us=at_us)
        monitor.start(spark, job.topic, table, job.schedule).awaitTermination()
    windows = (
        table.read()
        .orderBy("window_start")
        .select("message_count", "anomaly_count")
        .collect()
    )
    assert windows == [(2, 1), (1, 0)]


def test_newly_trained_detector_meets_error_bound_on_labelled_messages(spark, data_dir):
    verdicts = index_by_key(
        streams.train_then_stream_score(spark, data_dir, deliveries=2), "message_id"
    ).values()
    assert len(verdicts) == read_table(spark, data_dir, "flow_messages").count()
    eval_verdicts = [
        verdict
        for verdict in verdicts
        if verdict["n_filled"] == 0 and verdict["label"] != "unknown"
    ]
    error_count = sum(
        (verdict["label"] == "BENIGN") != (verdict["prediction"] == "BENIGN")
        for verdict in eval_verdicts
    )
    assert (
        error_count
        <= sum(verdict["label"] != "BENIGN" for verdict in eval_verdicts) / 2
    )
