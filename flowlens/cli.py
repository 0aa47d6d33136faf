"""Command-line interface with one subcommand per job. Paths can be any URI that Spark can access."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs import collect, exchange, train
from flowlens.jobs.compare import ModelComparison
from flowlens.jobs.flow_table import FlowTable
from flowlens.jobs.load_csv import load_csv_lines
from flowlens.jobs.preprocess import Preprocessing, profile
from flowlens.jobs.score import score_flows, screen_captures
from flowlens.models import evaluation
from flowlens.models.components import Projection
from flowlens.models.registry import DetectorRegistry
from flowlens.models.scaler import NoTrainingRowsError
from flowlens.models.tree import TreeSettings
from flowlens.operators.application_rules import ApplicationRules
from flowlens.operators.cleaning import finite_rows
from flowlens.operators.columns import MissingColumnsError, select_strict
from flowlens.operators.csv_lines import assign_roles, check_headers, infer_schemas
from flowlens.operators.flows import FlowMeter
from flowlens.operators.sampling import DEFAULT_SEED
from flowlens.operators.sessions import FlowLimits
from flowlens.schema import FEATURES
from flowlens.session import create_session
from flowlens.sources.captures import read_capture_files
from flowlens.sources.csv_files import read_lines, write_csv
from flowlens.sources.csv_folders import CsvFolder
from flowlens.sources.flow_files import FORMATS, read_flows
from flowlens.sources.reports import print_preview, print_rows, write_reports
from flowlens.sources.snapshots import SnapshotStore
from flowlens.sources.storage import scratch_folder
from flowlens.sources.tables import read_parts, write_table
from flowlens.sources.topics import LATEST, STARTING_OFFSETS, Topic, open_topic
from flowlens.streaming import landing, monitoring, scoring
from flowlens.streaming.captures import CaptureCollector, decode_captures
from flowlens.streaming.flows import (
    DEFAULT_LATENESS_MS,
    FlowStream,
    read_packet_stream,
    create_table_sink,
    create_topic_sink,
)
from flowlens.streaming.sinks import (
    DEFAULT_INTERVAL,
    ConsoleSink,
    FileSink,
    Schedule,
    Sink,
    SummaryTable,
)

Arguments = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[Option]]
] = {}


def _option(*names: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


def _schedule_options(default_interval: str) -> tuple[Option, ...]:
    return (
        _option(
            "checkpoint", help="the folder from which the job resumes after a stop"
        ),
        _option(
            "--interval",
            default=default_interval,
            help="time between batches (default: %(default)s)",
        ),
        _option(
            "--once", action="store_true", help="work off what has arrived and stop"
        ),
        _option(
            "--files-per-batch",
            type=int,
            help="work off a folder's backlog in batches of this many files",
        ),
    )


def _command(name: str, *options: Option):
    def register(handler):
        _COMMANDS[name] = (handler, options)
        return handler

    return register


_CAPTURES = _option("captures", help="a pcap file, or a folder of them")
_CSV_FILES = _option("files", help="a folder of CSV files, each with its own header")
_PACKETS = _option("packets", help="Parquet files of decoded packets")
_OUTPUT = _option("output", help="the folder to write")
_MODEL = _option("model", help="the folder of saved models")
_TOPIC = _option(
    "topic", help="kafka://host:9092/name, or a folder that stands for a topic"
)
_SINK = (
    _option(
        "sink",
        help="a folder for Parquet files, or 'console', which stores all rows and prints a preview",
    ),
    _option(
        "--keep-at",
        metavar="FOLDER",
        help="with 'console': where rows are stored (default: CHECKPOINT/console)",
    ),
)
_REPORTS = _option(
    "--reports",
    metavar="FOLDER",
    help="write the reports here as tables instead of printing them",
)
_START = _option(
    "--start",
    choices=STARTING_OFFSETS,
    default=LATEST,
    help="where the very first run begins",
)
_SEED = _option("--seed", type=int, default=DEFAULT_SEED)
_FLOWS = (
    _option(
        "flows", help="flow records: CSV files, each with a header, or a Parquet table"
    ),
    _option(
        "--format",
        choices=FORMATS,
        default="csv",
        help="csv has one record per line (default: %(default)s)",
    ),
    _option(
        "--quarantine",
        metavar="FOLDER",
        help="keep the malformed CSV lines here; they are always counted",
    ),
)
_LIMITS = (
    _option(
        "--idle-ms",
        type=int,
        default=FlowLimits.idle_ms,
        help="a longer pause ends a flow",
    ),
    _option(
        "--active-ms",
        type=int,
        default=FlowLimits.active_ms,
        help="a busy connection is cut this often",
    ),
    _option(
        "--slice-ms",
        type=int,
        default=FlowLimits.slice_ms,
        help="how much of a connection one task sorts",
    ),
)
_METER = (
    *_LIMITS,
    _option(
        "--statistics",
        action="store_true",
        help="all 42 features instead of the six basic ones",
    ),
)
_TREE = (
    _option(
        "--categorical",
        nargs="*",
        default=[],
        metavar="COLUMN",
        help="text columns to use as well",
    ),
    _option("--max-depth", type=int, default=TreeSettings.max_depth),
    _option("--max-bins", type=int, default=TreeSettings.max_bins),
    _SEED,
)
_SCHEDULE = _schedule_options(DEFAULT_INTERVAL)


@_command(
    "collect",
    _CAPTURES,
    _OUTPUT,
    *_LIMITS,
    _option(
        "--rules",
        metavar="TABLE",
        help="a Parquet table of application rules instead of the built-in ones",
    ),
    _option(
        "--server-names",
        action="store_true",
        help="add each flow's requested server name and user agent",
    ),
)
def _collect(spark: SparkSession, args: Arguments) -> None:
    """Turn capture files into flow records and export them as CSV."""
    captures = read_capture_files(spark, args.captures)
    rules = ApplicationRules.of(spark.read.parquet(args.rules)) if args.rules else None
    flows = collect.extract_flows(
        captures, _build_flow_limits(args), application=True, rules=rules
    )
    if args.server_names:
        flows = flows.join(
            collect.capture_server_names(captures, _build_flow_limits(args)),
            ["capture_id", "first_frame_no"],
        )
    print_rows(
        f"The first flows of {args.output}",
        collect.export_csv(flows, args.output).limit(5),
    )


@_command("decode", _CAPTURES, _OUTPUT)
def _decode(spark: SparkSession, args: Arguments) -> None:
    """Decode capture files into a new table of packets."""
    write_table(
        collect.extract_packets(read_capture_files(spark, args.captures)), args.output
    )


@_command("screen", _CAPTURES, _MODEL, _OUTPUT, *_LIMITS)
def _screen(spark: SparkSession, args: Arguments) -> None:
    """Count the anomalous flows of each capture file."""
    detector = DetectorRegistry(spark, args.model).newest()
    write_table(
        screen_captures(
            read_capture_files(spark, args.captures), detector, _build_flow_limits(args)
        ),
        args.output,
    )


@_command(
    "merge-packets",
    _PACKETS,
    _option("table", help="the folder of the flow table"),
    *_METER,
)
def _merge_packets(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of packets, however late, into a stored flow table."""
    FlowTable(spark, args.table, _meter(args)).merge(read_parts(spark, args.packets))


@_command(
    "outdated",
    _option(
        "table", help="a flow table, a monitor's table, or open-flows in a checkpoint"
    ),
)
def _list_outdated(spark: SparkSession, args: Arguments) -> None:
    """List, one per line, what earlier runs left behind and is safe to remove."""
    for path in SnapshotStore(spark, args.table).outdated():
        print(path)


@_command(
    "export",
    _option("table", help="a Parquet table"),
    _OUTPUT,
    _option("--columns", nargs="+", metavar="COLUMN"),
    _option("--no-header", action="store_true"),
)
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a table as CSV in place of an earlier export."""
    df = spark.read.parquet(args.table)
    write_csv(
        select_strict(df, args.columns or df.columns),
        args.output,
        header=not args.no_header,
    )


@_command("inspect-csv", _CSV_FILES, _OUTPUT)
def _inspect_csv(spark: SparkSession, args: Arguments) -> None:
    """Check each CSV file's header, and infer the type and role of its columns."""
    lines = read_lines(spark, args.files)
    file_names = lines.select("file_id", "file_name").distinct()
    reports = {
        "Files": check_headers(lines),
        "Columns": assign_roles(infer_schemas(lines)),
    }
    _output_reports(
        {
            title: file_names.join(report, "file_id")
            for title, report in reports.items()
        },
        args.output,
    )


@_command("load-csv", _CSV_FILES, _OUTPUT)
def _load_csv(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files of differing layouts into a new table of inferred types, accounting for every line."""
    result = CsvFolder.load(spark, args.files, scratch_folder(spark, "csv"))
    write_table(result.kept.select("record.*"), args.output)
    _output_reports(
        {"Lines per file": result.files, "Malformed lines": result.quarantine},
        f"{args.output}/_reports",
    )


@_command("profile", *_FLOWS, _REPORTS)
def _profile(spark: SparkSession, args: Arguments) -> None:
    """Show the missing values of each column, the application mix, and box plots of the volume features."""
    _output_reports(profile(_read_input_flows(spark, args)), args.reports)


@_command("preprocess", *_FLOWS, _OUTPUT)
def _preprocess(spark: SparkSession, args: Arguments) -> None:
    """Clean, encode and scale flows, and write them with their three principal components and their reports."""
    preprocessing = Preprocessing(_read_input_flows(spark, args))
    write_table(preprocessing.reduced(with_scaled=True), args.output)
    _output_reports(preprocessing.reports(), f"{args.output}/_reports")


@_command("compare", *_FLOWS, _SEED, _REPORTS)
def _compare(spark: SparkSession, args: Arguments) -> None:
    """Compare a Gaussian mixture and a decision tree on held-out flows."""
    _output_reports(
        ModelComparison(_read_input_flows(spark, args), seed=args.seed).reports(),
        args.reports,
    )


@_command("train", *_FLOWS, _MODEL, *_TREE)
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train the detector on labelled flows and save it as the newest."""
    _train_and_report(spark, args, _read_input_flows(spark, args))


@_command("train-mixed-csv", _CSV_FILES, _MODEL, *_TREE, _REPORTS)
def _train_mixed_csv(spark: SparkSession, args: Arguments) -> None:
    """Train the detector straight from CSV files of differing layouts."""
    result = load_csv_lines(
        read_lines(spark, args.files), f"{scratch_folder(spark, 'csv')}/flows"
    )
    _output_reports(
        {"Lines per file": train.count_lines_by_status(result.lines, "file_name")},
        args.reports,
    )
    _train_and_report(spark, args, result.flows)


@_command(
    "retrain",
    *_FLOWS,
    _option("archive", help="the output of the archive command"),
    _MODEL,
    *_TREE,
)
def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Train the detector on labelled flows and on the archived messages that carry a label."""
    _train_and_report(
        spark,
        args,
        train.union_labelled_messages(
            _read_input_flows(spark, args), landing.read_archive(spark, args.archive)
        ),
    )


@_command(
    "import-model", _option("pipeline", help="a saved MLlib PipelineModel"), _MODEL
)
def _import_model(spark: SparkSession, args: Arguments) -> None:
    """Save a fitted MLlib pipeline of indexers, assembler, scaler and decision tree as the newest detector."""
    detector = exchange.import_pipeline(
        spark, args.pipeline, DetectorRegistry(spark, args.model)
    )
    print_rows(f"Detector {detector.detector_id}", detector.rules(spark))


@_command("export-models", _MODEL, _OUTPUT)
def _export_models(spark: SparkSession, args: Arguments) -> None:
    """Export every saved detector as an MLlib PipelineModel, in place of earlier exports."""
    for path in exchange.export_all(
        spark, DetectorRegistry(spark, args.model), args.output
    ).values():
        print(path)


@_command("fit-projection", *_FLOWS, _MODEL)
def _fit_projection(spark: SparkSession, args: Arguments) -> None:
    """Fit scaling and three principal components of the features, and save them for the stream."""
    Projection.fit(
        finite_rows(select_strict(_read_input_flows(spark, args), FEATURES)), FEATURES
    ).save(spark, args.model)


@_command("score", *_FLOWS, _MODEL, _OUTPUT)
def _score(spark: SparkSession, args: Arguments) -> None:
    """Score stored flows with the newest detector."""
    detector = DetectorRegistry(spark, args.model).newest()
    write_table(score_flows(_read_input_flows(spark, args), detector), args.output)


@_command("evaluate", *_FLOWS, _MODEL, _REPORTS)
def _evaluate(spark: SparkSession, args: Arguments) -> None:
    """Measure every saved detector on labelled flows."""
    detectors = DetectorRegistry(spark, args.model).history()
    labelled_df = train.select_training_rows(
        _read_input_flows(spark, args),
        [name for detector in detectors for name in detector.categorical],
    )
    reports = {
        "Accuracy": evaluation.accuracy_by_detector(labelled_df, detectors),
        "Precision, recall and F1": evaluation.f1_by_detector(labelled_df, detectors),
        "Detection by label": evaluation.detection_by_label(labelled_df, detectors),
        "Without statistics": evaluation.impact_of_missing_statistics(
            labelled_df, detectors
        ),
    }
    _output_reports(reports, args.reports)


@_command(
    "publish",
    _option("source", help="capture files, or a Parquet table of packets or of flows"),
    _TOPIC,
    _option("--kind", choices=("captures", "packets", "flows"), default="captures"),
    _option(
        "--fields",
        nargs="+",
        default=FEATURES,
        metavar="FIELD",
        help="default: the 42 features",
    ),
    *_LIMITS,
)
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish each flow of stored traffic as a JSON message."""
    if args.kind == "captures":
        flows = collect.extract_flows(
            read_capture_files(spark, args.source),
            _build_flow_limits(args),
            application=True,
        )
    elif args.kind == "packets":
        flows = FlowMeter(_build_flow_limits(args), application=True).flows(
            spark.read.parquet(args.source)
        )
    else:
        flows = read_flows(spark, args.source, "parquet")
    collect.publish_flows(flows, open_topic(args.topic), args.fields)


@_command("stream-decode", _CAPTURES, _OUTPUT, *_SCHEDULE)
def _stream_decode(spark: SparkSession, args: Arguments) -> None:
    """Follow the folder of a sensor's rotated captures and append their packets to a table."""
    decode_captures(
        spark, args.captures, args.output, _schedule(args), args.files_per_batch
    ).awaitTermination()


@_command(
    "stream-collect",
    _CAPTURES,
    _option("table", help="the folder of the flow table"),
    *_schedule_options("30 seconds"),
    *_LIMITS,
    _option(
        "--numbered",
        action="store_true",
        help="files called NUMBER.pcap have that number as their id",
    ),
)
def _stream_collect(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of rotated captures from any sensors and keep a table of their flows, losing no packet."""
    collector = CaptureCollector(spark, args.table, _build_flow_limits(args))
    collector.start(
        args.captures, _schedule(args), args.files_per_batch, args.numbered
    ).awaitTermination()


@_command(
    "stream-flows",
    _PACKETS,
    _TOPIC,
    *_schedule_options("30 seconds"),
    *_METER,
    _option(
        "--lateness-ms",
        type=int,
        default=DEFAULT_LATENESS_MS,
        help="later packets are set aside",
    ),
    _option(
        "--late-packets",
        metavar="FOLDER",
        help="where they go, for merge-packets (default: in the checkpoint)",
    ),
    _option(
        "--as-table",
        action="store_true",
        help="write Parquet flow records to the folder instead of messages",
    ),
    _option(
        "--end",
        action="store_true",
        help="the source has ended: work it off and close all open flows",
    ),
)
def _stream_flows(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of packets and publish each flow once it has ended."""
    sink = (
        create_table_sink(args.topic)
        if args.as_table
        else create_topic_sink(open_topic(args.topic))
    )
    packets = read_packet_stream(spark, args.packets, args.files_per_batch)
    stream = FlowStream(
        packets,
        sink,
        _schedule(args),
        _meter(args),
        args.lateness_ms,
        args.late_packets,
    )
    if args.end:
        stream.run_to_end()
    else:
        stream.start().awaitTermination()
    print(f"Late packets so far: {stream.late_packets}, in {stream.late_path}")


@_command(
    "stream-score",
    _TOPIC,
    _MODEL,
    *_SINK,
    *_SCHEDULE,
    _START,
    _option(
        "--carry",
        nargs="*",
        default=[],
        metavar="FIELD",
        help="message fields to put beside the verdicts",
    ),
)
def _stream_score(spark: SparkSession, args: Arguments) -> None:
    """Score flow messages as they arrive, with the newest detector."""
    topic = _open_input_topic(args)
    registry = DetectorRegistry(spark, args.model)
    query = scoring.score_stream(
        spark,
        topic,
        registry,
        _build_sink(args),
        _schedule(args),
        args.start,
        args.carry,
    )
    query.awaitTermination()


@_command("stream-rollover", _TOPIC, _MODEL, _OUTPUT, *_SCHEDULE, _START)
def _stream_rollover(spark: SparkSession, args: Arguments) -> None:
    """Score flow messages and take up newly saved detectors without a restart."""
    topic = _open_input_topic(args)
    registry = DetectorRegistry(spark, args.model)
    query = scoring.score_stream_with_rollover(
        spark, topic, registry, args.output, _schedule(args), args.start
    )
    query.awaitTermination()


@_command("stream-project", _TOPIC, _MODEL, *_SINK, *_SCHEDULE)
def _stream_project(spark: SparkSession, args: Arguments) -> None:
    """Place flow messages in saved principal components."""
    scoring.project_stream(
        spark, _open_input_topic(args), args.model, _build_sink(args), _schedule(args)
    ).awaitTermination()


@_command("ingest", _TOPIC, _OUTPUT, *_SCHEDULE)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Land a topic of id and value records as JSON files."""
    landing.ingest_records(
        spark, _open_input_topic(args), args.output, _schedule(args)
    ).awaitTermination()


@_command("archive", _TOPIC, _OUTPUT, *_SCHEDULE)
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Land the flow topic as typed files by day, with corrupt messages set apart."""
    landing.archive_flows(
        spark, _open_input_topic(args), args.output, _schedule(args)
    ).awaitTermination()


@_command(
    "monitor",
    _option("figures", choices=("verdicts", "metrics", "fills", "quartiles")),
    _TOPIC,
    _OUTPUT,
    *_SCHEDULE,
    _option(
        "--model", help="the folder of saved detectors; verdicts and metrics need it"
    ),
    _option(
        "--state-partitions",
        type=int,
        default=4,
        help="the number of state stores, fixed at the first start",
    ),
)
def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of figures on the flow stream up to date."""
    detector_monitors = {
        "verdicts": monitoring.verdict_counts,
        "metrics": monitoring.detector_metrics,
    }
    if args.figures not in detector_monitors:
        monitor = (
            monitoring.fill_counts()
            if args.figures == "fills"
            else monitoring.volume_quartiles()
        )
    elif args.model:
        monitor = detector_monitors[args.figures](
            DetectorRegistry(spark, args.model).newest()
        )
    else:
        raise SystemExit(f"monitor {args.figures} needs --model")
    table = SummaryTable(spark, args.output, args.state_partitions)
    monitor.start(
        spark, _open_input_topic(args), table, _schedule(args)
    ).awaitTermination()
    print_preview(
        "Latest figures",
        table.read().orderBy(list(monitor.key), ascending=False),
        args.output,
    )


def _read_input_flows(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_flows(spark, args.flows, args.format, args.quarantine)


def _open_input_topic(args: Arguments) -> Topic:
    return open_topic(args.topic, args.files_per_batch)


def _build_flow_limits(args: Arguments) -> FlowLimits:
    return FlowLimits(args.idle_ms, args.active_ms, args.slice_ms)


def _meter(args: Arguments) -> FlowMeter:
    return FlowMeter(_build_flow_limits(args), args.statistics, application=True)


def _schedule(args: Arguments) -> Schedule:
    return Schedule(args.checkpoint, None if args.once else args.interval)


def _build_sink(args: Arguments) -> Sink:
    if args.sink == "console":
        return ConsoleSink(args.keep_at or f"{args.checkpoint.rstrip('/')}/console")
    return FileSink(args.sink)


def _train_and_report(
    spark: SparkSession, args: Arguments, labelled_df: DataFrame
) -> None:
    tree_settings = TreeSettings(args.max_depth, args.max_bins, seed=args.seed)
    detector = train.train_detector(
        labelled_df,
        DetectorRegistry(spark, args.model),
        args.categorical,
        tree=tree_settings,
    ).detector
    print_rows(f"Detector {detector.detector_id}", detector.rules(spark))


def _output_reports(reports: Mapping[str, DataFrame], path: str | None) -> None:
    """Write the reports to ``path`` and print a preview of each, or print them in full if ``path`` is None."""
    if path is None:
        for title, report in reports.items():
            print_rows(title, report)
    else:
        for title, saved_report in write_reports(reports, path).items():
            print_preview(title, saved_report, path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowlens", description="Network-flow analytics and anomaly detection."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_option in options:
            add_option(subparser)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowlens").setLevel(logging.INFO)
    try:
        args.run(create_session(f"flowlens {args.command}"), args)
    except (
        FileExistsError,
        FileNotFoundError,
        MissingColumnsError,
        NoTrainingRowsError,
    ) as error:
        raise SystemExit(f"flowlens {args.command}: {error}") from error
