"""Topics of keyless messages, backed by Kafka or by a folder of Parquet files that emulates it.

Both backends give subscribers the columns in ``schema.MESSAGE_TYPES``. Publishers provide ``message_id`` and
``value``.
"""

from bisect import bisect
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.sql import text
from flowlens.schema import MESSAGE_TYPES, to_ddl
from flowlens.sources.storage import Folder
from flowlens.sources.tables import (
    append_part,
    read_parts,
    repartition_small_source,
    stream_parts,
)

EARLIEST = "earliest"
LATEST = "latest"
STARTING_OFFSETS = (EARLIEST, LATEST)

_SEQUENCE_DIR = "_numbers"
# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_OFFSETS_PER_DELIVERY = 2**33


class Topic(Protocol):
    """The backend-independent topic interface used by jobs."""

    def subscribe(
        self, spark: SparkSession, checkpoint_path: str, starting_offset: str = EARLIEST
    ) -> DataFrame:
        """Return the messages as a stream. ``starting_offset`` applies only the first time the checkpoint is used."""

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        """Publish a batch of messages, identified by ``batch_name``, and block until all are delivered."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a file system. Publishing a batch is atomic and idempotent.

    Each batch gets the next sequence number as the high bits of its offsets, and each write task is a partition.
    """

    path: str
    files_per_batch: int | None = None

    def subscribe(
        self, spark: SparkSession, checkpoint_path: str, starting_offset: str = EARLIEST
    ) -> DataFrame:
        _validate_starting_offset(starting_offset)
        folder = Folder(spark, self.path)
        folder.create()
        # The backlog to skip is every batch committed so far, regardless of its timestamps and offsets.
        backlog = Folder(spark, checkpoint_path).remember(
            "backlog.json", folder.names if starting_offset == LATEST else list
        )
        messages_df = stream_parts(
            spark, self.path, to_ddl(MESSAGE_TYPES), self.files_per_batch
        )
        if backlog:
            path_depth = len(urlsplit(folder.uri()).path.rstrip("/").split("/"))
            batch_name_expr = (
                f"get(split(parse_url(_metadata.file_path, 'PATH'), '/'), {path_depth})"
            )
            backlog_literals = ", ".join(map(text, backlog))
            messages_df = messages_df.filter(
                f"url_decode(replace({batch_name_expr}, '+', '%2B')) NOT IN ({backlog_literals})"
            )
        return repartition_small_source(messages_df, self.read(spark))

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        folder = Folder(messages_df.sparkSession, self.path)
        if folder.exists(batch_name):
            return
        base_offset = _claim_sequence_number(folder, batch_name) * _OFFSETS_PER_DELIVERY
        records_df = messages_df.selectExpr(
            "message_id",
            "spark_partition_id() AS partition_no",
            f"{base_offset}L + monotonically_increasing_id() % {_OFFSETS_PER_DELIVERY}L AS offset_no",
            "current_timestamp() AS sent_at",
            "current_timestamp() AS appended_at",
            "value",
        )
        append_part(records_df, self.path, batch_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return read_parts(spark, self.path, to_ddl(MESSAGE_TYPES))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Delivery is at-least-once. The message ID is sent as a header so that consumers can deduplicate. ``options``
    are passed through to the connector, for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def source_options(self, starting_offset: str) -> dict[str, str]:
        _validate_starting_offset(starting_offset)
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offset,
            "includeHeaders": "true",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def subscribe(
        self, spark: SparkSession, checkpoint_path: str, starting_offset: str = EARLIEST
    ) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.source_options(starting_offset))
            .load()
        )

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.sink_options()
        ).save()


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to keyless Kafka records with the message ID in a header."""
    header_expr = (
        "named_struct('key', 'message_id', 'value', binary(string(message_id)))"
    )
    return messages_df.selectExpr("value", f"array({header_expr}) AS headers")


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. If the ID header is missing, derive the ID from the partition and offset."""
    header_id_expr = "try_cast(string(get(filter(headers, header -> header.key = 'message_id'), 0).value) AS bigint)"
    return records_df.selectExpr(
        f"nvl({header_id_expr}, shiftleft(bigint(`partition`), 48) + `offset`) AS message_id",
        "`partition` AS partition_no",
        "`offset` AS offset_no",
        "`timestamp` AS sent_at",
        "`timestamp` AS appended_at",
        "value",
    )


def open_topic(uri: str, files_per_batch: int | None = None) -> Topic:
    """The topic at ``kafka://host:9092,host2:9092/name?option=value``, or at the address of any folder.

    Args:
        files_per_batch: The size of a folder's batches. For Kafka put ``maxOffsetsPerTrigger`` in the address.
    """
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FolderTopic(uri, files_per_batch)
    topic_name = parsed_uri.path.strip("/")
    if not parsed_uri.netloc or not topic_name:
        raise ValueError(
            f"a Kafka address looks like kafka://host:9092/topic, not {uri!r}"
        )
    return KafkaTopic(parsed_uri.netloc, topic_name, dict(parse_qsl(parsed_uri.query)))


def _claim_sequence_number(folder: Folder, batch_name: str) -> int:
    """Claim the next sequence number by creating a marker file. Claimed numbers are contiguous, allowing binary search."""
    folder.create(_SEQUENCE_DIR)
    while True:
        sequence_number = bisect(
            range(2**30),
            False,
            key=lambda candidate: not folder.exists(f"{_SEQUENCE_DIR}/{candidate}"),
        )
        with suppress(FileExistsError):
            folder.write_json(f"{_SEQUENCE_DIR}/{sequence_number}", batch_name)
            return sequence_number


def _validate_starting_offset(starting_offset: str) -> None:
    if starting_offset not in STARTING_OFFSETS:
        raise ValueError(
            f"start must be one of {STARTING_OFFSETS}, not {starting_offset!r}"
        )
