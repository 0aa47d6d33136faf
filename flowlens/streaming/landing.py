"""Ingest topics into files, starting from the earliest offset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.times import utc_date
from flowlens.operators.messages import (
    RECORD_FIELDS,
    decode_flow_messages,
    decode_messages,
)
from flowlens.schema import FEATURES, LABEL, to_ddl
from flowlens.sources.topics import Topic
from flowlens.streaming.sinks import FileSink, Schedule

_RECORD_TYPES = {"message_id": "bigint", **RECORD_FIELDS}
_ARCHIVE_TYPES = {
    "message_id": "bigint",
    "partition_no": "int",
    "offset_no": "bigint",
    "sent_at": "timestamp",
    **dict.fromkeys(FEATURES, "double"),
    LABEL: "string",
    "value": "binary",
    "output": "string",
    "sent_date": "date",
}


def ingest_records(
    spark: SparkSession, topic: Topic, path: str, schedule: Schedule
) -> StreamingQuery:
    """Append one JSON line with ``message_id``, ``id`` and ``value`` per message, including corrupt messages."""
    records = decode_messages(
        topic.subscribe(spark, schedule.checkpoint), RECORD_FIELDS
    )
    return FileSink(path, "json").start(records.selectExpr(*_RECORD_TYPES), schedule)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by ``ingest_records``."""
    return spark.read.schema(to_ddl(_RECORD_TYPES)).json(path)


def archive_flows(
    spark: SparkSession, topic: Topic, path: str, schedule: Schedule
) -> StreamingQuery:
    """Write decoded flow messages to ``output=archive`` and corrupt ones to ``output=quarantine``, by UTC date.

    Quarantined rows retain the raw payload. Both outputs are partitions of the same sink, so each message is decoded
    once and the outputs always stay in sync.
    """
    messages = topic.subscribe(spark, schedule.checkpoint).selectExpr(
        "*", "value AS received"
    )
    routed_df = decode_flow_messages(messages).selectExpr(
        "*",
        "IF(is_corrupt, received, NULL) AS value",
        "IF(is_corrupt, 'quarantine', 'archive') AS output",
        f"{utc_date('sent_at')} AS sent_date",
    )
    return FileSink(path, partition_by=("output", "sent_date")).start(
        routed_df.selectExpr(*_ARCHIVE_TYPES), schedule
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read both outputs of ``archive_flows``. Filters on ``output`` and ``sent_date`` use partition pruning."""
    return spark.read.schema(to_ddl(_ARCHIVE_TYPES)).parquet(path)


def audit_archive(archive_df: DataFrame) -> DataFrame:
    """Return message counts and offset ranges per partition and day, for reconciliation against the topic."""
    return archive_df.groupBy("partition_no", "sent_date").agg(
        expr("count_if(output = 'archive') AS archived_rows"),
        expr("count_if(output = 'quarantine') AS quarantined_rows"),
        expr("min(offset_no) AS first_offset"),
        expr("max(offset_no) AS last_offset"),
    )
