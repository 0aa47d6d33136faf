"""Queries that publish flows as JSON messages or decode the ``flow_messages`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.collect import publish_flows
from flowlens.operators.flows import FlowMeter
from flowlens.operators.messages import decode_flow_messages, decode_messages
from flowlens.plans.inputs import read_table, read_flow_messages
from flowlens.schema import APPLICATION, FEATURES, LABEL, get_flow_types
from flowlens.sources.storage import scratch_folder
from flowlens.sources.tables import repartition_small_source
from flowlens.sources.topics import FolderTopic
from flowlens.streaming.scoring import prepare_model_input


def read_published(
    spark: SparkSession, topic: FolderTopic, fields: Sequence[str]
) -> DataFrame:
    """Read published flows, returning ``flow_id``, the raw JSON as ``value``, and the parsed fields."""
    messages_df = repartition_small_source(topic.read(spark)).selectExpr(
        "message_id", "value", "string(value) AS json"
    )
    return decode_messages(messages_df, get_flow_types(*fields)).selectExpr(
        "message_id AS flow_id", "json AS value", *fields
    )


def json_encode_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each stored flow's features, application and label. These flows are unlabelled, so the label is null."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    fields = [*FEATURES, APPLICATION, LABEL]
    publish_flows(read_table(spark, data_dir, "flows"), topic, fields)
    return read_published(spark, topic, fields)


def publish_capture_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ``packets`` table into flows and publish each as a message with all 42 features."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    publish_flows(FlowMeter().flows(read_table(spark, data_dir, "packets")), topic)
    return read_published(spark, topic, FEATURES)


def json_decode_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into typed columns and flag corrupt records."""
    decoded_df = decode_flow_messages(read_flow_messages(spark, data_dir))
    return decoded_df.selectExpr("message_id", "is_corrupt", *FEATURES, LABEL)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input for every message, with missing values filled with defaults."""
    filled_df = prepare_model_input(read_flow_messages(spark, data_dir))
    return filled_df.selectExpr("message_id", "n_filled", *FEATURES, LABEL)
