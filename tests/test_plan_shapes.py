"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from flowlens.operators.cleaning import finite_rows
from flowlens.plans import messages, profiles, scoring
from flowlens.plans.inputs import open_detector_registry
from flowlens.schema import FEATURES
from flowlens.session import temporary_conf


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    with temporary_conf(df.sparkSession, "spark.sql.maxMetadataStringLength", 10_000):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .rsplit("\n+- == Initial Plan ==")[0]
        )


def get_scanned_columns(plan: str) -> set[str]:
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {
        field.partition(":")[0]
        for schema in read_schemas
        for field in schema.split(",")
    }


@pytest.mark.parametrize("query", [profiles.class_counts])
def test_grand_total_reuses_count_exchange(spark, data_dir, query):
    assert re.search(
        r"ReusedExchange \[(label|application_name)#\d+, count",
        get_executed_plan(query(spark, data_dir)),
    )


def test_scoring_prunes_feature_columns_unused_by_tree(spark, data_dir):
    split_features = {
        FEATURES[node.slot]
        for node in open_detector_registry(spark, data_dir).newest().tree.nodes
        if not node.is_leaf
    }
    scanned_columns = get_scanned_columns(
        get_executed_plan(scoring.anomalies_by_application(spark, data_dir))
    )
    assert scanned_columns - split_features == {"application_name", "src_ip"}


def test_filtering_decoded_messages_does_not_reparse_json(spark, data_dir):
    decoded_df = messages.json_decode_flows(spark, data_dir)
    assert get_executed_plan(finite_rows(decoded_df, FEATURES)).count(
        "from_json"
    ) == get_executed_plan(decoded_df).count("from_json")
