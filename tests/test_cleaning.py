import pytest

from flowlens.jobs.preprocess import clean_flows
from flowlens.operators import cleaning, profiling
from flowlens.operators.columns import (
    MissingColumnsError,
    infer_column_roles,
    select_or_null,
    select_present,
    select_strict,
)
from flowlens.sources.tables import create_local_dataframe
from tests.support import INFINITY, NAN, create_flows_df, index_by_key

EDGE_CASE_ROWS = {
    "sound": (1.0, "x"),
    "empty text": (-1.0, ""),
    "infinite": (-INFINITY, "Infinity"),
    "nan text": (1.0, " nAn "),
    "nan": (NAN, "x"),
    "null": (None, "x"),
    "both null": (None, None),
}


@pytest.fixture
def odd(spark):
    return create_local_dataframe(
        spark,
        [(case, *row) for case, row in EDGE_CASE_ROWS.items()],
        "kind string, `a.b` double, t string",
    )


def test_cleaning_rules_are_progressively_stricter(odd):
    assert (
        list(index_by_key(cleaning.drop_missing(odd), "kind"))
        == list(EDGE_CASE_ROWS)[:4]
    )
    assert (
        list(index_by_key(cleaning.complete_rows(odd), "kind"))
        == list(EDGE_CASE_ROWS)[:3]
    )
    assert (
        list(index_by_key(cleaning.finite_rows(odd), "kind"))
        == list(EDGE_CASE_ROWS)[:2]
    )
    assert profiling.count_rows_after_cleaning(odd, ["a.b", "t"]).collect() == [
        (7, 4, 3, 2)
    ]


def test_selects_incomplete_rows_with_missing_value_counts(odd):
    incomplete_rows = (
        cleaning.select_incomplete_rows(odd, ["a.b", "t"])
        .select("kind", "n_missing")
        .collect()
    )
    assert dict(incomplete_rows) == {"nan text": 1, "nan": 1, "null": 1, "both null": 2}


def test_counts_missing_values_by_column(odd):
    missing_counts = profiling.count_missing_by_column(odd, ["a.b", "t"]).collect()
    assert sorted(missing_counts) == [("a.b", 7, 2, 1, 1, 2), ("t", 7, 1, 1, 0, 1)]
    assert profiling.count_missing_by_column(odd.filter("false"), ["t"]).collect() == [
        ("t", 0, 0, 0, 0, 0)
    ]


def test_binarize_label_requires_exact_match_for_benign(spark):
    flows_df = create_flows_df(
        spark, [{"label": label} for label in ("BENIGN", "benign", "BENIGN ", "", None)]
    )
    assert [row.label for row in cleaning.binarize_label(flows_df).collect()] == [
        "BENIGN"
    ] + ["ANOMALY"] * 4


def test_value_counts_distinguish_null_from_empty_string(spark):
    flows_df = create_flows_df(
        spark, [{"label": label} for label in ("", None, None, None)]
    )
    assert set(profiling.value_counts(flows_df, "label").collect()) == {
        ("", 1, 25.0),
        (None, 3, 75.0),
    }
    assert profiling.value_counts(flows_df.filter("false"), "label").collect() == []


def test_selectors_skip_null_fill_or_reject_missing_columns(spark):
    df = create_local_dataframe(spark, [("x", 6)], "Label string, protocol int")
    schema = {"protocol": "int", "gone": "double", "label": "string", "lost": "string"}
    assert select_present(df, schema).columns == ["protocol", "label"]
    assert select_or_null(df, schema).dtypes == list(schema.items())
    assert select_or_null(df, schema).collect() == [(6, None, "x", None)]
    with pytest.raises(MissingColumnsError, match="gone, lost"):
        select_strict(df, list(schema))


def test_clean_flows_requires_all_model_columns(spark):
    with pytest.raises(MissingColumnsError, match="application_name"):
        clean_flows(create_flows_df(spark, [{}]).drop("application_name"))


def test_infers_column_roles_from_data_types(spark):
    df = create_local_dataframe(
        spark,
        [],
        "id bigint, Label int, name string, n float, price decimal(5, 2), flag boolean",
    )
    assert infer_column_roles(df, keys=["id"]) == (
        "Label",
        ("name",),
        ("n",),
        ("id", "price", "flag"),
    )
