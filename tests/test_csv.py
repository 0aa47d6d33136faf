import csv
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import input_file_name

from flowlens.jobs.collect import export_csv
from flowlens.jobs.load_csv import load_csv_lines
from flowlens.jobs.train import count_lines_by_status, select_training_rows
from flowlens.operators.csv_lines import (
    assign_roles,
    check_headers,
    infer_schemas,
    parse_lines,
)
from flowlens.schema import FEATURES
from flowlens.session import temporary_conf
from flowlens.sources.csv_files import read_lines, write_csv
from flowlens.sources.csv_folders import CsvFolder
from flowlens.sources.flow_files import read_flows
from flowlens.sources.tables import create_local_dataframe
from tests.support import INFINITY, NAN, assert_same_rows, index_by_key, collect_records


def create_lines_df(spark, *files):
    """Build a DataFrame from one list of lines per file. File IDs start at 0; None marks a missing line."""
    rows = [
        (file_id * 100_000 + line_no, file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]
    return create_local_dataframe(
        spark, rows, "line_id bigint, file_id bigint, line_no bigint, line_text string"
    )


def test_field_splitting_matches_csv_module(spark, either_join):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices('"",,x é\\', k=rng.randrange(1, 10))) for _ in range(4000)
    ]
    lines.append('"' + '""' * 20_000 + '",long,line')
    expected = []
    for line_no, line in enumerate(lines, 2):
        # An unclosed quote makes the reader consume the next line as part of the same record.
        fields, *remaining_rows = csv.reader([line, "next"])
        is_malformed = len(fields) != 3 or not remaining_rows
        values = [None] * 3 if is_malformed else [field or None for field in fields]
        expected.append(
            {
                "line_no": line_no,
                "is_malformed": is_malformed,
                **dict(zip("abc", values, strict=True)),
            }
        )
    parsed_df = parse_lines(
        create_lines_df(spark, ['a,"B",c', *lines]), dict.fromkeys("abc", "string")
    )
    assert_same_rows(parsed_df.select(list(expected[0])), expected)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    numeric_cases = {"6": 6, "-.5e1": -5, "+7.": 7, "-Infinity": -INFINITY}
    numeric_cases |= dict.fromkeys(
        [" 6", "6d", "0x10", "inf", "nan", "n/a", "", "٦", "6\n"]
    )
    first_file = [
        "Protocol,Label,protocol",
        "",
        "Protocol,Label,protocol",
        *(f"{text}, x,0" for text in numeric_cases),
    ]
    second_file = ["label,extra", '"a,""b""",1', "too,many,fields"]
    loaded = load_csv_lines(
        create_lines_df(spark, first_file, second_file, [None, "no,header"]),
        str(tmp_path / "flows"),
    )

    flows = [flow for _, flow in sorted(index_by_key(loaded.flows, "line_id").items())]
    expected = [*((number, " x") for number in numeric_cases.values()), (None, 'a,"b"')]
    assert [(flow["protocol"], flow["label"]) for flow in flows] == expected
    assert collect_records(loaded.quarantine) == [
        {"line_id": 100_003, "file_id": 1, "line_no": 3, "line_text": second_file[2]}
    ]
    assert sorted(count_lines_by_status(loaded.lines).collect()) == [
        (0, 0, len(numeric_cases), 0),
        (1, 0, 1, 1),
    ]


def test_infers_types_and_roles_from_all_lines(spark, either_join):
    columns = {
        "small": (["-2147483648", "+0000000007"], "int", "numeric", 3),
        "wide": (["2147483648", "1"], "bigint", "numeric", 4),
        "LABEL": (["1", "0"], "int", "label", None),
        "huge": (["9223372036854775808", "1"], "double", "numeric", 5),
        "special": (["NaN", "3"], "double", "numeric", 6),
        "flag": (["TRUE", "false"], "boolean", "unused", None),
        "mixed": (["true", "1"], "string", "categorical", 0),
        "stray": (["1", "n/a"], "string", "categorical", 1),
        "empty": (["", '""'], "string", "categorical", 2),
    }
    rows = [",".join(values[row] for values, *_ in columns.values()) for row in (0, 1)]
    roles = index_by_key(
        assign_roles(
            infer_schemas(create_lines_df(spark, [",".join(columns), *rows, "short"]))
        ),
        "column_name",
    )
    actual = {
        name: (role["data_type"], role["role"], role["slot"])
        for name, role in roles.items()
    }
    assert actual == {name: expected[1:] for name, expected in columns.items()}


def test_validates_headers_against_feature_list(spark):
    full_header = ",".join(["APPLICATION_NAME", *reversed(FEATURES)])
    lines_df = create_lines_df(
        spark,
        [full_header],
        ['"Label",protocol,protocol, src2dst_bytes', ""],
        [None, "x"],
    )
    checks_by_file = index_by_key(check_headers(lines_df), "file_id")
    columns = ("present_features", "has_label", "strict_ok", "trainable", "other_lines")
    assert [
        tuple(checks_by_file[file_id][column] for column in columns)
        for file_id in range(3)
    ] == [
        (42, False, True, False, 0),
        (1, True, False, True, 1),
        (0, False, False, False, 1),
    ]
    assert [checks_by_file[file_id]["missing_features"] for file_id in (0, 1)] == [
        "",
        ",".join(FEATURES[1:]),
    ]


@pytest.mark.parametrize("header", [True, False])
def test_export_round_trips_edge_case_strings_and_numbers(spark, tmp_path, header):
    rng = random.Random(5)
    texts = [
        "﻿marked",
        "NaN",
        "null",
        "#remark",
        "x" * 2_000_000,
        '""',
        "\x00",
        None,
        "",
    ]
    texts += [
        "".join(rng.choices('",\\\n\r\t #aé測\x00﻿ ', k=rng.randrange(1, 7)))
        for _ in range(3000)
    ]
    numbers = [None, NAN, INFINITY, -INFINITY, 5e-324, 0.1 + 0.2, 1e300]
    rows = [
        (text, row_id, rng.choice(numbers), rng.choice(texts[5:]))
        for row_id, text in enumerate(texts)
    ]
    df = create_local_dataframe(
        spark, rows, "name string, id bigint, x double, last string"
    )
    expected = [
        {"name": name or None, "id": row_id, "x": x, "last": last or None}
        for name, row_id, x, last in rows
    ]
    assert_same_rows(export_csv(df, str(tmp_path), header), expected)


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    write_csv(
        create_local_dataframe(spark, [("earlier", 1)], "name string, id bigint"),
        str(tmp_path),
        header=False,
    )
    new_df = create_local_dataframe(spark, [("later", 2)], "name string, id bigint")
    assert export_csv(new_df, tmp_path.as_uri(), header=False).collect() == [
        ("later", 2)
    ]

    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="left as it is"):
        write_csv(new_df, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_multiline_csv_reads_quoted_newlines_and_fails_on_malformed_lines(
    spark, tmp_path
):
    path = tmp_path / "flows.csv"
    valid_csv = b'Protocol,src2dst_bytes,application_name,n\r\n6,n/a,"two\nlines",1\r\n17,6.0,DNS,2\r\n'
    path.write_bytes(valid_csv)
    flows = sorted(
        read_flows(spark, str(path), "multiline-csv").drop("flow_id").collect()
    )
    assert flows == [(6.0, None, "two\nlines", "1"), (17.0, 6.0, "DNS", "2")]
    # Synthetic, deliberately malformed lines.
    for malformed_csv, error in (
        (b'6,1,TLS,"cut\r\n6,1,TLS,4\r\n', ValueError),
        (b"6,1,TLS,36,1,TLS,4\r\n", Py4JJavaError),
    ):
        path.write_bytes(valid_csv + malformed_csv)
        with pytest.raises(error):
            read_flows(spark, str(path), "multiline-csv")


def test_single_file_is_read_in_parallel_and_only_malformed_lines_are_quarantined(
    spark, tmp_path, caplog
):
    # Synthetic, deliberately malformed lines.
    malformed_lines = ['1,"cut off', "1,BENIGN1,BENIGN"]
    lines = [
        "protocol,Label",
        *["6,BENIGN"] * 10,
        *malformed_lines,
        "",
        "protocol,Label",
        *['17,"BENIGN"'] * 990,
    ]
    (tmp_path / "flows.csv").write_text("\r\n".join(lines))
    with temporary_conf(spark, "spark.sql.files.maxPartitionBytes", 2000):
        flows_df = read_flows(
            spark, str(tmp_path / "flows.csv"), quarantine=str(tmp_path / "malformed")
        )
    assert select_training_rows(flows_df).groupBy("label").count().collect() == [
        ("BENIGN", 1000)
    ]
    assert len(flows_df.inputFiles()) > 5
    assert sorted(
        spark.read.parquet(str(tmp_path / "malformed")).drop("file_name").collect()
    ) == list(enumerate(malformed_lines, 12))
    assert "1000 lines kept, 2 malformed, 3 skipped" in caplog.text


def test_csv_folder_merges_inferred_schemas_into_one_table(spark, tmp_path):
    files = {
        "a.csv": "N,line_no,n,É,\n1,true,x,n/a,\nshort\n",
        "b.csv": "é,n,a.b\n2.5,3000000000,NaN\n",
        "c.csv": "n",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_text(content, encoding="utf-8")
    loaded = CsvFolder.load(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected_types = {
        "": "string",
        "a.b": "double",
        "line_no": "boolean",
        "n": "bigint",
        "é": "string",
    }
    assert dict(loaded.kept.select("record.*").dtypes) == expected_types
    totals = {
        (row.file_name[-5:], row.column_name): row[3:]
        for row in loaded.column_totals().collect()
    }
    assert len(totals) == 8
    assert [totals[name, "n"] for name in files] == [
        (1, 1, 1, 1, 1),
        (1, 3e9, 1, 0, 1),
        (0, None, 0, 0, 1),
    ]
    non_numeric_columns = [("a.csv", "é"), ("b.csv", "é"), ("b.csv", "a.b")]
    assert [totals[key][:2] for key in non_numeric_columns] == [
        (1, None),
        (1, 2.5),
        (1, None),
    ]


def test_lines_are_numbered_per_file_across_blocks(spark, tmp_path):
    for name, count in (("a.csv", 500), ("b.csv", 3)):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, count + 1))
        )
    with temporary_conf(spark, "spark.sql.files.maxPartitionBytes", 700):
        lines = index_by_key(read_lines(spark, str(tmp_path)), "line_id").values()
    assert len(lines) == 503
    assert all(
        line["line_text"] == f"{line['file_name'][-5:]} {line['line_no']}"
        for line in lines
    )


def test_large_files_are_balanced_across_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    line_counts = [200 * cores] * 30 + [1] * 32 * cores
    (tmp_path / "in").mkdir()
    for file_no, count in enumerate(line_counts):
        lines = ["n,note", *(f"{n},{'x' * 200}" for n in range(count))]
        (tmp_path / "in" / f"{file_no}.csv").write_text("\n".join(lines))
    loaded = CsvFolder.load(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows_per_task = [
        count for _, count in loaded.kept.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == sum(line_counts)
    assert max(rows_per_task) < 1.75 * sum(line_counts) / cores
    totals = (
        loaded.column_totals()
        .filter("column_name = 'n'")
        .select("filled_values", "value_sum")
        .collect()
    )
    assert sorted(totals) == sorted((count, sum(range(count))) for count in line_counts)


def test_failed_export_leaves_output_intact_and_overwrite_keeps_hidden_backup(
    spark, tmp_path
):
    def read_exported_lines(folder) -> list[str]:
        return sorted(
            line
            for part in folder.glob("part-*.csv")
            for line in part.read_text().splitlines()
        )

    write_csv(spark.range(3), str(tmp_path), header=False)
    original_paths = sorted(tmp_path.iterdir())
    with pytest.raises(Exception, match="the job fails"):
        write_csv(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('the job fails'), id) AS id"
            ),
            str(tmp_path),
        )
    assert sorted(tmp_path.iterdir()) == original_paths

    write_csv(
        spark.read.csv(str(tmp_path), "id long").selectExpr("id + 5"),
        str(tmp_path),
        header=False,
    )
    assert sorted(
        row.line_text for row in read_lines(spark, str(tmp_path)).collect()
    ) == ["5", "6", "7"]
    assert (
        read_exported_lines(tmp_path) == ["5", "6", "7"]
        and (tmp_path / "_SUCCESS").exists()
    )
    assert [
        read_exported_lines(backup_dir)
        for backup_dir in (tmp_path / "_replaced").iterdir()
    ] == [["0", "1", "2"]]
