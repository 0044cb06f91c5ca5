"""Tests for CSV export ingestion. All exports, including the malformed lines, are synthetic."""

import pytest

from classmill.plans.staff.exports import (
    validate_staff_lines,
    employee_csv_column_types,
    employee_csv_ingest,
)
from classmill.sources.csv_exports import read_exports, scan_csv
from classmill.sources.tables import EMPLOYEE_COLUMNS, SCHEMAS
from tests.made_up import HEADER, make_employee, export_line
from tests.support import (
    append_input_file,
    assert_matches_sql,
    create_df,
    rows,
    settings,
    collect_tuples,
)

BAD_LINES = {
    export_line(1) + ",extra": "field_count",
    " ": "field_count",
    export_line(2, age="30.0"): "bad_number:age",
    export_line(3, age=" 30"): "bad_number:age",
    export_line(4, age="+30"): "bad_number:age",
    export_line(5, age=2**31): "bad_number:age",
    export_line(2**63): "bad_number:employee_id",
    export_line(6, avg_training_score='"60,5"'): "bad_number:avg_training_score",
    export_line(7, avg_training_score="1e999"): "bad_number:avg_training_score",
    export_line(8, avg_training_score="60d"): "bad_number:avg_training_score",
    export_line(9, awards_won=2): "bad_flag:awards_won",
    export_line(10, region="NaN"): "missing:region",
    export_line(11, gender='""'): "missing:gender",
}
GOOD_LINES = {
    export_line(-20, department='"Risk, ""A"""'): make_employee(
        -20, department='Risk, "A"'
    ),
    export_line(21, region=" Año ", age='"031"'): make_employee(
        21, region=" Año ", age=31
    ),
    export_line(22, education="", previous_year_rating="NaN"): make_employee(
        22, education=None, previous_year_rating=None
    ),
    export_line(23, avg_training_score="+.5e2"): make_employee(
        23, avg_training_score=50.0
    ),
    export_line(24, department='"' + 'x""' * 20_000 + '"'): make_employee(
        24, department='x"' * 20_000
    ),
}
MIXED_CSV = "\r\n".join(["\N{BYTE ORDER MARK}", HEADER, *BAD_LINES, "", *GOOD_LINES])


def validate_csv(spark, content):
    return rows(
        validate_staff_lines(
            create_df(spark, [("a.csv", content)], SCHEMAS["employee_files"])
        )
    )


def test_invalid_lines_get_rejection_reason_and_valid_values_are_preserved(spark):
    lines = validate_csv(spark, MIXED_CSV)
    assert {row["line"]: row["reason"] for row in lines if row["reason"]} == BAD_LINES
    valid_rows = {
        row["line"]: {name: row[name] for name in EMPLOYEE_COLUMNS}
        for row in lines
        if not row["reason"]
    }
    assert valid_rows == GOOD_LINES


def test_columns_are_resolved_by_header_name(spark):
    reversed_csv = "\n".join(
        ",".join(reversed(line.split(","))) for line in (HEADER, export_line(1))
    )
    (line,) = validate_csv(spark, reversed_csv)
    assert {name: line[name] for name in EMPLOYEE_COLUMNS} == make_employee(1)


@pytest.mark.parametrize(
    "header", [HEADER.upper(), HEADER + ",age", HEADER.replace("gender", "age")]
)
def test_invalid_header_rejects_all_lines(spark, header):
    assert [
        row["reason"] for row in validate_csv(spark, f"{header}\n{export_line(1)}\n")
    ] == ["bad_header"]


def test_ingest_loads_or_quarantines_every_line_and_is_idempotent(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    for name, content in {
        "a.csv": MIXED_CSV,
        "b.csv": HEADER,
        "c.csv": "",
        "d.txt": MIXED_CSV,
    }.items():
        (tmp_path / "exports" / name).write_bytes(content.encode())
    for _ in range(2):
        loaded_df = employee_csv_ingest(
            spark, "unused", tmp_path / "out", files_dir=str(tmp_path / "exports")
        )
    assert loaded_df.count() == len(GOOD_LINES)
    assert (
        dict(
            collect_tuples(
                spark.read.parquet(f"{tmp_path}/out/quarantine").select(
                    "line", "reason"
                )
            )
        )
        == BAD_LINES
    )


def test_chunked_read_matches_whole_file_read(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join([MIXED_CSV, HEADER, *map(export_line, range(5000))]).encode()
    )
    (tmp_path / "b.csv").write_text(HEADER)
    whole_df = read_exports(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        chunked_df = read_exports(spark, str(tmp_path), whole_up_to=1000)
    assert whole_df.count() == 2 and chunked_df.count() > 6
    assert collect_tuples(validate_staff_lines(chunked_df), "line") == collect_tuples(
        validate_staff_lines(whole_df), "line"
    )


def test_types_are_inferred_per_file_from_well_formed_lines(spark, tmp_path):
    content = f'a,b,c,d,e\n1,1,1,NaN,"7"\n-2,{2**63},"1,5",,-8\nshort\n'
    append_input_file(
        tmp_path,
        "employee_files",
        [("x", content), ("y", "a\n"), ("z", ""), ("mixed", MIXED_CSV)],
    )
    types_df = employee_csv_column_types(spark, str(tmp_path))
    assert collect_tuples(
        types_df.filter("path != 'mixed'"), "path", "column_name"
    ) == [
        ("x", "a", 2, 2, "bigint"),
        ("x", "b", 2, 2, "double"),
        ("x", "c", 2, 2, "string"),
        ("x", "d", 2, 0, None),
        ("x", "e", 2, 2, "bigint"),
        ("y", "a", 0, 0, None),
    ]
    assert_matches_sql(types_df, "employee_csv_column_types", tmp_path)


def test_scan_csv_infers_schema_and_reads_nan_as_null(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('id,name,score\n1,"a ""b""",NaN\n2,,0.5\n')
    df = scan_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "int"), ("name", "string"), ("score", "double")]
    assert collect_tuples(df, "id") == [(1, 'a "b"', None), (2, None, 0.5)]
