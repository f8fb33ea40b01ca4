"""Tests for loading CSV files and writing predictions. All malformed lines are synthetic test data."""

import csv
import gzip
import re
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, substring_index, when
from secondsale.schema import TEST_PAIR_SCHEMA
from secondsale.sources import csv_lines
from secondsale.sources.csv_files import QUARANTINE, load_files, load_table
from secondsale.sources.literal import literal_table
from secondsale.sources.pair_file import REQUESTED_PAIRS, PairFile
from tests.building import EDGE_CASE_FIELDS, REMARKS, SpyFolder, settings
from tests.comparing import assert_rows

# Per layout: max digits per field, required field positions, and a validator for coded values.
RULES = {
    "log": (
        csv_lines.LOG,
        [18] * 5 + [9, 9],
        [0, 1, 2, 3, 5, 6],
        lambda values: values[6] <= 3,
    ),
    "profiles": (csv_lines.PROFILES, [18, 9, 9], [0], lambda values: True),
    "train": (
        csv_lines.TRAIN_PAIRS,
        [18, 18, 9],
        [0, 1, 2],
        lambda values: values[2] <= 1,
    ),
    "test": (
        csv_lines.TEST_PAIRS,
        [18, 18, 9],
        [0, 1],
        lambda values: values[2] is None,
    ),
}


def reference_parse_line(line: str, kind: str) -> tuple | str:
    """Return the parsed values of a valid line, or the rejection reason for an invalid one."""
    _, max_digits, required, has_valid_codes = RULES[kind]
    fields = [
        (f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f).strip(" ")
        for f in line.split(",")
    ]
    if len(fields) != len(max_digits):
        return "field_count"
    if any(not fields[position] for position in required):
        return "missing_value"
    if any(
        f and not re.fullmatch(rf"[0-9]{{1,{limit}}}(\.0)?", f)
        for f, limit in zip(fields, max_digits)
    ):
        return "not_a_number"
    values = tuple(int(f.removesuffix(".0")) if f else None for f in fields)
    return values if has_valid_codes(values) else "bad_code"


def assert_matches_reference_parser(spark, lines: list[str], kind: str) -> None:
    layout, line = RULES[kind][0], col("line")
    parsed_df = literal_table(spark, [(text,) for text in lines], "line string").select(
        line, when(layout.is_good(line), layout.values(line)), layout.reason(line)
    )
    for text, values, reason in parsed_df.collect():
        assert (tuple(values) if values else reason) == reference_parse_line(
            text, kind
        ), repr(text)


@pytest.mark.parametrize("kind", RULES)
def test_parser_matches_reference_on_edge_case_fields_in_every_position(spark, kind):
    n_fields = len(RULES[kind][1])
    lines = [
        ",".join(
            [
                *["1"] * position,
                edge_case,
                *["1"] * (n_fields - position - 2),
                last_field,
            ]
        )
        for position in range(n_fields - 1)
        for edge_case in ["1", *EDGE_CASE_FIELDS]
        for last_field in ["0", "1", "2", "3", "3.0", *EDGE_CASE_FIELDS]
    ]
    assert_matches_reference_parser(
        spark,
        [*lines, " ", ",", "1;1;1", "9" * 100_000, " " * 100_000 + ",," * n_fields],
        kind,
    )


@hypothesis_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('01." ', max_size=4), min_size=2, max_size=4).map(",".join),
        min_size=60,
        max_size=60,
    )
)
def test_parser_matches_reference_on_random_lines(spark, lines):
    assert_matches_reference_parser(spark, lines, "profiles")


def test_load_always_skips_first_line_and_quarantines_invalid_lines_with_line_numbers(
    spark, tmp_path, folder
):
    export_dir = tmp_path / "export" / "profiles"
    (export_dir / "nested").mkdir(parents=True)
    long_file_lines = [
        "\ufeffid,age,gender",
        *[f"{user},1,0" if user % 97 else f"{user},x,0" for user in range(2, 2000)],
    ]
    (export_dir / "long.csv").write_text("\n".join(long_file_lines), encoding="utf-8")
    (export_dir / "headless.csv").write_bytes(
        b"5000,1,1\r\n5001,,\r\n\r\nid,age,gender\r\n5001,,\r\n"
    )
    (export_dir / "nested" / "blank_first.csv").write_text("\n6000,3.0,0\n  \n")
    (export_dir / "packed.csv.gz").write_bytes(gzip.compress(b"id\n7000,0,0\n"))
    (export_dir / "empty.csv").write_text("")

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        loaded_df = load_table(str(export_dir.parent), "profiles", folder)

    valid_rows = [(user, 1, 0) for user in range(2, 2000) if user % 97]
    assert_rows(
        loaded_df,
        [
            *valid_rows,
            (5001, None, None),
            (5001, None, None),
            (6000, 3, 0),
            (7000, 0, 0),
        ],
    )
    quarantine_df = (
        (folder / QUARANTINE)
        .read_table("profiles")
        .withColumn("file", substring_index("file", "/", -1))
    )
    assert_rows(
        quarantine_df,
        [
            *[
                ("long.csv", user, "not_a_number", f"{user},x,0")
                for user in range(97, 2000, 97)
            ],
            ("headless.csv", 4, "not_a_number", "id,age,gender"),
            ("blank_first.csv", 3, "field_count", "  "),
        ],
    )


def test_rerun_overwrites_table_and_quarantine(tmp_path, folder):
    for export_name, text in (
        ("first", "header\n1,2,1\nbad\n"),
        ("second", "header\n3,4,0\n"),
    ):
        (tmp_path / export_name / "train_pairs").mkdir(parents=True)
        (tmp_path / export_name / "train_pairs" / "pairs.csv").write_text(text)
        loaded_df = load_table(str(tmp_path / export_name), "train_pairs", folder)
    assert_rows(loaded_df, [(3, 4, 0)])
    assert (folder / QUARANTINE).read_table("train_pairs").isEmpty()


def test_resumed_load_reuses_tables_until_a_file_is_added(spark, tmp_path, folder):
    input_dir = tmp_path / "pairs"
    spy_folder = SpyFolder(spark, folder.path)
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("header\n1,1,0\n")
    for _ in range(2):
        load_files({"train_pairs": str(input_dir)}, spy_folder, resume=True)
    assert (
        spy_folder.written == ["train_pairs"] * 2
    ), "the quarantine and the table, once each"
    (input_dir / "b.csv").write_text("header\n2,2,1\n")
    assert_rows(
        *load_files({"train_pairs": str(input_dir)}, folder, resume=True),
        [(1, 1, 0), (2, 2, 1)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_pair_file_preserves_extra_columns_and_quarantines_invalid_records(
    tmp_path, folder, line_end
):
    # The last three records written to the file are intentionally malformed.
    records = [(index, "7.0", remark, remark) for index, remark in enumerate(REMARKS)]
    with open(tmp_path / "pairs", "w", encoding="utf-8-sig", newline="") as file:
        header = ["user", "merchant", "a, b.c", "note"]
        csv.writer(file, lineterminator=line_end).writerows(
            [header, *records, ("x", 1, "", ""), (1,), (1, 1, 1, 1, 1)]
        )
    pair_file = PairFile.load(str(tmp_path / "pairs"), folder)
    assert pair_file.with_own_names(pair_file.rows).columns == header
    assert_rows(
        pair_file.rows,
        [
            (index, 7, remark or None, remark or None)
            for index, remark in enumerate(REMARKS)
        ],
    )
    assert (folder / QUARANTINE).read_table(REQUESTED_PAIRS).count() == 3
