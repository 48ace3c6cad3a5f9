"""Test CSV reads and writes against Python's csv module, using synthetic edge-case text."""

import csv
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.types import StructType

from feira.sources.csv_files import read_csv, write_csv
from tests.comparing import assert_same_rows

TEXT_FRAGMENTS = (*'",\n\r\\\t #🙂\0\uffff', '""', "\r\n", '\\"', "null", "ãb")
NOTES_SCHEMA = (
    StructType().add("line_no", "long").add("number", "integer").add("note", "string")
)


def generate_notes(
    count: int, fragments: tuple[str, ...] = TEXT_FRAGMENTS
) -> list[tuple[int, str | None]]:
    rng = Random(count)
    texts = ("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(count))
    return [(number, text or None) for number, text in enumerate(texts)]


def write_csv_export(
    path: Path, rows: list, header=("number", "note"), line_end="\n", encoding="utf-8"
):
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


def collect_in_line_order(df) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("line_no").drop("line_no").collect()]


@pytest.fixture
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    return session


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_read_preserves_text_and_numbers_rows_in_order(
    spark, tmp_path, line_end, encoding
):
    rows = [*generate_notes(800), (800, "long\n" * 50_000)]
    path = write_csv_export(
        tmp_path / "notes.csv", rows, line_end=line_end, encoding=encoding
    )
    assert collect_in_line_order(read_csv(spark, path, NOTES_SCHEMA)) == rows


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_splits_large_files_at_record_boundaries(
    tiny_splits, tmp_path, line_end, encoding
):
    rows = generate_notes(1200)
    rows[300], rows[900] = (300, "over\nseveral,\nsplits\n" * 150), (
        900,
        "one line" * 300,
    )
    for file_name, file_rows in (
        ("a.csv", rows[:700]),
        ("b.csv", rows[700:1195]),
        ("c.csv", rows[1195:]),
    ):
        write_csv_export(
            tmp_path / file_name, file_rows, line_end=line_end, encoding=encoding
        )
    df = read_csv(tiny_splits, str(tmp_path / "*.csv"), NOTES_SCHEMA)
    assert collect_in_line_order(df) == rows
    assert (
        len(
            read_csv(
                tiny_splits, str(tmp_path / "a.csv"), NOTES_SCHEMA[1:]
            ).inputFiles()
        )
        > 8
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_large_file_of_single_line_records_without_copying(
    tiny_splits, tmp_path, line_end
):
    rows = generate_notes(
        1000, tuple(fragment for fragment in TEXT_FRAGMENTS if "\n" not in fragment)
    )
    path = write_csv_export(tmp_path / "notes.csv", rows, line_end=line_end)
    assert collect_in_line_order(read_csv(tiny_splits, path, NOTES_SCHEMA)) == rows
    unnumbered_df = read_csv(tiny_splits, path, NOTES_SCHEMA[1:])
    assert unnumbered_df.inputFiles() == [Path(path).as_uri()]
    assert unnumbered_df.rdd.getNumPartitions() > 8


@pytest.mark.parametrize("session", ["spark", "tiny_splits"])
def test_quote_in_unquoted_field_is_literal_for_any_split_size(
    request, tmp_path, session
):
    raw_to_parsed = {
        'tela de 5" boa': 'tela de 5" boa',
        '"two\n7,lines"': "two\n7,lines",
        '"ends on its own line\n"': "ends on its own line\n",
        '"\n,""\n8,"': '\n,"\n8,',
        'x"': 'x"',
    }
    fields = Random(1).choices(list(raw_to_parsed), k=600)
    path = tmp_path / "notes.csv"
    path.write_text(
        "number,note\n" + "".join(f"{i},{field}\n" for i, field in enumerate(fields))
    )
    df = read_csv(request.getfixturevalue(session), str(path), NOTES_SCHEMA)
    assert collect_in_line_order(df) == [
        (i, raw_to_parsed[field]) for i, field in enumerate(fields)
    ]


@pytest.mark.parametrize("session", ["spark", "tiny_splits"])
def test_unescaped_quote_in_quoted_field_raises_for_any_split_size(
    request, tmp_path, session
):
    path = tmp_path / "notes.csv"
    valid_records = '1,"two\nlines"\n' * 200
    path.write_text(f'number,note\n{valid_records}2,"tela de 5" boa"\n{valid_records}')
    with pytest.raises(Exception, match="Unescaped quote"):
        read_csv(request.getfixturevalue(session), str(path), NOTES_SCHEMA).collect()


def test_resolves_columns_by_name_and_preserves_existing_line_numbers(spark, tmp_path):
    header = ("note", "extra", "line_no", "number")
    path = write_csv_export(tmp_path / "notes.csv", [("01310", "x", 70, 1)], header)
    assert read_csv(spark, path, NOTES_SCHEMA).collect() == [(70, 1, "01310")]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks note"):
        read_csv(
            spark,
            write_csv_export(tmp_path / "notes.csv", [(1,)], ("number",)),
            NOTES_SCHEMA,
        )


def test_read_raises_on_type_mismatch(spark, tmp_path):
    path = write_csv_export(
        tmp_path / "notes.csv", [(1, "fine"), ("two", "not a number")]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(spark, path, NOTES_SCHEMA).collect()


def test_read_raises_on_inconsistent_headers(spark, tmp_path):
    write_csv_export(tmp_path / "a.csv", [(1, 2)])
    write_csv_export(tmp_path / "b.csv", [(3, 4)], ("note", "number"))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_written_files_round_trip_through_spark_and_python_readers(spark, tmp_path):
    rows = [*generate_notes(800), (800, "")]
    write_csv(
        spark.createDataFrame(rows, NOTES_SCHEMA[1:]), str(tmp_path), replace=True
    )
    df = read_csv(spark, str(tmp_path), NOTES_SCHEMA[1:], keep_empty_text=True)
    assert_same_rows(df.collect(), rows)

    records = []
    for part_file in tmp_path.glob("part-*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += [
                (int(row["number"]), row["note"]) for row in csv.DictReader(file)
            ]
    assert_same_rows(records, [(number, note or "") for number, note in rows])


def test_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), replace=True)
    assert (tmp_path / "thesis.txt").read_text() == "precious"
