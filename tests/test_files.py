"""Tests for reading CSV and text files from folders."""

import csv
import io
from random import Random

from smeltery.entities import FILE_PATH
from smeltery.functions import csv_text
from smeltery.sources import files
from smeltery.sources.csv_files import open_csv_files
from tests.samples import evaluate_expression, frame, collect_sorted_tuples, write_files


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    file_contents = {
        "in put/[1]+%.csv": '\ufeffA,"b"\r\n1," x,y"\r\n\r\n2.5\r\n',
        "b.csv": "b,c,a\nz,,3,4",
    }
    first_path, second_path = write_files(tmp_path, file_contents)
    with open_csv_files(spark, [first_path, second_path]) as batch:
        assert batch.columns() == ["b", "a", "c"]
        rows = collect_sorted_tuples(batch.read({"a": "int", "b": "string"}))
    assert rows == [
        (None, None, first_path),
        (1, " x,y", first_path),
        (3, "z", second_path),
    ]


def test_file_split_across_partitions_round_trips(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng, buffer = Random(1), io.StringIO()
    rows = [(row_id, "".join(rng.choices('ab ,"\\#é', k=8))) for row_id in range(1000)]
    csv.writer(buffer).writerows([("id", "note"), *rows])
    with open_csv_files(
        spark, write_files(tmp_path, {"t.csv": buffer.getvalue()})
    ) as batch:
        assert (
            collect_sorted_tuples(
                batch.read({"id": "int", "note": "string"}), "id", "note"
            )
            == rows
        )
    lines = collect_sorted_tuples(
        files.read_lines(spark, str(tmp_path)), "line_no", "line_text"
    )
    assert lines == list(enumerate(buffer.getvalue().splitlines(), start=1))


def test_infers_narrowest_type_that_fits_all_values(spark, tmp_path):
    samples = [
        ("int", "+1", "-2147483648"),
        ("bigint", "1", "2147483648"),
        ("double", "1", "9223372036854775808"),
        ("double", "NaN", "-.5e3"),
        ("boolean", "TRUE", "false"),
        ("date", "2024-02-29", ""),
        ("timestamp", "2024-02-29", "2024-02-29 23:59:59"),
        ("string", "2024-02-29", "2023-02-29"),
        ("string", "1", "true"),
        ("string", "1", " 1"),
        ("string", "", ""),
    ]
    expected_types, *rows = zip(*samples)
    column_names = [f"c{index}" for index in range(len(expected_types))]
    text = "\n".join(map(",".join, [column_names, *rows]))
    with open_csv_files(spark, write_files(tmp_path, {"t.csv": text})) as batch:
        assert batch.infer_types(column_names) == dict(
            zip(column_names, expected_types)
        )


def test_fields_split_on_unquoted_commas(spark):
    rng = Random(2)
    lines = ["".join(rng.choices('é,"', k=rng.randrange(12))) for _ in range(500)]
    expected = {line: 1 + "".join(line.split('"')[::2]).count(",") for line in lines}
    assert evaluate_expression(spark, csv_text.field_count("text"), lines) == expected
    assert (
        evaluate_expression(spark, f"size({csv_text.split_fields('text')})", lines)
        == expected
    )


def test_large_archived_file_is_restored_in_parts_with_original_path(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "LINES_PER_PART", 10)
    path = "/landing/a=b c+d/%2F" + "é/:" * 130 + "/sales.csv"
    folder = str(tmp_path / "raw")
    lines = [
        (path, line_no, text)
        for line_no, text in enumerate(["id", *map(str, range(35))], 1)
    ]
    archive_df = frame(
        spark, "file_path string, line_no bigint, line_text string", lines
    )
    files.restore_csv_files(archive_df, folder)
    assert (
        collect_sorted_tuples(files.list_files(spark, folder), "file_path")
        == [(path,)] * 4
    )
    with open_csv_files(spark, [folder]) as batch:
        assert collect_sorted_tuples(batch.read({"id": "int"}), "id", FILE_PATH) == [
            (n, path) for n in range(35)
        ]


def test_restored_documents_match_archive(spark, tmp_path):
    documents = [
        ("/conf/a b.yml", "x: é\r\n\n"),
        ("/conf/empty.yml", ""),
        ("/conf/z/y.yml", "y"),
    ]
    folder = str(tmp_path / "conf")
    files.restore_documents(
        frame(spark, "file_path string, file_text string", documents), folder
    )
    assert collect_sorted_tuples(files.read_documents(spark, folder)) == documents


def test_each_non_blank_line_produces_one_row(spark, tmp_path):
    file_contents = {"t.csv": "  \na\n\t\n \nx\ry\na\n", "blank.csv": "\n \n"}
    with open_csv_files(spark, write_files(tmp_path, file_contents)) as batch:
        assert collect_sorted_tuples(batch.read({"a": "string"}), "a") == [
            ("\t",),
            ("a",),
            ("x\ry",),
        ]


def test_batched_listing_of_large_folder_matches_single_pass(
    spark, tmp_path, monkeypatch
):
    paths = [
        "top.csv",
        "a/1/x.csv",
        "a/[2]/x.csv",
        "a/x.csv",
        "b/1/deep/x.csv",
        "_work/1/x.csv",
    ]
    write_files(tmp_path, dict.fromkeys([*paths, "b/.draft.csv"], "id"))
    single_pass_rows = collect_sorted_tuples(files.list_files(spark, str(tmp_path)))
    monkeypatch.setattr(files, "CROWDED_LEVEL", 5)
    monkeypatch.setattr(files, "LISTING_STEPS", 2)
    batched_df = files.list_files(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(batched_df) == single_pass_rows
        and len(single_pass_rows) == 5
    )
    assert all(path.endswith(".parquet") for path in batched_df.inputFiles())
