"""Tests for reading and writing CSV files."""

import csv
import gzip
import io
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from rateloom.session import create_small_dataframe
from rateloom.sources import files
from rateloom.sources.csv_files import (
    list_csv_files,
    read_by_header,
    read_by_position,
    write_csv,
)
from rateloom.sources.csv_records import parse_fields
from tests.comparing import collect_sorted_rows
from tests.conftest import remote
from tests.made_up import read_rows, write_rows

EDGE_CASE_VALUES = (
    "a,b",
    'say "no"',
    '"',
    "two\nlines",
    "old\r\nbreak",
    "\n\n",
    " padded ",
    "back\\",
    "#é😀",
)


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    return session


def collect_in_file_order(df):
    return [tuple(row) for row in df.orderBy("line_no").drop("line_no").collect()]


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("single_file", [False, True])
def test_edge_case_values_round_trip(spark, tmp_path, single_file):
    schema = "`Country (U.S.)` string, b string"
    input_df = create_small_dataframe(
        spark, [(text, None) for text in EDGE_CASE_VALUES], schema
    )
    path = tmp_path / "odd [1] {name} 50%.csv"
    write_csv(input_df.repartition(3), str(path), single_file=single_file)
    result_df = read_by_header(spark, str(path))
    assert path.is_file() == single_file
    assert result_df.columns == input_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(input_df)


def test_empty_dataframe_writes_header_only(spark, tmp_path):
    empty_df = create_small_dataframe(spark, [], "a string, b string")
    write_csv(empty_df, str(tmp_path / "t.csv"), single_file=True)
    assert read_rows(tmp_path / "t.csv") == [["a", "b"]]
    assert read_by_header(spark, str(tmp_path / "t.csv")).count() == 0


def test_preserves_single_column_null_row(spark, tmp_path):
    write_csv(
        create_small_dataframe(spark, [(None,), ("1",)], "npi string"),
        str(tmp_path / "t.csv"),
    )
    assert collect_sorted_rows(read_by_header(spark, str(tmp_path / "t.csv"))) == [
        (None,),
        ("1",),
    ]


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b'\xef\xbb\xbfcode,name\r\n0470,"x,y"\r\n\r\n')
    df = read_by_header(spark, str(tmp_path / "t.csv"))
    assert (df.columns, collect_sorted_rows(df)) == (
        ["code", "name"],
        [("0470", "x,y")],
    )


@pytest.mark.parametrize("bad_row", [("1",), ("1", "2", "3")])
def test_wrong_field_count_raises_despite_column_pruning(spark, tmp_path, bad_row):
    path = write_rows(tmp_path / "t.csv", ("x", "y"), ("1", "2"), bad_row)
    with pytest.raises(Exception, match="MALFORMED"):
        read_by_position(spark, path, ["a", "b"]).select("a").collect()


@pytest.mark.parametrize(
    "texts", [("plain", 'a "quote"'), EDGE_CASE_VALUES], ids=["one line", "breaks"]
)
def test_splits_large_part_files_and_preserves_row_order(small_tasks, tmp_path, texts):
    rows = [(str(n), texts[n % len(texts)], texts[n % 2]) for n in range(900)]
    write_rows(tmp_path / "t.csv" / "part 1.csv", ("x", "y", "z"), *rows[:500])
    write_rows(tmp_path / "t.csv" / "part 2.csv", ("x", "y", "z"), *rows[500:])
    columns = ["a", "b.b", "c c"]
    df = read_by_position(small_tasks, str(tmp_path / "t.csv"), columns, numbered=True)
    assert collect_in_file_order(df) == rows
    assert max_partition_size(df) < 300


def test_wrong_field_count_raises_in_large_multiline_file(small_tasks, tmp_path):
    path = write_rows(
        tmp_path / "t.csv", ("x", "y"), *[("1", "two\nlines")] * 900, ("1",)
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_by_position(small_tasks, path, ["a", "b"]).select("a").collect()


def test_quotes_in_unquoted_fields_do_not_merge_rows(small_tasks, tmp_path):
    (tmp_path / "t.csv").write_text("x,y\n" + '1,a 5" tube\n' * 900)
    df = read_by_position(small_tasks, str(tmp_path / "t.csv"), ["a", "b"])
    assert collect_sorted_rows(df) == [("1", 'a 5" tube')] * 900
    assert max_partition_size(df) < 100


@pytest.mark.parametrize(
    ("split_bytes", "cores", "batch_lines"),
    [
        (1 << 20, 1, 10_000),
        (1 << 20, 5, 10_000),
        (150, 8, 10_000),
        (1 << 20, 2, 1),
        (400, 1, 7),
    ],
)
def test_parsing_is_independent_of_partitioning_and_batch_size(
    spark, tmp_path, split_bytes, cores, batch_lines
):
    rng = random.Random(2)
    fields = (
        "x",
        " ",
        "",
        '5" tube',
        'a""b',
        '"a\r\nb"',
        '"a\nb"',
        '"\n\n"',
        '""""',
        '"q" and',
        '","',
        '"a,b\n"',
        '"' + "line\n" * 70 + '"',
        '"\n"",\n"',
        "a",
        "b",
        "é😀",
    )
    line_endings = ("\n", "\r\n", "\n\n", "\r\n\r\n")
    records = (
        rng.choice(line_endings) + ",".join(rng.sample(fields, 2)) for _ in range(90)
    )
    text = "\na,b" + "".join(records)
    (tmp_path / "t.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.files.minPartitionNum", str(cores))
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_lines))
    _, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    df = read_by_header(session, str(tmp_path / "t.csv"), numbered=True)
    assert collect_in_file_order(df) == [
        tuple(field or None for field in row) for row in expected
    ]


@pytest.mark.parametrize(
    ("content", "values"),
    [
        (b"a\nx\r\n \ny\n", ["x", " ", "y"]),
        (b"a\na\nb\na", ["a", "b", "a"]),
        (b"a\r1\r2\r", ["1", "2"]),
    ],
    ids=["a lone space", "rows like the header", "carriage returns"],
)
def test_data_rows_are_not_skipped_as_blank_or_header_lines(
    spark, tmp_path, content, values
):
    (tmp_path / "t.csv").write_bytes(content)
    df = read_by_header(spark, str(tmp_path / "t.csv"), numbered=True)
    assert collect_in_file_order(df) == list(zip(values))


def test_invalid_utf8_reads_identically_in_single_line_and_multiline_files(
    spark, tmp_path
):
    results = []
    for name, note in (("plain.csv", b"x"), ("broken.csv", b'"x\ny"')):
        (tmp_path / name).write_bytes(b"id,note\n1,caf\xe9\n2," + note)
        df = read_by_header(spark, str(tmp_path / name)).filter("id = '1'")
        results.append(collect_sorted_rows(df.select(F.hex("note"))))
    assert results[0] == results[1] != []


def test_reads_very_long_multiline_header(spark, tmp_path):
    header = ["a" * 140_001, 'two\n"lines"']
    df = read_by_header(spark, write_rows(tmp_path / "t.csv", header, ("1", "2")))
    assert (df.columns, collect_sorted_rows(df)) == (header, [("1", "2")])


def test_unterminated_quote_raises(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a\n"open\n2\n')
    with pytest.raises(ValueError, match="never closed"):
        read_by_header(spark, str(tmp_path / "t.csv"))


@pytest.mark.parametrize("count", [0, 40])
@pytest.mark.parametrize("place", [str, remote])
def test_single_file_output_is_identical_across_filesystems(
    spark, tmp_path, place, count
):
    texts = (*EDGE_CASE_VALUES, "", None, "lone\rreturn")
    rows = [(texts[n % len(texts)], str(n)) for n in range(count)]
    input_df = create_small_dataframe(spark, rows, "a string, b string")
    write_csv(
        input_df, place(tmp_path / "t.csv"), header=["npi", "NPI"], single_file=True
    )
    expected_path = Path(write_rows(tmp_path / "expected.csv", ("npi", "NPI"), *rows))
    assert (tmp_path / "t.csv").read_bytes() == expected_path.read_bytes()


def test_single_file_write_is_parallel_without_filesystem_concat(
    spark, tmp_path, monkeypatch
):
    original_data_files = files.data_files
    part_files = []

    def spy_data_files(*args) -> list[files.FileEntry]:
        entries = original_data_files(*args)
        part_files.extend(entries)
        return entries

    monkeypatch.setattr(files, "data_files", spy_data_files)
    write_csv(
        spark.range(1200, numPartitions=12),
        remote(tmp_path / "t.csv"),
        single_file=True,
    )
    assert (tmp_path / "t.csv").read_text().split() == ["id", *map(str, range(1200))]
    assert len(part_files) == 12


def test_value_not_matching_declared_type_raises(spark, tmp_path):
    path = write_rows(tmp_path / "t.csv", ("npi",), ("pending",))
    with pytest.raises(Exception, match="npi holds no integer: pending"):
        read_by_header(spark, path, types={"npi": "integer"}).collect()


def test_lists_only_files_with_lowercase_csv_extension(spark, tmp_path):
    for name in ("a.csv", "b.CSV", "notes.txt", "sub/c.csv", "folder.csv/d.csv"):
        write_rows(tmp_path / name, ("x",))
    assert [entry.name for entry in list_csv_files(spark, str(tmp_path))] == ["a.csv"]


@pytest.mark.parametrize("width", [1, 3])
def test_random_special_characters_round_trip(spark, tmp_path, width):
    rng = random.Random(1)
    special_chars = "\",\n\r \\#\t'a\0\x1a\x85\u2028\ufeff"
    rows = [
        tuple(
            "".join(rng.choices(special_chars, k=rng.randint(1, 4)))
            for _ in range(width)
        )
        for _ in range(3000)
    ]
    schema = ", ".join(f"c{index} string" for index in range(width))
    write_csv(create_small_dataframe(spark, rows, schema), str(tmp_path / "t.csv"))
    assert collect_sorted_rows(
        read_by_header(spark, str(tmp_path / "t.csv"))
    ) == sorted(rows)


def test_reads_many_part_files_in_filename_order(spark, tmp_path):
    rows = [(str(n), "x" * (n % 7 + 1)) for n in range(300)]
    for n, row in enumerate(rows):
        write_rows(tmp_path / "t.csv" / f"part {n:03d}.csv", ("a", "b"), row)
    (tmp_path / "t.csv" / "empty.csv").touch()
    assert (
        collect_in_file_order(
            read_by_header(spark, str(tmp_path / "t.csv"), numbered=True)
        )
        == rows
    )


def test_reads_gzipped_file_by_header(small_tasks, tmp_path):
    rows = [(str(n), f"line\n{n}") for n in range(3000)]
    uncompressed_path = Path(write_rows(tmp_path / "t.csv", ("a", "b"), *rows))
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(uncompressed_path.read_bytes()))
    df = read_by_header(small_tasks, str(tmp_path / "t.csv.gz"), numbered=True)
    assert collect_in_file_order(df) == rows


def test_parse_fields_matches_python_csv_on_short_records(spark):
    texts = (
        "".join(chars)
        for n in range(1, 7)
        for chars in product('é,"\x1e\x1f', repeat=n)
    )
    parsed = ((text, list(csv.reader([f"{text}\n", "next"]))) for text in texts)
    expected = {text: rows[0] for text, rows in parsed if len(rows) == 2}
    records_df = create_small_dataframe(
        spark, ((text,) for text in expected), "record string"
    )
    assert (
        dict(records_df.select("record", parse_fields("record")).collect()) == expected
    )
