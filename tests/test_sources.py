"""Tests for line readers, CSV writers, working directories and publication."""

import csv
import gzip
import io
import json
import random
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, assert_true, col, format_string, when

from feedmill.functions.csv_text import csv_record, count_csv_records, is_csv
from feedmill.plans.ingest.file_audits import oversize_lines
from feedmill.sources.archive import unpack
from feedmill.sources.csv_files import (
    PART_INDEX,
    read_csv,
    read_csv_in_order,
    write_csv,
    write_csv_in_order,
)
from feedmill.sources.filesystem import parent, qualify_path
from feedmill.sources.lines import read_numbered_lines
from feedmill.sources.parquet import spread, store
from feedmill.sources.publication import Publication
from feedmill.sources.workspace import work_folder
from tests.support import plain
from tests.support.tables import assert_same_rows, read_part_files, collect_rows

# Synthetic, deliberately malformed text.
DIRTY_FILE = (
    plain.BOM
    + b"".join(
        random.Random(i).choice(
            [
                b"\n",
                b"a\rb\r\n",
                plain.BOM + b"x\n",
                b"S\xe3o\n",
                b"%d%s\n" % (i, b"-" * 90),
            ]
        )
        for i in range(400)
    )
    + b"unterminated"
)


def expected_lines(content):
    return [
        (number, len(raw), raw.decode(errors="replace"))
        for number, raw in enumerate(plain.split_byte_lines(content), 1)
    ]


def python_csv(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


@pytest.fixture(scope="module")
def awkward_rows():
    rng = random.Random(4)
    tokens = [*"a,\"\r\n \\#é\t'\ufeff\0", "\r\n", '""']
    return [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "abc")
        for _ in range(3_000)
    ]


@pytest.mark.parametrize("split_bytes", [257, 1_000, 1_000_000])
def test_line_numbers_are_independent_of_split_size(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    for name in ("a b%.jsonl", "c.jsonl"):
        (tmp_path / name).write_bytes(DIRTY_FILE)
    (tmp_path / "d.jsonl.gz").write_bytes(gzip.compress(DIRTY_FILE))
    lines_df = read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(lines_df.select("line_number", "byte_length", "line_text")),
        expected_lines(DIRTY_FILE) * 3,
    )


def test_oversize_line_is_counted_with_null_text(spark, tmp_path):
    (tmp_path / "feed").write_bytes(b"123456789\n123456789\r\nx")
    lines_df = read_numbered_lines(spark, str(tmp_path), max_line_bytes=10).select(
        "line_number", "line_text"
    )
    assert sorted(collect_rows(lines_df)) == [(1, "123456789"), (2, None), (3, "x")]


def test_oversize_lines_report_byte_offset_and_length(spark):
    content = plain.BOM + b"0123456789\n\n\xff\xff3456789\n123456789\r\n0123456789A"
    files_df = spark.createDataFrame(
        [(1, "p", content)], "file_id long, provider string, file_bytes binary"
    )
    oversize_df = oversize_lines(files_df, max_line_bytes=10).select(
        "line_number", "byte_offset", "byte_length"
    )
    assert collect_rows(oversize_df) == [(1, 3, 10), (4, 25, 10), (5, 36, 11)]


def test_unpack_preserves_file_bytes(spark, tmp_path):
    files_df = spark.createDataFrame(
        [(-1, b""), (2, DIRTY_FILE)], "file_id long, file_bytes binary"
    )
    unpack(files_df, "file_id", ".jsonl", str(tmp_path / "a folder"))
    written = {
        path.name: path.read_bytes() for path in (tmp_path / "a folder").iterdir()
    }
    assert written == {"-1.jsonl": b"", "2.jsonl": DIRTY_FILE}


def test_csv_part_files_have_headers_and_round_trip(spark, tmp_path, awkward_rows):
    header = ["Id", "Nome, curto", "País"]
    path = str(tmp_path / "out")
    write_csv(
        spark.createDataFrame(awkward_rows, list("abc")),
        csv_record(array(*"abc")),
        header,
        path,
    )
    parts = read_part_files(path)
    header_bytes = python_csv([header])
    assert len(parts) > 2 and all(part.startswith(header_bytes) for part in parts)
    assert b"".join(part.removeprefix(header_bytes) for part in parts) == python_csv(
        awkward_rows
    )
    assert_same_rows(
        collect_rows(read_csv(spark, path, list("abc")).fillna("")), awkward_rows
    )


def test_ordered_part_files_concatenate_into_single_csv(spark, tmp_path, awkward_rows):
    header = ("Id", "Nome, curto", "País")
    path = str(tmp_path / "out")
    shuffled_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(awkward_rows)], list("nabc")
    ).repartition(5)
    write_csv_in_order(shuffled_df, csv_record(array(*"abc")), header, path, ["n"])
    assert len(read_part_files(path)) > 2
    assert b"".join(read_part_files(path)) == python_csv([header, *awkward_rows])
    actual_df = read_csv_in_order(spark, path, list("abc")).fillna("")
    assert sorted(collect_rows(actual_df)) == [
        (i, *row) for i, row in enumerate([header, *awkward_rows])
    ]


def test_ordered_part_files_are_sized_by_bytes_regardless_of_shuffle_partitions(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    record = format_string("%08d", "id")
    write_csv_in_order(
        spark.range(100_000),
        record,
        ["N"],
        str(tmp_path / "out"),
        ["id"],
        part_bytes=40_000,
    )
    parts = read_part_files(tmp_path / "out")
    assert max(map(len, parts)) < 60_000
    assert b"".join(parts) == python_csv(
        [["N"], *([f"{i:08d}"] for i in range(100_000))]
    )


def test_part_index_skips_files_outside_requested_range(spark, tmp_path):
    path = tmp_path / "out"
    write_csv_in_order(
        spark.range(1, 1_001), format_string('"%d\n"', "id"), ["N"], str(path), ["id"]
    )
    assert json.loads((path / PART_INDEX).read_text())["records"] == [
        part.count(b"\r\n") for part in read_part_files(path)
    ]
    shutil.copytree(path, tmp_path / "bare", ignore=shutil.ignore_patterns("_*"))
    expected = [(i, f"{i}\n") for i in range(990, 1_000)]
    assert (
        sorted(
            collect_rows(
                read_csv_in_order(spark, str(tmp_path / "bare"), ["n"], 990, 999)
            )
        )
        == expected
    )
    # Corrupt all but the last part file so that reading any of them fails checksum verification.
    for part in sorted(path.glob("part-*"))[:-1]:
        part.write_bytes(b"damaged")
    assert (
        sorted(
            collect_rows(
                read_csv_in_order(spark, str(path), ["n"], first=990, last=999)
            )
        )
        == expected
    )


def test_empty_csv_includes_header(spark, tmp_path):
    empty_df = spark.createDataFrame([], "a string")
    write_csv(empty_df, col("a"), ["A"], str(tmp_path / "any"))
    write_csv_in_order(empty_df, col("a"), ["A"], str(tmp_path / "ordered"), ["a"])
    assert (
        read_part_files(tmp_path / "any")
        == read_part_files(tmp_path / "ordered")
        == [b"A\r\n"]
    )


def test_large_csv_is_validated_without_stack_overflow(spark):
    valid_csv = python_csv([("a", 'b"\r\n' * 200_000), *[("c", "")] * 200_000]).decode()
    input_df = spark.createDataFrame([(valid_csv,), (valid_csv + '"',)], "text string")
    counts_df = input_df.select(
        when(is_csv(col("text"), 2), count_csv_records(col("text")))
    )
    assert collect_rows(counts_df) == [(200_001,), (None,)]


def test_run_is_not_visible_until_committed(spark, tmp_path):
    publication = Publication(spark, str(tmp_path / "out [1]"))
    with publication.new_run() as first_run:
        assert publication.current() is None
    with publication.new_run() as second_run:
        assert publication.current().endswith(first_run)
    assert publication.current().endswith(second_run)


def test_failed_write_preserves_table_and_removes_only_its_run_directory(
    spark, tmp_path
):
    publication = Publication(spark, str(tmp_path))
    publication.replace_table(spark.range(3))
    (tmp_path / "_runs" / "0000000002-someone-else").mkdir()
    (tmp_path / "notes.tmp").touch()
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="disk full"):
        publication.replace_table(
            spark.range(1, numPartitions=1).filter(
                assert_true(col("id") > 0, "disk full").isNull()
            )
        )
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert publication.table().count() == 3


def test_working_directories_are_unique_and_under_checkpoint_dir(spark):
    first_dir = work_folder(spark, "test")
    second_dir = work_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir
    assert (
        parent(spark, first_dir)
        == parent(spark, second_dir)
        == qualify_path(spark, checkpoint_dir)
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(cluster_session, "test")


def test_only_small_file_backed_inputs_are_repartitioned(spark, tmp_path, monkeypatch):
    generated_df = spark.range(100, numPartitions=1)
    stored_df = store(generated_df, str(tmp_path / "a table"))
    assert spread(generated_df) is generated_df
    assert (
        spread(stored_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr("feedmill.sources.parquet.input_bytes", lambda df: 2**50)
    assert spread(stored_df) is stored_df
