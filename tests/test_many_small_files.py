"""Tests that many small files are listed once, then read and written in parallel. All test files are synthetic."""

import zlib
from collections import Counter
from pathlib import Path

import pytest

from feedmill.clubs.tables import unpacked_deliveries
from feedmill.sources.lines import read_lines, read_numbered_lines
from feedmill.sources.task_files import TaskFolder
from tests.support.plain import BOM
from tests.support.tables import assert_same_rows, collect_rows
from tests.test_inventory import CLUB, write_files
from tests.test_plans import get_query_plan

CONTENTS = (b"", BOM, BOM + b"a\r\n\nb", b"\xff\rc\n", b"x" * 30 + b"\nd\n")
FILES = {f"lot [{i % 3}]/50% {i}": CONTENTS[i % len(CONTENTS)] for i in range(1_100)}
FILE_IDS = [i**5 for i in range(-300, 1_300)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    rows = [
        (file_id, CLUB % str(file_id).encode() + b'{"a":1,}') for file_id in FILE_IDS
    ]
    spark.createDataFrame(rows, "file_id bigint, file_bytes binary").write.parquet(
        f"{archive_dir}/feed_files.parquet"
    )
    return str(archive_dir)


def test_inventory_reader_is_used_and_matches_spark_text_reader(
    spark, tmp_path, monkeypatch
):
    input_dir = write_files(tmp_path / "in", FILES)
    columns = ["source_file", "line_number", "byte_length", "line_text"]
    assert "Scan text" not in get_query_plan(read_lines(spark, input_dir))
    from_inventory = collect_rows(
        read_numbered_lines(spark, input_dir, max_line_bytes=20).select(columns)
    )
    monkeypatch.setattr(TaskFolder, "is_reachable", lambda folder: False)
    assert_same_rows(
        from_inventory,
        collect_rows(
            read_numbered_lines(spark, input_dir, max_line_bytes=20).select(columns)
        ),
    )


def test_reads_file_with_spark_only_codec_among_small_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", FILES | {"packed.deflate": zlib.compress(b"packed\n")}
    )
    assert read_lines(spark, input_dir).filter("line_text = 'packed'").count() == 1


def test_deliveries_are_balanced_across_directories_in_id_order(spark, archive):
    with unpacked_deliveries(spark, archive) as unpacked_dir:
        paths = sorted(
            Path(unpacked_dir.removeprefix("file:")).rglob("*.jsonl"), key=str
        )
    assert [int(path.stem.partition("_")[2]) for path in paths] == FILE_IDS
    assert max(Counter(path.parent for path in paths).values()) < 600
