"""Tests that every input file is listed and read, and that publishing requires the listing and reads to reconcile.

All feeds and corrupt files are synthetic.
"""

import bz2
import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from feedmill.cli import main
from feedmill.sources import inventory
from feedmill.sources.inventory import build_inventory
from feedmill.sources.lines import read_lines, read_numbered_lines
from feedmill.streaming.file_ingest import FileIngest
from tests.support.plain import BOM, split_byte_lines
from tests.support.tables import assert_same_rows, collect_rows
from tests.test_sources import DIRTY_FILE

CLUB = b'{"club_id":"%s","championship":"SERIE A","players":[{},{}]}\n'
TEN_LINES = CLUB % b"A" * 8 + b"\nbroken"


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def snapshot(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def list_file_sizes(spark, path, **options):
    return dict(
        collect_rows(
            build_inventory(spark, str(path), **options).files.select(
                "relative_path", "listed_bytes"
            )
        )
    )


@pytest.mark.parametrize("split_bytes", [2, 257, 1_000_000])
def test_hidden_files_yield_same_lines_for_any_split_size(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    boundary_lines = b"\n".join(b"x" * size for size in (49, 50, 51))
    contents = [
        DIRTY_FILE[:600],
        BOM,
        BOM + b"\n",
        b"\n\n",
        b"\xef\xbb",
        boundary_lines,
    ]
    files = {f"_{i}": content for i, content in enumerate(contents)}
    compressed_files = {
        "_a.gz": gzip.compress(DIRTY_FILE),
        ".b.bz2": bz2.compress(DIRTY_FILE),
    }
    lines = read_lines(
        spark, write_files(tmp_path, files | compressed_files), max_line_bytes=50
    ).collect()
    for name, content in (files | dict.fromkeys(compressed_files, DIRTY_FILE)).items():
        actual = [
            line[3:]
            for line in sorted(
                line for line in lines if line.source_file.endswith(name)
            )
        ]
        expected = (
            (len(raw), raw.decode(errors="replace"))
            for raw in split_byte_lines(content)
        )
        assert actual == [
            (size, text if size < 50 else None) for size, text in expected
        ]


def test_hidden_files_can_be_read_by_path_or_glob(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a/_clubs.jsonl": TEN_LINES,
            "a/clubs.jsonl": b"1",
            "a/other": b"2",
            "b/10:00.jsonl": b"3\n4",
        },
    )
    expected = {
        "a/_clubs.jsonl": 10,
        "a/*.jsonl": 11,
        "a/_c*": 10,
        "[a]": 12,
        "b/10:00.jsonl": 2,
    }
    assert {
        pattern: read_lines(spark, f"{tmp_path}/{pattern}").count()
        for pattern in expected
    } == expected
    numbered_df = read_numbered_lines(spark, f"{tmp_path}/b")
    assert collect_rows(numbered_df.select("line_number", "line_text")) == [
        (1, "3"),
        (2, "4"),
    ]
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/c*")


def test_only_internal_files_are_excluded_by_default(spark, tmp_path, capsys):
    internal_files = [
        ".feed.crc",
        f".{'0' * 32}.unfinished",
        f"north/_runs/0000000001-{'a' * 32}/report.json",
    ]
    write_files(
        tmp_path, dict.fromkeys(["feed", "_temporary/0/part", *internal_files], b"x")
    )
    assert list_file_sizes(spark, tmp_path) == {"feed": 1, "_temporary/0/part": 1}
    assert main(["run", str(tmp_path), str(tmp_path), "--skip", "_temp*"]) == 0
    assert json.loads(capsys.readouterr().out)["linhas_lidas"] == 1


def test_wide_directory_tree_uses_distributed_listing(spark, tmp_path, monkeypatch):
    files = {
        f"p{i % 40}/{'_' * (i % 2)}d{i % 7}/e{i % 3}/f{i}": b"x" * i for i in range(400)
    } | {"top": b"x"}
    monkeypatch.setattr(inventory, "_MAX_FOLDERS_PER_TASK", 6)
    listing = build_inventory(spark, write_files(tmp_path, files))
    assert listing.files.inputFiles()
    assert_same_rows(
        collect_rows(listing.files),
        [(name, len(content), "/_" in name) for name, content in files.items()],
    )
    assert (listing.file_count, listing.overlooked_count, listing.overlooked_bytes) == (
        401,
        200,
        sum(range(1, 400, 2)),
    )


def _append(path, content):
    path.write_bytes(path.read_bytes() + content)


FAULT_CASES = {
    "a file is skipped": lambda input_dir, df: df.filter(
        ~col("source_file").endswith("_b")
    ),
    "a blank line is lost": lambda input_dir, df: df.filter("byte_length > 0"),
    "a file is read twice": lambda input_dir, df: df.union(
        df.filter(col("source_file").endswith("_b"))
    ),
    "a file grows": lambda input_dir, df: _append(input_dir / "a", b"more\n") or df,
    "a file shrinks": lambda input_dir, df: (input_dir / "a").write_bytes(CLUB % b"A")
    and df,
}


def test_ingest_reports_files_hidden_from_stream(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a": TEN_LINES, "_SUCCESS": b"", "north/.b": b"1"}
    )
    assert collect_rows(FileIngest(spark, input_dir, str(tmp_path)).overlooked()) == [
        ("north/.b", 1)
    ]
