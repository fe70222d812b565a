"""Tests that a published ingest run accounts for every input file, regardless of when or how it arrived.

All feeds and corrupt files are synthetic.
"""

import gzip
import json
import os
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, right

from feedmill.cli import main
from feedmill.clubs.feed import CLUBS
from feedmill.session import preferred_settings
from feedmill.sources.inventory import IncompleteReadError
from feedmill.sources.lines import STREAM_PLAN_CHECK
from feedmill.sources.task_files import TaskFolder
from feedmill.streaming.file_ingest import FileIngest
from tests.support.plain import BOM
from tests.support.tables import assert_same_rows, collect_rows
from tests.test_inventory import CLUB, TEN_LINES, write_files
from tests.test_plans import get_query_plan

# File name -> (content when streamed, final content, expected audit state).
UPLOADS = {
    "whole": (BOM + TEN_LINES, BOM + TEN_LINES, "current"),
    "empty": (b"", b"", "current"),
    "lot [2]/50%/a+b é": (TEN_LINES[:100], TEN_LINES * 5, "changed"),
    "replaced": (TEN_LINES, CLUB % b"B", "changed"),
    "emptied": (TEN_LINES, b"", "changed"),
    "packed.gz": (
        gzip.compress(CLUB % b"C"),
        gzip.compress(CLUB % b"C" + b"[1]"),
        "changed",
    ),
    "opened": (b"", CLUB % b"D", "unread"),
    "north/_hidden": (TEN_LINES, TEN_LINES, "hidden"),
}


def ingested(spark, folder, files, **options):
    ingest = FileIngest(
        spark, write_files(folder / "in", files), str(folder / "state"), **options
    )
    ingest.table.catch_up()
    return ingest


def written(run, name):
    return b"".join(
        part.read_bytes()
        for part in sorted(Path(run.folder.removeprefix("file:"), name).glob("part-*"))
    )


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("ingested")
    committed = ingested(spark, folder, {"a": TEN_LINES, "b": CLUB % b"B"}).committed()
    return committed, str(folder / "out"), committed.publish(str(folder / "out"))


def test_same_size_file_update_replaces_its_rows(spark, tmp_path):
    write_files(tmp_path / "in", {"a": CLUB % b"A"})
    os.utime(tmp_path / "in/a", (1, 1))
    committed = ingested(spark, tmp_path, {"b": CLUB % b"B"}).committed()
    write_files(tmp_path / "in", {"a": CLUB % b"Z"})
    assert dict(collect_rows(committed.audit().select("relative_path", "state"))) == {
        "a": "changed",
        "b": "current",
    }
    assert sorted(
        row.club_id
        for row in committed.publish(str(tmp_path / "out")).rows(CLUBS).collect()
    ) == ["B", "Z"]


def test_file_name_unsupported_by_spark_does_not_stop_stream(spark, tmp_path):
    committed = ingested(
        spark, tmp_path, {"a": CLUB % b"A", "at 10:00.jsonl": CLUB % b"B"}
    ).committed()
    assert sorted(
        row.club_id
        for row in committed.publish(str(tmp_path / "out")).rows(CLUBS).collect()
    ) == ["A", "B"]


def test_removed_files_retain_rows_and_renamed_uploads_are_not_duplicated(
    spark, tmp_path
):
    ingest = ingested(
        spark,
        tmp_path,
        {"old 1": CLUB % b"A", ".b": CLUB % b"B", ".c.part": b"{"},
        skip=["*.part"],
    )
    first_run = ingest.committed().publish(str(tmp_path / "out"))
    (tmp_path / "in/.b").rename(tmp_path / "in/b")
    (tmp_path / "in/old 1").rename(tmp_path / "archived")
    ingest.table.catch_up()
    second_run = ingest.committed().publish(str(tmp_path / "out"))
    for run in (first_run, second_run):
        assert sorted(row.club_id for row in run.rows(CLUBS).collect()) == ["A", "B"]
        assert collect_rows(run.report()) == [(2, 0, 0, 0, 0, 2, 4, 0)]
    size = len(CLUB % b"A")
    expected = [
        ("old 1", None, 1, size - 1, 1, 2, 0, None),
        ("b", size, 1, size - 1, 1, 2, 0, 1),
    ]
    assert_same_rows(collect_rows(second_run.inventory()), expected)


CORRUPTIONS = {
    "a blank line is lost": lambda df: df.filter("line_bytes > 0"),
    "a line is stored twice": lambda df: df.union(
        df.filter("rejects.status = 'malformed'")
    ),
}


def test_publish_rereads_files_or_raises_when_stored_sizes_are_missing(
    published, tmp_path, monkeypatch
):
    committed, _, prev_run = published
    null_sizes = dict.fromkeys(["file_size", "line_bytes"], lit(None).cast("bigint"))
    without_sizes = replace(committed, stored=committed.stored.withColumns(null_sizes))
    assert_same_rows(
        collect_rows(without_sizes.publish(str(tmp_path)).inventory()),
        collect_rows(prev_run.inventory()),
    )
    monkeypatch.setattr(TaskFolder, "is_reachable", lambda folder: False)
    with pytest.raises(IncompleteReadError, match=r"^2 file\(s\) .* such as a$"):
        without_sizes.publish(str(tmp_path))


def test_report_uses_single_scan_and_prunes_cell_columns(published):
    plan = get_query_plan(published[0].report())
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert read_schema == "ReadSchema: struct<rejects:struct<status:string>>"


@pytest.mark.parametrize("chosen", [{}, {STREAM_PLAN_CHECK: "true"}])
def test_line_numbering_avoids_python_unless_plan_check_is_explicitly_enabled(
    spark, settings, tmp_path, chosen
):
    settings({"spark.sql.files.maxPartitionBytes": "900"})
    files = {f"file {i}": (TEN_LINES + b"\n") * i for i in range(1, 6)}
    with preferred_settings(spark, {"spark.sql.files.openCostInBytes": "0", **chosen}):
        ingest = ingested(spark, tmp_path, files, max_bytes_per_batch=4_000)
        assert spark.conf.get(STREAM_PLAN_CHECK) == "true"
    assert bool(
        re.search("Python|Arrow|Exchange", get_query_plan(ingest.table.stream))
    ) == bool(chosen)
    dead_letters_df = (
        ingest.committed()
        .dead_letters()
        .select(right("source_file", lit(1)), "dead_letter")
    )
    expected = [
        (str(i), f"[LINHA:{10 * n + 10}][JSON_MALFORMADO] broken")
        for i in range(1, 6)
        for n in range(i)
    ]
    assert_same_rows(collect_rows(dead_letters_df), expected)


def test_cli_warns_about_appended_file_and_publishes_it_in_full(
    spark, tmp_path, capsys, caplog
):
    command = [
        "ingest",
        write_files(tmp_path / "in", {"a": CLUB % b"A"}),
        str(tmp_path / "out"),
    ]
    assert main(command) == 0 and "file(s)" not in caplog.text
    write_files(tmp_path / "in", {"a": TEN_LINES})
    assert main(command) == 0 and "1 file(s) are changed" in caplog.text
    assert main([*command, "--publish"]) == 0
    assert [
        json.loads(line)["linhas_lidas"]
        for line in capsys.readouterr().out.splitlines()
    ] == [1, 1, 10]


def test_paths_with_glob_characters_are_streamed_exactly_once_in_bounded_batches(
    spark, tmp_path
):
    ingest = ingested(spark, tmp_path, {"first": CLUB % b"0"})
    write_files(
        tmp_path / "in", {f"lot [2]/{i}": CLUB % str(i).encode() for i in range(1, 301)}
    )
    ingest.table.catch_up()

    source_logs = sorted(Path(ingest.table.folder, "progress/sources/0").glob("[0-9]"))
    assert [log.read_text().count('"path"') for log in source_logs] == [1, 256, 44]
    committed = ingest.committed()
    assert sorted(int(row.club_id) for row in committed.rows(CLUBS).collect()) == list(
        range(301)
    )
    assert collect_rows(committed.audit().groupBy("state").count()) == [
        ("current", 301)
    ]
