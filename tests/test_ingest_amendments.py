"""Tests that ingestion amends its table for changed or unread files and reads each file version once.

All feeds and corrupt files are synthetic.
"""

import json

import pytest

from feedmill.cli import main
from feedmill.clubs.feed import CLUBS
from feedmill.sources import publication
from tests.support.plain import BOM
from tests.test_ingest_publishing import ingested
from tests.test_inventory import CLUB, write_files


def get_committed_club_ids(ingest):
    return sorted(row.club_id for row in ingest.committed().rows(CLUBS).collect())


def test_only_latest_version_of_each_file_is_counted(spark, tmp_path):
    ingest = ingested(spark, tmp_path, {"resent": CLUB % b"R1"})
    input_dir = tmp_path / "in"
    write_files(
        input_dir,
        {"resent": CLUB % b"R22", "late": CLUB % b"L", ".upload": CLUB % b"U"},
    )
    assert ingest.amend() == 2 and get_committed_club_ids(ingest) == ["L", "R22"]

    write_files(input_dir, {"resent": CLUB % b"R333"})
    (input_dir / ".upload").rename(input_dir / "uploaded")
    assert ingest.catch_up() == 1 and get_committed_club_ids(ingest) == [
        "L",
        "R333",
        "U",
    ]

    (input_dir / "resent").rename(tmp_path / "archived")
    write_files(input_dir, {"late": CLUB % b"L22"})
    published_run = ingest.committed().publish(str(tmp_path / "out"))
    assert sorted(row.club_id for row in published_run.rows(CLUBS).collect()) == [
        "L22",
        "R333",
        "U",
    ]


def test_cli_amend_updates_report_for_appended_file(spark, tmp_path, capsys, caplog):
    ingested(spark, tmp_path, {"a": CLUB % b"A"})
    assert (
        main(
            [
                "ingest",
                write_files(tmp_path / "in", {"a": CLUB % b"A" * 3}),
                str(tmp_path / "state"),
                "--amend",
            ]
        )
        == 0
    )
    assert (
        json.loads(capsys.readouterr().out)["clubes_escritos"] == 3
        and "not counted" not in caplog.text
    )


def test_interrupted_amendment_commits_nothing_and_can_be_retried(
    spark, monkeypatch, tmp_path
):
    ingest = ingested(spark, tmp_path, {"a": CLUB % b"old"})
    write_files(tmp_path / "in", {"a": CLUB % b"newer"})

    def interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publication, "create_marker", interrupt)
        ingest.amend()
    assert get_committed_club_ids(ingest) == ["old"]
    assert ingest.amend() == 1 and get_committed_club_ids(ingest) == ["newer"]
