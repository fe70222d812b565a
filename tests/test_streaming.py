"""Micro-batch streaming tests: late data, restarts, and crashes between writing a batch and committing it."""

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from feedmill.clubs.feed import CLUBS
from feedmill.clubs.tables import SCHEMAS
from feedmill.streaming import merging
from feedmill.streaming.clubs import (
    current_clubs_table,
    new_clubs_table,
    read_current_clubs,
)
from feedmill.streaming.file_ingest import FileIngest
from feedmill.streaming.lines import distinct_lines_table
from feedmill.streaming.monitors import (
    counters_table,
    hourly_table,
    read_sessions,
    sessions_table,
)
from feedmill.streaming.resends import rejects_table
from feedmill.streaming.table import StreamTable
from tests.support.tables import Tables, assert_same_rows, collect_rows

START = datetime(2025, 1, 1, 23, 50)
CLUB = '{"club_id":"A","championship":"SERIE A","players":[{"player_id":"P"}]}'


class Inbox:
    """Feeds a streaming job one micro-batch at a time, restarting the query for each."""

    def __init__(self, spark, folder, table_name, job):
        self.spark = spark
        self.path = str(folder / "inbox")
        self.schema = SCHEMAS[table_name]
        os.mkdir(self.path)
        self.table = job(
            spark.readStream.schema(self.schema).parquet(self.path),
            str(folder / "table"),
        )

    def deliver(self, *rows):
        self.spark.createDataFrame(list(rows), self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)
        self.table.catch_up()
        return self.table


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def remove_last_commit(table, log_dir="progress/commits"):
    """Delete the latest log entry to simulate a crash between writing the last batch and committing it."""
    commits_dir = Path(table.folder) / log_dir
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_message(minutes=0, raw_line=CLUB, **overrides):
    received_at = START + timedelta(minutes=minutes)
    return (
        dict(
            provider="p",
            delivery_id=1,
            line_number=1,
            received_at=received_at,
            raw_line=raw_line,
        )
        | overrides
    )


def record(record_id, championship, club_name):
    return dict(
        record_id=record_id,
        received_at=START,
        club_id="A",
        championship=championship,
        club_name=club_name,
    )


def test_file_ingest_reads_recursively_limits_batch_bytes_and_rejects_output_in_input(
    spark, tmp_path
):
    input_dir = tmp_path / "in [1]"
    for folder in (input_dir, input_dir / "north"):
        folder.mkdir()
        (folder / "feed").write_text(f"{CLUB}\n" * 2)
    ingest = FileIngest(
        spark, str(input_dir), str(tmp_path / "out [1]"), max_bytes_per_batch=len(CLUB)
    )
    query = ingest.table.start(availableNow=True)
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 2]
    assert ingest.committed().rows(CLUBS).count() == 4
    with pytest.raises(ValueError, match="outside"):
        FileIngest(spark, str(input_dir), str(input_dir))


def test_file_ingest_ignores_checkpoint_from_different_input(spark, tmp_path):
    for name, club_count in (("one", 1), ("other", 2)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "feed").write_text(f"{CLUB}\n" * club_count)
        ingest = FileIngest(spark, str(tmp_path / name), str(tmp_path / "out"))
        ingest.table.catch_up()
        assert ingest.committed().rows(CLUBS).count() == club_count


def get_lines_read_by_provider(table):
    return dict(collect_rows(table.read().select("provider", "linhas_lidas")))


def test_counters_are_exactly_once_after_crash_before_sink_or_checkpoint_commit(
    spark, tmp_path, monkeypatch
):
    inbox = Inbox(spark, tmp_path, "feed_lines", counters_table)
    inbox.deliver(make_message(), make_message(provider="q"))
    table = inbox.deliver(make_message(), make_message(raw_line=None))
    remove_last_commit(table)
    remove_last_commit(table, "rows/_spark_metadata")
    assert get_lines_read_by_provider(table) == {"p": 1, "q": 1}
    monkeypatch.setattr(merging, "MAX_LOOSE_FILES", 0)
    table.catch_up()
    assert get_lines_read_by_provider(table) == {"p": 3, "q": 1}
    remove_last_commit(table)
    assert get_lines_read_by_provider(inbox.deliver(make_message(provider="q"))) == {
        "p": 3,
        "q": 2,
    }


def test_read_after_compaction_uses_only_snapshot_and_newer_files(spark, tmp_path):
    inbox = tmp_path / "inbox"

    def write_batches(batch_ids):
        for batch_id in batch_ids:
            (inbox / str(batch_id)).mkdir(parents=True)
            Tables.write(
                inbox / str(batch_id), feed_lines=[make_message(raw_line=None)]
            )

    write_batches(range(50))
    reader = spark.readStream.schema(SCHEMAS["feed_lines"]).option(
        "maxFilesPerTrigger", 1
    )
    table = counters_table(
        reader.parquet(f"{inbox}/*/feed_lines.parquet"), str(tmp_path / "table")
    )
    table.catch_up()
    compacted_files = list((tmp_path / "table" / "rows").rglob("part-*"))
    assert len(compacted_files) == 50
    for path in compacted_files:
        path.write_bytes(b"no longer readable")
    write_batches([50])
    table.catch_up()
    assert get_lines_read_by_provider(table) == {"p": 51}


def test_known_clubs_are_read_once_across_batches(spark, tmp_path):
    spark.createDataFrame([("A",), ("A",)], "club_id string").write.parquet(
        str(tmp_path / "known")
    )
    job = partial(
        new_clubs_table, known_clubs=spark.read.parquet(str(tmp_path / "known"))
    )
    inbox = Inbox(spark, tmp_path, "club_records", job)
    for path in (tmp_path / "known").glob("part-*"):
        path.write_bytes(b"no longer readable")
    inbox.deliver(
        record(1, "Série A", "known"), record(5, "Série A", "later") | {"club_id": "B"}
    )
    table = inbox.deliver(record(3, "Série B", "first") | {"club_id": "B"})
    assert collect_rows(table.read().select("club_id", "club_name")) == [("B", "first")]


def test_late_line_clears_alert_for_its_event_time_hour(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "feed_lines", hourly_table)
    table = inbox.deliver(*[make_message(raw_line="broken")] * 2, *[make_message()] * 7)
    assert collect_rows(table.read().select("line_count", "alert")) == [(9, True)]
    inbox.deliver(make_message(minutes=10**6, sent_at=START))
    assert collect_rows(table.read().select("line_count", "alert")) == [(10, False)]


def test_late_line_merges_two_sessions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "feed_lines", sessions_table)
    assert read_sessions(inbox.deliver(make_message(0), make_message(60))).count() == 2
    sessions_df = read_sessions(inbox.deliver(make_message(30)))
    assert collect_rows(sessions_df) == [
        ("p", START, START + timedelta(hours=1), 3, 3, 3 * len(CLUB))
    ]


def test_retried_lines_are_deduplicated_across_restarts(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "feed_lines", distinct_lines_table)
    inbox.deliver(
        make_message(message_id=1),
        make_message(message_id=1),
        make_message(raw_line=None),
    )
    table = inbox.deliver(
        make_message(10**6, message_id=2),
        make_message(raw_line=None),
        make_message(raw_line=""),
    )
    assert_same_rows(
        collect_rows(table.read().select("raw_line")), [(CLUB,), (None,), ("",)]
    )


def test_removed_club_is_restored_only_by_newer_record(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "club_records", current_clubs_table)

    def deliver_and_get_names(*records):
        return [
            name
            for (name,) in collect_rows(
                read_current_clubs(inbox.deliver(*records)).select("club_name")
            )
        ]

    assert deliver_and_get_names(
        record(1, "Série A", "first"), record(9, "", "undecided")
    ) == ["first"]
    assert deliver_and_get_names(record(5, "Série C", "relegated")) == []
    assert (
        deliver_and_get_names(
            record(3, "Série B", "late"), record(1, "Série A", "first")
        )
        == []
    )
    assert deliver_and_get_names(record(6, "Série B", "promoted")) == ["promoted"]


def test_later_batches_update_reject_resolution(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "feed_lines", rejects_table)

    def deliver_and_get_resolutions(*messages):
        return sorted(
            collect_rows(
                inbox.deliver(*messages)
                .read()
                .select("message_id", "resolution", "resend_message_id")
            )
        )

    # The malformed lines and email address are synthetic test data.
    reject = make_message(
        10, "{'club_id' : 'A', 'mail': 'ana@clube.example'", message_id=1
    )
    unidentified_reject = make_message(
        10, '{"club_id":"ana@clube.example', message_id=2
    )
    non_resends = [
        make_message(10, message_id=3),
        make_message(20, message_id=4, provider="q"),
    ]
    assert deliver_and_get_resolutions(reject, unidentified_reject, *non_resends) == [
        (1, "open", None),
        (2, "unidentified", None),
    ]
    assert deliver_and_get_resolutions(reject, make_message(10**6, message_id=5))[
        0
    ] == (1, "resent", 5)
    remove_last_commit(inbox.table)
    late_messages = [
        make_message(30, message_id=7),
        make_message(30, message_id=6),
        reject | make_message(5, reject["raw_line"], message_id=8),
    ]
    assert deliver_and_get_resolutions(*late_messages) == [
        (1, "resent", 6),
        (2, "unidentified", None),
        (8, "resent", 3),
    ]
    assert not any(
        b"ana@clube" in path.read_bytes()
        for path in (tmp_path / "table").rglob("*")
        if path.is_file()
    )


def test_reject_resolutions_recover_from_crash_between_batch_and_snapshot_update(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, "feed_lines", rejects_table)
    table = inbox.deliver(make_message(0, '{"club_id":"A"', message_id=1))
    spark.createDataFrame([make_message(1, message_id=2)], inbox.schema).write.mode(
        "append"
    ).parquet(inbox.path)
    StreamTable.catch_up(table)
    for _ in range(2):
        table.catch_up()
        assert collect_rows(table.read().select("resolution", "resend_message_id")) == [
            ("resent", 2)
        ]
    assert table.snapshots().current_number() == 2
