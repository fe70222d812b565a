"""Tests for the side outputs that jobs persist and for job behavior on reruns."""

import csv
import inspect
import io
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, raise_error, sequence

from feedmill.clubs.feed import CLUB_FEED, PLAYERS
from feedmill.clubs.records import explode_players
from feedmill.clubs.tables import read_messages, read_table
from feedmill.operators.python_code import PythonConverter
from feedmill.plans.dead_letters.log import report_pii_leaks, publish_masked_copy
from feedmill.plans.dead_letters.replay import replay_log
from feedmill.plans.exports.csv_exports import load_player_exports
from feedmill.plans.exports.rebuild import write_nested_feed
from feedmill.plans.exports.sharing import write_masked_clubs
from feedmill.plans.fields.configured_outputs import outputs_from_table, write_outputs
from feedmill.plans.fields.custom_converters import (
    publish_with_error_isolation,
    strict_integer,
)
from feedmill.plans.ingest.deliveries import (
    read_file_rows,
    publish_files_within_threshold,
    run_per_file,
)
from feedmill.plans.ingest.typed_records import flatten_records, parse_typed_clubs
from feedmill.plans.validation.record_rules import sort_out_players
from feedmill.plans.warehouse.backfills import fill_founding_dates
from feedmill.plans.warehouse.merges import (
    merge_clubs,
    deduplicate_stored_clubs,
    prepare_stored_players,
    overwrite_squads,
)
from feedmill.sources.parquet import append_new
from feedmill.sources.publication import Publication
from feedmill.streaming.lines import normalized_tables
from feedmill.streaming.outputs import select_output
from feedmill.streaming.table import replay
from tests.support import brute_force, plain
from tests.support.tables import Tables, assert_same_rows, read_part_files, collect_rows


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_outputs_can_be_read_per_source_file(spark, sample, tmp_path):
    reports_df = run_per_file(
        read_table(spark, sample.folder, "feed_files"), str(tmp_path)
    )
    report = reports_df.orderBy(
        desc(col("linhas_dlq") * col("clubes_escritos"))
    ).first()
    outputs = ("clubs", "players", "dead_letters")
    counts = [
        read_file_rows(spark, str(tmp_path), name, report.file_id).count()
        for name in outputs
    ]
    assert counts == [
        report.clubes_escritos,
        report.jogadores_escritos,
        report.linhas_dlq,
    ]


def test_file_exactly_at_reject_threshold_is_published(spark, tmp_path):
    club = b'{"championship":"SERIE A","players":[{}]}\n'
    contents = [
        (1, club * 4 + b"broken\n\n"),
        (2, club * 3 + b"broken\n\n"),
        (3, b"\n"),
    ]
    files_df = spark.createDataFrame(contents, "file_id long, file_bytes binary")
    assert sorted(
        collect_rows(publish_files_within_threshold(files_df, str(tmp_path)))
    ) == [
        (1, 5, 1, "published", 4, 4),
        (2, 4, 1, "held", 0, 0),
        (3, 0, 0, "empty", 0, 0),
    ]


def test_flatten_records_writes_player_rows_matching_reported_count(
    spark, tables, tmp_path
):
    clubs_df = flatten_records(
        read_table(spark, tables.folder, "club_records"), str(tmp_path)
    )
    converters = {
        name: plain.iso if name == "debut_date" else plain.text
        for name in PLAYERS.columns[1:]
    }
    expected = [
        (
            record["club_id"] or "",
            *(convert(player[name]) for name, convert in converters.items()),
        )
        for record in tables["club_records"]
        if plain.label(record["championship"] or "") in plain.IN_SCOPE_CHAMPIONSHIPS
        for player in filter(None, record["players"] or [])
    ]
    assert_same_rows(
        collect_rows(Publication(spark, str(tmp_path)).table("players")), expected
    )
    assert collect_rows(clubs_df.agg(F.sum("player_rows"))) == [(len(expected),)]


def test_typed_clubs_preserve_player_fields_matching_schema(spark, sample):
    def get_typed_values(player):
        schema = dict(
            player_id=str,
            name=str,
            age=int,
            goals=int,
            debut_date=str,
            position=str,
            shirt_number=int,
        )
        schema |= dict(nationality=str, market_value=int)
        values = (
            player.get(key) if type(player.get(key)) is dtype else None
            for key, dtype in schema.items()
        )
        return tuple(
            None if isinstance(value, int) and abs(value) >= 2**63 else value
            for value in values
        )

    lines = [
        line
        for row in sample["feed_lines"]
        if (line := plain.judge(row["raw_line"], row)).record
    ]
    expected = [
        (line["message_id"], i, *get_typed_values(player))
        for line in lines
        for i, player in line.players.items()
    ]
    stored_df = spark.read.parquet(
        *parse_typed_clubs(spark, sample.folder).inputFiles()
    )
    assert_same_rows(collect_rows(explode_players(stored_df, "message_id")), expected)


def test_non_quarantined_players_are_stored_unchanged(spark, tables, tmp_path):
    sort_out_players(
        read_table(spark, tables.folder, "club_records"), str(tmp_path / "out")
    )
    rules_sql = (
        Path(inspect.getfile(sort_out_players))
        .with_name("validate_players.sql")
        .read_text(encoding="utf-8")
    )
    quarantined_keys = {row[:2] for row in tables.sql(rules_sql)[1]}
    expected = {
        (record["record_id"], record["club_id"], i, *player.values(), None)
        for record in tables["club_records"]
        for i, player in enumerate(record["players"] or [])
        if player and (record["record_id"], i) not in quarantined_keys
    }
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "out" / "verdict=passed"))),
        expected,
    )


def test_stream_writes_club_row_for_each_accepted_line(spark, sample):
    table = replay(
        read_table(spark, sample.folder, "feed_lines"), "message_id", normalized_tables
    )
    lines = plain.filter_by_status(
        [plain.judge(row["raw_line"], row) for row in sample["feed_lines"]], "accepted"
    )
    clubs_df = select_output(table.read(), "clubs", ["message_id"]).drop("child_index")
    assert_same_rows(
        collect_rows(clubs_df),
        [(line["message_id"], *line.club_cells) for line in lines],
    )


def test_configured_outputs_are_written_as_csv_with_headers(spark, sample, tmp_path):
    outputs = outputs_from_table(read_table(spark, sample.folder, "field_mappings"))
    write_outputs(read_messages(spark, sample.folder), outputs, str(tmp_path))
    written = []
    for name, output in outputs.items():
        for part in read_part_files(
            f"{Publication(spark, str(tmp_path)).current()}/{name}.csv"
        ):
            header, *records = csv.reader(io.StringIO(part.decode(), newline=""))
            assert header == output.header
            written += [(name, plain.csv_record(record)) for record in records]
    assert_same_rows(
        written,
        [
            (name, record)
            for _, name, _, record in brute_force.project_by_mapping(sample)
        ],
    )


def test_masked_log_preserves_entries_without_leaking_pii(spark, tables, tmp_path):
    masked_df = publish_masked_copy(
        read_table(spark, tables.folder, "dead_letter_log"), str(tmp_path)
    )
    expected = [
        entry | {"entry_text": plain.mask_pii(entry["entry_text"])[0]}
        for entry in tables["dead_letter_log"]
    ]
    assert_same_rows(collect_rows(masked_df), [entry.values() for entry in expected])
    assert report_pii_leaks(masked_df).filter("leaking_entries > 0").isEmpty()


def test_masked_csv_matches_expected_values(spark, tables, tmp_path):
    write_masked_clubs(
        read_table(spark, tables.folder, "legacy_clubs"), str(tmp_path / "out")
    )
    parts = [
        list(csv.reader(io.StringIO(part.decode(), newline="")))
        for part in read_part_files(tmp_path / "out")
    ]
    assert {",".join(part[0]) for part in parts} == {brute_force.HEADERS["clubs.csv"]}
    expected = [row[1:-1] for row in brute_force.export_masked_clubs(tables)]
    assert_same_rows([record for part in parts for record in part[1:]], expected)


def test_failed_records_are_counted_and_remaining_records_published(
    spark, sample, tmp_path
):
    feed = replace(
        CLUB_FEED,
        children=PLAYERS.with_converter("age", PythonConverter(strict_integer)),
    )
    publish_with_error_isolation(
        read_messages(spark, sample.folder), feed, str(tmp_path)
    )
    _, statuses, _, club_rows, player_rows = zip(
        *brute_force.isolate_record_errors(sample)
    )
    publication = Publication(spark, str(tmp_path))
    assert (
        publication.table("report").first().erros_processamento
        == statuses.count("error")
        > 0
    )
    assert [publication.table(name).count() for name in ("clubs", "players")] == [
        sum(club_rows),
        sum(player_rows),
    ]


def test_dead_letter_replay_is_idempotent(spark, sample, tmp_path):
    for _ in range(2):
        accepted_df = replay_log(
            read_table(spark, sample.folder, "dead_letter_log"), str(tmp_path)
        ).filter("accepted")
    clubs_df, players_df = (
        Publication(spark, str(tmp_path)).table(name) for name in ("clubs", "players")
    )
    key_columns = ["entry_id", "object_index", "club_id"]
    assert_same_rows(
        collect_rows(clubs_df.select(*key_columns)),
        collect_rows(accepted_df.select(*key_columns)),
    )
    assert collect_rows(accepted_df.agg(F.sum("player_rows"))) == [
        (players_df.count(),)
    ]


def test_corrupt_exports_are_quarantined_at_file_level(spark, tables, tmp_path):
    load_player_exports(read_table(spark, tables.folder, "csv_exports"), str(tmp_path))
    expected = [
        (export["export_id"], export["file_bytes"], verdict)
        for export, (_, verdict, _) in zip(
            tables["csv_exports"], brute_force.verify_csv_exports(tables)
        )
        if export["file_name"] == "players.csv" and verdict != "ok"
    ]
    quarantine_df = Publication(spark, str(tmp_path)).table("quarantine")
    assert_same_rows(
        collect_rows(quarantine_df.select("export_id", "file_bytes", "verdict")),
        expected,
    )


def test_rebuilt_record_is_single_json_line_with_feed_field_names(spark, tmp_path):
    club = {
        "row_id": 1,
        "run_id": 5,
        "club_id": "A",
        "club_name": "two\nlines",
        "city": "",
        "colors": "a||",
    }
    squad = [
        {"row_id": row_id, "run_id": 5, "club_id": "A", "age": str(row_id)}
        for row_id in (10**9, 2, -(10**9), 1)
    ]
    data_dir = Tables.write(tmp_path, legacy_clubs=[club], legacy_players=squad).folder
    clubs, players = (
        read_table(spark, data_dir, name) for name in ("legacy_clubs", "legacy_players")
    )
    write_nested_feed(clubs, players, f"{data_dir}/out")
    (line,) = b"".join(read_part_files(f"{data_dir}/out")).splitlines()
    empty_club = dict.fromkeys(
        "championship founding_date city state country stadium president nickname".split()
    )
    empty_player = dict.fromkeys(
        "player_id name goals debut_date position shirt_number".split()
    )
    players = [empty_player | {"age": str(age)} for age in (-(10**9), 1, 2, 10**9)]
    populated_fields = {
        "run_id": 5,
        "club_id": "A",
        "name": "two\nlines",
        "colors": ["a", "", ""],
        "players": players,
    }
    assert json.loads(line) == empty_club | populated_fields


def test_million_row_squad_is_fully_rebuilt_in_order(spark, tmp_path):
    data_dir = Tables.write(
        tmp_path, legacy_clubs=[{"row_id": 1, "run_id": 5, "club_id": "A"}]
    ).folder
    clubs_df, empty_players_df = (
        read_table(spark, data_dir, name) for name in ("legacy_clubs", "legacy_players")
    )
    squad_df = spark.range(1_000_000).selectExpr(
        "id row_id", "5L run_id", "'A' club_id", "string(id) player_id"
    )
    records_df = write_nested_feed(
        clubs_df,
        empty_players_df.unionByName(squad_df, allowMissingColumns=True),
        f"{data_dir}/out",
    )
    is_ordered = col("players.player_id") == sequence(lit(0), lit(999_999)).cast(
        "array<string>"
    )
    assert collect_rows(records_df.select(is_ordered)) == [(True,)]


def test_club_merge_is_idempotent_and_atomic(spark, tables, tmp_path):
    publication = Publication(spark, str(tmp_path))
    records_df = read_table(spark, tables.folder, "club_records")
    publication.replace_table(
        deduplicate_stored_clubs(read_table(spark, tables.folder, "legacy_clubs"))
    )
    merged_df = merge_clubs(publication, records_df)
    rerun_df = merge_clubs(publication, records_df)
    assert_same_rows(
        collect_rows(rerun_df),
        collect_rows(merged_df.withColumn("merge_action", lit("kept"))),
    )

    current_run = publication.current()
    with pytest.raises(Exception, match="unreadable"):
        merge_clubs(
            publication,
            records_df.withColumn("city", raise_error("unreadable").cast("string")),
        )
    assert publication.current() == current_run


def test_overwrite_squads_is_idempotent(spark, tables, tmp_path):
    publication = Publication(spark, str(tmp_path))
    records_df = read_table(spark, tables.folder, "club_records")
    publication.replace_table(
        prepare_stored_players(read_table(spark, tables.folder, "legacy_players"))
    )
    assert_same_rows(
        collect_rows(overwrite_squads(publication, records_df)),
        collect_rows(overwrite_squads(publication, records_df)),
    )


def test_founding_date_backfill_preserves_other_columns_and_is_idempotent(
    spark, tables
):
    clubs_df, records_df = (
        read_table(spark, tables.folder, name)
        for name in ("legacy_clubs", "club_records")
    )
    backfilled_df = fill_founding_dates(clubs_df, records_df).select(*clubs_df.columns)
    assert_same_rows(
        collect_rows(backfilled_df.drop("founding_date")),
        collect_rows(clubs_df.drop("founding_date")),
    )
    assert_same_rows(
        collect_rows(
            fill_founding_dates(backfilled_df, records_df).select(*clubs_df.columns)
        ),
        collect_rows(backfilled_df),
    )


def test_incremental_load_adds_files_only_to_partitions_with_new_rows(spark, tmp_path):
    def load_batch(*rows):
        return append_new(
            spark.createDataFrame(list(rows), "id long, day string"),
            str(tmp_path),
            "day",
            ["id"],
        )

    load_batch((1, "mon"), (2, "tue"))
    mtimes_before = get_part_file_mtimes(tmp_path)
    table_df = load_batch((1, "mon"), (3, "tue"))
    mtimes_after = get_part_file_mtimes(tmp_path)
    assert sorted(collect_rows(table_df)) == [(1, "mon"), (2, "tue"), (3, "tue")]
    assert mtimes_before.items() < mtimes_after.items()
    assert {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"day=tue"}
    load_batch((1, "mon"), (3, "tue"))
    assert get_part_file_mtimes(tmp_path) == mtimes_after


def test_retry_ignores_files_staged_by_killed_load(spark, tmp_path):
    df = spark.createDataFrame([(1, "mon")], "id long, day string")
    df.write.partitionBy("day").parquet(
        str(tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000")
    )
    assert collect_rows(append_new(df, str(tmp_path), "day", ["id"])) == [(1, "mon")]
