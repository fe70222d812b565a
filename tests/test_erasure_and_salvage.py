"""Tests for player erasure and export salvage outputs. All IDs and corrupt files are synthetic."""

from pathlib import Path

import pytest

from feedmill.clubs.tables import read_table
from feedmill.plans.exports import salvage
from feedmill.plans.exports.salvage import salvage_exports
from feedmill.plans.warehouse import erasure
from feedmill.plans.warehouse.erasure import (
    ERASURE_TARGETS,
    REPORT_TABLE,
    erase_players,
)
from feedmill.sources.publication import Publication
from tests.support import brute_force
from tests.support.brute_force import HEADERS
from tests.support.plain import BOM
from tests.support.tables import Tables, collect_rows

PLAYERS = [
    {"row_id": i, "player_id": player_id}
    for i, player_id in enumerate(["P1", "p1", " P1", "", None, "P 2"])
]
SQUADS = [
    [{"player_id": "P3"}, None, {"player_id": "P1"}, {}, {"player_id": "P 2"}],
    [{"player_id": "P1"}],
    [],
    None,
]
DEAD_LETTERS = ['{"id":"P1"}', "P1", "\\P1\r", "P10 id:P1 P1\t", "P 2", "", None]


def create_tables(spark, folder, players, squads, dead_letters):
    folder.mkdir()
    records = [
        {"record_id": i, "club_name": "Aurora", "players": squad}
        for i, squad in enumerate(squads)
    ] * 2
    entries = [
        {"entry_id": entry_id, "entry_text": text} for entry_id, text in dead_letters
    ]
    Tables.write(
        folder, legacy_players=players, club_records=records, dead_letter_log=entries
    )
    return {name: read_table(spark, str(folder), name) for name in ERASURE_TARGETS}


@pytest.fixture
def holdings(spark, tmp_path):
    return create_tables(
        spark, tmp_path / "given", PLAYERS, SQUADS, enumerate(DEAD_LETTERS)
    )


def ids(spark, *player_ids):
    return spark.createDataFrame(
        [(player_id,) for player_id in player_ids], "anyone string"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_erases_only_requested_players_without_publishing_their_ids(
    spark, tmp_path, holdings
):
    actual = erase_players(
        ids(spark, "P1", "P1", "P 2", "", None, "unknown"), holdings, str(tmp_path)
    )
    squads = [[{"player_id": "P3"}, None, {}], [], [], None]
    expected = create_tables(
        spark,
        tmp_path / "expected",
        PLAYERS[1:5],
        squads,
        list(enumerate(DEAD_LETTERS))[3:],
    )
    for name, expected_df in expected.items():
        assert actual[name].dtypes == expected_df.dtypes
        assert sorted(map(repr, actual[name].collect())) == sorted(
            map(repr, expected_df.collect())
        )
    assert dict(collect_rows(actual[REPORT_TABLE])) == {
        "legacy_players": 2,
        "club_records": 6,
        "dead_letter_log": 3,
    }
    run_dir = Path(Publication(spark, str(tmp_path)).current().removeprefix("file:"))
    assert {path.name for path in run_dir.iterdir() if path.is_dir()} == {
        *ERASURE_TARGETS,
        REPORT_TABLE,
    }


def test_empty_id_list_erases_nothing(spark, tmp_path, holdings):
    actual = erase_players(ids(spark), holdings, str(tmp_path))
    assert dict(collect_rows(actual[REPORT_TABLE])) == dict.fromkeys(ERASURE_TARGETS, 0)
    assert all(actual[name].count() == df.count() for name, df in holdings.items())


def test_incomplete_erasure_is_not_published(spark, tmp_path, holdings, monkeypatch):
    original_cleaned = erasure._cleaned
    monkeypatch.setattr(
        erasure,
        "_cleaned",
        lambda df, target: df if target.squad else original_cleaned(df, target),
    )
    with pytest.raises(RuntimeError, match="club_records"):
        erase_players(ids(spark, "P1"), holdings, str(tmp_path / "out"))
    assert not any(path.is_file() for path in (tmp_path / "out").rglob("*"))


def test_repaired_files_contain_exactly_the_salvaged_records(spark, tables, tmp_path):
    salvage_exports(read_table(spark, tables.folder, "csv_exports"), str(tmp_path))
    names = {row["export_id"]: row["file_name"] for row in tables["csv_exports"]}
    damaged = {
        id_: names[id_]
        for id_, status, _ in brute_force.verify_csv_exports(tables)
        if status != "ok"
    }
    expected = {
        f"{export_id}/{name}": HEADERS[name] + "\r\n"
        for export_id, name in damaged.items()
        if name in HEADERS
    }
    for export_id, _, outcome, csv_row in brute_force.salvage_damaged_exports(tables):
        if outcome == "salvaged":
            expected[f"{export_id}/{damaged[export_id]}"] += csv_row + "\r\n"
    repaired_paths = tmp_path.glob("_runs/*/repaired/*/*")
    assert {
        f"{path.parent.name}/{path.name}": path.read_bytes().decode()
        for path in repaired_paths
    } == expected


@pytest.fixture
def damaged_export(spark, tmp_path):
    csv_bytes = b'"A",1,Jo\xe3o,,,,"a ""b""\r\nc",9\nA,ana@clube.example\r\n\r\nA,2,"cpf 111.222.333-44\r\n'
    export = {
        "export_id": 7,
        "file_name": "players.csv",
        "file_bytes": b"\0" * 9 + BOM + csv_bytes,
    }
    return read_table(
        spark, Tables.write(tmp_path, csv_exports=[export]).folder, "csv_exports"
    )


def test_unrecoverable_records_are_quarantined_with_pii_masked(
    spark, tmp_path, damaged_export
):
    records = sorted(collect_rows(salvage_exports(damaged_export, str(tmp_path))))
    assert records[0] == (7, 1, "salvaged", 'A,1,João,,,,"a ""b""\r\nc",9')
    assert sorted(
        collect_rows(Publication(spark, str(tmp_path)).table("quarantine"))
    ) == [
        (7, "players.csv", 2, "bad_cells", "A,[EMAIL_OCULTO]"),
        (7, "players.csv", 3, "bad_cells", ""),
        (7, "players.csv", 4, "cut_off", 'A,2,"cpf [CPF_OCULTO]\r\n'),
    ]


def test_repair_that_fails_validation_is_not_published(
    spark, tmp_path, damaged_export, monkeypatch
):
    monkeypatch.setattr(salvage, "csv_record", lambda cells: cells[0])
    with pytest.raises(RuntimeError, match="export 7"):
        salvage_exports(damaged_export, str(tmp_path))
    assert Publication(spark, str(tmp_path)).current() is None
