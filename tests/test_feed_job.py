"""End-to-end tests for the file-based batch job, using the library API and the CLI."""

import gzip
import json
from dataclasses import replace

import pytest

from feedmill.catalog import jobs
from feedmill.cli import main
from feedmill.clubs.feed import CLUB_FEED, CLUBS, PLAYERS
from feedmill.operators.feed import process_lines
from feedmill.operators.python_code import PythonConverter
from feedmill.sources.lines import read_lines
from tests.support import plain
from tests.support.brute_force import HEADERS
from tests.support.tables import read_part_files, collect_rows

# The clubs, personal data and malformed lines are all synthetic.
FEED = (
    plain.BOM
    + "\r\n".join(
        [
            '{"club_id":"AUR","name":"Aurora","championship":"Série A","founding_date":"7/9/1922",'
            '"president":"Lima, \\"Zé\\"","nickname":null,"colors":["azul",null,"ouro"],"players":['
            '{"player_id":1,"club_id":"OTHER","name":"Ana\\nBia","age":27,"goals":0,"debut_date":"2020/1/5"},7,{}]}',
            "",
            '{"championship":" serie b ","colors":"azul","players":"none"}',
            "fale com ana@clube.example, cpf 111.222.333-44",
            '{"club_id":"BRI","championship":"Serie C","players":[{"name":"Caio"}]}',
            '["a list"]',
            "42",
            '{"championship":"SERIE B","foundation_date":"2001-02-03","players":[{"name":"Duda","age":"x"}]}',
        ]
    ).encode()
)
CLUB_RECORDS = (
    'AUR,Aurora,Série A,1922-09-07,,,,,"Lima, ""Zé""",,azul|ouro\r\n'
    ",, serie b ,,,,,,,,\r\n"
    ",,SERIE B,2001-02-03,,,,,,,\r\n"
)
PLAYER_RECORDS = 'AUR,1,"Ana\nBia",27,0,2020-01-05,,\r\nAUR,,,,,,,\r\n,,Duda,x,,,,\r\n'
DEAD_LETTERS = (
    "[LINHA:4][JSON_MALFORMADO] fale com [EMAIL_OCULTO], cpf [CPF_OCULTO]\n"
    '[LINHA:6][TIPO_INVALIDO:list] ["a list"]\n'
    "[LINHA:7][TIPO_INVALIDO:int] 42\n"
)


@pytest.fixture
def feed_file(tmp_path):
    path = tmp_path / "clubs.jsonl"
    path.write_bytes(FEED)
    return str(path)


def read_output_text(run, name):
    return b"".join(read_part_files(f"{run.folder}/{name}")).decode()


def test_reads_directories_recursively(spark, feed_file, tmp_path):
    (tmp_path / "north" / "day=1").mkdir(parents=True)
    (tmp_path / "north" / "day=1" / "more.jsonl").write_bytes(FEED)
    assert read_lines(spark, str(tmp_path)).count() == 16


def test_converter_error_reports_field_and_child_index_but_not_value(spark):
    feed = replace(
        CLUB_FEED,
        rules=(),
        parents=CLUBS.with_converter("club_name", PythonConverter(str.upper)),
        children=PLAYERS.with_converter("age", PythonConverter(int)),
    )
    lines = [
        '{"name":1,"players":[{}]}',
        '{"name":"a","players":[{"age":1},0,{"age":"secret"}]}',
        '{"name":"b"}',
        "x",
    ]
    processed_df = process_lines(
        spark.createDataFrame([(line,) for line in lines], "line_text string"), feed
    )
    assert collect_rows(
        processed_df.select("status", "reason", "failed_index", CLUBS.row_count())
    ) == [
        ("error", "club_name:TypeError", None, 0),
        ("error", "age:ValueError", 2, 0),
        ("accepted", None, None, 1),
        ("malformed", "JSON_MALFORMADO", None, 0),
    ]


def test_cli_prints_report(spark, feed_file, capsys):
    assert main(["run", feed_file, "--championship", "série c"]) == 0
    report = json.loads(capsys.readouterr().out)
    assert (
        report["clubes_escritos"],
        report["clubes_filtrados"],
        report["jogadores_escritos"],
    ) == (1, 3, 1)


def test_cli_fails_on_missing_input_without_writing_output(spark, tmp_path):
    assert main(["run", str(tmp_path / "missing.jsonl")]) == 1
    assert not list(tmp_path.iterdir())


def test_cli_runs_jobs_by_name(spark, sample, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs())
    assert (
        main(
            [
                "job",
                "parse_dead_letter_log",
                sample.folder,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        sample["dead_letter_log"]
    )
