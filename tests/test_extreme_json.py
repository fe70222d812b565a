"""Tests for lossless parsing of JSON of any depth or length, and for locating syntax errors in malformed JSON.

All input lines are synthetic.
"""

import json
import random
import time

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from feedmill.clubs.feed import CLUB_FEED
from feedmill.functions import json_limits
from feedmill.functions.json_scan import (
    decode,
    diagnose_json,
    integers_of_any_length,
    outline,
)
from feedmill.functions.json_values import parse_object
from feedmill.operators.feed import process_lines
from feedmill.plans.dead_letters.wrong_format import recover_pretty_printed_files
from feedmill.plans.fields.custom_converters import isolate_record_errors
from feedmill.plans.ingest.nested_tables import publish_linked_tables, read_linked_table
from feedmill.plans.quality.nested_paths import profile_nested_paths
from tests.support import plain
from tests.support.tables import Tables, assert_same_rows, collect_rows

LONG_KEY = 'k\\"' * 30_000
EXTREME_VALUES = [
    *(
        "[" * depth + "]" * depth
        for depth in (897, 898, 899, 900, 998, 999, 1_000, 1_001, 20_000)
    ),
    '{"a":[1,' * 700 + '"é \\" ]\U0001f600"' + '],"b":"[["}' * 700,
    "[" * 600 + ",".join(["[" * 500 + "7" + "]" * 500, "[]"] * 2) + "]" * 600,
    f'{{"{LONG_KEY}":1,"z":{{"{LONG_KEY}":"{LONG_KEY}"}}}}',
    "9" * 100_001,
    f'[-{"8" * 100_001},{"7" * 2_000},"{"6" * 6_000}"]',
]


def club(value):
    return f'{{"championship":"SERIE A","name": {value},"players":[{{"name":"Ana","age": {value} }}]}}'


def frame(spark, lines):
    return spark.createDataFrame(
        pa.table({"line_text": pa.array(list(lines), pa.string())})
    )


def test_extreme_values_are_accepted_and_preserved(spark):
    processed_df = process_lines(frame(spark, map(club, EXTREME_VALUES)), CLUB_FEED)
    rows = collect_rows(
        processed_df.selectExpr(
            "status", "get(clubs, 0).cells[1] a", "get(players, 0).cells[3] b"
        )
    )
    assert [
        row == ("accepted", value, value) for row, value in zip(rows, EXTREME_VALUES)
    ] == [True] * len(rows)


def test_extreme_line_classification_matches_strict_parser(spark):
    nested_template = "[" * 1_200 + "%s" + "]" * 1_200
    digits = "9" * 6_000
    lines = [
        nested_template % "",
        digits,
        f"0.{digits}",
        f"{digits}.5",
        f"1e{digits}",
        f'{{"{LONG_KEY}" :1}}',
    ]
    lines += [
        club(nested_template % inner)
        for inner in ("1 2", "1,", "}{", "NaN", '"', "[", "\f", '"a":1', " 1 ")
    ]
    lines += map(
        club,
        (
            f"0{digits}",
            f"{{{digits}:1}}",
            f'["{LONG_KEY}":1]',
            f"{digits} {digits}",
            f"--{digits}",
        ),
    )
    with integers_of_any_length():
        expected = [(line.status, line.reason) for line in map(plain.judge, lines)]
    assert (
        collect_rows(
            process_lines(frame(spark, lines), CLUB_FEED).select("status", "reason")
        )
        == expected
    )


def test_fold_applies_only_to_json_over_parser_limits_or_slow_to_parse(
    spark, monkeypatch
):
    monkeypatch.setattr(json_limits, "fold", lambda text: lit('{" name":"folded"}'))
    ordinary = [
        json.dumps([{"age": i} for i in range(size)]) for size in (1, 200, 500, 50_000)
    ] + EXTREME_VALUES[:4]
    extreme = [
        f'["{"-" * offset}",{"1" * 5_001}]' for offset in range(0, 5_000, 97)
    ] + EXTREME_VALUES[-6:]
    df = frame(spark, map(club, ordinary + extreme)).select(
        parse_object(col("line_text"), ["name"])["name"]
    )
    assert [name == "folded" for (name,) in collect_rows(df)] == [False] * len(
        ordinary
    ) + [True] * len(extreme)


def test_multi_megabyte_number_parses_in_linear_time(spark):
    start_time = time.monotonic()
    processed_df = process_lines(frame(spark, [club("7" * 3_000_000)]), CLUB_FEED)
    assert collect_rows(processed_df.selectExpr("length(players[0].cells[3])")) == [
        (3_000_000,)
    ]
    assert time.monotonic() - start_time < 60


def test_python_converters_accept_integers_of_any_length(spark, tmp_path):
    lines = [
        {"message_id": num_digits, "raw_line": club("1" * num_digits)}
        for num_digits in (4_300, 4_301, 20_000)
    ]
    result_df = isolate_record_errors(
        spark, Tables.write(tmp_path, feed_lines=lines).folder
    )
    assert collect_rows(result_df.select("status")) == [("ok",)] * 3


def test_decode_handles_deep_nesting_without_recursion():
    value = decode('[{"a":0,"a":' * 100_000 + "true" + "}]" * 100_000)
    for _ in range(100_000):
        value = value.pop().pop("a")
    assert value is True


def test_multiline_document_is_recovered_regardless_of_first_line(spark, tmp_path):
    contents = [
        b'{"club_id": "A",\n "championship": "SERIE A"}',
        b'{"club_id":"B","championship":"SERIE A"}\n' * 2,
    ]
    files = [
        {"file_id": i, "file_bytes": content} for i, content in enumerate(contents)
    ]
    recovered_df = recover_pretty_printed_files(
        spark, Tables.write(tmp_path, feed_files=files).folder
    )
    assert collect_rows(recovered_df.select("club_id")) == [("A",)]


def test_path_profiling_handles_any_depth_and_key(spark):
    nested_json = '{"a":' + "[" * 1_100 + "1,2" + "]" * 1_100 + "}"
    lines = [
        nested_json,
        nested_json,
        f'{{"{LONG_KEY}":0,"{LONG_KEY}":"last"}}',
        '{"x.y":{"~/":1},"x":{"y.~/":2}}',
    ]
    expected = [
        ("$.a" + "[]" * level, level + 1, "array", 2, 2) for level in range(1_100)
    ]
    expected += [
        ("$.a" + "[]" * 1_100, 1_101, "number", 4, 2),
        ("$." + 'k"' * 30_000, 1, "string", 1, 1),
    ]
    expected += [
        ("$.x.y", 1, "object", 1, 1),
        ("$.x", 1, "object", 1, 1),
        ("$.x.y.~/", 2, "number", 2, 1),
    ]
    assert_same_rows(collect_rows(profile_nested_paths(frame(spark, lines))), expected)


def test_linked_tables_preserve_all_cells_and_are_independently_readable(
    spark, tmp_path
):
    nested_value = [[[[[[{"a/b": [1.5, 'x" y', None, True], "0": {"~i1": "[]"}}]]]]]]
    record = {
        "championship": "SERIE A",
        "": "",
        "players": [{"age": 7, "kit": {"n": 1}}, None, 3],
        "deep": nested_value,
    }
    (tmp_path / "feed").write_text(
        f'broken\n{json.dumps(record)}\n{{"championship":"SERIE C"}}'
    )
    output_dir = str(tmp_path / "out")
    columns = ["line_number", "row_pointer", "table_path", "parent_pointer", "cells"]
    rows = (
        publish_linked_tables(spark, str(tmp_path / "feed"), output_dir)
        .select(*columns)
        .collect()
    )
    assert {
        row.row_pointer: row[2:] for row in rows if row.line_number == 2
    } == plain.flatten_record(record)
    players = (
        read_linked_table(spark, output_dir, "$.players[]")
        .orderBy("row_pointer")
        .collect()
    )
    assert [player.cells for player in players] == [
        {"/age": "7", "/kit/n": "1"},
        {},
        {"": "3"},
    ]


@pytest.mark.parametrize(
    "original",
    [r'{"a": [1.5e3, -0, true], "é😀": {"b": "x\"\u00e9\n"}}', '[null,"",{}]'],
)
def test_first_syntax_error_matches_python_decoder(spark, original):
    rng = random.Random(5)
    fragments = [*'{}[],:"\\ \t0-.eux\ufeff', "", "NaN", "-Infinity", "tru"]

    def mutate(line):
        pos = rng.randrange(len(line) + 1)
        return (
            line[:pos] + rng.choice(fragments) + line[pos + rng.choice([0, 1, 2, 99]) :]
        ).strip() or "x"

    lines = ['{"a":007}', '{"a":1,}', *(mutate(original) for _ in range(3_000))]
    diagnostics = collect_rows(
        frame(spark, lines).select(diagnose_json(col("line_text")))
    )
    errors = [error and tuple(error.values()) for (error,) in diagnostics]
    assert errors[:2] == [("expected_comma", 6), ("expected_key", 7)]
    assert dict(zip(lines, errors)) == {
        line: plain.find_first_json_error(line) for line in lines
    }
    assert (
        collect_rows(
            frame(spark, lines).select(diagnose_json(outline(col("line_text"))))
        )
        == diagnostics
    )


def test_outline_redacts_content(spark):
    line = '{"nome":"Zé 😀","mail":"ana@clube.example","cpf":120.456.789-09, "ok":true'
    expected = (
        '{"xxxx":"xx x","xxxx":"xxxxxxxxx.xxxxxxx","xxx":111.111.111-01, "xx":true'
    )
    assert collect_rows(frame(spark, [line]).select(outline(col("line_text")))) == [
        (expected,)
    ]
