"""Tests for column functions, using explicit cases and random input checked against a pure Python reference.

All emails, taxpayer numbers and malformed lines are synthetic.
"""

import calendar
import json
import random
import sys
import time
import unicodedata
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, struct

from feedmill.clubs.feed import CLUB_FEED
from feedmill.functions.cells import (
    date_cell,
    date_display,
    list_cell,
    list_display,
    text_cell,
)
from feedmill.functions.dates import iso_date
from feedmill.functions.json_values import json_type, object_count, to_python
from feedmill.functions.masking import cpf_count, email_count, mask_emails, mask_text
from feedmill.functions.search_keys import search_key
from feedmill.operators.classify import classify_lines
from feedmill.operators.feed import process_lines
from tests.support import awkward, plain
from tests.support.tables import collect_rows


def apply_column_function(spark, function, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [result for (result,) in collect_rows(df.select(function(F.col("text"))))]


def classified(spark, lines, rules=(), keys=(), **options):
    df = spark.createDataFrame(
        pa.table({"line_text": pa.array(list(lines), pa.string())})
    )
    return classify_lines(df, rules, keys, **options)


def converted(spark, converter, json_texts):
    records_df = classified(
        spark, (f'{{"key": {text}}}' for text in json_texts), keys=["key"]
    )
    return [
        cell
        for (cell,) in collect_rows(
            records_df.select(converter(F.col("record")["key"]))
        )
    ]


CELL_CASES = {
    text_cell: {
        '" Clube "': " Clube ",
        "26": "26",
        "0": "0",
        "null": "",
        "true": "True",
        '"true"': "true",
        "1.50": "1.5",
        "3.0": "3.0",
        "25000000.0": "25000000.0",
        "0.00025": "0.00025",
        "9" * 2000: "9" * 2000,
        '{"b": [1.0, "é"], "a": {}}': '{"b":[1.0,"é"],"a":{}}',
        '[{"a": 1, "a": 2}]': '[{"a":2}]',
        f'["\U0001f600", {"1234567890" * 5}]': f'["\U0001f600",{"1234567890" * 5}]',
        f'{{"a": 1, "a": {"1234567890" * 5}}}': f'{{"a":{"1234567890" * 5}}}',
        r'["\u2028<&=", "\\u2028"]': '["\u2028<&=","\\\\u2028"]',
        '["~41", {"key": null, "of": "12"}, "~"]': '["~41",{"key":null,"of":"12"},"~"]',
        '["\U0001f600", "\\ud83d\\ude00"]': '["\U0001f600","\U0001f600"]',
        r'"a\" b\u0022 c\u0022d\\u0022 e\\\u0022 f"': r'a" b" c"d\u0022 e\" f',
    },
    date_cell: {
        **dict.fromkeys(
            ['"2024-01-18"', '"18/01/2024"', '"2024/01/18"', '" 2024-1-18 "'],
            "2024-01-18",
        ),
        **dict.fromkeys(
            [
                '"18-01-2024"',
                '"ontem"',
                '""',
                '"  "',
                "null",
                "2024",
                '"2023-02-29"',
                '"0000-01-01"',
            ],
            "",
        ),
    },
    list_cell: {
        '["azul"]': "azul",
        '["azul", null, "", "branco"]': "azul||branco",
        "[1, true, 2.5]": "1|True|2.5",
        **dict.fromkeys(["[]", "[null]", "null", '"azul"', '"[1]"', "{}"], ""),
    },
    list_display: {
        '[" a ", null, "", 0, "b"]': "a, b",
        '["0", " ", [], {}, false]': "0, ",
        '" a "': "a",
        "7": "",
    },
    date_display: {
        '"2024-01-18"': "18/01/2024",
        '"2024-01-"': "/01/2024",
        '" 2024/01/18"': "2024/01/18",
        "-1": "",
    },
    json_type: {
        "1": "integer",
        "1.0": "float",
        "1e3": "float",
        '"1"': "string",
        "[]": "array",
        "null": "null",
    },
    object_count: {
        "[{}, 1, {}]": 2,
        '[null, "", "{}", [{}]]': 0,
        '{"a": {}}': 0,
        '"[{}]"': 0,
        '[{"a": [1]}]': 1,
    },
}


@pytest.mark.parametrize("converter", CELL_CASES)
def test_conversions(spark, converter):
    cases = CELL_CASES[converter]
    assert dict(zip(cases, converted(spark, converter, cases))) == cases


def test_championship_validation(spark):
    cases = {
        **dict.fromkeys(
            ['"SERIE A"', '"Série B"', '" serie a "', '"série a"', '"SÉRIE B"']
        ),
        **dict.fromkeys(
            ['"SERIE C"', '"SEM CAMPEONATO"', '"  "', '"123"', '"SERIE  A"'],
            "CHAMPIONSHIP_OUT_OF_SCOPE",
        ),
        **dict.fromkeys(['""', "null", "123", '["SERIE A"]'], "CHAMPIONSHIP_INVALID"),
    }
    lines_df = classified(
        spark, (f'{{"championship": {value}}}' for value in cases), CLUB_FEED.rules
    )
    assert (
        dict(
            zip(
                cases, (reason for (reason,) in collect_rows(lines_df.select("reason")))
            )
        )
        == cases
    )


def test_random_decimals_preserve_precision(spark):
    rng = random.Random(1)
    texts = [
        f"{rng.randrange(-(10**size), 10**size)}.{rng.randrange(10_000):04d}"
        for size in range(11)
    ]
    texts += [
        f"{rng.randrange(10 ** rng.randrange(12))}.{rng.randrange(1000)}0"
        for _ in range(3000)
    ]
    assert converted(spark, text_cell, texts) == [str(float(text)) for text in texts]


def test_random_values_round_trip_regardless_of_json_formatting(spark):
    rng = random.Random(9)
    fragments = [*'"" \\\\:,[{}]/\n\0\x7fé\u2028\U0001f600', "u0022", "uD83D", "true"]

    def make_string():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def make_value(depth):
        scalars = [
            make_string(),
            make_string(),
            None,
            True,
            False,
            rng.randrange(-(10**25), 10**25),
            rng.randrange(99) / 4,
        ]
        items = [make_value(depth - 1) for _ in range(rng.randrange(4) if depth else 0)]
        return rng.choice(
            [rng.choice(scalars), items, {make_string(): item for item in items}]
        )

    values = [make_value(3) for _ in range(3_000)]
    texts = [
        json.dumps(item, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1]))
        for item in values
    ]
    actual = converted(
        spark, lambda col: array(json_type(col), text_cell(col), col), texts
    )
    for item, (type_name, cell, encoded_value) in zip(values, actual, strict=True):
        assert type_name == plain.TYPE_NAMES[type(item)]
        assert (
            json.loads(cell) == item
            if type_name in ("array", "object")
            else cell == plain.text(item)
        )
        assert to_python(encoded_value or "null") == item


def test_mutated_line_classification_and_cells_match_strict_parser(spark):
    rng = random.Random(2)
    original = r'{"championship":"SERIE A","name":"a\" \\b","colors":["x",7],"players":[{"age":10},{"name":"y"}]}'
    fragments = [
        *"{}[],:\"\\ \t0-.x'",
        "",
        "\\u0022",
        "\\\\",
        '"seal":0',
        '{"seal":0}',
        "]}",
        "null",
        '" ',
        "é",
    ]

    def mutate(line):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(fragments)
                + line[pos + rng.choice([0, 0, 1, 4]) :]
            )
        return line

    lines = [mutate(original) for _ in range(10_000)]
    df = spark.createDataFrame(pa.table({"line_text": lines}))
    processed_df = process_lines(df, CLUB_FEED).select(
        "status", "reason", "clubs.cells", "players.cells"
    )
    for line, actual in zip(
        lines, collect_rows(processed_df.toDF(*"abcd")), strict=True
    ):
        expected = plain.judge(line)
        rows = (
            ([expected.club_cells], expected.player_cells.values())
            if expected.status == "accepted"
            else ()
        )
        cells = [[list(row) for row in output] for output in rows] or [[], []]
        assert actual == (expected.status, expected.reason, *cells), line


def test_csv_row_encoding_matches_per_cell_encoding(spark):
    rng = random.Random(8)
    fragments = [*' ,"\r\n-1aé\u2028', ", ", ", 1"]

    def make_value():
        return rng.choice(
            [
                None,
                -7,
                2.5,
                True,
                [" a", "b"],
                *["".join(rng.choices(fragments, k=n)) for n in range(3)],
            ]
        )

    def make_sparse_record(*keys):
        return {key: make_value() for key in keys if rng.random() < 0.5}

    clubs = (
        make_sparse_record("club_id", "name", "nickname", "colors")
        for _ in range(3_000)
    )
    records = (
        {
            "championship": "SERIE A",
            "players": [make_sparse_record("name", "shirt_number")],
        }
        | club
        for club in clubs
    )
    lines = list(map(json.dumps, records))
    csv_df = process_lines(
        spark.createDataFrame(pa.table({"line_text": lines})), CLUB_FEED, as_csv=True
    )
    for line, actual in zip(
        map(plain.judge, lines),
        collect_rows(csv_df.select("clubs", "players")),
        strict=True,
    ):
        assert actual == (
            [plain.csv_record(line.club_cells)],
            [plain.csv_record(line.player_cells[0])],
        )


def test_iso_dates_must_be_valid_calendar_dates(spark):
    days = list(product([0, 1900, 2023, 2024], range(14), range(33)))
    texts = [f"{year:04d}-{month:02d}-{day:02d}" for year, month, day in days]
    valid = [
        year and 1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]
        for year, month, day in days
    ]
    expected = [text if is_valid else "" for text, is_valid in zip(texts, valid)]
    assert (
        converted(spark, date_cell, map(json.dumps, texts))
        == apply_column_function(spark, iso_date, texts)
        == expected
    )


def test_list_cell_joins_arbitrary_strings(spark):
    rng = random.Random(4)
    fragments = [*'aaé  ,,[]|"\\\n\U0001f600', '","', '"," ']
    lists = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(i % 4)]
        for i in range(2_000)
    ]
    lists.append(["x"] * 50_000)
    assert converted(spark, list_cell, map(json.dumps, lists)) == list(
        map("|".join, lists)
    )


def test_size_limit_counts_bytes_before_trimming(spark):
    lines_df = classified(
        spark, ['{"é":12}', '{"é":123}', "{}" + " " * 8, " " * 10], max_line_bytes=10
    )
    assert collect_rows(lines_df.select("status", "payload")) == [
        ("accepted", None),
        *[("oversize", None)] * 3,
    ]


def test_adversarial_lines_do_not_fail_tasks(spark):
    values = [
        '{"\\ud800":1,"\\ud801":2,"a":3}',
        '"\\udc00"',
        "1e999",
        "[" * 900 + "]" * 900,
        "[" * 100_000,
    ]
    assert [bool(cell) for cell in converted(spark, text_cell, values)] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_valid_and_out_of_range_dates_match_reference_in_default_formats(spark):
    formats = (
        "{0:04d}-{1:02d}-{2:02d}",
        "{0:04d}-{1}-{2}",
        "{2}/{1:02d}/{0:04d}",
        "{0:04d}/{1}/{2:02d}",
    )
    days = product((0, 1, 1582, 1900, 2000, 2023, 2024, 9999), range(14), range(33))
    texts = [fmt.format(*day) for day in days for fmt in formats]
    assert apply_column_function(spark, iso_date, texts) == [
        plain.iso(text) for text in texts
    ]


def test_custom_date_formats(spark):
    cases = {
        "18.1.2024": "2024-01-18",
        "1/18/2024": "2024-01-18",
        "18x1x2024": "",
        "2024-01-18": "",
    }
    assert apply_column_function(
        spark, lambda text: iso_date(text, ["D.M.Y", "M/D/Y"]), cases
    ) == list(cases.values())
    with pytest.raises(ValueError, match="exactly once"):
        iso_date(F.col("text"), ["Y-M"])


def test_masking_matches_reference_and_is_idempotent(spark):
    rng = random.Random(3)
    fragments = [
        *"@@..  \"'{}[],\\\n\r\t:;_-a1é",
        "123.456.789-00",
        "ana@club.example",
        "\U00010400",
    ]
    texts = [
        *awkward.PERSONAL_DATA,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)),
    ]
    actual = apply_column_function(
        spark,
        lambda text: struct(mask_text(text), email_count(text), cpf_count(text)),
        texts,
    )
    assert [tuple(result.values()) for result in actual] == [
        plain.mask_pii(text) for text in texts
    ]
    masked = [result["col1"] for result in actual]
    assert apply_column_function(spark, mask_text, masked) == masked


def test_masking_takes_linear_time_on_adversarial_input(spark):
    adversarial_texts = [
        "." + "x@" * 500_000,
        "." + "x" * 1_000_000 + " @",
        "1." * 500_000,
    ]
    start_time = time.monotonic()
    assert (
        apply_column_function(spark, mask_text, adversarial_texts) == adversarial_texts
    )
    assert time.monotonic() - start_time < 60


def test_mask_replacement_is_treated_as_literal(spark):
    assert apply_column_function(
        spark, lambda text: mask_emails(text, r"$1\x"), ["a@b.example c"]
    ) == [r"$1\x c"]


def test_search_key_matches_reference_for_assigned_unicode_characters(spark):
    characters = map(chr, range(sys.maxunicode))
    assigned = (
        character
        for character in characters
        if unicodedata.category(character) not in ("Cn", "Cs", "Co")
    )
    texts = [None, " União São-Zé ", *(f"A{character}b" for character in assigned)]
    assert apply_column_function(spark, search_key, texts) == [
        plain.search_key(text) for text in texts
    ]
