"""Edge-case rows for every input table.

All data here is synthetic, including the names, emails, taxpayer numbers and deliberately malformed text.
"""

import json
import random
from datetime import datetime, timedelta

from feedmill.clubs.feed import CLUBS, PLAYERS

BOM = b"\xef\xbb\xbf"

TEXTS = [
    None,
    "",
    " ",
    "  padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "#first",
    "null",
    "NA",
    "São-Zé",
    "Sa\u0303o Ze\u0301",
    "ß\U0001f600",
    "\ufeffmark",
    "a|b||",
    "x@y.example",
    "123.456.789-09",
    "true",
]
DATES = [
    None,
    "",
    " ",
    "2024-01-18",
    "18/01/2024",
    "2024/1/8",
    "\u00a01999-2-3\t",
    "18-01-2024",
    "2023-02-29",
    "2024-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-001-18",
    "+2024-01-18",
    "2024-01-18T00:00",
    "24-1-1",
    "2024-01/18",
    "٢٠٢٤-01-18",
    "2024-13-01",
    "0/1/2024",
    "a-b-c",
    "2024-01-",
    "1900-02-29",
    "2024-01-18\n",
    "2024",
]
CHAMPIONSHIPS = [
    "SERIE A",
    "Série B",
    " serie a ",
    "\u2003SÉRIE B\x1c",
    "serie b",
    "ſerie a",
    "SERIE A",
    "SERIE B",
    None,
    "",
    "  ",
    "SERIE  A",
    "Se\u0301rie A",
    "série c",
    "\ufeffSERIE A",
    "123",
]
JSON_VALUES = [
    "null",
    "true",
    "false",
    "0",
    "-7",
    "27",
    "27.0",
    "1.50",
    "100.0",
    "-0.25",
    "0.0",
    "12345678.5",
    '"27"',
    '"0"',
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775809",
    "7" * 60,
    "[]",
    "{}",
    '"[]"',
    '"False"',
    '["a",null,"","b"]',
    '[" a ",0,false,"\\t",[],{},1,true,2.5]',
    "[null]",
    '{"a":[1,{"b":"é\\n"}],"c":null}',
    f'[{"8" * 45},"{"8" * 45}"]',
    '"\\ud83d\\ude00 \\u00e9"',
    '{"k":1,"k":{"z":2,"z":3}}',
    *(json.dumps(text) for text in TEXTS[1:] + DATES[1:]),
]
PERSONAL_DATA = [
    "ana@club.example e 123.456.789-00",
    "mail:a@b.example;z\ta",
    "a@b a.b@c a@b@c.d @. .@",
    "x@" * 400,
    "12345678900",
    "1123.456.789-00 é123.456.789-00 _123.456.789-00 123.456.789-001 ²123.456.789-00",
    "123.456.789-00@x.example",
    "\U00010400123.456.789-00 \U0001f600123.456.789-00 e\u0301123.456.789-00",
    "١٢٣.٤٥٦.٧٨٩-٠٠ 𝟏𝟐𝟑.456.789-00",
    "{'a':'b@c.example',[d@e.example]\\nf@g.example\r}",
    "[EMAIL_OCULTO] [CPF_OCULTO] 111.222.333-44-111.222.333-44",
]
CLUB = '{"club_id":"K","championship":"SERIE A","players":[{"player_id":"P"},7]}'
BROKEN_LINES = [
    None,
    "",
    " \t\r",
    "\u00a0\u2028\x1f",
    "\ufeff",
    "\ufeff" + CLUB,
    "\u200b",
    "\u3000" + CLUB + "\x85",
    "{}",
    "{ }\r",
    CLUB + " x",
    CLUB + CLUB,
    CLUB + ",",
    CLUB + "]",
    CLUB + ',{"":0}] x',
    CLUB[:-1],
    CLUB[:30],
    "log: " + CLUB,
    f"[{CLUB}, {CLUB}]",
    CLUB.replace('"', "'"),
    CLUB + '{"a":NaN}' + CLUB,
    '{"a":1,}',
    '{"a":01}',
    '{"a":"\t"}',
    "null",
    "true",
    "false",
    "-0",
    "12",
    "1e3",
    "1.0",
    "9" * 50,
    '"text"',
    "[]",
    "1,2",
    "1 2",
    "NaN",
    "-Infinity",
    "tru",
    "{" + "9" * 30 + ":1}",
    '{"a":0' + "9" * 30 + "}",
    '{"a":1}/**/',
    '{"a":"\\x"}',
    "{\x0c}",
    CLUB + "\0",
    '{"championship":"SERIE C","championship":"SERIE A"}',
    '{"\\u0063hampionship":"SERIE B"}',
    '{"Championship":"SERIE A"}',
    '{"championship":"SERIE A","":{"":[[[{"a.b":1}]]]},"a":{"b":1},"a.b":2}',
    '{"championship":"SERIE A","deep":' + '{"d":[' * 100 + "]}" * 100 + "}",
    *PERSONAL_DATA,
]
CLUB_IDS = [
    None,
    "",
    " ",
    "A",
    "a",
    "A ",
    "B",
    "C",
    "é",
    "\U0001f600",
    "Ａ",
    "HOT",
    "HOT",
    "HOT",
    "HOT",
    "HOT",
]
PLAYER_IDS = [None, "", "P1", "p1", "P1 ", "P2", "P3", "P|4", "\U0001f600", "Ａ"]
NUMBER_CELLS = [
    None,
    "",
    "0",
    "7",
    "007",
    "27",
    "-1",
    "27.0",
    " 27",
    "27\n",
    "n/d",
    "999999999",
    "1234567890",
    "٢٧",
    "+3",
]
EDGE_CASE_KEYS = ['it\'s "odd"', "a.b", "", "Name"]

# With the offsets, these cross a day boundary, a month boundary and the North American daylight saving time gap.
_BASE_TIMESTAMPS = [
    datetime(2025, 1, 1, 23, 45),
    datetime(2025, 2, 28, 23, 30),
    datetime(2025, 3, 9, 2, 0),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
]


def build_edge_case_tables(seed=0):
    """Generate edge-case rows for every table, with ids that do not collide with the sample data."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp():
        return choice(_BASE_TIMESTAMPS) + choice(_TIME_OFFSETS)

    def make_envelope():
        sent_at = choice(
            [
                None,
                make_timestamp(),
                make_timestamp(),
                datetime(1969, 12, 31, 23, 59),
                datetime(2400, 1, 1),
            ]
        )
        return {
            "provider": choice(["odd", "Odd", ""]),
            "sent_at": sent_at,
            "received_at": make_timestamp(),
        }

    def make_json_object(members):
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {value}"
                for key, value in members
                if rng.random() < 0.85
            )
            + "}"
        )

    def make_club_json():
        player_keys = [field.keys[0] for field in PLAYERS.fields] + EDGE_CASE_KEYS
        club_keys = [key for field in CLUBS.fields for key in field.keys] + [
            "titles",
            *EDGE_CASE_KEYS,
        ]
        players = [
            make_json_object(
                (key, choice(JSON_VALUES[: choice([6, 99])])) for key in player_keys
            )
            for _ in range(3)
        ]
        squad = (
            "["
            + ",".join(
                rng.sample([*players, "{}", "null", "7", "[]"], rng.randrange(5))
            )
            + "]"
        )
        overrides = [
            ("championship", json.dumps(choice(CHAMPIONSHIPS))),
            ("players", choice([squad] * 4 + [choice(JSON_VALUES)])),
        ]
        return make_json_object(
            [*((key, choice(JSON_VALUES)) for key in club_keys), *overrides]
        )

    def make_player():
        numeric_fields = {
            name: choice([None, -1, 0, 15, 16, 40, 41, 2**40])
            for name in ("age", "goals", "shirt_number")
        }
        string_fields = {
            "player_id": choice(PLAYER_IDS),
            "player_name": choice(TEXTS),
            "debut_date": choice(DATES),
        }
        return choice([None, {}, *[numeric_fields | string_fields] * 6])

    def make_club_row():
        cells = {name: choice(TEXTS[: choice([3, 99])]) for name in CLUBS.columns}
        return cells | {
            "club_id": choice(CLUB_IDS),
            "championship": choice(CHAMPIONSHIPS),
            "founding_date": choice(DATES),
        }

    def make_club_record():
        squad = choice([None, *[[make_player() for _ in range(rng.randrange(6))]] * 5])
        array_fields = {
            "colors": choice([None, [], [None], rng.sample(TEXTS, 3)]),
            "players": squad,
        }
        return (
            make_envelope()
            | make_club_row()
            | array_fields
            | {"titles": choice([None, 0, 3])}
        )

    def make_load_metadata():
        return {"run_id": choice([-1, -2, -3]), "loaded_at": make_timestamp()}

    def make_player_row():
        cells = {
            name: choice(NUMBER_CELLS) for name in ("age", "goals", "shirt_number")
        }
        ids = {
            "club_id": choice([*CLUB_IDS, "NOWHERE"]),
            "player_id": choice(PLAYER_IDS),
        }
        return (
            cells
            | ids
            | {
                "player_name": choice(TEXTS),
                "debut_date": choice(DATES),
                "player_position": choice(TEXTS),
            }
        )

    def assign_ids(id_column, rows):
        return [{id_column: -i, **row} for i, row in enumerate(rows, 1)]

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    lines = BROKEN_LINES + [make_club_json() for _ in range(300)]
    messages = [
        make_envelope()
        | {
            "delivery_id": -choice(range(1, 9)),
            "line_number": choice([*range(-1, 40), 2**62]),
            "raw_line": line,
        }
        for line in lines
    ]
    club = CLUB.encode()
    files = [
        b"",
        b"",
        BOM,
        BOM + b"\n",
        BOM + BOM + club,
        b"\n",
        b"\r",
        b"\n\n" + club,
        club + b"\r" + club + b"\r\n\r",
        club + b"\n" + BOM + club + b"\n",
        b'{"name":"S\xe3o \xf0\x9f\x98","championship":"SERIE A"}\n\xed\xa0\x80\xff',
        "\ufffd\x85\u2028\n".encode(),
        b"\xef\xbb",
        "\r\n".join(line or "" for line in lines).encode(),
    ]
    pretty = json.dumps(json.loads(CLUB), indent=1)
    files += [
        BOM + pretty.encode(),
        f"[{pretty},\r\n7,{pretty}]\n".encode(),
        f"[\n{pretty}\n]]".encode(),
        b"[\n]",
    ]
    files += ['{"name":"União","championship":"Série A"}'.encode("latin-1")]
    prefixes = [
        "[LINHA:1][JSON_MALFORMADO] ",
        "[LINHA:007][TIPO_INVALIDO:list] ",
        "[LINHA:2][a\n[b] ",
    ]
    malformed = [
        None,
        "",
        "[LINHA:1][X]",
        "[LINHA:][X] a",
        " [LINHA:1][X] a",
        "[LINHA:1][] a",
        f"[LINHA:{'1' * 19}][X] a",
    ]
    entries = [
        *malformed,
        prefixes[0] * 2 + "a\nb\n",
        *(choice(prefixes) + (line or "") for line in lines[:120]),
    ]

    def format_csv_row(row):
        return (
            ",".join(
                '"' + (row[name] or "").replace('"', '""') + '"'
                for name in PLAYERS.columns
            )
            + "\r\n"
        )

    header = (",".join(PLAYERS.header) + "\r\n").encode()
    csv_row = b"a,b,c,1,2,,e,3\r\n"
    bodies = [
        b"",
        csv_row,
        b",,,,,,,\r\n",
        b"#a, b ,\\,-1,2,,null,3\r\n",
        csv_row[:-2],
        csv_row + b"\r\n",
        csv_row[:-2] + b"\n",
        b"x," + csv_row,
        b'"' + csv_row,
        b'x"' + csv_row,
        b'""x' + csv_row,
        b"\r" + csv_row,
        b"\0" + csv_row,
        b"\xe9" + csv_row,
        header,
        "".join(format_csv_row(make_player_row()) for _ in range(80)).encode(),
    ]
    exports = [("players.csv", header + body) for body in bodies]
    exports += [
        ("players.csv", content)
        for content in (b"", BOM + header, header[:-2], csv_row)
    ]
    exports += [("clubs.csv", header), ("other.csv", header)]

    mappings = [
        ("odd/name", 'A, "B"', "club", [None, "missing", *EDGE_CASE_KEYS], "unknown"),
        ("odd/name", "A", "player", ["Name", "name"], "list"),
        ("odd/name", "A", "other", [], "date"),
        ("_single", "Only", "club", ["name", "name"], "date"),
    ]
    rules = [
        ("titles", "unknown", None, None, None),
        ("titles", "integer", None, 0, None),
        ("titles", "integer", None, None, 2**63 - 1),
        ("a.b", "array", None, 0, 1),
        ("championship", "label", [None, "", "SERIE C"], None, None),
        ("championship", "label", None, None, None),
    ]
    mapping_columns = (
        "output_name",
        "header_text",
        "key_level",
        "json_keys",
        "converter",
    )
    rule_columns = (
        "json_key",
        "check_kind",
        "allowed_labels",
        "min_value",
        "max_value",
    )
    return {
        "feed_files": assign_ids(
            "file_id",
            (
                {
                    "provider": "odd",
                    "file_name": "x",
                    "arrived_at": make_timestamp(),
                    "file_bytes": f,
                }
                for f in files
            ),
        ),
        "feed_lines": add_duplicates(assign_ids("message_id", messages)),
        "club_records": add_duplicates(
            assign_ids("record_id", (make_club_record() for _ in range(200)))
        ),
        "legacy_clubs": assign_ids(
            "row_id", (make_load_metadata() | make_club_row() for _ in range(50))
        ),
        "legacy_players": assign_ids(
            "row_id", (make_load_metadata() | make_player_row() for _ in range(300))
        ),
        "csv_exports": assign_ids(
            "export_id",
            (
                {"file_name": name, "written_at": make_timestamp(), "file_bytes": data}
                for name, data in exports
            ),
        ),
        "dead_letter_log": assign_ids(
            "entry_id",
            (
                {
                    "provider": choice(["odd", ""]),
                    "logged_at": make_timestamp(),
                    "entry_text": text,
                }
                for text in entries
            ),
        ),
        "club_pair_labels": assign_ids(
            "pair_id",
            (
                {"club_id_a": "HOT", "club_id_b": other_id, "same_club": None}
                for other_id in ("", "A", "NOWHERE")
            ),
        ),
        "field_mappings": assign_ids(
            "mapping_id", (dict(zip(mapping_columns, row)) for row in mappings)
        ),
        "validation_rules": [
            {"rule_id": rule_id, "reason": "ODD", **dict(zip(rule_columns, row))}
            for rule_id, row in zip((-1, 901, 902, 903, 904, 905), rules)
        ],
    }
