"""Row-by-row reference implementations for jobs that cannot be expressed in SQL, each named after its job."""

import csv
import hashlib
import io
import json
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise

from tests.support import plain
from tests.support.plain import (
    BOM,
    DEAD_LETTER_STATUSES,
    INVALID_STATUSES,
    TYPE_NAMES,
    counters,
    judge,
    filter_by_status,
)

HEADERS = {
    "clubs.csv": "Id do Clube,Nome,Campeonato,Data de Fundação,Cidade,Estado,País,Estádio,Presidente,Apelido,Cores",
    "players.csv": "Id do Clube,Id do Jogador,Nome,Idade,Gols,Data de Estreia,Posição,Número da Camisa",
}


def _group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@cache
def _files_with_lines(tables, allowed=plain.IN_SCOPE_CHAMPIONSHIPS):
    def classify_file_lines(file):
        numbered = enumerate(plain.split_byte_lines(file["file_bytes"]), 1)
        sources = (
            {"file_id": file["file_id"], "line_number": number, "raw": raw}
            for number, raw in numbered
        )
        return [
            judge(line["raw"].decode(errors="replace"), line, len(line["raw"]), allowed)
            for line in sources
        ]

    return [(file, classify_file_lines(file)) for file in tables["feed_files"]]


def _file_lines(tables, allowed=plain.IN_SCOPE_CHAMPIONSHIPS):
    return [line for _, lines in _files_with_lines(tables, allowed) for line in lines]


@cache
def _classified_messages(tables):
    return [judge(row["raw_line"], row) for row in tables["feed_lines"]]


def _parsed_messages(tables):
    return filter_by_status(_classified_messages(tables), "accepted", "filtered")


def _accepted_messages(tables):
    return filter_by_status(_classified_messages(tables), "accepted")


def _club_and_player_objects(line):
    return [
        ("club", line.record),
        *(("player", player) for player in line.players.values()),
    ]


def normalize_feed(tables):
    return [(*counters(_file_lines(tables)), 0)]


def export_clubs_csv(tables):
    return [
        line.club_cells for line in filter_by_status(_file_lines(tables), "accepted")
    ]


def export_players_csv(tables):
    return [
        cells
        for line in filter_by_status(_file_lines(tables), "accepted")
        for cells in line.player_cells.values()
    ]


def export_players_in_input_order(tables):
    lines = sorted(
        filter_by_status(_file_lines(tables), "accepted"),
        key=lambda line: line["file_id"],
    )
    rows = (cells for line in lines for cells in line.player_cells.values())
    return [(row_number, *cells) for row_number, cells in enumerate(rows, 1)]


def recover_pretty_printed_files(tables):
    for file in tables["feed_files"]:
        text = file["file_bytes"].removeprefix(BOM).decode(errors="replace").strip()
        if "\n" in text and judge(text, size=0).status != "malformed":
            document = json.loads(text)
            items = plain.as_list(document) or [document]
            lines = [
                judge(json.dumps(item), {"at": index})
                for index, item in enumerate(items)
            ]
            yield from (
                (file["file_id"], line["at"], *line.club_cells)
                for line in filter_by_status(lines, "accepted")
            )


def recover_latin1_lines(tables):
    for line in filter_by_status(_file_lines(tables), "accepted", "filtered"):
        if not line["raw"].isascii() and line["raw"].decode(errors="ignore").isascii():
            recovered = judge(line["raw"].decode("latin-1"))
            if recovered.status == "accepted":
                yield line["file_id"], line["line_number"], *recovered.club_cells


def quarantine_dead_letters(tables):
    dead_letters = filter_by_status(_file_lines(tables), *DEAD_LETTER_STATUSES)
    return [
        (line["file_id"], line["line_number"], line.reason, line.dead_letter)
        for line in dead_letters
    ]


def diagnose_malformed_lines(tables):
    for line in filter_by_status(_file_lines(tables), "malformed"):
        yield line["file_id"], line["line_number"], *plain.find_first_json_error(
            line["raw"].decode(errors="replace").strip()
        )


def read_current_run(tables):
    for run_number, layout, allowed in (
        (1, "parts", ("SERIE A",)),
        (2, "ordered", plain.IN_SCOPE_CHAMPIONSHIPS),
    ):
        lines = _file_lines(tables, allowed)
        clubs = filter_by_status(lines, "accepted")
        outputs = {
            "clubs": [plain.csv_record(line.club_cells) + "\r\n" for line in clubs],
            "players": [
                plain.csv_record(cells) + "\r\n"
                for line in clubs
                for cells in line.player_cells.values()
            ],
            "dlq_errors": [
                line.dead_letter + "\n"
                for line in filter_by_status(lines, *DEAD_LETTER_STATUSES)
            ],
        }
        for name, rows in outputs.items():
            yield run_number, name, layout, len(rows), len(rows), len(
                "".join(rows).encode()
            )


def normalize_nested_tables(tables):
    for line in filter_by_status(_file_lines(tables), "accepted"):
        for pointer, (table, parent, cells) in plain.flatten_record(
            line.record
        ).items():
            size = len("".join(cells.values()).encode(errors="replace"))
            yield line["file_id"], line["line_number"], pointer, table, parent, len(
                cells
            ), size


def suggest_key_aliases(tables):
    def get_non_empty_scalars(obj):
        scalars = {
            key: plain.text(value)
            for key, value in obj.items()
            if type(value) not in (list, dict)
        }
        return {key: text for key, text in scalars.items() if text}

    values_by_entity = defaultdict(lambda: defaultdict(set))
    for line in _parsed_messages(tables):
        for level, obj in _club_and_player_objects(line):
            fields = get_non_empty_scalars(obj)
            for key, text in fields.items() if f"{level}_id" in fields else ():
                values_by_entity[level, fields[f"{level}_id"]][key].add(text)
    for mapping in tables["field_mappings"]:
        compared_counts = Counter()
        match_counts = Counter()
        for (level, _), values in values_by_entity.items():
            mapped_values = set().union(
                *(values.get(key, ()) for key in mapping["json_keys"])
            )
            if mapped_values and (level == "player") == (
                mapping["key_level"] == "player"
            ):
                candidates = values.keys() - set(mapping["json_keys"])
                compared_counts.update(candidates)
                match_counts.update(
                    key for key in candidates if values[key] & mapped_values
                )
        for key, match_count in match_counts.items():
            yield mapping["mapping_id"], key, compared_counts[
                key
            ], match_count, match_count / compared_counts[key]


def publish_all_or_nothing(tables):
    for attempt, visible_run, allowed in (
        (1, 1, ("SERIE A",)),
        (2, 1, ("SERIE A",)),
        (3, 3, plain.IN_SCOPE_CHAMPIONSHIPS),
    ):
        *_, dead_letters, _, clubs, players = counters(_file_lines(tables, allowed))
        yield attempt, visible_run, clubs, players, dead_letters


def resume_file_ingest(tables):
    for file, lines in _files_with_lines(tables):
        *_, dead_letters, _, clubs, players = counters(lines)
        last_dlq_line = max(
            (
                line["line_number"]
                for line in filter_by_status(lines, *DEAD_LETTER_STATUSES)
            ),
            default=None,
        )
        if clubs or dead_letters:
            yield file["file_id"], clubs, players, dead_letters, last_dlq_line


def file_run_reports(tables):
    return [
        (file["file_id"], file["provider"], file["file_name"], *counters(lines))
        for file, lines in _files_with_lines(tables)
    ]


def gate_files_by_quality(tables):
    for file, lines in _files_with_lines(tables):
        total, blank, invalid, _, _, clubs, players = counters(lines)
        decision = (
            "empty"
            if total == blank
            else "held" if 5 * invalid > total - blank else "published"
        )
        published = (clubs, players) if decision == "published" else (0, 0)
        yield file["file_id"], total - blank, invalid, decision, *published


def backfill_widened_allowlist(tables):
    accepted = filter_by_status(
        _file_lines(tables, (*plain.IN_SCOPE_CHAMPIONSHIPS, "SERIE C")), "accepted"
    )
    leagues = _group_by(accepted, lambda line: plain.label(line.record["championship"]))
    return [
        (league, *counters(lines)[-2:], league == "SERIE C")
        for league, lines in leagues.items()
    ]


def scan_feed_files(tables):
    for line in _file_lines(tables):
        text = (
            None if line.status == "oversize" else line["raw"].decode(errors="replace")
        )
        yield line["file_id"], line["line_number"], len(line["raw"]), text


def audit_file_encoding(tables):
    for file in tables["feed_files"]:
        content, lines = file["file_bytes"], plain.split_byte_lines(file["file_bytes"])
        framing_flags = content.startswith(BOM), content.endswith(b"\n")
        bom_lines = sum(line.startswith(BOM) for line in lines)
        invalid = sum(line.decode(errors="replace").encode() != line for line in lines)
        yield file["file_id"], len(content), *framing_flags, len(lines), content.count(
            b"\r\n"
        ), bom_lines, invalid


def find_oversize_lines(tables):
    for file, lines in _files_with_lines(tables):
        offset = 3 * file["file_bytes"].startswith(BOM)
        for line in lines:
            if line.status == "oversize":
                yield file["file_id"], line["line_number"], file[
                    "provider"
                ], offset, len(line["raw"])
            offset += len(line["raw"]) + 1


def probe_oversize_lines(tables):
    return [
        (file_id, offset, length)
        for file_id, _, _, offset, length in find_oversize_lines(tables)
    ]


def classify_lines(tables):
    return [
        (line["message_id"], line.status, line.reason)
        for line in _classified_messages(tables)
    ]


def parse_typed_clubs(tables):
    string_fields = "club_id name championship founding_date city state country stadium president nickname".split()
    schema = dict.fromkeys(string_fields, str) | {
        "titles": int,
        "colors": list,
        "players": list,
    }
    for line in _parsed_messages(tables):
        raw_values = {
            key: value
            for key, value in line.record.items()
            if key in schema and value is not None
        }
        typed = {
            key: value
            for key, value in raw_values.items()
            if type(value) is schema[key]
        }
        if not -(2**63) <= typed.get("titles", 0) < 2**63:
            del typed["titles"]
        sizes = (
            len(typed[key]) if key in typed else None for key in ("colors", "players")
        )
        mistyped = ",".join(sorted(raw_values.keys() - typed.keys()))
        yield line["message_id"], *map(
            typed.get, ("club_id", "name", "titles")
        ), *sizes, mistyped


def _passes_rule(rule, record):
    def is_in_range(number):
        min_value = rule["min_value"]
        max_value = rule["max_value"]
        return (min_value is None or number >= min_value) and (
            max_value is None or number <= max_value
        )

    match rule["check_kind"], record.get(rule["json_key"]):
        case "text", str(value):
            return value != ""
        case "label", str(value):
            return plain.label(value) in (rule["allowed_labels"] or ())
        case "date", value:
            return plain.iso(value) != ""
        case "integer", value:
            return type(value) is int and is_in_range(value)
        case "array", list(value):
            return is_in_range(len(value))
    return rule["check_kind"] not in ("text", "label", "array")


def _failed_rules(tables):
    rules = sorted(tables["validation_rules"], key=lambda rule: rule["rule_id"])
    return [
        (line, [rule for rule in rules if not _passes_rule(rule, line.record)])
        for line in _parsed_messages(tables)
    ]


def validate_rule_chain(tables):
    for line, failed in _failed_rules(tables):
        first_failure = failed[0] if failed else {}
        yield line["message_id"], not failed, first_failure.get(
            "rule_id"
        ), first_failure.get("reason")


def rule_impact_report(tables):
    results = _failed_rules(tables)
    for rule in tables["validation_rules"]:
        first_failures = [line for line, failed in results if failed[:1] == [rule]]
        failures = sum(rule in failed for _, failed in results)
        sole_failures = sum(failed == [rule] for _, failed in results)
        yield rule["rule_id"], rule["reason"], failures, len(
            first_failures
        ), sole_failures, sum(len(line.players) for line in first_failures)


def isolate_record_errors(tables):
    for line in _accepted_messages(tables):
        invalid_indices = [
            index
            for index, player in line.players.items()
            if type(player.get("age")) not in (int, type(None))
        ]
        yield line["message_id"], *(
            ("error", invalid_indices[0], 0, 0)
            if invalid_indices
            else ("ok", None, 1, len(line.players))
        )


def project_by_mapping(tables):
    def extract_cell(column, club, player):
        convert = {"date": plain.iso, "list": plain.piped}.get(
            column["converter"], plain.text
        )
        return convert(
            plain.get_first_non_null(
                player if column["key_level"] == "player" else club, column["json_keys"]
            )
        )

    mappings = sorted(tables["field_mappings"], key=lambda column: column["mapping_id"])
    for name, columns in _group_by(
        mappings, lambda column: column["output_name"]
    ).items():
        per_player = any(column["key_level"] == "player" for column in columns)
        for line in _accepted_messages(tables):
            for index, player in line.players.items() if per_player else [(None, None)]:
                yield line["message_id"], name, index, plain.csv_record(
                    extract_cell(c, line.record, player) for c in columns
                )


def apply_custom_converter(tables):
    for row in tables["club_records"]:
        keys = (
            plain.search_key(row[name]) for name in ("club_name", "city", "stadium")
        )
        yield row["record_id"], row["club_id"] or "", *keys


def field_value_text(tables):
    keys = ("club_id", "name", "stadium", "nickname", "titles")
    return [
        (line["message_id"], *(plain.text(line.record.get(key)) for key in keys))
        for line in _parsed_messages(tables)
    ]


def join_colors(tables):
    return [
        (line["message_id"], plain.piped(line.record.get("colors")))
        for line in _parsed_messages(tables)
    ]


def display_colors(tables):
    for line in _parsed_messages(tables):
        colors = line.record.get("colors")
        items = (
            [colors] if isinstance(colors, str) else filter(None, plain.as_list(colors))
        )
        yield line["message_id"], ", ".join(plain.text(item).strip() for item in items)


def display_dates(tables):
    for line in _parsed_messages(tables):
        raw_date = line.record.get("founding_date")
        date_text = raw_date.strip() if isinstance(raw_date, str) else ""
        yield line["message_id"], (
            "/".join(reversed(date_text.split("-")))
            if date_text.count("-") == 2
            else date_text
        )


def mask_personal_data(tables):
    return [
        (row["message_id"], *plain.mask_pii(row["raw_line"]))
        for row in tables["feed_lines"]
    ]


def provider_quality_rollup(tables):
    grains = (
        lambda line: ("day", line["provider"], line["received_at"].date()),
        lambda line: ("provider", line["provider"], None),
        lambda line: ("total", None, None),
    )
    for grain in grains:
        for key, lines in _group_by(_classified_messages(tables), grain).items():
            total, blank, invalid, _, filtered, accepted, _ = counters(lines)
            yield *key, total, blank, invalid, filtered, accepted, invalid / total


def profile_field_types(tables):
    object_counts = Counter()
    providers_by_field = defaultdict(list)
    for line in _parsed_messages(tables):
        for level, obj in _club_and_player_objects(line):
            object_counts[level] += 1
            for key, value in obj.items():
                providers_by_field[level, key, TYPE_NAMES[type(value)]].append(
                    line["provider"]
                )
    return [
        (
            *field,
            len(providers),
            len(set(providers)),
            len(providers) / object_counts[field[0]],
        )
        for field, providers in providers_by_field.items()
    ]


def mapping_coverage(tables):
    mappings = tables["field_mappings"]
    mapped = Counter(
        (row["key_level"], key)
        for row in mappings
        for key in set(row["json_keys"]) - {None}
    )
    objects = [
        entry
        for line in _accepted_messages(tables)
        for entry in _club_and_player_objects(line)
    ]
    present = Counter((level, key) for level, obj in objects for key in obj)
    non_null = Counter(
        (level, key) for level, obj in objects for key in obj if obj[key] is not None
    )
    for key in mapped.keys() | present.keys():
        finding = (
            "unmapped"
            if not mapped[key]
            else "mapped" if present[key] else "never_seen"
        )
        yield *key, mapped[key], present[key], non_null[key], finding


def detect_schema_drift(tables):
    def compute_field_frequencies(lines):
        fields = Counter(
            (k, TYPE_NAMES[type(v)])
            for line in lines
            for k, v in line.record.items()
            if v is not None
        )
        return {field: Fraction(count, len(lines)) for field, count in fields.items()}

    for provider, messages in _group_by(
        _parsed_messages(tables), lambda line: line["provider"]
    ).items():
        months = _group_by(
            messages, lambda line: line["received_at"].date().replace(day=1)
        )
        for prev_month, month in pairwise(sorted(months)):
            before = compute_field_frequencies(months[prev_month])
            after = compute_field_frequencies(months[month])
            for field in before.keys() | after.keys():
                old = before.get(field, 0)
                new = after.get(field, 0)
                if abs(new - old) >= Fraction(1, 2):
                    drift = "appeared" if new > old else "vanished"
                    yield provider, month, *field, prev_month, float(old), float(
                        new
                    ), drift


def silent_value_loss(tables):
    def is_unparseable_date(value):
        return value not in (None, "") and not plain.iso(value)

    losses = defaultdict(list)
    for line in _accepted_messages(tables):
        loss_counts = {
            key: not isinstance(line.record.get(key), list | None)
            for key in ("colors", "players")
        }
        loss_counts["founding_date"] = is_unparseable_date(line.founding_date)
        loss_counts["debut_date"] = sum(
            is_unparseable_date(player.get("debut_date"))
            for player in line.players.values()
        )
        loss_counts["player_element"] = len(
            plain.as_list(line.record.get("players"))
        ) - len(line.players)
        for kind in filter(loss_counts.get, loss_counts):
            losses[line["provider"], kind].append(loss_counts[kind])
    return [(*key, sum(counts), len(counts)) for key, counts in losses.items()]


def sample_lines_for_review(tables):
    distinct = {
        line["message_id"]: line for line in _classified_messages(tables)
    }.values()
    for group, lines in _group_by(
        distinct, lambda line: (line["provider"], line.status)
    ).items():
        lines.sort(
            key=lambda line: hashlib.sha256(
                str(line["message_id"]).encode()
            ).hexdigest()
        )
        for rank, line in enumerate(lines[:5], 1):
            masked = (
                None
                if line.status == "oversize"
                else plain.mask_pii(line["raw_line"])[0]
            )
            yield line["message_id"], *group, rank, len(lines), masked


def discover_nested_paths(tables):
    def visit(value, path, depth):
        yield path, depth, (
            "number" if type(value) in (int, float) else TYPE_NAMES[type(value)]
        )
        for item in plain.as_list(value):
            yield from visit(item, path + "[]", depth + 1)
        for key in value if isinstance(value, dict) else ():
            yield from visit(value[key], f"{path}.{key}", depth + 1)

    paths_per_line = [
        list(visit(line.record, "$", 0))[1:] for line in _parsed_messages(tables)
    ]
    value_counts = Counter(path for paths in paths_per_line for path in paths)
    line_counts = Counter(path for paths in paths_per_line for path in set(paths))
    return [(*path, value_counts[path], line_counts[path]) for path in value_counts]


def replay_dead_letters(tables):
    for entry in tables["dead_letter_log"]:
        match = re.match(
            r"(?s)\[LINHA:[0-9]{1,18}\]\[[^\]]+\] [^{]*(.*)", entry["entry_text"] or ""
        )
        remaining, index = match[1] if match else "", 0
        while remaining.startswith("{"):
            try:
                end = plain.STRICT_JSON.raw_decode(remaining)[1]
            except ValueError:
                break
            line = judge(remaining[:end], size=0)
            yield entry["entry_id"], index, line.club_cells[
                0
            ], line.status == "accepted", counters([line])[-1]
            remaining = remaining[end:].lstrip(", \t\r\n")
            index = index + 1


def remask_dead_letter_log(tables):
    for provider, entries in _group_by(
        tables["dead_letter_log"], lambda entry: entry["provider"]
    ).items():
        masked_texts, emails, cpfs = zip(
            *(plain.mask_pii(entry["entry_text"]) for entry in entries)
        )
        leak_times = [
            entry["logged_at"]
            for entry, masked in zip(entries, masked_texts)
            if masked != entry["entry_text"]
        ]
        yield provider, len(entries), len(leak_times), sum(emails), sum(cpfs), max(
            leak_times, default=None
        )


def export_masked_clubs(tables):
    for row in tables["legacy_clubs"]:
        cells = [cell or "" for cell in list(row.values())[3:]]
        masked = [plain.mask_pii(cell)[0] for cell in cells]
        yield row["row_id"], *masked, sum(
            before != after for before, after in zip(cells, masked)
        )


def _validate_csv_export(export):
    content = export["file_bytes"]
    header = HEADERS.get(export["file_name"])
    text = content.decode(errors="replace")
    if b"\0" in content or text.encode() != content:
        return "bad_bytes", None
    if header is None or not text.startswith(header + "\r\n"):
        return "bad_header", None
    # After splitting on quotes, every other segment is inside a quoted cell; replace it with a NUL placeholder.
    *records, tail = "\0".join(text.split('"')[::2]).split("\r\n")
    rows = [record.split(",") for record in records]
    cells_valid = all(
        re.fullmatch("\0+|[^\0\r\n]*", cell) for row in rows for cell in row
    )
    if tail or text.count('"') % 2 or not cells_valid or len(set(map(len, rows))) > 1:
        return "bad_rows", None
    return "ok", len(rows) - 1


def verify_csv_exports(tables):
    return [
        (export["export_id"], *_validate_csv_export(export))
        for export in tables["csv_exports"]
    ]


def load_csv_exports(tables):
    for export in tables["csv_exports"]:
        if (
            export["file_name"] == "players.csv"
            and _validate_csv_export(export)[0] == "ok"
        ):
            _, *records = csv.reader(
                io.StringIO(export["file_bytes"].decode(), newline="")
            )
            for row_number, cells in enumerate(records, 1):
                typed = [cell or None for cell in cells]
                for index in (3, 4, 7):
                    typed[index] = (
                        int(cells[index])
                        if re.fullmatch("-?[0-9]{1,9}", cells[index])
                        else None
                    )
                typed[5] = (
                    date.fromisoformat(iso_date)
                    if (iso_date := plain.iso(cells[5]))
                    else None
                )
                yield export["export_id"], row_number, *typed


def stream_normalize_lines(tables):
    return [
        (line["message_id"], index, *cells)
        for line in _accepted_messages(tables)
        for index, cells in line.player_cells.items()
    ]


def stream_dead_letters(tables):
    dead_letters = filter_by_status(_classified_messages(tables), *DEAD_LETTER_STATUSES)
    return [
        (
            line["message_id"],
            line["provider"],
            line["delivery_id"],
            line.reason,
            line.dead_letter,
        )
        for line in dead_letters
    ]


def stream_run_counters(tables):
    providers = _group_by(_classified_messages(tables), lambda line: line["provider"])
    return [
        (name, *counters(lines), max(line["received_at"] for line in lines))
        for name, lines in providers.items()
    ]


def stream_hourly_reject_rate(tables):
    def get_window_key(line):
        return line["provider"], (line["sent_at"] or line["received_at"]).replace(
            minute=0, second=0, microsecond=0
        )

    for key, lines in _group_by(_classified_messages(tables), get_window_key).items():
        count = len(lines)
        invalid = len(filter_by_status(lines, *INVALID_STATUSES))
        yield *key, count, invalid, invalid / count, count >= 5 and 5 * invalid > count


def stream_provider_sessions(tables):
    for provider, lines in _group_by(
        _classified_messages(tables), lambda line: line["provider"]
    ).items():
        times = sorted(line["received_at"] for line in lines)
        starts = times[:1] + [
            current
            for previous, current in pairwise(times)
            if current - previous > timedelta(minutes=30)
        ]
        sessions = _group_by(
            lines,
            lambda line: max(start for start in starts if start <= line["received_at"]),
        )
        for start, session_lines in sessions.items():
            end = max(line["received_at"] for line in session_lines)
            size = sum(len((line["raw_line"] or "").encode()) for line in session_lines)
            yield provider, start, end, len(session_lines), len(
                filter_by_status(session_lines, "accepted")
            ), size


def _club_match_key(row):
    return tuple((row[name] or "").strip(" ").upper() for name in ("city", "club_name"))


def similar_club_names(tables):
    match_keys = sorted(filter(all, set(map(_club_match_key, tables["club_records"]))))
    for city, city_keys in _group_by(
        match_keys, lambda match_key: match_key[0]
    ).items():
        for (_, a), (_, b) in combinations(city_keys, 2):
            if (
                abs(len(a) - len(b)) <= 2
                and (distance := plain.edit_distance(a, b)) <= 2
            ):
                yield city, a, b, distance


def link_club_identities(tables):
    rows = [row for row in tables["club_records"] if row["club_id"]]
    rows_by_key = _group_by(
        rows,
        lambda row: (
            _club_match_key(row) if all(_club_match_key(row)) else row["club_id"]
        ),
    )
    components = plain.connected_groups(
        {row["club_id"] for row in matched_rows}
        for matched_rows in rows_by_key.values()
    )
    return [
        (club_id, min(component), len(component))
        for club_id, component in components.items()
    ]


def profile_lost_dates(tables):
    def get_format_pattern(text):
        char_classes = (
            "a" if char.isalpha() else "9" if char in "0123456789" else char
            for char in text.strip()
        )
        return re.sub("a+", "a", "".join(char_classes))

    groups = defaultdict(list)
    for record in tables["club_records"]:
        debut_dates = [
            ("debut_date", player["debut_date"])
            for player in filter(None, record["players"] or [])
        ]
        for field, text in (("founding_date", record["founding_date"]), *debut_dates):
            groups[record["provider"], field, get_format_pattern(text or "")].append(
                not plain.iso(text)
            )
    return [
        (*key, len(invalid_flags), sum(invalid_flags))
        for key, invalid_flags in groups.items()
        if key[-1] and any(invalid_flags)
    ]


def audit_stored_personal_data(tables):
    findings = defaultdict(list)
    for name in ("clubs", "players"):
        for row in tables[f"legacy_{name}"]:
            for column, cell in row.items():
                if isinstance(cell, str) and any(counts := plain.mask_pii(cell)[1:]):
                    findings[name, row["run_id"], column].append(
                        (*counts, row["row_id"])
                    )
    for key, cells in findings.items():
        emails, cpfs, row_ids = zip(*cells)
        yield *key, len(cells), sum(emails), sum(cpfs), min(row_ids)


def file_inventory(tables):
    """Yield each file's ID, size and counts of lines, line bytes, framing bytes, clubs, players and dead letters."""
    for file, lines in _files_with_lines(tables):
        content, (line_count, _, _, dead_letters, _, clubs, players) = file[
            "file_bytes"
        ], counters(lines)
        framing_bytes = content.count(b"\n") + len(BOM) * content.startswith(BOM)
        line_bytes = sum(len(line["raw"]) for line in lines)
        yield file["file_id"], len(
            content
        ), line_count, line_bytes, framing_bytes, clubs, players, dead_letters


def erase_listed_players(tables):
    squads = [
        (row["record_id"], [player or {} for player in row["players"] or []])
        for row in tables["club_records"]
    ]
    ages = [
        (player.get("player_id"), player.get("age"))
        for _, squad in squads
        for player in squad
    ]
    erasure_ids = {
        player_id for player_id, age in ages if player_id and age in range(1, 18)
    }
    for row in tables["legacy_players"]:
        if row["player_id"] not in erasure_ids:
            yield "legacy_players", row["row_id"], None
    for record_id, squad in squads:
        ids = [player.get("player_id") or "" for player in squad]
        yield "club_records", record_id, "|".join(
            player_id for player_id in ids if player_id not in erasure_ids
        )
    for row in tables["dead_letter_log"]:
        if erasure_ids.isdisjoint(
            re.split(r"""[ "'{}\[\],\\\n\r]""", row["entry_text"] or "")
        ):
            yield "dead_letter_log", row["entry_id"], None


def split_damaged_records(content):
    """Yield (text, is_terminated) for each record in a corrupt CSV file."""
    records, current, quote_count = [], bytearray(), 0
    for byte in content.replace(b"\0", b"").removeprefix(BOM):
        quote_count += byte == ord('"')
        if byte == ord("\n") and quote_count % 2 == 0:
            records.append((current.removesuffix(b"\r"), True))
            current = bytearray()
        else:
            current.append(byte)
    for raw, is_terminated in records + [(current, False)] * bool(current):
        text = raw.decode(errors="replace")
        yield text if text.encode() == raw else raw.decode("latin-1"), is_terminated


def salvage_damaged_exports(tables):
    for export in tables["csv_exports"]:
        if (header := HEADERS.get(export["file_name"])) and _validate_csv_export(
            export
        )[0] != "ok":
            indexed_records = enumerate(split_damaged_records(export["file_bytes"]))
            records = [
                (text, is_terminated)
                for index, (text, is_terminated) in indexed_records
                if index or text != header
            ]
            for row_number, (text, is_terminated) in enumerate(records, 1):
                if is_terminated and _validate_csv_export(
                    export | {"file_bytes": f"{header}\r\n{text}\r\n".encode()}
                ) == ("ok", 1):
                    cells = next(csv.reader(io.StringIO(text, newline="")))
                    yield export["export_id"], row_number, "salvaged", plain.csv_record(
                        cells
                    )
                else:
                    yield export["export_id"], row_number, (
                        "bad_cells" if is_terminated else "cut_off"
                    ), None


def stream_resolve_rejects(tables):
    lines_with_id = [
        line
        for line in _parsed_messages(tables)
        if isinstance(line.record.get("club_id"), str)
    ]
    parsed_by_club = _group_by(
        lines_with_id, lambda line: (line["provider"], line.record["club_id"])
    )
    for message_id, line in {
        line["message_id"]: line
        for line in filter_by_status(
            _classified_messages(tables), *DEAD_LETTER_STATUSES
        )
    }.items():
        match = re.search(
            r'"club_id" *: *"([^"\\]+)"',
            plain.mask_pii(line["raw_line"])[0].replace("'", '"'),
        )
        club_key = (line["provider"], match and match[1])
        arrivals = sorted(
            (other["received_at"], other["message_id"])
            for other in parsed_by_club[club_key]
        )
        resends = [
            (resend_id, received_at)
            for received_at, resend_id in arrivals
            if received_at > line["received_at"]
        ]
        resolution = "resent" if resends else "open" if match else "unidentified"
        yield message_id, *club_key, resolution, *(
            resends[0] if resends else (None, None)
        )
