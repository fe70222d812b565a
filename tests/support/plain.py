"""Pure-Python reference implementations of each conversion, applied to one value at a time."""

import json
import re
import unicodedata
from dataclasses import dataclass
from datetime import date

BOM = b"\xef\xbb\xbf"
MAX_LINE_BYTES = 10 * 1024 * 1024
IN_SCOPE_CHAMPIONSHIPS = ("SERIE A", "SERIE B")
DEAD_LETTER_STATUSES = ("malformed", "non_object")
INVALID_STATUSES = ("oversize", *DEAD_LETTER_STATUSES)
TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
    dict: "object",
}


def label(text):
    return text.strip().upper().replace("É", "E")


def text(value):
    if isinstance(value, (list, dict)):
        return json.dumps(
            value, ensure_ascii=False, separators=(",", ":"), sort_keys=True
        )
    return "" if value is None else str(value)


def iso(value):
    year = "(?P<year>[0-9]{4})"
    month = "(?P<month>[0-9]{1,2})"
    day = "(?P<day>[0-9]{1,2})"
    patterns = (
        f"{year}-{month}-{day}",
        f"{day}/{month}/{year}",
        f"{year}/{month}/{day}",
    )
    matches = [
        match
        for pattern in patterns
        if isinstance(value, str) and (match := re.fullmatch(pattern, value.strip()))
    ]
    try:
        return date(
            **{part: int(digits) for part, digits in matches[0].groupdict().items()}
        ).isoformat()
    except (IndexError, ValueError):
        return ""


def as_list(value):
    return value if isinstance(value, list) else []


def piped(value):
    return "|".join(text(item) for item in as_list(value) if item is not None)


def get_first_non_null(record, keys):
    return next((record[key] for key in keys if record.get(key) is not None), None)


def mask_pii(line):
    """Return the masked text and the counts of emails and CPFs (taxpayer IDs) replaced."""
    if line is None:
        return None, 0, 0
    tokens = re.split(r"""([ "'{}\[\],\\\n\r])""", line)
    email_flags = ["." in token.partition("@")[2] for token in tokens]
    email_masked = "".join(
        "[EMAIL_OCULTO]" if is_email else token
        for token, is_email in zip(tokens, email_flags)
    )
    masked, cpf_count = re.subn(
        r"(?<!\w)(\d{3}\.){2}\d{3}-\d\d(?!\w)", "[CPF_OCULTO]", email_masked
    )
    return masked, sum(email_flags), cpf_count


def search_key(value):
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", value or "")
        if unicodedata.category(char) != "Mn"
    )
    return "-".join(re.findall("[A-Za-z0-9]+", "".join(base_chars))).lower()


def csv_record(cells):
    return ",".join(
        '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"\r\n') else cell
        for cell in cells
    )


def split_byte_lines(content):
    *terminated, last = content.removeprefix(BOM).split(b"\n")
    return terminated + [last] * bool(last)


def _reject_json_constant(constant):
    raise ValueError(constant)


STRICT_JSON = json.JSONDecoder(parse_constant=_reject_json_constant)


@dataclass
class Line:
    source: dict
    status: str
    reason: str | None = None
    record: dict | None = None
    payload: str | None = None

    def __getitem__(self, column):
        return self.source[column]

    @property
    def players(self):
        """Return the JSON objects in the players array, keyed by array index."""
        return {
            index: item
            for index, item in enumerate(as_list(self.record.get("players")))
            if isinstance(item, dict)
        }

    @property
    def founding_date(self):
        return get_first_non_null(self.record, ("foundation_date", "founding_date"))

    @property
    def club_cells(self):
        def format_fields(keys):
            return [text(self.record.get(key)) for key in keys.split()]

        leading = format_fields("club_id name championship")
        trailing = format_fields("city state country stadium president nickname")
        return (
            *leading,
            iso(self.founding_date),
            *trailing,
            piped(self.record.get("colors")),
        )

    @property
    def player_cells(self):
        keys = "player_id name age goals debut_date position shirt_number".split()
        club_id = text(self.record.get("club_id"))
        return {
            index: (
                club_id,
                *(
                    (iso if key == "debut_date" else text)(player.get(key))
                    for key in keys
                ),
            )
            for index, player in self.players.items()
        }

    @property
    def dead_letter(self):
        return f"[LINHA:{self['line_number']}][{self.reason}] {self.payload}"


def judge(raw, source=None, size=None, allowed=IN_SCOPE_CHAMPIONSHIPS):
    trimmed = (raw or "").strip()
    if (len((raw or "").encode()) if size is None else size) >= MAX_LINE_BYTES:
        return Line(source, "oversize")
    if not trimmed:
        return Line(source, "blank")
    try:
        value = STRICT_JSON.decode(trimmed)
    except ValueError:
        return Line(
            source, "malformed", "JSON_MALFORMADO", payload=mask_pii(trimmed)[0]
        )
    match value:
        case {"championship": str(championship)} if label(championship) in allowed:
            return Line(source, "accepted", record=value)
        case {"championship": str(championship)} if championship:
            return Line(source, "filtered", "CHAMPIONSHIP_OUT_OF_SCOPE", value)
        case dict():
            return Line(source, "filtered", "CHAMPIONSHIP_INVALID", value)
    return Line(
        source,
        "non_object",
        f"TIPO_INVALIDO:{type(value).__name__}",
        payload=mask_pii(trimmed)[0],
    )


def filter_by_status(lines, *statuses):
    return [line for line in lines if line.status in statuses]


def counters(lines):
    status_groups = (
        ("blank",),
        INVALID_STATUSES,
        DEAD_LETTER_STATUSES,
        ("filtered",),
        ("accepted",),
    )
    player_count = sum(
        len(line.players) for line in filter_by_status(lines, "accepted")
    )
    return (
        len(lines),
        *(len(filter_by_status(lines, *statuses)) for statuses in status_groups),
        player_count,
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def connected_groups(member_sets):
    """Merge overlapping sets and map each member to its connected component."""
    components = {}
    for members in member_sets:
        merged = set(members).union(*(components.get(member, ()) for member in members))
        components.update(dict.fromkeys(merged, merged))
    return components


# Maps error message prefixes from Python's JSON decoder to error causes.
JSON_ERROR_CAUSES = {
    "Unexpected UTF-8 BOM": "stray_bom",
    "Expecting value": "expected_value",
    "Expecting property": "expected_key",
    "Expecting ':'": "expected_colon",
    "Expecting ','": "expected_comma",
    "Extra data": "extra_data",
    "Invalid control": "control_character",
    "Invalid \\escape": "bad_escape",
    "Invalid \\u": "bad_unicode_escape",
    "Unterminated": "unterminated_string",
    "Illegal trailing comma before end of object": "expected_key",
    "Illegal trailing comma before end of array": "expected_value",
}


def find_first_json_error(line):
    """Return the cause and offset of Python's first JSON decode error, treating NaN and Infinity as invalid."""
    try:
        json.loads(
            line.replace("N", "X").replace("I", "X") + " " * (not line.endswith("\\"))
        )
    except json.JSONDecodeError as error:
        (cause,) = (
            cause
            for prefix, cause in JSON_ERROR_CAUSES.items()
            if error.msg.startswith(prefix)
        )
        after_comma = len(line) - len(line[error.pos + 1 :].lstrip(" \t\r\n"))
        return cause, (
            after_comma if "trailing comma" in error.msg else min(error.pos, len(line))
        )
    return None


def flatten_record(record):
    """Flatten a nested record into (table, parent, cells) rows keyed by JSON pointer."""
    rows = {"": ("$", None, {})}
    stack = [(record, "$", "", "")]
    while stack:
        value, path, pointer, row_pointer = stack.pop()
        if isinstance(value, list):
            for index, item in enumerate(value):
                rows[f"{pointer}/{index}"] = (f"{path}[]", row_pointer, {})
                stack.append(
                    (item, f"{path}[]", f"{pointer}/{index}", f"{pointer}/{index}")
                )
        elif isinstance(value, dict):
            for key, item in value.items():
                stack.append(
                    (
                        item,
                        f"{path}.{key}",
                        f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}",
                        row_pointer,
                    )
                )
        elif value is not None:
            rows[row_pointer][2][pointer.removeprefix(row_pointer)] = text(value)
    return rows
