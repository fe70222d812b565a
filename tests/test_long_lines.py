"""Tests that a line of any length counts as one line and is never loaded into memory.

All test files are synthetic.
"""

import gzip
import io
import random

import pytest

from feedmill.clubs.feed import CLUBS
from feedmill.sources.inventory import build_inventory
from feedmill.sources.long_lines import long_lines, find_boundary_line_feeds
from feedmill.streaming.file_ingest import FileIngest
from tests.support.plain import BOM, split_byte_lines
from tests.support.tables import assert_same_rows, collect_rows
from tests.test_inventory import CLUB, write_files

OVER_MAX_STRING_LENGTH = 2**31 + 7
HUGE_FILE_NAME = "50% a+b é.jsonl"


class CountingFile(io.BytesIO):
    """In-memory file that tracks the bytes requested by sequential and random-access reads."""

    bytes_read = 0

    def size(self):
        return len(self.getbuffer())

    def read_at(self, length, offset):
        self.bytes_read += length
        return bytes(self.getbuffer()[offset : offset + length])

    def readinto(self, buffer):
        self.bytes_read += len(buffer)
        return super().readinto(buffer)


def write_sparse_file(path, prefix, length, suffix):
    """Write a sparse file containing a line of NUL bytes that uses no disk space."""
    with path.open("wb") as file:
        file.write(prefix)
        file.seek(length, io.SEEK_CUR)
        file.write(b"\n" + suffix)


def expected_long_lines(files, min_bytes):
    for name, content in files.items():
        offset = len(BOM) * content.startswith(BOM)
        for line in split_byte_lines(content):
            if len(line) >= min_bytes:
                yield name, offset, len(line)
            offset += len(line) + 1


@pytest.mark.parametrize("least", [1, 2, 9, 50_000])
def test_long_line_detection_matches_full_scan(spark, tmp_path, least):
    rng = random.Random(least)
    lengths = [
        0,
        1,
        least // 2,
        least - 1,
        least,
        least + 1,
        2 * least - 1,
        2 * least,
        5 * least + 2,
    ]
    files = {
        "empty": b"",
        "mark": BOM,
        "feeds": b"\n" * 30,
        "block": b"x" * least,
        "short": BOM + b"x" * (least - 1),
    }
    for i in range(60):
        body = b"\n".join(
            b"x" * length for length in rng.choices(lengths, k=rng.randint(1, 6))
        )
        files[f"_in/{i}"] = rng.choice([b"", BOM]) + body + rng.choice([b"", b"\n"])
    inventory = build_inventory(
        spark,
        write_files(tmp_path, files | {"left out.gz": gzip.compress(b"x" * 2 * least)}),
    )
    assert_same_rows(
        collect_rows(long_lines(inventory, least)),
        list(expected_long_lines(files, least)),
    )


def test_boundary_search_reads_small_fraction_of_block_with_short_lines():
    line, block_size = CLUB % b"A", 8 << 20
    content = line * (3 * block_size // len(line))
    file = CountingFile(content)
    assert find_boundary_line_feeds(file, block_size, block_size) == (
        0,
        content.find(b"\n", block_size),
        content.rfind(b"\n", 0, 2 * block_size),
    )
    assert file.bytes_read < block_size / 200


def by_ingest(spark, tree, output_dir):
    ingest = FileIngest(spark, tree, f"{output_dir}-state")
    ingest.guarded().catch_up()
    states = dict(
        collect_rows(ingest.committed().audit().select("relative_path", "state"))
    )
    assert states == {"plain.jsonl": "current", HUGE_FILE_NAME: "unread"}
    return ingest.committed().publish(output_dir)


@pytest.mark.parametrize("publish", [by_ingest])
def test_run_continues_after_line_exceeding_max_string_length(spark, tmp_path, publish):
    input_dir = write_files(tmp_path / "in", {"plain.jsonl": CLUB % b"P"})
    write_sparse_file(
        tmp_path / "in" / HUGE_FILE_NAME,
        BOM + CLUB % b"A",
        OVER_MAX_STRING_LENGTH,
        b"broken\n" + CLUB % b"B",
    )
    run = publish(spark, input_dir, str(tmp_path / "out"))
    assert sorted(row.club_id for row in run.rows(CLUBS).collect()) == ["A", "B", "P"]
    assert collect_rows(run.dead_letters()) == [("[LINHA:3][JSON_MALFORMADO] broken",)]
    assert_same_rows(
        collect_rows(run.faults().select("line_number", "status")),
        [(2, "oversize"), (3, "malformed")],
    )
    report = run.report().first()
    huge_file = run.inventory().filter(f"relative_path = '{HUGE_FILE_NAME}'").first()
    assert (report.linhas_lidas, report.linhas_json_invalido) == (5, 2)
    assert (
        huge_file.listed_bytes
        == huge_file.line_bytes + huge_file.framing_bytes
        > OVER_MAX_STRING_LENGTH
    )
