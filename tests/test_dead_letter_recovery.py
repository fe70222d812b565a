"""Tests for repairing and clustering malformed lines. All corrupt records and PII here are synthetic."""

import json
import random
import re
from datetime import datetime

import pytest

from feedmill.plans.dead_letters.patterns import (
    cluster_dead_letters,
    extract_entry_traits,
)
from feedmill.plans.dead_letters.repair import repair_malformed_lines, salvage
from tests.support import plain
from tests.support.tables import Tables, collect_rows

CLUB = {
    "club_id": "A",
    "championship": "Série A",
    "name": 'D\'Ávila "{x}", NaN',
    "colors": ["azul", "ouro"],
    "titles": 120,
    "players": [{"player_id": "P1", "age": 27}, {"player_id": "P2", "age": None}],
}
LINE = json.dumps(CLUB)


def salvaged(spark, lines):
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "number long, line_text string"
    )
    repaired_df = (
        salvage(lines_df, "number")
        .orderBy("number", "record_index")
        .select("number", "repairs", "repaired_line")
    )
    return [
        (number, repairs, json.loads(text))
        for number, repairs, text in collect_rows(repaired_df)
    ]


def is_part_of(part, whole):
    if isinstance(part, dict):
        return all(is_part_of(value, whole[key]) for key, value in part.items())
    if isinstance(part, list):
        return all(map(is_part_of, part, whole))
    return part == whole


def test_repair_restores_original_record_after_lossless_corruption(spark):
    cases = [
        (repr(CLUB), "foreign_literal,single_quotes"),
        (LINE.replace("null", "NaN"), "foreign_literal"),
        (LINE[:-2] + ",],}", "trailing_comma"),
        ("\ufeff" + LINE, "leading_text"),
        ("INFO sent: " + LINE + " // done", "leading_text,trailing_text"),
        (LINE + ",", "trailing_text"),
    ]
    expected = [(number, repairs, CLUB) for number, (_, repairs) in enumerate(cases)]
    assert salvaged(spark, [line for line, _ in cases]) == expected
    assert salvaged(spark, [LINE + LINE]) == [(0, "glued", CLUB)] * 2


def test_truncation_at_any_offset_keeps_only_complete_values(spark):
    repaired = salvaged(spark, [LINE[:length] for length in range(len(LINE))])
    assert [number for number, _, _ in repaired] == list(
        range(len('{"club_id": "A"'), len(LINE))
    )
    assert all(
        repairs == "cut_off" and is_part_of(record, CLUB)
        for _, repairs, record in repaired
    )
    assert repaired[-1][2] == CLUB


def test_repair_skips_valid_lines_free_text_and_orphan_players(spark):
    assert (
        salvaged(
            spark, [LINE, None, "[1]", "call {me}", "{{{", "}{", "{'", "{:]", LINE[60:]]
        )
        == []
    )


def test_repairs_most_malformed_sample_lines_containing_a_club(spark, sample):
    lines = [plain.judge(row["raw_line"], row) for row in sample["feed_lines"]]
    malformed = {
        line["message_id"]: line["raw_line"]
        for line in plain.filter_by_status(lines, "malformed")
    }
    repaired = collect_rows(
        repair_malformed_lines(spark, sample.folder).select(
            "message_id", "status", "repaired_line"
        )
    )
    assert all(
        message_id in malformed and plain.judge(text).status == status
        for message_id, status, text in repaired
    )
    ids_with_club = {
        message_id
        for message_id, text in malformed.items()
        if re.search(r"\{.club_id.*championship", text)
    }
    assert len(
        ids_with_club & {message_id for message_id, _, _ in repaired}
    ) > 0.9 * len(ids_with_club)


def test_clusters_by_corruption_type_regardless_of_content(spark, sample, tmp_path):
    lines = [
        row["raw_line"].strip()
        for row in sample["feed_lines"]
        if plain.judge(row["raw_line"]).record
    ]
    payloads_by_type = {
        "trailing comma": [line[:-1] + ",}" for line in lines[:40]],
        "prefixed": [
            f"INFO batch {index}: {line}" for index, line in enumerate(lines[40:80])
        ],
        "unclosed": [line[:-1] + ',"note":"cut' for line in lines[80:120]],
        "prose": [f"refused for person{index}@club.example" for index in range(40)],
        "never seen before": ["<error code=5/>"],
    }
    log = [
        {
            "provider": error_type,
            "logged_at": datetime(2025, 1, 1),
            "entry_text": f"[LINHA:1][JSON_MALFORMADO] {payload}",
        }
        for error_type, payloads in payloads_by_type.items()
        for payload in payloads
    ]
    folder = Tables.write(
        tmp_path,
        dead_letter_log=[
            {"entry_id": index, **entry} for index, entry in enumerate(log)
        ],
    ).folder
    clusters = cluster_dead_letters(spark, folder).collect()
    assert sorted(
        (cluster.entries, cluster.provider_count) for cluster in clusters
    ) == [(1, 1), *[(40, 1)] * 4]
    assert all(
        plain.mask_pii(cluster.masked_example)[1:] == (0, 0) for cluster in clusters
    )


def test_every_logged_entry_belongs_to_one_cluster(spark, tables):
    clusters = cluster_dead_letters(spark, tables.folder).collect()
    assert sum(cluster.entries for cluster in clusters) == len(
        tables["dead_letter_log"]
    )
    assert sum(cluster.share for cluster in clusters) == pytest.approx(1)


def test_traits_of_truncated_string_with_escaped_quotes_are_independent_of_length(
    spark,
):
    rows = [
        ('[LINHA:1][JSON_MALFORMADO] {"a":"' + '\\"x' * repeats,)
        for repeats in (1, 300_000)
    ]
    short_traits, long_traits = collect_rows(
        extract_entry_traits(spark.createDataFrame(rows, "entry_text string")).select(
            "traits"
        )
    )
    assert short_traits == long_traits


def test_new_error_type_forms_one_cluster_despite_many_existing_patterns(
    spark, tmp_path
):
    symbols = "!#$%&()*+/;<=>@^|~"
    rng = random.Random(0)
    old_entries = [
        f"[LINHA:1][OLD_{error_type}] " + "".join(rng.choices(symbols, k=6))
        for error_type in range(520)
    ] * 2
    new_entries = [
        f"[LINHA:1][NEW] `'.'`.`.{first}{second}`"
        for first in symbols[:11]
        for second in symbols[:10]
    ]
    log = [
        {"entry_id": index, "provider": text[10:13], "entry_text": text}
        for index, text in enumerate(old_entries + new_entries)
    ]
    clusters_df = cluster_dead_letters(
        spark, Tables.write(tmp_path, dead_letter_log=log).folder
    )
    assert collect_rows(
        clusters_df.filter("pattern LIKE '%NEW%'").select("entries")
    ) == [(110,)]
