"""Test conversation repair against an exhaustive search over edit sequences. All chat turns are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id, struct

from feedmill.llm.conversations import repair
from feedmill.llm.conversations.edit_paths import EditCosts
from feedmill.llm.conversations.repair import (
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from feedmill.llm.jobs import repair_conversations
from tests.llm.corpus import capture_plans, with_clashing_columns
from tests.support.tables import assert_same_rows, collect_rows

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
STANDARD_COSTS = EditCosts(delete=4, insert=3, rerole=3, truncated=3)


def frame(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def detect_turn_faults(turns):
    for i, (_, text) in enumerate(turns):
        last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        flags = {
            "blank": not last_char,
            "duplicate": turns[i] in turns[:i],
            "truncated": last_char not in ".!?",
        }
        yield next(filter(flags.get, flags), None)


def find_min_cost_repair(turns, faults, costs):
    """Search edit scripts in (cost, script) order, skipping already visited (input position, last role) states."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, script, pos, role_codes, repaired = heapq.heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (pos, role_codes[-1:]) in visited
        ):
            continue
        visited.add((pos, role_codes[-1:]))
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, script, repaired
        edits = [("I", costs.insert, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            (role, text), penalty = turns[pos], costs.truncated * (
                faults[pos] == "truncated"
            )
            edits.append(("D", costs.delete, []))
            if faults[pos] in (None, "truncated"):
                edits += [
                    ("R", costs.rerole + penalty, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
                edits += [("K", penalty, [(role, text)])] * bool(role)
        for op, edit_cost, added in edits:
            next_codes = role_codes + "".join(role[0] for role, _ in added)
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + op,
                    pos + (op != "I"),
                    next_codes,
                    (*repaired, *added),
                ),
            )


def expected_repairs(rows, costs=STANDARD_COSTS):
    """Yield the expected report row, edit script and repaired turns for each conversation.

    A report row holds the conversation ID, gap count, three fault counts, illegal role pair count and repair cost.
    """
    conversations = defaultdict(list)
    for conv_id, *values in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[1:]]
    ):
        conversations[conv_id].append(values)
    for conv_id, conv_rows in conversations.items():
        turn_numbers, turns = {row[0] for row in conv_rows} - {None}, [
            tuple(row[1:]) for row in conv_rows
        ]
        faults = list(detect_turn_faults(turns))
        n_illegal = sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise((role or "?")[0] for role, _ in turns)
        )
        cost, script, repaired = find_min_cost_repair(turns, faults, costs)
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        yield (
            conv_id,
            n_gaps,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            n_illegal,
            cost,
        ), script, repaired


def assert_repaired_as_expected(plan, rows, costs=STANDARD_COSTS):
    expected = list(expected_repairs(rows, costs))
    scripts = defaultdict(str)
    positions = defaultdict(list)
    for conv_id, position, ops in collect_rows(
        plan.select("conv_id", "position", "edits.edit").orderBy("position")
    ):
        scripts[conv_id] += "".join(ops)
        positions[conv_id].append(position)
    assert scripts == {report[0]: script for report, script, _ in expected}
    assert all(actual == list(range(len(actual))) for actual in positions.values())
    assert_same_rows(
        collect_rows(build_repair_report(plan)), [report for report, _, _ in expected]
    )
    expected_turns = [
        (report[0], i, *turn)
        for report, _, repaired in expected
        for i, turn in enumerate(repaired)
    ]
    assert_same_rows(collect_rows(apply_repairs(plan).drop("edit")), expected_turns)


def random_rows(lengths, seed=0):
    rng = random.Random(seed)
    for conv_id, length in enumerate(lengths):
        roles = rng.choice(
            [
                ["user"],
                ["assistant", "system"],
                ["user", "assistant"],
                ["usr", "a", "s", "tool", None],
            ]
        )
        for turn in range(length):
            text = rng.choice(
                [f"{turn}.", f"{turn}? ", f"{turn}!", f"{turn} and", "again.", " "]
            )
            yield conv_id, rng.choice([turn, turn, turn + 1]), rng.choice(roles), text


def test_repairs_match_reference_for_all_conversations_up_to_four_turns(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "999"})
    turn_types = list(product(["system", "user", "assistant"], ["{}.", "{} and", ""]))
    cases = (
        turns for length in range(1, 5) for turns in product(turn_types, repeat=length)
    )
    rows = [
        (i, n, role, text.format(n))
        for i, turns in enumerate(cases)
        for n, (role, text) in enumerate(turns)
    ]
    assert_repaired_as_expected(plan_repairs(frame(spark, rows)), rows)


@pytest.mark.parametrize(
    ("segment_turns", "costs"),
    [
        (4096, STANDARD_COSTS),
        (1, STANDARD_COSTS),
        (20, EditCosts(1, 1, 1, 0)),
        (20, EditCosts(0, 2, 0, 5)),
    ],
)
def test_long_conversation_repairs_are_independent_of_segment_size(
    spark, settings, segment_turns, costs
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = list(random_rows([*range(1, 60), 120, 150]))
    assert_repaired_as_expected(
        plan_repairs(frame(spark, rows), costs, segment_turns), rows, costs
    )


@pytest.mark.parametrize("segment_turns", [2, 4096])
def test_handles_edge_cases_and_column_name_collisions(spark, segment_turns):
    rows = [
        (None, None, None, None),
        *[(None, 3, "user", "Hi.")] * 3,
        (1, None, "", "x."),
        (1, None, "assistant", "é"),
    ]
    rows += [
        (2, 5, "user", "b?"),
        (2, 5, "user", "a" * 300_000 + "!\n"),
        (2, -9, "User", "c.\xa0"),
    ]
    rows += [
        (2, None, "s", "d."),
        (3, 0, "user", "\t\r\n"),
        (4, 0, "system", "Be brief."),
    ]
    turns = with_clashing_columns(
        frame(spark, rows), "fault", "segment", "context", "edits"
    )
    assert_repaired_as_expected(plan_repairs(turns, segment_turns=segment_turns), rows)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_conversation_is_split_across_partitions(spark, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "8"})
    original_planned = repair._planned
    partition_counts = []

    def spy_planned(turns, costs):
        partitioned = turns.repartition(struct("conv_id", "segment"))
        partition_counts.extend(
            collect_rows(partitioned.groupBy(spark_partition_id()).count())
        )
        return original_planned(turns, costs)

    monkeypatch.setattr(repair, "_planned", spy_planned)
    role = "if(id % 2 = 0 OR id % 100 = 51, 'user', 'assistant') AS role"
    turns = spark.range(60_000).selectExpr(
        "if(id < 30000, 0, id DIV 10) conv_id", "id turn", role, "id || '.' text"
    )
    repaired = apply_repairs(plan_repairs(turns, segment_turns=250))
    assert max(count for _, count in partition_counts) < 0.2 * 60_000
    assert dict(collect_rows(repaired.groupBy("edit").count())) == {
        "K": 59_400,
        "R": 600,
    }
    assert (
        repaired.filter(
            "conv_id = 0 AND text = turn || '.' AND (role = 'user') = (turn % 2 = 0)"
        ).count()
        == 30_000
    )


def test_job_matches_reference_with_single_shuffle(spark, sample, monkeypatch):
    plans = capture_plans(monkeypatch, spark.range(0))
    rows = [tuple(turn.values()) for turn in sample["conversations"]]
    expected = [
        (report[0], i, *turn)
        for report, _, turns in expected_repairs(rows)
        for i, turn in enumerate(turns)
    ]
    assert_same_rows(
        collect_rows(repair_conversations(spark, sample.folder).drop("edit")), expected
    )
    assert plans[-1].count("Exchange") == 1


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    plan = plan_repairs(frame(spark, []))
    assert apply_repairs(plan).isEmpty() and build_repair_report(plan).isEmpty()
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
