"""Repair conversations with the cheapest edits that make their roles alternate.

::

    plan = plan_repairs(turns)
    repaired_turns(plan).write.parquet("repaired")
    repair_report(plan).where("cost > 0").show()

Turns have a ``conv_id``, a ``turn`` number, a ``role`` and a ``text``. A role counts by its first letter: ``s`` for
system, ``u`` for user and ``a`` for assistant. The edits are Keep, Rerole, Delete, and Insert of an empty turn.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    struct,
    transform,
    try_subtract,
    when,
)

from feedmill.llm.conversations import edit_paths
from feedmill.llm.conversations.edit_paths import (
    ASSISTANT,
    START_STATE_MASK,
    FINAL_STATE_MASK,
    STATES,
    SYSTEM,
    USER,
    EditCosts,
    EditGraph,
)
from feedmill.llm.conversations.segments import compute_segment_contexts
from feedmill.llm.support.arrays import list_array, lengths_to_offsets, run_offsets
from feedmill.llm.support.frames import text_digest, text_or_empty
from feedmill.llm.support.ranking import with_sorted_rank
from feedmill.operators.counters import total
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    result_only,
)

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DEFAULT_COSTS = EditCosts()
# A longer conversation is divided among tasks.
SEGMENT_TURNS = 4096

_WHITE_SPACE = " \t\n\v\f\r"
_ROLE_BY_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_TURN_ORDER = ("turn", "role", "text")
_EDITS_SCHEMA = (
    "array<struct<edit: string, cost: bigint, due_role: bigint, new_turn: bigint>>"
)


def plan_repairs(
    turns: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """One stored row per turn, with its ``position`` in the conversation, what is wrong with it, and its ``edits``.

    Turns go by their numbers, null first; equal numbers go by role and then by text. ``fault`` is the first that
    applies of blank (null too), duplicate (the role and text came earlier) and truncated (not ending in ``.``, ``!`` or
    ``?``); turns with one of the first two must be deleted. ``illegal`` marks a role that may not follow the one
    before it; a null role follows none and is followed by none. The ``edits`` are the turn's own and the insertions
    around it, each with its letter, its cost, and the number and role of the turn it makes. Of equally cheap repairs,
    the one whose letters come first is chosen.

    Turns with a null ``conv_id`` are one conversation, other columns are ignored, and an empty table gives an empty
    result. The turns of ordinary conversations are shuffled once. ``segment_turns`` never changes a result.
    """
    given = turns.select(
        "conv_id",
        col("turn").cast("bigint"),
        *(col(name).cast("string") for name in _TURN_ORDER[1:]),
    )
    keyed = given.withColumn("key", struct("conv_id"))
    with result_only(turns.sparkSession, "repairs") as keep:
        sizes = keyed.groupBy("key").count().filter(col("count") > segment_turns)
        too_long, found = materialize_with_metrics(
            sizes, "long-conversations", longest=F.max("count")
        )
        whole = keyed.withColumns(
            {
                "segment": lit(0),
                "seen_before": lit(False),
                "context": _default_context(),
            }
        )
        if not found["longest"]:
            return keep(_planned(whole, costs))
        # Segments of the square root's length bound both a segment and the chain of a conversation's summaries.
        length = max(segment_turns, math.isqrt(found["longest"]))
        short, long = (
            salted_lookup_join(
                rows.withColumn("draw", F.hash(*_TURN_ORDER)),
                too_long,
                ["key"],
                spread_by="draw",
                how=how,
            ).drop("draw")
            for rows, how in ((whole, "left_anti"), (keyed, "left_semi"))
        )
        return keep(
            _planned(
                short.union(
                    _assign_segments(long, length, costs).select(*short.columns)
                ),
                costs,
            )
        )


def apply_repairs(plan: DataFrame) -> DataFrame:
    """The conversations after their edits, with ``turn`` from 0, and the ``edit`` that made each turn."""
    made = plan.select("conv_id", "text", inline("edits")).filter(col("edit") != "D")
    text = when(col("edit") == "I", "").otherwise(col("text"))
    return made.select("conv_id", "new_turn", "new_role", text, "edit").toDF(
        "conv_id", *_TURN_ORDER, "edit"
    )


def build_repair_report(plan: DataFrame) -> DataFrame:
    """For each conversation, the ``gaps`` in its turn numbers, its count of each fault, and the ``cost`` of repair."""
    span = try_subtract(F.max("turn"), F.min("turn"))
    return plan.groupBy("conv_id").agg(
        when(count("turn") > 0, span - count_distinct("turn") + 1)
        .otherwise(0)
        .alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("illegal").alias("illegal"),
        total(
            aggregate(
                "edits.cost", lit(0).cast("bigint"), lambda paid, cost: paid + cost
            )
        ).alias("cost"),
    )


def _assign_segments(turns: DataFrame, length: int, costs: EditCosts) -> DataFrame:
    """Add each turn's ``segment``, that segment's ``context``, and whether the turn was ``seen_before``."""
    ranked = with_sorted_rank(
        turns, "rank", "conv_id", *_TURN_ORDER, monotonically_increasing_id()
    )
    ranked = ranked.withColumn("content", struct("conv_id", "role", text_digest()))
    firsts = ranked.groupBy("content").agg(F.min("rank").alias("first_rank"))
    spans = ranked.groupBy("key").agg(
        F.min("rank").alias("conversation"), F.max("rank").alias("last_rank")
    )
    placed = salted_lookup_join(
        salted_lookup_join(ranked, firsts, ["content"], spread_by="rank"),
        spans,
        ["key"],
        spread_by="rank",
    )
    segment, last_segment = (
        expr(f"({rank} - conversation) DIV {length}") for rank in ("rank", "last_rank")
    )
    seen_before = col("rank") > col("first_rank")
    described = {
        "segment": segment,
        "closes": segment == last_segment,
        "seen_before": seen_before,
    }
    divided = materialize(
        placed.withColumns(
            described | {"kind": _turn_kind(_detect_fault(seen_before))}
        ),
        "segments",
    )
    return divided.join(
        compute_segment_contexts(divided, costs), ["conversation", "segment"]
    )


def _planned(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair each segment in the task that has its turns. Python sees a few numbers per turn and no text."""
    alike = Window.partitionBy("place", "role", "text").orderBy("turn", "seen_before")
    repeats = col("seen_before") | (row_number().over(alike) > 1)
    in_order = Window.partitionBy("place").orderBy(*_TURN_ORDER, "repeats")
    before = coalesce(lag(_role_code()).over(in_order), "context.role_before")
    role = _role_code()
    legal = when(before == USER, role == ASSISTANT).otherwise(
        before.isin(SYSTEM, ASSISTANT) & (role == USER)
    )
    # As a key of its own, a constant segment would be dropped from the windows, and each would shuffle anew.
    placed = turns.withColumn("place", struct("conv_id", "segment")).repartition(
        "place"
    )
    marked = placed.withColumn("repeats", repeats)
    judged = marked.select(
        "*",
        (row_number().over(in_order) - 1).alias("index"),
        _detect_fault(col("repeats")).alias("fault"),
        (before.isNotNull() & ~legal).alias("illegal"),
    )

    @arrow_udf(_EDITS_SCHEMA)
    def find_edits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for segments in _rebatch_by_segment(batches):
            yield _compute_turn_edits(segments, costs)

    def with_role(edit: Column) -> Column:
        due = when(edit["due_role"] == USER, "user").otherwise("assistant")
        made = {
            "new_turn": edit["new_turn"] + col("context.turns_made_before"),
            "new_role": when(edit["edit"] == "K", col("role")).otherwise(due),
        }
        unless_deleted = (
            when(edit["edit"] != "D", value).alias(name) for name, value in made.items()
        )
        return struct(
            edit["edit"].alias("edit"), edit["cost"].alias("cost"), *unless_deleted
        )

    asked = struct(
        "index",
        _turn_kind(col("fault")).alias("kind"),
        "context.entry",
        "context.exit",
        "context.closes",
    )
    solved = judged.sortWithinPartitions("place", *_TURN_ORDER, "repeats").withColumn(
        "edits", find_edits.asNondeterministic()(asked)
    )
    position = (col("index") + col("context.turns_before")).alias("position")
    edits = transform("edits", with_role).alias("edits")
    return solved.select("conv_id", *_TURN_ORDER, position, "fault", "illegal", edits)


def _rebatch_by_segment(batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
    """The same turns in batches that end with a segment."""
    unfinished = []
    for batch in batches:
        starts = np.flatnonzero(batch.field("index").to_numpy() == 0)
        if len(starts) and (unfinished or starts[-1]):
            yield pa.concat_arrays([*unfinished, batch[: starts[-1]]])
            unfinished, batch = [], batch[starts[-1] :]
        unfinished.append(batch)
    if unfinished:
        yield pa.concat_arrays(unfinished)


def _compute_turn_edits(turns: pa.StructArray, costs: EditCosts) -> pa.Array:
    index, kinds, *context = (
        column.to_numpy(zero_copy_only=False) for column in turns.flatten()
    )
    starts = np.flatnonzero(index == 0)
    entries, exits, closes = (column[starts] for column in context)

    def allowed(states: np.ndarray, if_free: np.ndarray) -> np.ndarray:
        return np.where(states[:, None] < 0, if_free, states[:, None] == STATES)

    graph = EditGraph(
        kinds,
        np.append(starts, len(turns)),
        allowed(exits, FINAL_STATE_MASK),
        closes,
        costs,
    )
    edits = graph.edits(
        np.arange(len(starts)), graph.best_entries(allowed(entries, START_STATE_MASK))
    )
    made_before = lengths_to_offsets(edits.letter != edit_paths.DELETE)
    fields = {
        "edit": pa.array(list(edit_paths.EDIT_CODES)).take(edits.letter),
        "cost": edits.cost,
        "due_role": edits.due_role,
        "new_turn": made_before[:-1] - made_before[run_offsets(edits.path)[edits.path]],
    }
    return list_array(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(edits.turn, np.arange(len(turns) + 1)),
    )


def _default_context() -> Column:
    """The context of a segment that is a whole conversation. A negative state leaves the choice open."""
    return expr(
        "struct(-1L AS entry, -1L AS exit, true AS closes, 0L AS turns_before, 0L AS turns_made_before, "
        "bigint(null) AS role_before)"
    )


def _detect_fault(repeats: Column) -> Column:
    last = right(rtrim(text_or_empty(), lit(_WHITE_SPACE)), lit(1))
    return (
        when(last == "", BLANK)
        .when(repeats, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
    )


def _role_code() -> Column:
    known = (
        when(col("role").startswith(initial), role)
        for initial, role in _ROLE_BY_INITIAL.items()
    )
    return coalesce(*known, lit(edit_paths.OTHER_ROLE))


def _turn_kind(fault: Column) -> Column:
    condition = when(fault.isNull(), edit_paths.SOUND).when(
        fault == TRUNCATED, edit_paths.TRUNCATED
    )
    return edit_paths.encode_turn_kind(
        _role_code(), condition.otherwise(edit_paths.UNUSABLE)
    )
