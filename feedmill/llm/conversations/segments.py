"""Split a conversation that is too long for one task into segments that can be repaired independently.

Each segment is summarized by its edit cost, audit rank and output turn count for every pair of entry and exit states.
Chaining the summaries gives the boundary states of the optimal path, so the result matches an unsegmented repair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from feedmill.llm.conversations.edit_paths import (
    START_STATE_MASK,
    DELETE,
    FINAL_STATE_MASK,
    INFINITE_COST,
    ROLES,
    STATES,
    EditCosts,
    EditGraph,
)
from feedmill.llm.support.arrays import flatten_values

_SUMMARY_COLUMNS = ("cost", "rank", "turns_made")
_SUMMARY_SCHEMA = (
    "conversation bigint, segment bigint, turns bigint, last_role bigint, "
    "cost array<bigint>, rank array<bigint>, turns_made array<bigint>"
)
# The context a segment needs from the rest of its conversation to be repaired independently.
CONTEXT_COLUMNS = (
    "entry",
    "exit",
    "closes",
    "turns_before",
    "turns_made_before",
    "role_before",
)
_CONTEXT_SCHEMA = (
    "conversation bigint, segment bigint, entry bigint, exit bigint, closes boolean, "
    "turns_before bigint, turns_made_before bigint, role_before bigint"
)


def compute_segment_contexts(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Return a ``context`` struct of :data:`CONTEXT_COLUMNS` for each ``conversation`` and ``segment``.

    ``turns`` must also have ``rank``, ``kind`` and ``closes``, which flags the turns of a conversation's last segment.
    """

    def summarize_segment(segment: pa.Table) -> pa.Table:
        kinds = segment.sort_by("rank")["kind"].to_numpy()
        n_states = len(STATES)
        is_last = np.full(n_states, segment["closes"][0].as_py())
        graph = EditGraph(
            np.tile(kinds, n_states),
            np.arange(n_states + 1) * len(kinds),
            np.eye(n_states) > 0,
            is_last,
            costs,
        )
        edits = graph.edits(*np.divmod(np.arange(n_states * n_states), n_states))
        output_counts = np.bincount(
            edits.path[edits.letter != DELETE], minlength=n_states * n_states
        )
        summary = {
            name: [values.ravel()]
            for name, values in zip(
                _SUMMARY_COLUMNS, (graph.cost, graph.rank, output_counts)
            )
        }
        keys = {name: segment[name][:1] for name in ("conversation", "segment")}
        return pa.table(
            keys
            | {"turns": [len(kinds)], "last_role": [int(kinds[-1]) % len(ROLES)]}
            | summary
        )

    def chain_summaries(segments: pa.Table) -> pa.Table:
        segments = segments.sort_by("segment").combine_chunks()
        cost, rank, output_counts = (
            flatten_values(segments[name])[0].reshape(len(segments), len(STATES), -1)
            for name in _SUMMARY_COLUMNS
        )
        states = _find_optimal_states(cost, rank)
        indices = np.arange(len(segments))
        lengths = segments["turns"].to_numpy()
        output_counts = output_counts[indices, states[1:], states[:-1]]
        previous_roles = pa.array(
            [None, *segments["last_role"][:-1].to_pylist()], pa.int64()
        )
        context = (
            states[:-1],
            states[1:],
            indices == indices[-1],
            lengths.cumsum() - lengths,
            output_counts.cumsum() - output_counts,
        )
        return pa.table(
            [*segments.columns[:2], *context, previous_roles],
            ["conversation", "segment", *CONTEXT_COLUMNS],
        )

    segments = turns.select(
        "conversation", "segment", "rank", "kind", "closes"
    ).groupBy("conversation", "segment")
    summaries = segments.applyInArrow(summarize_segment, _SUMMARY_SCHEMA)
    contexts = summaries.groupBy("conversation").applyInArrow(
        chain_summaries, _CONTEXT_SCHEMA
    )
    return contexts.select(
        "conversation", "segment", struct(*CONTEXT_COLUMNS).alias("context")
    )


def _find_optimal_states(costs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the optimal entry state of each segment, followed by the exit state of the last one.

    Each segment's matrices are indexed by ``[exit, entry]``. No audit of a segment is a prefix of another, so full
    audits can be ordered by their first segment and then by the remaining suffix.
    """
    suffix_cost = np.where(FINAL_STATE_MASK, 0, INFINITE_COST)
    suffix_rank = np.zeros(len(STATES), int)
    exits = []
    for cost, rank in zip(costs[::-1], ranks[::-1]):
        total_costs = np.minimum(cost + suffix_cost[:, None], INFINITE_COST)
        audit_ranks = rank * len(STATES) + suffix_rank[:, None]
        exits.append(np.lexsort([audit_ranks, total_costs], axis=0)[0])
        suffix_cost = total_costs[exits[-1], STATES]
        suffix_rank = np.unique(audit_ranks[exits[-1], STATES], return_inverse=True)[1]
    states = [np.lexsort([suffix_rank, suffix_cost, ~START_STATE_MASK])[0]]
    for exit_by_entry in reversed(exits):
        states.append(exit_by_entry[states[-1]])
    return np.array(states)
