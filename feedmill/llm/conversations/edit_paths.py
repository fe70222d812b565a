"""Find the minimum-cost edit sequence that makes a conversation well-formed, breaking ties lexicographically.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs. Each graph node
combines a position between turns with a state of this grammar, and each arc is an edit. Dynamic programming computes
each node's minimum cost-to-go, which identifies the optimal arcs. Nodes are then ranked by the first 1, 2, 4, ... codes
of their edit sequences using prefix doubling, as in suffix array construction. The ranks break ties between start
states of equal cost, and the jump pointers built during ranking are used to reconstruct the selected path.

Multiple segments (runs of consecutive turns) are solved as one vectorized batch in flat arrays.
"""

from dataclasses import dataclass

import numpy as np

from feedmill.llm.support.arrays import run_indices

# Grammar states. The first two are unreachable from other states, and the first does not allow keeping any turn.
STATES = NOTHING, SYSTEM_DUE, FIRST_USER_DUE, REPLY_DUE, USER_DUE = range(5)
START_STATE_MASK = np.isin(STATES, [NOTHING, SYSTEM_DUE, FIRST_USER_DUE])
FINAL_STATE_MASK = np.isin(STATES, [NOTHING, USER_DUE])

ROLES = SYSTEM, USER, ASSISTANT, OTHER_ROLE = range(4)
CONDITIONS = SOUND, TRUNCATED, UNUSABLE = range(3)
# Edit codes in ASCII order.
EDIT_CODES = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)

INFINITE_COST = 1 << 56

# The expected role in each state, and the next state after a turn with that role.
_EXPECTED_ROLE = np.array([-1, SYSTEM, USER, ASSISTANT, USER])
_NEXT_STATE = np.array([NOTHING, FIRST_USER_DUE, REPLY_DUE, USER_DUE, REPLY_DUE])
# The index offset from an arc's source node to its target node, by edit and state.
_STRIDES = (
    np.array([STATES, *[_NEXT_STATE] * 3])
    - STATES
    + len(STATES) * (np.arange(4)[:, None] != INSERT)
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus a penalty for retaining a truncated turn. Keeping a turn has no base cost."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.delete, self.rerole, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    def of_arcs(self) -> np.ndarray:
        """Return arc costs indexed by turn kind, edit and state. The last kind represents the end of a segment."""
        arc_costs = np.full(
            (len(CONDITIONS) * len(ROLES) + 1, len(EDIT_CODES), len(STATES)),
            INFINITE_COST,
        )
        can_assign_role = np.isin(_EXPECTED_ROLE, [USER, ASSISTANT])
        arc_costs[:-1, DELETE], arc_costs[:, INSERT, can_assign_role] = (
            self.delete,
            self.insert,
        )
        for condition, penalty in ((SOUND, 0), (TRUNCATED, self.truncated)):
            for role in ROLES:
                arc_costs[
                    encode_turn_kind(role, condition), KEEP, _EXPECTED_ROLE == role
                ] = penalty
                arc_costs[
                    encode_turn_kind(role, condition), REROLE, can_assign_role
                ] = (self.rerole + penalty)
        return arc_costs


def encode_turn_kind(role, condition):
    """Encode a turn's role and condition as a single integer. Accepts scalars, arrays or Columns."""
    return condition * len(ROLES) + role


@dataclass(frozen=True)
class Edits:
    """Edits for a batch of paths, ordered by path and then by step."""

    path: np.ndarray
    # The edited turn, or the turn following an insertion. Trailing insertions are assigned to the last turn.
    turn: np.ndarray
    letter: np.ndarray
    due_role: np.ndarray
    cost: np.ndarray


class EditGraph:
    """Shortest edit paths for a batch of segments.

    For each segment and entry state, ``cost`` is the minimum cost and ``rank`` is the graph-wide lexicographic rank
    of the best edit sequence.
    """

    def __init__(
        self,
        kinds: np.ndarray,
        offsets: np.ndarray,
        exit_mask: np.ndarray,
        closes: np.ndarray,
        costs: EditCosts,
    ):
        """Build and solve the graph. ``exit_mask`` marks the allowed exit states of each segment.

        Only a segment that ``closes`` its conversation may end with an insertion; others defer it to the next segment.
        """
        self._offsets = offsets
        self._lanes = run_indices(np.diff(offsets) + 1)
        self._firsts = offsets[:-1] + np.arange(len(closes))
        ends = self._firsts + np.diff(offsets)
        costs_by_kind = costs.of_arcs()
        kinds = np.insert(kinds, offsets[1:], len(costs_by_kind) - 1)
        arc_costs = costs_by_kind[kinds]
        arc_costs[ends[~closes]] = INFINITE_COST

        self._to_go = _compute_costs_to_go(
            costs_by_kind, kinds, self._firsts, ends, exit_mask, closes
        ).ravel()
        self._letters, successors = _select_optimal_arcs(arc_costs, self._to_go)
        ranks, self._pointers = _rank_by_doubling(self._letters + 1, successors)
        self.cost, self.rank = (
            values.reshape(-1, len(STATES))[self._firsts]
            for values in (self._to_go, ranks)
        )

    def best_entries(self, entry_mask: np.ndarray) -> np.ndarray:
        """Return the lowest-cost allowed entry state for each segment, breaking ties by rank."""
        return np.lexsort([self.rank, self.cost, ~entry_mask])[:, 0]

    def edits(self, segments: np.ndarray, entry_states: np.ndarray) -> Edits:
        """Reconstruct paths for the given segments and entry states. Each jump pointer level doubles the known steps."""
        nodes = self._firsts[segments] * len(STATES) + entry_states
        paths = np.arange(len(segments))
        for pointers in self._pointers:
            nodes = np.append(nodes, pointers[nodes])
            paths = np.append(paths, paths)
            has_arc = self._letters[nodes] >= 0
            nodes, paths = nodes[has_arc], paths[has_arc]
        order = paths.argsort(kind="stable")
        nodes, (positions, states) = nodes[order], np.divmod(nodes[order], len(STATES))
        turns = np.minimum(
            positions - self._lanes[positions],
            self._offsets[self._lanes[positions] + 1] - 1,
        )
        step_costs = self._to_go[nodes] - self._to_go[self._pointers[0][nodes]]
        return Edits(
            paths[order],
            turns,
            self._letters[nodes],
            _EXPECTED_ROLE[states],
            step_costs,
        )


def _compute_costs_to_go(
    arc_costs: np.ndarray,
    kinds: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    exit_mask: np.ndarray,
    closes: np.ndarray,
) -> np.ndarray:
    """Compute each node's minimum cost to its segment's end in a batched backward pass of min-plus products."""
    transition_costs = np.full(
        (len(arc_costs), len(EDIT_CODES), len(STATES), len(STATES)), INFINITE_COST
    )
    transition_costs[
        :,
        np.arange(len(EDIT_CODES))[:, None],
        STATES,
        (STATES + _STRIDES) % len(STATES),
    ] = arc_costs
    insertion_costs = np.where(
        np.eye(len(STATES), dtype=bool), 0, transition_costs[-1, INSERT]
    )
    for _ in STATES:
        insertion_costs = _min_plus_product(insertion_costs, insertion_costs)
    turn_costs = _min_plus_product(
        insertion_costs, transition_costs[:, [DELETE, KEEP, REROLE]].min(axis=1)
    )

    costs_to_go = np.empty((len(kinds), len(STATES), 1), np.int64)
    costs_to_go[ends, :, 0] = np.where(exit_mask, 0, INFINITE_COST)
    costs_to_go[ends[closes]] = _min_plus_product(
        insertion_costs, costs_to_go[ends[closes]]
    )
    longest_first = np.argsort(starts - ends)
    positions = ends[longest_first]
    lengths = (ends - starts)[longest_first]
    for num_active in np.searchsorted(-lengths, -np.arange(lengths[0])).tolist():
        positions = positions[:num_active] - 1
        costs_to_go[positions] = _min_plus_product(
            turn_costs[kinds[positions]], costs_to_go[positions + 1]
        )
    return costs_to_go[..., 0]


def _min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[..., None] + right[..., None, :, :]).min(
        axis=-2, initial=INFINITE_COST
    )


def _select_optimal_arcs(
    arc_costs: np.ndarray, costs_to_go: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's smallest optimal edit code and its successor, or -1 and the node itself if there is none."""
    nodes = np.arange(len(costs_to_go))
    codes = np.full(len(nodes), -1)
    successors = nodes.astype(np.int32)
    for code in reversed(range(len(EDIT_CODES))):
        targets = (nodes.reshape(-1, len(STATES)) + _STRIDES[code]).ravel()
        is_optimal = (
            arc_costs[:, code].ravel() + costs_to_go.take(targets, mode="clip")
            == costs_to_go
        ) & (costs_to_go < INFINITE_COST)
        codes[is_optimal], successors[is_optimal] = code, targets[is_optimal]
    return codes, successors


def _rank_by_doubling(
    ranks: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Extend first-edit ranks to full-sequence ranks, and return them with jump pointers over 1, 2, 4, ... arcs.

    The empty sequence has rank 0, so a prefix sorts before any sequence that extends it.
    """
    pointers = [successors]
    while (next_ranks := ranks[pointers[-1]]).any():
        ranks = np.unique(ranks * (ranks.max() + 1) + next_ranks, return_inverse=True)[
            1
        ]
        pointers.append(pointers[-1][pointers[-1]])
    return ranks, pointers
