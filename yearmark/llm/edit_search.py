"""Find minimum-cost edits that make a conversation's roles alternate, using iterative-deepening A* (Korf, 1985).

A conversation is encoded as an outline with one symbol per turn: `s`, `u`, `a` or `o` for a system, user,
assistant or other role, in upper case if its text is truncated, and `x` for a turn that must be deleted. A
repaired conversation is either empty or an optional system turn followed by user/assistant pairs.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
MUST_DELETE = "x"

# A state is the symbol of the last role emitted, if any.
START_STATE = ""
NEXT_ROLE = {START_STATE: "u", "s": "u", "u": "a", "a": "u"}
ACCEPTING_STATES = (START_STATE, "a")
# Not keeping a turn costs at least 1, and restoring the alternation costs an insert. So a turn
# with this many alternating turns on each side is kept by every optimal repair.
SPLIT_MARGIN_TURNS = 4
# Each increase of the cost bound restarts the search, so cap the number of turns per search.
TURNS_PER_SEARCH = 24

Transition = tuple[str, int, int, str]


def cheapest_edits(outline: str) -> str:
    """Return the minimum-cost edit script, one letter per edit, breaking ties by ASCII order.

    The outline is split at turns that are always kept, and each segment is searched independently.
    """
    scripts, start, state = [], 0, START_STATE
    for position in _find_split_points(outline):
        role = outline[position].lower()
        goal_states = tuple(
            previous for previous, expected in NEXT_ROLE.items() if expected == role
        )
        scripts += [_search(outline[start:position], state, goal_states), KEEP]
        start, state = position + 1, role
    return "".join([*scripts, _search(outline[start:], state, ACCEPTING_STATES)])


def replay_edits(outline: str, script: str) -> Iterator[Transition]:
    """Yield each edit in `script` with its cost, the number of turns consumed so far and the resulting state."""
    position, state = 0, START_STATE
    for edit in script:
        _, _, position, state = transition = next(
            transition
            for transition in _next_transitions(outline, position, state)
            if transition[0] == edit
        )
        yield transition


def _search(outline: str, start_state: str, goal_states: tuple[str, ...]) -> str:
    """Search a segment in chunks from last to first, propagating suffix costs to keep the run time linear."""
    suffix_costs, chunk_results, scripts = dict.fromkeys(goal_states, 0), [], []
    for offset in reversed(range(0, len(outline) or 1, TURNS_PER_SEARCH)):
        chunk = outline[offset : offset + TURNS_PER_SEARCH]
        chunk_results.append(
            {
                state: _iterative_deepening_search(chunk, state, suffix_costs)
                for state in (NEXT_ROLE if offset else [start_state])
            }
        )
        suffix_costs = {
            state: cost - min(chunk_results[-1].values())[0]
            for state, (cost, _, _) in chunk_results[-1].items()
        }
    for results_by_state in reversed(chunk_results):
        _, script, start_state = results_by_state[start_state]
        scripts.append(script)
    return "".join(scripts)


def _iterative_deepening_search(
    outline: str, start_state: str, suffix_costs: Mapping[str, int]
) -> tuple[int, str, str]:
    """Return the cost, edit script and final state of the first optimal path to a state in `suffix_costs`.

    The cost includes that state's suffix cost. Runs depth-first search with increasing cost bounds,
    caching a lower bound on the remaining cost of each exhausted node in `cached_bounds`.
    """
    lower_bounds = _cost_lower_bounds(outline)
    cached_bounds = {}

    def estimate_remaining_cost(position: int, state: str) -> int:
        # A system turn can only be kept for free from the start state.
        return cached_bounds.get((position, state)) or max(
            0, lower_bounds[position] - EDIT_COSTS[REROLE] * (state == START_STATE)
        )

    while True:
        bound = estimate_remaining_cost(0, start_state)
        path = [("", 0, 0, start_state, _next_transitions(outline, 0, start_state))]
        while path:
            _, path_cost, position, state, unexplored = path[-1]
            terminal_cost = (
                suffix_costs.get(state, math.inf)
                if position == len(outline)
                else math.inf
            )
            if path_cost + terminal_cost <= bound:
                return (
                    path_cost + terminal_cost,
                    "".join(step[0] for step in path),
                    state,
                )
            for edit, cost, *successor in unexplored:
                if path_cost + cost + estimate_remaining_cost(*successor) <= bound:
                    path.append(
                        (
                            edit,
                            path_cost + cost,
                            *successor,
                            _next_transitions(outline, *successor),
                        )
                    )
                    break
            else:
                continuation_cost = min(
                    cost + estimate_remaining_cost(*node)
                    for _, cost, *node in _next_transitions(outline, position, state)
                )
                cached_bounds[position, state] = min(terminal_cost, continuation_cost)
                path.pop()


def _next_transitions(outline: str, position: int, state: str) -> Iterator[Transition]:
    """Yield the valid (edit, cost, position, state) transitions in ASCII order."""
    symbol = outline[position : position + 1]
    expected = NEXT_ROLE[state]
    if symbol:
        yield DELETE, EDIT_COSTS[DELETE], position + 1, state
    yield INSERT, EDIT_COSTS[INSERT], position, expected
    if symbol and symbol != MUST_DELETE:
        role = symbol.lower()
        penalty = TRUNCATED_COST * symbol.isupper()
        if role == expected or (role, state) == ("s", START_STATE):
            yield KEEP, EDIT_COSTS[KEEP] + penalty, position + 1, role
        if role != expected:
            yield REROLE, EDIT_COSTS[REROLE] + penalty, position + 1, expected


def _cost_lower_bounds(outline: str) -> list[int]:
    """Return a lower bound on the remaining cost at each position.

    Counts truncated turns, forced deletes, roles other than user or assistant, and one edit per adjacent same-role pair.
    """

    def min_edit_cost(symbol: str) -> int:
        return min(
            EDIT_COSTS[INSERT],
            EDIT_COSTS[REROLE],
            EDIT_COSTS[DELETE] - TRUNCATED_COST * symbol.isupper(),
        )

    lower_bounds, unpaired = [0], ""
    for symbol in reversed(outline):
        cost = TRUNCATED_COST * symbol.isupper()
        if symbol == MUST_DELETE:
            cost = EDIT_COSTS[DELETE]
        elif symbol not in "uaUA":
            cost, unpaired = cost + min_edit_cost(symbol), ""
        elif symbol.lower() == unpaired.lower():
            cost = cost + min(min_edit_cost(symbol), min_edit_cost(unpaired))
            unpaired = ""
        else:
            unpaired = symbol
        lower_bounds.append(lower_bounds[-1] + cost)
    return lower_bounds[::-1]


def _find_split_points(outline: str) -> Iterator[int]:
    """Yield positions with at least `SPLIT_MARGIN_TURNS` alternating turns on each side, ignoring `MUST_DELETE` turns."""
    roles = outline.lower()
    positions = [
        position for position, symbol in enumerate(outline) if symbol != MUST_DELETE
    ]
    for is_alternating, pairs in groupby(
        pairwise(positions),
        lambda pair: roles[pair[0]] + roles[pair[1]] in ("ua", "au"),
    ):
        if is_alternating:
            yield from [second for _, second in pairs][
                SPLIT_MARGIN_TURNS - 1 : -SPLIT_MARGIN_TURNS
            ]
