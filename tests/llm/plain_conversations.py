"""Brute-force reference implementations used to verify the conversation operators."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

Turn = tuple[str, str]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_trie_nodes(conversations: dict[int, list[Turn]]) -> list[tuple]:
    """Return the trie node statistics for every conversation prefix, computed directly from their definitions."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])] |= set(turns[depth : depth + 1])
    rows = []
    for prefix, conv_ids in members.items():
        subtree = [node for node in members if node[: len(prefix)] == prefix]
        num_leaves = sum(not children[node] for node in subtree)
        saved_chars = sum(
            (len(members[node]) - 1) * len(node[-1][1]) for node in subtree if node
        )
        terminal_ids = ",".join(
            str(member)
            for member in conv_ids
            if len(conversations[member]) == len(prefix)
        )
        parent = members[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                parent,
                len(conv_ids),
                len(children[prefix]),
                num_leaves,
                saved_chars,
                sha256(terminal_ids),
            )
        )
    return sorted(rows)


def find_first_violations(turns: list[Turn]) -> list[str | None]:
    def find_violation(index: int, text: str) -> str | None:
        if not text or turns[index] in turns[:index]:
            return "duplicate" if text else "blank"
        return None if text[-1] in ".!?" else "truncated"

    return [
        find_violation(index, re.sub(r"[\x20\x09-\x0D]", "", text))
        for index, (_, text) in enumerate(turns)
    ]


def find_min_cost_repair(turns: list[Turn]) -> tuple[int, str, list[Turn]]:
    """Return (cost, audit, turns) for the cheapest repair using uniform-cost search, breaking ties by audit string."""
    violations = find_first_violations(turns)
    heap = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        if (index, role_initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((index, role_initials[-1:]))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((4, "D", 1, []))
            if violations[index] in (None, "truncated"):
                truncation_cost = 3 * (violations[index] == "truncated")
                edits.append((truncation_cost, "K", 1, [turns[index]]))
                edits += [
                    (3 + truncation_cost, "R", 1, [(role, turns[index][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    index + consumed,
                    repaired + new_turns,
                ),
            )


def build_repair_report(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Build the repair report for one conversation's (turn, role, text) rows.

    Return (gaps, blank, duplicate, truncated, illegal, cost, audit, digest).
    """
    turns = [
        row[1:]
        for row in sorted(
            rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violation_counts = map(
        find_first_violations(turns).count, ("blank", "duplicate", "truncated")
    )
    illegal_transitions = sum(
        left[0][:1] + right[0][:1] not in ("su", "ua", "au")
        for left, right in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns)
    return (
        gaps,
        *violation_counts,
        illegal_transitions,
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired))),
    )
