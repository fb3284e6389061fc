"""Build the trie nodes for one bounded range of sorted keys, using an adaptive radix tree.

Each range also includes the previous range's last key, flagged as `guest`. Adjacent trees then overlap in exactly
one path, so the counts of a node spanning several ranges are the sum of its partial counts minus that overlap.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa

from yearmark.llm.radix_tree import RadixTree
from yearmark.llm.turns import ID_BYTES

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# `level` counts the ids after a key's leading prefix id. `seam` is the merge key of a node that may span ranges.
PARTIAL_NODE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("conv_id", "band", "level", "parent_conv_id", *COUNTS)
    ]
    + [
        ("seam", pa.string()),
        ("parent_seam", pa.string()),
        ("ends", pa.list_(pa.int64())),
    ]
)


class _ConversationBand(NamedTuple):
    """One band of a conversation. `beyond` holds the child, leaf and saved-token counts later bands add at its end."""

    conv_id: int
    band: int
    key: bytes
    sizes: list[int]
    is_last: bool
    beyond: list[int]
    closes: bool
    guest: int


@dataclass(slots=True)
class _Below:
    """Aggregate counts for a radix subtree. `branches` counts its topmost nodes that end a turn."""

    convs: int = 0
    branches: int = 0
    leaves: int = 0
    saved: int = 0

    def add(self, other: "_Below") -> None:
        self.convs += other.convs
        self.branches += other.branches
        self.leaves += other.leaves
        self.saved += other.saved


def range_nodes(table: pa.Table) -> pa.Table:
    """Return a range's nodes as `PARTIAL_NODE_SCHEMA`, setting `seam` along its and the previous range's last keys."""
    tree = RadixTree()
    sorted_table = table.sort_by("conv_id")
    for band in map(
        _ConversationBand,
        *(sorted_table[name].to_pylist() for name in _ConversationBand._fields)
    ):
        tree.insert(band.key, band)
    nodes = {
        (node["conv_id"], node["band"], node["level"]): node
        for node in _iter_turn_nodes(tree)
    }

    def get_parent(node: dict) -> dict:
        return nodes.get((node["parent_conv_id"], node["band"], node["level"] - 1), {})

    for end_node in nodes.values():
        for band in (band for band in end_node["ends"] if band.closes):
            node = end_node
            for digest in reversed(_prefix_digests(band.key)):
                node["seam"] = digest
                node["n_leaves"] -= band.guest
                node["n_convs"] -= band.guest
                node["n_children"] -= band.guest and node is not end_node
                node = get_parent(node)
        end_node["ends"] = [
            band.conv_id for band in end_node["ends"] if band.is_last and not band.guest
        ]
    return pa.Table.from_pylist(
        [
            node | {"parent_seam": get_parent(node).get("seam")}
            for node in nodes.values()
        ],
        PARTIAL_NODE_SCHEMA,
    )


def _iter_turn_nodes(tree: RadixTree) -> Iterator[dict]:
    """Yield nodes at turn boundaries, children first. Bands are inserted by `conv_id`, so `first` has the lowest."""
    edges = list(tree.edges())
    levels = {}
    parent_conv_ids = {}
    subtree_counts = defaultdict(_Below)
    for parent, node in edges:
        levels[node] = range(
            parent.depth // ID_BYTES if parent else 0, node.depth // ID_BYTES
        )
        parent_conv_ids[node] = parent and (
            parent.first.conv_id if levels[parent] else parent_conv_ids[parent]
        )

    for parent, node in reversed(edges):
        counts = subtree_counts.pop(node, None) or _Below(leaves=1)
        first = node.first
        ends = node.ends
        for band in ends:
            counts.add(_Below(1) if band.guest else _Below(1, *band.beyond))
        for level in reversed(levels[node]):
            counts.saved += (counts.convs - 1) * first.sizes[level - 1] if level else 0
            record = {
                "conv_id": first.conv_id,
                "band": first.band,
                "level": level,
                "ends": ends,
            }
            record["parent_conv_id"] = (
                parent_conv_ids[node] if level == levels[node][0] else first.conv_id
            )
            yield record | dict(
                zip(
                    COUNTS, (counts.convs, counts.branches, counts.leaves, counts.saved)
                )
            )
            counts.branches, ends = 1, []
        subtree_counts[parent].add(counts)


def _prefix_digests(key: bytes) -> list[str]:
    """Return a chained digest for each prefix of a key: its first 1, 2, 3... ids."""
    ids = (key[start : start + ID_BYTES] for start in range(0, len(key), ID_BYTES))
    digests = accumulate(
        ids, lambda acc, next_id: blake2b(acc + next_id, digest_size=ID_BYTES).digest()
    )
    return [digest.hex() for digest in digests]
