"""Vantage-point trees for clustering 64-bit fingerprints within a given Hamming distance.

Each node splits fingerprints at roughly their median distance from a vantage point. By the triangle
inequality, two fingerprints' distances to that point differ by at most their distance from each
other. Overlapping the two sides by the search radius therefore guarantees that every near-duplicate
pair shares a leaf, so only pairs within a leaf need to be compared.

Distances over all 64 bits concentrate around 32, where an overlap of four covers 40% of the
fingerprints and prunes almost nothing. To avoid this, the bits are partitioned and one tree is
built per partition. The maximum distance is divided among the partitions so that every
near-duplicate pair differs by at most one bit in at least one of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

_VANTAGE_POINT_TRIALS = 3
_LEAF_SIZE = 192
# A branch with no useful split left forks again only if it has shrunk by this factor since its last
# fork. Otherwise it is a dense cluster of near-duplicates, which forking would copy but not prune.
_SHRINKAGE_PER_FORK = 32
_COMPARISON_BATCH_SIZE = 1 << 20


class BitPartition(NamedTuple):
    """A bit mask and the maximum Hamming distance to search for within the masked bits."""

    mask: int
    radius: int


@dataclass
class Node:
    """A leaf, a fork with one subtree per partition, or a split at ``boundary`` from ``vantage``."""

    part: BitPartition
    children: list["Node"] = field(default_factory=list)
    vantage: int | None = None
    boundary: int = 0
    number: int = 0

    def sides(self, fingerprints: np.ndarray) -> list[np.ndarray | slice]:
        """Return a mask or slice that selects the fingerprints for each child."""
        if self.vantage is None:
            return [slice(None)] * len(self.children)
        distances = np.bitwise_count((fingerprints ^ self.vantage) & self.part.mask)
        return [
            distances < self.boundary + self.part.radius,
            distances >= self.boundary,
        ]

    def leaves(self) -> list["Node"]:
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def route(self, fingerprints: np.ndarray) -> Iterator[tuple["Node", np.ndarray]]:
        """Yield each non-empty leaf with the fingerprints routed to it."""
        if len(fingerprints) == 0:
            return
        if not self.children:
            yield self, fingerprints
        for child, selector in zip(self.children, self.sides(fingerprints)):
            yield from child.route(fingerprints[selector])


# All fingerprints are equal under an empty mask, so a tree built on it starts with a fork.
NO_PARTITION = BitPartition(0, 0)


def build_tree(
    fingerprints: np.ndarray,
    max_distance: int,
    leaf_size: int,
    partition: BitPartition = NO_PARTITION,
) -> Node:
    """Build a tree for near-duplicates within the partition's radius, numbering leaves from 0."""
    root, _ = _build_subtree(
        fingerprints, max_distance, leaf_size, partition, fork_size=len(fingerprints)
    )
    for leaf_id, leaf in enumerate(root.leaves()):
        leaf.number = leaf_id
    return root


def _build_subtree(
    fingerprints: np.ndarray,
    max_distance: int,
    leaf_size: int,
    partition: BitPartition,
    fork_size: int,
) -> tuple[Node, int]:
    """Return a subtree and its cost, measured as the number of comparisons in its leaves."""
    leaf_candidate = Node(partition), len(fingerprints) ** 2
    if len(fingerprints) <= leaf_size:
        return leaf_candidate
    if node := _find_best_split(fingerprints, partition):
        branches = [
            (fingerprints[selector], partition, fork_size)
            for selector in node.sides(fingerprints)
        ]
    elif len(fingerprints) <= fork_size:
        node, fork_size = Node(partition), len(fingerprints) // _SHRINKAGE_PER_FORK
        branches = [
            (fingerprints, child_partition, fork_size)
            for child_partition in _partition_bits(fingerprints, max_distance)
        ]
    else:
        return leaf_candidate
    subtrees = [
        _build_subtree(subset, max_distance, leaf_size, *args)
        for subset, *args in branches
    ]
    node.children = [child for child, _ in subtrees]
    return min(
        leaf_candidate,
        (node, sum(cost for _, cost in subtrees)),
        key=lambda candidate: candidate[1],
    )


def _find_best_split(fingerprints: np.ndarray, partition: BitPartition) -> Node | None:
    """Return the cheapest sampled split, or None if none saves over 10% of the comparisons."""
    best_split = None
    best_cost = 0.9 * len(fingerprints) ** 2
    for trial in range(_VANTAGE_POINT_TRIALS):
        vantage = int(
            fingerprints[
                (2 * trial + 1) * len(fingerprints) // (2 * _VANTAGE_POINT_TRIALS)
            ]
        )
        distances = np.bitwise_count((fingerprints ^ vantage) & partition.mask)
        cumulative_counts = np.bincount(
            distances, minlength=65 + partition.radius
        ).cumsum(dtype=float)
        costs = (
            cumulative_counts[partition.radius :] ** 2
            + (len(fingerprints) - cumulative_counts[:65]) ** 2
        )
        if costs.min() < best_cost:
            best_split = Node(partition, [], vantage, int(costs.argmin()) + 1)
            best_cost = costs.min()
    return best_split


def _partition_bits(fingerprints: np.ndarray, max_distance: int) -> list[BitPartition]:
    """Assign bits to blocks round-robin, highest variance first, and pair blocks into partitions.

    There are ``max_distance + 1`` blocks. By the pigeonhole principle, near-duplicates either
    differ by at most one bit in some pair of blocks or match exactly in the unpaired block.
    """
    imbalance = [
        abs(2 * np.count_nonzero(fingerprints & (1 << bit)) - len(fingerprints))
        for bit in range(64)
    ]
    bits = np.argsort(imbalance, kind="stable").tolist()
    num_blocks = max_distance + 1
    block_masks = [
        sum(1 << bit for bit in bits[start::num_blocks]) for start in range(num_blocks)
    ]
    pairs = [block_masks[start : start + 2] for start in range(0, num_blocks, 2)]
    return [BitPartition(sum(pair), len(pair) - 1) for pair in pairs]


def find_component_roots(
    fingerprints: np.ndarray, max_distance: int, partition: BitPartition = NO_PARTITION
) -> np.ndarray:
    """Map sorted, distinct fingerprints to the smallest member of their connected component.

    Finds every near-duplicate pair within the partition's radius. Other trees cover the rest.
    """
    parents = np.arange(len(fingerprints))
    for _, members in build_tree(
        fingerprints, max_distance, _LEAF_SIZE, partition
    ).route(fingerprints):
        find_edges = (
            _find_all_edges if len(members) <= _LEAF_SIZE else _find_spanning_edges
        )
        for src, dst in find_edges(members, max_distance):
            _union(
                parents, fingerprints.searchsorted(src), fingerprints.searchsorted(dst)
            )
    return fingerprints[_find_roots(parents, np.arange(len(fingerprints)))]


def _find_all_edges(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    is_match = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    if np.count_nonzero(is_match) > len(fingerprints):
        src, dst = np.divmod(np.flatnonzero(is_match), len(fingerprints))
        yield fingerprints[src[src < dst]], fingerprints[dst[src < dst]]


def _find_spanning_edges(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run breadth-first search on a leaf too dense to split, skipping visited fingerprints."""
    while len(fingerprints):
        seed = fingerprints[0]
        frontier = fingerprints[:1]
        fingerprints = fingerprints[1:]
        while len(frontier) and len(fingerprints):
            batch_size = max(_COMPARISON_BATCH_SIZE // len(fingerprints), 1)
            is_match = (
                np.bitwise_count(frontier[:batch_size, None] ^ fingerprints)
                <= max_distance
            ).any(axis=0)
            neighbours = fingerprints[is_match]
            fingerprints = fingerprints[~is_match]
            frontier = np.concatenate([frontier[batch_size:], neighbours])
            yield np.full_like(neighbours, seed), neighbours


def _union(parents: np.ndarray, nodes: np.ndarray, other: np.ndarray) -> None:
    while len(nodes):
        nodes = _find_roots(parents, nodes)
        other = _find_roots(parents, other)
        nodes, other = nodes[nodes != other], other[nodes != other]
        np.minimum.at(parents, np.maximum(nodes, other), np.minimum(nodes, other))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots
