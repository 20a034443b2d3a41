"""Taxonomies and cuts: small, immutable configuration objects for the Spark jobs.

A taxonomy holds one tree of labels per quasi-identifier. Its nodes are numbered tree by tree in
document order, and the jobs shuffle these integer *codes* instead of the labels.
Hierarchies that grow with the data are stored in tables instead; see `throng.operators.hierarchy`.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from throng.errors import InvalidCut, InvalidTaxonomy, TooLarge

# Bounds the size of every lookup table that is derived from a taxonomy and sent to the executors.
MAX_NODES = 50_000


class Edge(NamedTuple):
    """A node and the label of its parent, which is None for a root."""

    attribute: str
    label: str
    parent: str | None


@dataclass(frozen=True)
class Taxonomy:
    """One tree per quasi-identifier. Build it with `from_edges` or `from_children`."""

    nodes: tuple[Edge, ...]

    @classmethod
    def from_edges(cls, edges: Iterable[tuple[str, str, str | None]]) -> Taxonomy:
        """Build and validate a taxonomy from (attribute, label, parent) triples, preserving tree and sibling order."""
        trees = defaultdict(list)
        for edge in map(Edge._make, edges):
            trees[edge.attribute].append(edge)
        nodes = tuple(
            node for tree in trees.values() for node in _order_depth_first(tree)
        )
        if not nodes:
            raise InvalidTaxonomy("a taxonomy needs at least one tree")
        if len(nodes) > MAX_NODES:
            raise TooLarge(f"a taxonomy may have {MAX_NODES} nodes, not {len(nodes)}")
        return cls(nodes)

    @classmethod
    def from_children(
        cls, trees: Mapping[str, Mapping[str, Sequence[str]]]
    ) -> Taxonomy:
        """Build a taxonomy from `{attribute: {parent label: child labels}}`. Each tree's first key is its root."""
        edges = []
        for attribute, tree in trees.items():
            edges.append((attribute, next(iter(tree), None), None))
            edges += [
                (attribute, child, parent)
                for parent, children in tree.items()
                for child in children
            ]
        return cls.from_edges(edges)

    def __len__(self) -> int:
        return len(self.nodes)

    def __add__(self, other: Taxonomy) -> Taxonomy:
        return Taxonomy.from_edges(self.nodes + other.nodes)

    @cached_property
    def codes(self) -> dict[tuple[str, str], int]:
        """The code of each (attribute, label)."""
        return {
            (node.attribute, node.label): code for code, node in enumerate(self.nodes)
        }

    @cached_property
    def trees(self) -> dict[str, list[int]]:
        """The codes of each attribute's nodes, root first."""
        trees = {}
        for code, node in enumerate(self.nodes):
            trees.setdefault(node.attribute, []).append(code)
        return trees

    @property
    def attributes(self) -> list[str]:
        return list(self.trees)

    @property
    def roots(self) -> list[int]:
        return [tree[0] for tree in self.trees.values()]

    @cached_property
    def labels(self) -> list[str]:
        return [node.label for node in self.nodes]

    @cached_property
    def parents(self) -> list[int | None]:
        return [self.codes.get((node.attribute, node.parent)) for node in self.nodes]

    @cached_property
    def children(self) -> list[list[int]]:
        children = [[] for _ in self.nodes]
        for code, parent in enumerate(self.parents):
            if parent is not None:
                children[parent].append(code)
        return children

    @cached_property
    def paths(self) -> list[list[int]]:
        """For each node, the codes on the path from its root to the node, inclusive."""
        paths = []
        for code, parent in enumerate(self.parents):
            paths.append([code] if parent is None else [*paths[parent], code])
        return paths

    @cached_property
    def leaves(self) -> list[list[int]]:
        """For each node, the leaves at or below it."""
        leaves = [[] for _ in self.nodes]
        for code, path in enumerate(self.paths):
            if not self.children[code]:
                for ancestor in path:
                    leaves[ancestor].append(code)
        return leaves

    def select(self, attributes: Sequence[str]) -> Taxonomy:
        """Return a taxonomy with only the trees for `attributes`, in that order."""
        if missing := [name for name in attributes if name not in self.trees]:
            raise InvalidTaxonomy(f"the taxonomy has no tree for {missing}")
        return Taxonomy.from_edges(
            self.nodes[code] for name in attributes for code in self.trees[name]
        )

    def branch(self, attribute: str, label: str) -> Taxonomy:
        """Return the subtree rooted at `label` as a taxonomy. Values outside it no longer match."""
        root_code = self.codes.get((attribute, label))
        if root_code is None:
            raise InvalidTaxonomy(f"the tree of {attribute} has no node {label!r}")
        descendants = [
            node for node, path in zip(self.nodes, self.paths) if root_code in path[:-1]
        ]
        return Taxonomy.from_edges([(attribute, label, None), *descendants])


def _order_depth_first(edges: list[Edge]) -> list[Edge]:
    """Return the edges in depth-first order. Raises InvalidTaxonomy if they do not form a single tree."""
    error_prefix = f"the tree of {edges[0].attribute} has"
    label_counts = Counter(edge.label for edge in edges)
    if None in label_counts:
        raise InvalidTaxonomy(f"{error_prefix} a node without a label")
    if duplicates := [label for label, count in label_counts.items() if count > 1]:
        raise InvalidTaxonomy(f"{error_prefix} repeated labels: {duplicates}")
    if orphans := [
        edge.label
        for edge in edges
        if edge.parent is not None and edge.parent not in label_counts
    ]:
        raise InvalidTaxonomy(f"{error_prefix} orphans: {orphans}")

    children_by_parent = defaultdict(list)
    for edge in edges:
        children_by_parent[edge.parent].append(edge)
    if len(children_by_parent[None]) != 1:
        raise InvalidTaxonomy(f"{error_prefix} {len(children_by_parent[None])} roots")

    ordered, stack = [], children_by_parent[None]
    while stack:
        ordered.append(stack.pop())
        stack += reversed(children_by_parent[ordered[-1].label])
    if len(ordered) < len(edges):
        raise InvalidTaxonomy(f"{error_prefix} a cycle")
    return ordered


@dataclass(frozen=True)
class Cut:
    """The taxonomy nodes that values are generalized to for publication.

    A cut is stored as the internal nodes that have been split, so `Cut(taxonomy)` consists of the roots.
    """

    taxonomy: Taxonomy
    splits: frozenset[int] = frozenset()

    @classmethod
    def finest(cls, taxonomy: Taxonomy) -> Cut:
        """Return the leaf-level cut, in which every value keeps its own label."""
        return cls(taxonomy).split(*range(len(taxonomy)))

    @classmethod
    def at_depth(cls, taxonomy: Taxonomy, depth: int) -> Cut:
        """Return the cut made of the nodes at `depth` and any shallower leaves. Roots have depth 0."""
        return cls(taxonomy).split(
            *(path[-1] for path in taxonomy.paths if len(path) <= depth)
        )

    @classmethod
    def from_labels(
        cls, taxonomy: Taxonomy, labels: Iterable[tuple[str, str]], strict: bool = True
    ) -> Cut:
        """Build a cut from (attribute, label) pairs.

        If `strict` is False, invalid input is tolerated: unknown labels are ignored, the topmost of
        overlapping nodes is used, and values not covered by any node keep their own label.
        """
        requested_labels = {(attribute, label) for attribute, label in labels}
        requested_codes = {taxonomy.codes.get(key) for key in requested_labels}
        cut = cls(taxonomy).split(
            *(path[-1] for path in taxonomy.paths if requested_codes.isdisjoint(path))
        )
        if strict and (mismatches := requested_labels.symmetric_difference(cut.labels)):
            raise InvalidCut(
                f"unknown, overlapping or missing nodes: {sorted(mismatches)}"
            )
        return cut

    def split(self, *codes: int) -> Cut:
        """Return a cut with the given nodes and their ancestors replaced by their children. Leaves are not split."""
        paths = self.taxonomy.paths
        children = self.taxonomy.children
        new_splits = {node for code in codes for node in paths[code] if children[node]}
        return Cut(self.taxonomy, self.splits | new_splits)

    def refine(self, *others: Cut) -> Cut:
        """Return the coarsest common refinement of this cut and `others`."""
        return Cut(
            self.taxonomy, self.splits.union(*(other.splits for other in others))
        )

    def select(self, attributes: Sequence[str]) -> Cut:
        """Return this cut restricted to the trees for `attributes`."""
        return Cut.from_labels(
            self.taxonomy.select(attributes), self.labels, strict=False
        )

    @cached_property
    def image(self) -> list[int]:
        """For each node, the code it is generalized to. Nodes above the cut map to themselves."""
        return [
            next((node for node in path if node not in self.splits), path[-1])
            for path in self.taxonomy.paths
        ]

    @property
    def nodes(self) -> list[int]:
        return sorted(set(self.image) - self.splits)

    @property
    def labels(self) -> list[tuple[str, str]]:
        """The cut's nodes as (attribute, label) pairs."""
        return [self.taxonomy.nodes[code][:2] for code in self.nodes]
