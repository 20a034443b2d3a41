"""Brute-force reference for top-down specialization: applies one split at a time and recounts all rows at each step.

Trees are `{attribute: {internal label: children}}` with the root first, and rows are dicts.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence

from tests.support.tables import records
from throng.datasets.census import QIDS

_PADDING = "".join(map(chr, range(0x21)))


def parse_trees(document: str) -> dict:
    def build_adjacency(node: dict) -> dict:
        adjacency = {node["parent"]: [child["parent"] for child in node["leaves"]]}
        for child in node["leaves"]:
            adjacency |= build_adjacency(child)
        return adjacency

    return {
        attribute: build_adjacency(root)
        for attribute, root in json.loads(document).items()
    }


def entropy(classes: list) -> float:
    probabilities = [
        n / len(classes)
        for class_label, n in Counter(classes).items()
        if class_label is not None
    ]
    return -sum(p * math.log2(p) for p in probabilities)


class ReferenceModel:
    def __init__(self, rows: list[dict], trees: dict, sensitive: str):
        self.trees = trees
        node_paths = {
            attribute: _build_node_paths(tree) for attribute, tree in trees.items()
        }
        self.rows = [
            (
                {
                    a: node_paths[a].get((row[a] or "").strip(_PADDING), [])
                    for a in trees
                },
                row[sensitive],
            )
            for row in rows
        ]
        self.complete = [
            (paths, class_label)
            for paths, class_label in self.rows
            if all(paths.values()) and class_label is not None
        ]
        self._scores = {}

    def children(self, node: tuple) -> list[tuple]:
        return [(node[0], child) for child in self.trees[node[0]].get(node[1], [])]

    def classes_under(self, node: tuple) -> list:
        return [
            class_label for paths, class_label in self.rows if node[1] in paths[node[0]]
        ]

    def score(self, node: tuple) -> float:
        if node not in self._scores:
            classes = self.classes_under(node)
            subsets = [
                subset
                for subset in map(self.classes_under, self.children(node))
                if subset
            ]
            gain = round(
                entropy(classes)
                - sum(
                    entropy(subset) * len(subset) / len(classes) for subset in subsets
                ),
                12,
            )
            self._scores[node] = gain / (
                len(classes) - min(map(len, subsets), default=0) or 1
            )
        return self._scores[node]

    def cells(self, splits: list[tuple]) -> Counter:
        """Count rows by generalized labels and sensitive class after applying `splits`."""
        applied = set(splits)
        return Counter(
            (
                *(
                    next((n for n in path if (a, n) not in applied), path[-1])
                    for a, path in paths.items()
                ),
                class_label,
            )
            for paths, class_label in self.complete
        )

    def groups(self, splits: list[tuple]) -> Counter:
        return Counter(cell[:-1] for cell in self.cells(splits).elements())

    def outcome(self, k: int, strategy: str = "last_valid") -> tuple:
        """Return the search summary, followed by the mutual information between groups and the sensitive class."""
        splits = self.search(k, strategy)
        groups = self.groups(splits)
        cells = list(self.cells(splits).elements())
        mutual_information = (
            entropy([cell[-1] for cell in cells])
            + entropy(list(groups.elements()))
            - entropy(cells)
        )
        row_counts = len(self.rows), len(self.rows) - len(cells)
        return (
            k,
            len(cells),
            min(groups.values()),
            len(splits),
            len(groups),
            *row_counts,
            mutual_information,
        )

    def search(self, k: int, strategy: str = "last_valid") -> list[tuple]:
        """Run the greedy search and return the accepted splits."""
        frontier = [
            (attribute, next(iter(tree))) for attribute, tree in self.trees.items()
        ]
        splits, min_group_size = [], len(self.complete)
        while min_group_size > k or strategy == "skip_unsafe":
            candidates = [
                node for node in frontier if strategy == "lagged" or self.children(node)
            ]
            if not candidates:
                break
            best = max(reversed(candidates), key=self.score)
            frontier.remove(best)
            min_group_size = min(self.groups([*splits, best]).values())
            if min_group_size >= k:
                splits.append(best)
                frontier += self.children(best)
            elif strategy == "lagged":
                return splits[:-1]
        return splits


def build_census_model(
    folder: str,
    taxonomy: str = "main",
    qids: Sequence[str] = QIDS,
    sensitive: str = "income",
) -> ReferenceModel:
    (document,) = records(folder, f"FROM taxonomy_docs WHERE taxonomy = '{taxonomy}'")
    trees = parse_trees(document["body"])
    return ReferenceModel(
        records(folder, "FROM census"), {name: trees[name] for name in qids}, sensitive
    )


def _build_node_paths(tree: dict) -> dict[str, list[str]]:
    paths, queue = {}, [[next(iter(tree))]]
    for path in queue:
        for child in tree.get(path[-1], []):
            paths[child] = [*path, child]
            queue.append(paths[child])
    return paths
