"""Brute-force reference implementations of splitting, fitting, prediction and pruning on lists of dicts."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

from tabclass.schema import Roles


def is_present(value) -> bool:
    return value is not None and (not isinstance(value, float) or math.isfinite(value))


def complete(rows: list[dict], roles: Roles) -> list[dict]:
    return [
        row for row in rows if all(is_present(row[name]) for name in roles.labelled)
    ]


def shuffle_by_hash(
    rows: list[dict], key: str = "row_id", seed: int = 42
) -> list[dict]:
    return sorted(
        rows, key=lambda row: hashlib.md5(f"{seed}:{row[key]}".encode()).hexdigest()
    )


def split(rows: list[dict], key: str = "row_id") -> tuple[list[dict], list[dict]]:
    """Return an 80/20 train/test split, with both sets in shuffled order."""
    shuffled = shuffle_by_hash(rows, key)
    n_test = (len(rows) + 4) // 5
    return shuffled[n_test:], shuffled[:n_test]


def get_split_value(
    row: dict, feature: str, category: str | None, roles: Roles
) -> float:
    if feature in roles.numeric:
        return float(row[feature])
    return float(category is not None and row[feature] == category)


def gini_gain(left: list, right: list) -> Fraction:
    def weighted_gini(labels: list) -> Fraction:
        return len(labels) - Fraction(
            sum(n * n for n in Counter(labels).values()), len(labels)
        )

    return (
        weighted_gini(left + right) - weighted_gini(left) - weighted_gini(right)
    ) / len(left + right)


def candidate_splits(
    rows: list[dict], roles: Roles
) -> list[tuple[str, str | None, float, Fraction]]:
    """Return every candidate (feature, category, threshold, gain) in tie-breaking order."""
    slots = [(name, None) for name in roles.numeric]
    for name in roles.categorical:
        slots += [
            (name, category)
            for category in sorted({row[name] for row in rows} - {None})
        ]
    candidates = []
    for feature, category in slots:
        points = [
            (get_split_value(row, feature, category, roles), row[roles.label])
            for row in rows
        ]
        for low, high in pairwise(sorted({value for value, _ in points})):
            left = [label for value, label in points if value <= low]
            right = [label for value, label in points if value > low]
            midpoint = float((Fraction(low) + Fraction(high)) / 2)
            candidates.append(
                (
                    feature,
                    category,
                    midpoint if midpoint < high else low,
                    gini_gain(left, right),
                )
            )
    return candidates


def fit(
    rows: list[dict], roles: Roles, max_depth: int | None = None, path: str = "T"
) -> dict[str, dict]:
    """Fit a decision tree and return its nodes keyed by path."""
    class_counts = Counter(row[roles.label] for row in rows)
    majority = min(class_counts, key=lambda label: (-class_counts[label], label))
    node = {
        **dict.fromkeys(("feature", "category", "threshold", "gain")),
        "node_path": path,
        "node_class": majority,
        "yes_share": class_counts[roles.positive] / len(rows),
        "n": len(rows),
        "n_majority": class_counts[majority],
    }
    candidates = (
        candidate_splits(rows, roles)
        if len(class_counts) > 1 and len(path) - 1 != max_depth
        else []
    )
    if not candidates:
        return {path: node}
    max_gain = max(gain for *_, gain in candidates)
    feature, category, threshold, gain = next(
        c for c in candidates if max_gain - c[3] <= 1e-12
    )
    node.update(
        feature=feature, category=category, threshold=threshold, gain=float(gain)
    )
    nodes = {path: node}
    for side, goes_left in (("L", True), ("R", False)):
        child_rows = [
            r
            for r in rows
            if (get_split_value(r, feature, category, roles) <= threshold) == goes_left
        ]
        nodes |= fit(child_rows, roles, max_depth, path + side)
    return nodes


def find_end_node(tree: dict[str, dict], row: dict, roles: Roles) -> dict:
    node = tree["T"]
    while node["feature"] is not None and node["threshold"] is not None:
        goes_left = (
            get_split_value(row, node["feature"], node["category"], roles)
            <= node["threshold"]
        )
        child = tree.get(node["node_path"] + ("L" if goes_left else "R"))
        if child is None:
            break
        node = child
    return node


def predict(tree: dict[str, dict], row: dict, roles: Roles) -> str:
    return find_end_node(tree, row, roles)["node_class"]


def n_right(tree: dict[str, dict], rows: list[dict], roles: Roles) -> int:
    return sum(predict(tree, row, roles) == row[roles.label] for row in rows)


def prune(tree: dict[str, dict], rows: list[dict], roles: Roles) -> list[tuple]:
    """Apply reduced-error pruning and return (node_path, is_leaf, n, n_correct) for each remaining node."""
    routed_rows = [
        (find_end_node(tree, row, roles)["node_path"], row[roles.label]) for row in rows
    ]

    def prune_subtree(path: str, node_rows: list[tuple[str, str]]) -> list[tuple]:
        correct_paths = [
            end_path
            for end_path, label in node_rows
            if label == tree[path]["node_class"]
        ]
        children = [
            prune_subtree(
                child, [pair for pair in node_rows if pair[0].startswith(child)]
            )
            for child in (path + "L", path + "R")
            if child in tree
        ]
        n_subtree_correct = correct_paths.count(path) + sum(
            nodes[0][3] for nodes in children
        )
        if len(correct_paths) >= n_subtree_correct:
            return [(path, True, len(node_rows), len(correct_paths))]
        return [
            (path, False, len(node_rows), n_subtree_correct),
            *(n for nodes in children for n in nodes),
        ]

    return prune_subtree("T", routed_rows)


def trees_by_model(nodes: list[dict]) -> dict[int, dict[str, dict]]:
    """Group nodes into trees by ``model_id``, skipping models without a root node."""
    model_ids = [node["model_id"] for node in nodes if node["node_path"] == "T"]
    return {
        model_id: {n["node_path"]: n for n in nodes if n["model_id"] == model_id}
        for model_id in model_ids
    }
