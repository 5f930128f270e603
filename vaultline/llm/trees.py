"""Reading the trees of fitted Spark ML models and writing them as SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass

_SPLIT = re.compile(r"If \(feature (\d+) <= ([-\d.Ee]+)\)")


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    low: Split | float
    high: Split | float


def trees(model) -> list[Split | float]:
    """The trees of an ensemble; a leaf is its prediction."""

    def read(lines: list[str]) -> Split | float:
        line = lines.pop(0)
        if line.startswith("Predict:"):
            return float(line.split(":")[1])
        feature, threshold = _SPLIT.match(line).groups()
        low = read(lines)
        lines.pop(0)  # the matching Else
        return Split(int(feature), float(threshold), low, read(lines))

    return [read([x.strip() for x in tree.toDebugString.splitlines()[1:] if x.strip()]) for tree in model.trees]


def tree_sql(node: Split | float, names: list[str]) -> str:
    """The prediction of a tree over the named columns."""
    if isinstance(node, float):
        return f"{node!r}D"
    return (f"CASE WHEN {names[node.feature]} <= {node.threshold!r}D THEN {tree_sql(node.low, names)}"
            f" ELSE {tree_sql(node.high, names)} END")


def path_rules(node: Split | float, names: list[str], above: tuple[str, ...] = ()) -> list[str]:
    """Every path from the root to a node below, as a conjunction of comparisons."""
    if isinstance(node, float):
        return []
    sides = [(f"{names[node.feature]} <= {node.threshold!r}D", node.low), (f"{names[node.feature]} > {node.threshold!r}D", node.high)]
    return [rule for test, below in sides
            for rule in [" AND ".join(sorted({*above, test})), *path_rules(below, names, (*above, test))]]
