"""Tree ensembles trained on rows with a label and applied as plain column expressions.

A fitted ensemble is a function: given a way to find a feature by name (F.col, or
the fields of a struct inside a higher-order function), it returns the probability.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Probability = Callable[[Callable[[str], Column]], Column]


def _as_column(node, features: list[str], leaf, value: Callable[[str], Column]) -> Column:
    """A tree as nested CASE WHEN: go left where the feature is at most the split's threshold."""
    if node.subtreeDepth() == 0:
        return F.lit(float(leaf(node)))
    split = node.split()
    at_most = value(features[split.featureIndex()]) <= float(split.threshold())
    return F.when(at_most, _as_column(node.leftChild(), features, leaf, value)).otherwise(
        _as_column(node.rightChild(), features, leaf, value))


def _roots(model) -> list:
    return [tree._call_java("rootNode") for tree in model.trees]


def _only_label(sample: DataFrame) -> float | None:
    """The label if all rows have the same one (0 without rows), else None: only then is there something to learn."""
    least, most = sample.agg(F.min("label"), F.max("label")).first()
    return (least or 0.0) if least == most else None


def _prepared(sample: DataFrame, features: list[str], *others: str) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(sample).select("label", "features", *others)


def boosted_trees(sample: DataFrame, features: list[str], weight: str, rounds: int = 12, depth: int = 4, seed: int = 7) -> Probability:
    """Gradient-boosted trees fitted on `sample` (label 0.0 or 1.0), giving P(label = 1).

    A row counts as often as the column `weight` says.  If all rows have the same
    label, that label is the result; without rows it is 0.
    """
    only = _only_label(sample)
    if only is not None:
        return lambda value: F.lit(float(only))
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed, weightCol=weight).fit(_prepared(sample, features, weight))
    roots = list(zip(model.treeWeights, _roots(model)))

    def probability(value: Callable[[str], Column]) -> Column:
        margin = F.lit(0.0)
        for weight, root in roots:
            margin += F.lit(float(weight)) * _as_column(root, features, lambda node: node.prediction(), value)
        return 1 / (1 + F.exp(-2 * margin))

    return probability


def random_forest(sample: DataFrame, features: list[str], trees: int = 20, depth: int = 6, seed: int = 7) -> Probability:
    """A random forest fitted on `sample`, giving the mean share of label 1 in the leaves reached."""
    only = _only_label(sample)
    if only is not None:
        return lambda value: F.lit(float(only))
    roots = _roots(RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(_prepared(sample, features)))

    def share(node) -> float:
        stats = node.impurityStats()
        total = sum(stats.stats())
        return stats.stats()[1] / total if total else 0.0

    return lambda value: sum((_as_column(r, features, share, value) for r in roots), F.lit(0.0)) / len(roots)
