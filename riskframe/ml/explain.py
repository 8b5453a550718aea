"""Exact SHAP values for an ensemble member's log-odds (Lundberg, Erion and Lee, 2018).

The value of a feature coalition is the expected margin when splits on those features follow the
row and all other splits take the cover-weighted average of their children. This value is a sum
over leaves, and each leaf's term depends only on which feature conditions on its path the row
satisfies. SHAP values are therefore computed once per leaf and pattern, then looked up per row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number
from pyspark.sql.types import StructType

from riskframe.ml.batches import FeatureBatch, map_batches, with_model_columns
from riskframe.ml.model import Member, Tree

# Maps each feature on a path to its cover fraction and a mask of the rows that satisfy its splits.
Path = dict[str, tuple[float, np.ndarray]]

_MAX_ENUMERATED_FEATURES = 8


def shap_values(
    df: DataFrame, member: Member, features: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``base_value``, ``margin`` and a ``shap_<feature>`` column per feature.

    The base value and a row's attributions sum to its margin.
    """

    def compute_shap_columns(batch: FeatureBatch) -> list[np.ndarray]:
        base_value, attributions = _compute_attributions(member, features, batch)
        return [np.full(batch.size, base_value), batch.margins(member), *attributions]

    output_cols = ["base_value", "margin", *(f"shap_{feature}" for feature in features)]
    return with_model_columns(
        df, [member], keep_cols, output_cols, compute_shap_columns
    )


def shap_importance(
    df: DataFrame, member: Member, features: Sequence[str]
) -> DataFrame:
    """Rank features by ``importance``, their mean absolute SHAP value."""

    def summarise_batch(_: list, batch: FeatureBatch) -> list:
        totals = np.abs(_compute_attributions(member, features, batch)[1]).sum(axis=1)
        return [list(features), totals, np.full(len(features), batch.size)]

    schema = StructType.fromDDL("feature string, total double, row_count bigint")
    importance_window = Window.orderBy(desc("importance"), "feature")
    return (
        map_batches(df, [member], features[:1], summarise_batch, schema)
        .groupBy("feature")
        .agg(expr("sum(total) / sum(row_count) AS importance"))
        .withColumn("feature_rank", row_number().over(importance_window))
    )


def _compute_attributions(
    member: Member, features: Sequence[str], batch: FeatureBatch
) -> tuple[float, np.ndarray]:
    """Return the base value and an attribution matrix of shape (features, rows)."""
    base_value = float(member.base_margin)
    attributions = np.zeros((len(features), batch.size))
    shap_by_feature = dict(zip(features, attributions))
    quadratures: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for tree in member.trees:
        for leaf_value, path in _iter_leaf_paths(tree, batch, 0, {}):
            cover_fractions = np.array([fraction for fraction, _ in path.values()])
            base_value += leaf_value * cover_fractions.prod()
            if not path:
                continue
            if len(path) not in quadratures:
                quadratures[len(path)] = np.polynomial.legendre.leggauss(
                    (len(path) + 1) // 2
                )
            patterns, pattern_indices = _build_path_patterns(
                [mask for _, mask in path.values()]
            )
            leaf_shap = leaf_value * _leaf_shapley(
                cover_fractions, patterns, *quadratures[len(path)]
            )
            for feature, shap_by_pattern in zip(path, leaf_shap):
                shap_by_feature[feature] += shap_by_pattern.take(pattern_indices)
    return base_value, attributions


def _iter_leaf_paths(
    tree: Tree, batch: FeatureBatch, node_index: int, path: Path
) -> Iterator[tuple[float, Path]]:
    node = tree[node_index]
    if node.feature is None:
        yield node.leaf_value, path
        return
    left_mask = batch.goes_left(node)
    for child, mask in ((node.left_node, left_mask), (node.right_node, ~left_mask)):
        fraction = tree[child].cover / node.cover
        if node.feature in path:
            fraction = fraction * path[node.feature][0]
            mask = mask & path[node.feature][1]
        yield from _iter_leaf_paths(
            tree, batch, child, {**path, node.feature: (fraction, mask)}
        )


def _build_path_patterns(masks: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return binary patterns of shape (path features, patterns) and each row's pattern index."""
    depth = len(masks)
    if depth > _MAX_ENUMERATED_FEATURES:
        patterns, pattern_indices = np.unique(masks, axis=1, return_inverse=True)
        return patterns, pattern_indices.ravel()
    bitmasks = sum(
        mask.view(np.uint8) * np.uint8(1 << bit) for bit, mask in enumerate(masks)
    )
    return np.arange(1 << depth) >> np.arange(depth)[:, None] & 1, bitmasks.astype(
        np.intp
    )


def _leaf_shapley(
    cover_fractions: np.ndarray,
    patterns: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the Shapley values of a leaf of value 1, with shape (path features, patterns).

    If each feature is known with probability ``t``, the leaf is reached with probability
    ``prod(fraction + t * (pattern - fraction))``. A feature's Shapley value is the integral over
    ``t`` of this product with only that feature's factor differentiated. The integrand is a
    polynomial, so Gauss-Legendre quadrature is exact.
    """
    deltas = patterns - cover_fractions[:, None]
    factors = cover_fractions[:, None, None] + deltas[:, :, None] * (points + 1) / 2
    return deltas * ((factors.prod(axis=0) / factors) * weights / 2).sum(axis=2)
