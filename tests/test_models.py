"""Test scoring and explanations against row-wise references, and fitting against MLlib scores."""

import math
import random
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from riskframe.ml import explain
from riskframe.ml import learning_curve as curves
from riskframe.ml import model as model_format
from riskframe.ml.learning_curve import learning_curve
from riskframe.ml.model import Knot, Member, Node, RiskModel
from riskframe.plans import deployed
from riskframe.plans.features_sql import FEATURE_TABLE
from riskframe.readmission import FEATURES
from riskframe.runtime import create_small_df
from riskframe.sources.tables import read_model
from tests.helpers import rows, run_sql

FEATURE_NAMES = ["a", "b", "kind", "unused"]
SCHEMA = "id bigint, label int, a bigint, b double, kind string, unused bigint"


def expected_leaf_value(tree, row, known_features, node_index=0):
    """Return the tree's expected leaf value given only the row's ``known_features``."""
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    children = (node.left_node, node.right_node)
    if node.feature not in known_features:
        return (
            sum(
                tree[c].cover * expected_leaf_value(tree, row, known_features, c)
                for c in children
            )
            / node.cover
        )
    value = row[node.feature]
    is_categorical = node.categories is not None
    goes_left = value is not None and (
        value in node.categories if is_categorical else value < node.threshold
    )
    return expected_leaf_value(tree, row, known_features, children[not goes_left])


def margin(member, row, num_trees=None):
    return member.base_margin + sum(
        expected_leaf_value(tree, row, row) for tree in member.trees[:num_trees]
    )


def brute_force_shapley(tree, row):
    used_features = frozenset(node.feature for node in tree) - {None}
    coalition_value = cache(lambda coalition: expected_leaf_value(tree, row, coalition))
    return {
        feature: sum(
            (
                coalition_value(frozenset([*subset, feature]))
                - coalition_value(frozenset(subset))
            )
            / (len(used_features) * math.comb(len(used_features) - 1, size))
            for size in range(len(used_features))
            for subset in combinations(used_features - {feature}, size)
        )
        for feature in used_features
    }


def expected_explanation(member, row, features):
    shap_per_tree = [brute_force_shapley(tree, row) for tree in member.trees]
    base_value = member.base_margin + sum(
        expected_leaf_value(tree, row, ()) for tree in member.trees
    )
    shap_values = [
        sum(tree_shap.get(feature, 0) for tree_shap in shap_per_tree)
        for feature in features
    ]
    return pytest.approx((base_value, margin(member, row), *shap_values), abs=1e-10)


def random_tree(rng, depth):
    nodes = []

    def build_subtree(levels):
        node_index = len(nodes)
        nodes.append(Node(rng.randint(1, 50), rng.randint(-9, 9) / 10))
        if levels:
            feature = rng.choice(FEATURE_NAMES[:3])
            split_rule = {"threshold": float(rng.randint(1, 3))}
            if feature == "kind":
                split_rule = {
                    "categories": rng.sample(["x", "y", "", "never"], rng.randrange(3))
                }
            right = build_subtree(levels - 1)
            left = build_subtree(rng.choice([0, levels - 1, levels - 1]))
            cover = nodes[left].cover + nodes[right].cover
            nodes[node_index] = Node(
                cover, None, feature, **split_rule, left_node=left, right_node=right
            )
        return node_index

    build_subtree(depth)
    return nodes


@pytest.fixture(scope="module")
def member():
    rng = random.Random(7)
    return Member(-0.2, [random_tree(rng, depth) for depth in (0, 1, 3, 5, 10)])


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(8)
    choices = {
        "a": [0, 1, 2, 3, None],
        "b": [0.5, 2.0, 9.0, None],
        "label": [0, 1],
        "unused": [1],
    }
    choices["kind"] = ["x", "y", "", "X", None]
    return [
        {"id": i} | {k: rng.choice(v) for k, v in choices.items()} for i in range(300)
    ]


def test_shap_values_match_brute_force(spark, member, cases):
    actual = rows(
        explain.shap_values(
            create_small_df(spark, cases, SCHEMA), member, FEATURE_NAMES, ["id"]
        )
    )
    assert [row[1:] for row in actual] == [
        expected_explanation(member, row, FEATURE_NAMES) for row in cases
    ]


def test_shap_values_for_tree_path_with_many_features(spark):
    features = [f"x{i}" for i in range(10)]
    nodes = []
    for i, name in enumerate(features):
        nodes += [
            Node(11 - i, None, name, 1.0, None, 2 * i + 1, 2 * i + 2),
            Node(1, i / 7),
        ]
    deep_member = Member(0.0, [[*nodes, Node(1, -3.0)]])
    rng = random.Random(9)
    cases = [
        {"id": i} | {name: rng.choice([0, 1, 1, 1]) for name in features}
        for i in range(12)
    ]
    df = create_small_df(
        spark, cases, ", ".join(f"{name} int" for name in ["id", *features])
    )
    actual = rows(explain.shap_values(df.coalesce(1), deep_member, features, ["id"]))
    assert [row[1:] for row in actual] == [
        expected_explanation(deep_member, row, features) for row in cases
    ]


def test_saved_model_shap_values_and_feature_importance(spark, tiny_dir):
    first_member = read_model(spark, tiny_dir).members[0]
    stays = run_sql(tiny_dir, FEATURE_TABLE).to_pylist()
    actual = deployed.shap_values(spark, tiny_dir).toPandas().set_index("encounter_id")
    assert sorted(actual.index) == sorted(stay["encounter_id"] for stay in stays)
    assert np.allclose(
        actual.drop(columns="margin").sum(axis=1), actual.margin, rtol=0, atol=1e-12
    )
    for stay in stays[::400]:
        assert tuple(actual.loc[stay["encounter_id"]]) == expected_explanation(
            first_member, stay, FEATURES
        )
    negated_means = sorted(
        (-actual[f"shap_{name}"].abs().mean(), name) for name in FEATURES
    )
    importance_df = deployed.shap_importance(spark, tiny_dir)
    assert rows(importance_df, "feature_rank", "feature", "importance") == [
        (rank, name, pytest.approx(-negated_mean))
        for rank, (negated_mean, name) in enumerate(negated_means, start=1)
    ]


@pytest.mark.parametrize("rows_per_slice", [20, 1_000_000])
def test_learning_curve_matches_pairwise_auc_and_log_loss(
    spark, member, cases, as_if_large, rows_per_slice, monkeypatch
):
    monkeypatch.setattr(curves, "_BORDERS_PER_PASS", len(cases) // 20 * 3)
    curve_df = learning_curve(
        create_small_df(spark, cases, SCHEMA), member, "label", rows_per_slice
    )
    is_positive = np.array([row["label"] == 1 for row in cases])
    expected = []
    for num_trees in range(1, len(member.trees) + 1):
        margins = np.array([round(margin(member, row, num_trees), 9) for row in cases])
        auc = (
            np.sign(margins[is_positive, None] - margins[~is_positive]).mean() + 1
        ) / 2
        log_loss = np.log(1 + np.exp(np.where(is_positive, -margins, margins))).mean()
        expected.append(pytest.approx((num_trees, auc, log_loss)))
    assert rows(curve_df) == expected


def test_model_round_trips_through_store(spark, store, member):
    members = [
        member._replace(knots=[Knot(0.1 + 0.2, 1 / 3)]),
        member._replace(knots=[]),
    ]
    model = RiskModel(members, {"kind": ["", "x"]})
    reloaded = RiskModel.from_table(store.replace("model", model.to_table(spark)))
    assert reloaded == model
    assert (
        reloaded.fingerprint == model.fingerprint != RiskModel(members[:1]).fingerprint
    )


def test_oversized_model_is_rejected(spark, member, monkeypatch):
    monkeypatch.setattr(model_format, "MAX_MEMBER_BYTES", 100)
    with pytest.raises(ValueError, match="larger than"):
        RiskModel.from_table(RiskModel([member]).to_table(spark))


@pytest.fixture(scope="module")
def planted(spark):
    """Generate data whose risk is high if ``x`` or ``kind`` is null, else increases with ``x``."""
    return (
        spark.range(6000)
        .selectExpr(
            "id",
            "nullif(pmod(hash(id, 1), 6), 5) AS x",
            "if(id % 7 = 0, NULL, chr(97 + pmod(hash(id, 2), 3))) AS kind",
            "string(NULL) AS all_null",
        )
        .withColumn(
            "risk", expr("double(if(x IS NULL OR kind IS NULL, 0.9, 0.1 + x / 10))")
        )
        .withColumn("y", expr("int(pmod(hash(id, 3), 1000) < 1000 * risk)"))
    )


@pytest.fixture(scope="module")
def rare_codes(spark):
    """Generate 30,000 rows with two 25-row codes (all positive, all negative) and ten singletons."""
    code_expr = "CASE WHEN id < 25 THEN 'risky' WHEN id < 50 THEN 'safe' WHEN id < 60 THEN string(id)"
    label_expr = "if(id < 50, int(id < 25), int(id % 2)) AS y"
    return spark.range(30_000).selectExpr(
        "id", f"{code_expr} ELSE 'usual' END AS code", label_expr
    )
