"""Vectorised tree evaluation over the Arrow batches of a DataFrame.

An ensemble with thousands of nodes is too large for the JVM to compile as one SQL expression.
With Arrow batches, query planning cost is independent of the model and there is no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from riskframe.functions.sql_text import quoted
from riskframe.ml.model import Member, Node, Tree, get_split_features


class FeatureBatch:
    """The feature columns of a batch of rows."""

    def __init__(self, columns: dict[str, pa.Array], size: int):
        self.size = size
        self._numbers: dict[str, np.ndarray] = {}
        self._texts: dict[str, tuple[np.ndarray, dict[str, int]]] = {}
        for name, column in columns.items():
            if pa.types.is_floating(column.type):
                self._numbers[name] = column.to_numpy(zero_copy_only=False)
            else:
                encoded = column.dictionary_encode()
                categories = encoded.dictionary.to_numpy(zero_copy_only=False)
                codes = (
                    encoded.indices.fill_null(len(categories))
                    .to_numpy()
                    .astype(np.intp)
                )
                self._texts[name] = codes, {
                    value: code for code, value in enumerate(categories)
                }

    def goes_left(self, split: Node) -> np.ndarray:
        """Return a mask of the rows that go left. Numeric nulls are NaN and compare false."""
        if split.feature in self._numbers:
            return self._numbers[split.feature] < np.float64(split.threshold)
        codes, code_map = self._texts[split.feature]
        is_left = np.zeros(len(code_map) + 1, dtype=bool)
        is_left[
            [code_map[value] for value in split.categories or () if value in code_map]
        ] = True
        return is_left.take(codes)

    def leaf_values(self, tree: Tree) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        index_type = np.min_scalar_type(-len(tree)).type

        def find_leaf_indices(node_index: int) -> np.ndarray:
            node = tree[node_index]
            if node.feature is None:
                return index_type(node_index)
            right = find_leaf_indices(node.right_node)
            return right + self.goes_left(node) * (
                find_leaf_indices(node.left_node) - right
            )

        return np.array([node.leaf_value or 0.0 for node in tree]).take(
            find_leaf_indices(0)
        )

    def margins(self, member: Member) -> np.ndarray:
        """Return the ensemble member's log-odds for each row."""
        margins = np.full(self.size, member.base_margin, dtype=np.float64)
        for tree in member.trees:
            margins += self.leaf_values(tree)
        return margins


def map_batches(
    df: DataFrame,
    members: Sequence[Member],
    keep_cols: Sequence[str],
    batch_fn: Callable[[list[pa.Array], FeatureBatch], Sequence],
    schema: StructType,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch's ``keep_cols`` and features; output follows ``schema``."""
    feature_types = dict(df.select(*map(quoted, get_split_features(members))).dtypes)
    feature_offset = len(keep_cols)
    output_cols = schema.fieldNames()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = FeatureBatch(
                dict(zip(feature_types, batch.columns[feature_offset:])), batch.num_rows
            )
            yield pa.record_batch(
                list(batch_fn(batch.columns[:feature_offset], features)),
                names=output_cols,
            )

    feature_exprs = [
        f"cast({quoted(name)} AS {'string' if dtype == 'string' else 'double'}) AS _input_{i}"
        for i, (name, dtype) in enumerate(feature_types.items())
    ]
    return df.selectExpr(*map(quoted, keep_cols), *feature_exprs).mapInArrow(
        process_batches, schema
    )


def with_model_columns(
    df: DataFrame,
    members: Sequence[Member],
    keep_cols: Sequence[str],
    output_cols: Sequence[str],
    compute_fn: Callable[[FeatureBatch], Sequence[np.ndarray]],
) -> DataFrame:
    """Return ``keep_cols`` followed by double columns computed from each row's features."""
    schema = StructType(
        [
            *(df.schema[name] for name in keep_cols),
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )
    return map_batches(
        df,
        members,
        keep_cols,
        lambda columns, batch: [*columns, *compute_fn(batch)],
        schema,
    )
