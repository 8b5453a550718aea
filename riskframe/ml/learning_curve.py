"""Compute exact AUC and log loss after each tree to help choose the number of trees.

Each row has one margin per tree count. To avoid shuffling a record per row and tree, each batch
sorts its margins, aggregates ties and emits one sorted run per tree count and slice (margin range).
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr
from pyspark.sql.types import StructType

from riskframe.ml.batches import FeatureBatch, map_batches
from riskframe.ml.model import Member, get_split_features
from riskframe.operators.metrics import auc_from_slices
from riskframe.operators.ordering import SLICE_COLUMN
from riskframe.runtime import checkpoint_to_shared_dir

# Round margins to this many decimals so that equal leaf sums tie despite floating-point error.
_DECIMALS = 9

_SAMPLES_PER_SLICE = 32
_BORDERS_PER_PASS = 4_000_000
_SLICE_KEY_SCHEMA = f"tree_count int, {SLICE_COLUMN} int"
_SORTED_RUN_SCHEMA = f"{_SLICE_KEY_SCHEMA}, margins array<double>, scored array<int>, positives array<int>"
_SLICE_SUMMARY_SCHEMA = (
    f"{_SLICE_KEY_SCHEMA}, positives bigint, negatives bigint, wins double, loss double"
)


def learning_curve(
    df: DataFrame, member: Member, label: str, rows_per_slice: int = 1_000_000
) -> DataFrame:
    """Return ``auc`` and ``log_loss`` of the member's first ``tree_count`` trees, for each count."""
    input_df = checkpoint_to_shared_dir(df.select(label, *get_split_features([member])))
    total = input_df.count()
    all_tree_counts = range(1, len(member.trees) + 1)
    n_slices = max(1, math.ceil(total / rows_per_slice))
    # Slice size stays fixed as the data grows, so each pass processes fewer trees instead.
    trees_per_pass = max(1, _BORDERS_PER_PASS // n_slices)

    def compute_slice_summaries(tree_counts: range) -> DataFrame:
        boundaries = _sample_slice_boundaries(
            input_df, member, label, tree_counts, n_slices, total
        )
        runs_df = _build_sorted_runs(input_df, member, label, boundaries)
        return runs_df.groupBy("tree_count", SLICE_COLUMN).applyInArrow(
            _summarise_slice, _SLICE_SUMMARY_SCHEMA
        )

    passes = [
        all_tree_counts[start : start + trees_per_pass]
        for start in range(0, len(all_tree_counts), trees_per_pass)
    ]
    summaries_df = reduce(
        DataFrame.union,
        (
            checkpoint_to_shared_dir(compute_slice_summaries(counts))
            for counts in passes or [all_tree_counts]
        ),
    )
    log_loss = expr("sum(loss) / sum(positives + negatives) AS log_loss")
    return auc_from_slices(summaries_df, ["tree_count"], [log_loss]).select(
        "tree_count", "auc", "log_loss"
    )


def _sample_slice_boundaries(
    df: DataFrame,
    member: Member,
    label: str,
    tree_counts: range,
    n_slices: int,
    total: int,
) -> dict[int, np.ndarray]:
    """Estimate the margin boundaries of equal-sized slices from a sample, for each tree count."""
    empty_boundaries = dict.fromkeys(tree_counts, np.empty(0))
    if n_slices == 1:
        return empty_boundaries
    sample_df = df.sample(min(1.0, _SAMPLES_PER_SLICE * n_slices / total), seed=0)
    quantile_levels = ", ".join(f"{k / n_slices}D" for k in range(1, n_slices))
    quantiles_df = (
        _build_sorted_runs(sample_df, member, label, empty_boundaries)
        .select("tree_count", explode("margins").alias("margin"))
        .groupBy("tree_count")
        .agg(
            expr(
                f"percentile_approx(margin, array({quantile_levels}), {10 * n_slices}) AS borders"
            )
        )
    )
    return empty_boundaries | {
        tree_count: np.array(boundaries)
        for tree_count, boundaries in quantiles_df.collect()
    }


def _build_sorted_runs(
    df: DataFrame, member: Member, label: str, boundaries: dict[int, np.ndarray]
) -> DataFrame:
    def build_batch_runs(
        passthrough_columns: list[pa.Array], batch: FeatureBatch
    ) -> list[pa.Array]:
        is_positive = passthrough_columns[0].to_numpy() == 1
        margins = np.full(batch.size, member.base_margin, dtype=np.float64)
        runs = []
        for tree_count, tree in enumerate(member.trees[: max(boundaries)], start=1):
            margins += batch.leaf_values(tree)
            if tree_count not in boundaries:
                continue
            unique_margins, inverse_indices, row_counts = np.unique(
                margins.round(_DECIMALS), return_inverse=True, return_counts=True
            )
            positives = np.bincount(
                inverse_indices[is_positive], minlength=len(unique_margins)
            )
            slice_ids = np.searchsorted(boundaries[tree_count], unique_margins)
            unique_slice_ids, slice_starts = np.unique(slice_ids, return_index=True)
            offsets = np.append(slice_starts, len(unique_margins))
            run_columns = (
                unique_margins,
                row_counts.astype(np.int32),
                positives.astype(np.int32),
            )
            runs.append(
                [
                    pa.array(np.full(len(unique_slice_ids), tree_count), pa.int32()),
                    pa.array(unique_slice_ids, pa.int32()),
                    *(
                        pa.ListArray.from_arrays(offsets, values)
                        for values in run_columns
                    ),
                ]
            )
        return [pa.concat_arrays(column) for column in zip(*runs)]

    return map_batches(
        df, [member], [label], build_batch_runs, StructType.fromDDL(_SORTED_RUN_SCHEMA)
    )


def _summarise_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one slice's runs with a single sort and yield its partial AUC and loss aggregates."""
    runs = pa.concat_batches(list(batches))
    margins, inverse_indices = np.unique(runs["margins"].flatten(), return_inverse=True)
    row_counts = np.bincount(inverse_indices, runs["scored"].flatten())
    positives = np.bincount(inverse_indices, runs["positives"].flatten())
    negatives = row_counts - positives
    losses = positives * np.logaddexp(0, -margins) + negatives * np.logaddexp(
        0, margins
    )
    yield pa.record_batch(
        {
            "tree_count": runs["tree_count"][:1],
            SLICE_COLUMN: runs[SLICE_COLUMN][:1],
            "positives": [int(positives.sum())],
            "negatives": [int(negatives.sum())],
            "wins": [np.sum(positives * (np.cumsum(negatives) - negatives / 2))],
            "loss": [losses.sum()],
        }
    )
