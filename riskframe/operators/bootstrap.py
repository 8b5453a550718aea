"""Bootstrap confidence intervals without replicating rows for each resample.

Resampling ``n`` labels with ``k`` positives gives Binomial(n, k / n) positives, so bootstrap rates
can be drawn exactly from two counts after a single aggregation. Each group uses its own random
generator, seeded by its key, so results do not depend on partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskframe.operators.joins import Lookup
from riskframe.operators.metrics import DECISION_THRESHOLD
from riskframe.operators.ordering import with_rank
from riskframe.operators.reshape import aggregate_by_each_column
from riskframe.operators.splits import SEED

_INTERVAL_SCHEMA = "ci_low double, ci_high double"
_DIFFERENCE_SCHEMA = f"dimension string, category_a string, category_b string, difference double, {_INTERVAL_SCHEMA}"
_BLOCK_SIZE = 128
_ROWS_PER_CHUNK = 10_000
_METRICS = ("precision", "recall", "brier")


def bootstrap_rate_intervals(
    df: DataFrame,
    label: str,
    group_cols: Sequence[str],
    n_resamples: int = 4000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return each group's ``rate`` with a bias-corrected and accelerated interval (Efron, 1987)."""

    @arrow_udf(_INTERVAL_SCHEMA)
    def compute_intervals(groups: pa.Array) -> pa.Array:
        intervals = [
            _bca_interval(group, n_resamples, confidence, seed)
            for group in groups.to_pylist()
        ]
        return _intervals_to_struct(intervals)

    return (
        df.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(*_count_aggregates(label))
        .withColumn("interval", compute_intervals(_group_struct(group_cols)))
        .selectExpr(
            *group_cols, "row_count", "positives / row_count AS rate", "interval.*"
        )
    )


def rate_differences(
    df: DataFrame,
    label: str,
    dimensions: Sequence[str],
    n_resamples: int = 4000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return percentile intervals for rate differences between the categories of each dimension.

    Pairs are formed after aggregation, not from input rows. Categories are compared in blocks,
    so each is resampled once per block pair and the quantile computation is vectorised.
    """

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_pair in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            yield from _compute_block_differences(
                *block_pair.to_pylist()[0].values(), n_resamples, confidence, seed
            )

    counts_df = aggregate_by_each_column(
        df, dimensions, _count_aggregates(label), "dimension", inputs=[label]
    )
    ranked_df = with_rank(
        counts_df.filter("category IS NOT NULL"), ["dimension"], ["category"], "rank"
    )
    group = _group_struct(["dimension", "category"]).alias("group")
    block_entries = sort_array(collect_list(struct("rank", "category", group)))
    blocks = Lookup.of(
        ranked_df.groupBy("dimension", expr(f"rank div {_BLOCK_SIZE}")).agg(
            block_entries
        )
    )
    right_blocks = blocks.narrowed(
        lambda table: table.toDF("dimension", "block_b", "b")
    )
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        right_blocks.join(
            blocks.table.toDF("dimension", "block_a", "a"), ["dimension"], "inner"
        )
        .filter("block_a <= block_b")
        .repartition(n_partitions, "block_a", "block_b")
        .select("dimension", "a", "b")
        .mapInArrow(compare_blocks, _DIFFERENCE_SCHEMA)
        .withColumn("differs", expr("ci_low > 0 OR ci_high < 0"))
    )


def metric_intervals(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int = 400,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return percentile intervals for the precision, recall and Brier score of a scored table.

    Squared errors cannot be reduced to counts, so this uses a Poisson bootstrap: each row gets a
    Poisson(1) weight in each resample. Duplicate rows are aggregated, each group is
    hash-partitioned into chunks by value, and each chunk emits partial sums per metric and
    resample. Resample 0 is the original data.
    """
    chunk_counts_df = scores_df.groupBy(*group_cols).agg(
        expr(f"ceil(count(*) / {_ROWS_PER_CHUNK}) AS chunks")
    )
    value_counts_df = scores_df.groupBy(*group_cols, "probability", "label").agg(
        expr("count(*) AS copies")
    )
    chunk_id = pmod(xxhash64("probability", "label"), col("chunks"))
    chunked_df = (
        Lookup.of(chunk_counts_df)
        .join(value_counts_df, group_cols, "inner")
        .withColumn("chunk", xxhash64(*group_cols, chunk_id))
    )

    def resample_chunk(chunk: pa.Table) -> pa.Table:
        sums = _compute_resampled_sums(chunk, n_resamples, seed)
        keys = chunk.select(list(group_cols)).take(
            np.zeros(len(sums["metric"]), dtype=np.int64)
        )
        return pa.table({**{name: keys[name] for name in group_cols}, **sums})

    fields = StructType.fromDDL(
        "metric string, resample bigint, total double, weight double"
    )
    schema = StructType([*(scores_df.schema[name] for name in group_cols), *fields])
    low, high = _tail_quantiles(confidence)
    return (
        chunked_df.groupBy(*group_cols, "chunk")
        .applyInArrow(resample_chunk, schema)
        .groupBy(*group_cols, "metric", "resample")
        .agg(expr("sum(total) AS total"), expr("sum(weight) AS weight"))
        .filter("weight > 0")
        .withColumn("mean", expr("total / weight"))
        .groupBy(*group_cols, "metric")
        .agg(
            expr("bigint(min_by(weight, resample)) AS row_count"),
            expr("min_by(mean, resample) AS estimate"),
            expr(f"percentile(mean, {low}D) FILTER (WHERE resample > 0) AS ci_low"),
            expr(f"percentile(mean, {high}D) FILTER (WHERE resample > 0) AS ci_high"),
        )
    )


def _count_aggregates(label: str) -> list[Column]:
    return [expr("count(*) AS row_count"), F.sum(label).alias("positives")]


def _group_struct(keys: Sequence[str]) -> Column:
    return struct(xxhash64(*keys).alias("key"), "row_count", "positives")


def _tail_quantiles(confidence: float) -> tuple[float, float]:
    return (1 - confidence) / 2, (1 + confidence) / 2


def _make_rng(seed: int, key: int) -> np.random.Generator:
    return np.random.default_rng([seed % (1 << 64), key % (1 << 64)])


def _intervals_to_struct(intervals: Sequence[Sequence[float]]) -> pa.Array:
    bounds = np.array(intervals, dtype=np.float64).reshape(-1, 2)
    return pa.StructArray.from_arrays(
        [bounds[:, 0], bounds[:, 1]], ["ci_low", "ci_high"]
    )


def _resample_rates(group: dict, n_resamples: int, seed: int) -> np.ndarray:
    row_count = group["row_count"]
    rng = _make_rng(seed, group["key"])
    return (
        rng.binomial(row_count, group["positives"] / row_count, n_resamples) / row_count
    )


def _compute_block_differences(
    dimension: str,
    block_a: list[dict],
    block_b: list[dict],
    n_resamples: int,
    confidence: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Compare each category in ``block_a`` with the categories in ``block_b`` that sort after it."""

    def compute_rates(block: list[dict]) -> np.ndarray:
        """Return one row per category: the observed rate followed by the resampled rates."""
        groups = [entry["group"] for entry in block]
        observed = [group["positives"] / group["row_count"] for group in groups]
        return np.column_stack(
            [observed, [_resample_rates(g, n_resamples, seed) for g in groups]]
        )

    rates_b = compute_rates(block_b)
    for entry_a, rates_a in zip(block_a, compute_rates(block_a)):
        start = max(0, entry_a["rank"] + 1 - block_b[0]["rank"])
        if categories_b := [entry["category"] for entry in block_b[start:]]:
            differences = rates_a - rates_b[start:]
            low, high = np.quantile(
                differences[:, 1:], _tail_quantiles(confidence), axis=1
            )
            yield pa.record_batch(
                {
                    "dimension": [dimension] * len(categories_b),
                    "category_a": [entry_a["category"]] * len(categories_b),
                    "category_b": categories_b,
                    "difference": differences[:, 0],
                    "ci_low": low,
                    "ci_high": high,
                }
            )


def _bca_interval(
    group: dict, n_resamples: int, confidence: float, seed: int
) -> Sequence[float]:
    row_count = group["row_count"]
    rate = group["positives"] / row_count
    if rate in (0, 1):
        return rate, rate
    rates = _resample_rates(group, n_resamples, seed)
    normal = NormalDist()
    # Resampled rates often equal the observed rate. Count ties as half to keep the bias centred.
    n_below = np.sum(rates < rate) + np.sum(rates == rate) / 2
    bias = normal.inv_cdf((n_below + 0.5) / (n_resamples + 1))
    acceleration = (1 - 2 * rate) / (6 * math.sqrt(row_count * rate * (1 - rate)))
    shifted_z = [bias + normal.inv_cdf(tail) for tail in _tail_quantiles(confidence)]
    return np.quantile(
        rates, [normal.cdf(bias + z / (1 - acceleration * z)) for z in shifted_z]
    )


def _draw_poisson_weights(
    counts: np.ndarray, n_resamples: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw weights of shape (distinct rows, 1 + n_resamples). Column 0 holds the observed counts."""
    # Most counts are 1, and an inverse CDF lookup is much faster than sampling Poisson(1) directly.
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    inverse_cdf = np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        float
    )
    weights = inverse_cdf[
        rng.integers(1 << 16, size=(len(counts), 1 + n_resamples), dtype="uint16")
    ]
    duplicates = np.flatnonzero(counts > 1)
    weights[duplicates] = rng.poisson(
        counts[duplicates, None], (len(duplicates), 1 + n_resamples)
    )
    weights[:, 0] = counts
    return weights


def _compute_resampled_sums(
    chunk: pa.Table, n_resamples: int, seed: int
) -> dict[str, np.ndarray]:
    """Return a chunk's weighted ``total`` and ``weight`` for each metric and resample."""
    chunk = chunk.sort_by([("probability", "ascending"), ("label", "ascending")])
    probability = chunk["probability"].to_numpy()
    label = chunk["label"].to_numpy()
    rng = _make_rng(seed, chunk["chunk"][0].as_py())
    prediction = probability > DECISION_THRESHOLD
    terms = [
        prediction * label,
        (probability - label) ** 2,
        prediction,
        label,
        np.ones(len(label)),
    ]
    sums = np.array(terms) @ _draw_poisson_weights(
        chunk["copies"].to_numpy(), n_resamples, rng
    )
    true_positives, squared_errors, *weights = sums
    return {
        "metric": np.repeat(_METRICS, 1 + n_resamples),
        "resample": np.tile(np.arange(1 + n_resamples), len(_METRICS)),
        "total": np.concatenate([true_positives, true_positives, squared_errors]),
        "weight": np.concatenate(weights),
    }
