"""Classification metrics of a scored table, for any model and any grouping.

A scored table has a ``probability`` of the positive class and a ``label`` of 0 or 1. Logged
scores should go through :func:`filter_valid_scores` first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskframe.functions.numeric import count_edges_below
from riskframe.operators.ordering import SLICE_COLUMN, with_range_slice, sum_before
from riskframe.operators.reshape import aggregate_by_each_column

# A probability strictly above this predicts the positive class.
DECISION_THRESHOLD = 0.5

CONFUSION = ("tn", "fp", "fn", "tp")
SQUARED_ERROR = "(probability - label) * (probability - label)"


def is_valid_score() -> Column:
    """Check that the probability is in [0, 1] and the label is 0 or 1, with SQL null semantics."""
    return expr("probability BETWEEN 0 AND 1 AND label IN (0, 1)")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or out-of-range probability, or a label other than 0 or 1."""
    return scores.filter(is_valid_score())


def predicted_class(probability: str = "probability") -> Column:
    """Return 1 where the probability is above the decision threshold, else 0."""
    return (col(probability) > DECISION_THRESHOLD).cast("int")


def confusion_counts(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        expr(f"count_if(label = 0 AND probability <= {threshold}D) AS tn"),
        expr(f"count_if(label = 0 AND probability > {threshold}D) AS fp"),
        expr(f"count_if(label = 1 AND probability <= {threshold}D) AS fn"),
        expr(f"count_if(label = 1 AND probability > {threshold}D) AS tp"),
    ]


def with_precision_recall(confusion: DataFrame) -> DataFrame:
    """Add ``precision`` and ``recall`` to confusion counts; each is 0 on a zero denominator."""
    return confusion.selectExpr(
        "*",
        "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
        "coalesce(try_divide(tp, tp + fn), 0D) AS recall",
    )


def classification_metrics(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the ``scored`` row count, confusion matrix, precision and recall."""
    counts = scores.groupBy(*by).agg(
        expr("count(*) AS scored"), *confusion_counts(threshold)
    )
    return with_precision_recall(counts)


def brier_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Brier score and its ``skill`` relative to always predicting the base rate."""
    return (
        scores.groupBy(*by)
        .agg(
            expr("count(*) AS scored"),
            expr(f"avg({SQUARED_ERROR}) AS brier"),
            expr("avg(label) AS positive_rate"),
        )
        .selectExpr(
            "*", "1 - try_divide(brier, positive_rate * (1 - positive_rate)) AS skill"
        )
    )


def count_by_probability(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``scored`` rows and ``positives`` for each distinct probability."""
    return scores.groupBy(*by, "probability").agg(
        expr("count(*) AS scored"), expr("sum(label) AS positives")
    )


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if a class is absent."""
    score_counts = with_range_slice(
        count_by_probability(scores, by), by, ["probability"]
    )
    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy("probability")
    slice_totals = (
        score_counts.withColumn("negatives", expr("scored - positives"))
        .withColumn(
            "beaten", sum_before("negatives", slice_window) + col("negatives") / 2
        )
        .groupBy(*by, SLICE_COLUMN)
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            expr("sum(positives * beaten) AS wins"),
        )
    )
    return auc_from_slices(slice_totals, by)


def auc_from_slices(
    slices: DataFrame, by: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the AUC from each score slice's ``positives``, ``negatives`` and ``wins``.

    ``wins`` is the Mann-Whitney U statistic within a slice. Each positive also outranks every
    negative in lower slices. ``extra_aggs`` are additional aggregates over the slices.
    """
    negatives_below = sum_before(
        "negatives", Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    )
    pair_count_sql = "double(sum(positives)) * sum(negatives)"
    return (
        slices.withColumn("below", negatives_below.cast("double"))
        .groupBy(*by)
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            expr(f"try_divide(sum(wins + positives * below), {pair_count_sql}) AS auc"),
            *extra_aggs,
        )
    )


def threshold_sweep(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, precision and recall at thresholds 0%, 1%, ..., 100%.

    Rows are aggregated once into a histogram by the number of thresholds they exceed. The sweep
    then runs over at most 101 bins per group.
    """
    num_exceeded = count_edges_below(
        col("probability"), 100, lambda percent: percent / 100
    )
    histograms = (
        scores.groupBy(*by, num_exceeded.alias("exceeded"))
        .agg(
            expr(
                "struct(count_if(label = 0) AS neg, count_if(label = 1) AS pos) AS counts"
            )
        )
        .groupBy(*by)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(exceeded, counts))) AS histogram"
            )
        )
    )
    bin_counts = histograms.selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold_pct"
    ).selectExpr(
        *by,
        "threshold_pct",
        "coalesce(histogram[threshold_pct].neg, 0) AS neg",
        "coalesce(histogram[threshold_pct].pos, 0) AS pos",
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy("threshold_pct")
    tn = F.sum("neg").over(cumulative_window)
    fn = F.sum("pos").over(cumulative_window)
    confusion = bin_counts.select(
        *by,
        "threshold_pct",
        tn.alias("tn"),
        (F.sum("neg").over(group_window) - tn).alias("fp"),
        fn.alias("fn"),
        (F.sum("pos").over(group_window) - fn).alias("tp"),
    )
    return with_precision_recall(confusion)


def metrics_by_subgroup(
    scores: DataFrame,
    subjects: DataFrame,
    key: str,
    dimensions: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute precision, recall and calibration per category of the subjects' ``dimensions``.

    Both sides are reduced to one row per key and group before the join, so neither duplicate
    subjects nor repeatedly scored subjects can cause a join explosion.
    """
    sum_cols = ["scored", "fp", "fn", "tp", "probability", "squared_error"]
    per_subject = scores.groupBy(*by, key).agg(
        expr("count(*) AS scored"),
        *confusion_counts(),
        expr("sum(probability) AS probability"),
        expr(f"sum({SQUARED_ERROR}) AS squared_error"),
    )
    joined = per_subject.join(subjects.select(key, *dimensions).distinct(), key)
    aggregates = [expr(f"sum({name}) AS {name}") for name in sum_cols]
    groups = aggregate_by_each_column(
        joined, dimensions, aggregates, "dimension", by, inputs=sum_cols
    )
    return with_precision_recall(groups.filter("category IS NOT NULL")).selectExpr(
        *by,
        "dimension",
        "category",
        "scored",
        "precision",
        "recall",
        "probability / scored AS mean_probability",
        "(tp + fn) / scored AS positive_rate",
        "squared_error / scored AS brier",
    )
