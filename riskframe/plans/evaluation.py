"""Plans that evaluate logged model runs from their scores and select champion models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by

from riskframe.jobs.registry import Registry
from riskframe.operators import champion, metrics
from riskframe.operators.bootstrap import metric_intervals
from riskframe.operators.splits import SEED
from riskframe.readmission import DEMOGRAPHICS, STAY_KEY
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_table

_RUN_KEY = ["model_id"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each run."""
    return metrics.classification_metrics(_read_valid_scores(spark, data_dir), _RUN_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each run."""
    return metrics.roc_auc(_read_valid_scores(spark, data_dir), _RUN_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall across decision thresholds."""
    return metrics.threshold_sweep(_read_valid_scores(spark, data_dir), _RUN_KEY)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Brier score and its skill score relative to predicting the base rate."""
    return metrics.brier_score(_read_valid_scores(spark, data_dir), _RUN_KEY)


def metrics_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by race, gender and age group to assess fairness."""
    stays = read_table(spark, data_dir, "encounters")
    return metrics.metrics_by_subgroup(
        _read_valid_scores(spark, data_dir), stays, STAY_KEY, DEMOGRAPHICS, _RUN_KEY
    )


def bootstrap_metric_intervals(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Bootstrap 95% confidence intervals for each run's precision, recall and Brier score."""
    return metric_intervals(_read_valid_scores(spark, data_dir), _RUN_KEY, seed=seed)


def champion_decisions(
    spark: SparkSession, data_dir: str, metric: str = "precision"
) -> DataFrame:
    """Compare each run independently with its family's champion, without updating the registry."""
    champion_records = read_table(spark, data_dir, "champion_records")
    return champion.judge_runs(
        _compute_run_metrics(spark, data_dir), champion_records, metric
    ).selectExpr(
        "model_id",
        "family",
        f"{metric} AS challenger_{metric}",
        f"champion_metric AS champion_{metric}",
        "decision",
        "winner_hash",
    )


def champion_registry_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str = "precision",
) -> DataFrame:
    """Evaluate each family's runs for promotion in order, and store the final champion."""
    registry = Registry(
        TableStore(spark, output_dir), read_table(spark, data_dir, "champion_records")
    )
    registry.apply(_compute_run_metrics(spark, data_dir), metric)
    promotion_summary = (
        registry.history()
        .filter("promoted")
        .groupBy("family")
        .agg(
            max_by("model_id", metric).alias("model_id"),
            expr("count(*) AS promotions"),
        )
    )
    current_champions = champion.read_champions(registry.records(), metric)
    current_champions = current_champions.toDF("family", "model_hash", metric)
    return current_champions.join(promotion_summary, "family", "left").fillna(
        0, subset=["promotions"]
    )


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs within a family, using only the stays that both have scored."""
    runs = read_table(spark, data_dir, "model_runs")
    pairs = champion.compare_on_shared_rows(
        runs, _read_valid_scores(spark, data_dir), STAY_KEY
    )
    return pairs.withColumnRenamed("shared_keys", "shared_stays")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def _compute_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "model_runs")
    return champion.measure_runs(runs, _read_valid_scores(spark, data_dir))
