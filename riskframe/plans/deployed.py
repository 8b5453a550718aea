"""Plans that score the current stays with the saved model, then evaluate and explain the results.

Plans that inspect individual trees use only the first ensemble member.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.features import build_feature_table
from riskframe.ml import explain
from riskframe.ml.learning_curve import learning_curve
from riskframe.ml.scoring import score
from riskframe.operators.calibration import calibration_report
from riskframe.operators.metrics import predicted_class
from riskframe.readmission import FEATURES, LABEL, STAY_KEY
from riskframe.runtime import checkpoint_to_shared_dir
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_model, read_table


def score_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the predicted readmission risk for every valid stay that the patient survived."""
    model = read_model(spark, data_dir, model_dir)
    predictions = (
        score(_read_labelled_features(spark, data_dir), model, [STAY_KEY, "label"])
        .withColumn("prediction", predicted_class().cast("double"))
        .withColumnRenamed("probability", "predicted_probability")
    )
    return TableStore(spark, output_dir).replace("stay_risks", predictions)


def saved_model_calibration_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved model before and after calibration, without refitting."""
    scores = score(
        _read_labelled_features(spark, data_dir),
        read_model(spark, data_dir, model_dir),
        ["label"],
    )
    # Round to nine decimals so that floating-point summation order does not break ties.
    stage_scores = scores.select(
        "label",
        F.round("raw_probability", 9).alias("raw"),
        F.round("probability", 9).alias("calibrated"),
    )
    return calibration_report(
        checkpoint_to_shared_dir(stage_scores).unpivot(
            "label", None, "stage", "probability"
        ),
        ["stage"],
    )


def boosting_auc_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute AUC and log loss after each boosting round, to help choose the number of trees."""
    member = read_model(spark, data_dir, model_dir).members[0]
    return learning_curve(_read_labelled_features(spark, data_dir), member, "label")


def shap_values(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute per-feature SHAP values for each stay, on the log-odds scale."""
    member = read_model(spark, data_dir, model_dir).members[0]
    return explain.shap_values(
        _read_labelled_features(spark, data_dir), member, FEATURES, [STAY_KEY]
    )


def shap_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the features by mean absolute SHAP value, on the log-odds scale."""
    member = read_model(spark, data_dir, model_dir).members[0]
    return explain.shap_importance(
        _read_labelled_features(spark, data_dir), member, FEATURES
    )


def _read_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    stays = read_table(spark, data_dir, "encounters")
    return build_feature_table(stays).withColumnRenamed(LABEL, "label")
