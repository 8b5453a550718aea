"""Plans for the feature table, its individual transformations, and model evaluation splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.functions.flags import differs_from
from riskframe.jobs import features
from riskframe.jobs.feature_refresh import CurrentFeatures
from riskframe.operators import encoding, splits
from riskframe.operators.history import with_prior_count
from riskframe.plans.inputs import read_features, read_stays
from riskframe.readmission import (
    CATEGORICAL_FEATURES,
    DIAGNOSES,
    FEATURES,
    LABEL,
    MEDICINE_COUNT,
    MINI_FEATURES,
    PATIENT_KEY,
    PRIOR_STAYS,
    STAY_KEY,
    UNKNOWN,
    readmission_label,
    expired,
)
from riskframe.runtime import checkpoint_to_shared_dir
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_table


def feature_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    stays_dir: str | None = None,
) -> DataFrame:
    """Write the features and label of every valid stay that the patient survived."""
    stays = read_stays(spark, data_dir, stays_dir)
    return features.publish_features(stays, TableStore(spark, output_dir), strict)


def feature_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored stays and refresh their feature table for training."""
    export = read_table(spark, data_dir, "encounters")
    current_features = CurrentFeatures.open(export, TableStore(spark, output_dir))
    current_features.apply(read_table(spark, data_dir, "encounter_feed"))
    return current_features.read()


def select_mini_features(
    spark: SparkSession, data_dir: str, stays_dir: str | None = None
) -> DataFrame:
    """Select the mini model's seven features and the label for each row of the feature table."""
    featurized_stays = features.featurize_and_validate_rows(
        read_stays(spark, data_dir, stays_dir)
    )
    eligible_stays = featurized_stays.filter(col("is_sound") & ~expired())
    return eligible_stays.select(STAY_KEY, *MINI_FEATURES, LABEL).distinct()


def cohort_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the alive and expired cohorts to separate tables, and return each row's cohort."""
    stays = read_table(spark, data_dir, "encounters")
    alive_stays, expired_stays = features.split_cohorts(
        stays, TableStore(spark, output_dir)
    )
    cohorts = alive_stays.withColumn("cohort", lit("alive")).unionByName(
        expired_stays.withColumn("cohort", lit("expired"))
    )
    return cohorts.select(STAY_KEY, PATIENT_KEY, "cohort", LABEL)


def weight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert weight ranges to midpoints and a presence flag."""
    stays = read_table(spark, data_dir, "encounters")
    return features.with_weight_features(stays.select(STAY_KEY, "weight"))


def filter_known(
    spark: SparkSession, data_dir: str, column: str = "weight"
) -> DataFrame:
    """Filter out stays in which a sparsely populated column is marked as unknown."""
    return read_table(spark, data_dir, "encounters").filter(
        differs_from(column, UNKNOWN)
    )


def medication_flags(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Derive medication usage flags and their total; raise on invalid values if ``strict``."""
    flagged_stays = features.with_medication_flags(
        read_table(spark, data_dir, "encounters"), strict
    )
    return flagged_stays.select(
        STAY_KEY, *features.USAGE_FLAG_COLUMNS, MEDICINE_COUNT, "invalid_values"
    )


def prior_stay_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patient's prior stays for each stay."""
    stays = read_table(spark, data_dir, "encounters").select(STAY_KEY, PATIENT_KEY)
    return with_prior_count(stays, PATIENT_KEY, STAY_KEY, PRIOR_STAYS)


def noise_feature(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Add a reproducible uniform noise feature to each survivor stay."""
    return splits.with_noise_feature(
        _read_survivor_stays(spark, data_dir, readmission_label().alias(LABEL)),
        STAY_KEY,
        seed,
    )


def unknown_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map feed diagnosis codes to ``UNK`` if they are absent from the same column of the export."""
    feed = read_table(spark, data_dir, "encounter_feed")
    messages = feed.select("feed_id", STAY_KEY, *DIAGNOSES).distinct()
    return encoding.replace_unseen(
        messages, read_table(spark, data_dir, "encounters"), DIAGNOSES
    )


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an ordinal encoding of the categorical features and save it for use on other tables."""
    stays = _read_survivor_stays(spark, data_dir, *CATEGORICAL_FEATURES)
    category_codes = encoding.fit_encoding(stays, CATEGORICAL_FEATURES)
    store = TableStore(spark, output_dir)
    return store.replace(
        "category_encoding", category_codes.withColumnRenamed("row_count", "stays")
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, stays_dir: str | None = None
) -> DataFrame:
    """Return a numeric feature vector and the label for each row of the feature table."""
    feature_table = checkpoint_to_shared_dir(read_features(spark, data_dir, stays_dir))
    category_codes = encoding.fit_encoding(feature_table, CATEGORICAL_FEATURES)
    encoded_features = encoding.apply_encoding(
        feature_table, category_codes, CATEGORICAL_FEATURES
    )
    return encoding.assemble(encoded_features, FEATURES).selectExpr(
        STAY_KEY, "features", f"{LABEL} AS label"
    )


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Hold out a reproducible random third of the survivor stays as the test set."""
    stays = _read_survivor_stays(spark, data_dir, readmission_label().alias("label"))
    return splits.with_train_test_split(stays, STAY_KEY, seed=seed)


def patient_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Hold out a random third of the patients, so that no patient is in both train and test."""
    return splits.with_train_test_split(
        _read_survivor_stays(spark, data_dir, PATIENT_KEY).dropna(),
        PATIENT_KEY,
        seed=seed,
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = splits.FOLDS
) -> DataFrame:
    """Assign the survivor stays to folds stratified by label."""
    stays = _read_survivor_stays(spark, data_dir, readmission_label().alias("label"))
    return splits.with_fold(stays, STAY_KEY, "label", folds)


def _read_survivor_stays(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    stays = read_table(spark, data_dir, "encounters")
    return stays.filter(~expired()).select(STAY_KEY, *columns).distinct()
