"""Deterministic random assignments, independent of row order and partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, floor, row_number, shiftright, struct, when

from riskframe.functions.numeric import keyed_uniform

# The default holdout is a third of the rows, sampled with this seed. Calibration uses five folds.
TEST_FRACTION = 0.33
SEED = 42
FOLDS = 5

_BUCKET_BITS = 20


def with_train_test_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side`` (``test`` or ``train``) without a shuffle. Equal keys get the same split."""
    is_test = keyed_uniform(key, seed, "holdout") < test_fraction
    return df.withColumn("side", when(is_test, "test").otherwise("train"))


def with_fold(
    df: DataFrame, key: str, label: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``fold``, assigning each label's rows round-robin in random order.

    ``key`` must be a unique integer. To avoid sending a whole label to one task, each bucket of
    2^20 consecutive keys is assigned independently, starting at a random fold. Within a bucket,
    fold sizes differ by at most one row per label.
    """
    bucket = shiftright(col(key).cast("bigint"), _BUCKET_BITS)
    window = Window.partitionBy(label, bucket).orderBy(
        keyed_uniform(key, seed, "fold"), key
    )
    offset = floor(keyed_uniform(struct(label, bucket), seed, "first fold") * folds)
    return df.withColumn(
        "fold", ((offset + row_number().over(window)) % folds).cast("int")
    )


def with_noise_feature(
    df: DataFrame, key: str, seed: int = SEED, name: str = "noise"
) -> DataFrame:
    """Add a uniform random feature in [0, 1) as a baseline for feature importance."""
    return df.withColumn(name, keyed_uniform(key, seed, "noise"))
