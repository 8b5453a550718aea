"""Read plan inputs from the export in the data directory or from an upstream job's output."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.feature_refresh import CurrentFeatures
from riskframe.jobs.features import FEATURE_TABLE_COLUMNS, build_feature_table
from riskframe.jobs.ingest import read_stored_stays
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_table


def read_stays(
    spark: SparkSession, data_dir: str, stays_dir: str | None = None
) -> DataFrame:
    """Read the stays stored in ``stays_dir`` if given, otherwise the ``encounters`` table."""
    if stays_dir:
        return read_stored_stays(TableStore(spark, stays_dir))
    return read_table(spark, data_dir, "encounters")


def read_features(
    spark: SparkSession, data_dir: str, stays_dir: str | None = None
) -> DataFrame:
    """Read the feature table in ``stays_dir`` if up to date, otherwise build it from the stays."""
    if (
        stays_dir
        and (
            current_features := CurrentFeatures(TableStore(spark, stays_dir))
        ).is_current()
    ):
        return current_features.read().select(*FEATURE_TABLE_COLUMNS)
    return build_feature_table(read_stays(spark, data_dir, stays_dir))
