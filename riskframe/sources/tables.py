"""Schemas and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql_text import to_ddl
from riskframe.ml.model import MEMBER_SCHEMA, RiskModel
from riskframe.readmission import STAY_TYPES
from riskframe.sources import files
from riskframe.sources.store import TableStore

SCHEMAS = {
    "encounters": to_ddl(STAY_TYPES),
    "encounter_feed": f"feed_id bigint, batch_id bigint, recorded_at timestamp, {to_ddl(STAY_TYPES)}",
    "extract_files": "file_id bigint, file_name string, content string",
    "diagnosis_codes": "diagnosis string, long_text string, short_text string",
    "dictionary_files": "file_id bigint, file_name string, content binary",
    "drift_baseline": "column_name string, category string, row_count bigint, ratio double",
    "score_requests": "request_id bigint, sent_at timestamp, caller string, body string",
    "model_runs": "model_id bigint, family string, model_hash string, trained_at timestamp",
    "champion_records": "family string, record_json string",
    "model_scores": "model_id bigint, encounter_id bigint, probability double, label int",
    "class_scores": "model_id bigint, encounter_id bigint, probabilities array<double>, label int",
    "saved_model": MEMBER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> RiskModel:
    """Load the saved model from a training job's ``model_dir`` if given, else from ``data_dir``."""
    if model_dir:
        return RiskModel.from_table(TableStore(spark, model_dir).read("saved_model"))
    if not files.exists(spark, table_path(data_dir, "saved_model")):
        raise LookupError(f"There is no saved model in {data_dir}")
    return RiskModel.from_table(read_table(spark, data_dir, "saved_model"))


def read_champion_models(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the models referenced by the champion records, or return None if the table is missing."""
    path = table_path(data_dir, "champion_models")
    schema = f"model_hash string, max_depth int, learning_rate double, {MEMBER_SCHEMA}"
    return (
        spark.read.schema(schema).parquet(path) if files.exists(spark, path) else None
    )


def read_baseline(
    spark: SparkSession, data_dir: str, baseline_dir: str | None = None
) -> DataFrame:
    """Read the drift baseline from the store at ``baseline_dir`` if given, else from ``data_dir``."""
    if baseline_dir:
        baseline_df = TableStore(spark, baseline_dir).read("drift_baseline")
        return baseline_df.select("column_name", "category", "row_count", "ratio")
    return read_table(spark, data_dir, "drift_baseline")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table as a streaming DataFrame that picks up new files."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # With the default maxFileAge, Spark would ignore files that arrive with a timestamp over a week old.
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
