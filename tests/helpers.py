"""Helpers for building test DataFrames and comparing results. All rows built here are synthetic."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.readmission import MEDICINES, RECORDED_FEATURES
from riskframe.runtime import create_small_df
from riskframe.sources.tables import SCHEMAS

START = datetime(2025, 1, 6, tzinfo=UTC)

VALID_STAY = {
    "patient_nbr": 1,
    "race": "Other",
    "gender": "Male",
    "age": "[60-70)",
    "weight": "?",
    "admission_type_id": 2,
    "discharge_disposition_id": 1,
    "admission_source_id": 4,
    "time_in_hospital": 5,
    "num_lab_procedures": 30,
    "num_procedures": 1,
    "num_medications": 12,
    "number_outpatient": 0,
    "number_emergency": 0,
    "number_inpatient": 1,
    "diag_1": "87",
    "diag_2": "V22",
    "diag_3": "613.02",
    "number_diagnoses": 6,
    **dict.fromkeys(MEDICINES, "No"),
    "readmitted": "NO",
}


def make_stay(encounter_id, **overrides):
    return {"encounter_id": encounter_id, **VALID_STAY, **overrides}


def make_message(feed_id, encounter_id, hour=0, batch_id=1, **overrides):
    metadata = {
        "feed_id": feed_id,
        "batch_id": batch_id,
        "recorded_at": START + timedelta(hours=hour),
    }
    return {**metadata, **make_stay(encounter_id, **overrides)}


def make_request(request_id, hour=0, **overrides):
    features = {name: VALID_STAY[name] for name in RECORDED_FEATURES}
    body = {
        **features,
        "number_of_diabetes_medications": 0,
        "prior_readmissions": 0,
        **overrides,
    }
    sent_at = START + timedelta(hours=hour)
    return {"request_id": request_id, "sent_at": sent_at, "body": json.dumps(body)}


def table(spark, name, records):
    """Create a DataFrame from records using the schema of the input table ``name``."""
    return create_small_df(spark, records, SCHEMAS[name])


def make_df(spark, schema, tuples):
    """Create a DataFrame from tuples. Only flat schemas are supported."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_small_df(
        spark, [dict(zip(column_names, values)) for values in tuples], schema
    )


def add_table_file(data_dir, name, arrow_table: pa.Table) -> Path:
    """Add a Parquet file to a table in ``data_dir`` and return the file's path."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores files with a leading underscore, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_incoming")
    return (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def load(data_dir, name) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(data_dir, statement) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(connection.sql(statement))


def rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_df_equal(df, expected: pa.Table):
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stages_of(spark):
    """Yield a list that is populated on exit with metrics for the stages that ran in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    tracked_ids = (
        stage_id for stage_id in stage_ids if sc.statusTracker().getStageInfo(stage_id)
    )
    attempts = map(jvm_sc.statusStore().lastStageAttempt, tracked_ids)
    stages += [stage for stage in attempts if stage.numCompleteTasks()]


def _get_column_types(arrow_table):
    return [(field.name, field.type.id) for field in arrow_table.schema]


def _to_sorted_tuples(arrow_table):
    float_mask = [pa.types.is_floating(field.type) for field in arrow_table.schema]

    def sort_key(row):
        exact_keys = [
            _null_safe_sort_key(value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        return exact_keys, [
            _null_safe_sort_key(value)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=sort_key
    )


def _null_safe_sort_key(value):
    if isinstance(value, list):
        return False, [_null_safe_sort_key(element) for element in value]
    return value is None, value


def _close(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
