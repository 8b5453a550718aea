"""Tests that every plan with an exact result matches its independent reference SQL query."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskframe.plans.catalog import PLANS
from riskframe.sources.tables import SCHEMAS
from tests.helpers import (
    assert_df_equal,
    add_table_file,
    load,
    run_sql,
    session_settings,
)
from tests.statements import STATEMENTS

# For each table to corrupt: its deduplication key and the columns exempt from null injection.
CORRUPTION_SPECS = {
    "encounters": ("encounter_id", []),
    "encounter_feed": ("feed_id", ["batch_id", "recorded_at", "encounter_id"]),
    "score_requests": ("request_id", ["sent_at"]),
    "model_scores": (None, ["model_id", "encounter_id"]),
    "class_scores": (None, ["model_id", "encounter_id"]),
    "diagnosis_codes": (None, []),
}
HOT_VALUES = {"patient_nbr": 7, "diag_1": "V22", "model_id": 1001}


def corrupt_table(table: pa.Table, key_column, required_columns, rng) -> pa.Table:
    """Inject random nulls, hot keys, random duplicates and one heavily duplicated row."""
    if key_column:
        table = table.take(np.unique(table[key_column], return_index=True)[1])
    size = table.num_rows
    for index, name in enumerate(table.column_names):
        column = table[name]
        if name in HOT_VALUES:
            column = pc.if_else(rng.random(size) < 1 / 3, HOT_VALUES[name], column)
        if name not in (key_column, *required_columns):
            column = column.take(
                pa.array(np.arange(size), mask=rng.random(size) < 0.01)
            )
        table = table.set_column(index, name, column)
    row_indices = [
        np.arange(size),
        rng.integers(size, size=size // 10),
        np.full(size // 2, size // 3),
    ]
    return table.take(rng.permutation(np.concatenate(row_indices)))


@pytest.fixture(scope="module")
def damaged_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = np.random.default_rng(5)
    for name in SCHEMAS:
        table = load(tiny_dir, name)
        if name in CORRUPTION_SPECS:
            table = corrupt_table(table, *CORRUPTION_SPECS[name], rng)
        midpoint = table.num_rows // 2
        add_table_file(output_dir, name, table[:midpoint])
        add_table_file(output_dir, name, table[midpoint:])
    return str(output_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_df_equal(PLANS[name](spark, small_dir), run_sql(small_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_corrupted_and_skewed_tables(
    spark, damaged_dir, as_if_large, name
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_df_equal(
            PLANS[name](spark, damaged_dir), run_sql(damaged_dir, STATEMENTS[name])
        )
