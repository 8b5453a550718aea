"""Tests that task size in training jobs remains bounded as the number of stays grows."""

import re

import pytest
from pyspark.sql.functions import col, expr
from riskframe.operators.history import with_prior_count
from riskframe.operators.splits import with_train_test_split
from tests.helpers import physical_plan, rows, session_settings, make_stay, table

STAY_COUNT = 6000
ROWS_PER_TASK = 500
SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# Spark assumes a 4 MB open cost per file, so this many small files fill a 16 MB split.
FILES_PER_TASK = 4


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    # The stays and the diagnosis code entry are synthetic.
    output_dir = tmp_path_factory.mktemp("stays")
    overrides = {
        "encounter_id": col("id"),
        "patient_nbr": expr("id DIV 3"),
        "number_inpatient": expr("id % 4"),
        "readmitted": expr("if(id % 4 > 1, '<30', 'NO')"),
    }
    stays_df = spark.range(0, STAY_COUNT, 1, 2).crossJoin(
        table(spark, "encounters", [make_stay(0)])
    )
    stays_df.withColumns(overrides).drop("id").write.parquet(
        f"{output_dir}/encounters.parquet"
    )
    code_entry = {"diagnosis": "87", "long_text": "Sore thumb", "short_text": "Thumb"}
    table(spark, "diagnosis_codes", [code_entry]).write.parquet(
        f"{output_dir}/diagnosis_codes.parquet"
    )
    return str(output_dir)


@pytest.fixture
def few_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "riskframe.taskRows": str(ROWS_PER_TASK),
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def full_splits(spark, few_partitions):
    """Simulate a large table scan, where Spark does not shrink input splits to use idle cores."""
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


def find_feature_stage(stages):
    """Return the stage that reads all stays from the shuffle and writes their features."""
    [stage] = (
        s for s in stages if s.shuffleReadRecords() == s.outputRecords() == STAY_COUNT
    )
    return stage


def find_training_scans(spark, stages):
    """Return the stages that scan the full stored training set."""
    train_count = (
        with_train_test_split(spark.range(STAY_COUNT), "id")
        .filter("side = 'train'")
        .count()
    )
    return [stage for stage in stages if stage.inputRecords() == train_count]


@pytest.mark.parametrize("who", ["id DIV 3", "if(id % 2 = 0, -1, nullif(id % 701, 1))"])
def test_partition_sizing_preserves_counts_without_extra_shuffle(
    spark, as_if_large, few_partitions, who
):
    events_df = (
        spark.range(STAY_COUNT).union(spark.range(100)).withColumn("who", expr(who))
    )
    with session_settings(spark, {"riskframe.taskRows": str(STAY_COUNT)}):
        baseline_df = with_prior_count(events_df, "who", "id", "prior")
    repartitioned_df = with_prior_count(events_df, "who", "id", "prior")
    wide_df = with_prior_count(
        events_df.withColumn("note", col("id") * 2), "who", "id", "prior"
    )
    main_branch_plan = physical_plan(wide_df).split("Union")[0]
    assert len(re.findall(r"\bExchange\b", main_branch_plan)) == 1
    assert max(repartitioned_df.rdd.glom().map(len).collect()) < 3 * ROWS_PER_TASK
    assert rows(repartitioned_df) == rows(baseline_df)
