"""Tests that multi-table writes stream rows through each task without sorting or buffering."""

from riskframe.jobs.features import split_cohorts
from tests.helpers import rows, session_settings, stages_of, make_stay, table

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_cohorts_are_split_without_a_sort(spark, store):
    stays = [
        make_stay(n, discharge_disposition_id=11 if n % 2 else 1) for n in range(40)
    ]
    with stages_of(spark) as stages:
        alive_df, deceased_df = split_cohorts(table(spark, "encounters", stays), store)
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    assert rows(alive_df, "encounter_id") == [(n,) for n in range(0, 40, 2)]
    assert rows(deceased_df, "encounter_id") == [(n,) for n in range(1, 40, 2)]
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_user_configured_concurrent_writer_limit_is_preserved(spark, store):
    with session_settings(spark, {OPEN_FILES_SETTING: "3"}):
        store.replace("t", spark.range(4).selectExpr("id", "id % 2 AS part"), ["part"])
        assert spark.conf.get(OPEN_FILES_SETTING) == "3"
