"""Tests that intake avoids redundant scans of its input. All stays and files are synthetic."""

import pytest
from pyspark.sql.functions import expr

from riskframe.jobs.intake import run_intake
from riskframe.operators import rules
from riskframe.sources import delimited
from tests.helpers import make_df, rows, session_settings, stages_of, make_stay, table

LINE_COUNT = 2000
TYPES = {"number": "bigint", "note": "string"}


def test_history_is_scanned_once_for_values_and_once_for_rules(spark, store, tmp_path):
    overrides = {
        "encounter_id": expr("nullif(id DIV 2, 0)"),
        "race": expr("if(id < 2, 'B', 'A')"),
    }
    stays_df = spark.range(0, LINE_COUNT, 1, 2).crossJoin(
        table(spark, "encounters", [make_stay(0)])
    )
    history_df = store.replace("history", stays_df.withColumns(overrides))
    (tmp_path / "new.csv").write_text("encounter_id,race\n1,A\n")
    with stages_of(spark) as stages:
        report_df = run_intake(str(tmp_path / "new.csv"), history_df, store).filter(
            "source = 'history'"
        )
    assert rows(
        report_df.filter("measure > 0"),
        "rule",
        "column_name",
        "checked_rows",
        "measure",
    ) == [
        ("not_null", "encounter_id", LINE_COUNT, 2),
        ("unique", "encounter_id", LINE_COUNT, LINE_COUNT / 2 - 1),
    ]
    assert sum(stage.inputRecords() for stage in stages) // LINE_COUNT == 2


@pytest.mark.parametrize("unique", [[], ["k"], ["k", "test"]])
def test_rule_report_handles_nulls_duplicates_and_empty_input(spark, unique):
    records = [(1, "a"), (1, "a"), (1, None), (None, "a"), (None, "a"), (0, None)]
    dirty_df = make_df(spark, "k bigint, test string", records)
    checks = [rules.greater_than("k", 0), rules.not_null("test")]
    expected = [("allowed", "k", 1), ("not_null", "test", 2), ("unique", "k", 2)]
    expected = [*expected, ("unique", "test", 3)][: 2 + len(unique)]
    actual = rows(rules.build_rule_report(dirty_df, checks, unique))
    assert actual == [(rule, column, 6, n, False) for rule, column, n in expected]
    actual = rows(rules.build_rule_report(dirty_df.limit(0), checks, unique))
    assert actual == [(rule, column, 0, 0, True) for rule, column, _ in expected]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "plain.csv").write_text("number,note\n" + "1,a\n" * LINE_COUNT)
    (tmp_path / "twice 100%.csv").write_text("note\nnote\nb\nnote\n")
    (tmp_path / "wordy.csv").write_text("note\nlonger than the header\nnote\n")
    (tmp_path / "empty.csv").write_text("")
    return str(tmp_path)


NOTES = [("a",)] * LINE_COUNT + [("b",), ("longer than the header",)] + [("note",)] * 3


def test_third_scan_is_limited_to_files_that_may_repeat_header(spark, inbox):
    with stages_of(spark) as stages:
        assert rows(delimited.read_csv(spark, inbox, TYPES), "note") == NOTES
    assert sum(stage.inputRecords() for stage in stages) // LINE_COUNT == 2


def test_repeated_headers_are_restored_when_path_filter_limit_is_exceeded(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(delimited, "_MAX_PATHS_IN_FILTER", 1)
    assert rows(delimited.read_csv(spark, inbox, TYPES), "note") == NOTES


def test_read_csv_raises_when_first_split_is_blank(spark, tmp_path):
    (tmp_path / "late.csv").write_text("\n" * 150 + "note\na\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        with pytest.raises(Exception, match="Found no header at the start of"):
            delimited.read_csv(spark, str(tmp_path), TYPES).collect()
