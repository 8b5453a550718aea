"""Tests that loading and merging stays use query plans that scale to large tables."""

from riskframe.jobs import ingest
from riskframe.sources.delimited import read_csv
from tests.helpers import physical_plan, rows, stages_of, make_stay, table


def test_export_deduplication_shuffles_full_rows_only_for_duplicates(spark, store):
    payload_expr = "array_join(transform(sequence(1, 8), n -> sha2(concat(id % 2000, '/', n), 512)), '')"
    payload_df = spark.range(2010).selectExpr(
        "id % 2000 AS encounter_id", f"{payload_expr} AS diag_1"
    )
    defaults_df = table(spark, "encounters", [make_stay(0)]).drop(*payload_df.columns)
    with stages_of(spark) as stages:
        stays_table = ingest.get_or_create_current_stays(
            payload_df.crossJoin(defaults_df), store
        )
    assert rows(stays_table.read(), *payload_df.columns) == rows(payload_df.distinct())
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2000 * 1024 / 10


def test_header_join_avoids_sort_merge_when_too_large_to_broadcast(
    spark, tmp_path, as_if_large
):
    (tmp_path / "one.csv").write_text("a,b\n1,x\n2,y\n")
    (tmp_path / "two.csv").write_text("b,a\nz,3\n")
    parsed_df = read_csv(spark, str(tmp_path), {"a": "bigint", "b": "string"})
    assert "SortMergeJoin" not in physical_plan(parsed_df)
    assert rows(parsed_df, "a", "b") == [(1, "x"), (2, "y"), (3, "z")]
