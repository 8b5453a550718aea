"""Tests that Bloom prefiltering preserves results and lets non-matching rows skip all shuffles."""

from riskframe.jobs import ingest
from riskframe.operators import sieve
from riskframe.sources.keyed import KeyedTable
from tests.helpers import make_df, rows, stages_of


def test_saturated_bloom_filter_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORD", "_hash & 1 AS _word")
    edge_cases = [(None, "a"), (None, "a"), (None, "b"), (3, "rival")]
    df = make_df(
        spark, "k bigint, v string", [(n % 150, "a") for n in range(200)] + edge_cases
    )
    keys_df = make_df(spark, "k int", [(None,), *((n,) for n in range(0, 150, 3))])
    assert rows(sieve.bloom_anti_join(df, keys_df, ["k"])) == rows(
        df.join(keys_df, "k", "left_anti")
    )
    assert rows(sieve.deduplicate_rows(df, "k")) == rows(df.distinct())


def test_prior_count_refresh_shuffles_only_changed_wide_rows(spark, store, as_if_large):
    stays_df = spark.range(1, 3001, 1, 2).selectExpr(
        "id AS encounter_id",
        "id % 1000 AS patient_nbr",
        "(id - 1) div 1000 AS prior_readmissions",
        "array_join(transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512)), '') AS note",
        "bigint(NULL) AS feed_id",
        "timestamp(NULL) AS recorded_at",
    )
    counts_table = KeyedTable(store, "counts", ["encounter_id"])
    counts_table.upsert(stays_df)
    late_stay_df = spark.sql(
        "SELECT 0L encounter_id, 7L patient_nbr, 'new' note, 1L feed_id, timestamp(0) recorded_at"
    )
    columns = ["encounter_id", "prior_readmissions", "note"]
    with stages_of(spark) as stages:
        ingest.refresh_prior_counts(counts_table, late_stay_df)
        actual = rows(counts_table.read(), *columns)
    refreshed_rows = [
        (n, prior + (n % 1000 == 7), note)
        for n, prior, note in rows(stays_df, *columns)
    ]
    assert actual == [(0, 0, "new"), *refreshed_rows]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 3000 * 1024 / 10
