"""Tests that skew-aware operators return exact results and spread hot keys across partitions."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from riskframe.operators.history import find_events_after_terminal, with_prior_count
from riskframe.operators.joins import Lookup
from riskframe.operators.ordering import (
    SLICE_COLUMN,
    with_range_slice,
    with_rank,
    with_running_total,
)
from riskframe.operators.skew import KeySample
from tests.helpers import make_df, physical_plan, rows


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_prior_counts_with_string_keys(spark):
    visits_df = make_df(spark, "id bigint, who string", enumerate("mapassp", start=1))
    counts_df = with_prior_count(visits_df, "who", "id", "prior")
    assert [prior for _, prior in rows(counts_df, "id", "prior")] == [
        0,
        0,
        0,
        1,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("lowest_id", [-1500, 2**63 - 10**6])
def test_prior_counts_with_hot_keys_and_many_duplicates(spark, as_if_large, lowest_id):
    rng = random.Random(1)
    event_ids = rng.sample(range(lowest_id, lowest_id + 900_000), 3000)
    entity_by_event = {
        event_id: rng.choice([1, 1, 2, None, rng.randrange(3, 400)])
        for event_id in event_ids
    }
    events = [
        *entity_by_event.items(),
        *rng.choices(list(entity_by_event.items()), k=300),
    ]
    events += [events[0]] * 1500
    prior_counts, expected = Counter(), []
    for event_id, entity_id in sorted(entity_by_event.items()):
        expected.append(
            (
                event_id,
                entity_id,
                None if entity_id is None else prior_counts[entity_id],
            )
        )
        prior_counts[entity_id] += 1
    events_df = make_df(spark, "id bigint, who bigint", events)
    assert rows(with_prior_count(events_df, "who", "id", "prior")) == expected


@pytest.mark.parametrize("who", ["1L", "bigint(NULL)"])
def test_prior_count_spreads_single_key_across_partitions(spark, as_if_large, who):
    events_df = spark.range(20_000).withColumn("who", expr(who))
    assert (
        max_partition_fraction(with_prior_count(events_df, "who", "id", "prior")) < 0.3
    )


def test_only_high_frequency_keys_are_detected_as_hot(spark, as_if_large):
    keys_df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert list(KeySample.of(keys_df, ["key"]).hot_values("key")) == [-1]


def test_finds_events_after_terminal_event(spark):
    events = [(1, 1, False), (2, 1, True), (3, 1, True), (3, 1, True), (5, 1, False)]
    events += [(6, 2, True), (7, None, True), (8, None, False), (9, 3, False)]
    events_df = make_df(spark, "id bigint, who bigint, ends boolean", events)
    assert rows(find_events_after_terminal(events_df, "who", "id", col("ends"))) == [
        (1, 2, 2, 3)
    ]


def test_running_totals_carry_across_slice_boundaries(spark, as_if_large):
    rng = random.Random(2)
    group_sizes = {"big": 900, None: 400, "one": 1, "small": 20}
    weights_by_group = {
        group: [rng.randrange(5) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    expected = {
        (group, position, weight, prefix_sum, sum(weights))
        for group, weights in weights_by_group.items()
        for position, (weight, prefix_sum) in enumerate(
            zip(weights, accumulate(weights, initial=0))
        )
    }
    df = make_df(
        spark, "g string, position int, w bigint", [row[:3] for row in expected]
    )
    assert (
        with_range_slice(df, ["g"], ["position"])
        .select(SLICE_COLUMN)
        .distinct()
        .count()
        == 8
    )
    assert Counter(rows(with_running_total(df, ["g"], ["position"], "w"))) == Counter(
        expected
    )


def test_global_rank_avoids_single_partition(spark, as_if_large):
    ranked_df = with_rank(spark.range(1000), [], [desc("id")], "place")
    assert rows(ranked_df) == [(i, 1000 - i) for i in range(1000)]
    assert max_partition_fraction(ranked_df) < 0.5


def test_small_lookup_uses_broadcast_join(spark):
    joined_df = Lookup.of(spark.range(5)).join(spark.range(10**9), ["id"])
    assert "BroadcastHashJoin" in physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_is_salted_and_matches_unsalted_join(spark, as_if_large, how):
    facts_df = spark.range(4000).selectExpr(
        "nullif(if(id % 2 = 0, 0, id % 50), 7) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "string(id) AS name")
    joined_df = Lookup.of(lookup_df).join(facts_df, ["key"], how)
    assert "_salt" in physical_plan(joined_df)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("content", ["id", "'the same in every row'"])
def test_salting_spreads_hot_key_across_partitions(spark, as_if_large, content):
    facts_df = spark.range(8000, numPartitions=64).selectExpr(
        "0L AS key", f"{content} AS content"
    )
    assert (
        max_partition_fraction(
            Lookup.of(spark.range(3).toDF("key")).join(facts_df, ["key"])
        )
        < 0.3
    )
