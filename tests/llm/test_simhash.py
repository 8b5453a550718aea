import random
from itertools import combinations

import pytest
from riskframe.llm.components import connected_components
from riskframe.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskframe.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.samples import sort_rows, make_documents, edge_case_rows, random_text


@pytest.mark.parametrize(
    ("distance", "segments"), [(2, 32), (2, 4), (1, 64), (3, 7), (0, 8)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segments
):
    rng, values = random.Random(segments), [0, -1, -(2**63)]
    while len(values) < 300:
        flip_mask = sum(
            {-(2**63) if bit == 63 else 1 << bit for bit in rng.choices(range(64), k=2)}
        )
        values.append(
            rng.choice(values) ^ rng.choice([flip_mask, 1 << rng.randrange(63), 3])
        )
    values = sorted(set(values))
    fingerprints_df = create_small_df(
        spark, ({"fingerprint": value} for value in values), "fingerprint long"
    )
    expected = [
        p
        for p in combinations(values, 2)
        if ((p[0] ^ p[1]) % 2**64).bit_count() <= distance
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_duplicate_pairs(
                    fingerprints_df, distance, segments
                ).collect(),
            )
        )
        == expected
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, 1001 + n) for n in range(200)]
        + [(-1, -1)]
    )
    edges_df = create_small_df(
        spark, ({"a": a, "b": b} for a, b in edges), "a long, b long"
    )
    components = {}
    for node, root in connected_components(edges_df).collect():
        components.setdefault(root, []).append(node)
    expected = [[-1], list(range(201)), list(range(1000, 1201))]
    assert sorted(map(sorted, components.values())) == expected


@pytest.fixture(scope="module")
def crowd():
    base_text = random_text("base", 1500)
    rows = [(n, f"{base_text} {random_text(n, n % 9)}") for n in range(10, 60)]
    rows += [
        (100 + n, "Copy OF copy" if n % 2 else "copy of\tcopy") for n in range(100)
    ]
    return [
        *rows,
        (1, "two words"),
        (2, random_text("long", 70_000)),
        *edge_case_rows(random_text("odd", 30)),
    ]


def test_duplicate_groups_and_edge_cases_match_brute_force(spark, as_if_large, crowd):
    result = find_near_duplicate_groups(
        make_documents(spark, crowd, clashing=True)
    ).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in result
    ]
    assert sort_rows(unsigned_rows) == sort_rows(brute_force.simhash_groups(crowd))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (3, "A b  c"),
        (3, "A b  c"),
        (None, "a b c"),
        (3, "other words"),
    ]
    rows += [(None, "only unnamed"), (8, None), (7, " ")]
    docs = make_documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, "A b  c"), (3, "other words"), (7, " "), (None, "only unnamed")]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == expected


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
