import numpy as np
import pytest

from riskframe.llm import neighbours
from riskframe.llm.neighbours import NeighbourGraph
from riskframe.runtime import create_small_df
from tests.llm.samples import with_conflicting_columns


def make_vector_df(spark, rows):
    records = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    return with_conflicting_columns(
        create_small_df(spark, records, "vec_id long, embedding array<double>")
    )


def exact_neighbours(rows, queries, k):
    """Map (query ID, vector ID) to cosine similarity for each query's top ``k`` neighbours, excluding itself."""
    ids = np.array([n for n, _ in rows])
    matrix = np.array([v for _, v in rows], float)
    nearest = {}
    for query_id, vector in queries:
        similarities = (
            matrix @ vector / np.linalg.norm(matrix, axis=1) / np.linalg.norm(vector)
        )
        order = [
            idx
            for idx in np.lexsort([ids, -similarities.round(12)])
            if ids[idx] != query_id
        ]
        nearest |= {(query_id, ids[idx]): similarities[idx] for idx in order[:k]}
    return nearest


def recall(actual, expected):
    assert len(actual) == len(expected)
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    for row in hits:
        assert row.score == pytest.approx(expected[row.query_id, row.vec_id], abs=1e-12)
    return len(hits) / len(expected)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1, 0]),
        (4, [2, 0]),
        (3, [1, 0]),
        (3, [1, 0]),
        (1, [0, 5]),
        (2, [-1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
        [1, 0, 0],
    ]
    vectors_df = make_vector_df(
        spark, [*rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    )
    result = NeighbourGraph.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert sorted(result.collect()) == [
        (0, 1, 3, 1),
        (0, 2, 4, 1),
        (0, 3, 1, 0),
        (0, 4, 2, -1),
    ]


@pytest.mark.parametrize(
    ("ids", "expected"), [([], []), ([1, 2], [(1, 1, 2, 1), (2, 1, 1, 1)])]
)
def test_empty_and_single_node_indexes(spark, ids, expected):
    vectors_df = make_vector_df(spark, [(n, [3.0, 4.0]) for n in ids])
    assert (
        sorted(NeighbourGraph.build(vectors_df).search(vectors_df, 5).collect())
        == expected
    )


def test_external_query_recall_across_blocks_with_duplicate_vectors(
    spark, store, monkeypatch
):
    monkeypatch.setattr(neighbours, "_ASKS_PER_TASK", 10)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1500, 8))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    queries = [(0, rows[0][1]), *enumerate(rng.normal(size=(30, 8)).tolist(), 5000)]
    NeighbourGraph.build(make_vector_df(spark, rows), degree=12, block_nodes=300).save(
        store
    )
    graph = NeighbourGraph.load(store)
    assert graph.rows.count() == 1500 and graph.links.count() == graph.n_nodes == 1001
    result = graph.search(make_vector_df(spark, queries), 5).collect()
    assert recall(result, exact_neighbours(rows, queries, 5)) >= 0.95
    assert [row.vec_id for row in sorted(result)[:5]] == [3, 6, 9, 12, 15]
