"""Approximate nearest neighbours by cosine similarity, using greedy search on an NN-descent graph.

A neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li, "Efficient k-nearest
neighbor graph construction for generic similarity measures", 2011). Starting from random groups,
each pass compares every node's neighbours pairwise and keeps the closest. A search then traverses
the graph for all queries at once, with one join per step.

Nodes are hash-partitioned into blocks of bounded size, each a unit of work for a task. A pass
shuffles each vector once to every block that needs it: on average at most twice the degree, and
fewer when there are few blocks. Identical vectors are deduplicated into one node, and a node with
high in-degree keeps only its closest reverse neighbours, so group sizes stay bounded as the data
grows. Neither vectors nor queries are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    xxhash64,
    zip_with,
)

from riskframe.llm import arrays
from riskframe.llm.corpus import IterationCheckpoint, materialize
from riskframe.operators.joins import Lookup
from riskframe.sources.store import TableStore

_TABLES = ("rows", "nodes", "links")
_ADJACENCY_SCHEMA = "node long, others array<long>, scores array<float>"
_PROBE_SCHEMA = "query long, unit binary, floor float, others array<long>, block long"
# Maximum number of candidates a node receives from a single neighbourhood.
_MAX_CANDIDATES = 6
_HUB_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
_ENTRY_POINTS = 64
_MIN_BLOCK_SIZE = 128
_ASKS_PER_TASK = 100_000
_BEAMS_PER_TASK = 256


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest neighbour index backed by materialized tables.

    ``rows`` holds the ``id``, ``vector`` and ``node`` of every indexed row, ``nodes`` holds each
    node's ``unit`` vector, and ``links`` holds the adjacency lists (``others``) used for search.
    """

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    dimensions: int
    n_nodes: int
    n_blocks: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = 24,
        max_passes: int = 30,
        min_change: float = 0.1,
        block_nodes: int = 8192,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "NeighbourGraph":
        """Build the index, iterating until the fraction of new neighbours drops to ``min_change``.

        Rows are skipped if the id is null, or if the vector is null, is zero, contains a null or
        non-finite value, or does not have the most common length. Other columns are ignored. Empty
        input produces an index that returns no results.
        """
        valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
        length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        dimensions = most_common.length if most_common else 0
        rows = materialize(_with_nodes(valid_vectors, dimensions), "vectors")
        nodes = materialize(
            rows.select("node", "unit").dropDuplicates(["node"]), "nodes"
        )
        n_nodes = nodes.count()
        n_blocks = _choose_block_count(nodes, n_nodes, block_nodes)

        # Initialize the neighbourhoods by assigning each node to two random groups.
        groups = [
            pmod(xxhash64("node", lit(n)), max(1, n_nodes // degree)) for n in (1, 2)
        ]
        neighbourhoods = nodes.select(explode(array(*groups)).alias("hub"), "node")
        graph = vectors.sparkSession.createDataFrame([], _ADJACENCY_SCHEMA).limit(0)
        checkpoint = IterationCheckpoint("graph")
        for _ in range(max_passes):
            graph = checkpoint.advance(
                _refine_graph(graph, neighbourhoods, nodes, degree, n_blocks)
            )
            neighbourhoods = _build_neighbourhoods(graph, 2 * degree)
            [(n_changed,)] = graph.agg(F.sum(F.size("fresh"))).collect()
            if (n_changed or 0) <= min_change * degree * n_nodes:
                break
        links = (
            neighbourhoods.groupBy("hub")
            .agg(collect_set("node"))
            .toDF("node", "others")
        )
        return cls(
            rows, nodes, materialize(links, "links"), dimensions, n_nodes, n_blocks
        )

    def save(self, store: TableStore) -> None:
        """Write the index to ``store`` so that other applications can search it."""
        with store.transaction():
            for name in _TABLES:
                store.replace(f"index_{name}", getattr(self, name))
            store.set_note(
                "index_shape", [self.dimensions, self.n_nodes, self.n_blocks]
            )

    @classmethod
    def load(cls, store: TableStore) -> "NeighbourGraph":
        """Load an index written by :meth:`save`."""
        return cls(
            *(store.read(f"index_{name}") for name in _TABLES),
            *store.note("index_shape"),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int | None = None,
        exclude_own_id: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, id and ``score``.

        Each query keeps its top ``beam`` nodes and expands them until all have been visited. The
        default beam width scales with the cube root of the index size. The search starts from
        arbitrary entry points, plus the query's own node if its vector is indexed. ``score`` is the
        double-precision cosine similarity of the original vectors, with ties broken by smaller id.

        Queries that fail the validation in :meth:`build` return no rows. Duplicate rows count once,
        and an id with multiple vectors is ranked by its highest score.
        """
        beam = max(k + 1, beam or round(4 * self.n_nodes ** (1 / 3)))
        query_df = _with_nodes(
            _filter_valid_vectors(queries, id_column, vector_column), self.dimensions
        )
        query_df = materialize(
            query_df.toDF("query_id", "query_vector", "unit", "query"), "queries"
        )
        beams = self._walk(
            query_df.select("query", "unit").dropDuplicates(["query"]), beam
        )

        # Among rows with identical vectors, only the smallest ids can appear in the results.
        indexed_df = self.rows.select("node", "id", "vector").distinct()
        indexed_df = _top_n_per_group(
            indexed_df, ["node", "vector"], [col("id")], k + 1
        ).drop("rank")
        candidates = beams.select(
            "query", explode(F.slice("others", 1, 4 * k)).alias("node")
        )
        pairs = candidates.join(indexed_df, "node").join(query_df, "query")
        if exclude_own_id:
            pairs = pairs.where("id != query_id")
        a, b = col("query_vector"), col("vector")
        cosine = _dot(a, b) / (sqrt(_dot(a, a)) * sqrt(_dot(b, b)))
        scored = pairs.groupBy("query_id", "id").agg(F.max(cosine).alias("score"))
        nearest = _top_n_per_group(scored, ["query_id"], [desc("score"), col("id")], k)
        return nearest.select("query_id", "rank", col("id").alias(id_column), "score")

    def _walk(self, queries: DataFrame, beam: int) -> DataFrame:
        """Run beam search and return each ``query``'s final beam in ``others``, closest first."""
        queries = materialize(queries, "walkers")
        n_queries = queries.count()
        n_blocks = self.n_blocks
        n_groups = _choose_block_count(queries, n_queries, _BEAMS_PER_TASK)
        salt_counts = self._lanes(n_queries, beam)
        blocks = self.nodes.withColumn("block", pmod("node", n_blocks))
        salted_nodes = salt_counts.join(blocks, ["block"], "inner").select(
            "block",
            explode(expr("sequence(0, lanes - 1)")).alias("lane"),
            "node",
            "unit",
        )
        frontier = queries.selectExpr(
            "*", "float(NULL) AS floor", "array(query) AS others"
        )
        beams = queries.sparkSession.createDataFrame([], _ADJACENCY_SCHEMA).limit(0)
        entry_points = _ENTRY_POINTS
        checkpoint = IterationCheckpoint("beams")
        while True:
            probes = frontier.mapInArrow(
                lambda batches: _split_by_block(batches, n_blocks), _PROBE_SCHEMA
            )
            probes = salt_counts.join(probes, ["block"], "inner")
            probes = probes.withColumn("lane", pmod(xxhash64("query"), "lanes"))
            candidates = _score_probes(probes, salted_nodes, beam, entry_points)
            beams = checkpoint.advance(
                _merge_candidates(beams, candidates, beam, n_groups)
            )
            entry_points = 0
            query_beams = beams.withColumnRenamed("node", "query")
            if query_beams.where("size(fresh) > 0").isEmpty():
                return query_beams
            min_score = get("scores", beam - 1).alias("floor")
            frontier = (
                query_beams.select("query", min_score, explode("fresh").alias("node"))
                .join(self.links, "node")
                .groupBy("query")
                .agg(F.max("floor"), flatten(collect_list("others")))
                .toDF("query", "floor", "others")
                .join(queries, "query")
                .select("query", "unit", "floor", "others")
            )

    def _lanes(self, n_queries: int, beam: int) -> Lookup:
        """Return the number of salt buckets for each block's probes, based on its in-degree."""
        targets = self.nodes.select("node").union(self.links.select(explode("others")))
        n_probes = least(
            count("*") * (n_queries * beam / max(1, self.n_nodes)), lit(n_queries)
        )
        n_salts = (floor(n_probes / _ASKS_PER_TASK) + 1).alias("lanes")
        return Lookup.of(
            targets.groupBy(pmod("node", self.n_blocks).alias("block")).agg(n_salts)
        )


def _choose_block_count(df: DataFrame, n_rows: int, rows_per_block: int) -> int:
    """Choose enough blocks to bound their size, with one per core unless some could be empty."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n_cores, n_rows // _MIN_BLOCK_SIZE), -(-n_rows // rows_per_block))


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _top_n_per_group(
    df: DataFrame, by: list[str], order_by: list[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark limits before the shuffle."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    squared_norm = _dot(col("vector"), col("vector"))
    return df.where(
        col("id").isNotNull() & (squared_norm > 0) & (squared_norm < float("inf"))
    )


def _with_nodes(df: DataFrame, dimensions: int) -> DataFrame:
    """Add the normalized vector as packed floats (``unit``) and its hash (``node``)."""

    @arrow_udf("binary")
    def normalize(vectors: pa.Array) -> pa.Array:
        matrix = arrays.flatten_lists(vectors).reshape(len(vectors), dimensions)
        unit_vectors = (
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True) + 0.0
        ).astype("<f4")
        offsets = np.arange(len(vectors) + 1) * dimensions
        return arrays.split_bytes(unit_vectors.ravel(), offsets).cast(pa.binary())

    df = df.where(F.size("vector") == dimensions)
    df = df.withColumn("unit", normalize.asNondeterministic()("vector"))
    return df.withColumn("node", xxhash64("unit"))


def _build_neighbourhoods(graph: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` closest forward or reverse neighbours of each ``hub``."""
    edges = graph.selectExpr("node AS owner", "inline(arrays_zip(others, scores))")
    undirected = edges.selectExpr(
        "stack(2, owner, others, others, owner) AS (hub, node)", "scores"
    )
    rank = dense_rank().over(Window.partitionBy("hub").orderBy(desc("scores"), "node"))
    return (
        undirected.withColumn("rank", rank)
        .where(col("rank") <= size)
        .select("hub", "node")
    )


def _refine_graph(
    graph: DataFrame,
    neighbourhoods: DataFrame,
    nodes: DataFrame,
    degree: int,
    n_blocks: int,
) -> DataFrame:
    """Run one NN-descent pass: score pairs within each hub and keep each node's top neighbours."""
    min_scores = graph.select("node", get("scores", degree - 1).alias("floor"))
    members = (
        neighbourhoods.groupBy("node", pmod("hub", n_blocks).alias("block"))
        .agg(collect_set("hub").alias("hubs"))
        .join(nodes.join(min_scores, "node", "left"), "node")
    )
    candidates = _group_by_block(members, n_blocks).applyInArrow(
        lambda block: _generate_candidates(block, degree), _ADJACENCY_SCHEMA
    )
    return _merge_candidates(graph, candidates, degree, n_blocks)


def _merge_candidates(
    existing: DataFrame, candidates: DataFrame, size: int, n_blocks: int
) -> DataFrame:
    """Merge candidates into each node's top ``size`` neighbours, listing additions in ``fresh``."""
    adjacency = existing.select("node", "others", "scores", lit(False).alias("offered"))
    adjacency = adjacency.union(candidates.withColumn("offered", lit(True)))
    return _group_by_block(
        adjacency.withColumn("block", pmod("node", n_blocks)), n_blocks
    ).applyInArrow(
        lambda block: _merged(block, size), f"{_ADJACENCY_SCHEMA}, fresh array<long>"
    )


def _group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group by block. Blocks are small but compute-heavy, so partitions must not be coalesced."""
    return df.repartition(2 * n_blocks, "block").groupBy("block")


def _split_by_block(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Split each query's candidate nodes (``others``) into one probe per target block."""
    for batch in batches:
        for chunk in arrays.chunk_by_size(
            arrays.get_list_lengths(batch["others"]), 1 << 16
        ):
            frontier = batch[chunk]
            row_idx = np.repeat(
                np.arange(len(frontier)), arrays.get_list_lengths(frontier["others"])
            )
            node = arrays.flatten_lists(frontier["others"])
            pairs = pd.DataFrame(
                {"ask": row_idx * n_blocks + node % n_blocks, "node": node}
            )
            probe_keys, node = pairs.drop_duplicates().sort_values("ask").to_numpy().T
            starts = arrays.find_run_starts(probe_keys)
            rows, blocks = np.divmod(probe_keys[starts], n_blocks)
            probes = frontier.select(["query", "unit", "floor"]).take(rows)
            targets = arrays.to_list_array(node, np.append(starts, len(node)))
            yield probes.append_column("others", targets).append_column(
                "block", pa.array(blocks)
            )


def _score_probes(
    probes: DataFrame, nodes: DataFrame, beam: int, entry_points: int
) -> DataFrame:
    """Return each query's top candidates per block from its probed nodes and ``entry_points``."""

    def score_block(block_probes: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        node_ids = block["node"].to_numpy()
        probe_idx = np.repeat(
            np.arange(len(block_probes)),
            arrays.get_list_lengths(block_probes["others"]),
        )
        node_idx = pd.Index(node_ids).get_indexer(
            arrays.flatten_lists(block_probes["others"])
        )
        entry_pairs = np.indices(
            (len(block_probes), min(entry_points, len(node_ids)))
        ).reshape(2, -1)
        probe_idx, node_idx = np.hstack(
            [np.stack([probe_idx, node_idx])[:, node_idx >= 0], entry_pairs]
        )
        queries = _unpack_unit_vectors(block_probes)
        vectors = _unpack_unit_vectors(block)
        scores = np.empty(len(probe_idx), np.float32)
        for start in range(0, len(probe_idx), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            scores[chunk] = np.einsum(
                "ij,ij->i", queries[probe_idx[chunk]], vectors[node_idx[chunk]]
            )
        eligible = np.flatnonzero(
            scores >= block_probes["floor"].fill_null(-2.0).to_numpy()[probe_idx]
        )
        best = eligible[
            _top_pair_indices(
                probe_idx[eligible], node_idx[eligible], scores[eligible], beam
            )
        ]
        return _to_adjacency_lists(
            block_probes["query"].to_numpy()[probe_idx[best]],
            node_ids[node_idx[best]],
            scores[best],
        )

    cogrouped = probes.groupBy("block", "lane").cogroup(nodes.groupBy("block", "lane"))
    return cogrouped.applyInArrow(score_block, _ADJACENCY_SCHEMA)


def _generate_candidates(members: pa.Table, degree: int) -> pa.Table:
    """Return the node pairs within each hub of a block that could improve an adjacency list."""
    members = members.sort_by("node")
    node_ids = members["node"].to_numpy()
    unit_vectors = _unpack_unit_vectors(members)
    min_scores = members["floor"].fill_null(-2.0).to_numpy()
    hubs, _ = pd.factorize(arrays.flatten_lists(members["hubs"]))
    order = np.argsort(hubs, kind="stable")
    member_idx = np.repeat(
        np.arange(len(node_ids)), arrays.get_list_lengths(members["hubs"])
    )[order]
    positions = arrays.get_positions_in_runs(hubs[order])
    hub_members = np.full(
        (hubs.max() + 1, max(positions.max() + 1, _MAX_CANDIDATES)), -1
    )
    hub_members[hubs[order], positions] = member_idx

    candidates = []
    for start in range(0, len(hub_members), _HUB_BATCH_SIZE):
        batch = hub_members[start : start + _HUB_BATCH_SIZE]
        vectors = unit_vectors[batch]
        diagonal = np.arange(hub_members.shape[1])
        scores = vectors @ vectors.transpose(0, 2, 1)
        scores += np.where(batch < 0, -np.inf, 0).astype(np.float32)[:, None, :]
        scores[:, diagonal, diagonal] = -np.inf
        cutoffs = np.where(batch < 0, np.inf, min_scores[batch])
        # The candidate limit applies only once a node's adjacency list is full.
        over_limit = ((scores >= cutoffs[..., None]).sum(axis=2) > _MAX_CANDIDATES) & (
            cutoffs > -2
        )
        cutoffs[over_limit] = np.partition(scores[over_limit], -_MAX_CANDIDATES)[
            :, -_MAX_CANDIDATES
        ]
        hub, a, b = np.unravel_index(
            np.flatnonzero(scores >= cutoffs[..., None]), scores.shape
        )
        candidates.append((batch[hub, a], batch[hub, b], scores[hub, a, b]))
    node, neighbour, score = (np.concatenate(parts) for parts in zip(*candidates))
    best = _top_pair_indices(node, neighbour, score, degree)
    return _to_adjacency_lists(
        node_ids[node[best]], node_ids[neighbour[best]], score[best]
    )


def _merged(adjacency: pa.Table, size: int) -> pa.Table:
    """Merge the adjacency lists of one block for :func:`_merge_candidates`."""
    adjacency = adjacency.sort_by("offered")
    lengths = arrays.get_list_lengths(adjacency["others"])
    node, is_candidate = (
        np.repeat(adjacency[name].to_numpy(), lengths) for name in ("node", "offered")
    )
    neighbour = arrays.flatten_lists(adjacency["others"])
    score = arrays.flatten_lists(adjacency["scores"])
    best = _top_pair_indices(
        pd.factorize(node)[0], pd.factorize(neighbour, sort=True)[0], score, size
    )
    offsets = np.append(arrays.find_run_starts(node[best]), len(best))
    new_neighbours = arrays.to_list_array(
        neighbour[best][is_candidate[best]],
        arrays.lengths_to_offsets(is_candidate[best])[offsets],
    )
    return _to_adjacency_lists(node[best], neighbour[best], score[best]).append_column(
        "fresh", new_neighbours
    )


def _top_pair_indices(
    node: np.ndarray, neighbour: np.ndarray, score: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of each node's top ``n`` distinct pairs, by node then descending score."""
    _, unique_idx = np.unique(node << 32 | neighbour, return_index=True)
    ranked_idx = unique_idx[
        np.argsort(node[unique_idx] * 4.0 - score[unique_idx], kind="stable")
    ]
    return ranked_idx[arrays.get_positions_in_runs(node[ranked_idx]) < n]


def _to_adjacency_lists(
    node: np.ndarray, neighbour: np.ndarray, score: np.ndarray
) -> pa.Table:
    starts = arrays.find_run_starts(node)
    offsets = np.append(starts, len(node))
    columns = [
        node[starts],
        arrays.to_list_array(neighbour, offsets),
        arrays.to_list_array(score, offsets),
    ]
    return pa.table(columns, ["node", "others", "scores"])


def _unpack_unit_vectors(table: pa.Table) -> np.ndarray:
    data, _ = arrays.flatten_bytes(
        table["unit"].cast(pa.large_binary()).combine_chunks()
    )
    return data.view("<f4").reshape(len(table), len(data) // 4 // max(1, len(table)))
