"""Connected components by randomised contraction.

Each iteration assigns every node to the node with the lowest random priority among itself and its
neighbours, then rewrites the edges to connect the resulting groups. This shrinks any graph,
including long chains, by a constant fraction per iteration (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). It uses only aggregations and joins on
materialized tables, which handles skew: the edges of a high-degree node are partially aggregated
before the shuffle, and adaptive query execution splits its join partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from riskframe.llm.corpus import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to the ``root`` node of its component."""
    edges = materialize(edges.select("a", "b"), "links")
    levels = []
    while not levels or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        parent = min_by("near", xxhash64(lit(len(levels)), "near"))
        parents = materialize(
            neighbours.groupBy("node").agg(parent.alias("root")), "parents"
        )
        levels.append(parents)
        for side in ("a", "b"):
            edges = edges.join(parents.toDF(side, "root"), side).withColumn(
                side, col("root")
            )
            edges = edges.select("a", "b")
        contracted = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(contracted.distinct(), "links")

    # The levels shrink, so resolving roots in reverse order processes each row about once.
    roots = levels.pop()
    for parents in reversed(levels):
        joined = parents.join(roots.toDF("root", "final"), "root", "left")
        roots = joined.select("node", coalesce("final", "root").alias("root"))
    return materialize(roots, "components") if levels else roots
