"""Near-duplicate detection with SimHash (Charikar, 2002), using segment popcounts as the join key.

Each fingerprint is split into segments whose popcounts form the coordinates of a grid cell.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two cells never
exceeds the Hamming distance between their fingerprints. Each fingerprint is exploded to the cells
within half the maximum distance, and a self-join on the cell yields candidate pairs, which are
filtered by exact Hamming distance. Fingerprints are deduplicated first, so each has a bounded
number of edges regardless of the size of its group.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    expr,
    lit,
    struct,
    to_json,
)

from riskframe.llm import arrays
from riskframe.llm.components import connected_components
from riskframe.llm.corpus import KEY_COLUMNS, Corpus, from_null_safe_id, materialize
from riskframe.operators.joins import salted_join

_SEED = 42
_SHINGLE_BLOCK_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Two fingerprints are connected if they differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. See :func:`compute_simhash` for
    tokenisation. Null and empty texts get fingerprint zero and are matched like any other text.

    Duplicate rows each produce an output row. Null ids stay null and are ignored when choosing
    ``component_id``, so it is null only if all ids in the component are null. Other columns are
    ignored.
    """
    corpus_df = Corpus.of(docs, text_column, id_column).rows
    fingerprints_df = _compute_fingerprints(corpus_df, shingle_words)
    groups_df = _min_per_component(
        fingerprints_df, from_null_safe_id(col("id")), max_distance, num_segments
    )
    return salted_join(
        fingerprints_df.select("id", "fingerprint"), groups_df, ["fingerprint"], "inner"
    ).select(
        from_null_safe_id(col("id")).alias(id_column),
        "fingerprint",
        col("smallest").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and exact duplicates are reduced to a single row.
    """
    corpus = Corpus.of(docs, text_column, id_column)
    fingerprints_df = _compute_fingerprints(corpus.rows, shingle_words)
    sort_key = struct(
        from_null_safe_id(col("id")).isNull().alias("unnamed"), *KEY_COLUMNS
    )
    groups_df = _min_per_component(
        fingerprints_df, sort_key, max_distance, num_segments
    )
    canonical_keys_df = groups_df.select("smallest.id", "smallest.version").distinct()
    canonical_df = corpus.rows.join(canonical_keys_df, KEY_COLUMNS, "left_semi")
    tiebreak_columns = [name for name in canonical_df.columns if name != "text"]
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(to_json(struct(*tiebreak_columns)))
    )
    return corpus.restore(
        canonical_df.withColumn("copy", row_number).filter("copy = 1"), {}
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is split on
    ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(block := np.fromiter(islice(hashes, _SHINGLE_BLOCK_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(block)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Return the distinct ``fingerprint`` pairs ``a < b`` within Hamming distance ``max_distance``.

    More segments mean fewer fingerprints per cell, but more cells to probe per fingerprint.
    """
    if not 1 <= num_segments <= 64 or max_distance < 0:
        raise ValueError("Need 1 to 64 segments and a distance of at least 0")
    # A cell id is a weighted sum of its coordinates, so neighbouring cells are at fixed offsets.
    weights = [
        xxhash.xxh64_intdigest(bytes([segment])) >> 9 for segment in range(num_segments)
    ]
    cell_id = lit(0).cast("long")
    for segment, weight in enumerate(weights):
        mask = sum(1 << bit for bit in range(64) if bit * num_segments // 64 == segment)
        signed_mask = int.from_bytes(mask.to_bytes(8), signed=True)
        cell_id += (
            bit_count(col("fingerprint").bitwiseAND(signed_mask)).cast("long") * weight
        )
    cells_df = fingerprints_df.select("fingerprint", cell_id.alias("home"))

    def explode_neighbour_cells(alias: str, radius: int) -> DataFrame:
        offsets = {0}
        for _ in range(radius):
            offsets |= {
                offset + sign * w
                for offset in offsets
                for w in weights
                for sign in (1, -1)
            }
        offsets_array = expr(
            f"array({', '.join(f'{offset}L' for offset in sorted(offsets))})"
        )
        exploded_df = cells_df.select("*", explode(offsets_array).alias("move"))
        return exploded_df.selectExpr(f"fingerprint AS {alias}", "home + move AS cell")

    is_near_duplicate = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    return (
        explode_neighbour_cells("a", max_distance // 2)
        .join(
            explode_neighbour_cells("b", max_distance - max_distance // 2).hint(
                "merge"
            ),
            "cell",
        )
        .filter((col("a") < col("b")) & is_near_duplicate)
        .select("a", "b")
        .distinct()
    )


def _compute_fingerprints(corpus_df: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = [
                compute_simhash(t.as_py(), shingle_words)
                for t in arrays.to_utf8_bytes(texts)
            ]
            yield pa.array(fingerprints, pa.int64())

    return materialize(
        corpus_df.select(*KEY_COLUMNS, simhash_udf("text").alias("fingerprint")),
        "fingerprints",
    )


def _min_per_component(
    fingerprints_df: DataFrame, value: Column, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum value as ``smallest``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(value).alias("own")),
        "distinct",
    )
    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance, num_segments)
    )
    components_df = components_df.toDF("fingerprint", "root")
    component_min_df = (
        components_df.join(distinct_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("own").alias("shared"))
    )
    connected_df = components_df.join(materialize(component_min_df, "minima"), "root")
    groups_df = distinct_df.join(connected_df, "fingerprint", "left")
    return materialize(
        groups_df.selectExpr("fingerprint", "coalesce(shared, own) AS smallest"),
        "groups",
    )
