"""Deduplicate lines across documents, using two Bloom filters to reduce the shuffle.

Each line hash sets bits in a *once* filter, and bits already set there are also set in a *twice*
filter. A line with any bit missing from the *twice* filter is guaranteed to be unique. Only the
remaining candidates are shuffled with their positions, verified by SHA-256 and assigned to the
document that retains them.

Each task pre-aggregates its hashes and sends the updated filter words to the task responsible for
their range. Only the *twice* filter is broadcast, and it never exceeds ``max_filter_bytes``. The
*once* filter stays partitioned and keeps growing with the corpus, in which case several of its
words map to one word of the much sparser *twice* filter. Still larger corpora produce more false
positives and therefore a larger shuffle, but the result is unaffected.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    flatten,
    lit,
    octet_length,
    replace,
    size,
    split,
)

from riskframe.llm import arrays
from riskframe.llm.corpus import KEY_COLUMNS, Corpus, materialize
from riskframe.operators.joins import salted_join
from riskframe.operators.ordering import get_max_slices

_BITS_PER_LINE = 16
# All bits of a hash fall in one 64-bit word, so a filter can be range-partitioned by word.
_BITS_PER_HASH = 3
# Maximum *once* words per *twice* word. Above this, random collisions alone saturate the latter.
_MAX_FOLD = 64


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 64 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines shared by at least ``min_docs`` documents from all but one of them.

    Lines are split on LF and compared after trimming ASCII whitespace and lowercasing A-Z. Lines
    shorter than ``min_chars`` code points are always kept. The document with the smallest id (or
    the largest, with ``keep="last"``) keeps all its occurrences. Returns the input rows with the
    deduplicated text, ``n_lines`` (the original line count) and ``n_dropped``.

    Null or empty text counts as one empty line and is left unchanged. Long texts are read in full.
    Null ids sort first. Rows with the same id count as one document, but lines are removed from
    each row separately. Input columns with the same name as an output column are overwritten.
    """
    if min_chars < 1 or min_docs < 2 or keep not in ("first", "last"):
        raise ValueError(
            "Need min_chars from 1, min_docs from 2, and keep 'first' or 'last'"
        )
    corpus = Corpus.of(docs, text_column, id_column)
    texts = corpus.rows.select(*KEY_COLUMNS, "text")
    candidates = materialize(
        find_candidate_duplicate_lines(texts, min_chars, max_filter_bytes), "suspects"
    )
    retained_id = (F.min if keep == "first" else F.max)("id").alias("owner")
    duplicates = (
        candidates.groupBy("digest")
        .agg(count_distinct("id").alias("n_docs"), retained_id)
        .filter(col("n_docs") >= min_docs)
    )
    lines_to_drop = (
        salted_join(
            candidates, materialize(duplicates, "confirmed"), ["digest"], "inner"
        )
        .filter("id != owner")
        .groupBy(*KEY_COLUMNS)
        .agg(flatten(collect_set("numbers")).alias("dropped"))
    )
    df = corpus.rows.join(lines_to_drop, KEY_COLUMNS, "left")
    df = df.withColumn("lines", split(coalesce("text", lit("")), "\n"))
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    output_columns = {
        text_column: coalesce(array_join(retained_lines, "\n"), "text"),
        "n_lines": size("lines").cast("long"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    return corpus.restore(df, output_columns)


def find_candidate_duplicate_lines(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return the ``digest`` and line ``numbers`` of lines that may occur in another document."""
    spark = texts.sparkSession
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    [(n_lines,)] = texts.agg(F.sum(n_newlines + 1)).collect()
    target_words = max(1, (n_lines or 0) * _BITS_PER_LINE // 64)
    n_words = max(1, min(target_words, max_filter_bytes // 8))
    fold = min(-(-target_words // n_words), _MAX_FOLD)
    filters = _LineBloomFilters(
        min_chars, n_words, -(-n_words // (8 * get_max_slices(spark))), fold
    )
    filter_ranges = (
        texts.select("text")
        .mapInArrow(
            filters.updates, "part long, places binary, once binary, twice binary"
        )
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(filters.merged, "part long, twice binary")
    )
    twice = np.zeros(n_words + filters.range_words, np.uint64)
    for range_id, words in filter_ranges.collect():
        twice[range_id * filters.range_words :][: filters.range_words] = np.frombuffer(
            words, np.uint64
        )
    twice_broadcast = spark.sparkContext.broadcast(twice)
    schema = "id long, version long, digest binary, numbers array<int>"
    return texts.mapInArrow(
        lambda batches: filters.suspects(batches, twice_broadcast), schema
    )


@dataclass(frozen=True)
class _LineBloomFilters:
    """Executor-side steps for building and probing the Bloom filters.

    The *twice* filter has ``n_words`` words, partitioned into ranges of ``range_words``. The
    *once* filter has ``fold`` consecutive words per *twice* word.
    """

    min_chars: int
    n_words: int
    range_words: int
    fold: int

    def updates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the updated words of both filters, one row per batch and word range."""
        for batch in batches:
            keys = (
                key
                for text in arrays.to_utf8_bytes(batch["text"])
                for key in self._lines(text)
            )
            word_indices, masks = self._probes(keys)
            order = np.argsort(word_indices)
            word_indices = word_indices[order]
            masks = masks[order]
            word_starts = arrays.find_run_starts(word_indices)
            once, twice = np.zeros((2, len(word_starts)), np.uint64)
            for bit in range(64):
                counts = np.add.reduceat(masks >> bit & 1, word_starts)
                once |= (counts > 0).astype(np.uint64) << bit
                twice |= (counts > 1).astype(np.uint64) << bit
            range_ids, offsets = np.divmod(
                word_indices[word_starts], self.range_words * self.fold
            )
            range_starts = arrays.find_run_starts(range_ids)
            columns = {
                "places": offsets.astype(np.uint32),
                "once": once,
                "twice": twice,
            }
            packed = {
                name: arrays.split_bytes(
                    column, np.append(range_starts, len(range_ids))
                ).cast(pa.binary())
                for name, column in columns.items()
            }
            yield pa.record_batch({"part": range_ids[range_starts], **packed})

    def merged(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge updates one range at a time, adding bits set by multiple updates to *twice*."""
        rows = (
            row
            for batch in arrays.chunk_batches(batches, "once")
            for row in batch.to_pylist()
        )
        for range_id, updates in groupby(rows, itemgetter("part")):
            once = np.zeros(self.range_words * self.fold, np.uint64)
            twice = np.zeros(self.range_words, np.uint64)
            for update in updates:
                offsets = np.frombuffer(update["places"], np.uint32)
                once_bits = np.frombuffer(update["once"], np.uint64)
                twice_bits = (
                    np.frombuffer(update["twice"], np.uint64)
                    | once[offsets] & once_bits
                )
                np.bitwise_or.at(twice, offsets // self.fold, twice_bits)
                once[offsets] |= once_bits
            yield pa.record_batch({"part": [range_id], "twice": [twice.tobytes()]})

    def suspects(
        self, batches: Iterator[pa.RecordBatch], twice_broadcast: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's distinct lines that match the *twice* filter."""
        for docs in arrays.chunk_batches(batches, "text"):
            lines = [
                (row_index, key, line_numbers)
                for row_index, text in enumerate(arrays.to_utf8_bytes(docs["text"]))
                for key, line_numbers in self._lines(text).items()
            ]
            word_indices, masks = self._probes(key for _, key, _ in lines)
            filter_words = twice_broadcast.value[word_indices // self.fold]
            candidates = [
                lines[i] for i in np.flatnonzero(filter_words & masks == masks)
            ]
            if candidates:
                row_indices, keys, line_numbers = zip(*candidates)
                columns = {
                    **{
                        name: docs[name].take(list(row_indices)) for name in KEY_COLUMNS
                    },
                    "digest": [hashlib.sha256(key).digest() for key in keys],
                    "numbers": pa.array(line_numbers, pa.list_(pa.int32())),
                }
                yield pa.record_batch(columns)

    def _lines(self, text: pa.Scalar) -> dict[bytes, list[int]]:
        """Map each normalized line of at least ``min_chars`` code points to its line numbers."""
        line_numbers: dict[bytes, list[int]] = {}
        min_chars = self.min_chars
        for line_number, line in enumerate(text.as_py().lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                line_numbers.setdefault(key, []).append(line_number)
        return line_numbers

    def _probes(self, keys: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index in the *once* filter and its bitmask within that word."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)
        masks = np.zeros_like(hashes)
        for _ in range(_BITS_PER_HASH):
            masks |= np.uint64(1) << (hashes & 63)
            hashes >>= 6
        return (hashes % (self.n_words * self.fold)).astype(np.int64), masks
