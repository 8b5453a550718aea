"""Exact substring deduplication with a sparse suffix array.

A *window* is ``min_words`` consecutive words. Its *anchor* is the start of its minimiser, the
k-gram with the smallest hash. Identical windows have their anchors at the same offset, so only the
suffixes that start at anchors, about one in twenty, need to be sorted (Grabowski and Raniszewski,
"Sampled suffix array with minimizers", 2017).

1. Anchors whose k-gram is unique in the corpus are filtered out before any suffix is shuffled.
2. The remaining suffixes are range-partitioned by k-gram and location, which spreads a frequent
   passage across many tasks, and sorted in blocks. The longest common prefix (LCP) of adjacent
   suffixes gives the match length to the right; the LCP of the reversed words before the anchor
   gives the match length to the left.
3. A k-gram at a block boundary may also occur in other blocks. For these k-grams, only the first
   occurrence of each distinct window in a block is matched across blocks, using its digest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    struct,
    when,
    xxhash64,
)

from riskframe.llm import arrays
from riskframe.llm.corpus import KEY_COLUMNS, Corpus
from riskframe.operators.ordering import get_max_slices

# The windows around an anchor are encoded as a bitmask in one signed 64-bit integer.
_MAX_WINDOWS_PER_ANCHOR = 63
_GRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOCATION_SCHEMA = "id long, version long, position long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = (
    "text string, n_words long, n_repeated_words long, n_removed_words long, "
    f"repeated_spans {_SPANS_TYPE}, removed_spans {_SPANS_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. A word is *repeated* if a window
    containing it occurs anywhere else, including in the same document, and *removed* if such a
    window occurs at a smaller id or position. Returns the input rows with the deduplicated text,
    ``n_words``, ``n_repeated_words``, ``n_removed_words``, ``repeated_spans`` and
    ``removed_spans``. Spans are end-exclusive code point offsets into the original text.

    Null, empty and short texts are unchanged, and long texts are searched without truncation. Null
    ids sort first. Rows with the same id and text are treated as one document: they do not count
    as repeats of each other, and all get the same result. Input columns with the same name as an
    output column are overwritten.
    """
    if min_words < 2:
        raise ValueError("A passage needs at least two words")
    finder = _DuplicateWindowFinder(
        min_words, max(1, min_words // 3, min_words + 1 - _MAX_WINDOWS_PER_ANCHOR)
    )
    corpus = Corpus.of(docs, text_column, id_column)
    texts_df = corpus.rows.select("id", "text", "version")
    unique_anchors_df = (
        texts_df.mapInArrow(finder.anchors, f"gram long, {_LOCATION_SCHEMA}")
        .groupBy("gram")
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in [*KEY_COLUMNS, "position"]),
        )
        .filter("n = 1")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("position").alias("lone"))
    )
    matches_df = (
        texts_df.join(unique_anchors_df, KEY_COLUMNS, "left")
        .mapInArrow(
            finder.suffixes, f"gram long, {_LOCATION_SCHEMA}, lead long, context binary"
        )
        # Duplicate passages compress well, so coalescing small partitions would cause skew.
        .repartitionByRange(
            get_max_slices(docs.sparkSession), "gram", *KEY_COLUMNS, "position"
        )
        # A total order keeps block boundaries, and so the output, deterministic on task retries.
        .sortWithinPartitions("gram", *KEY_COLUMNS, "position")
        .mapInArrow(
            finder.matches,
            f"{_LOCATION_SCHEMA}, repeated long, removed long, digest binary",
        )
    )
    doc_matches_df = (
        _resolve_cross_block_matches(matches_df)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set(struct("position", "repeated", "removed")).alias("marks"))
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_passages_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, matches in batches:
            for chunk in arrays.chunk_texts(texts):
                yield finder.cut(texts[chunk], matches[chunk])

    result_df = corpus.rows.join(doc_matches_df, KEY_COLUMNS, "left")
    result_df = result_df.withColumn(
        "outcome", remove_passages_udf.asNondeterministic()("text", "marks")
    )
    output_columns = {
        name: col("outcome")[name]
        for name in result_df.schema["outcome"].dataType.names
    }
    return corpus.restore(
        result_df, {text_column: output_columns.pop("text"), **output_columns}
    )


def _resolve_cross_block_matches(matches_df: DataFrame) -> DataFrame:
    """Match boundary windows across blocks by digest. Each digest has at most one row per block."""
    is_resolved = col("digest").isNull()
    location = struct(*KEY_COLUMNS, "position")
    digest_window = Window.partitionBy(
        "digest", when(is_resolved, xxhash64(*KEY_COLUMNS, "position"))
    )
    first_location = F.min(location).over(digest_window)
    last_location = F.max(location).over(digest_window)
    return matches_df.select(
        *KEY_COLUMNS,
        "position",
        when(is_resolved | (first_location != last_location), col("repeated"))
        .otherwise(0)
        .alias("repeated"),
        when(is_resolved | (first_location != location), col("removed"))
        .otherwise(0)
        .alias("removed"),
    ).filter("repeated != 0")


class _TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = arrays.flatten_bytes(
            arrays.append_terminator(texts, b" ")
        )
        is_whitespace = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        self.edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts, self.ends = self.edges[::2], self.edges[1::2]
        self.firsts = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def coded(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words and return the word ids and the vocabulary."""
        segments = arrays.split_bytes(self.data, np.append(self.edges, len(self.data)))
        encoded = segments.take(np.arange(0, len(self.edges), 2)).dictionary_encode()
        return (
            encoded.indices.to_numpy(),
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        )


class _SortedRows:
    """The sort order and longest common prefix (LCP) array for rows of word ids."""

    def __init__(self, rows: np.ndarray):
        sort_keys = rows.view(
            np.dtype((np.void, rows.shape[1] * rows.itemsize))
        ).ravel()
        self.order = np.argsort(sort_keys, kind="stable")
        sorted_rows = rows[self.order]
        in_common_prefix = np.logical_and.accumulate(
            sorted_rows[1:] == sorted_rows[:-1], axis=1
        )
        self.common = np.append(0, in_common_prefix.sum(axis=1))

    def runs(self, prefix_length: int) -> np.ndarray:
        """Return a group id for each row, grouping by the first ``prefix_length`` words."""
        group_ids = np.empty(len(self.order), np.int64)
        group_ids[self.order] = np.cumsum(self.common < prefix_length)
        return group_ids


@dataclass(frozen=True)
class _DuplicateWindowFinder:
    """Executor-side steps for windows of ``length`` words and k-grams of ``gram`` words."""

    length: int
    gram: int

    @property
    def choices(self) -> int:
        """The number of k-grams in a window."""
        return self.length - self.gram + 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the k-gram hash and location of every anchor."""
        for batch in arrays.chunk_batches(batches, "text"):
            words = _TokenizedTexts(batch["text"])
            gram_hashes, anchors, _, _ = self._minimisers(words)
            yield pa.record_batch(
                {"gram": gram_hashes, **_get_anchor_locations(batch, words, anchors)}
            )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each non-unique anchor (not in ``lone``) with the text spanned by its windows."""
        for batch in arrays.chunk_batches(batches, "text"):
            words = _TokenizedTexts(batch["text"])
            minimisers = self._minimisers(words)
            doc_offsets = np.repeat(
                words.firsts[:-1], arrays.get_list_lengths(batch["lone"])
            )
            is_candidate = ~np.isin(
                minimisers[1], doc_offsets + arrays.flatten_lists(batch["lone"])
            )
            gram_hashes, anchors, first_windows, last_windows = (
                values[is_candidate] for values in minimisers
            )
            starts, ends = (
                words.starts[first_windows],
                words.ends[last_windows + self.length - 1],
            )
            data = words.data.tobytes()
            for chunk in arrays.chunk_by_size(ends - starts, 8 << 20):
                contexts = [
                    data[start:end]
                    for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
                ]
                yield pa.record_batch(
                    {
                        "gram": gram_hashes[chunk],
                        **_get_anchor_locations(batch, words, anchors[chunk]),
                        "lead": anchors[chunk] - first_windows[chunk],
                        "context": pa.array(contexts, pa.binary()),
                    }
                )

    def _minimisers(self, words: _TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return each anchor's k-gram hash, word index, and first and last window start."""
        word_ids, vocabulary = words.coded()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            word_ids
        ]
        word_hashes = np.pad(word_hashes, (0, self.length))
        gram_hashes = np.zeros(len(word_hashes) - self.gram + 1, np.uint64)
        for shift in range(self.gram):
            gram_hashes += word_hashes[shift : shift + len(gram_hashes)]
            gram_hashes *= _GRAM_MULTIPLIER
        # Pack the position into the low 32 bits so the minimum identifies the leftmost minimiser.
        rolling_min = (gram_hashes >> 32 << 32) | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts = arrays.concat_ranges(
            words.firsts[:-1], np.maximum(words.counts - self.length + 1, 0)
        )
        anchors = (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
        first = arrays.find_run_starts(anchors)
        last = first + np.diff(first, append=len(anchors)) - 1
        return (
            gram_hashes[anchors[first]].view(np.int64),
            anchors[first],
            window_starts[first],
            window_starts[last],
        )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield bitmasks of the repeated and removed windows for each anchor.

        Bit ``n`` represents the window that starts ``n`` words before the anchor.
        """
        for block in arrays.chunk_batches(batches, "context"):
            yield from self._match_block(block)

    def _match_block(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _TokenizedTexts(block["context"])
        left_lengths = block["lead"].to_numpy()
        word_ids, vocabulary = words.coded()
        anchors = words.firsts[:-1] + left_lengths
        right_lengths = words.counts - left_lengths

        def sort_contexts(
            starts: np.ndarray, direction: int, lengths: np.ndarray
        ) -> _SortedRows:
            offsets = np.arange(max(1, lengths.max()))
            rows = word_ids.take(starts[:, None] + direction * offsets, mode="clip")
            return _SortedRows(np.where(offsets < lengths[:, None], rows, -1))

        right_contexts = sort_contexts(anchors, 1, right_lengths)
        left_contexts = sort_contexts(anchors - 1, -1, left_lengths)
        locations = block.select([*KEY_COLUMNS, "position"])
        _, rank = np.unique(
            np.column_stack(locations.columns), axis=0, return_inverse=True
        )
        location_order = np.argsort(rank)
        gram_hashes = block["gram"].to_numpy()
        is_boundary = (gram_hashes == gram_hashes[0]) | (gram_hashes == gram_hashes[-1])
        repeated, removed = np.zeros((2, len(block)), np.int64)
        boundary_rows, boundary_bits, digests = [], [], []
        for offset in range(self.choices):
            rows = location_order[
                ((left_lengths >= offset) & (right_lengths >= self.length - offset))[
                    location_order
                ]
            ]
            window_keys = right_contexts.runs(self.length - offset) * (
                len(block) + 1
            ) + left_contexts.runs(offset)
            _, first_indices, group_ids = np.unique(
                window_keys[rows], return_index=True, return_inverse=True
            )
            is_duplicate = rank[rows] > rank[rows[first_indices]][group_ids]
            removed[rows[is_duplicate]] |= 1 << offset
            repeated[rows[np.bincount(group_ids, is_duplicate)[group_ids] > 0]] |= (
                1 << offset
            )
            for row in rows[first_indices][is_boundary[rows[first_indices]]].tolist():
                window = word_ids[anchors[row] - offset :][: self.length].tolist()
                digests.append(
                    xxhash.xxh3_128_digest(
                        b" ".join([vocabulary[word_id] for word_id in window])
                    )
                )
                boundary_rows.append(row)
                boundary_bits.append(1 << offset)
        matched_rows = np.flatnonzero(repeated)
        boundary_masks = np.array(boundary_bits, np.int64)
        column_names = [*locations.schema.names, "repeated", "removed", "digest"]
        for rows, *match_columns in (
            (
                matched_rows,
                repeated[matched_rows],
                removed[matched_rows],
                pa.nulls(len(matched_rows), pa.binary()),
            ),
            (
                np.array(boundary_rows, np.int64),
                boundary_masks,
                boundary_masks,
                pa.array(digests, pa.binary()),
            ),
        ):
            yield pa.record_batch(
                [*locations.take(rows).columns, *match_columns], column_names
            )

    def cut(self, texts: pa.Array, matches: pa.Array) -> pa.StructArray:
        """Convert each text's matched windows to spans and delete those marked as removed."""
        words = _TokenizedTexts(texts)
        flat_matches = matches.flatten()
        anchors = np.repeat(words.firsts[:-1], arrays.get_list_lengths(matches))
        anchors += flat_matches.field("position").to_numpy()
        repeated, removed = (
            self._covered(words, anchors, flat_matches.field(name).to_numpy())
            for name in ("repeated", "removed")
        )
        # Drop each removed word with its trailing whitespace, and drop the text terminators.
        stops = np.append(words.starts[1:], len(words.data))[: len(words.starts)]
        stops = np.minimum(stops, words.text_offsets[words.owners + 1])
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[
            arrays.concat_ranges(words.starts[removed], (stops - words.starts)[removed])
        ] = False
        keep_mask[words.text_offsets[1:] - 1] = False
        text_lengths = np.add.reduceat(
            keep_mask, words.text_offsets[:-1], dtype=np.int64
        )
        deduped_texts = arrays.split_bytes(
            words.data[keep_mask], arrays.lengths_to_offsets(text_lengths)
        ).cast(pa.binary())
        nullable_indices = pa.array(
            np.arange(len(texts)), mask=texts.is_null().to_numpy(False)
        )
        result = {
            "text": deduped_texts.take(nullable_indices).view(pa.string()),
            "n_words": words.counts,
            "n_repeated_words": np.bincount(
                words.owners[repeated], minlength=len(texts)
            ),
            "n_removed_words": np.bincount(words.owners[removed], minlength=len(texts)),
            "repeated_spans": _mask_to_spans(words, repeated),
            "removed_spans": _mask_to_spans(words, removed),
        }
        return pa.record_batch(result).to_struct_array()

    def _covered(
        self, words: _TokenizedTexts, anchors: np.ndarray, bitmasks: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the words covered by the windows set in ``bitmasks``."""
        match_indices, offsets = np.nonzero(
            bitmasks[:, None] >> np.arange(self.choices) & 1
        )
        cumulative_starts = np.cumsum(
            np.bincount(anchors[match_indices] - offsets, minlength=len(words.starts))
        )
        return np.flatnonzero(
            cumulative_starts
            > np.pad(cumulative_starts, (self.length, 0))[: len(cumulative_starts)]
        )


def _get_anchor_locations(
    batch: pa.RecordBatch, words: _TokenizedTexts, anchors: np.ndarray
) -> dict:
    doc_indices = words.owners[anchors]
    keys = {name: batch[name].take(doc_indices) for name in KEY_COLUMNS}
    return {**keys, "position": anchors - words.firsts[doc_indices]}


def _mask_to_spans(words: _TokenizedTexts, word_indices: np.ndarray) -> pa.ListArray:
    """Merge consecutive ``word_indices`` into spans of code point offsets for each text."""
    run_starts = arrays.find_run_starts(
        word_indices + words.owners[word_indices] - np.arange(len(word_indices))
    )
    first = word_indices[run_starts]
    last = word_indices[run_starts + np.diff(run_starts, append=len(word_indices)) - 1]
    doc_indices = words.owners[first]
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.text_offsets[doc_indices],
            words.starts[first],
            words.ends[last],
        )
    )
    spans = pa.record_batch(
        {"start": start - text_start, "end": end - text_start}
    ).to_struct_array()
    return arrays.to_list_array(
        spans, np.searchsorted(doc_indices, np.arange(len(words.firsts)))
    )
