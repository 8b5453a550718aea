"""Toxicity scoring by compression distance, with one Zstandard dictionary per class.

Each window of a text is compressed with both dictionaries. A window is *flagged* if the toxic
dictionary saves at least a calibrated number of bytes over the non-toxic one, and a logistic
regression maps the flagged and total window counts to a score.

Toxic text consists mostly of non-toxic words, so dictionaries of each class's most *frequent*
strings, as chosen by Zstandard's built-in trainer, differ mainly by noise. They are trained
discriminatively instead: each contains the word prefixes that are characteristic of its class, plus
that class's closest partial matches to the other class's prefixes. Text is encoded so that a match
cannot begin in the middle of a word.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    posexplode,
    split,
    try_divide,
    xxhash64,
)

from riskframe.llm import arrays
from riskframe.llm.corpus import Corpus, from_null_safe_id, materialize
from riskframe.operators.joins import Lookup
from riskframe.runtime import create_small_df
from riskframe.sources.store import TableStore

_MODEL_SCHEMA = "ordinary binary, toxic binary, window_words int, min_saving int, weights array<double>"

_PREFIX_LENGTHS = range(3, 13)
# Minimum frequency ratio between classes and minimum G statistic for a discriminative prefix.
_MIN_CONTRAST = 12
_MIN_EVIDENCE = 13.0
# Candidate thresholds for calibration, in bytes saved per window.
_THRESHOLDS = (1, 2, 3, 4, 6, 8, 12)
_RIDGE_PENALTY = 0.1

_BYTE_CODES = np.array(
    [xxhash.xxh32_intdigest(bytes([b])) % 2**16 for b in range(256)], "<u2"
)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_WIDE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Windows are padded because Zstandard stores a block raw unless it compresses well enough, and
# does not search for matches in the last bytes of a block.
_LEAD_IN = bytes(32)
_LEAD_OUT = bytes(range(1, 9))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made of two compression dictionaries and calibration parameters."""

    ordinary: bytes
    toxic: bytes
    window_words: int
    min_saving: int = _THRESHOLDS[0]
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 6000,
        max_prefixes: int = 2000,
        window_words: int = 8,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> "ToxicityModel":
        """Train a model on the documents labelled 1 (toxic) or 0 (non-toxic) in ``labels``.

        The dictionaries are built from the ``max_prefixes`` most discriminative word prefixes in a
        sample of at most ``max_examples`` whole documents per class. The threshold and regression
        weights are calibrated on all labelled documents.

        Null ids and other label values are ignored, an id with both labels is treated as toxic, and
        duplicate rows count once. Without toxic examples, every text scores below 0.5.
        """
        corpus_df = Corpus.of(docs, text_column, id_column).rows
        corpus_df = corpus_df.select(from_null_safe_id(col("id")).alias("id"), "text")
        label = col(label_column).try_cast("double")
        label_lookup = Lookup.of(
            labels.filter(label.isin(0, 1))
            .groupBy(col(id_column).cast("long").alias("id"))
            .agg(F.max(label).cast("int").alias("label"))
            .join(corpus_df.select("id"), "id", "left_semi")
        )
        sample_df = _sample_training_texts(corpus_df, label_lookup.table, max_examples)
        model = cls(*_train_dictionaries(sample_df, max_prefixes), window_words)
        counts = model._flag_counts(col("text")).alias("counts")
        if label_lookup.is_small:
            calibration_df = label_lookup.join(corpus_df, ["id"], "inner").select(
                "id", "label", counts
            )
        else:
            # Compressing every text, even unlabelled ones, is cheaper than shuffling the texts.
            calibration_df = label_lookup.join(
                materialize(corpus_df.select("id", counts), "evidence"), ["id"], "inner"
            )
        min_saving, weights = _calibrate(calibration_df.distinct())
        return replace(model, min_saving=min_saving, weights=weights)

    def save(self, store: TableStore) -> None:
        """Write the model to the single-row table ``toxicity_model``."""
        store.replace(
            "toxicity_model",
            create_small_df(store.spark, [asdict(self)], _MODEL_SCHEMA),
        )

    @classmethod
    def load(cls, store: TableStore) -> "ToxicityModel":
        """Load the model written by :meth:`save`."""
        *fields, weights = store.read("toxicity_model").first()
        return cls(*fields, tuple(weights))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1 and the underlying ``n_flagged`` and ``n_windows`` counts.

        Each word belongs to exactly one window, regardless of text length. Null and empty texts are
        scored as a single unflagged window. A row's score depends only on its text. Input columns
        with the same name as an output column are overwritten.
        """
        corpus = Corpus.of(docs, text_column)
        counts_df = corpus.rows.withColumn("counts", self._flag_counts(col("text")))
        num_windows = col("counts")[0]
        num_flagged = col("counts")[1 + _THRESHOLDS.index(self.min_saving)]
        bias, flagged_weight, length_weight = self.weights
        log_length = log(greatest(num_windows, lit(1)))
        score = 1 / (
            1
            + exp(
                -(
                    bias
                    + flagged_weight * log1p(num_flagged)
                    + length_weight * log_length
                )
            )
        )
        return corpus.restore(
            counts_df,
            {"score": score, "n_flagged": num_flagged, "n_windows": num_windows},
        )

    def _flag_counts(self, text: Column) -> Column:
        """Return an array of the total window count followed by the flagged count per threshold."""

        @arrow_udf("array<long>")
        def flag_counts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_non_toxic = _build_compressor(self.ordinary).compress
            compress_toxic = _build_compressor(self.toxic).compress
            for texts in batches:
                for chunk in arrays.chunk_texts(texts):
                    windows, text_offsets = _encode_windows(
                        texts[chunk], self.window_words
                    )
                    savings = np.array(
                        [
                            len(compress_non_toxic(w)) - len(compress_toxic(w))
                            for w in windows
                        ],
                        int,
                    )
                    cumulative_flagged = [
                        arrays.lengths_to_offsets(savings >= threshold)[text_offsets]
                        for threshold in _THRESHOLDS
                    ]
                    counts = np.diff(
                        np.column_stack([text_offsets, *cumulative_flagged]), axis=0
                    )
                    yield arrays.to_list_array(
                        counts.ravel(), np.arange(len(text_offsets)) * counts.shape[1]
                    )

        return flag_counts_udf.asNondeterministic()(make_valid_utf8(text))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of lowercased words, each followed by one space, and the text offsets."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
    )
    data, offsets = arrays.flatten_bytes(arrays.append_terminator(lowercased, b" "))
    in_word = _IS_WORD_BYTE[data]
    keep_mask = in_word | np.roll(in_word, 1)
    text_lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    return np.where(in_word, data, 32)[keep_mask], arrays.lengths_to_offsets(
        text_lengths
    )


def _hash_word_prefixes(data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Encode each byte as a running checksum of its word, so only equal word prefixes match."""
    prefix_sums = np.zeros(len(data) + 1, "<u2")
    np.cumsum(_BYTE_CODES[data], out=prefix_sums[1:])
    return prefix_sums[1:] - np.repeat(
        prefix_sums[word_offsets[:-1]], np.diff(word_offsets)
    )


def _encode_windows(
    texts: pa.Array, window_words: int
) -> tuple[list[bytes], np.ndarray]:
    """Return a flat list of encoded windows and each text's offset into that list."""
    data, text_offsets = _normalize_texts(texts)
    word_offsets = np.append(0, np.flatnonzero(data == 32) + 1)
    word_counts = np.diff(np.searchsorted(word_offsets, text_offsets))
    is_window_start = (
        arrays.concat_ranges(np.zeros_like(word_counts), word_counts) % window_words
        == 0
    )
    window_offsets = np.append(word_offsets[:-1][is_window_start], len(data))
    windows = arrays.split_bytes(
        _hash_word_prefixes(data, word_offsets), window_offsets
    ).to_numpy(zero_copy_only=False)
    return [_LEAD_IN + window + _LEAD_OUT for window in windows], np.searchsorted(
        window_offsets, text_offsets
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Many entries share a prefix, so finding the longest match requires a deep search.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        search_log=6,
        min_match=6,
        hash_log=17,
        chain_log=16,
        window_log=17,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _sample_training_texts(
    corpus_df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts from each class.

    Exact duplicates and most near-duplicates are dropped because they would inflate prefix counts.
    """
    non_toxic_df, toxic_df = (
        labels.filter(col("label") == label).orderBy(xxhash64("id")).limit(max_examples)
        for label in (0, 1)
    )
    shingle_hashes_sql = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))"
    examples_df = (
        corpus_df.join(broadcast(non_toxic_df.union(toxic_df)), "id")
        .select("label", make_valid_utf8("text").alias("text"))
        .withColumn("words", split("text", " "))
        .groupBy("label", array_min(expr(shingle_hashes_sql)))
        .agg(F.min("text").alias("text"))
    )
    return materialize(examples_df.select("label", "text"), "examples")


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each prefix's document frequency per class. Whole words include a trailing space."""
    for batch in arrays.chunk_batches(batches, "text"):
        counters = (Counter(), Counter())
        texts = arrays.split_bytes(*_normalize_texts(batch["text"])).to_pylist()
        for label, text in zip(batch["label"].to_pylist(), texts):
            words = {word + b" " for word in text.split()}
            counters[label].update(
                {w[:n] for w in words for n in _PREFIX_LENGTHS if n <= len(w)}
            )
        prefixes = list(counters[0].keys() | counters[1].keys())
        columns = [
            pa.array([counter[prefix] for prefix in prefixes], pa.int64())
            for counter in counters
        ]
        yield pa.record_batch(
            [pa.array(prefixes, pa.binary()), *columns], ["opening", "n0", "n1"]
        )


def _train_dictionaries(sample_df: DataFrame, max_prefixes: int) -> list[bytes]:
    """Train the non-toxic and toxic dictionaries and return their contents in that order."""
    class_sizes = {0: 0, 1: 0} | dict(sample_df.groupBy("label").count().collect())
    counts_df = sample_df.mapInArrow(
        _count_prefixes, "opening binary, n0 long, n1 long"
    )
    counts_df = counts_df.groupBy("opening").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")
    )
    counts_df = materialize(counts_df.filter("n0 + n1 > 1"), "openings")
    prefix_labels = (
        _select_discriminative_prefixes(counts_df, class_sizes, max_prefixes)
        if all(class_sizes.values())
        else {}
    )
    subprefixes = {prefix[:n] for prefix in prefix_labels for n in _PREFIX_LENGTHS}
    count_rows = counts_df.filter(col("opening").isin(list(subprefixes))).collect()
    doc_freqs = {bytes(prefix): class_counts for prefix, *class_counts in count_rows}

    entries: tuple[list[bytes], list[bytes]] = ([], [])
    for prefix, label in prefix_labels.items():
        other_label = 1 - label
        candidates = (prefix[:n] for n in reversed(_PREFIX_LENGTHS))
        partial_matches = (
            p
            for p in candidates
            if doc_freqs[p][other_label] > doc_freqs[prefix][other_label]
        )
        entries[label].append(prefix)
        entries[other_label].append(next(partial_matches, b""))
    return [_build_dictionary_content(prefixes) for prefixes in entries]


def _select_discriminative_prefixes(
    counts_df: DataFrame, class_sizes: dict[int, int], max_prefixes: int
) -> dict[bytes, int]:
    """Map the most discriminative prefixes to their class. No selected prefix extends another."""
    total_docs = class_sizes[0] + class_sizes[1]
    doc_freq = col("n0") + col("n1")
    g_statistic = lit(0.0)
    for label, class_size in class_sizes.items():
        class_freq = col(f"n{label}")
        for observed, marginal in (
            (class_freq, doc_freq),
            (class_size - class_freq, total_docs - doc_freq),
        ):
            term = (
                2
                * observed
                * log(try_divide(observed * total_docs, marginal * class_size))
            )
            g_statistic += coalesce(term, lit(0.0))
    # Smooth with a pseudocount of 0.5, split in proportion to class size, to keep the ratio finite.
    freq_ratio = (col("n1") / class_sizes[1] + 0.5 / total_docs) / (
        col("n0") / class_sizes[0] + 0.5 / total_docs
    )
    ranked_df = (
        counts_df.filter(~freq_ratio.between(1 / _MIN_CONTRAST, _MIN_CONTRAST))
        .filter(g_statistic >= _MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), desc("opening"))
        .select("opening", (freq_ratio > 1).cast("int"))
    )
    prefix_labels, covered_prefixes = {}, set()
    for prefix, label in ranked_df.take(max_prefixes):
        subprefixes = {bytes(prefix[:n]) for n in _PREFIX_LENGTHS}
        if bytes(prefix) not in covered_prefixes and subprefixes.isdisjoint(
            prefix_labels
        ):
            prefix_labels[bytes(prefix)] = label
            covered_prefixes |= subprefixes
    return prefix_labels


def _build_dictionary_content(prefixes: list[bytes]) -> bytes:
    """Encode prefixes into fixed-width slots so a match costs the same in both dictionaries."""
    data, offsets = arrays.flatten_bytes(pa.array(prefixes, pa.large_binary()))
    encoded = arrays.split_bytes(
        _hash_word_prefixes(data, offsets), offsets
    ).to_pylist()
    slot_size = _BYTE_CODES.itemsize * _PREFIX_LENGTHS.stop
    return b"".join(entry.ljust(slot_size, b"\xff") for entry in [b"", *encoded, b""])


def _calibrate(calibration_df: DataFrame) -> tuple[int, tuple[float, float, float]]:
    """Return the threshold whose logistic regression has the lowest loss, and the fitted weights.

    Log features are rounded to one decimal place to bound the size of the collected histogram.
    """
    log_length = F.round(log(greatest(col("counts")[0], lit(1))), 1).alias("length")
    histogram_df = (
        calibration_df.select(
            "label", log_length, posexplode(F.slice("counts", 2, len(_THRESHOLDS)))
        )
        .groupBy("pos", "label", F.round(log1p("col"), 1), "length")
        .count()
    )
    bins = np.array(sorted(map(tuple, histogram_df.collect())), float).reshape(-1, 5)
    # One synthetic non-toxic example with no flags keeps the fit defined when there are no labels.
    synthetic_example = [0, 0, 0, 1]
    fits = [
        _fit_logistic(*np.vstack([bins[bins[:, 0] == i, 1:], synthetic_example]).T)
        for i in range(len(_THRESHOLDS))
    ]
    best_index = min(range(len(fits)), key=lambda i: fits[i][0])
    return _THRESHOLDS[best_index], fits[best_index][1]


def _fit_logistic(
    labels: np.ndarray,
    log_flagged: np.ndarray,
    log_length: np.ndarray,
    counts: np.ndarray,
) -> tuple[float, tuple[float, float, float]]:
    """Fit a ridge logistic regression with damped Newton steps and return the loss and weights."""
    features = np.column_stack([np.ones(len(labels)), log_flagged, log_length])
    weights = np.zeros(3)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (counts * (labels - probs)) - _RIDGE_PENALTY * weights
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    logits = features @ weights
    return counts @ (np.logaddexp(0, logits) - labels * logits), tuple(weights.tolist())
