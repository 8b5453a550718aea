"""Byte-level BPE as a streaming transducer with bounded lookahead.

Later input can change earlier tokens only through a chain of merges of increasing rank, so the
merge list determines a lookahead distance beyond which tokens are final (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). The encoder applies merges to a fixed-size buffer,
emits the tokens that are at least that far from its end, and refills it. Encoding is vectorised
across pre-tokens, each of which occupies one lane (a contiguous segment) of a shared array.
"""

import codecs
import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Regex, normalizers

from riskframe.llm import arrays
from riskframe.llm.corpus import Corpus
from riskframe.llm.word_memo import WordMemo, require_byte_level

# Byte-level pre-tokenizer regex, with placeholders for letters L, numbers N and whitespace S.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Bytes that a byte-level vocabulary maps to their own code point. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_DECODE_BLOCK_SIZE = 1 << 16


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    ids_column: str = "token_ids",
    decoded_column: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Add a column with the token ids of each full text, matching the ``tokenizers`` library.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit
    integers. Setting ``decoded_column`` also decodes them in the same UDF, which avoids the extra
    Python worker that :func:`decode_token_ids` would need.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null and
    empty texts produce no ids. Each row is encoded independently, regardless of its other columns.
    Output columns replace input columns of the same name.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    require_byte_level(json.loads(tokenizer_json))
    pattern = build_pretokenizer_pattern()
    broadcast = docs.sparkSession.sparkContext.broadcast({"file": tokenizer_json})

    def create_memo(spec_json: str) -> WordMemo:
        encoder = Encoder(json.loads(spec_json), pattern)
        return WordMemo(encoder.encode, encoder.special_ids)

    @arrow_udf(f"ids {'binary' if packed else 'array<int>'}, text string")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = decoded_column and Decoder(
            get_token_bytes(json.loads(broadcast.value["file"]))
        )
        for texts in batches:
            for chunk in arrays.chunk_texts(texts):
                ids = WordMemo.of_worker(broadcast, create_memo).encode(texts[chunk])
                text = (
                    decoder.decode_all(ids)
                    if decoder
                    else pa.nulls(len(ids), pa.string())
                )
                if packed:
                    ids = arrays.split_bytes(
                        ids.values.to_numpy(), ids.offsets.to_numpy()
                    )
                    ids = ids.cast(pa.binary())
                yield pa.StructArray.from_arrays([ids, text], ["ids", "text"])
                # Python workers are reused across tasks, and Arrow would retain the freed memory.
                pa.default_memory_pool().release_unused()

    corpus = Corpus.of(docs, text_column)
    # Mark the UDF nondeterministic so the optimiser does not repeat it for each use of its result.
    encoded_df = corpus.rows.withColumn(
        "tokens", encode_batches.asNondeterministic()("text")
    )
    decoded_output = {decoded_column: col("tokens.text")} if decoded_column else {}
    return corpus.restore(encoded_df, {ids_column: col("tokens.ids"), **decoded_output})


def decode_token_ids(ids: Column | str, tokenizer_file: str) -> Column:
    """Decode each array of token ids to text, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    token_bytes = get_token_bytes(
        json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(token_bytes)
        for batch in batches:
            for chunk in arrays.chunk_by_size(arrays.get_list_lengths(batch), 1 << 20):
                yield decoder.decode_all(batch[chunk])

    return decode_batches(ids)


def build_pretokenizer_pattern() -> str:
    """Build the pre-tokenizer regex using the ``tokenizers`` library's character classes.

    Python's regexes follow different Unicode versions and would split newer scripts differently.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )

    def expand_char_class(char_class: str) -> str:
        filter_chars = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str
        chars = "".join(
            filter_chars(all_chars[i : i + 65536])
            for i in range(0, len(all_chars), 65536)
        )
        code_points = np.frombuffer(chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    return _PRETOKENIZER_TEMPLATE.format(
        L=expand_char_class(r"\p{L}"),
        N=expand_char_class(r"\p{N}"),
        S=expand_char_class(r"\s"),
    )


def _build_char_to_byte_map() -> dict[str, int]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    remapped = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | remapped


def get_token_bytes(spec: dict) -> list[bytes]:
    """Return the bytes of each token in a tokenizer spec, indexed by token id."""
    require_byte_level(spec)
    char_to_byte = _build_char_to_byte_map()
    added_tokens = {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    bytes_by_id = {
        token_id: added_tokens.get(token_id)
        or bytes(char_to_byte[char] for char in token)
        for token, token_id in spec["model"]["vocab"].items()
    } | added_tokens
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def compute_required_lookahead(
    rules: list[tuple[int, int, int]], sizes: list[int]
) -> int:
    """Return the number of trailing buffer bytes whose tokens can change with further input.

    ``rules`` holds the left, right and merged id of each merge in rank order. The tokenisations
    with and without further input agree up to a boundary, initially the end of the buffer. A merge
    across the boundary shifts it left by the size of the left token. ``max_shift[t]`` is the
    largest possible shift while token ``t`` immediately follows the boundary.
    """
    ranks = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
    max_shift = [0] * len(sizes)
    for rank, (left, right, merged) in enumerate(rules):
        if (
            ranks[merged] != rank
            or max(ranks.get(left, -1), ranks.get(right, -1)) > rank
        ):
            raise ValueError(
                "Each token has to be made by one merge, before any merge uses it"
            )
        max_shift[left] = max_shift[merged] = max(
            max_shift[left], max_shift[right] + sizes[left]
        )
    return max(max_shift)


class Encoder:
    """Streaming BPE encoder. Each lane buffers at most ``buffer_bytes`` of text."""

    def __init__(self, spec: dict, pattern: str):
        sizes = [len(token_bytes) for token_bytes in get_token_bytes(spec)]
        vocab = spec["model"]["vocab"]
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        self.lookahead = compute_required_lookahead(rules, sizes)
        self.buffer_bytes = 4 * (self.lookahead + max(sizes))
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._sizes = np.array(sizes)
        self._ranks = pd.Index(left * len(sizes) + right)
        char_to_byte = _build_char_to_byte_map()
        self._byte_ids = np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self._pieces = re.compile(pattern).findall
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._split = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokens = []
        special_ids_by_index = {}
        text_offsets = [0]
        for text in texts:
            for i, segment in enumerate(self._split(text)):
                if i % 2:
                    # Use a one-byte placeholder for the special token; its id is set below.
                    special_ids_by_index[len(pretokens)] = self.special_ids[segment]
                    pretokens.append(" ")
                else:
                    pretokens += self._pieces(segment)
            text_offsets.append(len(pretokens))
        ids, offsets = self._transduce(
            *arrays.flatten_bytes(pa.array(pretokens, pa.large_binary()))
        )
        ids[offsets[list(special_ids_by_index)]] = list(special_ids_by_index.values())
        return arrays.to_list_array(ids.astype(np.int32), offsets[text_offsets])

    def _transduce(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each pre-token in its own lane; return the flat ids and per-pre-token offsets."""
        cursors = offsets[:-1].copy()
        ends = offsets[1:]
        emitted = []
        for chunk in arrays.chunk_by_size(
            np.minimum(ends - cursors, self.buffer_bytes), 1 << 17
        ):
            active = np.arange(chunk.start, chunk.stop)
            while len(active := active[cursors[active] < ends[active]]):
                remaining = ends[active] - cursors[active]
                buffered = np.minimum(remaining, self.buffer_bytes)
                symbols = self._byte_ids[
                    data[arrays.concat_ranges(cursors[active], buffered)]
                ]
                ids, lanes = self._merge(
                    symbols, np.repeat(np.arange(len(active)), buffered)
                )
                bytes_to_end = np.cumsum(buffered)[lanes] - np.cumsum(self._sizes[ids])
                is_final = (buffered == remaining)[lanes] | (
                    bytes_to_end >= self.lookahead
                )
                pretoken_indices = active[lanes[is_final]]
                np.add.at(cursors, pretoken_indices, self._sizes[ids[is_final]])
                emitted.append((ids[is_final], pretoken_indices))
        ids, pretoken_indices = _sort_by_lane(emitted)
        return ids, arrays.lengths_to_offsets(
            np.bincount(pretoken_indices, minlength=len(ends))
        )

    def _merge(
        self, ids: np.ndarray, lanes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly apply the lowest-ranked matching merge in each lane until none applies."""
        finished, no_rule = [], len(self._ranks)
        while len(ids):
            ranks = np.append(
                self._ranks.get_indexer(ids[:-1] * len(self._sizes) + ids[1:]), -1
            )
            starts = arrays.find_run_starts(lanes)
            ranks[starts - 1] = -1
            ranks[ranks < 0] = no_rule
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_ranks < no_rule
            finished.append((ids[~is_active], lanes[~is_active]))
            positions = arrays.drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[positions] = self._merged[ranks[positions]]
            is_active[positions + 1] = False
            ids, lanes = ids[is_active], lanes[is_active]
        return _sort_by_lane(finished)


def _sort_by_lane(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ids, lanes = np.concatenate([np.empty((2, 0), np.int64), *parts], axis=1)
    order = np.argsort(lanes, kind="stable")
    return ids[order], lanes[order]


class Decoder:
    """Incremental token decoder. Its state is an incomplete UTF-8 character of at most 3 bytes."""

    def __init__(self, token_bytes: list[bytes]):
        self._spellings = np.array([*token_bytes, b""], object)
        self.pending = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return the characters they complete."""
        clipped_ids = np.clip(ids, -1, len(self._spellings) - 1)
        data = self.pending + b"".join(self._spellings[clipped_ids].tolist())
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any pending bytes and reset the decoder for the next text."""
        remaining, self.pending = self.pending, b""
        return remaining.decode(errors="replace")

    def decode(self, ids: np.ndarray) -> str:
        """Decode one complete sequence of token ids, block by block."""
        blocks = (
            ids[i : i + _DECODE_BLOCK_SIZE]
            for i in range(0, len(ids), _DECODE_BLOCK_SIZE)
        )
        return "".join([*map(self.feed, blocks), self.finish()])

    def decode_all(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        row_bounds = pairwise(
            arrays.lengths_to_offsets(arrays.get_list_lengths(id_lists))
        )
        return pa.array(
            [self.decode(ids[start:stop]) for start, stop in row_bounds], pa.string()
        )
