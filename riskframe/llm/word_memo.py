"""Tokenisation with a per-word cache, since most words in a corpus are repeats."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from riskframe.llm import arrays

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b".,:;!?"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_MAX_CACHE_BYTES = 96 << 20


def require_byte_level(spec: dict) -> None:
    """Raise unless the spec is plain byte-level BPE, which is safe to apply word by word."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in options)
        or spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(set(" \n") & set(token["content"]) for token in spec["added_tokens"])
        or any(token.get(flag) for token in spec["added_tokens"] for flag in flags)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


class WordMemo:
    """Encodes texts word by word, using a size-limited cache of token ids.

    Texts are split before a space and around a newline, unless whitespace or a special token
    follows, and between a letter and a punctuation mark. A byte-level tokenizer also splits at
    these positions, so the ids match those from encoding the whole text.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        special_tokens: Iterable[str],
    ):
        self._encode_words = encode_words
        special_bytes = [token.encode() for token in special_tokens]
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_bytes)]
        ] = False
        self._is_mark = np.isin(
            np.arange(256), list(set(_PUNCTUATION).difference(*special_bytes))
        )
        self._pages: list[pa.RecordBatch] = []

    @staticmethod
    def of_worker(
        broadcast: Broadcast, factory: Callable[[str], "WordMemo"]
    ) -> "WordMemo":
        """Get or create the worker's cache for a broadcast ``{"file": ...}``, reused across tasks."""
        if "memo" not in broadcast.value:
            broadcast.value["memo"] = factory(broadcast.value["file"])
        return broadcast.value["memo"]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        data, offsets = arrays.flatten_bytes(arrays.to_utf8_bytes(texts))
        boundaries = self._cuts(data, offsets)
        words = arrays.split_bytes(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return arrays.to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word boundaries of the texts stored in ``data`` at ``offsets``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        candidates = np.flatnonzero(data[:-1] <= max(_PUNCTUATION))
        # Ignore the lookahead at the end of a text: that byte belongs to the next text.
        byte = data[candidates]
        before_word = (
            self._opens_word[data[candidates + 1]] & ~is_boundary[candidates + 1]
        )
        is_space, is_newline = (before_word & (byte == ord(char)) for char in " \n")
        is_punctuation = self._is_mark[byte] & _IS_LETTER[data[candidates - 1]]
        is_boundary[candidates[is_space | is_newline | is_punctuation]] = True
        is_boundary[candidates[is_newline] + 1] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and storing any cache misses."""
        schema = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
        words = words.cast(pa.binary())
        matches = pc.index_in(pa.Table.from_batches(self._pages, schema)["word"], words)
        is_hit = matches.is_valid().to_numpy()
        hit_indices = matches.drop_null().to_numpy()
        page_ends = np.cumsum([len(page) for page in self._pages], dtype=np.int64)
        masks = np.split(is_hit, page_ends)
        id_chunks = [page["ids"].filter(mask) for page, mask in zip(self._pages, masks)]
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        for chunk in arrays.chunk_texts(new_words, 256 << 10):
            texts = [
                word.decode(errors="replace")
                for word in new_words[chunk].to_numpy(False)
            ]
            id_chunks.append(self._encode_words(texts))
            self._pages.append(
                pa.record_batch([new_words[chunk], id_chunks[-1]], schema)
            )
        if sum(page.nbytes for page in self._pages) > _MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            del self._pages[len(self._pages) // 2 :]
        result_indices = np.empty(len(words), np.int64)
        result_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(words)
        )
        return (
            pa.chunked_array(id_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(result_indices)
        )
