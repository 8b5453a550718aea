"""Re-Pair compression of one sequence of token ids (Larsson and Moffat, 2000).

The most frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Pairs of
similar frequency are batched into one pass, so each pass takes only a few array operations.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from riskframe.llm import arrays

# Index the offset of every Nth symbol so that a range can be located without a full scan.
_SEEK_INDEX_INTERVAL = 512
# Factor by which the pair frequency threshold is lowered on each pass.
_FREQUENCY_STEP = 12
# Once only rare pairs remain, stop when a pass shortens the sequence by less than this fraction.
_MIN_SAVINGS_RATIO = 0.03
_SLOT_BITS = 19
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

# Schema of a serialised grammar. The arrays hold little-endian unsigned integers: symbols take
# ``symbol_bytes`` bytes, everything else takes four.
SCHEMA = (
    "symbol_bytes int, terminals binary, rules binary, lengths binary, sequence binary, "
    "marks binary"
)


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Terminal symbol ``s`` maps to token id ``terminals[s]``. Higher symbols are nonterminals, each
    defined by a pair of symbols in ``rules``. ``lengths[s]`` is the number of ids a symbol expands
    to, and ``marks`` is a sparse seek index of the uncompressed offsets of symbols in ``sequence``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_count: int = 6) -> "Grammar":
        """Compress ``ids``, skipping pairs rarer than ``min_count`` because rules cost storage."""
        encoded = pa.array(ids).dictionary_encode()
        terminals = encoded.dictionary.to_numpy()
        symbol_dtype = np.dtype("<u2" if len(terminals) <= 3 << 14 else "<u4")
        sequence = encoded.indices.to_numpy().astype(symbol_dtype)
        rules = np.empty((0, 2), symbol_dtype)
        lengths = np.ones(len(terminals), "<u4")
        threshold = len(sequence)
        while (
            len(sequence) > 1
            and (capacity := np.iinfo(symbol_dtype).max + 1 - len(lengths)) > 0
        ):
            prev_len = len(sequence)
            adjacent_pairs = _pack_adjacent_pairs(sequence)
            distinct, counts = np.unique(adjacent_pairs, return_counts=True)
            threshold = max(
                min_count, min(threshold, int(counts.max())) // _FREQUENCY_STEP
            )
            frequent = np.flatnonzero(counts >= threshold)
            # Break ties by hash, or a pass might replace only one pair of a repeated passage.
            candidates = distinct[
                frequent[
                    np.lexsort([_hash_to_slots(distinct[frequent]), counts[frequent]])
                ]
            ]
            sequence, replaced = _replace_pairs(
                sequence, adjacent_pairs, candidates[-capacity:], len(lengths)
            )
            new_rules = replaced.view(symbol_dtype).reshape(-1, 2)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype="<u4")]
            )
            if (
                threshold == min_count
                and prev_len - len(sequence) < _MIN_SAVINGS_RATIO * prev_len
            ):
                break
        seek_index = arrays.lengths_to_offsets(lengths[sequence])[
            :-1:_SEEK_INDEX_INTERVAL
        ]
        return cls(
            terminals.astype("<u4"),
            rules.ravel(),
            lengths,
            sequence,
            seek_index.astype("<u4"),
        )

    def to_record(self) -> dict:
        """Serialise the grammar to a record matching ``SCHEMA``."""
        buffers = {
            field.name: getattr(self, field.name).tobytes() for field in fields(self)
        }
        return {"symbol_bytes": self.sequence.itemsize, **buffers}

    @classmethod
    def from_record(cls, record: dict) -> "Grammar":
        """Deserialise a record produced by :meth:`to_record`."""
        symbol_dtype = f"<u{record['symbol_bytes']}"
        return cls(
            **{
                name: np.frombuffer(record[name], symbol_dtype)
                for name in ("rules", "sequence")
            },
            **{
                n: np.frombuffer(record[n], "<u4")
                for n in ("terminals", "lengths", "marks")
            },
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decompressing only the overlapping blocks."""
        first_block, last_block = np.searchsorted(self.marks, [start + 1, stop])
        if first_block == 0 or stop <= start:
            return np.empty(0, "<u4")
        base_offset = int(self.marks[first_block - 1])
        symbols = self.sequence[
            (first_block - 1) * _SEEK_INDEX_INTERVAL : last_block * _SEEK_INDEX_INTERVAL
        ].astype(np.intp)
        offsets = arrays.lengths_to_offsets(self.lengths[symbols])
        leaves = np.empty(offsets[-1], np.intp)
        positions = offsets[:-1]
        left_symbols, right_symbols = self.rules.astype(np.intp).reshape(-1, 2).T
        while len(symbols):
            leaves[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.terminals))
            rule_ids = symbols[nonterminals] - len(self.terminals)
            positions = positions[nonterminals]
            symbols = np.concatenate([left_symbols[rule_ids], right_symbols[rule_ids]])
            positions = np.concatenate(
                [positions, positions + self.lengths[symbols[: len(rule_ids)]]]
            )
        return self.terminals[leaves[start - base_offset : stop - base_offset]]


def _pack_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer using a strided view."""
    pair_dtype = f"<u{2 * sequence.itemsize}"
    return np.ndarray(
        len(sequence) - 1, pair_dtype, sequence, strides=sequence.itemsize
    ).copy()


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    """Map each packed pair to a hash table slot using Fibonacci hashing."""
    bit_width = 8 * pairs.itemsize
    return (pairs * (_GOLDEN_RATIO >> 64 - bit_width) >> bit_width - _SLOT_BITS).astype(
        np.intp
    )


def _replace_pairs(
    sequence: np.ndarray,
    adjacent_pairs: np.ndarray,
    candidates: np.ndarray,
    next_symbol: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Replace candidate pairs with new symbols; return the new sequence and the replaced pairs.

    On an overlap or hash collision, the pair that comes later in ``candidates`` takes priority and
    the other is deferred to a later pass.
    """
    priority_table = np.zeros(1 << _SLOT_BITS, sequence.dtype)
    priority_table[_hash_to_slots(candidates)] = np.arange(1, len(candidates) + 1)
    priority = priority_table[_hash_to_slots(adjacent_pairs)]
    priority *= np.insert(candidates, 0, 0).take(priority) == adjacent_pairs
    is_selected = priority > 0
    is_selected[1:] &= priority[1:] >= priority[:-1]
    is_selected[:-1] &= priority[:-1] >= priority[1:]
    positions = arrays.drop_overlapping_pairs(np.flatnonzero(is_selected))
    candidate_indices = priority[positions].astype(np.intp) - 1
    is_used = np.bincount(candidate_indices, minlength=len(candidates)) > 0
    sequence[positions] = (next_symbol - 1 + np.cumsum(is_used))[candidate_indices]
    return np.delete(sequence, positions + 1), candidates[is_used]
