import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from riskframe.llm.grammar import Grammar

EOS_TOKEN_ID = 2


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 2**31]), max_size=60),
    st.integers(1, 70),
    st.data(),
)
def test_deserialized_grammar_decodes_any_range_losslessly(pattern, repeats, data):
    ids = np.array(pattern * repeats + pattern[::-1], np.uint32)
    grammar = Grammar.from_record(Grammar.of(ids, min_count=2).to_record())
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_compress_input_and_track_expanded_lengths():
    grammar = Grammar.of(np.array([7, 8, 9] * 1000))
    assert len(grammar.sequence) + len(grammar.rules) < 40
    assert grammar.lengths[grammar.sequence].sum() == 3000


@pytest.mark.parametrize(("alphabet", "width"), [(300, 2), (49_000, 2), (70_000, 4)])
def test_handles_large_alphabets_and_full_symbol_table(alphabet, width):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [np.tile(rng.permutation(alphabet), 8), rng.integers(0, 300, 50_000)]
    )
    grammar = Grammar.from_record(Grammar.of(ids).to_record())
    assert grammar.sequence.itemsize == width and len(grammar.sequence) < len(ids)
    for start, stop in [(0, len(ids)), *np.sort(rng.integers(0, len(ids), (5, 2)))]:
        assert np.array_equal(grammar.extract(start, stop), ids[start:stop])
