"""Test that words and shingles map one-to-one to their hashes."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from revlake.llm.kernels.arrays import sorted_unique_per_row
from revlake.llm.kernels.words import shingle_hashes, word_hashes
from tests.llm.support import make_shingles, tokenize_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "\v",
    "\xa0",
    "\U0001f600",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, counts = word_hashes(pa.array(["before", *texts], pa.string())[1:])
    words = [word for text in texts for word in tokenize_words(text)]
    assert counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_hashed_shingle_set_sizes_match_reference(texts, width):
    hashes, sizes = sorted_unique_per_row(
        *shingle_hashes(*word_hashes(pa.array(texts, pa.string())), width)
    )
    shingle_sets = [make_shingles(tokenize_words(text), width) for text in texts]
    assert sizes.tolist() == list(map(len, shingle_sets))
    assert len(set(hashes)) == len(set().union(*shingle_sets))
