"""Test batch word splitting and hashing against a regex-based reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tensortables.llm import minhash, words
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(
    st.none() | st.text("abAB1 \t\n\x0b\x00\x1f,_éÉ\u00a0", max_size=40), min_size=1
)


@pytest.mark.parametrize(
    ("separators", "word"),
    [
        (words.WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (words.NOT_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_hashes_are_equal_iff_words_are_equal(separators, word, texts):
    tokenized = words.split(
        pa.array(["sliced off", *texts], pa.string())[1:], separators
    )
    expected = [words_of(text, word) for text in texts]
    assert tokenized.counts().tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * 40] + ["x" * i + "y" + "x" * (39 - i) for i in range(40)]
    assert len(set(words.split(pa.array([" ".join(variants * 2)])).hashes())) == 41


@settings(deadline=None)
@given(texts=TEXTS, width=st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, width):
    shingle_sets = minhash.build_shingle_sets(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], width
    )
    for size, tokens in zip(shingle_sets.sizes(), map(words_of, texts), strict=True):
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        assert size == len({tuple(tokens[i : i + width]) for i in starts})


def test_chunking_does_not_split_texts():
    texts = [*EDGE_CASE_TEXTS, "z" * (words.CHUNK_BYTES + 1), *[""] * 10_000]
    chunks = list(words.chunk_batches([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= words.CHUNK_ROWS
