"""Tests for batching texts into slices and splitting them into words."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from regionfeed.llm.texts import Words, iter_text_slices


@given(
    st.lists(st.text("aB \n\té😀", max_size=12), min_size=1, max_size=6), st.booleans()
)
def test_words_and_offsets_match_whitespace_split(texts, lower):
    words = Words.of(pa.array(["skipped", *texts])[1:], lower=lower)
    expected_words = [text.encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected_words))
    raw_words = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert raw_words == sum(expected_words, [])
    normalized_words = [word.lower() if lower else word for word in raw_words]
    assert words.vocabulary.take(words.ids).to_pylist() == normalized_words


def test_slices_do_not_split_oversized_texts():
    texts = pa.array(["a" * 100, "", "b" * 5000, "c" * 100, "d" * 100])
    assert list(iter_text_slices(texts, 400)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
