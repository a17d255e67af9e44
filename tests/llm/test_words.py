"""Tests for word tokenization, word hashing and batch slicing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtally.llm.batches import decode_texts, iter_row_slices
from cabtally.llm.words import Words, word_hashes


def test_splits_and_normalizes_words():
    words = Words(["Don’t pay $1,250.5kg, STRAßE... 中文 5 % a%%% 'x'"])
    assert words.spellings(0) == "don't pay $ 1,250.5 kg strasse 中 文 5 % a x".split()


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab1 $.'ß\n中"), min_size=1, max_size=5))
def test_tokenization_is_independent_of_other_texts_in_batch(texts):
    batch_words = Words(texts)
    for i, text in enumerate(texts):
        expected_words = Words([text]).spellings(0)
        assert batch_words.spellings(i) == expected_words
        assert (
            batch_words.hashes[batch_words.text == i].tolist()
            == word_hashes(expected_words).tolist()
        )


def test_oversized_text_gets_its_own_slice_without_truncation():
    texts = pa.array(["aa", None, "b" * 50, "", "cc"])
    slices = [
        decode_texts(texts[row_slice]) for row_slice in iter_row_slices([texts], 8)
    ]
    assert slices == [["aa", ""], ["b" * 50], ["", "cc"]]
