import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clipwise.llm import texts as tx

TEXTS = st.lists(st.none() | st.text("ab é\n\x00", max_size=30), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_whitespace_split(texts):
    words = tx.TextBuffer.of(pa.array(["cut off", *texts], pa.string())[1:]).words(
        tx.NON_WHITESPACE
    )
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in (text or "").encode().split()
    ]
    word_bytes = [
        words.data[start:stop]
        for start, stop in zip(words.starts, words.stops, strict=True)
    ]
    assert list(zip(words.owners(), word_bytes, strict=True)) == expected
    assert (
        len(set(zip(word_bytes, words.hashes(), strict=True)))
        == len(set(word_bytes))
        == len(set(words.hashes()))
    )


def test_ngram_hashes_respect_text_boundaries_and_word_order():
    words = tx.TextBuffer.of(pa.array(["a b a b", "b", "", "a b"])).words(
        tx.NON_WHITESPACE
    )
    ngram_hashes, row_indices = tx.rolling_hashes(words.hashes(), words.owners(), 2)
    assert row_indices.tolist() == [0, 0, 0, 3]
    assert ngram_hashes[0] == ngram_hashes[2] == ngram_hashes[3] != ngram_hashes[1]


def test_group_slices_cover_all_rows_without_splitting_texts():
    column = pa.array(
        ["a" * size for size in (10, 3 * tx.GROUP_BYTES, 0, tx.GROUP_BYTES, 5)]
    )
    assert [
        np.arange(5)[row_slice].tolist() for row_slice in tx.group_slices(column)
    ] == [[0, 1], [2, 3], [4]]
    assert tx.group_slices(column[:0]) == []
