import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm.arrays import RaggedArray, slice_by_size
from almanac.llm.words import find_words, is_ascii_space


def test_ragged_array_slicing_selection_and_conversion():
    texts = RaggedArray.of_bytes(pa.array(["skipped", "ab", None, "", "é"])[1:])
    assert texts.take(np.array([3, 1, 0, 0])).to_binary().to_pylist() == [
        "é".encode(),
        b"",
        b"ab",
        b"ab",
    ]
    assert texts.sum(texts.values > 97).tolist() == [1, 0, 0, 2]
    lists = RaggedArray.of_lists(pa.chunked_array([[[1, 2], None], [[3]]]))
    assert lists.keep(lists.values != 2).to_lists().to_pylist() == [[1], [], [3]]


def test_slice_by_size_covers_all_rows_without_splitting_any():
    assert list(slice_by_size(np.array([4, 4, 4, 30, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aab\0é \n", max_size=60) | st.text("ab", min_size=7, max_size=26))
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    batch = RaggedArray.of_bytes(pa.array(texts, pa.string()))
    hashes = find_words(batch, ~is_ascii_space(batch.values)).hashes()
    assert hashes.lengths.tolist() == [len(text.split()) for text in texts]
    all_words = [word for text in texts for word in text.split()]
    assert (
        len(set(all_words))
        == len(set(hashes.values))
        == len(set(zip(all_words, hashes.values)))
    )
