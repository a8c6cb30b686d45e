import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lakeshift.llm import arrays

TEXTS = st.lists(st.text("ab \n\x00.5Éé́ 語🌱", max_size=12), min_size=1, max_size=6)


def make_sliced_array(texts: list[str]) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, to mimic a chunk."""
    return pa.array(["before", *texts, "after"])[1:-1]


@given(TEXTS, st.integers(1, 20))
def test_chunks_preserve_texts_and_respect_size_limit(texts, size):
    chunks = list(arrays.iter_chunks(make_sliced_array(texts), size))
    assert [
        text
        for chunk in chunks
        for text in arrays.pack_texts(*arrays.unpack_texts(chunk)).to_pylist()
    ] == texts
    assert all(
        len(chunk) == 1 or len(arrays.unpack_texts(chunk)[0]) <= size
        for chunk in chunks
    )


@given(TEXTS, st.integers(1, 20))
def test_byte_windows_do_not_cross_text_boundaries(texts, size):
    encoded = [text.encode() for text in texts]
    expected = [
        (row, int.from_bytes(data[: pos + 1][-8:]))
        for row, data in enumerate(encoded)
        for pos in range(len(data))
    ]
    windows = arrays.iter_byte_windows(make_sliced_array(texts), size)
    rows = range(len(texts))
    assert [
        pair
        for history, lengths in windows
        for pair in zip(np.repeat(rows, lengths), history)
    ] == expected


@given(TEXTS)
def test_normalize_letters_keeps_only_letters_and_combining_marks(texts):
    expected = [
        "".join(
            c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower()
        ).split()
        for text in texts
    ]
    actual = arrays.normalize_letters(make_sliced_array(texts)).to_pylist()
    assert [text.removesuffix(" ") for text in actual] == list(map(" ".join, expected))


@given(TEXTS)
def test_split_words_splits_only_on_ascii_whitespace(texts):
    rows, words = arrays.split_words(make_sliced_array(texts))
    expected = [
        (row, word.decode())
        for row, text in enumerate(texts)
        for word in text.encode().split()
    ]
    assert list(zip(rows, words.to_pylist())) == expected
