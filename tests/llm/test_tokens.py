import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fitmill.llm.ragged import HashIndex, RaggedArray
from fitmill.llm.tasks import iter_chunk_slices
from fitmill.llm.tokens import TokenizedTexts

TEXTS_STRATEGY = st.lists(
    st.text("ab \t\n\x00é\u00a0😀", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
def test_words_and_hashes_map_one_to_one(texts):
    hashes = TokenizedTexts.between_spaces(pa.array(["skipped", *texts])[1:]).hashes()
    word_lists = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert hashes.sizes.tolist() == [len(words) for words in word_lists]
    pairs = set(zip(sum(word_lists, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_alphanumeric_words_ignore_case_and_punctuation():
    texts = pa.array(["“Été,” she said\u00a0— 42!", "été she said 42"])
    hashes = TokenizedTexts.alphanumeric(texts).hashes()
    assert len(hashes[0]) == 4 and hashes[0].tolist() == hashes[1].tolist()


@given(
    st.lists(st.text("a1é한😀 —語のก𠀋。，\u3000", max_size=30), min_size=1, max_size=4)
)
def test_unspaced_scripts_are_tokenized_per_character(texts):
    spaced = [" ".join(re.findall("[語のก𠀋]|[a1é한😀]+", text)) for text in texts]
    actual = TokenizedTexts.alphanumeric(pa.array(texts)).hashes()
    assert (
        actual.to_arrow()
        == TokenizedTexts.between_spaces(pa.array(spaced)).hashes().to_arrow()
    )


@given(st.lists(st.lists(st.integers(0, 9), max_size=8), max_size=5), st.integers(1, 4))
def test_windows_do_not_cross_list_boundaries(lists, width):
    ragged = RaggedArray.of_sizes(
        np.array(sum(lists, []), np.uint64), [len(sublist) for sublist in lists]
    )
    for i, values in enumerate(lists):
        windows = [
            values[start : start + width] for start in range(len(values) - width + 1)
        ]
        expected_grams = [int("".join(map(str, window))) for window in windows]
        assert ragged.grams(width, np.uint64(10))[i].tolist() == expected_grams
        assert ragged.window_minima(width)[i].tolist() == [
            min(window) for window in windows
        ]
        assert ragged.distinct()[i].tolist() == sorted(set(values))
        assert ragged.sums()[i] == sum(values)


@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_index_finds_only_indexed_keys(keys, probe_keys):
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 600_000, None, "b" * 3_000_000, "", "c"])
    assert list(iter_chunk_slices(texts)) == [slice(0, 3), slice(3, 5)]
