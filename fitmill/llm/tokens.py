"""Tokenize batches of text and hash the words directly from their UTF-8 bytes."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitmill.llm.ragged import GOLDEN_GAMMA, RaggedArray, mix64, concat_ranges

_LOAD_BYTES = 8

# Lead byte and length of the UTF-8 sequences for U+0080-00BF and U+2000-2FFF, treated as symbols.
_SYMBOL_SEQUENCES = ((0xC2, 2), (0xE2, 3))

# Half-open code point ranges for scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x3000, 0xA4D0),  # Chinese, Japanese and Yi, with their punctuation
    (0xF900, 0xFB00),  # compatibility ideographs
    (0xFE10, 0xFE70),  # vertical and small punctuation
    (0xFF00, 0xFFF0),  # full-width and half-width forms
    (0x20000, 0x40000),  # rare ideographs
)


def _to_padded_bytes(texts: pa.Array) -> RaggedArray:
    """Pad each text with spaces to separate it from the next and keep 8-byte loads in bounds."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()), b" " * _LOAD_BYTES, b""
    )
    _, offsets, data = padded.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return RaggedArray(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def _find_unspaced_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte length and delimiter flag of each unspaced-script character."""
    starts = np.flatnonzero(data >= 0xE0)
    lengths = 3 + (data[starts] >= 0xF0)
    code_points = data[starts].astype(np.int32) & 0x0F
    for i in (1, 2, 3):
        code_points = np.where(
            i < lengths, (code_points << 6) | (data[starts + i] & 0x3F), code_points
        )
    is_unspaced = (
        np.searchsorted(np.ravel(_UNSPACED_SCRIPT_RANGES), code_points, "right") % 2
        == 1
    )
    distinct, inverse = np.unique(code_points[is_unspaced], return_inverse=True)
    is_delimiter = np.array(
        [unicodedata.category(chr(code))[0] in "PSZ" for code in distinct], bool
    )
    return starts[is_unspaced], lengths[is_unspaced], is_delimiter[inverse]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as bytes, with the start offset and length of each word."""

    text_bytes: RaggedArray
    starts: RaggedArray
    lengths: np.ndarray

    @classmethod
    def _of(
        cls,
        text_bytes: RaggedArray,
        in_word: np.ndarray,
        split_points: Sequence[int] = (),
    ) -> Self:
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        if len(split_points):
            splits = np.unique(split_points)
            splits = splits[in_word[splits] & in_word[splits - 1]]
            edges = np.sort(np.concatenate([edges, splits, splits]), kind="stable")
        starts = edges[::2].copy()
        bounds = np.searchsorted(starts, text_bytes.bounds)
        return cls(text_bytes, RaggedArray(starts, bounds), edges[1::2] - starts)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace without normalization."""
        text_bytes = _to_padded_bytes(texts)
        data = text_bytes.values
        return cls._of(text_bytes, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Self:
        """Tokenize into lowercase runs of letters and digits, ignoring punctuation.

        In scripts without spaces, such as Chinese and Japanese, each character is a word.
        """
        text_bytes = _to_padded_bytes(pc.utf8_lower(texts))
        data = text_bytes.values
        in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        for lead_byte, length in _SYMBOL_SEQUENCES:
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        starts, lengths, is_delimiter = _find_unspaced_characters(data)
        in_word[concat_ranges(starts[is_delimiter], lengths[is_delimiter])] = False
        return cls._of(text_bytes, in_word, np.append(starts, starts + lengths))

    def _load(self, offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Load up to eight bytes at each offset as a uint64."""
        data = self.text_bytes.values
        uint64_view = np.ndarray(len(data) - _LOAD_BYTES + 1, "<u8", data, strides=1)
        return uint64_view[offsets] << (64 - 8 * np.minimum(n_bytes, _LOAD_BYTES)).view(
            np.uint64
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each full word, grouped by text."""
        starts, lengths = self.starts.values, self.lengths
        totals = mix64(self._load(starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > _LOAD_BYTES)
        n_extra_blocks = (lengths[long_words] - 1) // _LOAD_BYTES
        word_idx = np.repeat(long_words, n_extra_blocks)
        offsets = _LOAD_BYTES * concat_ranges(
            np.ones_like(n_extra_blocks), n_extra_blocks
        )
        extra_blocks = self._load(
            starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            totals,
            word_idx,
            mix64(extra_blocks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return self.starts.with_values(mix64(totals))

    def stem_hashes(self, n_bytes: int) -> RaggedArray:
        """Return a hash of each word's first `n_bytes` bytes (at most eight), grouped by text."""
        stems = self._load(self.starts.values, np.minimum(self.lengths, n_bytes))
        return self.starts.with_values(mix64(stems))
