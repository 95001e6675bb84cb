"""Per-task matching of repeated phrases in a text shard, using an Aho-Corasick automaton."""

import math
from itertools import chain

import ahocorasick
import numpy as np

from fitmill.llm.ragged import RaggedArray

_SYMBOLS_PER_WORD = 2


def _encode_words(words: np.ndarray) -> str:
    """Encode each word as two characters from small disjoint alphabets, so matches align to words.

    The automaton scans a node's children linearly and has one node per character. One character
    per word would make the trie wide, while using the original spelling would make it deep.
    """
    vocabulary, word_ids = np.unique(words, return_inverse=True)
    base = math.isqrt(len(vocabulary)) + 1
    symbols = np.column_stack([1 + word_ids // base, 1 + base + word_ids % base])
    return symbols.astype("<u4").tobytes().decode("utf-32-le")


def find_repeated_phrases(
    words: RaggedArray, width: int, seen_hashes: np.ndarray
) -> np.ndarray:
    """Return the start offsets of `width`-word phrases that repeat an earlier occurrence.

    `words` must be in corpus order. `seen_hashes` contains the hashes of phrases that start earlier
    in another shard.
    """
    starts = words.window_starts(width).values
    phrase_hashes, first_indices, counts = np.unique(
        words.grams(width).values, return_index=True, return_counts=True
    )
    is_seen = np.isin(phrase_hashes, seen_hashes)
    is_repeated = is_seen | (counts > 1)
    if not is_repeated.any():
        return starts[:0]

    encoded_text = _encode_words(words.values)
    pattern_length = _SYMBOLS_PER_WORD * width
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    first_starts = starts[first_indices[is_repeated]]
    for phrase_id, start in enumerate((_SYMBOLS_PER_WORD * first_starts).tolist()):
        automaton.add_word(encoded_text[start : start + pattern_length], phrase_id)
    automaton.make_automaton()

    match_ends, phrase_ids = (
        np.fromiter(chain.from_iterable(automaton.iter(encoded_text)), int)
        .reshape(-1, 2)
        .T
    )
    match_starts = (match_ends + 1 - pattern_length) // _SYMBOLS_PER_WORD
    is_duplicate = is_seen[is_repeated][phrase_ids] | (
        match_starts > first_starts[phrase_ids]
    )
    return match_starts[is_duplicate & np.isin(match_starts, starts)]
