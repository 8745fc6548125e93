"""Tokenize a batch of texts by encoding each distinct word only once.

Under `SPLIT_PATTERN`, a space followed by a non-whitespace character always starts a new pre-token,
and no pre-token depends on text across that boundary. Texts can therefore be split at these spaces,
and the words concatenated in any order, without changing any word's tokens.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tellscope.functions.text import WHITESPACE
from tellscope.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
)

# Pre-tokenization regex used by GPT-2 and similar public byte-level tokenizers.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WORDS_PER_CALL = 256
_MAY_START_WHITE_SPACE = np.isin(
    np.arange(256), [*range(0x20), *(character.encode()[0] for character in WHITESPACE)]
)


def encode_by_word(
    texts: pa.Array, encode: Callable[[list[str]], np.ndarray], token_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text.

    `encode` maps strings to their concatenated ids; `token_sizes` holds each token's byte length.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[space_idx] = ~_MAY_START_WHITE_SPACE[data[space_idx + 1]]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = binary_array(data, word_offsets).dictionary_encode()

    ids_by_word = _encode_words(words.dictionary, encode, token_sizes).take(
        words.indices
    )
    token_offsets = np.asarray(ids_by_word.offsets)[
        np.searchsorted(word_offsets, offsets)
    ]
    return np.asarray(ids_by_word.values), np.diff(token_offsets).astype(np.int64)


def _encode_words(
    words: pa.Array, encode: Callable, token_sizes: np.ndarray
) -> pa.Array:
    """Return each word's token ids, concatenating space-prefixed words to encode them in bulk."""
    data, offsets = flatten_bytes(words)
    starts = offsets[:-1]
    joins_previous = (data[starts] == 0x20) & (np.diff(offsets) > 1)
    joins_previous &= ~_MAY_START_WHITE_SPACE[data.take(starts + 1, mode="clip")]
    joins_previous[::_WORDS_PER_CALL] = False
    strings = binary_array(data, np.append(starts[~joins_previous], len(data))).cast(
        pa.string()
    )
    ids = encode(strings.to_pylist()).astype(np.int32)
    return list_array(
        ids, np.diff(np.searchsorted(sizes_to_offsets(token_sizes[ids]), offsets))
    )
