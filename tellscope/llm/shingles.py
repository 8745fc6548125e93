"""Vectorized word tokenization and 64-bit shingle hashing.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tellscope.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, ranges


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and the word count per text. Null texts have no words."""
    texts = pc.ascii_trim_whitespace(texts)
    texts = pc.if_else(pc.equal(texts, ""), pa.scalar(None, texts.type), texts)
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.flatten(), np.asarray(
        pc.list_value_length(word_lists).fill_null(0)
    ).astype(np.int64)


def hash_windows(
    words: pa.Array, word_counts: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `shingle_size`-word shingles and the shingle count per text.

    A text with at least one word but fewer than `shingle_size` yields one shingle of all its words.
    """
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    starts = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = word_hashes[np.asarray(encoded.indices)]
    shingle_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        shingle_hashes += padded[offset : offset + len(shingle_hashes)]
        shingle_hashes *= GOLDEN_RATIO_64
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return shingle_hashes[ranges(starts[:-1], shingle_counts)], shingle_counts
