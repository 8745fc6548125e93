"""Locally consistent parsing of a batch of texts within a single task.

Based on Mehlhorn, Sundar and Uhrig, "Maintaining dynamic sequences under equality tests in
polylogarithmic time" (1997). Each text starts as a sequence of bytes. At each level, runs of the
same symbol are collapsed into one symbol, and the result is split into phrases of 2 to 12 symbols,
whose hashes become the symbols of the next level. Whether a phrase starts at a symbol depends only
on the five symbols before it and the one after, so a substring is parsed identically wherever it
occurs, except for a few symbols at each end.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tellscope.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64

# Successive coin-tossing rounds reduce 64-bit hashes to 128 colours, then to 14, 8 and 6.
_COIN_TOSS_ROUNDS = 4

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_GOLDEN_RATIO_MOD_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class PhraseLevel(NamedTuple):
    """Phrases covering the texts, each with its hash (`names`), start byte offset and text index.

    Once a text is reduced to a single root phrase, it keeps that phrase at all higher levels.
    """

    names: np.ndarray
    starts: np.ndarray
    texts: np.ndarray


def parse(data: np.ndarray, offsets: np.ndarray) -> Iterator[PhraseLevel]:
    """Yield the parse levels of concatenated texts, up to their roots. Empty texts have no phrases.

    A phrase's hash derives from its children's, so tasks agree without a shared dictionary.
    """
    text_indices = np.flatnonzero(np.diff(offsets))
    symbols = _BYTE_HASHES.take(data)
    starts = np.arange(len(data))
    text_starts = offsets[text_indices]
    powers, inverses = (
        np.full(len(data), base).cumprod()
        for base in (GOLDEN_RATIO_64, _GOLDEN_RATIO_MOD_INVERSE)
    )
    while len(symbols):
        symbols, run_starts = _hash_runs(symbols, text_starts)
        text_starts = run_starts.searchsorted(text_starts)
        phrase_starts = _find_phrase_starts(symbols, text_starts)
        symbols = _hash_phrases(symbols, phrase_starts, powers, inverses)
        starts = starts.take(run_starts.take(phrase_starts))
        text_starts = phrase_starts.searchsorted(text_starts)
        yield PhraseLevel(
            symbols,
            starts,
            text_indices.repeat(np.diff(text_starts, append=len(symbols))),
        )
        if len(symbols) == len(text_indices):
            return


def compute_colours(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Assign colours 0 to 5 so that adjacent symbols in a text get different colours.

    Adjacent input symbols within a text must be distinct. Uses Cole and Vishkin's deterministic
    coin tossing (1986): a symbol's next colour combines the index of the lowest bit in which it
    differs from its left neighbour with its own value of that bit.
    """
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = np.empty_like(symbols)
        np.bitwise_xor(symbols[1:], symbols[:-1], out=diff_bits[1:])
        diff_bits[text_starts] = 1
        diff_bits &= -diff_bits
        symbols = 2 * np.bitwise_count(diff_bits - 1) + (symbols & diff_bits != 0)
    return symbols


def _hash_runs(
    symbols: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash and a start index for each run of identical symbols."""
    is_run_start = run_start_mask(symbols)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    repeats = np.flatnonzero(~is_run_start)
    runs, repeat_counts = np.unique(
        repeats - np.arange(len(repeats)) - 1, return_counts=True
    )
    symbols = symbols.take(run_starts)
    symbols[runs] = mix64(symbols[runs] + repeat_counts.astype(np.uint64))
    return symbols, run_starts


def _find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase starts: text starts, and local colour maxima leaving no one-symbol phrase."""
    colours = compute_colours(symbols, text_starts)
    peaks = np.zeros(len(symbols) + 1, bool)
    peaks[1:-2] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    peaks[text_starts - 1] = peaks[text_starts + 1] = False
    peaks[text_starts] = True
    return np.flatnonzero(peaks)


def _hash_phrases(
    symbols: np.ndarray, phrase_starts: np.ndarray, powers, inverses
) -> np.ndarray:
    """Return a polynomial hash of each phrase, normalized to be independent of its offset."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
    hashes = mix64(
        np.diff(prefix_sums.take(phrase_starts), append=prefix_sums[-1:])
        * inverses.take(phrase_starts)
    )
    roots = np.flatnonzero(np.diff(phrase_starts, append=len(symbols)) == 1)
    hashes[roots] = symbols[phrase_starts[roots]]
    return hashes
