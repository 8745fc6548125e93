"""Match the terms of multiple search items with a single Aho-Corasick (1975) automaton.

A term is a run of ASCII letters, digits and non-ASCII characters. Texts are scanned as bytes, with
non-term bytes replaced by spaces and A-Z lowercased. Each term is padded with a space on both
sides so that it never matches inside a longer term; adjacent matches share the separating space.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tellscope.llm.arrays import (
    chunk_slices,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_COUNTS_SCHEMA = "struct<length: bigint, terms: array<int>, counts: array<int>>"

_SEPARATOR_BYTE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else _SEPARATOR_BYTE for b in range(256)
).lower()

# Per-step limits on bytes scanned and sums computed, which bound a task's memory usage.
SCAN_BYTES = 1 << 19
_SUMS_PER_STEP = 1 << 18


class TermAutomaton(NamedTuple):
    """Counts search item terms in texts and maps those terms back to their items.

    `machine` outputs term ids. `askers` holds the concatenated posting lists of items, by term id.
    """

    machine: ahocorasick.Automaton
    item_count: int
    askers: np.ndarray
    asker_counts: np.ndarray
    asker_starts: np.ndarray

    @classmethod
    def of(cls, item_terms: pa.ListArray) -> "TermAutomaton":
        """Build an automaton from one list of distinct terms per item."""
        encoded = pc.dictionary_encode(item_terms.flatten())
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(
            encoded.dictionary.cast(pa.binary()).to_pylist()
        ):
            automaton.add_word(f" {term.decode('latin-1')} ", term_id)
        automaton.make_automaton()
        term_ids = np.asarray(encoded.indices)
        sizes = np.asarray(item_terms.value_lengths())
        postings = sizes_to_segment_ids(sizes)[np.argsort(term_ids, kind="stable")]
        posting_counts = np.bincount(term_ids)
        return cls(
            automaton,
            len(sizes),
            postings,
            posting_counts,
            sizes_to_offsets(posting_counts),
        )

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's total term count (`length`), matched `terms` and their `counts`."""
        data, offsets = flatten_bytes(texts)
        normalized = (
            np.insert(data, offsets, _SEPARATOR_BYTE)
            .tobytes()
            .translate(_NORMALIZATION_TABLE)
        )
        boundaries = offsets + np.arange(len(offsets))
        is_separator = np.frombuffer(normalized, np.uint8) == _SEPARATOR_BYTE
        lengths = np.diff(
            np.flatnonzero(is_separator[:-1] > is_separator[1:]).searchsorted(
                boundaries
            )
        )

        ends, term_ids = (
            np.fromiter(self._matches(normalized), np.int64).reshape(-1, 2).T
        )
        text_indices = sizes_to_segment_ids(
            np.diff(ends.searchsorted(boundaries, "right"))
        )
        pairs, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
        sizes = np.bincount(pairs >> 32, minlength=len(texts))
        lists = (
            list_array(values.astype(np.int32), sizes) for values in (pairs, counts)
        )
        return pa.StructArray.from_arrays(
            [lengths, *lists], ["length", "terms", "counts"]
        )

    def sums_by_item(
        self, term_ids: np.ndarray, values: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """For each (item, text) pair, sum the text's values over the item's terms.

        Yields one chunk at a time, as a slice of texts and a matrix with one row per item.
        """
        offsets = sizes_to_offsets(sizes)
        posting_counts = self.asker_counts.take(term_ids)
        for text_slice in chunk_slices(
            np.diff(sizes_to_offsets(posting_counts)[offsets]) + self.item_count,
            _SUMS_PER_STEP,
        ):
            term_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
            flat_indices = self.askers.take(
                ranges(
                    self.asker_starts.take(term_ids[term_slice]),
                    posting_counts[term_slice],
                )
            )
            flat_indices += (
                sizes_to_segment_ids(sizes[text_slice]) * self.item_count
            ).repeat(posting_counts[term_slice])
            sums = np.zeros(
                (text_slice.stop - text_slice.start, self.item_count), np.int64
            )
            np.add.at(
                sums.ravel(),
                flat_indices,
                values[term_slice].repeat(posting_counts[term_slice]),
            )
            yield text_slice, sums.T

    def _matches(self, normalized: bytes) -> Iterator[int]:
        """Return a flattened iterator of (trailing space offset, term id) pairs, one per match."""
        return chain.from_iterable(self.machine.iter(normalized.decode("latin-1")))
