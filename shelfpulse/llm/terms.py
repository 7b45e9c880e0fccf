"""Vectorized term counting with feature hashing."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm.batches import SLICE_BYTES, find_run_starts, split_text_windows

# Odd multipliers that mix code points into 32 bits, from the golden ratio and from MurmurHash3.
_SPREAD = np.uint32(0x9E3779B1)
_NEXT = np.uint32(0x85EBCA6B)
_POSITION_WEIGHTS = np.cumprod(np.full(64, _NEXT), dtype=np.uint32)

STEM_LENGTHS = range(3, 8)

# Maps normalized code points to pairs of arrays: ascending term positions and their 32-bit hashes.
TermFinder = Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


class SparseRows(NamedTuple):
    """A CSR sparse matrix: row i is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(
        cls, columns: pa.ChunkedArray, values: pa.ChunkedArray
    ) -> "SparseRows":
        """Build a matrix from per-row Arrow lists of column indices and values."""
        offsets = np.cumulative_sum(
            pc.list_value_length(columns).to_numpy(),
            dtype=np.int64,
            include_initial=True,
        )
        return cls(
            offsets,
            pc.list_flatten(columns).to_numpy(),
            pc.list_flatten(values).to_numpy(),
        )

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds), axis=0)

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row."""
        totals = np.zeros(
            (len(self.bounds) - 1, *entry_values.shape[1:]), entry_values.dtype
        )
        is_nonempty = np.diff(self.bounds) > 0
        totals[is_nonempty] = np.add.reduceat(
            entry_values, self.bounds[:-1][is_nonempty], axis=0
        )
        return totals

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        product = np.zeros((len(self.bounds) - 1, matrix.shape[1]), matrix.dtype)
        for row, (start, stop) in enumerate(zip(self.bounds, self.bounds[1:])):
            product[row] = self.values[start:stop] @ matrix.take(
                self.columns[start:stop], axis=0
            )
        return product

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        sizes = np.diff(self.bounds)[row_indices]
        offsets = np.cumulative_sum(sizes, include_initial=True)
        entry_indices = np.repeat(
            self.bounds[row_indices] - offsets[:-1], sizes
        ) + np.arange(offsets[-1])
        return SparseRows(
            offsets, self.columns[entry_indices], self.values[entry_indices]
        )


def _normalize_code_points(text: str) -> np.ndarray:
    """Return lowercased code points for letters and combining marks, and zero for all other characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(codes.max() + 1, np.uint32)
    lookup[codes] = 1
    for code in np.flatnonzero(lookup):
        lookup[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in "LM"
            else 0
        )
    return lookup.take(codes)


def character_grams(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash the unigram, forward bigram and centered trigram at each letter. Word boundaries count as characters."""
    letter_positions = np.flatnonzero(codes)
    hashes = np.uint32(1)
    for shift in (0, 1, -1):
        hashes = (hashes + codes.take(letter_positions + shift)) * _NEXT
        yield letter_positions, hashes


def words_and_stems(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash each word and its prefixes of 3 to 7 letters, so that inflected and compound forms share terms."""
    boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.arange(len(codes)) - np.repeat(
        np.r_[0, starts], np.diff(starts, prepend=0, append=len(codes))
    )
    prefix_sums = np.cumulative_sum(
        codes * _POSITION_WEIGHTS.take(offsets & 63),
        dtype=np.uint32,
        include_initial=True,
    )
    yield starts, prefix_sums[ends] - prefix_sums[starts] + _SPREAD
    for stem_length in STEM_LENGTHS:
        stem_starts = starts[ends - starts >= stem_length]
        yield stem_starts, prefix_sums[stem_starts + stem_length] - prefix_sums[
            stem_starts
        ]


def _count_batch_terms(
    texts: list[bytes], find_terms: TermFinder, hash_bits: int
) -> SparseRows:
    decoded = [text.decode(errors="replace") for text in texts]
    text_offsets = np.cumulative_sum(
        [len(text) + 1 for text in decoded], include_initial=True
    )
    key_dtype = np.uint32 if len(texts) << hash_bits <= 2**32 else np.uint64
    row_keys = np.arange(len(texts), dtype=key_dtype) << hash_bits
    keys = []
    for positions, hashes in find_terms(
        _normalize_code_points(" ".join(["", *decoded, ""]))
    ):
        buckets = (hashes ^ hashes >> 15) * _SPREAD >> 32 - hash_bits
        keys.append(
            np.repeat(row_keys, np.diff(np.searchsorted(positions, text_offsets)))
            | buckets
        )
    keys = np.sort(np.concatenate(keys))
    starts = find_run_starts(keys)
    offsets = np.r_[np.searchsorted(keys[starts], row_keys), len(starts)]
    return SparseRows(
        offsets,
        (keys[starts] & 2**hash_bits - 1).astype(np.int32),
        np.diff(starts, append=len(keys)),
    )


def count_terms(
    texts: list[bytes], find_terms: TermFinder, hash_bits: int
) -> SparseRows:
    """Return each text's term counts over ``2 ** hash_bits`` hash buckets.

    An oversized text arrives in its own batch and is counted in windows, which gives the same result.
    """
    if len(texts) > 1 or len(texts[0]) <= SLICE_BYTES:
        return _count_batch_terms(texts, find_terms, hash_bits)
    totals = np.zeros(2**hash_bits, np.int64)
    for window in split_text_windows(texts[0]):
        counts = _count_batch_terms([window], find_terms, hash_bits)
        totals[counts.columns] += counts.values
    buckets = np.flatnonzero(totals).astype(np.int32)
    return SparseRows(np.array([0, len(buckets)]), buckets, totals[buckets])
