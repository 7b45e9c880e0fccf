"""Vectorised Viterbi search over batches of short words, with one array operation per character position."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm.batches import to_list_array, get_string_buffers
from shelfpulse.llm.piece_model import NORMAL, PieceModel
from shelfpulse.llm.viterbi import SCORE_RESET, Viterbi

MEMO_BITS = 21
MAX_WORD_LENGTH = 48
# Upper bound on the rounding error from adding one piece's score, for any running score.
MAX_ROUNDING_ERROR = float(np.spacing(np.float32(SCORE_RESET))) / 2

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio, as a signed integer.
_HASH_MULTIPLIER = np.int64(-0x61C8864680B583EB)


class _MemoCache:
    """Applies a function of two small integers element-wise, caching results in a fixed-size hash table."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self._keys = np.full(2**MEMO_BITS, -1, np.int64)
        self._values = np.zeros(2**MEMO_BITS, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = keys * _HASH_MULTIPLIER >> 64 - MEMO_BITS
        cached_keys = self._keys[slots]
        misses = np.flatnonzero(cached_keys != keys)
        slots[misses] ^= cached_keys[misses] >= 0
        values = self._values[slots]
        misses = misses[self._keys[slots[misses]] != keys[misses]]
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = np.array(
                [self._function(*divmod(key, 2**32)) for key in new_keys.tolist()]
            )[inverse]
            self._keys[slots[misses]], self._values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values


class BestPaths(NamedTuple):
    """Viterbi table for a batch of words, with one cell per position. ``ends`` indexes each word's final cell.

    Each cell stores the ``last`` piece and piece count of its best path. For unigram models it also stores
    the path's score and whether any choice on the path was a near tie that rounding error could flip.
    """

    ends: np.ndarray
    last: np.ndarray
    counts: np.ndarray
    scores: np.ndarray | None = None
    is_narrow: np.ndarray | None = None

    def swings(self) -> np.ndarray:
        """Return the maximum absolute score change within each word, or infinity if its path has a near tie."""
        max_deltas = np.maximum.reduceat(
            np.abs(self.scores), np.r_[0, self.ends + 1][:-1]
        )
        return np.where(self.is_narrow[self.ends], np.inf, max_deltas)


class VectorizedViterbi:
    """Batch equivalent of ``Viterbi``, using the same automaton and selection rule, for words that pass ``accepts``."""

    def __init__(self, model: PieceModel, viterbi: Viterbi) -> None:
        ids = model.ids_of(NORMAL)
        pieces = [*model.pieces, ""]
        self._start = len(model.pieces)
        self._scores = np.array(model.scores)
        self._relax = (
            self._relax_by_merge_order if model.merges_pairs else self._relax_by_score
        )
        self._lengths = np.array(list(map(len, pieces)))
        self._longest = np.array(
            [ids[output[0]] if output else -1 for output in viterbi.automaton.outputs],
            np.int32,
        )
        self._shorter = np.full(len(pieces), -1, np.int32)
        for piece, link in filter(None, viterbi.automaton.outputs):
            self._shorter[ids[piece]] = ids[link[0]] if link else -1
        self._step = _MemoCache(
            lambda state, codepoint: viterbi.automaton.step(state, chr(codepoint))
        )
        self._may_follow = _MemoCache(
            lambda left, right: viterbi.stay_apart(pieces[left], pieces[right])
        )
        alphabet = "".join(f"\\x{{{ord(piece):x}}}" for piece in ids if len(piece) == 1)
        self._known_characters = f"^[{alphabet}]+$"

    def accepts(self, words: pa.Array) -> pa.Array:
        """Return a mask of the words within ``MAX_WORD_LENGTH`` whose characters are all vocabulary pieces."""
        is_short = pc.less_equal(pc.utf8_length(words), MAX_WORD_LENGTH)
        return pc.and_(
            is_short, pc.match_substring_regex(words, self._known_characters)
        )

    def _matches(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each position, yield its cell in every word that reaches it and the longest piece ending there."""
        word_lengths = pc.utf8_length(words).to_numpy()
        codepoints = np.frombuffer(
            get_string_buffers(words)[1].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        order = np.argsort(-word_lengths.astype(np.int8), kind="stable")
        word_offsets = (np.cumsum(word_lengths) - word_lengths)[order]
        states = np.zeros(len(words), np.int32)
        for position, num_active in enumerate(
            len(words) - np.cumsum(np.bincount(word_lengths))[:-1]
        ):
            states = self._step(
                states[:num_active], codepoints[word_offsets[:num_active] + position]
            )
            yield word_offsets[:num_active] + order[
                :num_active
            ] + position + 1, self._longest[states]

    def _relax_by_merge_order(self, words: pa.Array, paths: BestPaths) -> BestPaths:
        last_pieces, counts = paths.last, paths.counts
        for cells, matches in self._matches(words):
            while len(cells):
                prev_cells = cells - self._lengths[matches]
                last_pieces[cells], counts[cells] = matches, counts[prev_cells] + 1
                rejected = np.flatnonzero(
                    self._may_follow(last_pieces[prev_cells], matches) == 0
                )
                cells = cells[rejected]
                matches = self._shorter[matches[rejected]]
        return paths

    def _relax_by_score(self, words: pa.Array, paths: BestPaths) -> BestPaths:
        scores = np.zeros(len(paths.last))
        has_near_tie = np.zeros(len(paths.last), bool)
        for position, (cells, matches) in enumerate(self._matches(words), 1):
            best, second_best = np.full((2, len(cells)), -np.inf)
            rows = np.arange(len(cells))
            pieces = matches.copy()
            while len(rows):
                candidate = (
                    scores[cells[rows] - self._lengths[matches]] + self._scores[matches]
                )
                current = best[rows]
                pieces[rows[candidate > current]] = matches[candidate > current]
                best[rows] = np.maximum(candidate, current)
                second_best[rows] = np.maximum(
                    second_best[rows], np.minimum(candidate, current)
                )
                matches = self._shorter[matches]
                rows = rows[matches >= 0]
                matches = matches[matches >= 0]
            prev_cells = cells - self._lengths[pieces]
            paths.last[cells], paths.counts[cells], scores[cells] = (
                pieces,
                paths.counts[prev_cells] + 1,
                best,
            )
            # The best path's score is rounded once per piece, and any alternative's at most once per character.
            has_near_tie[cells] = has_near_tie[prev_cells] | (
                best - second_best
                <= (paths.counts[cells] + position) * MAX_ROUNDING_ERROR
            )
        return paths._replace(scores=scores, is_narrow=has_near_tie)

    def search(self, words: pa.Array) -> BestPaths:
        """Find the best segmentation path for each word."""
        cell_counts = pc.utf8_length(words).to_numpy() + 1
        last_pieces = np.full(cell_counts.sum(), self._start, np.int32)
        counts = np.zeros(cell_counts.sum(), np.int8)
        return self._relax(
            words, BestPaths(np.cumsum(cell_counts) - 1, last_pieces, counts)
        )

    def count(self, paths: BestPaths) -> pa.Array:
        """Return the token count of each word."""
        return pa.array(paths.counts[paths.ends], pa.int64())

    def encode(self, paths: BestPaths) -> pa.Array:
        """Backtrack through the best paths and return the token ids of each word."""
        cells = paths.ends
        last_pieces = paths.last
        counts = paths.counts
        offsets = np.cumulative_sum(counts[cells], dtype=np.int64, include_initial=True)
        ids = np.empty(offsets[-1], np.int32)
        output_indices = offsets[1:] - 1
        while len(cells):
            ids[output_indices] = last_pieces[cells]
            has_more = counts[cells] > 1
            cells = cells[has_more] - self._lengths[last_pieces[cells[has_more]]]
            output_indices = output_indices[has_more] - 1
        return to_list_array(ids, offsets)
