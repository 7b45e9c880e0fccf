"""Single-pass tokenization using a Viterbi search driven by an Aho-Corasick automaton.

At each position, the automaton's output links list the pieces that end there, longest first. Each piece
is an edge from its start position, and relaxing it updates the best score at the current position.

Unigram models follow SentencePiece's rules: scores accumulate in float32 and reset to zero once their
magnitude is large, ties favor the longer final piece, and an out-of-vocabulary character scores
10 less than the lowest-scoring piece.

In a BPE model, scores are merge ranks, so the best-scoring path is not what the tokenizer produces. Instead,
an edge is relaxed only if BPE merging would keep its piece separate from the previous one. A sequence is
the BPE encoding of its text if and only if all adjacent pairs pass that test, so exactly one path remains.
"""

import functools
import math
from array import array
from collections import deque
from collections.abc import Iterable, Iterator, MutableSequence, Sequence

from shelfpulse.llm.piece_model import BYTE, NORMAL, UNKNOWN, WORD_MARK, PieceModel

UNKNOWN_PENALTY = 10
SCORE_RESET = 100_000
PAIR_CACHE_SIZE = 2**16

# The best path to a position: (score, token count, last piece).
Cell = tuple[float, int, str]


def _to_float32(score: float) -> float:
    return array("f", [score])[0]


class Automaton:
    """An Aho-Corasick automaton. An output is ``(piece, link)``, where the link is the next shorter output."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self._moves: list[dict[str, int]] = [{}]
        piece_by_state = {}
        for piece in pieces:
            state = 0
            for character in piece:
                state = self._moves[state].setdefault(character, len(self._moves))
                if state == len(self._moves):
                    self._moves.append({})
            piece_by_state[state] = piece

        self._failures = [0] * len(self._moves)
        self.outputs: list[tuple | None] = [None] * len(self._moves)
        queue = deque(self._moves[0].values())
        while queue:
            state = queue.popleft()
            link = self.outputs[self._failures[state]]
            self.outputs[state] = (
                (piece_by_state[state], link) if state in piece_by_state else link
            )
            for character, child in self._moves[state].items():
                self._failures[child] = self.step(self._failures[state], character)
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        while state and character not in self._moves[state]:
            state = self._failures[state]
        return self._moves[state].get(character, 0)

    def scan(self, text: str) -> Iterator[tuple | None]:
        """Yield the longest output ending at each character, or None if there is no match."""
        transitions = self._moves
        outputs = self.outputs
        state = 0
        for character in text:
            state = transitions[state].get(character) or self.step(state, character)
            yield outputs[state]


class Viterbi:
    """Encodes normalized text or counts its tokens."""

    def __init__(self, model: PieceModel) -> None:
        self._ids = model.ids_of(NORMAL)
        self._scores = {
            piece: model.scores[token_id] for piece, token_id in self._ids.items()
        }
        self.automaton = Automaton(self._ids)
        self._unknown_id = model.kinds.index(UNKNOWN)
        self.unknown_score = _to_float32(
            min(self._scores.values(), default=0) - UNKNOWN_PENALTY
        )
        self._byte_ids = {
            int(piece[1:-1], 16): token_id
            for piece, token_id in model.ids_of(BYTE).items()
        }
        self._reach = max(map(len, self._ids), default=1)
        self._may_follow = functools.lru_cache(PAIR_CACHE_SIZE)(self.stay_apart)
        self._relax = (
            self._relax_by_merge_order if model.merges_pairs else self._relax_by_score
        )

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to ``left + right``, best rank first, gives exactly those two pieces."""
        symbols = list(left + right)
        get_rank = self._scores.get
        while ranks := [
            get_rank(first + second, -math.inf)
            for first, second in zip(symbols, symbols[1:])
        ]:
            if (best_rank := max(ranks)) == -math.inf:
                break
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([left, right] if left else [right])

    def _unknown_ids(self, character: str, prev_piece: str) -> list[int]:
        """Encode an out-of-vocabulary character with byte fallback if available, else as one unknown id per run."""
        if self._byte_ids:
            return [
                self._byte_ids[byte]
                for byte in character.replace(" ", WORD_MARK).encode()
            ]
        return [self._unknown_id] if not prev_piece or prev_piece in self._ids else []

    def _relax_by_score(
        self, cells: Sequence[Cell], character: str, output: tuple | None
    ) -> Cell:
        best_score = best_count = best_piece = None
        for length in range(len(output[0]) if output else 1, 0, -1):
            score, prev_count, prev_piece = cells[-length]
            if abs(score) > SCORE_RESET:
                best_score = best_piece and _to_float32(best_score - score)
                score = 0.0
            if output and len(output[0]) == length:
                match, output = output
                score = _to_float32(score + self._scores[match])
                num_tokens = 1
            elif length == 1:
                match = character
                score = _to_float32(score + self.unknown_score)
                num_tokens = len(self._unknown_ids(character, prev_piece))
            else:
                continue
            if best_piece is None or score > best_score:
                best_score = score
                best_count = prev_count + num_tokens
                best_piece = match
        return best_score, best_count, best_piece

    def _relax_by_merge_order(
        self, cells: Sequence[Cell], character: str, output: tuple | None
    ) -> Cell:
        while output:
            piece, output = output
            score, count, prev_piece = cells[-len(piece)]
            if self._may_follow(prev_piece, piece):
                return score + self._scores[piece], count + 1, piece
        score, count, prev_piece = cells[-1]
        return (
            score + self.unknown_score,
            count + len(self._unknown_ids(character, prev_piece)),
            character,
        )

    def _best_paths(
        self, text: str, initial_score: float, cells: MutableSequence[Cell]
    ) -> None:
        """Append the best path for each text position to ``cells``, starting with the empty path."""
        cells.append((initial_score, 0, ""))
        for character, output in zip(text, self.automaton.scan(text)):
            cells.append(self._relax(cells, character, output))

    def count(self, text: str, initial_score: float = 0.0) -> tuple[int, float]:
        """Return the token count and final score of a text, starting from ``initial_score``.

        Counting needs no backtracking, so only a window of cells as long as the longest piece is kept.
        """
        cells = deque(maxlen=self._reach)
        self._best_paths(text, initial_score, cells)
        return cells[-1][1], cells[-1][0]

    def encode(self, text: str, initial_score: float = 0.0) -> tuple[list[int], float]:
        """Return the token ids on the best path and its final score, starting from ``initial_score``."""
        cells, ids = [], []
        self._best_paths(text, initial_score, cells)
        position = len(text)
        while position:
            piece = cells[position][2]
            position -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(reversed(self._unknown_ids(piece, cells[position][2])))
        return ids[::-1], cells[-1][0]
