"""Track a unigram model's float32 running score through a text to find the words whose segmentation depends on it.

Most words have one clearly best segmentation regardless of position. For the rest, rounding in the running
score breaks the tie, so the search must start from that exact score. The same applies to words in which the
score may grow large enough to reset to zero. Between such words the score is a plain cumulative sum.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfpulse.llm.viterbi import SCORE_RESET

PART_BATCH_SIZE = 128


def is_score_sensitive(max_deltas: np.ndarray) -> bool:
    """Return whether the running score can affect a text's segmentation, given each part's maximum score change.

    The factor of 2 allows for rounding, which can at most double a sum.
    """
    return 2 * max_deltas.sum() >= SCORE_RESET


def replay_running_score(
    part_range: range,
    piece_scores: pa.ListArray,
    max_deltas: np.ndarray,
    search: Callable[[int, float], float],
) -> None:
    """Call ``search`` with the index and starting score of each score-sensitive part; it returns the updated score.

    For each part, ``piece_scores`` lists the scores of its pieces, and ``max_deltas`` holds the maximum absolute
    score change within it, or infinity if the part must be searched regardless of the running score.
    """
    offsets = piece_scores.offsets.to_numpy()
    values = piece_scores.values.to_numpy()
    part, score = part_range.start, 0.0
    while part < part_range.stop:
        stop = min(part_range.stop, part + PART_BATCH_SIZE)
        running_scores = np.concatenate(
            [[score], values[offsets[part] : offsets[stop]]], dtype=np.float32
        ).cumsum()
        start_scores = running_scores[offsets[part:stop] - offsets[part]]
        is_sensitive = np.abs(start_scores) + max_deltas[part:stop] >= SCORE_RESET - 1
        first_index = int(is_sensitive.argmax())
        if is_sensitive[first_index]:
            part, score = part + first_index + 1, search(
                part + first_index, float(start_scores[first_index])
            )
        else:
            part, score = stop, running_scores[-1]
