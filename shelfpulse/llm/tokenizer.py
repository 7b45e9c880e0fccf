"""Column functions for SentencePiece encoding, decoding and token counting. None requires a shuffle."""

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfpulse.llm.batches import (
    to_list_array,
    get_string_buffers,
    slice_by_size,
    slice_text_batches,
    texts_of,
)
from shelfpulse.llm.lockstep import VectorizedViterbi, BestPaths
from shelfpulse.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from shelfpulse.llm.running_score import replay_running_score, is_score_sensitive
from shelfpulse.llm.viterbi import Viterbi

SLICE_BYTES = 2**22

# Maps (text segment, initial score) to (segment result, final score).
Search = Callable[[str, float], tuple[object, float]]

_CONTINUATION_BYTES = slice(0x80, 0xC0)
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table marking the byte pairs between which a text can safely be split."""
    can_split = np.ones((256, 256), bool)
    can_split[:, _CONTINUATION_BYTES] = False
    pieces = model.ids_of(NORMAL)
    if BYTE not in model.kinds:
        # Without byte fallback, a run of unknown characters is one token and must stay in one segment.
        can_split[
            :, [byte for byte in range(256) if byte >= 0x80 or chr(byte) not in pieces]
        ] = False
    for pair in {
        pair for piece in pieces for pair in itertools.pairwise(piece.encode())
    }:
        can_split[pair] = False
    return can_split


class _Splitter:
    """Splits texts into independent segments and runs the Viterbi search once per distinct segment.

    Texts are split between characters that are never adjacent in a piece, so segments are roughly words.
    In a unigram model, near ties depend on how the running score is rounded, so the affected segments
    are searched again at each occurrence.
    """

    def __init__(self, model: PieceModel) -> None:
        self._normalize = model.normalizer()
        self._is_seam = _build_split_table(model)
        self._search = Viterbi(model)
        self._lockstep = VectorizedViterbi(model, self._search)
        self._merges_pairs = model.merges_pairs
        self._scores = np.array(model.scores, np.float32)

    def _parts(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded segments in order, and each text's offsets into them."""
        text_starts, data = get_string_buffers(
            pa.array(map(self._normalize, texts), pa.large_string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_seam.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return segments.dictionary_encode(), np.searchsorted(boundaries, text_starts)

    def _searched_in_place(
        self,
        segments: pa.Array,
        offsets: np.ndarray,
        indices: np.ndarray,
        paths: BestPaths,
        non_words: list[str],
        scalar_fn: Search,
    ) -> dict[int, object]:
        """Return results for the segments that may depend on the running score, keyed by segment index.

        ``indices`` maps each segment into the words of ``paths`` followed by ``non_words``. Among the
        latter, only a single unknown character has a fixed tokenization.
        """
        unknown_score = self._search.unknown_score
        results = {}
        swings = np.r_[
            paths.swings(),
            [
                abs(unknown_score) if len(segment) == 1 else np.inf
                for segment in non_words
            ],
        ][indices]
        sensitive_spans = [
            range(start, stop)
            for start, stop in itertools.pairwise(offsets)
            if is_score_sensitive(swings[start:stop])
        ]
        if not sensitive_spans:
            return results
        ids = self._lockstep.encode(paths)
        token_scores = to_list_array(self._scores[ids.values], ids.offsets)
        token_scores = pa.concat_arrays(
            [
                token_scores,
                pa.array([[unknown_score]] * len(non_words), token_scores.type),
            ]
        ).take(indices)

        def search_segment(index: int, score: float) -> float:
            results[index], score = scalar_fn(segments[index].as_py(), score)
            return score

        for span in sensitive_spans:
            replay_running_score(span, token_scores, swings, search_segment)
        return results

    def _results(
        self,
        texts: list[bytes],
        vectorized_fn: Callable[[BestPaths], pa.Array],
        scalar_fn: Search,
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the per-segment results in order, and each text's offsets into them."""
        segments, offsets = self._parts(texts)
        is_word = self._lockstep.accepts(segments.dictionary).to_numpy(
            zero_copy_only=False
        )
        paths = self._lockstep.search(segments.dictionary.filter(is_word))
        word_results = vectorized_fn(paths)
        non_words = segments.dictionary.filter(~is_word).to_pylist()
        indices = (
            np.where(
                is_word, np.cumsum(is_word), len(word_results) + np.cumsum(~is_word)
            )
            - 1
        )[segments.indices]

        scalar_results = [
            (
                scalar_fn(segment, 0.0)[0]
                if self._merges_pairs or len(segment) == 1
                else None
            )
            for segment in non_words
        ]
        if not self._merges_pairs:
            for index, result in self._searched_in_place(
                segments, offsets, indices, paths, non_words, scalar_fn
            ).items():
                indices[index] = len(word_results) + len(scalar_results)
                scalar_results.append(result)
        return (
            pa.concat_arrays(
                [word_results, pa.array(scalar_results, word_results.type)]
            ).take(indices),
            offsets,
        )

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Return the token ids of each text."""
        ids, offsets = self._results(texts, self._lockstep.encode, self._search.encode)
        return to_list_array(ids.values.to_numpy(), ids.offsets.to_numpy()[offsets])

    def count(self, texts: list[bytes]) -> pa.Array:
        """Return the token count of each text."""
        counts, offsets = self._results(texts, self._lockstep.count, self._search.count)
        return pa.array(
            np.diff(np.cumulative_sum(counts.to_numpy(), include_initial=True)[offsets])
        )


def _apply_splitter(
    text: Column | str,
    model: PieceModel,
    batch_fn: Callable[[_Splitter, list[bytes]], pa.Array],
    return_type: str,
) -> Column:
    # Python workers reuse their copy of a broadcast value across tasks, so this caches the automaton per worker.
    worker_cache = SparkSession.active().sparkContext.broadcast([])

    def process_batch(texts: pa.Array) -> pa.Array:
        if not worker_cache.value:
            worker_cache.value.append(_Splitter(model))
        slices = slice_text_batches([pa.record_batch([texts], ["text"])], SLICE_BYTES)
        return pa.concat_arrays(
            [batch_fn(worker_cache.value[0], texts_of(batch)) for batch in slices]
        )

    return arrow_udf(process_batch, return_type)(text)


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode the full text as SentencePiece token ids, without BOS or EOS tokens.

    Null and empty texts give an empty array. Control strings such as ``<s>`` are treated as ordinary text.
    """
    return _apply_splitter(text, model, _Splitter.encode, "array<int>")


def token_count(text: Column | str, model: PieceModel) -> Column:
    """Count the tokens ``encode`` would produce without building the ids; 0 for null and empty texts."""
    return _apply_splitter(text, model, _Splitter.count, "bigint")


def _surface_bytes(model: PieceModel, piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {CONTROL: "", UNKNOWN: model.unknown_surface}.get(kind, piece).encode()


def _decode_utf8(encoded: bytes) -> str:
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("\ufffd", encoded.decode(errors="surrogateescape"))


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    entries = list(zip(model.pieces, model.kinds))
    surfaces = pa.array(
        [_surface_bytes(model, *entry) for entry in entries], pa.large_binary()
    )
    is_control = np.array(model.kinds) == CONTROL
    drops_prefix = model.dummy_prefix or model.squeezes_spaces
    prefix_bytes = np.array(
        [drops_prefix and piece.startswith(" ") for piece, _ in entries], np.int64
    )
    unknown_id = model.kinds.index(UNKNOWN)

    def decode_slice(id_lists: pa.Array, lengths: np.ndarray) -> Iterator[str]:
        flat_ids = pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, unknown_id
        )
        offsets, data = get_string_buffers(surfaces.take(flat_ids))
        for first, stop in itertools.pairwise(
            np.cumulative_sum(lengths, include_initial=True)
        ):
            while first < stop and is_control[flat_ids[first]]:
                first += 1
            start = offsets[first] + (
                prefix_bytes[flat_ids[first]] if first < stop else 0
            )
            # Split at control tokens so that the bytes on either side are not decoded as one character.
            boundaries = [
                start,
                *offsets[first:stop][is_control[flat_ids[first:stop]]],
                offsets[stop],
            ]
            yield "".join(
                _decode_utf8(data[begin:end].tobytes())
                for begin, end in itertools.pairwise(boundaries)
            )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        slices = slice_by_size(lengths, SLICE_BYTES // 4)
        return pa.concat_arrays(
            [
                pa.array(decode_slice(id_lists[span], lengths[span]), pa.string())
                for span in slices
            ]
        )

    return decode_batch


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null or empty array gives an empty string.

    Control tokens are dropped, null or out-of-range ids decode as the unknown piece, and each invalid
    UTF-8 byte becomes U+FFFD. With byte fallback and no normalization this is the inverse of ``encode``,
    except that a literal U+2581 (SentencePiece's word boundary marker) decodes as a space.
    """
    return arrow_udf(_make_decoder(model), "string")(ids)


def encode_and_verify(text: Column | str, model: PieceModel) -> Column:
    """Compute ``token_ids`` and a ``round_trip`` flag (whether ``decode`` reproduces the text) in one pass."""
    decoder = _make_decoder(model)

    def encode_and_verify_batch(splitter: _Splitter, texts: list[bytes]) -> pa.Array:
        ids = splitter.encode(texts)
        round_trip = pc.equal(
            decoder(ids).cast(pa.binary()), pa.array(texts, pa.binary())
        )
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["token_ids", "round_trip"]
        )

    return _apply_splitter(
        text,
        model,
        encode_and_verify_batch,
        "struct<token_ids: array<int>, round_trip: boolean>",
    )
