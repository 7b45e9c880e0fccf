"""Parse the vocabulary, scores and normalisation settings from a SentencePiece model file."""

import struct
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

import sentencepiece

# Enum values from the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

WORD_MARK = "\u2581"


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) & 128:
        value |= (byte & 127) << shift
        shift += 7
    return value | byte << shift


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, bytes otherwise."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        size_or_value = {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
        fields[field_number].append(
            stream.read(size_or_value) if wire_type else size_or_value
        )
    return fields


def _parse_last_values(*messages: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(messages)).items()
    }


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by token id. Pieces and normalised text use a space for the word boundary marker."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges_pairs: bool
    dummy_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str
    normalizer_proto: bytes | None

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model from a local ``.model`` file."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse the bytes of a ``.model`` file. Raises ValueError if its tokenisation cannot be reproduced."""
        fields = _parse_fields(proto)
        entries = [_parse_last_values(entry) for entry in fields[1]]
        trainer = _parse_last_values(*fields[2])
        normalizer = _parse_last_values(*fields[3])
        piece_types = [entry.get(3, NORMAL) for entry in entries]
        model_type = trainer.get(3, UNIGRAM)
        whitespace_as_suffix = trainer.get(24)
        escape_whitespaces = normalizer.get(5, True)
        if (
            model_type not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escape_whitespaces
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the start of words are supported"
            )
        if USER_DEFINED in piece_types or (model_type == BPE and UNUSED in piece_types):
            raise ValueError(
                "User-defined pieces, and unused ones in a BPE model, are not supported"
            )
        character_map = normalizer.get(2)
        remove_extra_whitespaces = bool(normalizer.get(4, True))
        return cls(
            pieces=[entry[1].decode().replace(WORD_MARK, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=piece_types,
            merges_pairs=model_type == BPE,
            dummy_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=remove_extra_whitespaces,
            unknown_surface=trainer.get(44, " \u2047 ".encode()).decode(),
            normalizer_proto=(
                proto if character_map or remove_extra_whitespaces else None
            ),
        )

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }

    def normalizer(self) -> Callable[[bytes], str]:
        """Return a function that decodes UTF-8 bytes and normalises the text for tokenisation."""
        if self.normalizer_proto:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.normalizer_proto
            )
            return lambda text: processor.normalize(
                text.decode(errors="replace")
            ).replace(WORD_MARK, " ")
        prefix = " " * self.dummy_prefix
        return lambda text: (
            prefix + text.decode(errors="replace").replace(WORD_MARK, " ")
            if text
            else ""
        )
