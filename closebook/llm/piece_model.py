"""A SentencePiece BPE tokenizer implemented with a prefix table.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that encoding the pair's concatenated text yields the same pair (Berglund and
van der Merwe, 2023). Each prefix therefore has a unique last piece: the Aho-Corasick match ending
there that is compatible with the last piece of the preceding text. Backtracking through the table
of last pieces gives the token ids. This runs in linear time and needs no priority queue of merges.
"""

from __future__ import annotations

import math
import re
import string
import struct
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np

from closebook.llm.tasks import decode_utf8, pickle_module_by_value

pickle_module_by_value(__name__)

SPACE = "▁"

# Enum values from the SentencePiece protobuf schema: piece types and the BPE model type.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2

_NO_PIECE = -1
_MAX_CACHED_WORD_LENGTH = 64
_MAX_CACHE_SIZE = 300_000


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class _MergeState(NamedTuple):
    """The first and last symbols of a partially merged piece, and the score of its next merge."""

    first: str
    last: str
    next_score: float


class PieceModel:
    """A tokenizer that matches the sentencepiece library's output for the same model file.

    The model must use BPE with byte fallback and no normalisation other than space escaping.
    Unsupported models raise ``ValueError``.
    """

    def __init__(self, model_file: bytes):
        self.pieces, self.prefix, unk_surface = _read_model(model_file)
        vocab = {
            piece.text: i
            for i, piece in enumerate(self.pieces)
            if piece.kind == _NORMAL
        }
        self.scores = {text: self.pieces[i].score for text, i in vocab.items()}
        self.sizes = [len(piece.text) for piece in self.pieces]
        self.surfaces = [_piece_to_bytes(piece, unk_surface) for piece in self.pieces]
        self.byte_ids = {
            self.surfaces[i][0]: i
            for i, piece in enumerate(self.pieces)
            if piece.kind == _BYTE
        }
        # Caches: merge states by piece, compatibility by piece and predecessor, and ids by word.
        self.stages: dict[int, list[_MergeState]] = {}
        self.may_follow: list[dict[int, bool]] = [{} for _ in self.pieces]
        self.words: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for text, i in vocab.items():
            self.automaton.add_word(text, (i, len(text), self.may_follow[i]))
        self.automaton.make_automaton()
        self.word_pattern = _word_pattern(vocab)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, without BOS or EOS. Empty text gives an empty array."""
        words = self.word_pattern.findall(
            self.prefix + text.replace(" ", SPACE) if text else ""
        )
        get_cached = self.words.get
        encode_word = self._encode_word
        packed_ids = [get_cached(word) or encode_word(word) for word in words]
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping control tokens and replacing invalid UTF-8 with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.pieces):
            raise ValueError(f"Ids must be from 0 to {len(self.pieces) - 1}.")
        ids = ids.tolist()
        text = decode_utf8(b"".join(map(self.surfaces.__getitem__, ids)))
        first_piece = next(
            (self.pieces[i].text for i in ids if self.pieces[i].kind != _CONTROL), ""
        )
        return text[len(self.prefix) :] if first_piece.startswith(SPACE) else text

    def _encode_word(self, word: str) -> bytes:
        last_piece_ids = self._prefix_table(word)
        sizes = self.sizes
        ids, end = array("i"), len(word)
        while end:
            piece_id = last_piece_ids[end]
            if piece_id == _NO_PIECE:
                end -= 1
                ids.extend(self.byte_ids[byte] for byte in reversed(word[end].encode()))
            else:
                end -= sizes[piece_id]
                ids.append(piece_id)
        ids.reverse()
        return self._remember(word, ids.tobytes())

    def _remember(self, word: str, packed_ids: bytes) -> bytes:
        if len(self.words) >= _MAX_CACHE_SIZE:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            for cached_word in list(self.words)[_MAX_CACHE_SIZE // 2 :]:
                del self.words[cached_word]
            if sum(map(len, self.may_follow)) >= _MAX_CACHE_SIZE:
                for pair_cache in self.may_follow:
                    pair_cache.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self.words[word] = packed_ids
        return packed_ids

    def _prefix_table(self, word: str) -> list[int]:
        """Return the last piece id of each prefix, indexed by prefix length.

        Prefixes that end in an out-of-vocabulary character map to ``_NO_PIECE``.
        """
        last_piece_ids = [_NO_PIECE] * (len(word) + 1)
        resolved_pos = -1
        for pos, match in self.automaton.iter(word):
            if pos > resolved_pos:
                piece_id, size, pair_cache = match
                prev_id = last_piece_ids[pos + 1 - size]
                is_compatible = pair_cache.get(prev_id)
                if is_compatible is None:
                    is_compatible = pair_cache[prev_id] = self._are_compatible(
                        prev_id, piece_id
                    )
                if is_compatible:
                    last_piece_ids[pos + 1], resolved_pos = piece_id, pos
        return last_piece_ids

    def _are_compatible(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary applies first.

        Ties in score go to the leftmost merge.
        """
        if left_id == _NO_PIECE or not self._stages_of(right_id):
            return bool(self._stages_of(right_id))
        left_states = iter(self._stages_of(left_id))
        right_states = iter(self._stages_of(right_id))
        left = next(left_states)
        right = next(right_states)
        while True:
            boundary_score = self.scores.get(left.last + right.first, -math.inf)
            if boundary_score > left.next_score and boundary_score >= right.next_score:
                return False
            if left.next_score == right.next_score == -math.inf:
                return True
            if left.next_score >= right.next_score:
                left = next(left_states)
            else:
                right = next(right_states)

    def _stages_of(self, piece_id: int) -> list[_MergeState]:
        if piece_id not in self.stages:
            self.stages[piece_id] = self._merge_stages(piece_id)
        return self.stages[piece_id]

    def _merge_stages(self, piece_id: int) -> list[_MergeState]:
        """Return the merge states that build a piece from characters, or ``[]`` if unreachable."""
        symbols = list(self.pieces[piece_id].text)
        states = []
        while True:
            scores = [
                self.scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return [] if scores else states
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _word_pattern(piece_texts: Iterable[str]) -> re.Pattern:
    """Build a pre-tokenization regex whose matches can be encoded and cached independently.

    No merge can cross a match boundary: pieces have only leading spaces and never mix letters with
    other characters, where any character that shares a piece with a letter also counts as a letter.
    """
    stripped_texts = [text.lstrip(SPACE) for text in piece_texts]
    letters, reachable_chars = set(), set(string.ascii_letters)
    while not reachable_chars <= letters:
        letters |= reachable_chars
        reachable_chars = set(
            "".join(text for text in stripped_texts if not letters.isdisjoint(text))
        )
    letter_class = re.escape("".join(sorted(letters)))
    return re.compile(
        f"{SPACE}*+(?:[{letter_class}]+|[^{letter_class}{SPACE}]+)|{SPACE}+"
    )


def _piece_to_bytes(piece: Piece, unk_surface: bytes) -> bytes:
    if piece.kind == _BYTE:
        return bytes.fromhex(piece.text[3:5])
    if piece.kind == _NORMAL:
        return piece.text.replace(SPACE, " ").encode()
    return unk_surface if piece.kind == _UNKNOWN else b""


def _read_model(model_file: bytes) -> tuple[list[Piece], str, bytes]:
    """Parse and validate a model, returning its pieces, dummy prefix and unknown-token text."""
    fields = list(_read_protobuf_fields(model_file))
    pieces = [_read_piece(value) for field_number, value in fields if field_number == 1]
    trainer, normaliser = (
        dict(_read_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    piece_texts = {piece.text for piece in pieces if piece.kind == _NORMAL}
    requirements = {
        "be of the merge type": trainer.get(3) == _BPE,
        "fall back on bytes": trainer.get(35),
        "keep all characters and spaces": not normaliser.get(2)
        and not normaliser.get(4, 1),
        "mark spaces": normaliser.get(5, 1),
        "have spaces only at the start of pieces": _has_only_leading_spaces(piece_texts)
        and not trainer.get(24),
        "have each character of a piece as a piece": set("".join(piece_texts))
        <= piece_texts,
        "have no user-defined or unused pieces": all(
            piece.kind in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) for piece in pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model must {' and '.join(unmet)}.")
    return (
        pieces,
        SPACE if normaliser.get(3, 1) else "",
        trainer.get(44, " ⁇ ".encode()),
    )


def _has_only_leading_spaces(piece_texts: Iterable[str]) -> bool:
    return not any(SPACE in text.lstrip(SPACE) for text in piece_texts)


def _read_piece(message: bytes) -> Piece:
    fields = dict(_read_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, fields.get(3, _NORMAL))


def _read_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
