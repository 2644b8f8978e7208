"""Log probability of words summed over every segmentation into vocabulary pieces."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

# pieces of up to eight bytes are their own unsigned 64-bit code, longer ones have a hash
EXACT_BYTES = 8
MIX = 0x9E3779B97F4A7C15
WORD_START = b" "


def piece_code(piece: bytes) -> int:
    """The number that stands for a piece among those of its length."""
    code = int.from_bytes(piece[:EXACT_BYTES])
    for byte in piece[EXACT_BYTES:]:
        code = ((code ^ code >> 32) * MIX + byte) % (1 << 64)
    return code


def vocabulary_pieces(model: bytes) -> dict[bytes, float]:
    """Pieces of a sentencepiece model with starting weights from its scores, which rank them.

    Every single byte is a piece, so that any word has a segmentation.
    """
    vocabulary = SentencePieceProcessor(model_proto=model)
    pieces = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(vocabulary.get_piece_size()):
        if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i):
            continue
        piece = vocabulary.id_to_piece(i).replace("▁", " ").encode()
        # words come in lower case, and white space only starts them
        if piece == piece.lower() and WORD_START not in piece[1:]:
            pieces[piece] = 1.0 / (10.0 - vocabulary.get_score(i))
    return pieces


@dataclass
class Lattice:
    """Piece weights as one sorted table of codes per piece length.

    ``starts`` has the first eight bytes of all longer pieces: only where they occur in a
    word are longer pieces looked up.
    """

    pieces: list[list[bytes]]
    codes: list[np.ndarray]
    log_weights: list[np.ndarray]
    starts: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Lattice:
        total = sum(weights.values())
        by_length = defaultdict(list)
        for piece, weight in weights.items():
            if weight > 0:
                by_length[len(piece)].append((piece_code(piece), piece, weight))
        pieces, codes, log_weights = [], [], []
        for length in range(1, max(by_length, default=0) + 1):
            own = sorted(by_length[length])
            pieces.append([p for _, p, _ in own])
            codes.append(np.array([c for c, _, _ in own], dtype=np.uint64))
            log_weights.append(np.log([w / total for _, _, w in own]))
        starts = {int.from_bytes(p[:EXACT_BYTES]) for own in pieces[EXACT_BYTES:] for p in own}
        return cls(pieces, codes, log_weights, np.array(sorted(starts), dtype=np.uint64))

    def _arcs(self, letters: np.ndarray):
        """(start, end, words, piece length, table positions, log weights) of all pieces in words of one length."""

        def find(table: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Which codes are in a table, and where."""
            if not len(table):
                return np.empty(0, dtype=np.intp), np.empty(0, dtype=np.intp)
            at = np.minimum(np.searchsorted(table, code), len(table) - 1)
            found = np.flatnonzero(table[at] == code)
            return found, at[found]

        size = letters.shape[1]
        for start in range(size):
            words = np.arange(len(letters))
            code = np.zeros(len(letters), dtype=np.uint64)
            for length in range(1, min(len(self.codes), size - start) + 1):
                if length == EXACT_BYTES + 1:
                    longer, _ = find(self.starts, code)
                    words, code = words[longer], code[longer]
                    if not len(words):
                        break
                letter = letters[words, start + length - 1]
                if length <= EXACT_BYTES:
                    code = (code << np.uint64(8)) | letter
                else:
                    code = (code ^ (code >> np.uint64(32))) * np.uint64(MIX) + letter
                found, at = find(self.codes[length - 1], code)
                if len(found):
                    yield start, start + length, words[found], length, at, self.log_weights[length - 1][at]

    @staticmethod
    def _by_length(words: list[bytes]):
        groups = defaultdict(list)
        for i, word in enumerate(words):
            groups[len(word)].append(i)
        for rows in groups.values():
            joined = b"".join(WORD_START + words[i] for i in rows)
            yield np.array(rows), np.frombuffer(joined, np.uint8).reshape(len(rows), -1).astype(np.uint64)

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability: the forward recursion over its lattice."""
        result = np.zeros(len(words))
        for rows, letters in self._by_length(words):
            forward = np.full((letters.shape[1] + 1, len(rows)), -np.inf)
            forward[0] = 0.0
            for start, end, at, _, _, weight in self._arcs(letters):
                forward[end, at] = np.logaddexp(forward[end, at], forward[start, at] + weight)
            result[rows] = forward[-1]
        return result

    def expected_uses(self, words: list[bytes], counts: np.ndarray) -> list[np.ndarray]:
        """How often each piece is used in ``counts`` copies of the words, over all segmentations."""
        uses = [np.zeros(len(table)) for table in self.codes]
        for rows, letters in self._by_length(words):
            arcs = list(self._arcs(letters))
            forward = np.full((letters.shape[1] + 1, len(rows)), -np.inf)
            backward = forward.copy()
            forward[0] = backward[-1] = 0.0
            for start, end, at, _, _, weight in arcs:
                forward[end, at] = np.logaddexp(forward[end, at], forward[start, at] + weight)
            for start, end, at, length, piece, weight in reversed(arcs):
                through = weight + backward[end, at]
                backward[start, at] = np.logaddexp(backward[start, at], through)
                share = np.exp(forward[start, at] + through - forward[-1, at]) * counts[rows[at]]
                uses[length - 1] += np.bincount(piece, share, len(uses[length - 1]))
        return uses
