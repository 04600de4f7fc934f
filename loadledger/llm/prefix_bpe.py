"""Exact token counts for every prefix of a text under a SentencePiece BPE model.

A sequence of pieces is a valid encoding if and only if every adjacent pair is the encoding of its own text. A valid
encoding therefore stays valid when its last piece is removed, and exactly one of the pieces ending at a given position
is compatible with the last piece of the preceding prefix:

    last[i] = the piece p that ends at i and is compatible with last[i - len(p)]
    count[i] = count[i - len(last[i])] + 1

Two characters that are never adjacent in any piece always have a token boundary between them. Texts are split at these
boundaries into roughly word-sized segments, and the recurrence is vectorized over the distinct segments in a batch.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from loadledger.llm import ragged
from loadledger.llm.words import to_code_points

_SPACE_MARKER = "▁"
_UTF8_LIMITS = (0x80, 0x800, 0x10000)
# Too few segments exceed this length for NumPy vectorization to outperform a plain loop.
_MAX_VECTORIZED_LENGTH = 128
_CACHE_BITS = 21


class PrefixTokenCounter:
    """Prefix token counter for a model with byte fallback and no normalisation other than a prepended space.

    Pieces and their prefixes share one ID space as trie nodes. Node 0 is the empty string.
    """

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = processor.is_control, processor.is_unknown, processor.is_byte
        ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        self._ids = {processor.id_to_piece(piece_id): piece_id for piece_id in ids}
        self._nodes = sorted(
            {piece[:length] for piece in self._ids for length in range(len(piece) + 1)},
            key=len,
        )
        self._numbers = {node: node_id for node_id, node in enumerate(self._nodes)}
        self._lengths = np.array([len(node) for node in self._nodes])
        # For each node, the longest piece that is a suffix and the longest that is a proper suffix.
        self._longest, self._shorter = np.zeros((2, len(self._nodes)), np.int64)
        for node_id, node in enumerate(self._nodes[1:], 1):
            self._shorter[node_id] = self._longest[self._ending(node[1:])]
            self._longest[node_id] = (
                node_id if node in self._ids else self._shorter[node_id]
            )

        # Character ID 0 represents any character encoded with byte fallback.
        self._alphabet = ["", *sorted(set("".join(self._ids)))]
        self._letters = np.zeros(0x110000, np.int32)
        self._letters[[ord(char) for char in self._alphabet[1:]]] = np.arange(
            1, len(self._alphabet)
        )
        self._letters[ord(" ")] = self._letters[ord(_SPACE_MARKER)]
        self._barrier = chr(np.flatnonzero(self._letters == 0)[1])
        char_ids = self._letters[
            to_code_points(pa.array([self._barrier.join(self._ids)]))[0]
        ]
        self._neighbours = np.zeros((len(self._alphabet),) * 2, bool)
        self._neighbours[char_ids[:-1], char_ids[1:]] = (char_ids[:-1] > 0) & (
            char_ids[1:] > 0
        )

        self._step, self._fits = _BoundedCache(self._next_node), _BoundedCache(
            self._is_encoding
        )
        self._check_model()

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts for each text's prefixes of 0, 1, ..., n code points, as ragged values and offsets."""
        code_points, bounds = to_code_points(texts)
        # The space prepended by the model occupies the position of the empty prefix.
        code_points = np.insert(code_points, bounds[:-1], ord(" "))
        bounds = bounds + np.arange(len(bounds))
        char_ids = self._letters.take(code_points)
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours.take(
            char_ids[:-1] * len(self._alphabet) + char_ids[1:]
        )
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        segments = ragged.to_binary(char_ids, split_points).dictionary_encode()
        segment_char_ids, offsets = ragged.from_binary(segments.dictionary, np.int32)

        counts = self._segment_counts(segment_char_ids, offsets)
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = 1
        deltas = deltas[
            ragged.ranges(offsets[segments.indices.to_numpy()], np.diff(split_points))
        ]
        deltas[char_ids == 0] = (
            np.digitize(code_points[char_ids == 0], _UTF8_LIMITS) + 1
        )
        deltas[bounds[1:-1]] -= ragged.segment_sums(deltas, bounds, np.int32)[:-1]
        totals = np.cumsum(deltas, dtype=np.int32)
        totals[bounds[:-1]] = 0
        return totals, bounds

    def _segment_counts(self, char_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of every non-empty prefix of each segment."""
        lengths = np.diff(offsets)
        # Each segment has one entry per character, plus a leading entry for the empty prefix.
        starts = offsets[:-1] + np.arange(len(lengths))
        last, counts = np.zeros((2, len(char_ids) + len(lengths)), np.int32)
        active = np.flatnonzero(
            (lengths <= _MAX_VECTORIZED_LENGTH) & (char_ids[offsets[:-1]] > 0)
        )
        nodes = np.zeros(len(active), np.int64)
        position = 0
        while len(active):
            nodes = self._step.many(nodes, char_ids[offsets[active] + position])
            position = position + 1
            ends = starts[active] + position
            pieces = self._longest[nodes]
            while len(ends):
                prev_ends = ends - self._lengths[pieces]
                last[ends], counts[ends] = pieces, counts[prev_ends] + 1
                # Skip the compatibility check when there is no shorter candidate piece.
                ambiguous = np.flatnonzero(self._shorter[pieces])
                incompatible = ambiguous[
                    self._fits.many(last[prev_ends[ambiguous]], pieces[ambiguous]) == 0
                ]
                ends = ends[incompatible]
                pieces = self._shorter[pieces[incompatible]]
            has_more = lengths[active] > position
            active, nodes = active[has_more], nodes[has_more]
        for index in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            segment_counts = self._long_segment_counts(
                char_ids[offsets[index] : offsets[index + 1]].tolist()
            )
            counts[starts[index] : starts[index] + len(segment_counts)] = segment_counts
        return np.delete(counts, starts)

    def _long_segment_counts(self, char_ids: list[int]) -> list[int]:
        node, last, counts = 0, [0], [0]
        for char_id in char_ids:
            node = self._step.one(node, char_id)
            piece = self._longest.item(node)
            while self._shorter.item(piece) and not self._fits.one(
                last[-self._lengths.item(piece)], piece
            ):
                piece = self._shorter.item(piece)
            counts.append(counts[-self._lengths.item(piece)] + 1)
            last.append(piece)
        return counts

    def _ending(self, text: str) -> int:
        """Return the ID of the longest node that is a suffix of ``text``."""
        while text not in self._numbers:
            text = text[1:]
        return self._numbers[text]

    def _next_node(self, node: int, char_id: int) -> int:
        return self._ending(self._nodes[node] + self._alphabet[char_id])

    def _is_encoding(self, first: int, second: int) -> bool:
        """Check whether encoding two concatenated pieces reproduces them. ``first`` may be the empty node."""
        pieces = [self._nodes[node_id] for node_id in (first, second) if node_id]
        encoded = self._library.encode(self._barrier + "".join(pieces))
        return encoded[-len(pieces) :] == [self._ids[piece] for piece in pieces]

    def _check_model(self) -> None:
        sample = " The  ﬁrst\tweather\n report, 2024: Ünïcode   \U000e0041 internationalization "
        expected = [
            len(self._library.encode(sample[:length]))
            for length in range(len(sample) + 1)
        ]
        if (
            set(self._alphabet[1:]) - set(self._ids)
            or self.count(pa.array([sample]))[0].tolist() != expected
        ):
            raise ValueError(
                "expected a SentencePiece BPE model with byte fallback that does not normalise its input"
            )


class _BoundedCache:
    """A bounded memoization cache for a function of two small integers, with scalar and vectorized lookups."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self.one = lru_cache(maxsize=2**16)(function)
        self._keys = np.full(2**_CACHE_BITS, -1)
        self._values = np.zeros(2**_CACHE_BITS, np.int32)

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = (keys * 0x2545F4914F6CDD1D >> 64 - _CACHE_BITS) & (2**_CACHE_BITS - 1)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = np.array(
                [self.one(*divmod(key, 2**32)) for key in missing_keys.tolist()]
            )[inverse]
            self._keys[slots[misses]], self._values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values
