"""Canonical, length-limited Huffman encoding and decoding of token ids with numpy."""

from typing import NamedTuple

import numpy as np

from loadledger.llm import ragged

# The decoding table grows exponentially with the longest code length, so this limit cannot be much higher.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits`` for ``counts``. Ids with a count of 0 get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). Ties are broken by id, so the result is
    deterministic.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded in {max_bits} bits; the most is {MAX_CODE_BITS}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate(
            [
                counts[used_ids],
                weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1),
            ]
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class EncodedBatch(NamedTuple):
    """Encoded, byte-aligned id lists. Each checkpoint is the bit offset of a block within its list."""

    content: np.ndarray
    offsets: np.ndarray
    checkpoints: np.ndarray


class HuffmanCode:
    """A canonical Huffman code. Codes are assigned by length, then id, and written most significant bit first."""

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self._lengths = lengths.astype(np.uint8)
        self._block_ids = block_ids
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        spans = 1 << (self._bits - lengths[sorted_ids].astype(np.int64))
        # Codes are left-aligned in 64-bit words. The decoding table maps each lookahead bit pattern to an id.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[sorted_ids] = ragged.lengths_to_offsets(spans)[:-1].view(
            np.uint64
        ) << (64 - self._bits)
        self._table = np.repeat(sorted_ids.astype(np.int32), spans)

    def block_counts(self, id_counts: np.ndarray) -> np.ndarray:
        """Return the number of blocks, and therefore checkpoints, for lists of the given lengths."""
        return -(-id_counts // self._block_ids)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        """Encode the id lists delimited by ``offsets``."""
        lengths = self._lengths.take(ids)
        id_counts = np.diff(offsets)
        if not lengths.all():
            raise ValueError(f"id {ids[lengths.argmin()]} has no code")
        bit_offsets = ragged.lengths_to_offsets(lengths)
        byte_offsets = ragged.lengths_to_offsets(-(-np.diff(bit_offsets[offsets]) // 8))
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], id_counts
        )

        # Codes never overlap, so addition acts as a bitwise OR. Each code spans at most two 32-bit words.
        wide_words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            wide_words,
            bit_positions >> 5,
            self._codes.take(ids) >> (bit_positions & 31).view(np.uint64),
        )
        words = wide_words >> 32
        words[1:] |= wide_words[:-1] & 0xFFFFFFFF
        list_indices, block_starts = self._blocks(offsets)
        return EncodedBatch(
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_positions[block_starts] - 8 * byte_offsets[list_indices],
        )

    def decode(self, encoded: EncodedBatch, offsets: np.ndarray) -> np.ndarray:
        """Decode the id lists delimited by ``offsets``, vectorized across blocks with one table lookup per id."""
        list_indices, block_starts = self._blocks(offsets)
        block_sizes = np.diff(block_starts, append=offsets[-1])
        padded = np.concatenate([encoded.content, np.zeros(4, np.uint8)])
        lookahead = np.ndarray(
            len(encoded.content) + 1, ">u4", padded, strides=(1,)
        ).astype(np.int64)
        bit_positions = encoded.checkpoints + 8 * encoded.offsets[list_indices]
        ids = np.empty((block_sizes.max(initial=0), len(bit_positions)), np.int32)
        # Short blocks decode past their end; the extra ids are masked out below.
        for step_ids in ids:
            bits = lookahead.take(bit_positions >> 3, mode="clip") >> (
                32 - self._bits - (bit_positions & 7)
            ) & (2**self._bits - 1)
            self._table.take(bits, out=step_ids, mode="clip")
            bit_positions += self._lengths.take(step_ids)
        return ids.T[np.arange(len(ids)) < block_sizes[:, None]]

    def _blocks(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's list index and the offset of its first id."""
        counts = self.block_counts(np.diff(offsets))
        list_indices = np.repeat(np.arange(len(counts)), counts)
        return list_indices, offsets[list_indices] + self._block_ids * ragged.ranges(
            0, counts
        )
