"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadledger.llm import ragged

# The odd constants of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Return a boolean mask of which of the 256 byte values match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's offset into them."""
    content, _ = ragged.from_binary(texts)
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<i4")
    return code_points, ragged.lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Words stored as byte ranges into the UTF-8 ``content`` of a batch. ``offsets`` delimits each text's words."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_classes: np.ndarray = NOT_SPACE, lower: bool = False
    ) -> Self:
        """Split texts into words: maximal runs of bytes of the same nonzero class. ``lower`` lowercases ASCII first."""
        content, text_offsets = ragged.from_binary(texts)
        if lower:
            content = content + (content - np.uint8(ord("A")) < 26) * np.uint8(32)
        class_ids = byte_classes.take(content)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[text_offsets] = True
        in_word = class_ids.astype(bool, copy=False)
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(content, starts, ends, np.searchsorted(starts, text_offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of its 8-byte chunks, each mixed with its distance from the word's end."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _HASH_MULTIPLIER
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        starts = np.repeat(self.starts[long_words], n_extra_chunks) + 8 * ragged.ranges(
            1, n_extra_chunks
        )
        extra_hashes = hash_chunks(
            starts, np.repeat(self.ends[long_words], n_extra_chunks) - starts
        )
        hashes[long_words] += ragged.segment_sums(
            extra_hashes, ragged.lengths_to_offsets(n_extra_chunks), np.uint64
        )
        return hashes

    def spelled(self) -> pa.Array:
        """Return the bytes of each word."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.content)
        )
        return ragged.to_binary(self.content, bounds).take(
            np.arange(0, len(bounds) - 1, 2)
        )

    def windows(self, width: int, short_texts: bool = False) -> "Windows":
        """Return each text's n-grams of ``width`` words. With ``short_texts``, a shorter non-empty text yields one."""
        counts = np.maximum(self.counts - width + 1, (self.counts > 0) & short_texts)
        starts = ragged.ranges(self.offsets[:-1], counts)
        widths = np.repeat(np.minimum(self.counts, width), counts)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(width):
            hashes = hashes * _HASH_MULTIPLIER + self.hashes.take(
                starts + i, mode="clip"
            ) * (i < widths)
        return Windows(starts, mix64(hashes), ragged.lengths_to_offsets(counts))


@dataclass(frozen=True)
class Windows:
    """Word n-grams, each with its first word's index and a 64-bit hash. ``offsets`` delimits each text's n-grams."""

    starts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
