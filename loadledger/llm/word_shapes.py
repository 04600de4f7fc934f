"""Split texts into lines and tokens, and extract word shape features for each token."""

from functools import cache

import numpy as np
import pyarrow as pa

from loadledger.llm import ragged
from loadledger.llm.words import to_code_points

# Cue words that introduce a value or spell out a symbol within one. Each group has its own shape id.
_CUE_GROUPS = (
    ("at",),
    ("dot",),
    ("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
    ("call", "fax", "mobile", "phone", "tel"),
    ("checksum", "commit", "hash", "isbn", "order", "version"),
)

# Character class bit flags. A token's flags are the bitwise OR of its characters' flags.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_SIGN = 16
_MAX_DIGITS = 20
_MIXED_LENGTHS = (3, 5, 8, 16)

# First id of each shape family. Ids below 128 are the ASCII codes of symbols, and 0 is padding at line boundaries.
_OTHER_SYMBOL_SHAPE = 128
_WORD_SHAPE_OFFSET = _OTHER_SYMBOL_SHAPE + 1
_NUMBER_SHAPE_OFFSET = _WORD_SHAPE_OFFSET + 3
_MIXED_SHAPE_OFFSET = _NUMBER_SHAPE_OFFSET + _MAX_DIGITS
_CUE_SHAPE_OFFSET = _MIXED_SHAPE_OFFSET + 4 * (len(_MIXED_LENGTHS) + 1)
# Each shape has two variants: preceded by whitespace, or attached to the previous token.
N_SHAPES = 2 * (_CUE_SHAPE_OFFSET + len(_CUE_GROUPS))

_CONTEXT_OFFSETS = range(-4, 5)


class Tokens:
    """Tokens of a batch of texts. A token is a run of cased letters and digits, or any other single visible character.

    ``starts``, ``ends`` and ``text_bounds`` are code point offsets from the start of the first text. ``lines`` holds
    the token offsets of each non-blank line.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.characters, self.text_bounds = to_code_points(texts)
        self._classes = _character_classes().take(self.characters, mode="clip")
        is_alnum = (self._classes & (_SIGN - 1)) > 0
        is_boundary = np.ones(len(is_alnum) + 1, bool)
        is_boundary[1:-1] = ~(is_alnum[1:] & is_alnum[:-1])
        is_boundary[self.text_bounds] = True
        is_visible = self._classes > 0
        self.starts = np.flatnonzero(is_visible & is_boundary[:-1])
        self.ends = np.flatnonzero(is_visible & is_boundary[1:]) + 1
        line_bounds = np.concatenate(
            [self.text_bounds, np.flatnonzero(self.characters == ord("\n"))]
        )
        self.lines = np.unique(np.searchsorted(self.starts, line_bounds))

    def features(self) -> np.ndarray:
        """Return the shape ids of each token and its neighbours on the same line, one row per context offset."""
        padding = max(_CONTEXT_OFFSETS)
        positions = np.arange(len(self.starts)) + padding * (
            ragged.segment_ids(self.lines) + 1
        )
        padded_shapes = np.zeros(len(positions) + padding * len(self.lines), np.int16)
        padded_shapes[positions] = self._shapes()
        return np.stack(
            [padded_shapes[positions + offset] for offset in _CONTEXT_OFFSETS]
        )

    def _shapes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        classes = np.bitwise_or.reduceat(self._classes, self.starts)
        case_flags = (classes & (_LOWER | _UPPER)).astype(np.int16)
        shapes = _WORD_SHAPE_OFFSET + case_flags - 1
        symbols = np.flatnonzero(classes == _SIGN)
        shapes[symbols] = np.clip(
            self.characters[self.starts[symbols]], 1, _OTHER_SYMBOL_SHAPE
        )
        numbers = np.flatnonzero(classes == _DIGIT)
        shapes[numbers] = (
            _NUMBER_SHAPE_OFFSET + np.minimum(lengths[numbers], _MAX_DIGITS) - 1
        )
        mixed = np.flatnonzero(((classes & _DIGIT) > 0) & (case_flags > 0))
        alphabet = np.where(classes[mixed] & _NOT_HEX, case_flags[mixed], 0)
        shapes[mixed] = (
            _MIXED_SHAPE_OFFSET
            + 4 * np.digitize(lengths[mixed], _MIXED_LENGTHS)
            + alphabet
        )
        prefilter_keys = (self.characters[self.starts] | 32) * 16 + np.minimum(
            lengths, 15
        )
        for group_index, group in enumerate(_CUE_GROUPS):
            for cue in group:
                matches = np.flatnonzero(prefilter_keys == ord(cue[0]) * 16 + len(cue))
                for i, letter in enumerate(cue):
                    matches = matches[
                        self.characters[self.starts[matches] + i] | 32 == ord(letter)
                    ]
                shapes[matches] = _CUE_SHAPE_OFFSET + group_index
        is_attached = self.starts == np.roll(self.ends, 1)
        is_attached[self.lines[:-1]] = False
        return 2 * shapes + is_attached


@cache
def _character_classes() -> np.ndarray:
    """Return class flags for the Basic Multilingual Plane. Higher code points use the last entry, a symbol."""
    characters = np.arange(2**16, dtype="<u4").view("<U1")
    classes = np.full(len(characters), _SIGN, np.uint8)
    classes[np.strings.isspace(characters)] = 0
    classes[np.strings.islower(characters)] = _LOWER | _NOT_HEX
    classes[np.strings.isupper(characters)] = _UPPER | _NOT_HEX
    classes[np.strings.isdecimal(characters)] = _DIGIT
    classes[list(b"abcdefABCDEF")] -= _NOT_HEX
    return classes
