"""Load tokenizer files and encode batches of texts with the tokenizers library."""

import os
import sys
from functools import cache, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from loadledger.llm import ragged
from loadledger.llm.words import NOT_SPACE, build_byte_mask

FOLDER_VARIABLE = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 32 * 2**20
# Words that the pre-tokenizer regex never splits: one- or two-byte letters with an optional leading space.
_PLAIN_WORD = r"^ ?[^\P{L}\x{800}-\x{10FFFF}]+$"
_ASCII_LETTER = build_byte_mask(rb"[A-Za-z]")
_OTHER_ASCII = build_byte_mask(rb"[^A-Za-z\x80-\xFF]")
# A byte-level vocabulary maps visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_VISIBLE = build_byte_mask(rb"[\x21-\x7E\xA1-\xAC\xAE-\xFF]")
_SPELLING = np.where(_VISIBLE, np.arange(256), 255 + np.cumsum(~_VISIBLE)).astype("<u2")


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set.

    The content is serialized with the job, so executors need no copy of the file.
    """
    return Path(os.environ.get(FOLDER_VARIABLE, ""), path).read_bytes()


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encoder that caches token ids per word and exactly matches the library with ``add_special_tokens=False``.

    A byte-level tokenizer always splits at certain boundaries, so the text on each side can be encoded independently.
    With other tokenizers, or when a text contains an added token, the text is encoded without splitting.
    """

    def __init__(self, definition: bytes) -> None:
        self._library = tokenizer = load_tokenizer(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Texts must not be null."""
        content, text_offsets = ragged.from_binary(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_words:
            is_boundary[_find_safe_splits(content)] = True
            for i in np.flatnonzero(self._has_added_token(texts)):
                is_boundary[text_offsets[i] : text_offsets[i + 1]] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = ragged.to_binary(content, word_offsets).dictionary_encode()
        ids, id_offsets = ragged.from_binary(
            self._ids_of(words.dictionary).take(words.indices), np.int32
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding and caching any cache misses.

        When the cache is full, the newer half is evicted, because common words tend to be cached first.
        """
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        uncached_words = words.take(misses).cast(pa.string())
        is_plain = np.asarray(
            pc.match_substring_regex(uncached_words, _PLAIN_WORD)
        ) & ~self._has_added_token(uncached_words)
        is_plain &= self._by_words
        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                _pack_token_ids(self._encode_plain(plain_words)),
                _pack_token_ids(self._encode_any(other_words)),
            ]
        )
        return self._ids.take(cache_indices)

    def _has_added_token(self, texts: pa.Array) -> np.ndarray:
        has_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_token |= np.asarray(pc.match_substring(texts, token))
        return has_token

    def _encode_plain(self, words: pa.Array) -> list[list[int]]:
        """Encode plain words directly with the model. Earlier pipeline steps would add time but change nothing."""
        content, offsets = ragged.from_binary(words)
        byte_level_text = (
            np.insert(_SPELLING[content], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        tokenize = self._library.model.tokenize
        return [
            [token.id for token in tokenize(word)]
            for word in byte_level_text.split(" ")[:-1]
        ]

    def _encode_any(self, texts: pa.Array) -> list[list[int]]:
        """Run the full tokenizer on one text at a time, to stay on the task's own core and limit memory use."""
        encode = self._library.encode_batch_fast
        return [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.string()).to_pylist()
        ]


def _find_safe_splits(content: np.ndarray) -> np.ndarray:
    """Return the byte offsets where letters end, whitespace begins, or a letter follows a single line feed."""
    positions = np.flatnonzero(_OTHER_ASCII.take(content))
    ends_in_letter, may_end_in_whitespace = _utf8_suffix_tables()
    suffixes = content.take(positions - 2, mode="clip").astype(
        np.intp
    ) << 8 | content.take(positions - 1, mode="clip")
    positions = positions[
        ends_in_letter[suffixes]
        | ~(NOT_SPACE[content[positions]] | may_end_in_whitespace[suffixes])
    ]
    line_starts = positions[content[positions] == ord("\n")] + 1
    return np.concatenate(
        [positions, line_starts[_ASCII_LETTER[content.take(line_starts, mode="clip")]]]
    )


@cache
def _utf8_suffix_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables keyed by two-byte UTF-8 suffix: definitely ends in a letter, and may end in whitespace."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    short_chars = characters[:0x800]
    tables = np.zeros((2, 256, 256), bool)
    for table, members in zip(
        tables,
        (
            short_chars[np.strings.isalpha(short_chars)],
            characters[np.strings.isspace(characters)],
        ),
    ):
        for character in members:
            table[..., *character.encode()[-2:]] = True
    return tables[0].ravel(), tables[1].ravel()


def _pack_token_ids(id_lists: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
    return ragged.to_binary(
        ids, ragged.lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    )
