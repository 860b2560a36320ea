"""Vectorised word tokenization and 64-bit word hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import chain, unpack

# Lookup tables for bytes.translate that map word bytes to 1 and separators to 0.
NON_WHITESPACE_TABLE = bytes(not bytes([code]).isspace() for code in range(256))
ALPHANUMERIC_TABLE = bytes(code > 127 or bytes([code]).isalnum() for code in range(256))

NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"

BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Longer words are rare, and faster to hash individually than eight bytes at a time.
LONG_WORD_BYTES = 64


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds the per-text word offsets."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word. Anyone who knows the 64-bit ``seed`` can construct collisions."""
        return hash_spans(self.data, self.starts, self.ends - self.starts, seed)


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    return _split_words(texts, NON_WHITESPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them into runs of Unicode letters and digits."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_SEPARATORS, " "
    )
    return _split_words(normalised, ALPHANUMERIC_TABLE)


def hash_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte span of ``WordSpans.data``."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    initial_state = lengths.astype(np.uint64) ^ np.uint64(seed)
    hashes = chain(
        initial_state, uint64_view[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = chain(hashes[pending], blocks)
        pending = pending[remaining > 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]], seed
        )
    return hashes


def _split_words(texts: pa.Array, word_byte_table: bytes) -> WordSpans:
    padded_texts = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    text_bytes, text_offsets = unpack(padded_texts, np.uint8)
    data = b"".join([text_bytes, b" " * 8])
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))
