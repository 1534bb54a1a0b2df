"""Tokenise UTF-8 text on ASCII whitespace and hash the words without allocating a Python object per word."""

import numpy as np
from xxhash import xxh3_64_intdigest

_MAX_VECTORISED_WORD_BYTES = 32


def lower_case(text: bytes) -> bytes:
    """Convert UTF-8 text to lowercase using Unicode case mappings."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


def find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in `text.split()`."""
    byte_values = np.frombuffer(text, np.uint8)
    is_space = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True, append=True))
    return boundaries[::2], boundaries[1::2]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed = (mixed ^ mixed >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> 32


def hash_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per word, vectorised over 8-byte chunks. The few long words are hashed individually."""
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    lengths = ends - starts

    def read_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (8 * np.maximum(8 - remaining_bytes, 0)).view(
            np.uint64
        )

    hashes = mix_bits(read_chunks(starts, lengths)) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
        hashes[pending] = mix_bits(
            hashes[pending]
            ^ read_chunks(starts[pending] + offset, lengths[pending] - offset)
        )
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = np.array(
        [xxh3_64_intdigest(text[starts[index] : ends[index]]) for index in pending],
        np.uint64,
    )
    return hashes
