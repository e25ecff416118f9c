"""Split batches of texts into words on ASCII whitespace and hash the words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelhouse.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LONG_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Dictionary-encoded words: text i consists of `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. `texts` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    parts = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word and the offsets delimiting each text.

    Hashing is vectorized, eight bytes at a time, which is faster than building a vocabulary.
    """
    text_bytes = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    joined = b" ".join([b"", *text_bytes, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_blocks(offset: int, indices: np.ndarray | slice) -> np.ndarray:
        return (
            blocks[starts[indices] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[indices] - offset, 8)]
        )

    hashes = mix64(
        read_blocks(0, slice(None)) + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[remaining] = mix64(hashes[remaining] + read_blocks(offset, remaining))
        remaining = remaining[lengths[remaining] > offset + 8]
    for i in remaining:
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in text_bytes]), "right"
    )
