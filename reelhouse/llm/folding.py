"""Fold texts into a single code point array, normalizing case, punctuation and whitespace."""

from functools import cache
from typing import NamedTuple

import numpy as np

from reelhouse.llm.arrays import lengths_to_offsets, concat_ranges

SPACE = ord(" ")


class FoldedTexts(NamedTuple):
    """Lowercased texts with each run of non-alphanumeric characters collapsed to one space.

    `codes` is zero-padded before, between and after the texts. `origins` holds each code's offset
    before runs were collapsed, and `starts` holds each text's offset in the same coordinates.
    """

    codes: np.ndarray
    origins: np.ndarray
    starts: np.ndarray

    def text(self, start: int, end: int) -> str:
        return self.codes[start:end].tobytes().decode("utf-32-le")

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains or precedes each position."""
        return np.searchsorted(self.starts, self.origins[positions], "right") - 1

    def source_span(self, start: int, end: int) -> tuple[int, int, int]:
        """Map `codes[start:end]` to (row, start, end) in the original text, ignoring padding."""
        positions = start + np.flatnonzero(self.codes[start:end])
        row = self.rows_at(positions[0])
        first, last = self.origins[positions[[0, -1]]] - self.starts[row]
        return int(row), int(first), int(last) + 1

    def eight_grams(self) -> np.ndarray:
        """Pack the low bytes of the 8-gram at each position into a little-endian uint64."""
        low_bytes = np.append(self.codes.astype(np.uint8), np.zeros(8, np.uint8))
        return np.ndarray(len(self.codes), "<u8", low_bytes, strides=(1,))


def fold_texts(texts: list[str], gap: int = 1) -> FoldedTexts:
    """Fold and concatenate texts, with `gap` zeros of padding before, between and after them."""
    joined = (" " * gap).join(["", *texts, ""])
    codes = _folding_table()[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
    gap_offsets = lengths_to_offsets(
        np.fromiter(map(len, texts), int, len(texts)) + gap
    )
    codes[concat_ranges(gap_offsets, np.full(len(gap_offsets), gap))] = 0
    is_space = codes == SPACE
    origins = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
    return FoldedTexts(codes[origins], origins, gap_offsets[:-1] + gap)


def fold_text(text: str) -> str:
    """Fold a single text and strip leading and trailing spaces."""
    return fold_texts([text]).text(1, -1).strip(" ")


@cache
def _folding_table() -> np.ndarray:
    """Build the lookup table that maps each code point to its folded form.

    Only the first two Unicode planes are folded; the rest hold ideographs and private-use codes.
    """
    table = np.arange(0x110000, dtype="<u4")
    characters = map(chr, range(0x20000))
    table[:0x20000] = [
        ord(char.lower()[0]) if char.isalnum() else SPACE for char in characters
    ]
    return table
