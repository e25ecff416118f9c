"""Approximate matching of many short patterns, using a q-gram filter and banded alignment.

If a pattern of m characters occurs with at most k edits, then at least m + 1 - q * (k + 1) of its
q-grams occur unchanged, on at most k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991). Shared
q-grams are counted in overlapping bands of diagonals, as in Rasmussen, Stoye and Myers (2006), and
only bands that reach this threshold are aligned. Hash collisions can only increase the counts, so
there are no false negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_run_ids,
)
from reelhouse.llm.folding import FoldedTexts, fold_texts

_HITS_AT_ONCE = 2**20
_BANDS_PER_BATCH = 1024
_PATTERN_SHIFT = 40
_SENTINEL_CHAR = 2**32 - 1


class Occurrence(NamedTuple):
    pattern: int
    row: int
    start: int
    end: int
    edits: int


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text` (Myers, 1999)."""
    if pattern in text:
        return 0
    masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << position
    high_bit = len(pattern) - 1
    # vp/vn and hp/hn flag vertical and horizontal deltas of +1/-1; d0 flags zero diagonal deltas.
    full_mask = vp = (2 << high_bit) - 1
    vn = 0
    edits = len(pattern)
    min_edits = len(pattern)
    for char in text:
        eq = masks.get(char, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = (vn | ~(d0 | vp)) & full_mask, vp & d0
        edits += (hp >> high_bit) - (hn >> high_bit)
        min_edits = min(min_edits, edits)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_edits


class QGramIndex:
    """A q-gram index of normalized patterns, allowing `error_rate` edits per character."""

    def __init__(self, patterns: list[str], error_rate: float):
        self.lengths = np.array([len(pattern) for pattern in patterns])
        self.budgets = (self.lengths * error_rate + 1e-9).astype(int)
        # Use the largest q, up to eight, that gives every pattern a positive threshold.
        self.q = min(8, int((self.lengths // (self.budgets + 1)).min()))
        self.bounds = self.lengths + 1 - self.q * (self.budgets + 1)
        # Bands are two cells wide with a stride of one cell, so k + 1 diagonals fit in one band.
        self.cell_shift = int(self.budgets.max()).bit_length()
        self.longest = int(self.lengths.max())

        folded = fold_texts(patterns)
        self.characters = np.full(
            (len(patterns), self.longest), _SENTINEL_CHAR, np.uint32
        )
        in_pattern = np.arange(self.longest) < self.lengths[:, None]
        self.characters[in_pattern] = folded.codes[folded.codes > 0]

        counts = self.lengths - self.q + 1
        pattern_ids = lengths_to_run_ids(counts)
        offsets = concat_ranges(np.zeros_like(counts), counts)
        self.slot_bits = len(offsets).bit_length() + 3
        slots = self._slots(folded.eight_grams()[folded.starts[pattern_ids] + offsets])
        # Adding a text position to a posting gives the pattern id and diagonal in one integer.
        self.postings = ((pattern_ids << _PATTERN_SHIFT) + self.longest - offsets)[
            np.argsort(slots)
        ]
        self.first = lengths_to_offsets(
            np.bincount(slots, minlength=2**self.slot_bits)
        ).astype(np.int32)

    def search(self, texts: list[str]) -> list[Occurrence]:
        """Find the pattern occurrences that are within their edit budget.

        Where occurrences of the same pattern overlap, the one with the fewest edits is returned.
        """
        # Separate texts by more than the edit budget, so that no match can span two of them.
        folded = fold_texts(texts, gap=int(self.budgets.max()) + 1)
        bands = np.unique(
            np.concatenate([np.zeros(0, int), *self._promising_bands(folded)])
        )
        matches = [
            match
            for batch_start in range(0, len(bands), _BANDS_PER_BATCH)
            for match in self._verify(
                folded, bands[batch_start : batch_start + _BANDS_PER_BATCH]
            )
        ]
        best: list[Occurrence] = []
        for match in sorted(matches):
            if not best or best[-1][:2] != match[:2] or best[-1].end <= match.start:
                best.append(match)
            elif match.edits < best[-1].edits:
                best[-1] = match
        return best

    def _slots(self, eight_grams: np.ndarray) -> np.ndarray:
        hashes = eight_grams << np.uint64(64 - 8 * self.q)
        hashes ^= hashes >> np.uint64(32)
        hashes *= GOLDEN_RATIO_64
        hashes >>= np.uint64(64 - self.slot_bits)
        return hashes.view(np.int64)

    def _promising_bands(self, folded: FoldedTexts) -> Iterator[np.ndarray]:
        """Yield the first cells of the bands that reach their pattern's q-gram threshold."""
        slots = self._slots(folded.eight_grams())
        posting_starts = self.first[slots]
        counts = self.first[1:][slots] - posting_starts
        positions = np.flatnonzero(counts)
        posting_starts = posting_starts[positions]
        counts = counts[positions]
        # Chunks of text hold a bounded number of hits and overlap by a full occurrence.
        chunk_starts = np.searchsorted(
            np.cumsum(counts), np.arange(0, counts.sum(), _HITS_AT_ONCE)
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(positions)]):
            chunk = slice(start, end + 2 * self.longest)
            hits = self.postings[concat_ranges(posting_starts[chunk], counts[chunk])]
            hits += np.repeat(positions[chunk], counts[chunk])
            cells, hit_counts = np.unique(hits >> self.cell_shift, return_counts=True)
            hit_counts[:-1] += np.where(np.diff(cells) == 1, hit_counts[1:], 0)
            yield cells[
                hit_counts >= self.bounds[cells >> (_PATTERN_SHIFT - self.cell_shift)]
            ]

    def _verify(self, folded: FoldedTexts, bands: np.ndarray) -> Iterator[Occurrence]:
        """Verify candidate bands by semi-global alignment, vectorized across bands.

        Each dynamic programming entry is encoded as edits * width + starting diagonal.
        """
        pattern_ids, diagonals = np.divmod(
            bands << self.cell_shift, 1 << _PATTERN_SHIFT
        )
        max_edits = int(self.budgets.max())
        lengths = self.lengths[pattern_ids]
        origin = diagonals - self.longest - max_edits
        width = (2 << self.cell_shift) + 2 * max_edits
        text = folded.codes.take(
            origin[:, None] + np.arange(self.longest + width), mode="clip"
        )
        pattern_chars = self.characters[pattern_ids]
        offsets = np.arange(width, dtype=np.int32)
        dp = np.tile(offsets, (len(bands), 1))
        final_dp = np.full_like(dp, (max_edits + 1) * width)
        active = np.arange(len(bands))
        for position in range(lengths.max()):
            # Edit counts never decrease, so prune bands that exceed the largest edit budget.
            if position > max_edits and position % 4 == 0:
                within_budget = dp.min(axis=1) < (max_edits + 1) * width
                active = active[within_budget]
                dp = dp[within_budget]
                text = text[within_budget]
                if not len(active):
                    break
            mismatch = (
                text[:, position : position + width]
                != pattern_chars[active, position, None]
            )
            costs = dp + mismatch * np.int32(width)
            np.minimum(costs[:, :-1], dp[:, 1:] + width, out=costs[:, :-1])
            dp = (
                np.minimum.accumulate(costs - offsets * width, axis=1) + offsets * width
            )
            is_complete = lengths[active] == position + 1
            final_dp[active[is_complete]] = dp[is_complete]
        edits, start_offsets = np.divmod(final_dp.min(axis=1), width)
        starts = np.maximum(origin + start_offsets, 0)
        ends = origin + lengths + final_dp.argmin(axis=1)
        for band in np.flatnonzero(edits <= self.budgets[pattern_ids]):
            span = folded.source_span(starts[band], ends[band])
            yield Occurrence(int(pattern_ids[band]), *span, int(edits[band]))
