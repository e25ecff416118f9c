"""Seed generation and chaining, to find candidate sources for the passages in a block of texts.

Every short word n-gram is a seed and maps to the first document that contains it. That document may
have only a short quotation, while a later one has the full passage. So where shared seeds are
dense, two kinds of additional seeds are generated, which a short quotation would not contain:

- every window of `min_words` words, so that no exact duplicate can be missed;
- a shared seed paired with a nearby bigram that the match with its first document does not cover.
  A passage keeps dozens of bigrams unedited, so sampling one in sixteen combinations is enough.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from reelhouse.llm.arrays import combine, concat_ranges, sliding_reduce
from reelhouse.llm.batches import rows_to_batches
from reelhouse.llm.chaining import Fragment, chain_fragments
from reelhouse.llm.word_blocks import Block, Holders, Seeds, first_holders

# One row holds the chains between a text and a source, as a JSON list of (is_direct, weight,
# fragments). `offset` is the text's start in its block, and x is relative to it. y is relative to
# the source's block, as are `first` and `last`, which bound the chains' words in the source.
CANDIDATE_SCHEMA = (
    "doc_id long, offset int, source_id long, first int, last int, chains string"
)

Counts = np.ndarray | int

_PAIR_CLASSES = 16
# Bucket width, in words, for the distance between a seed and a bigram.
_DISTANCE_STEP = 16
# A plain seed has weight 1 and a paired seed 2. Two seeds totalling 3 rarely match by chance.
_PAIRED_MIN_WEIGHT = 2
_SCATTERED_MIN_WEIGHT = 3


@dataclass(frozen=True)
class PassageRules:
    """Criteria for a repeated passage. Words are split on ASCII whitespace; A-Z are case-folded.

    - `min_words`, `min_similarity`: the minimum length and the minimum fraction of unedited words.
    - `reach`: how many words of context around a chain are fetched initially. An alignment that
      hits this limit is retried against the full source.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    reach: int = 128

    def __post_init__(self) -> None:
        if not 1 < self.min_words <= self.reach or not 0 < self.min_similarity < 1:
            raise ValueError(
                "A passage must have two words, lie within reach and allow for edits."
            )

    def edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed in a passage of `n_words` words."""
        return int(n_words * (1 - self.min_similarity) + 1e-9)

    def surviving(self, ngram_size: int) -> int:
        """Return the minimum number of unedited n-grams in any passage, by the q-gram lemma."""
        lengths = range(self.min_words, 2 * self.min_words + 1)
        return min(
            n_words + 1 - ngram_size * (self.edits(n_words) + 1) for n_words in lengths
        )

    @cached_property
    def seed_words(self) -> int:
        """The largest n for which every passage, of any length, has an unedited n-gram."""
        max_size = min(int(1 / (1 - self.min_similarity) + 1e-9), self.min_words)
        return max(size for size in range(1, max_size + 1) if self.surviving(size) > 0)

    @cached_property
    def min_seeds(self) -> int:
        return self.surviving(self.seed_words)

    @cached_property
    def min_pairs(self) -> int:
        return self.surviving(2)


class _Matches(NamedTuple):
    """Matching fragments (x, y, spread) of a block's texts, each with its earlier `source`.

    `weight` is the total weight of a fragment's seeds, and `direct` counts only the plain seeds.
    """

    source: np.ndarray
    x: np.ndarray
    y: np.ndarray
    spread: np.ndarray
    weight: np.ndarray
    direct: np.ndarray

    def take(self, selector: np.ndarray) -> "_Matches":
        return _Matches(*(column[selector] for column in self))


class _SeedHits:
    """A block's seed matches, derived from the first document that contains each seed.

    `matches` are the spans that appear verbatim in earlier documents. `anchors` are the positions
    of seeds that match an earlier document and have enough such seeds nearby to form a passage.
    """

    def __init__(self, rules: PassageRules, block: Block, replies: np.ndarray):
        self.rules, self.block = rules, block
        seeds = word_seeds(rules, block)
        first_occurrences = first_holders(block, seeds, replies)
        seed_indices, hits = _find_earlier_matches(block, seeds, first_occurrences)
        self.matches = _merge_adjacent_matches(
            rules, block, hits._replace(direct=hits.weight)
        )
        self.shared = seeds.places[first_occurrences.slots]
        x, radius = hits.x, rules.min_words
        is_dense = (
            np.searchsorted(x, x + radius) - np.searchsorted(x, x - radius)
            >= rules.min_seeds
        )
        self.anchors = x[is_dense]
        self.anchor_keys = seeds.keys[seed_indices[is_dense]]

    def further_seeds(self) -> tuple[Seeds, np.ndarray]:
        """Return the additional seeds and each one's bigram position (-1 for a window seed)."""
        keys, positions, bigram_positions = map(
            np.concatenate, zip(self._stretches(), *self._paired())
        )
        order = np.argsort(positions, kind="stable")
        return Seeds(keys[order], positions[order]), bigram_positions[order]

    def _stretches(self) -> tuple[np.ndarray, ...]:
        """Build seeds for windows of `min_words` words.

        A window can repeat only if all its seeds do. Windows known to be duplicates are skipped.
        """
        min_words = self.rules.min_words
        rows = self.block.rows
        spread = min_words - self.rules.seed_words
        starts = self.shared[: max(len(self.shared) - spread, 0)]
        ends = self.shared[spread:]
        starts = starts[(ends - starts == spread) & (rows[starts] == rows[ends])]
        is_duplicate = np.zeros(len(rows), bool)
        is_duplicate[
            concat_ranges(
                self.matches.x, np.maximum(self.matches.spread - spread + 1, 0)
            )
        ] = True
        starts = starts[~is_duplicate[starts]]
        return (
            _ngram_hashes(self.block, min_words)[starts],
            starts,
            np.full(len(starts), -1),
        )

    def _paired(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Pair anchors with bigrams in the same hash bucket, so all texts sample the same pairs."""
        rows = self.block.rows
        min_words = self.rules.min_words
        seed_words = self.rules.seed_words
        if not len(self.anchors) or len(rows) < 2:
            return
        by_length = self.matches.take(np.argsort(self.matches.spread, kind="stable"))
        lengths = by_length.spread + seed_words
        longest_match = np.zeros(len(rows), np.int64)
        match_ranks = np.repeat(np.arange(1, len(lengths) + 1), lengths)
        np.maximum.at(longest_match, concat_ranges(by_length.x, lengths), match_ranks)
        word_sources = np.append(
            -1, np.unique(by_length.source, return_inverse=True)[1]
        )[longest_match]
        changes = np.flatnonzero((np.diff(word_sources) != 0) & (np.diff(rows) == 0))
        lo, hi = (
            np.searchsorted(changes, self.anchors + offset)
            for offset in (-min_words, min_words)
        )
        anchors = self.anchors[lo < hi]
        anchor_keys = self.anchor_keys[lo < hi]

        bigram_keys = _ngram_hashes(self.block, 2)
        bigram_buckets, anchor_buckets = (
            k.astype(np.uint8) & _PAIR_CLASSES - 1 for k in (bigram_keys, anchor_keys)
        )
        for distance in (
            *range(seed_words - min_words, -1),
            *range(seed_words, min_words - 1),
        ):
            sampled = np.flatnonzero(
                bigram_buckets.take(anchors + distance, mode="clip") == anchor_buckets
            )
            x = anchors[sampled]
            bigram_x = np.clip(x + distance, 0, len(bigram_keys) - 1)
            source = word_sources[x]
            is_new = (word_sources[bigram_x] != source) | (
                word_sources[bigram_x + 1] != source
            )
            in_same_text = (bigram_x == x + distance) & (
                rows[bigram_x + (distance > 0)] == rows[x]
            )
            sampled, x, bigram_x = (
                values[is_new & in_same_text] for values in (sampled, x, bigram_x)
            )
            distance_bucket = np.uint64((distance + min_words) // _DISTANCE_STEP)
            yield combine(
                anchor_keys[sampled] + distance_bucket, bigram_keys[bigram_x]
            ), x, bigram_x


def word_seeds(rules: PassageRules, block: Block) -> Seeds:
    """Return a seed for every n-gram of `seed_words` words within a text."""
    counts = np.maximum(np.diff(block.bounds) - rules.seed_words + 1, 0)
    positions = concat_ranges(block.bounds[:-1], counts)
    return Seeds(_ngram_hashes(block, rules.seed_words)[positions], positions)


def further_seeds(rules: PassageRules, block: Block, replies: np.ndarray) -> Seeds:
    """Return seeds that extend beyond short quotations, given the `word_seeds` lookup results."""
    return _SeedHits(rules, block, replies).further_seeds()[0]


def leads(
    rules: PassageRules, block: Block, replies: np.ndarray, further_replies: np.ndarray
) -> Iterator[dict]:
    """Yield a block's alignment candidates as batches of `CANDIDATE_SCHEMA` rows.

    A chain is direct if enough plain seeds match its source.
    """
    seed_hits = _SeedHits(rules, block, replies)
    match_sets = seed_hits.matches, *_select_additional_matches(
        seed_hits, further_replies
    )
    matches = _Matches(*map(np.concatenate, zip(*match_sets)))
    matches = _merge_adjacent_matches(rules, block, matches.take(np.argsort(matches.x)))
    offsets = block.bounds[block.rows[matches.x]]
    candidate_keys = np.column_stack([block.ids_at(matches.x), offsets, matches.source])
    weighted_fragments = np.column_stack([matches.x - offsets, *matches[2:]])
    rows = []
    for group in _find_candidate_groups(seed_hits, matches):
        if chains := _build_collinear_chains(rules, weighted_fragments[group].tolist()):
            first = min(chain[0].y for *_, chain in chains)
            last = (
                max(chain[-1].y + chain[-1].spread for *_, chain in chains)
                + rules.seed_words
            )
            rows.append(
                (*candidate_keys[group[0]].tolist(), first, last, json.dumps(chains))
            )
    yield from rows_to_batches(rows, CANDIDATE_SCHEMA)


def _ngram_hashes(block: Block, ngram_size: int) -> np.ndarray:
    return sliding_reduce(combine, block.words.astype(np.uint64), ngram_size)


def _find_earlier_matches(
    block: Block, seeds: Seeds, first_occurrences: Holders
) -> tuple[np.ndarray, _Matches]:
    """Return the indices of the seeds that occur in an earlier document, and a match for each."""
    is_earlier = first_occurrences.doc_ids < block.ids_at(
        seeds.places[first_occurrences.slots]
    )
    seed_indices, sources, y = (column[is_earlier] for column in first_occurrences)
    zeros = np.zeros_like(y)
    return seed_indices, _Matches(
        sources, seeds.places[seed_indices], y, zeros, np.ones_like(y), zeros
    )


def _find_span_starts(
    keys: np.ndarray, block: Block, matches: _Matches, max_gap: int
) -> np.ndarray:
    """Return the indices of matches that start a new key or text, or follow a gap over `max_gap`.

    Matches must be sorted by `keys`, then by x.
    """
    is_start = np.ones(len(keys), bool)
    is_start[1:] = (np.diff(keys) != 0) | (np.diff(block.rows[matches.x]) != 0)
    group_offsets = np.cumsum(is_start) * len(block.rows)
    max_ends = (
        np.maximum.accumulate(matches.x + matches.spread + group_offsets)
        - group_offsets
    )
    is_start[1:] |= matches.x[1:] - max_ends[:-1] > max_gap
    return np.flatnonzero(is_start)


def _merge_adjacent_matches(
    rules: PassageRules, block: Block, matches: _Matches
) -> _Matches:
    """Merge adjacent or overlapping matches per source and diagonal. Input must be sorted by x."""
    diagonals = combine(
        matches.source.view(np.uint64), (matches.x - matches.y).view(np.uint64)
    )
    order = np.argsort(diagonals, kind="stable")
    matches = matches.take(order)
    starts = _find_span_starts(diagonals[order], block, matches, rules.seed_words)
    merged = matches.take(starts)._replace(
        spread=np.maximum.reduceat(matches.x + matches.spread, starts)
        - matches.x[starts],
        weight=np.add.reduceat(matches.weight, starts),
        direct=np.add.reduceat(matches.direct, starts),
    )
    return merged.take(np.argsort(merged.x))


def _select_additional_matches(
    seed_hits: _SeedHits, replies: np.ndarray
) -> tuple[_Matches, _Matches]:
    """Return a covering subset of window matches, and one paired match per source and bigram."""
    block = seed_hits.block
    min_words = seed_hits.rules.min_words
    seeds, bigram_positions = seed_hits.further_seeds()
    seed_indices, matches = _find_earlier_matches(
        block, seeds, first_holders(block, seeds, replies)
    )
    bigram_positions = bigram_positions[seed_indices]

    windows = matches.take(bigram_positions < 0)
    spread = min_words - seed_hits.rules.seed_words
    is_boundary = np.diff(windows.x // min_words, prepend=-1, append=-1) != 0
    windows = windows.take(is_boundary[:-1] | is_boundary[1:])

    paired = matches.take(bigram_positions >= 0)
    dedup_keys = combine(
        paired.source.view(np.uint64),
        bigram_positions[bigram_positions >= 0].view(np.uint64),
    )
    paired = paired.take(np.unique(dedup_keys, return_index=True)[1])
    return (
        windows._replace(
            spread=windows.spread + spread, weight=windows.weight + spread
        ),
        paired._replace(weight=paired.weight * _PAIRED_MIN_WEIGHT),
    )


def _has_enough_seeds(
    rules: PassageRules, n_fragments: Counts, weight: Counts, direct_weight: Counts
) -> Counts:
    """Check whether matches have enough seed weight to be a candidate passage.

    `min_seeds` always suffices; so does `_SCATTERED_MIN_WEIGHT`, except for a single short phrase.
    """
    is_scattered = (n_fragments > 1) | (weight > direct_weight)
    return (weight >= rules.min_seeds) | is_scattered & (
        weight >= _SCATTERED_MIN_WEIGHT
    )


def _find_candidate_groups(
    seed_hits: _SeedHits, matches: _Matches
) -> Iterator[np.ndarray]:
    """Yield the indices of each group of nearby matches between one text and one source.

    Groups without an anchor or with too few seeds are skipped.
    """
    order = np.argsort(matches.source, kind="stable")
    matches = matches.take(order)
    starts = _find_span_starts(
        matches.source, seed_hits.block, matches, seed_hits.rules.min_words
    )
    sizes = np.diff(starts, append=len(order))
    lo, hi = np.searchsorted(
        seed_hits.anchors, [matches.x, matches.x + matches.spread + 1]
    )
    n_anchors, *weights = (
        np.add.reduceat(values, starts) for values in (hi - lo, *matches[-2:])
    )
    is_candidate = (n_anchors > 0) & _has_enough_seeds(seed_hits.rules, sizes, *weights)
    for start, size in zip(starts[is_candidate], sizes[is_candidate]):
        yield order[start : start + size]


def _build_collinear_chains(
    rules: PassageRules, weighted_fragments: list[list[int]]
) -> list[tuple[bool, int, list]]:
    """Return (is_direct, weight, fragments) for each collinear chain with enough seeds to align."""
    weights = {Fragment(*row[:3]): row[3:] for row in weighted_fragments}
    chains = []
    for chain in chain_fragments(sorted(weights), rules.seed_words):
        weight, direct_weight = map(sum, zip(*map(weights.get, chain)))
        if _has_enough_seeds(rules, len(chain), weight, direct_weight):
            chains.append((direct_weight >= rules.min_seeds, weight, chain))
    return chains
