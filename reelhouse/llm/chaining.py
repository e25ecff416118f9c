"""Collinear seed chaining and seed-and-extend alignment of two texts.

`x` and `y` are word offsets in the first and second text; a diagonal is a value of x - y.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Cost per word that a chain skips in either text; each word in a seed scores 1.
GAP_COST = 0.1
# Stop extending after this many consecutive edits without a score improvement.
_X_DROP_EDITS = 6


class Fragment(NamedTuple):
    """Seeds on one diagonal. The first starts at (x, y), and the last `spread` words later."""

    x: int
    y: int
    spread: int


class Alignment(NamedTuple):
    x: int
    y: int
    x_end: int
    y_end: int
    edits: int

    def words(self) -> int:
        return max(self.x_end - self.x, self.y_end - self.y)

    def score(self, penalty: float) -> float:
        return self.words() - penalty * self.edits


class FenwickMax:
    """Fenwick tree for prefix-maximum queries and updates in logarithmic time."""

    def __init__(self, size: int, min_value: tuple):
        self._tree = [min_value] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        """Increase the entry at the 1-based `index` to at least `value`.

        Each node on the update path covers the previous one, so the update can stop early.
        """
        tree = self._tree
        while index < len(tree) and tree[index] < value:
            tree[index] = value
            index += index & -index

    def up_to(self, index: int) -> tuple:
        tree = self._tree
        prefix_max = tree[0]
        while index:
            if prefix_max < tree[index]:
                prefix_max = tree[index]
            index &= index - 1
        return prefix_max


def chain_fragments(
    fragments: Sequence[Fragment], seed_words: int
) -> list[list[Fragment]]:
    """Group fragments, which must be sorted by x, into collinear chains, highest score first.

    A fragment may follow one whose last seed starts earlier in both texts. The gap cost is linear,
    so it splits into one term per endpoint, and the best predecessor is a prefix maximum over y
    among the fragments already passed by a sweep line along x (Abouelhoda and Ohlebusch, 2005).
    """
    if len(fragments) == 1:
        return [list(fragments)]
    y_ends = sorted({frag.y + frag.spread for frag in fragments})
    pending = sorted(
        ((frag.x + frag.spread, i) for i, frag in enumerate(fragments)), reverse=True
    )
    score_tree = FenwickMax(len(y_ends), (float("-inf"), -1))
    scores, predecessors = [], []
    for fragment in fragments:
        while pending[-1][0] < fragment.x:
            x_end, i = pending.pop()
            y_end = fragments[i].y + fragments[i].spread
            score_tree.raise_to(
                bisect_right(y_ends, y_end), (scores[i] + GAP_COST * (x_end + y_end), i)
            )
        prefix_max, best_index = score_tree.up_to(bisect_right(y_ends, fragment.y - 1))
        gain = prefix_max - GAP_COST * (fragment.x + fragment.y)
        scores.append(fragment.spread + seed_words + max(gain, 0))
        predecessors.append(best_index if gain > 0 else -1)
    chains, visited = [], {-1}
    for i in sorted(range(len(fragments)), key=scores.__getitem__, reverse=True):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(fragments[i])
            i = predecessors[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    first: Sequence[int],
    second: Sequence[int],
    chain: Iterable[Sequence[int]],
    penalty: float,
) -> list[Alignment]:
    """Return local alignments along a chain whose length outweighs `penalty` times their edits.

    Each fragment not yet covered is extended in both directions. Adjacent alignments are merged if
    the result scores at least as well as either alone, counting the gap between them as edits.
    """
    alignments: list[Alignment] = []
    x_end = y_end = 0
    # A fragment may contain edits between its seeds, so also extend from its last seed.
    for x, y in (
        (x + offset, y + offset) for x, y, spread in chain for offset in (0, spread)
    ):
        if not (x_end <= x < len(first) and y_end <= y < len(second)):
            continue
        backward = _extend_alignment(
            first[x_end:x][::-1], second[y_end:y][::-1], 0, 0, penalty
        )
        x_end, y_end, edits = _extend_alignment(first, second, x, y, penalty)
        alignments.append(
            Alignment(
                x - backward[0], y - backward[1], x_end, y_end, backward[2] + edits
            )
        )
        if len(alignments) > 1:
            left, right = alignments[-2:]
            gap = max(right.x - left.x_end, right.y - left.y_end)
            merged = Alignment(*left[:2], *right[2:4], left.edits + gap + right.edits)
            if merged.score(penalty) >= max(left.score(penalty), right.score(penalty)):
                alignments[-2:] = [merged]
    return alignments


def longest_alignment_through(
    first: Sequence[int],
    second: Sequence[int],
    x: int,
    y: int,
    penalty: float,
    drop_edits: int,
) -> Alignment:
    """Return the longest alignment through (x, y) with a non-negative score.

    Tolerates `drop_edits` consecutive edits. Near the similarity threshold, the highest-scoring
    alignment is often only a short segment of this one. Each end is either at (x, y) or on two
    matching words, since a single match is often coincidental.
    """
    backward_ends, forward_ends = (
        [
            end[:3]
            for end in _iter_x_drop_endpoints(*args, penalty, drop_edits)
            if end[3] > 1 or not end[2]
        ]
        for args in ((first[:x][::-1], second[:y][::-1], 0, 0), (first, second, x, y))
    )
    candidates = (
        Alignment(
            x - backward[0],
            y - backward[1],
            forward[0],
            forward[1],
            backward[2] + forward[2],
        )
        for backward in backward_ends
        for forward in forward_ends
    )
    return max(
        (alignment for alignment in candidates if alignment.score(penalty) > -1e-9),
        key=lambda alignment: (alignment.words(), -alignment.edits),
    )


def _extend_alignment(
    first: Sequence[int], second: Sequence[int], x: int, y: int, penalty: float
) -> tuple[int, int, int]:
    """Return (x_end, y_end, edits) for the highest-scoring extension from (x, y)."""
    endpoints = _iter_x_drop_endpoints(first, second, x, y, penalty, _X_DROP_EDITS)
    return max(endpoints, key=lambda end: (end[0] + end[1]) / 2 - penalty * end[2])[:3]


def _iter_x_drop_endpoints(
    first: Sequence[int],
    second: Sequence[int],
    x: int,
    y: int,
    penalty: float,
    drop_edits: int,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (x_end, y_end, edits, matches since the last edit) for extensions from (x, y).

    Uses the greedy X-drop algorithm of Zhang et al. (2000): for each edit count, keep the furthest
    x on each diagonal and prune diagonals that fall too far below the best score.
    """
    frontier = {x - y: x}
    edits = 0
    best_score = float("-inf")
    x_size = len(first)
    y_size = len(second)
    max_drop = penalty * drop_edits + 1e-9
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, start in frontier.items():
            x = start
            end = y_size + diagonal if y_size + diagonal < x_size else x_size
            if x > end:
                continue
            while x < end and first[x] == second[x - diagonal]:
                x += 1
            score = x - diagonal / 2 - penalty * edits
            if x > start or not edits:
                best_score = max(best_score, score)
                yield x, x - diagonal, edits, x - start
            if score >= best_score - max_drop:
                for next_diagonal, next_x in (
                    (diagonal, x + 1),
                    (diagonal + 1, x + 1),
                    (diagonal - 1, x),
                ):
                    if next_frontier.get(next_diagonal, -1) < next_x:
                        next_frontier[next_diagonal] = next_x
        frontier, edits = next_frontier, edits + 1
