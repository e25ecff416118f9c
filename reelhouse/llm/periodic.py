"""Detect and collapse periodic runs of words, as found in spam and looping generator output.

A diagonal is a lag q together with the number of consecutive words that equal the word q positions
earlier. Words are scanned in order, and each earlier occurrence of a word extends the diagonal for
its lag. A diagonal ends when it is not extended, and is reported as a run if it is long enough.

Tracking every earlier occurrence would take quadratic time on the repetitive texts being targeted.
It is enough to track the nearest occurrence that also matches the last 16 words, the nearest that
matches 32, and so on. A primitive unit (one that is not itself a repetition) has no internal
occurrence in its own square, so once a run has matched q words, no nearer occurrence matches as
many, and multiples of q are never the nearest. This leaves only a few active diagonals, and none in
ordinary prose. Matching is exact and does not compare hashes.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import lengths_to_run_ids
from reelhouse.llm.batches import apply_text_udf
from reelhouse.llm.verdicts import apply_text_updates
from reelhouse.llm.words import Words, split_words

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_WORD_WITH_SPACE_PATTERN = re.compile(r"\s*+\S++|\s++", re.ASCII)
_OCCURRENCES_PER_BATCH = 2**16


@dataclass(frozen=True)
class RunRules:
    """Detection thresholds: a run spans at least `min_words` words and `min_repeats` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 3:
            raise ValueError(
                "A run must have words, and show its unit at least three times."
            )

    def least_match(self, period: int) -> int:
        """Return the minimum number of words in a run that equal the word one period earlier."""
        return max(self.min_words, self.min_repeats * period) - period

    def narrowest_context(self) -> int:
        """Return the largest power-of-two context width that every run matches."""
        min_match = min(map(self.least_match, range(1, self.min_words + 1)))
        return 1 << min_match.bit_length() - 1


def find_periodic_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Return `doc_id`, `runs` (start, length, period) and the `collapsed` text for each row.

    Words are split on ASCII whitespace, indexed from 0 and compared case-sensitively. Runs are
    maximal and reported with their smallest period. They may overlap or nest, and are sorted by
    start, then period. Collapsing removes every word of a run after its first period, along with
    the word's leading whitespace.

    Null and empty texts have no runs and are unchanged. Texts are not truncated, and n words take
    O(n log n) time in the worst case. Each input row produces one output row, including duplicates
    and rows with a null id. Other columns are ignored, and empty input gives empty output.
    """
    detected = docs.select("doc_id", "text", _detect_runs(docs, rules).alias("found"))
    collapsed = F.coalesce("found.collapsed", "text")
    return detected.select("doc_id", "found.runs", collapsed.alias("collapsed"))


def collapse_periodic_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Collapse runs in each text, keeping all rows and columns. Updates `n_chars` if present."""
    new_text = _detect_runs(docs, rules)["collapsed"]
    return apply_text_updates(
        docs.select(F.struct("*").alias("row"), new_text.alias("new_text"))
    )


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest exact length / period ratio, or null if none exist."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        is_greater = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(is_greater, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_ratio)


def periodic_runs(words: Words, rules: RunRules) -> list[list[tuple[int, int, int]]]:
    """Return the sorted (start, length, period) runs for each text in a chunk."""
    runs: list[list] = [[] for _ in words.bounds[1:]]
    occurrences = _earlier_occurrences(words, rules.narrowest_context())
    for start, period, length in sorted(_follow_diagonals(occurrences, rules)):
        row = np.searchsorted(words.bounds, start, "right") - 1
        runs[row].append((start - int(words.bounds[row]), length, period))
    return runs


def _follow_diagonals(
    occurrences: Iterable[list[int]], rules: RunRules
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, period, length) for each run as soon as its diagonal ends."""

    def emit_runs(
        diagonals: dict[int, int], end: int
    ) -> Iterator[tuple[int, int, int]]:
        for lag, match_length in diagonals.items():
            if match_length >= rules.least_match(lag):
                yield end - match_length - lag, lag, match_length + lag

    active: dict[int, int] = {}
    end = 0
    for position, matches in groupby(occurrences, itemgetter(0)):
        adjacent = active if position == end else {}
        extended = {
            lag: max(adjacent.pop(lag, 0) + 1, width) for _, lag, width in matches
        }
        if active:
            yield from emit_runs(active, end)
        active, end = extended, position + 1
    yield from emit_runs(active, end)


def _earlier_occurrences(words: Words, min_width: int) -> Iterator[list[int]]:
    """Yield [position, lag, width] for each word's nearest earlier occurrences with equal context.

    Results are sorted by position. Contexts are the last `min_width` words, twice as many, and so
    on. An occurrence that is the nearest for several widths is yielded once, with the largest.
    """
    levels = [np.zeros((0, 3), np.int32)]
    for width, positions, lags in _recurring_contexts(words):
        if width >= min_width:
            lag_by_position = np.zeros(len(words.codes), np.int32)
            lag_by_position[positions] = lags
            levels[-1] = levels[-1][
                lag_by_position[levels[-1][:, 0]] != levels[-1][:, 1]
            ]
            levels.append(
                np.stack(
                    [positions, lags, np.full_like(lags, width)], 1, dtype=np.int32
                )
            )
    occurrences = np.concatenate(levels)
    occurrences = occurrences[np.argsort(occurrences[:, 0])]
    for offset in range(0, len(occurrences), _OCCURRENCES_PER_BATCH):
        yield from occurrences[offset : offset + _OCCURRENCES_PER_BATCH].tolist()


def _recurring_contexts(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (width, end positions, lags) of n-grams repeated in a text, for widths 1, 2, 4, ...

    Uses prefix doubling (Karp, Miller and Rosenberg, 1972): equal contexts get equal ranks, derived
    from the ranks of their two halves. Only repeated contexts are ranked, so most positions are
    pruned immediately.
    """
    n_words = len(words.codes)
    row_ids = lengths_to_run_ids(np.diff(words.bounds))
    width = 1
    positions = np.arange(n_words)
    keys = row_ids * len(words.vocabulary) + words.codes
    while len(positions):
        order = np.argsort(keys, kind="stable")
        sorted_positions = positions[order]
        is_repeat = np.diff(keys[order], prepend=-1) == 0
        yield width, sorted_positions[is_repeat], np.diff(sorted_positions, prepend=0)[
            is_repeat
        ]
        has_duplicate = is_repeat | np.append(is_repeat[1:], False)
        ranks = np.zeros(n_words, np.int64)
        ranks[sorted_positions[has_duplicate]] = np.cumsum(~is_repeat)[has_duplicate]
        positions = np.flatnonzero(ranks)
        positions = positions[positions - width >= words.bounds[row_ids[positions]]]
        positions = positions[ranks[positions - width] > 0]
        width, keys = (
            2 * width,
            ranks[positions - width] * (n_words + 1) + ranks[positions],
        )


def _detect_runs(docs: DataFrame, rules: RunRules) -> Column:
    """Return a struct column of each text's runs and collapsed text (null if it has no runs)."""
    return apply_text_udf(docs, partial(_find_chunk_runs, rules), _RESULT_SCHEMA)


def _find_chunk_runs(rules: RunRules, texts: pa.Array) -> list[tuple]:
    return [
        (runs, _collapse_runs(texts[row].as_py(), runs) if runs else None)
        for row, runs in enumerate(periodic_runs(split_words(texts), rules))
    ]


def _collapse_runs(text: str, runs: list[tuple[int, int, int]]) -> str:
    words = _WORD_WITH_SPACE_PATTERN.findall(text)
    parts = []
    cursor = 0
    for start, end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        parts += words[cursor:start]
        cursor = max(cursor, end)
    return "".join(parts + words[cursor:])
