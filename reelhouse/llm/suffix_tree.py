"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

Level n holds the recurring n-grams, keyed by hash. Each n-gram is both an entry, giving the
conditional probability of its last token, and a context for the next level. A context is retained
if its next-token counts diverge from its suffix's prediction by more than the Bayesian information
criterion allows. Retained counts are smoothed towards the suffix's distribution, and unlisted
tokens share the remaining probability mass in proportion to that distribution, so every state's
distribution sums to 1.

Probabilities are stored as lifts: log10 of their ratio to the token's unigram probability.
Levels are built as DataFrames, and a `SuffixTree` holds their frequent n-grams in memory.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import GOLDEN_RATIO_64, KeyIndex, combine, concat_ranges
from reelhouse.llm.scratch import Scratch
from reelhouse.llm.words import hash_words
from reelhouse.operators.joins import join_key_aggregates


class Tokens(NamedTuple):
    """Tokens for a batch of texts: lowercased words, with an end-of-text token after each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    def followers(self, mask: np.ndarray) -> np.ndarray:
        """Return positions where `mask` is true for a token and the previous one in its text."""
        pair_mask = np.append(False, mask[1:] & mask[:-1])
        pair_mask[self.bounds[:-1]] = False
        return np.flatnonzero(pair_mask)

    def runs(self, max_order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the key of the n-gram ending at each token and a validity mask.

        An n-gram is valid if it lies within one text. Its key combines its context and suffix keys.
        """
        keys = self.hashes
        is_valid = np.ones(len(self.hashes), bool)
        yield keys, is_valid
        for _ in range(1, max_order):
            keys = combine(np.roll(keys, 1), keys)
            is_valid = np.roll(is_valid, 1)
            is_valid[self.bounds[:-1]] = False
            yield keys, is_valid


class NgramTable(NamedTuple):
    """One level's n-grams sorted by key, with their entry lifts and context backoff weights."""

    keys: np.ndarray
    counts: np.ndarray
    lifts: np.ndarray
    backoffs: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Convert texts to 64-bit word hashes, appending a reserved end-of-text token to each text."""
    hashes, offsets = hash_words(texts)
    return Tokens(
        np.insert(hashes, offsets[1:], GOLDEN_RATIO_64),
        offsets + np.arange(len(offsets)),
    )


def build_next_level(
    prev_level: DataFrame,
    ngrams: DataFrame,
    denominator: int,
    smoothing: float,
    penalty_weight: float,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the next level, the retained contexts (key, backoff) of `prev_level`, and their count.

    A level has the columns `key`, `count`, `probability`, `lift` and `gain`, where `gain` is the
    n-gram's lift minus the lift that backing off would give. `ngrams` has the columns `key`,
    `count`, `context` (the key without the last token) and `suffix` (the key without the first).
    `denominator` is the denominator of the unigram estimate.
    """
    suffixes = prev_level.selectExpr(
        "key AS suffix", "probability AS inherited", "lift"
    )
    entries = scratch.store(ngrams.join(suffixes, "suffix").drop("suffix"))
    count = F.col("count")
    suffix_prob = F.col("inherited")
    context_count = F.col("seen")
    context_stats = entries.groupBy("context").agg(
        F.count("*").alias("listed"),
        F.sum(count).alias("listed_count"),
        F.sum(suffix_prob).alias("listed_inherited"),
        F.sum(count * F.log(count / suffix_prob)).alias("logs"),
    )
    # Treat all unlisted tokens after a context as a single additional outcome.
    unlisted_count = context_count - F.col("listed_count")
    unlisted_mass = F.greatest(1 - F.col("listed_inherited"), F.lit(1e-15))
    divergence = F.col("logs") - F.col("listed_count") * F.log(context_count)
    divergence += unlisted_count * F.log(
        F.greatest(unlisted_count, F.lit(1)) / context_count / unlisted_mass
    )
    backoff = F.log10(
        (unlisted_count / unlisted_mass + smoothing) / (context_count + smoothing)
    )
    contexts = scratch.store(
        context_stats.join(
            prev_level.selectExpr("key AS context", "count AS seen"), "context"
        )
        .filter(
            2 * divergence > penalty_weight * F.col("listed") * math.log(denominator)
        )
        .select("context", "seen", backoff.alias("backoff"))
    )
    prob = F.coalesce(
        (count + smoothing * suffix_prob) / (context_count + smoothing), suffix_prob
    )
    log_ratio = F.log10(prob / suffix_prob)
    level = join_key_aggregates(entries, contexts, "context", "left").select(
        "key",
        "count",
        prob.alias("probability"),
        (F.col("lift") + log_ratio).alias("lift"),
        F.coalesce(log_ratio - F.col("backoff"), F.lit(0.0)).alias("gain"),
    )
    return (
        scratch.store(level),
        contexts.selectExpr("context AS key", "backoff"),
        contexts.count(),
    )


class SuffixTree:
    """An in-memory index of each level's frequent n-grams.

    `retained_contexts` holds the context counts of the full levels, not just the in-memory subset.
    """

    def __init__(self, levels: Sequence[NgramTable], retained_contexts: Sequence[int]):
        self.indexes = [KeyIndex(level.keys) for level in levels]
        self.log_counts = np.log10(np.append(levels[0].counts, 0) + 1)
        self.lifts = [level.lifts for level in levels]
        self.backoffs = [level.backoffs for level in levels]
        self.retained_contexts = retained_contexts

    def walk(self, tokens: Tokens) -> tuple[list[np.ndarray], np.ndarray]:
        """Look up the in-memory n-grams ending at each token.

        Returns their indices per level (-1 if absent) and each token's lift based on those matches.
        """
        keys = tokens.hashes.copy()
        level_matches = [self.indexes[0].find(keys)]
        lift = np.zeros(len(keys))
        positions = concat_ranges(tokens.bounds[:-1] + 1, np.diff(tokens.bounds) - 1)
        for index, lifts, backoffs in zip(
            self.indexes[1:], self.lifts[1:], self.backoffs
        ):
            prev_matches = level_matches[-1]
            matches = np.full(len(keys), -1, np.int32)
            positions = positions[prev_matches[positions - 1] >= 0]
            lift[positions] += backoffs[prev_matches[positions - 1]]
            candidates = positions[prev_matches[positions] >= 0]
            keys[candidates] = combine(keys[candidates - 1], keys[candidates])
            matches[candidates] = index.find(keys[candidates])
            matched_positions = candidates[matches[candidates] >= 0]
            lift[matched_positions] = lifts[matches[matched_positions]]
            level_matches.append(matches)
        return level_matches, lift
