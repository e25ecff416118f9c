"""A size-bounded Bloom filter that prunes most unmatched keys before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_BITS = 26


class BloomFilter:
    """A Bloom filter over a table's `key` column, which must hold well-mixed 64-bit hashes.

    Each 32-bit half of a key sets one bit. There are no false negatives. A table too large for the
    bitmap raises the false positive rate, which affects performance but not correctness.
    """

    def __init__(self, rows: DataFrame):
        index_bits = min(rows.count().bit_length() + 6, _MAX_BITS)
        hashes = rows.select(
            F.explode(F.array("key", F.shiftright("key", 32))).alias("half")
        )
        nonzero_words = (
            hashes.groupBy(
                F.shiftright(F.col("half").bitwiseAND(2**index_bits - 1), 6).alias(
                    "word"
                )
            )
            .agg(F.expr("bit_or(shiftleft(1L, CAST(half & 63 AS int)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(2 ** (index_bits - 6), "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self.bitmap = words.view(np.uint8)

    def error_rate(self) -> float:
        """Return the expected false positive rate."""
        return (
            int.from_bytes(self.bitmap.tobytes()).bit_count() / (8 * len(self.bitmap))
        ) ** 2

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        is_candidate = self._is_set(keys.view(np.int64))
        indices = np.flatnonzero(is_candidate)
        is_candidate[indices] = self._is_set(keys[indices].view(np.int64) >> 32)
        return is_candidate

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes & (8 * len(self.bitmap) - 1)
        return (
            self.bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)
