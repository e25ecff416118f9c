"""Detect benchmark contamination in a corpus, including edited or partially quoted items.

Items are normalized (see `folding`) and split two ways: into parts, which tolerate clustered edits,
and into short sliding windows, which match a quotation at any starting offset. Both are broadcast
as a `QGramIndex` in blocks of whole items, and texts are searched within their partition, so the
corpus is never shuffled. Items too short for fuzzy matching are matched exactly.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import map_texts, apply_text_udf
from reelhouse.llm.folding import SPACE, fold_text, fold_texts
from reelhouse.llm.qgram_filter import QGramIndex, substring_edit_distance
from reelhouse.operators.materialize import materialize_with_metric

_LEAK_SCHEMA = "doc_id long, item_id long, part int, start long, end long, edits int"
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. Lengths refer to the folded text.

    - `error_rate`: edits allowed per character of a part or window. A match on either is a leak.
    - `part_chars`: an item is split into as many equal parts of at least this length as possible.
    - `window_chars`, `stride`: a window starts every `stride` characters, plus one aligned to the
      item's end, so any quotation of `window_chars + stride - 1` characters contains a full window.
    - `min_chars`: shorter items must match exactly, on word boundaries.
    - `min_words`: short items with fewer words, such as "yes", could appear in any text, so they
      only count as leaks when they match the entire text.
    - `block_parts`: approximate number of parts per broadcast. The corpus is read once per block.
    """

    error_rate: float = 0.1
    part_chars: int = 120
    min_chars: int = 32
    block_parts: int = 4096
    window_chars: int = 64
    stride: int = 16
    min_words: int = 3

    def __post_init__(self) -> None:
        lengths = self.part_chars, self.min_chars, self.window_chars, self.stride
        if not 0 <= self.error_rate < 0.5 or min(lengths) < 1:
            raise ValueError(
                "The error rate must be below one half, and lengths positive."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row (doc_id, item_id, part, start, end, edits) per full or partial item match.

    Parts and windows that overlap in a text are merged into one match. `part` is the part of the
    item where the match begins, and `edits` is its edit distance to the item's closest substring.

    `benchmark` has an integer `item_id` and a `text`. Offsets are end-exclusive and count code
    points in the original document. Null and empty texts on either side never match. Every row of
    `docs` is searched regardless of its id, while `benchmark` rows are deduplicated. Items with
    identical text are all reported, and ties between overlapping matches go to the first one. Texts
    and items are never truncated.
    """
    leak_dfs = (
        map_texts(docs, partial(_find_chunk_leaks, block), _LEAK_SCHEMA, _CHUNK_BYTES)
        for block in _broadcast_item_indexes(benchmark, rules)
    )
    return reduce(
        DataFrame.union,
        leak_dfs,
        docs.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows in which `find_leaks` would find a match, preserving all columns."""
    for block in _broadcast_item_indexes(benchmark, rules):
        docs = docs.filter(
            apply_text_udf(
                docs, partial(_chunk_is_clean, block), "boolean", _CHUNK_BYTES
            )
        )
    return docs


class _ItemIndex:
    """Separate search indexes over the parts, windows and short phrases of folded items."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self.item_ids = items["item_id"].to_pylist()
        self.texts = items["text"].to_pylist()
        parts, windows, self.phrases, self.answers = [], [], [], {}
        for item, text in enumerate(self.texts):
            if len(text) < rules.min_chars:
                is_phrase = len(text.split()) >= rules.min_words
                (
                    self.phrases if is_phrase else self.answers.setdefault(text, [])
                ).append(item)
                continue
            n_parts = max(len(text) // rules.part_chars, 1)
            bounds = [len(text) * part // n_parts for part in range(n_parts + 1)]
            parts += [
                (item, part, text[bounds[part] : bounds[part + 1]])
                for part in range(n_parts)
            ]
            last_start = len(text) - rules.window_chars
            for start in (
                [*range(0, last_start, rules.stride), last_start]
                if last_start >= 0
                else []
            ):
                window = text[start : start + rules.window_chars]
                windows.append((item, bisect_right(bounds, start) - 1, window))
        self.indexes = [
            (
                QGramIndex([seg[2] for seg in segments], rules.error_rate),
                [seg[:2] for seg in segments],
            )
            for segments in (parts, windows)
            if segments
        ]
        padded_phrases = [f" {self.texts[item]} " for item in self.phrases]
        self.phrase_index = QGramIndex(padded_phrases, 0) if padded_phrases else None

    def search(self, texts: list[str]) -> list[list[int]]:
        """Return [row, item, start, end, part] per match, merging an item's overlapping matches."""
        merged = []
        for row, item, start, end, part in sorted(
            (
                match.row,
                keys[match.pattern][0],
                match.start,
                match.end,
                keys[match.pattern][1],
            )
            for index, keys in self.indexes
            for match in index.search(texts)
        ):
            if merged and merged[-1][:2] == [row, item] and start < merged[-1][3]:
                merged[-1][3] = max(merged[-1][3], end)
            else:
                merged.append([row, item, start, end, part])
        return [*merged, *self._phrases_in(texts), *self._answers_in(texts)]

    def _phrases_in(self, texts: list[str]) -> Iterator[list[int]]:
        """Yield whole-word phrase matches. The search pads with spaces, which the spans exclude."""
        if self.phrase_index:
            padded_texts = [f" {text} " for text in texts]
            for match in self.phrase_index.search(padded_texts):
                start, end = _trim_span(padded_texts[match.row], match.start, match.end)
                yield [match.row, self.phrases[match.pattern], start - 1, end - 1, 0]

    def _answers_in(self, texts: list[str]) -> Iterator[list[int]]:
        for row, text in enumerate(texts if self.answers else []):
            for item in self.answers.get(fold_text(text), []):
                yield [row, item, *_trim_span(text, 0, len(text)), 0]


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim leading and trailing non-alphanumeric characters from a span."""
    folded = fold_texts([text[start:end]])
    alnum_positions = np.flatnonzero(folded.codes > SPACE)
    _, start_offset, end_offset = folded.source_span(
        alnum_positions[0], alnum_positions[-1] + 1
    )
    return start + start_offset, start + end_offset


def _broadcast_item_indexes(
    benchmark: DataFrame, rules: LeakRules
) -> Iterator[Broadcast]:
    """Hash-partition the benchmark items into blocks and yield a broadcast `_ItemIndex` for each."""
    item_docs = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    n_parts = F.greatest(F.floor(F.length("text") / rules.part_chars), F.lit(1))
    items, total_parts = materialize_with_metric(
        map_texts(item_docs, _fold_items, "item_id long, text string")
        .filter(F.length("text") > 0)
        .distinct(),
        F.coalesce(F.sum(n_parts), F.lit(0)),
    )
    n_blocks = -(-total_parts // rules.block_parts)
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_id
        ).toArrow()
        if len(block):
            yield benchmark.sparkSession.sparkContext.broadcast(
                _ItemIndex(block, rules)
            )


def _fold_items(item_ids: pa.Array, texts: pa.Array) -> dict:
    return {
        "item_id": item_ids,
        "text": [fold_text(text) for text in texts.to_pylist()],
    }


def _find_chunk_leaks(block: Broadcast, doc_ids: pa.Array, texts: pa.Array) -> dict:
    index, texts = block.value, texts.to_pylist()
    matches = index.search(texts)
    rows, items, starts, ends, parts = np.array(matches, int).reshape(-1, 5).T
    return {
        "doc_id": doc_ids.take(rows),
        "item_id": [index.item_ids[item] for item in items],
        "part": parts,
        "start": starts,
        "end": ends,
        "edits": [
            substring_edit_distance(fold_text(texts[row][start:end]), index.texts[item])
            for row, item, start, end, _ in matches
        ],
    }


def _chunk_is_clean(block: Broadcast, texts: pa.Array) -> np.ndarray:
    is_clean = np.ones(len(texts), bool)
    is_clean[[row for row, *_ in block.value.search(texts.to_pylist())]] = False
    return is_clean
