"""Detect license texts and notices: find candidates by winnowing, then verify by local alignment.

Template fingerprints are stored in a broadcast inverted index. Each normalized text is winnowed
map-side in the same way, so any 17-character substring shared with a template produces a hit. Hits
on nearby diagonals form a band, within which the template is aligned with the text word by word.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reelhouse.llm.arrays import GOLDEN_RATIO_64, combine, concat_ranges, winnow
from reelhouse.llm.batches import map_texts
from reelhouse.llm.folding import SPACE, FoldedTexts, fold_text, fold_texts
from reelhouse.llm.license_templates import TEMPLATES, LicenseTemplate

# Several times the combined length of all licenses on the SPDX list.
MAX_TEMPLATE_CHARS = 20_000_000

_MATCH_SCHEMA = "doc_id long, license string, start long, end long, coverage double, matched_words int"
_GRAM, _WINDOW = 12, 6
_BAND_WORDS = 24
_PREFILTER_BITS = 20
_CHUNK_BYTES = 2**20
# Each alignment table cell bit-packs its score, matched word count and start position.
_MATCHED, _SCORE = 1 << 21, 1 << 42


class Match(NamedTuple):
    row: int
    start: int
    end: int
    license: str
    coverage: float
    matched_words: int
    score: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one row (doc_id, license, start, end, coverage, matched_words) per license match.

    `coverage` is the fraction of the template's words matched by the alignment. Offsets are in code
    points, and `end` is exclusive. Overlapping matches are resolved by highest score, then highest
    coverage, then license name. Null and empty texts produce no rows. Every row of `docs` is
    scanned, including duplicates and rows with a null id.

    The default templates include the full MIT, BSD, ISC and Unlicense texts as well as excerpts and
    notices. When an excerpt or notice is the best match (e.g. for a copy without its disclaimer),
    the span and coverage refer to that excerpt or notice.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all."
        )
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )
    return map_texts(
        docs, partial(_find_chunk_matches, index), _MATCH_SCHEMA, _CHUNK_BYTES
    )


class TemplateIndex:
    """Inverted index from each fingerprint to its (template, starting word) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        texts = [fold_text(template.text) for template in templates]
        if min(map(len, texts)) < _GRAM + _WINDOW - 1:
            raise ValueError(
                f"A template needs at least {_GRAM + _WINDOW - 1} characters."
            )
        self.licenses = [template.license for template in templates]
        self.min_coverage = min_coverage
        self.words = [text.split() for text in texts]
        self.keywords = [
            set(fold_text(template.keywords).split()) for template in templates
        ]
        self.margins = np.array(
            [min(len(words) // 2, _BAND_WORDS) for words in self.words]
        )
        postings = []
        for template_id, text in enumerate(texts):
            folded = fold_texts([text])
            hashes = _gram_hashes(folded)[1 : len(text) - _GRAM + 2]
            positions = winnow(hashes, _WINDOW)
            word_indices = (
                np.searchsorted(_word_spans(folded)[0], positions + 1, "right") - 1
            )
            postings.append(
                (hashes[positions], np.full(len(positions), template_id), word_indices)
            )
        hashes, template_ids, word_indices = map(np.concatenate, zip(*postings))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.template = template_ids[order]
        self.word = word_indices[order]
        # One changed word breaks several fingerprints, so set this threshold well below `min_coverage`.
        self.min_hits = np.bincount(template_ids) * min_coverage / 4
        self.sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self.sieve[hashes % 2**_PREFILTER_BITS] = True

    def search(self, texts: list[str]) -> list[Match]:
        """Return the license matches in `texts`, keeping the better match where two overlap."""
        folded = fold_texts(texts)
        starts, ends = _word_spans(folded)
        row_bounds = np.searchsorted(folded.origins[starts], [*folded.starts, np.inf])
        matches = []
        for row, template_id, low, high in self._candidate_bands(folded, starts):
            pattern = self.words[template_id]
            region_start = max(low, row_bounds[row])
            region_end = min(high + len(pattern), row_bounds[row + 1])
            region = folded.text(starts[region_start], ends[region_end - 1]).split(" ")
            if not self.keywords[template_id] <= set(region):
                continue
            score, matched_words, start, end = align_locally(
                pattern, region, low - region_start, high - region_start
            )
            coverage = matched_words / len(pattern)
            if coverage >= self.min_coverage and self.keywords[template_id] <= set(
                region[start:end]
            ):
                span = folded.source_span(
                    starts[region_start + start], ends[region_start + end - 1]
                )
                matches.append(
                    Match(
                        *span,
                        self.licenses[template_id],
                        coverage,
                        matched_words,
                        score,
                    )
                )
        return _remove_overlaps(matches)

    def _candidate_bands(
        self, folded: FoldedTexts, word_starts: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield (row, template id, min diagonal, max diagonal) for each band with enough hits."""
        hashes = _gram_hashes(folded)
        positions = winnow(hashes, _WINDOW)
        positions = positions[self.sieve[hashes[positions] % 2**_PREFILTER_BITS]]
        posting_starts = np.searchsorted(self.hashes, hashes[positions])
        counts = (
            np.searchsorted(self.hashes, hashes[positions], "right") - posting_starts
        )
        postings = concat_ranges(posting_starts, counts)
        positions = np.repeat(positions, counts)
        diagonals = (
            np.searchsorted(word_starts, positions, "right") - 1 - self.word[postings]
        )
        hits = np.stack([folded.rows_at(positions), self.template[postings], diagonals])
        rows, template_ids, diagonals = hits[:, np.lexsort(hits[::-1])]
        margins = self.margins[template_ids]
        is_new_band = (
            (np.diff(rows) != 0)
            | (np.diff(template_ids) != 0)
            | (np.diff(diagonals) > margins[1:])
        )
        bounds = np.flatnonzero(np.concatenate(([len(rows) > 0], is_new_band, [True])))
        low, high = bounds[:-1], bounds[1:] - 1
        bands = [
            rows[low],
            template_ids[low],
            (diagonals - margins)[low],
            (diagonals + margins)[high],
        ]
        is_candidate = (np.diff(bounds) >= self.min_hits[template_ids[low]]) & (
            rows[low] >= 0
        )
        yield from np.stack(bands, axis=1)[is_candidate].tolist()


def align_locally(
    pattern: list[str], text: list[str], low: int, high: int
) -> tuple[int, ...]:
    """Return (score, matches, start, end) of the best local alignment on diagonals `low` to `high`.

    A match scores 2; a substitution, deletion or insertion costs 1. Start and end index `text`.
    """
    word_ids = {word: word_id for word_id, word in enumerate(pattern)}
    width = high - low + 1
    encoded_text = np.array([*(word_ids.get(word, -1) for word in text), -1])
    positions = np.arange(low, high + len(pattern))
    window = encoded_text[
        np.where((positions >= 0) & (positions < len(text)), positions, -1)
    ]
    band_offsets = np.arange(width)
    dp_row, best, end = band_offsets.copy(), 0, 0
    for i, word in enumerate(pattern):
        is_match = window[i : i + width] == word_ids[word]
        next_row = dp_row + np.where(is_match, 2 * _SCORE + _MATCHED, -_SCORE)
        np.maximum(next_row[:-1], dp_row[1:] - _SCORE, out=next_row[:-1])
        next_row = (
            np.maximum.accumulate(next_row + band_offsets * _SCORE)
            - band_offsets * _SCORE
        )
        dp_row = np.where(next_row >= _SCORE, next_row, band_offsets + i + 1)
        if dp_row.max() // _MATCHED > best // _MATCHED:
            best = int(dp_row.max())
            end = int(dp_row.argmax()) + i + 1
    return best // _SCORE, best % _SCORE // _MATCHED, low + best % _MATCHED, low + end


def _gram_hashes(folded: FoldedTexts) -> np.ndarray:
    grams = folded.eight_grams()
    hashes = combine(grams[: 8 - _GRAM], grams[_GRAM - 8 :]) * GOLDEN_RATIO_64
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _word_spans(folded: FoldedTexts) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.flatnonzero(np.diff(folded.codes > SPACE)) + 1
    return bounds[::2], bounds[1::2]


def _remove_overlaps(matches: list[Match]) -> list[Match]:
    """Greedily select the best non-overlapping matches within each cluster of overlapping ones."""
    clusters, cluster_end = [], (-1, 0)
    for match in sorted(matches):
        if (match.row, match.start) >= cluster_end:
            clusters.append([])
        clusters[-1].append(match)
        cluster_end = max(cluster_end, (match.row, match.end))
    non_overlapping = []
    for cluster in clusters:
        selected = []
        for match in sorted(cluster, key=lambda m: (-m.score, -m.coverage, m.license)):
            if all(
                match.end <= other.start or other.end <= match.start
                for other in selected
            ):
                selected.append(match)
        non_overlapping += sorted(selected)
    return non_overlapping


def _find_chunk_matches(index: Broadcast, doc_ids: pa.Array, texts: pa.Array) -> dict:
    matches = index.value.search(texts.to_pylist())
    columns = {
        name: [getattr(match, name) for match in matches] for name in Match._fields
    }
    return {"doc_id": doc_ids.take(np.array(columns["row"], int)), **columns}
