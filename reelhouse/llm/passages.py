"""Detect exact and near-duplicate passages across documents with seed-chain-align.

1. Seeds are the hashes of all word n-grams, with n small enough that every passage has unedited
   seeds. Each seed is joined to its first occurrence, so a passage in k documents yields k - 1
   matches (see `word_blocks`). Additional seeds find sources masked by earlier quotations (see
   `seeding`).
2. The matches between a document and each earlier document are chained (see `chaining`).
3. A window of word hashes around each chain is sliced from the source and aligned with the
   document. Chains whose windows share too few bigrams are skipped.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import seeding
from reelhouse.llm.arrays import lengths_to_offsets
from reelhouse.llm.batches import rows_to_batches, map_batches
from reelhouse.llm.chaining import Alignment, align_chain, longest_alignment_through
from reelhouse.llm.scratch import Scratch
from reelhouse.llm.seeding import PassageRules
from reelhouse.llm.verdicts import prepare_lookup_table, apply_text_updates
from reelhouse.llm.word_blocks import WORD_HASH, WordBlocks
from reelhouse.llm.words import WORD_PATTERN
from reelhouse.operators.materialize import materialize, materialize_with_metric

_PASSAGE_SCHEMA = (
    "doc_id long, source_id long, start long, end long, source_start long, source_end long,"
    " edits long, similarity double, is_cut boolean"
)
# Exceeds the maximum possible word count of a text.
_FULL_TEXT_WINDOW = 2**29


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage of `doc_id` that also occurs in a lower-id document, `source_id`.

    `start`, `end`, `source_start` and `source_end` are word offsets with exclusive ends. `edits`
    counts substituted, inserted and deleted words, and `similarity` is the fraction of unedited
    words. Passages may overlap. The source is the first document containing the passage's seeds, so
    duplicates point to the first copy. If a span has several sources, the smallest id is reported.

    Every sequence of `min_words` consecutive words that also occurs in an earlier document is fully
    covered by passages. An edited passage is aligned with its source if that source is the first to
    contain its seeds. If earlier quotations contain them, the additional seeds almost always still
    find the source.

    Null, empty and short texts have no passages, and long texts are not truncated. Rows with a null
    id are ignored because they cannot be referenced. Rows with the same id count as one document:
    they are not compared with each other, and duplicate rows have no effect.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    with Scratch(spark) as scratch:
        blocks = WordBlocks.of(docs, scratch)
        with Scratch(spark) as join_scratch:
            matches = blocks.join_seeds(
                partial(seeding.word_seeds, rules), join_scratch
            )
            extra_matches = blocks.join_further_seeds(
                matches, partial(seeding.further_seeds, rules), join_scratch
            )
            chained = blocks.visit(
                [matches, extra_matches],
                partial(seeding.leads, rules),
                seeding.CANDIDATE_SCHEMA,
            )
            candidates = scratch.store(chained)

        aligned = _align_candidates(
            candidates.withColumn("reach", F.lit(rules.reach)), blocks.texts(), rules
        )
        passages, any_truncated = materialize_with_metric(aligned, F.bool_or("is_cut"))
        if any_truncated:
            source_ids = F.collect_set("source_id").alias("of")
            truncated = passages.filter("is_cut").groupBy("doc_id").agg(source_ids)
            radius = F.when(
                F.array_contains("of", F.col("source_id")), _FULL_TEXT_WINDOW
            )
            retries = candidates.join(truncated, "doc_id").withColumn(
                "reach", radius.otherwise(rules.reach)
            )
            realigned = materialize(
                _align_candidates(
                    scratch.store(retries.drop("of")), blocks.texts(), rules
                )
            )
            passages = passages.join(truncated, "doc_id", "anti").unionByName(realigned)
    return passages.drop("is_cut")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the word spans that `passages` lists for each `doc_id`, keeping all rows and columns.

    The first occurrence of each passage is therefore kept. A word is removed along with its leading
    whitespace. Other texts, including nulls, are unchanged. If there is an `n_chars` column, it is
    updated for modified texts.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )

    def should_keep(_, index):
        return ~F.exists(
            "spans", lambda span: (span["start"] <= index) & (index < span["end"])
        )

    tokens = F.regexp_extract_all(
        "row.text", F.lit(rf"[\x20\x09-\x0D]*+(?:{WORD_PATTERN}|\z)"), 0
    )
    new_text = F.when(
        F.col("spans").isNotNull(), F.array_join(F.filter(tokens, should_keep), "")
    )
    return apply_text_updates(joined.select("row", new_text.alias("new_text")))


def _align_candidates(
    candidates: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Align each candidate within its `reach` window. `is_cut` flags windows that were too small."""
    hash_size = WORD_HASH.itemsize
    radius = F.col("reach")
    length = (F.octet_length("source_words") / hash_size).cast("int")
    start = F.greatest(F.col("first") - F.col("source_offset") - radius, F.lit(0))
    end = F.least(F.col("last") - F.col("source_offset") + radius, length)
    candidate = F.struct(
        *("offset", "source_id", "source_offset", "reach", "chains"),
        start.alias("start"),
        length.alias("length"),
        F.substring(
            "source_words", start * hash_size + 1, (end - start) * hash_size
        ).alias("words"),
    )
    sources = texts.toDF("source_id", "source_offset", "source_words")
    sources, texts = (
        df.join(prepare_lookup_table(candidates.select(key).distinct()), key, "semi")
        for df, key in ((sources, "source_id"), (texts, "doc_id"))
    )
    candidates_by_doc = (
        candidates.join(sources, "source_id")
        .filter(start < end)
        .select("doc_id", candidate.alias("lead"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("lead").alias("leads"))
    )
    return map_batches(
        candidates_by_doc.join(texts, "doc_id"),
        partial(_align_batch, rules),
        _PASSAGE_SCHEMA,
    )


def _align_batch(rules: PassageRules, batch: pa.RecordBatch) -> Iterator[dict]:
    rows = []
    for row_index in range(len(batch)):
        (doc,) = batch.slice(row_index, 1).to_pylist()
        rows_by_span = {}
        for source_id, passage, is_truncated in sorted(_find_text_passages(rules, doc)):
            span = (passage.x, passage.x_end)
            similarity = 1 - passage.edits / passage.words()
            row = (
                doc["doc_id"],
                source_id,
                *span,
                passage.y,
                passage.y_end,
                passage.edits,
                similarity,
                is_truncated,
            )
            rows_by_span.setdefault((span, is_truncated), row)
        rows += rows_by_span.values()
    yield from rows_to_batches(rows, _PASSAGE_SCHEMA)


def _find_text_passages(
    rules: PassageRules, doc: dict
) -> Iterator[tuple[int, Alignment, bool]]:
    """Yield (source_id, passage, is_truncated) for the chains of one text.

    Direct chains come before indirect ones, each in descending order of weight. A direct chain is
    skipped if passages from the same source cover all its seeds. An indirect chain is skipped if
    passages from any source cover them.
    """
    words = np.frombuffer(doc["words"], WORD_HASH)
    chains = [
        (
            not is_direct,
            -weight,
            candidate["source_id"],
            candidate["source_offset"],
            fragments,
            candidate,
        )
        for candidate in doc["leads"]
        if candidate["offset"] == doc["offset"]
        for is_direct, weight, fragments in json.loads(candidate["chains"])
    ]

    def range_mask(start: int, count: int) -> int:
        return (1 << count) - 1 << start

    covered, covered_by_source = 0, defaultdict(int)
    for is_indirect, _, source_id, _, fragments, candidate in sorted(
        chains, key=lambda chain: chain[:-1]
    ):
        seed_mask = reduce(
            or_,
            (range_mask(x, spread + rules.seed_words) for x, _, spread in fragments),
        )
        if seed_mask & ~(covered if is_indirect else covered_by_source[source_id]):
            for passage, is_truncated in _find_chain_passages(
                rules, words, candidate, fragments
            ):
                span_mask = range_mask(passage.x, passage.x_end - passage.x)
                if span_mask & ~covered_by_source[source_id]:
                    covered, covered_by_source[source_id] = (
                        covered | span_mask,
                        covered_by_source[source_id] | span_mask,
                    )
                    yield source_id, passage, is_truncated


def _find_chain_passages(
    rules: PassageRules, words: np.ndarray, candidate: dict, fragments: list[list[int]]
) -> Iterator[tuple[Alignment, bool]]:
    """Yield each passage along one chain and whether the alignment window may have truncated it."""
    radius = candidate["reach"]
    margin = rules.edits(2 * rules.min_words)
    (x_first, y_first, _), (x_last, y_last, spread) = fragments[0], fragments[-1]
    lookahead = spread + rules.seed_words + radius
    source_offset = candidate["source_offset"]
    x = max(x_first - radius, 0)
    y = max(y_first - source_offset - radius, 0)
    source_words = np.frombuffer(candidate["words"], WORD_HASH)[
        y - candidate["start"] :
    ]
    doc_window = words[x : x_last + lookahead].tolist()
    source_window = source_words[
        : max(y_last - source_offset + lookahead - y, 0)
    ].tolist()
    has_few_seeds = sum(spread + 1 for *_, spread in fragments) < rules.min_pairs
    if has_few_seeds and not (
        _passes_bigram_filter(rules, doc_window, source_window)
        and _passes_bigram_filter(rules, source_window, doc_window)
    ):
        return
    chain = [
        [a - x, b - source_offset - y, spread]
        for a, b, spread in fragments
        if b >= source_offset
    ]
    for passage in _align_passages(rules, doc_window, source_window, chain):
        edges = (
            (passage.x, x),
            (passage.y, y),
            (len(doc_window) - passage.x_end, len(words) - x - len(doc_window)),
            (
                len(source_window) - passage.y_end,
                candidate["length"] - y - len(source_window),
            ),
        )
        is_truncated = any(
            distance < margin and words_outside > 0 for distance, words_outside in edges
        )
        yield Alignment(
            x + passage.x,
            y + passage.y,
            x + passage.x_end,
            y + passage.y_end,
            passage.edits,
        ), is_truncated


def _passes_bigram_filter(
    rules: PassageRules, words: list[int], other_words: list[int]
) -> bool:
    """Return whether any span shares enough bigrams to be a passage. An edit breaks two bigrams."""
    is_shared = np.fromiter(
        map(set(pairwise(other_words)).__contains__, pairwise(words)), bool
    )
    shared_cumsum = lengths_to_offsets(is_shared)
    surplus = shared_cumsum - max(2 * rules.min_similarity - 1, 0) * np.arange(
        len(shared_cumsum)
    )
    suffix_max = np.append(np.maximum.accumulate(surplus[::-1])[::-1], -np.inf)
    min_ends = np.searchsorted(shared_cumsum, shared_cumsum + rules.min_pairs)
    return bool((suffix_max[min_ends] - surplus > -1 - 1e-9).any())


def _align_passages(
    rules: PassageRules,
    doc_words: list[int],
    source_words: list[int],
    chain: list[list[int]],
) -> list[Alignment]:
    """Return a chain's best local alignments, plus the longest through each uncovered fragment.

    Fragments that qualify as passages on their own are appended last, in case those alignments
    missed a word.
    """
    # With this penalty, an alignment scores zero at exactly `min_similarity`.
    penalty = 1 / (1 - rules.min_similarity)
    edit_budget = rules.edits(2 * rules.min_words)
    passages = [
        alignment
        for alignment in align_chain(doc_words, source_words, chain, penalty)
        if alignment.words() >= rules.min_words and alignment.score(penalty) > -1e-9
    ]
    for x, y, _ in chain:
        if (
            x < len(doc_words)
            and y < len(source_words)
            and not any(p.x <= x < p.x_end for p in passages)
        ):
            longest = longest_alignment_through(
                doc_words, source_words, x, y, penalty, edit_budget
            )
            if longest.words() >= rules.min_words:
                passages = [
                    p for p in passages if p.x < longest.x or longest.x_end < p.x_end
                ]
                passages.append(longest)
    for x, y, spread in chain:
        length = spread + rules.seed_words
        if (
            length >= rules.min_words
            and doc_words[x : x + length] == source_words[y : y + length]
        ):
            passages.append(Alignment(x, y, x + length, y + length, 0))
    return passages
