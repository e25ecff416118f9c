"""Score documents with a probabilistic suffix tree trained on the corpus itself.

The model is a table that grows with the corpus: it contains every unigram, however rare, and every
n-gram that reaches `min_count` (see `suffix_tree`). N-grams are counted exactly, one length per
pass, and only if both of their (n-1)-grams may have reached that count. Counts are shuffled as
packed binary records (see `packs`), only those that meet the threshold become rows, and each pass
releases its shuffle data before the next one starts.

A text's lift is the sum of the weights of its n-grams. At most 1 / hot_share n-grams of each length
are hot, so these are broadcast and scored map-side. Cold n-grams are looked up in the model bucket
that stores them, which returns one sum per text.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    combine,
    group_by_key,
    lengths_to_run_ids,
    run_sums,
    mix64,
)
from reelhouse.llm.batches import map_batches, map_tasks, map_texts, count_text_bytes
from reelhouse.llm.packs import (
    PACK_SCHEMA,
    assign_buckets,
    compute_num_buckets,
    pack_by_bucket,
    build_records,
    repartition_by_bucket,
    unpack,
)
from reelhouse.llm.scratch import Scratch
from reelhouse.llm.sieve import BloomFilter
from reelhouse.llm.suffix_tree import NgramTable, SuffixTree, build_next_level, tokenize
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize

# Bucket size limits: a number of entries, or the distinct words in this many bytes of text.
_BUCKET_ENTRIES = 1_000_000
_BUCKET_TEXT_BYTES = 32 * 2**20

_COUNT_DTYPE = np.dtype([("context", "<u8"), ("suffix", "<u8"), ("count", "<u4")])
_COLD_NGRAM_DTYPE = np.dtype([("key", "<u8"), ("word_count", "<i8"), ("weight", "<f8")])
_REQUEST_DTYPE = np.dtype([("key", "<u8"), ("digest", "<u8")])
_RESPONSE_DTYPE = np.dtype(
    [("digest", "<u8"), ("n_known", "<i8"), ("log_counts", "<f8"), ("lift", "<f8")]
)
_SUM_FIELDS = _RESPONSE_DTYPE.names[1:]
_PARTIAL_SCORE_SCHEMA = "doc_id long, digest long, n_tokens long, n_known long, log_counts double, lift double"
# Each row holds either a pack (model n-grams, requests or responses) or a text's partial score.
_MESSAGE_SCHEMA = f"{PACK_SCHEMA}, is_model boolean, {_PARTIAL_SCORE_SCHEMA}"


@dataclass(frozen=True)
class TreeSettings:
    """Training parameters for the suffix tree.

    - `max_context`: maximum context length, in tokens.
    - `min_count`: minimum count for an n-gram to be included.
    - `support`: minimum n-gram count as a fraction of all tokens. Raise it for a smaller model.
    - `smoothing`: weight, in tokens, of the suffix's distribution when smoothing a context's.
    - `strictness`: multiplier on the divergence threshold for retaining a context.
    - `hot_share`: n-grams that reach this fraction of all tokens are broadcast. It does not affect
      scores.
    """

    max_context: int = 4
    support: float = 0.0
    min_count: int = 5
    smoothing: float = 10.0
    strictness: float = 1.0
    hot_share: float = 4e-6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `cold_runs` (key, word_count, weight) holds the n-grams not in `tree`.

    For n > 1, `word_count` is null and n-grams with zero weight are omitted.
    """

    tree: SuffixTree
    cold_runs: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Fit a model on all tokens of all rows: ASCII-lowercased words plus one end token per text.

    A null or empty text contributes only the end token, and long texts are not truncated. Duplicate
    rows are counted each time, and ids are ignored. Empty input gives an empty vocabulary.
    """
    spark = docs.sparkSession
    count = F.col("count")
    zero = F.lit(0.0)
    with Scratch(spark) as scratch:
        unigram_counts = _count_ngrams(
            docs,
            _extract_unigrams,
            compute_num_buckets(count_text_bytes(docs), _BUCKET_TEXT_BYTES),
            1,
        )
        unigrams = scratch.store(unigram_counts.select("key", "count"))
        total_tokens, vocab_size = unigrams.agg(
            F.coalesce(F.sum(count), F.lit(0)), F.count("*")
        ).first()
        denominator = total_tokens + vocab_size + 1
        min_count = max(settings.support * total_tokens, settings.min_count)
        root_columns = {
            "probability": (count + 1) / denominator,
            "lift": zero,
            "gain": zero,
        }
        level = unigrams.withColumns(root_columns)
        levels, retained_contexts = [], []
        for length in range(2, settings.max_context + 2):
            shorter_ngrams = level.filter(count >= min_count)
            next_level, contexts, retained = build_next_level(
                shorter_ngrams,
                _find_frequent_ngrams(
                    docs, total_tokens, shorter_ngrams, length, min_count
                ),
                denominator,
                settings.smoothing,
                settings.strictness,
                scratch,
            )
            levels.append(level.join(contexts, "key", "left").fillna(0.0, "backoff"))
            retained_contexts.append(retained)
            level = next_level
        levels.append(level.withColumn("backoff", zero))

        levels_with_length = (
            level.withColumn("length", F.lit(n)) for n, level in enumerate(levels, 1)
        )
        is_hot = count >= max(settings.hot_share * total_tokens, min_count)
        is_unigram = F.col("length") == 1
        weight = F.col("gain") + F.col("backoff")
        ngrams = reduce(DataFrame.unionByName, levels_with_length).filter(
            is_hot | is_unigram | (weight != 0)
        )
        ngrams = scratch.store(ngrams.drop("probability"))
        cold_ngrams = ngrams.filter(~is_hot).select(
            "key", F.when(is_unigram, count).alias("word_count"), weight.alias("weight")
        )
        tree = SuffixTree(
            _collect_ngram_levels(ngrams.filter(is_hot), len(levels)), retained_contexts
        )
        return LanguageModel(tree, materialize(cold_ngrams), total_tokens, vocab_size)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the text's log10 probability under the tree. `base_score` uses only the root
    (unigram) distribution, where a token seen c times in N training tokens with vocabulary size V
    has probability (c + 1) / (N + V + 1). `n_known` counts the tokens with c > 0. A null or empty
    text is scored as a single end token, and long texts are not truncated. Every row is scored,
    including duplicates and rows with a null id.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    buckets = max(
        compute_num_buckets(model.cold_runs.count(), _BUCKET_ENTRIES),
        compute_num_buckets(count_text_bytes(docs), _BUCKET_TEXT_BYTES),
    )
    score_hot = partial(
        _score_hot_ngrams,
        broadcast(model.tree),
        broadcast(BloomFilter(model.cold_runs)),
        buckets,
    )
    model_packs = map_batches(
        model.cold_runs.fillna(0),
        partial(_bucket_cold_ngrams, buckets),
        _MESSAGE_SCHEMA,
    )
    messages = repartition_by_bucket(
        map_texts(docs, score_hot, _MESSAGE_SCHEMA).union(model_packs), buckets
    )
    sorted_messages = messages.sortWithinPartitions(F.desc("is_model"))
    responses = repartition_by_bucket(
        map_tasks(sorted_messages, partial(_look_up, buckets), _MESSAGE_SCHEMA), buckets
    )
    with Scratch(docs.sparkSession):
        partial_scores = materialize(
            map_batches(responses, _sum_partial_scores, _PARTIAL_SCORE_SCHEMA)
        )

    # Duplicate texts share a digest and contribute the same partial scores, so divide by their count.
    is_doc_row = F.col("n_tokens") > 0
    sums = partial_scores.groupBy("digest").agg(
        *((F.sum(name) / F.count_if(is_doc_row)).alias(name) for name in _SUM_FIELDS)
    )
    log_denominator = math.log10(model.train_tokens + model.distinct_tokens + 1)
    base_score = F.col("log_counts") - F.col("n_tokens") * log_denominator
    return join_key_aggregates(
        partial_scores.filter(is_doc_row).drop(*_SUM_FIELDS), sums, "digest"
    ).select(
        "doc_id",
        "n_tokens",
        F.round("n_known").cast("long").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lift")).alias("score"),
    )


def _find_frequent_ngrams(
    docs: DataFrame,
    tokens: int,
    shorter_ngrams: DataFrame,
    length: int,
    min_count: float,
) -> DataFrame:
    """Return the n-grams that occur at least `min_count` times, given the frequent (n-1)-grams."""
    bloom_filter = BloomFilter(shorter_ngrams)
    # A candidate's suffix is either a frequent (n-1)-gram or a Bloom filter false positive.
    estimated_candidates = (shorter_ngrams.agg(F.sum("count")).first()[0] or 0) + int(
        tokens * bloom_filter.error_rate()
    )
    extract_ngrams = partial(
        _extract_candidate_ngrams,
        docs.sparkSession.sparkContext.broadcast(bloom_filter),
        length,
    )
    return _count_ngrams(
        docs,
        extract_ngrams,
        compute_num_buckets(min(estimated_candidates, tokens), _BUCKET_ENTRIES),
        min_count,
    )


def _count_ngrams(
    docs: DataFrame, extract_ngrams: Callable, buckets: int, min_count: float
) -> DataFrame:
    """Return (key, count, context, suffix) for the n-grams extracted at least `min_count` times."""

    def count_chunk(_: pa.Array, texts: pa.Array) -> dict:
        contexts, suffixes = extract_ngrams(texts)
        keys = combine(contexts, suffixes)
        order, bounds = group_by_key(keys)
        first_indices = order[bounds[:-1]]
        counts = build_records(
            _COUNT_DTYPE,
            contexts[first_indices],
            suffixes[first_indices],
            np.diff(bounds),
        )
        return pack_by_bucket(counts, assign_buckets(keys[first_indices], buckets))

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = unpack(
            (pack for batch in batches for pack in batch["pack"]), _COUNT_DTYPE
        )
        keys = combine(counts["context"], counts["suffix"])
        order, bounds = group_by_key(keys)
        totals = np.diff(lengths_to_offsets(counts["count"][order])[bounds])
        frequent_indices = order[bounds[:-1][totals >= min_count]]
        key_parts = {
            name: counts[name][frequent_indices].view(np.int64)
            for name in ("context", "suffix")
        }
        yield {
            "key": keys[frequent_indices].view(np.int64),
            "count": totals[totals >= min_count],
            **key_parts,
        }

    packs = repartition_by_bucket(map_texts(docs, count_chunk, PACK_SCHEMA), buckets)
    return map_tasks(
        packs, count_bucket, "key long, count long, context long, suffix long"
    )


def _extract_unigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (context, suffix) for each token. The context is zero, so the key equals the suffix."""
    hashes = tokenize(texts).hashes
    return np.zeros_like(hashes), hashes


def _extract_candidate_ngrams(
    sieve: Broadcast, length: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context and suffix of each n-gram for which both pass the Bloom filter."""
    tokens = tokenize(texts)
    *_, (shorter_keys, in_bounds) = tokens.runs(length - 1)
    positions = tokens.followers(in_bounds & sieve.value.may_hold(shorter_keys))
    return shorter_keys[positions - 1], shorter_keys[positions]


def _collect_ngram_levels(ngrams: DataFrame, max_length: int) -> list[NgramTable]:
    """Collect n-grams to the driver, one table per length. The input must be bounded in size."""
    table = ngrams.select("length", "key", "count", "lift", "backoff").toArrow()
    lengths, keys, *values = (column.to_numpy() for column in table.columns)
    order = np.argsort(keys.view(np.uint64))
    return [
        NgramTable(keys[rows].view(np.uint64), *(column[rows] for column in values))
        for rows in (order[lengths[order] == n] for n in range(1, max_length + 1))
    ]


def _concat_messages(*parts: dict) -> dict:
    """Concatenate the parts, filling any missing `_MESSAGE_SCHEMA` columns with nulls."""
    names = [column.split()[0] for column in _MESSAGE_SCHEMA.split(",")]
    tables = [table for table in map(pa.table, parts) if len(table)]
    empty_table = pa.table(dict.fromkeys(names, pa.nulls(0)))
    table = pa.concat_tables([empty_table, *tables], promote_options="permissive")
    return {name: table[name].combine_chunks() for name in names}


def _score_hot_ngrams(
    tree: Broadcast, sieve: Broadcast, buckets: int, doc_ids: pa.Array, texts: pa.Array
) -> dict:
    """Return each text's partial score from hot n-grams, plus lookup requests for cold n-grams."""
    tokens = tokenize(texts)
    levels, lift = tree.value.walk(tokens)
    token_rows = lengths_to_run_ids(np.diff(tokens.bounds))
    request_rows = []
    cold_keys = []
    for hot_indices, (keys, in_bounds) in zip(levels, tokens.runs(len(levels))):
        positions = np.flatnonzero(
            in_bounds & (hot_indices < 0) & sieve.value.may_hold(keys)
        )
        request_rows.append(token_rows[positions])
        cold_keys.append(keys[positions])
    text_bytes = texts.cast(pa.binary()).to_pylist()
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text_bytes), np.uint64, len(texts)
    )
    request_rows = np.concatenate(request_rows)
    cold_keys = np.concatenate(cold_keys)
    text_order = np.argsort(request_rows, kind="stable")
    requests = build_records(
        _REQUEST_DTYPE, cold_keys[text_order], digests[request_rows[text_order]]
    )
    partial_scores = {
        "bucket": assign_buckets(
            mix64(doc_ids.fill_null(0).to_numpy().view(np.uint64)), buckets
        ),
        "doc_id": doc_ids,
        "digest": digests.view(np.int64),
        "n_tokens": np.diff(tokens.bounds),
        "n_known": run_sums(levels[0] >= 0, tokens.bounds),
        "log_counts": run_sums(tree.value.log_counts[levels[0]], tokens.bounds),
        "lift": run_sums(lift, tokens.bounds),
    }
    return _concat_messages(
        partial_scores,
        pack_by_bucket(requests, assign_buckets(requests["key"], buckets)),
    )


def _bucket_cold_ngrams(buckets: int, batch: pa.RecordBatch) -> Iterator[dict]:
    ngrams = build_records(
        _COLD_NGRAM_DTYPE, *(batch[name].to_numpy() for name in _COLD_NGRAM_DTYPE.names)
    )
    packs = pack_by_bucket(ngrams, assign_buckets(ngrams["key"], buckets))
    yield _concat_messages(packs | {"is_model": np.ones(len(packs["pack"]), bool)})


def _look_up(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Serve one bucket's lookups. Model rows must come first; partial scores pass through."""
    model_packs, index = [], None
    for batch in batches:
        model_packs += batch["pack"].filter(batch["is_model"])
        batch = batch.filter(batch["is_model"].is_null())
        if not len(batch):
            continue
        if index is None:
            ngrams = unpack(model_packs, _COLD_NGRAM_DTYPE)
            ngrams = ngrams.take(np.argsort(ngrams["key"]))
            index = KeyIndex(ngrams["key"])
            counts = np.append(ngrams["word_count"], 0)
            values = counts > 0, np.log10(counts + 1), np.append(ngrams["weight"], 0)
        requests = unpack(batch["pack"].drop_null(), _REQUEST_DTYPE)
        positions = index.find(requests["key"].copy())
        responses = _sum_by_digest(
            requests["digest"], [column[positions] for column in values]
        )
        yield _concat_messages(
            _extract_partial_scores(batch),
            pack_by_bucket(responses, assign_buckets(responses["digest"], buckets)),
        )


def _sum_partial_scores(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield the existing partial scores, plus per-digest response sums with a null `n_tokens`."""
    responses = unpack(batch["pack"].drop_null(), _RESPONSE_DTYPE)
    responses = responses.take(np.argsort(responses["digest"]))
    sums = _sum_by_digest(
        responses["digest"], [responses[name] for name in _SUM_FIELDS]
    )
    partial_scores = {name: sums[name].copy() for name in _SUM_FIELDS}
    yield _concat_messages(
        _extract_partial_scores(batch),
        partial_scores | {"digest": sums["digest"].astype(np.int64)},
    )


def _extract_partial_scores(batch: pa.RecordBatch) -> dict:
    rows = batch.filter(batch["pack"].is_null())
    return dict(zip(rows.column_names, rows.columns))


def _sum_by_digest(digests: np.ndarray, values: list[np.ndarray]) -> np.ndarray:
    """Sum `values` into one response record per group of consecutive equal digests."""
    is_first = np.ones(len(digests), bool)
    is_first[1:] = digests[1:] != digests[:-1]
    starts = np.flatnonzero(is_first)
    return build_records(
        _RESPONSE_DTYPE,
        digests[starts],
        *(np.add.reduceat(column, starts) for column in values),
    )
