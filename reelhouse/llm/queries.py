"""Queries that run the operators with production settings, as functions of `(spark, folder)`.

They read the `documents` table, plus `benchmark` for decontamination. Texts, spans and token ids
are reduced to digests here, so that two runs are cheap to compare. `sql/` has DuckDB reference
implementations of the parts that SQL can express, and the tests check the queries against them.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    decontamination,
    language_model,
    licenses,
    packing,
    passages,
    periodic,
    pii,
    prefix_trie,
    quality,
    secret_scan,
    sharding,
    simhash,
    tokens,
)
from reelhouse.sources.datasets import load_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHARDS = 40
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# Matches any run of ASCII whitespace except a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(load_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find where documents contain benchmark items. Uncontaminated documents produce no rows."""
    docs, benchmark = (
        load_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, keeping shards roughly equal in size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    assignments = sharding.assign_shards(
        load_table(spark, folder, "documents"), SHARDS, checksum
    )
    return assignments.select(
        "doc_id",
        "size",
        F.col("payload").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
        "is_cut",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials detected in each document."""
    detections = secret_scan.find_secrets(load_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _span_report(
        detections, kinds, F.filter("spans", lambda span: span["kind"].isin(kinds))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return quality.assess_quality(load_table(spark, folder, "documents")).select(
        "doc_id", *quality.STATISTICS[:5], "base_failed", "kept", "distance"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = load_table(spark, folder, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of at least 50 words that a document shares with an earlier one."""
    return passages.find_repeated_passages(load_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, holding a seventh of them out of training."""
    docs = load_table(spark, folder, "documents")
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 7 <=> 2")
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the email addresses, IP addresses, card numbers and phone numbers in each document."""
    detections = pii.find_pii(load_table(spark, folder, "documents"))
    return _span_report(
        detections, pii.PII_KINDS, F.filter("spans", lambda span: ~span["disguised"])
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find license texts and notices in the documents, with their spans and coverage."""
    return licenses.find_licenses(load_table(spark, folder, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokens.tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS)
    piece_checksums = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack_pieces(piece_checksums, SEQUENCE_TOKENS)


def trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the conversation prefix trie's nodes, keyed by smallest conversation id and depth."""
    nodes = prefix_trie.with_end_digests(prefix_trie.build_prefix_trie(turns, conv_ids))
    count_columns = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *count_columns, "ends_sha256"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's strongest periodic run, and digests of its runs and collapsed text."""
    doc_runs = periodic.find_periodic_runs(docs)
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    collapsed_text = F.trim(
        F.regexp_replace(F.coalesce("collapsed", F.lit("")), _IRREGULAR_WHITESPACE, " ")
    )
    return doc_runs.withColumn(
        "strongest", periodic.strongest_run(F.col("runs"))
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(collapsed_text, 256).alias("collapsed_sha256"),
    )


def _span_report(
    detections: DataFrame, kinds: Sequence[str], base_spans: Column
) -> DataFrame:
    """Return per-kind counts and a digest of `base_spans`, plus all spans serialized as text."""

    def format_spans(column_name: str) -> Column:
        parts = F.transform(
            column_name,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return detections.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
